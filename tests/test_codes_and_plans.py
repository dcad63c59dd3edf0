"""The dimension-code rule as a property, and the shape of the plans."""

import re

from hypothesis import given, settings, strategies as st
from pyspark.sql import functions as F

from distrilytics.functions.codes import code_value
from distrilytics.plans import reports


def plain_code_value(text):
    if text is None:
        return None
    t = re.sub(r"^[ \t\n\x0b\f\r]+|[ \t\n\x0b\f\r]+$", "", text)
    if not re.fullmatch(r"[+-]?[0-9]+(\.[0-9]+)?", t):
        return None
    v = int(re.match(r"[+-]?[0-9]+", t).group(0))
    return v if -2**31 <= v < 2**31 else None


codes = st.one_of(
    st.none(),
    st.from_regex(r"\A[ \t]{0,2}[+-]?0{0,3}[0-9]{1,11}(\.[0-9]{0,2})?[ \t]{0,2}\Z"),
    st.text(alphabet="0123456789.-+ \tX", max_size=8),
)


@settings(max_examples=1, deadline=None)
@given(st.lists(codes, min_size=200, max_size=200))
def test_code_value_matches_plain_python(spark, values):
    df = spark.createDataFrame([(v,) for v in values], "c string")
    got = [r[0] for r in df.select(code_value("c")).collect()]
    assert got == [plain_code_value(v) for v in values]


def plan_text(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_rankings_broadcast_the_dimension_and_limit_before_the_shuffle(spark, sf001):
    plan = plan_text(reports.top_sellers_monthly(spark, sf001))
    assert "BroadcastHashJoin" in plan and "SortMergeJoin" not in plan
    assert "WindowGroupLimit" in plan


def test_first_purchases_prune_before_the_shuffle(spark, sf001):
    assert "WindowGroupLimit" in plan_text(reports.first_purchase_rows(spark, sf001))


def test_core_reports_stay_in_the_jvm(spark, sf001):
    for fn in (reports.new_customers, reports.selling_days, reports.top_sellers_monthly,
               reports.top_sellers_quarterly, reports.top_sellers_yearly):
        plan = plan_text(fn(spark, sf001))
        assert "EvalPython" not in plan and "ArrowEvalPython" not in plan


def test_scans_read_only_needed_columns(spark, sf001):
    plan = reports.selling_days(spark, sf001)._jdf.queryExecution().executedPlan().toString()
    assert "seller_name" not in plan.split("ReadSchema")[1].split("\n")[0]
