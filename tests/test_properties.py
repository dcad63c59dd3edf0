"""Laws the reports must obey whatever the data."""

from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from distrilytics.plans import reports
from tests.compare import normalise


def test_each_new_customer_row_has_exactly_one_month(spark, sf01):
    wide = reports.new_customers_by_month(spark, sf01)
    months = wide.columns[2:]
    ones = sum((F.coalesce(F.col(f"`{m}`"), F.lit(0)) for m in months), F.lit(0))
    assert wide.where(ones != 1).count() == 0


def test_days_with_and_without_sales_add_up(spark, sf01):
    days = reports.selling_days(spark, sf01)
    assert days.where(F.col("days_with_sales") + F.col("days_without_sales") != F.col("days_total")).count() == 0
    assert days.where(F.col("days_total") != 30).count() == 0


def _key(total, seller):
    # ranking order: larger total first, NULL totals last, then seller name, NULL last
    return (total is None, -(total if total is not None else Decimal(0)), seller is None, seller or "")


@pytest.mark.parametrize("grain,fn", [("month", reports.top_sellers_monthly),
                                      ("year", reports.top_sellers_yearly)])
def test_rankings_keep_the_best_ten(spark, sf01, grain, fn):
    sales, lookup = reports._inputs(spark, sf01)
    period = "year_month" if grain == "month" else "sale_year"
    groups = {}
    for r in reports.seller_totals(sales, lookup, grain).collect():
        groups.setdefault((r.distributor_name, r[period]), []).append((r.total_amount, r.seller_name))
    kept = {}
    for r in fn(spark, sf01).collect():
        kept.setdefault((r.distributor_name, r[period]), []).append((r.total_amount, r.seller_name))
    assert kept.keys() == groups.keys()
    for g, members in groups.items():
        ordered = sorted(members, key=lambda m: _key(*m))
        assert sorted(kept[g], key=lambda m: _key(*m)) == ordered[:10]


def test_results_do_not_depend_on_partitioning(spark, sf01):
    sales, lookup = reports._inputs(spark, sf01)
    shuffled = sales.repartition(13, F.rand(5))
    for build in (lambda s: reports.build_top_sellers(s, lookup, "quarter"),
                  lambda s: reports.build_selling_days(s, lookup),
                  lambda s: reports.build_new_customers(s, lookup)):
        a = normalise([tuple(r) for r in build(sales).collect()])
        b = normalise([tuple(r) for r in build(shuffled).collect()])
        assert a == b
