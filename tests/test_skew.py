"""A table where one customer and one code each hold a third of the rows:
results stay exact and hot keys are reduced before any shuffle."""

import datetime as dt
import os
import random

import duckdb
import pytest

from distrilytics.plans import reports
from tests.compare import assert_same
from tests.fixtures import write_tables

CODES = [("1", "Hot"), ("2", "Mid"), ("3", "Low"), (" 004 ", "Low")]


@pytest.fixture(scope="module")
def skewed(spark):
    rng = random.Random(11)
    rows = []
    for i in range(30000):
        hot_customer = i % 3 == 0
        code = 1 if i % 3 == 1 else rng.choice([2, 3, 4, 99])
        day = dt.date(2023, 1, 1) + dt.timedelta(days=rng.randrange(730))
        rows.append((day, code, 7 if hot_customer else rng.randrange(1, 3000), f"S{rng.randrange(40):02d}",
                     1, round(rng.uniform(-5, 500), 2)))
    folder = write_tables(spark, rows, CODES)
    con = duckdb.connect()
    for t in ("sale_facts", "distributors"):
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM '{os.path.join(folder, t + '.parquet')}/*.parquet'")
    return folder, con


@pytest.mark.parametrize("name", ["new_customers", "selling_days", "top_sellers_monthly", "top_sellers_yearly",
                                  "first_purchase_rows", "seller_period_totals"])
def test_skewed_results_match_oracle(spark, skewed, name):
    folder, con = skewed
    assert_same(getattr(reports, name)(spark, folder), con, getattr(reports, name.upper() + "_SQL"))


def test_first_purchases_aggregate_before_the_shuffle(spark, skewed):
    folder, _ = skewed
    plan = reports.new_customers(spark, folder)._jdf.queryExecution().executedPlan().toString()
    first_shuffle = plan.rfind("Exchange hashpartitioning")
    assert first_shuffle > 0 and "partial_min" in plan[first_shuffle:]
