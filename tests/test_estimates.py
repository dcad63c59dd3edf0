"""Estimates checked against exact answers: bounds, held-out truth and an
exact round trip at full sampling."""

import math
import os
import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

from distrilytics.operators.sketches import frequent_items
from distrilytics.plans import distributors, estimates, reach
from distrilytics.plans.reports import _inputs
from distrilytics.operators.enrich import attach_distributor
from distrilytics.functions.periods import month_label, year_label
from distrilytics.sources import tables
from tests.conftest import data_root, duck_over


def test_frequent_items_bounds_on_skewed_input(spark):
    rng = random.Random(3)
    values = [1] * 3000 + [2] * 700 + [3] * 480 + [rng.randrange(10, 100000) for _ in range(60000)]
    rng.shuffle(values)
    df = spark.createDataFrame([(v,) for v in values] + [(None,)] * 50, "c int").repartition(7)
    n = len(values)
    counts = Counter(values)
    got = {r.c: r.est_rows for r in frequent_items(df, "c", 0.01, 0.001).collect()}
    assert {v for v, k in counts.items() if k >= 0.01 * n} <= set(got)
    for v, est in got.items():
        assert counts[v] >= 0.005 * n and abs(est - counts[v]) <= 0.001 * n


def test_frequent_customers_on_the_sale_table(spark, sf01):
    sales = tables.sales(spark, sf01)
    n = sales.where(F.col("customer_id").isNotNull()).count()
    exact = {r.customer_id: r["count"] for r in sales.where(F.col("customer_id").isNotNull())
             .groupBy("customer_id").count().where(F.col("count") >= 0.005 * n).collect()}
    got = {r.customer_id: r.est_rows for r in estimates.approx_frequent_customers(spark, sf01).collect()}
    assert {c for c, k in exact.items() if k >= 0.01 * n} <= set(got) <= set(exact)
    assert all(abs(got[c] - exact[c]) <= 0.001 * n for c in got)


def test_distinct_customers_within_ten_percent(spark, sf01):
    sales, lookup = _inputs(spark, sf01)
    joined = attach_distributor(sales, lookup)
    exact = {(r[0], r[1]): r[2] for r in joined.groupBy(
        "distributor_name", month_label("sale_date")).agg(F.count_distinct("customer_id")).collect()}
    got = {(r[0], r[1]): r[2] for r in estimates.approx_distinct_customers(spark, sf01).collect()}
    assert got.keys() == exact.keys()
    assert all(abs(got[k] - exact[k]) <= 0.1 * exact[k] for k in got)


def test_quantiles_rank_within_one_percent(spark, sf01):
    sales, lookup = _inputs(spark, sf01)
    joined = attach_distributor(sales, lookup).where(F.col("amount").isNotNull())
    groups = {}
    for r in joined.select("distributor_name", year_label("sale_date").alias("y"), "amount").collect():
        groups.setdefault((r[0], r[1]), []).append(r[2])
    for r in estimates.approx_amount_quantiles(spark, sf01).collect():
        values = sorted(groups[(r.distributor_name, r.sale_year)])
        n = len(values)
        assert r.n == n
        for q, est in ((0.5, r.p50), (0.9, r.p90), (0.99, r.p99)):
            target = math.ceil(q * n)
            lo = values.index(est) + 1
            hi = n - values[::-1].index(est)
            assert est in values and lo - 0.01 * n <= target <= hi + 0.01 * n


@pytest.mark.parametrize("fraction", [1.0])
def test_full_sample_is_exact(spark, sf001, fraction):
    est = estimates.sampled_monthly_revenue(spark, sf001, fraction=fraction)
    exact = distributors.distributor_monthly_revenue(spark, sf001)
    got = {(r.distributor_name, r.year_month): (r.revenue_estimate, r.standard_error) for r in est.collect()}
    for r in exact.collect():
        value, err = got[(r.distributor_name, r.year_month)]
        if r.revenue is None:
            assert value is None and err is None
        else:
            assert err == 0.0 and abs(value - float(r.revenue)) < 1e-6


@pytest.mark.parametrize("seed", [1, 2])
def test_sample_estimates_cover_the_truth(spark, sf01, seed):
    """Held-out check against exact revenue. Amounts are heavy-tailed (rare
    values a thousand times too large), so only groups with enough sampled
    rows are held to the normal interval; the grand total always is."""
    est = estimates.sampled_monthly_revenue(spark, sf01, fraction=0.2, seed=seed).collect()
    exact = {(r.distributor_name, r.year_month): float(r.revenue or 0) for r in
             distributors.distributor_monthly_revenue(spark, sf01).collect()}
    total = sum(e.revenue_estimate or 0 for e in est)
    total_se = math.sqrt(sum((e.standard_error or 0) ** 2 for e in est))
    assert abs(total - sum(exact.values())) <= 4 * total_se
    big = [e for e in est if e.sample_rows >= 10 and e.revenue_estimate is not None]
    inside = [abs(e.revenue_estimate - exact[(e.distributor_name, e.year_month)]) <= 3 * e.standard_error
              for e in big]
    assert len(big) > 100 and sum(inside) >= 0.85 * len(big)


@pytest.mark.parametrize("table_size", ["sf0.001", "sf0.01"])
def test_reach_is_near_the_exact_counts(spark, scratch, table_size):
    folder = os.path.join(data_root(), table_size)
    path = os.path.join(scratch, "reach", table_size)
    got = {(r.distributor_name, r.period): r for r in reach.customer_reach_any_period(spark, folder, path).collect()}
    exact = {(n, p): (k, kept) for n, p, k, kept in duck_over(folder).execute(reach.EXACT_CUSTOMER_REACH_SQL).fetchall()}
    assert set(got) == set(exact)
    for key, (customers, kept) in exact.items():
        earlier = exact.get((key[0], f"{int(key[1][:4]) - 1}{key[1][4:]}"), (0, 0))[0]
        assert abs(got[key].customers_estimate - customers) <= 0.1 * customers
        assert abs(got[key].kept_estimate - kept) <= 0.1 * (customers + earlier - kept) and (earlier or got[key].kept_estimate == 0)
    summaries = spark.read.schema(reach.SUMMARY).parquet(path)
    year = {r.distributor_name: r.customers_estimate for r in reach.customers_between(summaries, "2021-01", "2021-12").collect()}
    assert year == {name: r.customers_estimate for (name, period), r in got.items() if period == "2021"}
