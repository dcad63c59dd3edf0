"""Estimates that trade exactness for memory or time: distinct counts,
quantiles, frequent customers and sample-based revenue."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from distrilytics.functions.periods import grouped_by_period
from distrilytics.operators.enrich import attach_distributor
from distrilytics.operators.sketches import frequent_items
from distrilytics.plans.reports import _inputs
from distrilytics.sources import tables


def _joined(spark, base_dir, *columns):
    sales, lookup = _inputs(spark, base_dir)
    return attach_distributor(sales.select("distributor_code", *columns), lookup)


def approx_distinct_customers(spark: SparkSession, base_dir: str, rsd: float = 0.01) -> DataFrame:
    """Distinct customers per distributor name and month by HyperLogLog++
    (relative standard deviation ``rsd``); sketches merge map-side."""
    joined = _joined(spark, base_dir, "customer_id", "sale_date")
    return grouped_by_period(joined, ["distributor_name"], "month", [],
                             [F.approx_count_distinct("customer_id", rsd).cast("double").alias("customers_estimate")])


def approx_amount_quantiles(spark: SparkSession, base_dir: str, accuracy: int = 10_000) -> DataFrame:
    """Median, 90th and 99th percentile amount per distributor name and year
    from a mergeable quantile summary; rank error at most n / ``accuracy``.
    Each estimate is an amount of the group."""
    joined = _joined(spark, base_dir, "sale_date", "amount").where(F.col("amount").isNotNull())
    q = F.percentile_approx("amount", [0.5, 0.9, 0.99], accuracy)
    out = grouped_by_period(joined, ["distributor_name"], "year", [], [F.count(F.lit(1)).alias("n"), q.alias("_q")])
    return out.select("distributor_name", "sale_year", "n",
                      *[F.col("_q")[i].cast("decimal(18,2)").alias(name)
                        for i, name in enumerate(["p50", "p90", "p99"])])


def approx_frequent_customers(spark: SparkSession, base_dir: str, share: float = 0.01,
                              error: float = 0.001) -> DataFrame:
    """Customers holding at least 1% of the sale rows of known customers,
    with estimated row counts, in one bounded-memory pass."""
    sales = tables.sales(spark, base_dir).select("customer_id")
    out = frequent_items(sales, "customer_id", share, error)
    return out.select(F.col("customer_id").cast("int").alias("customer_id"), "est_rows")


def sampled_monthly_revenue(spark: SparkSession, base_dir: str, fraction: float = 0.1,
                            seed: int = 17) -> DataFrame:
    """Monthly revenue per distributor name estimated from a Bernoulli
    sample of sale rows, with its standard error.

    The estimate is the sampled amount divided by ``fraction``
    (Horvitz-Thompson); its variance is estimated by
    (1 - p) / p^2 x sum of sampled amount^2, where a row that duplicate
    distributor rows count twice has twice its amount. Sampling happens in the scan's
    stage, so only the sample is joined and shuffled."""
    sales, lookup = _inputs(spark, base_dir)
    sample = sales.select("distributor_code", "sale_date", "amount").sample(False, fraction, seed)
    joined = (attach_distributor(sample.withColumn("_row", F.monotonically_increasing_id()), lookup)
              .groupBy("_row", "distributor_name", "sale_date")
              .agg(F.sum("amount").alias("amount"), F.count(F.lit(1)).alias("_rows")))
    amount = F.col("amount").cast("double")
    p = float(fraction)
    out = grouped_by_period(joined, ["distributor_name"], "month", [],
                            [F.sum("_rows").alias("sample_rows"), (F.sum(amount) / p).alias("revenue_estimate"),
                             F.sqrt(F.sum(amount * amount) * ((1 - p) / (p * p))).alias("standard_error")])
    return out.withColumn("fraction", F.lit(p))
