"""Distinct and kept customers of any period, from small stored summaries.

Each distributor name and month is summarised by a theta sketch of its
customers, of bounded size whatever the number of sales. Sketches of any months
can be united, and two periods intersected, so a question about a period reads
the summaries alone. With the default size, an estimate is off by about 1.6
percent of the customers in either period (one standard deviation); small
numbers are exact.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from distrilytics.operators.enrich import attach_distributor
from distrilytics.plans.loading import run_folder
from distrilytics.plans.oracle import LOOKUP_CTE
from distrilytics.plans.reports import _inputs

SUMMARY = "distributor_name string, month date, customers binary"


def store_summaries(sales: DataFrame, lookup, path: str) -> DataFrame:
    """Write one summary per distributor name and month to ``path``; repeated
    sales change nothing. Returns the stored summaries."""
    known = sales.select("distributor_code", "customer_id", "sale_date").where("sale_date is not null and customer_id is not null")
    attach_distributor(known, lookup).groupBy("distributor_name", F.trunc("sale_date", "month").alias("month")).agg(
        F.theta_sketch_agg("customer_id").alias("customers")).write.mode("overwrite").parquet(path)
    return sales.sparkSession.read.schema(SUMMARY).parquet(path)


def customers_between(summaries: DataFrame, first: str, last: str) -> DataFrame:
    """Estimated distinct customers of each distributor name from month
    ``first`` to month ``last`` ('yyyy-MM', both included)."""
    inside = F.date_format("month", "yyyy-MM").between(first, last)
    return summaries.where(inside).groupBy("distributor_name").agg(
        F.theta_sketch_estimate(F.theta_union_agg("customers")).cast("double").alias("customers_estimate"))


def reach_by_period(summaries: DataFrame) -> DataFrame:
    """Each name's customers per quarter and year, and those it kept from the
    same period a year earlier."""
    label = {"quarter": F.concat(F.date_format("starts", "yyyy"), F.lit("-Q"), F.quarter("starts").cast("string")),
             "year": F.date_format("starts", "yyyy")}
    parts = [summaries.groupBy("distributor_name", F.trunc("month", grain).alias("starts")).agg(F.theta_union_agg("customers").alias("customers"))
             .withColumn("period", text) for grain, text in label.items()]
    now = parts[0].union(parts[1])
    before = now.select(F.col("distributor_name").alias("name"), F.add_months("starts", 12).alias("again"),
                        F.length("period").alias("kind"), F.col("customers").alias("earlier"))
    same = (now["distributor_name"].eqNullSafe(before["name"]) & (now["starts"] == before["again"]) & (F.length(now["period"]) == before["kind"]))
    kept = F.when(F.col("earlier").isNotNull(), F.theta_sketch_estimate(F.theta_intersection("customers", "earlier"))).otherwise(0)
    return now.join(before, same, "left").select(
        "distributor_name", "period", F.theta_sketch_estimate("customers").cast("double").alias("customers_estimate"),
        kept.cast("double").alias("kept_estimate"))


def customer_reach_any_period(spark: SparkSession, base_dir: str, path: str | None = None) -> DataFrame:
    """Store the monthly summaries and answer every quarter and year from them."""
    return reach_by_period(store_summaries(*_inputs(spark, base_dir), path or run_folder(spark, "customer_reach") + "/summaries"))


EXACT_CUSTOMER_REACH_SQL = "WITH" + LOOKUP_CTE + """,
p AS (SELECT DISTINCT distributor_name AS n, customer_id AS c, unnest([year(sale_date) || '-Q' || quarter(sale_date), '' || year(sale_date)]) AS period
      FROM joined WHERE sale_date IS NOT NULL AND customer_id IS NOT NULL),
k AS (SELECT *, (CAST(left(period, 4) AS INTEGER) - 1) || substr(period, 5) AS earlier FROM p)
SELECT k.n AS distributor_name, k.period, count(*) AS customers, count(b.c) AS kept
FROM k LEFT JOIN p b ON b.n IS NOT DISTINCT FROM k.n AND b.c = k.c AND b.period = k.earlier GROUP BY 1, 2"""
"""The exact counts that the estimates stand for."""
