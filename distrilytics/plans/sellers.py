"""Seller analytics: shares, rank movements, year-over-year and activity.

Sellers have only a name, compared exactly; every query groups by
distributor name, as the rankings do.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window, functions as F

from distrilytics.functions.periods import grouped_by_period, month_index_of_label, month_label, period_start
from distrilytics.operators import ranking
from distrilytics.operators.enrich import attach_distributor
from distrilytics.plans.oracle import LOOKUP_CTE
from distrilytics.plans.reports import _inputs
from distrilytics.schemas import TOTAL


def _joined(spark, base_dir, dated=True, with_seller=False):
    sales, lookup = _inputs(spark, base_dir)
    joined = attach_distributor(sales.select("distributor_code", "sale_date", "seller_name", "amount"), lookup)
    if dated:
        joined = joined.where(F.col("sale_date").isNotNull())
    if with_seller:
        joined = joined.where(F.col("seller_name").isNotNull())
    return joined


def seller_share_of_distributor(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each seller's exact amount and share of its distributor name's month."""
    totals = grouped_by_period(_joined(spark, base_dir), ["distributor_name"], "month", ["seller_name"],
                               [F.sum("amount").alias("seller_amount")])
    month = Window.partitionBy("distributor_name", "year_month")
    out = totals.withColumn("month_amount", F.sum("seller_amount").over(month).cast(TOTAL))
    share = F.when(F.col("month_amount") != 0,
                   (F.col("seller_amount").cast("double") / F.col("month_amount").cast("double")))
    return out.withColumn("share", share)


SELLER_SHARE_OF_DISTRIBUTOR_SQL = "WITH" + LOOKUP_CTE + """,
t AS (SELECT distributor_name, strftime(sale_date, '%Y-%m') AS year_month, seller_name, sum(amount) AS seller_amount
      FROM joined WHERE sale_date IS NOT NULL GROUP BY ALL),
m AS (SELECT *, sum(seller_amount) OVER (PARTITION BY distributor_name, year_month) AS month_amount FROM t)
SELECT *, CASE WHEN month_amount <> 0 THEN CAST(seller_amount AS DOUBLE) / CAST(month_amount AS DOUBLE) END AS share
FROM m"""


def seller_rank_changes(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each seller's monthly position at its distributor name and the move
    since the calendar month just before."""
    totals = grouped_by_period(_joined(spark, base_dir, with_seller=True), ["distributor_name"], "month",
                               ["seller_name"], [F.sum("amount").alias("total_amount")])
    pos = Window.partitionBy("distributor_name", "year_month").orderBy(*ranking.by_total_then_member())
    ranked = (totals.withColumn("seller_position", F.row_number().over(pos))
              .withColumn("_m", month_index_of_label("year_month")))
    history = Window.partitionBy("distributor_name", "seller_name").orderBy("_m")
    prev = F.when(F.lag("_m").over(history) == F.col("_m") - 1, F.lag("seller_position").over(history))
    return (ranked.withColumn("prev_position", prev.cast("int"))
            .select("distributor_name", "year_month", "seller_name",
                    F.col("seller_position").cast("int").alias("seller_position"), "prev_position",
                    (F.col("prev_position") - F.col("seller_position")).cast("int").alias("moved")))


SELLER_RANK_CHANGES_SQL = "WITH" + LOOKUP_CTE + """,
t AS (SELECT distributor_name, strftime(sale_date, '%Y-%m') AS year_month, seller_name, sum(amount) AS total,
             year(sale_date) * 12 + month(sale_date) AS m
      FROM joined WHERE sale_date IS NOT NULL AND seller_name IS NOT NULL GROUP BY ALL),
r AS (SELECT *, CAST(row_number() OVER (PARTITION BY distributor_name, year_month
                                         ORDER BY total DESC NULLS LAST, seller_name ASC NULLS LAST) AS INTEGER) AS pos
      FROM t)
SELECT a.distributor_name, a.year_month, a.seller_name, a.pos AS seller_position, b.pos AS prev_position,
       b.pos - a.pos AS moved
FROM r a LEFT JOIN r b ON a.distributor_name IS NOT DISTINCT FROM b.distributor_name
                      AND a.seller_name = b.seller_name AND b.m = a.m - 1"""


def seller_year_over_year(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each seller's yearly total at a distributor name against the year before."""
    totals = grouped_by_period(_joined(spark, base_dir, with_seller=True), ["distributor_name"], "year",
                               ["seller_name"], [F.sum("amount").alias("total")])
    history = Window.partitionBy("distributor_name", "seller_name").orderBy("_y")
    out = totals.withColumn("_y", F.col("sale_year").cast("int"))
    prev = F.when(F.lag("_y").over(history) == F.col("_y") - 1, F.lag("total").over(history))
    out = out.withColumn("prev_total", prev)
    growth = F.when(F.col("prev_total") != 0,
                    F.col("total").cast("double") / F.col("prev_total").cast("double") - 1)
    return out.select("distributor_name", "sale_year", "seller_name", "total", "prev_total",
                      growth.alias("growth"))


SELLER_YEAR_OVER_YEAR_SQL = "WITH" + LOOKUP_CTE + """,
t AS (SELECT distributor_name, strftime(sale_date, '%Y') AS sale_year, seller_name, sum(amount) AS total
      FROM joined WHERE sale_date IS NOT NULL AND seller_name IS NOT NULL GROUP BY ALL)
SELECT a.distributor_name, a.sale_year, a.seller_name, a.total, b.total AS prev_total,
       CASE WHEN b.total <> 0 THEN CAST(a.total AS DOUBLE) / CAST(b.total AS DOUBLE) - 1 END AS growth
FROM t a LEFT JOIN t b ON a.distributor_name IS NOT DISTINCT FROM b.distributor_name
                      AND a.seller_name = b.seller_name AND CAST(b.sale_year AS INT) = CAST(a.sale_year AS INT) - 1"""


def seller_activity_span(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per seller and distributor name: active months, first and last month
    and exact revenue."""
    joined = _joined(spark, base_dir, with_seller=True).withColumn("_m", period_start("month", "sale_date"))
    spans = joined.groupBy("distributor_name", "seller_name").agg(
        F.count_distinct("_m").alias("active_months"), F.min("_m").alias("_first"),
        F.max("_m").alias("_last"), F.sum("amount").alias("revenue"))
    return spans.select("distributor_name", "seller_name", "active_months",
                        month_label("_first").alias("first_month"), month_label("_last").alias("last_month"),
                        "revenue")


SELLER_ACTIVITY_SPAN_SQL = "WITH" + LOOKUP_CTE + """
SELECT distributor_name, seller_name, count(DISTINCT strftime(sale_date, '%Y-%m')) AS active_months,
       min(strftime(sale_date, '%Y-%m')) AS first_month, max(strftime(sale_date, '%Y-%m')) AS last_month,
       sum(amount) AS revenue
FROM joined WHERE sale_date IS NOT NULL AND seller_name IS NOT NULL GROUP BY ALL"""
