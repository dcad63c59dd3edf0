"""Distributor analytics: revenue by period, growth, weekday profile,
returns, idle streaks and a roll-up across grains."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window, functions as F

from distrilytics.functions.periods import grouped_by_period, month_index_of_label, month_label, period_start, year_label
from distrilytics.operators.distinct_counts import group_with_distinct
from distrilytics.operators.enrich import attach_distributor
from distrilytics.plans.oracle import LOOKUP_CTE
from distrilytics.plans.reports import _inputs
from distrilytics.session import reliable_checkpoint
from distrilytics.sources import tables

_SALE_COLS = ["distributor_code", "customer_id", "seller_name", "sale_date", "quantity", "amount"]


def _joined(spark, base_dir) -> DataFrame:
    sales, lookup = _inputs(spark, base_dir)
    return attach_distributor(sales.select(*_SALE_COLS), lookup)


def distributor_monthly_revenue(spark: SparkSession, base_dir: str) -> DataFrame:
    """Exact revenue, joined rows and distinct customers per name and month."""
    return grouped_by_period(_joined(spark, base_dir), ["distributor_name"], "month", [],
                             [F.sum("amount").alias("revenue"), F.count(F.lit(1)).alias("sale_rows"),
                              F.count_distinct("customer_id").alias("customers")])


DISTRIBUTOR_MONTHLY_REVENUE_SQL = "WITH" + LOOKUP_CTE + """
SELECT distributor_name, strftime(sale_date, '%Y-%m') AS year_month, sum(amount) AS revenue,
       count(*) AS sale_rows, count(DISTINCT customer_id) AS customers
FROM joined GROUP BY ALL"""


def distributor_revenue_growth(spark: SparkSession, base_dir: str) -> DataFrame:
    """Monthly revenue per distributor name against the calendar month just
    before: the change and the change ratio."""
    monthly = (grouped_by_period(_joined(spark, base_dir).where(F.col("sale_date").isNotNull()),
                                 ["distributor_name"], "month", [], [F.sum("amount").alias("revenue")])
               .withColumn("_m", month_index_of_label("year_month")))
    history = Window.partitionBy("distributor_name").orderBy("_m")
    prev = F.when(F.lag("_m").over(history) == F.col("_m") - 1, F.lag("revenue").over(history))
    out = monthly.withColumn("prev_revenue", prev)
    change = F.col("revenue") - F.col("prev_revenue")
    ratio = F.when(F.col("prev_revenue") != 0, change.cast("double") / F.col("prev_revenue").cast("double"))
    return out.select("distributor_name", "year_month", "revenue", "prev_revenue",
                      change.alias("change"), ratio.alias("change_ratio"))


DISTRIBUTOR_REVENUE_GROWTH_SQL = "WITH" + LOOKUP_CTE + """,
t AS (SELECT distributor_name, strftime(sale_date, '%Y-%m') AS year_month, sum(amount) AS revenue,
             year(sale_date) * 12 + month(sale_date) AS m
      FROM joined WHERE sale_date IS NOT NULL GROUP BY ALL)
SELECT a.distributor_name, a.year_month, a.revenue, b.revenue AS prev_revenue, a.revenue - b.revenue AS change,
       CASE WHEN b.revenue <> 0 THEN CAST(a.revenue - b.revenue AS DOUBLE) / CAST(b.revenue AS DOUBLE) END
         AS change_ratio
FROM t a LEFT JOIN t b ON a.distributor_name IS NOT DISTINCT FROM b.distributor_name AND b.m = a.m - 1"""


def distributor_year_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    """Yearly revenue, units, customers, sellers and selling days per name."""
    dated = _joined(spark, base_dir).where(F.col("sale_date").isNotNull()).withColumn("_year", period_start("year", "sale_date"))
    found = group_with_distinct(
        dated, ["distributor_name", "_year"], [F.sum("amount").alias("revenue"), F.sum("quantity").alias("units")],
        {"customers": "customer_id", "sellers": "seller_name", "selling_days": "sale_date"})
    return found.select("distributor_name", year_label("_year").alias("sale_year"), "revenue", "units", "customers", "sellers",
                        "selling_days")


DISTRIBUTOR_YEAR_SUMMARY_SQL = "WITH" + LOOKUP_CTE + """
SELECT distributor_name, strftime(sale_date, '%Y') AS sale_year, sum(amount) AS revenue, sum(quantity) AS units,
       count(DISTINCT customer_id) AS customers, count(DISTINCT seller_name) AS sellers,
       count(DISTINCT sale_date) AS selling_days
FROM joined WHERE sale_date IS NOT NULL GROUP BY ALL"""


def weekday_sales_profile(spark: SparkSession, base_dir: str) -> DataFrame:
    """Revenue, rows and selling days per name and weekday (1 = Monday)."""
    return (_joined(spark, base_dir).where(F.col("sale_date").isNotNull())
            .groupBy("distributor_name", (F.weekday("sale_date") + 1).alias("weekday"))
            .agg(F.sum("amount").alias("revenue"), F.count(F.lit(1)).alias("sale_rows"),
                 F.count_distinct("sale_date").alias("selling_days")))


WEEKDAY_SALES_PROFILE_SQL = "WITH" + LOOKUP_CTE + """
SELECT distributor_name, CAST(isodow(sale_date) AS INTEGER) AS weekday, sum(amount) AS revenue,
       count(*) AS sale_rows, count(DISTINCT sale_date) AS selling_days
FROM joined WHERE sale_date IS NOT NULL GROUP BY ALL"""


def return_rate_by_distributor(spark: SparkSession, base_dir: str) -> DataFrame:
    """Share of joined rows and amount that are returns (amount below zero)
    per distributor name and year."""
    ret = F.col("amount") < 0
    out = grouped_by_period(_joined(spark, base_dir), ["distributor_name"], "year", [],
                            [F.count(F.lit(1)).alias("sale_rows"), F.count_if(ret).alias("return_rows"),
                             F.sum(F.when(ret, F.col("amount"))).alias("returned_amount")])
    return out.withColumn("return_share", (F.col("return_rows") / F.col("sale_rows")).cast("double"))


RETURN_RATE_BY_DISTRIBUTOR_SQL = "WITH" + LOOKUP_CTE + """
SELECT distributor_name, strftime(sale_date, '%Y') AS sale_year, count(*) AS sale_rows,
       count(*) FILTER (WHERE amount < 0) AS return_rows, sum(amount) FILTER (WHERE amount < 0) AS returned_amount,
       CAST(count(*) FILTER (WHERE amount < 0) AS DOUBLE) / count(*) AS return_share
FROM joined GROUP BY ALL"""


def monthly_rollup_by_grain(spark: SparkSession, base_dir: str) -> DataFrame:
    """Revenue per distributor name by month, quarter, year and overall in
    one result, with a ``grain`` column.

    Sales are summed per name and month first; the roll-up then works on
    those totals with grouping sets, so the sales are aggregated once."""
    monthly = grouped_by_period(_joined(spark, base_dir), ["distributor_name"], "month", [],
                                [F.sum("amount").alias("revenue")])
    month = F.substring("year_month", 6, 2).cast("int")
    monthly = monthly.withColumns({"sale_year": F.substring("year_month", 1, 4),
                                   "sale_quarter": ((month + 2) / 3).cast("int")})
    rolled = (monthly.rollup("distributor_name", "sale_year", "sale_quarter", "year_month")
              .agg(F.sum("revenue").cast("decimal(28,2)").alias("revenue"), F.grouping_id().alias("_level")))
    grain = (F.when(F.col("_level") == 0, "month").when(F.col("_level") == 1, "quarter")
             .when(F.col("_level") == 3, "year").when(F.col("_level") == 7, "all"))
    out = rolled.withColumn("grain", grain).where(F.col("grain").isNotNull())
    return out.select(
        "grain", "distributor_name",
        F.when(F.col("grain") == "month", F.col("year_month")).alias("year_month"),
        F.when(F.col("grain").isin("quarter", "year"), F.col("sale_year")).alias("sale_year"),
        F.when(F.col("grain") == "quarter", F.col("sale_quarter")).alias("sale_quarter"),
        "revenue")


MONTHLY_ROLLUP_BY_GRAIN_SQL = "WITH" + LOOKUP_CTE + """
SELECT 'month' AS grain, distributor_name, strftime(sale_date, '%Y-%m') AS year_month, NULL::VARCHAR AS sale_year,
       NULL::INTEGER AS sale_quarter, sum(amount) AS revenue FROM joined GROUP BY ALL
UNION ALL
SELECT 'quarter', distributor_name, NULL, strftime(sale_date, '%Y'), CAST(quarter(sale_date) AS INTEGER), sum(amount)
FROM joined GROUP BY ALL
UNION ALL
SELECT 'year', distributor_name, NULL, strftime(sale_date, '%Y'), NULL, sum(amount) FROM joined GROUP BY ALL
UNION ALL
SELECT 'all', distributor_name, NULL, NULL, NULL, sum(amount) FROM joined GROUP BY ALL"""


def idle_day_streaks(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per distributor code and month with sales: the longest run of
    consecutive days without a sale and the number of idle days, over the
    calendar days of the month. No join.

    Works on distinct (code, day) pairs, at most 31 per code and month."""
    days = (tables.sales(spark, base_dir).where(F.col("sale_date").isNotNull())
            .select("distributor_code", "sale_date").distinct()
            .withColumn("year_month", month_label("sale_date")))
    w = Window.partitionBy("distributor_code", "year_month").orderBy("sale_date")
    gaps = days.withColumn("_gap", F.datediff("sale_date", F.lag("sale_date").over(w)) - 1)
    per_month = gaps.groupBy("distributor_code", "year_month").agg(
        F.max("_gap").alias("_inner"), F.min("sale_date").alias("_first"),
        F.max("sale_date").alias("_last"), F.count(F.lit(1)).alias("_days"))
    length = F.dayofmonth(F.last_day("_first"))
    longest = F.greatest(F.coalesce(F.col("_inner"), F.lit(0)), F.dayofmonth("_first") - 1,
                         length - F.dayofmonth("_last"))
    return per_month.select("distributor_code", "year_month", longest.cast("int").alias("longest_idle_run"),
                            (length - F.col("_days")).cast("int").alias("idle_days"))


IDLE_DAY_STREAKS_SQL = """
WITH d AS (SELECT DISTINCT distributor_code, sale_date, strftime(sale_date, '%Y-%m') AS year_month
           FROM sale_facts WHERE sale_date IS NOT NULL),
g AS (SELECT *, sale_date - lag(sale_date) OVER (PARTITION BY distributor_code, year_month ORDER BY sale_date) - 1
                  AS gap FROM d)
SELECT distributor_code, year_month,
       CAST(greatest(coalesce(max(gap), 0), day(min(sale_date)) - 1,
                     day(last_day(min(sale_date))) - day(max(sale_date))) AS INTEGER) AS longest_idle_run,
       CAST(day(last_day(min(sale_date))) - count(*) AS INTEGER) AS idle_days
FROM g GROUP BY ALL"""


def distributor_customer_overlap(spark: SparkSession, base_dir: str) -> DataFrame:
    """Customers that every two distributor names share, and their share of
    the customers of either.

    A customer is reduced to the sorted list of its names, and customers with
    the same list are counted together, so pairs are made once per different
    list and the sales are never joined with themselves."""
    sales, lookup = _inputs(spark, base_dir)
    named = attach_distributor(sales.select("distributor_code", "customer_id").where("customer_id is not null").distinct(), lookup)
    lists = (named.where("distributor_name is not null").groupBy("customer_id")
             .agg(F.array_sort(F.collect_set("distributor_name")).alias("names")))
    lists = reliable_checkpoint(lists.groupBy("names").agg(F.count(F.lit(1)).alias("customers")))
    totals = lists.select(F.explode("names").alias("name"), "customers").groupBy("name").agg(F.sum("customers").alias("total"))
    pairs = (lists.select("names", "customers", F.posexplode("names").alias("at", "name_a"))
             .select("name_a", F.explode(F.slice("names", F.col("at") + 2, F.size("names"))).alias("name_b"), "customers")
             .groupBy("name_a", "name_b").agg(F.sum("customers").alias("shared_customers")))
    a = totals.select(F.col("name").alias("name_a"), F.col("total").alias("customers_a"))
    b = totals.select(F.col("name").alias("name_b"), F.col("total").alias("customers_b"))
    either = F.col("customers_a") + F.col("customers_b") - F.col("shared_customers")
    return pairs.join(a, "name_a").join(b, "name_b").select(
        "name_a", "name_b", "shared_customers", "customers_a", "customers_b", (F.col("shared_customers") / either).alias("overlap"))


DISTRIBUTOR_CUSTOMER_OVERLAP_SQL = "WITH" + LOOKUP_CTE + """,
j AS (SELECT DISTINCT customer_id, distributor_name AS n FROM joined WHERE customer_id IS NOT NULL AND distributor_name IS NOT NULL),
t AS (SELECT n, count(*) AS k FROM j GROUP BY n),
p AS (SELECT a.n AS name_a, b.n AS name_b, count(*) AS shared_customers
      FROM j a JOIN j b ON a.customer_id = b.customer_id AND a.n < b.n GROUP BY 1, 2)
SELECT name_a, name_b, shared_customers, ta.k AS customers_a, tb.k AS customers_b,
       shared_customers / CAST(ta.k + tb.k - shared_customers AS DOUBLE) AS overlap
FROM p JOIN t ta ON ta.n = name_a JOIN t tb ON tb.n = name_b"""


def revenue_bridge_yearly(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each distributor name's revenue from one year to the next, explained by
    customers won, lost, buying more and buying less.

    A customer's yearly total counts twice, as its own year's and as the one
    before the next, so both meet in one grouping and no join is needed."""
    total = F.coalesce(F.sum("amount"), F.lit(0)).cast("decimal(28,2)")
    yearly = (_joined(spark, base_dir).where("sale_date is not null")
              .groupBy("distributor_name", "customer_id", period_start("year", "sale_date").alias("year")).agg(total.alias("total")))
    none = F.lit(None).cast("decimal(28,2)")
    own = F.struct("year", F.col("total").alias("now"), none.alias("before"))
    next_year = F.struct(F.add_months("year", 12).alias("year"), none.alias("now"), F.col("total").alias("before"))
    pairs = (yearly.select("distributor_name", "customer_id", F.inline(F.array(own, next_year)))
             .groupBy("distributor_name", "customer_id", "year").agg(F.max("now").alias("now"), F.max("before").alias("before")))
    change = F.col("now") - F.col("before")

    def part(value, when=None):
        return F.coalesce(F.sum(value if when is None else F.when(when, value)), F.lit(0)).cast("decimal(28,2)")

    bridge = reliable_checkpoint(pairs.groupBy("distributor_name", "year").agg(
        part(F.col("before")).alias("prev_revenue"), part(F.col("now"), F.col("before").isNull()).alias("won"),
        part(-F.col("before"), F.col("now").isNull()).alias("lost"), part(change, change > 0).alias("more"),
        part(change, change < 0).alias("less"), part(F.col("now")).alias("revenue"), F.count("now").alias("buyers")))
    latest = bridge.where("buyers > 0").agg(F.max("year")).first()[0]
    return bridge.where(F.col("year") <= F.lit(latest)).select(
        "distributor_name", year_label("year").alias("sale_year"), "prev_revenue", "won", "lost", "more", "less", "revenue")


REVENUE_BRIDGE_YEARLY_SQL = "WITH" + LOOKUP_CTE + """,
t AS (SELECT distributor_name AS d, customer_id AS c, year(sale_date) AS y, coalesce(sum(amount), 0) AS total
      FROM joined WHERE sale_date IS NOT NULL GROUP BY ALL),
p AS (SELECT coalesce(a.d, b.d) AS d, coalesce(a.y, b.y + 1) AS y, a.total AS now, b.total AS before
      FROM t a FULL JOIN t b ON a.d IS NOT DISTINCT FROM b.d AND a.c IS NOT DISTINCT FROM b.c AND a.y = b.y + 1)
SELECT d AS distributor_name, printf('%04d', y) AS sale_year, coalesce(sum(before), 0) AS prev_revenue,
       coalesce(sum(now) FILTER (WHERE before IS NULL), 0) AS won, coalesce(-sum(before) FILTER (WHERE now IS NULL), 0) AS lost,
       coalesce(sum(now - before) FILTER (WHERE now > before), 0) AS more,
       coalesce(sum(now - before) FILTER (WHERE now < before), 0) AS less, coalesce(sum(now), 0) AS revenue
FROM p WHERE y <= (SELECT max(y) FROM t) GROUP BY ALL"""
