"""Customer analytics: new-customer counts, cohorts, retention, purchase
rhythm and lifetime value.

Per-customer windows always run on pre-aggregated data (distinct dates or
months per customer), so a customer holding a tenth of all sale rows reaches
its task as a few thousand rows at most.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window, functions as F

from distrilytics.functions.periods import grouped_by_period, month_index, month_label, period_start
from distrilytics.operators import cohorts, ranking
from distrilytics.operators.distinct_counts import group_with_distinct
from distrilytics.operators.enrich import attach_distributor
from distrilytics.operators.running import band_sums, rows_in_bands, with_running_sum
from distrilytics.plans.oracle import LOOKUP_CTE
from distrilytics.plans.reports import _inputs, build_new_customers
from distrilytics.schemas import TOTAL
from distrilytics.session import reliable_checkpoint
from distrilytics.sources import tables


def new_customer_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """New customers per distributor name and month (a customer new at two
    names on its first day counts at both; the NULL customer counts once)."""
    long = build_new_customers(*_inputs(spark, base_dir))
    return long.groupBy("distributor_name", "year_month").agg(F.count(F.lit(1)).alias("new_customers"))


NEW_CUSTOMER_COUNTS_SQL = "WITH" + LOOKUP_CTE + """,
dated AS (SELECT distributor_name, customer_id, sale_date,
                 min(sale_date) OVER (PARTITION BY customer_id) AS first_date
          FROM joined WHERE sale_date IS NOT NULL),
nc AS (SELECT DISTINCT distributor_name, customer_id, strftime(sale_date, '%Y-%m') AS year_month
       FROM dated WHERE sale_date = first_date)
SELECT distributor_name, year_month, count(*) AS new_customers FROM nc GROUP BY ALL"""


def customer_cohort_retention(spark: SparkSession, base_dir: str) -> DataFrame:
    """Of the customers who first bought in a month, how many bought in
    each later month (months_after 0 is the cohort itself). No distributor
    join: every dated sale of a known customer counts."""
    sales = tables.sales(spark, base_dir).where(
        F.col("sale_date").isNotNull() & F.col("customer_id").isNotNull())
    active = (sales.select("customer_id", period_start("month", "sale_date").alias("_start")).distinct()
              .select("customer_id", month_index("_start").alias("_m"), month_label("_start").alias("_label")))
    per_customer = Window.partitionBy("customer_id")
    with_cohort = (active.withColumn("_cohort", F.min("_m").over(per_customer))
                   .withColumn("cohort_month", F.min_by("_label", "_m").over(per_customer))
                   .withColumn("months_after", (F.col("_m") - F.col("_cohort")).cast("int")))
    counts = with_cohort.groupBy("cohort_month", "months_after").agg(
        F.count(F.lit(1)).alias("active_customers"))
    size = F.max(F.when(F.col("months_after") == 0, F.col("active_customers"))).over(
        Window.partitionBy("cohort_month"))
    return counts.withColumn("cohort_size", size)


CUSTOMER_COHORT_RETENTION_SQL = """
WITH a AS (SELECT DISTINCT customer_id, year(sale_date) * 12 + month(sale_date) AS m
           FROM sale_facts WHERE sale_date IS NOT NULL AND customer_id IS NOT NULL),
c AS (SELECT customer_id, m, min(m) OVER (PARTITION BY customer_id) AS cohort FROM a),
g AS (SELECT cohort, CAST(m - cohort AS INTEGER) AS months_after, count(*) AS active_customers
      FROM c GROUP BY ALL)
SELECT printf('%04d-%02d', (cohort - 1) // 12, (cohort - 1) % 12 + 1) AS cohort_month, months_after,
       active_customers,
       max(CASE WHEN months_after = 0 THEN active_customers END) OVER (PARTITION BY cohort) AS cohort_size
FROM g"""


def customer_purchase_gaps(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per known customer: purchase days, first and last date, and the
    largest and mean gap in days between successive purchase dates."""
    days = (tables.sales(spark, base_dir)
            .where(F.col("customer_id").isNotNull() & F.col("sale_date").isNotNull())
            .select("customer_id", "sale_date").distinct())
    w = Window.partitionBy("customer_id").orderBy("sale_date")
    gaps = days.withColumn("_gap", F.datediff("sale_date", F.lag("sale_date").over(w)))
    return gaps.groupBy("customer_id").agg(
        F.count(F.lit(1)).alias("purchase_days"), F.min("sale_date").alias("first_date"),
        F.max("sale_date").alias("last_date"), F.max("_gap").cast("int").alias("max_gap"),
        F.avg("_gap").cast("double").alias("mean_gap"))


CUSTOMER_PURCHASE_GAPS_SQL = """
WITH d AS (SELECT DISTINCT customer_id, sale_date FROM sale_facts
           WHERE customer_id IS NOT NULL AND sale_date IS NOT NULL),
g AS (SELECT *, sale_date - lag(sale_date) OVER (PARTITION BY customer_id ORDER BY sale_date) AS gap FROM d)
SELECT customer_id, count(*) AS purchase_days, min(sale_date) AS first_date, max(sale_date) AS last_date,
       CAST(max(gap) AS INTEGER) AS max_gap, CAST(avg(gap) AS DOUBLE) AS mean_gap
FROM g GROUP BY customer_id"""


def customer_lifetime_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per customer with a joined sale: first and last purchase, purchase
    days, distinct distributor names and exact total spend."""
    sales, lookup = _inputs(spark, base_dir)
    joined = attach_distributor(sales.select("distributor_code", "customer_id", "sale_date", "amount"), lookup)
    return group_with_distinct(
        joined, ["customer_id"],
        [F.min("sale_date").alias("first_date"), F.max("sale_date").alias("last_date"), F.sum("amount").alias("total_amount")],
        {"purchase_days": "sale_date", "distributors": "distributor_name"},
    ).select("customer_id", "first_date", "last_date", "purchase_days", "distributors", "total_amount")


CUSTOMER_LIFETIME_SUMMARY_SQL = "WITH" + LOOKUP_CTE + """
SELECT customer_id, min(sale_date) AS first_date, max(sale_date) AS last_date,
       count(DISTINCT sale_date) AS purchase_days, count(DISTINCT distributor_name) AS distributors,
       sum(amount) AS total_amount
FROM joined GROUP BY customer_id"""


def returning_customer_share(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per distributor name and month: buying customers, and how many had a
    joined purchase anywhere before the month began (returning) or not (new).

    A purchase before the month began is a purchase in an earlier month, so
    the earliest month over the customer's (name, month) rows decides it: a
    window over at most names x months rows per customer, with no join."""
    sales, lookup = _inputs(spark, base_dir)
    joined = (attach_distributor(sales.select("distributor_code", "customer_id", "sale_date"), lookup)
              .where(F.col("sale_date").isNotNull() & F.col("customer_id").isNotNull()))
    buyers = joined.select("distributor_name", "customer_id",
                           period_start("month", "sale_date").alias("_m")).distinct()
    earliest = F.min("_m").over(Window.partitionBy("customer_id"))
    flagged = buyers.withColumn("_returning", F.col("_m") > earliest)
    counts = flagged.groupBy("distributor_name", "_m").agg(
        F.count(F.lit(1)).alias("buyers"),
        F.count_if(~F.col("_returning")).alias("new_buyers"),
        F.count_if(F.col("_returning")).alias("returning_buyers"))
    return counts.select("distributor_name", month_label("_m").alias("year_month"), "buyers", "new_buyers",
                         "returning_buyers")


RETURNING_CUSTOMER_SHARE_SQL = "WITH" + LOOKUP_CTE + """,
j AS (SELECT * FROM joined WHERE sale_date IS NOT NULL AND customer_id IS NOT NULL),
f AS (SELECT customer_id, min(sale_date) AS first_date FROM j GROUP BY customer_id),
b AS (SELECT DISTINCT distributor_name, customer_id, strftime(sale_date, '%Y-%m') AS year_month FROM j)
SELECT distributor_name, year_month, count(*) AS buyers,
       count(*) FILTER (WHERE f.first_date >= CAST(year_month || '-01' AS DATE)) AS new_buyers,
       count(*) FILTER (WHERE f.first_date < CAST(year_month || '-01' AS DATE)) AS returning_buyers
FROM b JOIN f USING (customer_id) GROUP BY ALL"""


def new_customer_first_month_revenue(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per distributor name and month: the customers new there and the
    revenue they brought in their whole first month at that name.

    One aggregate per (name, customer, month) carries both the month's
    revenue and its earliest date; windows per customer (at most names x
    months rows each) then find the customer's first date and the names
    where it falls, so the sales are read once and nothing is joined."""
    sales, lookup = _inputs(spark, base_dir)
    joined = attach_distributor(sales.select("distributor_code", "customer_id", "sale_date", "amount"), lookup)
    monthly = (joined.where(F.col("sale_date").isNotNull())
               .groupBy("distributor_name", "customer_id", period_start("month", "sale_date").alias("_m"))
               .agg(F.sum("amount").alias("_revenue"), F.min("sale_date").alias("_earliest")))
    first = F.min("_earliest").over(Window.partitionBy("customer_id"))
    first_at_name = F.min("_earliest").over(Window.partitionBy("customer_id", "distributor_name"))
    new = (monthly.withColumns({"_first": first, "_first_at_name": first_at_name})
           .where((F.col("_first_at_name") == F.col("_first")) & (F.col("_m") == F.trunc("_first", "month"))))
    return (new.groupBy("distributor_name", "_m")
            .agg(F.count(F.lit(1)).alias("new_customers"), F.sum("_revenue").cast(TOTAL).alias("revenue"))
            .select("distributor_name", month_label("_m").alias("year_month"), "new_customers", "revenue"))


NEW_CUSTOMER_FIRST_MONTH_REVENUE_SQL = "WITH" + LOOKUP_CTE + """,
dated AS (SELECT distributor_name, customer_id, sale_date,
                 min(sale_date) OVER (PARTITION BY customer_id) AS first_date
          FROM joined WHERE sale_date IS NOT NULL),
nc AS (SELECT DISTINCT distributor_name, customer_id, strftime(sale_date, '%Y-%m') AS year_month
       FROM dated WHERE sale_date = first_date),
m AS (SELECT distributor_name, customer_id, strftime(sale_date, '%Y-%m') AS year_month, sum(amount) AS rev
      FROM joined GROUP BY ALL)
SELECT nc.distributor_name, nc.year_month, count(*) AS new_customers, sum(m.rev) AS revenue
FROM nc JOIN m ON nc.distributor_name IS NOT DISTINCT FROM m.distributor_name
              AND nc.customer_id IS NOT DISTINCT FROM m.customer_id AND nc.year_month = m.year_month
GROUP BY ALL"""


def top_customers_yearly(spark: SparkSession, base_dir: str) -> DataFrame:
    """Top 10 customers by exact spend per distributor name and year."""
    sales, lookup = _inputs(spark, base_dir)
    joined = attach_distributor(sales.select("distributor_code", "customer_id", "sale_date", "amount"), lookup)
    totals = grouped_by_period(joined, ["distributor_name"], "year", ["customer_id"],
                               [F.sum("amount").alias("total_amount")])
    order = ranking.by_total_then_member(member="customer_id")
    return ranking.top_n(totals, ["distributor_name", "sale_year"], order, 10).select(
        "distributor_name", "sale_year", "customer_id", "total_amount")


TOP_CUSTOMERS_YEARLY_SQL = "WITH" + LOOKUP_CTE + """,
t AS (SELECT distributor_name, strftime(sale_date, '%Y') AS sale_year, customer_id, sum(amount) AS total_amount
      FROM joined GROUP BY ALL),
r AS (SELECT *, row_number() OVER (PARTITION BY distributor_name, sale_year
                                   ORDER BY total_amount DESC NULLS LAST, customer_id ASC NULLS LAST) AS rn FROM t)
SELECT distributor_name, sale_year, customer_id, total_amount FROM r WHERE rn <= 10"""


def hot_customer_share(spark: SparkSession, base_dir: str, n: int = 20) -> DataFrame:
    """The ``n`` customers with the most sale rows (NULL is one customer),
    with their share of all rows: the skew a partitioning must absorb.

    The row total is a scalar subquery, computed once and not joined."""
    sales = tables.sales(spark, base_dir)
    total = sales.select(F.count(F.lit(1))).scalar()
    counts = sales.groupBy("customer_id").agg(F.count(F.lit(1)).alias("sale_rows"))
    top = counts.orderBy(F.col("sale_rows").desc(), F.col("customer_id").asc_nulls_last()).limit(n)
    return top.select("customer_id", "sale_rows", (F.col("sale_rows") / total).cast("double").alias("row_share"))


HOT_CUSTOMER_SHARE_SQL = """
SELECT customer_id, count(*) AS sale_rows,
       CAST(count(*) AS DOUBLE) / (SELECT count(*) FROM sale_facts) AS row_share
FROM sale_facts GROUP BY customer_id
ORDER BY sale_rows DESC, customer_id ASC NULLS LAST LIMIT 20"""


def _revenue_class(before: Column) -> Column:
    """Class of a customer when its distributor's customers ahead of it bring
    ``before`` of the ``_total``."""
    return (F.when(before * 100 < F.col("_total") * 80, "A")
            .when(before * 100 < F.col("_total") * 95, "B").otherwise("C"))


def customer_abc_classes(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each distributor's customers classed by revenue: A brings the first 80%,
    B the next 15%, C the rest and whoever brings nothing.

    Most bands of similar totals lie within one class. Customers are put in
    order only in the bands where a class ends."""
    sales, lookup = _inputs(spark, base_dir)
    totals = reliable_checkpoint(
        attach_distributor(sales.select("distributor_code", "customer_id", "amount"), lookup)
        .groupBy("distributor_name", "customer_id")
        .agg(F.coalesce(F.sum("amount"), F.lit(0)).cast("decimal(28,2)").alias("total_amount"))
        .withColumn("_earned", F.greatest("total_amount", F.lit(0).cast("decimal(28,2)"))))
    name, total = "distributor_name", "total_amount"
    bands = reliable_checkpoint(
        band_sums(totals, name, total, "_earned", descending=True)
        .withColumns({"_class": _revenue_class(F.col("_before")),
                      "_next_class": _revenue_class(F.col("_before") + F.col("_inside"))}))
    whole = rows_in_bands(totals, bands.where("_class = _next_class").select("_key", "_band", "_class"), name, total)
    ranked = with_running_sum(totals, bands.where("_class <> _next_class"), name, total, "_earned",
                              [F.desc(total), F.asc_nulls_last("customer_id")])
    split = ranked.withColumn("_class", _revenue_class(F.col("_upto") - F.col("_earned")))
    columns = [name, "customer_id", total, "_class"]
    return whole.select(*columns).union(split.select(*columns)).select(
        name, "customer_id", total, F.when(F.col(total) <= 0, "C").otherwise(F.col("_class")).alias("abc_class"))


CUSTOMER_ABC_CLASSES_SQL = "WITH" + LOOKUP_CTE + """,
t AS (SELECT distributor_name, customer_id, CAST(coalesce(sum(amount), 0) AS DECIMAL(28,2)) AS total_amount
      FROM joined GROUP BY ALL),
r AS (SELECT *, coalesce(sum(greatest(total_amount, 0)) OVER (
                  PARTITION BY distributor_name ORDER BY total_amount DESC, customer_id ASC NULLS LAST
                  ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS before,
             sum(greatest(total_amount, 0)) OVER (PARTITION BY distributor_name) AS positive
      FROM t)
SELECT distributor_name, customer_id, total_amount,
       CASE WHEN total_amount <= 0 THEN 'C' WHEN before * 100 < positive * 80 THEN 'A'
            WHEN before * 100 < positive * 95 THEN 'B' ELSE 'C' END AS abc_class
FROM r"""


def active_customers_trailing_year(spark: SparkSession, base_dir: str) -> DataFrame:
    """Customers who bought at each distributor name in the twelve months up to
    each month, with those gained and lost since the month before.

    A purchase keeps a customer active for twelve months, so only the months
    after a gap of more than twelve change the count."""
    sales, lookup = _inputs(spark, base_dir)
    bought = sales.where(F.col("sale_date").isNotNull() & F.col("customer_id").isNotNull())
    months = (attach_distributor(bought.select("distributor_code", "customer_id", "sale_date"), lookup)
              .select("distributor_name", "customer_id", month_index("sale_date").alias("_m")).distinct())
    visits = Window.partitionBy("distributor_name", "customer_id").orderBy("_m")
    gained = F.coalesce(F.col("_m") - F.lag("_m").over(visits) > 12, F.lit(True)).cast("long")
    lost = F.coalesce(F.lead("_m").over(visits) - F.col("_m") > 12, F.lit(True)).cast("long")
    none = F.lit(0).cast("long")
    events = months.select("distributor_name", "_m", gained.alias("_gained"), lost.alias("_lost")).select(
        "distributor_name", F.inline(F.array(
            F.struct(F.col("_m").alias("_month"), F.lit(True).alias("_sold"), F.col("_gained").alias("_in"), none.alias("_out")),
            F.struct((F.col("_m") + 12).alias("_month"), F.lit(False).alias("_sold"), none.alias("_in"), F.col("_lost").alias("_out")))))
    changes = reliable_checkpoint(events.groupBy("distributor_name", "_month").agg(
        F.max("_sold").alias("_sold"), F.sum("_in").alias("_in"), F.sum("_out").alias("_out")))
    last = F.lit(changes.where("_sold").agg(F.max("_month")).first()[0]).cast("int")
    calendar = changes.groupBy("distributor_name").agg(F.min("_month").alias("_first")).select(
        "distributor_name", F.explode(F.sequence("_first", last)).alias("_month"), none.alias("_in"), none.alias("_out"))
    monthly = (changes.where(F.col("_month") <= last).select("distributor_name", "_month", "_in", "_out").union(calendar)
               .groupBy("distributor_name", "_month")
               .agg(F.sum("_in").alias("gained_customers"), F.sum("_out").alias("lost_customers")))
    upto = Window.partitionBy("distributor_name").orderBy("_month").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    first_day = F.make_date(F.floor((F.col("_month") - 1) / 12).cast("int"), (F.col("_month") - 1) % 12 + 1, F.lit(1))
    return monthly.select("distributor_name", month_label(first_day).alias("year_month"),
                          F.sum(F.col("gained_customers") - F.col("lost_customers")).over(upto).alias("active_customers"),
                          "gained_customers", "lost_customers")


ACTIVE_CUSTOMERS_TRAILING_YEAR_SQL = "WITH" + LOOKUP_CTE + """,
b AS (SELECT DISTINCT distributor_name, customer_id, year(sale_date) * 12 + month(sale_date) AS m
      FROM joined WHERE sale_date IS NOT NULL AND customer_id IS NOT NULL),
active AS (SELECT DISTINCT distributor_name, customer_id, m + later AS m FROM b, range(12) t(later)),
calendar AS (SELECT distributor_name, unnest(range(min(m), (SELECT max(m) FROM b) + 1)) AS m FROM b GROUP BY distributor_name),
moves AS (SELECT distributor_name, m, 1 AS now, 0 AS earlier, customer_id FROM active
          UNION ALL SELECT distributor_name, m + 1, 0, 1, customer_id FROM active),
c AS (SELECT distributor_name, m, customer_id, max(now) AS now, max(earlier) AS earlier FROM moves GROUP BY ALL)
SELECT k.distributor_name, printf('%04d-%02d', (k.m - 1) // 12, (k.m - 1) % 12 + 1) AS year_month,
       count(*) FILTER (WHERE now = 1) AS active_customers,
       count(*) FILTER (WHERE now = 1 AND earlier = 0) AS gained_customers,
       count(*) FILTER (WHERE now = 0 AND earlier = 1) AS lost_customers
FROM calendar k LEFT JOIN c ON k.distributor_name IS NOT DISTINCT FROM c.distributor_name AND k.m = c.m
GROUP BY k.distributor_name, k.m"""


def second_purchase_timing(spark: SparkSession, base_dir: str) -> DataFrame:
    """How soon new customers buy again, per distributor name that won them.

    Customers who have not returned count as waiting up to the last sale of
    all, so young customers don't look like lost ones: the share returned is
    that of the Kaplan-Meier estimate. Sales are reduced to a customer's dates
    before any window sees them."""
    sales, lookup = _inputs(spark, base_dir)
    known = sales.select("distributor_code", "customer_id", "sale_date").where("sale_date is not null and customer_id is not null")
    dates = reliable_checkpoint(attach_distributor(known, lookup).select("customer_id", "distributor_name", "sale_date").distinct())
    latest = dates.agg(F.max("sale_date")).first()[0]
    own = Window.partitionBy("customer_id")
    new = (dates.withColumn("first", F.min("sale_date").over(own))
           .withColumn("second", F.min(F.when(F.col("sale_date") > F.col("first"), F.col("sale_date"))).over(own))
           .where("sale_date = first"))
    wait = F.datediff(F.coalesce("second", F.lit(latest).cast("date")), "first")
    waits = new.groupBy("distributor_name", wait.alias("wait_days")).agg(F.count("second").alias("returned"), F.count(F.lit(1)).alias("ended"))
    longest_first = Window.partitionBy("distributor_name").orderBy(F.desc("wait_days"))
    waits = waits.withColumn("waiting", F.sum("ended").over(longest_first)).where("returned > 0")
    so_far = Window.partitionBy("distributor_name").orderBy("wait_days")
    stay = F.exp(F.sum(F.when(F.col("returned") < F.col("waiting"), F.log1p(-F.col("returned") / F.col("waiting")))).over(so_far))
    return waits.select("distributor_name", "wait_days", "waiting", "returned",
                        F.when(F.col("returned") == F.col("waiting"), 1.0).otherwise(1 - stay).alias("share_returned"))


SECOND_PURCHASE_TIMING_SQL = "WITH" + LOOKUP_CTE + """,
d AS (SELECT DISTINCT customer_id AS c, distributor_name AS n, sale_date AS d FROM joined WHERE sale_date IS NOT NULL AND customer_id IS NOT NULL),
f AS (SELECT c, min(d) AS d1 FROM d GROUP BY c),
s AS (SELECT d.c, min(d.d) AS d2 FROM d JOIN f ON d.c = f.c AND d.d > f.d1 GROUP BY d.c),
w AS (SELECT d.n, coalesce(s.d2, (SELECT max(d) FROM d)) - f.d1 AS days, s.d2 IS NOT NULL AS back
      FROM d JOIN f ON d.c = f.c AND d.d = f.d1 LEFT JOIN s ON s.c = d.c),
h AS (SELECT n, days, count(*) FILTER (WHERE back) AS returned, sum(count(*)) OVER (PARTITION BY n ORDER BY days DESC) AS waiting FROM w GROUP BY n, days)
SELECT n AS distributor_name, CAST(days AS INTEGER) AS wait_days, CAST(waiting AS BIGINT) AS waiting, returned,
       1 - product(1 - returned / waiting) OVER (PARTITION BY n ORDER BY days) AS share_returned
FROM h WHERE returned > 0"""
