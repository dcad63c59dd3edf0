"""What late sale lines change in reports that were published at month's end.

A month's reports are published from the lines received by its last day. They
are computed for all months at once: whether a line was in time depends only
on its own month, and whether a customer looked new depends on the earliest
line of an earlier month, which one window finds.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window, functions as F

from distrilytics import session
from distrilytics.functions.periods import month_index, month_label
from distrilytics.operators import cohorts
from distrilytics.operators.enrich import DistributorLookup, attach_distributor, prepare_lookup
from distrilytics.plans import reports
from distrilytics.plans.oracle import lookup_cte
from distrilytics.sources import tables
from distrilytics.sources.publish import Target, publish, validate

RESTATED_COLUMNS = ["report", "distributor_name", "year_month", "member", "value"]


def first_deliveries(feed: DataFrame) -> DataFrame:
    """Each dated line of the feed as first delivered, with its day of arrival."""
    line = F.struct("received_at", "sale_date", "distributor_code", "customer_id", "seller_name", "amount")
    lines = feed.groupBy("file_name", "line_no").agg(F.min_by(line, "received_at").alias("line")).select("line.*")
    return lines.where("sale_date is not null").withColumn("arrived", F.col("received_at").cast("date")).drop("received_at")


def new_customers_at_month_end(joined: DataFrame) -> DataFrame:
    """(distributor_name, customer_id, year_month) of the customers that
    looked new when the month of their purchase ended."""
    days = (joined.groupBy("distributor_name", "customer_id", "sale_date").agg(F.min("arrived").alias("arrived"))
            .withColumns({"month": month_index("sale_date"), "month_end": F.last_day("sale_date")}))
    earlier = Window.partitionBy("customer_id").orderBy("month").rangeBetween(Window.unboundedPreceding, -1)
    in_time = days.withColumn("known_before", F.min("arrived").over(earlier)).where("arrived <= month_end")
    first = F.min("sale_date").over(Window.partitionBy("customer_id", "month"))
    return (in_time.withColumn("first", first).where("sale_date = first and (known_before is null or known_before > month_end)")
            .select("distributor_name", "customer_id", month_label("sale_date").alias("year_month")))


def _as_rows(report: str, df: DataFrame, member, value) -> DataFrame:
    return df.select(F.lit(report).alias("report"), "distributor_name", "year_month", member.cast("string").alias("member"),
                     value.cast("decimal(28,2)").alias("value"))


def monthly_reports(lines: DataFrame, lookup: DistributorLookup, at_month_end: bool) -> DataFrame:
    """The three monthly reports in common columns, from all lines or as they
    were when each month ended."""
    seen = lines.where("arrived <= last_day(sale_date)") if at_month_end else lines
    joined = attach_distributor(lines.select("distributor_code", "customer_id", "sale_date", "arrived"), lookup)
    new = new_customers_at_month_end(joined) if at_month_end else cohorts.new_customers(joined.drop("arrived"))
    return reduce(DataFrame.unionByName, [
        _as_rows("new_customers", new, F.col("customer_id"), F.lit(1)),
        _as_rows("selling_days", reports.build_selling_days(seen, lookup), F.lit(None), F.col("days_with_sales")),
        _as_rows("top_sellers_monthly", reports.build_top_sellers(seen, lookup, "month"), F.col("seller_name"), F.col("total_amount"))])


def month_end_restatements_job(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write the monthly reports as published at each month's end and, beside
    them, as they are now; return the published rows since withdrawn and the
    rows added."""
    out_dir = out_dir or session.output_root(spark) + "/month_end_restatements"
    published, final = Target("parquet", out_dir + "/published.parquet"), Target("parquet", out_dir + "/final.parquet")
    validate([published, final])
    lookup = prepare_lookup(tables.distributors(spark, base_dir))
    with session.read_once(first_deliveries(tables.sale_feed(spark, base_dir))) as lines:
        publish(monthly_reports(lines, lookup, at_month_end=True), [published])
        publish(monthly_reports(lines, lookup, at_month_end=False), [final])
    before, now = (spark.read.parquet(t.location).select(*RESTATED_COLUMNS) for t in (published, final))
    return (before.exceptAll(now).withColumn("change", F.lit("withdrawn"))
            .unionByName(now.exceptAll(before).withColumn("change", F.lit("added"))))


MONTH_END_RESTATEMENTS_JOB_SQL = """
WITH first AS (SELECT * FROM sale_feed
               QUALIFY row_number() OVER (PARTITION BY file_name, line_no ORDER BY received_at) = 1),""" + lookup_cte("first") + """,
ends AS (SELECT DISTINCT date_trunc('month', sale_date) AS m FROM first WHERE sale_date IS NOT NULL
         UNION ALL SELECT NULL),
seen AS (SELECT m, j.* FROM ends JOIN joined j ON m IS NULL OR j.received_at < m + INTERVAL 1 MONTH
         WHERE sale_date IS NOT NULL),
dated AS (SELECT *, min(sale_date) OVER (PARTITION BY m, customer_id) AS first_date FROM seen),
new AS (SELECT DISTINCT m, distributor_name, date_trunc('month', sale_date) AS s, customer_id
        FROM dated WHERE sale_date = first_date),
days AS (SELECT m, dim_row, distributor_name, date_trunc('month', sale_date) AS s, count(DISTINCT sale_date) AS n
         FROM (SELECT e.m, f.sale_date, l.distributor_name, l.dim_row
               FROM ends e JOIN first f ON e.m IS NULL OR f.received_at < e.m + INTERVAL 1 MONTH
               JOIN (SELECT *, row_number() OVER () AS dim_row FROM lookup) l ON f.distributor_code = l.code_value
               WHERE f.sale_date IS NOT NULL) GROUP BY ALL),
sellers AS (SELECT m, distributor_name, date_trunc('month', sale_date) AS s, seller_name, sum(amount) AS total
            FROM seen GROUP BY ALL),
top AS (SELECT * FROM sellers
        QUALIFY row_number() OVER (PARTITION BY m, distributor_name, s
                                   ORDER BY total DESC NULLS LAST, seller_name ASC NULLS LAST) <= 10),
r AS (SELECT m, s, 'new_customers' AS report, distributor_name, CAST(customer_id AS VARCHAR) AS member, 1::DECIMAL(28,2) AS value FROM new
      UNION ALL SELECT m, s, 'selling_days', distributor_name, NULL, n FROM days
      UNION ALL SELECT m, s, 'top_sellers_monthly', distributor_name, seller_name, total FROM top),
rows AS (SELECT m IS NOT NULL AS published, report, distributor_name, strftime(s, '%Y-%m') AS year_month, member, value
         FROM r WHERE m IS NULL OR m = s),
pub AS (SELECT * EXCLUDE published FROM rows WHERE published),
fin AS (SELECT * EXCLUDE published FROM rows WHERE NOT published)
SELECT *, 'withdrawn' AS change FROM (SELECT * FROM pub EXCEPT ALL SELECT * FROM fin)
UNION ALL
SELECT *, 'added' FROM (SELECT * FROM fin EXCEPT ALL SELECT * FROM pub)"""
