"""Queries over the sale feed: exactly-once ingestion, live reports and
delivery monitoring.

The streaming queries run Structured Streaming jobs over the delivered
lines until the available input is consumed (``availableNow``) and return
the final state of their result. Each call uses a fresh checkpoint and
output folder under the session's shared folders; a production deployment
calls the same functions in ``distrilytics.streaming.feed`` with a fixed
checkpoint and a processing-time trigger.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession, functions as F

from distrilytics import session
from distrilytics.operators.distinct_counts import group_with_distinct
from distrilytics.plans import all_reports
from distrilytics.streaming import feed as live, live_reports
from distrilytics.plans.oracle import lookup_cte
from distrilytics.sources import tables


@dataclass(frozen=True)
class RunFolders:
    output: str
    state: str

    @property
    def sale_table(self) -> str:
        return self.output + "/sale_table"


def run_folders(spark: SparkSession, name: str) -> RunFolders:
    suffix = session.unique_suffix()
    return RunFolders(f"{session.output_root(spark)}/streaming/{name}/{suffix}",
                      f"{session.state_root(spark)}/streaming/{name}/{suffix}")


def _wait(query) -> None:
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


def _ingest(spark: SparkSession, base_dir: str, folders: RunFolders) -> str:
    _wait(live.ingest_feed(spark, tables.table_path(base_dir, "sale_feed"), folders.sale_table,
                           folders.state + "/ingest"))
    live.ensure_table(spark, folders.sale_table)
    return folders.sale_table


def _maintained(spark: SparkSession, stream: DataFrame, keys: list[str], folders: RunFolders) -> DataFrame:
    """The aggregate ``stream``, one row per ``keys``, after all available
    input (empty when there was none)."""
    table = folders.output + "/report"
    _wait(live.maintain(stream, table, folders.state + "/report"))
    if not live._table_exists(spark, table):
        return spark.createDataFrame([], stream.schema)
    return live.latest_rows(spark, table, keys)


def feed_to_sale_table(spark: SparkSession, base_dir: str) -> DataFrame:
    """Stream the delivered lines into the sale table, each line once with
    its first delivery time; returns the table."""
    folders = run_folders(spark, "feed_to_sale_table")
    return spark.read.parquet(_ingest(spark, base_dir, folders))


def streaming_selling_days(spark: SparkSession, base_dir: str) -> DataFrame:
    """The 30-day selling-days report kept current from the feed."""
    folders = run_folders(spark, "streaming_selling_days")
    sales = live.read_sale_table(spark, _ingest(spark, base_dir, folders))
    dims = tables.distributors(spark, base_dir)
    days = _maintained(spark, live.selling_days_stream(sales), ["distributor_code", "sale_date"], folders)
    return live.selling_days_from_days(days, dims)


def streaming_seller_month_totals(spark: SparkSession, base_dir: str) -> DataFrame:
    """Running totals per distributor code, month and seller from the feed."""
    folders = run_folders(spark, "streaming_seller_month_totals")
    sales = live.read_sale_table(spark, _ingest(spark, base_dir, folders))
    return _maintained(spark, live.seller_month_totals_stream(sales),
                       ["distributor_code", "year_month", "seller_name"], folders)


def streaming_top_sellers_monthly(spark: SparkSession, base_dir: str) -> DataFrame:
    """The monthly top-10 seller ranking kept current from the feed."""
    folders = run_folders(spark, "streaming_top_sellers_monthly")
    sales = live.read_sale_table(spark, _ingest(spark, base_dir, folders))
    dims = tables.distributors(spark, base_dir)
    return live.top_sellers_from_totals(_maintained(
        spark, live.top_sellers_stream(sales, dims), ["distributor_name", "year_month", "seller_name"], folders))


def streaming_new_customers(spark: SparkSession, base_dir: str) -> DataFrame:
    """First-purchase months per distributor name, revised when a late line
    moves a customer's first date earlier."""
    folders = run_folders(spark, "streaming_new_customers")
    sales = live.read_sale_table(spark, _ingest(spark, base_dir, folders))
    dims = tables.distributors(spark, base_dir)
    return live.new_customers_from_first_dates(_maintained(
        spark, live.first_dates_stream(sales, dims), ["customer_id", "distributor_name"], folders))


def feed_late_lines(spark: SparkSession, base_dir: str) -> DataFrame:
    """Delivered lines whose first delivery came more than 7 days after the
    sale, written by an exactly-once file sink."""
    folders = run_folders(spark, "feed_late_lines")
    sales = live.read_sale_table(spark, _ingest(spark, base_dir, folders))
    result = folders.output + "/result"
    query = (live.late_lines(sales).writeStream.format("parquet").option("path", result)
             .option("checkpointLocation", folders.state + "/report").trigger(availableNow=True).start())
    _wait(query)
    return spark.read.parquet(result)


def feed_hourly_arrivals(spark: SparkSession, base_dir: str) -> DataFrame:
    """Lines and files per hour of arrival, redeliveries included."""
    folders = run_folders(spark, "feed_hourly_arrivals")
    stream = live.read_feed(spark, tables.table_path(base_dir, "sale_feed"))
    return live.hourly_arrivals_from_files(_maintained(
        spark, live.hourly_arrivals_stream(stream), ["window_start", "file_name"], folders))


def _daily_revenue_sink(result: str, closed: str):
    """Replace the result with the current aggregate and append the days the
    stream has passed the cutoff of (their on-time revenue can no longer
    change) to the closed-days table, once."""
    columns = ["distributor_code", "sale_date", "revenue", "on_time_lines", "late_lines"]

    def sink(batch: DataFrame, epoch_id: int) -> None:
        spark = batch.sparkSession
        batch.select(*columns).write.mode("overwrite").parquet(result)
        position = batch.select(F.max("_seen")).scalar()
        done = batch.where(F.date_add("sale_date", live.LATE_AFTER_DAYS + 1).cast("timestamp_ntz") <= position)
        done = done.select("distributor_code", "sale_date", "revenue", "on_time_lines")
        if live._table_exists(spark, closed):
            stored = spark.read.parquet(closed).select("distributor_code", "sale_date")
            done = done.join(stored, [done["distributor_code"].eqNullSafe(stored["distributor_code"]),
                                      done["sale_date"] == stored["sale_date"]], "left_anti")
        done.write.mode("append").parquet(closed)
    return sink


def streaming_daily_revenue_with_cutoff(spark: SparkSession, base_dir: str) -> DataFrame:
    """Daily revenue per distributor code from lines delivered within 7 days
    of the sale; later lines are counted apart. Classification uses each
    line's first delivery time, so the result does not depend on speed."""
    folders = run_folders(spark, "streaming_daily_revenue_with_cutoff")
    sales = live.read_sale_table(spark, _ingest(spark, base_dir, folders))
    result = folders.output + "/result"
    sink = _daily_revenue_sink(result, folders.output + "/closed_days")
    _wait(live.run(live.daily_revenue_stream(sales), folders.state + "/report", sink, "complete"))
    return spark.read.parquet(result)


def closed_daily_revenue(spark: SparkSession, base_dir: str) -> DataFrame:
    """Final revenue per distributor code and day, each day given out once,
    when it closes a week after it. Later lines change no row given out."""
    folders = run_folders(spark, "closed_daily_revenue")
    table = folders.output + "/closed_days"
    _wait(live.give_out_closed_days(spark, tables.table_path(base_dir, "sale_feed"), table, folders.state + "/closed_days"))
    return spark.read.schema(live.CLOSED_DAYS).parquet(table)


def live_reports_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """All five reports kept current from the feed; readers see one complete
    version of them at a time."""
    folders = run_folders(spark, "live_reports")
    sale_table, table = _ingest(spark, base_dir, folders), folders.output + "/reports"
    _wait(live_reports.maintain_reports(spark, sale_table, tables.distributors(spark, base_dir), table, folders.state + "/reports"))
    return live_reports.read_reports(spark, table)


def streaming_unmatched_codes(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per day of first arrival: lines, and lines and amount whose code
    matches no distributor."""
    folders = run_folders(spark, "streaming_unmatched_codes")
    sales = live.read_sale_table(spark, _ingest(spark, base_dir, folders))
    dims = tables.distributors(spark, base_dir)
    return _maintained(spark, live.unmatched_codes_stream(sales, dims), ["received_date"], folders)


def feed_redeliveries(spark: SparkSession, base_dir: str) -> DataFrame:
    """Delivery files that arrived more than once (distinct received_at)."""
    feed = tables.sale_feed(spark, base_dir)
    found = group_with_distinct(
        feed, ["file_name"], [F.min("received_at").alias("first_received"), F.max("received_at").alias("last_received")],
        {"deliveries": "received_at", "lines": "line_no"})
    return found.where(F.col("deliveries") >= 2).select("file_name", "deliveries", "first_received", "last_received", "lines")


FEED_REDELIVERIES_SQL = """
SELECT file_name, count(DISTINCT received_at) AS deliveries, min(received_at) AS first_received,
       max(received_at) AS last_received, count(DISTINCT line_no) AS lines
FROM sale_feed GROUP BY file_name HAVING count(DISTINCT received_at) >= 2"""

_FIRST_DELIVERIES = """
first AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY file_name, line_no ORDER BY received_at) AS rn
                         FROM sale_feed) WHERE rn = 1)"""

FEED_TO_SALE_TABLE_SQL = "WITH" + _FIRST_DELIVERIES + """
SELECT file_name, line_no, received_at, sale_date, distributor_code, customer_id, seller_name, quantity, amount
FROM first"""

FEED_LATE_LINES_SQL = "WITH" + _FIRST_DELIVERIES + """
SELECT file_name, line_no, sale_date, distributor_code, received_at,
       CAST(CAST(received_at AS DATE) - sale_date AS INTEGER) AS lateness_days
FROM first WHERE sale_date IS NOT NULL AND CAST(received_at AS DATE) - sale_date > 7"""

FEED_HOURLY_ARRIVALS_SQL = """
SELECT date_trunc('hour', received_at) AS window_start, date_trunc('hour', received_at) + INTERVAL 1 HOUR AS window_end,
       count(*) AS row_count, count(DISTINCT file_name) AS files,
       count(*) FILTER (WHERE CAST(received_at AS DATE) - sale_date > 7) AS late_rows
FROM sale_feed GROUP BY 1, 2"""

STREAMING_SELLER_MONTH_TOTALS_SQL = "WITH" + _FIRST_DELIVERIES + """
SELECT distributor_code, strftime(sale_date, '%Y-%m') AS year_month, seller_name, sum(amount) AS total_amount,
       count(*) AS lines
FROM first GROUP BY ALL"""

STREAMING_DAILY_REVENUE_WITH_CUTOFF_SQL = "WITH" + _FIRST_DELIVERIES + """
SELECT distributor_code, sale_date,
       sum(amount) FILTER (WHERE received_at < CAST(sale_date + 8 AS TIMESTAMP)) AS revenue,
       count(*) FILTER (WHERE received_at < CAST(sale_date + 8 AS TIMESTAMP)) AS on_time_lines,
       count(*) FILTER (WHERE received_at >= CAST(sale_date + 8 AS TIMESTAMP)) AS late_lines
FROM first WHERE sale_date IS NOT NULL GROUP BY ALL"""

CLOSED_DAILY_REVENUE_SQL = "WITH" + _FIRST_DELIVERIES + """
SELECT distributor_code, sale_date, sum(amount) AS revenue, count(*) AS on_time_lines
FROM first WHERE received_at < CAST(sale_date + 8 AS TIMESTAMP)
  AND CAST(sale_date + 8 AS TIMESTAMP) <= (SELECT max(received_at) FROM sale_feed)
GROUP BY ALL"""

_FEED_JOINED = "WITH" + _FIRST_DELIVERIES + "," + lookup_cte("first")

STREAMING_SELLING_DAYS_SQL = _FEED_JOINED + """,
m AS (SELECT distributor_code, strftime(sale_date, '%Y-%m') AS year_month, count(DISTINCT sale_date) AS n
      FROM first GROUP BY 1, 2)
SELECT l.distributor_name, m.year_month, 30 AS days_total, m.n AS days_with_sales, 30 - m.n AS days_without_sales
FROM m JOIN lookup l ON m.distributor_code = l.code_value"""

STREAMING_TOP_SELLERS_MONTHLY_SQL = _FEED_JOINED + """,
t AS (SELECT distributor_name, strftime(sale_date, '%Y-%m') AS year_month, seller_name, sum(amount) AS total_amount
      FROM joined GROUP BY ALL),
r AS (SELECT *, row_number() OVER (PARTITION BY distributor_name, year_month
                                   ORDER BY total_amount DESC NULLS LAST, seller_name ASC NULLS LAST) AS rn FROM t)
SELECT distributor_name, year_month, seller_name, total_amount FROM r WHERE rn <= 10"""

STREAMING_NEW_CUSTOMERS_SQL = _FEED_JOINED + """,
dated AS (SELECT distributor_name, customer_id, sale_date,
                 min(sale_date) OVER (PARTITION BY customer_id) AS first_date
          FROM joined WHERE sale_date IS NOT NULL)
SELECT DISTINCT distributor_name, customer_id, strftime(sale_date, '%Y-%m') AS year_month
FROM dated WHERE sale_date = first_date"""

STREAMING_UNMATCHED_CODES_SQL = _FEED_JOINED + """,
f AS (SELECT *, EXISTS (SELECT 1 FROM lookup l WHERE l.code_value = first.distributor_code) AS matched FROM first)
SELECT CAST(received_at AS DATE) AS received_date, count(*) AS lines,
       count(*) FILTER (WHERE NOT matched) AS unmatched_lines, sum(amount) FILTER (WHERE NOT matched) AS unmatched_amount
FROM f GROUP BY 1"""

# The first deliveries take the place of the sales.
LIVE_REPORTS_JOB_SQL = ("WITH" + _FIRST_DELIVERIES + ", sale_facts AS (SELECT * FROM first)"
                        + all_reports.ALL_REPORTS_SQL)
