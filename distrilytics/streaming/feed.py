"""The sale feed as a stream: exactly-once ingestion and live reports.

Delivered lines arrive in daily files; a file may be delivered again later
with the same lines. Ingestion keeps each line's first delivery and appends
it to the sale table once (``ingest_feed``), remembering delivered line
numbers per file in the state store. Every live report then streams
from that table, whose rows are unique, so the reports need no per-line
deduplication state: their state is bounded by business keys (codes x days,
names x months x sellers), not by the number of lines.

All queries use checkpoints in shared storage and exactly-once or
idempotent sinks, so a stopped or failed query restarts from its checkpoint
without losing or repeating lines.
"""

from __future__ import annotations

import os
import sys

import pandas as pd
from pyspark import cloudpickle
from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession, Window, functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.streaming.state import GroupStateTimeout

from distrilytics import schemas
from distrilytics.functions.periods import month_label
from distrilytics.operators import ranking
from distrilytics.operators.enrich import KEY, attach_distributor, prepare_lookup

LATE_AFTER_DAYS = 7
CLOSED_DAYS = "distributor_code int, sale_date date, revenue decimal(28,2), on_time_lines bigint"

# Python code that runs in tasks is shipped by value, so executors need
# pandas but not this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def stream_path(path: str) -> str:
    """A path a file stream can watch: a folder as is; a single file as a
    glob of its name, so the stream watches the folder for that file."""
    if os.path.isfile(path):
        folder, name = os.path.split(path)
        return f"{folder}/{{{name}}}"
    return path


def read_feed(spark: SparkSession, path: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Delivered sale lines as a stream, read from Parquet files at ``path``
    and in any folder below it (deliveries often land in per-day folders)."""
    reader = spark.readStream.schema(schemas.FEED).option("recursiveFileLookup", "true")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(stream_path(path))


LINE_BLOCK = 8192


def _new_lines_of_block(key, batches, state):
    """Lines of one (file, block of line numbers) not delivered before.

    Within the micro-batch the earliest delivery of each line wins; across
    batches the state remembers the line numbers already emitted, so a later
    delivery of the same file adds nothing. A block holds at most
    ``LINE_BLOCK`` lines, which bounds both the pandas frame and the state.
    Most blocks come once, with each line once: they are neither sorted nor
    copied."""
    seen = set(state.get[0]) if state.exists else set()
    frames = [b for b in batches if len(b)]
    if not frames:
        return
    new = frames[0] if len(frames) == 1 else pd.concat(frames, ignore_index=True)
    if not new["line_no"].is_unique:
        new = new.sort_values("received_at", kind="stable").drop_duplicates("line_no", keep="first")
    if seen:
        new = new[~new["line_no"].isin(seen)]
    if len(new):
        seen.update(int(n) for n in new["line_no"])
        state.update((sorted(seen),))
        yield new.drop(columns="_block")


def first_deliveries(feed: DataFrame) -> DataFrame:
    """The stream of delivered lines reduced to each line's first delivery,
    with the columns it has: besides those that identify a line and
    ``received_at``, only the ones the caller needs should be in it.

    State is kept per file and block of line numbers in the state store
    (checkpointed), so the work of a micro-batch grows with the batch, not
    with everything ingested before."""
    blocks = feed.withColumn("_block", F.floor((F.col("line_no") - 1) / F.lit(LINE_BLOCK)))
    return (blocks.groupBy("file_name", "_block")
            .applyInPandasWithState(_new_lines_of_block, feed.schema, "lines array<int>", "append",
                                    GroupStateTimeout.NoTimeout))


def _table_exists(spark: SparkSession, path: str) -> bool:
    """Whether data was written at ``path``; any other failure to read it is raised."""
    try:
        spark.read.parquet(path).schema
        return True
    except AnalysisException as error:
        if error.getCondition() in ("PATH_NOT_FOUND", "UNABLE_TO_INFER_SCHEMA"):
            return False
        raise


def run(stream: DataFrame, checkpoint: str, sink, output_mode: str = "append",
        trigger: dict | None = None) -> StreamingQuery:
    """Start ``stream`` into the micro-batch ``sink``; with the default
    trigger it processes what is available and stops (``availableNow``)."""
    writer = (stream.writeStream.outputMode(output_mode)
              .option("checkpointLocation", checkpoint)
              .foreachBatch(sink))
    writer = writer.trigger(**(trigger or {"availableNow": True}))
    return writer.start()


def ingest_feed(spark: SparkSession, source: str, table: str, checkpoint: str,
                trigger: dict | None = None, max_files_per_trigger: int | None = None) -> StreamingQuery:
    """Stream delivered lines from ``source`` into the sale table at
    ``table``, each line once, with the earliest received_at of its
    deliveries. The Parquet file sink commits each micro-batch through its
    metadata log, so output and state advance together (exactly once)."""
    lines = first_deliveries(read_feed(spark, source, max_files_per_trigger))
    return (lines.writeStream.format("parquet").outputMode("append")
            .option("path", table).option("checkpointLocation", checkpoint)
            .trigger(**(trigger or {"availableNow": True})).start())


def read_sale_table(spark: SparkSession, table: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """The ingested sale table as a stream of its new rows."""
    reader = spark.readStream.schema(schemas.FEED)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(table)


def ensure_table(spark: SparkSession, table: str) -> None:
    """Create the sale table empty when no line has been ingested yet."""
    if not _table_exists(spark, table):
        spark.createDataFrame([], schemas.FEED).write.mode("append").parquet(table)


def selling_days_stream(sales: DataFrame) -> DataFrame:
    """Rows per distributor code and day, kept as streaming state."""
    return sales.groupBy("distributor_code", "sale_date").agg(F.count(F.lit(1)).alias("lines"))


def selling_days_from_days(days: DataFrame, distributors: DataFrame) -> DataFrame:
    counts = (days.groupBy("distributor_code", month_label("sale_date").alias("year_month"))
              .agg(F.count("sale_date").alias("days_with_sales")))
    counts = counts.withColumns({"days_total": F.lit(30),
                                 "days_without_sales": F.lit(30).cast("long") - F.col("days_with_sales")})
    return attach_distributor(counts, prepare_lookup(distributors)).select(
        "distributor_name", "year_month", "days_total", "days_with_sales", "days_without_sales")


def seller_month_totals_stream(sales: DataFrame) -> DataFrame:
    return (sales.groupBy("distributor_code", month_label("sale_date").alias("year_month"), "seller_name")
            .agg(F.sum("amount").alias("total_amount"), F.count(F.lit(1)).alias("lines")))


def top_sellers_stream(sales: DataFrame, distributors: DataFrame) -> DataFrame:
    joined = attach_distributor(sales, prepare_lookup(distributors))
    return (joined.groupBy("distributor_name", month_label("sale_date").alias("year_month"), "seller_name")
            .agg(F.sum("amount").alias("total_amount")))


def top_sellers_from_totals(totals: DataFrame, n: int = 10) -> DataFrame:
    top = ranking.top_n(totals, ["distributor_name", "year_month"], ranking.by_total_then_member(), n)
    return top.select("distributor_name", "year_month", "seller_name", "total_amount")


def keep_changes(table: str):
    """A micro-batch sink for update-mode aggregates: each batch writes the
    rows it changed to a folder of its own, ``epoch=<id>``.

    Nothing written earlier is read or touched, so a failure loses no rows, and
    a replayed batch replaces only its own folder. ``latest_rows`` reads the
    table. Batch numbers come from the checkpoint: a table belongs to one."""
    def sink(batch: DataFrame, epoch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{table}/epoch={epoch_id}")
    return sink


def latest_rows(spark: SparkSession, table: str, keys: list[str]) -> DataFrame:
    """The current rows of a table kept by ``keep_changes``: of each key, the
    row that the latest batch wrote."""
    newest = Window.partitionBy(*keys).orderBy(F.col("epoch").desc())
    return (spark.read.parquet(table).withColumn("_newest", F.row_number().over(newest))
            .where(F.col("_newest") == 1).drop("_newest", "epoch"))


def maintain(stream: DataFrame, table: str, checkpoint: str, trigger: dict | None = None) -> StreamingQuery:
    """Keep an aggregate of the stream in a table, writing only the rows that
    a micro-batch changes."""
    return run(stream, checkpoint, keep_changes(table), "update", trigger)


def first_dates_stream(sales: DataFrame, distributors: DataFrame) -> DataFrame:
    """Earliest dated line per (customer, distributor name), as state."""
    joined = attach_distributor(sales.where(F.col("sale_date").isNotNull()), prepare_lookup(distributors))
    return joined.groupBy("customer_id", "distributor_name").agg(F.min("sale_date").alias("first_date"))


def new_customers_from_first_dates(firsts: DataFrame) -> DataFrame:
    """Rows at the names where the customer's overall first date occurs."""
    overall = F.min("first_date").over(Window.partitionBy("customer_id"))
    return (firsts.withColumn("_overall", overall).where(F.col("first_date") == F.col("_overall"))
            .select("distributor_name", "customer_id", month_label("first_date").alias("year_month")))


def late_lines(sales: DataFrame, days: int = LATE_AFTER_DAYS) -> DataFrame:
    """First deliveries that arrived more than ``days`` days after the sale."""
    lateness = F.datediff(F.to_date("received_at"), F.col("sale_date"))
    return (sales.where(F.col("sale_date").isNotNull())
            .select("file_name", "line_no", "sale_date", "distributor_code", "received_at",
                    lateness.cast("int").alias("lateness_days"))
            .where(F.col("lateness_days") > days))


def hourly_arrivals_stream(feed: DataFrame, days: int = LATE_AFTER_DAYS) -> DataFrame:
    """Rows per wall-clock hour of arrival and file, redeliveries included.

    All rows count, in whatever order their files are read, so no hour is ever
    closed; the state has one row per hour and file."""
    late = F.datediff(F.to_date("received_at"), F.col("sale_date")) > days
    hour = F.date_trunc("hour", F.col("received_at")).cast("timestamp_ntz")
    return feed.groupBy(hour.alias("window_start"), "file_name").agg(
        F.count(F.lit(1)).alias("rows"), F.count_if(late).alias("late"))


def hourly_arrivals_from_files(per_file: DataFrame) -> DataFrame:
    """Per hour: rows, distinct files and late rows."""
    return (per_file.groupBy("window_start")
            .agg(F.sum("rows").alias("row_count"), F.count_distinct("file_name").alias("files"),
                 F.sum("late").alias("late_rows"))
            .select("window_start", (F.col("window_start") + F.expr("INTERVAL 1 HOUR")).alias("window_end"),
                    "row_count", "files", "late_rows"))


def on_time(days: int = LATE_AFTER_DAYS) -> F.Column:
    """True when the first delivery came before midnight starting day d+days+1."""
    cutoff = F.date_add(F.col("sale_date"), days + 1).cast("timestamp_ntz")
    return F.col("received_at") < cutoff


def daily_revenue_stream(sales: DataFrame, days: int = LATE_AFTER_DAYS) -> DataFrame:
    ok = on_time(days)
    return (sales.where(F.col("sale_date").isNotNull())
            .groupBy("distributor_code", "sale_date")
            .agg(F.sum(F.when(ok, F.col("amount"))).alias("revenue"),
                 F.count_if(ok).alias("on_time_lines"), F.count_if(~ok).alias("late_lines"),
                 F.max("received_at").alias("_seen")))


def _instant(micros: F.Column) -> F.Column:
    """A timestamp for a watermark, from microseconds of wall-clock time; it
    doesn't depend on the session's time zone."""
    return F.timestamp_micros(micros)


def closed_days_stream(feed: DataFrame, days: int = LATE_AFTER_DAYS) -> DataFrame:
    """On-time revenue of each distributor code and day, given out once, when
    the stream has passed the midnight that closes the day.

    The closing time is the event time, but the latest arrival of any line,
    repeated deliveries included, must be the watermark. So the arrivals take
    part as rows without a line, and have a watermark of their own: of several,
    Spark follows the earliest, and closings lie after the arrivals. When it
    passes a day's closing, the day's row is final: Spark emits it and drops its
    state. A line that first comes after its day's closing counts nowhere."""
    day_micros = 86_400_000_000
    closing = F.unix_date("sale_date").cast("long") * day_micros + (days + 1) * day_micros
    arrival = F.expr("timestampdiff(MICROSECOND, TIMESTAMP_NTZ'1970-01-01 00:00:00', received_at)")
    used = feed.select(*schemas.FEED_KEY, "received_at", "sale_date", "distributor_code", "amount")
    lines = (first_deliveries(used).where(F.col("sale_date").isNotNull() & (arrival < closing))
             .select("distributor_code", "sale_date", "amount", F.lit(1).alias("line"), _instant(closing).alias("closes_at")))
    arrivals = feed.select(*[F.lit(None).cast(lines.schema[c].dataType).alias(c) for c in lines.columns[:-1]],
                           _instant(arrival).alias("closes_at"))
    return (lines.union(arrivals).withWatermark("closes_at", "0 seconds").union(arrivals.withWatermark("closes_at", "0 seconds"))
            .groupBy("distributor_code", "sale_date", "closes_at")
            .agg(F.sum("amount").alias("revenue"), F.count("line").alias("on_time_lines"))
            .where("on_time_lines > 0").select("distributor_code", "sale_date", "revenue", "on_time_lines"))


def give_out_closed_days(spark: SparkSession, source: str, table: str, checkpoint: str, trigger: dict | None = None,
                         max_files_per_trigger: int | None = None) -> StreamingQuery:
    """Append each day of the feed at ``source`` to ``table`` when it closes.
    The file sink commits a batch's days with the batch, so a restart neither
    loses nor repeats one."""
    return (closed_days_stream(read_feed(spark, source, max_files_per_trigger)).writeStream.format("parquet").outputMode("append")
            .option("path", table).option("checkpointLocation", checkpoint).trigger(**(trigger or {"availableNow": True})).start())


def unmatched_codes_stream(sales: DataFrame, distributors: DataFrame) -> DataFrame:
    keys = prepare_lookup(distributors).keys().withColumn("_matched", F.lit(True))
    flagged = sales.join(keys, sales["distributor_code"] == keys[KEY], "left")
    lost = F.col("_matched").isNull()
    return (flagged.groupBy(F.to_date("received_at").alias("received_date"))
            .agg(F.count(F.lit(1)).alias("lines"), F.count_if(lost).alias("unmatched_lines"),
                 F.sum(F.when(lost, F.col("amount"))).alias("unmatched_amount")))
