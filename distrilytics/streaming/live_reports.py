"""All five reports kept current from the sale stream, as complete versions.

Each micro-batch reduces its lines to what the reports need (first purchases,
selling days, sums of amounts), merges that with the same tables of the version
before, and writes both these tables and the reports to a folder of its own. An
empty file in ``_versions``, made last, shows the version to readers: they
always see five reports of the same lines, and a batch that is replayed after a
failure finds its version there and does nothing. The work of a batch grows
with the reduced tables, not with all lines received.

The versions before the last ``KEPT_VERSIONS`` of a run are deleted, so a
reader has that many batches to finish. A restarted run leaves the versions of
the run before it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F
from pyspark.sql.streaming import StreamingQuery

from distrilytics import session
from distrilytics.operators.enrich import prepare_lookup
from distrilytics.plans import all_reports
from distrilytics.schemas import TOTAL
from distrilytics.streaming import feed

KEPT_VERSIONS = 3
REPORT_ROWS = "report string, distributor_name string, period string, member string, value decimal(28,2)"


def purchases(sales: DataFrame) -> DataFrame:
    """First purchase date of each customer and code."""
    return sales.where("sale_date is not null").groupBy("distributor_code", "customer_id").agg(F.min("sale_date").alias("sale_date"))


def days(sales: DataFrame) -> DataFrame:
    """Days on which each code sold."""
    return sales.select("distributor_code", "sale_date").distinct()


def amounts(sales: DataFrame) -> DataFrame:
    """Total of each code, month and seller, on the month's first day."""
    month = F.trunc("sale_date", "month").alias("sale_date")
    return sales.groupBy("distributor_code", month, "seller_name").agg(F.sum("amount").cast(TOTAL).alias("amount"))


REDUCED = {"purchases": purchases, "days": days, "amounts": amounts}
"""What the reports need of the sales; each can be applied to its own results."""


def _marks(spark: SparkSession, table: str):
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(f"{table}/_versions")
    return path, path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


def current_version(spark: SparkSession, table: str) -> tuple[int, str] | None:
    """Batch number and folder of the newest complete version."""
    path, store = _marks(spark, table)
    if not store.exists(path):
        return None
    names = [mark.getPath().getName() for mark in store.listStatus(path)]
    return max(((int(name.split("-")[0]), f"{table}/{name}") for name in names), default=None)


def read_reports(spark: SparkSession, table: str) -> DataFrame:
    """The rows of all reports in the newest version; none before the first."""
    version = current_version(spark, table)
    if version is None:
        return spark.createDataFrame([], REPORT_ROWS)
    return spark.read.schema(REPORT_ROWS).parquet(version[1] + "/reports")


def _new_versions(table: str, distributors: DataFrame):
    made: list[str] = []

    def sink(batch: DataFrame, epoch: int) -> None:
        spark = batch.sparkSession
        before = current_version(spark, table)
        if before is not None and before[0] >= epoch:
            return  # a replay of a batch whose version is complete
        name = f"{epoch}-{session.unique_suffix()}"
        folder = f"{table}/{name}"
        with session.read_once(batch) as lines:
            for part, reduce in REDUCED.items():
                rows = reduce(lines)
                if before is not None:
                    rows = reduce(rows.unionByName(spark.read.parquet(f"{before[1]}/{part}")))
                rows.write.parquet(f"{folder}/{part}")
        found, _ = all_reports.build_reports(*[spark.read.parquet(f"{folder}/{part}") for part in REDUCED], prepare_lookup(distributors))
        all_reports.as_list(found).write.parquet(folder + "/reports")
        path, store = _marks(spark, table)
        store.create(spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path, name)).close()
        made.append(name)
        while len(made) > KEPT_VERSIONS:
            session.remove_folder(spark, f"{table}/_versions/{made[0]}")
            session.remove_folder(spark, f"{table}/{made.pop(0)}")

    return sink


def maintain_reports(spark: SparkSession, sale_table: str, distributors: DataFrame, table: str, checkpoint: str,
                     trigger: dict | None = None, max_files_per_trigger: int | None = None) -> StreamingQuery:
    """Keep the reports at ``table`` current with the ingested ``sale_table``."""
    sales = feed.read_sale_table(spark, sale_table, max_files_per_trigger)
    return feed.run(sales, checkpoint, _new_versions(table, distributors), trigger=trigger)
