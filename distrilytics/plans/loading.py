"""Loading delivered ';'-separated files into typed tables, file by file.

Every column of every record is checked before anything is loaded. A sale
file with one bad record (wrong field count, or a value that is not of its
column's type) is rejected whole; the distributor file is rejected when a
record has the wrong field count. Accepted rows keep their file name and line
number so that a load can be traced back to the delivery.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from distrilytics import session
from distrilytics.operators.joins import join_small
from distrilytics.sources import delimited, files, tables

SALE_LOAD_COLUMNS = ["file_name", "line_no", *delimited.SALE_FIELDS]
DISTRIBUTOR_LOAD_COLUMNS = ["file_name", "line_no", *delimited.DISTRIBUTOR_FIELDS]


def accepted(checked: DataFrame) -> DataFrame:
    """Records of files without any bad record.

    The list of bad files is small next to the records (one name per file),
    so it is measured and broadcast when it fits; the records never shuffle.
    """
    bad_files = checked.where(F.col("reason").isNotNull()).select("file_name").distinct()
    return join_small(checked, bad_files, "file_name", "left_anti")


def rejected_files(checked: DataFrame) -> DataFrame:
    """One row per rejected file: its bad record count and the first failing
    line with its reason."""
    bad = checked.where(F.col("reason").isNotNull())
    first = F.min_by(F.struct("line_no", "reason", "line"), F.col("line_no"))
    return (bad.groupBy("file_name")
            .agg(F.count(F.lit(1)).alias("bad_records"), first.alias("_first"))
            .select("file_name", "bad_records",
                    F.col("_first.line_no").alias("line_no"),
                    F.col("_first.reason").alias("reason"),
                    F.col("_first.line").alias("line")))


def load_files(checked: DataFrame, columns: list[str], target: str, mode: str = "append") -> tuple[DataFrame, DataFrame]:
    """Append the accepted records to the Parquet table at ``target``.

    The checked records are cut from their lineage first (a reliable
    checkpoint), so the checks run once and the load and the report of
    rejected files read the same result. Every rejected file is also written to
    the table ``<target>_rejected``. Returns (rows of the table, rejected files).
    """
    staged = session.reliable_checkpoint(checked)
    rows = accepted(staged).select(*columns)
    files.write_parquet(rows, target, mode)
    rejected = rejected_files(staged)
    files.write_parquet(rejected, target.rstrip("/") + "_rejected", mode)
    return files.read_parquet(checked.sparkSession, target), rejected


def load_sale_folder(spark: SparkSession, path: str, target: str, mode: str = "append") -> tuple[DataFrame, DataFrame]:
    """Load delivered sale files straight from storage (a folder, file or
    glob) into the sale table at ``target``; returns (rows loaded, rejected
    files)."""
    checked = delimited.check_sale_records(delimited.read_delivered_files(spark, path))
    return load_files(checked, SALE_LOAD_COLUMNS, target, mode)


def load_distributor_folder(spark: SparkSession, path: str, target: str,
                            mode: str = "append") -> tuple[DataFrame, DataFrame]:
    """Load delivered distributor files straight from storage."""
    checked = delimited.check_distributor_records(delimited.read_delivered_files(spark, path))
    return load_files(checked, DISTRIBUTOR_LOAD_COLUMNS, target, mode)


def sale_csv_bad_records(spark: SparkSession, base_dir: str) -> DataFrame:
    """Records of the delivered sale files that cannot be loaded, with the
    reason: 'field_count' or the first failing column."""
    checked = delimited.check_sale_records(tables.sale_csv_lines(spark, base_dir))
    return checked.where(F.col("reason").isNotNull()).select("file_name", "line_no", "reason", "line")


def run_folder(spark: SparkSession, job: str) -> str:
    """A new folder for the tables of one run of a job."""
    return f"{session.output_root(spark)}/{job}/{session.unique_suffix()}"


def load_sale_files(spark: SparkSession, base_dir: str, target: str | None = None) -> DataFrame:
    """Load the delivered sale files into a typed sale table, accepting or
    rejecting each file whole; rejected files go to the table beside the
    target with their first failing line, and the first ones are printed.
    Returns the rows of the target table."""
    target = target or run_folder(spark, "load_sale_files") + "/sale_table"
    checked = delimited.check_sale_records(tables.sale_csv_lines(spark, base_dir))
    loaded, rejected = load_files(checked, SALE_LOAD_COLUMNS, target)
    rejected.orderBy("file_name").show(truncate=False)
    return loaded


def load_distributor_file(spark: SparkSession, base_dir: str, target: str | None = None) -> DataFrame:
    """Load the delivered distributor file, all or nothing, keeping codes and
    names exactly as written. Returns the rows of the target table."""
    target = target or run_folder(spark, "load_distributor_file") + "/distributor_table"
    checked = delimited.check_distributor_records(tables.distributor_csv_lines(spark, base_dir))
    loaded, rejected = load_files(checked, DISTRIBUTOR_LOAD_COLUMNS, target)
    rejected.orderBy("file_name").show(truncate=False)
    return loaded
