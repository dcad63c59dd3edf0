"""Reading the tables a job works on, from a folder of Parquet files or a database."""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession

from distrilytics import schemas, session
from distrilytics.sources import jdbc

SLICED_BY = {"sale_facts": "sale_date", "sale_feed": "sale_date"}
"""Column whose ranges are read in parallel; other tables are small."""


@dataclass(frozen=True)
class Database:
    """Tables in a database, which may have names of their own: ``names`` maps
    a table to its name there, ``columns`` a table to its columns' names there.
    Every query accepts it in place of a folder."""

    url: str
    properties: dict = field(default_factory=dict)
    names: dict[str, str] = field(default_factory=dict)
    columns: dict[str, dict[str, str]] = field(default_factory=dict)
    slices: int = 8

    def read(self, spark: SparkSession, name: str, schema=None) -> DataFrame:
        table, renamed = self.names.get(name, name), self.columns.get(name, {})
        if name in SLICED_BY:
            by = renamed.get(SLICED_BY[name], SLICED_BY[name])
            df = jdbc.read_balanced(spark, self.url, table, by, self.slices, self.properties)
        else:
            df = jdbc.read_jdbc(spark, self.url, table, self.properties)
        if schema is None:
            return df.withColumnsRenamed({theirs: ours for ours, theirs in renamed.items()})
        return df.select(*[df[renamed.get(f.name, f.name)].cast(f.dataType).alias(f.name) for f in schema.fields])


def configured_database(spark: SparkSession, url: str) -> Database:
    """The database at ``url`` with the session's connection properties."""
    configured = session.jdbc_settings(spark)
    return Database(url, configured[1] if configured else {}, slices=int(spark.conf.get(session.PREFIX + "jdbc.slices", "8")))


def table_path(base_dir: str, name: str) -> str:
    return f"{base_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base_dir: str | Database, name: str, schema=None) -> DataFrame:
    """Read table ``name`` stored as ``<base_dir>/<name>.parquet``, or from a
    database when ``base_dir`` is a ``Database`` or a ``jdbc:`` URL.

    Giving the schema skips footer-based schema discovery and pins the types
    the reports expect; Catalyst still prunes columns and pushes filters into
    the scan (into the database's query for a JDBC table).
    """
    if isinstance(base_dir, str) and base_dir.startswith("jdbc:"):
        base_dir = configured_database(spark, base_dir)
    if isinstance(base_dir, Database):
        return base_dir.read(spark, name, schema)
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(table_path(base_dir, name))


def sales(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "sale_facts", schemas.SALES)


def distributors(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "distributors", schemas.DISTRIBUTORS)


def sale_feed(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "sale_feed", schemas.FEED)


def sale_csv_lines(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "sale_csv_lines", schemas.CSV_LINES)


def distributor_csv_lines(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "distributor_csv_lines", schemas.CSV_LINES)
