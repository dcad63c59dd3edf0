"""Database tables over JDBC: parallel sliced reads and mode-honouring writes."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window, functions as F

from distrilytics.sources.files import check_mode


def write_jdbc(df: DataFrame, url: str, table: str, mode: str = "overwrite",
               properties: dict | None = None, batch_size: int = 10_000,
               num_partitions: int | None = None, truncate: bool = False) -> None:
    """Write ``df`` to ``table``.

    Each task opens its own connection and commits its own rows, so a write is
    not atomic; ``num_partitions`` caps the connections the database sees and
    ``truncate`` keeps the table definition on overwrite.
    """
    options = dict(properties or {})
    options.update({"batchsize": str(batch_size), "truncate": str(truncate).lower()})
    if num_partitions:
        options["numPartitions"] = str(num_partitions)
    df.write.mode(check_mode(mode)).jdbc(url=url, table=table, properties=options)


def column_bounds(spark: SparkSession, url: str, table: str, column: str,
                  properties: dict | None = None, quote: str = '"') -> tuple[int | None, int | None]:
    """Smallest and largest value of ``column``, computed by the database.

    The column is quoted (ANSI double quotes by default) as Spark quotes the
    columns of the tables it creates."""
    name = f"{quote}{column}{quote}"
    query = f"(SELECT MIN({name}) AS lo, MAX({name}) AS hi FROM {table}) bounds"
    row = spark.read.jdbc(url=url, table=query, properties=dict(properties or {})).first()
    return (None, None) if row is None else (row[0], row[1])


def read_jdbc(spark: SparkSession, url: str, table: str, properties: dict | None = None,
              partition_column: str | None = None, num_partitions: int = 1,
              lower_bound: int | None = None, upper_bound: int | None = None,
              fetch_size: int = 10_000) -> DataFrame:
    """Read a whole table, in ``num_partitions`` parallel range slices of
    ``partition_column`` when one is given.

    Spark turns the bounds into ``WHERE`` ranges; the first slice also takes
    the rows whose slicing column is NULL and the outer slices are open-ended,
    so every row is read exactly once whatever the bounds. Missing bounds are
    asked from the database.
    """
    props = dict(properties or {})
    props["fetchsize"] = str(fetch_size)
    if partition_column is None or num_partitions <= 1:
        return spark.read.jdbc(url=url, table=table, properties=props)
    if lower_bound is None or upper_bound is None:
        lo, hi = column_bounds(spark, url, table, partition_column, properties)
        lower_bound = lo if lower_bound is None else lower_bound
        upper_bound = hi if upper_bound is None else upper_bound
    if lower_bound is None or upper_bound is None or lower_bound >= upper_bound:
        return spark.read.jdbc(url=url, table=table, properties=props)
    return spark.read.jdbc(url=url, table=table, column=partition_column,
                           lowerBound=int(lower_bound), upperBound=int(upper_bound),
                           numPartitions=num_partitions, properties=props)


def balanced_bounds(spark: SparkSession, url: str, table: str, column: str, slices: int,
                    properties: dict | None = None, quote: str = '"') -> list:
    """At most ``slices - 1`` values that cut ``column`` into ranges of about
    equally many rows.

    The database counts the rows of each value, so the column should have a
    bounded number of them, as a date has; only the cuts reach the driver."""
    name = f"{quote}{column}{quote}"
    query = f"(SELECT {name} AS cut_value, COUNT(*) AS value_rows FROM {table} WHERE {name} IS NOT NULL GROUP BY {name}) counts"
    counts = spark.read.jdbc(url=url, table=query, properties=dict(properties or {}))
    before = F.sum("value_rows").over(Window.orderBy("cut_value")) - F.col("value_rows")
    total = F.sum("value_rows").over(Window.partitionBy())
    cuts = (counts.select("cut_value", F.floor(before * slices / total).alias("slice"))
            .groupBy("slice").agg(F.min("cut_value").alias("cut")).orderBy("slice").collect())
    return [r["cut"] for r in cuts[1:]]


def read_balanced(spark: SparkSession, url: str, table: str, column: str, slices: int, properties: dict | None = None,
                  fetch_size: int = 10_000, quote: str = '"') -> DataFrame:
    """A whole table in up to ``slices`` parallel reads of about equal size,
    each a range of ``column``; the first also takes the rows without a value."""
    props = {**(properties or {}), "fetchsize": str(fetch_size)}
    cuts = balanced_bounds(spark, url, table, column, slices, properties, quote) if slices > 1 else []
    if not cuts:
        return spark.read.jdbc(url=url, table=table, properties=props)
    name = f"{quote}{column}{quote}"
    values = [str(c) if isinstance(c, (int, float)) else f"'{c}'" for c in cuts]
    ranges = [f"{name} >= {a} AND {name} < {b}" for a, b in zip(values, values[1:])]
    return spark.read.jdbc(url=url, table=table, properties=props, predicates=[
        f"{name} < {values[0]} OR {name} IS NULL", *ranges, f"{name} >= {values[-1]}"])
