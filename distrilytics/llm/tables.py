"""Tables a job writes to shared storage between its steps, and joins with them.

A step's result is written as Parquet under ``spark.checkpoint.dir`` and read
back, which cuts its lineage: a lost executor costs only its running tasks.
"""

from __future__ import annotations

import atexit
import tempfile
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession, functions as F
from pyspark.sql import types as T

from distrilytics.session import checkpoint_root, unique_suffix

MAX_BROADCAST_BYTES = 32 * 1024 * 1024
"""Largest measured size of a join side that is copied to every executor."""

BATCH_BYTES = 4 * 1024 * 1024
"""Data sent at once to a Python worker; a longer row is sent alone."""
_BATCH_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"

_made: list[tuple] = []  # the store of each folder made, and its path there


def shared_root(spark: SparkSession) -> str:
    """The folder every executor can read: ``spark.checkpoint.dir``. Where it
    is unset, a single machine uses a temporary folder; a cluster must set it."""
    root = checkpoint_root(spark)
    if root is None:
        if not spark.sparkContext.master.split("[")[0] == "local":
            raise ValueError("set spark.checkpoint.dir to a folder that all executors share")
        root = tempfile.mkdtemp(prefix="distrilytics-")
        spark.conf.set("spark.checkpoint.dir", root)
    return root


def new_folder(spark: SparkSession) -> str:
    """A path for one table of this run; it is removed when Python exits."""
    if not _made:
        atexit.register(_remove_from, 0)
    path = f"{shared_root(spark)}/distrilytics-{unique_suffix()}"
    at = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    _made.append((at.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), at))
    return path


@contextmanager
def tables_of_a_step() -> Iterator[None]:
    """Remove the tables made within the block when it ends; what is needed
    later must have been written to a folder made before it."""
    before = len(_made)
    try:
        yield
    finally:
        _remove_from(before)


def _remove_from(first: int) -> None:
    """Also works after the session has ended: the stores stay usable."""
    while len(_made) > first:
        store, at = _made.pop()
        store.delete(at, True)


def shared_table(df: DataFrame) -> DataFrame:
    """``df`` written to the shared folder and read back."""
    spark = df.sparkSession
    path = new_folder(spark)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def in_batches(df: DataFrame, function, schema: str | T.StructType) -> DataFrame:
    """``df.mapInArrow`` with batches of about ``BATCH_BYTES``. Both sides of a
    task buffer whole batches, and Spark's own limit of 64 MB is much for texts.
    The limit is a setting of the session; one that the user made stays."""
    if df.sparkSession.conf.get(_BATCH_SETTING, None) is None:
        df.sparkSession.conf.set(_BATCH_SETTING, BATCH_BYTES)
    return df.mapInArrow(function, schema)


def _width(column, kind: T.DataType):
    """Bytes of a value in memory, roughly; nested values count 8 a leaf."""
    if isinstance(kind, (T.StringType, T.BinaryType)):
        return F.coalesce(F.octet_length(column), F.lit(0)) + 16
    if isinstance(kind, T.ArrayType):
        inner = kind.elementType
        leaves = len(inner.fields) if isinstance(inner, T.StructType) else 1
        return F.greatest(F.size(column), F.lit(0)) * (8 * leaves + 8) + 16
    return F.lit(8)


def size_bytes(df: DataFrame) -> int:
    """Approximate size of ``df`` in memory, by one aggregate."""
    width = F.lit(16)
    for field in df.schema.fields:
        width = width + _width(F.col(field.name), field.dataType)
    return df.agg(F.sum(width.cast("long"))).first()[0] or 0


def attach(big: DataFrame, side: DataFrame, on: list[str], how: str = "left") -> DataFrame:
    """Join ``big`` with a shared table on columns that may be null (null
    meets null). The side is broadcast when it measures at most
    ``MAX_BROADCAST_BYTES``; else both sides shuffle, and adaptive execution
    splits the partitions of hot keys."""
    names = {c: f"_on_{i}" for i, c in enumerate(on)}
    renamed = side.withColumnsRenamed(names)
    if size_bytes(side) <= MAX_BROADCAST_BYTES:
        renamed = F.broadcast(renamed)
    match = None
    for c, other in names.items():
        same = big[c].eqNullSafe(renamed[other])
        match = same if match is None else match & same
    return big.join(renamed, match, how).drop(*names.values())
