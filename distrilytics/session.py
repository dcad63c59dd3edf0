"""Settings a job reads from the caller's SparkSession.

The library never builds a session. Jobs that write output or cut lineage
take their locations from the session so that a cluster can point them at
shared storage:

* ``spark.checkpoint.dir``: shared folder for checkpoints and streaming state;
* ``spark.distrilytics.output.dir``: root of the files the end-to-end jobs
  write; defaults to a folder inside ``spark.sql.warehouse.dir``;
* ``spark.distrilytics.jdbc.url`` (plus ``.user``, ``.password``,
  ``.driver``): database the jobs write tables to. Without it, tables are
  written to the Spark catalog;
* ``spark.distrilytics.jdbc.slices``: parallel reads of a database's sale table.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession

PREFIX = "spark.distrilytics."


def _conf(spark: SparkSession, key: str) -> str | None:
    value = spark.conf.get(key, None)
    return value or None


def checkpoint_root(spark: SparkSession) -> str | None:
    """The shared checkpoint folder the cluster names in ``spark.checkpoint.dir``."""
    root = _conf(spark, "spark.checkpoint.dir") or spark.sparkContext.getCheckpointDir()
    return root.rstrip("/") if root else None


def state_root(spark: SparkSession) -> str:
    """Shared folder for streaming checkpoints: the checkpoint folder, else a
    folder beside the job output (which lives in the shared warehouse)."""
    return checkpoint_root(spark) or output_root(spark) + "/_checkpoints"


def output_root(spark: SparkSession) -> str:
    """Root folder of the files the end-to-end jobs write."""
    root = _conf(spark, PREFIX + "output.dir")
    if root is None:
        root = _conf(spark, "spark.sql.warehouse.dir").rstrip("/") + "/distrilytics_output"
    return root.rstrip("/")


def jdbc_settings(spark: SparkSession) -> tuple[str, dict] | None:
    """The (url, connection properties) configured for table targets, if any."""
    url = _conf(spark, PREFIX + "jdbc.url")
    if url is None:
        return None
    props = {}
    for key in ("user", "password", "driver"):
        value = _conf(spark, PREFIX + "jdbc." + key)
        if value is not None:
            props[key] = value
    return url, props


def reliable_checkpoint(df: DataFrame) -> DataFrame:
    """Materialise ``df`` in the shared checkpoint folder and cut its lineage.

    Unlike a local checkpoint, the data survives the loss of the executor
    that computed it. Without a checkpoint folder the DataFrame is persisted
    to memory and disk instead, and a lost block is recomputed from lineage.
    """
    spark = df.sparkSession
    sc = spark.sparkContext
    root = checkpoint_root(spark)
    if root is None:
        return df.persist(StorageLevel.MEMORY_AND_DISK)
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(root)
    return df.checkpoint(eager=True)


def unique_suffix() -> str:
    """A short random suffix for folders a single run creates for itself."""
    return uuid.uuid4().hex[:12]


def remove_folder(spark: SparkSession, path: str) -> None:
    """Delete a folder that the caller made in this run, in any store."""
    at = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    at.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(at, True)


@contextmanager
def read_once(df: DataFrame) -> Iterator[DataFrame]:
    """``df`` as a Parquet copy in shared storage, for as long as the block
    runs: its source is read once, and each use reads the columns it needs."""
    spark = df.sparkSession
    path = f"{state_root(spark)}/read_once/{unique_suffix()}"
    try:
        df.write.parquet(path)
        yield spark.read.schema(df.schema).parquet(path)
    finally:
        remove_folder(spark, path)


EMBEDDED_DATABASE = ("jdbc:derby:memory:distrilytics;create=true",
                     {"driver": "org.apache.derby.jdbc.EmbeddedDriver"})
"""Derby bundled with Spark, running inside the JVM. It is only visible to
that JVM, so it serves single-machine runs and tests; a cluster must set
``spark.distrilytics.jdbc.url``."""


def database(spark: SparkSession) -> tuple[str, dict]:
    """The configured database, else, on a single machine, the embedded one."""
    configured = jdbc_settings(spark)
    if configured is not None:
        return configured
    if spark.sparkContext.master.split("[")[0] != "local":
        raise ValueError(f"set {PREFIX}jdbc.url: the embedded database is only visible to one machine")
    url, props = EMBEDDED_DATABASE
    return url, dict(props)
