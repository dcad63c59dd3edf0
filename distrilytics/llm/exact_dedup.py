"""Exact deduplication with an extendible-hash index on shared files.

Texts are equal when they are identical without white space. A 64-bit key of
the bare text leads to a bucket: the directory starts with one bucket and
doubles until no bucket holds too many keys or ``MAX_DEPTH`` bits are used.
Each owner task gets whole buckets, sorted by key, and compares the bytes of
all texts with one key: different texts with one key form a chain, and texts
are equal if they have the same key and the same link of its chain. Texts with
a key of their own need no comparison. Owners are sent a text once per task
that read it, however many copies it has; the index, a shared table with one
entry per text sent, leads the copies to their link.

Null text counts as empty, and empty texts equal each other. Of equal texts
the one with the most characters before white space was removed stays, then
the smallest doc_id (null last), then any one of wholly repeated rows.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, functions as F

from distrilytics.llm.arrays import slices
from distrilytics.llm.tables import attach, in_batches, shared_table

MAX_DEPTH = 16
"""Bits of the key the directory may use; it has at most 2**16 entries."""
BUCKET_KEYS = 4096
"""Keys in a bucket before it splits."""
REMEMBERED_CHARS = 16 * 1024 * 1024
"""Text a reading task keeps to know copies again; a forgotten text is sent once more."""


def bare_text() -> Column:
    """The text without blanks, tabs and line breaks; null becomes empty."""
    return F.translate(F.coalesce("text", F.lit("")), " \t\n\x0b\f\r", "")


def bucket_depths(keys_at: np.ndarray, bucket_keys: int = BUCKET_KEYS) -> np.ndarray:
    """Local depth of the bucket of each finest prefix, given the number of
    keys under each: every overfull bucket splits in two until it fits."""
    finest = int(np.log2(len(keys_at)))
    depths = np.full(len(keys_at), finest)
    for depth in range(finest, -1, -1):
        inside = keys_at.reshape(1 << depth, -1).sum(1)
        depths[np.repeat(inside <= bucket_keys, len(keys_at) >> depth)] = depth
    return depths


def directory(keys: DataFrame, bucket_keys: int = BUCKET_KEYS) -> DataFrame:
    """(prefix, bucket) for the finest prefixes that have keys."""
    prefix = F.shiftrightunsigned("key", 64 - MAX_DEPTH)
    counts = keys.groupBy(prefix.cast("int").alias("prefix")).agg(F.count_distinct("key")).collect()  # at most 2**16 rows
    keys_at = np.zeros(1 << MAX_DEPTH, np.int64)
    for p, n in counts:
        keys_at[p] = n
    depths = bucket_depths(keys_at, bucket_keys)
    rows = [(p, int(p >> (MAX_DEPTH - depths[p]) | 1 << depths[p])) for p, _ in counts]
    return keys.sparkSession.createDataFrame(rows, "prefix int, bucket int")


_READ = "doc_id long, text_key long, text_sha256 string, n_chars int, key long, row long, bare string, sent_as long"
_INDEX = pa.schema([("bucket", pa.int32()), ("key", pa.int64()), ("link", pa.int32()), ("sent_as", pa.int64())])


def _first_copies(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Every row with the row whose text is sent for it (``sent_as``); only
    that one keeps its text, so a text that fills a third of the table
    reaches its owner a few times only."""
    known: dict[str, int] = {}
    size = 0
    for batch in slices(batches, "bare"):
        texts, sent_as = batch.column("bare").to_pylist(), batch.column("row").to_pylist()
        for i, text in enumerate(texts):
            first = known.get(text)
            if first is not None:
                texts[i], sent_as[i] = None, first
                continue
            if size + len(text) > REMEMBERED_CHARS:
                known, size = {}, 0
            known[text] = sent_as[i]
            size += len(text)
        kept = [batch.column(c) for c in batch.schema.names if c != "bare"]
        yield pa.RecordBatch.from_arrays([*kept, pa.array(texts, pa.string()), pa.array(sent_as, pa.int64())],
                                         names=[*(c for c in batch.schema.names if c != "bare"), "bare", "sent_as"])


def _chain(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The link of each text sent: its place among the different texts of its key."""
    key, links = None, {}
    for batch in slices(batches, "bare"):
        found = []
        for k, bare in zip(batch.column("key").to_pylist(), batch.column("bare").to_pylist()):
            if k != key:
                key, links = k, {}
            found.append(links.setdefault(bare, len(links)))
        yield pa.RecordBatch.from_arrays([batch.column("bucket"), batch.column("key"), pa.array(found, pa.int32()), batch.column("sent_as")],
                                         schema=_INDEX)


def find_copies(docs: DataFrame, bucket_keys: int = BUCKET_KEYS, key: Callable[[Column], Column] = F.xxhash64) -> DataFrame:
    """One row per document: ``keep_id``, ``group_size``, ``kept``,
    ``text_sha256`` of the bare text and ``text_key``, a hash of the text that
    with doc_id finds the row again. ``key`` makes the 64-bit key of a bare
    text; one that gives different texts the same key only lengthens chains."""
    bare = bare_text()
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.xxhash64("text").alias("text_key"), F.sha2(bare, 256).alias("text_sha256"),
                        F.coalesce(F.length("text"), F.lit(0)).alias("n_chars"), key(bare).alias("key"), bare.alias("bare"))
    prints = shared_table(texts.drop("bare"))
    repeated = shared_table(prints.groupBy("key").agg(F.count(F.lit(1)).alias("n")).filter("n > 1").select("key"))
    read = attach(texts, repeated, ["key"], "left_semi").withColumn("row", F.monotonically_increasing_id())
    read = shared_table(read.select("doc_id", "text_key", "text_sha256", "n_chars", "key", "row", "bare").transform(in_batches, _first_copies, _READ))
    prefix = F.shiftrightunsigned("key", 64 - MAX_DEPTH).cast("int")
    owned = read.filter("bare is not null").withColumn("prefix", prefix).join(F.broadcast(directory(repeated, bucket_keys)), "prefix")
    index = shared_table(owned.select("bucket", "key", "bare", "sent_as").repartition("bucket").sortWithinPartitions("bucket", "key")
                         .transform(in_batches, _chain, "bucket int, key long, link int, sent_as long"))
    linked = attach(read.drop("bare"), index.select("sent_as", "link"), ["sent_as"])
    first = F.min(F.struct((-F.col("n_chars")).alias("a"), F.col("doc_id").isNull().alias("b"), "doc_id", "row"))
    groups = shared_table(linked.groupBy("key", "link").agg(F.count(F.lit(1)).alias("group_size"), first.alias("first"))
                          .select("key", "link", "group_size", F.col("first.doc_id").alias("keep_id"), F.col("first.row").alias("keep_row")))
    copies = attach(linked, groups, ["key", "link"]).select(
        "doc_id", "keep_id", "group_size", (F.col("row") == F.col("keep_row")).alias("kept"), "text_sha256", "text_key")
    alone = attach(prints, repeated, ["key"], "left_anti").select(
        "doc_id", F.col("doc_id").alias("keep_id"), F.lit(1).cast("long").alias("group_size"), F.lit(True).alias("kept"), "text_sha256", "text_key")
    return alone.union(copies)
