"""Removal of long byte strings that occur more than once in a corpus.

Every byte covered by a string of a given length (``LENGTH`` bytes if not said
otherwise) that also starts elsewhere, in the same document or another, is
removed from all its occurrences.

The search sorts text positions with the rank of what they begin, at growing
lengths, as suffix-array construction by prefix doubling does, and drops a
position as soon as its rank is unique:

1. A content-defined sample of positions (each window of that length holds
   one, the same one wherever the window occurs) is ranked by ``SEED`` bytes.
2. Around the positions left, all windows that hold one position are ranked
   together; a rank that repeats settles them all.
3. The windows left are ranked in blocks of ``BLOCK`` by what the block shares,
   then one by one at the full length.

Ranks are 64-bit names of the bytes, so equal strings have equal ranks in any
task and only ranks are shuffled, never texts.

Null text counts as empty. Wholly repeated rows are occurrences of their own.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F
from pyspark.sql.types import StructType

from distrilytics.llm.arrays import Texts, U, mix, slices
from distrilytics.llm.tables import attach, in_batches, shared_table

LENGTH = 400
SEED = 64
BLOCK = 16
_DOC = ["doc_id", "text_key"]


def _smallest_ahead(values: np.ndarray, width: int, smallest=np.minimum, fill=U(2**64 - 1)) -> np.ndarray:
    """The smallest of ``width`` values from each position on."""
    n = len(values)
    padded = np.full(-(-n // width) * width, fill, values.dtype)
    padded[:n] = values
    rows = padded.reshape(-1, width)
    before = smallest.accumulate(rows, 1).ravel()
    after = smallest.accumulate(rows[:, ::-1], 1)[:, ::-1].ravel()
    return smallest(after[:n - width + 1], before[width - 1:n])


def sampled_positions(seeds: np.ndarray, reach: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """For the names of all seeds of one text, of which ``reach`` lie in a
    window: runs of window starts that share a sampled position, as (first
    start, last start, position). A window's position is the first of its
    smallest seed names."""
    low = _smallest_ahead(seeds, reach)
    n = len(low)
    # A seed is some window's smallest exactly if it equals the largest minimum of the windows that hold it.
    padded = np.concatenate([np.zeros(reach - 1, np.uint64), low, np.zeros(reach - 1, np.uint64)])
    sampled = np.flatnonzero(_smallest_ahead(padded, reach, np.maximum, U(0)) == seeds)
    inside = sampled[sampled < n - 1]
    left = inside[low[inside] == seeds[inside]] + 1  # where a window no longer holds its position
    breaks = np.concatenate([[0], np.flatnonzero(low[1:] != low[:-1]) + 1, left])
    first = np.unique(breaks)
    place = np.searchsorted(sampled, first)
    while len(wrong := np.flatnonzero(seeds[sampled[place]] != low[first])):
        place[wrong] += 1
    return first, np.append(first[1:] - 1, n - 1), sampled[place]


def _positions(length: int):
    def positions(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            texts = Texts(batch.column("text"))
            names = texts.names()
            rows, parts = [], []
            for i in np.flatnonzero(np.diff(texts.offsets) >= length):
                start, end = texts.offsets[i], texts.offsets[i + 1]
                at = np.arange(start, end - SEED + 1)
                seeds = names.of(at, at + SEED)
                first, last, position = sampled_positions(seeds, length - SEED + 1)
                together = names.of(start + first, start + last + length) ^ mix((position - first).astype(np.uint64))
                parts.append((first, last, position, seeds[position], together))
                rows.append(np.full(len(first), i))
            row = np.concatenate(rows or [np.zeros(0, int)])
            first, last, position, seed, together = (np.concatenate(x) for x in zip(*parts)) if parts else [np.zeros(0, np.int64)] * 5
            yield pa.RecordBatch.from_arrays(
                [batch.column(c).take(pa.array(row)) for c in _DOC]
                + [pa.array(x.astype(np.int32)) for x in (first, last, position)]
                + [pa.array(x.view(np.int64)) for x in (seed, together)],
                names=[*_DOC, "first", "last", "position", "seed", "together"])

    return positions


def _excerpts(length: int):
    def excerpts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """The bytes that the unsettled windows of a document cover."""
        for batch in slices(batches):
            out: list[tuple] = []
            for doc_id, key, text, runs in zip(*(batch.column(c).to_pylist() for c in (*_DOC, "text", "runs"))):
                data = text.encode()
                out += [(doc_id, key, r["first"], r["last"], r["position"], data[r["first"]:r["last"] + length]) for r in runs]
            columns = list(zip(*out)) or [()] * 6
            kinds = (pa.int64(), pa.int64(), pa.int32(), pa.int32(), pa.int32(), pa.binary())
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, kinds)],
                                             names=[*_DOC, "first", "last", "position", "excerpt"])

    return excerpts


def _window_ranks(width: int, length: int):
    """Ranks of blocks of ``width`` windows: ``shared`` names the bytes that
    all windows of the block have, ``all`` those that they cover together."""

    def rank(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "excerpt"):
            texts = Texts(batch.column("excerpt").cast(pa.large_binary()).view(pa.large_string()))
            names = texts.names()
            first, last, position = (batch.column(c).to_numpy().astype(np.int64) for c in ("first", "last", "position"))
            near, far = (position - last) // width, (position - first) // width
            count = far - near + 1
            row = np.repeat(np.arange(len(first)), count)
            block = near[row] + np.arange(len(row)) - np.repeat(np.cumsum(count) - count, count)
            if width == 1 and "blocks" in batch.schema.names:
                open_blocks = batch.column("blocks")
                lengths = np.diff(open_blocks.offsets.to_numpy())
                wanted = np.repeat(np.arange(len(first)), lengths) << 32 | open_blocks.flatten().to_numpy().astype(np.int64)
                keep = np.isin(row << 32 | block // BLOCK, wanted)
                row, block = row[keep], block[keep]
            base = texts.offsets[:-1][row] - first[row]
            start = np.maximum(position[row] - (block + 1) * width + 1, first[row])
            end = np.minimum(position[row] - block * width, last[row])
            core_start, core_end = base + position[row] - block * width, base + position[row] - (block + 1) * width + 1 + length
            salt = mix(block.astype(np.uint64) + U(width << 32))
            shared = names.of(core_start, core_end) ^ salt
            together = names.of(base + start, base + end + length) ^ mix(salt + (position[row] - start).astype(np.uint64))
            yield pa.RecordBatch.from_arrays(
                [batch.column("site").take(pa.array(row)), pa.array(block.astype(np.int32)), pa.array(start.astype(np.int32)),
                 pa.array(end.astype(np.int32)), pa.array(shared.view(np.int64)), pa.array(together.view(np.int64))],
                names=["site", "block", "first", "last", "shared", "all"])

    return rank


_RANKS = "site long, block int, first int, last int, shared long, all long"


def _repeated(ranks: DataFrame, column: str) -> DataFrame:
    return shared_table(ranks.groupBy(column).agg(F.count(F.lit(1)).alias("n")).filter("n > 1").select(column))


def repeated_spans(docs: DataFrame, length: int = LENGTH) -> DataFrame:
    """(doc_id, text_key, spans): start and end, in turn, of the byte ranges of
    each document that repeated strings cover, each as long as it can be;
    documents without any are left out."""
    positions = shared_table(docs.transform(in_batches,
        _positions(length), "doc_id long, text_key long, first int, last int, position int, seed long, together long"))
    seeded = shared_table(attach(positions, _repeated(positions, "seed"), ["seed"], "left_semi"))
    whole = _repeated(seeded, "together")
    settled = attach(seeded, whole, ["together"], "left_semi").select(*_DOC, "first", "last")

    one = F.min(F.struct(*_DOC, "first", "last", "position")).alias("one")
    different = shared_table(seeded.groupBy("seed", "together").agg(one))
    unsettled = attach(different, _repeated(different, "seed"), ["seed"], "left_semi").select("one.*")
    runs = shared_table(unsettled.groupBy(*_DOC).agg(F.collect_list(F.struct("first", "last", "position")).alias("runs")))
    excerpts = shared_table(attach(docs, runs, _DOC, "inner").select(*_DOC, "text", "runs").transform(in_batches,
        _excerpts(length), "doc_id long, text_key long, first int, last int, position int, excerpt binary")
        .withColumn("site", F.monotonically_increasing_id()))

    blocks = shared_table(excerpts.select("site", "first", "last", "position", "excerpt").transform(in_batches, _window_ranks(BLOCK, length), _RANKS))
    again = _repeated(blocks, "all").withColumn("settled", F.lit(True))
    marked = shared_table(attach(attach(blocks, _repeated(blocks, "shared"), ["shared"], "left_semi"), again, ["all"])
                          .withColumn("settled", F.coalesce("settled", F.lit(False))))
    # An open block's windows may repeat in a settled block, of which one of each kind is enough.
    beside = shared_table(marked.filter("not settled").select("shared").distinct())
    kinds = attach(marked.filter("settled"), beside, ["shared"], "left_semi").groupBy("shared", "all").agg(
        F.min(F.struct("site", "block")).alias("one"))
    needed = marked.filter("not settled").select("site", "block").union(kinds.select("one.*"))
    open_sites = shared_table(needed.groupBy("site").agg(F.collect_set("block").alias("blocks")))
    windows = shared_table(attach(excerpts, open_sites, ["site"], "inner")
                           .select("site", "first", "last", "position", "excerpt", "blocks").transform(in_batches, _window_ranks(1, length), _RANKS)
                           .select("site", "first", "last", "all"))
    single = (attach(windows, _repeated(windows, "all"), ["all"], "left_semi").select("site", "first", "last")
              .union(marked.filter("settled").select("site", "first", "last")))
    by_site = shared_table(single.groupBy("site").agg(F.collect_list(F.struct("first", "last")).alias("found")))
    found = attach(excerpts.select("site", *_DOC), by_site, ["site"], "inner").select(*_DOC, F.inline("found"))
    runs = settled.union(found).groupBy(*_DOC).agg(F.collect_set(F.struct("first", "last")).alias("runs"))
    return shared_table(runs.transform(in_batches, _merge(length), "doc_id long, text_key long, spans array<int>"))


def merged(first: np.ndarray, last: np.ndarray, length: int) -> np.ndarray:
    """Start and end, in turn, of the bytes covered by runs of window starts."""
    order = np.argsort(first, kind="stable")
    start, end = first[order], np.maximum.accumulate(last[order] + length)
    apart = np.flatnonzero(start[1:] > end[:-1]) + 1
    return np.stack([start[np.append(0, apart)], end[np.append(apart - 1, -1)]], 1).ravel()


def _merge(length: int):
    def merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not batch.num_rows:
                continue
            runs = batch.column("runs")
            bounds, (first, last) = runs.offsets.to_numpy(), (x.to_numpy() for x in runs.values.flatten())
            spans = [merged(first[a:b], last[a:b], length) for a, b in zip(bounds[:-1], bounds[1:])]
            yield pa.RecordBatch.from_arrays(
                [*(batch.column(c) for c in _DOC), pa.array(spans, pa.list_(pa.int32()))], names=[*_DOC, "spans"])

    return merge


def _cut(with_text: bool):
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            rows = []
            for text, spans in zip(batch.column("text").to_pylist(), batch.column("spans").to_pylist()):
                data = (text or "").encode()
                borders = [0, *(spans or []), len(data)]
                removed = len(borders) > 2
                kept = b"".join(data[a:b] for a, b in zip(borders[::2], borders[1::2])) if removed else data
                rows.append((len(data), len(data) - len(kept), len(borders) // 2 - 1, hashlib.sha256(kept).hexdigest(),
                             (text if not removed else kept.decode("utf-8", "ignore")) if with_text else None))
            kinds = (pa.int64(), pa.int64(), pa.int64(), pa.string(), pa.string())
            yield pa.RecordBatch.from_arrays(
                [batch.column("document")] + [pa.array(c, t) for c, t in zip(zip(*rows), kinds)],
                names=["document", "n_bytes", "n_removed", "n_spans", "kept_sha256", "kept_text"])

    return cut


def remove_repeats(docs: DataFrame, length: int = LENGTH, with_text: bool = True) -> DataFrame:
    """One row per document: ``document`` (its columns but the text), sizes,
    the number of removed runs, the digest of the bytes that stay and, if asked
    for, the text that stays (a character that lost a byte is left out)."""
    others = F.struct("doc_id", *(f"`{c}`" for c in docs.columns if c not in ("doc_id", "text"))).alias("document")
    keyed = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.xxhash64("text").alias("text_key"), "text", others)
    spans = repeated_spans(keyed.drop("document"), length)
    schema = StructType([keyed.schema["document"], *StructType.fromDDL(
        "n_bytes long, n_removed long, n_spans long, kept_sha256 string, kept_text string").fields])
    return attach(keyed, spans, _DOC).select("document", "text", "spans").transform(in_batches, _cut(with_text), schema)
