"""Encoding of texts as vocabulary pieces, and decoding.

Texts of ordinary length are segmented in one pass. A giant text is split into
chunks that are worked on independently, in three steps:

1. Each chunk yields a transfer matrix: the best score from each place where
   the first piece may begin to each place where the last may end, as pieces
   reach across chunk borders.
2. The matrices are combined in order by the (max, +) product, which gives the
   best scores at every border.
3. With those, each chunk traces its pieces back alone, for every end it may
   have; the ends that meet make the whole path.

Null and empty texts have no pieces and decode to an empty text. Repeated rows
are encoded alike.
"""

from __future__ import annotations

import zlib
from array import array
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from distrilytics.llm.arrays import slices
from distrilytics.llm.tables import in_batches, shared_table
from distrilytics.llm.unigram import BLANK, Remembered, Segmenter, read_vocabulary, units

GIANT = 65_536
"""Characters from which a text is split."""
CHUNK = 16_384


def transfer_matrix(segmenter: Segmenter, text: str, size: int) -> np.ndarray:
    """Best scores from entry ``i`` (a piece begins at character i) to exit
    ``j`` (the piece that crosses the chunk's end ends j characters behind
    it). ``text`` holds the chunk's ``size`` characters and those that its
    last pieces may reach."""
    reach = segmenter.longest
    best = np.full((size + reach, reach), -np.inf)
    best[np.arange(reach), np.arange(reach)] = 0.0
    for end, here in enumerate(segmenter.matches(text), 1):
        for length, score, _ in here:
            if end - length < size:
                np.maximum(best[end], best[end - length] + score, out=best[end])
    return best[size:size + reach].T


def combined(before: np.ndarray, after: np.ndarray) -> np.ndarray:
    """The (max, +) product."""
    return (before[..., :, None] + after).max(-2)


def traces(segmenter: Segmenter, text: str, size: int, entry: np.ndarray) -> list[tuple[int, bytes] | None]:
    """For each exit: the entry its best path comes from and its ids, given
    the best scores at the entries; None where no path ends."""
    reach = segmenter.longest
    best = np.full(size + reach, -np.inf)
    best[:reach] = entry
    best = best.tolist()
    back: list = [None] * len(best)
    for end, here in enumerate(segmenter.matches(text), 1):
        for length, score, i in here:
            # A piece from before the chunk starts earlier than any here, so it wins a tie.
            if end - length < size and best[end - length] + score > best[end]:
                best[end], back[end] = best[end - length] + score, (length, i)
    out: list = []
    for exit_at in range(size, size + reach):
        ids, at = [], exit_at
        while at < len(back) and back[at] is not None:
            length, i = back[at]
            ids.append(segmenter.ids_of(i, text[at - 1]))
            at -= length
        reached = exit_at < len(best) and best[exit_at] > -np.inf
        out.append((at, np.array([i for part in reversed(ids) for i in part], "<i4").tobytes()) if reached else None)
    return out


def decode(ids: list[int], pieces: list[bytes]) -> str:
    """The text of some ids: blanks restored, the leading one removed."""
    return b"".join(map(pieces.__getitem__, ids)).decode("utf-8", "replace").replace(BLANK, " ")[1:]


def _piece_bytes(vocabulary: dict) -> list[bytes]:
    out = [b""] * (1 + max([i for _, i in vocabulary["pieces"].values()] + vocabulary["bytes"]))
    for piece, (_, i) in vocabulary["pieces"].items():
        out[i] = piece.encode()
    for byte, i in enumerate(vocabulary["bytes"]):
        out[i] = bytes([byte])
    return out


_CODES = "doc_id long, n_pieces long, ids_crc32 long, restored boolean, ids binary"
_CHUNKS = "row long, chunk int, size int, part string"


def _described(doc_ids: pa.Array, texts: list, codes: list[bytes], pieces: list[bytes], with_ids: bool) -> pa.RecordBatch:
    restored = [decode(np.frombuffer(c, "<i4").tolist(), pieces) == (t or "") for t, c in zip(texts, codes)]
    return pa.RecordBatch.from_arrays(
        [doc_ids, pa.array([len(c) // 4 for c in codes], pa.int64()), pa.array([zlib.crc32(c) for c in codes], pa.int64()),
         pa.array(restored, pa.bool_()), pa.array(codes if with_ids else [None] * len(codes), pa.binary())],
        names=["doc_id", "n_pieces", "ids_crc32", "restored", "ids"])


def _columns(batches: Iterator[pa.RecordBatch], *names: str) -> Iterator[tuple]:
    for batch in batches:
        yield from zip(*(batch.column(n).to_pylist() for n in names))


def _rows(names: tuple[str, ...], kinds: tuple, rows: list[tuple]) -> pa.RecordBatch:
    columns = list(zip(*rows)) or [()] * len(names)
    return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds)], names=list(names))


def encode_documents(docs: DataFrame, model_path: str | None = None, with_ids: bool = True, giant: int = GIANT,
                     chunk: int = CHUNK) -> DataFrame:
    """Per document: its ids (little-endian 32-bit numbers, null unless
    ``with_ids``), their number and checksum, and whether they decode to the
    text. ``chunk`` must be at least as long as the longest piece."""
    vocabulary = docs.sparkSession.sparkContext.broadcast(read_vocabulary(model_path))
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    long = F.coalesce(F.length("text") >= giant, F.lit(False))

    def ordinary(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode, pieces = Segmenter(vocabulary.value).encode, _piece_bytes(vocabulary.value)
        known = Remembered(lambda unit: array("i", encode(unit)).tobytes())
        for batch in slices(batches):
            found = batch.column("text").to_pylist()
            codes = [b"".join(map(known.__getitem__, units(text))) if text else b"" for text in found]
            yield _described(batch.column("doc_id"), found, codes, pieces, with_ids)

    def split(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        reach = max(map(len, vocabulary.value["pieces"]))
        for row, text in _columns(batches, "row", "text"):
            marked = (BLANK + text).replace(" ", BLANK)
            starts = list(range(0, max(1, len(marked) - reach), chunk))
            ends = [*starts[1:], len(marked)]
            yield _rows(("row", "chunk", "size", "part"), (pa.int64(), pa.int32(), pa.int32(), pa.string()),
                        [(row, i, b - a, marked[a:b + reach - 1]) for i, (a, b) in enumerate(zip(starts, ends))])

    def transfer(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        segmenter = Segmenter(vocabulary.value)
        for row, number, size, part in _columns(batches, "row", "chunk", "size", "part"):
            yield _rows(("row", "chunk", "matrix"), (pa.int64(), pa.int32(), pa.binary()),
                        [(row, number, transfer_matrix(segmenter, part, size).tobytes())])

    def enter(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Best scores at the start of each chunk of a text."""
        for row, steps in _columns(batches, "row", "steps"):
            reach = int((len(steps[0]["matrix"]) // 8) ** 0.5)
            scores, out = np.full(reach, -np.inf), []
            scores[0] = 0.0
            for step in steps:
                out.append((row, step["chunk"], scores.tobytes()))
                scores = combined(scores, np.frombuffer(step["matrix"]).reshape(reach, reach))
            yield _rows(("row", "chunk", "entry"), (pa.int64(), pa.int32(), pa.binary()), out)

    def trace(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        segmenter = Segmenter(vocabulary.value)
        for row, number, size, part, entry in _columns(batches, "row", "chunk", "size", "part", "entry"):
            found = [t or (-1, b"") for t in traces(segmenter, part, size, np.frombuffer(entry))]
            yield _rows(("row", "chunk", "entries", "ids"), (pa.int64(), pa.int32(), pa.list_(pa.int32()), pa.list_(pa.binary())),
                        [(row, number, [t[0] for t in found], [t[1] for t in found])])

    def meet(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pieces = _piece_bytes(vocabulary.value)
        for batch in batches:
            codes = []
            for steps in batch.column("steps").to_pylist():
                exit_at, parts = 0, []
                for step in reversed(steps):
                    parts.append(step["ids"][exit_at])
                    exit_at = step["entries"][exit_at]
                codes.append(b"".join(reversed(parts)))
            yield _described(batch.column("doc_id"), batch.column("text").to_pylist(), codes, pieces, with_ids)

    def in_order(steps: DataFrame, *columns: str) -> DataFrame:
        return steps.groupBy("row").agg(F.sort_array(F.collect_list(F.struct("chunk", *columns))).alias("steps"))

    def spread(chunks: DataFrame) -> DataFrame:
        """A chunk is little data but much work, so it is dealt out by number, not by size."""
        return chunks.repartition(int(chunks.sparkSession.conf.get("spark.sql.shuffle.partitions")), "row", "chunk")

    giants = shared_table(texts.filter(long).withColumn("row", F.monotonically_increasing_id()))
    chunks = shared_table(giants.transform(in_batches, split, _CHUNKS))
    matrices = chunks.transform(spread).transform(in_batches, transfer, "row long, chunk int, matrix binary")
    entries = in_order(matrices, "matrix").transform(in_batches, enter, "row long, chunk int, entry binary")
    traced = chunks.join(entries, ["row", "chunk"]).transform(spread).transform(in_batches, trace, "row long, chunk int, entries array<int>, ids array<binary>")
    whole = giants.join(in_order(traced, "entries", "ids"), "row").select("doc_id", "text", "steps").transform(in_batches, meet, _CODES)
    return texts.filter(~long).transform(in_batches, ordinary, _CODES).union(whole)
