"""Packing of documents into training sequences of related texts.

Documents are tokenized once and sorted over the whole corpus by their most
telling tokens, so that related ones meet wherever they were stored. Runs of
that order form shards. A shard has a BM25 inverted index over its tokens,
weighted by how many documents of the corpus hold each: the seed of a sequence
asks it for the unused documents that are most alike, which fill the window
one after the other; the last one is cut where the window ends, and its rest
begins the next sequence. So only a shard's last sequence has padding.

A document is its tokens and then an end token; null text counts as empty and
gives the end token alone. Repeated rows are packed each.
"""

from __future__ import annotations

import json
import os
import zlib
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, functions as F

from distrilytics.llm.arrays import slices
from distrilytics.llm.tables import in_batches, shared_table

WINDOW = 2048
END_TOKEN = 1
SHARD_TOKENS = 2_000_000
"""Tokens after which a task closes a shard."""
QUERY_TERMS = 24
"""Most telling tokens of the seed that make up its query."""
NEIGHBOURS = 32
"""Answers to one query; when they are used up, the index is asked again."""
PLACE_TERMS = 8
"""Most telling tokens of a document that give its place in the corpus."""
_K1, _B = 1.2, 0.75
_SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
_PIECES = ("doc_id long, start long, length long, ids_crc32 long, doc_tokens long, sequence_id long, offset long")


def read_vocabulary(path: str | None = None) -> tuple[dict[bytes, int], dict[str, int]]:
    """Token bytes and ids of a byte-level BPE file (by default that in
    TOKENIZER_DIR), whose ids follow the order of the merges, and the ids of
    its added tokens, which stand for their whole string wherever a text has
    it. The file writes each byte as a printable character."""
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), encoding="utf-8") as file:
        content = json.load(file)
    printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [b for b in range(256) if b not in printable]
    byte_of = {chr(b): b for b in printable} | {chr(256 + i): b for i, b in enumerate(others)}
    added = {t["content"]: t["id"] for t in content["added_tokens"]}
    return {bytes(byte_of[c] for c in token): i for token, i in content["model"]["vocab"].items() if token not in added}, added


class Corpus(NamedTuple):
    """What BM25 needs to know of all documents."""

    found: np.ndarray
    """Number of documents that hold each token."""
    documents: int
    mean_size: float

    @classmethod
    def of(cls, ids: list[np.ndarray]) -> Corpus:
        found = np.bincount(np.concatenate([np.unique(x) for x in ids]))
        return cls(found, len(ids), sum(map(len, ids)) / len(ids))

    def rarity(self) -> np.ndarray:
        return np.log1p((self.documents - self.found + 0.5) / (self.found + 0.5))

    def saturated(self, times: np.ndarray, size: np.ndarray | int) -> np.ndarray:
        """What a token's occurrences in a document of that size count."""
        return times * (_K1 + 1) / (times + _K1 * (1 - _B + _B * size / self.mean_size))


def place(ids: np.ndarray, corpus: Corpus, rarity: np.ndarray) -> bytes:
    """The most telling tokens that other documents hold too, the best first,
    as bytes that sort like the tokens' numbers."""
    terms, times = np.unique(ids, return_counts=True)
    telling = np.where(corpus.found[terms] > 1, rarity[terms] * corpus.saturated(times, len(ids)), 0)
    return terms[np.argsort(-telling, kind="stable")[:PLACE_TERMS]].astype(">u4").tobytes()


class Shard:
    """BM25 inverted index over the token arrays of some documents."""

    def __init__(self, ids: list[np.ndarray], corpus: Corpus):
        self.unused = np.ones(len(ids), bool)
        terms, times = zip(*(np.unique(x, return_counts=True) for x in ids))
        self.terms = terms
        sizes = np.array([len(x) for x in ids], float)
        doc = np.repeat(np.arange(len(ids)), [len(t) for t in terms])
        term, times = np.concatenate(terms), np.concatenate(times)
        order = np.argsort(term, kind="stable")
        self.docs, term, times = doc[order], term[order], times[order]
        self.bounds = np.searchsorted(term, np.arange(int(term[-1]) + 2))
        self.rarity = corpus.rarity()
        self.weights = self.rarity[term] * corpus.saturated(times, sizes[self.docs])

    def neighbours(self, seed: int) -> np.ndarray:
        """The next unused documents to use, the most alike first; those
        without a shared query term come last."""
        terms = self.terms[seed]
        if len(terms) > QUERY_TERMS:
            telling = np.where(np.diff(self.bounds)[terms] > 1, self.rarity[terms], 0)
            terms = terms[np.argpartition(-telling, QUERY_TERMS)[:QUERY_TERMS]]
        places = [slice(self.bounds[t], self.bounds[t + 1]) for t in terms]
        score = np.bincount(np.concatenate([self.docs[p] for p in places]),
                            np.concatenate([self.weights[p] for p in places]), len(self.unused))
        free = np.flatnonzero(self.unused)
        if len(free) > NEIGHBOURS:
            free = np.sort(free[np.argpartition(-score[free], NEIGHBOURS)[:NEIGHBOURS]])
        return free[np.argsort(-score[free], kind="stable")]


def pack(ids: list[np.ndarray], window: int = WINDOW, corpus: Corpus | None = None) -> Iterator[tuple[int, int, int, int, int]]:
    """Pieces (document, start, length, sequence, offset) of one shard; without
    a corpus, the shard is all there is."""
    shard = Shard(ids, corpus or Corpus.of(ids))
    sequence = offset = 0
    queue: Iterator[int] = iter(())
    for first in range(len(ids)):
        following = first if shard.unused[first] else None
        while following is not None:
            doc, start = following, 0
            shard.unused[doc] = False
            while start < len(ids[doc]):
                length = min(window - offset, len(ids[doc]) - start)
                yield doc, start, length, sequence, offset
                start, offset = start + length, offset + length
                if offset == window:
                    sequence, offset, queue = sequence + 1, 0, iter(())
            if offset == 0:
                break
            following = next(queue, None)
            if following is None and shard.unused.any():
                queue = iter(shard.neighbours(doc))
                following = next(queue, None)


def _encoded(docs: DataFrame, ranks: dict[bytes, int], added: dict[str, int], kind: type) -> DataFrame:
    """Every document's tokens, as the bytes of numbers of that kind."""
    vocabulary = docs.sparkSession.sparkContext.broadcast((ranks, added))

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        import tiktoken

        ranks, added = vocabulary.value
        encoder = tiktoken.Encoding("bpe", pat_str=_SPLIT, mergeable_ranks=ranks, special_tokens=added)
        for batch in slices(batches):
            ids = [np.array([*encoder.encode(text or "", allowed_special="all"), END_TOKEN], kind) for text in batch.column("text").to_pylist()]
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array([len(x) for x in ids], pa.int64()), pa.array([x.tobytes() for x in ids], pa.binary())],
                names=["doc_id", "n_tokens", "ids"])

    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").transform(
        in_batches, encode, "doc_id long, n_tokens long, ids binary")
    return shared_table(rows.withColumn("row", F.monotonically_increasing_id()))


def _corpus(encoded: DataFrame, kind: type, n_vocabulary: int) -> Corpus:
    """Counts over all documents; what reaches the driver is one number a token."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found = np.zeros(n_vocabulary, np.int64)
        for batch in slices(batches, "ids"):
            for ids in batch.column("ids").to_pylist():
                found[np.frombuffer(ids, kind)] += 1  # once a document, however often it holds the token
        held = np.flatnonzero(found)
        yield pa.RecordBatch.from_arrays([pa.array(held), pa.array(found[held])], names=["token", "documents"])

    documents, tokens = encoded.agg(F.count(F.lit(1)), F.sum("n_tokens")).first()
    counts = encoded.select("ids").transform(in_batches, count, "token long, documents long").groupBy("token").agg(
        F.sum("documents").alias("documents")).collect()
    found = np.zeros(n_vocabulary, np.int64)
    for r in counts:
        found[r["token"]] = r["documents"]
    return Corpus(found, documents, (tokens or 0) / max(documents, 1))


def pack_documents(docs: DataFrame, tokenizer_path: str | None = None, window: int = WINDOW) -> DataFrame:
    """One row per piece: its document, where it starts there, its length and
    the checksum of its ids, and its place in a sequence."""
    ranks, added = read_vocabulary(tokenizer_path)
    n_vocabulary = max(END_TOKEN, *ranks.values(), *added.values()) + 1
    kind = np.uint16 if n_vocabulary <= 1 << 16 else np.uint32
    encoded = _encoded(docs, ranks, added, kind)
    shared = docs.sparkSession.sparkContext.broadcast(_corpus(encoded, kind, n_vocabulary))

    def placed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        corpus = shared.value
        rarity = corpus.rarity()
        for batch in slices(batches, "ids"):
            places = [place(np.frombuffer(ids, kind), corpus, rarity) for ids in batch.column("ids").to_pylist()]
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(places, pa.binary())], names=[*batch.schema.names, "place"])

    def packed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        next_sequence = TaskContext.get().partitionId() << 33

        def close(doc_ids: list, ids: list[np.ndarray]) -> pa.RecordBatch:
            nonlocal next_sequence
            rows = [(doc_ids[d], start, length, zlib.crc32(ids[d][start:start + length].astype("<u4").tobytes()), len(ids[d]),
                     next_sequence + sequence, offset) for d, start, length, sequence, offset in pack(ids, window, shared.value)]
            next_sequence = rows[-1][5] + 1
            return pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in zip(*rows)],
                                              names=["doc_id", "start", "length", "ids_crc32", "doc_tokens", "sequence_id", "offset"])

        doc_ids, ids, tokens = [], [], 0
        for batch in slices(batches, "ids"):
            for doc_id, found in zip(batch.column("doc_id").to_pylist(), batch.column("ids").to_pylist()):
                doc_ids.append(doc_id)
                ids.append(np.frombuffer(found, kind))
                tokens += len(ids[-1])
                if tokens >= SHARD_TOKENS:
                    yield close(doc_ids, ids)
                    doc_ids, ids, tokens = [], [], 0
        if ids:
            yield close(doc_ids, ids)

    # The row's number splits documents with the same place, so a large group of copies fills no single task.
    order = ["place", "row"]
    return (encoded.select("doc_id", "row", "ids").transform(in_batches, placed, "doc_id long, row long, ids binary, place binary")
            .repartitionByRange(*order).sortWithinPartitions(*order).select("doc_id", "ids").transform(in_batches, packed, _PIECES))
