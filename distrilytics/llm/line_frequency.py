"""Quality rules over single documents and over the lines documents share.

A line (compared without regard to case or white space) that stands in a large
share of one host's documents is boilerplate: menus, notices, templates. It is
taken out of the text, and a document that loses most of its words is rejected.

Null text counts as empty and fails the base rules; documents without a host
form one host. Repeated rows are judged alike.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from distrilytics.llm.arrays import Names, Texts, lists, mix, owner, shingles, slices
from distrilytics.llm.tables import attach, in_batches, shared_table

MIN_WORDS = 50
MAX_HOST_PERCENT = 10
"""A line in a larger share of a host's different documents is boilerplate,"""
MAX_HOST_DOCUMENTS = 5
"""unless it stands in no more of them than this."""
MAX_REMOVED_PERCENT = 50
"""A document that loses a larger share of its words is rejected."""

_SYMBOLS = np.zeros(256, bool)
_SYMBOLS[list(b"#*$%&|<>")] = True

_COUNTS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_boilerplate_words"]


class Lines:
    """The lines of a batch that have a word."""

    def __init__(self, texts: Texts):
        self.word_starts, self.word_ends, self.first_words = texts.words()
        breaks = np.flatnonzero(texts.data == 10)
        starts = np.sort(np.concatenate([texts.offsets[:-1], breaks + 1]), kind="stable")
        # A text that ends with a line break and the next text start at the same byte: the first is the empty line.
        doc = np.repeat(np.arange(texts.n), texts.per_text(texts.data == 10) + 1)
        ends = np.minimum(np.append(starts[1:], len(texts.data) + 1) - 1, texts.offsets[1:][doc])
        last = np.append(doc[1:] != doc[:-1], True)
        ends[last] = texts.offsets[1:][doc[last]]
        number = np.arange(len(doc)) - np.searchsorted(doc, doc)
        word_from, word_to = np.searchsorted(self.word_starts, starts), np.searchsorted(self.word_starts, ends)
        full = word_to > word_from
        self.starts, self.ends, self.doc, self.number = starts[full], ends[full], doc[full], number[full]
        self.n_words = (word_to - word_from)[full]
        self.names = Names(texts.names(lower=True).of(self.word_starts, self.word_ends)).of(word_from[full], word_to[full])


def _line_names(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The different lines of every document."""
    for batch in slices(batches):
        texts = Texts(batch.column("text"))
        found = Lines(texts)
        _, first = np.unique(found.names ^ mix(found.doc.astype(np.uint64)), return_index=True)
        first.sort()
        yield pa.RecordBatch.from_arrays(
            [batch.column("host"), pa.array(texts.names().of(texts.offsets[:-1], texts.offsets[1:]).view(np.int64)),
             lists(found.names[first].view(np.int64), np.searchsorted(found.doc[first], np.arange(texts.n + 1)))],
            names=["host", "copy", "lines"])


def _without(text: str, numbers: np.ndarray) -> str:
    gone = set(numbers.tolist())
    return "\n".join(line for i, line in enumerate(text.split("\n")) if i not in gone)


def _features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in slices(batches):
        texts = Texts(batch.column("text"))
        names = texts.names()
        found = Lines(texts)
        starts, ends, firsts = found.word_starts, found.word_ends, found.first_words
        doc = owner(firsts)
        salt = mix(np.arange(texts.n).astype(np.uint64))

        runs, run_firsts = shingles(names.of(starts, ends), firsts, 3)
        of_run = owner(run_firsts)
        _, group, times = np.unique(runs ^ salt[of_run], return_inverse=True, return_counts=True)
        at = (firsts[:-1][of_run] + np.arange(len(runs)) - run_firsts[:-1][of_run])[times[group] > 1]
        repeated = np.zeros(len(starts) + 2, bool)
        for step in range(3):
            repeated[at + step] = True

        exact = np.unique(names.of(found.starts, found.ends) ^ salt[found.doc], return_index=True)[1]
        duplicates = np.bincount(found.doc, minlength=texts.n) - np.bincount(found.doc[exact], minlength=texts.n)

        of_host = batch.column("boilerplate")
        bounds = of_host.offsets.to_numpy()
        shared = of_host.values.to_numpy()[bounds[0]:bounds[-1]].view(np.uint64) ^ salt[owner(bounds)]
        gone = np.isin(found.names ^ salt[found.doc], shared)
        lost = np.bincount(found.doc[gone], found.n_words[gone], minlength=texts.n).astype(np.int64)
        kept_text = batch.column("text").to_pylist()
        gone_doc, gone_number = found.doc[gone], found.number[gone]
        for i in np.flatnonzero(lost):
            kept_text[i] = _without(kept_text[i], gone_number[slice(*np.searchsorted(gone_doc, [i, i + 1]))])

        def count(flags: np.ndarray) -> pa.Array:
            return pa.array(np.bincount(doc, flags[:len(doc)], minlength=texts.n).astype(np.int64))

        solid = np.zeros(len(texts.data) + 1, np.int8)
        np.add.at(solid, starts, 1)
        np.add.at(solid, ends, -1)
        in_word = np.cumsum(solid[:-1], dtype=np.int8).astype(bool)
        yield pa.RecordBatch.from_arrays([
            batch.column("doc_id"),
            pa.array(np.diff(firsts).astype(np.int64)),
            pa.array(texts.per_text(in_word & ((texts.data & 0xC0) != 0x80))),
            pa.array(texts.per_text(_SYMBOLS[texts.data])),
            pa.array(duplicates), count(repeated), pa.array(lost), pa.array(kept_text, pa.string()),
        ], names=["doc_id", *_COUNTS, "kept_text"])


def judge_documents(docs: DataFrame, host: str = "source", max_host_documents: int = MAX_HOST_DOCUMENTS,
                    max_removed_percent: int = MAX_REMOVED_PERCENT, max_host_percent: int = MAX_HOST_PERCENT) -> DataFrame:
    """One row per document: the base counts, whether it is kept,
    ``n_boilerplate_words`` (words in lines above the host's limits) and
    ``kept_text``, the text without those lines.

    A document copied word for word counts once for its lines, so copies alone
    don't make boilerplate; removing copies is the task of deduplication."""
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col(host).cast("string").alias("host"), "text")
    rows = shared_table(texts.select("host", "text").transform(in_batches, _line_names, "host string, copy long, lines array<long>"))
    hosts = shared_table(rows.select("host", "copy").distinct().groupBy("host").agg(F.count(F.lit(1)).alias("host_documents")))
    frequent = (rows.select("host", "copy", F.explode("lines").alias("line")).distinct().groupBy("host", "line")
                .agg(F.count(F.lit(1)).alias("documents")).filter(F.col("documents") > max_host_documents))
    # A host has few such lines: its mean number of lines a document over the share, at most.
    boilerplate = shared_table(attach(frequent, hosts, ["host"]).filter(100 * F.col("documents") > max_host_percent * F.col("host_documents"))
                               .groupBy("host").agg(F.collect_list("line").alias("boilerplate")))
    judged = (attach(texts, boilerplate, ["host"])
              .select("doc_id", "text", F.coalesce("boilerplate", F.array().cast("array<long>")).alias("boilerplate"))
              .transform(in_batches, _features, ", ".join(["doc_id long", *(f"{c} long" for c in _COUNTS), "kept_text string"])))
    base_failed = (F.col("n_words") < MIN_WORDS) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))
    return judged.select("doc_id", *_COUNTS[:-1], base_failed.alias("base_failed"),
                         (~base_failed & (100 * F.col("n_boilerplate_words") <= max_removed_percent * F.col("n_words"))).alias("kept"),
                         "n_boilerplate_words", "kept_text")
