"""A quality classifier learned from preferences between documents.

A Bradley-Terry model gives every document a strength, a weighted sum of
measures of its text, such that the better document of a pair wins with the
logistic function of the difference in strength. The weights come from pairs
of a good and a bad document. A quantile of the strengths of the labelled
documents then sets the threshold: as many fall below it as are labelled bad.

Every distinct labelled text is learned from. They are dealt out by a hash to
groups of bounded size, each group is fitted apart, and the weights are
averaged; texts of a rare label go to several groups. The threshold is set over
all of them. Every text is measured and scored whole. Null text counts as empty. Empty texts are measured like any other. Without documents of
both labels there is nothing to prefer, and every score is one half.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, functions as F
from pyspark.sql.types import ArrayType, DoubleType

from distrilytics.llm.arrays import SPACE, Texts, lists, owner, shingles, slices
from distrilytics.llm.tables import in_batches, shared_table

DOCUMENTS_PER_GROUP = 5_000
"""Documents of the commoner label that are fitted together, about."""
LEAST_PER_GROUP = 1_000
"""Documents of the rarer label in a group, about, or all if there are fewer."""
PAIRS = 50_000
"""Preference pairs in a group; each of its documents is in equally many, within one."""
RANKS = 100_000
"""The threshold's rank is exact to one part in so many."""
CUT = 0.3
"""Score of a document at the threshold."""
_PENALTY = 1e-3

_KINDS = {"digit": b"0123456789", "capital": bytes(range(65, 91)), "symbol": b"#*$%&|<>{}[]\\^~=+_@", "stop": b".,;:",
          "mark": b"!?", "quote": b"\"'()-/"}
_SHARES = [*(np.isin(np.arange(256), list(k)) for k in _KINDS.values()), SPACE]


def measures(texts: Texts) -> np.ndarray:
    """One row of measures a text: its size, and shares of kinds of characters
    and of repeated words, runs of words and lines, each also as a root, in
    which small shares count more."""
    size = np.diff(texts.offsets)
    starts, ends, firsts = texts.words()
    n_words, names = np.diff(firsts), texts.names(lower=True).of(starts, ends)
    of = owner(firsts)

    def repeated(keys: np.ndarray, text: np.ndarray) -> np.ndarray:
        """Per text, the share of keys that it had before."""
        order = np.lexsort((keys, text))
        again = np.append(False, (keys[order][1:] == keys[order][:-1]) & (text[order][1:] == text[order][:-1]))
        return np.bincount(text[order][again], minlength=texts.n) / np.maximum(np.bincount(text, minlength=texts.n), 1)

    runs, run_firsts = shingles(names, firsts, 3)
    breaks = np.flatnonzero(texts.data == 10)
    line_starts = np.unique(np.concatenate([texts.offsets[:-1][size > 0], breaks + 1]))
    line_starts = line_starts[line_starts < len(texts.data)]
    line_ends = np.append(line_starts[1:], len(texts.data))
    line_of = np.searchsorted(texts.offsets, line_starts, "right") - 1
    after = np.append(False, (names[1:] == names[:-1]) & (of[1:] == of[:-1])) if len(names) else np.zeros(0, bool)
    shares = [texts.per_text(kind[texts.data]) / np.maximum(size, 1) for kind in _SHARES]
    shares += [repeated(names, of), repeated(runs, owner(run_firsts)), repeated(texts.names().of(line_starts, line_ends), line_of),
               np.bincount(of[after], minlength=texts.n) / np.maximum(n_words, 1)]
    scale = [np.log1p(n_words), np.log1p(size / np.maximum(n_words, 1)), np.log1p(n_words / np.maximum(np.bincount(line_of, minlength=texts.n), 1))]
    return np.stack([*shares, *map(np.sqrt, shares), *scale], 1)


def _measured(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in slices(batches):
        found = measures(Texts(batch.column("text")))
        yield pa.RecordBatch.from_arrays(
            [batch.column("row"), lists(found.ravel(), np.arange(len(found) + 1) * found.shape[1])], names=["row", "measures"])


def measure_documents(docs: DataFrame) -> DataFrame:
    """``row`` (all columns but the text) and ``measures`` of every document."""
    others = F.struct(*[F.col(f"`{c}`") for c in docs.columns if c != "text"]).alias("row")
    keyed = docs.select(others, "text")
    schema = keyed.select("row").schema.add("measures", ArrayType(DoubleType()))
    return keyed.transform(in_batches, _measured, schema)


def strength(measured: Column, weights: list[float]) -> Column:
    return F.aggregate(F.zip_with(measured, F.array(*map(F.lit, weights)), lambda m, w: m * w), F.lit(0.0), lambda a, b: a + b)


@dataclass(frozen=True)
class Ranking:
    weights: list[float]
    threshold: float

    def score(self, measured: Column) -> Column:
        """From 0 to 1, rising with the strength; ``CUT`` at the threshold."""
        return 1 / (1 + F.exp(F.lit(self.threshold + np.log(1 / CUT - 1)) - strength(measured, self.weights)))


def fit(good: np.ndarray, bad: np.ndarray) -> Ranking | None:
    """Weights that maximise the likelihood of the preferences, by Newton's method."""
    if not len(good) or not len(bad):
        return None
    rng = np.random.default_rng(0)
    everything = np.concatenate([good, bad])
    spread = everything.std(0)
    spread[spread < 1e-9] = np.inf
    pairs = np.arange(max(PAIRS, len(good), len(bad)))
    apart = (good[rng.permutation(pairs % len(good))] - bad[rng.permutation(pairs % len(bad))]) / spread
    weights = np.zeros(apart.shape[1])
    for _ in range(50):
        lost = 1 / (1 + np.exp(np.clip(apart @ weights, -30, 30)))  # chance that the good document loses
        slope = apart.T @ lost / len(pairs) - _PENALTY * weights
        curve = (apart * (lost * (1 - lost))[:, None]).T @ apart / len(pairs) + _PENALTY * np.eye(len(weights))
        step = np.linalg.solve(curve, slope)
        weights += step * min(1, 5 / np.abs(step).max(initial=1e-12))
        if np.abs(step).max(initial=0) < 1e-9:
            break
    weights = weights / spread
    return Ranking(weights.tolist(), float(np.quantile(everything @ weights, len(bad) / len(everything))))


def learn(labelled: DataFrame) -> Ranking | None:
    """The ranking of all distinct texts in (measures, label), where label is
    1 for good ones and 0 for bad ones."""
    distinct = shared_table(labelled.filter("label in (0, 1)").groupBy("measures").agg(F.max("label").alias("label")))
    counts = {r["label"]: r["count"] for r in distinct.groupBy("label").count().collect()}
    if len(counts) < 2:
        return None
    groups = ceil(max(counts.values()) / DOCUMENTS_PER_GROUP)
    copies = {label: min(groups, ceil(groups * LEAST_PER_GROUP / n)) for label, n in counts.items()}
    copy = F.explode(F.sequence(F.lit(1), F.when(F.col("label") == 1, copies[1]).otherwise(copies[0])))
    dealt = distinct.select("label", "measures", copy.alias("copy")).withColumn("group", F.pmod(F.xxhash64("measures") + F.col("copy"), F.lit(groups)))

    def fit_group(rows: pa.Table) -> pa.Table:
        found = rows.column("measures").combine_chunks().flatten().to_numpy().reshape(rows.num_rows, -1)
        order = np.lexsort(found.T)
        found, good = found[order], rows.column("label").to_numpy()[order] == 1
        ranking = fit(found[good], found[~good])
        return pa.table({"weights": pa.array([ranking.weights] if ranking else [], pa.list_(pa.float64()))})

    fitted = dealt.groupBy("group").applyInArrow(fit_group, "weights array<double>").select(F.posexplode("weights").alias("at", "weight"))
    weights = [r["weight"] for r in fitted.groupBy("at").agg(F.avg("weight").alias("weight")).orderBy("at").collect()]
    n = sum(counts.values())
    around = [(counts[0] - 0.5) / n, (counts[0] + 0.5) / n]  # the last below the threshold and the first above
    below, above = distinct.agg(F.percentile_approx(strength(F.col("measures"), weights), around, RANKS)).first()[0]
    return Ranking(weights, below + counts[1] / n * (above - below))
