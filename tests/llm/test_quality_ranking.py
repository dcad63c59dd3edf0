"""Measures against plain counts, and scores on documents that were not learned from."""

from __future__ import annotations

import math
import os
import re

import numpy as np
import pyarrow as pa
from pyspark.sql import functions as F

from distrilytics.llm import quality_ranking, queries
from distrilytics.llm.arrays import Texts
from tests.llm.conftest import documents

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def repeated(items: list) -> float:
    return (len(items) - len(set(items))) / max(len(items), 1)


def test_measures_are_plain_shares(odd_texts):
    found = quality_ranking.measures(Texts(pa.array(odd_texts, pa.string())))
    for text, row in zip(odd_texts, found):
        data = (text or "").encode()
        words = [w.lower() if w.isascii() else re.sub("[A-Z]", lambda m: m[0].lower(), w) for w in WORD.findall(text or "")]
        runs = [tuple(words[i:i + 3]) for i in range(max(1, len(words) - 2))] if words else []
        lines = [line for line in re.findall(b"[^\n]*\n|[^\n]+$", data)]
        shares = [sum(c in kind for c in data) / max(len(data), 1) for kind in quality_ranking._KINDS.values()]
        shares += [sum(c in b"\t\n\x0b\x0c\r " for c in data) / max(len(data), 1), repeated(words), repeated(runs), repeated(lines),
                   sum(a == b for a, b in zip(words, words[1:])) / max(len(words), 1)]
        scale = [math.log1p(len(words)), math.log1p(len(data) / max(len(words), 1)), math.log1p(len(words) / max(len(lines), 1))]
        assert np.allclose(row, [*shares, *np.sqrt(shares), *scale]), text


def test_the_better_document_wins():
    """Invented measures of which the first tells good from bad and the second tells nothing."""
    rng = np.random.default_rng(4)
    good, bad = rng.normal([1, 0], 0.3, (80, 2)), rng.normal([0, 0], 0.3, (20, 2))
    ranking = quality_ranking.fit(good, bad)
    assert ranking.weights[0] > 10 * abs(ranking.weights[1])
    strengths = np.concatenate([good, bad]) @ ranking.weights
    assert (strengths < ranking.threshold).sum() == 20
    assert quality_ranking.fit(good, bad[:0]) is None and quality_ranking.fit(good[:0], bad) is None


def test_every_labelled_document_counts(spark, monkeypatch):
    """Invented measures. Only 3 of 600 documents are bad; groups of 50 all learn from them, and the threshold fits all 600."""
    monkeypatch.setattr(quality_ranking, "DOCUMENTS_PER_GROUP", 50)
    rng = np.random.default_rng(5)
    for bad in (3, 200):
        rows = [(rng.normal([label, 0], 0.05).tolist(), label) for label in [0] * bad + [1] * (600 - bad)]
        ranking = quality_ranking.learn(spark.createDataFrame(rows, "measures array<double>, label int"))
        strengths = np.array([m for m, _ in rows]) @ ranking.weights
        assert (strengths < ranking.threshold).tolist() == [label == 0 for _, label in rows]


def test_scores_of_held_out_documents(spark, sf01):
    rows = queries.ranked_documents(spark, sf01).join(spark.read.parquet(f"{sf01}/labels.parquet"), "doc_id").filter("held_out").collect()
    assert len(rows) > 50 and all(0 <= r.score <= 1 and r.predicted == (r.score >= 0.3) for r in rows)
    assert sum(r.predicted == r.quality for r in rows) >= 0.97 * len(rows)
    wrong = sum(a.score <= b.score for a in rows if a.quality == 1 for b in rows if b.quality == 0)
    assert wrong <= 0.01 * len(rows) ** 2 / 4


def test_odd_documents_get_a_score(spark, odd_texts, scratch):
    """Invented labels, some null, repeated or of unknown documents."""
    folder = os.path.join(scratch, "ranked")
    documents(spark, odd_texts).withColumn("measures", F.lit("clash")).write.parquet(f"{folder}/documents.parquet")
    labels = [(i, i % 2) for i in range(len(odd_texts))] + [(None, 1), (3, None), (4, 0), (999, 1)]
    spark.createDataFrame(labels, "doc_id long, quality int").write.parquet(f"{folder}/labels.parquet")
    rows = queries.ranked_documents(spark, folder).collect()
    assert sorted(r.doc_id for r in rows) == list(range(len(odd_texts))) and all(0 <= r.score <= 1 for r in rows)
    spark.createDataFrame([], "doc_id long, quality int").write.mode("overwrite").parquet(f"{folder}/labels.parquet")
    assert {r.score for r in queries.ranked_documents(spark, folder).collect()} == {0.5}
