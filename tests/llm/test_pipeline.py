"""The stages that lead from documents to packed sequences, each on odd tables."""

from __future__ import annotations

import corpus_pipeline
import pytest
from pyspark.sql import functions as F

from tests.llm.conftest import documents, words

CLASHING = ["_row_doc", "_lang", "document", "a.b", "lang_pred", "component", "kept", "spans", "first"]
"""Names that operators use themselves, and one with a dot."""


@pytest.fixture(scope="module")
def rows(spark, odd_texts):
    docs = documents(spark, odd_texts)
    docs = docs.union(docs.filter("doc_id = 7"))
    return docs.withColumns({c: F.concat(F.lit(c), F.col("doc_id").cast("string")) for c in CLASHING}).cache()


@pytest.mark.parametrize("name, stage", corpus_pipeline.STAGES[:4])
def test_stages_keep_the_columns_and_their_values(spark, rows, odd_texts, name, stage):
    kept = stage(spark, rows, "")
    assert kept.columns == rows.columns
    found = kept.collect()
    assert 0 < len(found) < rows.count() or name == "language"
    for r in found:
        assert [r[c] for c in CLASHING] == [f"{c}{r.doc_id}" for c in CLASHING]
        assert r.text == odd_texts[r.doc_id] or name == "repeated_passages"


@pytest.mark.parametrize("name, stage", corpus_pipeline.STAGES)
def test_stages_of_an_empty_table(spark, rows, name, stage):
    assert stage(spark, rows.limit(0), "").count() == 0


def test_passages_of_fifty_words_go(spark):
    """Invented texts; two share a passage of 55 words, which is over 300 bytes."""
    import random
    rng = random.Random(8)
    passage, own = words(rng, 55), [words(rng, 80) for _ in range(4)]
    docs = documents(spark, [own[0] + " " + passage, passage + " " + own[1], own[2], own[3]])
    left = {r.doc_id: r.text for r in corpus_pipeline.cut_repeated_passages(spark, docs, "").collect()}
    assert [left[i].strip() for i in range(4)] == own
