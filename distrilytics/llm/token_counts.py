"""Exact token counts without producing tokens.

Null and empty texts have no tokens and score 0. Repeated rows are counted
alike. Other columns of the input are not carried.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame

from distrilytics.llm.arrays import slices
from distrilytics.llm.unigram import Remembered, Segmenter, read_vocabulary, units
from distrilytics.llm.tables import in_batches


def count_tokens(docs: DataFrame, model_path: str | None = None) -> DataFrame:
    """Per document: number of tokens of the best segmentation, and its score."""
    vocabulary = docs.sparkSession.sparkContext.broadcast(read_vocabulary(model_path))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = Remembered(Segmenter(vocabulary.value).count)
        known[""] = 0j
        for batch in slices(batches):
            totals = [sum(map(known.__getitem__, units(text)), 0j) if text else 0j
                      for text in batch.column("text").to_pylist()]
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array([int(t.imag) for t in totals], pa.int64()),
                 pa.array([t.real for t in totals], pa.float64())], names=["doc_id", "n_tokens", "score"])

    return docs.selectExpr("cast(doc_id as long) doc_id", "text").transform(in_batches,
        count, "doc_id long, n_tokens long, score double")
