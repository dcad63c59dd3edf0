"""Bounded-memory summaries of a column."""

from __future__ import annotations

from math import ceil

from pyspark.sql import DataFrame, functions as F


def frequent_items(df: DataFrame, column: str, share: float, error: float) -> DataFrame:
    """Items holding at least ``share`` of the non-NULL values of ``column``,
    with estimated counts at most ``error`` x n above the truth.

    One scan and one aggregate: each partition keeps a frequent-items sketch
    of fixed size, and the sketches merge. Estimates are never too low, so
    every item at or above ``share`` is reported, none below ``share - error``.
    """
    most = ceil(1 / (share - error))  # more items than this can't hold such a share
    tracked = ceil(4 / error)  # the sketch errs by at most 3.5 / its size
    summary = df.where(F.col(column).isNotNull()).agg(
        F.expr(f"approx_top_k(`{column}`, {most}, {tracked})").alias("_top"), F.count(F.lit(1)).alias("_n"))
    return (summary.select("_n", F.explode("_top").alias("_found"))
            .where(F.col("_found.count") >= F.lit(share) * F.col("_n"))
            .select(F.col("_found.item").alias(column), F.col("_found.count").cast("double").alias("est_rows")))
