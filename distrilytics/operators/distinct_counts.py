"""Counts of distinct values of several columns by group."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, functions as F


def group_with_distinct(df: DataFrame, keys: list[str], totals: list[Column], distinct: dict[str, str]) -> DataFrame:
    """``df`` grouped by ``keys``, with ``totals`` and, for each name in
    ``distinct``, the number of distinct non-NULL values of its column.

    One aggregate with several distinct counts repeats every row for each of
    them, and a task holds all their values at once. Here each is counted in a
    pass of its own, and the groups, a row from each pass, are then merged."""
    passes = [df.groupBy(*keys).agg(*totals)]
    merged = [F.max(c).alias(c) for c in passes[0].columns[len(keys):]]
    for name, column in distinct.items():
        values = df.where(F.col(column).isNotNull()).select(*keys, F.col(column).alias("_value")).distinct()
        passes.append(values.groupBy(*keys).agg(F.count(F.lit(1)).alias(name)))
        merged.append(F.coalesce(F.max(name), F.lit(0)).alias(name))
    together = reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), passes)
    return together.groupBy(*keys).agg(*merged)
