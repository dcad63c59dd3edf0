"""Running sums within groups that are too large to sort in one task.

Values are dealt into bands that rise with the value. A small table says how
much lies in the bands before each band, so only the rows of one band of one
group are sorted together.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window, functions as F

from distrilytics.operators.joins import join_small

BANDS_PER_DOUBLING = 64


def value_band(value: str) -> Column:
    """Number of the value's band; a larger value never has a smaller one."""
    x = F.col(value).cast("double")
    return (F.signum(x) * F.floor(F.log2(F.abs(x) + 1) * BANDS_PER_DOUBLING)).cast("int")


def band_sums(df: DataFrame, key: str, value: str, weight: str, descending: bool = False) -> DataFrame:
    """Per ``_key`` and ``_band``: the weight ``_inside`` it, that of the bands
    ``_before`` it and the ``_total`` of the key."""
    bands = (df.groupBy(F.col(key).alias("_key"), value_band(value).alias("_band"))
             .agg(F.sum(weight).alias("_inside")))
    by_key = Window.partitionBy("_key")
    upto = by_key.orderBy(F.desc("_band") if descending else F.asc("_band")).rowsBetween(
        Window.unboundedPreceding, Window.currentRow)
    return bands.withColumns({"_before": F.sum("_inside").over(upto) - F.col("_inside"),
                              "_total": F.sum("_inside").over(by_key)})


def rows_in_bands(df: DataFrame, bands: DataFrame, key: str, value: str) -> DataFrame:
    """The rows of ``df`` that lie in ``bands`` (all or some of its
    ``band_sums``), with the columns of their band."""
    banded = df.withColumn("_own_band", value_band(value))
    return join_small(banded, bands, F.col(key).eqNullSafe(F.col("_key")) & (F.col("_own_band") == F.col("_band")))


def with_running_sum(df: DataFrame, bands: DataFrame, key: str, value: str, weight: str, order: list[Column]) -> DataFrame:
    """The rows of ``df`` that lie in ``bands`` (all or some of its
    ``band_sums``) with ``_upto``, the weight of the key's rows up to and
    including this one in ``order``, and the key's ``_total``.

    ``order`` starts with ``value``, in the direction of the bands."""
    placed = rows_in_bands(df, bands, key, value)
    upto = Window.partitionBy("_key", "_band").orderBy(*order).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return (placed.withColumn("_upto", F.col("_before") + F.sum(weight).over(upto))
            .select(*df.columns, "_upto", "_total"))
