"""Joins against a side whose size is measured before it is broadcast."""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F
from pyspark.sql import types as T

from distrilytics.session import reliable_checkpoint

# A broadcast side is copied to every executor and held in memory there, so
# it must stay far below executor memory whatever the data grows to.
MAX_BROADCAST_ROWS = 2_000_000
MAX_BROADCAST_BYTES = 64 * 1024 * 1024

_FIXED_WIDTH = {T.ByteType: 1, T.ShortType: 2, T.IntegerType: 4, T.LongType: 8, T.FloatType: 4,
                T.DoubleType: 8, T.DateType: 4, T.TimestampType: 8, T.TimestampNTZType: 8,
                T.BooleanType: 1, T.DecimalType: 16}


def measured_size(df: DataFrame) -> tuple[int, int]:
    """(rows, approximate bytes) of ``df``, computed by one aggregate.

    Text columns count their UTF-8 length; other columns their fixed width,
    plus a per-row overhead. Reads only ``df``, which should be the small side.
    """
    widths = [F.lit(16)]
    for f in df.schema.fields:
        if isinstance(f.dataType, (T.StringType, T.BinaryType)):
            widths.append(F.coalesce(F.octet_length(F.col(f"`{f.name}`")), F.lit(0)) + F.lit(8))
        else:
            widths.append(F.lit(_FIXED_WIDTH.get(type(f.dataType), 32)))
    row_width = widths[0]
    for w in widths[1:]:
        row_width = row_width + w
    row = df.agg(F.count(F.lit(1)).alias("rows"), F.sum(row_width.cast("long")).alias("bytes")).first()
    return int(row["rows"]), int(row["bytes"] or 0)


def fits_broadcast(df: DataFrame, max_rows: int = MAX_BROADCAST_ROWS,
                   max_bytes: int = MAX_BROADCAST_BYTES) -> bool:
    rows, size = measured_size(df)
    return rows <= max_rows and size <= max_bytes


def join_small(big: DataFrame, small: DataFrame, on, how: str = "inner",
               max_rows: int = MAX_BROADCAST_ROWS, max_bytes: int = MAX_BROADCAST_BYTES) -> DataFrame:
    """Join ``big`` with ``small``, broadcasting ``small`` only when its
    measured size is within the limits; otherwise Spark shuffles both sides
    (and adaptive execution may still switch to a broadcast at run time).

    ``small`` is materialised once (a reliable checkpoint) before it is
    measured, so an aggregate on the small side is not computed twice."""
    small = reliable_checkpoint(small)
    side = F.broadcast(small) if fits_broadcast(small, max_rows, max_bytes) else small
    return big.join(side, on, how)
