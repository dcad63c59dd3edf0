"""Attaching the distributor dimension to sales.

Sales carry an integer code; the dimension stores it as text that may be
padded, zero-prefixed, written as a decimal or not numeric at all. A sale
joins every dimension row whose code denotes its integer (see
``functions.codes.code_value``); a duplicated dimension row joins twice and
NULL or unmatched codes join nothing, as in an inner join.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, functions as F

from distrilytics.functions.codes import code_value
from distrilytics.operators.joins import fits_broadcast

KEY = "_code_value"


@dataclass(frozen=True)
class DistributorLookup:
    """Dimension rows that can join sales, and whether they may be broadcast.

    ``rows`` holds (``_code_value``, ``dim_code``, ``distributor_name``).
    """

    rows: DataFrame
    broadcast: bool

    def side(self, df: DataFrame | None = None) -> DataFrame:
        df = self.rows if df is None else df
        return F.broadcast(df) if self.broadcast else df

    def keys(self) -> DataFrame:
        """Distinct joinable code values."""
        return self.side(self.rows.select(KEY).distinct())


def lookup_rows(distributors: DataFrame) -> DataFrame:
    return (distributors
            .select(code_value("distributor_code").alias(KEY),
                    F.col("distributor_code").alias("dim_code"),
                    "distributor_name")
            .where(F.col(KEY).isNotNull()))


def prepare_lookup(distributors: DataFrame | DistributorLookup,
                   broadcast: bool | None = None) -> DistributorLookup:
    """Build the lookup once per job.

    ``broadcast=None`` measures it (one small aggregate over the dimension)
    and broadcasts only within ``operators.joins`` limits; otherwise the join
    shuffles, and adaptive execution may still pick a broadcast at run time.
    """
    if isinstance(distributors, DistributorLookup):
        return distributors
    rows = lookup_rows(distributors)
    if broadcast is None:
        broadcast = fits_broadcast(rows)
    return DistributorLookup(rows, bool(broadcast))


def attach_distributor(sales: DataFrame, distributors: DataFrame | DistributorLookup,
                       code: str = "distributor_code", keep_dim_code: bool = False) -> DataFrame:
    """Sales joined to their distributor rows: the sale columns plus
    ``distributor_name`` (and ``dim_code`` when asked).

    With a broadcast lookup the join runs map-side in the scan's stage, so a
    distributor holding a quarter of all sales causes no skewed shuffle.
    """
    lookup = prepare_lookup(distributors)
    side = lookup.side()
    joined = sales.join(side, sales[code] == side[KEY], "inner").drop(KEY)
    return joined if keep_dim_code else joined.drop("dim_code")


def with_match_flag(sales: DataFrame, distributors: DataFrame | DistributorLookup,
                    code: str = "distributor_code", flag: str = "matched") -> DataFrame:
    """Every sale row exactly once, with boolean ``flag`` telling whether its
    code joins at least one dimension row (NULL codes never do)."""
    keys = prepare_lookup(distributors).keys().withColumn(flag, F.lit(True))
    out = sales.join(keys, sales[code] == keys[KEY], "left").drop(KEY)
    return out.withColumn(flag, F.coalesce(F.col(flag), F.lit(False)))


def unmatched_rows(sales: DataFrame, distributors: DataFrame | DistributorLookup,
                   code: str = "distributor_code") -> DataFrame:
    """Sale rows that join no dimension row, NULL codes included."""
    keys = prepare_lookup(distributors).keys()
    return sales.join(keys, sales[code] == keys[KEY], "left_anti")
