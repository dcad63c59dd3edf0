"""Months in which a distributor's revenue moved to a lasting new level.

Each distributor's monthly series is cut into runs so that the distance of the
months from their run's median, plus a price per run, is least. The price is
ten times the usual change from month to month, so noise makes no new run.
Spark sums the sales and deals the series out; one series has a value per
calendar month, so it stays small however many sales there are.
"""

from __future__ import annotations

from bisect import insort
from decimal import Decimal

import pandas as pd
from pyspark.sql import DataFrame, SparkSession, functions as F

from distrilytics.functions.periods import period_start
from distrilytics.operators.enrich import attach_distributor
from distrilytics.plans.reports import _inputs
from distrilytics.session import reliable_checkpoint

SHORTEST_RUN = 3
PRICE_IN_CHANGES = 10


def twice_median(ordered: list[int]) -> int:
    """Twice the median of sorted numbers, which keeps it whole."""
    return ordered[(len(ordered) - 1) // 2] + ordered[len(ordered) // 2]


def cut_into_runs(values: list[int]) -> list[tuple[int, int]]:
    """(start, end) of each run of the cheapest cut; of equal costs the one
    with the fewest runs, then with the earliest cuts."""
    changes = sorted(abs(b - a) for a, b in zip(values, values[1:]) if a != b)
    price = PRICE_IN_CHANGES * twice_median(changes) if changes else 0
    best = {0: (0, 0, ())}  # by end: twice the cost, runs, their starts
    for start in range(len(values)):
        if start not in best:
            continue
        cost, runs, starts = best[start]
        ordered, distance = [], 0
        for end in range(start + 1, len(values) + 1):
            value = values[end - 1]
            if ordered:  # any number between the middle two is a median
                low, high = ordered[(len(ordered) - 1) // 2], ordered[len(ordered) // 2]
                distance += max(low - value, value - high, 0)
            insort(ordered, value)
            if end - start >= min(SHORTEST_RUN, len(values)):
                found = (cost + 2 * distance + price, runs + 1, (*starts, start))
                best[end] = min(best.get(end, found), found)
    starts = best[len(values)][2]
    return list(zip(starts, [*starts[1:], len(values)]))


def _runs_of_name(series: pd.DataFrame) -> pd.DataFrame:
    series = series.sort_values("month")
    cents = [int(r * 100) for r in series["revenue"]]
    labels = [f"{m:%Y-%m}" for m in series["month"]]
    rows = [(series["distributor_name"].iloc[0], labels[a], labels[b - 1], b - a, Decimal(twice_median(sorted(cents[a:b]))) / 200)
            for a, b in cut_into_runs(cents)]
    return pd.DataFrame(rows, columns=["distributor_name", "from_month", "to_month", "months", "level"])


def revenue_level_shifts(spark: SparkSession, base_dir: str) -> DataFrame:
    """One row per lasting revenue level of a distributor name: its first and
    last month, its length and the median month. A series runs from the
    name's first month to the latest of any name; months without sales are 0."""
    sales, lookup = _inputs(spark, base_dir)
    joined = attach_distributor(sales.select("distributor_code", "sale_date", "amount").where("sale_date is not null"), lookup)
    monthly = reliable_checkpoint(joined.groupBy("distributor_name", period_start("month", "sale_date").alias("month"))
                                  .agg(F.coalesce(F.sum("amount"), F.lit(0)).cast("decimal(28,2)").alias("revenue")))
    latest = F.lit(monthly.agg(F.max("month")).first()[0]).cast("date")
    every = (monthly.groupBy("distributor_name").agg(F.min("month").alias("first"))
             .select("distributor_name", F.explode(F.sequence("first", latest, F.expr("interval 1 month"))).alias("month"),
                     F.lit(0).cast("decimal(28,2)").alias("revenue")))
    series = monthly.unionByName(every).groupBy("distributor_name", "month").agg(F.sum("revenue").alias("revenue"))
    return series.groupBy("distributor_name").applyInPandas(
        _runs_of_name, "distributor_name string, from_month string, to_month string, months int, level decimal(38,6)")
