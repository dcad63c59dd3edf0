"""Unusual sale amounts per seller and distributor name.

Amounts vary multiplicatively (quantity times price), so the model works on
the signed log amount, sign(a) x ln(1 + |a|). For each (distributor name,
seller) with enough history it learns the exact median of that value and
the median absolute deviation (MAD); a row's robust score is
0.6745 x (value - median) / MAD, and rows scoring beyond 3.5 in either
direction are flagged (a return among sales scores far below). When more
than half the values are equal the MAD is zero and the mean absolute
deviation (scaled by 1.2533) takes its place; a group whose values are all
equal flags nothing.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from distrilytics import session
from distrilytics.operators.enrich import attach_distributor
from distrilytics.operators.joins import join_small
from distrilytics.plans.quality import value_counts, weighted_medians
from distrilytics.plans.reports import _inputs
from distrilytics.schemas import SALE_COLUMNS

MIN_HISTORY = 10
THRESHOLD = 3.5


def signed_log(c: Column) -> Column:
    x = c.cast("double")
    return F.signum(x) * F.log1p(F.abs(x))


def _keyed(joined: DataFrame) -> DataFrame:
    return (joined.where(F.col("amount").isNotNull())
            .withColumns({"_k": F.struct("distributor_name", "seller_name"), "_v": signed_log(F.col("amount"))}))


def amount_model(joined: DataFrame, min_history: int = MIN_HISTORY) -> DataFrame:
    """Per (distributor_name, seller_name): history size, median and scale
    of the signed log amount.

    Everything is computed from one table of value counts per key (one scan
    of the sales, reduced map-side), so the deviations, their median and
    their mean need no second pass over the rows."""
    counts = session.reliable_checkpoint(value_counts(_keyed(joined), "_k", "_v"))
    medians = weighted_medians(counts, "_k", "_v", result_type="double")
    devs = (counts.join(medians, "_k")
            .withColumn("_dev", F.abs(F.col("_v") - F.col("median"))))
    stats = devs.groupBy("_k").agg(
        F.sum("_n").alias("history"), (F.sum(F.col("_dev") * F.col("_n")) / F.sum("_n")).alias("mean_dev"),
        F.first("median").alias("median"))
    dev_counts = session.reliable_checkpoint(devs.groupBy("_k", "_dev").agg(F.sum("_n").alias("_n")))
    mads = weighted_medians(dev_counts, "_k", "_dev", result_type="double").withColumnRenamed("median", "mad")
    model = stats.join(mads, "_k").where(F.col("history") >= min_history)
    scale = F.when(F.col("mad") > 0, F.col("mad") / 0.6745).when(F.col("mean_dev") > 0, F.col("mean_dev") * 1.2533)
    return model.select("_k", "history", F.col("median").alias("_center"), scale.alias("log_spread"))


def flag_unusual(joined: DataFrame, model: DataFrame, threshold: float = THRESHOLD) -> DataFrame:
    m = model.withColumnRenamed("_k", "_mk")
    scored = join_small(_keyed(joined), m, F.col("_k").eqNullSafe(F.col("_mk")))
    scored = scored.withColumn("score", (F.col("_v") - F.col("_center")) / F.col("log_spread"))
    typical = F.signum("_center") * F.expm1(F.abs(F.col("_center")))
    return (scored.where(F.abs(F.col("score")) > threshold)
            .select(*SALE_COLUMNS, "distributor_name", typical.alias("typical_amount"), "log_spread", "score"))


def seller_amount_anomaly_model(spark: SparkSession, base_dir: str) -> DataFrame:
    """Sale rows whose amount is unusual for their seller at their
    distributor name, with the learnt typical amount, log spread and score.
    The model (one row per seller and name) is checkpointed, so scoring is
    the second and last pass over the sales."""
    sales, lookup = _inputs(spark, base_dir)
    joined = attach_distributor(sales, lookup)
    return flag_unusual(joined, session.reliable_checkpoint(amount_model(joined)))
