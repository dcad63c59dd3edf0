"""Customer segmentation by recency, frequency and spend (RFM).

Features are built with one aggregate per customer and standardised; Spark
ML k-means gives the starting centroids, and Lloyd rounds written as
DataFrame aggregates then run until the centroids stop moving, so the result
is a fixed point: every customer sits in the segment whose centroid is
nearest, and each centroid is the mean of its customers. Only the k
centroids pass through the driver between rounds.
"""

from __future__ import annotations

from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from distrilytics import session
from distrilytics.sources import tables

FEATURES = ["recency_days", "frequency", "monetary"]
_Z = ["_z_" + f for f in FEATURES]


def rfm_features(sales: DataFrame) -> DataFrame:
    """(customer_id, recency_days, frequency, monetary) over dated sales of
    known customers; recency counts days back from the latest sale date of
    the whole table (a scalar subquery)."""
    latest = sales.select(F.max("sale_date")).scalar()
    rows = sales.where(F.col("customer_id").isNotNull() & F.col("sale_date").isNotNull())
    per_customer = rows.groupBy("customer_id").agg(
        F.max("sale_date").alias("_last"), F.count_distinct("sale_date").alias("frequency"),
        F.coalesce(F.sum("amount"), F.lit(0)).cast("double").alias("monetary"))
    return per_customer.select("customer_id", F.datediff(latest, F.col("_last")).cast("int").alias("recency_days"),
                               "frequency", "monetary")


def standardised(features: DataFrame) -> DataFrame:
    """Adds (x - mean) / population standard deviation of each feature;
    a constant feature standardises to 0."""
    stats = features.agg(*[F.avg(f).alias("m_" + f) for f in FEATURES],
                         *[F.stddev_pop(f).alias("s_" + f) for f in FEATURES]).first()
    cols = {}
    for f, z in zip(FEATURES, _Z):
        sd = stats["s_" + f] or 0.0
        cols[z] = (F.col(f).cast("double") - F.lit(stats["m_" + f])) / F.lit(sd if sd > 0 else 1.0)
    return features.withColumns(cols)


def _distance2(center: list[float]) -> Column:
    total = None
    for z, c in zip(_Z, center):
        term = (F.col(z) - F.lit(float(c))) * (F.col(z) - F.lit(float(c)))
        total = term if total is None else total + term
    return total


def nearest(centers: list[list[float]]) -> Column:
    """Index of the nearest centre (the first one on a tie)."""
    dists = [_distance2(c) for c in centers]
    best = F.least(*dists)
    choice = None
    for i in reversed(range(len(centers))):
        choice = F.when(dists[i] == best, F.lit(i)) if choice is None else \
            F.when(dists[i] == best, F.lit(i)).otherwise(choice)
    return choice


def _means(points: DataFrame, centers: list[list[float]]) -> list[list[float]]:
    rows = points.groupBy("segment").agg(*[F.avg(z).alias(z) for z in _Z]).collect()
    means = {r["segment"]: [r[z] for z in _Z] for r in rows}
    out = []
    for i, c in enumerate(centers):
        if i in means:
            out.append(means[i])
        else:
            # an empty segment restarts at the customer farthest from its own centre
            own = F.when(F.col("segment") == 0, _distance2(centers[0]))
            for j in range(1, len(centers)):
                own = own.when(F.col("segment") == j, _distance2(centers[j]))
            far = points.orderBy(own.desc()).first()
            out.append([far[z] for z in _Z])
    return out


def lloyd(points: DataFrame, centers: list[list[float]]) -> list[list[float]]:
    """Lloyd rounds until no customer changes segment. The test compares
    segments, not means, whose last digits depend on the order of summing."""
    while True:
        assigned = points.withColumn("segment", nearest(centers))
        updated = _means(assigned, centers)
        if points.where(nearest(centers) != nearest(updated)).isEmpty():
            return updated
        centers = updated


def segment_customers(sales: DataFrame, k: int = 5, seed: int = 7) -> DataFrame:
    features = standardised(rfm_features(sales))
    points = session.reliable_checkpoint(features)
    vectors = VectorAssembler(inputCols=_Z, outputCol="_v").transform(points)
    model = KMeans(k=k, seed=seed, featuresCol="_v", maxIter=100, tol=0.0).fit(vectors)
    centers = lloyd(points, [list(map(float, c)) for c in model.clusterCenters()])
    return points.select("customer_id", *FEATURES, nearest(centers).cast("int").alias("segment"))


def customer_segments(spark: SparkSession, base_dir: str) -> DataFrame:
    """Five customer segments by recency, frequency and spend."""
    return segment_customers(tables.sales(spark, base_dir))
