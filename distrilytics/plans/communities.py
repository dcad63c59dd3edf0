"""Communities of distributors that share customers, by label propagation.

The graph joins each known customer to every distributor name it bought
from. Every distributor starts with its own name as label; each round,
every customer takes the label most common among its distributors, then
every distributor takes the label most common among its customers (ties go
to the smallest label), until the distributor labels stop changing. A
community is named after one of its distributors.

Customer-side work is two aggregates per round over the edge table, which
is checkpointed once; only the distributor labels (one per distributor name,
bounded by the dimension) pass through the driver between rounds.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window, functions as F

from distrilytics import session
from distrilytics.operators.enrich import attach_distributor
from distrilytics.operators.joins import join_small
from distrilytics.plans.reports import _inputs


def customer_edges(joined: DataFrame) -> DataFrame:
    """Distinct (customer_id, distributor_name) pairs; a partial aggregate."""
    return (joined.where(F.col("customer_id").isNotNull() & F.col("distributor_name").isNotNull())
            .select("customer_id", "distributor_name").distinct())


def majority(votes: DataFrame, node: str) -> DataFrame:
    """(node, label): the label most common among a node's votes, the
    smallest on a tie. Votes are counted first, so the window sees one row
    per (node, label)."""
    counts = votes.groupBy(node, "label").agg(F.count(F.lit(1)).alias("_votes"))
    w = Window.partitionBy(node).orderBy(F.col("_votes").desc(), F.col("label").asc())
    return counts.withColumn("_r", F.row_number().over(w)).where(F.col("_r") == 1).select(node, "label")


def propagate(edges: DataFrame) -> tuple[dict[str, str], DataFrame, int]:
    """Run label propagation until no label changes; returns (distributor
    labels, customer labels, rounds). It ends: the two sides vote in turn, each
    vote raises the edges with equal labels or, on a tie, lowers a label."""
    spark = edges.sparkSession
    names = sorted(r[0] for r in edges.select("distributor_name").distinct().collect())
    labels = {n: n for n in names}
    rounds = 0
    while True:
        rounds += 1
        table = spark.createDataFrame(sorted(labels.items()), "distributor_name string, label string")
        customers = majority(join_small(edges, table, "distributor_name"), "customer_id")
        votes = edges.join(customers, "customer_id")
        updated = {r["distributor_name"]: r["label"] for r in majority(votes, "distributor_name").collect()}
        if updated == labels:
            return labels, customers, rounds
        labels = updated


def find_communities(joined: DataFrame) -> DataFrame:
    edges = session.reliable_checkpoint(customer_edges(joined))
    labels, customers, rounds = propagate(edges)
    spark = joined.sparkSession
    table = spark.createDataFrame(sorted(labels.items()), "distributor_name string, community string")
    sizes = table.groupBy("community").agg(F.count(F.lit(1)).alias("community_distributors"))
    members = customers.groupBy(F.col("label").alias("community")).agg(
        F.count(F.lit(1)).alias("community_customers"))
    out = table.join(sizes, "community").join(members, "community", "left")
    return out.select("distributor_name", "community", "community_distributors",
                      F.coalesce("community_customers", F.lit(0)).alias("community_customers"),
                      F.lit(rounds).alias("rounds"))


def customer_distributor_communities(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each distributor name's community in the customer-distributor graph."""
    sales, lookup = _inputs(spark, base_dir)
    joined = attach_distributor(sales.select("distributor_code", "customer_id"), lookup)
    return find_communities(joined)
