"""Connected components of a graph whose edges lie in a table."""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from distrilytics.llm.tables import shared_table


def component_roots(edges: DataFrame) -> DataFrame:
    """For undirected edges (a, b) of long ids: one row (node, root) for every
    node of an edge, where root is the smallest id of its component.

    Each round hangs every node's larger neighbours on its smallest one, then
    every node and its smaller neighbours on the smallest of those, until
    nothing changes; the number of rounds grows with the logarithm of the
    longest chain. Edges stay distributed, and each round is written to shared
    storage. A node with very many edges is reduced by a partial aggregate,
    and adaptive execution splits its rows in the join."""
    pairs = shared_table(edges.select(F.greatest("a", "b").alias("node"), F.least("a", "b").alias("root"))
                         .filter("node is not null and root is not null").distinct())
    before = None
    while True:
        state = tuple(pairs.agg(F.count(F.lit(1)), F.sum(F.xxhash64("node", "root").cast("decimal(38,0)"))).first())
        if state == before:
            return pairs.filter("node != root").union(pairs.select("root", "root").distinct()).distinct()
        before = state
        both = pairs.union(pairs.select("root", "node"))
        least = both.groupBy("node").agg(F.min("root").alias("low")).select("node", F.least("node", "low").alias("low"))
        large = (pairs.filter("node != root").select(F.col("root").alias("of"), F.col("node").alias("far"))
                 .join(least.withColumnRenamed("node", "of"), "of").select(F.col("far").alias("node"), F.col("low").alias("root")))
        # A node that is its own smallest keeps its larger neighbours; the others hand theirs to their smallest.
        large = shared_table(large.union(least.filter("node != low")).distinct())
        low = large.groupBy("node").agg(F.min("root").alias("low"))
        pairs = shared_table(large.join(low, "node").filter("root != low").select(F.col("root").alias("node"), F.col("low").alias("root"))
                             .union(low).distinct())
