"""A Merkle tree over the rows of a dataset, with a proof for every row.

Anyone who holds the root can tell, from one row and its proof, whether the row
is unchanged. Rows of one group (a source, say) form a tree of their own, and
the groups' roots form the tree above them. A parent hashes the text of up to
``FAN_OUT`` digests in a row.

Each level is a set of window columns over the rows in order: a node stands on
the first row of its leaves, so its siblings are a fixed number of rows behind
and ahead. Lag and lead columns, masked by the node's slot among its siblings
and by the number of nodes, give the siblings, and first children hash their
parent. A window holds ``FAN_OUT ** LEVELS`` rows at most, so the largest group
is spread over many tasks; the nodes left on top go through the same steps.

A null group or order value is a value of its own and comes first. Rows that
agree in group and order value are ordered by digest. An empty table has no
root and gives no rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window, functions as F

from distrilytics.llm.tables import attach, shared_table

FAN_OUT = 3
LEVELS = 6
"""Levels built in one window."""
_ROW_BITS = 33  # of Spark's increasing ids, which count the rows of a partition from 0


def digest(*parts: Column) -> Column:
    """Lower-case hexadecimal SHA-256 of texts put together."""
    return F.sha2(F.concat(*parts), 256)


def row_digest(*fields: Column) -> Column:
    """Digest of a row: each field as its length in bytes, a colon and its
    text, or as '-' if null, so that no two different rows read alike."""
    texts = [field.cast("string") for field in fields]
    return digest(*[F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts])


def folded(leaf: Column, path: Column) -> Column:
    """The root that a leaf and the siblings on its path lead to."""
    return F.aggregate(path, leaf, lambda node, level: digest(level["left"], node, level["right"]))


def siblings(path: Column) -> Column:
    """All sibling digests of a path, from the leaf up, left to right."""
    return F.array_join(F.transform(path, lambda level: F.concat(level["left"], level["right"])), "")


def numbered(rows: DataFrame, order: list[str]) -> DataFrame:
    """``rows`` with ``place`` and ``size``: the position within ``_group``,
    from 0, and the number of rows there. One distributed sort; only counts per
    partition and group are then added up."""
    placed = shared_table(rows.repartitionByRange("_group", *order).sortWithinPartitions("_group", *order)
                          .withColumn("_id", F.monotonically_increasing_id()))
    part = F.shiftright("_id", _ROW_BITS).alias("_part")
    runs = placed.groupBy("_group", part).agg(F.count(F.lit(1)).alias("rows"), F.min("_id").alias("first"))
    earlier = Window.partitionBy("_group").orderBy("_part")
    starts = runs.select("_group", "_part", (F.coalesce(F.sum("rows").over(earlier.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
                                             - F.col("first")).alias("_shift"),
                         F.sum("rows").over(Window.partitionBy("_group")).alias("size"))
    return (attach(placed.withColumn("_part", part), shared_table(starts), ["_group", "_part"], "inner")
            .withColumn("place", F.col("_id") + F.col("_shift")).drop("_id", "_part", "_shift"))


def climbed(nodes: DataFrame) -> DataFrame:
    """``nodes`` (_group, place, size, node) with ``path``, the siblings on up
    to ``LEVELS`` levels, and, on the first row of every block of leaves,
    ``top``: the digest of the node above the block."""
    rows = nodes.withColumn("block", F.floor(F.col("place") / FAN_OUT ** LEVELS))
    ordered = Window.partitionBy("_group", "block").orderBy("place")
    node = F.col("node")
    for level in range(LEVELS):
        step = FAN_OUT ** level
        count = F.ceil(F.col("size") / step)
        at = F.floor(F.col("place") / step)
        slot = at % FAN_OUT
        is_node = (F.col("place") % step == 0) & (count > 1)
        before = [F.when(slot >= k, F.lag(node, k * step).over(ordered)) for k in range(FAN_OUT - 1, 0, -1)]
        after = [F.when((slot + k < FAN_OUT) & (at + k < count), F.lead(node, k * step).over(ordered)) for k in range(1, FAN_OUT)]
        rows = rows.withColumn(f"_level{level}", F.when(is_node, F.struct(
            F.concat_ws("", *before).alias("left"), F.concat_ws("", *after).alias("right"))))
        parent = F.when(count > 1, digest(node, F.col(f"_level{level}.right"))).otherwise(node)
        rows = rows.withColumn(f"_node{level + 1}", F.when(F.col("place") % (step * FAN_OUT) == 0, parent))
        node = F.col(f"_node{level + 1}")
    so_far = ordered.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    path = [F.last(f"_level{level}", ignorenulls=True).over(so_far) for level in range(LEVELS)]
    return rows.select(*nodes.columns, "block", F.array_compact(F.array(*path)).alias("path"), node.alias("top"))


def _trees(leaves: DataFrame, order: list[str]) -> tuple[DataFrame, DataFrame]:
    """The leaves (_group, node, ...) with their ``path`` to the root of their
    group, and (_group, node) with these roots."""
    layers = []
    nodes = numbered(leaves, order)
    while True:
        layers.append(shared_table(climbed(nodes)))
        tops = layers[-1].filter("top is not null").select(
            "_group", F.col("block").alias("place"), F.ceil(F.col("size") / FAN_OUT ** LEVELS).alias("size"), F.col("top").alias("node"))
        if tops.filter("size > 1").isEmpty():
            break
        nodes = tops
    above = None
    for layer in reversed(layers):
        if above is not None:
            higher = above.select("_group", F.col("place").alias("block"), F.col("path").alias("_higher"))
            layer = attach(layer, higher, ["_group", "block"], "inner").withColumn("path", F.concat("path", "_higher")).drop("_higher")
        above = layer
    return above.drop("place", "size", "block", "top"), tops.select("_group", "node")


def prove(rows: DataFrame, group: str, order: str, leaf: str) -> DataFrame:
    """``rows`` with three more columns: ``subroot`` (the root of the row's
    group), ``root`` and ``path``, an array with the siblings ``left`` and
    ``right`` of the row's ancestor on every level. ``leaf`` has the rows'
    digests; other columns are carried along."""
    named = {group: "_group", order: "_order", leaf: "node"}
    others = [c for c in rows.columns if c not in named]
    carried = [F.struct(*[F.col(f"`{c}`") for c in others]).alias("_others")] if others else []
    # The sort reads its input twice, so the digests are written first.
    leaves = shared_table(rows.select(*[F.col(f"`{c}`").alias(a) for c, a in named.items()], *carried))
    leaves, subroots = _trees(leaves, ["_order", "node"])
    subroots, top = _trees(subroots.select(F.lit(0).alias("_group"), F.col("_group").alias("_name"), "node"), ["_name"])
    root = top.first()
    upper = shared_table(subroots.select(F.col("_name").alias("_group"), F.col("node").alias("subroot"), F.col("path").alias("_upper")))
    return attach(leaves, upper, ["_group"], "inner").select(
        *[F.col(named[c] if c in named else f"_others.`{c}`").alias(c) for c in rows.columns],
        "subroot", F.lit(root["node"] if root else None).cast("string").alias("root"), F.concat("path", "_upper").alias("path"))
