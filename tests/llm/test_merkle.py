"""Proofs of a Merkle tree against a tree built with plain lists."""

from __future__ import annotations

import hashlib
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from distrilytics.llm import merkle


def joined(*parts: str) -> str:
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def tree(nodes: list[str]) -> tuple[str, list[list]]:
    """The root, and each leaf's siblings (left, right) on every level."""
    paths, below = [[] for _ in nodes], [[i] for i in range(len(nodes))]
    while len(nodes) > 1:
        runs = [nodes[a:a + 3] for a in range(0, len(nodes), 3)]
        for a, run in enumerate(runs):
            for k in range(len(run)):
                for leaf in below[3 * a + k]:
                    paths[leaf].append(("".join(run[:k]), "".join(run[k + 1:])))
        below = [sum(below[a:a + 3], []) for a in range(0, len(nodes), 3)]
        nodes = [joined(*run) for run in runs]
    return nodes[0], paths


@pytest.mark.parametrize("levels", [1, 6])
def test_every_row_is_proved(spark, monkeypatch, levels):
    """Groups of 1 to 90 invented rows, among them a null group, null and repeated order values and equal rows."""
    monkeypatch.setattr(merkle, "LEVELS", levels)
    sizes = {None: 4, "": 1, "a": 90, "b": 2, "é": 9, "c": 3, "d": 10, "z": 28}
    rows = [(i if i % 11 else None, g, f"text {i // 2}", "clash") for g, n in sizes.items() for i in range(n)]
    table = spark.createDataFrame(rows, "doc_id long, source string, place string, size string").repartition(5)
    leaves = table.withColumn("leaf", merkle.row_digest(F.col("doc_id"), F.col("place"))).withColumn("other", F.col("leaf"))
    found = merkle.prove(leaves, "source", "doc_id", "leaf")
    assert found.columns == [*leaves.columns, "subroot", "root", "path"]

    groups = defaultdict(list)
    for doc_id, source, text, _ in rows:
        code = "-" if doc_id is None else f"{len(str(doc_id))}:{doc_id}"
        groups[source].append((doc_id is not None, doc_id or 0, joined(code, f"{len(text)}:{text}")))
    names = sorted(groups, key=lambda g: (g is not None, (g or "").encode()))
    trees = {g: tree([leaf for *_, leaf in sorted(groups[g])]) for g in names}
    root, upper = tree([trees[g][0] for g in names])
    expected = sorted((str(g), leaf[2], trees[g][0], root, str(path + upper[names.index(g)]))
                      for g in names for leaf, path in zip(sorted(groups[g]), trees[g][1]))
    got = found.withColumn("again", merkle.folded(F.col("leaf"), F.col("path"))).collect()
    assert expected == sorted((str(r.source), r.leaf, r.subroot, r.root, str([(x.left, x.right) for x in r.path])) for r in got)
    assert all(r.again == root and r.other == r.leaf and r.size == "clash" for r in got)


def test_a_changed_row_misses_the_root(spark):
    leaves = spark.range(40).select("id", F.lit("s").alias("g"), merkle.row_digest(F.col("id")).alias("leaf"))
    found = merkle.prove(leaves, "g", "id", "leaf").withColumn("now", merkle.row_digest(F.col("id") + F.when(F.col("id") == 7, 1).otherwise(0)))
    assert [r.id for r in found.filter(merkle.folded(F.col("now"), F.col("path")) != F.col("root")).collect()] == [7]


def test_an_empty_table_has_no_proofs(spark):
    empty = spark.createDataFrame([], "id long, g string, leaf string")
    assert merkle.prove(empty, "g", "id", "leaf").count() == 0


def test_fields_of_a_row_do_not_run_together(spark):
    row = spark.createDataFrame([("a", "1:b", None)], "a string, b string, c string")
    one, other = row.select(merkle.row_digest(*map(F.col, "abc")), F.lit(joined("1:a", "3:1:b", "-"))).first()
    assert one == other
