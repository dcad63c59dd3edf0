"""Set-similarity join of documents on word shingles.

Two documents link when the shingles they share are at least a given share of
those that either has; the result is each document's component over the links.

Candidates: the shingles of a set are dealt into parts by hash, one more than
two sets of that size can differ in at the threshold, so two linked sets have
an equal part. Index lists hold the sets with an equal part, in blocks of one
size class and part number; sets of other sizes or parts are never met. A part
has several shingles, so a passage that many documents quote does not make
them candidates.

Answers: candidates of one cluster are compared through what sets them apart
from the cluster's common set. The difference of two sets follows from their
differences to it, so the answers of a set come from those already known for
the common set, and only sets that share an unusual shingle need another look.
Large clusters are split into blocks whose pairs are separate groups.

Equal sets are one node. Null or empty texts, and texts without a word, have
an empty set and link with nothing. Below threshold 0.9, parts with too few
shingles are skipped. A short set with such a part is also listed under single
shingles, so it loses no link; of long sets, whose many parts would all have
to fail, a link can be lost by chance (see ``least_in_part``).
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window, functions as F

from distrilytics.llm.arrays import Texts, U, lists, mix, shingles, slices
from distrilytics.llm.components import component_roots
from distrilytics.llm.tables import attach, in_batches, shared_table

CLUSTER_SETS = 1024
"""Sets of a block; two blocks are compared in one group."""
SHORT_PARTS = 16
"""Sets with fewer parts than this are short."""
_DOC = ["doc_id", "text_key"]
_SEEN_SETS = 1_000_000
_MET_PARTS = 2 ** 19


def size_class(size: int, percent: int) -> int:
    """Sets can only link within a class or with the next; the factor keeps
    rounding from moving a size two classes away."""
    return int(math.log(size) / -math.log(percent / 100 * 0.999))


def parts_of_class(level: int, percent: int) -> int:
    """One more than the most shingles by which linked sets can differ, if the
    larger one is of this class."""
    largest = (percent / 100 * 0.999) ** -(level + 1) + 1
    return int((100 - percent) * 2 * largest / (100 + percent)) + 1


def least_in_part(parts: int, percent: int) -> int:
    """Shingles a part needs to be indexed. From threshold 0.9 on, parts are
    well filled and all count. Below it, short parts would join documents that
    merely quote the same words; of many parts, about a third stay equal even
    in sets at the threshold, so one of those is nearly always long enough.
    With fewer than ``SHORT_PARTS`` parts, only empty ones are left out."""
    return 0 if percent >= 90 else 3 if parts >= 32 else 2 if parts >= SHORT_PARTS else 1


def _sets(batch: pa.RecordBatch, words: int) -> Iterator[np.ndarray]:
    texts = Texts(batch.column("text"))
    starts, ends, firsts = texts.words()
    names, bounds = shingles(texts.names(lower=True).of(starts, ends), firsts, words)
    for a, b in zip(bounds[:-1], bounds[1:]):
        yield np.unique(names[a:b])


def part_names(members: np.ndarray, percent: int) -> np.ndarray:
    """Names of the parts of a set, as a set of its class and of the next.

    If the only equal parts of two short sets are empty, both sets have an empty
    part. Such sets also give their first shingles in the order of the hash,
    one more than a linked set can lack, so that two linked ones share one."""
    lacking = len(members) * (100 - percent) // 100
    level = size_class(len(members), percent)
    spread, out = mix(members), []
    for scheme in (level, level + 1):
        n = parts_of_class(scheme, percent)
        if n == 1:
            continue  # such sets can only link when equal
        part = (members >> U(20)) % U(n)
        sums = np.zeros(n, np.uint64)
        np.add.at(sums, part, spread)
        held = np.bincount(part.astype(np.int64), minlength=n)
        part = np.flatnonzero(held >= least_in_part(n, percent)).astype(np.uint64)
        out.append(mix(sums[part] + mix(part + U(scheme << 32))))
        if n < SHORT_PARTS and len(part) < n:
            out.append(mix(spread[:lacking + 1] + mix(np.array([n + (scheme << 32)], np.uint64))))
    return np.concatenate(out) if out else np.zeros(0, np.uint64)


class _Met:
    """Parts that a task has met lately, each with one set that has it.

    A part met again links its set to that one within the task, and only parts
    that look new are sent on. So a part that a third of all sets have reaches
    its owner a few times a task."""

    def __init__(self) -> None:
        # A part lies at its remainder, so no part equals these first values of its place.
        self.parts, self.nodes = np.arange(1, _MET_PARTS + 1, dtype=np.uint64), np.zeros(_MET_PARTS, np.int64)

    def sift(self, parts: np.ndarray, nodes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Which parts are new, and for the others the set they were met with."""
        _, first, same = np.unique(parts, return_index=True, return_inverse=True)
        place = (parts % U(_MET_PARTS)).astype(np.int64)
        known = self.parts[place] == parts
        other = np.where(known, self.nodes[place], nodes[first][same])
        new = ~known & (first[same] == np.arange(len(parts)))
        self.parts[place[new]], self.nodes[place[new]] = parts[new], nodes[new]
        return new, other


def _index(words: int, percent: int):
    def index(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: set[int] = set()
        met = _Met()
        for batch in slices(batches):
            sizes, names, parts = [], [], []
            for members in _sets(batch, words):
                name = int(mix(np.array([np.add.reduce(mix(members)) + U(len(members))], np.uint64))[0].view(np.int64))
                # Copies of a set index it once a task, so a set that fills a third of the table stays light.
                new = len(members) > 0 and name not in seen
                if new:
                    seen = seen if len(seen) < _SEEN_SETS else set()
                    seen.add(name)
                sizes.append(len(members))
                names.append(name)
                parts.append(part_names(members, percent) if new else np.zeros(0, np.uint64))
            row, part = np.repeat(np.arange(len(parts)), [len(p) for p in parts]), np.concatenate(parts)
            node = np.array(names, np.int64)
            new, other = met.sift(part, node[row])
            near = ~new & (other != node[row])
            yield pa.RecordBatch.from_arrays(
                [*(batch.column(c) for c in _DOC), pa.array(sizes, pa.int64()), pa.array(node),
                 lists(part[new].view(np.int64), np.searchsorted(row[new], np.arange(len(parts) + 1))),
                 _distinct_lists(row[near], other[near], len(parts))], names=[*_DOC, "n_shingles", "node", "parts", "links"])

    return index


def _distinct_lists(row: np.ndarray, value: np.ndarray, n: int) -> pa.ListArray:
    """The different values of each of ``n`` rows."""
    order = np.lexsort((value, row))
    row, value = row[order], value[order]
    new = np.append(True, (row[1:] != row[:-1]) | (value[1:] != value[:-1]))[:len(row)]
    return lists(value[new], np.searchsorted(row[new], np.arange(n + 1)))


def _members(words: int):
    def members(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            found = list(_sets(batch, words))
            bounds = np.concatenate([[0], np.cumsum([len(x) for x in found])])
            yield pa.RecordBatch.from_arrays([batch.column("node"), batch.column("cluster"), lists(np.concatenate(found).view(np.int64), bounds)],
                                             names=["node", "cluster", "members"])

    return members


def linked(sets: list[np.ndarray], percent: int) -> np.ndarray:
    """For each set the number of one set of its component over the links
    among these sets, the same for all of a component."""
    n, up, down = len(sets), 100 - percent, 100 + percent
    root = np.arange(n)

    def find(i: int) -> int:
        while root[i] != i:
            root[i] = root[root[i]]
            i = root[i]
        return i

    sizes = np.array([len(s) for s in sets])
    owner = np.repeat(np.arange(n), sizes)
    _, shingle, times = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    common = 2 * times > n
    usual = common[shingle]
    has = np.bincount(owner[usual], minlength=n)
    apart = common.sum() - has + sizes - has  # shingles by which a set differs from the common one
    # Sets x and y link if slack[x] + slack[y] + 2 * down * (differences they share) >= 0.
    slack = up * sizes - down * apart
    best = int(slack.argmax())
    near = slack + slack[best] >= 0
    near[best] = True
    root[near] = best
    if near.all():
        return root
    number = np.cumsum(common) - 1
    missing = np.ones((n, int(common.sum())), bool)
    missing[owner[usual], number[shingle[usual]]] = False
    lacks_doc, lacks = np.nonzero(missing)
    shingles_apart = np.concatenate([shingle[~usual], np.flatnonzero(common)[lacks]])
    who = np.concatenate([owner[~usual], lacks_doc])
    by_shingle = np.argsort(shingles_apart, kind="stable")
    index = who[by_shingle]
    bounds = np.searchsorted(shingles_apart[by_shingle], np.arange(len(times) + 1))
    by_set = np.argsort(who, kind="stable")
    own = np.searchsorted(who[by_set], np.arange(n + 1))
    for x in np.flatnonzero(~near):
        mine = shingles_apart[by_set[own[x]:own[x + 1]]]
        mine = mine[bounds[mine + 1] - bounds[mine] > 1]
        if not len(mine):
            continue
        shared = np.bincount(np.concatenate([index[bounds[s]:bounds[s + 1]] for s in mine]), minlength=n)
        for y in np.flatnonzero((slack[x] + slack + 2 * down * shared >= 0) & (shared > 0)):
            a, b = find(x), find(y)
            root[max(a, b)] = min(a, b)
    return np.array([find(i) for i in range(n)])


def _answers(percent: int):
    def answers(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Rows arrive sorted by group; a group may go on in the next batch."""
        group, nodes, sets = None, [], []

        def close() -> pa.RecordBatch:
            found = linked(sets, percent) if len(sets) > 1 else np.zeros(len(sets), int)
            at = np.array(nodes, np.int64)
            return pa.RecordBatch.from_arrays([pa.array(at), pa.array(at[found])], names=["a", "b"])

        for batch in batches:
            members = batch.column("members")
            bounds, flat = members.offsets.to_numpy(), members.values.to_numpy().view(np.uint64)
            keys = zip(*(batch.column(c).to_pylist() for c in ("cluster", "i", "j")))
            for row, (key, node) in enumerate(zip(keys, batch.column("node").to_pylist())):
                if key != group:
                    if sets:
                        yield close()
                    group, nodes, sets = key, [], []
                nodes.append(node)
                sets.append(flat[bounds[row]:bounds[row + 1]].copy())
        if sets:
            yield close()

    return answers


def similar_components(docs: DataFrame, words: int = 5, percent: int = 80) -> DataFrame:
    """One row per document: ``n_shingles``, ``component_id`` (smallest doc_id
    of its component), ``component`` (an id of the component itself, null for an
    empty set) and ``text_key``, which with doc_id finds the row again."""
    keyed = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.xxhash64("text").alias("text_key"), "text")
    rows = shared_table(keyed.transform(in_batches,
        _index(words, percent), "doc_id long, text_key long, n_shingles long, node long, parts array<long>, links array<long>"))
    # Parts are shuffled once: their sets are met in order, and each links to the first.
    first = F.first("node").over(Window.partitionBy("part").orderBy("node"))
    met = (rows.select("node", F.explode("parts").alias("part")).select(F.col("node").alias("a"), first.alias("b")).filter("a != b")
           .union(rows.select("node", F.explode("links"))))
    clusters = shared_table(component_roots(met).withColumnRenamed("root", "cluster"))
    sizes = clusters.groupBy("cluster").agg(F.ceil(F.count(F.lit(1)) / CLUSTER_SETS).cast("int").alias("blocks"))
    one = attach(rows.select(*_DOC, "node"), clusters, ["node"], "inner").groupBy("node", "cluster").agg(
        F.min(F.struct(*_DOC)).alias("one")).select("one.*", "node", "cluster")
    sets = attach(keyed, shared_table(one), _DOC, "inner").select("text", "node", "cluster").transform(in_batches,
        _members(words), "node long, cluster long, members array<long>")
    block = F.pmod(F.xxhash64("node"), F.col("blocks")).cast("int")
    other = F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))
    grouped = attach(sets, shared_table(sizes), ["cluster"], "inner").withColumn("own", block).withColumn("other", other).select(
        "cluster", F.least("own", "other").alias("i"), F.greatest("own", "other").alias("j"), "node", "members")
    links = (grouped.repartition("cluster", "i", "j").sortWithinPartitions("cluster", "i", "j")
             .transform(in_batches, _answers(percent), "a long, b long").filter("a != b"))
    roots = shared_table(component_roots(links))
    placed = attach(rows.select(*_DOC, "n_shingles", "node"), roots, ["node"]).withColumn("root", F.coalesce("root", "node"))
    several = shared_table(placed.filter("n_shingles > 0").groupBy("root").agg(
        F.min("doc_id").alias("smallest"), F.count(F.lit(1)).alias("n")).filter("n > 1").select("root", "smallest"))
    return attach(placed, several, ["root"]).select(
        "doc_id", "n_shingles",
        F.when(F.col("n_shingles") > 0, F.coalesce("smallest", "doc_id")).otherwise(F.col("doc_id")).alias("component_id"),
        F.when(F.col("n_shingles") > 0, F.col("root")).alias("component"), "text_key")
