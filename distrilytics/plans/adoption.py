"""The orders in which customers take up one distributor after another.

A customer takes up each name on one day, so it follows a path if those days
rise along it. The days of many customers are kept together as a small matrix
of their order, one row per name. Paths grow name by name: two frequent paths
that overlap in all but one name make a candidate, as no part of a frequent
path is rarer than the path, and its followers are counted in every matrix.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, functions as F

from distrilytics.operators.enrich import attach_distributor
from distrilytics.operators.joins import fits_broadcast
from distrilytics.plans.reports import _inputs
from distrilytics.session import read_once, reliable_checkpoint

ONE_CUSTOMER_IN = 20
"""A path is frequent if at least one customer in this many follows it."""
MATRIX_CELLS = 1 << 20
PATHS_AT_ONCE = 10_000


def day_orders(customers: DataFrame, names: list[str]) -> DataFrame:
    """Matrices of ``names`` by customers that say on which of its days a
    customer took up the name, counted from 1, or 0 if it never did.
    ``customers`` has an array ``taken`` of (name, day) per customer."""
    kind, at_once = np.min_scalar_type(len(names)), max(1, MATRIX_CELLS // max(1, len(names)))

    def orders(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = pa.array(names, pa.string())
        for batch in batches:
            for first in range(0, batch.num_rows, at_once):
                taken = batch.column("taken").slice(first, at_once)
                name = pc.fill_null(pc.index_in(taken.flatten().field("name"), known), -1).to_numpy(zero_copy_only=False)
                customer = np.repeat(np.arange(len(taken)), taken.value_lengths().to_numpy(zero_copy_only=False))[name >= 0]
                day = taken.flatten().field("day").to_numpy(zero_copy_only=False)[name >= 0]
                by_day = np.lexsort((day, customer))
                name, customer, day = name[name >= 0][by_day], customer[by_day], day[by_day]
                new = np.append(True, (customer[1:] != customer[:-1]) | (day[1:] != day[:-1]))[:len(day)]
                count = np.cumsum(new)
                matrix = np.zeros((len(names), len(taken)), kind)
                matrix[name, customer] = count - count[np.searchsorted(customer, customer)] + 1
                yield pa.RecordBatch.from_arrays([pa.array([matrix.tobytes()], pa.binary())], names=["orders"])

    return customers.mapInArrow(orders, "orders binary")


def count_followers(orders: DataFrame, candidates: DataFrame, n_names: int) -> DataFrame:
    """(path, customers) of the ``candidates``, paths of equally many names
    given by number, that anyone follows."""
    kind = np.min_scalar_type(n_names)

    def followers(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for matrix, paths in zip(batch.column("orders"), batch.column("paths")):
                days = np.frombuffer(matrix.as_py(), kind).reshape(n_names, -1)
                counts = np.zeros(len(paths.values), np.int64)
                for i, path in enumerate(paths.values.flatten().to_numpy().reshape(len(counts), -1)):
                    follows = days[path[0]] > 0
                    for a, b in zip(path, path[1:]):
                        follows &= days[a] < days[b]
                    counts[i] = np.count_nonzero(follows)
                yield pa.RecordBatch.from_arrays([paths.values, pa.array(counts)], names=["path", "customers"]).filter(pa.array(counts > 0))

    groups = F.ceil(F.lit(candidates.count() / PATHS_AT_ONCE))
    together = candidates.groupBy(F.pmod(F.xxhash64("path"), groups)).agg(F.collect_list("path").alias("paths")).select("paths")
    pairs = orders.crossJoin(F.broadcast(together) if fits_broadcast(candidates) else together)
    return pairs.mapInArrow(followers, "path array<int>, customers long").groupBy("path").agg(F.sum("customers").alias("customers"))


def frequent_paths(taken_up: DataFrame, one_in: int = ONE_CUSTOMER_IN) -> DataFrame:
    """(path, customers, share) of the frequent paths in ``taken_up``, which
    has one row (customer_id, name, day) per customer and name."""
    with read_once(taken_up.groupBy("customer_id").agg(F.collect_list(F.struct("name", "day")).alias("taken")).select("taken")) as customers:
        everyone = customers.count()
        frequent = F.col("customers") * one_in >= everyone
        named = customers.select(F.explode("taken.name").alias("name")).groupBy("name").agg(F.count(F.lit(1)).alias("customers"))
        names = [r["name"] for r in named.where(frequent).collect()]  # at most one_in times the names of an average customer
        orders = reliable_checkpoint(day_orders(customers, names))
        orders.count()
    candidates = taken_up.sparkSession.createDataFrame([([i],) for i in range(len(names))], "path array<int>")
    found = []
    while True:
        paths = reliable_checkpoint(count_followers(orders, candidates, len(names)).where(frequent))
        found.append(paths)
        if paths.isEmpty():
            break
        size = len(found)
        start = paths.select("path", F.slice("path", 2, size).alias("shared"))
        end = paths.select(F.slice("path", 1, size - 1).alias("shared"), F.element_at("path", -1).alias("last"))
        candidates = reliable_checkpoint(start.join(end, "shared").where(~F.array_contains("path", F.col("last")))
                                         .select(F.array_append("path", F.col("last")).alias("path")))
    spelt = F.transform("path", lambda i: F.get(F.array(*map(F.lit, names)), i)).cast("array<string>")
    return reduce(DataFrame.unionByName, found).select(spelt.alias("path"), "customers", (F.col("customers") / F.lit(everyone)).alias("share"))


def distributor_adoption_paths(spark: SparkSession, base_dir: str) -> DataFrame:
    """Paths of distributor names that at least 5 percent of the customers
    took up in that order, each on a later day than the one before."""
    sales, lookup = _inputs(spark, base_dir)
    dated = sales.where("sale_date is not null and customer_id is not null").select("distributor_code", "customer_id", "sale_date")
    named = attach_distributor(dated, lookup).where("distributor_name is not null")
    return frequent_paths(named.groupBy("customer_id", F.col("distributor_name").alias("name")).agg(F.min("sale_date").alias("day")))
