"""Seller names that differ by a typing slip and so split one seller's totals.

Comparing all names with each other grows with their square. Instead every
name gets keys of which two names within ``MAX_EDITS`` edits share at least
one, and only names that share a key are compared:

* up to ``SHORT_NAME`` characters: the name with up to two characters deleted,
  in every way. Whatever two edits changed can be deleted from both names;
* longer ones: the name's three thirds, looked up at the places to which two
  edits can move them. Two edits leave one third whole.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from distrilytics.functions.names import normal_name
from distrilytics.session import reliable_checkpoint
from distrilytics.sources import tables

MAX_EDITS = 2
SHORT_NAME = 64


def one_deleted(name: Column) -> Column:
    """The name without its first, its second, ... character."""
    places = F.sequence(F.lit(1), F.greatest(F.length(name), F.lit(1)))
    return F.transform(places, lambda i: F.concat(F.substring(name, F.lit(1), i - 1), F.substring(name, i + 1, F.length(name))))


def _third(name: Column, length: Column, k: Column, shift: Column) -> Column:
    """Key of what ``name`` has where the k-th third of a name of ``length`` lies, moved by ``shift``."""
    start, end = F.floor(length * k / 3), F.floor(length * (k + 1) / 3)
    text = F.substring(name, F.greatest(start + shift, F.lit(0)).cast("int") + 1, (end - start).cast("int"))
    return F.xxhash64(length, k, text)


def near_names(names: DataFrame) -> DataFrame:
    """(name_a, name_b, edits) for every two of the distinct ``names`` that
    are 1 or 2 edits apart, ``name_a`` being the smaller."""
    name, length, thirds = F.col("name"), F.length("name"), F.sequence(F.lit(0), F.lit(2))
    once = one_deleted(name)
    deleted = F.array_distinct(F.concat(F.array(name), once, F.flatten(F.transform(once, one_deleted))))
    short = names.where(length <= SHORT_NAME).select("name", F.explode(F.transform(deleted, lambda d: F.xxhash64(d))).alias("key"))
    long = names.where(length > SHORT_NAME - MAX_EDITS)
    whole = long.select("name", F.explode(F.transform(thirds, lambda k: _third(name, length, k, F.lit(0)))).alias("key"))
    moved = F.flatten(F.transform(thirds, lambda more: F.flatten(F.transform(thirds, lambda k: F.transform(
        F.sequence(F.lit(-MAX_EDITS), F.lit(MAX_EDITS)), lambda shift: _third(name, length + more, k, shift))))))
    moved = long.select("name", F.explode(F.array_distinct(moved)).alias("key"))

    def sharing(left: DataFrame, right: DataFrame) -> DataFrame:
        pairs = left.join(right.withColumnRenamed("name", "other"), "key").where("name <> other")
        return pairs.select(F.least("name", "other").alias("name_a"), F.greatest("name", "other").alias("name_b"))

    both = sharing(short, short).unionByName(sharing(moved, whole))
    return both.withColumn("edits", F.levenshtein("name_a", "name_b", MAX_EDITS)).where("edits > 0").distinct()


def misspelt_seller_names(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every two seller names 1 or 2 edits apart once case, surrounding blanks
    and Unicode form are levelled, with the sale rows of each and the number
    of distributor codes at which both sold."""
    rows = (tables.sales(spark, base_dir).where("seller_name is not null")
            .groupBy("seller_name", "distributor_code").agg(F.count(F.lit(1)).alias("sale_rows"))
            .withColumn("name", normal_name("seller_name")).where("name <> ''"))
    at_code = reliable_checkpoint(rows.groupBy("name", "distributor_code").agg(F.sum("sale_rows").alias("sale_rows")))
    names = reliable_checkpoint(at_code.groupBy("name").agg(F.sum("sale_rows").alias("sale_rows")))
    pairs = reliable_checkpoint(near_names(names.select("name")))
    a = names.select(F.col("name").alias("name_a"), F.col("sale_rows").alias("rows_a"))
    b = names.select(F.col("name").alias("name_b"), F.col("sale_rows").alias("rows_b"))
    codes = at_code.where("distributor_code is not null")
    shared = (pairs.join(codes.select(F.col("name").alias("name_a"), "distributor_code"), "name_a")
              .join(codes.select(F.col("name").alias("name_b"), "distributor_code"), ["name_b", "distributor_code"])
              .groupBy("name_a", "name_b").agg(F.count(F.lit(1)).alias("shared_codes")))
    return (pairs.join(a, "name_a").join(b, "name_b").join(shared, ["name_a", "name_b"], "left")
            .select("name_a", "name_b", "edits", "rows_a", "rows_b", F.coalesce("shared_codes", F.lit(0)).cast("long").alias("shared_codes")))
