"""From raw documents to packed training sequences.

Each stage reads, as a Parquet table, the documents that the one before it
kept, and returns those it keeps with the same columns; the last one returns
the packed pieces. Documents have doc_id, text, lang, source and n_chars;
other columns are carried along.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from distrilytics.llm import exact_dedup, jaccard_join, language, packing, repeated_bytes
from distrilytics.llm.tables import attach, new_folder, shared_table, tables_of_a_step

PASSAGE_BYTES = 250
"""Length from which a repeated passage is removed: about 50 words."""
_KEYS = ["doc_id", "text_key"]


def _keyed(docs: DataFrame) -> DataFrame:
    """The documents as ``document``, beside the columns by which operators name them."""
    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.xxhash64("text").alias("text_key"),
                       F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("document"))


def _only(docs: DataFrame, kept: DataFrame) -> DataFrame:
    """The documents named in ``kept``, one of wholly repeated rows."""
    rows = attach(_keyed(docs), shared_table(kept.select(*_KEYS).distinct()), _KEYS, "left_semi")
    repeated = shared_table(_keyed(docs).groupBy(*_KEYS).agg(F.count(F.lit(1)).alias("n")).filter("n > 1").select(*_KEYS))
    if not repeated.isEmpty():
        rows = attach(rows, repeated, _KEYS, "left_anti").union(
            attach(rows, repeated, _KEYS, "left_semi").dropDuplicates(_KEYS))
    return rows.select("document.*")


def identify_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Set ``lang`` to the language found; documents without a letter go."""
    texts, languages = language.learning_sample(docs.select("text", "lang"))
    found = language.label_documents(docs, language.fit(texts, languages) if texts else None)
    known = shared_table(found.filter(F.col("lang_pred") != language.UNDETERMINED).select(*_KEYS, "lang_pred").distinct())
    return attach(_keyed(docs), known, _KEYS, "inner").select(
        *[F.col("lang_pred" if c == "lang" else f"document.`{c}`").alias(c) for c in docs.columns])


def drop_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one of the documents that are equal but for white space."""
    return _only(docs, exact_dedup.find_copies(docs).filter("kept"))


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each component of near duplicates."""
    found = jaccard_join.similar_components(docs)
    first = found.filter("component is not null").groupBy("component").agg(
        F.min(F.struct("doc_id", "text_key")).alias("first")).select("first.*")
    return _only(docs, first.union(found.filter("component is null").select("doc_id", "text_key")))


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove long passages that repeat; documents left without a word go."""
    cut = repeated_bytes.remove_repeats(docs, PASSAGE_BYTES)
    left = cut.filter((F.col("n_removed") == 0) | F.col("kept_text").rlike(r"\p{L}"))
    new = {"text": F.col("kept_text"), "n_chars": F.length("kept_text").cast("long")}
    return left.select(*(new[c].alias(c) if c in new else F.col(f"document.`{c}`").alias(c) for c in docs.columns))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The pieces of training sequences."""
    return packing.pack_documents(docs)


STAGES = [
    ("language", identify_language),
    ("exact_copies", drop_exact_copies),
    ("near_copies", drop_near_copies),
    ("repeated_passages", cut_repeated_passages),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents of a folder."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for _, stage in STAGES:
        path = new_folder(spark)
        with tables_of_a_step():
            kept = stage(spark, docs, sf_dir)
            kept.write.parquet(path)
        docs = spark.read.schema(kept.schema).parquet(path)
    return docs
