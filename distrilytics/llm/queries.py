"""The operators applied to the tables ``documents`` and ``pages`` of a folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from distrilytics.llm import (exact_dedup, jaccard_join, language, line_frequency, packing, piece_codes, quality_ranking,
                              repeated_bytes, token_counts, url_rules, warc, whitening)
from distrilytics.llm.tables import shared_table

URL_RULES = [("com", "/", "allow"), ("example.com", "/en/", "block"), ("www.example.com", "/en/", "allow"),
             ("net", "/es/", "block"), ("net", "/fr/", "block")]
"""Host, path prefix and verdict."""


def _documents(spark: SparkSession, tables: str) -> DataFrame:
    return spark.read.parquet(f"{tables}/documents.parquet")


def _pages(spark: SparkSession, tables: str) -> DataFrame:
    return spark.read.parquet(f"{tables}/pages.parquet")


def document_languages(spark: SparkSession, tables: str) -> DataFrame:
    """The language of every document, learned from three quarters of them;
    ``held_out`` marks the last quarter, on which accuracy can be measured."""
    docs = _documents(spark, tables)
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 4 == 2, F.lit(False))
    texts, languages = language.learning_sample(docs.filter(~held_out).select("text", "lang"))
    found = language.label_documents(docs, language.fit(texts, languages) if texts else None)
    return found.select("doc_id", held_out.alias("held_out"), "lang_pred", "score", F.size("switches").alias("n_runs"))


def document_quality(spark: SparkSession, tables: str) -> DataFrame:
    """Base counts of every document, its text without its host's boilerplate
    lines, and whether it passes the base rules and keeps enough words."""
    return line_frequency.judge_documents(_documents(spark, tables))


def archived_pages(spark: SparkSession, tables: str) -> DataFrame:
    """Every page written to web archives and read back."""
    return warc.archive_pages(_pages(spark, tables)).select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")


def repeated_passages(spark: SparkSession, tables: str) -> DataFrame:
    """What is left of every document without the strings that repeat."""
    return repeated_bytes.remove_repeats(_documents(spark, tables), with_text=False).select(
        "document.doc_id", "n_bytes", "n_removed", "n_spans", "kept_sha256")


def document_token_counts(spark: SparkSession, tables: str) -> DataFrame:
    """Exact number of tokens of every document."""
    return token_counts.count_tokens(_documents(spark, tables))


def exact_copies(spark: SparkSession, tables: str) -> DataFrame:
    """Every document with the one that stays of its equals."""
    return exact_dedup.find_copies(_documents(spark, tables)).select("doc_id", "keep_id", "group_size", "kept", "text_sha256")


def similar_documents(spark: SparkSession, tables: str) -> DataFrame:
    """Components of documents that share 90 percent of their 3-word shingles."""
    return jaccard_join.similar_components(_documents(spark, tables), words=3, percent=90).select(
        "doc_id", "n_shingles", "component_id")


def document_piece_codes(spark: SparkSession, tables: str) -> DataFrame:
    """Number and checksum of every document's piece ids, and whether they
    decode to its text."""
    return piece_codes.encode_documents(_documents(spark, tables), with_ids=False).drop("ids")


def page_verdicts(spark: SparkSession, tables: str) -> DataFrame:
    """Whether each page's url is allowed or blocked, by a rule or through an alias."""
    return url_rules.judge_pages(_pages(spark, tables), URL_RULES)


def packed_documents(spark: SparkSession, tables: str) -> DataFrame:
    """Every document's tokens packed into sequences of 2048."""
    return packing.pack_documents(_documents(spark, tables))


def ranked_documents(spark: SparkSession, tables: str) -> DataFrame:
    """Every document's quality score, learned from the labels of four fifths
    of the documents; ``held_out`` marks the rest."""
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 5 == 0, F.lit(False))
    measured = shared_table(quality_ranking.measure_documents(_documents(spark, tables).select("doc_id", "text"))
                            .select("row.doc_id", "measures"))
    labels = spark.read.parquet(f"{tables}/labels.parquet").groupBy("doc_id").agg(F.max("quality").alias("label"))
    ranking = quality_ranking.learn(measured.filter(~held_out).join(labels, "doc_id"))
    score = ranking.score(F.col("measures")) if ranking else F.lit(0.5)
    return measured.select("doc_id", held_out.alias("held_out"), score.alias("score")).withColumn(
        "predicted", (F.col("score") >= quality_ranking.CUT).cast("int"))


def whitened_embeddings(spark: SparkSession, tables: str) -> DataFrame:
    """The first whitened components of every usable embedding, one row each."""
    rows = spark.read.parquet(f"{tables}/embeddings.parquet").select("vec_id", "embedding")
    found, model, error = whitening.whiten(rows, "embedding")
    shares = list(model.variances[:whitening.COMPONENTS] / model.total_variance) if model and model.total_variance else []
    return found.select("row.vec_id", "deviation", F.posexplode("whitened").alias("at", "whitened")).select(
        "vec_id", (F.col("at") + 1).alias("component"), F.lit(model.n if model else None).cast("long").alias("n"), "deviation", "whitened",
        F.get(F.array(*map(F.lit, map(float, shares))).cast("array<double>"), F.col("at")).alias("explained"),
        F.lit(error).cast("double").alias("identity_error"))
