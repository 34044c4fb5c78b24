"""The operators applied to a folder of tables.

Each function takes the session and the folder and returns one DataFrame. Tables
are read from ``documents``, ``embeddings``, ``pages``, ``benchmark`` and
``labels`` in the folder, in whole.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starsift.llm import filter_audit, host_rules, language_model, line_dedup, quality, sharding, top_inner_products, whitening
from starsift.llm.decontamination import contamination, items_digest
from starsift.llm.licenses import detect_licenses
from starsift.llm.near_duplicates import near_duplicate_classes
from starsift.llm.page_archive import archive_pages, archived_pages
from starsift.llm.sentence_pieces import decode_documents, encode_documents
from starsift.session import scratch_dir

QUERIES_EVERY = 20
SHARDS = 24


def table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def _fold(folds: int) -> Column:
    """The fold of a document: its id's checksum modulo ``folds``; null ids are in fold 0."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % folds, F.lit(0))


def piece_model() -> str:
    """The SentencePiece model in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def text_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Language-model score of every document; fold 2 of 7 is held out from training."""
    return language_model.score_texts(table(spark, data_dir, "documents"), _fold(7) != 2)


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 largest inner products of every 20th vector with all others, components in 64ths."""
    rows = table(spark, data_dir, "embeddings").where("vec_id is not null").where(top_inner_products.usable("embedding"))
    whole = F.transform("embedding", lambda x: F.floor(x.cast("double") * 64))
    vectors = rows.select("vec_id", whole.alias("v"))
    return top_inner_products.top_inner_products(vectors, vectors.where(F.col("vec_id") % QUERIES_EVERY == 0))


def document_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """The licences every document states, and the sentences that say so."""
    return detect_licenses(table(spark, data_dir, "documents"))


def page_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """All pages written as WARC archives and read back."""
    folder = scratch_dir(spark, "page_archive")
    archive_pages(table(spark, data_dir, "pages"), folder)
    return archived_pages(spark, folder)


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality score of every document; fold 2 of 4 is held out from training."""
    docs = table(spark, data_dir, "documents")
    model = quality.train_quality(docs, table(spark, data_dir, "labels"), usable=_fold(4) != 2)
    scores = quality.quality_scores(docs, model)
    return scores.select("doc_id", (_fold(4) == 2).alias("held_out"), "score", (F.col("score") >= 0.7).cast("int").alias("predicted"))


def benchmark_hits(spark: SparkSession, data_dir: str) -> DataFrame:
    """What every document shares with the benchmark's items, in windows of ten words."""
    found = contamination(table(spark, data_dir, "documents"), table(spark, data_dir, "benchmark"))
    return found.select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("items").cast("long").alias("n_items"),
        items_digest().alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"),
    )


def document_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """The class of near duplicates of every document."""
    classes = near_duplicate_classes(table(spark, data_dir, "documents"))
    return classes.select(F.col("id").alias("doc_id"), F.col("class").alias("class_id"))


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's place in 24 shards of nearly equal bytes."""
    placed = sharding.shard_documents(table(spark, data_dir, "documents"), SHARDS)
    return placed.select(
        "doc_id",
        "size",
        F.crc32(F.coalesce("text", F.lit("")).cast("binary")).alias("text_crc32"),
        F.lit("bytes").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )


def document_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document encoded to SentencePiece ids and decoded again."""
    docs = table(spark, data_dir, "documents").select("doc_id", "text")
    encoded = encode_documents(docs, piece_model())
    sized = encoded.select("*", F.size("pieces").alias("n"), F.xxhash64("pieces").alias("ids_hash"))
    back = decode_documents(sized, piece_model())
    return back.select(
        "doc_id",
        F.when(F.col("text").isNotNull(), F.col("n")).otherwise(0).cast("long").alias("n_pieces"),
        "ids_hash",
        F.col("text").eqNullSafe(F.col("decoded")).alias("exact"),
    )


def document_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many lines every document has, and which of them repeat earlier ones."""
    return line_dedup.line_counts(table(spark, data_dir, "documents"))


def document_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's measures and whether it passes the quality rules, its source's verdict included."""
    judged = host_rules.judge_documents(table(spark, data_dir, "documents"))
    return judged.select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept")


def whitened_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every embedding on the 16 strongest components, whitened; components of vectors in 64ths."""
    rows = table(spark, data_dir, "embeddings").where(top_inner_products.usable("embedding"))
    white = whitening.whiten(rows.select("vec_id", whitening.whole_steps("embedding", 64, 1_000_000).alias("x")))
    return white.withColumn("deviation", F.col("deviation").cast("long"))


def filter_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """What five filters remove from each source's documents, step by step in every order."""
    return filter_audit.audit_filters(table(spark, data_dir, "documents"), table(spark, data_dir, "labels"))
