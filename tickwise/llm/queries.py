"""The corpus operators applied to the stored tables.

Every function takes a session and the folder of the stored tables, and returns one row per document or page.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tickwise.llm import (exact_dedup, filter_audit, language_model, lexical_search, line_dedup, mixing, packing, personal_data,
                          quality_classifier, quality_rules, secrets, simhash, spans, warc)
from tickwise.session import new_run_dir


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def _checksum_is_two(parts: int) -> Column:
    """Whether a document belongs to the one part in ``parts`` that models don't learn from."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % parts == 2


def _span_columns(found: DataFrame, base_kinds: tuple[str, ...]) -> DataFrame:
    """Counts per base kind, a digest of the base spans and all spans as text."""
    base = spans.of_kinds(F.col("spans"), *base_kinds)
    return found.select(
        F.col("id").alias("doc_id"),
        *[F.size(spans.of_kinds(F.col("spans"), k)).cast("long").alias(f"n_{k}") for k in base_kinds],
        F.sha2(spans.written(base), 256).alias("base_sha256"), spans.written(F.col("spans")).alias("spans"))


def secrets_in_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Secrets of each document, by a new ledger: every text is scanned once."""
    ledger = new_run_dir(spark, "secret-ledger")
    return _span_columns(secrets.find_secrets(_table(spark, folder, "documents"), ledger), secrets.BASE_KINDS)


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """What each document gives to a mix of half again as many words as there are, its sources weighing 3, 1, 2 in turn."""
    sizes = mixing.document_sizes(_table(spark, folder, "documents"))
    plan = mixing.mixing_plan(sizes, mixing.cycle_weights(sizes, (3, 1, 2)), share=1.5, max_repeat=2.0)
    return plan.select(F.col("id").alias("doc_id"), "size", "source_size", "target",
                       (F.col("size") * F.col("copies")).alias("taken"))


def documents_without_repeated_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Lines dropped from each document because five or more share them, and a digest of what stays."""
    return line_dedup.drop_repeated_lines(_table(spark, folder, "documents")).select(
        F.col("row.doc_id"), "n_lines", "n_dropped", F.sha2("kept_text", 256).alias("kept_sha256"))


def equal_documents(spark: SparkSession, folder: str) -> DataFrame:
    """For each document the equal one that stays."""
    return exact_dedup.exact_duplicates(_table(spark, folder, "documents")).withColumnRenamed("id", "doc_id")


def personal_data_in_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Personal data of each document and the terms that disclose it."""
    return _span_columns(personal_data.find_personal_data(_table(spark, folder, "documents")), personal_data.BASE_KINDS)


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Statistics and verdict of each document, by rules learned from the labels."""
    return quality_rules.judge_documents(_table(spark, folder, "documents"), _table(spark, folder, "labels")
                                         ).withColumnRenamed("id", "doc_id")


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents whose fingerprints over three-word shingles differ in three bits or fewer."""
    found = simhash.near_duplicates(_table(spark, folder, "documents"), shingle_words=3, max_bits=3)
    return found.select(F.col("id").alias("doc_id"), F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"),
                        "component_id")


def pages_through_archives(spark: SparkSession, folder: str) -> DataFrame:
    """The records of all pages, written to WARC archives in the shared folder and read back; damage there is an error."""
    archives = warc.write_archives(_table(spark, folder, "pages"), new_run_dir(spark, "archives"))
    records = warc.read_archives(archives, with_payload=False)
    sound = F.when(F.col("problem").isNull(), F.col("page_id").cast("long")).otherwise(
        F.raise_error(F.concat_ws(": ", "archive", "problem")))
    return records.select(sound.alias("page_id"), "payload_bytes", "payload_digest", "record_type",
                          F.col("refers_to").cast("long"))


def packed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The place of each piece of each document in sequences of at most 1024 tokens."""
    packed = packing.pack_documents(_table(spark, folder, "documents"), size=1024, end_id=2, with_ids=False)
    return packed.select(F.col("id").alias("doc_id"), "piece", "start", "length", "ids_crc32", "sequence_id", "offset")


def language_model_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Log probability of each document by a model trained on about six sevenths of them, drawn by a checksum of the id."""
    held_out = _checksum_is_two(7)
    return language_model.score_documents(_table(spark, folder, "documents"), held_out).withColumnRenamed("id", "doc_id")


def documents_for_items(spark: SparkSession, folder: str) -> DataFrame:
    """The ten documents that best match the terms of each benchmark item."""
    return lexical_search.search(_table(spark, folder, "documents"), _table(spark, folder, "benchmark")).select(
        "item_id", "rank", F.col("id").alias("doc_id"), "score")


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """How likely each document is good, learned from the labels of about three quarters of them."""
    scored = quality_classifier.score_quality(
        _table(spark, folder, "documents"), _table(spark, folder, "labels"), _checksum_is_two(4))
    return scored.withColumnRenamed("id", "doc_id").select(
        "doc_id", _checksum_is_two(4).alias("held_out"), "score", (F.col("score") >= 0.7).cast("int").alias("predicted"))


def filters_in_every_order(spark: SparkSession, folder: str) -> DataFrame:
    """What each of five filters removes per language, at each step of all 120 orders."""
    return filter_audit.audit_filters(_table(spark, folder, "documents"), _table(spark, folder, "labels"))
