"""From stored documents to packed training sequences, in five stages.

Bad documents go, repeated lines go, one document of each near-duplicate group stays, sources are mixed to their
weights, and the mix is packed. Each stage starts from the table that the stage before has written.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tickwise.llm import line_dedup, mixing, packing, quality_rules, simhash
from tickwise.llm.common import materialize


def _documents(spark: SparkSession, sf_dir: str, name: str = "documents") -> DataFrame:
    return spark.read.parquet(f"{sf_dir.rstrip('/')}/{name}.parquet")


def quality_stage(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Reject documents by rules learned from the labels."""
    return quality_rules.keep_good(docs, _documents(spark, sf_dir, "labels"))


def line_dedup_stage(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove lines of 40 characters or more that five or more documents share from all but one."""
    return line_dedup.without_repeated_lines(docs, length_column="n_chars")


def near_dedup_stage(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group whose fingerprints over three-word shingles differ in at most three bits."""
    return simhash.keep_one_of_each(docs, shingle_words=3, max_bits=3)


def mixing_stage(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Repeat documents so that sources, weighing 3, 1, 2 in turn, fill half again as many words as there are."""
    return mixing.mix(docs, (3, 1, 2), share=1.5, max_repeat=2.0)


def packing_stage(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack the mix into sequences of at most 1024 tokens."""
    return packing.pack_documents(docs, size=1024, end_id=2).withColumnRenamed("id", "doc_id")


STAGES = [
    ("quality rules", quality_stage),
    ("line dedup", line_dedup_stage),
    ("near-duplicate removal", near_dedup_stage),
    ("source mixing", mixing_stage),
    ("packing", packing_stage),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the stored documents; returns the packed pieces."""
    docs = _documents(spark, sf_dir)
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir), f"stage-{name.replace(' ', '-')}")
    return docs
