"""Exact duplicates by merging sorted runs of text digests up a tree."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickwise.llm.common import SPACE, materialize, text_of

#: Two texts are equal when all three agree: SHA-256, length and an independent 64-bit hash.
KEY = ["digest", "n_bytes", "check"]


def text_digests(documents: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """One small row per document: its id, the key of its normalised text and the partition (run) it came from.

    White space is normalised by replacing each run of it by one space; NULL counts as an empty text.
    """
    return (documents
            .select(F.col(id_column).alias("id"), F.regexp_replace(text_of(text_column), SPACE + "+", " ").alias("t"))
            .select("id", F.unhex(F.sha2("t", 256)).alias("digest"), F.octet_length("t").alias("n_bytes"),
                    F.xxhash64("t").alias("check"), F.spark_partition_id().alias("run")))


def merge_runs(digests: DataFrame, fan_in: int = 16) -> DataFrame:
    """Merge the runs of digests round by round; each keeps its smallest id and the number of its documents.

    In every round, each task first sorts and folds what it holds into one run (the smallest-id struct makes Spark
    aggregate by sorting), and then runs ``fan_in`` at a time meet, dealt out by digest. A digest that a third of all
    documents share thus arrives as one row per run, never as its documents.
    """
    runs = digests.select(*KEY, "run", F.struct("id").alias("first"), F.lit(1).cast("long").alias("copies"))
    n_runs = (digests.agg(F.max("run")).first()[0] or 0) + 1
    while True:
        n_runs = -(-n_runs // fan_in)
        runs = (runs.groupBy(F.floor(F.col("run") / fan_in).cast("int").alias("run"), *KEY)
                .agg(F.min(F.when(F.col("first.id").isNotNull(), F.col("first"))).alias("first"),
                     F.sum("copies").alias("copies")))
        if n_runs == 1:
            return runs.select(*KEY, F.col("first.id").alias("keep_id"), F.col("copies").alias("group_size"))


def exact_duplicates(documents: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """For each document the id of the equal document that stays, and the size of its group.

    Returns ``id``, ``keep_id``, ``group_size``, ``kept`` and ``text_sha256``, one row per input row. Of equal texts
    the smallest id stays. Rows that repeat an id are one document to this rule: all rows with the smallest id are
    kept. A NULL id stays only where its whole group has none. An empty table gives no rows; other columns are not
    read. The join back meets one row per distinct text, so Spark can split the rows of a very large group.
    """
    digests = materialize(text_digests(documents, id_column, text_column), "text-digests")
    return digests.join(merge_runs(digests), KEY).select(
        "id", "keep_id", "group_size", F.col("id").eqNullSafe(F.col("keep_id")).alias("kept"),
        F.lower(F.hex("digest")).alias("text_sha256"))
