"""The corpus pipeline from stored documents to packed sequences."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

import corpus_pipeline


def test_stages_hand_on_documents(spark, sf01):
    docs = before = spark.read.parquet(os.path.join(sf01, "documents.parquet"))
    counts = [docs.count()]
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, sf01)
        assert docs.schema.simpleString() == before.schema.simpleString()
        counts.append(docs.count())
    assert counts[0] > counts[1] == counts[2] > counts[3] < counts[4]
    packed = corpus_pipeline.run(spark, sf01)
    assert packed.groupBy("sequence_id").agg(F.sum("length").alias("n")).agg(F.max("n")).first()[0] <= 1024
    assert packed.filter("piece = 0").count() == counts[-1]
