"""The language model against plain counts, and on texts that it has not seen."""

from __future__ import annotations

import os
from collections import Counter
from math import log10

import numpy as np
import pytest
from pyspark.sql import functions as F

from tickwise.llm import language_model


def held_out():
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % 7 == 2


def plain_base(rows):
    """rows: (id, text, held out). Gives the columns up to ``base_score``."""
    tokens = [(t or "").encode().lower().split() + [None] for _, t, _ in rows]
    c = Counter(w for ws, (_, _, held) in zip(tokens, rows) if not held for w in ws)
    n, v = sum(c.values()), len(c)
    return [(i, held, len(ws), sum(c[w] > 0 for w in ws), n, sum(log10((c[w] + 1) / (n + v + 1)) for w in ws))
            for ws, (i, _, held) in zip(tokens, rows)]


def test_scores_are_probabilities(spark):
    """No probability is gained over distinct texts, and a text like those of the training has far more than a new one."""
    train = [(i, " ".join(["red", "blue", "red", "green"][: i % 4 + 1]), False) for i in range(200)]
    probe = [(1000 + i, w, True) for i, w in enumerate(["red", "", "blue", "green", "new", "red blue", "red red"])]
    docs = spark.createDataFrame(train + probe, "doc_id long, text string, held boolean")
    score = {r.id: 10 ** r.score for r in language_model.score_documents(docs, F.col("held")).collect()}
    assert sum(score[i] for i, _, _ in probe) <= 1 and score[1000] > 10 * max(score[i] for i in (1002, 1003, 1004))


def test_context_helps_on_unseen_texts(spark, sf01):
    documents = spark.read.parquet(os.path.join(sf01, "documents.parquet"))
    found = language_model.score_documents(documents, held_out()).filter("held_out").agg(
        F.sum("score"), F.sum("base_score"), F.sum("n_tokens")).first()
    print("log10 per token", found[0] / found[2], "by word counts", found[1] / found[2])
    assert found[0] > found[1] + 0.05 * found[2]


def test_frequent_words_have_their_own_classes(spark):
    words = [f"w{i:02}" for i in range(40)]
    rows = [(i, " ".join(words[:i + 1])) for i in range(40)] * 3
    documents = spark.createDataFrame(rows, "id long, text string").withColumn("held_out", F.lit(False))
    known = language_model.vocabulary(language_model.word_counts(documents), 100)
    classes, _ = language_model.word_classes(language_model.encoded(documents, known), known)
    assert sum(list(classes).count(c) == 1 for c in classes[:31]) == 31


def test_paths_of_the_tree_are_the_words_shares():
    """Without context, the choices on a word's path multiply to its share of all tokens."""
    draw = np.random.default_rng(2)
    for n in (1, 2, 60):
        counts, classes = draw.integers(1, 1000, n), draw.integers(0, 8, n)
        tree = language_model.word_tree(classes, draw.dirichlet(np.ones(4), 8), counts)
        paths = [slice(a, a + k) for a, k in zip(tree.starts, tree.lengths)]
        shares = [np.prod(1 / (1 + np.exp(-tree.turns[p] * tree.odds[tree.nodes[p]]))) for p in paths]
        assert np.allclose(shares, counts / counts.sum(), rtol=1e-4)


def test_gradients_are_slopes(spark):
    """A weight's gradient equals how fast the log probability of all texts changes with it."""
    ids, bits = [[0, 1, 0, 3], [1, 0, 2, 3], [3]], 16
    texts = spark.createDataFrame([(i, x) for i, x in enumerate(ids)], "uid long, ids array<int>").repartition(2)
    tree = language_model.word_tree(np.array([0, 0, 1, 2]), np.full((3, 2), 0.5), np.array([5, 3, 2, 3]))
    weights = np.random.default_rng(1).normal(0, 0.5, (4, 1 << bits)).astype(np.float32)
    known = language_model.Vocabulary([b"a", b"b"], np.array([5, 3]))
    total = lambda w: texts.sparkSession.createDataFrame(
        language_model.text_scores(texts, w, tree, known, 3, bits).collect()).agg(F.sum("score")).first()[0] * np.log(10)
    found = language_model.gradients(texts, spark.sparkContext.broadcast((tree, weights)), 4, bits, 2)
    for k, place in np.argwhere(np.abs(found[0]) > 0.05)[::7]:
        up, down = weights.copy(), weights.copy()
        up[k, place] += 0.05
        down[k, place] -= 0.05
        assert (total(up) - total(down)) / 0.1 == pytest.approx(found[0, k, place], abs=0.01)
    assert (found[1] >= 0).all() and found[1].any()


def test_updates_fit_better_than_counts(spark, sf001):
    """Gradient updates over all texts at once, or over a part of them each, raise the probability of the training texts."""
    rows = spark.read.parquet(os.path.join(sf001, "documents.parquet")).select(
        F.col("doc_id").alias("id"), "text", F.lit(False).alias("held_out")).na.fill("", ["text"])
    known = language_model.vocabulary(language_model.word_counts(rows), 5000)
    texts = language_model.encoded(rows, known).withColumn("uid", F.monotonically_increasing_id()).cache()
    rare = texts.agg(F.sum(F.size("rare"))).first()[0]
    tree = language_model.word_tree(*language_model.word_classes(texts, known), np.r_[known.counts, rare, rows.count()] + 1)
    fits = []
    for rounds in (0, 3, 1):
        weights = language_model.trained_weights(texts, tree, known.rare + 2, 16, rounds)
        fits.append(language_model.text_scores(texts, weights, tree, known, rows.count(), 16).agg(F.sum("score")).first()[0])
    assert min(fits[1:]) > 0.99 * fits[0], fits
