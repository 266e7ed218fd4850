"""Lexical search and the filter audit against plain Python versions; the quality classifier on texts it has not seen."""

from __future__ import annotations

import os
import re
from collections import Counter, defaultdict
from itertools import permutations
from math import floor, log

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from plain import UPPER, WORD
from tickwise.llm import lexical_search, quality_classifier

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


def plain_search(documents, items, k):
    """documents, items: (id, text). Gives (item, rank, id, score)."""
    terms = lambda text: TERM.findall((text or "").translate(UPPER))
    bags = [(i, Counter(terms(t))) for i, t in documents if terms(t)]
    n, total = len(bags), sum(b.total() for _, b in bags)
    df = Counter(t for _, b in bags for t in b)
    out = []
    for item, text in items:
        scored = []
        for i, bag in bags:
            m = 25 + 75 * bag.total() * n // total
            score = sum(floor(1000 * log((2 * n + 2) / (2 * df[t] + 1))) * (10**9 * bag[t] // (1000 * bag[t] + 8 * m))
                        for t in terms(text) if bag[t])
            scored += [(-score, i is None, i)] * (score > 0)
        out += [(item, rank, i, -score) for rank, (score, _, i) in enumerate(sorted(scored, key=str_null)[:k], 1)]
    return out


def str_null(x):
    return x[0], x[1], x[2] or 0


ITEMS = [(1, "alpha BETA gamma délta"), (2, "The notices; ζήτα, the THE the"), (3, None), (4, "?!"), (5, "words unseen anywhere"),
         (6, "𝔘nicode x " + "x" * 30), (7, "Two"), (8, "a b c d")]


def test_search_ranks_members_of_large_classes(spark):
    """Thousands of equal documents tie, and a slice of postings smaller than one document changes nothing."""
    rows = [(i, "red fox") for i in range(5000, 0, -1)] + [(i, f"red fox {'den ' * (i % 7)}") for i in range(6000, 6300)]
    items = [(1, "red fox"), (2, "den"), (3, "a red den")]
    found = lexical_search.search(spark.createDataFrame(rows, "doc_id long, text string").repartition(7),
                                  spark.createDataFrame(items, "item_id long, text string")).collect()
    assert sorted(map(tuple, found)) == sorted(plain_search(rows, items, 10))


def plain_audit(rows, labels):
    """rows: (id, text, part). Gives the rows of the audit."""
    fails, parts = defaultdict(set), defaultdict(set)
    for i, text, part in rows:
        t = text or ""
        w = WORD.findall(t)
        smaller = any((u or "") == t and j is not None and i is not None and j < i for j, u, _ in rows)
        parts[part or ""].add(i)
        fails[part or "", i] |= {f for f, failed in zip("ABCDE", [
            len(w) < 100, 100 * len(set(w)) < 80 * len(w), 100 * len(re.findall("[A-Z]", t)) > 10 * len(t),
            bool(re.search("[#$%&*|]", t)), smaller]) if failed}
    good, toxic = ({i for i, *marks in labels if i is not None and marks[k] == 1} for k in (0, 1))
    out = []
    for part, ids in parts.items():
        gone = {(order, k): {i for i in ids if order[k] in fails[part, i] and not fails[part, i] & set(order[:k])}
                for order in permutations("ABCDE") for k in range(5)}
        for (order, k), removed in gone.items():
            f = order[k]
            failing = {i for i in ids if f in fails[part, i]}
            out.append((part, "".join(order), k + 1, sum(not fails[part, i] & set(order[:k + 1]) for i in ids), len(removed),
                        len(failing) - len(removed), sum(fails[part, i] == {f} for i in ids), len(removed & good),
                        len(removed & toxic), sum(len(g) for (o, j), g in gone.items() if o[j] == f)))
    return out


def test_contexts_are_those_of_neighbours():
    """Sums over lots of texts equal a loop over each word's neighbours; texts don't run into each other."""
    texts, vectors = ["a b c a b", None, "", "!! a b|b", "d"], quality_classifier.random_vectors().astype(int)
    sums = np.zeros((quality_classifier.BUCKETS, quality_classifier.DIMS), np.int64)
    expected = sums.copy()
    for _, words, sizes in quality_classifier.word_buckets(pa.array(texts)):
        quality_classifier.add_contexts(sums, words, sizes)
        for own in np.split(words, np.cumsum(sizes)[:-1]):
            for i, w in enumerate(own):
                for j in range(max(0, i - 2), min(len(own), i + 3)):
                    expected[w] += vectors[own[j]] * (i != j)
    assert (sums == expected).all() and sums.any()


def test_quality_of_unseen_documents(spark, sf01):
    """Held-out labels are predicted far better than by always saying good; changing them changes no score."""
    documents, labels = (spark.read.parquet(os.path.join(sf01, f"{t}.parquet")) for t in ("documents", "labels"))
    held = F.col("doc_id") % 4 == 2
    scores = {r.id: r.score for r in quality_classifier.score_quality(documents, labels, held).collect()}
    unseen = [(scores[r.doc_id], r.quality) for r in labels.filter(held).collect()]
    good, bad = ([s for s, q in unseen if q == wanted] for wanted in (1, 0))
    assert len(scores) == documents.count() and all(0 <= s <= 1 for s in scores.values())
    assert np.mean([(g > b) + (g == b) / 2 for g in good for b in bad]) > 0.9
    assert np.mean([s >= 0.7 for s in good]) > 0.95 and np.mean([s < 0.7 for s in bad]) > 0.6
    turned = labels.withColumn("quality", F.when(held, 1 - F.col("quality")).otherwise(F.col("quality")))
    assert {r.id: r.score for r in quality_classifier.score_quality(documents, turned, held).collect()} == scores
