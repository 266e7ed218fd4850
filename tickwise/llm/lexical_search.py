"""Ranked search of documents by the terms of short items, each distinct bag of terms scored once.

Only terms that some item holds can count. Documents are therefore reduced to how often each such term occurs in them,
and documents with equal counts and equal length norm form a class: one score, many members.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Row, Window
from pyspark.sql import functions as F

from tickwise.llm.common import materialize

#: Letters and digits of ASCII and every character beyond it, in UTF-8 and after A-Z are lower-cased.
TERM = re.compile(rb"[0-9a-z\x80-\xff]+")
#: Item terms searched for in one pass over the documents, and numbers held at a time while scoring.
BLOCK_TERMS, CELLS = 500_000, 1 << 22
BAG = ["norm", "terms", "counts"]


def terms_of(text: str | None) -> list[bytes]:
    return TERM.findall((text or "").encode().lower())


@dataclass
class Items:
    """Items of one pass: their ids, a number for each distinct term, and (term, item) for every occurrence."""
    ids: list = field(default_factory=list)
    vocabulary: dict[bytes, int] = field(default_factory=dict)
    places: list[tuple[int, int]] = field(default_factory=list)

    def add(self, item_id, terms: list[bytes]) -> None:
        self.places += [(self.vocabulary.setdefault(t, len(self.vocabulary)), len(self.ids)) for t in terms]
        self.ids.append(item_id)

    def postings(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Per term where its postings start, and per posting the item and how often it has the term."""
        pairs, times = np.unique(np.array(self.places, np.int64).reshape(-1, 2), axis=0, return_counts=True)
        return np.searchsorted(pairs[:, 0], np.arange(len(self.vocabulary) + 1)), pairs[:, 1], times


def blocks(items: Iterator[Row], most: int) -> Iterator[Items]:
    """The items in blocks of about ``most`` terms; a single item is never cut."""
    block = Items()
    for item_id, text in items:
        if terms := terms_of(text):
            block.add(item_id, terms)
        if len(block.places) >= most:
            yield block
            block = Items()
    if block.ids:
        yield block


def bags(documents: DataFrame, id_column: str, text_column: str, vocabulary: dict[bytes, int]) -> DataFrame:
    """``id``, ``n`` (all terms) and the sorted ``terms`` of the vocabulary with their ``counts``, for documents with any term."""
    rows = documents.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            kept, n, terms, counts = [], [], [], []
            for row, text in enumerate(batch["text"]):
                if found := terms_of(text.as_py()):
                    known = np.array([x for x in map(vocabulary.get, found) if x is not None], np.int32)
                    term, count = np.unique(known, return_counts=True)
                    kept.append(row), n.append(len(found)), terms.append(term), counts.append(count)
            stops = pa.array(np.cumsum([0, *map(len, terms)]), pa.int32())
            joined = lambda parts: pa.array(np.concatenate(parts) if parts else [], pa.int32())
            yield pa.RecordBatch.from_arrays(
                [batch["id"].take(pa.array(kept, pa.int32())), pa.array(n, pa.int64()),
                 pa.ListArray.from_arrays(stops, joined(terms)), pa.ListArray.from_arrays(stops, joined(counts))],
                ["id", "n", "terms", "counts"])

    return rows.mapInArrow(run, f"id {rows.schema['id'].dataType.simpleString()}, n long, terms array<int>, counts array<int>")


def bag_classes(found: DataFrame, n_documents: int, n_terms: int, k: int) -> DataFrame:
    """Classes of documents with the same bag and norm, each with its ``k`` first members in order of id.

    A hash brings equal bags together; grouping by the bag itself then tells apart those that only share a hash. Later
    members than the k-th can be in no list of the best k. They are left out before the shuffle, task by task.
    """
    norm = 25 + F.expr(f"(75 * n * {n_documents}L) div {max(n_terms, 1)}L")
    keyed = found.filter(F.size("terms") > 0).withColumn("norm", norm).withColumn("hash", F.xxhash64(*BAG))
    key = ["hash", *BAG]
    placed = keyed.withColumn("place", F.row_number().over(Window.partitionBy(*key).orderBy(F.col("id").asc_nulls_last())))
    return placed.filter(F.col("place") <= k).groupBy(*key).agg(
        F.sort_array(F.collect_list(F.struct("place", "id"))).alias("members")).select(*BAG, "members.id")


def best_classes(classes: DataFrame, items: Items, weights: np.ndarray, k: int) -> DataFrame:
    """``item`` (its place in the block), ``score`` and member ids of the classes that can be among the item's best ``k``.

    Classes are scored against all items at once. A class is passed on unless ``k`` classes that the task has seen score
    higher; equal scores are all passed on. All numbers are 64-bit integers.
    """
    starts, of_item, times = items.postings()
    n_items = len(items.ids)
    worth = np.repeat(weights, np.diff(starts)) * times

    def scores(norm: np.ndarray, sizes: np.ndarray, terms: np.ndarray, counts: np.ndarray) -> np.ndarray:
        row = np.repeat(np.arange(len(norm)), sizes)
        impact = 1_000_000_000 * counts // (1000 * counts + 8 * norm[row])
        out = np.zeros(len(norm) * n_items, np.int64)
        lengths = starts[terms + 1] - starts[terms]
        ends = np.cumsum(lengths)
        cut = 0
        while cut < len(terms):  # a slice of postings at a time
            stop = max(cut + 1, int(np.searchsorted(ends, (ends[cut - 1] if cut else 0) + CELLS, "right")))
            own, first = lengths[cut:stop], np.cumsum(lengths[cut:stop]) - lengths[cut:stop]
            at = np.repeat(starts[terms[cut:stop]] - first, own) + np.arange(own.sum())
            np.add.at(out, np.repeat(row[cut:stop] * n_items, own) + of_item[at], np.repeat(impact[cut:stop], own) * worth[at])
            cut = stop
        return out.reshape(len(norm), n_items)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        least, rows = np.ones(n_items, np.int64), max(k, CELLS // n_items)
        for whole in batches:
            for batch in (whole.slice(i, rows) for i in range(0, len(whole), rows)):
                lists, counts = batch["terms"], batch["counts"].flatten().to_numpy().astype(np.int64)
                score = scores(batch["norm"].to_numpy(), np.diff(lists.offsets.to_numpy()), lists.flatten().to_numpy(), counts)
                if len(score) >= k:
                    least = np.maximum(least, np.partition(score, -k, axis=0)[-k])
                row, item = np.nonzero(score >= least)
                yield pa.RecordBatch.from_arrays([pa.array(item), pa.array(score[row, item]), batch["id"].take(pa.array(row))],
                                                 ["item", "score", "id"])

    return classes.mapInArrow(run, f"item long, score long, id {classes.schema['id'].dataType.simpleString()}")


def search(documents: DataFrame, items: DataFrame, k: int = 10, id_column: str = "doc_id", text_column: str = "text",
           item_id_column: str = "item_id", item_text_column: str = "text", block_terms: int = BLOCK_TERMS) -> DataFrame:
    """The ``k`` best documents for each item: ``item_id``, ``rank`` from 1, ``id`` and ``score``.

    A term weighs ``w = floor(1000 * ln((2N + 2) / (2df + 1)))`` in a corpus of N documents with any term, df of them with
    this one. A document with n terms, at a mean of L / N, has the norm ``m = 25 + 75n / (L / N)``, and scores
    ``w * (10**9 * tf) / (1000 * tf + 8m)`` for each term of the item, repeats included; divisions round down. Scores of 0 are
    left out. Equal scores go by ascending id, NULL last.

    NULL is an empty text; texts without terms neither count nor match. Each input row is a document, and each item row an
    item, of its own, repeated ids included. Without documents or items there are no rows; other columns are not read. Items
    are searched for in blocks of ``block_terms`` terms, so that what tasks hold of them is bounded; each block reads all
    documents once.
    """
    asked = items.select(F.col(item_id_column).alias("item_id"), F.col(item_text_column).alias("text"))
    id_type, item_type = documents.schema[id_column].dataType.simpleString(), asked.schema["item_id"].dataType.simpleString()
    spark, found = documents.sparkSession, None
    for block in blocks(asked.toLocalIterator(), block_terms):
        bag = materialize(bags(documents, id_column, text_column, block.vocabulary), "bags")
        n_documents, n_terms = bag.agg(F.count("*"), F.coalesce(F.sum("n"), F.lit(0))).first()
        weights = np.zeros(len(block.vocabulary), np.int64)
        for term, df in bag.select(F.explode("terms").alias("term")).groupBy("term").count().collect():
            weights[term] = np.floor(1000 * np.log((2 * n_documents + 2) / (2 * df + 1)))
        best = best_classes(bag_classes(bag, n_documents, n_terms, k), block, weights, k)
        order = Window.partitionBy("item").orderBy(F.col("score").desc(), F.col("id").asc_nulls_last())
        ranked = (best.select("item", "score", F.explode("id").alias("id")).withColumn("rank", F.row_number().over(order))
                  .filter(F.col("rank") <= k))
        names = spark.createDataFrame(list(enumerate(block.ids)), f"item long, item_id {item_type}")
        part = materialize(ranked.join(names, "item").select("item_id", "rank", "id", "score"), "ranked")
        found = part if found is None else found.union(part)
    return found if found is not None else spark.createDataFrame([], f"item_id {item_type}, rank int, id {id_type}, score long")
