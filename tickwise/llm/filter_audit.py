"""What each quality filter removes that the others would not, in every order of applying them.

For each part of a corpus and each filter, the ids of the documents that fail it are kept as sorted lists, cut into ranges
of ids. Which documents a filter removes after others is then a difference of lists, and its size adds up over ranges.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import permutations
from math import factorial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickwise.llm.common import let, materialize, text_of, words

#: Ids in a range, and so the most that one list holds.
WIDTH = 4096
#: Stands for a missing id.
NO_ID = -(1 << 63)
COUNTS = ["documents", "failing", "reached", "removed", "good_lost", "toxic_lost"]


def text_filters(text: Column) -> Column:
    """A struct of the failure conditions: ``A`` few words, ``B`` few distinct words, ``C`` many capitals, ``D`` symbols."""
    def failures(w: Column) -> Column:
        return F.struct(
            (F.size(w) < 100).alias("A"), (100 * F.size(F.array_distinct(w)) < 80 * F.size(w)).alias("B"),
            (100 * F.regexp_count(text, F.lit("[A-Z]")) > 10 * F.char_length(text)).alias("C"),
            F.rlike(text, F.lit("[#$%&*|]")).alias("D"))
    return let(words(text), failures)


def failed_filters(documents: DataFrame, id_column: str = "doc_id", text_column: str = "text",
                   part_column: str = "lang") -> DataFrame:
    """``id``, ``part`` and one boolean per filter, ``A`` to ``E``; ``E`` fails a text that a smaller id has already."""
    text = text_of(text_column)
    own = materialize(documents.select(
        F.col(id_column).alias("id"), F.coalesce(part_column, F.lit("")).alias("part"), text_filters(text).alias("fails"),
        F.unhex(F.sha2(text, 256)).alias("digest"), F.octet_length(text).alias("n_bytes")), "failed-filters")
    repeated = (own.groupBy("digest", "n_bytes").agg(F.min("id").alias("first"), F.count("*").alias("n"))
                .filter("n > 1").drop("n"))
    return own.join(repeated, ["digest", "n_bytes"], "left").select(
        "id", "part", "fails.*", F.coalesce(F.col("first") < F.col("id"), F.lit(False)).alias("E"))


def posting_lists(failed: DataFrame, labels: DataFrame, filters: str, width: int = WIDTH) -> DataFrame:
    """Per part and range of ids: the sorted ids that fail each filter, those labelled good or toxic, and how many there are.

    A range holds at most ``width`` ids, so no list grows with the corpus.
    """
    known = labels.filter("doc_id is not null").groupBy(F.col("doc_id").alias("id")).agg(
        F.max(F.col("quality") == 1).alias("good"), F.max(F.col("toxic") == 1).alias("toxic"))
    ids = F.coalesce("id", F.lit(NO_ID))
    return (failed.join(known, "id", "left").groupBy("part", F.floor(ids / width).alias("range"))
            .agg(F.count_distinct(ids).alias("documents"),
                 *[F.sort_array(F.collect_set(F.when(F.col(f), ids))).alias(f) for f in [*filters, "good", "toxic"]]))


def found_in(ids: np.ndarray, others: np.ndarray) -> np.ndarray:
    """Which of the sorted ``ids`` are among the sorted ``others``, by a galloping search from each to the next."""
    at = np.searchsorted(others, ids)
    return others[np.minimum(at, len(others) - 1)] == ids if len(others) else np.zeros(len(ids), bool)


def reach(lists: dict[str, np.ndarray], good: np.ndarray, toxic: np.ndarray) -> Iterator[tuple[str, str, list[int]]]:
    """For each filter and each set of filters before it: sizes of what fails it, of all that is gone after it, and of
    what it removes, in all and among good and toxic ids.

    The union of a set is merged once, from that of the set without its last filter.
    """
    union = {"": np.empty(0, np.int64)}
    for name, ids in lists.items():
        for before, gone in list(union.items()):
            new = ids[~found_in(ids, gone)]
            union[before + name] = np.insert(gone, np.searchsorted(gone, new), new)
    for before, gone in union.items():
        for name, ids in lists.items():
            if name not in before:
                new = ids[~found_in(ids, gone)]
                yield name, before, [len(ids), len(gone) + len(new), len(new), int(found_in(new, good).sum()),
                                     int(found_in(new, toxic).sum())]


def removals(lists: DataFrame, filters: str) -> DataFrame:
    """Sums per ``part``, ``filter`` and set of filters ``before`` it, of the sizes in ``COUNTS``."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sums: dict[tuple, np.ndarray] = {}
            column = {f: batch[f] for f in [*filters, "good", "toxic"]}
            for row, (part, documents) in enumerate(zip(batch["part"].to_pylist(), batch["documents"].to_pylist())):
                ids = {f: c[row].values.to_numpy(zero_copy_only=False) for f, c in column.items()}
                for name, before, sizes in reach({f: ids[f] for f in filters}, ids["good"], ids["toxic"]):
                    key = part, name, before
                    sums[key] = sums.get(key, 0) + np.array([documents, *sizes])
            if sums:
                yield pa.RecordBatch.from_arrays(
                    [*(pa.array(x) for x in zip(*sums)), *(pa.array(x) for x in np.array(list(sums.values())).T)],
                    ["part", "filter", "before", *COUNTS])

    parts = lists.mapInArrow(run, "part string, filter string, before string, " + ", ".join(f"{c} long" for c in COUNTS))
    return parts.groupBy("part", "filter", "before").agg(*[F.sum(c).alias(c) for c in COUNTS])


def audit_filters(documents: DataFrame, labels: DataFrame, id_column: str = "doc_id", text_column: str = "text",
                  part_column: str = "lang", width: int = WIDTH) -> DataFrame:
    """One row per part, order of the five filters and step in it, with what the step's filter does there.

    ``kept`` documents are left after the step, ``removed`` go at it, of which ``good_lost`` and ``toxic_lost`` are labelled so;
    ``redundant`` fail the filter but went earlier, and ``unique_fails`` fail no other filter. ``shapley`` sums what the filter
    removes over all orders. ``labels`` has ``doc_id``, ``quality`` and ``toxic``.

    NULL is an empty text, and as a part the empty string. Rows of a part that repeat an id count as one document, which
    fails a filter if any of them does; so do rows without an id. An empty table gives no rows; other columns are not read.
    """
    filters = "ABCDE"
    failed = failed_filters(documents, id_column, text_column, part_column)
    sizes = materialize(removals(materialize(posting_lists(failed, labels, filters, width), "posting-lists"), filters), "removals")
    n = len(filters)
    orders = F.when(F.length("before") == 0, factorial(n - 1))
    for k in range(1, n):
        orders = orders.when(F.length("before") == k, factorial(k) * factorial(n - 1 - k))
    per_filter = sizes.groupBy("part", "filter").agg(
        F.sum(F.col("removed") * orders).alias("shapley"),
        F.max(F.when(F.length("before") == n - 1, F.col("removed"))).alias("unique_fails"))
    steps = [("".join(order), k + 1, order[k], "".join(sorted(order[:k]))) for order in permutations(filters) for k in range(n)]
    plan = documents.sparkSession.createDataFrame(steps, "filter_order string, step int, filter string, before string")
    return sizes.join(per_filter, ["part", "filter"]).join(F.broadcast(plan), ["filter", "before"]).select(
        "part", "filter_order", "step", (F.col("documents") - F.col("reached")).alias("kept"), "removed",
        (F.col("failing") - F.col("removed")).alias("redundant"), "unique_fails", "good_lost", "toxic_lost", "shapley")
