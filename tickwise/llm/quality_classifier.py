"""Document quality by a small neural network over word vectors.

Word vectors come from random indexing: each word has a fixed sparse random vector, and its context vector is the sum of
those of the words around it, over the whole corpus. A document is the pool of its words' context vectors.
"""

from __future__ import annotations

import re
import zlib
from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickwise.llm.common import materialize

#: Runs of letters and digits, and runs of other marks.
WORD = re.compile(rb"[0-9A-Za-z\x80-\xff]+|[^0-9A-Za-z\x80-\xff\x20\x09-\x0d]+")
#: Words share 2**16 context vectors by a hash. A word's random vector has NONZERO entries of 1 or -1 in DIMS, and REACH words
#: on either side are its context. Sums travel in slices of SLICE vectors.
BUCKETS, DIMS, NONZERO, REACH, SLICE = 1 << 16, 32, 6, 2, 512
BATCH_WORDS = 1 << 19


@lru_cache(maxsize=1)
def random_vectors(seed: int = 7) -> np.ndarray:
    """The random vector of each bucket, and one of zeros for the gap between texts."""
    draw = np.random.default_rng(seed)
    vectors = np.zeros((BUCKETS + 1, DIMS), np.int16)
    places = draw.random((BUCKETS, DIMS)).argpartition(NONZERO, axis=1)[:, :NONZERO]
    np.put_along_axis(vectors[:-1], places, draw.choice(np.array([-1, 1], np.int16), places.shape), axis=1)
    return vectors


def word_buckets(texts: pa.Array) -> Iterator[tuple[slice, np.ndarray, np.ndarray]]:
    """Rows, buckets of all their words one after the other, and the number of words of each row, a bounded lot at a time."""
    lot, held, first = [], 0, 0
    for row, text in enumerate(texts):
        words = WORD.findall((text.as_py() or "").encode())
        lot.append(np.fromiter(map(zlib.crc32, words), np.uint32, len(words)) & (BUCKETS - 1))
        held += len(words)
        if held >= BATCH_WORDS or row == len(texts) - 1:
            yield slice(first, row + 1), np.concatenate(lot).astype(np.int64), np.array([len(x) for x in lot])
            lot, held, first = [], 0, row + 1


def add_contexts(sums: np.ndarray, words: np.ndarray, sizes: np.ndarray) -> None:
    """Add to each word's row of ``sums`` the random vectors of the words around it in the same text."""
    gap = np.full(REACH, BUCKETS)
    apart = np.insert(words, np.repeat(np.cumsum(sizes), REACH), BUCKETS)
    vectors = random_vectors()[np.concatenate([gap, apart, gap])]
    n = len(apart)
    around = sum(vectors[REACH + k:REACH + k + n] for k in range(-REACH, REACH + 1) if k)
    order = np.argsort(apart.astype(np.uint32), kind="stable")
    own, starts = np.unique(apart[order], return_index=True)
    totals = np.add.reduceat(around[order], starts, axis=0, dtype=np.int64)
    sums[own[own < BUCKETS]] += totals[own < BUCKETS]


def word_vectors(documents: DataFrame, text_column: str) -> np.ndarray:
    """The context vector of each bucket, of length 1, times the weight of its words: less for very common ones.

    Every text counts. Tasks add up whole numbers, so the result doesn't depend on their order; the driver gets one table
    of fixed size.
    """
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = np.zeros((BUCKETS, DIMS + 1), np.int64)
        for batch in batches:
            for _, words, sizes in word_buckets(batch[0]):
                add_contexts(sums[:, :DIMS], words, sizes)
                sums[:, DIMS] += np.bincount(words, minlength=BUCKETS)
        parts = [(i, sums[i:i + SLICE]) for i in range(0, BUCKETS, SLICE) if sums[i:i + SLICE].any()]
        small = lambda part: part.astype("<i4") if abs(part).max() < 1 << 31 else part
        yield pa.RecordBatch.from_arrays([pa.array([i for i, _ in parts], pa.int32()),
                                          pa.array([small(p).tobytes() for _, p in parts], pa.binary())], ["first", "sums"])

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals: dict[int, np.ndarray] = {}
        for batch in batches:
            for first, sums in zip(batch["first"].to_pylist(), batch["sums"]):
                part = np.frombuffer(sums.as_py(), f"<i{len(sums.as_py()) // (SLICE * (DIMS + 1))}").reshape(SLICE, -1)
                totals[first] = totals.get(first, 0) + part.astype(np.int64)
        yield pa.RecordBatch.from_arrays([pa.array(list(totals), pa.int32()),
                                          pa.array([t.tobytes() for t in totals.values()], pa.binary())], ["first", "sums"])

    schema = "first int, sums binary"
    partial = documents.select(text_column).mapInArrow(count, schema)
    sums = np.zeros((BUCKETS, DIMS + 1))
    for row in partial.repartition("first").mapInArrow(add, schema).collect():
        sums[row.first:row.first + SLICE] = np.frombuffer(row.sums, np.int64).reshape(SLICE, -1)
    vectors, seen = sums[:, :DIMS], sums[:, DIMS]
    vectors = vectors / np.maximum(np.linalg.norm(vectors, axis=1, keepdims=True), 1e-9)
    rare = 1e-3 / (1e-3 + seen / max(seen.sum(), 1))
    return (vectors * np.sqrt(rare)[:, None]).astype(np.float32)


def pooled(documents: DataFrame, id_column: str, text_column: str, vectors: np.ndarray) -> DataFrame:
    """``id`` and ``pool``: the mean and the spread of the vectors of a text's words, both 0 for a text without any."""
    rows = documents.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows, words, sizes in word_buckets(batch["text"]):
                out, filled = np.zeros((len(sizes), 2 * DIMS), np.float32), sizes > 0
                if len(words):
                    starts, n = (np.cumsum(sizes) - sizes)[filled], sizes[filled, None]
                    own = vectors[words]
                    mean = np.add.reduceat(own, starts, axis=0) / n
                    square = np.add.reduceat(own * own, starts, axis=0) / n
                    out[filled] = np.hstack([mean, np.sqrt(np.maximum(square - mean * mean, 0))])
                pool = pa.array([row.tobytes() for row in out], pa.binary())
                yield pa.RecordBatch.from_arrays([batch["id"][rows], pool], ["id", "pool"])

    return rows.mapInArrow(run, f"id {rows.schema['id'].dataType.simpleString()}, pool binary")


@dataclass
class Network:
    """Two layers over scaled inputs; ``temperature`` divides the output before it becomes a probability."""
    mean: np.ndarray
    scale: np.ndarray
    layers: list[np.ndarray]
    temperature: float = 1.0

    def output(self, x: np.ndarray) -> np.ndarray:
        a, b, c, d = self.layers
        return (np.maximum((x - self.mean) / self.scale @ a + b, 0) @ c + d)[:, 0]

    def probability(self, x: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(self.output(x) / self.temperature, -30, 30)))


def train(x: np.ndarray, y: np.ndarray, hidden: int = 32, epochs: int = 60, rate: float = 3e-3, decay: float = 1e-3,
          seed: int = 11) -> Network:
    """Fit by Adam on four fifths of the rows; the temperature is the one that makes the other fifth likeliest."""
    draw = np.random.default_rng(seed)
    last = draw.random(len(y)) < 0.2
    if len(set(y[~last])) < 2 or len(set(y[last])) < 2:
        last = np.zeros(len(y), bool)
    own, target = x[~last].astype(np.float64), y[~last].astype(np.float64)
    net = Network(own.mean(axis=0), own.std(axis=0) + 1e-3, [
        draw.normal(0, np.sqrt(2 / x.shape[1]), (x.shape[1], hidden)), np.zeros(hidden),
        draw.normal(0, np.sqrt(1 / hidden), (hidden, 1)), np.zeros(1)])
    own = (own - net.mean) / net.scale
    first, second, step = [np.zeros_like(p) for p in net.layers], [np.zeros_like(p) for p in net.layers], 0
    for _ in range(epochs):
        order = draw.permutation(len(target))
        for rows in np.array_split(order, max(1, len(order) // 256)):
            a, b, c, d = net.layers
            inner = np.maximum(own[rows] @ a + b, 0)
            wrong = (1 / (1 + np.exp(-np.clip(inner @ c + d, -30, 30))) - target[rows, None]) / len(rows)
            back = (wrong @ c.T) * (inner > 0)
            step += 1
            for i, g in enumerate([own[rows].T @ back + decay * a, back.sum(axis=0), inner.T @ wrong + decay * c, wrong.sum(axis=0)]):
                first[i] = 0.9 * first[i] + 0.1 * g
                second[i] = 0.999 * second[i] + 0.001 * g * g
                net.layers[i] = net.layers[i] - rate * (first[i] / (1 - 0.9 ** step)) / (
                    np.sqrt(second[i] / (1 - 0.999 ** step)) + 1e-8)
    if last.any():
        out, truth = net.output(x[last]), y[last] * 2 - 1
        loss = lambda t: np.logaddexp(0, -truth * out / t).mean()
        net.temperature = float(min(np.geomspace(0.25, 16, 97), key=loss))
    return net


def score_quality(documents: DataFrame, labels: DataFrame, held_out: Column, id_column: str = "doc_id",
                  text_column: str = "text", max_labelled: int = 50_000) -> DataFrame:
    """``id`` and ``score``, the probability that the document is good, one row per input row.

    ``labels`` has ``doc_id`` and ``quality`` (1 good, 0 bad; rows with NULL in either are left out). ``held_out`` is a
    condition on ``doc_id`` of ``labels``; rows where it holds are never learned from. The network is fitted to at most
    ``max_labelled`` labelled documents, those with the smallest hashes of their ids; word vectors are counted over all texts.

    NULL is an empty text, and all empty texts score alike. Ids may be NULL or repeat: scores depend on texts alone. If only
    one label is known, or none, every score is the share of good ones, or 0.5. An empty table gives no rows.
    """
    pools = materialize(pooled(documents, id_column, text_column, word_vectors(documents, text_column)), "pooled-words")
    known = labels.filter(F.col("doc_id").isNotNull() & F.col("quality").isNotNull() & ~held_out).select(
        F.col("doc_id").alias("id"), (F.col("quality") == 1).cast("int").alias("good"))
    rows = pools.join(known, "id").orderBy(F.xxhash64("id"), "pool", "good").limit(max_labelled).select("pool", "good").collect()
    y = np.array([r.good for r in rows])
    decode = lambda pools: np.frombuffer(b"".join(pools), np.float32).reshape(-1, 2 * DIMS)
    net = train(decode([r.pool for r in rows]), y) if len(set(y)) == 2 else None
    prior = float(y.mean()) if len(y) else 0.5

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            score = net.probability(decode(batch["pool"].to_pylist())) if net else np.full(len(batch), prior)
            yield pa.RecordBatch.from_arrays([batch["id"], pa.array(score, pa.float64())], ["id", "score"])

    return pools.mapInArrow(run, f"id {pools.schema['id'].dataType.simpleString()}, score double")
