"""Scoring of texts by a hashed maximum-entropy language model.

A word is reached by a path of binary choices: first to its class, then to the word within it. Each choice is a softmax over
its two sides, with a weight for every feature of the context: the last word, the last two, and the second and third last
(skips). Features and choices are hashed into tables of weights, which grow with the training texts and are trained by
gradient updates over them. Words too rare for the vocabulary end in one place of the tree; their share there comes from
their own counts, so no word is cut off.
"""

from __future__ import annotations

import heapq
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import repeat

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickwise.llm.common import materialize, text_of

#: Bounds of what the driver and each task hold of the model: words of at most so many bytes, and classes.
MAX_VOCABULARY, MAX_WORD_BYTES, CLASSES = 200_000, 64, 64
#: Weights per kind of feature, as powers of two: at least and at most. In between there is one for TOKENS_PER_WEIGHT tokens.
WEIGHT_BITS, TOKENS_PER_WEIGHT = (16, 20), 4
#: A word enters the vocabulary from this count on, so that rarer ones teach the model how likely new words are.
MIN_COUNT = 3
#: The most frequent words each have a class; the others share classes by the frequent word that marks their texts.
HEADS = (CLASSES - 2) // 2
RARE_CLASS, END_CLASS = CLASSES - 2, CLASSES - 1
FEATURES = 4
#: Gradient updates, how much evidence a weight needs to move, and each feature's part of a step.
ROUNDS, DAMPING, STEP = 3, 4.0, 0.5
#: Tokens worked on at a time, and tokens and distinct keys that a task holds at a time.
CHUNK, SLICE, HELD = 1 << 16, 1 << 18, 1 << 20
#: Tokens that a task adds up in the tables of gradients that it sends on.
GRADIENT_TOKENS = 1 << 21


@dataclass
class Vocabulary:
    """Word i has ``counts[i]`` training tokens; after the words come the rare word, the end of a text and its start."""

    words: list[bytes]
    counts: np.ndarray

    @property
    def rare(self) -> int:
        return len(self.words)


def word_counts(documents: DataFrame) -> DataFrame:
    """``word`` and ``count`` over all rows of ``text``, counted within each task before the exchange."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: Counter[bytes] = Counter()
        out = lambda: pa.RecordBatch.from_arrays(
            [pa.array(seen.keys(), pa.binary()).cast(pa.string()), pa.array(seen.values(), pa.int64())], ["word", "count"])
        for batch in batches:
            for text in batch["text"]:
                seen.update(text.as_py().lower().split())
                if len(seen) > HELD:
                    yield out()
                    seen.clear()
        yield out()

    return documents.select(F.col("text").cast("binary").alias("text")).mapInArrow(
        run, "word string, count long").groupBy("word").agg(F.sum("count").alias("count"))


def vocabulary(counts: DataFrame, size: int) -> Vocabulary:
    """The most frequent words, ties in word order. The driver holds ``size`` words at most."""
    top = (counts.filter((F.col("count") >= MIN_COUNT) & (F.octet_length("word") <= MAX_WORD_BYTES))
           .orderBy(F.desc("count"), "word").limit(size).collect())
    return Vocabulary([r.word.encode() for r in top], np.array([r["count"] for r in top], np.int64))


def encoded(documents: DataFrame, known: Vocabulary) -> DataFrame:
    """Each row's word numbers, with an end, and its rare words: ``id``, ``held_out``, ``ids``, ``rare``."""
    sent, rare = documents.sparkSession.sparkContext.broadcast(known.words), known.rare
    numbers: dict[bytes, int] = {}

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if not numbers:
            numbers.update(zip(sent.value, range(rare)))
        for batch in batches:
            found, unknown, first, held = [], [], 0, 0
            for row, text in enumerate(batch["text"], 1):
                tokens = text.as_py().lower().split()
                ids = np.fromiter(map(numbers.get, tokens, repeat(rare)), np.int32, len(tokens))
                unknown.append([tokens[i] for i in np.flatnonzero(ids == rare)])
                found.append(np.r_[ids, np.int32(rare + 1)])
                held += len(tokens)
                if row == len(batch) or held > SLICE:
                    offsets = np.r_[0, np.cumsum([len(x) for x in found])].astype(np.int32)
                    own = batch.slice(first, row - first)
                    yield pa.RecordBatch.from_arrays(
                        [own["id"], own["held_out"], pa.ListArray.from_arrays(pa.array(offsets), pa.array(np.concatenate(found))),
                         pa.array(unknown, pa.list_(pa.binary())).cast(pa.list_(pa.string()))], ["id", "held_out", "ids", "rare"])
                    found, unknown, first, held = [], [], row, 0

    kind = documents.schema["id"].dataType.simpleString()
    return documents.withColumn("text", F.col("text").cast("binary")).mapInArrow(
        run, f"id {kind}, held_out boolean, ids array<int>, rare array<string>")


def _texts(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[pa.RecordBatch, np.ndarray, np.ndarray]]:
    """Rows with about ``SLICE`` tokens at a time (or one longer text), all their ids and the row number of each."""
    for batch in batches:
        stops, first = np.cumsum(np.diff(batch["ids"].offsets.to_numpy())), 0
        while first < len(batch):
            before = stops[first - 1] if first else 0
            last = max(first + 1, int(np.searchsorted(stops, before + SLICE, "right")))
            own = batch.slice(first, last - first)
            lengths = np.diff(np.r_[before, stops[first:last]])
            yield own, own["ids"].flatten().to_numpy(), np.repeat(np.arange(len(own)), lengths)
            first = last


def word_classes(texts: DataFrame, known: Vocabulary) -> tuple[np.ndarray, np.ndarray]:
    """The class of each word, of the rare word and of the end; and for each class in which texts, by mark, it is found.

    A text is marked by its most common frequent word. Any other word joins the class of the mark under which it is
    most frequent, compared with how much text has that mark.
    """
    heads = min(HEADS, known.rare)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        keys, n, held = [], [], 0

        def merged() -> tuple[np.ndarray, np.ndarray]:
            distinct, at = np.unique(np.concatenate(keys), return_inverse=True)
            return distinct, np.bincount(at, weights=np.concatenate(n)).astype(np.int64)

        for _, ids, row in _texts(batches):
            marks = np.zeros((row[-1] + 1, HEADS), np.int64)
            head = ids < heads
            np.add.at(marks, (row[head], ids[head]), 1)
            found, times = np.unique(ids.astype(np.int64) * HEADS + marks.argmax(axis=1)[row], return_counts=True)
            keys, n, held = [*keys, found], [*n, times], held + len(found)
            if held > 4 * HELD:
                found, times = merged()
                keys, n, held = [found], [times], len(found)
        if keys:
            yield pa.RecordBatch.from_arrays([*map(pa.array, merged())], ["key", "n"])

    pairs = texts.select("ids").mapInArrow(run, "key long, n long").groupBy("key").agg(F.sum("n").alias("n"))
    pairs = materialize(pairs.select(F.floor(F.col("key") / HEADS).alias("word"), (F.col("key") % HEADS).alias("mark"), "n"),
                        "word-marks")
    marked = {r.mark: r.n for r in pairs.groupBy("mark").agg(F.sum("n").alias("n")).collect()}
    share = F.col("n") / F.element_at(F.create_map(*[F.lit(x) for kv in (marked or {0: 1}).items() for x in kv]), F.col("mark"))
    best = pairs.groupBy("word").agg(F.max(F.struct(share, F.col("mark").alias("mark"))).alias("best")).filter(F.col("word") < known.rare)
    classes = np.full(known.rare + 2, HEADS, np.int64)
    for r in best.select("word", "best.mark").collect():
        classes[r.word] = HEADS + r.mark
    classes[:heads], classes[-2:] = np.arange(heads), (RARE_CLASS, END_CLASS)

    met = np.full((HEADS, HEADS), 1e-3)
    for r in pairs.filter(F.col("word") < heads).collect():
        met[r.word, r.mark] += r.n
    under = met / met.sum(axis=1, keepdims=True)
    profiles = np.full((CLASSES, HEADS), 1 / HEADS)
    profiles[:HEADS], profiles[HEADS:2 * HEADS] = under, (met / met.sum(axis=0)).T @ under
    return classes, profiles


@dataclass
class Tree:
    """The choices on the way to each word, one after the other: ``nodes``, and ``turns`` of 1 or -1.

    Word i has ``lengths[i]`` of them from ``starts[i]`` on. ``odds`` are the log odds of turn 1 at each node by counts alone.
    """

    starts: np.ndarray
    lengths: np.ndarray
    nodes: np.ndarray
    turns: np.ndarray
    odds: np.ndarray


def word_tree(classes: np.ndarray, profiles: np.ndarray, counts: np.ndarray) -> Tree:
    """Within each class join the two rarest parts again and again, so that frequent words get short paths.

    The classes themselves are joined by likeness: those that are found in the same texts first. The first choices on a
    path thus tell kinds of text apart, such as languages, for which every word of the context speaks.
    """
    n = len(counts)
    total, parent, turn = [*map(float, counts)], [0] * (2 * n - 1), [0] * (2 * n - 1)

    def join(a: int, b: int) -> int:
        parent[a] = parent[b] = node = len(total)
        turn[a], turn[b] = -1, 1
        total.append(total[a] + total[b])
        return node

    def of_class(words: list[int]) -> int:
        heap = [(total[w], w) for w in words]
        heapq.heapify(heap)
        while len(heap) > 1:
            node = join(heapq.heappop(heap)[1], heapq.heappop(heap)[1])
            heapq.heappush(heap, (total[node], node))
        return heap[0][1]

    def unlike(a: int, b: int) -> float:
        """The information about texts that is lost when two parts are not told apart."""
        both = (total[a] * found[a] + total[b] * found[b]) / (total[a] + total[b])
        return sum(total[x] * (found[x] * np.log(found[x] / both)).sum() for x in (a, b))

    by_class = np.argsort(classes, kind="stable")
    parts = {of_class(own.tolist()): classes[own[0]] for own in np.split(by_class, np.flatnonzero(np.diff(classes[by_class])) + 1)}
    found = {part: profiles[c] for part, c in parts.items()}
    loss = {(a, b): unlike(a, b) for a in found for b in found if a < b}
    while len(found) > 1:
        a, b = min(loss, key=loss.get)
        node = join(a, b)
        found[node] = (total[a] * found[a] + total[b] * found[b]) / total[node]
        loss = {pair: x for pair, x in loss.items() if not {a, b} & set(pair)}
        del found[a], found[b]
        loss |= {(other, node): unlike(other, node) for other in found if other != node}
    root = next(iter(found))
    up, side, sizes = np.array(parent), np.array(turn), np.array(total)
    steps, at, word = [], np.arange(n), np.arange(n)
    while len(at):
        inner = at != root
        at, word = at[inner], word[inner]
        steps.append((word, up[at] - n, side[at]))
        at = up[at]
    word, nodes, turns = map(np.concatenate, zip(*steps))
    order = np.argsort(word, kind="stable")
    lengths = np.bincount(word, minlength=n)
    odds = np.zeros(max(n - 1, 1))
    right = side == 1
    odds[up[right] - n] = np.log(sizes[right])
    left = side == -1
    odds[up[left] - n] -= np.log(sizes[left])
    return Tree(np.cumsum(lengths) - lengths, lengths, nodes[order].astype(np.uint32), turns[order].astype(np.float32),
                odds.astype(np.float32))


def _contexts(ids: np.ndarray, row: np.ndarray, start: int) -> np.ndarray:
    """A hash of each token's context for each kind of feature; texts begin with start marks."""
    place = np.arange(len(ids)) + 3 * (row + 1)
    padded = np.full(len(ids) + 3 * (int(row[-1]) + 1 if len(row) else 0), start, np.uint32)
    padded[place] = ids
    one, two, three = (padded[place - k] for k in (1, 2, 3))
    mixed = lambda x, seed: (x + np.uint32(seed)) * np.uint32(0x9E3779B1)
    spread = lambda x: x ^ (x >> np.uint32(15))
    return np.stack([spread(mixed(one, 1)), spread(mixed(spread(mixed(one, 5)) + two, 2)), spread(mixed(two, 3)), spread(mixed(three, 4))])


def _choices(ids: np.ndarray, row: np.ndarray, tree: Tree, start: int, bits: int):
    """Per chunk of tokens: the token of each choice on its path, its node and turn, and its weight for each kind of feature.

    Nodes that follow one another share a block of 16 weights, so that the choices of one path find theirs close together.
    """
    contexts = _contexts(ids, row, start)
    for first in range(0, len(ids), CHUNK):
        own = ids[first:first + CHUNK]
        lengths = tree.lengths[own]
        token = np.repeat(np.arange(len(own)), lengths)
        at = np.arange(len(token)) + np.repeat(tree.starts[own] - (np.cumsum(lengths) - lengths), lengths)
        nodes = tree.nodes[at]
        salt, low = (nodes >> np.uint32(4)) * np.uint32(0x85EBCA6B), nodes & np.uint32(15)
        places = [((np.repeat(c[first:first + CHUNK], lengths) ^ salt) * np.uint32(0xC2B2AE35)
                   >> np.uint32(36 - bits) << np.uint32(4)) | low for c in contexts]
        yield first + token, nodes, tree.turns[at], places


def _logits(nodes: np.ndarray, places: list[np.ndarray], tree: Tree, weights: np.ndarray) -> np.ndarray:
    logits = tree.odds[nodes]
    for table, place in zip(weights, places):
        logits += table[place]
    return np.clip(logits, -30, 30, out=logits)


def gradients(texts: DataFrame, model: Broadcast, start: int, bits: int, kinds: int) -> np.ndarray:
    """Sums over the texts of each weight's gradient and, with two ``kinds``, of its curvature.

    Tasks add up whole tables for all their texts, and other tasks add up slices of those; the driver gets the sums. As each
    task sends its tables on, texts are read by one task per GRADIENT_TOKENS or so.
    """
    size, n_tokens = 1 << 14, texts.agg(F.coalesce(F.sum(F.size("ids")), F.lit(0))).first()[0]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tree, weights = model.value
        sums = np.zeros((kinds, FEATURES, 1 << bits), np.float32)
        for _, ids, row in _texts(batches):
            for _, nodes, turns, places in _choices(ids, row, tree, start, bits):
                p = 1 / (1 + np.exp(-_logits(nodes, places, tree, weights)))
                told = [(turns > 0) - p, p * (1 - p)][:kinds]
                for k, place in enumerate(places):
                    for out, x in zip(sums, told):
                        np.add.at(out[k], place, x)
        flat = sums.reshape(-1, size)
        for part in np.array_split(np.arange(len(flat)), len(flat) // 64 + 1):
            yield _rows(part, _shortened(flat[part]))

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums: dict[int, np.ndarray] = {}
        for batch in batches:
            for key, part in zip(batch["key"].to_pylist(), batch["n"]):
                sums[key] = sums.get(key, 0) + _lengthened(part.as_py()).astype(np.float64)
        yield _rows(np.array(list(sums), np.int64), np.array([x.astype(np.float32) for x in sums.values()]))

    schema, total = "key long, n binary", np.zeros((kinds * FEATURES << bits) // size * size, np.float32).reshape(-1, size)
    for r in texts.select("ids").coalesce(n_tokens // GRADIENT_TOKENS + 1).mapInArrow(run, schema).repartition("key").mapInArrow(add, schema).collect():
        total[r.key] = np.frombuffer(r.n, np.float32)
    return total.reshape(kinds, FEATURES, -1)


def _shortened(numbers: np.ndarray) -> np.ndarray:
    """The upper half of each 32-bit float, rounded: two or three digits, which do for one task's part of a sum."""
    return ((numbers.view(np.uint32) + np.uint32(0x8000)) >> np.uint32(16)).astype(np.uint16)


def _lengthened(data: bytes) -> np.ndarray:
    return (np.frombuffer(data, np.uint16).astype(np.uint32) << np.uint32(16)).view(np.float32)


def _rows(keys: np.ndarray, numbers: np.ndarray) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(keys), pa.array([x.tobytes() for x in numbers], pa.binary())], ["key", "n"])


def trained_weights(texts: DataFrame, tree: Tree, start: int, bits: int, rounds: int = ROUNDS, damping: float = DAMPING) -> np.ndarray:
    """The weights of all features after ``rounds`` gradient updates, from a model of word counts alone.

    Every update sums over its own share of the texts; together they use each text once. A weight moves by its gradient over
    its curvature, as in Newton's method; ``damping`` holds back weights with little evidence. As the features of a choice
    act together, each takes its part of the step.
    """
    weights, curvature = np.zeros((FEATURES, 1 << bits), np.float32), None
    for r in range(rounds):
        model = texts.sparkSession.sparkContext.broadcast((tree, weights))
        share = texts.filter(F.pmod(F.xxhash64("uid"), F.lit(rounds)) == r)
        found = gradients(share, model, start, bits, 1 if r else 2)
        curvature = found[1] if curvature is None else curvature
        weights = weights + STEP * (found[0] - damping * weights) / (curvature + damping)
        model.destroy()
    return weights


def text_scores(texts: DataFrame, weights: np.ndarray, tree: Tree, known: Vocabulary, ends: int, bits: int) -> DataFrame:
    """Per text the sums over its tokens but for what rare words add: ``n_tokens``, ``n_common``, ``base``, ``score``."""
    counts, start = np.r_[known.counts, 0, ends], known.rare + 2
    sent = texts.sparkSession.sparkContext.broadcast((tree, weights, np.log10(counts + 1.0), counts > 0))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tree, weights, base, seen = sent.value
        for batch, ids, row in _texts(batches):
            told = np.zeros(len(batch))
            for token, nodes, turns, places in _choices(ids, row, tree, start, bits):
                told -= np.bincount(row[token], minlength=len(batch), weights=np.log1p(
                    np.exp(-turns * _logits(nodes, places, tree, weights))))
            total = lambda x: np.bincount(row, weights=x, minlength=len(batch))
            yield pa.RecordBatch.from_arrays(
                [batch["uid"], pa.array(total(None).astype(np.int64)), pa.array(total(seen[ids]).astype(np.int64)),
                 pa.array(total(base[ids])), pa.array(told / np.log(10))], ["uid", "n_tokens", "n_common", "base", "score"])

    return texts.select("uid", "ids").mapInArrow(run, "uid long, n_tokens long, n_common long, base double, score double")


def score_documents(documents: DataFrame, held_out: Column, id_column: str = "doc_id", text_column: str = "text",
                    max_vocabulary: int = MAX_VOCABULARY) -> DataFrame:
    """Train on the documents that are not ``held_out`` and score all of them.

    Returns one row per input row: ``id``, ``held_out``, ``n_tokens`` (words in lower case and one end), ``n_known`` (those
    seen in training), ``train_tokens``, ``base_score`` (log10 probability by add-one word counts) and ``score`` (that of the
    model). Counts, classes and weights come from all training texts. The driver holds the vocabulary and the weights, which
    grow with the training texts up to 2**20 for each kind of feature; counts of rare words meet their texts by a shuffle.
    NULL is an empty text, which has an end alone. A NULL ``held_out`` counts as false. Without training texts every word is
    new and scores stay defined.
    """
    rows = documents.select(F.col(id_column).alias("id"), F.coalesce(held_out, F.lit(False)).alias("held_out"),
                            text_of(text_column).alias("text"))
    counts = materialize(word_counts(rows.filter(~F.col("held_out"))), "word-counts")
    known = vocabulary(counts, max_vocabulary)
    texts = materialize(encoded(rows, known).withColumn("uid", F.monotonically_increasing_id()), "encoded-texts")
    training = texts.filter(~F.col("held_out"))
    ends, start = training.count(), known.rare + 2
    n_words, n_types = counts.agg(F.coalesce(F.sum("count"), F.lit(0)), F.count("*")).first()
    tokens, types = n_words + ends, n_types + (ends > 0)
    rare_tokens, rare_types = n_words - int(known.counts.sum()), n_types - known.rare

    bits = int(np.clip(np.ceil(np.log2(max(tokens, 1) / TOKENS_PER_WEIGHT)), *WEIGHT_BITS))
    tree = word_tree(*word_classes(training, known), np.r_[known.counts, rare_tokens, ends] + 1)
    weights = trained_weights(training, tree, start, bits)

    rare = (texts.select("uid", F.explode("rare").alias("word")).join(counts, "word", "left").groupBy("uid")
            .agg(F.count("*").alias("n_rare"), F.count("count").alias("n_seen"),
                 F.sum(F.log10(F.coalesce("count", F.lit(0)) + 1)).alias("rare_sum")))
    scored = (texts.select("uid", "id", "held_out").join(text_scores(texts, weights, tree, known, ends, bits), "uid")
              .join(rare, "uid", "left").na.fill(0, ["n_rare", "n_seen", "rare_sum"]))
    return scored.select(
        "id", "held_out", "n_tokens", (F.col("n_common") + F.col("n_seen")).alias("n_known"),
        F.lit(tokens).cast("long").alias("train_tokens"),
        (F.col("base") + F.col("rare_sum") - F.col("n_tokens") * F.log10(F.lit(tokens + types + 1.0))).alias("base_score"),
        (F.col("score") + F.col("rare_sum") - F.col("n_rare") * F.log10(F.lit(rare_tokens + rare_types + 1.0))).alias("score"))
