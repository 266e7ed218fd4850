"""Near-duplicate groups by SimHash fingerprints, compared only where they share an anchor of a covering code."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickwise.llm.common import materialize

#: Shingles whose hashes are counted at a time, to bound the memory of a very long text.
CHUNK = 1 << 16
#: Rows of output, or of a buffer, that a task passes on at a time.
BATCH = 1 << 16


def fingerprint(text: bytes, shingle_words: int = 3) -> int:
    """The SimHash of a text: bit i is 1 where more than half of its shingles' hashes have bit i set.

    Shingles are runs of ``shingle_words`` words in lower case (A-Z), joined by a space and hashed by XXH64 with seed 42.
    A shorter text is one shingle; a text without words has fingerprint 0.
    """
    words = text.lower().split()
    if not words:
        return 0
    k = min(shingle_words, len(words))
    joined, lengths = b" ".join(words), np.fromiter(map(len, words), np.int64, len(words))
    stops = np.cumsum(lengths) + np.arange(len(words))
    starts, stops, n, ones = stops - lengths, stops[k - 1:], len(words) - k + 1, np.zeros(64, np.int64)
    hashed = xxhash.xxh64_intdigest
    for at in range(0, n, CHUNK):
        pairs = zip(starts[at:min(at + CHUNK, n)].tolist(), stops[at:at + CHUNK].tolist())
        hashes = np.fromiter((hashed(joined[a:b], 42) for a, b in pairs), np.uint64)
        ones += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > n, bitorder="little").view(np.uint64)[0])


def fingerprints(documents: DataFrame, id_column: str = "doc_id", text_column: str = "text",
                 shingle_words: int = 3) -> DataFrame:
    """``id`` and ``fingerprint`` (the 64 bits as a long) of each document; NULL counts as an empty text."""
    rows = documents.select(F.col(id_column).alias("id"), F.coalesce(text_column, F.lit("")).cast("binary").alias("text"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = np.fromiter((fingerprint(t.as_py(), shingle_words) for t in batch["text"]), np.uint64, len(batch))
            yield pa.RecordBatch.from_arrays([batch["id"], pa.array(found.view(np.int64))], ["id", "fingerprint"])

    return rows.mapInArrow(run, f"id {rows.schema['id'].dataType.simpleString()}, fingerprint long")


def _masks(reach: int) -> list[list[int]]:
    """By syndrome, the changes of up to ``reach`` of 32 bits that lead to an anchor."""
    by_syndrome: list[list[int]] = [[] for _ in range(32)]
    for n in range(reach + 1):
        for bits in combinations(range(32), n):
            syndrome = 0
            for b in bits:
                syndrome ^= (b + 1) % 32
            by_syndrome[syndrome].append(sum(1 << b for b in bits))
    return by_syndrome


def anchors(half: Column, reach: int) -> Column:
    """The anchors within ``reach`` bits of a 32-bit value.

    Anchors are the words whose first 31 bits belong to the perfect Hamming code of 26 free bits, whatever the last
    bit is. One of them lies within one bit of any value: the covering radius is 1.
    """
    parity = [sum(1 << b for b in range(32) if (b + 1) % 32 >> k & 1) for k in range(5)]
    syndrome = sum((F.bit_count(half.bitwiseAND(F.lit(p))) % 2 * (1 << k) for k, p in enumerate(parity)), F.lit(0))
    masks = F.array(*[F.array(*[F.lit(m).cast("long") for m in ms]) for ms in _masks(reach)])
    return F.transform(F.get(masks, syndrome), lambda m: m.bitwiseXOR(half))


def _linked(prints: np.ndarray, max_bits: int) -> Iterator[tuple[int, np.ndarray]]:
    """Links that hold together each group of prints: every print is compared only with those not reached yet."""
    left = prints
    while len(left):
        todo, left = [left[:1]], left[1:]
        while todo:
            for x in todo.pop():
                near = np.bitwise_count(left ^ x) <= max_bits
                if near.any():
                    yield x, left[near]
                    todo.append(left[near])
                    left = left[~near]


def links(prints: DataFrame, max_bits: int = 3) -> DataFrame:
    """Links ``a``, ``b`` between distinct fingerprints that join all those within ``max_bits`` of each other.

    Of two fingerprints that close, one half differs in at most half of ``max_bits``. Each half is therefore sent to all
    anchors within that many bits plus the covering radius: the anchor nearest to one of the pair is then among
    those of the other. Only fingerprints at one anchor are compared. Of a group, one task emits no more links than
    it has members.
    """
    reach = 1 + max_bits // 2
    low, high = (F.col("fingerprint").bitwiseAND(F.lit(0xFFFFFFFF)),
                 F.call_function("shiftrightunsigned", F.col("fingerprint"), F.lit(32)))
    sent = F.concat(anchors(low, reach), F.transform(anchors(high, reach), lambda a: a + (1 << 32)))
    dealt = prints.select(F.explode(sent).alias("anchor"), "fingerprint").repartition("anchor").sortWithinPartitions(
        "anchor", "fingerprint")

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def found(anchor: np.ndarray, prints: np.ndarray) -> Iterator[pa.RecordBatch]:
            """All whole groups of these sorted rows: pairs at once, larger groups one by one."""
            first = np.flatnonzero(np.r_[True, anchor[1:] != anchor[:-1]])
            size = np.diff(np.r_[first, len(anchor)])
            two = first[size == 2]
            two = two[np.bitwise_count(prints[two] ^ prints[two + 1]) <= max_bits] if len(two) else two
            a, b, n = [prints[two]], [prints[two + 1]], 0
            for at, m in zip(first[size > 2].tolist(), size[size > 2].tolist()):
                for x, near in _linked(prints[at:at + m], max_bits):
                    a.append(np.full(len(near), x, np.uint64))
                    b.append(near)
                    n += len(near)
                if n > BATCH:
                    yield _pairs(a, b)
                    a, b, n = [], [], 0
            if a:
                yield _pairs(a, b)

        waiting: list[tuple[np.ndarray, np.ndarray]] = []  # rows whose anchor may go on in the next batch
        for batch in batches:
            if not len(batch):
                continue
            anchor, prints = batch["anchor"].to_numpy(), batch["fingerprint"].to_numpy().view(np.uint64)
            waiting.append((anchor, prints))
            if anchor[-1] != waiting[0][0][0]:
                anchor, prints = (np.concatenate(x) for x in zip(*waiting))
                whole = np.searchsorted(anchor, anchor[-1])
                waiting = [(anchor[whole:], prints[whole:])]
                yield from found(anchor[:whole], prints[:whole])
        if waiting:
            yield from found(*(np.concatenate(x) for x in zip(*waiting)))

    return dealt.mapInArrow(compare, "a long, b long").distinct()


def _pairs(a: list[np.ndarray], b: list[np.ndarray]) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(np.concatenate(x).view(np.int64)) for x in (a, b)], ["a", "b"])


def components(edges: DataFrame) -> DataFrame:
    """``node`` and ``root`` for each node of the links ``a``, ``b``; the root is the smallest node that it reaches.

    Alternating star contraction: first every node hands its smallest neighbour to its larger ones, then to its smaller
    ones. Each step is an aggregation and a join, its result is a table in the shared folder, and the rounds
    grow with the logarithm of the longest chain.
    """
    def smallest(of: DataFrame) -> DataFrame:
        return of.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("least"))

    edges, before = materialize(edges.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")), "links"), None
    while True:
        both = edges.union(edges.select("b", "a"))
        large = both.join(smallest(both), "a").filter("b > a").select(F.col("b").alias("a"), F.col("least").alias("b")).distinct()
        least = smallest(large)
        small = large.join(least, "a").select("b", "least").union(least.select("a", "least")).toDF("a", "b")
        edges = materialize(small.filter("a != b").distinct(), "links")
        now = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(20,0)"))).first()
        if now == before:
            return edges.toDF("node", "root")
        before = now


def near_duplicates(documents: DataFrame, id_column: str = "doc_id", text_column: str = "text", shingle_words: int = 3,
                    max_bits: int = 3) -> DataFrame:
    """``id``, ``fingerprint`` (long) and ``component_id`` of each document, one row per input row.

    Fingerprints that differ in at most ``max_bits`` bits are linked; ``component_id`` is the smallest id that links
    lead to, itself included. Texts with the same fingerprint are one node, so a group of copies of any size costs
    one comparison. Texts without words, NULL ones included, are linked like others, by fingerprint 0. NULL ids are passed over when
    the smallest is sought. Repeated ids and rows do no harm, an empty table gives no rows, other columns are not read.
    """
    prints = materialize(fingerprints(documents, id_column, text_column, shingle_words), "fingerprints")
    nodes = materialize(prints.groupBy("fingerprint").agg(F.min("id").alias("first_id")), "distinct-fingerprints")
    roots = components(links(nodes, max_bits))
    rooted = nodes.join(roots, F.col("fingerprint") == F.col("node"), "left").select(
        "fingerprint", "first_id", F.coalesce("root", "fingerprint").alias("root"))
    groups = rooted.groupBy("root").agg(F.min("first_id").alias("component_id"))
    return prints.join(materialize(rooted.join(groups, "root").select("fingerprint", "component_id"), "near-groups"),
                       "fingerprint").select("id", "fingerprint", "component_id")


def keep_one_of_each(documents: DataFrame, id_column: str = "doc_id", text_column: str = "text", **options) -> DataFrame:
    """The documents without those that have a near duplicate with a smaller id; rows without an id all stay."""
    gone = near_duplicates(documents, id_column, text_column, **options).filter("id != component_id")
    return documents.join(gone.select(F.col("id").alias(id_column)).distinct(), id_column, "left_anti").select(documents.columns)
