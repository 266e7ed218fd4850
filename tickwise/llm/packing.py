"""Packing of tokenised documents into training sequences by vector best fit."""

from __future__ import annotations

import json
import os
import zlib
from collections.abc import Iterator
from functools import lru_cache, partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: How the byte-level vocabulary splits a text before merging.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
PIECES = "piece int, start long, length long, ids_crc32 long, tokens binary"
#: Tokens that a task passes on at a time, pieces packed at a time, and the most pieces per task until there are so many tasks.
BATCH_TOKENS, BLOCK, PER_TASK, MAX_TASKS = 1 << 20, 8192, 20_000, 10_000


def default_tokenizer() -> str:
    """The byte-level vocabulary in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


@lru_cache(maxsize=1)
def encoder(tokenizer_path: str):
    """Text to token ids by a byte-level BPE file of the ``tokenizers`` library; an added token in a text is one id.

    The ids are those of that library. ``tiktoken`` finds them several times faster, as ids follow merge order here. It
    refuses texts with about a million white-space characters in a row; the library itself encodes those.
    """
    import tiktoken

    with open(tokenizer_path, encoding="utf-8") as file:
        spec = json.load(file)
    printable = [*range(33, 127), *range(161, 173), *range(174, 256)]  # these bytes stand for themselves, others for 256 on
    others = [b for b in range(256) if b not in printable]
    byte = {chr(b): b for b in printable} | {chr(256 + n): b for n, b in enumerate(others)}
    added = {t["content"]: t["id"] for t in spec["added_tokens"]}
    ranks = {bytes(byte[c] for c in token): i for token, i in spec["model"]["vocab"].items() if token not in added}
    encoding = tiktoken.Encoding(os.path.basename(tokenizer_path), pat_str=SPLIT, mergeable_ranks=ranks, special_tokens=added)
    fast = partial(encoding.encode, allowed_special=set(added), disallowed_special=())

    def encode(text: str) -> list[int]:
        try:
            return fast(text)
        except ValueError:
            from tokenizers import Tokenizer

            return Tokenizer.from_file(tokenizer_path).encode(text, add_special_tokens=False).ids

    return encode


def pieces(documents: DataFrame, id_column: str, text_column: str, tokenizer_path: str, size: int, end_id: int) -> DataFrame:
    """Each document's tokens and an end token, cut into pieces of ``size`` from the end on: only the first may be shorter."""
    rows = documents.select(F.col(id_column).alias("id"), F.coalesce(text_column, F.lit("")).alias("text"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = encoder(tokenizer_path)
        for batch in batches:
            rows, cut, tokens, held = [], [], [], 0
            for row, text in enumerate(batch["text"]):
                ids = np.array([*encode(text.as_py()), end_id], np.uint32)
                first = (len(ids) - 1) % size + 1
                for piece, stop in enumerate(range(first, len(ids) + 1, size)):
                    start = max(0, stop - size)
                    rows.append(row)
                    cut.append((piece, start, stop - start, zlib.crc32(ids[start:stop].astype("<u4").tobytes())))
                tokens.append(ids)
                held += len(ids)
                if held > BATCH_TOKENS:
                    yield _piece_batch(batch["id"], rows, cut, tokens)
                    rows, cut, tokens, held = [], [], [], 0
            if rows:
                yield _piece_batch(batch["id"], rows, cut, tokens)

    return rows.mapInArrow(run, f"id {rows.schema['id'].dataType.simpleString()}, {PIECES}")


def _piece_batch(ids: pa.Array, rows: list[int], cut: list[tuple], tokens: list[np.ndarray]) -> pa.RecordBatch:
    """Pieces with their tokens as bytes: two for each token where all ids are small enough, else four."""
    piece, start, length, crc = (np.array(x, np.int64) for x in zip(*cut))
    data = np.concatenate(tokens)
    data = data.astype("<u2" if data.max() < 1 << 16 else "<u4")
    stops = (np.r_[0, np.cumsum(length)] * data.itemsize).astype(np.int32)
    packed = pa.Array.from_buffers(pa.binary(), len(rows), [None, pa.py_buffer(stops), pa.py_buffer(data)])
    return pa.RecordBatch.from_arrays([ids.take(pa.array(rows)), pa.array(piece.astype(np.int32)), pa.array(start),
                                       pa.array(length), pa.array(crc), packed],
                                      ["id", "piece", "start", "length", "ids_crc32", "tokens"])


def _token_lists(tokens: pa.ChunkedArray, lengths: np.ndarray) -> pa.Array:
    """The bytes of ``_piece_batch`` as lists of ids."""
    ids = [np.frombuffer(t.as_py(), f"<u{len(t.as_py()) // n}") for t, n in zip(tokens, lengths.tolist())]
    return pa.ListArray.from_arrays(pa.array(np.r_[0, np.cumsum(lengths)].astype(np.int32)),
                                    pa.array(np.concatenate(ids).astype(np.int32)))


def best_fit(lengths: np.ndarray, capacity: np.ndarray, weights: np.ndarray, rule: str = "norm") -> tuple[np.ndarray, np.ndarray]:
    """Put items into as few bins as vector best fit can; gives each item's bin and each bin's share of tokens filled.

    An item of n tokens takes n tokens, one document and n squared units of attention. Items go in from the longest on,
    each into a bin with room in all three: by ``norm`` the one with the least weighted residual left, by ``dot`` the
    one whose residual has the largest weighted product with the item's needs. If none has room, a new bin opens.
    """
    needs = np.stack([lengths, np.ones_like(lengths), lengths.astype(np.float64) ** 2], 1) / capacity
    room, bins, n = np.ones((len(lengths), 3)), np.empty(len(lengths), np.int64), 0
    smallest, live = needs.min(axis=0) if len(needs) else None, np.empty(0, np.int64)
    for item in np.argsort(-lengths, kind="stable"):
        need = needs[item]
        left = room[live] - need
        fits = np.flatnonzero((left >= -1e-12).all(axis=1))
        if len(fits):
            worth = -(weights * left[fits] ** 2).sum(axis=1) if rule == "norm" else (weights * room[live[fits]] * need).sum(axis=1)
            at = live[fits[np.argmax(worth)]]
        else:
            at, n = n, n + 1
            live = np.append(live, at)
        room[at] -= need
        bins[item] = at
        if (room[at] < smallest - 1e-12).any():
            live = live[live != at]
    return bins, 1 - room[:n, 0]


def placed(cut: DataFrame, tasks: int, size: int, max_documents: int, max_attention: int, rule: str) -> DataFrame:
    """The pieces with their ``sequence_id`` and ``offset``; ``tokens``, if there, become ``ids``.

    Pieces are dealt out evenly by a hash, tokens and all, and packed a block at a time. What lies in sequences that a
    block leaves partly empty goes on to the next block, so that only the last one of a task leaves gaps. Their order is
    fixed, so that a task that runs again packs alike.
    """
    capacity, weights = np.array([size, max_documents, max_attention], np.float64), np.array([1.0, 0.1, 0.1])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyspark import TaskContext

        next_id = TaskContext.get().partitionId() << 33

        def pack(block: pa.Table, last: bool) -> tuple[pa.Table, pa.Table]:
            nonlocal next_id
            lengths = block["length"].to_numpy()
            bins, filled = best_fit(lengths, capacity, weights, rule)
            done = (np.ones(len(filled), bool) if last else filled >= min(0.97, np.median(filled)))[bins]
            order = np.flatnonzero(done)[np.argsort(bins[done], kind="stable")]
            own, sizes, ready = bins[order], lengths[order], block.take(pa.array(order))
            before = np.cumsum(sizes) - sizes
            if "tokens" in ready.column_names:
                ready = ready.drop_columns("tokens").append_column("ids", _token_lists(ready["tokens"], sizes))
            ready = ready.append_column("sequence_id", pa.array(own + next_id)).append_column(
                "offset", pa.array(before - before[np.searchsorted(own, own)]))
            next_id += len(filled)
            return ready, block.filter(pa.array(~done))

        held = None
        for batch in batches:
            more = pa.Table.from_batches([batch])
            held = more if held is None else pa.concat_tables([held, more])
            while len(held) >= BLOCK:
                ready, left = pack(held[:BLOCK].combine_chunks(), False)
                held = pa.concat_tables([left, held[BLOCK:]])
                yield from ready.to_batches()
        if held:
            yield from pack(held.combine_chunks(), True)[0].to_batches()

    key = ["id", "piece", "ids_crc32"]
    dealt = cut.repartition(tasks, *key).sortWithinPartitions(F.xxhash64(*key), *key, "start", "length")
    fields = [f"{f.name} {f.dataType.simpleString()}" for f in cut.schema if f.name != "tokens"]
    lists = ["ids array<int>"] if "tokens" in cut.columns else []
    return dealt.mapInArrow(run, ", ".join([*fields, *lists, "sequence_id long", "offset long"]))


def pack_documents(documents: DataFrame, id_column: str = "doc_id", text_column: str = "text",
                   tokenizer_path: str | None = None, size: int = 1024, end_id: int = 2, max_documents: int | None = None,
                   max_attention: int | None = None, rule: str = "norm", with_ids: bool = True) -> DataFrame:
    """Pack all documents into sequences of at most ``size`` tokens.

    One row per piece: ``id``, ``piece``, ``start`` (the document's tokens before it), ``length``, ``ids_crc32`` (of the ids
    as little-endian 32-bit numbers), ``ids`` (unless ``with_ids=False``), ``sequence_id`` and ``offset``. Only documents of
    more than ``size`` tokens are cut. A sequence holds at most ``max_documents`` pieces, and the squares of their lengths sum
    to at most ``max_attention``; both default to what ``size`` allows anyway. NULL is an empty text: an end token alone. Each
    input row is packed by itself, repeated rows and NULL ids included. Other columns are not read.
    """
    max_attention = max_attention or size * size
    if max_attention < size * size:
        raise ValueError("max_attention must allow one full sequence")
    cut = pieces(documents, id_column, text_column, tokenizer_path or default_tokenizer(), size, end_id)
    most = documents.agg(F.sum(F.floor(F.coalesce(F.octet_length(text_column), F.lit(0)) / size) + 1)).first()[0] or 0
    return placed(cut if with_ids else cut.drop("tokens"), min(MAX_TASKS, most // PER_TASK + 1), size,
                  max_documents or size, max_attention, rule)
