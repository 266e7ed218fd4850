"""Near duplicates, archives and packing against plain Python versions, and round trips."""

from __future__ import annotations

import base64
import hashlib
import io
import os
import random
import zlib
from collections import defaultdict

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F

from tickwise.llm import packing, simhash, warc
from tickwise.session import new_run_dir


def plain_fingerprint(text: str | None) -> int:
    words = (text or "").encode().lower().split()
    if not words:
        return 0
    shingles = [b" ".join(words[i:i + 3]) for i in range(max(1, len(words) - 2))]
    hashes = [xxhash.xxh64_intdigest(s, 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def plain_groups(prints: list[int], max_bits: int) -> dict[int, int]:
    root = {p: p for p in prints}

    def find(p):
        while root[p] != p:
            p = root[p]
        return p
    for i, p in enumerate(prints):
        for q in prints[:i]:
            if (p ^ q).bit_count() <= max_bits:
                root[max(find(p), find(q))] = min(find(p), find(q))
    return {p: find(p) for p in prints}


@pytest.mark.parametrize("max_bits", [0, 1, 3])
def test_links_reach_every_close_pair(spark, max_bits):
    draw = random.Random(max_bits)
    prints = set()
    for _ in range(60):  # chains of small changes, so that groups are wider than one link
        p = draw.getrandbits(64)
        for _ in range(12):
            prints.add(p)
            for _ in range(draw.randrange(5)):
                p ^= 1 << draw.randrange(64)
    table = spark.createDataFrame([(p - (p >> 63 << 64),) for p in prints], "fingerprint long")
    edges = simhash.links(table, max_bits)
    assert edges.filter(F.bit_count(F.col("a").bitwiseXOR(F.col("b"))) > max_bits).count() == 0
    root = {r.node % 2**64: r.root for r in simhash.components(edges).collect()}
    ours, plain = defaultdict(set), defaultdict(set)
    for p, q in plain_groups(sorted(prints), max_bits).items():
        plain[q].add(p)
        ours[root.get(p, p - (p >> 63 << 64))].add(p)
    assert sorted(map(sorted, ours.values())) == sorted(map(sorted, plain.values()))


def test_long_chains_and_stars_become_one_group(spark):
    edges = [(i, i + 1) for i in range(200)] + [(1000, 1000 + i) for i in range(1, 300)]
    root = {r.node: r.root for r in simhash.components(spark.createDataFrame(edges, "a long, b long")).collect()}
    assert root == {i: 0 for i in range(1, 201)} | {1000 + i: 1000 for i in range(1, 300)}


PAGES = [(1, "http://a.example/ x", "<p>one</p>"), (2, None, None), (3, "u", ""), (4, "u", "<p>one</p>"), (5, "u", "ü\r\n\r\nWARC/1.1\r\n"),
         (7, "u", "x" * 3_000_000), (8, "u", "<p>one</p>"), (8, "u", "<p>one</p>"), (None, "u", "<p>one</p>")]


@pytest.mark.parametrize("min_bytes", [0, 5])
def test_pages_come_back_from_archives(spark, min_bytes):
    pages = spark.createDataFrame(PAGES, "page_id long, url string, html string")
    archives = warc.write_archives(pages, new_run_dir(spark, "archives"), min_bytes=min_bytes)
    found = warc.read_archives(archives).collect()
    expected = []
    for i, _, html in PAGES:
        payload = (html or "").encode()
        equal = [j for j, _, h in PAGES if (h or "").encode() == payload and j is not None]
        to = max(equal) if len(payload) >= min_bytes and i != max(equal) else None
        expected.append((str(i) if i else None, "revisit" if to else "response", str(to) if to else None, len(payload),
                         warc.payload_digest(payload), b"" if to else payload))
    got = [(r.page_id, r.record_type, r.refers_to, r.payload_bytes, r.payload_digest, bytes(r.payload)) for r in found]
    assert all(r.problem is None for r in found) and sorted(map(str, got)) == sorted(map(str, expected))
    assert warc.read_archives(warc.write_archives(pages.limit(0), new_run_dir(spark, "archives"))).count() == 0


@pytest.mark.parametrize("zipped", [True, False])
def test_damaged_archives_are_salvaged(zipped):
    """The damage is made up for the test: flipped bytes, a cut and foreign bytes between records."""
    pack = (lambda b: zlib.compress(b, wbits=31)) if zipped else (lambda b: b)
    parts = [pack(warc.record(str(i), "u", f"page {i} ".encode() * (300_000 if i == 4 else 50), None, True, "d")) for i in range(8)]
    broken = bytearray(parts[2])
    broken[len(broken) // 2] ^= 0xFF
    data = b"".join([b"junk", parts[0], parts[1], bytes(broken), parts[3], parts[4], parts[5][:-30], parts[6], b"\x1f\x8b\x08" * 9, parts[7][:40]])
    found = list(warc.salvage(io.BytesIO(data)))
    assert [r["page_id"] for r in found if "page_id" in r] == ["0", "1", "3", "4", "6"]
    gaps = [(r["start"], r["stop"]) for r in found if r.get("problem")]
    ends = np.cumsum([4, *map(len, parts[:5]), len(parts[5]) - 30, len(parts[6])]).tolist()
    assert gaps == [(0, 4), (ends[2], ends[3]), (ends[5], ends[6]), (ends[7], len(data))]
    assert [r["start"] for r in found[1:]] == [r["stop"] for r in found[:-1]] and found[-1]["stop"] == len(data)


def test_records_of_other_writers():
    """Records made up for the test: without an HTTP header, and with digests of other algorithms and encodings."""
    http = b"HTTP/1.1 200 OK\r\nA: b\r\n\r\n"

    def made(kind, content, block, **more):
        fields = {"WARC-Type": kind, "WARC-Record-ID": "<urn:uuid:1>", "Content-Type": content, "Content-Length": len(block), **more}
        return ("WARC/1.0\r\n" + "".join(f"{k.replace('_', '-')}: {v}\r\n" for k, v in fields.items()) + "\r\n").encode() + block + b"\r\n\r\n"

    sha1, sha256 = hashlib.sha1(b"page"), hashlib.sha256(b"page")
    responses = [f"sha256:{sha256.hexdigest()}", f"SHA1:{sha1.hexdigest()}", f"sha256:{base64.b32encode(sha256.digest()).decode()}", "blake3:00"]
    data = [made("conversion", "text/plain", b"one\r\n\r\ntwo"), made("warcinfo", "application/warc-fields", b"software: x")]
    data += [made("response", "application/http; msgtype=response", http + b"page", WARC_Payload_Digest=d) for d in responses]
    data += [made("response", "application/http", http + b"page", WARC_Payload_Digest=f"md5:{'0' * 32}")]
    found = list(warc.salvage(io.BytesIO(b"".join(data))))
    assert [r.get("payload") for r in found] == [b"one\r\n\r\ntwo", b"software: x"] + [b"page"] * 4 + [None]
    assert found[-1]["problem"] == "wrong payload digest"


def tokenizer():
    from tokenizers import Tokenizer
    return Tokenizer.from_file(packing.default_tokenizer())


@pytest.mark.parametrize("text", ["<|endoftext|> it's", "one  <|endoftext|><|endoftext|>\n two <|endoftext", "é" * 3000 + " " * 5000 + "\n\n x", "a" * 20000, "𝔘 x\x00﻿ 1234 '''LL 'll"])
def test_token_ids_are_those_of_the_tokenizer(text):
    assert packing.encoder(packing.default_tokenizer())(text) == tokenizer().encode(text, add_special_tokens=False).ids


@pytest.mark.parametrize("rule", ["norm", "dot"])
def test_every_capacity_binds(rule):
    lengths = np.random.default_rng(3).integers(1, 100, 500)
    for capacity in ([100, 3, 10_000], [100, 100, 5_000.0 + 9_801], [100, 500, 10_000]):
        bins, filled = packing.best_fit(lengths, np.array(capacity, float), np.array([1, .1, .1]), rule)
        for b in range(len(filled)):
            own = lengths[bins == b]
            assert own.sum() <= capacity[0] and len(own) <= capacity[1] and (own ** 2).sum() <= capacity[2]
            assert filled[b] == pytest.approx(own.sum() / 100)
