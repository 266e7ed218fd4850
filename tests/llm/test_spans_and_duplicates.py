"""Deduplication, mixing, secrets, personal data and quality against plain Python versions."""

from __future__ import annotations

import math
import os
import random
import time

import pytest
from pyspark.sql import functions as F

import plain
from tickwise.llm import  mixing, personal_data, quality_rules, secrets, spans


def same(found, expected):
    key = lambda row: tuple((x is not None, x) for x in row)
    assert sorted(map(tuple, found), key=key) == sorted(expected, key=key)


def test_terms_that_disclose(spark):
    """Names and addresses are made up for the test."""
    rows = [(i, f"note {i} by Zebulon about matter {i * 7} from zeb@mail.example on day {i}", "x") for i in range(5)]
    rows += [(100 + i, f"the note of day {i} is about the matter of the mail", "x") for i in range(400)]
    clean = personal_data.sanitise(spark.createDataFrame(rows, "doc_id long, text string, row string"))
    texts = {r.row.doc_id: r.clean_text for r in clean.collect()}
    assert all("Zebulon" not in texts[i] and "[EMAIL]" in texts[i] and "matter" in texts[i] for i in range(5))
    assert all(texts[i] == t for i, t, _ in rows if i >= 100)


def test_a_term_seen_once_with_an_entity_discloses_it(spark):
    """Names and addresses are made up for the test."""
    rows = [(1, "the note by Zebulon from zeb@mail.example")] + [(2 + i, f"the note from day {i}") for i in range(400)]
    rows += [(1000 + i, "the note by Zebulon from zeb@mail.example") for i in range(3)]  # copies add nothing
    clean = personal_data.sanitise(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    texts = {r.row.doc_id: r.clean_text for r in clean}
    assert all("Zebulon" not in texts[i] and texts[i].startswith("the note") for i in (1, 1000, 1001, 1002))
    assert all(texts[i] == t for i, t in rows if 1 < i < 1000)


def test_a_disclosing_term_is_found_anywhere_in_the_text(spark):
    """Names and addresses are made up for the test."""
    gap = "the note from day " * 20
    rows = [(i, f"zeb@mail.example {gap} Zebulon {gap} ZEBULON 10.0.0.{i}", "x") for i in range(2)]
    rows += [(2 + i, f"{gap}{i}", "x") for i in range(400)]
    clean = personal_data.sanitise(spark.createDataFrame(rows, "doc_id long, text string, row string")).collect()
    texts = {r.row.doc_id: r.clean_text for r in clean}
    assert all(texts[i] == f"[EMAIL] {gap}  {gap}  [IP]" for i in range(2))
    assert all(texts[i] == t for i, t, _ in rows if i > 1)


def test_rules_are_learned(spark, sf01):
    read = lambda name: spark.read.parquet(os.path.join(sf01, f"{name}.parquet"))
    labels = read("labels")
    rest, known = labels.filter("doc_id % 4 = 0"), labels.filter("doc_id % 4 != 0")
    judged = quality_rules.judge_documents(read("documents"), known).join(rest, F.col("id") == F.col("doc_id"))
    got = judged.selectExpr("count_if(quality = 0 and not kept)", "count_if(quality = 0)",
                            "count_if(quality = 1 and kept)", "count_if(quality = 1 and not base_failed)").first()
    assert got[0] >= 0.85 * got[1] and got[2] >= 0.98 * got[3]


def test_rebuilding_a_text_keeps_all_between_spans(spark):
    """Spans overlap here, and gaps begin with a byte-order mark or lie beyond the basic plane."""
    text, ends = "﻿ab﻿c𝔘d﻿﻿efgh", [(1, 3), (2, 4), (2, 3), (6, 7), (8, 8), (9, 13)]
    found = spark.range(1).select(F.lit(text).alias("t"), F.expr("array(" + ",".join(
        f"named_struct('start', {a}L, 'rank', 0, 'kind', 'k', 'stop', {b}L, 'value', 'v')" for a, b in ends) + ")").alias("s"))
    got = found.select(spans.blanked(F.col("t"), F.col("s")), spans.replaced(F.col("t"), F.col("s"), lambda s: F.lit("<>"))).first()
    covered = {i for a, b in ends for i in range(a, b)}
    assert got[0] == "".join(" " if i in covered else c for i, c in enumerate(text))
    assert got[1] == "﻿<>c𝔘<>﻿<>﻿<>"


def test_a_log_with_many_entities(spark):
    """Addresses and names are made up for the test; 40,000 of each stand in one text."""
    log = "\n".join(f"user{i} u{i}@mail.example 10.{i % 250}.{i // 250}.7 é" for i in range(40_000))
    rows = [(1, log), (2, log)] + [(3 + i, f"the note of day {i}") for i in range(50)]
    started = time.monotonic()
    found = personal_data.find_personal_data(spark.createDataFrame(rows, "doc_id long, text string").repartition(4))
    counts = {r.id: (r.e, r.t) for r in found.select("id", *[
        F.size(spans.of_kinds(F.col("spans"), *k)).alias(n) for n, k in (("e", ["email", "ip"]), ("t", ["term"]))]).collect()}
    assert counts[1] == counts[2] and counts[1][0] == 80_000 and counts[1][1] >= 40_000 and counts[3] == (0, 0)
    assert time.monotonic() - started < 60


def test_disclosing_terms_equal_plain_counts(spark):
    """All pairs of entity and term, counted one by one."""
    draw, rows = random.Random(3), []
    for i in range(120):
        named = [f"p{draw.randrange(12)}@mail.example" for _ in range(draw.randrange(3))]
        rows.append((i, " ".join(named + [f"word{draw.randrange(40)}" for _ in range(6)])))
    rows += [(1000 + i, t) for i, t in rows[:20]]
    texts = {t for _, t in rows}
    entities = {t: {w for w in t.split() if "@" in w} for t in texts}
    terms = {t: {w for w in t.split() if "@" not in w} for t in texts}
    expected = set()
    for t in texts:
        for e in entities[t]:
            share = sum(e in x for x in entities.values()) / len(texts)
            for w in terms[t]:
                n, both = sum(w in x for x in terms.values()), sum(w in terms[x] and e in entities[x] for x in texts)
                if math.log2((both + share) / (n + 1) / share) / -math.log2(share) >= 0.3:
                    expected |= {(i, w) for i, own in rows if own == t}
    found = personal_data.find_personal_data(spark.createDataFrame(rows, "doc_id long, text string"), threshold=0.3)
    got = found.select("id", F.explode("spans").alias("s")).filter("s.kind = 'term'").collect()
    assert {(r.id, r.s.value) for r in got} == expected and expected
