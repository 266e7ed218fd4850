"""Secret scans over a ledger of text versions, so that no version is scanned twice by the same rule."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickwise.llm.common import materialize, text_of
from tickwise.llm.spans import SPANS, find_spans, in_order, no_spans
from tickwise.sources.store import append, exists

ASSIGN = (r"""(?i:(?:password|passwd|secret|token|api_?key))["']?\x20*+[:=]\x20*+["']?([A-Za-z0-9+/_.=-]++)""")

#: Kind: version, pattern, and least length of the match or, for assignments, of the assigned value. The kinds after
#: ``hex`` are formats with an unmistakable prefix. Raise a version when its pattern changes.
RULES = {
    "assign": (1, ASSIGN, 8),
    "access": (1, r"AKIA[A-Z0-9]{12,}+", 16),
    "hex": (1, r"[0-9a-f]{32,}+", 32),
    "private_key": (1, r"-----BEGIN (?:[A-Z]+ )?PRIVATE KEY-----", 1),
    "web_token": (1, r"eyJ[A-Za-z0-9_-]{10,}+\.eyJ[A-Za-z0-9_-]{10,}+\.[A-Za-z0-9_-]{10,}+", 1),
}
BASE_KINDS = ("assign", "access", "hex")
LEDGER = f"blob binary, rules array<string>, spans {SPANS}"


def _find(kind: str, rank: int, text: Column) -> Column:
    _, pattern, least = RULES[kind]
    secret = (lambda v: F.regexp_extract(v, pattern, 1)) if kind == "assign" else (lambda v: v)
    return find_spans(text, kind, rank, pattern, lambda v: F.char_length(secret(v)) >= least)


def scan_unseen(texts: DataFrame, ledger_dir: str) -> int:
    """Scan the texts (``blob``, ``text``) by the rules that have not seen them and append the findings to the ledger.

    Equal texts meet under their digest, folded to one per task before the exchange. A ledger row lists the rules,
    with versions, that its scan covered. Returns the number of texts scanned.
    """
    spark = texts.sparkSession
    rules = {kind: f"{kind}@{version}" for kind, (version, _, _) in RULES.items()}
    ledger = spark.read.schema(LEDGER).parquet(ledger_dir) if exists(spark, ledger_dir) else spark.createDataFrame([], LEDGER)
    seen = ledger.groupBy("blob").agg(F.flatten(F.collect_set("rules")).alias("seen"))
    todo = (texts.groupBy("blob").agg(F.first("text").alias("text")).join(seen, "blob", "left")
            .withColumn("rules", F.array_except(F.array(*map(F.lit, rules.values())),
                                                F.coalesce("seen", F.array().cast("array<string>"))))
            .filter(F.size("rules") > 0))
    found = [F.when(F.array_contains("rules", tag), _find(kind, rank, F.col("text"))).otherwise(no_spans())
             for rank, (kind, tag) in enumerate(rules.items())]
    before = ledger.count()
    append(todo.select("blob", "rules", in_order(*found).alias("spans")), ledger_dir)
    return spark.read.schema(LEDGER).parquet(ledger_dir).count() - before


def find_secrets(documents: DataFrame, ledger_dir: str, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """``id`` and ``spans`` of the secrets in each document, one row per input row.

    Every text version is known by its SHA-256; only versions, and rules of a newer version, that the ledger in
    ``ledger_dir`` lacks are scanned. The findings are then joined to all documents that hold the text, whatever their
    ids, repeated and NULL ones included. NULL is an empty text without secrets. Other columns are not read.
    """
    texts = documents.select(F.col(id_column).alias("id"), text_of(text_column).alias("text")).withColumn(
        "blob", F.unhex(F.sha2("text", 256)))
    paths = materialize(texts.select("id", "blob"), "text-versions")
    scan_unseen(texts.select("blob", "text"), ledger_dir)
    current = F.array(*[F.lit(f"{kind}@{version}") for kind, (version, _, _) in RULES.items()])
    ledger = documents.sparkSession.read.schema(LEDGER).parquet(ledger_dir)
    findings = (ledger.filter((F.size("spans") > 0) & F.arrays_overlap("rules", current))
                .select("blob", F.filter("spans", lambda s: F.exists(
                    F.array_intersect("rules", current), lambda r: F.substring_index(r, "@", 1) == s["kind"])).alias("spans"))
                .groupBy("blob").agg(F.sort_array(F.flatten(F.collect_list("spans"))).alias("spans")))
    return paths.join(findings, "blob", "left").select("id", F.coalesce("spans", no_spans()).alias("spans"))
