"""Quality filtering by a learned decision list of threshold rules."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickwise.llm.common import SPACE, let, materialize, text_of, total, words

SYMBOLS = r"[#*$%&|<>]"
#: Measures that rules may test, by name, from the columns of ``text_statistics``.
MEASURES = {
    "n_words": lambda: F.col("n_words").cast("double"),
    "mean_word_length": lambda: F.col("word_chars") / F.greatest("n_words", F.lit(1)),
    "symbols_per_word": lambda: F.col("n_symbols") / F.greatest("n_words", F.lit(1)),
    "repeated_lines_per_word": lambda: F.col("n_dup_lines") / F.greatest("n_words", F.lit(1)),
    "repeated_words_share": lambda: F.col("n_repeat_words") / F.greatest("n_words", F.lit(1)),
}
#: A condition is (measure, "<=" or ">", threshold), a rule a list of conditions that must all hold.
Rule = list[tuple[str, str, float]]


def repeated_window_words(word_list: Column, width: int = 5) -> Column:
    """The number of words that lie in a window of ``width`` words found twice or more in the text."""
    def covered(places: Column) -> Column:
        reach = F.transform(places, lambda p, i: F.least(F.lit(width), F.coalesce(F.get(places, i + 1), p + width) - p))
        return total(reach)

    def repeated(windows: Column) -> Column:
        placed = F.sort_array(F.transform(windows, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))
        return let(placed, lambda a: let(F.sort_array(F.transform(F.filter(a, lambda x, i: (
            x["h"].eqNullSafe(F.get(a, i - 1)["h"]) | x["h"].eqNullSafe(F.get(a, i + 1)["h"]))), lambda x: x["i"])), covered))

    def hashed(w: Column) -> Column:
        return F.transform(F.sequence(F.lit(0), F.size(w) - width),
                           lambda i: F.xxhash64(*[F.get(w, i + k) for k in range(width)]))

    count = let(F.transform(word_list, lambda x: F.xxhash64(x)), lambda w: let(hashed(w), lambda h: F.when(
        F.size(F.array_distinct(h)) < F.size(h), repeated(h)).otherwise(F.lit(0).cast("long"))))
    return F.when(F.size(word_list) > width, count).otherwise(F.lit(0).cast("long"))


def text_statistics(text: Column) -> Column:
    """A struct of ``n_words``, ``word_chars``, ``n_symbols``, ``n_dup_lines`` and ``n_repeat_words`` of a text."""
    n_dup = let(F.filter(F.split(text, "\n"), lambda line: F.rlike(line, F.lit(r"[^\x20\x09-\x0D]"))),
                lambda lines: F.size(lines) - F.size(F.array_distinct(lines)))
    return let(words(text), lambda w: F.struct(
        F.size(w).cast("long").alias("n_words"),
        (F.char_length(text) - F.regexp_count(text, F.lit(SPACE))).cast("long").alias("word_chars"),
        F.regexp_count(text, F.lit(SYMBOLS)).cast("long").alias("n_symbols"), n_dup.cast("long").alias("n_dup_lines"),
        repeated_window_words(w).alias("n_repeat_words")))


def fails_basics() -> Column:
    """Too few words, or more than a fifth of them in repeated windows."""
    return (F.col("n_words") < 10) | (100 * F.col("n_repeat_words") > 20 * F.col("n_words"))


def as_column(rule: Rule) -> Column:
    tests = [(F.col(m) <= t) if op == "<=" else (F.col(m) > t) for m, op, t in rule]
    return reduce(lambda a, b: a & b, tests, F.lit(True))


def rejected_by(rules: list[Rule]) -> Column:
    """The decision list as one conditional expression: the first rule that holds rejects, else the document stays."""
    verdict = F.lit(None).cast("boolean")
    for rule in reversed(rules):
        verdict = F.when(as_column(rule), True).otherwise(verdict)
    return F.coalesce(verdict, F.lit(False))


def _worth(bad: float, good: float) -> float:
    """Precision with a small prior, so that a rule on few rows is worth little."""
    return (bad + 1.0) / (bad + good + 4.0)


def _best_condition(rows: DataFrame, cuts: dict[str, list[float]], worth: float) -> tuple[float, tuple | None]:
    """The condition that most raises the gain over ``rows``, from counts per measure and interval."""
    from math import log2

    places = F.array(*[F.struct(F.lit(m).alias("m"), sum((F.col(m) > t).cast("int") for t in c).alias("bin"))
                       for m, c in cuts.items()])
    counts = (rows.select("bad", F.explode(places).alias("p")).groupBy("p.m", "p.bin")
              .agg(F.count_if("bad").alias("bad"), F.count_if(~F.col("bad")).alias("good")).collect())
    best, chosen = 0.0, None
    for m, cut in cuts.items():
        own = {r.bin: r for r in counts if r.m == m}
        for i, t in enumerate(cut):
            for op, side in (("<=", lambda b, i=i: b <= i), (">", lambda b, i=i: b > i)):
                bad = sum(r.bad for b, r in own.items() if side(b))
                good = sum(r.good for b, r in own.items() if side(b))
                gain = bad * (log2(_worth(bad, good)) - log2(worth)) if bad else 0.0
                if gain > best + 1e-9:
                    best, chosen = gain, (m, op, t)
    return best, chosen


def learn_rules(labelled: DataFrame, max_rules: int = 8, max_conditions: int = 3, min_precision: float = 0.97,
                min_bad: int = 5, n_cuts: int = 40) -> list[Rule]:
    """Learn when to reject by sequential covering.

    ``labelled`` has the measures, ``bad`` (boolean) and ``part`` (0 to 2). Each rule grows on parts 0 and 1: one
    condition at a time, the one with the largest gain. Then conditions are cut from its end as long as that makes
    it worth more on part 2. A rule stays if, over all parts, at least ``min_precision`` of what it rejects is bad and
    at least ``min_bad`` rows are; its rows are then covered and the next rule is learned. Every step is one small
    aggregation over all labelled rows; the driver sees only counts per measure and interval.
    """
    steps = [i / n_cuts for i in range(1, n_cuts)]
    found = labelled.agg(*[F.percentile_approx(m, steps, 10_000).alias(m) for m in MEASURES]).first()
    cuts = {m: sorted({float(x) for x in found[m] or []} | {0.0}) for m in MEASURES}
    rules: list[Rule] = []
    while len(rules) < max_rules:
        left = labelled.filter(~rejected_by(rules))
        grow = left.filter("part < 2")
        rule, at = [], grow.agg(F.count_if("bad").alias("bad"), F.count_if(~F.col("bad")).alias("good")).first()
        while len(rule) < max_conditions and at.bad:
            gain, condition = _best_condition(grow.filter(as_column(rule)), cuts, _worth(at.bad, at.good))
            if condition is None:
                break
            rule.append(condition)
            at = grow.filter(as_column(rule)).agg(
                F.count_if("bad").alias("bad"), F.count_if(~F.col("bad")).alias("good")).first()
            if not at.good:
                break
        if not rule:
            break
        seen = left.agg(*[F.count_if(as_column(rule[:k]) & (F.col("bad") == bad) & test).alias(f"{kind}_{name}_{k}")
                          for k in range(1, len(rule) + 1) for name, bad in (("bad", True), ("good", False))
                          for kind, test in (("prune", F.col("part") == 2), ("all", F.lit(True)))]).first()
        size = max(range(len(rule), 0, -1), key=lambda k: _worth(seen[f"prune_bad_{k}"], seen[f"prune_good_{k}"]))
        fit = [k for k in dict.fromkeys([size, len(rule)]) if seen[f"all_bad_{k}"] >= min_bad and seen[f"all_bad_{k}"]
               >= min_precision * (seen[f"all_bad_{k}"] + seen[f"all_good_{k}"])]
        if not fit:
            break
        rules.append(rule[:fit[0]])
    return rules


def measured(documents: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """``id``, the statistics and the measures of each document."""
    return _with_measures(documents.select(F.col(id_column).alias("id"), text_statistics(text_of(text_column)).alias("s")))


def _with_measures(counted: DataFrame) -> DataFrame:
    """The statistics in struct ``s`` as columns, and the measures made from them."""
    own = [c for c in counted.columns if c != "s"]
    return counted.select(*own, "s.*").withColumns({m: f() for m, f in MEASURES.items() if m != "n_words"})


def training_rows(statistics: DataFrame, labels: DataFrame) -> DataFrame:
    """The measures of labelled documents that pass the basic rules, with ``bad`` and a ``part`` drawn from the id.

    ``labels`` has ``doc_id`` and ``quality`` (1 good, 0 bad; rows with NULL in either are left out).
    """
    known = labels.filter("doc_id is not null and quality is not null").select(
        F.col("doc_id").alias("id"), (F.col("quality") == 0).alias("bad"))
    return statistics.filter(~fails_basics()).join(known, "id").select(
        "bad", F.pmod(F.xxhash64("id"), F.lit(3)).alias("part"), *MEASURES)


def judge_documents(documents: DataFrame, labels: DataFrame, id_column: str = "doc_id",
                    text_column: str = "text") -> DataFrame:
    """Statistics of each document with ``base_failed`` and ``kept``, one row per input row.

    The rules are learned from the labelled documents of the same table. Without usable labels the list is empty and
    only the basic rules reject. NULL is an empty text, which has too few words. Repeated and NULL ids do no harm:
    verdicts depend on texts alone. Other columns are not read.
    """
    statistics = materialize(measured(documents, id_column, text_column), "text-statistics")
    rules = learn_rules(materialize(training_rows(statistics, labels), "labelled-statistics"))
    return statistics.select("id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
                             fails_basics().alias("base_failed"),
                             (~fails_basics() & ~rejected_by(rules)).alias("kept"))


def keep_good(documents: DataFrame, labels: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """The documents that pass, with all their columns; texts are measured once and never shuffled.

    The documents are written with their measures, so that the rules can be learned from the labelled ones and then applied.
    """
    judged = materialize(_with_measures(documents.select(
        F.struct("*").alias("row"), F.col(id_column).alias("id"), text_statistics(text_of(text_column)).alias("s"))),
        "measured-documents")
    rules = learn_rules(materialize(training_rows(judged.drop("row"), labels), "labelled-statistics"))
    return judged.filter(~fails_basics() & ~rejected_by(rules)).select("row.*")
