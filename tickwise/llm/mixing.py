"""Mixing of document sources to target weights by repetition rates."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickwise.llm.common import SPACE, materialize, text_of

#: Tables of at most so many sources are sent to every task; larger ones are joined by shuffle.
BROADCAST_SOURCES = 100_000


def n_words(text: Column) -> Column:
    """The number of words in a text, as a long."""
    return F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]++")).cast("long")


def source_targets(sources: DataFrame, share: float, max_repeat: float) -> DataFrame:
    """Add each source's ``target``: its share by ``weight`` of ``share`` times all words.

    No target exceeds ``max_repeat`` times the source's own words; what a source cannot take is shared among the
    others by weight, until none is above. Only two sums per round reach the driver.
    """
    cap = F.col("source_size") * F.lit(float(max_repeat))
    wanted = sources.agg(F.sum("source_size")).first()[0] or 0
    level, n_full = 0.0, -1
    while True:
        full = F.col("weight") * F.lit(level) >= cap
        got = sources.agg(F.count_if(full).alias("n"), F.sum(F.when(full, cap)).alias("taken"),
                          F.sum(F.when(~full, F.col("weight"))).alias("weight")).first()
        if got.n == n_full or not got.weight:
            break
        n_full, level = got.n, max(level, (wanted * share - (got.taken or 0.0)) / got.weight)
    return sources.withColumn("target", F.least(F.col("weight") * F.lit(level), cap))


def copies(rate: Column, ids: Column, seed: Column) -> Column:
    """``floor(rate)`` copies and, with the probability of the fraction, one more, drawn from a hash of id and seed."""
    draw = F.pmod(F.xxhash64(ids, seed), F.lit(1 << 53)) / F.lit(float(1 << 53))
    return (F.floor(rate) + (draw < rate - F.floor(rate)).cast("long")).cast("long")


def source_rates(sizes: DataFrame, weights: DataFrame, share: float = 1.5, max_repeat: float = 2.0,
                 seeds: int = 32) -> DataFrame:
    """Per source its words (``source_size``), ``target``, repetition ``rate`` and the ``seed`` of its draws.

    A source's rate is its target over its words. Of ``seeds`` draws, each source uses the one whose words come nearest
    to its target, which matters for sources with few or very uneven documents; reruns choose alike.
    """
    per_source = (sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
                  .join(weights, F.col("source").eqNullSafe(F.col("weight_source"))).drop("weight_source"))
    targets = source_targets(materialize(per_source, "source-sizes"), share, max_repeat).withColumn(
        "rate", F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(0.0))
    sums = _with_source(sizes, targets).groupBy("source", "target").agg(*[
        F.sum(F.col("size") * copies(F.col("rate"), F.col("id"), F.lit(s))).alias(f"taken_{s}") for s in range(seeds)])
    best = F.array_min(F.array(*[F.struct(F.abs(F.col(f"taken_{s}") - F.col("target")), F.lit(s).alias("seed"))
                                 for s in range(seeds)]))
    seeded = targets.join(sums.select(F.col("source").alias("s"), best["seed"].alias("seed")),
                          F.col("source").eqNullSafe(F.col("s"))).drop("s", "weight")
    return materialize(seeded, "source-rates")


def mixing_plan(sizes: DataFrame, weights: DataFrame, share: float = 1.5, max_repeat: float = 2.0) -> DataFrame:
    """How often each document enters the mix.

    ``sizes`` has ``id``, ``source`` and ``size`` (words); ``weights`` has ``weight_source`` and ``weight``. Returns ``sizes``
    with ``source_size``, ``target`` and ``copies``. Each document gets the whole part of its source's rate in copies, and
    one more where its hashed draw falls below the fraction. NULL is a source of its own. Rows that repeat an id draw
    alike. Documents without words count nothing; a source without any gets rate 0.
    """
    return _with_source(sizes, source_rates(sizes, weights, share, max_repeat)).select(
        *sizes.columns, "source_size", "target", copies(F.col("rate"), F.col("id"), F.col("seed")).alias("copies"))


def mix(documents: DataFrame, cycle: tuple[float, ...], share: float = 1.5, max_repeat: float = 2.0,
        id_column: str = "doc_id", text_column: str = "text", source_column: str = "source") -> DataFrame:
    """The mixed documents themselves, each as often as the plan says, with all their columns.

    Sources take the weights of ``cycle`` in turn. Texts are not shuffled unless there are very many sources.
    """
    sizes = document_sizes(documents, id_column, text_column, source_column)
    rates = source_rates(sizes, cycle_weights(sizes, cycle), share, max_repeat)
    rows = documents.select(F.struct("*").alias("row"), F.col(id_column).alias("id"), F.col(source_column).alias("source"))
    times = copies(F.col("rate"), F.col("id"), F.col("seed")).cast("int")
    return _with_source(rows, rates).select("row", F.explode(F.array_repeat(F.lit(1), times))).select("row.*")


def _with_source(sizes: DataFrame, per_source: DataFrame) -> DataFrame:
    small = per_source.count() <= BROADCAST_SOURCES
    side = per_source.withColumnRenamed("source", "rated_source")
    return sizes.join(F.broadcast(side) if small else side,
                      F.col("source").eqNullSafe(F.col("rated_source"))).drop("rated_source")


def cycle_weights(sources: DataFrame, cycle: tuple[float, ...]) -> DataFrame:
    """Weights for the distinct ``source`` values in code-point order, NULL last, taking those of ``cycle`` in turn."""
    from tickwise.operators.common import with_position

    numbered = with_position(sources.select("source").distinct(), [F.col("source").asc_nulls_last()])
    weight = F.element_at(F.array(*[F.lit(float(w)) for w in cycle]), (F.col("position") - 1) % len(cycle) + 1)
    return numbered.select(F.col("source").alias("weight_source"), weight.alias("weight"))


def document_sizes(documents: DataFrame, id_column: str = "doc_id", text_column: str = "text",
                   source_column: str = "source") -> DataFrame:
    """``id``, ``source`` and ``size`` in words of each document, kept as a table for the steps that follow."""
    return materialize(documents.select(F.col(id_column).alias("id"), F.col(source_column).alias("source"),
                                        n_words(text_of(text_column)).alias("size")), "document-sizes")
