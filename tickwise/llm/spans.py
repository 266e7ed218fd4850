"""Pattern matches with their places in the text, as DataFrame expressions.

A span is a struct of ``start``, ``rank``, ``kind``, ``stop`` and ``value``. Places count code points, ``stop`` is the
first one after the match. Spans sort by start and then by the rank of their kind.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

from tickwise.llm.common import let, starts

SPANS = "array<struct<start:bigint,rank:int,kind:string,stop:bigint,value:string>>"


def no_spans() -> Column:
    return F.array().cast(SPANS)


def find_spans(text: Column, kind: str, rank: int, pattern: str,
               keep: Callable[[Column], Column] = lambda value: F.lit(True)) -> Column:
    """All leftmost, non-overlapping matches of ``pattern`` whose text passes ``keep``.

    Splitting at the pattern gives the gaps between matches; the lengths of gaps and matches add up to the places.
    """
    def locate(hits: Column) -> Column:
        lengths = let(F.split(text, pattern, -1), lambda gaps: F.flatten(F.transform(
            hits, lambda hit, i: F.array(F.char_length(F.get(gaps, i)), F.char_length(hit)))))
        return let(starts(lengths), lambda at: F.transform(hits, lambda hit, i: F.struct(
            F.get(at, i * 2 + 1).alias("start"), F.lit(rank).alias("rank"), F.lit(kind).alias("kind"),
            (F.get(at, i * 2 + 1) + F.char_length(hit)).alias("stop"), hit.alias("value"))).cast(SPANS))

    return let(F.regexp_extract_all(text, F.lit(pattern), F.lit(0)), lambda hits: F.when(
        F.size(hits) > 0, F.filter(locate(hits), lambda span: keep(span["value"]))).otherwise(no_spans()))


def in_order(*found: Column) -> Column:
    return F.sort_array(F.concat(*found))


def written(spans: Column) -> Column:
    """``kind:start:stop`` of each span, joined by commas."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["stop"])), ",")


def of_kinds(spans: Column, *kinds: str) -> Column:
    return F.filter(spans, lambda s: s["kind"].isin(*kinds))


def _reached(stops: Column, chunk: int = 256) -> Column:
    """Per entry the largest of it and all before; entries are compared in chunks, so that long lists stay cheap."""
    def run(parts: Column) -> Column:
        return let(F.transform(parts, F.array_max), lambda tops: F.flatten(F.transform(parts, lambda part, c: F.transform(
            part, lambda _, i: F.greatest(F.array_max(F.slice(tops, F.lit(1), c)), F.array_max(F.slice(part, F.lit(1), i + 1)))))))
    return let(F.transform(F.sequence(F.lit(0), F.floor((F.size(stops) - 1) / chunk).cast("int")),
                           lambda c: F.slice(stops, c * chunk + 1, F.lit(chunk))), run)


def rebuilt(text: Column, spans: Column, by: Callable[[Column, Column], Column]) -> Column:
    """The text with ``by(span, reached)`` in place of each span, where earlier spans reached up to ``reached``.

    Gaps are cut from the text in UTF-32, where each place is found at once; a blank in front saves a byte-order mark.
    """
    def gap(raw: Column, start: Column, stop: Column) -> Column:
        own = F.concat(F.encode(F.lit(" "), "UTF-32"), F.substring(raw, (start * 4 + 1).cast("int"), ((stop - start) * 4).cast("int")))
        return F.when(stop > start, F.substring(F.decode(own, "UTF-32"), F.lit(2), (stop - start).cast("int"))).otherwise("")

    def parts(raw: Column, reached: Column) -> Column:
        before = lambda i: F.coalesce(F.get(reached, i - 1), F.lit(0).cast("long"))
        return F.concat(F.flatten(F.transform(spans, lambda s, i: F.array(gap(raw, before(i), s["start"]), by(s, before(i))))),
                        F.array(gap(raw, before(F.size(spans)), F.char_length(text))))

    return F.when(F.size(spans) == 0, text).otherwise(let(F.encode(text, "UTF-32"), lambda raw: let(
        _reached(F.transform(spans, lambda s: s["stop"])), lambda reached: F.array_join(parts(raw, reached), ""))))


def replaced(text: Column, spans: Column, by: Callable[[Column], Column]) -> Column:
    """The text with each span replaced by ``by(span)``; a span that starts inside an earlier one is part of it."""
    return rebuilt(text, spans, lambda s, reached: F.when(s["start"] >= reached, by(s)).otherwise(""))


def blanked(text: Column, spans: Column) -> Column:
    """The text with spaces in place of the spans; all other places stay as they are."""
    return rebuilt(text, spans, lambda s, reached: F.repeat(
        F.lit(" "), F.greatest(F.lit(0), s["stop"] - F.greatest(reached, s["start"])).cast("int")))
