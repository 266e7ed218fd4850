"""Text columns and table helpers shared by the corpus operators."""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickwise.session import new_run_dir

#: The white space that separates words: space, tab, line feed, vertical tab, form feed, carriage return.
SPACES = " \t\n\x0b\f\r"
SPACE = r"[\x20\x09-\x0D]"


def materialize(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to the session's shared folder and read it back.

    Later steps then start from files that every executor sees: the work before is not repeated, and a lost
    executor costs only its own tasks. These tables are read once or twice, so they are stored small: lists of numbers
    take a fifth less room with zstd than with the default codec.
    """
    path = new_run_dir(df.sparkSession, name)
    df.write.option("compression", "zstd").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def text_of(column: str = "text") -> Column:
    """The text, where NULL counts as empty."""
    return F.coalesce(F.col(column), F.lit(""))


def lower_ascii(text: Column) -> Column:
    """A-Z in lower case, all other letters as they are."""
    plain = F.octet_length(text) == F.char_length(text)
    return (F.when(plain, F.lower(text))
            .otherwise(F.translate(text, string.ascii_uppercase, string.ascii_lowercase)))


def strip(text: Column) -> Column:
    """The text without white space at both ends."""
    return F.trim(text, F.lit(SPACES))


def words(text: Column) -> Column:
    """The runs of other characters between white space, in order; none for an empty text."""
    bare = strip(text)
    return F.when(bare == "", F.array().cast("array<string>")).otherwise(F.split(bare, SPACE + "+"))


def let(value: Column, body) -> Column:
    """``body(value)`` with the value computed once per row, for use inside one expression."""
    return F.element_at(F.transform(F.array(value), body), 1)


def total(numbers: Column) -> Column:
    return F.aggregate(numbers, F.lit(0).cast("long"), lambda s, x: s + x)


def starts(lengths: Column, chunk: int = 256) -> Column:
    """Where each part starts when parts of these lengths follow one another.

    Sums run in chunks, so that an array of n entries costs about ``chunk`` times n steps, not n squared.
    """
    def running(a: Column) -> Column:
        sums = F.aggregate(a, F.array(F.lit(0).cast("long")),
                           lambda s, x: F.concat(s, F.array(F.element_at(s, -1) + x)))
        return F.slice(sums, F.lit(1), F.size(a))

    def chunked(a: Column) -> Column:
        parts = F.transform(F.sequence(F.lit(0), F.floor((F.size(a) - 1) / chunk).cast("int")),
                            lambda i: F.slice(a, i * chunk + 1, F.lit(chunk)))
        return let(parts, lambda p: let(running(F.transform(p, total)), lambda base: F.flatten(
            F.transform(p, lambda part, i: F.transform(running(part), lambda x: x + F.get(base, i))))))

    return let(lengths.cast("array<long>"), lambda a: F.when(F.size(a) <= chunk, running(a)).otherwise(chunked(a)))
