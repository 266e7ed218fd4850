"""Removal of lines that many documents share, by range-partitioned line hashes."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tickwise.llm.common import lower_ascii, materialize, strip, text_of

#: A line is known by two independent 64-bit hashes; a document by its id and the hash of its text.
LINE, DOC = ["h1", "h2"], ["id", "text_hash"]
#: A line with more rows than this is handled as a very frequent one. Up to BROADCAST_LINES of those are sent to every task.
FREQUENT, BROADCAST_LINES = 20_000, 100_000


def line_hashes(documents: DataFrame, id_column: str, text_column: str, min_chars: int) -> DataFrame:
    """One small row per line that is long enough: document, position and hashes of the normalised line."""
    lines = (documents.select(F.col(id_column).alias("id"), text_of(text_column).alias("t"))
             .select("id", F.xxhash64("t").alias("text_hash"),
                     F.posexplode(F.split(lower_ascii(F.col("t")), "\n")).alias("pos", "line"))
             .withColumn("line", strip(F.col("line")))
             .filter(F.char_length("line") >= min_chars))
    return lines.select(*DOC, "pos", F.xxhash64("line").alias("h1"), F.xxhash64(F.lit(1), "line").alias("h2"))


def repeated_lines(lines: DataFrame, min_docs: int) -> DataFrame:
    """The lines to remove, as document and position: all but those in the last document that holds them.

    Hashes are range-partitioned and sorted by document (last first) and position, so that one pass over a sorted
    partition sees each line's keeper first. A line of more than FREQUENT rows would fill one task; such lines are
    counted with partial sums instead, and their keepers joined back to their rows.
    """
    hot = materialize(lines.groupBy(*LINE).count().filter(F.col("count") > FREQUENT).select(*LINE), "frequent-lines")
    sent = F.broadcast if hot.count() <= BROADCAST_LINES else (lambda side: side)
    keepers = (lines.join(sent(hot), LINE).groupBy(*LINE)
               .agg(F.count_distinct(F.struct(*DOC)).alias("n_docs"), F.max("id").alias("keeper")))
    marked = lines.join(sent(keepers), LINE, "left")
    order = Window.partitionBy(*LINE).orderBy(F.col("id").desc_nulls_last(), "text_hash", "pos")
    whole = Window.partitionBy(*LINE)
    new_doc = ~F.struct(*DOC).eqNullSafe(F.lag(F.struct(*DOC)).over(order))
    rare = (marked.filter(F.col("n_docs").isNull()).select(*LINE, *DOC, "pos").repartitionByRange(*LINE)
            .withColumns({"new_doc": new_doc, "keeper": F.first("id").over(order)})
            .withColumn("n_docs", F.sum(F.col("new_doc").cast("int")).over(whole)))
    gone = (F.col("n_docs") >= min_docs) & ~F.col("id").eqNullSafe(F.col("keeper"))
    return (marked.filter(F.col("n_docs").isNotNull() & gone).select(*DOC, "pos")
            .unionByName(rare.filter(gone).select(*DOC, "pos")))


def keep_bitmaps(gone: DataFrame) -> DataFrame:
    """Per document a map from word number to 64 keep bits; words of which all lines stay are left out."""
    masks = (gone.groupBy(*DOC, F.floor(F.col("pos") / 64).cast("int").alias("word"))
             .agg(F.bit_or(F.call_function("shiftleft", F.lit(1).cast("long"), F.col("pos") % 64)).alias("gone")))
    return masks.groupBy(*DOC).agg(
        F.map_from_entries(F.collect_list(F.struct("word", F.bitwise_not("gone")))).alias("keep"))


def line_bitmaps(documents: DataFrame, id_column: str = "doc_id", text_column: str = "text",
                 min_chars: int = 40, min_docs: int = 5) -> DataFrame:
    """Keep bitmaps of the documents that lose lines: ``id``, ``text_hash`` and ``keep``.

    Lines are compared without white space at both ends and with A-Z in lower case. A line of at least ``min_chars``
    characters that at least ``min_docs`` documents hold stays only in the document with the largest id. Rows with
    the same id and text are one document; rows that share the largest id all keep the line. A NULL id counts as
    smaller than all others. A NULL text is one empty line. An empty table gives no rows.
    """
    lines = materialize(line_hashes(documents, id_column, text_column, min_chars), "line-hashes")
    return keep_bitmaps(repeated_lines(lines, min_docs))


def drop_repeated_lines(documents: DataFrame, id_column: str = "doc_id", text_column: str = "text",
                        min_chars: int = 40, min_docs: int = 5) -> DataFrame:
    """Apply ``line_bitmaps``: one row per document with ``row`` (the input row), ``n_lines``, ``n_dropped``, ``kept_text``.

    ``kept_text`` is the remaining lines joined by line feeds, empty if none remains. The input row travels in a
    struct, so that no column name of the table can clash.
    """
    keep = line_bitmaps(documents, id_column, text_column, min_chars, min_docs)
    rows = documents.select(F.struct("*").alias("row"), F.col(id_column).alias("own_id"),
                            text_of(text_column).alias("t")).withColumn("own_hash", F.xxhash64("t"))
    joined = rows.join(keep, F.col("own_id").eqNullSafe(F.col("id")) & (F.col("own_hash") == F.col("text_hash")), "left")
    bit = lambda i: F.getbit(F.coalesce(F.try_element_at("keep", F.floor(i / 64).cast("int")), F.lit(-1).cast("long")),
                             (i % 64).cast("int"))
    kept = F.when(F.col("keep").isNotNull(), F.filter(F.split("t", "\n"), lambda _, i: bit(i) == 1))
    n_lines = F.char_length("t") - F.char_length(F.replace(F.col("t"), F.lit("\n"), F.lit(""))) + 1
    return (joined.select("row", "t", n_lines.cast("long").alias("n_lines"), kept.alias("lines"))
            .select("row", "n_lines",
                    F.coalesce(F.col("n_lines") - F.size("lines"), F.lit(0)).cast("long").alias("n_dropped"),
                    F.coalesce(F.array_join("lines", "\n"), F.col("t")).alias("kept_text")))


def without_repeated_lines(documents: DataFrame, id_column: str = "doc_id", text_column: str = "text",
                           length_column: str | None = None, **options) -> DataFrame:
    """The documents with all their columns, where those that lose lines have a new text, and its length if asked for."""
    new = {text_column: F.col("kept_text")} | ({length_column: F.char_length("kept_text")} if length_column else {})
    changed = drop_repeated_lines(documents, id_column, text_column, **options)
    return changed.select(*[
        F.when(F.col("n_dropped") > 0, new[f.name].cast(f.dataType)).otherwise(F.col("row")[f.name]).alias(f.name)
        if f.name in new else F.col("row")[f.name].alias(f.name) for f in documents.schema])
