"""Personal data, and the terms that give it away: sanitisation by information content.

E-mail addresses, IP addresses, card and phone numbers are protected entities. A term in the same text discloses an
entity as far as seeing the term tells of the entity: their pointwise mutual information over the corpus, as a part of
the entity's own information content. The more often a term occurs, and only with the entity, the more it discloses.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickwise.llm.common import let, lower_ascii, materialize, text_of
from tickwise.llm.spans import blanked, find_spans, in_order, no_spans, replaced

#: The look-behinds let a match begin only where a run of its characters begins, or where the last match ended: the
#: same matches, found in time that grows with the text alone.
EMAIL = (r"(?:(?<![A-Za-z0-9._%+-])|\G)[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++")
IP = r"(?=[0-9])(?:(?<![0-9])|\G)[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++"
CARD = r"[0-9]++(?:[\x20-][0-9]++)*+"
PHONE = r"\+[0-9][\x20().0-9-]+[0-9]"
IP_PARTS = r"^(?:0*(?:25[0-5]|2[0-4][0-9]|1?[0-9]?[0-9])(?:\.|$)){4}$"
TERM = r"[\p{L}\p{N}]{3,}+"
BASE_KINDS = ("email", "ip", "card", "phone")
DOC = ["id", "text_hash"]
#: Numbers that mark which texts occur again, and buckets of the terms that disclose something in a text.
MARKS, LOOKUP = 1 << 17, 256


def _digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def passes_luhn(digits: Column) -> Column:
    """Whether a string of digits has a right check digit."""
    def part(digit: Column, i: Column) -> Column:
        n = digit.cast("int") * (i % 2 + 1)
        return n - F.when(n > 9, 9).otherwise(0)
    return F.aggregate(F.transform(F.split(F.reverse(digits), ""), part), F.lit(0), lambda s, x: s + x) % 10 == 0


def _is_card(value: Column) -> Column:
    return let(_digits(value), lambda d: F.when(F.char_length(d).between(14, 19), passes_luhn(d)).otherwise(False))


def protected_spans(text: Column) -> Column:
    """The protected entities of a text as spans."""
    email = F.when(F.contains(text, F.lit("@")), find_spans(text, "email", 0, EMAIL)).otherwise(no_spans())
    phone = F.when(F.contains(text, F.lit("+")), find_spans(
        text, "phone", 3, PHONE, lambda v: F.char_length(_digits(v)).between(10, 15))).otherwise(no_spans())
    return in_order(email, find_spans(text, "ip", 1, IP, lambda v: F.rlike(v, F.lit(IP_PARTS))),
                    find_spans(text, "card", 2, CARD, _is_card), phone)


def _bucket(term: Column) -> Column:
    return F.pmod(F.xxhash64(term), F.lit(LOOKUP)).cast("int")


def disclosed(term: Column) -> Column:
    """How much a term discloses by the column ``disclosure``, which holds terms by bucket; NULL if it isn't there."""
    own = lower_ascii(term)
    return F.try_element_at(F.try_element_at("disclosure", _bucket(own)), own)


def distinct_texts(texts: DataFrame) -> DataFrame:
    """One row of ``texts`` per ``text_hash``; only rows whose text may occur again are shuffled.

    Texts that occur again mark a bit by their hash, in MARKS numbers of 64 bits. A row without a mark is the only one.
    """
    place, bit = F.pmod("text_hash", F.lit(MARKS)), F.pmod(F.floor(F.col("text_hash") / MARKS), F.lit(64)).cast("int")
    again = texts.groupBy("text_hash").count().filter("count > 1")
    marks = again.groupBy(place.alias("place")).agg(
        F.bit_or(F.call_function("shiftleft", F.lit(1).cast("long"), bit)).alias("marks"))
    marked = texts.join(F.broadcast(marks), place == F.col("place"), "left").withColumn(
        "again", F.coalesce(F.getbit("marks", bit) == 1, F.lit(False))).select(*texts.columns, "again")
    return marked.filter(~F.col("again")).union(marked.filter("again").dropDuplicates(["text_hash"])).drop("again")


def disclosing_terms(texts: DataFrame, prior: float, threshold: float) -> DataFrame:
    """The terms of each text that disclose an entity in it: ``text_hash`` and ``disclosure`` by bucket and term.

    ``texts`` has ``text_hash``, ``entities`` and ``words``. All counts are of distinct texts, so that copies of one text
    prove nothing. How likely the entity is given the term is smoothed: ``prior`` more texts with the term are taken to
    hold the entity as often as any text does. A pair seen once thus counts, but for less than one seen often.
    ``disclosure`` is at least ``threshold``. Entities that the same texts hold have the same figures for every term, so one
    stands for all: a log with thousands of addresses is not paired with them one by one.
    """
    n_texts = float(texts.select("text_hash").distinct().count())
    n_term = distinct_texts(texts.select("text_hash", "words")).select(F.explode("words").alias("term")).groupBy("term").agg(
        F.count("*").alias("n_term"))
    holding = texts.filter(F.size("entities") > 0).dropDuplicates(["text_hash"])
    names = F.array_distinct(F.transform("entities", lambda s: F.concat_ws(":", s["kind"], lower_ascii(s["value"]))))
    every = holding.select("text_hash", F.explode(names).alias("entity"))
    in_texts = ["n_entity", "texts", "same_texts"]
    entities = every.groupBy("entity").agg(F.count("*").alias("n_entity"), F.bit_xor(F.xxhash64("text_hash")).alias("texts"),
                                           F.bit_xor(F.xxhash64(F.lit(1), "text_hash")).alias("same_texts"))
    share = F.col("n_entity") / n_texts
    # Even a term whose every text holds the entity tells too little of it if it is in more texts than this.
    most = (F.col("n_entity") + prior * share) / F.pow(share, 1 - threshold) - prior
    alike = entities.groupBy(*in_texts).agg(F.min("entity").alias("entity"))
    held = every.join(alike, "entity").select("text_hash", "entity", "n_entity", (most + 1e-6).alias("most"))
    words = holding.select("text_hash", F.explode("words").alias("term")).join(n_term, "term")
    pairs = materialize(held.join(words, "text_hash").filter(F.col("n_term") <= F.col("most")).select(
        "text_hash", "entity", "term", "n_entity", "n_term"), "entity-terms")
    told = F.try_divide(F.log2((F.col("together") + prior * share) / (F.col("n_term") + prior) / share), -F.log2(share))
    found = (pairs.groupBy("entity", "term", "n_entity", "n_term").agg(F.count("*").alias("together"))
             .select("entity", "term", told.alias("disclosure")).filter(F.col("disclosure") >= threshold))
    return (pairs.join(found, ["entity", "term"]).groupBy("text_hash", "term").agg(F.max("disclosure").alias("disclosure"))
            .groupBy("text_hash", _bucket(F.col("term")).alias("bucket"))
            .agg(F.map_from_entries(F.collect_list(F.struct("term", "disclosure"))).alias("terms"))
            .groupBy("text_hash").agg(F.map_from_entries(F.collect_list(F.struct("bucket", "terms"))).alias("disclosure")))


def find_personal_data(documents: DataFrame, id_column: str = "doc_id", text_column: str = "text",
                       prior: float = 1.0, threshold: float = 0.75) -> DataFrame:
    """``id``, ``text_hash``, ``spans`` and ``disclosure`` (by term in lower case) per document, one row per input row.

    Spans are the protected entities and, as kind ``term``, every occurrence in the document of the terms that disclose
    ``threshold`` or more of one of them. NULL is an empty text. Rows with the same id and text get the same spans; a
    NULL id is an id like others. An empty table gives no rows. Other columns are not read.
    """
    found = documents.select(F.col(id_column).alias("id"), text_of(text_column).alias("t")).select(
        "id", "t", F.xxhash64("t").alias("text_hash"), protected_spans(F.col("t")).alias("entities"))
    rest = found.select("id", "text_hash", "entities", blanked(F.col("t"), F.col("entities")).alias("rest"))
    texts = materialize(rest.select(
        "id", "text_hash", "entities",
        F.when(F.size("entities") > 0, find_spans(F.col("rest"), "term", 4, TERM)).otherwise(no_spans()).alias("terms"),
        F.array_distinct(F.regexp_extract_all(lower_ascii(F.col("rest")), F.lit(TERM), F.lit(0))).alias("words")),
        "texts-with-entities")
    told = disclosing_terms(texts.select("text_hash", "entities", "words"), prior, threshold)
    marked = F.filter("terms", lambda s: disclosed(s["value"]).isNotNull())
    holding = texts.filter(F.size("entities") > 0).join(told, "text_hash", "left").select(
        "id", "text_hash", in_order("entities", F.coalesce(marked, no_spans())).alias("spans"), "disclosure")
    return holding.union(texts.filter(F.size("entities") == 0).select(
        "id", "text_hash", F.col("entities").alias("spans"), F.lit(None).cast("map<int,map<string,double>>").alias("disclosure")))


def sanitise(documents: DataFrame, id_column: str = "doc_id", text_column: str = "text", remove_at: float = 0.9,
             **options) -> DataFrame:
    """Each input row as ``row`` and its ``clean_text``: entities become their kind in brackets.

    Terms that disclose ``remove_at`` or more are removed; the others found are generalised to ``[NUMBER]`` or ``[WORD]``.
    """
    found = find_personal_data(documents, id_column, text_column, **options).dropDuplicates(DOC)
    rows = documents.select(F.struct("*").alias("row"), F.col(id_column).alias("own_id"),
                            text_of(text_column).alias("t")).withColumn("own_hash", F.xxhash64("t"))

    def instead(s: Column) -> Column:
        general = F.when(F.rlike(s["value"], F.lit("^[0-9]+$")), "[NUMBER]").otherwise("[WORD]")
        term = F.when(disclosed(s["value"]) >= remove_at, "").otherwise(general)
        return F.when(s["kind"] == "term", term).otherwise(F.concat(F.lit("["), F.upper(s["kind"]), F.lit("]")))

    return rows.join(found, F.col("own_id").eqNullSafe(F.col("id")) & (F.col("own_hash") == F.col("text_hash"))).select(
        "row", replaced(F.col("t"), F.col("spans"), instead).alias("clean_text"))
