"""The stage interchange CSV dialect, for the files between stages.

Separator ";", quote '"' with doubled inner quotes, a header of the column
names and CRLF line ends. Dates are yyyy-MM-dd and timestamps
yyyy/MM/dd HH:mm:ss.SSS. Prices use a decimal point; the derived change and
return columns use a decimal comma. One specification drives both the writer
and the reader, so what is written is what is read back.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from tickwise.schemas import CLEAN_BARS, INDICATOR_COLUMNS, RAW_BARS, SIGNAL_COLUMNS, WIDE_BARS

DATE_FORMAT = "yyyy-MM-dd"
TIMESTAMP_FORMAT = "yyyy/MM/dd HH:mm:ss.SSS"
CSV_OPTIONS = {"sep": ";", "quote": '"', "escape": '"', "header": "true", "encoding": "UTF-8",
               "ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false"}
# Text is written and read exactly: no trimming, so leading and trailing spaces survive.
EXPORT_OPTIONS = {"sep": ",", "quote": '"', "escape": '"', "header": "true", "quoteAll": "false",
                  "ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false"}

# Column -> (kind, decimal mark) for the clean stage.
CLEAN_SPEC = {
    "stock_id": ("long", None), "symbol": ("string", None), "price_date": ("date", None),
    "open_price": ("double", "."), "high_price": ("double", "."), "low_price": ("double", "."),
    "close_price": ("double", "."), "volume": ("long", None), "price_change": ("double", ","),
    "price_change_pct": ("double", ","), "daily_return": ("double", ","), "extraction_timestamp": ("timestamp", None),
}


# Raw stage: the date stays text as extracted; prices are decimals with a decimal point.
RAW_SPEC = {
    "stock_id": ("long", None), "symbol": ("string", None), "price_date": ("string", None),
    "open_price": ("decimal(15,4)", "."), "high_price": ("decimal(15,4)", "."), "low_price": ("decimal(15,4)", "."),
    "close_price": ("decimal(15,4)", "."), "volume": ("long", None), "extraction_timestamp": ("timestamp", None),
}

# Wide stage: the clean columns, then every indicator with a decimal comma and the signals as text.
WIDE_SPEC = {**CLEAN_SPEC, **{c: (("string", None) if c in SIGNAL_COLUMNS else ("double", ","))
                              for c in INDICATOR_COLUMNS}}

STAGES = {"raw": (RAW_SPEC, RAW_BARS), "clean": (CLEAN_SPEC, CLEAN_BARS), "wide": (WIDE_SPEC, WIDE_BARS)}


def _plain_number(c: Column) -> Column:
    """The shortest text that reads back as the same double, without an exponent."""
    text = c.cast("string")
    spelled = F.when(F.abs(c) < 1, c.cast("decimal(38,37)").cast("string")).otherwise(
        c.cast("decimal(38,18)").cast("string"))
    return F.when(F.contains(text, F.lit("E")), F.regexp_replace(spelled, r"\.?0+$", "")).otherwise(text)


def _to_text(c: str, kind: str, mark: str | None) -> Column:
    col = F.col(c)
    if kind == "date":
        return F.date_format(col, DATE_FORMAT)
    if kind == "timestamp":
        return F.date_format(col, TIMESTAMP_FORMAT)
    if kind == "double" or kind.startswith("decimal"):
        text = _plain_number(col) if kind == "double" else col.cast("string")
        return F.translate(text, ".", ",") if mark == "," else text
    return col.cast("string")


def _from_text(c: str, kind: str, mark: str | None) -> Column:
    col = F.col(c)
    if kind == "date":
        return F.try_to_timestamp(col, F.lit(DATE_FORMAT)).cast("date")
    if kind == "timestamp":
        return F.try_to_timestamp(col, F.lit(TIMESTAMP_FORMAT)).cast("timestamp_ntz")
    if kind == "double" or kind.startswith("decimal"):
        return (F.translate(col, ",", ".") if mark == "," else col).try_cast(kind)
    if kind == "long":
        return col.try_cast("long")
    return col


def write_stage_csv(df: DataFrame, path: str, spec: dict = CLEAN_SPEC, encoding: str = "UTF-8") -> None:
    """Overwrite the stage file(s) at ``path`` in the interchange dialect.

    ``encoding`` names the charset; a legacy single-byte charset such as
    windows-1252 needs ``spark.sql.legacy.javaCharsets`` set on the session.
    """
    text = df.select(*[_to_text(c, *spec[c]).alias(c) for c in spec])
    (text.write.mode("overwrite").options(**CSV_OPTIONS).option("encoding", encoding).option("lineSep", "\r\n")
     .csv(path))


def write_stage(df: DataFrame, path: str, stage: str, encoding: str = "UTF-8") -> None:
    """Write the named stage ("raw", "clean" or "wide") with its column specification."""
    write_stage_csv(df, path, STAGES[stage][0], encoding)


def read_stage(spark: SparkSession, path: str, stage: str, encoding: str = "UTF-8") -> DataFrame:
    """Read the named stage back with its column specification and schema."""
    spec, schema = STAGES[stage]
    return read_stage_csv(spark, path, spec, schema, encoding, line_breaks=stage == "raw")


def read_stage_csv(spark: SparkSession, path: str, spec: dict = CLEAN_SPEC,
                   schema: StructType = CLEAN_BARS, encoding: str = "UTF-8", line_breaks: bool = False) -> DataFrame:
    """Read stage file(s) as text with a declared all-string schema, then convert each column.

    Only raw text can hold ``line_breaks`` in a field; Spark reads such a file in one task and splits all others.
    """
    strings = StructType([StructField(c, StringType(), True) for c in spec])
    raw = (spark.read.schema(strings).options(**CSV_OPTIONS).option("encoding", encoding)
           .option("multiLine", line_breaks).csv(path))
    typed = raw.select(*[_from_text(c, *spec[c]).alias(c) for c in spec])
    return typed.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields])


def truncate_to_millis(c: Column) -> Column:
    return F.date_trunc("millisecond", c).cast("timestamp_ntz")


def write_export_csv(df: DataFrame, path: str, header: list[str]) -> None:
    """One comma-separated text file with the given header line.

    Fields with a comma, quote or line break are quoted with doubled inner
    quotes. The export is a dashboard table (one row per active stock), so it
    is written by a single task to give one file.
    """
    renamed = df.toDF(*header)
    renamed.coalesce(1).write.mode("overwrite").options(**EXPORT_OPTIONS).csv(path)


def read_export_csv(spark: SparkSession, path: str, columns: list[str]) -> DataFrame:
    strings = StructType([StructField(c, StringType(), True) for c in columns])
    return spark.read.schema(strings).options(**EXPORT_OPTIONS).option("multiLine", "true").csv(path)
