"""Sending daily-series requests to the quote service.

Requests are spread over ``concurrency`` partitions, which caps how many
calls run at once against the service; each task sends its requests one by
one through a transport. The access key is appended only when a request is
sent and never stored.

``fetch_missing`` keeps a ledger of all replies. It lands them as they come, sends only requests that have none yet, and
tries those again that the service put off.
"""

from __future__ import annotations

import time
import uuid

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, LongType, StringType, StructField, StructType

from tickwise.sources import store


def http_transport(url: str, timeout_s: float = 30.0):
    """GET ``url``; returns (body or None, status code or None)."""
    import urllib.error
    import urllib.request

    try:
        with urllib.request.urlopen(url, timeout=timeout_s) as reply:
            return reply.read().decode("utf-8", errors="replace"), reply.status
    except urllib.error.HTTPError as err:
        return err.read().decode("utf-8", errors="replace"), err.code
    except (urllib.error.URLError, TimeoutError, OSError):
        return None, None


REPLY_FIELDS = [StructField("json_response", StringType(), True), StructField("http_status_code", IntegerType(), True),
                StructField("response_time_ms", LongType(), True)]


#: What tells one request from another; a request that is sent again has the same.
REQUEST = ["stock_id", "request_url", "extraction_timestamp"]


def fetch_quotes(requests: DataFrame, transport=None, api_key: str | None = None,
                 concurrency: int = 4, per_second: float | None = None) -> DataFrame:
    """One reply per request: the request's columns plus body, status code and latency in milliseconds.

    At most ``per_second`` requests start in a second: each of the ``concurrency`` tasks keeps its part of that pace. The
    result sends its requests whenever it is evaluated, so write it once, or use ``fetch_missing``.
    """
    send = transport or http_transport
    pause = concurrency / per_second if per_second else 0.0
    out_schema = StructType(requests.schema.fields + REPLY_FIELDS)

    def run(batches):
        started = -pause
        for pdf in batches:
            bodies, codes, times = [], [], []
            for url in pdf["request_url"]:
                time.sleep(max(0.0, started + pause - time.monotonic()))
                started = time.monotonic()
                body, status = send(url + ("&apikey=" + api_key if api_key else ""))
                times.append(None if body is None and status is None else int((time.monotonic() - started) * 1000))
                bodies.append(body)
                codes.append(status)
            pdf = pdf.copy()
            pdf["json_response"] = bodies
            pdf["http_status_code"] = codes
            pdf["response_time_ms"] = times
            yield pdf

    return requests.repartition(concurrency).mapInPandas(run, out_schema)


def answered() -> Column:
    """Whether a reply settles its request. Time-outs, server errors and notes about too many calls do not."""
    put_off = F.coalesce(F.col("json_response").rlike(r'^\s*\{\s*"Note"\s*:'), F.lit(False))
    status = F.col("http_status_code")
    return F.coalesce((status < 500) & (status != 429), F.lit(False)) & ~put_off


def fetch_missing(requests: DataFrame, ledger_dir: str, transport=None, api_key: str | None = None, concurrency: int = 4,
                  per_second: float | None = None, attempts: int = 3, round_size: int = 1000, wait_s: float = 0.0) -> DataFrame:
    """Send the requests that no reply in the ledger settles, and return the reply of every request.

    Requests go out in rounds of ``round_size``, and each round's replies are in the ledger before the next one starts: a run
    that stops loses one round at most, and its rerun sends only what is missing. A request that the service put off is sent
    again in a later round, up to ``attempts`` times a run, after ``wait_s`` seconds. The result has the settling reply of
    each request, the first if there are several, or else the last one tried.
    """
    spark, run = requests.sparkSession, uuid.uuid4().hex
    schema = StructType([*requests.schema.fields, *REPLY_FIELDS, StructField("run", StringType()), StructField("round", LongType())])
    empty = spark.createDataFrame([], schema)
    number = 0
    while True:
        ledger = spark.read.schema(schema).parquet(ledger_dir) if store.exists(spark, ledger_dir) else empty
        tried = ledger.groupBy(*REQUEST).agg(F.max(answered()).alias("settled"), F.count_if(F.col("run") == run).alias("tries"))
        tries = F.coalesce("tries", F.lit(0))
        left = requests.join(tried, REQUEST, "left").filter(~F.coalesce("settled", F.lit(False)) & (tries < attempts))
        batch = left.orderBy(tries, *REQUEST).limit(round_size).select(*requests.columns, tries.alias("tries")).collect()
        if not batch:
            break
        if batch[0].tries:  # nothing is left but what was put off
            time.sleep(wait_s)
        due = spark.createDataFrame([r[:-1] for r in batch], requests.schema)
        store.append(fetch_quotes(due, transport, api_key, concurrency, per_second).select(
            "*", F.lit(run).alias("run"), F.lit(number).cast("long").alias("round")), ledger_dir)
        number += 1
    reply = F.struct(*[f.name for f in REPLY_FIELDS])
    order = F.struct((~answered()).alias("open"), F.when(answered(), F.col("round")).otherwise(-F.col("round")).alias("at"))
    best = ledger.groupBy(*REQUEST).agg(F.min_by(reply, order).alias("reply"))
    return requests.join(best, REQUEST).select(*requests.columns, "reply.*")


def as_payloads(replies: DataFrame) -> DataFrame:
    """Fetched replies in the landed reply table's shape, with an id from the stock and extraction time."""
    return replies.select(F.xxhash64("stock_id", "extraction_timestamp").alias("payload_id"), "stock_id", "symbol",
                          "extraction_timestamp", "json_response", F.col("http_status_code").cast("int"),
                          "response_time_ms")
