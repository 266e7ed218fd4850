"""Keep the wide indicator columns current bar by bar as raw bars arrive.

Spark keeps the state of each stock between micro-batches, in blocks of about a quarter of a year: the kept bars of the
block, and a restart point, which is where the stock's indicators stood before it. A batch reads and writes only the state
of its own stocks, and of those only the blocks that it needs:

- a bar after all others continues from the last block;
- a late bar goes to a side output. If it changes the kept bars (an earlier extraction, or a day not seen yet), the stock
  is replayed from the restart point of the bar's block on. Else, as with plain re-extractions, nothing more happens.

Each batch writes its rows to a folder of its own, which a replayed batch writes again, so restarts from the checkpoint
neither lose nor double count bars. The result is, per stock and day, the row of the latest batch that has it. Batches are
merged into larger and larger folders as they pile up, so that few are read however long the stream has run.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming.stateful_processor import StatefulProcessor, StatefulProcessorHandle
from pyspark.sql.types import (DoubleType, IntegerType, LongType, StringType, StructField, StructType,
                               TimestampNTZType)

from tickwise.functions.validation import parsed_date
from tickwise.operators import clean
from tickwise.operators.kernels import STREAM_COLUMNS, StockState
from tickwise.schemas import RAW_BARS
from tickwise.sources import store
from tickwise.streaming.common import read_stream, run_to_end

OUTPUT_COLUMNS = ["stock_id", "price_date", "close_price"] + STREAM_COLUMNS
#: The order in which bars of one day compete: the smallest is kept. Prices are in ten-thousandths; a missing volume is least.
RANKED = ["day", "extracted", "close_price", "open_price", "high_price", "low_price", "volume"]
BAR = np.dtype([(name, "<i8") for name in RANKED])
MISSING = np.iinfo(np.int64).min
#: Days in a block, and batches that are merged into one.
BLOCK_DAYS, FAN_IN = 91, 16
STORE = {"spark.sql.streaming.stateStore.providerClass":
         "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"}
PRICES = ["open_price", "high_price", "low_price", "close_price", "previous_close"]
STEP_SCHEMA = StructType(
    [StructField("kind", StringType()), StructField("stock_id", LongType()), StructField("day", IntegerType()),
     StructField("volume", LongType()), StructField("extraction_timestamp", TimestampNTZType())]
    + [StructField(c, DoubleType()) for c in PRICES + STREAM_COLUMNS])


def best_bars(bars: np.ndarray) -> np.ndarray:
    """One bar per day, in order of days: the first by ``RANKED``."""
    bars = bars[np.lexsort([bars[c] for c in reversed(RANKED)])]
    return bars[np.r_[True, bars["day"][1:] != bars["day"][:-1]]] if len(bars) else bars


class IndicatorProcessor(StatefulProcessor):
    """Applies one stock's bars of a batch to its state and gives its new indicator rows and its late bars."""

    def init(self, handle: StatefulProcessorHandle) -> None:
        self.blocks = handle.getMapState("blocks", "block int", "bars binary, before binary")
        self.known = handle.getValueState("known_blocks", "numbers binary, last_day long")

    def close(self) -> None:
        pass

    def handleInputRows(self, key, rows: Iterator[pd.DataFrame], timerValues) -> Iterator[pd.DataFrame]:
        new = best_bars(np.concatenate([self._packed(batch) for batch in rows]))
        known, last_day = self.known.get() if self.known.exists() else (b"", MISSING)
        stored = set(np.frombuffer(bytes(known), np.int32).tolist())
        if (late := new[new["day"] <= last_day]).size:
            nothing = np.full(len(late), np.nan)
            yield self._rows(key[0], "late", late, nothing, [nothing] * len(STREAM_COLUMNS))

        held, first_day = self._changed_blocks(new, stored)
        if not held:
            return
        numbers, first = sorted(stored | set(held)), min(held)
        if first not in stored:  # its restart point is found by going on from the block before
            first = max((n for n in numbers if n < first), default=first)
        state, changed = None, []
        for number in (n for n in numbers if n >= first):
            bars, before = self._block(number) if number in stored else (None, None)
            bars = held.get(number, bars)
            state = StockState(before) if state is None else state
            point, previous = state.to_bytes(), state.recurrences.close
            closes = bars["close_price"] / 1e4
            values, told = state.extend(closes), bars["day"] >= first_day
            if number in held or point != before:
                self.blocks.updateValue((number,), (bars.tobytes(), point))
            changed.append((bars[told], np.r_[np.nan if previous is None else previous, closes[:-1]][told], values[:, told]))
        bars_told, previous_told, values_told = zip(*changed)  # one frame per stock: each has a high cost of its own
        yield self._rows(key[0], "row", np.concatenate(bars_told), np.concatenate(previous_told), np.concatenate(values_told, axis=1))
        self.known.update((np.array(numbers, np.int32).tobytes(), int(bars["day"][-1])))

    def _changed_blocks(self, new: np.ndarray, stored: set[int]) -> tuple[dict[int, np.ndarray], int]:
        """The bars of each block that the new ones change, and the first day on which anything changes."""
        changed, days = {}, []
        for number in np.unique(new["day"] // BLOCK_DAYS).tolist():
            held = self._block(number)[0] if number in stored else np.empty(0, BAR)
            both = best_bars(np.concatenate([held, new[new["day"] // BLOCK_DAYS == number]]))
            if fresh := set(both.tolist()) - set(held.tolist()):
                changed[number] = both
                days.append(min(fresh)[0])
        return changed, min(days, default=0)

    def _block(self, number: int) -> tuple[np.ndarray, bytes]:
        """A stored block's bars and restart point."""
        bars, before = self.blocks.getValue((number,))
        return np.frombuffer(bytes(bars), BAR), bytes(before)

    @staticmethod
    def _packed(batch: pd.DataFrame) -> np.ndarray:
        bars = np.empty(len(batch), BAR)
        for name in RANKED:
            bars[name] = batch[name].astype("datetime64[us]") if name == "extracted" else batch[name]
        return bars

    @staticmethod
    def _rows(stock_id: int, kind: str, bars: np.ndarray, previous: np.ndarray, values: np.ndarray) -> pd.DataFrame:
        columns = {"kind": kind, "stock_id": stock_id, "day": bars["day"].astype(np.int32),
                   "volume": pd.arrays.IntegerArray(bars["volume"].copy(), bars["volume"] == MISSING),
                   "extraction_timestamp": bars["extracted"].astype("datetime64[us]"),
                   **{c: bars[c] / 1e4 for c in PRICES[:4]}, "previous_close": previous, **dict(zip(STREAM_COLUMNS, values))}
        return pd.DataFrame(columns, columns=STEP_SCHEMA.names)


def indicator_steps(raw: DataFrame) -> DataFrame:
    """From a stream of raw bars: new indicator rows, late bars and rejected bars, told apart by ``kind``."""
    validated = clean.with_validation(raw)
    scaled = lambda c: (F.col(c) * 10_000).cast("long").alias(c)
    bars = clean.valid_rows(validated).select(
        "stock_id", F.unix_date(parsed_date("price_date")).cast("long").alias("day"), F.col("extraction_timestamp").alias("extracted"),
        *[scaled(c) for c in PRICES[:4]], F.coalesce("volume", F.lit(MISSING)).alias("volume"))
    steps = bars.groupBy("stock_id").transformWithStateInPandas(IndicatorProcessor(), STEP_SCHEMA, "Append", "None")
    rejected = clean.rejected_rows(validated).select(
        F.lit("rejected").alias("kind"), "stock_id", "symbol", F.col("price_date").alias("date_text"),
        F.col("close_price").cast("double").alias("close_price"), "validation_message")
    return steps.unionByName(rejected, allowMissingColumns=True)


def _merged_path(out_dir: str, level: int, first: int) -> str:
    return f"{out_dir}/merged/level={level}/batch={first:012d}"


def row_folders(spark: SparkSession, out_dir: str, first: int, stop: int) -> list[str]:
    """The fewest folders that hold the rows of the batches from ``first`` up to ``stop``."""
    folders = []
    while first < stop:
        level = 0
        while first % FAN_IN ** (level + 1) == 0 and first + FAN_IN ** (level + 1) <= stop:
            level += 1
        while level and not store.exists(spark, f"{_merged_path(out_dir, level, first)}/{store.COMMITTED}"):
            level -= 1
        folders.append(_merged_path(out_dir, level, first) if level else f"{store.batch_path(f'{out_dir}/steps', first)}/kind=row")
        first += FAN_IN ** level
    return [f for f in folders if store.exists(spark, f)]


def _rows_of(spark: SparkSession, folders: list[str]) -> DataFrame:
    schema = StructType([f for f in STEP_SCHEMA.fields if f.name != "kind"] + [StructField("batch_id", LongType())])
    return spark.read.schema(schema).parquet(*folders) if folders else spark.createDataFrame([], schema)


def _latest(rows: DataFrame) -> DataFrame:
    """Per stock and day the row of the latest batch."""
    others = [c for c in rows.columns if c not in ("stock_id", "day")]  # with the batch, for later merges
    return rows.groupBy("stock_id", "day").agg(F.max_by(F.struct(*others), "batch_id").alias("r")).select("stock_id", "day", "r.*")


def _merge_batches(spark: SparkSession, out_dir: str, batch_id: int) -> None:
    """Merge the last FAN_IN folders of each level that this batch completes; the old ones are no longer read."""
    level = 1
    while (batch_id + 1) % FAN_IN ** level == 0:
        first = batch_id + 1 - FAN_IN ** level
        (_latest(_rows_of(spark, row_folders(spark, out_dir, first, batch_id + 1))).write.option("mapreduce.fileoutputcommitter.marksuccessfuljobs", "true")
         .mode("overwrite").parquet(_merged_path(out_dir, level, first)))
        level += 1


def indicator_batch_handler(out_dir: str, on_batch=None):
    def handle(steps: DataFrame, batch_id: int) -> None:
        spark = steps.sparkSession
        # One write for all kinds: a second action would apply the bars to the state again.
        (steps.withColumn("batch_id", F.lit(batch_id).cast("long")).write.mode("overwrite").partitionBy("kind")
         .parquet(store.batch_path(f"{out_dir}/steps", batch_id)))
        _merge_batches(spark, out_dir, batch_id)
        if on_batch is not None:
            on_batch(spark, batch_id)
    return handle


def indicator_stream(spark: SparkSession, raw_path: str, out_dir: str, files_per_trigger: int | None = 1,
                     on_batch=None) -> None:
    """Run the indicator stream over everything present in ``raw_path``; restartable from ``out_dir``."""
    steps = indicator_steps(read_stream(spark, raw_path, RAW_BARS, files_per_trigger))
    run_to_end(steps, indicator_batch_handler(out_dir, on_batch), f"{out_dir}/_checkpoint", settings=STORE)


def _with_date(rows: DataFrame) -> DataFrame:
    return rows.select("stock_id", F.date_from_unix_date("day").alias("price_date"), *[
        c for c in rows.columns if c not in ("stock_id", "day", "batch_id")])


def current_indicators(spark: SparkSession, out_dir: str) -> DataFrame:
    """The applied bars of all stocks with their indicators."""
    batches = store.batch_ids(spark, f"{out_dir}/steps")
    return _with_date(_latest(_rows_of(spark, row_folders(spark, out_dir, 0, batches[-1] + 1 if batches else 0))))


def batch_rows(spark: SparkSession, out_dir: str, batch_id: int) -> DataFrame:
    """The bars whose indicators a batch wrote; for each of its stocks they run to the newest bar."""
    folder = f"{store.batch_path(f'{out_dir}/steps', batch_id)}/kind=row"
    return _with_date(_rows_of(spark, [folder] if store.exists(spark, folder) else []))


def late_bars(spark: SparkSession, out_dir: str) -> DataFrame:
    """Bars that arrived at or before their stock's newest applied day, as often as they did in different batches."""
    steps = spark.read.schema(STEP_SCHEMA).option("basePath", f"{out_dir}/steps").parquet(f"{out_dir}/steps/batch=*")
    return _with_date(steps.filter("kind = 'late'")).select(
        "stock_id", "price_date", *PRICES[:4], "volume", "extraction_timestamp")
