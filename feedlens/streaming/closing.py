"""City windows that a timer publishes, and corrections for the rows that are read later.

Two streams work one after the other:

1. ``start_first_reads`` finds the first read of every record. It hands over the
   rows read in time as one count per window and city, however busy the minute,
   and each late row as it is.
2. ``start_closing`` keeps a state per window. A timer publishes the window once,
   when the clock of the reads passes its end and a grace period. Rows that were
   read after that become corrections: at once if the window is published already.

Both go on from their checkpoints after a restart, with the published sets.
"""

from __future__ import annotations

from collections.abc import Iterator

from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StatefulProcessor
from pyspark.sql.types import StructType

from feedlens.operators.windows import read_in_time
from feedlens.sources.tables import RECORD_KEY
from feedlens.streaming import common as sc
from feedlens.streaming.stateful import start_first_per_key

MINUTE_MS = 60_000

#: A late record, and whether its city is new to the published window. Times are in microseconds.
_LATE = "topic string, kafka_partition int, kafka_offset long, record_us long, read_us long, group_city string"
_OUTPUT = f"window_us long, cities array<string>, latest_us long, n_rows long, {_LATE}, new_city boolean"

#: What the first stream hands over: counts of rows in time, without an offset, and late records.
_HANDED = f"window_us long, read_ts timestamp, {_LATE}, n_rows long"

_RESULT = Row("window_us", "cities", "latest_us", "n_rows", "topic", "kafka_partition", "kafka_offset", "record_us", "read_us",
              "group_city", "new_city")

_FIRST_READ = ("record struct<topic: string, kafka_partition: int, kafka_offset: long>, read_ts timestamp, "
               "record_ts timestamp, window_start timestamp, group_city string")


def start_first_reads(reads: DataFrame, output: str, checkpoint: str, grace_minutes: int, trigger: dict | None = None):
    """Hand over each record at its first read: counted if it was in time, else by itself.

    ``reads`` streams in order of ``read_ts``, with the record's key, ``record_ts``,
    ``window_start`` and ``group_city``.
    """
    def hand_over(first: DataFrame) -> DataFrame:
        in_time = read_in_time(grace_minutes)
        rows = first.select(F.unix_micros("window_start").alias("window_us"), "read_ts", "record.*",
                            F.unix_micros("record_ts").alias("record_us"), F.unix_micros("read_ts").alias("read_us"),
                            "group_city", in_time.alias("in_time"))
        counted = rows.where("in_time").groupBy("window_us", "group_city").agg(
            F.max("read_ts").alias("read_ts"), F.max("record_us").alias("record_us"), F.count("*").alias("n_rows"))
        return counted.unionByName(rows.where("not in_time").drop("in_time"), allowMissingColumns=True).select(
            *StructType.fromDDL(_HANDED).fieldNames())

    keyed = reads.withColumn("record", F.struct(*RECORD_KEY))
    return start_first_per_key(keyed, "record", ["read_ts"], StructType.fromDDL(_FIRST_READ), output, checkpoint, trigger, hand_over)


class WindowCloser(StatefulProcessor):
    """Publishes a window when its timer expires and corrects it afterwards.

    The state of a window goes ``keep_days`` after its publication; rows that come
    later still find no published set and count as new cities.
    """

    def __init__(self, grace_minutes: int, keep_days: int):
        self.open_ms = (1 + grace_minutes) * MINUTE_MS
        self.keep_ms = keep_days * 24 * 60 * MINUTE_MS

    def init(self, handle) -> None:
        self.handle = handle
        self.window = handle.getValueState("window", "published boolean, cities array<string>, latest_us long, n_rows long")
        self.waiting = handle.getListState("waiting", _LATE)

    def _correction(self, window_us: int, late, cities: set[str]) -> Row:
        return _RESULT(window_us, None, None, None, *late, late[-1] not in cities)

    def handleInputRows(self, key, rows, timerValues) -> Iterator[Row]:
        window_us = key[0]
        if window_us is None:  # the clock
            return
        known = self.window.get() if self.window.exists() else None
        if known is None:
            self.handle.registerTimer(window_us // 1000 + self.open_ms)
        published, cities, latest, n_rows = known or (False, [], None, 0)
        cities, late = set(cities), []
        for row in rows:
            if row.kafka_offset is None:
                cities.add(row.group_city)
                latest = row.record_us if latest is None else max(latest, row.record_us)
                n_rows += row.n_rows
            else:
                late.append((row.topic, row.kafka_partition, row.kafka_offset, row.record_us, row.read_us, row.group_city))
        if published:
            yield from (self._correction(window_us, row, cities) for row in late)
        else:
            self.window.update((False, sorted(cities), latest, n_rows))
            if late:
                self.waiting.appendList(late)

    def handleExpiredTimer(self, key, timerValues, expiredTimerInfo) -> Iterator[Row]:
        window_us = key[0]
        published, cities, latest, n_rows = self.window.get()
        if published:
            self.window.clear()
            return
        if n_rows:
            yield _RESULT(window_us, cities, latest, n_rows, *[None] * 7)
        late = list(self.waiting.get()) if self.waiting.exists() else []
        yield from (self._correction(window_us, tuple(row), set(cities)) for row in late)
        self.waiting.clear()
        self.window.update((True, cities, latest, n_rows))
        self.handle.registerTimer(window_us // 1000 + self.open_ms + self.keep_ms)

    def close(self) -> None:
        pass


def start_closing(spark: SparkSession, handed: str, ticks: DataFrame, table: str, checkpoint: str, grace_minutes: int,
                  disorder: str = "10 seconds", keep_days: int = 30, trigger: dict | None = None):
    """Publish windows and corrections from what the first stream hands over below ``handed``.

    ``ticks`` (column ``timestamp``) keeps the clock going while nothing is read.
    Reads may come up to ``disorder`` out of order. A micro-batch that the first
    stream had to repeat comes twice and is taken once.
    """
    rows = spark.readStream.schema(f"{_HANDED}, {sc.BATCH_COL} long").parquet(handed)
    timed = rows.unionByName(ticks.select(F.col("timestamp").alias("read_ts")), allowMissingColumns=True)
    once = timed.withWatermark("read_ts", disorder).dropDuplicates(
        ["read_ts", sc.BATCH_COL, "window_us", "group_city", *RECORD_KEY])
    out = once.groupBy("window_us").transformWithState(
        WindowCloser(grace_minutes, keep_days), StructType.fromDDL(_OUTPUT), "Append", "EventTime")
    writer = (out.writeStream.format("parquet").outputMode("append")
              .option("path", table).option("checkpointLocation", checkpoint))
    with sc.rocksdb_state(spark):
        return sc.start(writer, trigger)


def _time(micros: str) -> Column:
    return F.timestamp_micros(micros)


def published_windows(published: DataFrame) -> DataFrame:
    """One row per window that any row counts for, with the number of its late rows."""
    window = F.struct("cities", _time("latest_us").alias("latest_record_ts"), "n_rows")
    return published.groupBy(_time("window_us").alias("window_start")).agg(
        F.max(F.when(F.col("n_rows").isNotNull(), window)).alias("w"), F.count("kafka_offset").alias("n_late")).select(
        "window_start", F.coalesce("w.cities", F.array().cast("array<string>")).alias("cities"), "w.latest_record_ts",
        F.coalesce("w.n_rows", F.lit(0)).alias("n_rows"), "n_late")


def corrections(published: DataFrame) -> DataFrame:
    """One row per record that was read after its window's publication."""
    return published.where(F.col("kafka_offset").isNotNull()).select(
        *RECORD_KEY, _time("window_us").alias("window_start"), _time("record_us").alias("record_ts"),
        _time("read_us").alias("read_ts"), "group_city", "new_city")
