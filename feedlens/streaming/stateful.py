"""Stateful feed streams: landing, replay removal, first sightings, running counts.

Built-in state (dropDuplicates, streaming aggregation, watermarked windows)
lives in the query's checkpoint; results handed over by ``foreachBatch`` go to
one folder per batch id, so a repeated batch replaces its own rows.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from feedlens.functions.timefmt import calendar_label
from feedlens.operators.parse import parse_feed
from feedlens.operators.windows import counting_rows
from feedlens.sources.tables import RECORD_KEY
from feedlens.streaming import common as sc

ENVELOPE = ["topic", "kafka_partition", "kafka_offset", "record_ts", "arrival_ts", "msg_key",
            "value"]


def envelope_scan(stream: DataFrame, topics: list[str] | None = None) -> DataFrame:
    """The envelope as stored, optionally only some topics; offset gaps are no error."""
    cols = [c for c in ENVELOPE if c != "msg_key"]
    out = stream.select(*cols)
    return out if not topics else out.where(F.col("topic").isin(topics))


def start_landing(stream: DataFrame, table: str, checkpoint: str, trigger: dict | None = None):
    """Land the feed into a table partitioned by arrival date and hour.

    The file sink commits each micro-batch's files atomically in its log, so a
    restart neither loses nor repeats rows.
    """
    rows = stream.select(*ENVELOPE, F.to_date("arrival_ts").alias("arrival_date"),
                         F.hour("arrival_ts").alias("arrival_hour"))
    writer = (rows.writeStream.format("parquet").outputMode("append")
              .partitionBy("arrival_date", "arrival_hour")
              .option("path", table).option("checkpointLocation", checkpoint))
    return sc.start(writer, trigger)


def start_replay_dedup(stream: DataFrame, table: str, checkpoint: str,
                       keep_for: str | None = None, trigger: dict | None = None):
    """Write each broker record once, dropping later copies of its key.

    With ``keep_for`` (a delay such as "6 hours") the seen keys expire that
    long after their arrival; without it they are kept for good, so copies
    arriving at any later time are still dropped.
    """
    rows = stream.select(*ENVELOPE)
    if keep_for:
        rows = rows.withWatermark("arrival_ts", keep_for).dropDuplicatesWithinWatermark(RECORD_KEY)
    else:
        rows = rows.dropDuplicates(RECORD_KEY)
    writer = (rows.writeStream.format("parquet").outputMode("append")
              .option("path", table).option("checkpointLocation", checkpoint))
    return sc.start(writer, trigger)


def start_first_per_key(rows: DataFrame, key: str, order: list[str], out_schema: StructType,
                        output: str, checkpoint: str, trigger: dict | None = None,
                        shape: Callable[[DataFrame], DataFrame] | None = None):
    """Emit, once per key, the row least by ``order`` (input in arrival order).

    ``shape`` can change the rows of a micro-batch before they are written.

    The state store keeps, for each key, its least row stamped with the time of
    its micro-batch, and the latest stamp. A key is new exactly in the batch in
    which both stamps are equal; that batch emits it, to its own folder.
    """
    columns = [c for c in out_schema.fieldNames() if c != key]
    rest = [c for c in columns if c not in order]
    stamped = rows.withColumn("stamp", F.current_timestamp())
    state = stamped.groupBy(key).agg(F.min(F.struct("stamp", *order, *rest)).alias("first"),
                                     F.max("stamp").alias("last"))

    def emit(changed: DataFrame, batch_id: int) -> None:
        new = changed.where(F.col("first.stamp") == F.col("last"))
        rows = new.select(key, *[f"first.{c}" for c in columns]).select(*out_schema.fieldNames())
        sc.write_batch(shape(rows) if shape else rows, output, batch_id)

    writer = (state.writeStream.outputMode("update").option("checkpointLocation", checkpoint)
              .foreachBatch(emit))
    return sc.start(writer, trigger)


def topic_name_counts(stream: DataFrame) -> DataFrame:
    """Running rows and latest arrival per topic name (a streaming aggregation)."""
    docs = parse_feed(stream).where(F.col("has_document") & F.col("topic_names").isNotNull())
    names = docs.select(F.explode(F.array_distinct("topic_names")).alias("topic_name"),
                        "arrival_ts").where(F.col("topic_name").isNotNull())
    return names.groupBy("topic_name").agg(F.count(F.lit(1)).alias("n_rows"),
                                           F.max("arrival_ts").alias("last_arrival_ts"))


def start_keyed_table(aggregated: DataFrame, key: str, output: str, checkpoint: str,
                      trigger: dict | None = None):
    """Keep a keyed result table current from a streaming aggregation.

    Spark's state store holds the aggregates; in update mode each micro-batch
    hands over the keys it changed, which replace their rows in a new snapshot
    written under the batch id. The result is the same for any micro-batch
    split and any arrival order.
    """
    def handle(changed: DataFrame, batch_id: int) -> None:
        prev = sc.previous_batch(changed.sparkSession, output, batch_id, changed.schema)
        snap = prev.join(changed.select(key), key, "left_anti").unionByName(changed)
        sc.write_batch(snap, output, batch_id)

    writer = (aggregated.writeStream.outputMode("update")
              .option("checkpointLocation", checkpoint).foreachBatch(handle))
    return sc.start(writer, trigger)


def latest_snapshot(spark: SparkSession, output: str, schema: StructType) -> DataFrame:
    snaps = sc.read_batches_with_id(spark, output, schema)
    last = snaps.select(F.max(sc.BATCH_COL)).scalar()
    return snaps.where(F.col(sc.BATCH_COL) == last).drop(sc.BATCH_COL)


def _windows_once(rows: DataFrame, label_col: str) -> DataFrame:
    """City windows of rows (``at`` with a watermark, ``group_city``, ``record_ts``), each when it closes.

    Two chained streaming aggregations: rows are first reduced to distinct
    (window, city) pairs, then gathered per window, so a busy minute is spread
    over state partitions by city before its set is built.
    """
    pairs = rows.groupBy(F.window("at", "1 minute").alias("w"), "group_city").agg(
        F.max("record_ts").alias("latest"))
    windows = (pairs.groupBy(F.window(F.window_time("w"), "1 minute").alias("w"))
               .agg(F.array_sort(F.collect_set("group_city")).alias("cities"),
                    F.max("latest").alias("latest_record_ts"))
               .select(F.col("w.start").alias("window_start"), "cities", "latest_record_ts"))
    return windows.select("window_start", *calendar_label(F.col(label_col)), "cities", "latest_record_ts")


def start_arrival_city_windows(stream: DataFrame, table: str, checkpoint: str, trigger: dict | None = None):
    """Arrival-minute city windows, each published once when its minute ends by the stream's clock.

    Every row moves the clock, also one without a document. With rows from a
    clock in the stream (``with_clock``), windows close while the feed is quiet.
    """
    rows = counting_rows(parse_feed(stream.withWatermark("arrival_ts", "0 seconds"))).select(
        F.col("arrival_ts").alias("at"), "group_city", "record_ts")
    writer = (_windows_once(rows, "latest_record_ts").writeStream.format("parquet").outputMode("append")
              .option("path", table).option("checkpointLocation", checkpoint))
    return sc.start(writer, trigger)


def start_watermarked_city_windows(stream: DataFrame, table: str, checkpoint: str,
                                   delay: str = "1 minute", trigger: dict | None = None):
    """Record-time city windows, each emitted once when the watermark passes its end.

    Rows later than the watermark are dropped.
    """
    rows = (counting_rows(parse_feed(stream)).select("record_ts", "group_city")
            .withWatermark("record_ts", delay).withColumn("at", F.col("record_ts")))
    writer = (_windows_once(rows, "window_start").writeStream.format("parquet").outputMode("append")
              .option("path", table).option("checkpointLocation", checkpoint))
    return sc.start(writer, trigger)
