"""The analysis job: one read and one parse of the feed, three published outputs.

Each micro-batch is parsed once and kept in memory while three outputs are
derived from it: US event messages, programming event messages, and the
city-window messages of arrival minutes that have closed. A window closes
once the stream has delivered a row that arrived after the window's end, so
a window spanning two micro-batches (or a restart) is still published once.
Against a broker, rows from the clock join the feed: a minute's cities are
published when it ends, also if no further record comes.
Open windows are carried from batch to batch as a small state table next to
the checkpoint, one copy per batch id, so a replayed batch reads exactly the
state it read the first time. At the end of a bounded input,
``flush_open_windows`` publishes the windows still open.
"""

from __future__ import annotations

import sys

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (ArrayType, LongType, StringType, StructField, StructType,
                               TimestampType)

from feedlens.functions.messages import keyed_messages
from feedlens.functions.timefmt import calendar_label, minute_start
from feedlens.operators import feeds as fd
from feedlens.operators.parse import parse_feed
from feedlens.operators.windows import counting_rows, set_per_key
from feedlens.sources.tables import read_if_there, spread
from feedlens.streaming import common as sc

MESSAGE_SCHEMA = StructType([
    StructField("out_topic", StringType()),
    StructField("msg_key", StringType()),
    StructField("value", StringType()),
])

OPEN_WINDOW_SCHEMA = StructType([
    StructField("window_start", TimestampType()),
    StructField("cities", ArrayType(StringType())),
    StructField("latest_record_ts", TimestampType()),
])

USAGE = """usage: analysis BROKERS FEED_TOPIC US_TOPIC,CITIES_TOPIC,PROGRAMMING_TOPIC

Reads announcements from FEED_TOPIC and publishes three topics, named in this order: US events,
the cities of each minute, and programming events. BROKERS lists host:port pairs with commas."""


_OUTPUT_INPUTS = ["arrival_ts", "record_ts", "has_document", "event_name", "event_id",
                  "event_time_ms", "group_city", "group_country", "group_id", "group_name",
                  "group_state", "topic_names"]


class AnalysisPaths:
    """Where one analysis job keeps its checkpoint, window state and table output."""

    def __init__(self, root: str):
        self.root = root.rstrip("/")
        self.checkpoint = f"{self.root}/checkpoint"
        self.windows = f"{self.root}/open_windows"
        self.output = f"{self.root}/messages"
        self.flush = f"{self.root}/flushed"


def window_messages(summaries: DataFrame, topic: str) -> DataFrame:
    """City-window summaries as published messages."""
    labelled = summaries.select(*calendar_label(F.col("latest_record_ts")),
                                F.array_sort("cities").alias("cities"))
    msgs = keyed_messages(labelled, "month", "day_of_the_month", "hour", "minute", "cities")
    return msgs.select(F.lit(topic).alias("out_topic"), "msg_key", "value")


def _previous_open(spark: SparkSession, paths: AnalysisPaths, batch_id: int) -> DataFrame:
    return sc.previous_batch(spark, paths.windows, batch_id, OPEN_WINDOW_SCHEMA).where("window_start is not null")


def _write_open(still_open: DataFrame, paths: AnalysisPaths, batch_id: int) -> None:
    """Keep the open windows, and a row without one, which shows that the batch ran even if none is open."""
    mark = still_open.sparkSession.range(1).select(
        *[F.lit(None).cast(f.dataType).alias(f.name) for f in OPEN_WINDOW_SCHEMA])
    sc.write_batch(still_open.unionByName(mark), paths.windows, batch_id)


def analysis_batch(batch: DataFrame, batch_id: int, paths: AnalysisPaths,
                   topics: list[str], brokers: str | None = None, grace_minutes: int = 0) -> None:
    """Process one micro-batch: publish both feeds and the windows it closes.

    A window closes once a record arrived ``grace_minutes`` or more after its
    end; a grace period suits sources whose micro-batches are only roughly in
    arrival order, such as a topic with many partitions.
    """
    spark = batch.sparkSession
    us_topic, cities_topic, programming_topic = topics
    # Keep only what the three outputs read: the cached batch then holds
    # parsed fields, not whole documents.
    parsed = parse_feed(spread(batch)).select(*_OUTPUT_INPUTS).persist()
    try:
        us = keyed_messages(fd.us_event_feed(parsed), *fd.US_FEED_COLUMNS)
        prog = keyed_messages(fd.programming_event_feed(parsed), *fd.PROGRAMMING_FEED_COLUMNS)
        rows = counting_rows(parsed).select(
            minute_start(F.col("arrival_ts")).alias("window_start"), "group_city", "record_ts")
        partial = set_per_key(rows, ["window_start"], "group_city",
                              maxes={"latest_record_ts": "record_ts"})
        # Pre-aggregated: a window meets one stored row and one batch row here.
        merged = (partial.unionByName(_previous_open(spark, paths, batch_id))
                  .groupBy("window_start").agg(
                      F.array_distinct(F.flatten(F.collect_list("cities"))).alias("cities"),
                      F.max("latest_record_ts").alias("latest_record_ts"))).persist()
        frontier = parsed.select(F.date_trunc("minute", F.max("arrival_ts"))
                                 - F.make_dt_interval(mins=F.lit(grace_minutes))).scalar()
        closed = merged.where(F.col("window_start") < frontier)
        still_open = merged.where(~(F.col("window_start") < frontier)
                                  | frontier.isNull())
        out = (us.select(F.lit(us_topic).alias("out_topic"), "msg_key", "value")
               .unionByName(window_messages(closed, cities_topic))
               .unionByName(prog.select(F.lit(programming_topic).alias("out_topic"),
                                        "msg_key", "value")))
        if brokers:
            sc_out = out.select(F.col("out_topic").alias("topic"), F.col("msg_key").alias("key"),
                                "value")
            from feedlens.sources.streams import write_kafka
            write_kafka(sc_out, brokers)
        else:
            sc.write_batch(out, paths.output, batch_id)
        _write_open(still_open, paths, batch_id)
        merged.unpersist()
    finally:
        parsed.unpersist()


def start_analysis(feed_stream: DataFrame, paths: AnalysisPaths, topics: list[str],
                   brokers: str | None = None, trigger: dict | None = None,
                   input_topic: str | None = None, grace_minutes: int = 0):
    """Start the fan-out query over a feed stream (file or Kafka envelope)."""
    if len(topics) != 3:
        raise ValueError("three output topics are needed: US, cities, programming")
    stream = feed_stream if input_topic is None else feed_stream.where(
        F.col("topic") == input_topic)
    writer = (stream.writeStream
              .option("checkpointLocation", paths.checkpoint)
              .foreachBatch(lambda df, bid: analysis_batch(df, bid, paths, topics, brokers,
                                                         grace_minutes)))
    return sc.start(writer, trigger)


def flush_open_windows(spark: SparkSession, paths: AnalysisPaths, cities_topic: str) -> None:
    """Publish the windows still open at the end of a bounded input."""
    state = sc.read_batches_with_id(spark, paths.windows, OPEN_WINDOW_SCHEMA)
    last = state.select(F.max(sc.BATCH_COL)).scalar()
    open_now = state.where((F.col(sc.BATCH_COL) == last) & F.col("window_start").isNotNull()).drop(sc.BATCH_COL)
    window_messages(open_now, cities_topic).write.mode("overwrite").parquet(paths.flush)


def published_messages(spark: SparkSession, paths: AnalysisPaths) -> DataFrame:
    """Everything the job published to its table sink, flushed windows included."""
    full = StructType(MESSAGE_SCHEMA.fields + [StructField(sc.BATCH_COL, LongType())])
    out = read_if_there(spark, paths.output, full).drop(sc.BATCH_COL)
    flushed = read_if_there(spark, paths.flush, MESSAGE_SCHEMA)
    return out.unionByName(flushed).select("out_topic", "msg_key", "value")


def main(argv: list[str] | None = None) -> int:
    """Command line: read a Kafka topic and publish to three topics."""
    args = sys.argv[1:] if argv is None else argv
    if len(args) < 3:
        print(USAGE, file=sys.stderr)
        return 1
    brokers, input_topic, outputs = args[0], args[1], args[2].split(",")
    from feedlens.session import build_session, shared_dir
    from feedlens.sources.streams import clock_ticks, kafka_feed_stream, with_clock
    spark = build_session("analysis")
    # A stable folder per input topic, so a restart resumes from its checkpoint.
    paths = AnalysisPaths(f"{shared_dir(spark)}/feedlens/analysis/{input_topic}")
    feed = with_clock(kafka_feed_stream(spark, brokers, input_topic), clock_ticks(spark))
    query = start_analysis(feed, paths, outputs,
                           brokers=brokers, trigger={"processingTime": "5 seconds"})
    query.awaitTermination()
    return 0


if __name__ == "__main__":
    sys.exit(main())
