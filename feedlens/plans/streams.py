"""Streaming queries replayed over the stored feed.

Each function streams a stored table with Structured Streaming (availableNow),
into sinks and checkpoints in a fresh folder below the session's
``spark.checkpoint.dir``, and returns what the job wrote, read back.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType, TimestampType

from feedlens.functions.timefmt import calendar_label, minute_start
from feedlens.operators.parse import parse_feed
from feedlens.operators.windows import counting_rows
from feedlens.plans.common import parsed_feed
from feedlens.session import run_dir, use_utc
from feedlens.sources.streams import table_stream
from feedlens.sources.tables import FEED_SCHEMA, READS_SCHEMA, RECORD_KEY, read_feed, read_if_there, read_table
from feedlens.streaming import analysis as an
from feedlens.streaming import archive as arc
from feedlens.streaming import closing as cl
from feedlens.streaming import stateful as st
from feedlens.streaming.common import read_batches_with_id, run_to_end
from feedlens.streaming.delivery import overdue, start_delivery_audit
from feedlens.streaming.documents import document_rows, integer_field, number_field, start_document_store, text_field

# Result topics the analysis job publishes to: US, cities, programming.
RESULT_TOPICS = ["feed.us", "feed.cities", "feed.programming"]


def _feed_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    use_utc(spark)
    return table_stream(spark, tables_dir, "feed_records", FEED_SCHEMA)


def feed_envelope_scan(spark: SparkSession, tables_dir: str,
                       topics: list[str] | None = None) -> DataFrame:
    """The feed envelope streamed from the earliest record, every row kept."""
    root = run_dir(spark, "envelope_scan")
    scan = st.envelope_scan(_feed_stream(spark, tables_dir), topics)
    q = (scan.writeStream.format("parquet").option("path", f"{root}/table")
         .option("checkpointLocation", f"{root}/checkpoint").trigger(availableNow=True).start())
    run_to_end(q)
    return spark.read.parquet(f"{root}/table")


def feed_landing_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The feed landed as it streams into a table partitioned by arrival date and hour."""
    root = run_dir(spark, "landing")
    run_to_end(st.start_landing(_feed_stream(spark, tables_dir), f"{root}/table",
                                f"{root}/checkpoint"))
    return spark.read.parquet(f"{root}/table").select(
        *st.ENVELOPE, "arrival_date", F.col("arrival_hour").cast("int"))


def stored_documents(spark: SparkSession, tables_dir: str, table: str | None = None) -> DataFrame:
    """Fields that the feeds leave out, from a table of parsed documents that a stream keeps current.

    ``table`` is by default new, below the shared checkpoint folder. Both feeds and
    the city windows can be taken from it as from the parsed feed.
    """
    root = run_dir(spark, "documents")
    table = table or f"{root}/table"
    feed = _feed_stream(spark, tables_dir)
    run_to_end(start_document_store(feed, table, f"{root}/checkpoint"))
    return read_if_there(spark, table, document_rows(feed).schema).select(
        *RECORD_KEY, "record_ts", "has_document",
        text_field("$.event.event_url").alias("event_url"), text_field("$.group.group_urlname").alias("group_urlname"),
        integer_field("$.venue.venue_id").alias("venue_id"), text_field("$.venue.venue_name").alias("venue_name"),
        number_field("$.venue.lat").alias("lat"), number_field("$.venue.lon").alias("lon"),
        integer_field("$.member.member_id").alias("member_id"), text_field("$.member.member_name").alias("member_name"),
        integer_field("$.rsvp_id").alias("rsvp_id"), text_field("$.response").alias("response"),
        integer_field("$.guests").alias("guests"))


def feed_replay_dedup_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each broker record written once as the feed streams; later copies dropped."""
    root = run_dir(spark, "replay_dedup")
    run_to_end(st.start_replay_dedup(_feed_stream(spark, tables_dir), f"{root}/table",
                                     f"{root}/checkpoint"))
    return spark.read.parquet(f"{root}/table")


_EVENT_FIRST = StructType([
    StructField("event_id", StringType()), StructField("event_name", StringType()),
    StructField("event_time_ms", LongType()), StructField("group_id", StringType()),
    StructField("first_arrival_ts", TimestampType()),
])


def streaming_event_dedup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each event emitted once, for its first announcement, as the feed streams."""
    root = run_dir(spark, "event_dedup")
    rows = parse_feed(_feed_stream(spark, tables_dir)).where(
        F.col("has_document") & F.col("event_id").isNotNull()).withColumn(
        "first_arrival_ts", F.col("arrival_ts"))
    run_to_end(st.start_first_per_key(
        rows, "event_id", ["first_arrival_ts", "topic", "kafka_partition", "kafka_offset"], _EVENT_FIRST,
        f"{root}/events", f"{root}/checkpoint"))
    return read_batches_with_id(spark, f"{root}/events", _EVENT_FIRST).drop("batch_id")


def streaming_topic_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Running per-topic-name row counts, kept current as the feed streams."""
    root = run_dir(spark, "topic_counts")
    agg = st.topic_name_counts(_feed_stream(spark, tables_dir))
    run_to_end(st.start_keyed_table(agg, "topic_name", f"{root}/table", f"{root}/checkpoint"))
    return st.latest_snapshot(spark, f"{root}/table", agg.schema)


_CITY_FIRST = StructType([
    StructField("city", StringType()), StructField("first_arrival_ts", TimestampType()),
    StructField("first_record_ts", TimestampType()),
])


def city_first_seen(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each distinct city emitted once, with its first arrival, as the feed streams."""
    root = run_dir(spark, "city_first_seen")
    rows = counting_rows(parse_feed(_feed_stream(spark, tables_dir))).select(
        F.col("group_city").alias("city"), F.col("arrival_ts").alias("first_arrival_ts"),
        F.col("record_ts").alias("first_record_ts"))
    run_to_end(st.start_first_per_key(rows, "city", ["first_arrival_ts", "first_record_ts"], _CITY_FIRST,
                                      f"{root}/cities", f"{root}/checkpoint"))
    return read_batches_with_id(spark, f"{root}/cities", _CITY_FIRST).drop("batch_id")


def city_windows_watermarked_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Record-time city windows emitted once closed by a one-minute watermark."""
    root = run_dir(spark, "watermarked_windows")
    run_to_end(st.start_watermarked_city_windows(_feed_stream(spark, tables_dir),
                                                 f"{root}/table", f"{root}/checkpoint"))
    return spark.read.parquet(f"{root}/table")


def _published(spark: SparkSession, tables_dir: str, name: str, grace_minutes: int) -> DataFrame:
    """What the read log's stream publishes and corrects, its clock running on until the last window has closed."""
    use_utc(spark)
    root = run_dir(spark, name)
    (counting_rows(parsed_feed(spark, tables_dir))
     .select(*RECORD_KEY, "record_ts", minute_start(F.col("arrival_ts")).alias("window_start"), "group_city")
     .write.parquet(f"{root}/records"))
    reads = table_stream(spark, tables_dir, "feed_reads", READS_SCHEMA)
    log = read_table(spark, tables_dir, "feed_reads", READS_SCHEMA)
    (log.agg(F.timestamp_add("MINUTE", F.lit(grace_minutes + 2), F.max("read_ts")).alias("timestamp"))
     .write.parquet(f"{root}/ticks"))
    run_to_end(cl.start_first_reads(reads.join(spark.read.parquet(f"{root}/records"), RECORD_KEY), f"{root}/reads",
                                    f"{root}/first", grace_minutes))
    ticks = spark.readStream.schema("timestamp timestamp").parquet(f"{root}/ticks")
    run_to_end(cl.start_closing(spark, f"{root}/reads", ticks, f"{root}/published", f"{root}/closing", grace_minutes))
    return spark.read.parquet(f"{root}/published")


def analysis_grace_windows(spark: SparkSession, tables_dir: str, grace_minutes: int = 1) -> DataFrame:
    """Arrival-minute city windows published a grace period after their end, with the rows read later counted."""
    windows = cl.published_windows(_published(spark, tables_dir, "grace_windows", grace_minutes))
    return windows.select("window_start", *calendar_label(F.col("latest_record_ts")), "cities", "latest_record_ts",
                          "n_rows", "n_late")


def late_window_corrections(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Records read after their arrival minute was published, and whether they add a city to it."""
    return cl.corrections(_published(spark, tables_dir, "late_corrections", grace_minutes=0))


def delivery_audit(spark: SparkSession, tables_dir: str, limit_minutes: int = 10) -> DataFrame:
    """Records that owe a message and that the analysis job had not read within a time limit after their arrival."""
    root = run_dir(spark, "delivery_audit")
    feed = _feed_stream(spark, tables_dir)
    reads = table_stream(spark, tables_dir, "feed_reads", READS_SCHEMA)
    times = read_feed(spark, tables_dir).select("arrival_ts").unionAll(
        read_table(spark, tables_dir, "feed_reads", READS_SCHEMA).select("read_ts"))
    # The clock runs on until every limit has passed, and an hour more for what comes out of order.
    times.agg(F.timestamp_add("MINUTE", F.lit(limit_minutes + 61), F.max("arrival_ts")).alias("timestamp")).write.parquet(
        f"{root}/ticks")
    ticks = spark.readStream.schema("timestamp timestamp").parquet(f"{root}/ticks")
    run_to_end(start_delivery_audit(feed, reads, ticks, f"{root}/table", f"{root}/checkpoint", limit_minutes))
    return overdue(spark.read.parquet(f"{root}/table"))


def analysis_fanout_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The analysis job over the stored feed: US, city-window and programming messages."""
    paths = an.AnalysisPaths(run_dir(spark, "analysis"))
    run_to_end(an.start_analysis(_feed_stream(spark, tables_dir), paths, RESULT_TOPICS))
    an.flush_open_windows(spark, paths, RESULT_TOPICS[1])
    return an.published_messages(spark, paths)


def result_topic_archive(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every record of each feed topic archived as JSON lines, one folder per topic."""
    bucket = run_dir(spark, "archive")
    topics = [r.topic for r in read_feed(spark, tables_dir).select("topic").distinct().collect()]
    stream = _feed_stream(spark, tables_dir)
    queries = arc.start_archive({t: stream.where(F.col("topic") == t) for t in topics}, bucket,
                                trigger={"availableNow": True}, files_per_trigger=None, compression="gzip")
    for q in queries:
        run_to_end(q)
    return arc.read_archive(spark, bucket, topics)
