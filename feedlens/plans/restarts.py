"""Rehearsals: streaming jobs stopped and restarted between deliveries of the stored tables."""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedlens.session import run_dir, use_utc
from feedlens.sources.streams import table_stream, with_clock
from feedlens.sources.tables import FEED_SCHEMA, read_feed
from feedlens.streaming import analysis as an
from feedlens.streaming import archive as arc
from feedlens.streaming.common import run_to_end
from feedlens.streaming.landing import land_feed, land_relay, landed_name, relay_files, stage_feed
from feedlens.streaming.relay import start_relay_ingest
from feedlens.streaming.stateful import start_arrival_city_windows, start_keyed_table, topic_name_counts

RESULT_TOPICS = ["feed.us", "feed.cities", "feed.programming"]


def _landed_stream(spark: SparkSession, landing: str):
    return (spark.readStream.schema(FEED_SCHEMA).option("recursiveFileLookup", "true")
            .option("pathGlobFilter", "*.parquet")
            .parquet(landing))


def analysis_restart_resume(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The analysis job stopped and restarted after every delivery of the feed."""
    use_utc(spark)
    root = run_dir(spark, "analysis-restart")
    landing, paths = f"{root}/landing", an.AnalysisPaths(f"{root}/job")
    for delivery in stage_feed(read_feed(spark, tables_dir), f"{root}/staging"):
        land_feed(spark, f"{root}/staging", landing, delivery)
        run_to_end(an.start_analysis(_landed_stream(spark, landing), paths, RESULT_TOPICS))
    an.flush_open_windows(spark, paths, RESULT_TOPICS[1])
    return an.published_messages(spark, paths)


def archive_restart_resume(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The archive stopped and restarted on its checkpoints after every delivery."""
    use_utc(spark)
    root = run_dir(spark, "archive-restart")
    landing, bucket = f"{root}/landing", f"{root}/bucket"
    feed = read_feed(spark, tables_dir)
    topics = [r.topic for r in feed.select("topic").distinct().collect()]
    for delivery in stage_feed(feed, f"{root}/staging"):
        land_feed(spark, f"{root}/staging", landing, delivery)
        stream = _landed_stream(spark, landing)
        for q in arc.start_archive({t: stream.where(F.col("topic") == t) for t in topics},
                                   bucket, trigger={"availableNow": True}, files_per_trigger=None, compression="gzip"):
            run_to_end(q)
    return arc.read_archive(spark, bucket, topics)


def _relay_ingest(spark: SparkSession, tables_dir: str, restart: bool) -> DataFrame:
    use_utc(spark)
    root = run_dir(spark, "relay-ingest")
    landing, table, ck = f"{root}/landing", f"{root}/table", f"{root}/checkpoint"
    files = relay_files(spark, tables_dir)
    if restart:
        files = files.checkpoint()
        for hour in [r.hour for r in files.select("hour").distinct().orderBy("hour").collect()]:
            land_relay(files.where(F.col("hour") == hour), landing)
            run_to_end(start_relay_ingest(spark, landing, table, ck, max_files_per_trigger=3))
    else:
        land_relay(files, landing)
        run_to_end(start_relay_ingest(spark, landing, table, ck))
    return spark.read.parquet(table).drop("batch_id").withColumn("file_name", landed_name(F.col("file_name")))


def relay_line_ingest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every landed relay line as one unkeyed, unparsed feed message."""
    return _relay_ingest(spark, tables_dir, restart=False)


def relay_ingest_resume(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Relay ingestion stopped and restarted as new files land."""
    return _relay_ingest(spark, tables_dir, restart=True).select("file_name", "line_no", "value")


def _kept_counts(spark: SparkSession, checkpoint: str, name: str) -> DataFrame:
    """The counts per topic name in the newest state of the stream's checkpoint."""
    state = spark.read.format("statestore").load(checkpoint)
    return state.select("key.topic_name", F.col("value.count").alias(name))


def state_restart_audit(spark: SparkSession, tables_dir: str,
                        moment: datetime = datetime(2026, 3, 1, tzinfo=timezone.utc)) -> DataFrame:
    """Running topic counts in a stream's state: when it stopped, after its restart and at the end.

    The stream takes what arrived before ``moment`` and stops. It restarts on a
    delivery without rows, so that its state is loaded and written as it is, and
    then takes the rest.
    """
    use_utc(spark)
    root = run_dir(spark, "state-audit")
    landing, checkpoint = f"{root}/landing", f"{root}/checkpoint"
    feed = read_feed(spark, tables_dir)
    early = F.col("arrival_ts") < F.lit(moment)
    kept = []
    for name, rows in {"n_at_stop": feed.where(early), "n_after_restart": feed.limit(0),
                       "n_at_end": feed.where(~early)}.items():
        rows.write.parquet(f"{landing}/{name}")
        counts = topic_name_counts(_landed_stream(spark, landing))
        run_to_end(start_keyed_table(counts, "topic_name", f"{root}/table", checkpoint))
        kept.append(_kept_counts(spark, checkpoint, name).checkpoint())
    joined = kept[0].join(kept[1], "topic_name", "full").join(kept[2], "topic_name", "full")
    return joined.withColumn("is_intact", F.col("n_at_stop").eqNullSafe(F.col("n_after_restart")))


def city_windows_closed_by_clock(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Arrival-minute city windows, the last one closed by a clock that runs on after the feed's last row."""
    use_utc(spark)
    root = run_dir(spark, "clock-windows")
    after = F.timestamp_add("MINUTE", F.lit(1), F.max("arrival_ts")).alias("timestamp")
    read_feed(spark, tables_dir).agg(after).write.parquet(f"{root}/ticks")
    feed = table_stream(spark, tables_dir, "feed_records", FEED_SCHEMA)
    ticks = spark.readStream.schema("timestamp timestamp").parquet(f"{root}/ticks")
    run_to_end(start_arrival_city_windows(with_clock(feed, ticks), f"{root}/table", f"{root}/checkpoint"))
    return spark.read.parquet(f"{root}/table")
