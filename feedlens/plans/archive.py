"""Queries over archived result files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedlens.operators import archive as ar
from feedlens.operators import feeds as fd
from feedlens.operators.compaction import compact, read_compacted
from feedlens.operators.layout import files_per_lookup, write_grid
from feedlens.operators.windows import sorted_set
from feedlens.plans.common import parsed_feed
from feedlens.session import run_dir, use_utc
from feedlens.sources.tables import read_archive_lines


def _decoded(spark: SparkSession, tables_dir: str) -> DataFrame:
    use_utc(spark)
    return ar.decode_lines(read_archive_lines(spark, tables_dir))


def archive_message_decode(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One message per archived line, with the double encoding undone."""
    return _decoded(spark, tables_dir).select("file_path", "topic", "message")


def archive_event_messages_parse(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Archived US and programming messages as typed rows with a UTC event time."""
    return ar.event_messages(_decoded(spark, tables_dir))


def archive_replay_to_feed(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The US and programming feeds rebuilt from the archive, to compare with a fresh run."""
    return ar.replayed_feed(archive_event_messages_parse(spark, tables_dir))


def archive_compaction(spark: SparkSession, tables_dir: str, root: str | None = None,
                       target_bytes: int = 256 << 20) -> DataFrame:
    """The archive merged into few large files per topic below ``root``, read back."""
    root = root or run_dir(spark, "compaction")
    lines = read_archive_lines(spark, tables_dir)
    compact(lines, root, target_bytes)
    return read_compacted(spark, lines, root)


def group_activity_change(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups per feed with their events in the archive and now: new, active or silent."""
    before = archive_event_messages_parse(spark, tables_dir).select("topic", "group_id", "event_id", F.lit(1).alias("old"))
    feeds = F.array_compact(F.array(F.when(fd.us_ok(), F.lit("feed.us")), F.when(fd.topic_ok(), F.lit("feed.programming"))))
    now = parsed_feed(spark, tables_dir).select(F.explode(feeds).alias("topic"), "group_id", "event_id", F.lit(0).alias("old"))
    # Reduced to one row per event first, so a busy group is spread by its events.
    events = (before.unionByName(now).where("group_id is not null and event_id is not null")
              .groupBy("topic", "group_id", "event_id").agg(F.max("old").alias("before"), F.max(1 - F.col("old")).alias("now")))
    groups = events.groupBy("topic", "group_id").agg(F.sum("before").alias("n_events_before"), F.sum("now").alias("n_events_now"))
    return groups.withColumn("status", F.when(F.col("n_events_before") == 0, "new")
                             .when(F.col("n_events_now") == 0, "silent").otherwise("active"))


def archive_dedup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per topic and exact message text, with copies and files holding it."""
    msgs = _decoded(spark, tables_dir).where(F.col("message").isNotNull())
    return msgs.groupBy("topic", "message").agg(
        F.count(F.lit(1)).alias("n_copies"), F.count_distinct("file_path").alias("n_files"))


def archive_topic_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per topic: lines, null messages, distinct messages and files."""
    d = _decoded(spark, tables_dir)
    return d.groupBy("topic").agg(
        F.count(F.lit(1)).alias("n_lines"),
        F.count_if(F.col("message").isNull()).alias("n_null"),
        F.count_distinct(F.sha2("message", 256)).alias("n_distinct"),
        F.count_distinct("file_path").alias("n_files"))


def archive_time_zone_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per file and zone name: archived event times written with that zone."""
    d = _decoded(spark, tables_dir).where(
        F.col("topic").isin("feed.us", "feed.programming") & F.col("message").isNotNull())
    # VARIANT keeps the JSON type: only a string event.time counts.
    doc = F.from_json(F.col("message"), "event VARIANT", ar.STRICT_JSON)
    time_v = F.try_variant_get(doc["event"], "$.time", "variant")
    times = d.select("file_path", F.when(F.schema_of_variant(time_v) == "STRING",
                                         F.variant_get(time_v, "$", "string"))
                     .alias("time_text")).where(F.col("time_text").isNotNull())
    return (times.groupBy("file_path", ar.zone_of(F.col("time_text")).alias("zone"))
            .agg(F.count(F.lit(1)).alias("n_messages"))
            .select("file_path", "zone", ar.zone_offset(F.col("zone")).alias("offset_hours"),
                    "n_messages"))


def archive_lookup_layout(spark: SparkSession, tables_dir: str, table_files: int = 64) -> DataFrame:
    """The archived events stored for lookups by group or hour, with the files that each lookup reads."""
    path = f"{run_dir(spark, 'archive-lookup')}/events"
    write_grid(archive_replay_to_feed(spark, tables_dir).checkpoint(), path, "event_hour", "group_id", table_files)
    return files_per_lookup(spark.read.parquet(path), ["group_id", "event_hour"])


def archived_city_summary_merge(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Archived city summaries sharing a label merged into one city set."""
    msgs = ar.city_messages(_decoded(spark, tables_dir))
    label = ["month", "day_of_the_month", "hour", "minute"]
    flat = msgs.select(*label, F.sha2("message", 256).alias("digest"),
                       F.explode_outer("cities").alias("city"))
    return flat.groupBy(*label).agg(
        sorted_set("city").alias("cities"),
        F.count_distinct("digest").alias("n_messages"))


def archived_programming_topic_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per topic name: distinct archived programming messages listing it."""
    d = _decoded(spark, tables_dir).where(
        (F.col("topic") == "feed.programming") & F.col("message").isNotNull())
    doc = F.from_json(F.col("message"), "group_topics ARRAY<STRING>", ar.STRICT_JSON)
    msgs = (d.select(F.sha2("message", 256).alias("digest"), doc["group_topics"].alias("names"))
            .where(F.col("names").isNotNull())
            .dropDuplicates(["digest"]))
    names = msgs.select("digest", F.explode(F.array_distinct("names")).alias("topic_name"))
    return (names.where(F.col("topic_name").isNotNull())
            .groupBy("topic_name").agg(F.count(F.lit(1)).alias("n_messages")))


# Reference SQL (DuckDB, tables registered as views under their names). Lines
# that are not valid JSON give a null message; the archive holds none with
# trailing text, where the two readers could differ.

_DECODED_SQL = """
SELECT file_path,
       nullif(regexp_extract(file_path, 'results/([^/]+)', 1), '') AS topic,
       CASE WHEN json_valid(line) AND json_type(line) = 'OBJECT'
                 AND json_type(line, '$.value') = 'VARCHAR'
            THEN json_extract_string(line, '$.value') END AS message
FROM archive_lines
"""

ARCHIVE_MESSAGE_DECODE_SQL = _DECODED_SQL

ARCHIVE_TOPIC_COUNTS_SQL = f"""
WITH d AS ({_DECODED_SQL})
SELECT topic, count(*) AS n_lines, count(*) FILTER (WHERE message IS NULL) AS n_null,
       count(DISTINCT message) AS n_distinct, count(DISTINCT file_path) AS n_files
FROM d GROUP BY topic
"""

ARCHIVE_DEDUP_SQL = f"""
WITH d AS ({_DECODED_SQL})
SELECT topic, message, count(*) AS n_copies, count(DISTINCT file_path) AS n_files
FROM d WHERE message IS NOT NULL GROUP BY topic, message
"""
