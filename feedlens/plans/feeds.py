"""Queries over the parsed feed: the two record feeds, their checks and messages."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedlens.functions.messages import keyed_messages
from feedlens.functions.states import is_known_state, state_name
from feedlens.functions.timefmt import (calendar_label, event_time_text,
                                        millis_to_timestamp)
from feedlens.functions.topics import is_programming, n_topic_matches
from feedlens.operators import feeds as fd
from feedlens.plans.common import feed, parsed_feed
from feedlens.session import run_dir

_POS = ["kafka_partition", "kafka_offset"]


def feed_document_parse(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every feed row with its document flag and the ten payload fields."""
    return parsed_feed(spark, tables_dir).select(
        *_POS, "record_ts", "has_document", "event_name", "event_id", "event_time_ms",
        "group_city", "group_country", "group_id", "group_name", "group_state", "topic_names")


def us_event_feed(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Complete US documents, reshaped, with the state expanded to its name."""
    return fd.us_event_feed(parsed_feed(spark, tables_dir))


def programming_event_feed(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Complete documents from any country whose group lists a programming topic."""
    return fd.programming_event_feed(parsed_feed(spark, tables_dir))


def us_event_messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The US feed as pretty JSON messages with an empty key."""
    return keyed_messages(us_event_feed(spark, tables_dir), *fd.US_FEED_COLUMNS)


def programming_event_messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The programming feed as pretty JSON messages with an empty key."""
    return keyed_messages(programming_event_feed(spark, tables_dir), *fd.PROGRAMMING_FEED_COLUMNS)


def state_name_lookup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each state text seen in US documents with its full name (null if unknown)."""
    docs = parsed_feed(spark, tables_dir).where(
        F.col("has_document") & fd.is_us() & F.col("group_state").isNotNull())
    return (docs.groupBy("group_state").agg(F.count(F.lit(1)).alias("n_rows"))
            .select("group_state", state_name(F.col("group_state")).alias("state_name"), "n_rows"))


def state_enrichment(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The state value the feeds would publish, for every document."""
    docs = parsed_feed(spark, tables_dir).where("has_document")
    return docs.select(
        *_POS, fd.is_us().alias("is_us"), fd.published_state().alias("state_out"),
        (fd.is_us() & F.col("group_state").isNull()).alias("state_missing"))


def state_code_anomalies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """US state texts that are missing (dropped) or unknown (published as null)."""
    docs = parsed_feed(spark, tables_dir).where(
        F.col("has_document") & fd.is_us() & ~is_known_state(F.col("group_state")))
    return docs.groupBy("group_state").agg(
        F.count(F.lit(1)).alias("n_rows"), F.count_distinct("group_id").alias("n_groups"),
    ).select("group_state",
             F.when(F.col("group_state").isNull(), F.lit("dropped"))
             .otherwise(F.lit("null_state")).alias("outcome"),
             "n_rows", "n_groups")


def topic_name_extract(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each document's topic names in order, repeats and unnamed topics kept."""
    return parsed_feed(spark, tables_dir).where("has_document").select(*_POS, "topic_names")


def programming_topic_match(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Whether a document's group lists a programming topic, and how many times."""
    docs = parsed_feed(spark, tables_dir).where("has_document")
    names = F.col("topic_names")
    return docs.select(*_POS, is_programming(names).alias("is_programming"),
                       n_topic_matches(names).alias("n_matches"))


def us_country_match(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Documents per country text, with whether the text means the US."""
    docs = parsed_feed(spark, tables_dir).where("has_document")
    return docs.groupBy("group_country").agg(F.count(F.lit(1)).alias("n_rows")).select(
        "group_country", fd.is_us().alias("is_us"), "n_rows")


def required_field_check(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per document: the required fields it lacks and the outputs that take it."""
    docs = parsed_feed(spark, tables_dir).where("has_document")
    return docs.select(*_POS, fd.missing_fields().alias("missing"), fd.us_ok().alias("us_ok"),
                       fd.topic_ok().alias("topic_ok"), fd.city_ok().alias("city_ok"))


def event_time_parse(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The scheduled time as written, as epoch milliseconds, and as a timestamp."""
    docs = parsed_feed(spark, tables_dir).where("has_document")
    return docs.select(*_POS, "raw_time", "event_time_ms",
                       millis_to_timestamp(F.col("event_time_ms")).alias("event_time"))


def event_time_format(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Usable event times in the published English text form."""
    docs = parsed_feed(spark, tables_dir).where(
        F.col("has_document") & millis_to_timestamp(F.col("event_time_ms")).isNotNull())
    return docs.select(*_POS, "event_time_ms",
                       event_time_text(F.col("event_time_ms")).alias("time_text"))


def window_calendar_label(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 0-based calendar label of every record time."""
    return feed(spark, tables_dir).select(*_POS, "record_ts", *calendar_label(F.col("record_ts")))


def feed_reject_quarantine(spark: SparkSession, tables_dir: str, table: str | None = None) -> DataFrame:
    """Rows that reach none of the outputs, with the reason, set aside in their own table.

    A bad row never fails the job: it is routed here instead. ``table`` is the
    folder to write, by default a new one below the shared checkpoint folder.
    """
    parsed = parsed_feed(spark, tables_dir)
    rejected = parsed.where(~fd.city_ok()).select(
        "topic", *_POS, "value",
        F.when(F.col("has_document"), F.lit("no_city")).otherwise(F.lit("no_document"))
        .alias("reason"))
    table = table or run_dir(spark, "quarantine")
    rejected.write.mode("overwrite").partitionBy("reason").parquet(table)
    return spark.read.parquet(table).select("topic", *_POS, "value", "reason")


# Reference SQL (DuckDB, tables registered as views under their names).

WINDOW_CALENDAR_LABEL_SQL = """
SELECT kafka_partition, kafka_offset, record_ts,
       (month(timezone('UTC', record_ts)) - 1)::INTEGER AS month,
       day(timezone('UTC', record_ts))::INTEGER AS day_of_the_month,
       hour(timezone('UTC', record_ts))::INTEGER AS hour,
       minute(timezone('UTC', record_ts))::INTEGER AS minute
FROM feed_records
"""
