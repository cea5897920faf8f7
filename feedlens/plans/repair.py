"""Queries that make up for what the feed or its readers left out."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedlens.functions.messages import to_message
from feedlens.functions.timefmt import minute_start
from feedlens.operators import feeds as fd
from feedlens.operators.history import earlier_values
from feedlens.operators.records import distinct_records
from feedlens.operators.windows import city_windows, counting_rows
from feedlens.plans.common import parsed_feed
from feedlens.session import run_dir
from feedlens.sources.tables import READS_SCHEMA, RECORD_KEY, read_if_there, read_table

_EVENT_FIELDS = ["event_name", "event_time_ms", "group_id"]
_GROUP_FIELDS = ["group_name", "group_city", "group_country", "group_state", "topic_names"]


def incomplete_record_repair(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Records completed with what the feed had said about their event and then their group before them.

    Only values as received are passed on, never ones that were filled in.
    """
    fields = ["event_id", *_EVENT_FIELDS, *_GROUP_FIELDS]
    order = ["record_ts", "arrival_ts", *RECORD_KEY]
    rows = distinct_records(parsed_feed(spark, tables_dir).where("has_document").select(
        *RECORD_KEY, "record_ts", "arrival_ts", "has_document", *fields)).checkpoint()
    rows = earlier_values(rows, "event_id", order, {f"earlier_{c}": F.col(c) for c in _EVENT_FIELDS})
    rows = rows.withColumn("any_group_id", F.coalesce("group_id", "earlier_group_id")).checkpoint()
    received = F.col("group_id").isNotNull()
    rows = earlier_values(rows, "any_group_id", order,
                          {f"earlier_{c}": F.when(received, F.col(c)) for c in _GROUP_FIELDS})
    every = [*_EVENT_FIELDS, *_GROUP_FIELDS]
    filled = F.array_compact(F.array(*[
        F.when(F.col(c).isNull() & F.col(f"earlier_{c}").isNotNull(), F.lit(c)) for c in every]))
    whole = rows.select(*RECORD_KEY, "has_document", "event_id", *[F.coalesce(c, f"earlier_{c}").alias(c) for c in every],
                        filled.alias("filled"))
    return whole.select(*RECORD_KEY, *fields, "filled", fd.us_ok().alias("us_ok"), fd.topic_ok().alias("topic_ok"))


def publish_once(messages: DataFrame, table: str, key: list[str]) -> None:
    """Append the messages that ``table`` lacks, in a folder per ``out_topic``."""
    spark = messages.sparkSession
    before = read_if_there(spark, table, messages.schema).select(*[F.col(c).alias(f"old_{c}") for c in key])
    same = [F.col(c).eqNullSafe(F.col(f"old_{c}")) for c in key]
    messages.join(before, same, "left_anti").write.mode("append").partitionBy("out_topic").parquet(table)


def unread_message_recovery(spark: SparkSession, tables_dir: str, table: str | None = None) -> DataFrame:
    """The messages owed for records that were never read, published to ``table`` once.

    A city-window message covers its whole minute, since the published one may
    lack cities. ``table`` is by default new, below the shared checkpoint folder.
    """
    read = read_table(spark, tables_dir, "feed_reads", READS_SCHEMA).select(*RECORD_KEY).distinct()
    fields = ["event_id", *_EVENT_FIELDS, *_GROUP_FIELDS]
    records = distinct_records(parsed_feed(spark, tables_dir).select(
        *RECORD_KEY, "record_ts", "arrival_ts", "has_document", *fields)).checkpoint()
    unread = records.join(read, RECORD_KEY, "left_anti").checkpoint()

    def owed(topic: str, feed: DataFrame, columns: list[str]) -> DataFrame:
        return feed.select(F.lit(topic).alias("out_topic"), F.lit(None).cast("timestamp").alias("window_start"), *RECORD_KEY,
                           F.lit("").alias("msg_key"), to_message(*columns).alias("value"))

    minute = minute_start(F.col("arrival_ts")).alias("window_start")
    windows = city_windows(records.withColumn("window_start", minute).join(
        counting_rows(unread).select(minute).distinct(), "window_start", "left_semi"))
    cities = windows.select(F.lit("feed.cities").alias("out_topic"), "window_start", F.lit("").alias("msg_key"),
                            to_message("month", "day_of_the_month", "hour", "minute", "cities").alias("value"))
    messages = (owed("feed.us", fd.us_event_feed(unread, keep=RECORD_KEY), fd.US_FEED_COLUMNS)
                .unionByName(owed("feed.programming", fd.programming_event_feed(unread, keep=RECORD_KEY),
                                  fd.PROGRAMMING_FEED_COLUMNS))
                .unionByName(cities, allowMissingColumns=True))
    table = table or f"{run_dir(spark, 'unread-messages')}/messages"
    publish_once(messages, table, ["out_topic", "window_start", *RECORD_KEY])
    return spark.read.schema(messages.schema).parquet(table).select(*messages.columns)
