"""City-window queries and the per-minute companions."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedlens.functions.messages import keyed_messages
from feedlens.functions.timefmt import minute_start
from feedlens.operators import windows as wn
from feedlens.operators.feeds import topic_ok
from feedlens.plans.common import parsed_feed


def city_windows_by_arrival(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct cities per arrival minute, labelled by the latest record time."""
    return wn.city_windows(parsed_feed(spark, tables_dir), "arrival_ts")


def city_windows_by_record_time(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct cities per record-time minute over the whole stored feed."""
    return wn.city_windows(parsed_feed(spark, tables_dir), "record_ts", label_col="window_start")


def city_windows_us_only(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Arrival-minute city windows over US groups only."""
    return wn.city_windows(parsed_feed(spark, tables_dir), "arrival_ts", us_only=True)


def programming_city_windows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Arrival-minute city windows over the rows the programming feed publishes.

    Where programming events are announced, minute by minute: the distinct
    cities of rows that reach the programming event feed, labelled like the
    worldwide windows.
    """
    return wn.city_windows(parsed_feed(spark, tables_dir), "arrival_ts", where=topic_ok())


def city_windows_sliding(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct cities in five-minute arrival windows sliding every minute."""
    return wn.sliding_city_windows(parsed_feed(spark, tables_dir))


def city_window_messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each arrival-minute summary as a pretty JSON message with an empty key."""
    windows = city_windows_by_arrival(spark, tables_dir)
    return keyed_messages(windows, "month", "day_of_the_month", "hour", "minute", "cities")


def city_summary_merge(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Partial summaries per broker partition, merged into one per arrival minute."""
    partials = wn.partial_city_summaries(parsed_feed(spark, tables_dir))
    return wn.merge_summaries(partials, "window_start", source_col="kafka_partition")


def window_latest_record_time(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Latest record time and counting rows per arrival minute."""
    rows = wn.counting_rows(parsed_feed(spark, tables_dir))
    return rows.groupBy(minute_start(F.col("arrival_ts")).alias("window_start")).agg(
        F.max("record_ts").alias("latest_record_ts"), F.count(F.lit(1)).alias("n_rows"))


def city_minute_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows and distinct groups per city in each arrival minute."""
    rows = wn.counting_rows(parsed_feed(spark, tables_dir))
    return rows.groupBy(minute_start(F.col("arrival_ts")).alias("minute_start"),
                        F.col("group_city").alias("city")).agg(
        F.count(F.lit(1)).alias("n_rows"), F.count_distinct("group_id").alias("n_groups"))


def late_rows_per_window(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per record-time minute: rows arriving 1, 10 and 60 minutes after the window end."""
    rows = wn.counting_rows(parsed_feed(spark, tables_dir)).select(
        minute_start(F.col("record_ts")).alias("window_start"), "arrival_ts")
    delay = F.unix_millis("arrival_ts") - (F.unix_millis("window_start") + F.lit(60_000))
    rows = rows.withColumn("delay_ms", delay)

    def after(minutes: int):
        return F.count_if(F.col("delay_ms") >= minutes * 60_000)

    return rows.groupBy("window_start").agg(
        F.count(F.lit(1)).alias("n_rows"), after(1).alias("n_after_1m"),
        after(10).alias("n_after_10m"), after(60).alias("n_after_60m"),
        F.max("delay_ms").alias("max_delay_ms"))
