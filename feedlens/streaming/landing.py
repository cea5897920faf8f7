"""Stored tables landed again as files over time, to rehearse how the jobs stop and restart.

The feed arrives in half-hour deliveries and relay lines as relay files, hour by
hour. Spark's own writers land them, so any storage a session can write to will
do. The jobs then read the folders as streams.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from feedlens.sources.tables import FEED_SCHEMA, read_relay_lines


def stage_feed(feed: DataFrame, staging: str) -> list[int]:
    """Write the feed once, split into deliveries, and list them in order.

    Deliveries begin 30 seconds past the half hour, so some arrival minutes span
    two of them, and with them two micro-batches and a restart.
    """
    slot = F.floor((F.unix_timestamp("arrival_ts") - 30) / 1800)
    feed.withColumn("delivery", slot).write.partitionBy("delivery").parquet(staging)
    return [r.delivery for r in feed.select(slot.alias("delivery")).distinct().orderBy("delivery").collect()]


def land_feed(spark: SparkSession, staging: str, landing: str, delivery: int) -> None:
    rows = spark.read.schema(FEED_SCHEMA).parquet(f"{staging}/delivery={delivery}")
    rows.write.parquet(f"{landing}/delivery={delivery}")


def relay_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per relay file: the hour it was closed in, its name and its text."""
    lines = read_relay_lines(spark, tables_dir)
    files = lines.groupBy("file_name").agg(
        F.max(F.date_format("file_ts", "yyyyMMddHH")).alias("hour"),
        F.array_sort(F.collect_list(F.struct("line_no", "line"))).alias("lines"))
    return files.select("hour", "file_name", F.array_join(F.transform("lines", lambda x: x["line"]), "\n").alias("text"))


def land_relay(files: DataFrame, landing: str) -> None:
    """Write relay files as text, each in a folder that holds its name."""
    files.select("file_name", "text").write.mode("append").partitionBy("file_name").text(landing)


def landed_name(path: Column) -> Column:
    """The relay file's name from the path it was landed at."""
    return F.url_decode(F.url_decode(F.regexp_extract(path, "file_name=([^/]+)/", 1)))
