"""Relay ingestion: landed relay files become unkeyed, unparsed feed messages.

Spark cuts large files into ranges that several tasks read, each giving its lines
in order. A line's number is its place in its range plus the lines of the ranges
before. The file source's checkpoint records which files were taken, so a
restart never takes a finished file again, and each micro-batch has its own
folder, which a repeated one replaces.
"""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from feedlens.operators.relay import BOM, strip_cr
from feedlens.sources.streams import write_kafka
from feedlens.streaming import common as sc

_FILE = ["path", "size"]


def relay_row_stream(spark: SparkSession, landing: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """The lines of relay files below ``landing`` as a stream, with the range of the file each comes from."""
    reader = (spark.readStream.format("text").option("lineSep", "\n")
              .option("recursiveFileLookup", "true"))
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.load(landing).select("value", F.col("_metadata.file_path").alias("path"),
                                       F.col("_metadata.file_size").alias("size"),
                                       F.col("_metadata.file_block_start").alias("range_start"))


def file_lines(rows: DataFrame, landing: str) -> DataFrame:
    """One row per line: file name relative to the landing folder, 1-based number, text.

    ``rows`` are whole files as read, in the order of their ranges' tasks. Spark
    takes a byte-order mark off a file's first line. The file then has more bytes
    than its lines and their ends, and the line gets its mark back.
    """
    placed = rows.withColumn("at", F.monotonically_increasing_id())
    before = Window.partitionBy("path").orderBy("range_start").rowsBetween(Window.unboundedPreceding, -1)
    ranges = placed.groupBy(*_FILE, "range_start").agg(
        F.min("at").alias("first"), F.count("*").alias("n"), F.sum(F.octet_length("value") + 1).alias("bytes")).select(
        "path", "range_start", (F.coalesce(F.sum("n").over(before), F.lit(0)) - F.col("first") + 1).alias("shift"),
        (F.col("size") - F.sum("bytes").over(Window.partitionBy("path")) >= 2).alias("marked"))
    root = re.escape(landing.rstrip("/").split(":", 1)[-1].lstrip("/"))
    line_no = F.col("at") + F.col("shift")
    return placed.join(ranges, ["path", "range_start"]).select(
        F.regexp_extract("path", f"{root}/(.*)$", 1).alias("file_name"), line_no.alias("line_no"),
        F.when((line_no == 1) & F.col("marked"), F.concat(F.lit(BOM), "value")).otherwise(F.col("value")).alias("line"))


def feed_messages(lines: DataFrame) -> DataFrame:
    """Relay lines as feed messages: no key, final CR removed, nothing else changed."""
    return lines.select("file_name", "line_no", F.lit(None).cast("string").alias("msg_key"),
                        strip_cr(F.col("line")).alias("value"),
                        F.current_timestamp().alias("record_ts"))


def start_relay_ingest(spark: SparkSession, landing: str, table: str | None, checkpoint: str,
                       trigger: dict | None = None, max_files_per_trigger: int | None = None,
                       brokers: str | None = None, topic: str | None = None):
    """Append every landed relay line as one message: to the envelope table, or to a topic.

    With ``brokers`` and ``topic`` the messages go to the broker (unkeyed, value
    as text); otherwise they are written below ``table``, a folder per micro-batch.
    """
    def append(rows: DataFrame, batch_id: int) -> None:
        messages = feed_messages(file_lines(rows, landing))
        if brokers:
            write_kafka(messages.select(F.col("msg_key").alias("key"), "value"), brokers, topic)
        else:
            sc.write_batch(messages, table, batch_id)

    writer = (relay_row_stream(spark, landing, max_files_per_trigger).writeStream
              .option("checkpointLocation", checkpoint).foreachBatch(append))
    return sc.start(writer, trigger)
