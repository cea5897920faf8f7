"""Streaming sources and sinks: landed Parquet or text files, and Kafka.

The Kafka helpers build the reader and writer options the jobs use against a
broker; they need the spark-sql-kafka package on the cluster. File sources
read the same envelope, so every job can replay a landed table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedlens.sources.tables import FEED_SCHEMA


def feed_file_stream(spark: SparkSession, folder: str, file_glob: str | None = None,
                     max_files_per_trigger: int | None = None) -> DataFrame:
    """The landed feed envelope as a stream, with its schema declared up front."""
    reader = spark.readStream.schema(FEED_SCHEMA)
    if file_glob:
        reader = reader.option("pathGlobFilter", file_glob)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(folder)


def table_stream(spark: SparkSession, tables_dir: str, name: str, schema,
                 max_files_per_trigger: int | None = None) -> DataFrame:
    """One Parquet table of a folder of tables, a file or a folder of files, replayed as a stream."""
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    # Spark takes a single file as a stream's source only if a pattern finds it.
    return reader.parquet(f"{tables_dir.rstrip('/')}/{name}.parque[t]")


def kafka_feed_stream(spark: SparkSession, brokers: str, topics: str,
                      starting_offsets: str = "earliest",
                      fail_on_data_loss: bool = True,
                      max_offsets_per_trigger: int = 5_000_000) -> DataFrame:
    """Broker records of ``topics`` (comma-separated) as the feed envelope.

    Offsets that have gone missing are skipped rather than failing the query
    when ``fail_on_data_loss`` is off. ``max_offsets_per_trigger`` splits a
    backlog into several micro-batches; nothing is left out.
    """
    raw = (spark.readStream.format("kafka")
           .option("kafka.bootstrap.servers", brokers)
           .option("subscribe", topics)
           .option("startingOffsets", starting_offsets)
           .option("failOnDataLoss", str(fail_on_data_loss).lower())
           .option("maxOffsetsPerTrigger", str(max_offsets_per_trigger))
           .load())
    return raw.select(
        "topic", F.col("partition").alias("kafka_partition"),
        F.col("offset").alias("kafka_offset"), F.col("timestamp").alias("record_ts"),
        F.current_timestamp().alias("arrival_ts"),
        F.col("key").cast("string").alias("msg_key"), F.col("value").cast("string").alias("value"))


def clock_ticks(spark: SparkSession) -> DataFrame:
    """The wall clock as a stream: one row a second, with its ``timestamp``."""
    return spark.readStream.format("rate").option("rowsPerSecond", "1").load()


def with_clock(feed: DataFrame, ticks: DataFrame) -> DataFrame:
    """The feed with rows that hold nothing but the time, so that time goes on while the feed is quiet."""
    return feed.unionByName(ticks.select(F.col("timestamp").alias("arrival_ts")), allowMissingColumns=True)


def write_kafka(df: DataFrame, brokers: str, topic: str | None = None) -> None:
    """Publish (key, value[, topic]) rows to Kafka from a batch DataFrame."""
    writer = df.write.format("kafka").option("kafka.bootstrap.servers", brokers)
    if topic is not None:
        writer = writer.option("topic", topic)
    writer.save()
