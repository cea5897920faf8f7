"""Stored tables: the landed broker feed, relay lines and archive lines."""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import (IntegerType, LongType, StringType, StructField,
                               StructType, TimestampType)

# Envelope of one broker record as landed.
FEED_SCHEMA = StructType([
    StructField("topic", StringType()),
    StructField("kafka_partition", IntegerType()),
    StructField("kafka_offset", LongType()),
    StructField("record_ts", TimestampType()),
    StructField("arrival_ts", TimestampType()),
    StructField("msg_key", StringType()),
    StructField("value", StringType()),
])

RELAY_SCHEMA = StructType([
    StructField("file_name", StringType()),
    StructField("line_no", LongType()),
    StructField("file_ts", TimestampType()),
    StructField("line", StringType()),
])

ARCHIVE_SCHEMA = StructType([
    StructField("file_path", StringType()),
    StructField("line", StringType()),
])

# When a reader of the broker got each record; a record can be read again.
READS_SCHEMA = StructType([
    StructField("topic", StringType()),
    StructField("kafka_partition", IntegerType()),
    StructField("kafka_offset", LongType()),
    StructField("read_ts", TimestampType()),
])

RECORD_KEY = ["topic", "kafka_partition", "kafka_offset"]


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


#: Session setting: the number of partitions to deal scans over. Unset, a scan keeps its splits. It
#: helps where a small table is stored as one row group and would be parsed by one core.
SCAN_PARTITIONS = "spark.feedlens.scanPartitions"


def spread(df: DataFrame) -> DataFrame:
    """Deal the rows over as many partitions as the session asks for, if it does."""
    n = df.sparkSession.conf.get(SCAN_PARTITIONS, None)
    return df.repartition(int(n)) if n else df


def read_if_there(spark: SparkSession, path: str, schema: StructType | str) -> DataFrame:
    """The Parquet rows at a path, or none if nothing was written there; other errors are raised."""
    try:
        return spark.read.schema(schema).parquet(path)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], schema)


def read_table(spark: SparkSession, tables_dir: str, name: str,
               schema: StructType | None = None) -> DataFrame:
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    return spread(reader.parquet(table_path(tables_dir, name)))


def read_feed(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "feed_records", FEED_SCHEMA)


def read_relay_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "relay_lines", RELAY_SCHEMA)


def read_archive_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "archive_lines", ARCHIVE_SCHEMA)


def write_table(df: DataFrame, path: str, key: list[str], partition_by: list[str] | None = None,
                dealt: bool = False) -> None:
    """Write a table laid out by its key: rows hashed to files by key, sorted within them.

    ``partition_by`` adds folder partitions (for example the topic), so a
    reader filtering on them lists only their folders; sorted files let
    Parquet min/max statistics skip row groups on key lookups. ``dealt`` says
    that the rows are hashed by the key already.
    """
    parts = [*(partition_by or [])]
    out = df if dealt else df.repartition(*key)
    writer = out.sortWithinPartitions(*key).write.mode("overwrite")
    if parts:
        writer = writer.partitionBy(*parts)
    writer.parquet(path)
