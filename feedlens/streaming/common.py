"""Shared pieces of the streaming jobs."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import LongType, StructField, StructType

from feedlens.sources.tables import read_if_there

BATCH_COL = "batch_id"


_PROVIDER = "spark.sql.streaming.stateStore.providerClass"


@contextmanager
def rocksdb_state(spark: SparkSession) -> Iterator[None]:
    """Streams started inside keep their state in RocksDB, which timers need."""
    before = spark.conf.get(_PROVIDER)
    spark.conf.set(_PROVIDER, "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider")
    try:
        yield
    finally:
        spark.conf.set(_PROVIDER, before)


def start(writer, trigger: dict | None = None) -> StreamingQuery:
    """Start a stream writer with a trigger such as {"processingTime": "10 minutes"}."""
    return writer.trigger(**(trigger or {"availableNow": True})).start()


def run_to_end(query: StreamingQuery) -> None:
    """Wait for a bounded (availableNow) run to finish, raising its error if any."""
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


def batch_dir(root: str, batch_id: int) -> str:
    return f"{root}/{BATCH_COL}={batch_id}"


def write_batch(df: DataFrame, root: str, batch_id: int, fmt: str = "parquet") -> None:
    """Write one micro-batch's rows to its own folder, replacing an earlier attempt."""
    df.write.mode("overwrite").format(fmt).save(batch_dir(root, batch_id))


def previous_batch(spark: SparkSession, root: str, batch_id: int, schema) -> DataFrame:
    """Rows the micro-batch before this one wrote; none for the first.

    Each batch writes its folder, empty or not, so a missing one is an error.
    """
    if batch_id <= 0:
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(batch_dir(root, batch_id - 1))


def read_batches_with_id(spark: SparkSession, root: str, schema) -> DataFrame:
    """All rows written by write_batch, with their batch's id."""
    return read_if_there(spark, root, StructType([*schema.fields, StructField(BATCH_COL, LongType())]))
