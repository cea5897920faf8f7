"""Broker-record level steps: replay removal, re-sends, offset gaps, lateness."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from feedlens.sources.tables import RECORD_KEY


def distinct_records(df: DataFrame, key: list[str] | None = None) -> DataFrame:
    """One row per broker record.

    Rows sharing a record key are landing replays, exact copies, so every
    column the caller projected (all derived from the record) is equal among
    them and a plain ``distinct`` keeps one row per key. It runs as a hash
    aggregation, where dropping duplicates by key alone would sort. The key
    columns must be among the projected ones. Project before calling: the
    shuffle then carries only the columns the caller still needs.
    """
    missing = [k for k in (key or RECORD_KEY) if k not in df.columns]
    if missing:
        raise ValueError(f"record key columns missing: {missing}")
    return df.distinct()


def lag_ms() -> F.Column:
    return F.unix_millis("arrival_ts") - F.unix_millis("record_ts")


def late_records(feed: DataFrame, threshold_ms: int = 60_000,
                 span_start: str = "2026-02-28 20:00:00") -> DataFrame:
    """Distinct records arriving more than ``threshold_ms`` after their record time."""
    rows = distinct_records(feed.select(*RECORD_KEY, "record_ts", "arrival_ts"))
    return (rows.withColumn("lag_ms", lag_ms())
            .where(F.col("lag_ms") > threshold_ms)
            .withColumn("before_span", F.col("record_ts") < F.to_timestamp(F.lit(span_start))))


def offset_gaps(feed: DataFrame, bucket_size: int = 1_000_000) -> DataFrame:
    """Maximal runs of absent offsets between the least and greatest present ones.

    A broker partition can be hot, so its offsets are never sorted in one
    task: offsets are cut into fixed ranges of ``bucket_size``; gaps inside a
    range come from sorting that range alone, and gaps across ranges from the
    per-range minimum and maximum, a table with one row per range.
    """
    part = ["topic", "kafka_partition"]
    offs = (feed.select(*part, "kafka_offset").distinct()
            .withColumn("bucket", F.floor(F.col("kafka_offset") / F.lit(bucket_size))))
    inner_w = Window.partitionBy(*part, "bucket").orderBy("kafka_offset")
    inner = (offs.withColumn("next_offset", F.lead("kafka_offset").over(inner_w))
             .select(*part, F.col("kafka_offset").alias("prev_offset"), "next_offset"))
    ranges = offs.groupBy(*part, "bucket").agg(F.min("kafka_offset").alias("lo"),
                                               F.max("kafka_offset").alias("hi"))
    across_w = Window.partitionBy(*part).orderBy("bucket")
    across = (ranges.withColumn("next_offset", F.lead("lo").over(across_w))
              .select(*part, F.col("hi").alias("prev_offset"), "next_offset"))
    pairs = inner.unionByName(across)
    return (pairs.where(F.col("next_offset") > F.col("prev_offset") + 1)
            .select(*part,
                    (F.col("prev_offset") + 1).alias("gap_start"),
                    (F.col("next_offset") - 1).alias("gap_end"),
                    (F.col("next_offset") - F.col("prev_offset") - 1).alias("n_missing")))


def producer_resends(feed: DataFrame) -> DataFrame:
    """Values held by two or more distinct records, with the first record's key.

    Records are grouped by the SHA-256 digest and byte length of the value, so
    the shuffle carries 40 bytes per record instead of whole documents.
    """
    recs = distinct_records(feed.where(F.col("value").isNotNull())
                            .select(*RECORD_KEY, "arrival_ts",
                                    F.sha2("value", 256).alias("digest"),
                                    F.octet_length("value").alias("n_bytes")))
    first = F.struct("arrival_ts", "topic", "kafka_partition", "kafka_offset")
    agg = (recs.groupBy("digest", "n_bytes")
           .agg(F.min(first).alias("first"), F.max("arrival_ts").alias("last_arrival_ts"),
                F.count(F.lit(1)).alias("n_records"))
           .where(F.col("n_records") >= 2))
    return agg.select(F.col("first.topic").alias("topic"),
                      F.col("first.kafka_partition").alias("kafka_partition"),
                      F.col("first.kafka_offset").alias("kafka_offset"),
                      F.col("first.arrival_ts").alias("first_arrival_ts"),
                      "last_arrival_ts", "n_records")
