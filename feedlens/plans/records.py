"""Broker-record audits: late records, offset gaps, re-sends."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from feedlens.operators import records as rc
from feedlens.plans.common import feed


def late_record_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct records arriving more than a minute after their record time."""
    return rc.late_records(feed(spark, tables_dir))


def offset_gap_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Missing offset ranges in every topic partition."""
    return rc.offset_gaps(feed(spark, tables_dir))


def producer_resend_detection(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Values delivered under more than one broker record."""
    return rc.producer_resends(feed(spark, tables_dir))


# Reference SQL (DuckDB, tables registered as views under their names).

LATE_RECORDS_SQL = """
SELECT DISTINCT topic, kafka_partition, kafka_offset, record_ts, arrival_ts,
       epoch_ms(arrival_ts) - epoch_ms(record_ts) AS lag_ms,
       record_ts < TIMESTAMPTZ '2026-02-28 20:00:00+00' AS before_span
FROM feed_records
WHERE epoch_ms(arrival_ts) - epoch_ms(record_ts) > 60000
"""

OFFSET_GAPS_SQL = """
WITH offs AS (SELECT DISTINCT topic, kafka_partition, kafka_offset FROM feed_records),
nxt AS (
  SELECT topic, kafka_partition, kafka_offset,
         lead(kafka_offset) OVER (PARTITION BY topic, kafka_partition ORDER BY kafka_offset) AS n
  FROM offs)
SELECT topic, kafka_partition, kafka_offset + 1 AS gap_start, n - 1 AS gap_end,
       n - kafka_offset - 1 AS n_missing
FROM nxt WHERE n > kafka_offset + 1
"""

PRODUCER_RESENDS_SQL = """
WITH recs AS (SELECT DISTINCT topic, kafka_partition, kafka_offset, arrival_ts, value
              FROM feed_records WHERE value IS NOT NULL),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY value
                               ORDER BY arrival_ts, topic, kafka_partition, kafka_offset) AS rn,
         count(*) OVER (PARTITION BY value) AS n_records,
         max(arrival_ts) OVER (PARTITION BY value) AS last_arrival_ts
  FROM recs)
SELECT topic, kafka_partition, kafka_offset, arrival_ts AS first_arrival_ts, last_arrival_ts,
       n_records
FROM ranked WHERE rn = 1 AND n_records >= 2
"""
