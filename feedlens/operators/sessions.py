"""Activity sessions per key, split by quiet gaps, without sorting a hot key whole."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def gap_sessions(rows: DataFrame, key: str, ts: str, gap_seconds: int,
                 distinct_col: str | None = None) -> DataFrame:
    """Sessions of ``rows`` per ``key``: a gap longer than ``gap_seconds`` starts a new one.

    Time is cut into buckets ``gap_seconds`` long. Rows of one bucket are never
    more than the gap apart, so a bucket lies inside one session and only
    bucket summaries (one row per key and bucket, bounded by the time span)
    are ordered per key. A key sending a third of all rows is thus reduced by
    partial aggregation before anything is sorted.
    """
    micros = F.unix_micros(F.col(ts))
    bucketed = rows.withColumn("_bucket", F.floor(micros / F.lit(gap_seconds * 1_000_000)))
    summary = bucketed.groupBy(key, "_bucket").agg(
        F.min(ts).alias("_lo"), F.max(ts).alias("_hi"), F.count(F.lit(1)).alias("_n"))
    w = Window.partitionBy(key).orderBy("_bucket")
    prev_hi = F.lag("_hi").over(w)
    gap = F.unix_micros(F.col("_lo")) - F.unix_micros(prev_hi)
    starts = summary.withColumn(
        "_new", F.when(prev_hi.isNull() | (gap > gap_seconds * 1_000_000), 1).otherwise(0))
    sessions = starts.withColumn("_session", F.sum("_new").over(
        w.rowsBetween(Window.unboundedPreceding, Window.currentRow)))
    per_session = sessions.groupBy(key, "_session").agg(
        F.min("_lo").alias("session_start"), F.max("_hi").alias("session_end"),
        F.sum("_n").alias("n_rows"))
    if distinct_col is None:
        return per_session.drop("_session")
    bucket_to_session = sessions.select(key, "_bucket", "_session")
    values = bucketed.where(F.col(distinct_col).isNotNull()).select(
        key, "_bucket", distinct_col).distinct()
    counted = (values.join(bucket_to_session, [key, "_bucket"])
               .groupBy(key, "_session").agg(
                   F.count_distinct(distinct_col).alias(f"n_{distinct_col}")))
    return (per_session.join(counted, [key, "_session"], "left")
            .fillna(0, [f"n_{distinct_col}"]).drop("_session"))
