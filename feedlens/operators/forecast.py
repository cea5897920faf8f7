"""Per-key linear-trend forecasts of per-minute counts."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def linear_trend_forecast(counts: DataFrame, key: str, end: Column, history_minutes: int,
                          horizon_minutes: int) -> DataFrame:
    """Forecast ``n`` per key for the minutes from ``end`` on.

    ``counts`` holds (key, m, n); the ``history_minutes`` minutes before ``end``
    are the history, and minutes without a row count as zero. A least-squares
    line through each key's history, floored at zero, gives one row per key and
    future minute. Two sums per key determine the line, so the zeros need no rows.
    Keys without any count in the history have no forecast.
    """
    n = history_minutes
    place = F.timestamp_diff("MINUTE", end, F.col("m")) + n
    total, moment = F.sum("n"), F.sum(F.col("n") * F.col("i"))
    slope = (moment - total * (n - 1) / 2) / (n * (n * n - 1) / 12) if n > 1 else F.lit(0.0)
    lines = (counts.withColumn("i", place).where((F.col("i") >= 0) & (F.col("i") < n))
             .groupBy(key).agg((total / n).alias("mean"), slope.alias("slope")))
    future = lines.select("*", F.explode(F.sequence(F.lit(0), F.lit(horizon_minutes - 1))).alias("ahead"))
    level = F.col("mean") + F.col("slope") * (F.col("ahead") + (n + 1) / 2)
    return future.select(key, (end + F.make_dt_interval(mins=F.col("ahead"))).alias("minute_start"),
                         F.greatest(level, F.lit(0.0)).alias("forecast_records"))
