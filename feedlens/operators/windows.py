"""Distinct-city summaries per minute window, and their merging.

A summary is mergeable: the union of city sets and the greater latest record
time. Sets are built in two steps: rows are first reduced to distinct
(window, city) pairs, shuffled by the pair, and only then gathered per
window. A burst minute is thus spread over reducers by city, and the final
gather for it receives each city once, instead of one partial set from every
map task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedlens.functions.timefmt import calendar_label, minute_start
from feedlens.operators.feeds import city_ok, is_us


def counting_rows(parsed: DataFrame, us_only: bool = False) -> DataFrame:
    """Rows that count toward the city windows: a document naming a city."""
    cond = city_ok()
    if us_only:
        cond = cond & is_us()
    return parsed.where(cond)


def sorted_set(col: str | Column) -> Column:
    """Distinct values sorted by code point (Spark orders strings by UTF-8 bytes)."""
    return F.array_sort(F.collect_set(col))


def set_per_key(rows: DataFrame, keys: list[str], value: str, out: str = "cities",
                maxes: dict[str, str] | None = None, counts: dict[str, str] | None = None
                ) -> DataFrame:
    """Per key: the sorted distinct values, plus column maxima and row counts.

    ``maxes`` maps output names to columns whose greatest value is kept;
    ``counts`` maps output names to columns whose non-null rows are counted.
    The first aggregation is by (key, value), which spreads a hot key by value
    and leaves one row per distinct pair; the second gathers those per key.
    """
    maxes, counts = maxes or {}, counts or {}
    pairs = rows.groupBy(*keys, value).agg(
        *[F.max(c).alias(o) for o, c in maxes.items()],
        *[F.count(c).alias(o) for o, c in counts.items()])
    return pairs.groupBy(*keys).agg(
        sorted_set(value).alias(out),
        *[F.max(o).alias(o) for o in maxes],
        *[F.sum(o).alias(o) for o in counts])


def city_windows(parsed: DataFrame, time_col: str = "arrival_ts", us_only: bool = False,
                 label_col: str = "latest_record_ts", where: Column | None = None) -> DataFrame:
    """One row per one-minute window of ``time_col`` with at least one counting row.

    ``label_col`` picks the timestamp the calendar label is taken from: the
    latest record time for arrival windows (so labels can repeat), the window
    start for record-time windows. ``where`` narrows the counting rows further.
    """
    counted = counting_rows(parsed, us_only)
    if where is not None:
        counted = counted.where(where)
    rows = counted.select(
        minute_start(F.col(time_col)).alias("window_start"), "group_city", "record_ts")
    agg = set_per_key(rows, ["window_start"], "group_city",
                      maxes={"latest_record_ts": "record_ts"})
    return agg.select("window_start", *calendar_label(F.col(label_col)), "cities",
                      "latest_record_ts")


def partial_city_summaries(parsed: DataFrame, part_col: str = "kafka_partition",
                           time_col: str = "arrival_ts") -> DataFrame:
    """Per source partition and minute: the city set and latest record time."""
    rows = counting_rows(parsed).select(
        part_col, minute_start(F.col(time_col)).alias("window_start"), "group_city", "record_ts")
    return set_per_key(rows, [part_col, "window_start"], "group_city",
                       maxes={"latest_record_ts": "record_ts"})


def merge_summaries(summaries: DataFrame, key: str = "window_start",
                    source_col: str | None = None) -> DataFrame:
    """Merge summaries of one window: union of sets, greatest latest time.

    Sets are exploded before the union, so the merge is associative and
    commutative and keeps Spark's partial aggregation. With ``source_col``
    the result also counts the distinct sources (``n_partials``) merged.
    """
    extra = [source_col] if source_col else []
    flat = summaries.select(key, *extra, F.explode_outer("cities").alias("city"),
                            "latest_record_ts")
    if not source_col:
        return set_per_key(flat, [key], "city", maxes={"latest_record_ts": "latest_record_ts"})
    pairs = flat.groupBy(key, "city").agg(F.max("latest_record_ts").alias("latest_record_ts"),
                                          F.collect_set(source_col).alias("sources"))
    sources = F.array_distinct(F.flatten(F.collect_list("sources")))
    return pairs.groupBy(key).agg(sorted_set("city").alias("cities"), F.max("latest_record_ts").alias("latest_record_ts"),
                                  F.size(sources).cast("bigint").alias("n_partials"))


def sliding_city_windows(parsed: DataFrame, minutes: int = 5, time_col: str = "arrival_ts") -> DataFrame:
    """Distinct cities, rows and latest record time in windows that start every minute.

    Rows are reduced to one per minute and city before each goes to the windows
    that hold its minute.
    """
    pairs = counting_rows(parsed).groupBy(minute_start(F.col(time_col)).alias("minute"), "group_city").agg(
        F.max("record_ts").alias("latest"), F.count("record_ts").alias("n"))
    windows = pairs.withColumn("w", F.window("minute", f"{minutes} minutes", "1 minute"))
    by_city = windows.groupBy("w", "group_city").agg(F.max("latest").alias("latest"), F.sum("n").alias("n"))
    agg = by_city.groupBy("w").agg(sorted_set("group_city").alias("cities"), F.sum("n").alias("n_rows"),
                                   F.max("latest").alias("latest_record_ts"))
    return agg.select(F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"),
                      "cities", "n_rows", "latest_record_ts")


def read_in_time(grace_minutes: int) -> Column:
    """Whether a row was read by the end of its window and the grace period."""
    return F.col("read_ts") <= F.timestamp_add("MINUTE", F.lit(1 + grace_minutes), F.col("window_start"))
