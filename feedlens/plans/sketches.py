"""Approximate and sampled views for dashboards over large feeds."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from feedlens.functions.timefmt import hour_start, minute_start
from feedlens.operators.records import distinct_records
from feedlens.plans.common import feed, parsed_feed
from feedlens.session import run_dir
from feedlens.sources.tables import RECORD_KEY


def approx_distinct_cities_hourly(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Exact rows and HyperLogLog++ distinct cities per arrival hour."""
    rows = parsed_feed(spark, tables_dir).where(
        F.col("has_document") & F.col("group_city").isNotNull())
    return rows.groupBy(hour_start(F.col("arrival_ts")).alias("hour_start")).agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.approx_count_distinct("group_city", 0.01).alias("n_cities_approx"))


def approx_distinct_groups_per_country(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Exact rows and HyperLogLog++ distinct groups per country text."""
    rows = parsed_feed(spark, tables_dir).where(
        F.col("has_document") & F.col("group_id").isNotNull())
    return rows.groupBy("group_country").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.approx_count_distinct("group_id", 0.01).alias("n_groups_approx"))


def heavy_hitter_cities(spark: SparkSession, tables_dir: str,
                        min_share: float = 0.01) -> DataFrame:
    """Cities holding at least ``min_share`` of all city-bearing rows.

    Counts are exact: per-city counting is a partial aggregation whose state
    is bounded by the number of distinct cities, so it needs no sketch, and an
    exact count never overcounts.
    """
    rows = parsed_feed(spark, tables_dir).where(
        F.col("has_document") & F.col("group_city").isNotNull())
    counts = rows.groupBy(F.col("group_city").alias("city")).agg(
        F.count(F.lit(1)).alias("n_rows_approx"))
    total = counts.select(F.sum("n_rows_approx")).scalar()
    return counts.where(F.col("n_rows_approx") >= F.lit(min_share) * total)


def feed_sample_per_hour(spark: SparkSession, tables_dir: str, k: int = 100, seed: int = 42) -> DataFrame:
    """A seeded uniform sample of min(k, n) distinct records per arrival hour.

    Each record gets a seeded hash; an hour's sample is its k smallest. They are
    chosen from keys and times alone, and Spark drops what can't be among the
    smallest before it shuffles; only then the values are fetched.
    """
    records = feed(spark, tables_dir).select(*RECORD_KEY, "record_ts", "arrival_ts", "value")
    keys = records.select(*RECORD_KEY, hour_start(F.col("arrival_ts")).alias("hour_start")).distinct()
    w = Window.partitionBy("hour_start").orderBy(F.xxhash64(F.lit(seed), *RECORD_KEY), *RECORD_KEY)
    chosen = keys.withColumn("place", F.row_number().over(w)).where(F.col("place") <= k)
    return distinct_records(records.join(chosen.select(*RECORD_KEY), RECORD_KEY, "left_semi"))


def group_sketches(parsed: DataFrame, lg_entries: int = 14) -> DataFrame:
    """A theta sketch of the groups of each arrival minute, which spans of minutes can be put together from.

    Up to 2**``lg_entries`` groups are counted exactly; beyond that the relative
    error is about 2**(-``lg_entries`` / 2), below 1% by default.
    """
    rows = parsed.where(F.col("has_document") & F.col("group_id").isNotNull())
    return rows.groupBy(minute_start(F.col("arrival_ts")).alias("minute")).agg(
        F.theta_sketch_agg("group_id", lg_entries).alias("groups"))


def group_reach(sketches: DataFrame, spans: DataFrame, lg_entries: int = 14) -> DataFrame:
    """Distinct groups per span, and those new or gone since the span it is compared with.

    ``spans`` has ``span_start, span_end, compared_start, compared_end``, all on
    whole minutes, ends exclusive.
    """
    def minutes(start: str, end: str) -> Column:
        last = F.col(end) - F.expr("interval 1 minute")
        return F.when(F.col(start) < F.col(end), F.sequence(start, last, F.expr("interval 1 minute")))

    sides = F.array(*[F.struct(F.lit(now).alias("now"), minutes(*ends).alias("minutes")) for now, ends in (
        (True, ("span_start", "span_end")), (False, ("compared_start", "compared_end")))])
    wanted = spans.select("*", F.inline(sides)).select(*spans.columns, "now", F.explode_outer("minutes").alias("minute"))
    found = wanted.join(sketches, "minute", "left").groupBy(*spans.columns).agg(*[
        F.theta_union_agg(F.when(side, F.col("groups")), lg_entries).alias(name)
        for name, side in (("here", F.col("now")), ("there", ~F.col("now")))])
    return found.select(*spans.columns, *[F.theta_sketch_estimate(c).alias(name) for name, c in (
        ("n_groups_approx", F.col("here")), ("n_new_approx", F.theta_difference("here", "there")),
        ("n_gone_approx", F.theta_difference("there", "here")))])


def group_reach_by_span(spark: SparkSession, tables_dir: str, spans: DataFrame | None = None) -> DataFrame:
    """Groups reached per span, and those that came or went, from a stored sketch per arrival minute.

    Without ``spans``, each hour with a group is compared with the hour before.
    """
    path = f"{run_dir(spark, 'group-sketches')}/minutes"
    group_sketches(parsed_feed(spark, tables_dir)).write.parquet(path)
    sketches = spark.read.parquet(path)
    if spans is None:
        hour = sketches.select(hour_start(F.col("minute")).alias("h")).distinct()
        spans = hour.selectExpr("h as span_start", "h + interval 1 hour as span_end", "h - interval 1 hour as compared_start",
                                "h as compared_end")
    return group_reach(sketches, spans)
