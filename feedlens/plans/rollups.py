"""Rollups over distinct broker records: per country, city, group, topic and hour.

Landing replays are removed by record key after projecting to the few parsed
columns a rollup needs, so the deduplication shuffle never carries whole
documents. Aggregations rely on Spark's partial aggregation, which keeps a hot
group or minute to one partial row per task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from feedlens.functions.timefmt import hour_start, minute_start
from feedlens.functions.topics import is_programming
from feedlens.operators import feeds as fd
from feedlens.operators.records import distinct_records, lag_ms
from feedlens.operators.windows import set_per_key
from feedlens.plans.common import feed, parsed_feed
from feedlens.session import run_dir
from feedlens.sources.tables import RECORD_KEY, write_table


def _distinct_docs(spark: SparkSession, tables_dir: str, *cols: str) -> DataFrame:
    parsed = parsed_feed(spark, tables_dir).where("has_document")
    return distinct_records(parsed.select(*RECORD_KEY, *cols))


def distinct_groups_per_country(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Exact distinct groups, records and cities per country text."""
    d = _distinct_docs(spark, tables_dir, "group_country", "group_id", "group_city")
    return d.groupBy("group_country").agg(
        F.count_distinct("group_id").alias("n_groups"), F.count(F.lit(1)).alias("n_records"),
        F.count_distinct("group_city").alias("n_cities"))


def top_cities_per_hour(spark: SparkSession, tables_dir: str, k: int = 10) -> DataFrame:
    """The k busiest cities in each hour of arrivals."""
    d = _distinct_docs(spark, tables_dir, "arrival_ts", "group_city").where(
        F.col("group_city").isNotNull())
    counts = d.groupBy(hour_start(F.col("arrival_ts")).alias("hour_start"),
                       F.col("group_city").alias("city")).agg(
        F.count(F.lit(1)).alias("n_records"))
    w = Window.partitionBy("hour_start").orderBy(F.desc("n_records"), F.asc("city"))
    return (counts.withColumn("rank_no", F.row_number().over(w)).where(F.col("rank_no") <= k)
            .select("hour_start", F.col("rank_no").cast("int"), "city", "n_records"))


def top_groups_by_records(spark: SparkSession, tables_dir: str, k: int = 20) -> DataFrame:
    """The k groups sending the most records, with event counts and share."""
    d = _distinct_docs(spark, tables_dir, "group_id", "event_id").where(
        F.col("group_id").isNotNull())
    counts = d.groupBy("group_id").agg(F.count(F.lit(1)).alias("n_records"),
                                       F.count_distinct("event_id").alias("n_events"))
    total = counts.select(F.sum("n_records")).scalar()
    top = counts.orderBy(F.desc("n_records"), F.asc("group_id")).limit(k)
    w = Window.orderBy(F.desc("n_records"), F.asc("group_id"))
    return top.select(F.row_number().over(w).cast("int").alias("rank_no"), "group_id",
                      "n_records", "n_events", (F.col("n_records") / total).alias("share"))


def topic_popularity_hourly(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per topic name and record hour: records listing it and distinct groups."""
    d = _distinct_docs(spark, tables_dir, "record_ts", "group_id", "topic_names").where(
        F.col("topic_names").isNotNull())
    names = d.select(hour_start(F.col("record_ts")).alias("hour_start"), "group_id",
                     F.explode(F.array_distinct("topic_names")).alias("topic_name"))
    return (names.where(F.col("topic_name").isNotNull())
            .groupBy("topic_name", "hour_start")
            .agg(F.count(F.lit(1)).alias("n_records"),
                 F.count_distinct("group_id").alias("n_groups")))


def us_events_by_state_hourly(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hourly US feed rows, events and groups per published state name."""
    parsed = parsed_feed(spark, tables_dir)
    us = fd.us_event_feed(parsed, keep=[*RECORD_KEY, "record_ts"])
    d = distinct_records(us.select(*RECORD_KEY, "record_ts", "group_state",
                                   F.col("event.event_id").alias("event_id"), "group_id"))
    return d.groupBy("group_state", hour_start(F.col("record_ts")).alias("hour_start")).agg(
        F.count(F.lit(1)).alias("n_rows"), F.count_distinct("event_id").alias("n_events"),
        F.count_distinct("group_id").alias("n_groups"))


def programming_share_by_country(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per country text: documents, programming documents and their share."""
    d = _distinct_docs(spark, tables_dir, "group_country", "topic_names").where(
        F.col("group_country").isNotNull())
    agg = d.groupBy("group_country").agg(
        F.count(F.lit(1)).alias("n_documents"),
        F.count_if(is_programming(F.col("topic_names"))).alias("n_programming"))
    return agg.withColumn("share", F.col("n_programming") / F.col("n_documents"))


def event_rsvp_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per event: yes and no replies and guests of yes replies, each reply id once."""
    return reply_totals(parsed_feed(spark, tables_dir))


def first_replies(parsed: DataFrame, columns: list[str]) -> DataFrame:
    """The given columns of each reply id's first record; copies and re-sends repeat the id."""
    parsed = parsed.where(
        F.col("has_document") & F.col("event_id").isNotNull() & F.col("rsvp_id").isNotNull())
    order = F.struct("arrival_ts", "topic", "kafka_partition", "kafka_offset")
    return parsed.groupBy("rsvp_id").agg(F.min_by(F.struct(*columns), order).alias("r")).select("rsvp_id", "r.*")


def reply_totals(parsed: DataFrame) -> DataFrame:
    """Replies per event, from the first record of each reply id."""
    first = first_replies(parsed, ["event_id", "response", "guests"])
    yes = F.col("response") == "yes"
    return first.groupBy("event_id").agg(
        F.count_if(yes).alias("n_yes"),
        F.count_if(F.col("response") == "no").alias("n_no"),
        F.coalesce(F.sum(F.when(yes, F.coalesce("guests", F.lit(0)))), F.lit(0))
        .cast("bigint").alias("guests_yes"))


def city_name_variants(spark: SparkSession, tables_dir: str) -> DataFrame:
    """City spellings that differ only by case or surrounding white space."""
    rows = parsed_feed(spark, tables_dir).where(F.col("has_document")
                                                & F.col("group_city").isNotNull())
    key = F.lower(F.regexp_replace("group_city", r"(?U)^\s+|\s+$", ""))
    keyed = rows.select(key.alias("city_key"), "group_city")
    agg = set_per_key(keyed, ["city_key"], "group_city", out="variants",
                      counts={"n_rows": "group_city"})
    return agg.where(F.size("variants") >= 2)


def feed_replay_dedup(spark: SparkSession, tables_dir: str, table: str | None = None) -> DataFrame:
    """One row per broker record, written as a table keyed by record; re-sends are kept.

    ``table`` is the folder to write, by default a new one below the shared checkpoint folder.
    """
    table = table or run_dir(spark, "replay_dedup")
    # Dealt out by record key first, so removing copies and writing need no further shuffle.
    write_table(distinct_records(feed(spark, tables_dir).repartition(*RECORD_KEY)), table, RECORD_KEY,
                partition_by=["topic"], dealt=True)
    return spark.read.parquet(table).select(
        "topic", "kafka_partition", "kafka_offset", "record_ts", "arrival_ts", "msg_key", "value")


def arrival_lag_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate arrival-lag quantiles per topic and arrival hour."""
    d = distinct_records(feed(spark, tables_dir).select(*RECORD_KEY, "record_ts", "arrival_ts"))
    d = d.select("topic", hour_start(F.col("arrival_ts")).alias("hour_start"),
                 lag_ms().alias("lag_ms"))
    q = F.percentile_approx("lag_ms", [0.5, 0.95, 0.99], 10000)
    return d.groupBy("topic", "hour_start").agg(
        F.count(F.lit(1)).alias("n_records"), q.alias("q"), F.max("lag_ms").alias("max_lag_ms"),
    ).select("topic", "hour_start", "n_records", F.col("q")[0].alias("p50_ms"),
             F.col("q")[1].alias("p95_ms"), F.col("q")[2].alias("p99_ms"), "max_lag_ms")


def partition_minute_throughput(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per partition and arrival minute: records, bytes and offset range."""
    d = distinct_records(feed(spark, tables_dir).select(
        *RECORD_KEY, "arrival_ts", F.coalesce(F.octet_length("value"), F.lit(0)).alias("nb")))
    return d.groupBy("topic", "kafka_partition",
                     minute_start(F.col("arrival_ts")).alias("minute_start")).agg(
        F.count(F.lit(1)).alias("n_records"), F.sum("nb").cast("bigint").alias("n_bytes"),
        F.min("kafka_offset").alias("min_offset"), F.max("kafka_offset").alias("max_offset"))


def arrival_burst_minutes(spark: SparkSession, tables_dir: str, window_minutes: int = 60,
                          sigmas: float = 4.0, min_records: int = 10) -> DataFrame:
    """Arrival minutes far above the level of the preceding hour.

    The per-minute series has one row per minute of the feed's span (bounded
    by time, not by rows), so the trailing window over it is cheap; empty
    minutes come from a generated minute sequence joined to the counts.
    """
    d = distinct_records(feed(spark, tables_dir).select(*RECORD_KEY, "arrival_ts"))
    counts = d.groupBy(minute_start(F.col("arrival_ts")).alias("minute_start")).agg(
        F.count(F.lit(1)).alias("n_records")).checkpoint()
    span = counts.agg(F.min("minute_start").alias("lo"), F.max("minute_start").alias("hi"))
    minutes = span.select(F.explode(F.sequence("lo", "hi", F.expr("INTERVAL 1 MINUTE")))
                          .alias("minute_start"))
    series = minutes.join(counts, "minute_start", "left").fillna(0, ["n_records"])
    w = Window.orderBy("minute_start").rowsBetween(-window_minutes, -1)
    stats = series.select(
        "minute_start", "n_records",
        F.count(F.lit(1)).over(w).alias("n_prev"),
        F.avg("n_records").over(w).alias("baseline_mean"),
        F.stddev_pop("n_records").over(w).alias("baseline_std"))
    return stats.where(
        (F.col("n_prev") == window_minutes)
        & (F.col("n_records") > F.col("baseline_mean") + sigmas * F.col("baseline_std"))
        & (F.col("n_records") >= min_records)
    ).select("minute_start", "n_records", "baseline_mean", "baseline_std")


# Reference SQL (DuckDB, tables registered as views under their names).

REPLAY_DEDUP_SQL = """
SELECT DISTINCT topic, kafka_partition, kafka_offset, record_ts, arrival_ts, msg_key, value
FROM feed_records
"""

PARTITION_MINUTE_THROUGHPUT_SQL = """
WITH recs AS (SELECT DISTINCT topic, kafka_partition, kafka_offset, arrival_ts, value
              FROM feed_records)
SELECT topic, kafka_partition, date_trunc('minute', arrival_ts) AS minute_start,
       count(*) AS n_records, sum(coalesce(strlen(value), 0))::BIGINT AS n_bytes,
       min(kafka_offset) AS min_offset, max(kafka_offset) AS max_offset
FROM recs GROUP BY ALL
"""

ARRIVAL_BURST_MINUTES_SQL = """
WITH recs AS (SELECT DISTINCT topic, kafka_partition, kafka_offset, arrival_ts FROM feed_records),
counts AS (SELECT date_trunc('minute', arrival_ts) AS m, count(*) AS n FROM recs GROUP BY 1),
span AS (SELECT min(m) AS lo, max(m) AS hi FROM counts),
minutes AS (SELECT unnest(generate_series(lo, hi, INTERVAL 1 MINUTE)) AS m FROM span),
series AS (SELECT minutes.m, coalesce(counts.n, 0) AS n
           FROM minutes LEFT JOIN counts USING (m)),
stats AS (
  SELECT m, n,
         count(*) OVER w AS n_prev, avg(n) OVER w AS baseline_mean,
         stddev_pop(n) OVER w AS baseline_std
  FROM series
  WINDOW w AS (ORDER BY m ROWS BETWEEN 60 PRECEDING AND 1 PRECEDING))
SELECT m AS minute_start, n AS n_records, baseline_mean, baseline_std
FROM stats
WHERE n_prev = 60 AND n > baseline_mean + 4 * baseline_std AND n >= 10
"""
