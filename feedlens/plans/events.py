"""Event and group state: reschedules, latest versions, directories, sessions, upserts."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from feedlens.functions.jsondoc import member_id
from feedlens.functions.timefmt import hour_start, millis_to_timestamp, minute_start
from feedlens.operators import upsert as up
from feedlens.operators.history import value_runs
from feedlens.operators.records import distinct_records
from feedlens.operators.sessions import gap_sessions
from feedlens.operators.windows import counting_rows, set_per_key
from feedlens.plans.common import parsed_feed
from feedlens.plans.rollups import first_replies, reply_totals
from feedlens.session import run_dir
from feedlens.sources.tables import RECORD_KEY

_ORDER = ["record_ts", "arrival_ts", "topic", "kafka_partition", "kafka_offset"]


def event_reschedule_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Events announced with at least two different scheduled times."""
    rows = parsed_feed(spark, tables_dir).where(
        F.col("has_document") & F.col("event_id").isNotNull()
        & F.col("event_time_ms").isNotNull())
    order = F.struct(*_ORDER)
    agg = rows.groupBy("event_id").agg(
        F.min_by("event_time_ms", order).alias("first_time_ms"),
        F.max_by("event_time_ms", order).alias("last_time_ms"),
        F.count_distinct("event_time_ms").alias("n_times"))
    return agg.where(F.col("n_times") >= 2)


# -- deliveries -------------------------------------------------------------

def _apply_hourly(spark: SparkSession, parsed: DataFrame, table: str, prepare, merge) -> None:
    """Store the feed's arrival hours as deliveries, reduced to one row per key, and merge them.

    All but the last hour make the table, which the last hour then updates.
    """
    tagged = parsed.withColumn(up.DELIVERY, F.date_format(hour_start(F.col("arrival_ts")), "yyyy-MM-dd'T'HH"))
    up.deliver(prepare(tagged, [up.DELIVERY]), table)
    hours = [r[0] for r in spark.read.parquet(f"{table}/received").select(
        F.col(up.DELIVERY).cast("string")).orderBy(F.desc(up.DELIVERY)).limit(2).collect()]
    for last in [*hours[1:], None]:
        up.merge_deliveries(spark, table, merge, last)


# -- latest event versions ------------------------------------------------------

def _event_rows(delivery: DataFrame, by: list[str] = ()) -> DataFrame:
    d = distinct_records(delivery.where(F.col("has_document") & F.col("event_id").isNotNull())
                         .select(*RECORD_KEY, *by, "record_ts", "arrival_ts", "event_id",
                                 "event_name", "event_time_ms", "group_id"))
    return d.groupBy(*by, "event_id").agg(
        F.max(F.struct(*_ORDER, "event_name", "event_time_ms", "group_id")).alias("latest"),
        F.count(F.lit(1)).alias("n_records"),
        F.collect_set("event_name").alias("names"))


def _merge_events(rows: DataFrame) -> DataFrame:
    return rows.groupBy("event_id").agg(
        F.max("latest").alias("latest"), F.sum("n_records").alias("n_records"),
        F.array_distinct(F.flatten(F.collect_list("names"))).alias("names"))


def event_latest_version(spark: SparkSession, tables_dir: str) -> DataFrame:
    """An events table upserted hour by hour with each event's latest version."""
    parsed = parsed_feed(spark, tables_dir)
    table = run_dir(spark, "event_latest_version")
    _apply_hourly(spark, parsed, table, _event_rows, _merge_events)
    t = up.read_table(spark, table)
    return t.select("event_id", "latest.event_name", "latest.event_time_ms", "latest.group_id",
                    "latest.record_ts", F.col("n_records").cast("bigint"),
                    F.size("names").cast("bigint").alias("n_names"))


# -- event versions over time -----------------------------------------------------

_VERSION = ["event_name", "event_time_ms"]


def _announcements(delivery: DataFrame, by: list[str] = ()) -> DataFrame:
    return distinct_records(delivery.where(F.col("has_document") & F.col("event_id").isNotNull())
                            .select(*RECORD_KEY, *by, "record_ts", "arrival_ts", "event_id", *_VERSION))


def event_versions(announcements: DataFrame) -> DataFrame:
    """Each version of an event with the time it was valid.

    Announcements are first reduced to runs within an hour, so an event with
    very many of them is spread over tasks.
    """
    rows = announcements.select("event_id", F.struct(*_ORDER).alias("at"), *_VERSION, F.lit(1).alias("n_records"),
                                hour_start(F.col("record_ts")).alias("hour"))
    hourly = value_runs(rows, ["event_id", "hour"], "at", _VERSION, "n_records").drop("hour")
    along = Window.partitionBy("event_id").orderBy("at")
    return value_runs(hourly, ["event_id"], "at", _VERSION, "n_records").select(
        "event_id", F.row_number().over(along).alias("version_no"), *_VERSION,
        F.col("at.record_ts").alias("valid_from"), F.lead("at.record_ts").over(along).alias("valid_to"), "n_records")


def event_version_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every announced version of each event, from a table of announcements kept current by delivery.

    The versions follow from the stored announcements, so late and repeated
    deliveries correct them.
    """
    table = run_dir(spark, "event_version_history")
    _apply_hourly(spark, parsed_feed(spark, tables_dir), table, _announcements, distinct_records)
    return event_versions(up.read_table(spark, table))


# -- group directory ----------------------------------------------------------

_GROUP_FIELDS = ["group_name", "group_city", "group_country", "group_state", "topic_names"]


def _group_rows(delivery: DataFrame, by: list[str] = ()) -> DataFrame:
    d = distinct_records(delivery.where(F.col("has_document") & F.col("group_id").isNotNull())
                         .select(*RECORD_KEY, *by, "record_ts", "arrival_ts", "group_id",
                                 *_GROUP_FIELDS))
    return d.groupBy(*by, "group_id").agg(
        F.max(F.struct(*_ORDER, *_GROUP_FIELDS)).alias("latest"),
        F.min("record_ts").alias("first_seen_ts"), F.max("record_ts").alias("last_seen_ts"),
        F.count(F.lit(1)).alias("n_records"))


def _merge_groups(rows: DataFrame) -> DataFrame:
    return rows.groupBy("group_id").agg(
        F.max("latest").alias("latest"), F.min("first_seen_ts").alias("first_seen_ts"),
        F.max("last_seen_ts").alias("last_seen_ts"), F.sum("n_records").alias("n_records"))


def latest_group_rows(parsed: DataFrame) -> DataFrame:
    """Each group's latest record fields, over distinct records (batch form)."""
    return _group_rows(parsed, [])


def group_directory_upsert(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A group directory upserted hour by hour with each group's latest details."""
    parsed = parsed_feed(spark, tables_dir)
    table = run_dir(spark, "group_directory")
    _apply_hourly(spark, parsed, table, _group_rows, _merge_groups)
    t = up.read_table(spark, table)
    return t.select("group_id", *[F.col(f"latest.{c}").alias(c) for c in _GROUP_FIELDS],
                    "first_seen_ts", "last_seen_ts", F.col("n_records").cast("bigint"))


# -- events ahead ---------------------------------------------------------------

def upcoming_event_listing(spark: SparkSession, tables_dir: str, moment: datetime | None = None) -> DataFrame:
    """Events scheduled after a moment, by default the feed's last arrival, with their group and replies."""
    parsed = parsed_feed(spark, tables_dir).select(
        *RECORD_KEY, "record_ts", "arrival_ts", "has_document", "event_id", "event_name", "event_time_ms", "group_id",
        *_GROUP_FIELDS, "rsvp_id", "response", "guests").checkpoint()
    after = F.lit(moment) if moment else parsed.select(F.max("arrival_ts")).scalar()
    ahead = _event_rows(parsed).select("event_id", "latest.event_name", "latest.event_time_ms", "latest.group_id").where(
        F.col("event_time_ms") > F.unix_millis(after))
    groups = _group_rows(parsed).select("group_id", *[f"latest.{c}" for c in _GROUP_FIELDS])
    replies = ["n_yes", "n_no", "guests_yes"]
    return (ahead.join(groups, "group_id", "left").join(reply_totals(parsed), "event_id", "left")
            .select("event_id", "event_name", millis_to_timestamp(F.col("event_time_ms")).alias("event_time"), "group_id",
                    "group_name", "group_city", "group_country", "topic_names",
                    *[F.coalesce(c, F.lit(0)).alias(c) for c in replies]))


def replies_to_moved_events(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The yes replies given for a time at which the event no longer takes place.

    An event that moved and moved back affects only the replies in between.
    """
    parsed = parsed_feed(spark, tables_dir).where("has_document and event_id is not null").select(
        *RECORD_KEY, "record_ts", "arrival_ts", "has_document", "event_id", "event_name", "event_time_ms", "group_id",
        "rsvp_id", "response", F.when(F.col("response") == "yes", member_id(F.col("value"))).alias("member_id")).checkpoint()
    replies = first_replies(parsed, ["event_id", "response", "event_time_ms", "member_id", "record_ts"]).where(
        "response = 'yes'").select("rsvp_id", "event_id", "member_id", F.col("record_ts").alias("replied_ts"),
                                   F.col("event_time_ms").alias("time_then_ms"))
    now = _event_rows(parsed).select("event_id", "latest.event_name", F.col("latest.event_time_ms").alias("time_now_ms"))
    return replies.join(now, "event_id").where("time_then_ms != time_now_ms").select(
        "rsvp_id", "event_id", "member_id", "event_name", "replied_ts", "time_then_ms", "time_now_ms")


# -- city windows by record time, upserted -------------------------------------

def _window_rows(delivery: DataFrame, by: list[str] = ()) -> DataFrame:
    rows = counting_rows(delivery).select(
        *by, minute_start(F.col("record_ts")).alias("window_start"), "group_city", "record_ts")
    sets = set_per_key(rows, [*by, "window_start"], "group_city",
                       maxes={"latest_record_ts": "record_ts"})
    return sets.withColumn("n_deliveries", F.lit(1))


def _merge_windows(rows: DataFrame) -> DataFrame:
    # Deliveries arrive pre-aggregated, so a key meets at most one stored row
    # and one delivery row here: the list of sets stays two long.
    return rows.groupBy("window_start").agg(
        F.array_distinct(F.flatten(F.collect_list("cities"))).alias("cities"),
        F.max("latest_record_ts").alias("latest_record_ts"),
        F.sum("n_deliveries").alias("n_deliveries"))


def city_window_upsert(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Record-time city windows kept current by merging each hourly delivery."""
    parsed = parsed_feed(spark, tables_dir)
    table = run_dir(spark, "city_window_upsert")
    _apply_hourly(spark, parsed, table, _window_rows, _merge_windows)
    t = up.read_table(spark, table)
    return t.select("window_start", F.array_sort("cities").alias("cities"), "latest_record_ts",
                    F.col("n_deliveries").cast("int"))


# -- sessions ------------------------------------------------------------------------

def group_activity_sessions(spark: SparkSession, tables_dir: str,
                            gap_minutes: int = 10) -> DataFrame:
    """Per group, sessions of activity separated by more than ten quiet minutes."""
    parsed = parsed_feed(spark, tables_dir).where(
        F.col("has_document") & F.col("group_id").isNotNull())
    rows = distinct_records(parsed.select(*RECORD_KEY, "group_id", "record_ts", "event_id")).checkpoint()
    s = gap_sessions(rows, "group_id", "record_ts", gap_minutes * 60, distinct_col="event_id")
    return s.select("group_id", "session_start", "session_end",
                    F.col("n_rows").cast("bigint"), F.col("n_event_id").cast("bigint")
                    .alias("n_events"))
