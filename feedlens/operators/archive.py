"""Reading the archive back: one message per archived line, and what it holds.

An archive line is ``{"value":"<message>"}``: the published message, itself
pretty-printed JSON, encoded a second time as a JSON string.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, IntegerType, StringType, StructField, StructType

from feedlens.functions.jsondoc import CORRUPT, STRICT_JSON, has_document
from feedlens.functions.states import state_name
from feedlens.functions.timefmt import EVENT_TIME_PATTERN, hour_start

_LINE_SCHEMA = StructType([StructField("value", StringType())])

EVENT_MESSAGE_SCHEMA = StructType([
    StructField("event", StructType([StructField("event_name", StringType()),
                                     StructField("event_id", StringType()),
                                     StructField("time", StringType())])),
    StructField("group_topics", ArrayType(StringType())),
    StructField("group_city", StringType()),
    StructField("group_country", StringType()),
    StructField("group_id", StringType()),
    StructField("group_name", StringType()),
    StructField("group_state", StringType()),
])

CITY_MESSAGE_SCHEMA = StructType([
    StructField("month", IntegerType()),
    StructField("day_of_the_month", IntegerType()),
    StructField("hour", IntegerType()),
    StructField("minute", IntegerType()),
    StructField("cities", ArrayType(StringType())),
])

# Offsets in hours of the zone names archived event times were written with.
ZONE_OFFSETS = {"UTC": 0, "PST": -8, "PDT": -7, "CET": 1, "CEST": 2, "EST": -5, "EDT": -4}

_TIME_TEXT = r"^[A-Za-z]{3} ([A-Za-z]{3}) ([0-9]{2}) ([0-9]{2}:[0-9]{2}:[0-9]{2}) ([A-Za-z]+) ([0-9]{4})$"


def archive_topic(file_path: Column) -> Column:
    """The folder name after ``results/``: the result topic the line came from."""
    seg = F.regexp_extract(file_path, r"results/([^/]+)", 1)
    return F.when(seg != "", seg)


def decode_lines(lines: DataFrame) -> DataFrame:
    """Add ``topic`` and ``message``: the string under ``value``, else null.

    The value's JSON type is read from a VARIANT so that a number or an object
    under ``value`` is not mistaken for a message.
    """
    doc = F.from_json(F.col("line"), "value VARIANT", {**STRICT_JSON, "mode": "PERMISSIVE"})
    v = doc["value"]
    message = F.when(F.schema_of_variant(v) == "STRING", F.variant_get(v, "$", "string"))
    return lines.withColumn("topic", archive_topic(F.col("file_path"))).withColumn("message", message)


def zone_offset(zone: Column) -> Column:
    m = F.create_map(*[F.lit(x) for kv in ZONE_OFFSETS.items() for x in kv])
    return F.try_element_at(m, zone).cast("int")


def zone_of(time_text: Column) -> Column:
    """The fifth space-separated token of an archived time text."""
    return F.try_element_at(F.split(time_text, " "), F.lit(5))


def parse_time_text(time_text: Column) -> Column:
    """`Tue Apr 07 11:33:30 UTC 2026` as a UTC instant; null when it does not fit."""
    fits = time_text.rlike(_TIME_TEXT)
    local = F.concat_ws(" ", *[F.regexp_extract(time_text, _TIME_TEXT, i) for i in (5, 1, 2, 3)])
    ts = F.try_to_timestamp(local, F.lit("yyyy MMM dd HH:mm:ss"))
    offset = zone_offset(F.regexp_extract(time_text, _TIME_TEXT, 4))
    return F.when(fits & offset.isNotNull(),
                  F.timestamp_add("HOUR", -offset, ts))


def event_messages(decoded: DataFrame) -> DataFrame:
    """Archived US and programming messages as typed event rows."""
    msgs = decoded.where(F.col("topic").isin("feed.us", "feed.programming")
                         & F.col("message").isNotNull())
    schema = StructType(EVENT_MESSAGE_SCHEMA.fields + [StructField(CORRUPT, StringType())])
    doc = F.from_json(F.col("message"), schema, STRICT_JSON)
    staged = msgs.select("topic", "message", F.explode(F.array(doc)).alias("m"))
    ok = has_document(F.col("message"), F.col("m"))
    return staged.where(ok).select(
        "topic",
        F.col("m.event.event_name").alias("event_name"),
        F.col("m.event.event_id").alias("event_id"),
        F.col("m.event.time").alias("time_text"),
        parse_time_text(F.col("m.event.time")).alias("event_time"),
        F.col("m.group_city").alias("group_city"),
        F.col("m.group_country").alias("group_country"),
        F.col("m.group_id").alias("group_id"),
        F.col("m.group_name").alias("group_name"),
        F.col("m.group_state").alias("group_state"),
        F.when(F.col("topic") == "feed.programming", F.col("m.group_topics"))
        .alias("group_topics"),
    )


def replayed_feed(messages: DataFrame) -> DataFrame:
    """Typed event rows in the form the feeds publish today, with the hour of the event.

    Some hosts wrote times in their own zone and states as codes. Times that
    can't be read and states that aren't codes stay as they are.
    """
    time = F.coalesce(F.date_format("event_time", EVENT_TIME_PATTERN), F.col("time_text"))
    return messages.select(
        "topic", hour_start(F.col("event_time")).alias("event_hour"),
        F.struct("event_name", "event_id", time.alias("time")).alias("event"),
        "group_topics", "group_city", "group_country", "group_id", "group_name",
        F.coalesce(state_name(F.col("group_state")), F.col("group_state")).alias("group_state"))


def city_messages(decoded: DataFrame) -> DataFrame:
    """Archived city summaries with integer label parts and a city list."""
    msgs = decoded.where((F.col("topic") == "feed.cities") & F.col("message").isNotNull())
    doc = F.from_json(F.col("message"), CITY_MESSAGE_SCHEMA, STRICT_JSON)
    staged = msgs.select("message", F.explode(F.array(doc)).alias("m"))
    cond = F.col("m").isNotNull() & F.col("m.cities").isNotNull()
    for part in ["month", "day_of_the_month", "hour", "minute"]:
        cond = cond & F.col(f"m.{part}").isNotNull()
    return staged.where(cond).select(
        "message", "m.month", "m.day_of_the_month", "m.hour", "m.minute", "m.cities")
