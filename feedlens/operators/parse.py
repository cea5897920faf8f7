"""Parse the feed once into flat payload columns.

``parse_feed`` is the single entry to the payload: every feed, window and
audit reads its columns, so one scan and one JSON parse serve all of them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedlens.functions import jsondoc
from feedlens.functions.timefmt import integer_text_to_long

# Flat columns added by parse_feed, in order.
PARSED_COLUMNS = [
    "has_document", "event_name", "event_id", "raw_time", "event_time_ms",
    "group_city", "group_country", "group_id", "group_name", "group_state",
    "topic_names", "rsvp_id", "response", "guests",
]


def parse_feed(df: DataFrame, value_col: str = "value") -> DataFrame:
    """Add the parsed payload columns; rows without a document get nulls.

    The parse and the document flag each sit behind a one-element
    ``explode``, which Catalyst cannot inline through: without those fences,
    filter pushdown and column collapsing would copy the ``from_json`` calls
    into every consumer.
    """
    value = F.col(value_col)
    staged = df.withColumn("_doc", F.explode(F.array(jsondoc.parse_document(value))))
    doc = F.col("_doc")
    ok = jsondoc.has_document(value, doc)
    written = F.col("_written")

    def part(c):
        return F.when(F.col("has_document"), c)

    def text(group, field):
        return part(jsondoc.as_written(doc[group][field], written[group][field]))

    # Fenced the same way, so the syntax gate runs at most once per row
    # instead of once per column that consults the flag.
    staged = staged.withColumn("has_document", F.explode(F.array(ok)))
    # And a third parse, only for documents with fractional numbers in text fields.
    staged = staged.withColumn("_written", F.explode(F.array(jsondoc.written_numbers(value, doc))))
    topics = F.transform(jsondoc.topic_names(doc["group"]["group_topics"]), lambda name, i: jsondoc.as_written(
        name, F.get(written["group"]["group_topics"], i)["topic_name"]))
    return (staged.select(
        *[c for c in df.columns],
        F.col("has_document"),
        text("event", "event_name").alias("event_name"),
        text("event", "event_id").alias("event_id"),
        text("event", "time").alias("raw_time"),
        integer_text_to_long(text("event", "time")).alias("event_time_ms"),
        text("group", "group_city").alias("group_city"),
        text("group", "group_country").alias("group_country"),
        text("group", "group_id").alias("group_id"),
        text("group", "group_name").alias("group_name"),
        text("group", "group_state").alias("group_state"),
        part(topics).alias("topic_names"),
        part(doc["rsvp_id"]).alias("rsvp_id"),
        part(doc["response"]).alias("response"),
        part(doc["guests"]).alias("guests"),
    ))


def documents(df: DataFrame, value_col: str = "value") -> DataFrame:
    """Parsed rows that hold a document."""
    return parse_feed(df, value_col).where(F.col("has_document"))
