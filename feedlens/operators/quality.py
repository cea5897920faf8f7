"""Feed quality: outcome counts and the JSON types fields arrive in."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedlens.functions.jsondoc import STRICT_JSON

# Payload fields whose JSON type is tracked, as (name, parent, key).
DRIFT_FIELDS = [
    ("event", None, "event"),
    ("event.event_name", "event", "event_name"),
    ("event.event_id", "event", "event_id"),
    ("event.time", "event", "time"),
    ("group", None, "group"),
    ("group.group_city", "group", "group_city"),
    ("group.group_country", "group", "group_country"),
    ("group.group_id", "group", "group_id"),
    ("group.group_name", "group", "group_name"),
    ("group.group_state", "group", "group_state"),
    ("group.group_topics", "group", "group_topics"),
]

# Parsed text column holding each scalar field, used to tell integers from
# other numbers: Spark prints JSON integers as digits and floats with a point.
_TEXT_OF = {
    "event.event_name": "event_name", "event.event_id": "event_id", "event.time": "raw_time",
    "group.group_city": "group_city", "group.group_country": "group_country",
    "group.group_id": "group_id", "group.group_name": "group_name",
    "group.group_state": "group_state",
}

_INTEGER_TYPES = ["TINYINT", "SMALLINT", "INT", "BIGINT"]


def json_type(v: Column, text: Column | None) -> Column:
    """absent, null, string, integer, number, boolean, object or array."""
    t = F.schema_of_variant(v)
    numeric = t.isin(*_INTEGER_TYPES) | t.startswith("DECIMAL") | t.isin("DOUBLE", "FLOAT")
    if text is not None:
        integer = numeric & text.rlike(r"^-?[0-9]+$")
    else:
        integer = t.isin(*_INTEGER_TYPES)
    return (F.when(v.isNull(), F.lit("absent"))
            .when(t == "VOID", F.lit("null"))
            .when(t == "STRING", F.lit("string"))
            .when(t == "BOOLEAN", F.lit("boolean"))
            .when(t.startswith("OBJECT"), F.lit("object"))
            .when(t.startswith("ARRAY"), F.lit("array"))
            .when(integer, F.lit("integer"))
            .when(numeric, F.lit("number"))
            .otherwise(F.lit("other")))


def field_types(parsed_docs: DataFrame) -> DataFrame:
    """One row per (document, field) with the field's JSON type.

    Needs ``parse_feed`` columns plus the original ``value``; the containers
    are re-read as VARIANT, which keeps each value's JSON type.
    """
    v = F.from_json(F.col("value"), "event VARIANT, `group` VARIANT", STRICT_JSON)
    staged = parsed_docs.withColumn("_v", F.explode(F.array(v)))
    pairs = []
    for name, parent, key in DRIFT_FIELDS:
        if parent is None:
            node = F.col("_v")[key]
        else:
            node = F.try_variant_get(F.col("_v")[parent], f"$.{key}", "variant")
        text = F.col(_TEXT_OF[name]) if name in _TEXT_OF else None
        pairs.append(F.struct(F.lit(name).alias("field"), json_type(node, text).alias("json_type")))
    return staged.select("topic", F.explode(F.array(*pairs)).alias("f")).select(
        "topic", "f.field", "f.json_type")
