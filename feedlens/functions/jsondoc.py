"""Strict parsing of one feed value into the payload fields the outputs read.

A value holds a document when, after leading white space, it begins with one
complete strict JSON object (double quotes, no NaN, no comments); text after
the object is ignored. Spark's JSON reader already stops after the first
value, so one ``from_json`` call does the work. Its corrupt-record column is
set both for syntax errors and for fields of an unexpected JSON type; the
second, field-free parse (the *syntax gate*) runs only for flagged rows and
tells the two apart, so a badly typed field never costs a whole document.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import (ArrayType, LongType, StringType, StructField,
                               StructType)

CORRUPT = "_corrupt"

# Reader options that make Spark's JSON parser strict.
STRICT_JSON = {
    "mode": "PERMISSIVE",
    "columnNameOfCorruptRecord": CORRUPT,
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "allowUnquotedFieldNames": "false",
    "allowComments": "false",
    "allowNumericLeadingZeros": "false",
    "allowBackslashEscapingAnyCharacter": "false",
    "allowUnquotedControlChars": "false",
}

_S = StringType()

EVENT_SCHEMA = StructType([
    StructField("event_name", _S),
    StructField("event_id", _S),
    StructField("time", _S),
])

GROUP_SCHEMA = StructType([
    StructField("group_city", _S),
    StructField("group_country", _S),
    StructField("group_id", _S),
    StructField("group_name", _S),
    StructField("group_state", _S),
    StructField("group_topics", ArrayType(StructType([StructField("topic_name", _S)]))),
])

# Only the fields some output reads. Text leaves take any JSON scalar as its
# text and an object or array as compact JSON, which is the published form.
DOCUMENT_SCHEMA = StructType([
    StructField("event", EVENT_SCHEMA),
    StructField("group", GROUP_SCHEMA),
    StructField("rsvp_id", LongType()),
    StructField("response", _S),
    StructField("guests", LongType()),
    StructField(CORRUPT, _S),
])

MEMBER_SCHEMA = StructType([StructField("member", StructType([StructField("member_id", LongType())]))])

GATE_SCHEMA = StructType([StructField(CORRUPT, _S)])

# Spark prints JSON numbers with a fraction or exponent in its own form. To get them as written, every
# number outside of strings is put in quotes and the text fields are parsed again.
_NUMBERS = r'\G((?:[^"0-9-]++|"[^"\\]*+(?:\\.[^"\\]*+)*+")*+)(-?[0-9][0-9.eE+-]*+)'
# A number beyond double range is printed as an infinity in quotes.
_REPRINTED = r'^(-?[0-9]+\.[0-9]+(E-?[0-9]+)?|"-?Infinity")$'

TEXT_SCHEMA = StructType([StructField("event", EVENT_SCHEMA), StructField("group", GROUP_SCHEMA)])


def parse_document(value: Column) -> Column:
    """The value parsed against DOCUMENT_SCHEMA (with partial rows for type errors)."""
    return F.from_json(value, DOCUMENT_SCHEMA, STRICT_JSON)


def has_document(value: Column, parsed: Column) -> Column:
    """True when the value begins with one complete strict JSON object."""
    syntax_ok = F.from_json(value, GATE_SCHEMA, STRICT_JSON)[CORRUPT].isNull()
    return (F.when(parsed.isNull(), F.lit(False))
            .when(parsed[CORRUPT].isNull(), F.lit(True))
            .otherwise(F.coalesce(syntax_ok, F.lit(False))))


def member_id(value: Column) -> Column:
    """Who sent the reply, if the document gives an integer."""
    return F.from_json(value, MEMBER_SCHEMA, STRICT_JSON)["member"]["member_id"]


def topic_names(group_topics: Column) -> Column:
    """Each topic's name in order, or null unless every element is an object."""
    all_objects = F.forall(group_topics, lambda t: t.isNotNull())
    return F.when(group_topics.isNotNull() & all_objects,
                  F.transform(group_topics, lambda t: t["topic_name"]))


def _texts(doc: Column) -> list[Column]:
    return [doc[part.name][field.name] for part in TEXT_SCHEMA for field in part.dataType
            if isinstance(field.dataType, StringType)]


def written_numbers(value: Column, doc: Column) -> Column:
    """The document with numbers as written, for values in which a text field holds a reprinted one."""
    names = F.transform(doc["group"]["group_topics"], lambda t: t["topic_name"])
    texts = F.concat(F.array(*_texts(doc)), F.coalesce(names, F.array().cast("array<string>")))
    return F.when(F.exists(texts, lambda t: F.coalesce(t.rlike(_REPRINTED), F.lit(False))), F.from_json(
        F.regexp_replace(value, _NUMBERS, '$1"$2"'), TEXT_SCHEMA, STRICT_JSON))


def as_written(text: Column, written: Column) -> Column:
    """A text field of the document, or of ``written`` if Spark reprinted it."""
    return F.when(text.rlike(_REPRINTED), F.coalesce(written, text)).otherwise(text)
