"""Event-time parsing, the feed's fixed time text, and window labels (UTC session)."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Java-style text form the feeds publish, e.g. "Wed Jul 03 09:46:40 UTC 2024".
EVENT_TIME_PATTERN = "EEE MMM dd HH:mm:ss 'UTC' yyyy"

# Epoch milliseconds of 0001-01-01T00:00:00Z and 9999-12-31T23:59:59.999Z: the
# range a Spark timestamp with a four-digit year can hold.
MIN_TIMESTAMP_MS = -62135596800000
MAX_TIMESTAMP_MS = 253402300799999

_INTEGER_TEXT = r"^\s*(-?[0-9]+)\s*$"


def integer_text_to_long(text: Column) -> Column:
    """An optional minus and digits, with surrounding white space, as a 64-bit integer.

    Anything else (fractions, exponents, words, out-of-range values) gives null.
    A JSON integer reaches here as its digits, a JSON float as Spark's double
    text, which always holds a point or an exponent and so never matches.
    """
    digits = F.regexp_extract(text, _INTEGER_TEXT, 1)
    return F.when(text.isNotNull(), digits.try_cast("bigint"))


def millis_to_timestamp(ms: Column) -> Column:
    """Epoch milliseconds as a timestamp, null outside years 1 to 9999."""
    return F.when(ms.between(MIN_TIMESTAMP_MS, MAX_TIMESTAMP_MS), F.timestamp_millis(ms))


def event_time_text(ms: Column) -> Column:
    """Epoch milliseconds in the published text form; milliseconds are dropped."""
    return F.date_format(millis_to_timestamp(ms), EVENT_TIME_PATTERN)


def calendar_label(ts: Column) -> list[Column]:
    """0-based month, day of month, hour and minute of a UTC timestamp."""
    return [
        (F.month(ts) - 1).cast("int").alias("month"),
        F.dayofmonth(ts).cast("int").alias("day_of_the_month"),
        F.hour(ts).cast("int").alias("hour"),
        F.minute(ts).cast("int").alias("minute"),
    ]


def minute_start(ts: Column) -> Column:
    return F.date_trunc("minute", ts)


def hour_start(ts: Column) -> Column:
    return F.date_trunc("hour", ts)
