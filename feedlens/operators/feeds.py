"""The two record feeds and the per-row checks behind them.

Each output validates for itself: a document can miss fields one feed needs
and still reach the other feed or the city windows, so there is no shared
"valid rows" filter. All functions take the output of ``parse_feed``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedlens.functions.states import state_name
from feedlens.functions.timefmt import event_time_text
from feedlens.functions.topics import is_programming

# Fields both feeds need, in the order the missing-field report lists them.
REQUIRED_TEXT = ["event_name", "event_id", "event_time_ms", "group_city",
                 "group_country", "group_id", "group_name"]

US_FEED_COLUMNS = ["event", "group_city", "group_country", "group_id", "group_name", "group_state"]
PROGRAMMING_FEED_COLUMNS = ["event", "group_topics", "group_city", "group_country",
                            "group_id", "group_name", "group_state"]


def is_us(country: Column | None = None, code: str = "us") -> Column:
    """Country equals the code ignoring case, untrimmed; null is not a match."""
    country = F.col("group_country") if country is None else country
    return F.coalesce(F.lower(country) == code.lower(), F.lit(False))


def _complete() -> Column:
    cond = F.col("has_document")
    for name in REQUIRED_TEXT:
        cond = cond & F.col(name).isNotNull()
    return cond


def us_ok() -> Column:
    return F.coalesce(_complete() & is_us() & F.col("group_state").isNotNull(), F.lit(False))


def topic_ok(topics: list[str] | None = None) -> Column:
    state_ok = ~is_us() | F.col("group_state").isNotNull()
    return F.coalesce(_complete() & F.col("topic_names").isNotNull() & state_ok
                      & is_programming(F.col("topic_names"), topics), F.lit(False))


def city_ok() -> Column:
    return F.coalesce(F.col("has_document") & F.col("group_city").isNotNull(), F.lit(False))


def published_state() -> Column:
    """The state the feeds publish: the dictionary name for US rows, '' elsewhere."""
    return F.when(is_us(), state_name(F.col("group_state"))).otherwise(F.lit(""))


def _event() -> Column:
    return F.struct(F.col("event_name"), F.col("event_id"),
                    event_time_text(F.col("event_time_ms")).alias("time")).alias("event")


def us_event_feed(parsed: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """Complete US documents reshaped, with the state code expanded to its name."""
    return parsed.where(us_ok()).select(
        *(keep or []), _event(), "group_city", "group_country", "group_id", "group_name",
        state_name(F.col("group_state")).alias("group_state"))


def programming_event_feed(parsed: DataFrame, keep: list[str] | None = None,
                           topics: list[str] | None = None) -> DataFrame:
    """Complete documents, any country, whose group lists a programming topic."""
    return parsed.where(topic_ok(topics)).select(
        *(keep or []), _event(), F.col("topic_names").alias("group_topics"), "group_city",
        "group_country", "group_id", "group_name", published_state().alias("group_state"))


def missing_fields() -> Column:
    """Names of the required fields a document lacks, in a fixed order."""
    checks = [F.when(F.col(c).isNull(), F.lit("event_time" if c == "event_time_ms" else c))
              for c in REQUIRED_TEXT]
    checks.append(F.when(is_us() & F.col("group_state").isNull(), F.lit("group_state")))
    checks.append(F.when(F.col("topic_names").isNull(), F.lit("group_topics")))
    return F.filter(F.array(*checks), lambda x: x.isNotNull())
