"""Record-level routing: one base document changed one way at a time."""

import copy
import json

import pytest
from pyspark.sql import functions as F

from feedlens.operators import feeds as fd
from feedlens.operators.parse import parse_feed

# A made-up announcement used as the base of every case.
BASE = {"event": {"event_name": "Intro night", "event_id": "e1", "time": 1720000000999},
        "group": {"group_city": "Austin", "group_country": "us", "group_id": 42,
                  "group_name": "Coders", "group_state": "TX",
                  "group_topics": [{"topic_name": "Python", "extra": 1},
                                   {"topic_name": "Hiking"}]},
        "unused": True}

MISSING = object()


def variant(*changes):
    doc = copy.deepcopy(BASE)
    for path, value in changes:
        parent, key = path.rsplit(".", 1) if "." in path else (None, path)
        node = doc if parent is None else doc[parent]
        if value is MISSING:
            node.pop(key, None)
        else:
            node[key] = value
    return json.dumps(doc)


# (value, reaches US feed, reaches programming feed, counts for city windows, published state)
CASES = [
    (variant(), True, True, True, "Texas"),
    (variant(("group.group_country", "US")), True, True, True, "Texas"),
    (variant(("group.group_country", "gb")), False, True, True, ""),
    (variant(("group.group_country", "gb"), ("group.group_state", MISSING)), False, True, True, ""),
    (variant(("group.group_country", " us")), False, True, True, ""),
    (variant(("group.group_country", MISSING)), False, False, True, None),
    (variant(("group.group_state", MISSING)), False, False, True, None),
    (variant(("group.group_state", "tx")), True, True, True, None),
    (variant(("group.group_state", "AS")), True, True, True, None),
    (variant(("group.group_state", "AE")), True, True, True, "Armed forces - Europe"),
    (variant(("group.group_topics", MISSING)), True, False, True, "Texas"),
    (variant(("group.group_topics", [])), True, False, True, "Texas"),
    (variant(("group.group_topics", [{"topic_name": "python"}, {"topic_name": "JavaScript"}])),
     True, False, True, "Texas"),
    (variant(("group.group_topics", [{}, {"topic_name": "Java"}])), True, True, True, "Texas"),
    (variant(("group.group_topics", [{}, {"topic_name": "Hiking"}])), True, False, True, "Texas"),
    (variant(("group.group_topics", [None, {"topic_name": "Java"}])), True, False, True, "Texas"),
    (variant(("event", MISSING)), False, False, True, None),
    (variant(("event.time", None)), False, False, True, None),
    (variant(("event.time", "1720000000999")), True, True, True, "Texas"),
    (variant(("event.event_id", 7)), True, True, True, "Texas"),
    (variant(("group.group_name", MISSING)), False, False, True, None),
    (variant(("group.group_city", "")), True, True, True, "Texas"),
    (variant(("event", MISSING), ("group.group_topics", ["Java"])), False, False, True, None),
    ("", False, False, False, None),
    ("null", False, False, False, None),
    ('[{"group":{"group_city":"A"}}]', False, False, False, None),
    ("{'group':{'group_city':'A'}}", False, False, False, None),
    ('{"group":{"group_city":"A"}', False, False, False, None),
    ('{"group":{"group_city":"A"},"event":{"time":}}', False, False, False, None),
    ('{"group":{"group_city":"A"}} junk', False, False, True, None),
    ("{}", False, False, False, None),
    (variant(("group.group_city", MISSING)), False, False, False, None),
    (variant(("event.time", "soon")), False, False, True, None),
    (variant(("event.time", 1.5)), False, False, True, None),
    (variant(("event", "x")), False, False, True, None),
    (variant(("group.group_topics", "Java")), True, False, True, "Texas"),
    (None, False, False, False, None),
    ('  {"group":{"group_city":"Lead"}}', False, False, True, None),
    (variant(("event.time", " 1720000000999 ")), True, True, True, "Texas"),
    (variant(("event.time", 1.7e12)), False, False, True, None),
    (variant(("event.time", 99999999999999999999)), False, False, True, None),
]


@pytest.fixture(scope="module")
def routed(spark):
    rows = [(i, v) for i, (v, *_rest) in enumerate(CASES)]
    df = spark.createDataFrame(rows, "case int, value string")
    parsed = parse_feed(df)
    out = parsed.select("case", fd.us_ok().alias("us"), fd.topic_ok().alias("topic"),
                        fd.city_ok().alias("city"), fd.published_state().alias("state"))
    return {r.case: r for r in out.collect()}


@pytest.mark.parametrize("i", range(len(CASES)))
def test_routing(routed, i):
    _, us, topic, city, state = CASES[i]
    got = routed[i]
    assert (got.us, got.topic, got.city) == (us, topic, city)
    if us or topic:
        assert got.state == state


def test_case_fourteen_keeps_unnamed_topic(spark):
    df = spark.createDataFrame([(variant(("group.group_topics",
                                          [{}, {"topic_name": "Java"}])),)], "value string")
    row = fd.programming_event_feed(parse_feed(df)).first()
    assert row.group_topics == [None, "Java"]
    assert row.event.time == "Wed Jul 03 09:46:40 UTC 2024"
    assert row.group_id == "42"


def test_object_field_is_compact_json(spark):
    df = spark.createDataFrame([('{"group":{"group_city":{"a": [1, 2]},"group_id":true}}',)],
                               "value string")
    row = parse_feed(df).select("group_city", "group_id").first()
    assert row.group_city == '{"a":[1,2]}'
    assert row.group_id == "true"


def test_fractional_time_keeps_written_text(spark):
    df = spark.createDataFrame([('{"event":{"time":1774700400.0},"group":{"group_city":"A"}}',)],
                               "value string")
    row = parse_feed(df).select("raw_time", "event_time_ms").first()
    assert row.raw_time == "1774700400.0"
    assert row.event_time_ms is None


def test_no_shared_filter_between_outputs(spark):
    # A document without event fields still counts for the city windows.
    df = spark.createDataFrame([('{"group":{"group_city":"Solo"}}',)], "value string")
    parsed = parse_feed(df)
    assert fd.us_event_feed(parsed).count() == 0
    assert parsed.where(fd.city_ok()).count() == 1
    assert parsed.where(F.col("has_document")).count() == 1
