"""Column functions: state names, topic matching, time text and labels."""

import datetime as dt
import json

from pyspark.sql import functions as F

from feedlens.operators.parse import parse_feed
from feedlens.functions.messages import to_message
from feedlens.functions.states import STATE_NAMES, state_name
from feedlens.functions.timefmt import (calendar_label, event_time_text,
                                        integer_text_to_long, millis_to_timestamp)
from feedlens.functions.topics import PROGRAMMING_TOPICS, is_programming, n_topic_matches


def test_every_state_code(spark):
    codes = list(STATE_NAMES) + ["AS", "MP", "tx", " TX", "", None]
    df = spark.createDataFrame([(c,) for c in codes], "code string")
    got = dict(df.select("code", state_name(F.col("code")).alias("n")).collect())
    for code, name in STATE_NAMES.items():
        assert got[code] == name
    for code in ["AS", "MP", "tx", " TX", ""]:
        assert got[code] is None
    assert len(STATE_NAMES) == 57


def test_topic_match_is_exact(spark):
    lists = [["Python"], ["python"], ["Python "], ["JavaScript"], [None, "Java"], [], None,
             ["Java", "Java", "Big Data"]]
    df = spark.createDataFrame([(i, v) for i, v in enumerate(lists)], "i int, t array<string>")
    got = {r.i: (r.p, r.n) for r in df.select("i", is_programming(F.col("t")).alias("p"),
                                                n_topic_matches(F.col("t")).alias("n")).collect()}
    assert got == {0: (True, 1), 1: (False, 0), 2: (False, 0), 3: (False, 0), 4: (True, 1),
                   5: (False, 0), 6: (False, 0), 7: (True, 3)}
    assert len(PROGRAMMING_TOPICS) == 6


def test_time_text_and_range(spark):
    vals = [1720000000999, 0, -1, 253402300799999, 253402300800000, None]
    df = spark.createDataFrame([(v,) for v in vals], "ms long")
    got = [r.t for r in df.select(event_time_text(F.col("ms")).alias("t")).collect()]
    assert got[0] == "Wed Jul 03 09:46:40 UTC 2024"
    assert got[1] == "Thu Jan 01 00:00:00 UTC 1970"
    assert got[2] == "Wed Dec 31 23:59:59 UTC 1969"
    assert got[3] == "Fri Dec 31 23:59:59 UTC 9999"
    assert got[4] is None and got[5] is None
    ts = df.select(millis_to_timestamp(F.col("ms")).alias("x")).collect()
    assert ts[4].x is None


def test_integer_text(spark):
    texts = ["1720000000999", " 42 ", "-7", "+7", "1.5", "1.7E12", "TBD", "",
             "99999999999999999999", "\t5\n", None]
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    got = [r.v for r in df.select(integer_text_to_long(F.col("t")).alias("v")).collect()]
    assert got == [1720000000999, 42, -7, None, None, None, None, None, None, 5, None]


def test_calendar_label_is_zero_based(spark):
    df = spark.createDataFrame([(dt.datetime(2026, 3, 1, 0, 0, 59),),
                                (dt.datetime(2026, 1, 31, 23, 59),)], "ts timestamp")
    got = [tuple(r) for r in df.select(*calendar_label(F.col("ts"))).collect()]
    assert got == [(2, 1, 0, 0), (0, 31, 23, 59)]


def test_message_keeps_nulls_and_order(spark):
    df = spark.createDataFrame([("aé", None, ["x", None])],
                               "name string, state string, topics array<string>")
    text = df.select(to_message("name", "state", "topics").alias("m")).first().m
    assert "\n" in text
    obj = json.loads(text)
    assert list(obj) == ["name", "state", "topics"]
    assert obj == {"name": "aé", "state": None, "topics": ["x", None]}


def test_numbers_in_text_fields_come_back_as_written(spark):
    value = ('{"venue":{"time":7},"event":{"event_id":12345678901.0,"event_name":"a \\"1.50\\" b","time":1.5E3},'
             '"group":{"group_id":1.50,"group_name":-0.10,"group_country":-1E400,"group_state":"-1E400","group_city":{"n":2.50},"group_topics":[{"topic_name":1e2},'
             '{"topic_name":"x"}]}} 3.0')
    r = parse_feed(spark.createDataFrame([(value,), (value.replace("1.50", "7"),)], "value string")).collect()
    assert (r[0].event_id, r[0].event_name, r[0].raw_time, r[0].event_time_ms) == (
        "12345678901.0", 'a "1.50" b', "1.5E3", None)
    assert (r[0].group_id, r[0].group_name, r[0].topic_names) == ("1.50", "-0.10", ["1e2", "x"])
    assert (r[0].group_country, r[0].group_state) == ("-1E400", "-1E400")
    assert r[1].group_id == "7"
