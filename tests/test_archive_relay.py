"""Archive decoding and relay-line handling on small built inputs."""

import datetime as dt
import json
from collections import Counter

from pyspark.sql import functions as F

from feedlens.operators import archive as ar
from feedlens.operators import relay as rl
from feedlens.operators.parse import parse_feed
from feedlens.plans import archive
from tests.conftest import tables_root


def _line(message):
    return json.dumps({"value": message})


def test_decode_lines(spark):
    msg = json.dumps({"event": {"event_name": "A", "event_id": "1",
                                "time": "Tue Apr 07 11:33:30 PST 2026"},
                      "group_city": "X", "group_country": "us", "group_id": "5",
                      "group_name": "G", "group_state": None}, indent=2)
    rows = [("results/feed.us/part-0-c000.json", _line(msg)),
            ("results/feed.us/part-0-c000.json", "{}"),
            ("results/feed.us/part-1-c000.json", '{"value": 5}'),
            ("results/feed.cities/part-1-c000.json", "not json"),
            ("other/x.json", _line("plain"))]
    df = spark.createDataFrame(rows, "file_path string, line string")
    got = [(r.topic, r.message) for r in ar.decode_lines(df).collect()]
    assert got == [("feed.us", msg), ("feed.us", None), ("feed.us", None),
                   ("feed.cities", None), (None, "plain")]
    ev = ar.event_messages(ar.decode_lines(df)).collect()
    assert len(ev) == 1
    assert ev[0].time_text == "Tue Apr 07 11:33:30 PST 2026"
    assert ev[0].event_time == dt.datetime(2026, 4, 7, 19, 33, 30)
    assert ev[0].group_state is None and ev[0].group_topics is None


def test_zone_parsing(spark):
    texts = ["Tue Apr 07 11:33:30 UTC 2026", "Tue Apr 07 11:33:30 CEST 2026",
             "Tue Apr 07 11:33:30 EDT 2026", "Tue Apr 07 11:33:30 XYZ 2026", "garbage", None]
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    got = [r.x for r in df.select(ar.parse_time_text(F.col("t")).alias("x")).collect()]
    assert got == [dt.datetime(2026, 4, 7, 11, 33, 30), dt.datetime(2026, 4, 7, 9, 33, 30),
                   dt.datetime(2026, 4, 7, 15, 33, 30), None, None, None]
    zones = [r.z for r in df.select(ar.zone_of(F.col("t")).alias("z")).collect()]
    assert zones[:4] == ["UTC", "CEST", "EDT", "XYZ"] and zones[4] is None


def test_city_messages_need_integer_labels(spark):
    good = json.dumps({"month": 1, "day_of_the_month": 27, "hour": 6, "minute": 5,
                       "cities": ["B", "A", None]}, indent=2)
    bad = json.dumps({"month": "1", "day_of_the_month": 27, "hour": 6, "minute": 5,
                      "cities": ["C"]})
    rows = [("results/feed.cities/a.json", _line(good)), ("results/feed.cities/b.json", _line(bad))]
    df = spark.createDataFrame(rows, "file_path string, line string")
    got = ar.city_messages(ar.decode_lines(df)).collect()
    assert [(r.month, r.cities) for r in got] == [(1, ["B", "A", None])]


def test_relay_value_rules(spark):
    bom = "\ufeff"
    rows = [("f", 1, bom + '{"a":1}\r'), ("f", 2, "x\r\r"), ("f", 3, bom + "y"), ("f", 4, "")]
    df = spark.createDataFrame(rows, "file_name string, line_no long, line string")
    got = [r.v for r in df.select(rl.feed_value(F.col("line"), F.col("line_no")).alias("v"))
           .collect()]
    assert got == ['{"a":1}', "x\r", bom + "y", ""]
    docs = parse_feed(df.select("line_no", rl.feed_value(F.col("line"), F.col("line_no"))
                                .alias("value")))
    assert [r.has_document for r in docs.orderBy("line_no").collect()] == [True, False, False,
                                                                          False]


def test_reconnect_repeats(spark):
    rows = [("f", 1, "a"), ("f", 2, "b"), ("f", 3, "a\r"), ("f", 4, ""), ("f", 5, ""),
            ("f", 6, "a"), ("g", 1, "a"), ("g", 2, "b ")]
    df = spark.createDataFrame(rows, "file_name string, line_no long, line string")
    got = sorted(tuple(r) for r in rl.reconnect_repeats(df).collect())
    assert got == [("f", 3, 1), ("f", 6, 1)]


def test_zone_audit_needs_text_time(spark, tmp_path):
    from feedlens.plans import archive as plans_archive
    msg_text = json.dumps({"event": {"time": "Tue Apr 07 11:33:30 CET 2026"}})
    msg_number = json.dumps({"event": {"time": 1775561610000}})
    rows = [("results/feed.us/a.json", _line(msg_text)),
            ("results/feed.us/a.json", _line(msg_number)),
            ("results/feed.programming/b.json", _line(msg_text))]
    spark.createDataFrame(rows, "file_path string, line string").write.parquet(
        str(tmp_path / "archive_lines.parquet"))
    got = sorted(tuple(r) for r in plans_archive.archive_time_zone_audit(spark, str(tmp_path))
                 .collect())
    assert got == [("results/feed.programming/b.json", "CET", 1, 1),
                   ("results/feed.us/a.json", "CET", 1, 1)]


def test_archive_lookup_layout(spark, odd_tables):
    for tables in (odd_tables, f"{tables_root()}/sf0.1"):
        rows = archive.archive_replay_to_feed(spark, tables).collect()
        got = archive.archive_lookup_layout(spark, tables).collect()
        want = Counter(("group", r.group_id) for r in rows if r.group_id is not None)
        want += Counter(("hour", r.event_hour) for r in rows if r.event_hour is not None)
        assert {("group", r.group_id) if r.group_id is not None else ("hour", r.event_hour): r.n_rows for r in got} == want
        assert len(got) == len(want) and {r.table_files for r in got} == {64}
        for hours in (False, True):
            n = [r.n_files for r in got if (r.group_id is None) == hours]
            assert min(n) > 0 and (len(rows) < 500 or sum(n) / len(n) <= 64 / 3)
