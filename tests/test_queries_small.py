"""Whole queries over the smallest table set, checked against plain-Python versions."""

import collections
import datetime as dt

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from feedlens.plans import events, rollups, sketches, streams, windows
from feedlens.plans.common import parsed_feed
from tests import brute

KEY = ("topic", "kafka_partition", "kafka_offset")


@pytest.fixture(scope="module")
def rows(sf0001):
    return pq.read_table(f"{sf0001}/feed_records.parquet").to_pylist()


def _counting(rows):
    for r in rows:
        p = brute.parse(r["value"])
        if p["has_document"] and p.get("group_city") is not None:
            yield r, p


def _utc(ts):
    return ts.astimezone(dt.timezone.utc).replace(tzinfo=None)


def test_city_windows_by_arrival(spark, sf0001, rows):
    want = collections.defaultdict(lambda: [set(), None])
    for r, p in _counting(rows):
        m = _utc(r["arrival_ts"]).replace(second=0, microsecond=0)
        want[m][0].add(p["group_city"])
        rt = _utc(r["record_ts"])
        want[m][1] = rt if want[m][1] is None or rt > want[m][1] else want[m][1]
    got = {r.window_start: (r.cities, r.latest_record_ts, r.month, r.hour)
           for r in windows.city_windows_by_arrival(spark, sf0001).collect()}
    assert set(got) == set(want)
    for m, (cities, latest) in want.items():
        assert got[m] == (sorted(cities), latest, latest.month - 1, latest.hour)


def test_city_summary_merge_equals_windows(spark, sf0001):
    a = {r.window_start: (r.cities, r.latest_record_ts)
         for r in windows.city_windows_by_arrival(spark, sf0001).collect()}
    b = {r.window_start: (r.cities, r.latest_record_ts)
         for r in windows.city_summary_merge(spark, sf0001).collect()}
    assert a == b


def test_city_window_upsert_equals_record_time_windows(spark, sf0001):
    a = {r.window_start: (r.cities, r.latest_record_ts)
         for r in windows.city_windows_by_record_time(spark, sf0001).collect()}
    b = {r.window_start: (r.cities, r.latest_record_ts)
         for r in events.city_window_upsert(spark, sf0001).collect()}
    assert a == b


def test_feed_sample_per_hour(spark, sf0001, rows):
    per_hour = collections.Counter()
    seen = set()
    for r in rows:
        k = tuple(r[c] for c in KEY)
        if k not in seen:
            seen.add(k)
            per_hour[_utc(r["arrival_ts"]).replace(minute=0, second=0, microsecond=0)] += 1
    s1 = sketches.feed_sample_per_hour(spark, sf0001, k=20).collect()
    s2 = sketches.feed_sample_per_hour(spark, sf0001, k=20).collect()
    got = collections.Counter(r.arrival_ts.replace(minute=0, second=0, microsecond=0) for r in s1)
    assert got == {h: min(20, n) for h, n in per_hour.items()}
    assert sorted(tuple(r[c] for c in KEY) for r in s1) == sorted(tuple(r[c] for c in KEY)
                                                                   for r in s2)
    assert len({tuple(r[c] for c in KEY) for r in s1}) == len(s1)


def test_top_groups_share(spark, sf0001):
    top = rollups.top_groups_by_records(spark, sf0001).collect()
    assert [r.rank_no for r in top] == list(range(1, len(top) + 1))
    assert all(a.n_records >= b.n_records for a, b in zip(top, top[1:]))
    assert all(0 < r.share <= 1 for r in top)


def test_streams_equal_batch(spark, sf0001):
    batch = sorted(tuple(r) for r in rollups.feed_replay_dedup(spark, sf0001).collect())
    stream = sorted(tuple(r) for r in streams.feed_replay_dedup_stream(spark, sf0001).collect())
    assert stream == batch
    counts = {r.topic_name: r.n_rows for r in streams.streaming_topic_counts(spark, sf0001)
              .collect()}
    parsed = parsed_feed(spark, sf0001).where("has_document")
    names = parsed.select(F.explode(F.array_distinct("topic_names")).alias("t")).where("t is not null")
    assert counts == {r.t: r["count"] for r in names.groupBy("t").count().collect()}


def test_fanout_equals_three_queries(spark, sf0001):
    from feedlens.plans import feeds
    out = collections.Counter(tuple(r) for r in streams.analysis_fanout_job(spark, sf0001)
                              .collect())
    want = collections.Counter()
    for topic, df in [("feed.us", feeds.us_event_messages(spark, sf0001)),
                      ("feed.cities", windows.city_window_messages(spark, sf0001)),
                      ("feed.programming", feeds.programming_event_messages(spark, sf0001))]:
        want.update((topic, r.msg_key, r.value) for r in df.collect())
    assert out == want
