"""Per-row queries, sliding windows, similarity and sessions on whole tables."""

import collections
import datetime as dt
import itertools

import pyarrow.parquet as pq
import pytest

from feedlens.plans import feeds, windows
from tests import brute

KEY = ("topic", "kafka_partition", "kafka_offset")


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def tables(request, sf0001, odd_tables):
    return sf0001 if request.param == "sf0.001" else odd_tables


@pytest.fixture(scope="module")
def rows(tables):
    out = pq.read_table(f"{tables}/feed_records.parquet").to_pylist()
    for r in out:
        r["p"] = brute.parse(r["value"])
    return out


def _utc(ts):
    return ts.astimezone(dt.timezone.utc).replace(tzinfo=None)


def _is_us(p):
    return p.get("group_country") is not None and p["group_country"].lower() == "us"


def test_per_row_queries(spark, tables, rows):
    want_missing, want_match, want_state, want_topics, want_time = [], [], [], [], []
    for r in rows:
        p = r["p"]
        if not p["has_document"]:
            continue
        pos = (r["kafka_partition"], r["kafka_offset"])
        miss = [n for n, k in [("event_name", "event_name"), ("event_id", "event_id"),
                               ("event_time", "event_time_ms"), ("group_city", "group_city"),
                               ("group_country", "group_country"), ("group_id", "group_id"),
                               ("group_name", "group_name")] if p[k] is None]
        if _is_us(p) and p["group_state"] is None:
            miss.append("group_state")
        if p["topic_names"] is None:
            miss.append("group_topics")
        want_missing.append(pos + (tuple(miss), brute.us_row(p) is not None,
                                   brute.programming_row(p) is not None,
                                   p["group_city"] is not None))
        names = p["topic_names"] or []
        n = sum(t in brute.PROGRAMMING for t in names)
        want_match.append(pos + (n > 0, n))
        state = (brute.STATES.get(p["group_state"]) if _is_us(p) else "")
        want_state.append(pos + (_is_us(p), state, _is_us(p) and p["group_state"] is None))
        want_topics.append(pos + (tuple(p["topic_names"]) if p["topic_names"] is not None
                                  else None,))
        ms = p["event_time_ms"]
        if ms is not None and ms <= 253402300799999:
            want_time.append(pos + (ms, brute.time_text(ms)))
    got = [(r.kafka_partition, r.kafka_offset, tuple(r.missing), r.us_ok, r.topic_ok, r.city_ok)
           for r in feeds.required_field_check(spark, tables).collect()]
    assert sorted(got) == sorted(want_missing)
    got = [tuple(r) for r in feeds.programming_topic_match(spark, tables).collect()]
    assert sorted(got) == sorted(want_match)
    got = [tuple(r) for r in feeds.state_enrichment(spark, tables).collect()]
    assert sorted(got, key=repr) == sorted(want_state, key=repr)
    got = [(r.kafka_partition, r.kafka_offset,
            tuple(r.topic_names) if r.topic_names is not None else None)
           for r in feeds.topic_name_extract(spark, tables).collect()]
    assert sorted(got, key=repr) == sorted(want_topics, key=repr)
    got = [tuple(r) for r in feeds.event_time_format(spark, tables).collect()]
    assert sorted(got) == sorted(want_time)


def test_quarantine(spark, tables, rows):
    want = collections.Counter()
    for r in rows:
        p = r["p"]
        if p["has_document"] and p["group_city"] is not None:
            continue
        want[(r["topic"], r["kafka_partition"], r["kafka_offset"], r["value"],
              "no_city" if p["has_document"] else "no_document")] += 1
    got = collections.Counter(tuple(r) for r in feeds.feed_reject_quarantine(spark, tables)
                              .collect())
    assert got == want


def test_sliding_windows(spark, tables, rows):
    acc = collections.defaultdict(lambda: [set(), 0, None])
    for r in rows:
        p = r["p"]
        if not (p["has_document"] and p["group_city"] is not None):
            continue
        t = _utc(r["arrival_ts"])
        m = t.replace(second=0, microsecond=0)
        for k in range(5):
            start = m - dt.timedelta(minutes=k)
            a = acc[start]
            a[0].add(p["group_city"])
            a[1] += 1
            rt = _utc(r["record_ts"])
            a[2] = rt if a[2] is None or rt > a[2] else a[2]
    got = {r.window_start: (r.window_end, r.cities, r.n_rows, r.latest_record_ts)
           for r in windows.city_windows_sliding(spark, tables).collect()}
    assert got == {k: (k + dt.timedelta(minutes=5), sorted(v[0], key=lambda s: s.encode()),
                       v[1], v[2]) for k, v in acc.items()}


def test_event_times(spark, tables, rows):
    want = collections.Counter()
    for r in rows:
        if r["p"]["has_document"]:
            event = brute.document(r["value"]).get("event")
            raw = brute.as_text(event.get("time")) if isinstance(event, dict) else None
            ms = r["p"]["event_time_ms"]
            shown = ms is not None and ms <= 253402300799999  # the end of year 9999
            at = dt.datetime(1970, 1, 1) + dt.timedelta(milliseconds=ms) if shown else None
            want[r["kafka_partition"], r["kafka_offset"], raw, ms, at] += 1
    assert collections.Counter(map(tuple, feeds.event_time_parse(spark, tables).collect())) == want


def test_latest_record_time_per_window(spark, tables, rows):
    want = {}
    for r in rows:
        if r["p"]["has_document"] and r["p"]["group_city"] is not None:
            minute, at = _utc(r["arrival_ts"]).replace(second=0, microsecond=0), _utc(r["record_ts"])
            latest, n = want.get(minute, (at, 0))
            want[minute] = max(latest, at), n + 1
    got = windows.window_latest_record_time(spark, tables).collect()
    assert {r.window_start: (r.latest_record_ts, r.n_rows) for r in got} == want and len(got) == len(want)
