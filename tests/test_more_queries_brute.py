"""More whole-table queries against plain-Python versions (small and odd tables)."""

import collections
import datetime as dt
import re

import pyarrow.parquet as pq
import pytest

from feedlens.plans import archive, events, feeds, relay, rollups, windows
from tests import brute

KEY = ("topic", "kafka_partition", "kafka_offset")
ZONES = {"UTC": 0, "PST": -8, "PDT": -7, "CET": 1, "CEST": 2, "EST": -5, "EDT": -4}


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


def _trunc(ts, unit):
    t = _utc(ts)
    return t.replace(second=0, microsecond=0) if unit == "m" else \
        t.replace(minute=0, second=0, microsecond=0)


def _distinct(rows):
    seen = {}
    for r in rows:
        seen.setdefault(tuple(r[k] for k in KEY), r)
    return list(seen.values())


def _is_us(p):
    return p.get("group_country") is not None and p["group_country"].lower() == "us"


def _decoded(tables):
    out = []
    for r in pq.read_table(f"{tables}/archive_lines.parquet").to_pylist():
        m = re.search(r"results/([^/]+)", r["file_path"])
        topic = m.group(1) if m else None
        doc = brute.document(r["line"])
        msg = doc.get("value") if doc is not None else None
        out.append((r["file_path"], topic, msg if isinstance(msg, str) else None))
    return out


def test_archive_city_merge_and_topic_counts(spark, tables):
    dec = _decoded(tables)
    labels = collections.defaultdict(lambda: [set(), set()])
    topics = collections.defaultdict(set)
    for _, topic, msg in dec:
        doc = brute.document(msg) if msg is not None else None
        if doc is None:
            continue
        if topic == "feed.cities":
            parts = [doc.get(k) for k in ["month", "day_of_the_month", "hour", "minute"]]
            cities = doc.get("cities")
            if all(isinstance(x, int) and not isinstance(x, bool) for x in parts) and \
                    isinstance(cities, list):
                lab = labels[tuple(parts)]
                lab[0] |= {brute.as_text(c) for c in cities if c is not None}
                lab[1].add(msg)
        if topic == "feed.programming" and isinstance(doc.get("group_topics"), list):
            for name in {brute.as_text(t) for t in doc["group_topics"] if t is not None}:
                topics[name].add(msg)
    want = {k: (sorted(v[0], key=lambda s: s.encode("utf-8")), len(v[1]))
            for k, v in labels.items()}
    got = {(r.month, r.day_of_the_month, r.hour, r.minute): (r.cities, r.n_messages)
           for r in archive.archived_city_summary_merge(spark, tables).collect()}
    assert got == want
    got_t = {r.topic_name: r.n_messages
             for r in archive.archived_programming_topic_counts(spark, tables).collect()}
    assert got_t == {k: len(v) for k, v in topics.items()}


def test_archive_time_zones_and_events(spark, tables):
    dec = _decoded(tables)
    zones = collections.Counter()
    n_events = 0
    for path, topic, msg in dec:
        if topic not in ("feed.us", "feed.programming") or msg is None:
            continue
        doc = brute.document(msg)
        if doc is None:
            continue
        n_events += 1
        ev = doc.get("event")
        t = ev.get("time") if isinstance(ev, dict) else None
        if isinstance(t, str):
            toks = t.split(" ")
            zones[(path, toks[4] if len(toks) >= 5 else None)] += 1
    got = {(r.file_path, r.zone): (r.offset_hours, r.n_messages)
           for r in archive.archive_time_zone_audit(spark, tables).collect()}
    assert got == {k: (ZONES.get(k[1]), n) for k, n in zones.items()}
    ev_rows = archive.archive_event_messages_parse(spark, tables).collect()
    assert len(ev_rows) == n_events
    for r in ev_rows:
        if r.event_time is not None:
            toks = r.time_text.split(" ")
            local = dt.datetime.strptime(" ".join([toks[5], toks[1], toks[2], toks[3]]),
                                         "%Y %b %d %H:%M:%S")
            assert r.event_time == local - dt.timedelta(hours=ZONES[toks[4]])


def test_topic_popularity_and_share(spark, tables, rows):
    pop = collections.defaultdict(lambda: [0, set()])
    share = collections.defaultdict(lambda: [0, 0])
    for r in _distinct(rows):
        p = r["p"]
        if not p["has_document"]:
            continue
        if p["topic_names"] is not None:
            for name in {n for n in p["topic_names"] if n is not None}:
                a = pop[(name, _trunc(r["record_ts"], "h"))]
                a[0] += 1
                if p["group_id"] is not None:
                    a[1].add(p["group_id"])
        if p["group_country"] is not None:
            s = share[p["group_country"]]
            s[0] += 1
            s[1] += any(t in brute.PROGRAMMING for t in (p["topic_names"] or []))
    got = {(r.topic_name, r.hour_start): (r.n_records, r.n_groups)
           for r in rollups.topic_popularity_hourly(spark, tables).collect()}
    assert got == {k: (v[0], len(v[1])) for k, v in pop.items()}
    got_s = {r.group_country: (r.n_documents, r.n_programming, round(r.share, 12))
             for r in rollups.programming_share_by_country(spark, tables).collect()}
    assert got_s == {k: (a, b, round(b / a, 12)) for k, (a, b) in share.items()}


def test_state_queries(spark, tables, rows):
    lookup = collections.Counter()
    anomalies = collections.defaultdict(lambda: [0, set()])
    countries = collections.Counter()
    by_state = collections.defaultdict(lambda: [0, set(), set()])
    for r in rows:
        p = r["p"]
        if not p["has_document"]:
            continue
        countries[p["group_country"]] += 1
        if _is_us(p):
            if p["group_state"] is not None:
                lookup[p["group_state"]] += 1
            if p["group_state"] not in brute.STATES:
                a = anomalies[p["group_state"]]
                a[0] += 1
                if p["group_id"] is not None:
                    a[1].add(p["group_id"])
    for r in _distinct(rows):
        row = brute.us_row(r["p"])
        if row is not None:
            b = by_state[(row[5], _trunc(r["record_ts"], "h"))]
            b[0] += 1
            b[1].add(row[0][1])
            b[2].add(row[3])
    got = {r.group_state: (r.state_name, r.n_rows)
           for r in feeds.state_name_lookup(spark, tables).collect()}
    assert got == {k: (brute.STATES.get(k), n) for k, n in lookup.items()}
    got_a = {r.group_state: (r.outcome, r.n_rows, r.n_groups)
             for r in feeds.state_code_anomalies(spark, tables).collect()}
    assert got_a == {k: ("dropped" if k is None else "null_state", v[0], len(v[1]))
                     for k, v in anomalies.items()}
    got_c = {r.group_country: (r.is_us, r.n_rows)
             for r in feeds.us_country_match(spark, tables).collect()}
    assert got_c == {k: (k is not None and k.lower() == "us", n) for k, n in countries.items()}
    got_h = {(r.group_state, r.hour_start): (r.n_rows, r.n_events, r.n_groups)
             for r in rollups.us_events_by_state_hourly(spark, tables).collect()}
    assert got_h == {k: (v[0], len(v[1]), len(v[2])) for k, v in by_state.items()}


def test_minute_queries(spark, tables, rows):
    per_city = collections.defaultdict(lambda: [0, set()])
    late = collections.defaultdict(lambda: [0, 0, 0, 0, None])
    us_only = collections.defaultdict(set)
    variants = collections.defaultdict(lambda: [set(), 0])
    for r in rows:
        p = r["p"]
        if not (p["has_document"] and p["group_city"] is not None):
            continue
        m = _trunc(r["arrival_ts"], "m")
        c = per_city[(m, p["group_city"])]
        c[0] += 1
        if p["group_id"] is not None:
            c[1].add(p["group_id"])
        w = _trunc(r["record_ts"], "m")
        delay = (_utc(r["arrival_ts"]) - (w + dt.timedelta(minutes=1))) / dt.timedelta(
            milliseconds=1)
        lr = late[w]
        lr[0] += 1
        lr[1] += delay >= 60_000
        lr[2] += delay >= 600_000
        lr[3] += delay >= 3_600_000
        lr[4] = delay if lr[4] is None else max(lr[4], delay)
        if _is_us(p):
            us_only[m].add(p["group_city"])
        v = variants[p["group_city"].strip().lower()]
        v[0].add(p["group_city"])
        v[1] += 1
    got = {(r.minute_start, r.city): (r.n_rows, r.n_groups)
           for r in windows.city_minute_counts(spark, tables).collect()}
    assert got == {k: (v[0], len(v[1])) for k, v in per_city.items()}
    got_l = {r.window_start: (r.n_rows, r.n_after_1m, r.n_after_10m, r.n_after_60m,
                              r.max_delay_ms)
             for r in windows.late_rows_per_window(spark, tables).collect()}
    assert got_l == {k: tuple(v[:4]) + (int(v[4]),) for k, v in late.items()}
    got_u = {r.window_start: r.cities for r in windows.city_windows_us_only(spark, tables)
             .collect()}
    assert got_u == {k: sorted(v, key=lambda s: s.encode("utf-8")) for k, v in us_only.items()}
    got_v = {r.city_key: (r.variants, r.n_rows)
             for r in rollups.city_name_variants(spark, tables).collect()}
    assert got_v == {k: (sorted(v[0], key=lambda s: s.encode("utf-8")), v[1])
                     for k, v in variants.items() if len(v[0]) >= 2}


def test_event_versions(spark, tables, rows):
    resched = collections.defaultdict(list)
    latest = {}
    for r in rows:
        p = r["p"]
        order = (r["record_ts"], r["arrival_ts"], r["topic"], r["kafka_partition"],
                 r["kafka_offset"])
        if p["has_document"] and p["event_id"] is not None and p["event_time_ms"] is not None:
            resched[p["event_id"]].append((order, p["event_time_ms"]))
    for r in _distinct(rows):
        p = r["p"]
        if not (p["has_document"] and p["event_id"] is not None):
            continue
        order = (r["record_ts"], r["arrival_ts"], r["topic"], r["kafka_partition"],
                 r["kafka_offset"])
        e = latest.setdefault(p["event_id"], {"order": order, "p": p, "n": 0, "names": set(),
                                              "ts": r["record_ts"]})
        e["n"] += 1
        if p["event_name"] is not None:
            e["names"].add(p["event_name"])
        if order > e["order"]:
            e["order"], e["p"], e["ts"] = order, p, r["record_ts"]
    want = {}
    for k, items in resched.items():
        times = {t for _, t in items}
        if len(times) >= 2:
            want[k] = (min(items)[1], max(items)[1], len(times))
    got = {r.event_id: (r.first_time_ms, r.last_time_ms, r.n_times)
           for r in events.event_reschedule_report(spark, tables).collect()}
    assert got == want
    got_l = {r.event_id: tuple(r)[1:] for r in events.event_latest_version(spark, tables)
             .collect()}
    assert got_l == {k: (v["p"]["event_name"], v["p"]["event_time_ms"], v["p"]["group_id"],
                         _utc(v["ts"]), v["n"], len(v["names"])) for k, v in latest.items()}


def test_relay_backfill(spark, tables):
    want = collections.Counter()
    for r in pq.read_table(f"{tables}/relay_lines.parquet").to_pylist():
        text = r["line"][:-1] if r["line"].endswith("\r") else r["line"]
        if r["line_no"] == 1 and text.startswith("\ufeff"):
            text = text[1:]
        row = brute.us_row(brute.parse(text))
        if row is not None:
            want[(r["file_name"], r["line_no"]) + row] += 1
    got = collections.Counter((r.file_name, r.line_no, tuple(r.event)) + tuple(r)[3:]
                              for r in relay.relay_backfill_us_feed(spark, tables).collect())
    assert got == want


def test_programming_city_windows(spark, tables, rows):
    want = collections.defaultdict(lambda: [set(), None])
    for r in rows:
        if brute.programming_row(r["p"]) is None:
            continue
        m = _trunc(r["arrival_ts"], "m")
        want[m][0].add(r["p"]["group_city"])
        rt = _utc(r["record_ts"])
        want[m][1] = rt if want[m][1] is None or rt > want[m][1] else want[m][1]
    got = {r.window_start: (r.cities, r.latest_record_ts, r.month)
           for r in windows.programming_city_windows(spark, tables).collect()}
    assert got == {m: (sorted(c, key=lambda s: s.encode("utf-8")), t, t.month - 1)
                   for m, (c, t) in want.items()}
