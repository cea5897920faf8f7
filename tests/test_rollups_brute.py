"""Rollups over whole tables, checked against plain-Python versions."""

import collections
import datetime as dt

import pyarrow.parquet as pq
import pytest

from feedlens.plans import events, quality, relay, rollups
from tests import brute

KEY = ("topic", "kafka_partition", "kafka_offset")


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def tables(request, sf0001, odd_tables):
    return sf0001 if request.param == "sf0.001" else odd_tables


@pytest.fixture(scope="module")
def rows(tables):
    return pq.read_table(f"{tables}/feed_records.parquet").to_pylist()


def _utc(ts):
    return ts.astimezone(dt.timezone.utc).replace(tzinfo=None)


def _hour(ts):
    return _utc(ts).replace(minute=0, second=0, microsecond=0)


def _distinct(rows):
    seen = {}
    for r in rows:
        seen.setdefault(tuple(r[k] for k in KEY), r)
    return list(seen.values())


def test_schema_drift(spark, tables, rows):
    want = collections.Counter()
    for r in rows:
        types = brute.document_types(r["value"])
        if types is None:
            continue
        for f, t in types:
            want[(r["topic"], f, t)] += 1
    got = {(x.topic, x.field, x.json_type): x.n_rows
           for x in quality.schema_drift_by_topic(spark, tables).collect()}
    assert got == dict(want)


def test_feed_quality_hourly(spark, tables, rows):
    want = collections.defaultdict(lambda: [0] * 8)
    for r in rows:
        p = brute.parse(r["value"])
        c = want[(r["topic"], _hour(r["arrival_ts"]))]
        city = p["has_document"] and p.get("group_city") is not None
        lag = (r["arrival_ts"] - r["record_ts"]).total_seconds() * 1000
        for i, flag in enumerate([True, r["value"] is None, not p["has_document"],
                                  brute.us_row(p) is not None,
                                  brute.programming_row(p) is not None, city, not city,
                                  lag > 60000]):
            c[i] += int(flag)
    got = {(x.topic, x.hour_start): list(x)[2:]
           for x in quality.feed_quality_hourly(spark, tables).collect()}
    assert got == {k: v for k, v in want.items()}


def test_distinct_groups_per_country(spark, tables, rows):
    acc = collections.defaultdict(lambda: [set(), 0, set()])
    for r in _distinct(rows):
        p = brute.parse(r["value"])
        if not p["has_document"]:
            continue
        a = acc[p["group_country"]]
        if p["group_id"] is not None:
            a[0].add(p["group_id"])
        a[1] += 1
        if p["group_city"] is not None:
            a[2].add(p["group_city"])
    want = {k: (len(v[0]), v[1], len(v[2])) for k, v in acc.items()}
    got = {x.group_country: (x.n_groups, x.n_records, x.n_cities)
           for x in rollups.distinct_groups_per_country(spark, tables).collect()}
    assert got == want


def test_top_cities_per_hour(spark, tables, rows):
    counts = collections.defaultdict(collections.Counter)
    for r in _distinct(rows):
        p = brute.parse(r["value"])
        if p["has_document"] and p["group_city"] is not None:
            counts[_hour(r["arrival_ts"])][p["group_city"]] += 1
    want = set()
    for h, c in counts.items():
        ranked = sorted(c.items(), key=lambda kv: (-kv[1], kv[0].encode("utf-8")))[:10]
        want |= {(h, i + 1, city, n) for i, (city, n) in enumerate(ranked)}
    got = {tuple(x) for x in rollups.top_cities_per_hour(spark, tables).collect()}
    assert got == want


def test_event_rsvp_totals(spark, tables, rows):
    first = {}
    for r in rows:
        p = brute.parse(r["value"])
        info = brute.rsvp(r["value"])
        if info is None or p["event_id"] is None:
            continue
        order = (r["arrival_ts"], r["topic"], r["kafka_partition"], r["kafka_offset"])
        rid = info[0]
        if rid not in first or order < first[rid][0]:
            first[rid] = (order, p["event_id"], info[1], info[2])
    want = collections.defaultdict(lambda: [0, 0, 0])
    for _, event_id, resp, guests in first.values():
        w = want[event_id]
        if resp == "yes":
            w[0] += 1
            w[2] += guests or 0
        elif resp == "no":
            w[1] += 1
    got = {x.event_id: [x.n_yes, x.n_no, x.guests_yes]
           for x in rollups.event_rsvp_totals(spark, tables).collect()}
    assert got == dict(want)


def test_group_directory(spark, tables, rows):
    best = {}
    for r in _distinct(rows):
        p = brute.parse(r["value"])
        if not p["has_document"] or p["group_id"] is None:
            continue
        order = (r["record_ts"], r["arrival_ts"], r["topic"], r["kafka_partition"],
                 r["kafka_offset"])
        g = best.setdefault(p["group_id"], {"n": 0, "first": order[0], "last": order[0],
                                            "order": order, "p": p})
        g["n"] += 1
        g["first"] = min(g["first"], order[0])
        g["last"] = max(g["last"], order[0])
        if order > g["order"]:
            g["order"], g["p"] = order, p
    want = {k: (v["p"]["group_name"], v["p"]["group_city"], v["p"]["group_country"],
                v["p"]["group_state"], v["p"]["topic_names"], _utc(v["first"]), _utc(v["last"]),
                v["n"]) for k, v in best.items()}
    got = {x.group_id: tuple(x)[1:] for x in events.group_directory_upsert(spark, tables)
           .collect()}
    assert got == want


def test_relay_file_health(spark, tables):
    lines = pq.read_table(f"{tables}/relay_lines.parquet").to_pylist()
    files = collections.defaultdict(list)
    for r in lines:
        files[r["file_name"]].append(r)
    want = {}
    for name, ls in files.items():
        ls.sort(key=lambda r: r["line_no"])
        n_empty = n_doc = n_bad = n_crlf = 0
        bom = False
        last_bad = False
        for r in ls:
            line = r["line"]
            n_crlf += line.endswith("\r")
            text = line[:-1] if line.endswith("\r") else line
            if r["line_no"] == 1 and text.startswith("\ufeff"):
                text, bom = text[1:], True
            empty = text.strip() == ""
            doc = brute.document(text) is not None
            bad = not empty and not doc
            n_empty += empty
            n_doc += (not empty) and doc
            n_bad += bad
            last_bad = bad
        want[name] = (len(ls), n_empty, n_doc, n_bad, last_bad, bom, n_crlf)
    got = {x.file_name: tuple(x)[1:] for x in relay.relay_file_health(spark, tables).collect()}
    assert got == want
