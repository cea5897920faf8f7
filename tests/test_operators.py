"""Operators checked against brute-force versions on small built inputs."""

import datetime as dt
import itertools
import random

import numpy as np
from pyspark.sql import functions as F

from feedlens.operators import graph as gr
from feedlens.operators.records import offset_gaps, producer_resends
from feedlens.operators.sessions import gap_sessions

T0 = dt.datetime(2026, 3, 1, 0, 0, 0)


def test_offset_gaps_across_ranges(spark):
    present = {("t", 0): [0, 1, 2, 5, 6, 9, 10, 11, 25, 26, 40],
               ("t", 1): [3, 4, 5], ("u", 0): [7, 7, 7, 100]}
    rows = [(t, p, o) for (t, p), offs in present.items() for o in offs]
    df = spark.createDataFrame(rows, "topic string, kafka_partition int, kafka_offset long")
    want = set()
    for (t, p), offs in present.items():
        s = sorted(set(offs))
        for a, b in zip(s, s[1:]):
            if b > a + 1:
                want.add((t, p, a + 1, b - 1, b - a - 1))
    for size in [4, 10, 1_000_000]:
        got = {tuple(r) for r in offset_gaps(df, bucket_size=size).collect()}
        assert got == want


def test_producer_resends(spark):
    rows = [("v1", 0, 1, T0, "x"), ("v1", 0, 1, T0, "x"), ("v1", 0, 2, T0 + dt.timedelta(seconds=3), "x"),
            ("v2", 1, 9, T0 - dt.timedelta(seconds=1), "x"), ("v1", 0, 3, T0, "y"),
            ("v1", 0, 4, T0, None), ("v1", 0, 5, T0, None)]
    df = spark.createDataFrame(rows, "topic string, kafka_partition int, kafka_offset long, "
                                     "arrival_ts timestamp, value string")
    got = [tuple(r) for r in producer_resends(df).collect()]
    assert got == [("v2", 1, 9, T0 - dt.timedelta(seconds=1), T0 + dt.timedelta(seconds=3), 3)]


def _brute_sessions(rows, gap):
    out = {}
    by_key = {}
    for k, ts, e in rows:
        by_key.setdefault(k, []).append((ts, e))
    for k, items in by_key.items():
        items.sort(key=lambda x: x[0])
        cur = [items[0]]
        for it in items[1:]:
            if (it[0] - cur[-1][0]).total_seconds() > gap:
                out[(k, cur[0][0])] = (cur[-1][0], len(cur), len({e for _, e in cur if e}))
                cur = [it]
            else:
                cur.append(it)
        out[(k, cur[0][0])] = (cur[-1][0], len(cur), len({e for _, e in cur if e}))
    return out


def test_gap_sessions_match_brute_force(spark):
    rnd = random.Random(7)
    rows = []
    for k in ["g1", "g2", "hot"]:
        t = T0
        for _ in range(200 if k == "hot" else 30):
            t += dt.timedelta(seconds=rnd.choice([10, 60, 599, 600, 601, 1800, 0]))
            rows.append((k, t, rnd.choice(["e1", "e2", "e3", None])))
    df = spark.createDataFrame(rows, "group_id string, record_ts timestamp, event_id string")
    got = {(r.group_id, r.session_start): (r.session_end, r.n_rows, r.n_event_id)
           for r in gap_sessions(df, "group_id", "record_ts", 600, "event_id").collect()}
    assert got == _brute_sessions(rows, 600)


def test_components_and_pagerank(spark):
    names = ["a", "b", "c", "d", "e", "f"]
    edges = [("a", "b", 3), ("b", "c", 1), ("d", "e", 2)]
    nodes = spark.createDataFrame([(n,) for n in names], "name string")
    e = spark.createDataFrame(edges, "a string, b string, w long")
    comps = dict(gr.connected_components(nodes, e.select("a", "b")).collect())
    assert comps == {"a": "a", "b": "a", "c": "a", "d": "d", "e": "d", "f": "f"}
    scores = dict(gr.pagerank(nodes, e).collect())
    idx = {n: i for i, n in enumerate(names)}
    n = len(names)
    w = np.zeros((n, n))
    for a, b, x in edges:
        w[idx[a], idx[b]] = w[idx[b], idx[a]] = x
    s = np.full(n, 1.0 / n)
    for _ in range(500):
        out = w.sum(axis=1)
        flow = np.zeros(n)
        for u in range(n):
            if out[u] > 0:
                flow += s[u] * w[u] / out[u]
        dangling = s[out == 0].sum()
        s = 0.15 / n + 0.85 * (flow + dangling / n)
    for name in names:
        assert abs(scores[name] - s[idx[name]]) < 1e-9
    assert abs(sum(scores.values()) - 1.0) < 1e-9


def test_cooccurrence_edges_count_groups(spark):
    rows = [("g1", "x"), ("g1", "y"), ("g2", "x"), ("g2", "y"), ("g2", "z"), ("g3", "y")]
    df = spark.createDataFrame(rows, "group_id string, name string")
    got = {(r.a, r.b): r.w for r in gr.cooccurrence_edges(df).collect()}
    assert got == {("x", "y"): 2, ("x", "z"): 1, ("y", "z"): 1}


def test_linear_trend_forecast(spark):
    from feedlens.operators.forecast import linear_trend_forecast
    start = dt.datetime(2026, 3, 1, 3, 0)
    rows = []
    for i in range(60):
        m = start + dt.timedelta(minutes=i)
        rows.append(("flat", m, 5))
        rows.append(("rising", m, 10 + 2 * i))
        if i % 2 == 0:
            rows.append(("sparse", m, 2))
        rows.append(("falling", m, 100 - 3 * i))
    counts = spark.createDataFrame(rows, "k string, m timestamp, n long")
    out = linear_trend_forecast(counts, "k", F.lit(start + dt.timedelta(hours=1)), 60, 60).collect()
    got = {(r.k, r.minute_start): r.forecast_records for r in out}
    assert len(got) == 4 * 60
    xs = np.arange(60)
    sparse = np.array([2 if i % 2 == 0 else 0 for i in xs], dtype=float)
    slope, intercept = np.polyfit(xs, sparse, 1)
    for j in range(60, 120):
        m = start + dt.timedelta(minutes=j)
        assert abs(got[("flat", m)] - 5) < 1e-9
        assert abs(got[("rising", m)] - (10 + 2 * j)) < 1e-6
        assert abs(got[("sparse", m)] - max(0.0, intercept + slope * j)) < 1e-6
        assert abs(got[("falling", m)] - max(0.0, 100 - 3 * j)) < 1e-6
