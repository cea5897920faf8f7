"""Approximate and learned queries, checked against exact answers and held-out data."""

import collections
import datetime as dt
import os

import pyarrow.parquet as pq
import pytest

from feedlens.plans import models, rollups, sketches
from tests import brute

KEY = ("topic", "kafka_partition", "kafka_offset")


@pytest.fixture(scope="module")
def rows(sf001):
    out = pq.read_table(f"{sf001}/feed_records.parquet").to_pylist()
    for r in out:
        r["p"] = brute.parse(r["value"])
    return out


def _hour(ts):
    return ts.astimezone(dt.timezone.utc).replace(tzinfo=None, minute=0, second=0, microsecond=0)


def _close(approx, exact):
    return abs(approx - exact) <= (2 if exact < 40 else 0.05 * exact)


def test_approx_distinct(spark, sf001, rows):
    cities = collections.defaultdict(lambda: [0, set()])
    groups = collections.defaultdict(lambda: [0, set()])
    for r in rows:
        p = r["p"]
        if p["has_document"] and p["group_city"] is not None:
            c = cities[_hour(r["arrival_ts"])]
            c[0] += 1
            c[1].add(p["group_city"])
        if p["has_document"] and p["group_id"] is not None:
            g = groups[p["group_country"]]
            g[0] += 1
            g[1].add(p["group_id"])
    for r in sketches.approx_distinct_cities_hourly(spark, sf001).collect():
        n, s = cities[r.hour_start]
        assert r.n_rows == n and _close(r.n_cities_approx, len(s))
    got = sketches.approx_distinct_groups_per_country(spark, sf001).collect()
    assert len(got) == len(groups)
    for r in got:
        n, s = groups[r.group_country]
        assert r.n_rows == n and _close(r.n_groups_approx, len(s))


def test_heavy_hitters(spark, sf001, rows):
    counts = collections.Counter(r["p"]["group_city"] for r in rows
                                 if r["p"]["has_document"] and r["p"]["group_city"] is not None)
    n = sum(counts.values())
    got = {r.city: r.n_rows_approx for r in sketches.heavy_hitter_cities(spark, sf001).collect()}
    for city, c in counts.items():
        if c >= 0.01 * n:
            assert city in got
        if c < 0.009 * n:
            assert city not in got
    for city, est in got.items():
        assert counts[city] - 0.001 * n <= est <= counts[city]


def test_lag_quantiles(spark, sf001, rows):
    lags = collections.defaultdict(list)
    seen = set()
    for r in rows:
        k = tuple(r[c] for c in KEY)
        if k in seen:
            continue
        seen.add(k)
        lag = (r["arrival_ts"] - r["record_ts"]) // dt.timedelta(milliseconds=1)
        lags[(r["topic"], _hour(r["arrival_ts"]))].append(lag)
    for r in rollups.arrival_lag_quantiles(spark, sf001).collect():
        vals = sorted(lags[(r.topic, r.hour_start)])
        n = len(vals)
        assert r.n_records == n and r.max_lag_ms == vals[-1]
        assert r.p50_ms <= r.p95_ms <= r.p99_ms <= r.max_lag_ms
        for q, v in [(0.5, r.p50_ms), (0.95, r.p95_ms), (0.99, r.p99_ms)]:
            lo = vals.index(v)
            hi = n - 1 - vals[::-1].index(v)
            target = q * n
            assert lo - 0.01 * n - 1 <= target <= hi + 0.01 * n + 1


def test_classifier_held_out_auc(spark):
    sf01 = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")
    rows = models.programming_group_classifier(spark, sf01).collect()
    assert all(r.group_id[-1] in "05" for r in rows)
    pos = [r.p for r in rows if r.label == 1]
    neg = [r.p for r in rows if r.label == 0]
    assert len(rows) >= 100 and pos and neg
    auc = sum((p > q) + 0.5 * (p == q) for p in pos for q in neg) / (len(pos) * len(neg))
    assert auc >= 0.75
