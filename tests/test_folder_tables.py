"""Streams over tables that are stored as folders of several files, as a cluster writes them."""

import datetime as dt
import json

import pytest

from feedlens.plans import streams
from feedlens.sources.tables import FEED_SCHEMA, READS_SCHEMA


def _at(minute, second=0):
    return dt.datetime(2024, 1, 1) + dt.timedelta(minutes=minute, seconds=second)


@pytest.fixture(scope="module")
def folders(spark, tmp_path_factory):
    """Cities A and B arrive in minute 0 and C in minute 5; A comes twice and B is read in minute 3."""
    root = str(tmp_path_factory.mktemp("folders"))
    feed = [("t", 0, i, at, at, None, json.dumps({"group": {"group_city": city}}))
            for i, city, at in [(1, "A", _at(0, 5)), (1, "A", _at(0, 5)), (2, "B", _at(0, 50)), (3, "C", _at(5))]]
    reads = [("t", 0, 1, _at(0, 10)), ("t", 0, 2, _at(3)), ("t", 0, 3, _at(5, 10))]
    for name, rows, schema in (("feed_records", feed, FEED_SCHEMA), ("feed_reads", reads, READS_SCHEMA)):
        spark.createDataFrame(rows, schema).repartition(3).write.parquet(f"{root}/{name}.parquet")
    return root


def test_grace_windows(spark, folders):
    got = {r.window_start: (r.cities, r.n_rows, r.n_late) for r in streams.analysis_grace_windows(spark, folders).collect()}
    assert got == {_at(0): (["A"], 1, 1), _at(5): (["C"], 1, 0)}


def test_watermarked_windows(spark, folders):
    got = {r.window_start: r.cities for r in streams.city_windows_watermarked_stream(spark, folders).collect()}
    assert got == {_at(0): ["A", "B"]}


def test_envelope_scan(spark, folders):
    assert sorted(r.kafka_offset for r in streams.feed_envelope_scan(spark, folders).collect()) == [1, 1, 2, 3]


def test_landing_table(spark, folders):
    got = [(r.kafka_offset, r.arrival_hour) for r in streams.feed_landing_table(spark, folders).collect()]
    assert sorted(got) == [(1, 0), (1, 0), (2, 0), (3, 0)]


def test_replay_dedup(spark, folders):
    assert sorted(r.kafka_offset for r in streams.feed_replay_dedup_stream(spark, folders).collect()) == [1, 2, 3]


def test_late_corrections(spark, folders):
    got = [(r.kafka_offset, r.window_start, r.read_ts, r.new_city)
           for r in streams.late_window_corrections(spark, folders).collect()]
    assert got == [(2, _at(0), _at(3), True)]
