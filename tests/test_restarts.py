"""Restarted streaming jobs give what one uninterrupted run gives."""

import collections
import os

from feedlens.plans import feeds, restarts, streams, windows


def test_analysis_restart_equals_three_queries(spark, sf0001):
    got = collections.Counter(tuple(r) for r in restarts.analysis_restart_resume(spark, sf0001)
                              .collect())
    want = collections.Counter()
    for topic, df in [("feed.us", feeds.us_event_messages(spark, sf0001)),
                      ("feed.cities", windows.city_window_messages(spark, sf0001)),
                      ("feed.programming", feeds.programming_event_messages(spark, sf0001))]:
        want.update((topic, r.msg_key, r.value) for r in df.collect())
    assert got == want


def test_archive_restart_equals_one_run(spark, sf0001):
    a = collections.Counter(tuple(r) for r in restarts.archive_restart_resume(spark, sf0001).collect())
    b = collections.Counter(tuple(r) for r in streams.result_topic_archive(spark, sf0001).collect())
    assert a == b


def test_relay_restart_equals_one_run(spark, sf0001):
    a = sorted(tuple(r) for r in restarts.relay_ingest_resume(spark, sf0001).collect())
    b = sorted((r.file_name, r.line_no, r.value)
               for r in restarts.relay_line_ingest(spark, sf0001).collect())
    lines = spark.read.parquet(os.path.join(sf0001, "relay_lines.parquet")).collect()
    want = sorted((r.file_name, r.line_no, r.line[:-1] if r.line.endswith("\r") else r.line)
                  for r in lines)
    assert a == b == want


def test_last_window_closes_without_a_later_record(spark, sf0001):
    want = windows.city_windows_by_arrival(spark, sf0001)
    got = restarts.city_windows_closed_by_clock(spark, sf0001)
    assert got.columns == want.columns
    assert sorted(map(repr, got.collect())) == sorted(map(repr, want.collect()))
