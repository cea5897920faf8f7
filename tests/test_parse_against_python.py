"""The Spark parse and both feeds agree row by row with the plain-Python rules."""

import pyarrow.parquet as pq
import pytest

from feedlens.plans import feeds
from tests import brute


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def tables(request, sf001, odd_tables):
    return sf001 if request.param == "sf0.01" else odd_tables


@pytest.fixture(scope="module")
def raw_rows(tables):
    table = pq.read_table(f"{tables}/feed_records.parquet",
                          columns=["kafka_partition", "kafka_offset", "value"])
    return table.to_pylist()


def _key(r):
    return (r["kafka_partition"], r["kafka_offset"])


def test_document_fields_match(spark, tables, raw_rows):
    got = {}
    for r in feeds.feed_document_parse(spark, tables).collect():
        got.setdefault((r.kafka_partition, r.kafka_offset), r.asDict())
    fields = ["has_document", "event_name", "event_id", "event_time_ms", "group_city",
              "group_country", "group_id", "group_name", "group_state", "topic_names"]
    mismatches = []
    for r in raw_rows:
        want = brute.parse(r["value"])
        have = got[_key(r)]
        for f in fields:
            if want.get(f) != have[f]:
                mismatches.append((_key(r), f, want.get(f), have[f]))
    assert not mismatches[:20]


def test_us_feed_matches(spark, tables, raw_rows):
    want = sorted(x for x in (brute.us_row(brute.parse(r["value"])) for r in raw_rows) if x)
    have = sorted((tuple(r.event), r.group_city, r.group_country, r.group_id, r.group_name,
                   r.group_state) for r in feeds.us_event_feed(spark, tables).collect())
    assert have == want


def test_programming_feed_matches(spark, tables, raw_rows):
    def norm(row):
        return (row[0], tuple(row[1]), *row[2:])
    want = sorted(norm(x) for x in (brute.programming_row(brute.parse(r["value"]))
                                    for r in raw_rows) if x)
    have = sorted(norm((tuple(r.event), r.group_topics, r.group_city, r.group_country,
                        r.group_id, r.group_name, r.group_state))
                  for r in feeds.programming_event_feed(spark, tables).collect())
    assert have == want
