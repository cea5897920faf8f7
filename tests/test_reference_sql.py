"""Queries compared with their reference SQL, run by DuckDB over the same tables."""

import datetime as dt
import decimal

import duckdb
import pytest

from feedlens.plans import archive, feeds, records, relay, rollups

CASES = {
    "feed_replay_dedup": (rollups.feed_replay_dedup, rollups.REPLAY_DEDUP_SQL),
    "partition_minute_throughput": (rollups.partition_minute_throughput,
                                    rollups.PARTITION_MINUTE_THROUGHPUT_SQL),
    "arrival_burst_minutes": (rollups.arrival_burst_minutes, rollups.ARRIVAL_BURST_MINUTES_SQL),
    "late_record_report": (records.late_record_report, records.LATE_RECORDS_SQL),
    "offset_gap_report": (records.offset_gap_report, records.OFFSET_GAPS_SQL),
    "producer_resend_detection": (records.producer_resend_detection,
                                  records.PRODUCER_RESENDS_SQL),
    "window_calendar_label": (feeds.window_calendar_label, feeds.WINDOW_CALENDAR_LABEL_SQL),
    "relay_reconnect_repeats": (relay.relay_reconnect_repeats, relay.RECONNECT_REPEATS_SQL),
    "archive_message_decode": (archive.archive_message_decode,
                               archive.ARCHIVE_MESSAGE_DECODE_SQL),
    "archive_topic_counts": (archive.archive_topic_counts, archive.ARCHIVE_TOPIC_COUNTS_SQL),
    "archive_dedup": (archive.archive_dedup, archive.ARCHIVE_DEDUP_SQL),
}


def _norm(v):
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v
    if isinstance(v, float):
        return round(v, 9)
    if isinstance(v, decimal.Decimal):
        return round(float(v), 9)
    return v


def _rows(rows):
    return sorted((tuple(_norm(x) for x in r) for r in rows), key=repr)


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def tables(request, sf001, odd_tables):
    return sf001 if request.param == "sf0.01" else odd_tables


@pytest.fixture(scope="module")
def con(tables):
    c = duckdb.connect()
    c.execute("SET TimeZone = 'UTC'")
    for name in ["feed_records", "relay_lines", "archive_lines"]:
        c.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{tables}/{name}.parquet')")
    yield c
    c.close()


@pytest.mark.parametrize("name", sorted(CASES))
def test_matches_reference_sql(spark, tables, con, name):
    fn, sql = CASES[name]
    df = fn(spark, tables)
    got = _rows(df.collect())
    want = _rows(con.execute(sql).fetchall())
    assert len(got) == len(want)
    assert got == want
