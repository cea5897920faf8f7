"""Histories, listings, rebuilt feeds and late rows against plain-Python versions (small and odd tables)."""

import collections
import datetime as dt
import itertools

import pyarrow.parquet as pq
import pytest

from feedlens.operators import compaction
from feedlens.plans import archive, events, feeds, streams, windows
from feedlens.session import run_dir
from tests import brute

KEY = ("topic", "kafka_partition", "kafka_offset")


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def tables(request, sf0001, odd_tables):
    return sf0001 if request.param == "sf0.001" else odd_tables


def _utc(ts):
    return ts and ts.astimezone(dt.timezone.utc).replace(tzinfo=None)


def _minute(ts):
    return ts.replace(second=0, microsecond=0)


@pytest.fixture(scope="module")
def records(tables):
    """One row per broker record, in the order of record time."""
    found = {}
    for r in pq.read_table(f"{tables}/feed_records.parquet").to_pylist():
        found[tuple(r[k] for k in KEY)] = r | {
            "p": brute.parse(r["value"]), "record_ts": _utc(r["record_ts"]), "arrival_ts": _utc(r["arrival_ts"])}
    return sorted(found.values(), key=lambda r: (r["record_ts"], r["arrival_ts"], *(r[k] for k in KEY)))


def _rows(df):
    return collections.Counter(repr(tuple(r)) for r in df.collect())


def _count(rows):
    return collections.Counter(map(repr, rows))


def _announced(records):
    by_event = collections.defaultdict(list)
    for r in records:
        if r["p"]["has_document"] and r["p"]["event_id"] is not None:
            by_event[r["p"]["event_id"]].append(r)
    return by_event


def test_event_version_history(spark, tables, records):
    want = []
    for event, rows in _announced(records).items():
        runs = [(v, list(g)) for v, g in itertools.groupby(rows, lambda r: (r["p"]["event_name"], r["p"]["event_time_ms"]))]
        for i, (value, run) in enumerate(runs):
            end = runs[i + 1][1][0]["record_ts"] if i + 1 < len(runs) else None
            want.append((event, i + 1, *value, run[0]["record_ts"], end, len(run)))
    got = events.event_version_history(spark, tables)
    assert got.columns == ["event_id", "version_no", "event_name", "event_time_ms", "valid_from", "valid_to", "n_records"]
    assert _rows(got) == _count(want)


def test_upcoming_event_listing(spark, tables, records):
    moment = max(r["arrival_ts"] for r in records)
    groups = {r["p"]["group_id"]: r["p"] for r in records if r["p"]["has_document"] and r["p"]["group_id"] is not None}
    replies = {}
    for r in sorted(records, key=lambda r: (r["arrival_ts"], *(r[k] for k in KEY))):
        reply = brute.rsvp(r["value"])
        if reply and r["p"]["event_id"] is not None:
            replies.setdefault(reply[0], (r["p"]["event_id"], *reply[1:]))
    want = []
    for event, rows in _announced(records).items():
        last = rows[-1]["p"]
        ms = last["event_time_ms"]
        if ms is None or ms <= moment.replace(tzinfo=dt.timezone.utc).timestamp() * 1000:
            continue
        time = dt.datetime(1970, 1, 1) + dt.timedelta(milliseconds=ms) if ms <= 253402300799999 else None
        group = groups.get(last["group_id"], {})
        given = [x for x in replies.values() if x[0] == event]
        want.append((event, last["event_name"], time, last["group_id"],
                     *[group.get(c) for c in ("group_name", "group_city", "group_country", "topic_names")],
                     sum(x[1] == "yes" for x in given), sum(x[1] == "no" for x in given),
                     sum(x[2] or 0 for x in given if x[1] == "yes")))
    assert want
    assert _rows(events.upcoming_event_listing(spark, tables)) == _count(want)


def test_archive_replay_to_feed(spark, tables):
    want = []
    for m in archive.archive_event_messages_parse(spark, tables).collect():
        at = m.event_time
        time = at.strftime("%a %b %d %H:%M:%S UTC %Y") if at else m.time_text
        state = brute.STATES.get(m.group_state, m.group_state)
        want.append((m.topic, at and at.replace(minute=0, second=0), (m.event_name, m.event_id, time), m.group_topics,
                     m.group_city, m.group_country, m.group_id, m.group_name, state))
    got = [(r.topic, r.event_hour, tuple(r.event), *r[3:]) for r in archive.archive_replay_to_feed(spark, tables).collect()]
    assert want and _count(got) == _count(want)


def test_group_activity_change(spark, tables):
    sides = collections.defaultdict(lambda: (set(), set()))
    for m in archive.archive_event_messages_parse(spark, tables).collect():
        sides[m.topic, m.group_id][0].add(m.event_id)
    for topic, feed in (("feed.us", feeds.us_event_feed), ("feed.programming", feeds.programming_event_feed)):
        for r in feed(spark, tables).collect():
            sides[topic, r.group_id][1].add(r.event.event_id)
    want = []
    for (topic, group), (before, now) in sides.items():
        n, m = len(before - {None}), len(now - {None})
        if group is not None and n + m:
            want.append((topic, group, n, m, "new" if not n else "active" if m else "silent"))
    assert _rows(archive.group_activity_change(spark, tables)) == _count(want)


def _first_reads(tables, records):
    """(window start, read time, record) of each city-bearing record that was read."""
    first = {}
    for r in pq.read_table(f"{tables}/feed_reads.parquet").to_pylist():
        key, at = tuple(r[k] for k in KEY), _utc(r["read_ts"])
        first[key] = min(first.get(key, at), at)
    return [(_minute(r["arrival_ts"]), first[k], r) for r in records
            if (k := tuple(r[x] for x in KEY)) in first and r["p"]["has_document"] and r["p"]["group_city"] is not None]


def test_analysis_grace_windows(spark, tables, records):
    by_window = collections.defaultdict(lambda: ([], []))
    for start, read, r in _first_reads(tables, records):
        by_window[start][read > start + dt.timedelta(minutes=2)].append(r)
    want = []
    for start, (rows, late) in by_window.items():
        latest = max((r["record_ts"] for r in rows), default=None)
        label = (latest.month - 1, latest.day, latest.hour, latest.minute) if latest else (None,) * 4
        cities = sorted({r["p"]["group_city"] for r in rows})
        want.append((start, *label, cities, latest, len(rows), len(late)))
    assert any(w[-1] for w in want)
    assert _rows(streams.analysis_grace_windows(spark, tables)) == _count(want)


def test_late_window_corrections(spark, tables, records):
    reads = _first_reads(tables, records)
    end = dt.timedelta(minutes=1)
    published = {(start, r["p"]["group_city"]) for start, read, r in reads if read <= start + end}
    want = [(*(r[k] for k in KEY), start, r["record_ts"], read, r["p"]["group_city"],
             (start, r["p"]["group_city"]) not in published) for start, read, r in reads if read > start + end]
    assert want
    assert _rows(streams.late_window_corrections(spark, tables)) == _count(want)


def test_delivery_audit(spark, tables, records):
    limit, first = dt.timedelta(minutes=10), {}
    for r in pq.read_table(f"{tables}/feed_reads.parquet").to_pylist():
        key = tuple(r[k] for k in KEY)
        first[key] = min(first.get(key, dt.datetime.max), _utc(r["read_ts"]))
    want = []
    for r in records:
        owes = brute.us_row(r["p"]) is not None, brute.programming_row(r["p"]) is not None, r["p"]["has_document"] and r["p"]["group_city"] is not None
        key, due = tuple(r[k] for k in KEY), r["arrival_ts"] + limit
        if any(owes) and first.get(key, dt.datetime.max) > due:
            want.append((*key, r["arrival_ts"], due, *owes))
    assert want
    assert _rows(streams.delivery_audit(spark, tables)) == _count(want)


def test_compaction_keeps_every_line(spark, tables):
    want = _count((r["file_path"].split("results/")[1].split("/")[0], r["line"])
                  for r in pq.read_table(f"{tables}/archive_lines.parquet").to_pylist())
    root = run_dir(spark, "compaction-test")
    assert _rows(archive.archive_compaction(spark, tables, root, target_bytes=100_000)) == want
    lines = spark.read.parquet(f"{tables}/archive_lines.parquet")
    assert compaction.unretired(lines, root).isEmpty()
    assert _rows(archive.archive_compaction(spark, tables, root)) == want


def test_compaction_survives_an_interrupted_run(spark):
    root = run_dir(spark, "compaction-test")
    lines = spark.createDataFrame(
        [(f"results/feed.{t}/part-{i}.json", line) for t in "ab" for i in range(3) for line in ("{}", "{}", f"x\r{i}", "")],
        "file_path string, line string")
    want = _rows(lines.selectExpr("substring(file_path, 9, 6)", "line"))
    first = lines.where("file_path like '%part-0%'")
    compaction.compact(first, root, target_bytes=20)
    # A run that stopped before it retired its files has written lines that nobody may read.
    spark.createDataFrame([("lost", "stopped", "feed.a")], "value string, run string, topic string").write.partitionBy(
        "run", "topic").mode("append").text(f"{root}/results")
    assert _rows(compaction.read_compacted(spark, lines, root)) == want
    compaction.compact(lines, root)
    assert compaction.unretired(lines, root).isEmpty()
    assert _rows(compaction.read_compacted(spark, lines, root)) == want


def test_merged_windows_count_their_sources(spark, tables, records):
    partitions, hours = collections.defaultdict(set), collections.defaultdict(set)
    for r in records:
        if r["p"]["has_document"] and r["p"]["group_city"] is not None:
            partitions[_minute(r["arrival_ts"])].add(r["kafka_partition"])
            hours[_minute(r["record_ts"])].add(r["arrival_ts"].replace(minute=0, second=0, microsecond=0))
    merged = {r.window_start: r.n_partials for r in windows.city_summary_merge(spark, tables).collect()}
    assert merged == {k: len(v) for k, v in partitions.items()}
    stored = {r.window_start: r.n_deliveries for r in events.city_window_upsert(spark, tables).collect()}
    assert stored == {k: len(v) for k, v in hours.items()}
