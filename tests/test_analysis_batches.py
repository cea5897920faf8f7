"""The fan-out batch step: windows spanning micro-batches, out-of-order rows, flushing."""

import datetime as dt
import json
import os
import uuid

from feedlens.session import shared_dir
from feedlens.sources.tables import FEED_SCHEMA
from feedlens.streaming import analysis as an

DAY = dt.datetime(2026, 3, 1)
TOPICS = ["us", "cities", "prog"]


def _row(offset, arrival_s, city):
    ts = DAY + dt.timedelta(seconds=arrival_s)
    return ("t", 0, offset, ts, ts, None, json.dumps({"group": {"group_city": city}}))


def _windows(spark, paths):
    msgs = an.published_messages(spark, paths).where("out_topic = 'cities'").collect()
    return sorted((json.loads(m.value)["minute"], tuple(json.loads(m.value)["cities"]))
                  for m in msgs)


def _run(spark, batches, grace):
    paths = an.AnalysisPaths(os.path.join(shared_dir(spark), f"fanout-{uuid.uuid4().hex}"))
    for i, rows in enumerate(batches):
        an.analysis_batch(spark.createDataFrame(rows, FEED_SCHEMA), i, paths, TOPICS,
                          grace_minutes=grace)
    an.flush_open_windows(spark, paths, "cities")
    return _windows(spark, paths)


def test_window_spanning_batches_is_published_once(spark):
    first = [_row(1, 10, "A"), _row(2, 65, "B")]
    second = [_row(3, 70, "C"), _row(4, 130, "D")]
    assert _run(spark, [first, second], 0) == [(0, ("A",)), (1, ("B", "C")), (2, ("D",))]


def test_grace_absorbs_out_of_order_rows(spark):
    first = [_row(1, 10, "A"), _row(2, 125, "B")]
    late = [_row(3, 50, "LATE"), _row(4, 190, "C")]
    # Without grace, minute 0 closes in the first batch and the late row opens it again.
    assert _run(spark, [first, late], 0) == [(0, ("A",)), (0, ("LATE",)), (2, ("B",)),
                                             (3, ("C",))]
    assert _run(spark, [first, late], 2) == [(0, ("A", "LATE")), (2, ("B",)), (3, ("C",))]


def test_flush_after_a_batch_that_leaves_no_window_open(spark):
    at = DAY + dt.timedelta(minutes=5)
    quiet = [("t", 0, 2, at, at, None, "no document")]
    assert _run(spark, [[_row(1, 10, "A")], quiet], 0) == [(0, ("A",))]
