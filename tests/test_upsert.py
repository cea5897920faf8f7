"""Tables merged from deliveries: repeats, any order, interruptions and broken storage."""

import datetime as dt
import glob
import os
import uuid

import pytest
from pyspark.sql import functions as F

from feedlens.operators import upsert as up
from feedlens.session import shared_dir

T0 = dt.datetime(2026, 3, 1)
FIRST = [("a", 1, "a1", 2), ("b", 1, "b1", 1)]
SECOND = [("a", 5, "a5", 1), ("c", 2, "c2", 1), ("b", 0, "b0", 1)]
#: b's older version from the second delivery does not replace the newer one.
BOTH = {"a": ("a5", 3), "b": ("b1", 2), "c": ("c2", 1)}


def _merge(rows):
    return rows.groupBy("k").agg(F.max("latest").alias("latest"), F.sum("n").alias("n"))


def _deliver(spark, root, name, items):
    rows = [(name, k, (T0 + dt.timedelta(minutes=m), v), n) for k, m, v, n in items]
    up.deliver(spark.createDataFrame(
        rows, f"{up.DELIVERY} string, k string, latest struct<ts:timestamp,v:string>, n long"), root)


def _state(spark, root):
    return {r.k: (r.latest.v, r.n) for r in up.read_table(spark, root).collect()}


@pytest.fixture
def root(spark):
    return os.path.join(shared_dir(spark), f"upsert-test-{uuid.uuid4().hex}")


def test_repeated_deliveries_change_nothing(spark, root):
    _deliver(spark, root, "h0", FIRST)
    up.merge_deliveries(spark, root, _merge)
    assert _state(spark, root) == {"a": ("a1", 2), "b": ("b1", 1)}
    for _ in range(2):
        _deliver(spark, root, "h1", SECOND)
        _deliver(spark, root, "h0", FIRST)
        up.merge_deliveries(spark, root, _merge)
        assert _state(spark, root) == BOTH


def test_reversed_deliveries_give_the_same_table(spark, root):
    for name, items in (("h1", SECOND), ("h0", FIRST)):
        _deliver(spark, root, name, items)
        up.merge_deliveries(spark, root, _merge)
    assert _state(spark, root) == BOTH


def test_a_merged_delivery_that_comes_back_with_more_rows(spark, root):
    _deliver(spark, root, "h0", FIRST[:1])
    _deliver(spark, root, "h1", SECOND[:1])
    up.merge_deliveries(spark, root, _merge)
    _deliver(spark, root, "h0", FIRST)
    _deliver(spark, root, "h1", SECOND)
    up.merge_deliveries(spark, root, _merge, last="h0")
    assert _state(spark, root) == {"a": ("a1", 2), "b": ("b1", 1)}
    up.merge_deliveries(spark, root, _merge)
    assert _state(spark, root) == BOTH


def test_an_interrupted_merge_is_done_again(spark, root):
    _deliver(spark, root, "h0", FIRST)
    up.merge_deliveries(spark, root, _merge)
    _deliver(spark, root, "h1", SECOND)

    def breaks(rows):
        return _merge(rows).withColumn("n", F.raise_error(F.lit("stopped")).cast("long"))

    with pytest.raises(Exception, match="stopped"):
        up.merge_deliveries(spark, root, breaks)
    assert _state(spark, root) == {"a": ("a1", 2), "b": ("b1", 1)}
    up.merge_deliveries(spark, root, _merge)
    assert _state(spark, root) == BOTH


def test_a_failing_read_stops_the_merge(spark, root):
    _deliver(spark, root, "h0", FIRST)
    up.merge_deliveries(spark, root, _merge)
    _deliver(spark, root, "h1", SECOND)
    for path in glob.glob(f"{root}/merged/version=1/*.parquet"):
        with open(path, "w") as file:
            file.write("damaged")
    with pytest.raises(Exception):
        up.merge_deliveries(spark, root, _merge)
    assert {r.k for r in spark.read.parquet(f"{root}/table/version=1").collect()} == {"a", "b"}
