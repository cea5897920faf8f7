"""Jobs with timers and time limits that stop and restart between deliveries give each result once."""

import collections

from pyspark.sql import functions as F

from feedlens.functions.timefmt import minute_start
from feedlens.plans import streams
from feedlens.plans.common import parsed_feed
from feedlens.session import run_dir
from feedlens.sources.tables import FEED_SCHEMA, READS_SCHEMA, RECORD_KEY
from feedlens.streaming import closing, delivery
from feedlens.streaming.common import run_to_end


def _rows(df):
    return collections.Counter(repr(tuple(r)) for r in df.collect())


def _deliveries(spark, tables, name, time_col, root):
    """The table's rows in three parts by time, each written when asked for."""
    table = spark.read.parquet(f"{tables}/{name}.parquet")
    low, high = table.select(F.min(F.unix_seconds(time_col)), F.max(F.unix_seconds(time_col))).first()
    part = F.floor(3 * (F.unix_seconds(time_col) - low) / (high - low + 1))
    for i in range(3):
        table.where(part == i).write.mode("append").parquet(f"{root}/{name}")
        yield i


def _ticks(spark, root):
    return spark.readStream.schema("timestamp timestamp").parquet(f"{root}/ticks")


def _late_tick(spark, root):
    spark.sql("select timestamp'2026-03-01 12:00:00' as timestamp").write.mode("append").parquet(f"{root}/ticks")


def test_windows_and_corrections_come_once(spark, sf0001):
    root = run_dir(spark, "restarted-windows")
    spark.createDataFrame([], "timestamp timestamp").write.parquet(f"{root}/ticks")
    records = parsed_feed(spark, sf0001).where("has_document and group_city is not null").select(
        *RECORD_KEY, "record_ts", minute_start(F.col("arrival_ts")).alias("window_start"), "group_city").distinct()
    published = []
    for i in _deliveries(spark, sf0001, "feed_reads", "read_ts", root):
        if i == 2:
            _late_tick(spark, root)
        reads = spark.readStream.schema(READS_SCHEMA).parquet(f"{root}/feed_reads").join(records, RECORD_KEY)
        run_to_end(closing.start_first_reads(reads, f"{root}/reads", f"{root}/first", 0))
        run_to_end(closing.start_closing(spark, f"{root}/reads", _ticks(spark, root), f"{root}/out", f"{root}/closing", 0))
        published.append(spark.read.parquet(f"{root}/out").where("n_rows is not null").count())
    out = spark.read.parquet(f"{root}/out")
    assert 0 < published[0] < published[1] < published[2]
    assert out.where("n_rows is not null").groupBy("window_us").count().where("count > 1").isEmpty()
    assert _rows(closing.corrections(out)) == _rows(streams.late_window_corrections(spark, sf0001))


def test_overdue_records_come_once(spark, sf0001):
    root = run_dir(spark, "restarted-audit")
    spark.createDataFrame([], "timestamp timestamp").write.parquet(f"{root}/ticks")
    reported = []
    for i, _ in zip(_deliveries(spark, sf0001, "feed_records", "arrival_ts", root),
                    _deliveries(spark, sf0001, "feed_reads", "read_ts", root), strict=True):
        if i == 2:
            _late_tick(spark, root)
        feed = spark.readStream.schema(FEED_SCHEMA).parquet(f"{root}/feed_records")
        reads = spark.readStream.schema(READS_SCHEMA).parquet(f"{root}/feed_reads")
        run_to_end(delivery.start_delivery_audit(feed, reads, _ticks(spark, root), f"{root}/out", f"{root}/audit"))
        reported.append(delivery.overdue(spark.read.parquet(f"{root}/out")).count())
    assert reported[0] < reported[2]
    assert _rows(delivery.overdue(spark.read.parquet(f"{root}/out"))) == _rows(streams.delivery_audit(spark, sf0001))
