"""Table readers: declared schemas and spreading of single-split scans."""

import pytest

from feedlens.sources.tables import FEED_SCHEMA, SCAN_PARTITIONS, read_feed, read_if_there, spread


def test_feed_schema_is_declared(spark, sf0001):
    df = read_feed(spark, sf0001)
    assert df.schema == FEED_SCHEMA


def test_scans_are_dealt_out_only_on_request(spark):
    one = spark.range(100).coalesce(1)
    assert spread(one).rdd.getNumPartitions() == 1
    spark.conf.set(SCAN_PARTITIONS, "6")
    try:
        assert spread(one).rdd.getNumPartitions() == 6
        assert sorted(r.id for r in spread(one).collect()) == list(range(100))
    finally:
        spark.conf.unset(SCAN_PARTITIONS)


def test_only_a_missing_path_reads_as_no_rows(spark, tmp_path):
    assert read_if_there(spark, str(tmp_path / "none"), "a long").count() == 0
    broken = tmp_path / "broken"
    broken.mkdir()
    (broken / "part-0.parquet").write_text("not a Parquet file")
    with pytest.raises(Exception, match="(?i)parquet"):
        read_if_there(spark, str(broken), "a long").collect()
