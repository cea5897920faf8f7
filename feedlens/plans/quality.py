"""Feed quality reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedlens.functions.timefmt import hour_start
from feedlens.operators import feeds as fd
from feedlens.operators.quality import field_types
from feedlens.operators.records import lag_ms
from feedlens.plans.common import parsed_feed


def feed_quality_hourly(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per topic and arrival hour: rows by outcome, quarantined and late rows."""
    p = parsed_feed(spark, tables_dir)
    return p.groupBy("topic", hour_start(F.col("arrival_ts")).alias("hour_start")).agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count_if(F.col("value").isNull()).alias("n_null_value"),
        F.count_if(~F.col("has_document")).alias("n_no_document"),
        F.count_if(fd.us_ok()).alias("n_us"),
        F.count_if(fd.topic_ok()).alias("n_programming"),
        F.count_if(fd.city_ok()).alias("n_city"),
        F.count_if(~fd.city_ok()).alias("n_quarantined"),
        F.count_if(lag_ms() > 60_000).alias("n_late"))


def schema_drift_by_topic(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per topic, field and JSON type: how many documents carry it so."""
    docs = parsed_feed(spark, tables_dir).where("has_document")
    return field_types(docs).groupBy("topic", "field", "json_type").agg(
        F.count(F.lit(1)).alias("n_rows"))
