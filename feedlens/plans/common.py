"""Loading helpers shared by the query modules."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from feedlens.operators.parse import parse_feed
from feedlens.session import use_utc
from feedlens.sources.tables import read_feed


def feed(spark: SparkSession, tables_dir: str) -> DataFrame:
    use_utc(spark)
    return read_feed(spark, tables_dir)


def parsed_feed(spark: SparkSession, tables_dir: str) -> DataFrame:
    return parse_feed(feed(spark, tables_dir))
