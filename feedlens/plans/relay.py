"""Queries over landed relay files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedlens.operators import feeds as fd
from feedlens.operators import relay as rl
from feedlens.operators.parse import parse_feed
from feedlens.session import use_utc
from feedlens.sources.tables import read_relay_lines


def relay_backfill_us_feed(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The US feed rebuilt from relay lines, naming each source line."""
    use_utc(spark)
    lines = read_relay_lines(spark, tables_dir)
    values = lines.select("file_name", "line_no",
                          rl.feed_value(F.col("line"), F.col("line_no")).alias("value"))
    return fd.us_event_feed(parse_feed(values), keep=["file_name", "line_no"])


def relay_file_health(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per relay file: lines, keep-alives, documents, bad lines, cut end, BOM, CRLF."""
    use_utc(spark)
    lines = read_relay_lines(spark, tables_dir)
    values = lines.select(
        "file_name", "line_no",
        rl.feed_value(F.col("line"), F.col("line_no")).alias("value"),
        F.col("line").endswith("\r").alias("crlf"),
        ((F.col("line_no") == 1) & F.col("line").startswith(rl.BOM)).alias("bom"))
    parsed = parse_feed(values).select(
        "file_name", "line_no", "crlf", "bom", "has_document",
        F.col("value").rlike(r"(?U)^\s*$").alias("empty"))
    bad = ~F.col("empty") & ~F.col("has_document")
    return parsed.groupBy("file_name").agg(
        F.count(F.lit(1)).alias("n_lines"),
        F.count_if("empty").alias("n_empty"),
        F.count_if(~F.col("empty") & F.col("has_document")).alias("n_documents"),
        F.count_if(bad).alias("n_bad"),
        F.max_by(bad, "line_no").alias("last_line_bad"),
        F.bool_or("bom").alias("has_bom"),
        F.count_if("crlf").alias("n_crlf"))


def relay_reconnect_repeats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lines a relay wrote again after reconnecting, with the first line holding them."""
    return rl.reconnect_repeats(read_relay_lines(spark, tables_dir))


# Reference SQL (DuckDB, tables registered as views under their names).

RECONNECT_REPEATS_SQL = """
WITH t AS (
  SELECT file_name, line_no,
         CASE WHEN suffix(line, chr(13)) THEN line[1:length(line) - 1] ELSE line END AS text
  FROM relay_lines),
firsts AS (SELECT file_name, text, min(line_no) AS first_line_no FROM t GROUP BY ALL)
SELECT t.file_name, t.line_no, firsts.first_line_no
FROM t JOIN firsts USING (file_name, text)
WHERE length(t.text) > 0 AND t.line_no > firsts.first_line_no
"""
