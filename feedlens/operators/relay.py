"""Relay files: lines written by the HTTP relay before they reach the broker."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Byte-order mark some relay files start with.
BOM = "\ufeff"


def strip_cr(line: Column) -> Column:
    """The line with one final carriage return removed."""
    return F.regexp_replace(line, "\r\\z", "")


def feed_value(line: Column, line_no: Column) -> Column:
    """The feed value a relay line stands for: final CR removed, and on line 1 a BOM."""
    text = strip_cr(line)
    return F.when((line_no == 1) & text.startswith(BOM), F.substring(text, 2, 1 << 30)) \
        .otherwise(text)


def reconnect_repeats(lines: DataFrame) -> DataFrame:
    """Non-empty lines equal to an earlier line of the same file.

    Lines are keyed by (file, digest of text); a window over that key only
    ever holds the copies of one text in one file.
    """
    keyed = lines.select("file_name", "line_no",
                         F.sha2(strip_cr(F.col("line")), 256).alias("digest"),
                         (F.length(strip_cr(F.col("line"))) > 0).alias("non_empty"))
    w = Window.partitionBy("file_name", "digest")
    return (keyed.where("non_empty")
            .withColumn("first_line_no", F.min("line_no").over(w))
            .where(F.col("line_no") > F.col("first_line_no"))
            .select("file_name", "line_no", "first_line_no"))
