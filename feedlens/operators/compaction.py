"""Compacting archived result files: few large files per topic in place of one per trigger.

Below the compaction's folder lie

- ``results/run=<id>/topic=<topic>``: the compacted lines of each run;
- ``retired/run=<id>``: the archive files that the run replaces. It is written
  last, so the files of an interrupted run count for nothing, and its source
  files stay in use until a later run has copied them whole.

Readers take the lines of finished runs and of the files that none has retired
(``read_compacted``), so they find every line as often as before at any moment.
Retired files can be deleted once no reader uses the plain archive.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedlens.operators.archive import archive_topic
from feedlens.sources.tables import read_if_there

_RETIRED = "file_path string, run string"
_LINES = "value string, run string, topic string"


def unretired(lines: DataFrame, root: str) -> DataFrame:
    """The lines of archive files (``file_path``, ``line``) that no finished run has replaced."""
    retired = read_if_there(lines.sparkSession, f"{root}/retired", _RETIRED)
    return lines.join(retired.select("file_path").distinct(), "file_path", "left_anti")


def compact(lines: DataFrame, root: str, target_bytes: int = 256 << 20) -> None:
    """Write the lines of files not compacted yet into files of about ``target_bytes`` per topic.

    The number of a topic's files follows from the volume of its lines. Lines
    are dealt by a hash of their text and file, so a line that makes up much of
    the archive is spread like any other.
    """
    run = uuid.uuid4().hex
    new = unretired(lines, root).withColumn("topic", archive_topic(F.col("file_path")))
    # One row per archive file: how much it holds. It is fixed here, so the run retires what it copies.
    files = new.groupBy("file_path", "topic").agg(F.sum(F.octet_length("line") + 1).alias("bytes")).checkpoint()
    topics = files.groupBy("topic").agg(F.ceil(F.sum("bytes") / target_bytes).alias("n_files")).collect()
    if not topics:
        return
    first, n_files, total = F.lit(0), F.lit(1), 0
    for t in topics:
        here = F.col("topic").eqNullSafe(F.lit(t["topic"]))
        first, n_files = F.when(here, total).otherwise(first), F.when(here, t["n_files"]).otherwise(n_files)
        total += t["n_files"]
    place = (first + F.pmod(F.xxhash64("file_path", "line"), n_files)).cast("int")
    (new.join(files.select("file_path"), "file_path", "left_semi").repartitionById(total, place)
     .select("topic", F.col("line").alias("value")).write.partitionBy("topic").option("lineSep", "\n")
     .text(f"{root}/results/run={run}"))
    files.select("file_path").coalesce(1).write.parquet(f"{root}/retired/run={run}")


def read_compacted(spark: SparkSession, lines: DataFrame, root: str) -> DataFrame:
    """Every archived line once per copy, with its topic: from finished runs, and from files not retired."""
    left = unretired(lines, root).select(archive_topic(F.col("file_path")).alias("topic"), "line")
    runs = read_if_there(spark, f"{root}/retired", _RETIRED).select("run").distinct()
    if runs.isEmpty():
        return left
    stored = spark.read.schema(_LINES).option("lineSep", "\n").text(f"{root}/results")
    return left.unionByName(stored.join(runs, "run", "left_semi").select("topic", F.col("value").alias("line")))
