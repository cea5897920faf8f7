"""Stored tables kept current by merging deliveries.

A table's folder holds

- ``deliveries``: the reduced rows of each delivery, in a folder named by its id
  (for hourly deliveries, their hour). A delivery that comes again replaces its
  own folder, and no other data is touched;
- ``received``: a digest of the rows that each delivery held when it last came;
- ``table``: numbered versions of the merged table;
- ``merged``: for each version, the deliveries in it with their digests. It is
  written last, so a version without it was interrupted and is not read.

``merge`` must give one row per key and work in any order, so late, repeated and
reversed deliveries lead to the same table. A merged delivery that comes back
with other rows can't be taken out of the merged rows again, so the next merge
then starts from all stored deliveries.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from feedlens.sources.tables import read_if_there

DELIVERY = "delivery_id"
_RECEIVED = f"{DELIVERY} string, digest string"
_MERGED = f"{_RECEIVED}, version long"


def deliver(rows: DataFrame, root: str) -> None:
    """Store deliveries: rows with their delivery's id in column ``delivery_id``."""
    def store(df: DataFrame, name: str) -> None:
        (df.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(DELIVERY)
         .parquet(f"{root}/{name}"))

    rows = rows.withColumn(DELIVERY, F.col(DELIVERY).cast("string")).checkpoint()
    store(rows.repartition(DELIVERY, F.spark_partition_id()), "deliveries")
    held = F.xxhash64(*[c for c in rows.columns if c != DELIVERY]).cast("decimal(20,0)")
    store(rows.groupBy(DELIVERY).agg(F.concat_ws(":", F.count("*"), F.sum(held)).alias("digest")), "received")


def _latest(spark: SparkSession, root: str) -> int:
    merged = read_if_there(spark, f"{root}/merged", _MERGED)
    return merged.agg(F.coalesce(F.max("version"), F.lit(0))).first()[0]


def _stored(spark: SparkSession, root: str) -> DataFrame:
    """All stored deliveries; ids that look like a number or a time stay text."""
    path = f"{root}/deliveries"
    columns = [f for f in spark.read.parquet(path).schema if f.name != DELIVERY]
    return spark.read.schema(StructType([*columns, StructField(DELIVERY, StringType())])).parquet(path)


def merge_deliveries(spark: SparkSession, root: str, merge: Callable[[DataFrame], DataFrame],
                     last: str | None = None) -> None:
    """Merge the deliveries that the table lacks, up to the id ``last``, into a new version of it.

    Run it at intervals: the table is rewritten once for all deliveries since.
    """
    version = _latest(spark, root)
    received = spark.read.schema(_RECEIVED).parquet(f"{root}/received")
    if last is not None:
        received = received.where(F.col(DELIVERY) <= last)
    merged = read_if_there(spark, f"{root}/merged", _MERGED).where(F.col("version") == version).drop("version")
    changed = not merged.join(received.withColumnRenamed("digest", "now"), DELIVERY).where("digest != now").isEmpty()
    new = received if changed else received.join(merged, DELIVERY, "left_anti")
    rows = _stored(spark, root).join(new.select(DELIVERY), DELIVERY, "left_semi").drop(DELIVERY)
    if version and not changed:
        rows = spark.read.parquet(f"{root}/table/version={version}").unionByName(rows)
    kept = new if changed else merged.unionByName(new)
    ids = kept.checkpoint()
    merge(rows).write.mode("overwrite").parquet(f"{root}/table/version={version + 1}")
    ids.coalesce(1).write.mode("overwrite").parquet(f"{root}/merged/version={version + 1}")


def read_table(spark: SparkSession, root: str) -> DataFrame:
    return spark.read.parquet(f"{root}/table/version={_latest(spark, root)}")
