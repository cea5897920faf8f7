"""Tables laid out for lookups by either of two columns, and the files that a lookup reads."""

from __future__ import annotations

from math import isqrt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def write_grid(rows: DataFrame, path: str, first: str, second: str, files: int) -> None:
    """Write a table of ``files`` files, each with a small range of both columns.

    Rows are cut into about sqrt(files) slices of ``first``, and each slice into
    as many ranges of ``second``, so that a lookup by either column reads few
    files. Slices come from one row per distinct value of ``first``, which should
    be few, such as hours. A place within the table tells equal rows apart, so
    that any value can be spread over files.
    """
    counts = rows.groupBy(first).agg(F.count("*").alias("n"))
    up_to, every = Window.orderBy(first), Window.partitionBy(F.lit(1))
    middle = (F.sum("n").over(up_to) - F.col("n") / 2) / F.sum("n").over(every)
    slices = counts.select(F.col(first).alias("__value"), F.floor(middle * isqrt(files)).alias("__slice"))
    placed = rows.join(slices, F.col(first).eqNullSafe(F.col("__value"))).withColumn("__at", F.monotonically_increasing_id())
    dealt = placed.repartitionByRange(files, "__slice", second, "__at")
    dealt.sortWithinPartitions("__slice", second).select(*rows.columns).write.parquet(path)


def files_per_lookup(table: DataFrame, columns: list[str]) -> DataFrame:
    """One row per distinct non-null value of each column: the value, its rows and the files that may hold it.

    A file may hold a value that lies between its least and greatest one, ends
    included, which is what a reader can tell from file statistics.
    """
    held = table.select(*columns, F.col("_metadata.file_path").alias("file"))
    ranges = held.groupBy("file").agg(*[f(c).alias(f"{name}_{c}") for c in columns for name, f in (("low", F.min), ("high", F.max))])
    ranges = ranges.withColumn("table_files", F.count("*").over(Window.partitionBy(F.lit(1)))).checkpoint()
    found = []
    for c in columns:
        values = held.where(F.col(c).isNotNull()).groupBy(c).agg(F.count("*").alias("n_rows"))
        # One row per file of the table, a number set when it was written.
        hits = values.join(F.broadcast(ranges), F.col(c).between(F.col(f"low_{c}"), F.col(f"high_{c}")))
        found.append(hits.groupBy(c, "n_rows", "table_files").agg(F.count("*").alias("n_files")))
    return found[0].unionByName(found[1], allowMissingColumns=True).select(*columns, "n_rows", "n_files", "table_files")
