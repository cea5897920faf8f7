"""Histories: runs of successive rows with equal values, and the last value known before each row."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from feedlens.functions.timefmt import minute_start


def value_runs(rows: DataFrame, keys: list[str], order: str, values: list[str], count: str) -> DataFrame:
    """One row per longest run of successive rows, by ``order``, in which ``values`` stay the same.

    Nulls equal nulls. A run keeps its least ``order`` and the sum of ``count``,
    so runs found within parts of the order can be joined by a second call.
    """
    along = Window.partitionBy(*keys).orderBy(order)
    now = F.struct(*values)
    changed = ~now.eqNullSafe(F.lag(now).over(along))
    numbered = rows.withColumn("__changed", changed.cast("int")).withColumn("__run", F.sum("__changed").over(along))
    return numbered.groupBy(*keys, "__run", *values).agg(
        F.min(order).alias(order), F.sum(count).alias(count)).drop("__run")


def earlier_values(rows: DataFrame, key: str, order: list[str], values: dict[str, Column]) -> DataFrame:
    """``rows`` with a column per item of ``values``: its latest non-null value in an earlier row with the same key.

    ``order`` names columns that together have no ties, the first a time. Rows are
    ordered within minutes only; what a minute leaves to later ones is found from
    one row per key and minute, so a busy key is spread over tasks. A null key
    matches nothing. Values and the order are derived after rows are shuffled.
    """
    keyed = rows.where(F.col(key).isNotNull()).withColumn("__minute", minute_start(F.col(order[0])))
    last = keyed.groupBy(key, "__minute").agg(*[
        F.max(F.when(value.isNotNull(), F.struct(*order, value.alias("value")))).alias(f"__before_{name}")
        for name, value in values.items()])
    minutes = Window.partitionBy(key).orderBy("__minute").rowsBetween(Window.unboundedPreceding, -1)
    carried = last.select(key, "__minute", *[
        F.last(f"__before_{name}.value", ignorenulls=True).over(minutes).alias(f"__before_{name}") for name in values])
    within = Window.partitionBy(key, "__minute").orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    found = keyed.join(carried, [key, "__minute"]).select(*rows.columns, *[
        F.coalesce(F.last(value, ignorenulls=True).over(within), f"__before_{name}").alias(name)
        for name, value in values.items()])
    return found.unionByName(rows.where(F.col(key).isNull()), allowMissingColumns=True)
