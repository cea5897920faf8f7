"""Mixing sources to target weights with weighted sampling."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from feedlens.llm.texts import WORD, row_key

MARKS = "#*$%&|<>!"


def clean_share(text: Column) -> Column:
    """A quality weight from 0.25 to 1: the share of characters that aren't marks, squared."""
    share = F.length(F.translate(text, MARKS, "")) / F.greatest(F.length(text), F.lit(1))
    return F.greatest(F.coalesce(share * share, F.lit(1.0)), F.lit(0.25))


def source_targets(sizes: DataFrame, weights: tuple[float, ...], max_epochs: int) -> DataFrame:
    """Per source: ``source_size`` and ``target``, which together keep the total size.

    Sources share the total by their weights, but none gets over ``max_epochs``
    times its size; what that frees goes to the others by weight. In order of
    size per weight, the capped sources come first, so the common level of the
    rest is the greatest of the levels found after each prefix. There is one row
    per source here, never one per document.
    """
    by_name = Window.orderBy(F.col("source").asc_nulls_last())
    by_room = Window.orderBy(F.col("room") / F.col("weight"), F.col("source"))
    before = by_room.rowsBetween(Window.unboundedPreceding, -1)
    weight = F.element_at(F.array(*map(F.lit, map(float, weights))), (F.row_number().over(by_name) - 1) % len(weights) + 1)
    sources = (sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
               .withColumn("weight", weight).withColumn("room", max_epochs * F.col("source_size")))
    every = Window.partitionBy(F.lit(1))

    def left(total: str, used: str) -> Column:
        return F.sum(total).over(every) - F.coalesce(F.sum(used).over(before), F.lit(0))

    level = left("source_size", "room") / left("weight", "weight")
    return (sources.withColumn("level", level).withColumn("level", F.max("level").over(every))
            .select("source", "source_size",
                    F.least(F.col("room").cast("double"), F.col("weight") * F.col("level")).alias("target")))


def mix_sources(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", source_col: str = "source",
                quality: Column | None = None, weights: tuple[float, ...] = (1, 2, 3), max_epochs: int = 3,
                seed: int = 17, slots: int = 1024) -> DataFrame:
    """How many words of each document a mix of the sources takes.

    Returns ``key``, the id, ``size`` (words), ``source_size``, ``target`` and
    ``taken``. A source whose target exceeds its size is taken whole as often as
    it fits; the rest of its budget goes to a weighted sample: each document
    draws an exponential key divided by its quality weight, and those with the
    least keys are taken until their words reach the rest as nearly as whole
    documents can. Documents are never cut, and none is taken more than
    ``max_epochs`` times.

    Keys depend on ``seed``, id and text only, so reruns agree. ``quality`` is a
    column from 0.25 to 1 or so, by default ``clean_share``. Null texts have no
    words and are taken 0; a null source is a source of its own, the last.

    The running sums of a source are taken within ``slots`` key ranges per unit
    of the key and added up over the ranges, so a source of any size is spread
    over many tasks.
    """
    text = F.coalesce(F.col(text_col).cast("string"), F.lit(""))
    key = row_key(id_col, text_col)
    uniform = (F.shiftrightunsigned(F.xxhash64(F.lit(seed), key), 11) + 0.5) / float(1 << 53)
    rows = docs.select(key.alias("key"), F.col(source_col).alias("source"),
                       F.regexp_count(text, F.lit(WORD)).cast("long").alias("size"),
                       (-F.log(uniform) / (clean_share(text) if quality is None else quality)).alias("draw"))
    rows = rows.withColumn("slot", F.floor(F.col("draw") * slots)).checkpoint()

    targets = source_targets(rows, weights, max_epochs)
    slot_sizes = rows.groupBy("source", "slot").agg(F.sum("size").alias("slot_size"))
    earlier = Window.partitionBy("source").orderBy("slot").rowsBetween(Window.unboundedPreceding, -1)
    starts = slot_sizes.select(F.col("source").alias("s"), F.col("slot").alias("t"),
                               F.coalesce(F.sum("slot_size").over(earlier), F.lit(0)).alias("start"))
    # One row per source and slot carries all that its documents need, so no join has a source as its key.
    plan = (starts.join(targets, F.col("s").eqNullSafe(F.col("source"))).drop("source"))
    within = Window.partitionBy("source", "slot").orderBy("draw", "key").rowsBetween(Window.unboundedPreceding, -1)
    placed = rows.withColumn("inside", F.coalesce(F.sum("size").over(within), F.lit(0))).join(
        plan, F.col("source").eqNullSafe(F.col("s")) & (F.col("slot") == F.col("t")))
    epochs = F.when(F.col("source_size") > 0, F.floor(F.col("target") / F.col("source_size"))).otherwise(0)
    rest = F.col("target") - epochs * F.col("source_size")
    chosen = (F.col("start") + F.col("inside") + F.col("size") / 2 <= rest).cast("long")
    return placed.select("key", F.col("key.id").alias(id_col), "size", "source_size", "target",
                         (F.col("size") * F.least(epochs + chosen, F.lit(max_epochs))).cast("long").alias("taken"))
