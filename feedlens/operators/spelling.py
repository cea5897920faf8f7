"""Texts within two edits of each other, found without comparing all pairs.

Two short texts within two edits share a text that is left after at most two
deletions from each. For long texts such leftovers are too many. Of three equal
parts of a long text, two edits leave one whole, at most two places away in the
other text.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

MAX_EDITS = 2

#: Texts up to this length are looked up by leftovers, those from two characters less on by parts.
_SHORT = 34


def _numbers(first: Column | int, last: Column | int) -> Column:
    """The whole numbers from first to last, none if last is less."""
    first, last = (x if isinstance(x, Column) else F.lit(x) for x in (first, last))
    return F.when(last >= first, F.sequence(first, last)).otherwise(F.array().cast("array<int>"))


def _one_deleted(texts: Column) -> Column:
    return F.array_distinct(F.flatten(F.transform(texts, lambda t: F.transform(
        _numbers(1, F.char_length(t)), lambda i: F.concat(t.substr(F.lit(1), i - 1), t.substr(i + 1, F.char_length(t)))))))


def _part(text: Column, length: Column, i: int, shift: int) -> Column:
    """Part i of three of a text of the given length, looked up ``shift`` places further on."""
    start, end = F.floor(length * i / 3).cast("int"), F.floor(length * (i + 1) / 3).cast("int")
    # Before the text there is nothing to find, and a negative place would count from its end.
    return F.when(start + shift >= 0, F.xxhash64(length, F.lit(i), text.substr(start + shift + 1, end - start)))


def close_texts(texts: DataFrame) -> DataFrame:
    """Ordered pairs (``a``, ``b``) of different texts at most two edits apart, with their ``edits``.

    ``texts`` has distinct texts in column ``text``. An edit inserts, deletes or
    replaces one character.
    """
    text, length = F.col("text"), F.char_length("text")
    once = _one_deleted(F.array("text"))
    leftovers = texts.where(length <= _SHORT).select("text", once.alias("once")).select(
        "text", F.explode(F.array_distinct(F.concat(F.array("text"), "once", _one_deleted(F.col("once"))))).alias("left"))
    leftovers = leftovers.select("text", F.xxhash64("left").alias("key"))
    long = texts.where(length > _SHORT - MAX_EDITS)
    parts = long.select("text", F.explode(F.array(*[_part(text, length, i, 0) for i in range(3)])).alias("key"))
    near = range(-MAX_EDITS, MAX_EDITS + 1)
    places = long.select("text", F.explode(F.array_distinct(F.array_compact(F.array(*[
        _part(text, length + more, i, shift) for more in near for i in range(3) for shift in near])))).alias("key"))

    def meet(left: DataFrame, right: DataFrame) -> DataFrame:
        return left.withColumnRenamed("text", "a").join(right.withColumnRenamed("text", "b"), "key").select("a", "b")

    pairs = meet(leftovers, leftovers).unionAll(meet(parts, places)).where("a != b").distinct()
    return pairs.withColumn("edits", F.levenshtein("a", "b")).where(F.col("edits") <= MAX_EDITS)
