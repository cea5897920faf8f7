"""Repeated runs of lines, found by winnowing and deleted after their first occurrence."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedlens.llm.texts import row_key

BLANKS = " \t\r\x0b\x0c"


def text_lines(text: Column) -> Column:
    """The lines with words: place in the text, hash without outer blanks, number of words."""
    every = F.transform(F.split(text, "\n", -1), lambda line, i: F.struct(
        i.alias("line"), F.btrim(line, F.lit(BLANKS)).alias("words")))
    return F.transform(F.filter(every, lambda x: x["words"] != ""), lambda x: F.struct(
        x["line"].alias("line"), F.xxhash64(x["words"]).alias("hash"),
        F.size(F.split(x["words"], r"[\x20\x09-\x0D]+")).alias("size")))


def least_runs(lines: Column, min_words: int) -> Column:
    """The shortest runs of ``min_words`` words or more that start or end at each line: place, hash and lines.

    Every line of a longer run lies in one of these that is part of it. ``mark``
    is the run's line with the least hash, which is the same wherever the run occurs.
    """
    def join(run: Column, line: Column) -> Column:
        return F.when(run["size"] >= min_words, run).otherwise(F.struct(
            (run["size"] + line["size"]).alias("size"), F.xxhash64(run["hash"], line["hash"]).alias("hash"),
            (run["n"] + 1).alias("n"),
            F.least(run["mark"], F.struct(line["hash"].alias("hash"), line["line"].alias("line"))).alias("mark")))

    def start(way: int) -> Column:
        return F.struct(F.lit(0).alias("size"), F.lit(way).cast("long").alias("hash"), F.lit(0).alias("n"),
                        F.lit(None).cast("struct<hash: long, line: int>").alias("mark"))

    def found(run: Column, i: Column, way: int) -> Column:
        return F.transform(F.array(run), lambda x: F.when(x["size"] >= min_words, F.struct(
            i.alias("place"), x["hash"].alias("hash"), x["mark"].alias("mark"),
            F.transform(F.slice(lines, i + 1 if way == 0 else i + 2 - x["n"], x["n"]), lambda y: y["line"]).alias("lines"))))[0]

    def onward(line: Column, i: Column) -> Column:
        return found(F.aggregate(F.slice(lines, i + 1, min_words), start(0), join), i, 0)

    def back(line: Column, i: Column) -> Column:
        n = F.least(i + 1, F.lit(min_words))
        # A line that is a run of its own has been listed.
        return F.when(line["size"] < min_words, found(
            F.aggregate(F.reverse(F.slice(lines, i + 2 - n, n)), start(1), join), i, 1))

    return F.array_compact(F.concat(F.transform(lines, onward), F.transform(lines, back)))


def repeated_lines(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", min_words: int = 25) -> DataFrame:
    """``key`` and ``lines``: the places of lines that repeat an earlier run, for texts that have any.

    Texts come in the order of their ids. A run is deleted if its lines, of
    ``min_words`` words or more together, follow each other in the same way in
    any earlier text, or earlier in the same one without overlap. Blank lines
    don't interrupt a run.

    Each window of ``min_words`` words marks its line with the least hash. Equal
    runs have equal marks, so only runs around marks that the texts have in more
    than one place are compared. A match goes on in both ways as far as its
    windows have an earlier occurrence, each on its own, so a long run may first
    occur in parts in different texts.
    """
    lined = (docs.select(row_key(id_col, text_col).alias("key"), text_lines(F.col(text_col)).alias("lines"))
             .where(F.size("lines") > 0).dropDuplicates(["key"]).checkpoint())
    windows = lined.select("key", least_runs(F.col("lines"), min_words).alias("runs"))
    # Stored tables, so that Spark can split the rows of a mark or run that very many texts have.
    shared = (windows.select(F.explode(F.array_distinct("runs.mark")).alias("mark")).groupBy(F.col("mark.hash").alias("mark"))
              .agg(F.count("*").alias("times")).where("times > 1").select("mark").checkpoint())
    runs = (windows.select("key", F.explode("runs").alias("run"))
            .select("key", "run.place", "run.hash", "run.lines", F.col("run.mark.hash").alias("mark"))
            .join(shared, "mark", "left_semi").drop("mark").checkpoint())
    first = (runs.groupBy("hash").agg(F.min(F.struct("key", "place")).alias("first"), F.count("*").alias("times"))
             .where("times > 1").select("hash", "first").checkpoint())
    apart = (F.col("key") != F.col("first.key")) | (F.col("place") >= F.col("first.place") + F.size("lines"))
    return (runs.join(first, "hash").where(apart)
            .select("key", F.explode("lines").alias("line"))
            .groupBy("key").agg(F.collect_set("line").alias("lines")))


def drop_repeated_lines(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", min_words: int = 25,
                        count_col: str | None = None) -> DataFrame:
    """The rows of ``docs`` without the runs of lines that an earlier text has (see ``repeated_lines``).

    ``count_col`` names a column to add with the number of deleted lines. Null
    and empty texts stay as they are. Rows equal in id and text are one text and
    keep the same lines. A text that only repeats others becomes empty.
    """
    repeated = repeated_lines(docs, id_col, text_col, min_words).select(
        F.col("key").alias("__key"), F.col("lines").alias("__lines"))
    lines = F.split(F.col(text_col), "\n", -1)
    left = F.array_except(F.sequence(F.lit(0), F.size(lines) - 1), F.col("__lines"))
    text = F.when(F.col("__lines").isNull(), F.col(text_col)).otherwise(
        F.array_join(F.transform(left, lambda i: F.get(lines, i)), "\n"))
    joined = docs.withColumn("__key", row_key(id_col, text_col)).join(repeated, "__key", "left")
    counted = [F.coalesce(F.size("__lines"), F.lit(0)).alias(count_col)] if count_col else []
    return joined.select(*[text.alias(c) if c == text_col else F.col(f"`{c}`") for c in docs.columns], *counted)
