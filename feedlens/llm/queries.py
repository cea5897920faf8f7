"""The document operators with their production parameters, over a folder of tables.

Each function takes (spark, tables_dir) and works on every whole text of
``documents``.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedlens.llm import (decontamination, language, licences, lines, mixing, near_copies, periodicity, quality, search,
                          secrets, tokens, toxicity)
from feedlens.llm.sampling import in_fold
from feedlens.llm.texts import read_documents
from feedlens.sources.tables import table_path

TOKENIZER_FILE = "byte_bpe_50k.json"
TOKEN_LIMIT = 512


def secret_spans(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Credentials per document: counts by kind, a digest of the strong ones and all spans."""
    found = secrets.find_secrets(read_documents(spark, tables_dir))
    strong = F.filter("found", lambda x: x["kind"].isin(list(secrets.STRONG)))
    kinds = F.transform("found", lambda x: x["kind"])
    counts = [F.size(F.filter(kinds, F.lit(kind).__eq__)).cast("long").alias(f"n_{kind}") for kind in secrets.STRONG]
    return found.select("doc_id", *counts, F.sha2(secrets.span_text(strong), 256).alias("base_sha256"),
                        secrets.span_text(F.col("found")).alias("spans"))


def quality_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rule counts per document and whether it is kept."""
    labels = spark.read.parquet(table_path(tables_dir, "labels"))
    return quality.quality_rules(read_documents(spark, tables_dir), labels)


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The predicted language of each document; a quarter of the ids is held out from training."""
    docs = read_documents(spark, tables_dir)
    model = language.train_languages(docs)
    return language.identify_languages(docs, model).select(
        "doc_id", in_fold("doc_id", 4, 2).alias("held_out"), "lang_pred", "score")


def near_copy_classes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The near-copy class of each document, named by its least document id, and its direct links."""
    return near_copies.near_copies(read_documents(spark, tables_dir)).select(
        F.col("key.id").alias("doc_id"), F.col("class_key.id").alias("class_id"), "n_links")


def documents_without_repeats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each document's text without runs of lines that an earlier document has."""
    docs = read_documents(spark, tables_dir).select("doc_id", "text")
    return lines.drop_repeated_lines(docs, count_col="n_lines_deleted")


def token_lengths(spark: SparkSession, tables_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Bytes and tokens per document; the tokenizer file lies in ``tokenizer_dir`` or $TOKENIZER_DIR."""
    path = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)
    return tokens.count_tokens(read_documents(spark, tables_dir), path, limit=TOKEN_LIMIT)


def toxicity_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The toxicity score of each document; a fifth of the ids is held out from training."""
    labels = spark.read.parquet(table_path(tables_dir, "labels"))
    scored = toxicity.score_toxicity(read_documents(spark, tables_dir), labels)
    return scored.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))


def document_licences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Licences named or contained in each document, with the sentences that show them."""
    return licences.find_licences(read_documents(spark, tables_dir))


def benchmark_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Documents that contain a benchmark item, with the item, its edits and the passage."""
    benchmark = spark.read.parquet(table_path(tables_dir, "benchmark"))
    return decontamination.find_passages(read_documents(spark, tables_dir), benchmark)


def source_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many words of each document a mix of the sources takes, by weights 1, 2 and 3 in turn."""
    return mixing.mix_sources(read_documents(spark, tables_dir)).drop("key")


def ranked_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten documents that match each benchmark item best, by shared terms."""
    benchmark = spark.read.parquet(table_path(tables_dir, "benchmark"))
    return search.rank_documents(read_documents(spark, tables_dir), benchmark)


def periodic_run_digests(docs: DataFrame) -> DataFrame:
    """Per document: its periodic runs counted, the longest one, and digests of all runs and of the collapsed text."""
    found = periodicity.find_periodic_runs(docs)
    longest = F.array_max(F.transform("runs", lambda r: F.struct(
        r["length"].alias("length"), (-r["start"]).alias("before"), (-r["period"]).alias("below"))))
    lines = F.transform("runs", lambda r: F.concat_ws(",", r["start"], r["length"], r["period"]))
    return found.withColumn("top", longest).select(
        "doc_id", F.size("runs").cast("long").alias("n_runs"), (-F.col("top.before")).alias("start"), "top.length",
        (-F.col("top.below")).alias("period"),
        F.floor(1000 * F.col("top.length") / -F.col("top.below")).alias("exponent_milli"),
        F.sha2(F.array_join(F.transform(lines, lambda x: F.concat(x, F.lit("\n"))), ""), 256).alias("runs_sha256"),
        F.sha2("collapsed", 256).alias("collapsed_sha256"))
