"""Learned views of the feed: a programming-group classifier and a volume forecast."""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import HashingTF, IDF
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedlens.functions.timefmt import minute_start
from feedlens.functions.topics import is_programming
from feedlens.operators.forecast import linear_trend_forecast
from feedlens.operators.records import distinct_records
from feedlens.plans.common import parsed_feed
from feedlens.plans.events import latest_group_rows
from feedlens.sources.tables import RECORD_KEY

_WORD = r"[^\p{L}\p{N}]+"


def group_text_tokens(parsed: DataFrame) -> DataFrame:
    """Per group: the distinct lower-case words of its name and its event names.

    Words are gathered as (group, word) pairs first, so a group's feature set
    is bounded by its vocabulary, however many rows it sends.
    """
    docs = parsed.where(F.col("has_document") & F.col("group_id").isNotNull())
    text = F.concat_ws(" ", F.coalesce("group_name", F.lit("")), F.coalesce("event_name", F.lit("")))
    words = docs.select("group_id", F.explode(F.split(F.lower(text), _WORD)).alias("w"))
    pairs = words.where(F.length("w") > 0).distinct()
    return pairs.groupBy("group_id").agg(F.collect_set("w").alias("words"))


def programming_group_classifier(spark: SparkSession, tables_dir: str,
                                 holdout_digits: tuple[str, ...] = ("0", "5")) -> DataFrame:
    """Logistic regression on name and event-name words; scores held-out groups.

    Labels come from each group's latest topic list (programming or not);
    topics are never features. Groups whose id ends in a held-out digit are
    scored, the others train the model.
    """
    parsed = parsed_feed(spark, tables_dir)
    latest = latest_group_rows(parsed).select(
        "group_id", F.col("latest.topic_names").alias("topic_names")).where(
        F.col("topic_names").isNotNull())
    labelled = latest.select("group_id", is_programming(F.col("topic_names")).cast("int")
                             .alias("label"))
    examples = labelled.join(group_text_tokens(parsed), "group_id", "left").withColumn(
        "words", F.coalesce("words", F.array().cast("array<string>"))).checkpoint()
    held = F.substring(F.col("group_id"), -1, 1).isin(*holdout_digits)
    train = examples.where(~held)
    test = examples.where(held)
    pipeline = Pipeline(stages=[
        HashingTF(inputCol="words", outputCol="tf", numFeatures=1 << 18, binary=True),
        IDF(inputCol="tf", outputCol="features"),
        LogisticRegression(featuresCol="features", labelCol="label", regParam=0.05,
                           maxIter=100),
    ])
    model = pipeline.fit(train.withColumn("label", F.col("label").cast("double")))
    scored = model.transform(test)
    return scored.select("group_id", F.col("label").cast("int"),
                         vector_to_array("probability")[1].alias("p"))


def minute_volume_forecast(spark: SparkSession, tables_dir: str, history_minutes: int = 60,
                           horizon_minutes: int = 60) -> DataFrame:
    """Per country: a linear-trend forecast of arrivals per minute for the next hour.

    The last ``history_minutes`` full minutes of the feed form each country's
    history (minutes without records count as 0); the minute in which the feed
    ends is left out. A least-squares line through it, floored at zero, gives
    the forecast for each of the ``horizon_minutes`` minutes that follow.
    Countries are compared in lower case without outer spaces; records without
    one are forecast together, under a null country.
    """
    parsed = parsed_feed(spark, tables_dir).where("has_document")
    recs = distinct_records(parsed.select(
        *RECORD_KEY, "arrival_ts", F.lower(F.trim("group_country")).alias("group_country")))
    counts = (recs.groupBy("group_country", minute_start(F.col("arrival_ts")).alias("m"))
              .agg(F.count(F.lit(1)).alias("n"))).checkpoint()
    end = counts.select(F.max("m")).scalar()
    return linear_trend_forecast(counts, "group_country", end, history_minutes, horizon_minutes)
