"""A stored table of parsed feed documents, kept current as the feed streams.

Each row keeps the columns of ``parse_feed``, which the feeds and city windows
read, and the whole document as a VARIANT, from which any other field can be
taken without parsing text again.
"""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from feedlens.operators.parse import PARSED_COLUMNS, parse_feed
from feedlens.sources.tables import RECORD_KEY
from feedlens.streaming.common import start

_REPEATED_KEYS = "spark.sql.variant.allowDuplicateKeys"


@contextmanager
def _last_key_counts(spark: SparkSession) -> Iterator[None]:
    """Documents parsed by what is started inside may repeat a key; its last value counts."""
    before = spark.conf.get(_REPEATED_KEYS)
    spark.conf.set(_REPEATED_KEYS, "true")
    try:
        yield
    finally:
        spark.conf.set(_REPEATED_KEYS, before)


def document_rows(feed: DataFrame) -> DataFrame:
    """The rows of the stored table; those without a document are kept with nulls."""
    return parse_feed(feed).select(
        *RECORD_KEY, "record_ts", "arrival_ts", *PARSED_COLUMNS,
        F.when(F.col("has_document"), F.try_parse_json("value")).alias("document"),
        F.to_date("arrival_ts").alias("arrival_date"))


def start_document_store(stream: DataFrame, table: str, checkpoint: str, trigger: dict | None = None) -> StreamingQuery:
    """Append each feed row, parsed, to ``table``, partitioned by arrival date.

    The file sink commits a micro-batch's files at once, so a restart neither
    loses nor repeats rows.
    """
    with _last_key_counts(stream.sparkSession):
        return start(document_rows(stream).writeStream.format("parquet").outputMode("append").partitionBy("arrival_date")
                     .option("path", table).option("checkpointLocation", checkpoint), trigger)


def _scalar(path: str, kind: str, document: str) -> Column:
    """The field's text if its JSON type matches, else null."""
    field = F.try_variant_get(F.col(document), path, "variant")
    return F.when(F.schema_of_variant(field).rlike(f"^({kind})"), F.try_variant_get(F.col(document), path, "string"))


def text_field(path: str, document: str = "document") -> Column:
    """A JSON string at a path such as ``$.venue.venue_name``; null for anything else."""
    return _scalar(path, "STRING", document)


def integer_field(path: str, document: str = "document") -> Column:
    """A JSON integer in 64-bit range; null for anything else."""
    return _scalar(path, "BIGINT", document).cast("bigint")


def number_field(path: str, document: str = "document") -> Column:
    """Any JSON number in double range; null for anything else."""
    number = _scalar(path, "BIGINT|DECIMAL|DOUBLE", document).cast("double")
    return F.when(F.abs(number) < float("inf"), number)
