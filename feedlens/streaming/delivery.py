"""The delivery audit: feed records that owe a message and were not read in time.

The feed and the log of the analysis job's reads are joined as two streams. A
record leaves the join without a read once the clocks of both have passed its
limit, so it is reported once, also after a restart.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedlens.operators.feeds import city_ok, topic_ok, us_ok
from feedlens.operators.parse import parse_feed
from feedlens.sources.tables import RECORD_KEY
from feedlens.streaming import common as sc

_FLAGS = {"us_ok": us_ok, "topic_ok": topic_ok, "city_ok": city_ok}



def _clock_rows(ticks: DataFrame, time_col: str) -> DataFrame:
    """Ticks under a key of their own; without one, Spark would drop them before they move the clock."""
    keys = [F.lit(v).cast(t).alias(c) for v, t, c in zip(("", -1, -1), ("string", "int", "long"), RECORD_KEY, strict=True)]
    return ticks.select(*keys, F.col("timestamp").alias(time_col))


def start_delivery_audit(feed: DataFrame, reads: DataFrame, ticks: DataFrame, table: str, checkpoint: str,
                         limit_minutes: int = 10, disorder: str = "1 hour", trigger: dict | None = None):
    """Write each record that owes a message and has no read within the limit after its arrival.

    ``ticks`` (column ``timestamp``) keeps both clocks going while a stream is
    quiet. Either stream may come up to ``disorder`` late or out of order, which
    delays the reports by as much. Copies of a record and further reads of it
    change nothing. A read counts from a day before the record's arrival on, so
    that the reads that wait for their record can be forgotten.
    """
    owed = parse_feed(feed).select(*RECORD_KEY, "arrival_ts", *[flag().alias(name) for name, flag in _FLAGS.items()])
    owed = owed.where(" or ".join(_FLAGS)).unionByName(_clock_rows(ticks, "arrival_ts"), allowMissingColumns=True)
    owed = owed.withWatermark("arrival_ts", disorder).dropDuplicates([*RECORD_KEY, "arrival_ts"]).alias("f")
    read = reads.select(*RECORD_KEY, "read_ts").unionByName(_clock_rows(ticks, "read_ts"))
    read = read.withWatermark("read_ts", disorder).alias("r")
    same = [F.col(f"f.{c}") == F.col(f"r.{c}") for c in RECORD_KEY]
    in_time = F.expr(f"r.read_ts <= f.arrival_ts + interval {limit_minutes} minutes "
                     "and r.read_ts >= f.arrival_ts - interval 1 day")
    joined = owed.join(read, [*same, in_time], "left_outer").select(
        *[f"f.{c}" for c in RECORD_KEY], "arrival_ts",
        F.expr(f"arrival_ts + interval {limit_minutes} minutes").alias("due_ts"), *_FLAGS, "read_ts")
    writer = (joined.writeStream.format("parquet").outputMode("append")
              .option("path", table).option("checkpointLocation", checkpoint))
    return sc.start(writer, trigger)


def overdue(audit: DataFrame) -> DataFrame:
    """The reported records: those that left the join without a read."""
    return audit.where(F.col("read_ts").isNull() & (F.col("kafka_offset") >= 0)).drop("read_ts")
