"""The arrival forecast: accuracy on a held-out hour, and records without a country."""

import collections
import datetime as dt
import uuid

from pyspark.sql import functions as F

from feedlens.plans import models
from feedlens.session import shared_dir


def test_forecast_beats_the_mean_on_a_rising_hour(spark):
    start = dt.datetime(2026, 3, 1)
    rows = []
    for minute in range(121):
        for country, n in ((' "US"', 2 + minute // 6), ('"us "', 1), ("null", 3)):
            # Made-up documents with just the fields that matter here.
            value = '{"event":{"event_id":"1"},"group":{"group_id":1,"group_country":%s}}' % country
            if minute == 120:
                n = 1  # the feed ends within this minute
            rows += [("t", 0, len(rows) + i, None, start + dt.timedelta(minutes=minute), None, value) for i in range(n)]
    feed = spark.createDataFrame(rows, "topic string, kafka_partition int, kafka_offset long, record_ts timestamp, "
                                       "arrival_ts timestamp, msg_key string, value string")
    tables = f"{shared_dir(spark)}/forecast-{uuid.uuid4().hex}"
    feed.where(F.col("arrival_ts") <= start + dt.timedelta(minutes=60)).write.parquet(f"{tables}/feed_records.parquet")
    got = {(r.group_country, r.minute_start): r.forecast_records
           for r in models.minute_volume_forecast(spark, tables).collect()}
    assert {c for c, _ in got} == {"us", None} and len(got) == 120
    actual = collections.Counter((None if '"group_country":null' in r[6] else "us", r[4]) for r in rows)
    for country in ("us", None):
        before = [actual[country, start + dt.timedelta(minutes=m)] for m in range(60)]
        after = [start + dt.timedelta(minutes=m) for m in range(60, 120)]
        error = sum(abs(got[country, m] - actual[country, m]) for m in after)
        repeated = sum(abs(sum(before) / 60 - actual[country, m]) for m in after)
        assert error < repeated if country else error < 1e-6
