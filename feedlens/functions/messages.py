"""JSON message encoding for published results."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Pretty-printed, nulls written as null rather than omitted.
MESSAGE_JSON = {"pretty": "true", "ignoreNullFields": "false"}


def to_message(*cols: str | Column) -> Column:
    """Encode the columns, in order, as one pretty-printed JSON object."""
    return F.to_json(F.struct(*cols), MESSAGE_JSON)


def keyed_messages(df, *cols: str | Column, key: str = ""):
    """Rows of (msg_key, value) with a constant key."""
    return df.select(F.lit(key).alias("msg_key"), to_message(*cols).alias("value"))
