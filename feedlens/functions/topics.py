"""Programming-topic matching over a document's topic names."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The six group topics that make a document a programming one; exact text.
PROGRAMMING_TOPICS = [
    "Computer programming",
    "Big Data",
    "Machine Learning",
    "Python",
    "Java",
    "Web Development",
]


def is_programming(topic_names: Column, topics: list[str] | None = None) -> Column:
    """True when some name equals one of the topics exactly; false for null or empty lists."""
    wanted = topics or PROGRAMMING_TOPICS
    return F.coalesce(F.exists(topic_names, lambda t: t.isin(wanted)), F.lit(False))


def n_topic_matches(topic_names: Column, topics: list[str] | None = None) -> Column:
    """How many names match, repeats included; 0 for a null list."""
    wanted = topics or PROGRAMMING_TOPICS
    return F.coalesce(F.size(F.filter(topic_names, lambda t: t.isin(wanted))), F.lit(0))
