"""feedlens: Spark-native monitoring of a feed of community-event JSON documents.

The library parses each feed message once, routes complete documents into a US
feed and a programming-topic feed, summarises the distinct cities seen per
minute, encodes results as JSON messages, archives them, and offers audits and
rollups over the landed feed. Every step is a DataFrame transformation built
from Spark's own expressions, so the same code serves stored tables and
Structured Streaming.
"""

__all__ = ["session"]
