"""Readers and writers for the landed feed, relay files, archives and Kafka."""
