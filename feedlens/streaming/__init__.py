"""Structured Streaming jobs: fan-out analysis, archive, ingest and stateful feeds.

Every job keeps a checkpoint, so a restart resumes where the last committed
micro-batch ended. Outputs written from ``foreachBatch`` go to one folder per
batch id and overwrite it, so a replayed batch rewrites rather than repeats.
"""
