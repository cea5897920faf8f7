"""Operators that prepare documents for language-model training.

Scans (secrets, licences), rules and classifiers (quality, language, toxicity,
token counts), removal of repeated text (lines, near copies, benchmark
passages) and source mixing. Nothing outside this package imports it.
"""
