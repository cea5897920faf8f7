"""Bounded samples of labelled documents for fitting classifiers."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def labelled_rows(docs: DataFrame, labels: DataFrame, id_col: str, text_col: str, label_col: str,
                  max_rows: int, skip_fold: tuple[int, int] | None = None) -> DataFrame:
    """Up to ``max_rows`` labelled documents as ``id, text, label``, the same ones on every run.

    The ids with the least hashes are taken, so the sample is uniform. With
    ``skip_fold`` (m, r), ids whose CRC-32 leaves r modulo m are left out. An id
    labelled more than once counts once, with its greatest label. The chosen ids
    are broadcast: there are never more than ``max_rows``.
    """
    usable = labels.where(F.col(id_col).isNotNull() & F.col(label_col).isNotNull())
    if skip_fold:
        usable = usable.where(~in_fold(id_col, *skip_fold))
    every = usable.groupBy(F.col(id_col).alias("id")).agg(F.max(label_col).cast("double").alias("label"))
    ids = (every.where(among_least("id", F.lit(max_rows), F.lit(every.count())))
           .orderBy(hash_place("id"), "id").limit(max_rows))
    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).cast("string").alias(text_col))
    return texts.join(F.broadcast(ids), "id")


def hash_place(id_col: str) -> Column:
    """A number from 0 to 1 that only depends on the id."""
    return F.shiftrightunsigned(F.xxhash64(id_col), 11) / float(1 << 53)


def among_least(id_col: str, n: Column, total: Column) -> Column:
    """Whether an id can be one of the ``n`` with the least places among ``total``.

    Few more than n pass, so that sorting them is cheap however many there are.
    """
    return hash_place(id_col) * total <= n + 6 * F.sqrt(n) + 20


def in_fold(id_col: str, folds: int, fold: int) -> Column:
    """Whether the CRC-32 of the id as text leaves ``fold`` modulo ``folds``; true without an id."""
    return F.coalesce(F.crc32(F.col(id_col).cast("string")) % folds == fold, F.lit(True))
