"""Periodic runs of words: stretches in which a text says the same few words over and over."""

from __future__ import annotations

from bisect import bisect_left, insort
from collections import defaultdict
from collections.abc import Iterable, Iterator

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, LongType, StringType, StructField, StructType

from feedlens.llm.texts import map_texts, shingles

RUN = StructType([StructField(name, LongType()) for name in ("start", "length", "period")])


def word_numbers(words: Iterable[bytes], count: int) -> np.ndarray:
    """Words as numbers from 0, equal words as equal numbers."""
    numbers: defaultdict = defaultdict()
    numbers.default_factory = numbers.__len__
    return np.fromiter(map(numbers.__getitem__, words), np.int64, count)


def sorted_suffixes(numbers: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The suffixes of a text in order, and how many first words each shares with the next one.

    Ranks of runs of 1, 2, 4, ... words are refined until all suffixes differ.
    The shared words of neighbours are then added up from the longest such run down.
    """
    n = len(numbers)
    ranks = [np.append(numbers, -1).astype(np.int32)]
    rank, width = numbers, 1
    while True:
        following = np.zeros(n, np.int64)
        following[:n - width] = rank[width:] + 1
        key = rank * (n + 1) + following
        order = np.argsort(key, kind="stable")
        steps = np.cumsum(np.diff(key[order], prepend=key[order[0]]) != 0)
        if steps[-1] == n - 1:
            break
        rank = np.empty(n, np.int64)
        rank[order] = steps
        ranks.append(np.append(rank, -1).astype(np.int32))
        width *= 2
    left, right = order[:-1].copy(), order[1:].copy()
    for level in range(len(ranks) - 1, -1, -1):
        equal = ranks[level][left] == ranks[level][right]
        left[equal] += 1 << level
        right[equal] += 1 << level
    return order, left - order[:-1]


def adjacent_repeats(order: np.ndarray, shared: np.ndarray, least: int) -> Iterator[tuple[int, int, int]]:
    """Pairs of positions that become neighbours as suffix classes unite, with the words they share.

    Classes unite from the most shared words down to ``least``; each is an ordered
    set of positions, and the smaller one joins the larger one.
    """
    edges = np.flatnonzero(shared >= least)
    edges = edges[np.argsort(-shared[edges], kind="stable")]
    classes: dict[int, list[int]] = {}
    for a, b, common in zip(order[edges].tolist(), order[edges + 1].tolist(), shared[edges].tolist(), strict=True):
        few, many = sorted((classes.setdefault(a, [a]), classes.setdefault(b, [b])), key=len)
        for position in few:
            insort(many, position)
        for position in few:
            at = bisect_left(many, position)
            if at and classes[many[at - 1]] is many:
                yield many[at - 1], position, common
            if at + 1 < len(many) and classes[many[at + 1]] is many:
                yield position, many[at + 1], common
        for position in few:
            classes[position] = many


def periodic_runs(numbers: np.ndarray, min_words: int = 6, min_turns: int = 4) -> list[tuple[int, int, int]]:
    """The maximal runs (start, length, period) of at least ``min_words`` words and ``min_turns`` periods.

    A run with period q shares all but its first q words with itself q words on.
    Its start and the position q on become neighbours when their classes unite,
    since a shared position between them would mean a shorter period.
    """
    edge = min_words // min_turns
    least = min(max(min_words, min_turns * q) - q for q in (max(edge, 1), edge + 1))
    windows = shingles(numbers.astype(np.uint64), least)
    if len(numbers) < min_words or len(np.unique(windows)) == len(windows):
        return []
    runs = []
    for start, other, common in adjacent_repeats(*sorted_suffixes(numbers), least):
        period = other - start
        if period + common >= max(min_words, min_turns * period) and (
                start == 0 or numbers[start - 1] != numbers[other - 1]):
            runs.append((start, period + common, period))
    return sorted(runs, key=lambda run: (run[0], run[2]))


def without_turns(words: list[bytes], runs: list[tuple[int, int, int]]) -> str:
    """The words left when each run keeps its first period only, joined by spaces."""
    if runs:
        change = np.zeros(len(words) + 1, np.int64)
        for start, length, period in runs:
            change[start + period] += 1
            change[start + length] -= 1
        words = [words[i] for i in np.flatnonzero(np.cumsum(change[:-1]) == 0)]
    return b" ".join(words).decode("utf-8")


def find_periodic_runs(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", min_words: int = 6,
                       min_turns: int = 4) -> DataFrame:
    """Per row: the id, its periodic ``runs`` by start and period, and the ``collapsed`` text.

    A run is a stretch of ``min_words`` words or more in which the words ``period``
    apart are equal ``min_turns`` periods long or longer, and which no neighbouring
    word continues. Runs count words from 0. The collapsed text keeps the first
    period of each run. A null text has no words, like an empty one: no runs, and
    an empty collapsed text. A text is searched whole by one task, in memory that
    grows with its length.
    """
    def start():
        def compute(texts: list[str | None]) -> list[list]:
            found, collapsed = [], []
            for text in texts:
                words = (text or "").encode("utf-8", "replace").split()
                found.append(periodic_runs(word_numbers(words, len(words)), min_words, min_turns))
                collapsed.append(without_turns(words, found[-1]))
            return [found, collapsed]
        return compute

    fields = [StructField("runs", ArrayType(RUN)), StructField("collapsed", StringType())]
    return map_texts(docs, {id_col: F.col(id_col)}, text_col, start, fields)
