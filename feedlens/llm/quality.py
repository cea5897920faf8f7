"""Quality rules over whole texts, with an isolation forest on their statistics."""

from __future__ import annotations

from collections import Counter

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType, LongType, StructField

from feedlens.llm.sampling import among_least, hash_place
from feedlens.llm.texts import map_texts

SYMBOLS = b"#*$%&|<>"
SPACES = " \t\n\v\f\r"
#: Rates are taken as if each text had this many more words, of usual length and without marks,
#: so that a few words alone don't look odd, and this many more lines.
USUAL_WORDS, USUAL_LENGTH, USUAL_LINES = 50, 5, 10
COUNTS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]


def repeated_words(words: list[bytes], window: int = 5) -> int:
    """Words covered by runs of ``window`` words that the text has twice or more."""
    runs = list(zip(*(words[i:] for i in range(window)), strict=False))
    if len(set(runs)) == len(runs):
        return 0
    times = Counter(runs)
    covered, reached = 0, 0
    for i, run in enumerate(runs):
        if times[run] > 1:
            covered += i + window - max(i, reached)
            reached = i + window
    return covered


def text_statistics(text: str | None) -> tuple[list[int], list[float]]:
    """The rule counts of a text, and the rates the forest looks at."""
    text = text or ""
    raw = text.encode("utf-8", "replace")
    words = raw.split()
    n = len(words)
    lines = [line for line in raw.split(b"\n") if line.strip()]
    counts = [n, len(text) - sum(map(text.count, SPACES)), len(raw) - len(raw.translate(None, SYMBOLS)),
              len(lines) - len(set(lines)), repeated_words(words)]
    size = n + USUAL_WORDS
    rates = [(counts[1] + USUAL_WORDS * USUAL_LENGTH) / size, counts[2] / size,
             (raw.count(b"!") + raw.count(b"?")) / size, counts[3] / (len(lines) + USUAL_LINES), counts[4] / size]
    return counts, rates


def grow_forest(rows: np.ndarray, trees: int, sample: int, seed: int) -> list[np.ndarray]:
    """Isolation trees: random splits of random samples, down to single rows or the usual depth.

    A tree is an array of nodes (feature, split, left, right, path length);
    feature -1 marks a leaf.
    """
    rng = np.random.default_rng(seed)
    forest = []
    sample = min(sample, len(rows))
    limit = int(np.ceil(np.log2(max(2, sample))))
    for _ in range(trees):
        nodes: list[list[float]] = []

        def grow(part: np.ndarray, depth: int, nodes: list[list[float]] = nodes) -> int:
            at = len(nodes)
            nodes.append([-1, 0, 0, 0, depth + usual_path(len(part))])
            spread = np.flatnonzero(part.max(0) > part.min(0)) if len(part) > 1 else []
            if depth < limit and len(spread):
                feature = rng.choice(spread)
                low, high = part[:, feature].min(), part[:, feature].max()
                split = rng.uniform(low, high)
                left = part[:, feature] <= split
                nodes[at][:4] = [feature, split, grow(part[left], depth + 1), grow(part[~left], depth + 1)]
            return at

        grow(rows[rng.choice(len(rows), sample, replace=False)], 0)
        forest.append(np.array(nodes, float))
    return forest


def usual_path(n: int) -> float:
    """Mean path length of an unsuccessful search among n rows."""
    return 0.0 if n < 2 else 2 * (np.log(n - 1) + np.euler_gamma) - 2 * (n - 1) / n


def anomaly(forest: list[np.ndarray], rows: np.ndarray, sample: int) -> np.ndarray:
    """Near 1 for rows that few random splits set apart, 0.5 and less for usual ones."""
    depth = np.zeros(len(rows))
    every = np.arange(len(rows))
    for tree in forest:
        at = np.zeros(len(rows), int)
        while True:
            feature = tree[at, 0].astype(int)
            if (feature < 0).all():
                break
            left = rows[every, feature] <= tree[at, 1]
            at = np.where(feature < 0, at, np.where(left, tree[at, 2], tree[at, 3]).astype(int))
        depth += tree[at, 4]
    return 2.0 ** (-depth / len(forest) / max(usual_path(sample), 1e-9))


def best_threshold(scores: np.ndarray, good: np.ndarray, bad: np.ndarray, max_good_lost: float) -> float:
    """The least score from which on at most a share of the good rows lies, and any bad one.

    ``good`` and ``bad`` count the rows with each of the different ``scores``.
    """
    order = np.argsort(-scores)
    good, bad = np.cumsum(good[order]), np.cumsum(bad[order])
    found = np.flatnonzero((good <= int(max_good_lost * good[-1])) & (bad > 0))
    return float(scores[order][found[-1]]) if len(found) else np.inf


def quality_rules(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                  label_col: str = "quality", trees: int = 100, sample: int = 256,
                  max_good_lost: float = 0.002, seed: int = 7) -> DataFrame:
    """Rule counts of each text and whether it is kept.

    A text fails the base rules if it has fewer than 10 words or if over 20% of
    its words lie in repeated runs of five words. The others pass through an
    isolation forest on their rates: characters, symbols, exclamation or question
    marks and repeated words per word, and repeated lines per line. Each tree
    isolates ``sample`` rows drawn from all labelled ones, as the method has it.
    The anomaly score above which a text is dropped comes from all labelled rows:
    it finds most bad ones while losing at most ``max_good_lost`` of the good ones.

    A null text counts as empty and fails. Without labelled rows of both kinds
    only the base rules decide. A row repeated in ``docs`` is returned as often.
    """
    fields = [StructField("counts", ArrayType(LongType())), StructField("rates", ArrayType(DoubleType()))]
    every = map_texts(docs, {id_col: F.col(id_col)}, text_col,
                      lambda: lambda texts: [list(x) for x in zip(*map(text_statistics, texts), strict=True)],
                      fields).select(id_col, *[F.col("counts")[i].alias(c) for i, c in enumerate(COUNTS)], "rates").checkpoint()
    base = failed()
    usable = labels.where(F.col(id_col).isNotNull() & F.col(label_col).isNotNull()).groupBy(id_col).agg(
        (F.max(label_col).cast("double") > 0.5).alias("good"))
    passed = every.where(~base).join(usable, id_col).select(F.col(id_col).alias("id"), "rates", "good")
    n_good, n_bad = passed.agg(F.count_if("good"), F.count_if(~F.col("good"))).first()
    score, threshold = F.lit(0.0), np.inf
    if n_good and n_bad:
        n = trees * sample
        drawn = (passed.where(among_least("id", F.lit(n), F.lit(n_good + n_bad)))
                 .orderBy(hash_place("id"), "id", "rates").limit(n).select("rates").toPandas())
        forest = grow_forest(np.array(drawn["rates"].tolist(), float), trees, sample, seed)
        size = min(sample, len(drawn))

        # In steps of 0.0001, so that any number of rows can be counted by score.
        @F.pandas_udf(DoubleType())
        def oddness(rates: pd.Series) -> pd.Series:
            return pd.Series(anomaly(forest, np.array(rates.tolist(), float).reshape(len(rates), -1), size).round(4))

        score = oddness("rates")
        by_score = passed.select(score.alias("score"), "good").groupBy("score").agg(
            F.count_if("good").alias("good"), F.count_if(~F.col("good")).alias("bad")).toPandas()
        threshold = best_threshold(*(by_score[c].to_numpy() for c in ("score", "good", "bad")), max_good_lost)
    return every.select(id_col, *COUNTS, base.alias("base_failed"), score.alias("anomaly")).withColumn(
        "kept", ~F.col("base_failed") & (F.col("anomaly") < F.lit(threshold)))


def failed() -> Column:
    """The base rules, on COUNTS."""
    return (F.col("n_words") < 10) | (100 * F.col("n_repeat_words") > 20 * F.col("n_words"))
