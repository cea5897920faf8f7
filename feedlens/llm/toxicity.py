"""Toxicity scores: boosted trees over dense text features, calibrated to probabilities."""

from __future__ import annotations

import re

from pyspark.ml.classification import GBTClassifier
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.regression import IsotonicRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType, StringType, StructField

from feedlens.llm.sampling import in_fold, labelled_rows
from feedlens.llm.texts import map_texts

#: Insults that need no training data.
INSULTS = ["idiot", "moron", "stupid", "loser", "scum", "trash", "pathetic", "worthless", "disgusting", "clown"]
#: Second-person words in English, German, French and Spanish.
SECOND_PERSON = ["you", "your", "yours", "yourself", "du", "dich", "dir", "dein", "tu", "toi", "ton", "vous", "te", "usted"]
#: Characters that stand for letters in disguised words.
DISGUISES = str.maketrans("013457@$", "oieastas")

EDGES = ".,;:!?\"'()[]{}<>|*#%&$-"
STEM_LENGTHS = range(4, 10)


def stems(word: str) -> list[str]:
    """The word, and its beginnings of 4 to 9 letters marked by a star."""
    return [word, *[word[:n] + "*" for n in STEM_LENGTHS if n <= len(word)]]


def text_stems(text: str | None) -> list[str]:
    words = {w.strip(EDGES) for w in (text or "").lower().split()}
    return list({s for w in words if w.isalpha() for s in stems(w)})


def toxicity_features(text: str | None, lexicon: dict[str, float], known: dict[str, float]) -> list[float]:
    """Rates per word of insults, learned toxic stems, address near them, capitals, marks and disguises.

    ``known`` remembers the lexicon weight of words seen before.
    """
    text = text or ""
    words = text.split()
    n = max(1, len(words))
    insults = toxic = weight = near = disguised = 0
    last_you = last_hit = -100
    for i, raw in enumerate(words):
        found = known.get(raw)
        if found is None:
            found = known[raw] = word_kind(raw, lexicon)
        if found:
            if found == YOU:
                last_you = i
                near += i - last_hit <= 5
                continue
            insult, value, hidden = found
            insults += insult
            toxic += value > 0
            weight += value
            disguised += hidden
            near += i - last_you <= 5
            last_hit = i
    size = max(1, len(text))
    return [float(x) for x in (insults, toxic, weight, insults / n, toxic / n, weight / n, near / n, disguised / n,
                               sum(map(str.isupper, words)) / n, text.count("!") / size,
                               sum(map(text.count, "#*$%&@")) / size, n)]


YOU = (0, 0.0, -1)


def word_kind(raw: str, lexicon: dict[str, float]) -> tuple:
    """() for an ordinary word, YOU, or (is an insult, lexicon weight, is disguised)."""
    word = raw.lower().strip(EDGES)
    if word in SECOND_PERSON:
        return YOU
    plain = re.sub(r"[^\w]|_", "", word.translate(DISGUISES)) if not word.isalpha() else word
    insult = int(plain in INSULTS)
    value = max([lexicon.get(s, 0.0) for s in stems(plain)]) if plain else 0.0
    return (insult, value, int(plain != word)) if insult or value else ()


def learn_lexicon(rows: DataFrame, text_col: str, max_stems: int = 3000, min_odds: float = 2.5,
                  min_toxic: int = 3) -> dict[str, float]:
    """Stems that toxic texts have far more often than others, with the logarithm of the odds ratio."""
    total = {r["label"]: r["n"] for r in rows.groupBy("label").agg(F.count("*").alias("n")).collect()}
    toxic, clean = total.get(1.0, 0), total.get(0.0, 0)
    if not toxic or not clean:
        return {}
    found = map_texts(rows, {"label": F.col("label")}, text_col,
                      lambda: lambda texts: [list(map(text_stems, texts))],
                      [StructField("stems", ArrayType(StringType()))])
    counts = (found.select("label", F.explode("stems").alias("stem")).groupBy("stem")
              .agg(F.sum("label").alias("toxic"), F.sum(1 - F.col("label")).alias("clean"))
              .where(F.col("toxic") >= min_toxic))
    odds = F.log((F.col("toxic") + 0.25) / (toxic + 1)) - F.log((F.col("clean") + 0.25) / (clean + 1))
    return {r["stem"]: r["odds"] for r in counts.select("stem", odds.alias("odds"))
            .where(F.col("odds") >= min_odds).orderBy(F.desc("odds"), "stem").limit(max_stems).collect()}


def features(rows: DataFrame, keep: dict, text_col: str, lexicon: dict[str, float]) -> DataFrame:
    def start():
        known: dict[str, tuple] = {}

        def compute(texts: list[str | None]) -> list[list]:
            if len(known) > 400_000:
                known.clear()
            return [[toxicity_features(t, lexicon, known) for t in texts]]
        return compute

    rates = map_texts(rows, keep, text_col, start, [StructField("rates", ArrayType(DoubleType()))])
    return rates.select(*keep, array_to_vector("rates").alias("features"))


def score_toxicity(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                   label_col: str = "toxic", folds: int = 5, held_out: int = 0, max_labelled: int = 12000,
                   trees: int = 20, depth: int = 3, seed: int = 11) -> DataFrame:
    """The probability, from 0 to 1, that each text would be labelled toxic.

    At most ``max_labelled`` labelled rows, chosen by a hash of their id, are
    used for fitting, and none whose id has a CRC-32 of ``held_out`` modulo
    ``folds``. Half of them give the lexicon of toxic stems; the other half
    train gradient-boosted trees on dense features and, in a part that the trees
    don't see, an isotonic curve from their margin to a probability.
    Every text is scored, null and empty ones as texts without words. Without
    labelled rows of both kinds all scores are 0. One row per row of ``docs``.
    """
    chosen = labelled_rows(docs, labels, id_col, text_col, label_col, max_labelled, (folds, held_out))
    part = F.pmod(F.xxhash64(F.lit(seed), "id"), F.lit(10))
    lexicon = learn_lexicon(chosen.where(part < 5), text_col)
    fit = features(chosen.where(part >= 5), {"label": F.col("label"), "part": part}, text_col, lexicon)
    # Bounded by max_labelled: the rates are brought together in few partitions for the many small passes.
    fit = fit.orderBy("part", "label", vector_to_array("features")).coalesce(2).checkpoint()
    train, curve = fit.where("part < 8"), fit.where("part >= 8")
    scored = features(docs, {id_col: F.col(id_col)}, text_col, lexicon)
    if train.select("label").distinct().count() < 2 or curve.select("label").distinct().count() < 2:
        return scored.select(id_col, in_fold(id_col, folds, held_out).alias("held_out"), F.lit(0.0).alias("score"))
    model = GBTClassifier(maxIter=trees, maxDepth=depth, stepSize=0.3, seed=seed).fit(train)
    margin = vector_to_array("rawPrediction")[1]
    isotonic = IsotonicRegression(featuresCol="margin", predictionCol="score").fit(
        model.transform(curve).select("label", margin.alias("margin")))
    found = isotonic.transform(model.transform(scored).select(id_col, margin.alias("margin")))
    return found.select(id_col, in_fold(id_col, folds, held_out).alias("held_out"), "score")
