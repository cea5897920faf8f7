"""Language identification with a string kernel."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, DoubleType, StringType, StructField

from feedlens.llm.sampling import among_least, hash_place, in_fold
from feedlens.llm.texts import keep_texts, map_texts

UNDETERMINED = "und"
#: n-gram lengths of the spectrum, and the number of slots their hashes fall in.
ORDERS = (1, 2, 3)
SLOTS = 1 << 15
#: Code points looked at together; longer texts go through in overlapping pieces.
PIECE = 1 << 20


def presence(text: str | None) -> np.ndarray:
    """Which n-grams the lower-cased text has, as one flag per slot."""
    seen = np.zeros(SLOTS, bool)
    points = np.frombuffer((text or "").lower().encode("utf-32-le", "replace"), np.uint32)
    for start in range(0, len(points), PIECE):
        piece = points[start:start + PIECE + max(ORDERS) - 1]
        gram = np.zeros(len(piece), np.uint32)
        for n in range(1, max(ORDERS) + 1):
            gram = (gram[:len(piece) - n + 1] * np.uint32(0x01000193)) ^ piece[n - 1:]
            if n in ORDERS:
                seen[((gram + np.uint32(n)) * np.uint32(0x9E3779B1)) >> np.uint32(17)] = True
    return seen


@dataclass
class LanguageModel:
    """Languages and, for each, a weight per n-gram slot.

    Kernel ridge regression gives each language a weighted sum of kernels with
    the landmarks. The kernel is a product of presence vectors over their
    lengths, so the sum over landmarks is taken once, here, and a batch of texts
    needs one matrix product.
    """

    languages: list[str]
    weights: np.ndarray

    def decide(self, texts: list[str | None]) -> tuple[list[str], list[float]]:
        """The language of each text and a score from 0 to 1."""
        names, scores = [], []
        for start in range(0, len(texts), 64):
            part = texts[start:start + 64]
            flags = np.stack([presence(t) for t in part]).astype(np.float32)
            norm = np.sqrt(np.maximum(flags.sum(1, keepdims=True), 1))
            values = flags @ self.weights / norm if self.languages else np.zeros((len(part), 1))
            for text, row in zip(part, values, strict=True):
                known = self.languages and text and any(map(str.isalpha, text))
                names.append(self.languages[int(row.argmax())] if known else UNDETERMINED)
                scores.append(float(np.clip((row.max() + 1) / 2, 0, 1)) if known else 0.0)
        return names, scores


def fit_kernel(flags: Callable[[slice], np.ndarray], n: int, labels: list[str], landmarks: int,
               ridge: float) -> LanguageModel:
    """One-versus-rest kernel ridge regression on Nyström features.

    ``flags`` gives the presence rows of a slice of the n samples. Samples come
    in an order that mixes languages, and the first ``landmarks`` serve as such.
    """
    def unit(rows: np.ndarray) -> np.ndarray:
        rows = rows.astype(np.float32)
        return rows / np.sqrt(np.maximum(rows.sum(1, keepdims=True), 1))

    languages = sorted(set(labels))
    marks = unit(flags(slice(0, min(landmarks, n))))
    values, vectors = np.linalg.eigh((marks @ marks.T).astype(float))
    usable = values > 1e-6 * values.max()
    whiten = vectors[:, usable] / np.sqrt(values[usable])
    features = np.concatenate([unit(flags(slice(i, i + 256))) @ marks.T for i in range(0, n, 256)]) @ whiten
    targets = np.where(np.array(labels)[:, None] == np.array(languages), 1.0, -1.0)
    # Each language's texts weigh as much as all others together, however rare it is.
    share = (targets > 0).mean(0)
    columns = []
    for k in range(len(languages)):
        weight = np.where(targets[:, k] > 0, 0.5 / share[k], 0.5 / max(1 - share[k], 1 / n))[:, None]
        gram = features.T @ (features * weight) + ridge * np.eye(features.shape[1])
        columns.append(np.linalg.solve(gram, features.T @ (targets[:, k:k + 1] * weight)))
    return LanguageModel(languages, (marks.T @ (whiten @ np.hstack(columns))).astype(np.float32))


def train_languages(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", lang_col: str = "lang",
                    folds: int = 4, held_out: int = 2, per_language: int = 600, max_rows: int = 3000,
                    landmarks: int = 256, ridge: float = 1.0) -> LanguageModel:
    """Fit the kernel classifier on a bounded sample of labelled texts.

    Up to ``per_language`` texts of each language are taken by a hash of their
    id, ``max_rows`` in all. Ids whose CRC-32 leaves ``held_out`` modulo
    ``folds`` are never learned from, nor are null ids, texts and languages.
    """
    usable = docs.where(F.col(lang_col).isNotNull() & F.col(text_col).isNotNull()
                        & ~in_fold(id_col, folds, held_out))
    ids = usable.select(F.col(id_col).alias("id"), F.col(lang_col).cast("string").alias("lang"))
    # No more than max_rows languages can be in the sample, so the sizes may be broadcast.
    sizes = F.broadcast(ids.groupBy("lang").agg(F.count("*").alias("texts"))
                        .orderBy(F.desc("texts"), "lang").limit(max_rows))
    by_hash = Window.partitionBy("lang").orderBy(hash_place("id"), "id")
    ranked = (ids.join(sizes, "lang").where(among_least("id", F.lit(per_language), F.col("texts")))
              .select("id", "lang", F.row_number().over(by_hash).alias("rank")).where(F.col("rank") <= per_language))
    chosen = ranked.orderBy("rank", "lang").limit(max_rows)
    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).cast("string").alias("text"))
    sample = map_texts(texts.join(F.broadcast(chosen), "id"),
                       {"rank": F.col("rank"), "lang": F.col("lang"), "id": F.col("id")}, "text",
                       lambda: lambda part: [[np.packbits(presence(t)).tobytes() for t in part]],
                       [StructField("flags", BinaryType())])
    rows = sorted(((r["rank"], r["lang"], bytes(r["flags"])) for r in sample.toLocalIterator()))
    if not rows:
        return LanguageModel([], np.zeros((SLOTS, 0), np.float32))

    def flags(part: slice) -> np.ndarray:
        return np.stack([np.unpackbits(np.frombuffer(r[2], np.uint8)) for r in rows[part]])

    return fit_kernel(flags, len(rows), [r[1] for r in rows], landmarks, ridge)


def identify_languages(docs: DataFrame, model: LanguageModel, id_col: str = "doc_id",
                       text_col: str = "text") -> DataFrame:
    """``lang_pred`` and ``score`` for each row of ``docs``, from the whole text alone.

    A null text or one without a letter is ``und`` with score 0, as is every
    text if the model has learned no language.
    """
    return map_texts(docs, {id_col: F.col(id_col)}, text_col, lambda: lambda part: list(model.decide(part)),
                     [StructField("lang_pred", StringType()), StructField("score", DoubleType())])


def keep_identified(docs: DataFrame, model: LanguageModel, text_col: str = "text",
                    min_score: float = 0.5) -> DataFrame:
    """The rows, with all columns, whose text is in a language the model knows."""
    def accept(part: list[str | None]) -> list[bool]:
        return [name != UNDETERMINED and score >= min_score
                for name, score in zip(*model.decide(part), strict=True)]

    return keep_texts(docs, text_col, lambda: accept)
