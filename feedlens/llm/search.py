"""Ranked lexical search: the documents that match each of a set of questions best."""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import reduce
from itertools import repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import LongType, StructField, StructType

from feedlens.llm.texts import text_slices

#: The same ranking in SQL over tables ``documents`` and ``benchmark``.
RANKED_DOCUMENTS_SQL = r"""
WITH terms AS (
    SELECT doc_id, unnest(regexp_extract_all(
        translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+')) AS term
    FROM documents),
item_terms AS (
    SELECT DISTINCT item_id, unnest(regexp_extract_all(
        translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+')) AS term
    FROM benchmark),
counts AS (SELECT doc_id, term, count(*) AS tf FROM terms GROUP BY doc_id, term),
sizes AS (SELECT doc_id, sum(tf)::BIGINT AS n FROM counts GROUP BY doc_id),
totals AS (SELECT count(*) AS docs, sum(n)::BIGINT AS words FROM sizes),
weights AS (
    SELECT term, floor(1000 * ln((2 * any_value(docs) + 2) / (2 * count(*) + 1)))::BIGINT AS w
    FROM counts, totals GROUP BY term),
lengths AS (SELECT doc_id, 10 + (90 * n * docs) // words AS m FROM sizes, totals),
scores AS (
    SELECT item_id, doc_id, sum(w * ((1000000000 * tf) // (1000 * tf + 8 * m)))::BIGINT AS score
    FROM item_terms JOIN weights USING (term) JOIN counts USING (term) JOIN lengths USING (doc_id)
    GROUP BY item_id, doc_id),
ranked AS (
    SELECT item_id, row_number() OVER (PARTITION BY item_id ORDER BY score DESC, doc_id)::INTEGER AS rank, doc_id, score
    FROM scores WHERE score > 0)
SELECT * FROM ranked WHERE rank <= 10
"""

#: Terms are runs of ASCII letters and digits and of all other characters outside ASCII. In UTF-8 that
#: makes every other byte a space; A to Z become small.
_FOLD = bytes(b + 32 if 65 <= b <= 90 else b if b >= 128 or chr(b).isalnum() else 32 for b in range(256))

#: About how much text of questions is searched for in one pass over the documents.
BLOCK_BYTES = 4 << 20


def terms(text: str | None) -> list[bytes]:
    return (text or "").encode("utf-8", "replace").translate(_FOLD).split()


class Postings:
    """Where the terms of a vocabulary occur in some texts: ``doc`` and ``count``, grouped by term."""

    def __init__(self, texts: list[str | None], vocabulary: dict[bytes, int]):
        words = [terms(text) for text in texts]
        self.lengths = np.fromiter(map(len, words), np.int64, len(words))
        found = [np.fromiter(map(vocabulary.get, w, repeat(-1)), np.int64, len(w)) for w in words]
        place = np.concatenate([np.empty(0, np.int64), *(f[f >= 0] * len(texts) + i for i, f in enumerate(found))])
        places, self.count = np.unique(place, return_counts=True)
        term, self.doc = np.divmod(places, max(len(texts), 1))
        self.starts = np.searchsorted(term, np.arange(len(vocabulary) + 1))


def count_terms(texts: DataFrame, vocabulary: dict[bytes, int]) -> tuple[np.ndarray, int, int]:
    """How many texts hold each term of the vocabulary, how many hold any term, and all their terms."""
    schema = StructType([StructField("place", LongType()), StructField("n", LongType())])
    size = len(vocabulary)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(size + 2, np.int64)
        for batch in batches:
            for part in text_slices(batch, 0) if batch.num_rows else ():
                found = Postings(part.column(0).to_pylist(), vocabulary)
                counts[:size] += np.diff(found.starts)
                counts[size:] += np.count_nonzero(found.lengths), found.lengths.sum()
        held = np.flatnonzero(counts)
        yield pa.RecordBatch.from_arrays([pa.array(held), pa.array(counts[held])], names=schema.names)

    counts = np.zeros(size + 2, np.int64)
    for place, n in texts.mapInArrow(run, schema).groupBy("place").agg(F.sum("n")).collect():
        counts[place] = n
    return counts[:size], int(counts[size]), int(counts[size + 1])


def score_block(found: Postings, gains: np.ndarray, peaks: np.ndarray, item: np.ndarray, k: int,
                least: int) -> tuple[np.ndarray, np.ndarray]:
    """The texts of a block that can be among an item's ``k`` best, with their scores.

    ``item`` lists its terms, the rarest first, ``gains`` what each posting adds to
    a score and ``peaks`` the most that a term adds to any text. ``least`` is the
    score that k texts outside the block have at least. Term by term, texts get an
    accumulator; once the terms left can't lift a new text to the k-th best partial
    score, only the texts that have one go on, to their exact scores.
    """
    scores = np.zeros(len(found.lengths), np.int64)
    left, growing = int(peaks[item].sum()), True
    for term in item.tolist():
        at = slice(found.starts[term], found.starts[term + 1])
        docs, gain = found.doc[at], gains[at]
        if growing and len(docs):
            kth = int(np.partition(scores, -k)[-k]) if len(scores) >= k else 0
            growing = left >= max(least, kth, 1)
        if growing:
            scores[docs] += gain
        else:
            known = scores[docs] > 0
            scores[docs[known]] += gain[known]
        left -= int(peaks[term])
    kth = int(np.partition(scores, -k)[-k]) if len(scores) >= k else 0
    best = np.flatnonzero(scores >= max(least, kth, 1))
    return best, scores[best]


def _search(docs: DataFrame, items: dict, k: int, schema: StructType) -> DataFrame:
    """Up to ``k`` hits per item and task; the best k of all are among them."""
    vocabulary = {term: i for i, term in enumerate(sorted(set().union(*items.values())))}
    holding, n_docs, n_terms = count_terms(docs.select("text"), vocabulary)
    weights = np.array([math.floor(1000 * math.log((2 * n_docs + 2) / (2 * int(df) + 1))) for df in holding], np.int64)
    numbers = {item: np.array([vocabulary[t] for t in held], np.int64) for item, held in items.items()}
    rarest = {item: n[np.lexsort((n, holding[n]))] for item, n in numbers.items()}
    arrow = to_arrow_schema(schema)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hits: dict = {item: [] for item in rarest}
        for batch in batches:
            for part in text_slices(batch, 1) if batch.num_rows else ():
                ids = part.column(0).to_pylist()
                found = Postings(part.column(1).to_pylist(), vocabulary)
                size = 10 + 90 * found.lengths * n_docs // max(n_terms, 1)
                gains = np.repeat(weights, np.diff(found.starts)) * (
                    1_000_000_000 * found.count // (1000 * found.count + 8 * size[found.doc]))
                peaks = np.zeros(len(weights), np.int64)
                held = np.flatnonzero(np.diff(found.starts))
                peaks[held] = np.maximum.reduceat(gains, found.starts[held]) if len(held) else 0
                for item, numbers in rarest.items():
                    best = hits[item]
                    least = -best[-1][0] if len(best) == k else 0
                    docs, scores = score_block(found, gains, peaks, numbers, k, least)
                    if len(docs):
                        new = [(-s, ids[d] is not None, ids[d]) for s, d in zip(scores.tolist(), docs.tolist(), strict=True)]
                        hits[item] = sorted(best + new)[:k]
        rows = [(item, doc, -score) for item, best in hits.items() for score, _, doc in best]
        columns = zip(*rows, strict=True) if rows else [[], [], []]
        yield pa.RecordBatch.from_arrays(
            [pa.array(c, field.type) for c, field in zip(columns, arrow, strict=True)], schema=arrow)

    return docs.mapInArrow(run, schema)


def rank_documents(docs: DataFrame, items: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                   item_col: str = "item_id", item_text_col: str = "text", k: int = 10) -> DataFrame:
    """The ``k`` documents that score highest for each item: item id, ``rank``, document id and ``score``.

    A document's score adds up, over the item's terms that it holds, the term's
    weight (the rarer, the higher) times a share that grows with its count and
    falls with the document's length; all but the logarithm in the weight is
    integer arithmetic. Equal scores rank by ascending id, a null id first. Texts
    without terms, null ones included, match nothing; rows of ``items`` with one
    id are one item.

    Each task scores its documents and hands on k per item, so only those are
    shuffled. Items are dealt over blocks of about ``BLOCK_BYTES``, and each block
    takes two passes over the documents: one for the term statistics and one to
    score them.
    """
    schema = StructType([StructField("item", items.schema[item_col].dataType), StructField("doc", docs.schema[id_col].dataType),
                         StructField("score", LongType())])
    rows = docs.select(F.col(id_col).alias("doc"), F.col(text_col).cast("string").alias("text"))
    asked = (items.where(F.col(item_text_col).isNotNull()).groupBy(F.col(item_col).alias("item"))
             .agg(F.array_join(F.collect_set(F.col(item_text_col).cast("string")), " ").alias("text")))
    n_blocks = 1 + (asked.agg(F.sum(F.octet_length("text"))).first()[0] or 0) // BLOCK_BYTES
    hits = []
    for block in range(n_blocks):
        mine = asked.where(F.pmod(F.xxhash64("item"), F.lit(n_blocks)) == block)
        hits.append(_search(rows, {r.item: set(terms(r.text)) for r in mine.collect()}, k, schema))
    order = Window.partitionBy("item").orderBy(F.col("score").desc(), F.col("doc"))
    return (reduce(DataFrame.unionAll, hits).withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
            .select(F.col("item").alias(item_col), "rank", F.col("doc").alias(id_col), "score"))
