"""Every document operator on nulls, empty and long texts, repeats, empty tables and clashing columns."""

import os

import pytest
from pyspark.sql import functions as F

from feedlens.llm import (decontamination, language, licences, lines, mixing, near_copies, quality, secrets, tokens,
                          toxicity)

SCHEMA = "doc_id long, text string, lang string, source string, key string, start int, size int, n_words string"
LONG = " ".join(f"word{i % 997}x{i}" for i in range(60_000))
ROWS = [
    (1, "plain words in a short text", "en", "a", "k", 1, 2, "x"),
    (2, None, "en", "a", None, None, None, None),
    (3, "", None, None, "k", 1, 2, "x"),
    (4, LONG, "en", "b", "k", 1, 2, "x"),
    (4, LONG, "en", "b", "k", 1, 2, "x"),
    (None, "a text without an id", "en", "a", "k", 1, 2, "x"),
    (None, None, None, None, None, None, None, None),
    (5, " \n\t\n ", "fr", "", "k", 1, 2, "x"),
    (6, "\U0001f600 ééé \u0000 ʼn", "fr", "a", "k", 1, 2, "x"),
]
LABELS = "doc_id long, quality int, toxic int"
ITEMS = "item_id long, text string"


def labels(spark, rows=((1, 1, 0), (4, 1, 1), (4, 0, 0), (None, 1, 1), (6, None, None))):
    return spark.createDataFrame(list(rows), LABELS)


def benchmark(spark, rows=((1, "a question that no text here has in it at all"), (2, None), (None, ""))):
    return spark.createDataFrame(list(rows), ITEMS)


def tokenizer():
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


#: Operators that return one row per row.
EACH_ROW = {
    "secrets": lambda s, d: secrets.find_secrets(d),
    "quality": lambda s, d: quality.quality_rules(d, labels(s)),
    "language": lambda s, d: language.identify_languages(d, language.train_languages(d)),
    "near copies": lambda s, d: near_copies.near_copies(d),
    "lines": lambda s, d: lines.drop_repeated_lines(d, count_col="n_deleted"),
    "tokens": lambda s, d: tokens.count_tokens(d, tokenizer()),
    "toxicity": lambda s, d: toxicity.score_toxicity(d, labels(s)),
    "licences": lambda s, d: licences.find_licences(d),
    "mixing": lambda s, d: mixing.mix_sources(d),
}


@pytest.mark.parametrize("name", EACH_ROW)
def test_one_row_per_row(spark, name):
    docs = spark.createDataFrame(ROWS, SCHEMA)
    got = EACH_ROW[name](spark, docs).collect()
    assert len(got) == len(ROWS)
    assert EACH_ROW[name](spark, docs.limit(0)).count() == 0


def test_passages_of_odd_rows(spark):
    docs = spark.createDataFrame(ROWS, SCHEMA)
    assert decontamination.find_passages(docs, benchmark(spark)).count() == 0
    item = benchmark(spark, [(7, LONG[5000:5300])])
    assert [r.doc_id for r in decontamination.find_passages(docs, item).collect()] == [4, 4]
    assert decontamination.find_passages(docs.limit(0), item).count() == 0
    assert decontamination.find_passages(docs, item.limit(0)).count() == 0
    left = decontamination.drop_contaminated(docs, item)
    assert left.columns == docs.columns and left.count() == len(ROWS) - 2


def test_filters_keep_all_columns(spark):
    docs = spark.createDataFrame(ROWS, SCHEMA)
    one_each = near_copies.drop_near_copies(docs)
    assert one_each.columns == docs.columns
    assert one_each.count() == len(ROWS) - 1  # the repeated row
    model = language.train_languages(docs, folds=1, held_out=1)
    known = language.keep_identified(docs, model, min_score=0)
    assert known.columns == docs.columns
    assert known.where(F.col("text").isNull() | (F.trim("text") == "")).count() == 0


def test_empty_texts(spark):
    docs = spark.createDataFrame(ROWS, SCHEMA).where("text is null or trim(text) = ''")
    assert {(r.n_bytes, r.n_tokens) for r in tokens.count_tokens(docs, tokenizer()).collect()} == {(0, 0)}
    model = language.LanguageModel([], language.np.zeros((language.SLOTS, 0), "float32"))
    assert {(r.lang_pred, r.score) for r in language.identify_languages(docs, model).collect()} == {("und", 0.0)}
    assert {r.found == [] for r in secrets.find_secrets(docs).collect()} == {True}
    assert {r.kept for r in quality.quality_rules(docs, labels(spark)).collect()} == {False}
    assert {r.taken for r in mixing.mix_sources(docs).collect()} == {0}
