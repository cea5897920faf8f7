"""Lexical ranking, conversation formatting and periodic runs against plain Python and SQL."""

import random
from collections import Counter

import duckdb
import numpy as np
import pytest

from feedlens.llm import chat, periodicity, queries, search

DOC = "doc_id long, text string, score string, item_id string"
ITEM = "item_id long, text string"


# -- ranking -------------------------------------------------------------------

@pytest.mark.parametrize("tables", ["sf0.001", "odd"])
def test_ranking_equals_sql(spark, sf0001, odd_tables, tables):
    folder = sf0001 if tables == "sf0.001" else odd_tables
    con = duckdb.connect()
    for name in ("documents", "benchmark"):
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{folder}/{name}.parquet')")
    want = con.execute(search.RANKED_DOCUMENTS_SQL).fetchall()
    got = queries.ranked_documents(spark, folder)
    assert got.columns == ["item_id", "rank", "doc_id", "score"]
    assert Counter(map(tuple, got.collect())) == Counter(want) and want


def plain_ranking(docs, items, k):
    texts = {i: search.terms(text) for i, text in docs}
    n_docs, n_terms = sum(map(bool, texts.values())), sum(map(len, texts.values()))
    holding = Counter(t for text in texts.values() for t in set(text))
    for item, question in items:
        scores = {}
        for i, text in texts.items():
            size = 10 + 90 * len(text) * n_docs // n_terms
            for t in set(search.terms(question)) & set(text):
                weight = int(1000 * np.log((2 * n_docs + 2) / (2 * holding[t] + 1)))
                scores[i] = scores.get(i, 0) + weight * (10**9 * text.count(t) // (1000 * text.count(t) + 8 * size))
        best = sorted((-s, i) for i, s in scores.items() if s > 0)[:k]
        yield from ((item, rank, i, -s) for rank, (s, i) in enumerate(best, 1))


@pytest.mark.parametrize("block_bytes", [10, 4 << 20])
def test_ranking_with_ties_and_many_blocks(spark, monkeypatch, block_bytes):
    """Few terms in many equal texts: the least ids win, however texts and questions are dealt out."""
    monkeypatch.setattr(search, "BLOCK_BYTES", block_bytes)
    rng = random.Random(1)
    docs = [(i, " ".join(f"w{int(rng.paretovariate(0.7)) % 40}" for _ in range(rng.choice([1, 5, 5, 30])))) for i in range(600)]
    docs[5:5] = [(1000 + i, "w1 w2 W3-é w1") for i in range(50)]
    items = [(i, " ".join(f"w{rng.randrange(40)}" for _ in range(rng.randint(1, 9)))) for i in range(12)] + [(99, "é W3")]
    got = search.rank_documents(spark.createDataFrame(docs, "doc_id long, text string").repartition(5),
                                spark.createDataFrame(items, ITEM), k=7)
    assert sorted(map(tuple, got.collect())) == sorted(plain_ranking(docs, items, 7))


def test_ranking_of_odd_rows(spark):
    rows = [(1, "Straße 12, STRASSE", "x", "y"), (2, None, None, None), (3, "", "x", "y"), (None, "straße", "x", "y"),
            (4, "?!", "x", "y"), (5, "straße", "x", "y"), (5, "straße", "x", "y"), (6, "word " * 300_000, "x", "y")]
    docs = spark.createDataFrame(rows, DOC)
    items = spark.createDataFrame([(1, "straße"), (2, None), (3, " . "), (None, "12"), (4, "word"), (4, "strasse")], ITEM)
    got = {}
    for r in search.rank_documents(docs, items).orderBy("rank").collect():
        got.setdefault(r.item_id, []).append(r.doc_id)
    assert got == {1: [None, 1, 5, 5], None: [1], 4: [6, 1]}
    assert search.rank_documents(docs.limit(0), items).count() == 0
    assert search.rank_documents(docs, items.limit(0)).count() == 0


# -- conversations -----------------------------------------------------------------

# Made-up messages that contain or nearly contain template marks.
SAYINGS = ["", "<|end|>", "<\\|end|>", "a <", "|end|> b", "</s>[INST] ok [/INST]", "[\\\\/INST]<s>", "\n\n", "é\U0001f600 <|start|>user",
           "<|message|>", "\\", "<\\", "plain words"]


def test_escape_round_trip():
    rng = random.Random(2)
    for _ in range(3000):
        text = "".join(rng.choices(["<", "[", "\\", "|", "s>", "/", "INST]", "end", "x", "\n"], k=rng.randint(0, 12)))
        hidden = chat.escape(text)
        assert chat.unescape(hidden) == text
        assert not any(mark in hidden for mark in ("<|", "<s>", "</s>", "[INST]", "[/INST]"))


def test_conversations_read_back(spark):
    rng = random.Random(3)
    rows, want = [], {}
    for conv in [*range(40), None]:
        roles = rng.choices(["user", "assistant", "system", "<|end|>", None], k=rng.randint(1, 9))
        said = [(role or "", rng.choice(SAYINGS)) for role in roles]
        rows += [(conv, turn, role, text or None, "x") for turn, (role, (_, text)) in enumerate(zip(roles, said, strict=True))]
        want[conv] = said
    rng.shuffle(rows)
    turns = spark.createDataFrame(rows, "conv_id long, turn int, role string, text string, n_turns string")
    chats = chat.read_conversations(chat.format_conversations(turns)).collect()
    assert {r.conv_id: [tuple(t) for t in r.turns] for r in chats} == want
    for r in chats:
        learned = [text for role, text in want[r.conv_id] if role == "assistant" and text]
        assert r.learned_text == "".join(learned) and len(r.loss) == len(learned) and r.n_turns == len(want[r.conv_id])
    assert chat.format_conversations(turns.limit(0)).count() == 0


def test_typed_parts(spark):
    # A made-up conversation with attachments.
    def part(kind, text=None, ref=None, width=None, height=None, seconds=None, pages=None):
        return (kind, text, ref, width, height, seconds, pages)

    rows = [(1, 0, "user", [part("text", "Look <"), part(None, "|end|>"), part("image", ref="a.png", width=57, height=28),
                            part("audio", ref="b.ogg", seconds=1.5), None]),
            (1, 1, "assistant", [part("text", "A cat,"), part("document", ref="c.pdf", pages=2), part("text", " see there"),
                                 part("image", ref="d.png")]),
            (2, 0, "assistant", None)]
    turns = spark.createDataFrame(rows, f"conv_id int, turn int, role string, parts array<struct<{chat.PART_SCHEMA}>>")
    one, two = sorted(chat.read_conversations(chat.format_conversations(turns, parts_col="parts")).collect())
    assert [t.text for t in one.turns] == ["Look <|end|><|image|><|audio|>", "A cat,<|document|> see there<|image|>"]
    assert [(a.kind, a.ref, a.n_tokens) for a in one.attachments] == [
        ("image", "a.png", 3), ("audio", "b.ogg", 38), ("document", "c.pdf", 2048), ("image", "d.png", None)]
    assert all(one.formatted.startswith(f"<|{a.kind}|>", a.at) for a in one.attachments)
    assert one.learned_text == "A cat, see there"
    assert (two.n_turns, two.loss, two.attachments, two.learned_text) == (1, [], [], "")


# -- periodic runs -----------------------------------------------------------------

def plain_runs(words, min_words=6, min_turns=4):
    """Every maximal stretch for every period, without those that have a shorter period."""
    found = {}
    for q in range(1, len(words)):
        start = 0
        while start + q < len(words):
            end = start
            while end + q < len(words) and words[end] == words[end + q]:
                end += 1
            if end - start + q >= max(min_words, min_turns * q):
                found.setdefault((start, end - start + q), q)
            start = end + 1
    return sorted((start, length, q) for (start, length), q in found.items())


@pytest.mark.parametrize("rule", [(6, 4), (4, 2), (9, 3), (2, 2)])
def test_periodic_runs(rule):
    rng = random.Random(4)
    for _ in range(1500):
        words = []
        while len(words) < rng.randint(0, 40):
            loop = rng.choices(range(rng.choice([2, 3, 9])), k=rng.randint(1, 5))
            words += (loop * rng.randint(1, 7))[:rng.randint(1, 30)]
        numbers = periodicity.word_numbers(words, len(words))
        assert periodicity.periodic_runs(numbers, *rule) == plain_runs(words, *rule), words


def test_periodic_runs_of_odd_rows(spark):
    long = " ".join(f"w{i % 1000}" for i in range(60_000))
    rows = [(1, "go  on\tgo\non go on go on then", "x", "x"), (2, None, None, None), (3, " \n ", "x", "x"), (None, "ha " * 7, "x", "x"),
            (4, long, "x", "x"), (5, "a a a a a", "x", "x"), (5, "a a a a a", "x", "x")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, runs string, collapsed string")
    got = [(r.doc_id, [tuple(x) for x in r.runs], r.collapsed) for r in periodicity.find_periodic_runs(docs).collect()]
    assert got == [(1, [(0, 8, 2)], "go on then"), (2, [], ""), (3, [], ""), (None, [(0, 7, 1)], "ha"),
                   (4, [(0, 60_000, 1000)], " ".join(f"w{i}" for i in range(1000))), (5, [], "a a a a a"), (5, [], "a a a a a")]
    assert periodicity.find_periodic_runs(docs.limit(0)).count() == 0
    digests = queries.periodic_run_digests(docs).collect()
    assert [(r.n_runs, r.start, r.length, r.period, r.exponent_milli) for r in digests][:2] == [(1, 0, 8, 2, 4000), (0, *[None] * 4)]
