"""The document queries over whole tables, odd rows included, against plain Python."""

import hashlib
import itertools
import os
import re
from collections import Counter, defaultdict

import pytest

from feedlens.llm import queries
from tests.llm.test_against_plain_python import plain_targets

ASSIGN = re.compile(r"""(?ia:(password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""")
WORD = re.compile(r"[^\x20\x09-\x0D]+")


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def tables(request, sf0001, odd_tables):
    return sf0001 if request.param == "sf0.001" else odd_tables


@pytest.fixture(scope="module")
def docs(spark, tables):
    return spark.read.parquet(f"{tables}/documents.parquet").select("doc_id", "text", "source").collect()


def _credentials(text):
    found = [(m.start(), 0, "assign", m.end()) for m in ASSIGN.finditer(text) if len(m[2]) >= 6]
    found += [(m.start(), 1, "access", m.end()) for m in re.finditer("AKIA[A-Z0-9]+", text) if len(m[0]) >= 20]
    found += [(m.start(), 2, "hex", m.end()) for m in re.finditer("[0-9a-f]+", text) if len(m[0]) >= 24]
    return sorted(found)


def test_secret_spans(spark, tables, docs):
    want = []
    for d in docs:
        found = _credentials(d.text or "")
        kinds = Counter(kind for _, _, kind, _ in found)
        joined = ",".join(f"{kind}:{start}:{end}" for start, _, kind, end in found)
        want.append((d.doc_id, kinds["assign"], kinds["access"], kinds["hex"], hashlib.sha256(joined.encode()).hexdigest()))
    got = queries.secret_spans(spark, tables).collect()
    assert Counter(tuple(r)[:5] for r in got) == Counter(want)
    for r in got:
        assert len(r.spans.split(",") if r.spans else []) >= r.n_assign + r.n_access + r.n_hex


def test_near_copy_classes(spark, tables, docs):
    """Texts with 80% of their runs of five words in common share a class."""
    runs = {}
    for d in docs:
        words = WORD.findall(d.text or "")
        if words:
            runs[d.doc_id, d.text] = {tuple(words[i:i + 5]) for i in range(max(1, len(words) - 4))}
    classes = defaultdict(set)
    rows = queries.near_copy_classes(spark, tables).collect()
    assert Counter(r.doc_id for r in rows) == Counter(d.doc_id for d in docs)
    for r in rows:
        classes[r.doc_id].add(r.class_id)
    for (a, x), (b, y) in itertools.combinations(runs.items(), 2):
        if min(len(x), len(y)) >= 0.8 * max(len(x), len(y)) and len(x & y) >= 0.8 * len(x | y):
            assert classes[a[0]] & classes[b[0]], (a[0], b[0])


def test_source_mix(spark, tables, docs):
    sizes, most = Counter(), Counter()
    for d in docs:
        n = len(WORD.findall(d.text or ""))
        sizes[d.source] += n
        most[d.source] = max(most[d.source], n)
    source_of = {(d.doc_id, len(WORD.findall(d.text or ""))): d.source for d in docs}
    names = sorted(sizes, key=lambda s: (s is None, (s or "").encode()))
    want = plain_targets(sizes, {s: i % 3 + 1 for i, s in enumerate(names)}, 3)
    rows = queries.source_mix(spark, tables).collect()
    assert len(rows) == len(docs)
    taken = Counter()
    for r in rows:
        source = source_of[r.doc_id, r.size]
        taken[source] += r.taken
        assert r.source_size == sizes[source] and r.target == pytest.approx(want[source])
        assert r.taken <= 3 * r.size
    for source in names:
        assert abs(taken[source] - want[source]) <= most[source] / 2 + 1


def test_documents_without_repeats(spark, tables, docs):
    """No line of over 50 words stays in two different texts, and texts without one keep what they have."""
    def long_lines(text):
        return {line.strip() for line in (text or "").split("\n") if len(WORD.findall(line)) > 50}

    rows = queries.documents_without_repeats(spark, tables).collect()
    assert Counter(r.doc_id for r in rows) == Counter(d.doc_id for d in docs)
    seen = Counter(line for text in {(r.doc_id, r.text) for r in rows} for line in long_lines(text[1]))
    assert not [line for line, n in seen.items() if n > 1]
    assert set().union(*(long_lines(d.text) for d in docs)) == set(seen)
    before = defaultdict(set)
    for d in docs:
        before[d.doc_id].add(d.text)
    assert all(r.text in before[r.doc_id] for r in rows if not r.n_lines_deleted)


def test_benchmark_passages(spark, tables, docs):
    """Every item that a text has word for word is found in it."""
    items = {r.item_id: " ".join(re.findall(r"[^\W_]+", (r.text or "").lower()))
             for r in spark.read.parquet(f"{tables}/benchmark.parquet").collect()}
    found = {(r.doc_id, r.item_id) for r in queries.benchmark_passages(spark, tables).collect()}
    for d in docs:
        text = " ".join(re.findall(r"[^\W_]+", (d.text or "").lower()))
        for item, words in items.items():
            assert len(words) < 32 or words not in text or (d.doc_id, item) in found


def test_token_lengths(spark, tables, docs):
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], queries.TOKENIZER_FILE))
    want = Counter()
    for d in docs:
        n = len(tokenizer.encode(d.text or "", add_special_tokens=False).ids)
        want[d.doc_id, len((d.text or "").encode()), n, n > 512] += 1
    assert Counter(map(tuple, queries.token_lengths(spark, tables).collect())) == want
