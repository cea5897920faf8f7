"""The document operators against brute-force versions, exact answers or held-out accuracy."""

import os
import random
import re
import textwrap
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from feedlens.llm import (decontamination, language, licences, lines, mixing, near_copies, quality, queries, secrets,
                          texts, tokens)


def docs_of(spark, rows):
    return spark.createDataFrame([(i, t) for i, t in enumerate(rows)], "doc_id long, text string")


def words(rng, n, size=400):
    return [f"w{rng.randrange(size)}" for _ in range(n)]


def distance(a, b):
    before = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        row = [i]
        for j, y in enumerate(b, 1):
            row.append(min(before[j] + 1, row[-1] + 1, before[j - 1] + (x != y)))
        before = row
    return before[-1]


def test_banded_distance():
    rng = random.Random(1)
    for _ in range(800):
        a = [rng.randrange(5) for _ in range(rng.randint(1, 30))]
        b = [x for x in a if rng.random() < 0.9] + [rng.randrange(5)] * rng.randrange(3)
        band, want = rng.randrange(9), distance(a, b)
        got = near_copies.banded_distance(a, b, band)
        assert got == want if want <= band else got > band


def test_closest_end():
    rng = random.Random(2)
    for _ in range(300):
        pattern = "".join(rng.choices("abc", k=rng.randint(1, 12)))
        text = "".join(rng.choices("abc", k=rng.randint(1, 25)))
        want = min(distance(pattern, text[i:j]) for i in range(len(text) + 1) for j in range(i, len(text) + 1))
        assert decontamination.closest_end(pattern, text)[0] == want


def test_secrets(spark):
    # Invented credentials.
    key = "AKIA" + "Q7" * 9
    opaque = "aB3dE6gH9jK2mN5pQ8sT1vW4yZ7bC0eF3hJ6kL9n"
    rows = [f"é password: hunter2x and {key}", "token=ab", "deadbeef" * 4 + " x", f"note {opaque} end",
            f"user: maria key {opaque} at https://db.example.org/x",
            f"user: maria\n\nkey {opaque}", f"https://db.example.org/{opaque} alone"]
    found = {r.doc_id: [(x.kind, x.start, x.end) for x in r.found]
             for r in secrets.find_secrets(docs_of(spark, rows)).collect()}
    assert found[0] == [("assign", 2, 20), ("access", 25, 25 + len(key))]
    assert found[1] == found[3] == found[5] == found[6] == []
    assert found[2] == [("hex", 0, 32)]
    assert [k for k, _, _ in found[4]] == ["account", "opaque", "endpoint"]
    assert rows[4][found[4][1][1]:found[4][1][2]] == opaque


def test_secrets_next_to_long_parts(spark):
    """The distance between parts doesn't include their own length."""
    # Invented credentials.
    token = "aB3dE6gH9jK2mN5pQ8sT" * 15
    rows = [f"{token} user: maria https://db.example.org/x", f"https://db.example.org/{'x-' * 150} {token[:40]}",
            f"{token} {'- ' * 101} user: maria"]
    found = {r.doc_id: [x.kind for x in r.found] for r in secrets.find_secrets(docs_of(spark, rows)).collect()}
    assert found == {0: ["opaque", "account", "endpoint"], 1: ["opaque"], 2: []}


def test_repeated_words():
    rng = random.Random(3)
    for _ in range(300):
        text = [str(rng.randrange(3)).encode() for _ in range(rng.randrange(25))]
        runs = [tuple(text[i:i + 5]) for i in range(len(text) - 4)]
        want = len({j for i, r in enumerate(runs) if runs.count(r) > 1 for j in range(i, i + 5)})
        assert quality.repeated_words(text) == want


def test_quality_finds_labelled_junk(spark, sf001):
    labels = {r.doc_id: r.quality for r in spark.read.parquet(f"{sf001}/labels.parquet").collect()}
    got = [(labels[r.doc_id], r.kept) for r in queries.quality_verdicts(spark, sf001).collect() if r.doc_id in labels]
    kept = {q: np.mean([k for label, k in got if label == q]) for q in (0, 1)}
    assert kept[1] > 0.95 and kept[0] < 0.5


def test_languages_held_out(spark, sf001):
    langs = {r.doc_id: r.lang for r in spark.read.parquet(f"{sf001}/documents.parquet").collect()}
    got = [r.lang_pred == langs[r.doc_id] for r in queries.document_languages(spark, sf001).collect() if r.held_out]
    assert len(got) > 100 and np.mean(got) > 0.97


def test_kernel_weights_equal_kernels():
    """The weight per n-gram gives what summing kernels with the landmarks gives."""
    rng = np.random.default_rng(4)
    flags = rng.random((30, 200)) < 0.2
    labels = ["a" if f[:20].sum() > 4 else "b" for f in flags]
    model = language.fit_kernel(lambda part: flags[part], 30, labels, 10, 0.1)
    unit = flags / np.sqrt(flags.sum(1, keepdims=True))
    kernel = unit @ unit[:10].T
    alphas = np.linalg.lstsq(unit[:10].T, model.weights, rcond=None)[0]
    assert np.allclose(unit @ model.weights, kernel @ alphas, atol=1e-4)


def test_near_copies(spark):
    rng = random.Random(5)
    base = [words(rng, 150) for _ in range(12)]
    rows, origin = [], []
    for k, text in enumerate(base):
        for copy in range(rng.randint(1, 6)):
            # Copies keep 80% or more of the first text's runs of five words.
            edited = [w if rng.random() > 0.005 * copy else f"e{rng.random()}" for w in text]
            rows.append(" ".join(edited))
            origin.append(k)
    got = {r.key.id: r.class_key.id for r in near_copies.near_copies(docs_of(spark, rows)).collect()}
    for i, a in enumerate(rows):
        for j in range(i):
            assert (got[i] == got[j]) == (origin[i] == origin[j]), (i, j, a[:20])


def test_near_copies_that_share_a_passage_with_many(spark, monkeypatch):
    """Pairs find each other among texts that have 78% of their words in common but are no copies."""
    monkeypatch.setattr(near_copies, "BLOCK", 50)
    rng = random.Random(9)
    passage = words(rng, 78, 10**6)
    rows = []
    for _ in range(60):
        tail = words(rng, 22, 10**6)
        # No run of five words of the tail stays.
        edited = [f"e{rng.random()}" if i % 5 == 4 else w for i, w in enumerate(tail)]
        rows += [" ".join(passage + tail), " ".join(passage + edited)]
    got = {r.key.id: r.class_key.id for r in near_copies.near_copies(docs_of(spark, rows)).collect()}
    assert got == {i: i - i % 2 for i in range(len(rows))}


def test_repeated_lines(spark):
    rng = random.Random(6)
    passage = "\n".join(" ".join(words(rng, 14, 10**6)) for _ in range(5))
    single = " ".join(words(rng, 60, 10**6))
    fresh = [" ".join(words(rng, 30, 10**6)) for _ in range(8)]
    rows = [f"{fresh[0]}\n{passage}\n{fresh[1]}", f"{fresh[2]}\n{passage}\nshort line", f"{single}\n{fresh[3]}",
            f"{fresh[4]}\nshort line\n{single}\n\n{single}", f"{passage}", f"short line\n{fresh[5]}"]
    got = {r.doc_id: r.text for r in lines.drop_repeated_lines(docs_of(spark, rows)).collect()}
    assert got == {0: rows[0], 1: f"{fresh[2]}\nshort line", 2: rows[2], 3: f"{fresh[4]}\nshort line\n", 4: "",
                   5: rows[5]}


def test_repeated_lines_after_a_common_one(spark):
    """What follows a line that an older text has is found in the text that has it first."""
    rng = random.Random(10)
    rows, want = [], {}
    for _ in range(12):
        notice, *more = (" ".join(words(rng, n, 10**6)) for n in (30, 24, 24))
        own = [" ".join(words(rng, 30, 10**6)) for _ in range(3)]
        passage = "\n".join([notice, *more])
        rows += [f"{notice}\n{own[0]}", f"{passage}\n{own[1]}", f"{passage}\n{own[2]}"]
        want |= {len(rows) - 3: rows[-3], len(rows) - 2: "\n".join([*more, own[1]]), len(rows) - 1: own[2]}
    assert {r.doc_id: r.text for r in lines.drop_repeated_lines(docs_of(spark, rows)).collect()} == want


def plain_left(texts, min_words=25):
    """Texts without the lines of runs of ``min_words`` words or more that occurred before, found run by run."""
    first, left = {}, []
    every = [[(i, line.split()) for i, line in enumerate(text.split("\n")) if line.split()] for text in texts]
    runs = []
    for n, lined in enumerate(every):
        for a in range(len(lined)):
            size = 0
            for b in range(a, len(lined)):
                size += len(lined[b][1])
                if size >= min_words:
                    runs.append((n, a, b, tuple(map(tuple, (words for _, words in lined[a:b + 1])))))
                    break
        for b in range(len(lined)):
            size = 0
            for a in range(b, -1, -1):
                size += len(lined[a][1])
                if size >= min_words:
                    runs.append((n, a, b, tuple(map(tuple, (words for _, words in lined[a:b + 1])))))
                    break
    for n, a, b, run in runs:
        first[run] = min(first.get(run, (n, a)), (n, a))
    for n, text in enumerate(texts):
        gone = {every[n][i][0] for m, a, b, run in runs if m == n for i in range(a, b + 1)
                if first[run][0] < n or a >= first[run][1] + len(run)}
        left.append("\n".join(line for i, line in enumerate(text.split("\n")) if i not in gone))
    return left


def test_repeated_lines_equal_a_plain_search(spark):
    """Texts of few different lines, so that runs overlap, also with themselves."""
    rng = random.Random(12)
    pool = [" ".join(words(rng, n, 10**6)) for n in (1, 3, 8, 10, 10, 12, 26, 30)] + [""]
    rows = [("\n".join([pool[3]] * 4)), ("\n".join([pool[4]] * 8))]
    rows += ["\n".join(rng.choices(pool, k=rng.randint(1, 12))) for _ in range(60)]
    rows += ["\n".join(" ".join(words(rng, 9, 10**6)) for _ in range(9)) for _ in range(5)]
    got = {r.doc_id: r.text for r in lines.drop_repeated_lines(docs_of(spark, rows)).collect()}
    assert got == dict(enumerate(plain_left(rows))) and got[0] == rows[0]


def test_token_counts(spark, sf001):
    from tokenizers import Tokenizer

    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    tokenizer = Tokenizer.from_file(path)
    rng = random.Random(7)
    odd = ["".join(rng.choices(["a", "B", " ", "  ", "\n", "\t", "'s", "é", "9", "<|endoftext|>", " ", " ", "!", "漢"],
                               k=40)) for _ in range(400)]
    docs = docs_of(spark, odd + [r.text for r in spark.read.parquet(f"{sf001}/documents.parquet").limit(100).collect()])
    source = {r.doc_id: r.text for r in docs.collect()}
    for r in tokens.count_tokens(docs, path).collect():
        assert r.n_tokens == len(tokenizer.encode(source[r.doc_id], add_special_tokens=False).ids)
        assert r.n_bytes == len(source[r.doc_id].encode())


def test_toxicity_held_out(spark, sf001):
    labels = {r.doc_id: r.toxic for r in spark.read.parquet(f"{sf001}/labels.parquet").collect()}
    got = [(labels[r.doc_id], r.predicted) for r in queries.toxicity_scores(spark, sf001).collect()
           if r.held_out and r.doc_id in labels]
    assert np.mean([a == b for a, b in got]) > 0.9


def test_licences(spark):
    mit = " ".join([*licences.SENTENCES["mit-grant"], *licences.SENTENCES["mit-condition"]])
    bsd = "\n".join(licences.SENTENCES[k][0] for k in ("bsd-grant", "bsd-source", "bsd-binary"))
    rows = ["Text.\nThis work is licensed under the GNU General Public License, version 3.", f"Copyright X.\n{mit}",
            bsd, bsd + "\n" + licences.SENTENCES["bsd-names"][0], "A licence is a licence.",
            licences.SENTENCES["mit-condition"][0] + " " + licences.SENTENCES["mit-grant"][0],
            "Released under the MIT License.\nLicensed under CC BY-NC 4.0."]
    got = {r.doc_id: r.licences for r in licences.find_licences(docs_of(spark, rows)).collect()}
    assert got == {0: ["GPL-3.0"], 1: ["MIT"], 2: ["BSD-2-Clause"], 3: ["BSD-3-Clause"], 4: [], 5: [],
                   6: ["CC-BY-NC-4.0", "MIT"]}


def test_licence_headers_as_published(spark):
    """Headers are found wrapped, in comments of any kind, and with marks inside their sentences."""
    gnu = ("This program is free software: you can redistribute it and/or modify\nit under the terms of the GNU {} as "
           "published by\nthe Free Software Foundation, either version 3 of the License, or\n(at your option) any later "
           "version.\n\nThis program is distributed in the hope that it will be useful,\nbut WITHOUT ANY WARRANTY; without")
    mpl = ("This Source Code Form is subject to the terms of the Mozilla Public\nLicense, v. 2.0. If a copy of the MPL "
           "was not distributed with this\nfile, You can obtain one at https://mozilla.org/MPL/2.0/.")
    gpl2 = ("This program is free software; you can redistribute it and/or\nmodify it under the terms of the GNU General "
            "Public License\nas published by the Free Software Foundation; either version 2\nof the License, or (at your "
            "option) any later version.")
    headers = {"GPL-3.0": gnu.format("General Public License"), "AGPL-3.0": gnu.format("Affero General Public License"),
               "LGPL-3.0": gnu.format("Lesser General Public License"), "MPL-2.0": mpl, "GPL-2.0": gpl2,
               "LGPL-2.1": gpl2.replace("General", "Lesser General").replace("version 2", "version 2.1"),
               "Apache-2.0": "Licensed under the Apache License, Version 2.0 (the \"License\");\nyou may not use this file"}
    for name, keys in {"MIT": ["mit-grant", "mit-condition"], "ISC": ["isc-grant"],
                       "BSD-2-Clause": ["bsd-grant", "bsd-source", "bsd-binary"]}.items():
        headers[name] = "\n\n".join(textwrap.fill(licences.SENTENCES[k][0], 42) for k in keys)
    rows, want = [], []
    for name, header in headers.items():
        for first, mark, last in (("", "", ""), ("/*\n", " * ", "\n */\nint x;"), ("", "# ", "\nimport x"), ("", "// ", "")):
            rows.append(first + "\n".join(mark + line for line in ["Copyright X", *header.split("\n")]) + last)
            want.append([name])
    got = {r.doc_id: r.licences for r in licences.find_licences(docs_of(spark, rows)).collect()}
    assert got == dict(enumerate(want))


def test_licences_by_name(spark):
    """Notices, identifier lines and titles of all known licences, and sentences that only come close."""
    rows = {"SPDX-License-Identifier: MIT": "MIT", "/* SPDX-License-Identifier: GPL-2.0-or-later */": "GPL-2.0",
            "This project uses the MIT license.": "MIT", "This is licensed under the Mozilla Public License 2.0.": "MPL-2.0",
            "                    GNU GENERAL PUBLIC LICENSE\n                       Version 3, 29 June 2007\n\n Copyright": "GPL-3.0",
            "                   GNU LESSER GENERAL PUBLIC LICENSE\n                       Version 3, 29 June 2007\n": "LGPL-3.0",
            "Released under the GPLv3": "GPL-3.0", "Licensed under the GNU General Public License, version 2": "GPL-2.0",
            "# Distributed under the Boost Software License, Version 1.0.": "BSL-1.0", "Licensed under CC BY-NC 4.0": "CC-BY-NC-4.0",
            "Licensed under the Creative Commons Attribution 4.0 International License.": "CC-BY-4.0",
            "This program and the accompanying materials are made\navailable under the terms of the Eclipse Public License 2.0\n"
            "which is available at https://www.eclipse.org/legal/epl-2.0/": "EPL-2.0",
            "Permission is granted to anyone to use this software for any purpose,\nincluding commercial applications, and to "
            "alter it and redistribute it\nfreely, subject to the following restrictions:": "Zlib"}
    rows |= {f"Text.\nSPDX-License-Identifier: {name}\nMore": name for name in licences.LICENCE_NAMES}
    near = ["We don't like the MIT License.", "MIT is a university.", "Licensed under the rules of our town.", "Apache 2 helicopters",
            "The GNU General Public License has a version 3.", "SPDX-License-Identifier: NONE", "uses the bus"]
    got = {r.doc_id: r.licences for r in licences.find_licences(docs_of(spark, [*rows, *near])).collect()}
    assert got == dict(enumerate([*([name] for name in rows.values()), *([] for _ in near)]))


def test_benchmark_passages(spark):
    rng = random.Random(8)
    letters = "abcdefghijklmnopqrstuvwxyz"
    items = [" ".join("".join(rng.choices(letters, k=5)) for _ in range(30)) for _ in range(4)]
    near = list(items[1])
    for at in (10, 60, 120):  # within one edit per 16 characters
        near[at] = "#" if near[at] == " " else "q"
    far = re.sub("[aeiou]", "z", items[2])
    rows = [f"Before. {items[0].upper()}! After", "x " + "".join(near) + " y", far, "nothing"]
    benchmark = spark.createDataFrame(list(enumerate(items)), "item_id long, text string")
    for block in (2_000_000, 300):
        got = decontamination.find_passages(docs_of(spark, rows), benchmark, block_bytes=block)
        assert sorted((r.doc_id, r.item_id) for r in got.collect()) == [(0, 0), (1, 1)]


def test_short_benchmark_items(spark):
    items = ["What is the capital of France?", "日本の首都はどこですか？", "Yes.", "Who wrote it first?"]
    rows = ["Q: what is the  capital of France - A: Paris", "問。日本の首都はどこですか？東京。", "Yes. So what is the capital of Francesco",
            "He asked who wrote it first", "He asked who wrote it firstly"]
    got = decontamination.find_passages(docs_of(spark, rows), spark.createDataFrame(list(enumerate(items)), "item_id long, text string"))
    assert sorted((r.doc_id, r.item_id, r.edits) for r in got.collect()) == [(0, 0, 0), (1, 1, 0), (3, 3, 0)]


def test_letters_of_no_language(spark):
    """Digits and numerals of any kind are no letters."""
    docs = docs_of(spark, ["10² ½", "Ⅷ", "a", "!?"])
    model = language.LanguageModel(["en"], np.zeros((language.SLOTS, 1), "float32"))
    assert [r.lang_pred for r in language.identify_languages(docs, model).collect()] == ["und", "und", "en", "und"]


def plain_targets(sizes, weights, most):
    """Share by weight; cap, and share the excess again until none is above."""
    target, open_ = {}, set(sizes)
    left = sum(sizes.values())
    while open_:
        total = sum(weights[s] for s in open_)
        over = {s for s in open_ if left * weights[s] / total > most * sizes[s] + 1e-9}
        if not over:
            return target | {s: left * weights[s] / total for s in open_}
        for s in over:
            target[s] = most * sizes[s]
        left -= sum(target[s] for s in over)
        open_ -= over
    return target


@pytest.mark.parametrize("seed", [1, 2])
def test_mixing(spark, seed):
    rng = random.Random(seed)
    names = [*"abcdefg", None]
    amount = {s: rng.choice([2, 20, 200]) for s in names}
    rows = [(i, " ".join(words(rng, rng.randint(1, 30))), s) for i, s in
            enumerate(s for s in names for _ in range(amount[s]))]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    got = {r.doc_id: r for r in mixing.mix_sources(docs, slots=8).collect()}
    sizes, taken = Counter(), defaultdict(int)
    for i, text, source in rows:
        sizes[source] += len(text.split())
        taken[source] += got[i].taken
        assert got[i].taken % got[i].size == 0 and got[i].taken <= 3 * got[i].size
    want = plain_targets(sizes, {s: i % 3 + 1 for i, s in enumerate(names)}, 3)
    for i, _, source in rows:
        assert got[i].target == pytest.approx(want[source]) and got[i].source_size == sizes[source]
    for source in names:
        assert abs(taken[source] - want[source]) <= 15
    again = {r.doc_id: r.taken for r in mixing.mix_sources(docs.repartition(7), slots=8).collect()}
    assert again == {i: r.taken for i, r in got.items()}


def test_row_keys_tell_rows_apart(spark):
    docs = spark.createDataFrame([(None, "a"), (None, "b"), (1, "a"), (1, None)], "doc_id long, text string")
    assert docs.select(texts.row_key().alias("key")).distinct().count() == 4
    assert docs.select(F.col("doc_id")).count() == 4
