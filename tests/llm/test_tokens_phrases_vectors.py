"""Token files, collocations and whitening against brute force, on rows made up for the tests."""

from __future__ import annotations

import os
import random
import re
from collections import Counter
from zlib import crc32

import numpy as np
import pytest
from tokenizers import Tokenizer

from podium.llm import collocations, token_files, whitening

SCHEMA = "doc_id int, text string, lang string, tokens string, part string, size string"


@pytest.fixture(scope="module")
def tokenizer_file():
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


@pytest.fixture(scope="module")
def texts():
    draw = random.Random(2)
    words = ["river", "the", "of", "été", "it's", "x" * 40, "12,5", " ", " a", "naïve…", "日本語", "<|endoftext|>", "\x1f"]
    gaps = [" ", " ", " ", "  ", "\n", "\t ", " \n\n", "\r\n", "  "]
    text = lambda n: "".join(draw.choice(gaps) + draw.choice(words) for _ in range(n)) + draw.choice(["", " ", "\n "])
    rows = [(i, text(draw.randint(0, 60))) for i in random.Random(3).sample(range(500), 120)]
    return rows + [(600, None), (601, ""), (602, "   "), (603, text(30_000)), (604, "a"), (None, "b c"), (None, None), rows[0], rows[0],
                   (rows[0][0], "another text")]


@pytest.mark.parametrize("file", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_token_files_hold_the_ids_of_whole_texts(spark, tmp_path, texts, file):
    path, definition = str(tmp_path / "tokens"), os.path.join(os.environ["TOKENIZER_DIR"], file)
    rows = [(i, t, "en", "x", "y", "z") for i, t in texts]
    token_files.write_tokens(spark.createDataFrame(rows, SCHEMA).repartition(5), path, definition)
    tokenizer = Tokenizer.from_file(definition)
    wanted = Counter((i, (*tokenizer.encode(t or "", add_special_tokens=False).ids, 2)) for i, t in texts)
    stored = sorted(token_files.read_tokens(spark, path).collect(), key=lambda r: r.start)
    assert Counter((r.doc_id, tuple(r.tokens)) for r in stored) == wanted
    ids = [r.doc_id for r in stored]
    assert ids == sorted(ids, key=lambda i: (i is not None, i))
    assert [r.start for r in stored] == np.cumsum([0, *(len(r.tokens) for r in stored)])[:-1].tolist()
    sums = {r.start: r.ids_crc32 for r in token_files.with_checksums(token_files.read_tokens(spark, path)).collect()}
    assert sums == {r.start: crc32(np.array(r.tokens, "<u4").tobytes()) for r in stored}

    some = token_files.read_documents(spark, path, [601, 604])
    assert "PushedFilters: [In(doc_id, [601,604])]" in some._jdf.queryExecution().toString()
    assert {r.doc_id: tuple(r.tokens) for r in some.collect()} == {i: t for i, t in wanted if i in (601, 604)}


def test_token_file_of_no_documents(spark, tmp_path, tokenizer_file):
    token_files.write_tokens(spark.createDataFrame([], SCHEMA), str(tmp_path / "none"), tokenizer_file)
    assert token_files.read_tokens(spark, str(tmp_path / "none")).count() == 0


def brute_phrases(rows, least, top):
    counts, words = Counter(), Counter()
    for lang, text in rows:
        lang = lang or "und"
        for piece in re.split("[.,;:!?\n\v\f\r]", re.sub("[A-Z]", lambda m: m[0].lower(), text or "")):
            found = re.findall("[^ \t]+", piece)
            words[lang] += len(found)
            counts.update((lang, tuple(found[i:i + k])) for i in range(len(found)) for k in range(1, 5) if i + k <= len(found))
    counts = {k: n for k, n in counts.items() if n >= least}
    within = Counter()
    for (lang, phrase), n in counts.items():
        for k in range(2, len(phrase)):
            for i in range(len(phrase) - k + 1):
                within[lang, phrase[i:i + k]] = max(within[lang, phrase[i:i + k]], n)
    best = {}
    for (lang, phrase), a in counts.items():
        if len(phrase) > 1 and 100 * within[lang, phrase] < 80 * a:
            score, k = min((2_000_000 * a // (counts[lang, phrase[:k]] + counts[lang, phrase[k:]]), k) for k in range(1, len(phrase)))
            best.setdefault(lang, []).append((-score, -a, " ".join(phrase).encode(), counts[lang, phrase[:k]], counts[lang, phrase[k:]]))
    return {(lang, i, p.decode(), -a, l, r, words[lang], -score)
            for lang, found in best.items() for i, (score, a, p, l, r) in enumerate(sorted(found)[:top], 1)}


@pytest.mark.parametrize("group_bytes", [200, collocations.GROUP_BYTES], ids=["words and pairs fill groups", "usual groups"])
def test_collocations_equal_brute_force(spark, monkeypatch, group_bytes):
    monkeypatch.setattr(collocations, "GROUP_BYTES", group_bytes)
    draw = random.Random(6)
    usual = ["The", "the", "of", "river", "Été", "new york", "new york city", "in spite of", "x", "a\tb", " "]
    text = lambda: "".join(draw.choice(usual) + draw.choice([" ", " ", " ", ", ", ".", "\r", "  "]) for _ in range(draw.randint(0, 40)))
    rows = [(draw.choice(["en", "en", "en", "fr", None, "und"]), text()) for _ in range(500)]
    rows += [("en", "the river the river the river bank")] * 300 + [(None, None), ("xx", ""), ("yy", "one two"), ("en", "of the " * 20_000)]
    table = spark.createDataFrame([(i, t, lang, "x", "y", "z") for i, (lang, t) in enumerate(rows)], SCHEMA)
    found = collocations.top_collocations(table.repartition(4), top=15)
    assert {tuple(r) for r in found.collect()} == brute_phrases(rows, 30, 15)
    assert collocations.top_collocations(table.limit(0)).count() == 0


def test_quicksort_counts_prefixes():
    words = np.random.default_rng(0).integers(0, 4, (4, 3000)).astype(np.int32)
    words[2:, ::7] = -1
    weights = np.arange(3000) % 3 + 1
    suffix, size, count = collocations.frequent_prefixes(words, weights, [1, 1, 60, 60])
    wanted = Counter()
    for column, weight in zip(words.T.tolist(), weights.tolist()):
        for k in range(1, 5):
            if column[k - 1] >= 0:
                wanted[tuple(column[:k])] += weight
    got = [(tuple(words[:k, s].tolist()), int(n)) for s, k, n in zip(suffix, size, count)]
    assert len(got) == len(dict(got)) and dict(got) == {p: n for p, n in wanted.items() if len(p) < 3 or n >= 60}


def test_whitening_equals_a_dense_one(spark):
    draw = np.random.default_rng(1)
    vectors = (draw.standard_normal((300, 12)) @ draw.standard_normal((12, 12)) * 0.1).astype(np.float32)
    rows = [(i, v.tolist(), "x", 1) for i, v in enumerate(vectors)]
    odd = [(900, None, "x", 1), (901, [None] * 12, "x", 1), (902, [float("nan")] * 12, "x", 1), (903, [float("inf")] * 12, "x", 1),
           (904, [], "x", 1), (905, [1.0], "x", 1)]
    table = spark.createDataFrame([*rows, *odd, rows[5], (None, *rows[6][1:])],
                                  "vec_id int, embedding array<float>, component string, whitened int").repartition(3)
    used = whitening.usable_vectors(table, "embedding")
    fit = whitening.fit_whitening(used, "embedding")
    found = whitening.whiten(used, "embedding", fit, "vec_id").collect()
    steps = np.floor(1024 * np.vstack([vectors, vectors[5:7]]).astype(float)).astype(np.int64) + 100_000
    assert fit.n == len(steps) and fit.sums == steps.sum(axis=0).tolist() and len(found) == 8 * fit.n
    values, axes = np.linalg.eigh(np.cov(steps.T, bias=True))
    wanted = (steps - steps.mean(axis=0)) @ axes[:, ::-1][:, :8] / np.sqrt(values[::-1][:8])
    exact = ((fit.n * steps - steps.sum(axis=0)) ** 2).sum(axis=1)
    for r in found:
        if r.vec_id is not None:
            assert abs(r.whitened) == pytest.approx(abs(wanted[r.vec_id, r.component - 1]), abs=1e-8)
            assert r.deviation == int(exact[r.vec_id])
            assert r.explained == pytest.approx(values[-r.component] / values.sum(), rel=1e-9)
    assert fit.identity_error < 1e-9


def test_whitening_of_few_large_or_equal_vectors(spark):
    rows = lambda *v: spark.createDataFrame(list(enumerate(v)), "id long, v array<double>")
    whitened = lambda table: [r.whitened for r in whitening.whiten(table, "v", whitening.fit_whitening(table, "v"), "id").collect()]
    assert whitened(rows([1.0, 2.0], [1.0, 2.0])) == [0.0] * 4
    large = whitened(rows([3e8, 0.0], [-3e8, 0.0]))
    assert sorted(map(abs, large)) == pytest.approx([0, 0, 1, 1])
    assert whitening.fit_whitening(rows(), "v") is None
