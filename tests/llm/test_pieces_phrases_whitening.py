"""SentencePiece ids against the library, collocations and whitening against plain re-computations.

Texts and vectors here are made up for the tests.
"""

from __future__ import annotations

import hashlib
import random
import re
from collections import Counter
from functools import cache

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor

from brewledger.llm import phrases, piece_bpe, whitening

TEXTS = [None, "", " ", "two  words\n", "two  words\n", "<s> is text, 日本語 and 😀 too ▁", "=" * 100_000, "汉字" * 50_000, "word " * 30_000]


@pytest.fixture(scope="module")
def model():
    return piece_bpe.read_model()


@cache
def given_encoder():
    return piece_bpe.Encoder(piece_bpe.read_model())


@settings(max_examples=200, deadline=None)
@given(st.text(max_size=60) | st.text("ab ▁\n=é日.", max_size=200))
def test_agenda_merges_as_the_library_does(text):
    encoder = given_encoder()
    assert encoder(text) == encoder.library.encode(text)


def test_pieces_of_odd_and_long_texts(spark, model):
    library = SentencePieceProcessor(model_proto=model.file)
    docs = spark.createDataFrame([(i, t, 1) for i, t in enumerate(TEXTS)] + [(None, "no id", 1)], "doc_id bigint, text string, ids int")
    encoded = piece_bpe.encode(docs, model).cache()
    found = {r.doc_id: r for r in encoded.collect()}
    assert found.keys() == {None, *range(len(TEXTS))} and all(r.as_library for r in found.values())
    assert [found[i].ids for i in range(len(TEXTS))] == [library.encode(t or "") for t in TEXTS]
    texts = dict(piece_bpe.decode(encoded, model).collect())
    assert [texts[i] for i in range(len(TEXTS))] == [library.decode(library.encode(t or "")) for t in TEXTS]
    digests = {r.doc_id: r for r in piece_bpe.round_trip_digests(docs, model).collect()}
    for i, text in enumerate(TEXTS):
        ids = ",".join(map(str, found[i].ids))
        assert digests[i][1:] == (len(found[i].ids), hashlib.sha256(ids.encode()).hexdigest(),
                                  hashlib.sha256(texts[i].encode()).hexdigest(), True)
    assert piece_bpe.encode(docs.limit(0), model).count() == 0


def plain_collocations(rows, longest, least, contained, top):
    counts: dict[str, Counter] = {}
    lower = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    for lang, text in rows:
        of_lang = counts.setdefault("und" if lang is None else lang, Counter())
        for piece in re.split("[.,;:!?\n-\r]", (text or "").translate(lower)):
            words = re.findall("[^ \t]+", piece)
            for size in range(1, longest + 1):
                of_lang.update(tuple(words[i:i + size]) for i in range(len(words) - size + 1))
    out = []
    for lang, f in counts.items():
        n = sum(c for p, c in f.items() if len(p) == 1)
        found = {p: a for p, a in f.items() if len(p) > 1 and a >= least}
        held = {p[i:j] for p, a in found.items() for i in range(len(p)) for j in range(i + 2, len(p) + 1)
                if j - i < len(p) and 100 * a >= contained * f[p[i:j]]}
        rows_of_lang = []
        for p, a in found.items():
            if p not in held:
                score, k = min((1000000 * a * a // (f[p[:k]] * f[p[k:]]), k) for k in range(1, len(p)))
                rows_of_lang.append((-score, -a, " ".join(p).encode(), f[p[:k]], f[p[k:]]))
        out += [(lang, rank, p.decode(), -a, left, right, n, -score)
                for rank, (score, a, p, left, right) in enumerate(sorted(rows_of_lang)[:top], 1)]
    return sorted(out)


def test_a_block_looks_up_each_word_once():
    asked = []

    class Hashes(dict):
        def __getitem__(self, word):
            asked.append(word)
            return len(word)
    found = list(phrases._phrases("en", *phrases._numbered([b"so", b"so", b"it", b"\n"] * 50), 3, Hashes()))
    assert sorted(asked) == [b"\n", b"it", b"so"]
    assert [(length, len(starts)) for length, starts, _ in found] == [(2, 100), (3, 50)]


@pytest.mark.parametrize("longest, top", [(3, 2000), (4, 15)])
def test_collocations_equal_plain_counts(spark, monkeypatch, longest, top):
    monkeypatch.setattr(phrases, "BYTES", 300)
    draw = random.Random(5)
    words = ["the", "The", "sea", "É", "é", "is", "blue", "\x1fodd\xa0", "日本"]
    rows = [(i, draw.choice(["en", "de", None]), "".join(draw.choice(words) + draw.choice([" ", " ", "  \t", ", ", "\n"]) for _ in range(40)))
            for i in range(120)]
    rows += [(None, "en", None), (1, "xx", ""), (2, "en", rows[0][2]), (2, "en", rows[0][2]), (3, "en", "sea " * 2000)]
    docs = spark.createDataFrame([(*r, 1) for r in rows], "doc_id bigint, lang string, text string, phrase int")
    got = sorted(map(tuple, phrases.collocations(docs, longest=longest, top=top).collect()))
    assert len(got) > 20 and got == plain_collocations([r[1:] for r in rows], longest, 10, 50, top)


def test_a_full_filter_changes_no_count(spark, monkeypatch):
    docs = spark.createDataFrame([(i, "en", f"a b c{i % 3} d e{i}") for i in range(40)], "doc_id bigint, lang string, text string")
    want = sorted(phrases.phrase_counts(docs).where("words > 1").collect())
    monkeypatch.setattr(phrases, "_filter", lambda candidates: (16, np.full(1 << 13, 255, np.uint8)))
    assert want and sorted(phrases.phrase_counts(docs).where("words > 1").collect()) == want
    assert phrases.collocations(docs.limit(0)).count() == 0


def test_bidiagonal_matrix_has_all_singular_values():
    draw = np.random.default_rng(3)
    for spread in ([5, 3, 3, 3, 1], [4, 4, 0, 0, 0], [1, 1, 1, 1, 1]):
        left, right = (np.linalg.qr(draw.standard_normal((k, 5)))[0] for k in (50, 5))
        x = left * np.array(spread, float) @ right.T
        directions, b = whitening.bidiagonalise(lambda w: x.T @ (x @ w), 5, 5)
        assert np.allclose(directions.T @ directions, np.eye(5))
        assert np.allclose(np.linalg.svd(b)[1], spread, atol=1e-7)


def test_whitened_vectors_equal_an_eigendecomposition(spark):
    draw = np.random.default_rng(4)
    good = (draw.standard_normal((300, 6)) * [5, 4, 3, 2, 1, 0.5]).round(3).tolist()
    good += [good[0]] * 100
    bad = [None, [], [1.0] * 5, [None] + [1.0] * 5, [float("nan")] + [1.0] * 5, [float("-inf")] + [1.0] * 5]
    vectors = spark.createDataFrame([(i, v, 1) for i, v in enumerate(good + bad)], "vec_id bigint, embedding array<double>, x int")
    rows = whitening.whiten(vectors, 4).collect()
    assert Counter(r.vec_id for r in rows) == {i: 4 for i in range(len(good))}
    x = np.floor(np.array(good) * 256)
    once = np.unique(x, axis=0)
    variances, axes = np.linalg.eigh(np.cov(once.T, bias=True))
    white = (x - once.mean(0)) @ axes[:, :1:-1] / np.sqrt(variances[:1:-1])
    signs = {r.component: np.sign(r.whitened * white[0, r.component - 1]) for r in rows if r.vec_id == 0}
    for r in rows:
        assert r.n == len(once) and r.identity_error < 1e-9
        assert int(r.deviation) == int(((r.n * x[r.vec_id] - once.sum(0)) ** 2).sum())
        assert r.whitened * signs[r.component] == pytest.approx(white[r.vec_id, r.component - 1], abs=1e-8)
        assert r.explained == pytest.approx(variances[-r.component] / variances.sum())


def test_vectors_without_spread_have_no_components(spark):
    schema = "vec_id bigint, embedding array<double>"
    same = spark.createDataFrame([(1, [1.0, 2.0]), (2, [1.0, 2.0]), (None, [1.0, 2.0])], schema)
    assert whitening.whiten(same).count() == 0
    assert whitening.whiten(same.limit(0)).count() == 0
    line = spark.createDataFrame([(1, [1.0, 2.0]), (2, [3.0, 4.0]), (None, [1e30, 1.0])], schema)
    assert {r.component for r in whitening.whiten(line.where("vec_id > 0")).collect()} == {1}
    assert all(r.deviation is None or r.deviation > 0 for r in whitening.whiten(line).collect())
