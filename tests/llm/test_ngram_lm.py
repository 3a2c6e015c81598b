from __future__ import annotations

import math
import random
import zlib
from collections import Counter

import numpy as np
import pytest

from tallymart.llm import ngram_lm


def tokens(text):
    return [*(text or "").encode().lower().split(), b""]


def test_counts_and_base_match_brute_force(spark, data_root):
    folder = f"{data_root}/sf0.01"
    got = ngram_lm.text_scores(spark, folder).collect()
    docs = dict(spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text").collect())
    held = {i: zlib.crc32(str(i).encode()) % 7 == 2 for i in docs}
    counts = Counter(t for i, text in docs.items() if not held[i] for t in tokens(text))
    total, types = sum(counts.values()), len(counts)
    assert len(got) == len(docs)
    for r in got:
        t = tokens(docs[r["doc_id"]])
        assert (r["held_out"], r["n_tokens"], r["n_known"], r["train_tokens"]) == (held[r["doc_id"]], len(t), sum(x in counts for x in t), total)
        assert r["base_score"] == pytest.approx(sum(math.log10((counts[x] + 1) / (total + types + 1)) for x in t))
    assert sum(r["score"] for r in got if r["held_out"]) > sum(r["base_score"] for r in got if r["held_out"])


def test_known_and_unknown_words_have_finite_scores(spark):
    texts = ["a b a c a b", "b a b", "c c a"]
    words = ["a", "b", "c", "unknown"]
    rows = [(k, t, True) for k, t in enumerate(texts)] + [(100 + k, f"a {w}", False) for k, w in enumerate(words)] + [(200, "a", False)]
    got = {r["doc_id"]: r["score"] for r in ngram_lm.score(spark.createDataFrame(rows, "doc_id long, text string, train boolean").coalesce(1)).collect()}
    assert all(math.isfinite(x) and x < 0 for x in got.values())


def test_weights_come_from_all_blocks(spark, monkeypatch):
    """A table ordered by language scores the same, however it is cut into blocks."""
    rows = [(k, "a b " * 40 if k < 60 else " ".join(f"w{k * j % 23}" for j in range(80)), k % 7 != 2) for k in range(120)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, train boolean").coalesce(1)
    whole = {r["doc_id"]: r["score"] for r in ngram_lm.score(docs).collect()}
    monkeypatch.setattr(ngram_lm, "BLOCK_BYTES", 2500)
    assert {r["doc_id"]: r["score"] for r in ngram_lm.score(docs).collect()} == pytest.approx(whole)


def test_odd_rows(spark):
    rows = [(None, None, True), (1, "", False), (2, "w " * 9000, True), (2, "w " * 9000, True)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, train boolean")
    assert sorted(r["n_tokens"] for r in ngram_lm.score(docs).collect()) == [1, 1, 9001, 9001]
    assert ngram_lm.score(docs.limit(0)).collect() == []
    assert len(ngram_lm.score(docs.where("not train")).collect()) == 1


def test_score_is_the_mixture_of_shares(spark, monkeypatch):
    """Every text's score from plain counts, with weights that the test sets."""
    weights = np.tile([0.2, 0.3, 0.5], (ngram_lm.CLASSES, 1))
    monkeypatch.setattr(ngram_lm, "fit_weights", lambda *_: weights)
    monkeypatch.setattr(ngram_lm, "BLOCK_BYTES", 400)
    rng = random.Random(11)
    rows = [(k, " ".join(rng.choices("aAbcdefgh", k=rng.randint(0, 30))), k % 4 != 1) for k in range(150)] + [(150, None, True), (151, "a unseen b", False)]
    words, pairs, before = Counter(), Counter(), lambda t: [b"", *t[:-1]]
    for _, text, train in rows:
        if train:
            words.update(tokens(text))
            pairs.update(zip(before(tokens(text)), tokens(text)))
    total, types = sum(words.values()), len(words)
    share = lambda a, b: 0.2 / (types + 1) + 0.3 * words[b] / total + 0.5 * pairs[a, b] / max(words[a], 1)
    expected = {k: sum(math.log10(share(a, b)) for a, b in zip(before(tokens(t)), tokens(t))) for k, t, _ in rows}
    docs = spark.createDataFrame(rows, "doc_id long, text string, train boolean").coalesce(1)
    assert {r["doc_id"]: r["score"] for r in ngram_lm.score(docs).collect()} == pytest.approx(expected)
