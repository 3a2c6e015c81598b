from __future__ import annotations

import random

import numpy as np

from tallymart.llm import near_dedup
from tallymart.llm.common import keyed


def jaccard(a, b):
    """Weighted similarity of the shingles of two texts."""
    count = lambda t: {c: 1 for c in near_dedup.shingle_cells(t.encode()).tolist()}
    x, y = count(a), count(b)
    return len(x.keys() & y.keys()) / len(x.keys() | y.keys())


def changed(words, every, rng):
    return " ".join(rng.choice("pqrs") * 5 if i % every == every - 1 else w for i, w in enumerate(words))


def test_signatures_estimate_similarity():
    rng = random.Random(1)
    for n, every in ((9, 9), (60, 30), (800, 40), (5000, 20)):
        words = [str(rng.random()) for _ in range(n)]
        a, b = " ".join(words), changed(words, every, rng)
        alike = np.mean(near_dedup.signature(near_dedup.shingle_cells(a.encode())) == near_dedup.signature(near_dedup.shingle_cells(b.encode())))
        assert abs(alike - jaccard(a, b)) < 0.08


def test_classes(spark):
    rng = random.Random(2)
    word = lambda: "".join(rng.choice("abcdefghij") for _ in range(6))
    families = [[word() for _ in range(300)] for _ in range(5)]
    rows = [(f * 100 + k, changed(words, 120, rng) if k else " ".join(words)) for f, words in enumerate(families) for k in range(30)]
    rows += [(1000 + k, " ".join([*families[0][:150], *(word() for _ in range(150))])) for k in range(5)]
    rows += [(2000, None), (2001, ""), (2002, "two words"), (2003, "two words"), (2003, "two words"), (None, "alone here")]
    docs = keyed(spark.createDataFrame(rows, "doc_id long, text string").repartition(5), "case")
    got = near_dedup.classify(docs).collect()
    assert len(got) == len(rows)
    for f in range(5):
        assert {(r["class_id"], r["class_size"]) for r in got if r["doc_id"] in range(f * 100, f * 100 + 30)}.__len__() == 1
    assert {r["class_size"] for r in got if r["doc_id"] is None or 1000 <= r["doc_id"] < 2002} == {1}
    assert [r["class_size"] for r in got if r["doc_id"] in (2002, 2003)] == [3, 3, 3]
    assert sum(r["kept"] for r in got) == 5 + 5 + 2 + 1 + 1


def test_pairs_among_many_unlike_texts(spark):
    """Texts with a long common opening fill the same bands, but only a few pairs are alike enough."""
    rng = random.Random(3)
    words = lambda n: [str(rng.random()) for _ in range(n)]
    opening, shared = words(304), [words(9) for _ in range(20)]
    texts = [" ".join([*opening, *(s := shared[k // 2] if k < 40 else []), *words(41 - len(s))]) for k in range(1000)]
    assert jaccard(texts[0], texts[1]) >= near_dedup.SIMILARITY > jaccard(texts[0], texts[2])
    docs = keyed(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"), "case")
    classes = {}
    for r in near_dedup.classify(docs).collect():
        classes.setdefault(r["class_id"], set()).add(r["doc_id"])
    assert sorted(map(sorted, classes.values())) == [[k, k + 1] for k in range(0, 40, 2)] + [[k] for k in range(40, 1000)]


def test_filter_keeps_columns(spark):
    docs = spark.createDataFrame([(1, "a b c d e f", "x"), (2, "A b c d e f", "y"), (3, None, None)], "doc_id long, text string, label string")
    kept = near_dedup.drop_near_copies(docs).collect()
    assert len(kept) == 2 and set(kept) <= set(docs.collect())
    assert near_dedup.drop_near_copies(docs.limit(0)).collect() == []
