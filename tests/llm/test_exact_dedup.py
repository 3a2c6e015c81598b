from __future__ import annotations

import hashlib
from collections import defaultdict

from tallymart.llm import exact_dedup
from tallymart.llm.common import keyed


def lower(text):
    return (text or "").encode().lower().decode()


def test_copies_match_brute_force(spark):
    texts = ["Same", "same", "SAME", None, "", "É", "é", "long " * 9000, "Long " * 9000]
    rows = [(i, t) for i, t in enumerate(texts)] * 2 + [(None, "same"), (None, "alone")]
    docs = keyed(spark.createDataFrame(rows, "doc_id long, text string").repartition(11), "case")
    groups = defaultdict(list)
    for i, t in rows:
        groups[lower(t)].append(i)
    want = sorted(
        (str(i), str(max((x for x in groups[lower(t)] if x is not None), default=None)), len(groups[lower(t)]),
         hashlib.sha256(lower(t).encode()).hexdigest()) for i, t in rows
    )
    got = exact_dedup.find_copies(docs, fan_in=2).collect()
    assert sorted((str(r["doc_id"]), str(r["keep_id"]), r["group_size"], r["text_sha256"]) for r in got) == want
    kept = [r for r in got if r["kept"]]
    assert len(kept) == len(groups) and all(r["doc_id"] == r["keep_id"] for r in kept)


def test_filter_keeps_one_row_of_each_text(spark):
    docs = spark.createDataFrame([(1, "a", "x"), (1, "a", "x"), (2, "A", None), (3, None, "y")], "doc_id long, text string, digest string")
    assert sorted(exact_dedup.drop_copies(docs).collect(), key=str) == [(2, "A", None), (3, None, "y")]
    assert exact_dedup.drop_copies(docs.limit(0)).collect() == []


def test_a_column_named_like_the_key_survives(spark):
    docs = spark.createDataFrame([(1, "a", 7), (2, "A", 8)], "doc_id long, text string, row_key int")
    assert exact_dedup.drop_copies(docs).collect() == [(2, "A", 8)]
