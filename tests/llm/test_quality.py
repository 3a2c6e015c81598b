from __future__ import annotations

import re

from pyspark.sql import functions as F

from tallymart.llm import quality

WORD = re.compile(r"[^\x20\x09-\x0D]+")

#: Invented texts: repeats, symbols, odd blanks, empty and long ones.
TEXTS = [
    None, "", " \n\t ", "one two three", "a b c d e a b c d e", "x " * 40, "a b c d e f " * 3000,
    "\n".join(["same line here"] * 6), "# $ % & | * < > plain words follow these eight odd symbols here now",
    "a b c\u0085d   é\U0001F600 end", "the quick brown fox jumps over the lazy dog and runs far away",
]


def brute(text):
    text = text or ""
    words = WORD.findall(text)
    windows = [tuple(words[i:i + 5]) for i in range(len(words) - 4)]
    count = {}
    for w in windows:
        count[w] = count.get(w, 0) + 1
    inside = {i + k for i, w in enumerate(windows) if count[w] > 1 for k in range(5)}
    lines = [x for x in text.split("\n") if WORD.search(x)]
    return (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(inside))


def test_measurements_match_brute_force(spark, data_root):
    made = spark.createDataFrame([(i, t) for i, t in enumerate(TEXTS)], "doc_id long, text string")
    given = spark.read.parquet(f"{data_root}/sf0.001/documents.parquet").select("doc_id", "text")
    for docs in (made, given):
        texts = dict(docs.collect())
        got = quality.measure(docs.withColumn("row_key", F.monotonically_increasing_id()), "doc_id").select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
        assert {r[0]: tuple(r[1:]) for r in got.collect()} == {i: brute(t) for i, t in texts.items()}


def test_policies_and_ablation_read_only_bits(spark):
    ledger = spark.createDataFrame([(0b000001,), (0b000001,), (0b000011,), (0b000100,), (0,)], "fail_bits long")
    assert ledger.where(quality.passes("base")).count() == 2
    assert ledger.where(quality.passes("v1")).count() == 1
    rows = {r["rule"]: (r["failed"], r["failed_only_this"]) for r in quality.ablate(ledger, "base").collect()}
    assert rows == {"few_words": (3, 2), "repeated_words": (1, 0)}


def test_filter_keeps_columns_with_clashing_names(spark):
    good = "the quick brown fox jumps over the lazy dog and runs far away"
    docs = spark.createDataFrame([(1, good, 7), (2, "x " * 40, 8), (None, good, None)], "doc_id long, text string, n_words int")
    assert sorted(quality.keep_good(docs).collect(), key=str) == sorted([(1, good, 7), (None, good, None)], key=str)
    assert quality.keep_good(docs.limit(0)).count() == 0
