from __future__ import annotations

import random
import re
from collections import Counter

from tallymart.llm import phrases


def expected(rows):
    """The report by counting every phrase in a dictionary."""
    count, total = Counter(), Counter()
    for lang, text in rows:
        lang = lang or "und"
        lower = re.sub("[A-Z]", lambda c: c[0].lower(), text or "")
        for piece in re.split("[.,;:!?\n-\r]", lower):
            words = re.findall("[^ \t]+", piece)
            total[lang] += len(words)
            count.update((lang, *words[i:i + k]) for k in (1, 2, 3) for i in range(len(words) - k + 1))
    found = {p: a for p, a in count.items() if len(p) > 2 and a >= 10}
    report = []
    for (lang, *words), a in found.items():
        cuts = [(1_000_000 * a * a // (l * r), k, l, r) for k in range(1, len(words)) for l, r in [(count[lang, *words[:k]], count[lang, *words[k:]])]]
        longer = [b for (other, *w), b in found.items() if other == lang and len(w) > len(words) and words in (w[:-1], w[1:])]
        if not any(100 * b >= 50 * a for b in longer):
            score, _, l, r = min(cuts)
            report.append((lang, " ".join(words), a, l, r, total[lang], score))
    report.sort(key=lambda r: (r[0], -r[6], -r[2], r[1].encode()))
    ranks = Counter()
    return [(r[0], ranks.update([r[0]]) or ranks[r[0]], *r[1:]) for r in report]


def documents(rng):
    words = ["a", "be", "Cé", "dog", "eel", "fog", "goat", "ÀB", "x-y", "…"]
    for k in range(300):
        picked = []
        while len(picked) < 50:
            picked += rng.choice([["new", "york", "city"], ["Go", "on"], ["a", "a", "a"], [rng.choice(words)], [rng.choice(words)], [rng.choice(words)]])
        yield rng.choice(["en", "de", None]), "".join(w + rng.choice([" ", " ", " ", "  ", "\t", ". ", "\n", ",", "\x0b"]) for w in picked)


def test_against_counting(spark, monkeypatch):
    rows = [*documents(random.Random(9)), ("fr", None), ("fr", ""), (None, " .\n"), ("fr", "only once here")]
    docs = spark.createDataFrame([(lang, text, 1) for lang, text in rows], "lang string, text string, n int").repartition(3)
    got = sorted(map(tuple, phrases.collocations(docs).collect()))
    assert got == expected(rows)
    assert any(" " in r[2] and r[2].count(" ") == 2 for r in got)


def test_longer_phrases_and_small_shards(monkeypatch):
    """Every phrase of up to five words, from many small shards."""
    import pyarrow as pa
    monkeypatch.setattr(phrases, "SHARD", 700)
    rows = [(lang or "und", text) for lang, text in documents(random.Random(10))]
    batch = pa.RecordBatch.from_pylist([{"lang": lang, "text": text} for lang, text in rows])

    class All:
        may_hold = staticmethod(lambda names: names == names)

    got = Counter()
    for part in phrases._count_phrases(iter([batch]), All, 5):
        for r in part.to_pylist():
            got[r["lang"], r["phrase"]] += r["n"]
    count = Counter()
    for lang, text in rows:
        for piece in re.split("[.,;:!?\n-\r]", text):
            words = re.findall("[^ \t]+", piece.encode().lower().decode())
            count.update((lang, " ".join(words[i:i + k])) for k in range(1, 6) for i in range(len(words) - k + 1))
    assert got == count


def test_large_counts_are_exact(spark):
    rows = [("en", "p", 1, 3 * 10**12), ("en", "q", 1, 2 * 10**12 + 7), ("en", "p q", 2, 10**12 + 1)]
    row = phrases.score_phrases(spark.createDataFrame(rows, "lang string, phrase string, length int, n long")).first()
    assert row["score"] == 10**6 * (10**12 + 1) ** 2 // (3 * 10**12 * (2 * 10**12 + 7))


def test_empty_table(spark):
    assert phrases.collocations(spark.createDataFrame([], "lang string, text string")).collect() == []
