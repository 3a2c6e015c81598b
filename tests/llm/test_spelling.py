from __future__ import annotations

import random
from collections import Counter

import pytest

from tallymart.llm import spelling


def one_edit(a, b):
    """Whether two words differ by exactly one inserted, deleted or replaced letter."""
    if len(a) > len(b):
        a, b = b, a
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    return len(b) == len(a) + 1 and any(b[:i] + b[i + 1:] == a for i in range(len(b)))


def expected(counts):
    words = {w: n for w, n in counts.items() if len(w) >= 6 and n >= 5}
    near = {w: [v for v in words if one_edit(w, v)] for w in words}
    form = {}
    for w, others in near.items():
        best = min(others, key=lambda v: (-words[v], v), default=None)
        form[w] = best if best and words[best] >= 5 * words[w] else None
    def root(w):
        return root(form[w]) if form[w] else w
    return {(w, form[w], root(w), n, len(near[w]), words.get(form[w])) for w, n in words.items()}


def test_against_all_pairs(spark):
    rng = random.Random(4)
    counts = Counter()
    for _ in range(60):
        word = "".join(rng.choice("abeß" if rng.random() < 0.5 else "notr") for _ in range(rng.randint(6, 9)))
        n = 5 ** rng.randint(2, 4)
        while n >= 3 and len(word) > 4:  # each slip is several times rarer than the word that it comes from
            counts[word] += n
            at, letter, n = rng.randrange(len(word)), rng.choice("aeé"), n // rng.choice((2, 5, 6))
            word = rng.choice((word[:at] + word[at + 1:], word[:at] + letter + word[at:], word[:at] + letter + word[at + 1:]))
    words = [w if k % 2 else w.replace("a", "A") for w, n in counts.items() for k in range(n)]
    rng.shuffle(words)
    texts = [rng.choice((" ", "-", "2", "\n")).join(words[k:k + 40]) for k in range(0, len(words), 40)]
    docs = spark.createDataFrame([(t, "x") for t in [*texts, None, "", "?!"]], "text string, word string")
    got = {tuple(r) for r in spelling.group_variants(docs).collect()}
    assert got == expected(counts)
    assert any(form and root != form for _, form, root, *_ in got)


@pytest.mark.parametrize("alphabet", (2, 5))
def test_neighbourhoods_hold_every_edit(alphabet):
    rng = random.Random(5)
    words = ["".join(rng.choice("abcdefgh") for _ in range(7)) for _ in range(20)]
    found, word = spelling.neighbour_names(words, alphabet)
    for k, w in enumerate(words):
        edits = {w, *(w[:i] + w[i + 1:] for i in range(7)), *(w[:i] + c + w[i + j:] for i in range(8) for j in (0, 1) for c in "abcdefgh")}
        edits = {e for e in edits if len(e) in (6, 7, 8)}
        assert {int(spelling.names([e], alphabet)[0]) for e in edits} == set(found[word == k].tolist())


def test_long_runs_and_empty_tables(spark):
    long = "ab" * 20_000
    docs = spark.createDataFrame([(long,)] * 30 + [(long[1:],)] * 5, "text string")
    assert {(len(r["word"]), r["n"], r["n_near"], len(r["root"])) for r in spelling.group_variants(docs).collect()} == {(40_000, 30, 1, 40_000), (39_999, 5, 1, 40_000)}
    assert spelling.group_variants(docs.limit(0)).collect() == []


def test_neighbourhoods_are_never_broadcast(spark):
    words = spark.createDataFrame([("letter", 9), ("lettre", 5), ("leter", 5)], "word string, n long")
    plan = spelling.near_words(words)._jdf.queryExecution().executedPlan().toString()
    assert "SortMergeJoin" in plan and "Broadcast" not in plan
