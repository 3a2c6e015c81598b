from __future__ import annotations

import random

import numpy as np
from pyspark.sql import functions as F

from tallymart.llm import simhash


def by_hand(text):
    """Bits by counting, with Python's integers only."""
    import xxhash
    words = (text or "").encode().lower().split()
    shingles = [b" ".join(words[i:i + 3]) for i in range(max(1, len(words) - 2))] if words else []
    hashes = [xxhash.xxh64(s, seed=42).intdigest() for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def components(prints):
    """Smallest place reachable from each fingerprint, all pairs compared."""
    label = list(range(len(prints)))
    changed = True
    while changed:
        changed = False
        for a, x in enumerate(prints):
            for b, y in enumerate(prints[:a]):
                if (x ^ y).bit_count() <= 2 and label[a] != label[b]:
                    label[a] = label[b] = min(label[a], label[b])
                    changed = True
    return label


def test_hash_is_sparks(spark):
    row = spark.range(1).select(F.xxhash64(F.lit("one two thrée"))).first()[0]
    assert simhash.fingerprint("One  two\tthrée".encode()) == row % (1 << 64)


def test_tree_finds_all_within_the_radius():
    rng = random.Random(6)
    centres = [rng.getrandbits(64) for _ in range(20)]
    prints = np.array(sorted({c ^ sum(1 << b for b in rng.sample(range(64), rng.randint(0, 4))) for c in centres for _ in range(30)}), np.uint64)
    tree = simhash.Tree(prints)
    for radius in (0, 2, 5):
        found = {(int(prints[a]), int(b)) for some, near in tree.search(prints, radius) for a, b in zip(some, near)}
        assert found == {(int(a), int(b)) for a in prints for b in prints if int(a ^ b).bit_count() <= radius}


def test_documents_against_all_pairs(spark):
    rng = random.Random(7)
    word = lambda: "".join(rng.choice("abcdefghij") for _ in range(5))
    rows = []
    for _ in range(12):
        words = [word() for _ in range(400)]
        for _ in range(12):
            words[rng.randrange(400)] = word()  # a chain of copies, each changed a little more
            rows.append(" ".join(words))
    rows += [None, "", " \n", "One", "one", "one two", "x " * 30_000]
    rng.shuffle(rows)
    docs = spark.createDataFrame([(k, t, "y") for k, t in enumerate(rows)], "doc_id long, text string, print string").repartition(4)
    prints = [by_hand(t) for t in rows]
    expected = [(k, f"{p:016x}", c) for (k, p), c in zip(enumerate(prints), components(prints))]
    got = sorted(map(tuple, simhash.group_by_fingerprint(docs).collect()))
    assert got == expected
    assert len({c for _, _, c in expected}) < len(rows) - 50


def test_crowded_blocks(spark, monkeypatch):
    """Many fingerprints that agree in two blocks are split into parts, and none of their links is lost."""
    monkeypatch.setattr(simhash, "TREE", 50)
    rng = random.Random(8)
    prints = sorted({rng.getrandbits(9) << 50 | 5 for _ in range(250)})
    frame = spark.createDataFrame([(p,) for p in prints], "print long")
    known = {p: k for k, p in enumerate(prints)}
    label = np.arange(len(prints))
    for a, b in simhash.find_links(frame).collect():
        assert {a, b} <= known.keys()
        simhash._join(label, np.array([known[a]]), np.array([known[b]]))
    assert label.tolist() == components(prints)


def test_repeated_rows_and_empty_table(spark):
    docs = spark.createDataFrame([(3, "a b"), (3, "a b"), (None, "a b"), (None, "q r s t")], "doc_id long, text string")
    assert sorted((str(r["doc_id"]), str(r["component_id"])) for r in simhash.group_by_fingerprint(docs).collect()) == [("3", "3"), ("3", "3"), ("None", "3"), ("None", "None")]
    assert simhash.group_by_fingerprint(docs.limit(0)).collect() == []
