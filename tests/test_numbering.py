"""Distributed gap-free numbering agrees with a single sorted pass."""

from __future__ import annotations

from pyspark.sql import functions as F

from tallymart.operators.numbering import sequence_numbers


def test_matches_sorted_positions(spark):
    rows = [(f"k{i % 37:03d}", None if i % 5 == 0 else float(i % 7), i) for i in range(500)]
    df = spark.createDataFrame(rows, "a string, b double, c int")
    order = [F.col("a").asc_nulls_last(), F.col("b").asc_nulls_last(), F.col("c")]
    got = sequence_numbers(df, order, "n", partitions=7).collect()
    expected = sorted(rows, key=lambda r: (r[0], r[1] is None, r[1] or 0.0, r[2]))
    by_key = {(r["a"], r["b"], r["c"]): r["n"] for r in got}
    assert sorted(by_key.values()) == list(range(1, 501))
    assert [by_key[r] for r in expected] == list(range(1, 501))


def test_empty_input(spark):
    df = spark.createDataFrame([], "a string")
    assert sequence_numbers(df, [F.col("a")], "n").count() == 0


def test_max_of_earlier_matches_brute_force(spark):
    from tallymart.operators.prefix import max_of_earlier

    rows = [(i, (i * 37) % 11, f"v{(i * 53) % 101:03d}") for i in range(300)]
    df = spark.createDataFrame(rows, "id int, t long, v string")
    got = {r["id"]: r["m"] for r in max_of_earlier(df, "t", F.col("v"), "m", partitions=5).collect()}
    for i, t, _ in rows:
        earlier = [v for _, t2, v in rows if t2 < t]
        assert got[i] == (max(earlier) if earlier else None)
