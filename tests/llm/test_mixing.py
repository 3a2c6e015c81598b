from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from tallymart.llm import mixing


def test_excess_is_shared_until_no_source_is_above_its_limit(spark):
    sources = spark.createDataFrame([("a", 100, 1.0), ("b", 10, 2.0), ("c", 1, 3.0), (None, 0, 1.0)], "source string, source_size long, weight double")
    got = {r["source"]: r["target"] for r in mixing.set_targets(sources).collect()}
    assert got == {"a": 78.0, "b": 30.0, "c": 3.0, None: 0.0}


def test_mix_meets_targets(spark, data_root):
    folder = f"{data_root}/sf0.01"
    got = mixing.source_mix(spark, folder).cache()
    assert got.count() == spark.read.parquet(f"{folder}/documents.parquet").count()
    per = got.groupBy("source").agg(F.sum("taken").alias("taken"), F.max("target").alias("target"), F.max("size").alias("most"), F.sum("size").alias("size"), F.max("source_size").alias("source_size")).collect()
    assert all(abs(r["taken"] - r["target"]) <= r["most"] and r["size"] == r["source_size"] for r in per)
    assert sum(r["target"] for r in per) == pytest.approx(sum(r["size"] for r in per))
    assert got.where("taken > 3 * size or taken % greatest(size, 1) != 0").count() == 0
    again = mixing.source_mix(spark, folder)
    assert got.exceptAll(again).count() == 0


def test_odd_rows_and_columns(spark):
    docs = spark.createDataFrame(
        [(1, None, "a b", 5), (1, None, "a b", 5), (None, "s", None, 6), (2, "s", "w " * 9000, None), (3, "t", "", 1)],
        "doc_id long, source string, text string, copies int")
    assert mixing.mix(docs.drop("copies")).count() == 5
    rows = mixing.mixed(docs).collect()
    assert rows and set(rows) <= set(docs.collect()) and mixing.mixed(docs).columns == docs.columns
    assert mixing.mixed(docs.limit(0)).collect() == []


def test_longer_documents_are_likelier(spark):
    """A source of 4,000 texts, half of them nine times as long, of which about half the words are taken."""
    docs = spark.createDataFrame([(k, "a", "w " * (90 if k % 2 else 10)) for k in range(4000)] + [(-k, "b", "w " * 70) for k in range(1, 3001)], "doc_id long, source string, text string")
    got = mixing.mix(docs).where("source = 'a'").groupBy("size").agg(F.avg("copies").alias("share")).collect()
    share = {r["size"]: r["share"] for r in got}
    odds = {n: p / (1 - p) for n, p in share.items()}
    assert 0.1 < share[10] < share[90] < 0.9
    assert odds[90] / odds[10] == pytest.approx(3, rel=0.3)


def test_columns_keep_their_names(spark):
    docs = spark.createDataFrame([(1, "s", "a b", 5, 6)], "doc_id long, source string, text string, row_key int, row_key_ int")
    rows = mixing.mixed(docs)
    assert rows.columns == docs.columns and rows.first() == docs.first()
