"""Exact duplicates by a tree merge of digest runs.

Every input partition starts as one run of digests.  In each round, groups of
``fan_in`` runs meet: Spark sorts their rows by digest and a streaming aggregate
folds equal digests into one row, which keeps the winning document and the number
of copies.  Copies collapse before each exchange, so a group that holds a third of
all rows leaves every task as a single row.  After the last round one run is left,
spread over all partitions by digest.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallymart.llm.common import as_given, keyed, read_table, stored, text_of

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def digests(docs: DataFrame) -> DataFrame:
    """``row_key``, ``doc_id``, ``digest``, ``n_bytes`` and starting ``run`` of each document.

    The digest is the SHA-256 of the text with A-Z lower-cased; null counts as empty.
    """
    text = F.translate(text_of(), UPPER, LOWER)
    return docs.select(
        "row_key", "doc_id", F.unhex(F.sha2(text, 256)).alias("digest"),
        F.octet_length(text).alias("n_bytes"), F.spark_partition_id().alias("run"),
    )


def merge_runs(runs: DataFrame, n_runs: int, fan_in: int = 8) -> DataFrame:
    """One row per distinct text: ``digest``, ``n_bytes``, ``best`` and ``group_size``.

    Equal digests count as copies only if the lengths agree too.  ``best`` is the
    row with the largest ``doc_id`` (nulls lose; rows that repeat an id tie by key).
    """
    merged = runs.select(
        "digest", "n_bytes", "run", F.struct("doc_id", "row_key").alias("best"), F.lit(1).cast("long").alias("group_size")
    )
    while True:
        n_runs = -(-n_runs // fan_in)
        merged = (
            merged.withColumn("run", F.floor(F.col("run") / fan_in))
            .groupBy("run", "digest", "n_bytes")
            .agg(F.max("best").alias("best"), F.sum("group_size").alias("group_size"))
        )
        if n_runs <= 1:
            return merged.drop("run")


def find_copies(docs: DataFrame, fan_in: int = 8) -> DataFrame:
    """Which of equal texts stays, for every row of ``docs`` (``row_key``, ``doc_id``, ``text``).

    Returns ``row_key``, ``doc_id``, ``keep_id``, ``group_size``, ``kept`` and
    ``text_sha256``.  Exactly one row of each group is kept, also among repeated
    rows.  An empty table gives an empty result.
    """
    rows = stored(digests(docs), "digests")
    n_runs = (rows.agg(F.max("run")).first()[0] or 0) + 1
    merged = merge_runs(rows, n_runs, fan_in)
    return rows.join(merged, ["digest", "n_bytes"]).select(
        "row_key", "doc_id", F.col("best.doc_id").alias("keep_id"), "group_size",
        (F.col("row_key") == F.col("best.row_key")).alias("kept"), F.lower(F.hex("digest")).alias("text_sha256"),
    )


def exact_copies(spark: SparkSession, folder: str) -> DataFrame:
    """Each document with the copy of its text that stays."""
    docs = read_table(spark, folder, "documents").withColumn("row_key", F.monotonically_increasing_id())
    return find_copies(docs).drop("row_key")


def drop_copies(docs: DataFrame) -> DataFrame:
    """``docs`` with one row of each group of equal texts."""
    rows = keyed(docs, "documents")
    kept = find_copies(rows).where("kept").select("row_key")
    return as_given(rows.join(kept, "row_key", "left_semi"), docs)
