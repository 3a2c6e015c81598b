"""From raw documents to token ids in five stages.

``STAGES`` lists the stages in order.  Each takes (spark, docs, folder) and returns the
documents that it keeps, with the columns of ``documents``; the last one adds piece ids.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tallymart.llm.common import read_table, stored
from tallymart.llm.exact_dedup import drop_copies
from tallymart.llm.mixing import mixed
from tallymart.llm.near_dedup import drop_near_copies
from tallymart.llm.quality import keep_good
from tallymart.llm.sentence_pieces import default_model, encode


def quality(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that pass the quality rules."""
    return keep_good(docs)


def exact_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each text."""
    return drop_copies(docs)


def near_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each class of near-duplicates."""
    return drop_near_copies(docs)


def mix(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents as often as the mix of sources takes them."""
    return mixed(docs)


def pieces(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Piece ids in place of the text."""
    return encode(docs, default_model())


STAGES = [("quality", quality), ("exact_copies", exact_copies), ("near_copies", near_copies), ("mix", mix), ("pieces", pieces)]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to ``documents``, each to the stored result of the one before."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES[:-1]:
        docs = stored(stage(spark, docs, sf_dir), f"stage-{name}")
    return STAGES[-1][1](spark, docs, sf_dir)
