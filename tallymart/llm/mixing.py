"""Mixing sources to target weights by Pareto order sampling.

A source's share of the mix, over its size, is the number of times each of its
documents is expected in it.  The whole part of that number is taken for certain.
For the fraction, every document has odds of its own: those of the fraction, times the square root
of its length over the source's average, so that whole long texts are likelier than scraps.  It gets a
random number u and the rank [u / (1 - u)] / odds; the documents of lowest rank are taken until
the words still missing are reached.

No source is ever sorted as a whole.  Ranks are counted into bins, running sums over
the bins find the one bin in which a source's quota ends, and only that bin is sorted.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tallymart.llm.common import as_given, keyed, read_table, stored, text_of, words_of
from tallymart.operators.numbering import sequence_numbers

#: Bins of ranks per source.
BINS = 1 << 14
#: A source is repeated at most this often.
MOST_COPIES = 3


def measure_sources(sizes: DataFrame) -> DataFrame:
    """``source``, ``source_size``, ``usual_size`` and ``weight``: 1, 2, 3, repeating in code-point order, null last."""
    sources = sizes.groupBy("source").agg(F.sum("size").alias("source_size"), F.avg("size").alias("usual_size"))
    order = [F.col("source").isNull(), F.col("source")]
    return sequence_numbers(sources, order, "place").select(
        "source", "source_size", "usual_size", ((F.col("place") - 1) % 3 + 1).cast("double").alias("weight"))


def set_targets(sources: DataFrame, total: float | None = None) -> DataFrame:
    """``sources`` with ``target``: shares of ``total`` (by default all words) by weight.

    A share stops at ``MOST_COPIES`` times the source's size.  The excess goes to the
    other sources by weight until none is above its limit.  Each step needs one row of
    sums, whatever the number of sources.
    """
    limit = F.col("source_size") * float(MOST_COPIES)
    if total is None:
        total = float(sources.agg(F.sum("source_size")).first()[0] or 0)
    level, before = 0.0, -1.0
    while level > before:
        full = limit <= F.col("weight") * level
        row = sources.agg(
            F.sum(F.when(full, limit).otherwise(0.0)).alias("full"), F.sum(F.when(full, 0.0).otherwise(F.col("weight"))).alias("open")
        ).first()
        before, level = level, (total - row["full"]) / row["open"] if row["open"] else level
    return sources.withColumn("target", F.least(limit, F.col("weight") * level))


def _uniform(seed: int, *columns: str) -> Column:
    """A number above 0 and below 1 that depends on the columns alone."""
    bits = F.shiftrightunsigned(F.xxhash64(F.lit(seed), *columns), 12)
    return (bits.cast("double") + 0.5) / float(1 << 52)


def take(docs: DataFrame, sources: DataFrame, seed: int = 7) -> DataFrame:
    """``docs`` with ``copies``: how often the mix holds each row.

    ``docs`` has ``source``, ``size``, ``doc_id`` and ``fingerprint`` (of the text, which tells
    apart rows that repeat an id).  Each source's words come within one document's
    size of its target.  The same rows and seed give the same mix.
    """
    expected = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(0.0)
    rated = docs.join(
        sources.select(F.col("source").alias("_source"), "source_size", "usual_size", "target", expected.alias("expected")),
        F.col("source").eqNullSafe(F.col("_source")),
    )
    certain = F.floor("expected")
    chance = F.col("expected") - certain
    u = _uniform(seed, "doc_id", "fingerprint")
    # A text without words counts as one word, so that it has odds at all.
    odds = chance / (1 - chance) * F.sqrt(F.greatest("size", F.lit(1)) / F.greatest("usual_size", F.lit(1.0)))
    rank = (u / (1 - u)) / odds
    ranked = rated.withColumn("certain", certain).withColumn("rank", F.when(chance > 0, rank)).withColumn(
        "bin", F.floor(F.col("rank") / (1 + F.col("rank")) * BINS))

    bins = ranked.where("rank is not null").groupBy("_source", "bin").agg(
        F.sum("size").alias("words"), F.first("target").alias("target"), F.first("source_size").alias("source_size"),
        F.first("certain").alias("certain"))
    upto = Window.partitionBy("_source").orderBy("bin")
    ends = bins.withColumn("after", F.sum("words").over(upto)).withColumn(
        "missing", F.col("target") - F.col("certain") * F.col("source_size"))
    ends = stored(ends.where("after >= missing and after - words < missing").select(
        F.col("_source").alias("_end_source"), F.col("bin").alias("end_bin"), (F.col("missing") - F.col("after") + F.col("words")).alias("room")), "mix-ends")

    placed = ranked.join(ends, F.col("source").eqNullSafe(F.col("_end_source")), "left")
    in_end = F.coalesce(F.col("bin") == F.col("end_bin"), F.lit(False))
    before_end = F.col("rank").isNotNull() & F.coalesce(F.col("bin") < F.col("end_bin"), F.lit(True))
    in_order = Window.partitionBy("source").orderBy("rank", "doc_id", "fingerprint").rowsBetween(Window.unboundedPreceding, 0)
    names = [*docs.columns, "source_size", "target"]
    # In the last bin, a document is taken if its middle word still fits.
    middle = F.sum("size").over(in_order) - F.col("size") / 2
    last = placed.where(in_end).select(*names, (F.col("certain") + (middle <= F.col("room")).cast("int")).cast("int").alias("copies"))
    rest = placed.where(~in_end).select(*names, (F.col("certain") + before_end.cast("int")).cast("int").alias("copies"))
    return rest.unionByName(last)


def size_of(text: Column) -> Column:
    """Words of a text, null as 0."""
    return F.size(words_of(text)).cast("long")


def mix(docs: DataFrame, seed: int = 7) -> DataFrame:
    """How often each row of ``docs`` (``doc_id``, ``source``, ``text``, more) is in the mix.

    Returns ``doc_id``, ``source``, ``size``, ``source_size``, ``target`` and ``copies``, with
    ``row_key`` if ``docs`` has it.  Documents without words are never taken unless
    their source is repeated whole.  An empty table gives an empty result.
    """
    keys = [c for c in ("row_key",) if c in docs.columns]
    sizes = stored(docs.select(*keys, "doc_id", "source", size_of(text_of()).alias("size"), F.xxhash64("text").alias("fingerprint")), "sizes")
    sources = stored(set_targets(stored(measure_sources(sizes), "sources")), "targets")
    return take(sizes, sources, seed).drop("fingerprint")


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """What the mix takes of every document."""
    return mix(read_table(spark, folder, "documents").select("doc_id", "source", "text")).select(
        "doc_id", "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken"), "source", "copies")


def mixed(docs: DataFrame, seed: int = 7) -> DataFrame:
    """The mix itself: rows of ``docs``, each as often as it was taken."""
    rows = keyed(docs, "documents")
    taken = mix(rows.select("row_key", "doc_id", "source", "text"), seed).where("copies > 0").select("row_key", "copies")
    names = [F.col(f"`{c}`") for c in rows.columns if c != "row_key"]
    nested = rows.select("row_key", F.struct(*names).alias("_doc"))
    repeated = nested.join(taken, "row_key").select("_doc", F.explode(F.sequence(F.lit(1), "copies")).alias("_copy"))
    return as_given(repeated.select("_doc.*"), docs)
