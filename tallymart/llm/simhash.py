"""Near-duplicate documents by SimHash fingerprints and BK-trees.

A fingerprint has 64 bits, each the majority of that bit over the hashes of a text's shingles.
Documents whose fingerprints differ in few bits are linked, and links make components.

Fingerprints are dealt to shards so that all links lie within one: they are cut into one block
more than bits may differ, so two linked ones agree in some block, and a shard has all
fingerprints with certain values of a block.  Every shard grows a BK-tree, whose edges are
keyed by the distance of a child from its parent.  A search follows only those edges that
differ from its own distance to the parent by no more than the radius.  Shards have about the
same size whatever the size of the corpus, so the work grows with the documents.  Trees stay
with the tasks of their shard: a broadcast would pass the whole corpus through the driver.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallymart.llm.common import read_table, stored
from tallymart.llm.near_dedup import spread_labels

#: Words in a shingle, and the seed of its hash.
SHINGLE, SEED = 3, 42
#: Most bits in which linked fingerprints differ.
RADIUS = 2
#: Fingerprints in a tree, and those that search it together.
TREE, TOGETHER = 4096, 512
#: Distances that an edge may have.
DISTANCES = 65


def fingerprint(text: bytes) -> int:
    """Fingerprint of a text with A-Z in lower case; without words it is 0."""
    words = text.lower().split()
    if not words:
        return 0
    shingles = map(b" ".join, zip(*(words[k:] for k in range(SHINGLE)))) if len(words) >= SHINGLE else [b" ".join(words)]
    n = max(1, len(words) - SHINGLE + 1)
    hashes = np.fromiter(map(xxhash.xxh64_intdigest, shingles, repeat(SEED)), "<u8", n)
    votes = np.zeros(64, np.int64)
    for k in range(0, n, 1 << 16):
        votes += np.unpackbits(hashes[k:k + (1 << 16)].view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * votes > n, bitorder="little").view("<u8")[0])


def _printed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        prints = np.array([fingerprint(t or b"") for t in batch["text"].cast(pa.binary()).to_pylist()], np.uint64)
        yield pa.RecordBatch.from_arrays([batch["doc_id"], pa.array(prints.view(np.int64))], ["doc_id", "print"])


class Tree:
    """BK-tree over distinct fingerprints, level by level.

    A level has its nodes' fingerprints, and for each node and distance the place in the
    next level where the children at that distance or more begin.
    """

    def __init__(self, prints: np.ndarray):
        self.levels = []
        group = np.zeros(len(prints), np.int64)
        while len(prints):
            # The first fingerprint of each group is a node, the others hang below it by their distance.
            first = np.concatenate(([True], group[1:] != group[:-1]))
            nodes, owner = prints[first], np.cumsum(first) - 1
            edge = owner * DISTANCES + np.bitwise_count(prints ^ nodes[owner])
            order = np.argsort(edge[~first], kind="stable")
            prints, group = prints[~first][order], edge[~first][order]
            children = np.bincount(np.unique(group), minlength=len(nodes) * DISTANCES)
            self.levels.append((nodes, np.concatenate(([0], np.cumsum(children)))))

    def search(self, prints: np.ndarray, radius: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Places in ``prints`` and the fingerprints of the tree found within ``radius`` of them."""
        asking, at = np.arange(len(prints)), np.zeros(len(prints), np.int64)
        for nodes, children in self.levels:
            distance = np.bitwise_count(prints[asking] ^ nodes[at]).astype(np.int64)
            near = distance <= radius
            yield asking[near], nodes[at[near]]
            low = children[at * DISTANCES + np.maximum(distance - radius, 0)]
            n = children[at * DISTANCES + np.minimum(distance + radius, DISTANCES - 1) + 1] - low
            asking, at = np.repeat(asking, n), np.arange(n.sum()) + np.repeat(low - np.cumsum(n) + n, n)


def _join(labels: np.ndarray, a: np.ndarray, b: np.ndarray) -> None:
    """Give the members ``a`` and ``b`` of each pair, and all that have their labels, the smaller label."""
    while True:
        x, y = labels[a], labels[b]
        apart = x != y
        if not apart.any():
            return
        np.minimum.at(labels, np.maximum(x, y)[apart], np.minimum(x, y)[apart])
        while (labels[labels] != labels).any():
            labels[:] = labels[labels]


def _linked(shard: pa.Table) -> pa.Table:
    """A link from every fingerprint of a shard to the first one of its component there."""
    prints, part = shard["print"].to_numpy().view(np.uint64), shard["part"].to_numpy()
    low, high = shard["low"][0].as_py(), shard["high"][0].as_py()
    known = np.sort(prints)
    tree, asking = Tree(prints[part == low]), prints[part == high]
    labels = np.arange(len(known))
    for k in range(0, len(asking), TOGETHER):
        some = asking[k:k + TOGETHER]
        for a, found in tree.search(some, RADIUS):
            _join(labels, np.searchsorted(known, some[a]), np.searchsorted(known, found))
    linked = labels != np.arange(len(known))
    return pa.table({"print": known[linked].view(np.int64), "other": known[labels[linked]].view(np.int64)})


def find_links(prints: DataFrame) -> DataFrame:
    """Pairs ``print`` and ``other`` that connect all distinct ``print`` whose distances allow it.

    Values of a block that too many fingerprints share are split into parts, and every two
    parts meet in a task of their own.
    """
    bits = -(-64 // (RADIUS + 1))
    values = F.array(*[F.shiftrightunsigned("print", k * bits).bitwiseAND((1 << bits) - 1) for k in range(RADIUS + 1)])
    members = stored(prints.select("print", F.posexplode(values).alias("block", "value")), "print-blocks")
    shards = prints.count() // TREE + 1
    crowds = members.groupBy("block", "value").agg(F.ceil(F.count(F.lit(1)) / TREE).cast("int").alias("parts")).where("parts > 1")
    dealt = members.join(crowds, ["block", "value"], "left").select(
        "print", "block", F.when(F.col("parts").isNull(), F.pmod(F.xxhash64("value"), F.lit(shards))).otherwise(-1 - F.col("value")).alias("shard"),
        F.coalesce(F.pmod(F.xxhash64("print"), "parts"), F.lit(0)).cast("int").alias("part"), F.coalesce("parts", F.lit(1)).alias("parts"))
    met = dealt.select("*", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)).alias("with")).select(
        "print", "block", "shard", "part", F.least("part", "with").alias("low"), F.greatest("part", "with").alias("high"))
    return met.groupBy("block", "shard", "low", "high").applyInArrow(_linked, "print long, other long")


def group_by_fingerprint(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``fingerprint`` (hexadecimal) and ``component_id`` of every row of ``docs`` (``doc_id``, ``text``).

    A component holds all documents that one reaches by links, and is named by its smallest ``doc_id``.
    Null texts and those without words have fingerprint 0.  Rows may repeat; a null ``doc_id`` names no
    component unless it is the only one there.  Other columns are ignored.
    """
    signed = stored(docs.select("doc_id", "text").mapInArrow(_printed, "doc_id long, print long"), "fingerprints")
    prints = stored(signed.groupBy("print").agg(F.min("doc_id").alias("first")), "distinct-fingerprints")
    links = stored(find_links(prints.select("print")).select(F.col("print").alias("row_key"), F.col("other").alias("pivot")).distinct(), "fingerprint-links")
    own = prints.select(F.col("print").alias("row_key"), F.col("print").alias("label"))
    labelled = stored(spread_labels(own, links).join(prints.withColumnRenamed("print", "row_key"), "row_key"), "fingerprint-labels")
    names = labelled.groupBy("label").agg(F.min("first").alias("component_id"))
    named = labelled.join(names, "label").select(F.col("row_key").alias("print"), "component_id")
    return signed.join(named, "print").select("doc_id", F.lower(F.lpad(F.hex("print"), 16, "0")).alias("fingerprint"), "component_id")


def near_copies(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprint and component of every document."""
    return group_by_fingerprint(read_table(spark, folder, "documents"))
