"""Near-duplicate documents by DartMinHash signatures and banded joins.

A document is a weighted set: its five-word shingles, each weighing as often as it
occurs.  Darts are thrown, by hashing, into the region of every element, which is as
wide as its weight.  A dart has a rank and one of the signature's coordinates; the
earliest dart per coordinate is kept.  Two documents agree in a coordinate with a
probability equal to their weighted Jaccard similarity.  The number of darts that
have to be thrown hardly depends on the length of the text.

Documents that agree in a whole band of coordinates become candidates.  For a few turns each
one is compared with the pivots of its bands, which links most of them.  Members of a band
that no pivot has settled are then joined by their rarest shingles: two texts that are alike
enough share one of these, so every candidate is either compared or ruled out.  Signatures
decide clear cases; pairs close to the least similarity are compared by their shingles.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallymart.llm.common import as_given, keyed, read_table, stored

#: Words in a shingle.
SHINGLE = 5
#: Least similarity of near-duplicates.
SIMILARITY = 0.8
#: How far an estimate may be off; pairs that near to the least similarity are compared exactly.
DOUBT = 0.07
#: Coordinates of a signature; the first BANDS * ROWS of them form the bands.
COORDINATES, BANDS, ROWS = 512, 40, 8
#: Turns of pivots, and keys few enough to be sent to every task.
TURNS, FEW = 2, 1_000_000
#: Bits of a shingle's hash by which shingles are counted, so that the counts stay small however many there are.
COUNTED = 20
#: Darts thrown per coordinate, and what a coordinate without one holds.
DARTS, EMPTY = 3, np.uint64(0xFFFFFFFFFFFFFFFF)

_STEP = np.uint64(0x9E3779B97F4A7C15)
_ODD = np.array([0xBF58476D1CE4E5B9, 0x94D049BB133111EB, 0xD6E8FEB86659FD93, 0xA0761D6478BD642F,
                 0xE7037ED1A0B428DB, 0x8EBC6AF09C88C6E3, 0x589965CC75374CC3, 0x1D8E4E27C47D124F], dtype=np.uint64)


def _mix(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit numbers."""
    x = (x ^ (x >> np.uint64(30))) * _ODD[0]
    x = (x ^ (x >> np.uint64(27))) * _ODD[1]
    return x ^ (x >> np.uint64(31))


def shingle_cells(text: bytes) -> np.ndarray:
    """One hash per unit of weight: the k-th occurrence of a shingle is its k-th cell.

    A text of fewer words than a shingle is one shingle.
    """
    words = text.lower().split()
    if not words:
        return np.empty(0, np.uint64)
    h = np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words))
    n = max(1, len(h) - SHINGLE + 1)
    s = np.zeros(n, np.uint64)
    for k in range(min(SHINGLE, len(h))):
        s = (s + h[k:k + n]) * _ODD[k]
    s.sort()
    first = np.flatnonzero(np.concatenate(([True], s[1:] != s[:-1])))
    occurrence = np.arange(n) - np.repeat(first, np.diff(np.append(first, n)))
    return _mix(s + occurrence.astype(np.uint64) * _STEP)


def signature(cells: np.ndarray) -> np.ndarray:
    """The earliest dart of every coordinate: its rank in the high bits, its name in the low ones.

    Ranks of the darts in one cell follow a Poisson process, so those below any limit
    are the same for all documents that hold the cell.  A coordinate without a dart, one
    in twenty, is ``EMPTY``.
    """
    limit = DARTS * COORDINATES / len(cells)
    best = np.full(COORDINATES, EMPTY, np.uint64)
    cell, rank, thrown = cells, np.zeros((len(cells), 1)), 0
    while len(cell):
        darts = int(limit + limit**0.5) + 1 if not thrown else int(limit**0.5) + 1
        steps = np.arange(thrown + 1, thrown + darts + 1, dtype=np.uint64) * _STEP
        name = _mix(cell[:, None] + steps)
        ranks = rank - np.cumsum(np.log(((name >> np.uint64(40)) + np.float32(0.5)).astype(np.float32) * np.float32(2.0**-24)), axis=1)
        inside = ranks < limit
        name = name[inside] * _ODD[2]
        value = ranks[inside].astype(np.float32).view(np.uint32).astype(np.uint64) << np.uint64(32) | name & np.uint64(0xFFFFFFFF)
        np.minimum.at(best, ((name >> np.uint64(40)) * np.uint64(COORDINATES) >> np.uint64(24)).astype(np.int64), value)
        go_on = inside[:, -1]
        cell, rank, thrown = cell[go_on], ranks[go_on, -1:], thrown + darts
    return best


def _signed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        keys, bands, prints = [], [], []
        for key, text in zip(batch["row_key"].to_pylist(), batch["text"].cast(pa.binary()).to_pylist()):
            cells = shingle_cells(text or b"")
            if not len(cells):
                continue
            darts = signature(cells)
            rows = _mix((darts[:BANDS * ROWS].reshape(BANDS, ROWS) * _ODD).sum(axis=1) + np.arange(BANDS, dtype=np.uint64))
            keys.append(key)
            bands.append(rows.view(np.int64))
            prints.append(np.where(darts == EMPTY, 0, _mix(darts) % np.uint64(255) + np.uint64(1)).astype(np.uint8).tobytes())
        offsets = np.arange(0, BANDS * len(keys) + 1, BANDS, dtype=np.int32)
        flat = np.concatenate(bands) if bands else np.empty(0, np.int64)
        yield pa.RecordBatch.from_arrays(
            [pa.array(keys, pa.int64()), pa.ListArray.from_arrays(offsets, flat), pa.array(prints, pa.binary())], ["row_key", "bands", "print"])


def sign(docs: DataFrame) -> DataFrame:
    """``row_key``, ``bands`` (hashes) and ``print`` (a byte per coordinate) of texts with a word."""
    return docs.select("row_key", "text").mapInArrow(_signed, "row_key long, bands array<long>, print binary")


def _compared(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        a, b = (np.frombuffer(b"".join(batch[c].to_pylist()), np.uint8).reshape(-1, COORDINATES) for c in ("print", "pivot_print"))
        # Bytes of unlike darts still agree once in 255 times.
        hit = a + b.astype(np.uint16) > 0
        alike = (((a == b) & hit).sum(axis=1) / np.maximum(hit.sum(axis=1), 1) - 1 / 255) / (1 - 1 / 255)
        yield pa.RecordBatch.from_arrays([batch["row_key"], batch["pivot"], pa.array(alike)], ["row_key", "pivot", "similarity"])


def choose_pivots(members: DataFrame, turn: int) -> DataFrame:
    """``band``, ``pivot`` and ``pivot_label`` of every band that has something left to link.

    ``members`` has ``band``, ``row_key`` and ``label``.  Bands whose members share one label have
    nothing left to link.  The others elect the member with the smallest hash, which changes by turn.
    Documents that share many bands thus mostly meet the same pivot and are compared once.  From
    turn ``APART`` on, each band has a hash of its own, so the few left over meet many pivots.
    """
    lot = F.struct(F.xxhash64("row_key", F.lit(turn)), "row_key")
    pivots = members.groupBy("band").agg(F.min(lot)["row_key"].alias("pivot"), F.min("label").alias("low"), F.max("label").alias("high"), F.min_by("label", lot).alias("pivot_label"))
    return pivots.where("low < high").select("band", "pivot", "pivot_label")


def estimate(prints: DataFrame, pairs: DataFrame) -> DataFrame:
    """``pairs`` (``row_key``, ``pivot``) with their estimated ``similarity``, those far below the least one left out."""
    left = pairs.join(prints.select("row_key", "print"), "row_key")
    both = left.join(prints.select(F.col("row_key").alias("pivot"), F.col("print").alias("pivot_print")), "pivot")
    compared = both.select("row_key", "pivot", "print", "pivot_print").mapInArrow(_compared, "row_key long, pivot long, similarity double")
    return compared.where(F.col("similarity") >= SIMILARITY - DOUBT)


def _cells(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        cells = [np.sort(shingle_cells(t or b"")).tobytes() for t in batch["text"].cast(pa.binary()).to_pylist()]
        yield pa.RecordBatch.from_arrays([batch["row_key"], pa.array(cells, pa.large_binary())], ["row_key", "cells"])


def _overlap(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        alike = []
        for a, b in zip(batch["cells"].to_pylist(), batch["pivot_cells"].to_pylist()):
            a, b = np.frombuffer(a, np.uint64), np.frombuffer(b, np.uint64)
            common = len(np.intersect1d(a, b, assume_unique=True))
            alike.append(common / (len(a) + len(b) - common))
        yield pa.RecordBatch.from_arrays([batch["row_key"], batch["pivot"], pa.array(alike, pa.float64())], ["row_key", "pivot", "similarity"])


def compare_exactly(docs: DataFrame, pairs: DataFrame) -> DataFrame:
    """The ``pairs`` (``row_key``, ``pivot``) whose texts reach the least similarity."""
    wanted = stored(pairs.select("row_key").union(pairs.select("pivot")).distinct(), "doubtful")
    if wanted.count() <= FEW:
        wanted = F.broadcast(wanted)
    cells = stored(docs.select("row_key", "text").join(wanted, "row_key", "left_semi").mapInArrow(_cells, "row_key long, cells binary"), "cells")
    both = pairs.join(cells, "row_key").join(cells.select(F.col("row_key").alias("pivot"), F.col("cells").alias("pivot_cells")), "pivot")
    compared = both.select("row_key", "pivot", "cells", "pivot_cells").mapInArrow(_overlap, "row_key long, pivot long, similarity double")
    return compared.where(F.col("similarity") >= SIMILARITY).select("row_key", "pivot")


def _counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    total = np.zeros(1 << COUNTED, np.int64)
    for batch in batches:
        for text in batch["text"].cast(pa.binary()).to_pylist():
            np.add.at(total, shingle_cells(text or b"") >> np.uint64(64 - COUNTED), 1)
    held = np.flatnonzero(total)
    yield pa.RecordBatch.from_arrays([pa.array(held), pa.array(total[held])], ["slot", "n"])


def _rarest(batches: Iterator[pa.RecordBatch], counts: np.ndarray) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        rows, sizes, places, found = [], [], [], [np.empty(0, np.uint64)]
        for k, text in enumerate(batch["text"].cast(pa.binary()).to_pylist()):
            cells = shingle_cells(text or b"")
            held = counts[cells >> np.uint64(64 - COUNTED)]
            first = np.lexsort((cells, held))[:len(cells) - math.ceil(SIMILARITY * len(cells) - 1e-6) + 1]
            at = np.flatnonzero(held[first] > 1)  # no other text has the rest
            rows.append(np.full(len(at), k))
            sizes.append(np.full(len(at), len(cells)))
            places.append(at)
            found.append(cells[first[at]])
        if not rows:
            continue
        rows = pa.array(np.concatenate(rows))
        yield pa.RecordBatch.from_arrays(
            [batch["row_key"].take(rows), batch["label"].take(rows), batch["members"].take(rows), pa.array(np.concatenate(sizes)),
             pa.array(np.concatenate(places)), pa.array(np.concatenate(found).view(np.int64))], ["row_key", "label", "members", "size", "at", "cell"])


def pairs_by_rarest(docs: DataFrame, rest: DataFrame) -> DataFrame:
    """All pairs (``row_key``, ``pivot``) of ``rest`` that may be alike enough and have different labels.

    ``rest`` has ``row_key`` and ``label``.  Every text lists its shingles from the rarest to the most
    common one.  Of two texts that reach the least similarity, the first shingle that both have stands
    so early in either list that enough others can follow it.  The largest class that holds a
    shingle is never joined with itself.
    """
    rest = rest.join(rest.groupBy("label").agg(F.count(F.lit(1)).alias("members")), "label").select("row_key", "label", "members")
    texts = docs.select("row_key", "text").join(F.broadcast(rest) if rest.count() <= FEW else rest, "row_key")
    held = texts.select("text").mapInArrow(_counted, "slot long, n long").groupBy("slot").agg(F.sum("n").alias("n")).toArrow()
    counts = np.zeros(1 << COUNTED, np.int64)
    counts[held["slot"].to_numpy()] = held["n"].to_numpy()
    rarest = stored(texts.mapInArrow(lambda b: _rarest(b, counts), "row_key long, label long, members long, size long, at long, cell long"), "rarest-shingles")
    largest = F.max(F.struct("members", "label"))["label"]
    mixed = rarest.groupBy("cell").agg(largest.alias("largest"), F.min("label").alias("low"), F.max("label").alias("high")).where("low < high").select("cell", "largest")
    a = rarest.join(mixed, "cell").where("label != largest").select("cell", "largest", "row_key", "label", "size", "at")
    b = rarest.select("cell", *[F.col(c).alias(f"pivot_{c}") for c in ("row_key", "label", "size", "at")])
    once = (F.col("pivot_label") == F.col("largest")) | (F.col("row_key") < F.col("pivot_row_key"))
    common = F.least(F.col("size") - F.col("at"), F.col("pivot_size") - F.col("pivot_at"))
    enough = common * (1 + SIMILARITY) >= (F.col("size") + F.col("pivot_size")) * SIMILARITY - 1e-6
    same = (a["cell"] == b["cell"]) & (F.col("label") != F.col("pivot_label")) & once & enough
    return a.join(b, same).select("row_key", F.col("pivot_row_key").alias("pivot")).distinct()


def spread_labels(labels: DataFrame, links: DataFrame) -> DataFrame:
    """``labels`` (``row_key``, ``label``) with the smallest label of every linked component.

    Works on labels, not documents: each step hooks a label to the smallest one next to it
    and follows the hooks, so the number of steps grows with the logarithm of the longest chain.
    """
    at = lambda key, name: labels.select(F.col("row_key").alias(key), F.col("label").alias(name))
    edges = links.join(at("row_key", "a"), "row_key").join(at("pivot", "b"), "pivot").where("a != b").select("a", "b").distinct()
    edges = stored(edges.select("a", "b").union(edges.select("b", "a")).distinct(), "label-edges")
    hooks = None
    while edges.take(1):
        step = stored(edges.groupBy("a").agg(F.least(F.col("a"), F.min("b")).alias("to")), "label-hooks")
        # Two hooks at a time: a -> to -> to's own hook.
        jump = step.select(F.col("a").alias("to"), F.col("to").alias("next"))
        step = stored(step.join(jump, "to", "left").select("a", F.coalesce("next", "to").alias("to")), "label-jumps")
        if hooks is None:
            hooks = step
        else:
            moved = step.select(F.col("a").alias("to"), F.col("to").alias("next"))
            hooks = stored(hooks.join(moved, "to", "left").select("a", F.coalesce("next", "to").alias("to")), "labels-moved")
        end = lambda name: step.select(F.col("a").alias(name), F.col("to").alias(f"{name}_to"))
        edges = stored(
            edges.join(end("a"), "a").join(end("b"), "b").where("a_to != b_to").select(F.col("a_to").alias("a"), F.col("b_to").alias("b")).distinct(), "label-edges")
    if hooks is None:
        return labels
    return labels.join(hooks.select(F.col("a").alias("label"), "to"), "label", "left").select("row_key", F.coalesce("to", "label").alias("label"))


def still_apart(pairs: DataFrame, labels: DataFrame) -> DataFrame:
    """The ``pairs`` (``row_key``, ``pivot``) whose ends have different labels."""
    label_of = lambda key: labels.select(F.col("row_key").alias(key), F.col("label").alias(f"{key}_label"))
    both = pairs.join(label_of("row_key"), "row_key").join(label_of("pivot"), "pivot")
    return both.where("row_key_label != pivot_label").select("row_key", "pivot")


def link(docs: DataFrame, prints: DataFrame, pairs: DataFrame, labels: DataFrame) -> DataFrame:
    """``labels`` after joining the classes of all ``pairs`` (``row_key``, ``pivot``) that reach the least similarity."""
    pairs = stored(estimate(prints, pairs), "pairs")
    sure = F.col("similarity") >= SIMILARITY + DOUBT
    links = pairs.where(sure).select("row_key", "pivot")
    if links.take(1):
        labels = stored(spread_labels(labels, links), "labels")
    # Doubtful pairs are settled at once, so that later ones only meet what is still apart.
    doubtful = stored(still_apart(pairs.where(~sure), labels), "doubtful-pairs")
    if doubtful.take(1):
        links = stored(compare_exactly(docs, doubtful), "links")
        if links.take(1):
            labels = stored(spread_labels(labels, links), "labels")
    return labels


def find_classes(docs: DataFrame) -> DataFrame:
    """``row_key`` and ``label`` (the smallest row key of its class) of every text with a word.

    ``docs`` has ``row_key`` and ``text``.  Texts with equal signatures are represented by one of
    them from the start, so copies take no part in the search.
    """
    signed = stored(sign(docs).withColumn("same", F.xxhash64("bands", "print")), "signatures")
    same = stored(signed.groupBy("same").agg(F.min("row_key").alias("first")), "same-signatures")
    firsts = signed.join(same.select(F.col("first").alias("row_key")), "row_key", "left_semi")
    bands = firsts.select("row_key", F.explode("bands").alias("band"))
    shared = bands.groupBy("band").agg(F.count(F.lit(1)).alias("n")).where("n > 1").select("band")
    bands = stored(bands.join(shared, "band", "left_semi"), "shared-bands")
    prints = stored(firsts.join(bands.select("row_key").distinct(), "row_key", "left_semi").select("row_key", "print"), "prints")
    labels, met = prints.select("row_key", F.col("row_key").alias("label")), None
    for turn in range(TURNS):
        # A pivot has met its whole band, so it need not meet it again.
        unmet = lambda: (bands.join(met, ["band", "row_key"], "left_anti") if met else bands).join(labels, "row_key")
        members = unmet()
        pivots = stored(choose_pivots(members, turn), "pivots")
        if not pivots.take(1):
            break
        pairs = members.join(pivots, "band").where("label != pivot_label").select("row_key", "pivot").distinct()
        labels = link(docs, prints, pairs, labels)
        done = pivots.select("band", F.col("pivot").alias("row_key"))
        met = met.unionByName(done) if met else done
    members = unmet()
    several = members.groupBy("band").agg(F.min("label").alias("low"), F.max("label").alias("high")).where("low < high").select("band")
    rest = stored(members.join(several, "band", "left_semi").select("row_key", "label").distinct(), "unsettled")
    if rest.take(1):
        labels = link(docs, prints, pairs_by_rarest(docs, rest), labels)
    named = same.join(labels.withColumnRenamed("row_key", "first"), "first", "left").select("same", F.coalesce("label", "first").alias("label"))
    return signed.select("row_key", "same").join(named, "same").select("row_key", "label")


def near_copies(spark: SparkSession, folder: str) -> DataFrame:
    """The class of near-duplicates of every document, named by the ``doc_id`` that stays.

    Documents without a word are each a class of their own.
    """
    return classify(keyed(read_table(spark, folder, "documents").select("doc_id", "text"), "documents"))


def classify(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``class_id``, ``class_size`` and ``kept`` for every row of ``docs``.

    ``docs`` has ``row_key``, ``doc_id`` and ``text``.  The row with the smallest row key stays.
    """
    rows = stored(docs.select("row_key", "doc_id").join(find_classes(docs), "row_key", "left").withColumn("label", F.coalesce("label", "row_key")), "classes")
    sizes = rows.groupBy("label").agg(F.count(F.lit(1)).alias("class_size"), F.max(F.when(F.col("row_key") == F.col("label"), F.col("doc_id"))).alias("class_id"))
    return rows.join(sizes, "label").select("doc_id", "class_id", "class_size", (F.col("row_key") == F.col("label")).alias("kept"), "row_key")


def drop_near_copies(docs: DataFrame) -> DataFrame:
    """``docs`` with one row of each class."""
    rows = keyed(docs, "documents")
    kept = classify(rows).where("kept").select("row_key")
    return as_given(rows.join(kept, "row_key", "left_semi"), docs)
