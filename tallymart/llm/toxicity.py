"""Toxicity by weak supervision.

Voters are words, beginnings of words and a few patterns; a voter votes on the texts that
it occurs in.  Voters are mined from labelled documents and joined by a short lexicon.  A
generative model of the hidden true label estimates how often each voter votes on toxic and
on other texts, and how far voters only repeat each other.  Its posterior labels train a
linear classifier, which scores every document.

The model is fitted on a bounded sample of labelled documents (``SAMPLE``).
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallymart.llm.common import read_table, stored, text_of

#: Most labelled documents used for fitting, about.
SAMPLE = 20_000
#: Mined voters, and toxic documents that each must occur in.
MINED, SUPPORT = 400, 5
#: Lengths of the beginnings of words that may vote.
STEMS = (4, 5, 6)
#: Score from which a document counts as toxic.
TOXIC = 0.3

#: Insults that vote from the start, so that fitting does not depend on mined words alone.
LEXICON = ["idiot", "moron", "stupid", "loser", "scum", "worthless", "pathetic", "disgusting", "dummkopf", "abschaum", "imbécile", "estúpido"]
PATTERNS = {"!shouting": re.compile(r"!{3,}"), "!capitals": re.compile(r"(?:\b[A-ZÀ-Þ]{3,}\b[ ,!]*){4,}")}
_MARKS = ".,;:!?\"'()[]{}<>*#$%&|-_"


def features(text: str) -> set[str]:
    """Words of the text, beginnings of longer words (``stem*``) and patterns that it has."""
    words = {w.strip(_MARKS) for w in set(text.lower().split())}
    found = {w for w in words if len(w) > 2}
    for n in STEMS:
        found.update([w[:n] + "*" for w in words if len(w) > n])
    found.update(name for name, pattern in PATTERNS.items() if pattern.search(text))
    return found


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Toxic and other documents per feature, summed within the task."""
    toxic, other = Counter(), Counter()
    for batch in batches:
        for text, label in zip(batch["text"].to_pylist(), batch["toxic"].to_pylist()):
            (toxic if label else other).update(features(text))
    names = list(toxic.keys() | other.keys())
    yield pa.RecordBatch.from_arrays(
        [pa.array(names, pa.string()), *(pa.array([c[x] for x in names], pa.int64()) for c in (toxic, other))], ["feature", "toxic", "other"])


def mine_voters(sample: DataFrame, n_toxic: int, n_other: int) -> list[str]:
    """The features that tell most about the label, at most ``MINED``."""
    counts = sample.select("text", "toxic").mapInArrow(_count, "feature string, toxic long, other long").groupBy("feature").agg(
        F.sum("toxic").alias("toxic"), F.sum("other").alias("other")).where(F.col("toxic") >= SUPPORT)
    ratio = F.log(((F.col("toxic") + 0.5) / (n_toxic + 1)) / ((F.col("other") + 0.5) / (n_other + 1)))
    best = counts.withColumn("gain", F.col("toxic") * ratio).where(ratio > 1).orderBy(F.desc("gain"), "feature").limit(MINED)
    return [r["feature"] for r in best.collect()]


def _vote(batches: Iterator[pa.RecordBatch], voters: list[str]) -> Iterator[pa.RecordBatch]:
    place = {v: i for i, v in enumerate(voters)}
    for batch in batches:
        votes = [sorted(place[f] for f in features(t) & place.keys()) for t in batch["text"].to_pylist()]
        yield pa.RecordBatch.from_arrays([batch["toxic"], pa.array(votes, pa.list_(pa.int32()))], ["toxic", "votes"])


def label_model(votes: np.ndarray, labels: np.ndarray, steps: int = 20) -> np.ndarray:
    """Posterior probability that each document is toxic.

    ``votes`` is documents x voters.  The true label is hidden; the given label is one more
    voter, trusted most but not fully.  Voters that agree beyond what the true label
    explains share their weight.
    """
    n = len(labels)
    p = np.where(labels, 0.95, 0.02)
    for _ in range(steps):
        mass, rest = p.sum() + 1, (1 - p).sum() + 1
        on_toxic, on_other = (p @ votes + 0.1) / (mass + 0.2), ((1 - p) @ votes + 0.1) / (rest + 0.2)
        # Correlation given the label: what is left after each class's mean is taken away.
        left = votes - np.outer(p, on_toxic) - np.outer(1 - p, on_other)
        spread = np.sqrt((left**2).mean(axis=0)) + 1e-6
        alike = np.clip((left.T @ left) / n / np.outer(spread, spread), 0, 1)
        share = 1 / np.maximum(alike.sum(axis=0), 1)
        yes, no = np.log(on_toxic / on_other) * share, np.log((1 - on_toxic) / (1 - on_other)) * share
        right = np.clip([(p[labels].sum() + 1) / mass, (p[~labels].sum() + 1) / mass, ((1 - p)[labels].sum() + 1) / rest, ((1 - p)[~labels].sum() + 1) / rest], 1e-3, 1)
        odds = np.log(mass / rest) + votes @ (yes - no) + no.sum() + np.where(labels, np.log(right[0] / right[2]), np.log(right[1] / right[3]))
        p = 1 / (1 + np.exp(-np.clip(odds, -30, 30)))
    return p


def train(votes: np.ndarray, target: np.ndarray, steps: int = 400) -> tuple[np.ndarray, float]:
    """Weights and intercept of a logistic regression on soft labels, by accelerated gradient steps."""
    x = np.hstack([votes, np.ones((len(votes), 1), votes.dtype)])
    w = last = np.zeros(x.shape[1])
    rate = 4 / max(np.linalg.norm(x, 2) ** 2 / len(x), 1e-9)
    penalty = np.append(np.full(votes.shape[1], 1e-4), 0)
    for k in range(steps):
        ahead = w + k / (k + 3) * (w - last)
        p = 1 / (1 + np.exp(-np.clip(x @ ahead, -30, 30)))
        last, w = w, ahead - rate * (x.T @ (p - target) / len(x) + penalty * ahead)
    return w[:-1], float(w[-1])


def fit(docs: DataFrame, sample: int = SAMPLE) -> tuple[dict[str, float], float]:
    """Weights of features and the intercept, from ``docs`` with ``doc_id``, ``text`` and ``toxic``.

    Rows without a label are left out.  Without any labelled row every text scores 0.5;
    with labels of one kind the score follows their share.
    """
    labelled = docs.where("toxic is not null").select("doc_id", text_of().alias("text"), (F.col("toxic") != 0).cast("int").alias("toxic"))
    n = labelled.count()
    if not n:
        return {}, 0.0
    share = int(min(1.0, sample / n) * (1 << 30))
    chosen = stored(labelled.where(F.pmod(F.xxhash64("doc_id", "text"), F.lit(1 << 30)) < share), "labelled")
    kinds = {r["toxic"]: r["count"] for r in chosen.groupBy("toxic").count().collect()}
    n_toxic, n_other = kinds.get(1, 0), kinds.get(0, 0)
    voters = list(dict.fromkeys([*mine_voters(chosen, n_toxic, n_other), *LEXICON, *PATTERNS]))
    rows = chosen.select("text", "toxic").mapInArrow(lambda b: _vote(b, voters), "toxic int, votes array<int>").toArrow()
    votes = np.zeros((len(rows), len(voters)), np.float32)
    lists = rows["votes"].combine_chunks()
    votes[np.repeat(np.arange(len(rows)), lists.value_lengths().to_numpy()), lists.flatten().to_numpy()] = 1
    weights, intercept = train(votes, label_model(votes, rows["toxic"].to_numpy() == 1))
    return {v: float(w) for v, w in zip(voters, weights) if abs(w) > 1e-3}, intercept


def _score(batches: Iterator[pa.RecordBatch], weights: dict[str, float], intercept: float) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        odds = np.array([intercept + sum(map(weights.__getitem__, features(t) & weights.keys())) for t in batch["text"].to_pylist()])
        yield pa.RecordBatch.from_arrays([batch["doc_id"], batch["held_out"], pa.array(1 / (1 + np.exp(-np.clip(odds, -30, 30))))], ["doc_id", "held_out", "score"])


def remainder(n: int) -> Column:
    """Remainder of the checksum of the id as text; a null id counts as the empty text."""
    return F.crc32(F.coalesce(F.col("doc_id").cast("string"), F.lit("")).cast("binary")) % n


def toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Score of every document; labels of a quarter of the documents are held out from fitting."""
    docs = read_table(spark, folder, "documents").select("doc_id", text_of().alias("text"), (remainder(4) == 2).alias("held_out"))
    labels = read_table(spark, folder, "labels").groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
    weights, intercept = fit(docs.where("not held_out").join(labels, "doc_id"))
    scored = docs.mapInArrow(lambda b: _score(b, weights, intercept), "doc_id long, held_out boolean, score double")
    return scored.withColumn("predicted", (F.col("score") >= TOXIC).cast("int"))
