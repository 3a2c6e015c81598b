"""Word model by deleted interpolation, fitted on the corpus and applied to it.

The probability of a word mixes its share after the word before it, its share of all words
and a uniform share.  The weights depend on how often the word before occurs; expectation
maximisation finds them on documents whose own words are deleted from the counts.

Counting works by questions and answers.  A block of documents asks once for each of its
distinct words and pairs, together with its own counts.  Tasks that own a range of keys add
the counts up and answer every block in the order of its question, so neither a frequent
word nor the vocabulary ever gathers in one place.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallymart.llm.common import BlockFiles, read_table, text_of, whole_blocks
from tallymart.llm.toxicity import remainder

#: Classes of contexts by the power of two of their count.
CLASSES = 16
#: Steps per doubling when probabilities are grouped for fitting, and the steps in all.
FINE, STEPS = 4, 250
#: Bytes of text in a block; its tokens take about ten times as much memory.
BLOCK_BYTES = 12 << 20

_A, _B = np.uint64(0x9E3779B97F4A7C15), np.uint64(0xC2B2AE3D27D4EB4F)


class Block:
    """Tokens of a block's documents: words with A-Z in lower case, and an end after each document."""

    def __init__(self, texts: list[bytes]):
        hashed = []
        for text in texts:
            words = text.lower().split()
            hashed.append(np.fromiter(map(xxhash.xxh3_64_intdigest, [*words, b""]), np.uint64, len(words) + 1))
        self.sizes = np.array([len(h) for h in hashed], np.int64)
        self.doc = np.repeat(np.arange(len(texts), dtype=np.int32), self.sizes)
        keys = np.concatenate(hashed)
        del hashed
        before = np.roll(keys, 1)  # the word before a document's first one is an end
        pairs = (before * _A ^ keys) * _B
        pairs ^= pairs >> np.uint64(29)
        self.words, self.word = _distinct(keys)
        self.pairs, self.pair = _distinct(pairs * _A)


def _distinct(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Sorted distinct keys, and the place among them of every key."""
    found, place = np.unique(keys, return_inverse=True)
    return found, place.astype(np.int32)


def _cuts(keys: np.ndarray, shards: int) -> np.ndarray:
    """Places at which sorted keys pass from one shard's range to the next."""
    bounds = np.array([(k << 64) // shards for k in range(1, shards)], np.uint64)
    return np.concatenate(([0], np.searchsorted(keys, bounds), [len(keys)]))


def _packed(numbers: np.ndarray) -> bytes:
    """Numbers with their first bytes together, then their second bytes and so on, which compresses well."""
    return numbers.view(np.uint8).reshape(len(numbers), -1).T.tobytes()


def _unpacked(data: bytes, kind: type) -> np.ndarray:
    width = np.dtype(kind).itemsize
    return np.ascontiguousarray(np.frombuffer(data, np.uint8).reshape(width, -1).T).view(kind).ravel()


def _block(docs: pa.Table) -> Block:
    return Block(docs["text"].cast(pa.binary()).to_pylist())


def _ask(batches: Iterator[pa.RecordBatch], size: int, shards: int) -> Iterator[pa.RecordBatch]:
    """Per block, order (1: words, 2: pairs) and shard: the distinct keys and their counts in training documents."""
    for number, docs in whole_blocks(batches, size):
        block = _block(docs)
        counted = docs["train"].to_numpy()[block.doc].astype(np.float64)
        for order, keys, place in ((1, block.words, block.word), (2, block.pairs, block.pair)):
            counts, cuts = np.bincount(place, counted, len(keys)).astype(np.uint32), _cuts(keys, shards)
            rows = [(number, order, s, _packed(keys[a:b]), _packed(counts[a:b])) for s, (a, b) in enumerate(zip(cuts, cuts[1:])) if a < b]
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), (pa.int64(), pa.int32(), pa.int32(), pa.binary(), pa.binary()))], ["block", "rank", "shard", "keys", "counts"])


def _answer(group: pa.Table) -> pa.Table:
    """Total count of every key asked for, in the order of the questions."""
    rows = []
    for order in (1, 2):
        asked = group.filter(pa.compute.equal(group["rank"], order)).to_pylist()
        if not asked:
            continue
        parts = [_unpacked(r["keys"], np.uint64) for r in asked]
        keys, place = np.unique(np.concatenate(parts), return_inverse=True)
        totals = np.bincount(place, np.concatenate([_unpacked(r["counts"], np.uint32) for r in asked]), len(keys)).astype(np.uint64)
        ends = np.cumsum([len(p) for p in parts])
        for k, (r, part, end) in enumerate(zip(asked, parts, ends)):
            own = (int(totals.sum()), int((totals > 0).sum())) if order == 1 and k == 0 else (0, 0)
            rows.append((r["block"], order, r["shard"], _packed(totals[place[end - len(part):end]]), *own))
    return pa.Table.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), (pa.int64(), pa.int32(), pa.int32(), pa.binary(), pa.int64(), pa.int64()))],
                                names=["block", "rank", "shard", "totals", "tokens", "types"])


def count(docs: DataFrame, size: int, shards: int) -> tuple[BlockFiles, int, int]:
    """Answers for all blocks of ``size`` bytes of ``docs`` (``text``, ``train``), and how many training tokens and types there are."""
    questions = docs.select("text", "train").mapInArrow(lambda b: _ask(b, size, shards), "block long, rank int, shard int, keys binary, counts binary")
    answers = BlockFiles(questions.groupBy("shard").applyInArrow(_answer, "block long, rank int, shard int, totals binary, tokens long, types long"), "ngram-counts")
    row = docs.sparkSession.read.schema("tokens long, types long").parquet(answers.folder).agg(F.sum("tokens").alias("tokens"), F.sum("types").alias("types")).first()
    return answers, row["tokens"] or 0, row["types"] or 0


def _counts(block: Block, answers: pa.Table) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Counts in all training documents of each token, of the one before it and of both together."""
    found = []
    for order, keys, place in ((1, block.words, block.word), (2, block.pairs, block.pair)):
        rows = sorted((r["shard"], r["totals"]) for r in answers.to_pylist() if r["rank"] == order)
        totals = np.concatenate([_unpacked(t, np.uint64) for _, t in rows])
        if len(totals) != len(keys):
            raise RuntimeError("the documents were read in another order than before")
        found.append(totals[place].astype(np.float64))
    return found[0], np.roll(found[0], 1), found[1]


def _classes(context: np.ndarray) -> np.ndarray:
    return np.minimum(np.log2(context + 1).astype(np.int64), CLASSES - 1)


def _events(docs: pa.Table, answers: pa.Table, tokens: int) -> pa.Table:
    """Tokens of training documents by class and grouped probabilities, without the document's own counts."""
    block = _block(docs)
    word, context, pair = _counts(block, answers)

    def own(place: np.ndarray) -> np.ndarray:
        _, at, n = np.unique(block.doc.astype(np.int64) << 32 | place, return_inverse=True, return_counts=True)
        return n[at]

    own_word = own(block.word)
    first = np.cumsum(block.sizes) - block.sizes
    own_context = np.roll(own_word, 1)
    own_context[first] = 1
    train = docs["train"].to_numpy()[block.doc]
    word, context, pair = ((a - b)[train] for a, b in ((word, own_word), (context, own_context), (pair, own(block.pair))))
    grade = lambda p: np.where(p > 0, np.clip(1 - FINE * np.log2(np.maximum(p, 1e-300)), 1, STEPS), 0).astype(np.int64)
    codes, n = np.unique((_classes(context) << 8 | grade(word / max(tokens, 1))) << 8 | grade(pair / np.maximum(context, 1)), return_counts=True)
    return pa.table({"code": codes, "n": n.astype(np.int64)})


def fit_weights(codes: np.ndarray, n: np.ndarray, uniform: float, steps: int = 100) -> np.ndarray:
    """Weights of the uniform, word and pair shares per class of contexts."""
    share = lambda g: np.where(g > 0, 2.0 ** ((1 - g) / FINE), 0)
    parts = np.stack([np.full(len(codes), uniform), share(codes >> 8 & 255), share(codes & 255)], axis=1)
    weights = np.tile([0.1, 0.6, 0.3], (CLASSES, 1))
    for c in range(CLASSES):
        mine = codes >> 16 == c
        if mine.any():
            # One imagined token per part keeps every weight above zero.
            for _ in range(steps):
                mass = parts[mine] * weights[c]
                took = (mass / mass.sum(axis=1, keepdims=True) * n[mine, None]).sum(axis=0) + 1
                weights[c] = took / took.sum()
    return weights


def _score(docs: pa.Table, answers: pa.Table, tokens: int, types: int, weights: np.ndarray) -> pa.Table:
    block = _block(docs)
    word, context, pair = _counts(block, answers)
    w = weights[_classes(context)]
    p = w[:, 0] / (types + 1) + w[:, 1] * word / max(tokens, 1) + w[:, 2] * pair / np.maximum(context, 1)
    per_doc = lambda x: np.bincount(block.doc, x, len(docs))
    return pa.table({
        "doc_id": docs["doc_id"], "held_out": pa.compute.invert(docs["train"]), "n_tokens": block.sizes,
        "n_known": per_doc(word > 0).astype(np.int64), "train_tokens": np.full(len(docs), tokens),
        "base_score": per_doc(np.log10((word + 1) / (tokens + types + 1))), "score": per_doc(np.log10(p)),
    })


def score(docs: DataFrame) -> DataFrame:
    """Log10 probability of every text of ``docs`` (``doc_id``, ``text``, ``train``).

    ``docs`` must give its rows in the same order whenever it is read, as stored tables do.
    Counts come from the rows with ``train``.  A null text is empty and has its end only.
    Returns ``doc_id``, ``held_out``, ``n_tokens``, ``n_known`` (tokens that occur in training),
    ``train_tokens``, ``base_score`` (words alone, each count raised by one) and ``score``.
    """
    docs = docs.select("doc_id", "train", text_of().alias("text"))
    size = BLOCK_BYTES
    answers, tokens, types = count(docs, size, (docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0) // size + 1)

    def each_block(batches: Iterator[pa.RecordBatch], work) -> Iterator[pa.RecordBatch]:
        for number, rows in whole_blocks(batches, size):
            yield from work(rows, answers.read(number)).to_batches()

    events = docs.mapInArrow(lambda b: each_block(b, lambda d, a: _events(d, a, tokens)), "code long, n long")
    events = events.groupBy("code").agg(F.sum("n").alias("n")).toArrow()
    weights = fit_weights(events["code"].to_numpy(), events["n"].to_numpy(), 1 / (types + 1))
    return docs.mapInArrow(
        lambda b: each_block(b, lambda d, a: _score(d, a, tokens, types, weights)),
        "doc_id long, held_out boolean, n_tokens long, n_known long, train_tokens long, base_score double, score double")


def text_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Score of every document under a model of six sevenths of them."""
    docs = read_table(spark, folder, "documents")
    return score(docs.select("doc_id", "text", (remainder(7) != 2).alias("train")))
