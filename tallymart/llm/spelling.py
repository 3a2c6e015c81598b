"""Spelling variants: frequent words that are one inserted, deleted or replaced letter apart.

Comparing every word with every other one is out of the question, and so is writing down all
strings that are one edit away from a word over the whole alphabet.  So letters are first
hashed to a few symbols.  Over these, a word has a small full neighbourhood of one-edit
strings.  If two words are one edit apart, their reduced words are at most one edit apart,
so every pair is met by an equi-join of the neighbourhoods with the reduced vocabulary.
The pairs are then verified on the original words.

Reduced words are named by a polynomial hash, which gives all names of a neighbourhood in
time proportional to its size, however long the word is.  A clash of names only adds a
pair that the verification drops.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallymart.llm.common import NameFilter, stored

#: Fewest symbols that letters are hashed to.
SYMBOLS = 4
#: Letters of the shortest words, and the fewest occurrences of a word.
LETTERS, OCCURRENCES = 6, 5
#: How many times as often as a word its usual form occurs.
TIMES = 5
#: Distinct words that a task counts before it hands them on.
HELD = 400_000
#: Bits of the filter that knows which names are taken.
FILTER_BITS = 26
#: Words in a task that makes neighbourhoods.
WORDS = 25_000
#: Letters of the words whose neighbourhoods are made at once.
TOGETHER = 1 << 17

_RUNS = re.compile("[a-zÀ-ÿ]+")
_BASE = 0x9E3779B97F4A7C15


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    def rows() -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array(list(counts), pa.string()), pa.array(list(counts.values()), pa.int64())], ["word", "n"])

    counts: Counter[str] = Counter()
    for batch in batches:
        for text in batch["text"].cast(pa.binary()).to_pylist():
            # The bytes' lower() changes A-Z only.
            counts.update([run for run in _RUNS.findall((text or b"").lower().decode()) if len(run) >= LETTERS])
            if len(counts) > HELD:
                yield rows()
                counts.clear()
    yield rows()


def frequent_words(docs: DataFrame) -> DataFrame:
    """``word`` and ``n`` of the words in ``text`` that are long and frequent enough.

    Words are runs of Latin letters with A-Z in lower case.  A null text has none.
    """
    counted = docs.select("text").mapInArrow(_count, "word string, n long")
    return counted.groupBy("word").agg(F.sum("n").alias("n")).where(F.col("n") >= OCCURRENCES)


def _reduced(words: list[str], alphabet: int) -> np.ndarray:
    """Symbols (from 1) of words of equal length, a row for each."""
    codes = np.frombuffer("".join(words).encode("utf-32-le"), np.uint32).reshape(len(words), -1).astype(np.uint64)
    return ((codes * np.uint64(_BASE)) >> np.uint64(40)) % np.uint64(alphabet) + np.uint64(1)


def _powers(n: int) -> np.ndarray:
    powers = np.full(n, _BASE, np.uint64)
    powers[0] = 1
    return np.cumprod(powers, dtype=np.uint64)


def names(words: list[str], alphabet: int) -> np.ndarray:
    """Name of the reduced form of each of ``words``, which have equal length."""
    symbols = _reduced(words, alphabet)
    return (symbols * _powers(symbols.shape[1])).sum(axis=1, dtype=np.uint64)


def neighbour_names(words: list[str], alphabet: int) -> tuple[np.ndarray, np.ndarray]:
    """Names of all strings at most one edit from the reduced forms of ``words``, which have equal length.

    Returns the names and the place of each one's word, every name once for a word.
    """
    symbols = _reduced(words, alphabet)
    n, length = symbols.shape
    power = _powers(length + 1)
    terms = symbols * power[:-1]
    before = np.concatenate([np.zeros((n, 1), np.uint64), np.cumsum(terms, axis=1, dtype=np.uint64)], axis=1)
    whole = before[:, -1:]
    # What follows a place moves by one position when a symbol is put in or taken out there.
    after = whole - before
    pulled = np.concatenate([np.zeros((n, 1), np.uint64), np.cumsum(symbols[:, 1:] * power[:-2], axis=1, dtype=np.uint64)], axis=1)
    deleted = before[:, :-1] + pulled[:, -1:] - pulled
    found = [whole, deleted]
    for symbol in range(1, alphabet + 1):
        one = np.uint64(symbol)
        found += [whole - terms + one * power[:-1], before + one * power + after * np.uint64(_BASE)]
    table = np.sort(np.concatenate(found, axis=1), axis=1)
    first = np.concatenate([np.ones((n, 1), bool), table[:, 1:] != table[:, :-1]], axis=1)
    return table[first], np.nonzero(first)[0]


def _by_length(batch: pa.RecordBatch) -> Iterator[tuple[np.ndarray, list[str]]]:
    """Places and texts of a batch's words, those of equal length together."""
    words = batch["word"].to_pylist()
    lengths = np.fromiter(map(len, words), np.int64, len(words))
    order = np.argsort(lengths, kind="stable")
    for part in np.split(order, np.flatnonzero(np.diff(lengths[order])) + 1):
        if len(part):
            step = max(1, TOGETHER // int(lengths[part[0]]))
            for k in range(0, len(part), step):
                yield part[k:k + step], [words[i] for i in part[k:k + step]]


def _named(batches: Iterator[pa.RecordBatch], alphabet: int) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        found = np.zeros(len(batch), np.uint64)
        for places, words in _by_length(batch):
            found[places] = names(words, alphabet)
        yield batch.append_column("name", pa.array(found.view(np.int64)))


def _neighbours(batches: Iterator[pa.RecordBatch], taken: NameFilter, alphabet: int) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for places, words in _by_length(batch):
            found, word = neighbour_names(words, alphabet)
            used = taken.may_hold(found)
            yield pa.RecordBatch.from_arrays(
                [batch["word"].take(pa.array(places[word[used]])), pa.array(found[used].view(np.int64))], ["word", "name"])


def near_words(words: DataFrame) -> DataFrame:
    """All ordered pairs (``word``, ``other``, ``other_n``) of ``words`` (``word``, ``n``) that are exactly one edit apart.

    The words are distinct.  The more there are, the more symbols their letters are hashed to, so that
    the shortest ones have about as many reduced forms as there are words.
    """
    count = words.count()
    alphabet = max(SYMBOLS, math.ceil(count ** (1 / LETTERS)))
    named = stored(words.repartition(count // WORDS + 1).mapInArrow(lambda b: _named(b, alphabet), "word string, n long, name long"), "named-words")
    taken = NameFilter(named, "name", FILTER_BITS)
    asked = named.select("word").mapInArrow(lambda b: _neighbours(b, taken, alphabet), "word string, name long")
    others = named.select("name", F.col("word").alias("other"), F.col("n").alias("other_n"))
    # Spark takes the neighbourhoods to be as small as the words they are made from, and would send them whole to every executor.
    return asked.join(others.hint("merge"), "name").where(F.expr("levenshtein(word, other, 1) = 1")).drop("name")


def follow_forms(forms: DataFrame) -> DataFrame:
    """``word`` and ``root``, the last word that one comes to by going from ``word`` to ``form`` again and again.

    Every turn doubles the steps taken.  A form is several times as frequent as its word, so a few turns do.
    """
    roots = stored(forms.select("word", F.col("form").alias("root")), "word-roots")
    while True:
        further = roots.select(F.col("word").alias("root"), F.col("root").alias("next"))
        moved = stored(roots.join(further, "root", "left").select("word", F.coalesce("next", "root").alias("root"), F.col("next").isNotNull().alias("moved")), "word-roots")
        if not moved.where("moved").take(1):
            return roots
        roots = moved.drop("moved")


def group_variants(docs: DataFrame) -> DataFrame:
    """Frequent words of ``docs`` (``text``) with their usual form.

    A word's ``form`` is its most frequent near word (of equals the first by code point), if that one is
    ``TIMES`` times as frequent, and null otherwise; ``root`` is where following the forms ends, the word
    itself if it has none.  ``n``, ``form_n`` and ``n_near`` count occurrences of both and near words.
    An empty table or one of null texts gives an empty result; other columns are ignored.
    """
    words = stored(frequent_words(docs), "frequent-words")
    best = F.min(F.struct((-F.col("other_n")).alias("rank"), "other"))
    near = near_words(words).groupBy("word").agg(F.count(F.lit(1)).alias("n_near"), best.alias("best"))
    usual = F.when(-F.col("best.rank") >= TIMES * F.col("n"), F.col("best"))
    found = stored(words.join(near, "word", "left").select(
        "word", "n", F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"), usual["other"].alias("form"), (-usual["rank"]).alias("form_n")), "word-forms")
    roots = follow_forms(found.where("form is not null"))
    return found.join(roots, "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
