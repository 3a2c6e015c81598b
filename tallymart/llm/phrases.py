"""Phrases whose words keep company: collocations found with an FM-index per shard.

Every task turns stretches of documents into shards of word ids and indexes each shard in both
directions.  A phrase is an interval of the sorted suffixes.  The Burrows-Wheeler transform says which
words stand before the phrase, so one pass over an interval gives all extensions to that side
with their counts and intervals; the index of the reversed text does so for the other side, and
both intervals are kept in step.  Suffixes are only sorted as deep as the longest phrase needs.

Counts are summed over the shards in two turns.  The first one counts pairs of neighbouring words by
their hashes.  The second one writes out phrases, and only extends those whose pairs are frequent
somewhere in the corpus, since no phrase is more frequent than a part of it.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cached_property

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tallymart.llm.common import NameFilter, read_table, stored

#: Most words in a phrase, and the fewest occurrences of one.
LONGEST, OCCURRENCES = 3, 10
#: Percentage of a phrase's occurrences from which on a longer phrase that holds it takes its place.
COVERED = 50
#: Phrases reported per language, and parts of a language that are ranked on their own first.
REPORTED, PARTS = 2000, 64
#: Language of documents that name none.
NO_LANGUAGE = "und"
#: Words in a shard.
SHARD = 2_000_000
#: Bits of the filter that knows the frequent pairs.  More pairs than it has room for only let rare phrases through.
FILTER_BITS = 28

#: Characters that end a piece of text; phrases do not reach across them.
_ENDS = b".,;:!?\n\x0b\x0c\r"
_TO_END = bytes.maketrans(_ENDS, b"." * len(_ENDS))
_A, _B = np.uint64(0x9E3779B97F4A7C15), np.uint64(0xC2B2AE3D27D4EB4F)


class _Ids(dict):
    """Ids of one language's words; new words are added to the shard's list."""

    def __init__(self, language: str, words: list[tuple[str, bytes]]):
        super().__init__({b".": 0})
        self.language, self.words = language, words

    def __missing__(self, word: bytes) -> int:
        self[word] = len(self.words)
        self.words.append((self.language, word))
        return self[word]


def shards(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[np.ndarray, list[tuple[str, bytes]]]]:
    """Ids of the words of about ``SHARD`` words of text, and the language and text of each id.

    Id 0 stands between pieces.  Words have A-Z in lower case.
    """
    ids, words, parts, size = {}, [("", b"")], [np.zeros(1, np.int32)], 0
    for batch in batches:
        for language, text in zip(batch["lang"].to_pylist(), batch["text"].cast(pa.binary()).to_pylist()):
            if language not in ids:
                ids[language] = _Ids(language, words)
            found = (text or b"").lower().translate(_TO_END).replace(b".", b" . ").split()
            found.append(b".")
            parts.append(np.fromiter(map(ids[language].__getitem__, found), np.int32, len(found)))
            size += len(found)
            if size >= SHARD:
                yield np.concatenate(parts), words
                ids, words, parts, size = {}, [("", b"")], [np.zeros(1, np.int32)], 0
    if size:
        yield np.concatenate(parts), words


class Side:
    """FM-index of a text of ids, read as a circle: what stands before each suffix, in the suffixes' order."""

    def __init__(self, text: np.ndarray, depth: int):
        self.ids = int(text.max()) + 1
        order = np.argsort(text, kind="stable")
        for k in range(1, depth):
            # Suffixes with equal beginnings keep their order, so each turn sorts by one more word in front.
            order = (order - 1) % len(text)
            order = order[np.argsort(text[order], kind="stable")]
        self.before = text[order - 1]

    @cached_property
    def place(self) -> np.ndarray:
        """Place among the suffixes of the one that starts a word earlier."""
        place = np.empty(len(self.before), np.int64)
        place[np.argsort(self.before, kind="stable")] = np.arange(len(place))
        return place

    def extend(self, low: np.ndarray, size: np.ndarray) -> tuple[np.ndarray, ...]:
        """All phrases with one more word in front than those with intervals from ``low`` and of ``size``.

        Returns for each: the phrase it extends, the new word, its size, its place here if asked for
        (as the place of its first occurrence), and how far into the old interval it begins on the other side.
        """
        owner = np.repeat(np.arange(len(low)), size)
        start = np.cumsum(size) - size
        at = np.arange(len(owner)) + np.repeat(low - start, size)
        code = owner * self.ids + self.before[at]
        order = np.argsort(code, kind="stable")
        code = code[order]
        first = np.flatnonzero(np.concatenate((code[:1] >= 0, code[1:] != code[:-1])))
        owner = code[first] // self.ids
        return owner, code[first] % self.ids, np.diff(np.append(first, len(code))), at[order[first]], first - start[owner]


class PhraseIndex:
    """Both sides of a shard, and the phrases that grow from its words."""

    def __init__(self, text: np.ndarray, longest: int):
        self.counts = np.bincount(text)
        self.front, self.back = Side(text, max(1, longest - 1)), Side(text[::-1], 1)

    def pairs(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Every pair of neighbouring words: the pair's ids (a row for each), its size and its interval in front."""
        low = np.cumsum(self.counts) - self.counts
        first, second, size, _, offset = self.back.extend(low[1:], self.counts[1:])
        real = second > 0
        return np.stack([first[real] + 1, second[real]], axis=1), size[real], (low[first + 1] + offset)[real]

    def longer(self, phrases: np.ndarray, size: np.ndarray, low: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """The same for all phrases with one more word in front."""
        owner, word, size, at, _ = self.front.extend(low, size)
        real = word > 0
        return np.concatenate([word[real, None], phrases[owner[real]]], axis=1), size[real], self.front.place[at[real]]


def _hashes(words: list[tuple[str, bytes]]) -> np.ndarray:
    seeds = {language: xxhash.xxh3_64_intdigest(language.encode()) for language, _ in words}
    return np.fromiter((xxhash.xxh3_64_intdigest(w, seeds[language]) for language, w in words), np.uint64, len(words))


def _pair_names(hashes: np.ndarray, pairs: np.ndarray) -> np.ndarray:
    names = (hashes[pairs[:, 0]] * _A ^ hashes[pairs[:, 1]]) * _B
    return (names ^ names >> np.uint64(29)) * _A


def _count_pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for text, words in shards(batches):
        pairs, n, _ = PhraseIndex(text, 2).pairs()
        yield pa.RecordBatch.from_arrays([pa.array(_pair_names(_hashes(words), pairs).view(np.int64)), pa.array(n)], ["name", "n"])


def _count_phrases(batches: Iterator[pa.RecordBatch], frequent: NameFilter, longest: int) -> Iterator[pa.RecordBatch]:
    for text, words in shards(batches):
        index, hashes = PhraseIndex(text, longest), _hashes(words)
        languages = pa.array([language for language, _ in words]).dictionary_encode()
        spelled = pa.array([w for _, w in words], pa.binary()).cast(pa.string())

        def rows(phrases: np.ndarray, n: np.ndarray) -> Iterator[pa.RecordBatch]:
            joined = pa.compute.binary_join_element_wise(*[spelled.take(pa.array(c)) for c in phrases.T], " ")
            length = np.full(len(n), phrases.shape[1], np.int32)
            lang = languages.take(pa.array(phrases[:, 0])).cast(pa.string())
            yield pa.RecordBatch.from_arrays([lang, joined, pa.array(length), pa.array(n)], ["lang", "phrase", "length", "n"])

        yield from rows(np.arange(1, len(words))[:, None], index.counts[1:])
        phrases, n, low = index.pairs()
        while True:
            known = frequent.may_hold(_pair_names(hashes, phrases[:, :2]))
            phrases, n, low = phrases[known], n[known], low[known]
            yield from rows(phrases, n)
            if phrases.shape[1] == longest:
                break
            phrases, n, low = index.longer(phrases, n, low)


def count_phrases(docs: DataFrame, longest: int = LONGEST) -> DataFrame:
    """``lang``, ``phrase``, its ``length`` in words and its count ``n`` over all ``docs`` (``lang``, ``text``).

    Has all words and every phrase of up to ``longest`` words that occurs ``OCCURRENCES`` times; of the rarer ones it has some.
    """
    docs = docs.select(F.coalesce("lang", F.lit(NO_LANGUAGE)).alias("lang"), "text")
    pairs = docs.mapInArrow(_count_pairs, "name long, n long").groupBy("name").agg(F.sum("n").alias("n"))
    frequent = NameFilter(stored(pairs.where(F.col("n") >= OCCURRENCES).select("name"), "frequent-pairs"), "name", FILTER_BITS)
    counted = docs.mapInArrow(lambda b: _count_phrases(b, frequent, longest), "lang string, phrase string, length int, n long")
    return counted.groupBy("lang", "phrase", "length").agg(F.sum("n").alias("n"))


def _exact(count: str) -> Column:
    """A count for products that may pass 64 bits."""
    return F.col(count).cast("decimal(15,0)")


def score_phrases(counts: DataFrame) -> DataFrame:
    """Phrases of ``counts`` with the cut at which their parts are bound least: ``a``, ``l``, ``r`` and ``score``.

    ``a`` counts the phrase, ``l`` and ``r`` its first and last part; ``score`` is a million times a * a / (l * r), rounded down.
    """
    part = lambda name: counts.select("lang", F.col("phrase").alias(name), F.col("n").alias(name[0]))
    cuts = counts.where("length > 1").select("lang", "phrase", "length", F.col("n").alias("a"), F.explode(F.expr("sequence(1, length - 1)")).alias("cut"))
    cuts = cuts.withColumns({
        "left": F.expr("substring_index(phrase, ' ', cut)"), "right": F.expr("substring_index(phrase, ' ', cut - length)")})
    both = cuts.join(part("left"), ["lang", "left"]).join(part("right"), ["lang", "right"]).withColumns(
        {"over": F.lit(1_000_000).cast("decimal(7,0)") * _exact("a") * _exact("a"), "under": _exact("l") * _exact("r")})
    weakest = F.min(F.struct(F.expr("over div under").alias("score"), "cut", "l", "r"))
    return both.groupBy("lang", "phrase", "length", "a").agg(weakest.alias("weakest")).select(
        "lang", "phrase", "length", "a", "weakest.l", "weakest.r", "weakest.score")


def drop_covered(phrases: DataFrame) -> DataFrame:
    """``phrases`` without those that mostly occur as a part of one longer phrase."""
    starts = phrases.where("length > 2").select("lang", "phrase", "length", "a", F.explode(F.expr("sequence(2, length - 1)")).alias("part"))
    inner = starts.select("lang", "a", F.explode(F.expr(
        "transform(sequence(1, length - part + 1), k -> array_join(slice(split(phrase, ' '), k, part), ' '))")).alias("phrase"))
    longer = inner.groupBy("lang", "phrase").agg(F.max("a").alias("longer"))
    return phrases.join(longer, ["lang", "phrase"], "left").where(F.coalesce(100 * F.col("longer") < COVERED * F.col("a"), F.lit(True))).drop("longer")


def collocations(docs: DataFrame) -> DataFrame:
    """The best bound phrases of each language of ``docs`` (``lang``, ``text``), ranked from 1.

    Returns ``lang``, ``rank``, ``phrase``, ``a``, ``l``, ``r``, ``n`` (all words of the language) and ``score``, see
    :func:`score_phrases`.  Equal scores are ranked by count, then by phrase.  A null ``lang`` is ``und``; null
    and empty texts have no words; repeated rows count each time; other columns are ignored.
    """
    counts = stored(count_phrases(docs), "phrase-counts")
    total = counts.where("length = 1").groupBy("lang").agg(F.sum("n").alias("n"))
    kept = drop_covered(stored(score_phrases(counts.where(F.col("n") >= OCCURRENCES)), "scored-phrases"))
    order = [F.desc("score"), F.desc("a"), F.col("phrase")]
    # A language's best phrases are among the best of its parts, so no task ranks a whole language.
    best = kept.withColumn("part", F.pmod(F.xxhash64("phrase"), F.lit(PARTS)))
    for keys in (["lang", "part"], ["lang"]):
        best = best.withColumn("rank", F.row_number().over(Window.partitionBy(*keys).orderBy(*order)).cast("long")).where(F.col("rank") <= REPORTED)
    return best.join(total, "lang").select("lang", "rank", "phrase", "a", "l", "r", "n", "score")


def phrase_report(spark: SparkSession, folder: str) -> DataFrame:
    """Collocations of every language of the documents."""
    return collocations(read_table(spark, folder, "documents"))
