"""Quality rules kept as a ledger of failure bits.

Every rule is evaluated once per document.  The ledger stores the measurements and
one bit per failed rule.  A policy is a named set of rules, so a new policy, or the
effect of leaving a rule out, is bit arithmetic over the ledger and needs no text.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tallymart.llm.common import as_given, keyed, let, read_table, stored, text_of, words_of

#: Words in a window that counts as a repeated passage.
WINDOW = 5

#: Rule names with the condition that fails a document; the place in the list is the bit.
RULES: list[tuple[str, str]] = [
    ("few_words", "n_words < 10"),
    ("repeated_words", "100 * n_repeat_words > 20 * n_words"),
    ("symbols", "10 * n_symbols > 2 * n_words"),
    ("repeated_lines", "10 * n_dup_lines > 6 * n_lines"),
    ("exclamations", "10 * n_exclamations > 3 * n_words"),
    ("word_length", "word_chars < 2 * n_words or word_chars > 30 * n_words"),
]

#: Rules of each policy, by version.
POLICIES: dict[str, list[str]] = {
    "base": ["few_words", "repeated_words"],
    "v1": [name for name, _ in RULES],
}


def _repeating_windows(words: Column) -> Column:
    """Hashes of all windows of words if one of them occurs twice, null otherwise."""

    def windows(h: Column) -> Column:
        at = lambda i: F.xxhash64(*[F.get(h, i + k) for k in range(WINDOW)])
        return F.transform(F.sequence(F.lit(0), F.size(h) - WINDOW), at)

    hashes = let(F.transform(words, lambda w: F.xxhash64(w)), windows)
    return F.when(F.size(words) > WINDOW, let(hashes, lambda g: F.when(F.size(F.array_distinct(g)) < F.size(g), g)))


def count_repeated_words(windows: DataFrame) -> DataFrame:
    """``row_key`` and ``n_repeat_words``: words that lie in a window found twice or more in its text.

    ``windows`` has ``row_key`` and the hashes in ``windows``.  One exchange by text serves both the
    search for equal windows and the walk along the text, which counts words of overlapping windows once.
    """
    spread = windows.select("row_key", F.posexplode("windows").alias("i", "h")).repartition("row_key")
    twice = spread.withColumn("n", F.count(F.lit(1)).over(Window.partitionBy("row_key", "h"))).where("n > 1")
    last = F.lag("i", 1, -WINDOW).over(Window.partitionBy("row_key").orderBy("i"))
    return twice.select("row_key", F.least(F.lit(WINDOW), F.col("i") - last).alias("new")).groupBy("row_key").agg(F.sum("new").alias("n_repeat_words"))


def measure(docs: DataFrame, *keep: str) -> DataFrame:
    """Measurements that the rules use, per ``row_key`` of ``docs``, with the columns to ``keep``."""
    text = text_of()
    per_words = let(words_of(text), lambda words: F.struct(
        F.size(words).cast("long").alias("n_words"), F.length(F.array_join(words, "")).cast("long").alias("word_chars"),
        _repeating_windows(words).alias("windows")))
    lines = F.filter(F.split(text, "\n"), lambda x: x.rlike("[^\\x20\\x09-\\x0D]"))
    per_lines = let(lines, lambda x: F.struct(
        F.size(x).cast("long").alias("n_lines"), (F.size(x) - F.size(F.array_distinct(x))).cast("long").alias("n_dup_lines")))
    measured = stored(docs.select(
        "row_key", *keep, per_words.alias("w"), per_lines.alias("l"), F.regexp_count(text, F.lit("[#*$%&|<>]")).cast("long").alias("n_symbols"),
        F.regexp_count(text, F.lit("!")).cast("long").alias("n_exclamations"),
    ).select("row_key", *keep, "w.*", "l.*", "n_symbols", "n_exclamations"), "measurements")
    repeated = count_repeated_words(measured.where("windows is not null"))
    return measured.drop("windows").join(repeated, "row_key", "left").fillna(0, ["n_repeat_words"])


def write_ledger(measured: DataFrame) -> DataFrame:
    """``measured`` with ``fail_bits``: bit k is set if rule k fails the document."""
    bits = [F.when(F.expr(rule), F.lit(1 << k)).otherwise(F.lit(0)) for k, (_, rule) in enumerate(RULES)]
    total = bits[0]
    for bit in bits[1:]:
        total = total.bitwiseOR(bit)
    return measured.withColumn("fail_bits", total.cast("long"))


def mask_of(policy: str) -> int:
    names = [name for name, _ in RULES]
    return sum(1 << names.index(rule) for rule in POLICIES[policy])


def passes(policy: str) -> Column:
    """Whether a document of the ledger fails no rule of the policy."""
    return F.col("fail_bits").bitwiseAND(F.lit(mask_of(policy))) == 0


def ablate(ledger: DataFrame, policy: str) -> DataFrame:
    """Per rule of the policy: documents that fail it, and those that only it rejects.

    The ledger is first reduced to one row per pattern of bits.
    """
    mask = mask_of(policy)
    patterns = ledger.groupBy(F.col("fail_bits").bitwiseAND(F.lit(mask)).alias("bits")).agg(F.count(F.lit(1)).alias("n"))
    rules = F.array(*[
        F.struct(F.lit(name).alias("rule"), F.lit(1 << k).cast("long").alias("bit"))
        for k, (name, _) in enumerate(RULES) if mask >> k & 1
    ])
    hit = F.col("r.bit").bitwiseAND(F.col("bits")) != 0
    return patterns.select("bits", "n", F.explode(rules).alias("r")).groupBy(F.col("r.rule").alias("rule")).agg(
        F.coalesce(F.sum(F.when(hit, F.col("n"))), F.lit(0)).alias("failed"),
        F.coalesce(F.sum(F.when(F.col("bits") == F.col("r.bit"), F.col("n"))), F.lit(0)).alias("failed_only_this"),
        F.bit_or(F.when(hit, F.col("bits"))).alias("fails_with"),
    )


def quality_ledger(spark: SparkSession, folder: str) -> DataFrame:
    """Measurements, failed rules and verdict of every document under policy v1."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text", F.monotonically_increasing_id().alias("row_key"))
    return write_ledger(measure(docs, "doc_id")).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
        (~passes("base")).alias("base_failed"), (passes("base") & passes("v1")).alias("kept"), "fail_bits",
    )


def keep_good(docs: DataFrame, policy: str = "v1") -> DataFrame:
    """The documents that fail no rule of the policy, with their own columns."""
    rows = keyed(docs, "documents")
    good = write_ledger(measure(rows)).where(passes(policy)).select("row_key")
    return as_given(rows.join(good, "row_key", "left_semi"), docs)
