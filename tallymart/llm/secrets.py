"""Secrets in text, with credentials linked from parts that stand close together.

Strong patterns count on their own.  Weak ones, a login name, a short password entry or
a secret key, also occur in harmless text.  They are reported only if a part that completes
them lies within ``REACH`` characters: a login needs a secret nearby, a password
entry needs a login, an access key or a server address, and a secret key needs the id of
its access key.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tallymart.llm.common import read_table, stored, text_of

VALUE = "([A-Za-z0-9+/_.=-]+)"
SET = "[\"']?\\x20*[:=]\\x20*[\"']?"
#: Where a name may begin: also after a prefix such as DB_.
NAME = "(?<![A-Za-z0-9])"
#: Where 40 characters stand alone that are no hexadecimal digest.
BARE = "(?<![A-Za-z0-9+/])(?=[A-Za-z0-9+/]{40}(?![A-Za-z0-9+/=_-]))(?!(?-i:[0-9a-f]{40}))"

#: Kinds in the order they are listed: name, pattern, least length, and whether the length is group 2's.
STRONG: list[tuple[str, str, int, bool]] = [
    ("assign", f"(?i)(password|passwd|secret|token|api_?key){SET}{VALUE}", 6, True),
    ("access", "AKIA[A-Z0-9]+", 20, False),
    ("hex", "[0-9a-f]{24,}", 24, False),
]
WEAK: list[tuple[str, str, int, bool]] = [
    ("login", f"(?i){NAME}(user|username|user_id|login|client_id){SET}{VALUE}", 3, True),
    ("entry", f"(?i){NAME}(pwd|pass|passphrase|auth|credential|private_key){SET}{VALUE}", 4, True),
    ("secret_key", f"(?i)(secret[_-]?(?:access[_-]?)?key{SET}|{BARE}){VALUE}", 16, True),
]
#: Server addresses complete a credential and are not secrets themselves.
ENDPOINT = ("endpoint", f"(?i){NAME}(jdbc:|https?://|ssh://|ftp://|postgres://|mysql://|s3://|host(?:name)?\\x20*[:=]\\x20*)([^\\s\"'<>]+)", 1, True)
KINDS = [*STRONG, *WEAK, ENDPOINT]

#: Kinds that complete each weak kind.
COMPLETED_BY = {"login": ["assign", "hex", "entry"], "entry": ["login", "access", "endpoint"], "secret_key": ["access"]}
#: Characters at most from the end of one part to the start of the next that belongs to it.
REACH = 200


def _matches(text: Column, place: int, pattern: str, least: int, by_value: bool) -> Column:
    """All matches of one kind: the length before each since the last match, its own length, and whether it counts."""
    p = F.lit(pattern)
    whole = F.regexp_extract_all(text, p, F.lit(0))
    value = F.regexp_extract_all(text, p, F.lit(2)) if by_value else whole
    pairs = F.arrays_zip(F.split(text, pattern, -1).alias("gap"), whole.alias("hit"), value.alias("value"))
    found = F.transform(
        F.filter(pairs, lambda x: x["hit"].isNotNull()),
        lambda x: F.struct(
            F.lit(place).alias("kind"), F.length(x["gap"]).alias("gap"), F.length(x["hit"]).alias("size"),
            (F.length(x["value"]) >= least).alias("counts"),
        ),
    )
    return F.when(text.rlike(pattern), found).otherwise(F.array().cast("array<struct<kind:int,gap:int,size:int,counts:boolean>>"))


def find_parts(docs: DataFrame) -> DataFrame:
    """One row per part that counts: ``row_key``, ``kind`` (place in ``KINDS``), ``start`` and ``end``.

    A running sum over the gaps and lengths of one kind in one document gives the
    places in code points.
    """
    before = Window.partitionBy("row_key", "kind").orderBy("i")
    end = F.sum(F.col("gap") + F.col("size")).over(before)
    return (
        docs.select("row_key", F.posexplode("matches").alias("i", "m")).select("row_key", "i", "m.*")
        .withColumn("end", end.cast("long")).where("counts")
        .select("row_key", "kind", (F.col("end") - F.col("size")).alias("start"), "end")
    )


def link_parts(parts: DataFrame) -> DataFrame:
    """The weak parts that have a completing part within reach.

    Texts are cut into stretches of ``REACH`` characters.  A weak part looks into the
    stretches that it covers and both neighbours, so the join is on equal keys.
    """
    names = [k[0] for k in KINDS]
    needs = F.create_map(*[x for weak, by in COMPLETED_BY.items() for x in (
        F.lit(names.index(weak)), F.array(*[F.lit(names.index(k)) for k in by]))])
    first, last = F.floor(F.col("start") / REACH), F.floor(F.col("end") / REACH)
    weak = parts.where(F.col("kind").isin([names.index(k) for k in COMPLETED_BY])).select(
        "*", needs[F.col("kind")].alias("needs"), F.explode(F.sequence(first - 1, last + 1)).alias("stretch"))
    other = parts.select("row_key", F.explode(F.sequence(first, last)).alias("stretch"), F.col("kind").alias("by"), F.col("start").alias("at"), F.col("end").alias("to"))
    near = (F.greatest(weak["start"] - other["to"], other["at"] - weak["end"]) <= REACH) & F.array_contains(weak["needs"], other["by"])
    same = (weak["row_key"] == other["row_key"]) & (weak["stretch"] == other["stretch"])
    return weak.join(other, same & near, "left_semi").select("row_key", "kind", "start", "end").distinct()


def find_secrets(docs: DataFrame) -> DataFrame:
    """Spans of secrets in every row of ``docs`` (``doc_id``, ``text``).

    Returns ``row_key``, ``doc_id`` and ``spans``: an array of (``start``, ``kind``,
    ``end``) in order, with ``kind`` as place in ``KINDS`` and code points that exclude
    the end.  Null texts count as empty; texts without a secret get an empty array.
    """
    text = text_of()
    kinds = [_matches(text, i, *k[1:]) for i, k in enumerate(KINDS)]
    scanned = stored(docs.select(F.monotonically_increasing_id().alias("row_key"), "doc_id", F.concat(*kinds).alias("matches")), "secrets")
    parts = stored(find_parts(scanned.where(F.size("matches") > 0)), "secret-parts")
    found = parts.where(F.col("kind") < len(STRONG)).unionByName(link_parts(parts))
    spans = found.groupBy("row_key").agg(F.sort_array(F.collect_list(F.struct("start", "kind", "end"))).alias("spans"))
    empty = F.array().cast("array<struct<start:bigint,kind:int,end:bigint>>")
    return scanned.select("row_key", "doc_id").join(spans, "row_key", "left").withColumn("spans", F.coalesce("spans", empty))


def as_text(spans: Column) -> Column:
    """``kind:start:end`` of each span, comma-joined."""
    names = F.array(*[F.lit(k[0]) for k in KINDS])
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", F.get(names, s["kind"]), s["start"], s["end"])), ",")


def secret_spans(spark: SparkSession, folder: str) -> DataFrame:
    """Secrets of every document: counts and a digest of the strong kinds, and all spans."""
    found = find_secrets(read_table(spark, folder, "documents").select("doc_id", "text"))
    count = lambda k: F.size(F.filter("spans", lambda s: s["kind"] == k)).cast("long")
    strong = F.filter("spans", lambda s: s["kind"] < len(STRONG))
    return found.select(
        "doc_id", *[count(i).alias(f"n_{k[0]}") for i, k in enumerate(STRONG)],
        F.sha2(as_text(strong), 256).alias("base_sha256"), as_text(F.col("spans")).alias("spans"),
    )
