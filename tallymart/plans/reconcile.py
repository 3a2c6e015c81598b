"""Cross-feed place checks: relabel, repair, reconciliation and name variants.

Set comparisons of place quadruples are done with one grouping over the
tagged union of both sides rather than a full outer join: grouping treats
NULL keys as equal (what the comparison needs) and partial-aggregates
before the shuffle.
"""

from __future__ import annotations

import unicodedata

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from tallymart.config import COUNTRY, DEFAULT, LAT, LONG, PROVINCE, MartConfig
from tallymart.functions.cleaning import normalize_unknown
from tallymart.operators.repair import relabel_province, repaired_coordinates, resolve_donors
from tallymart.operators.series import FEED, distinct_rows, series_of
from tallymart.sources.feeds import WideFeed

QUAD = (PROVINCE, COUNTRY, LAT, LONG)


def distinct_feed_rows(feed: WideFeed) -> DataFrame:
    """Identifier columns of the feed's distinct rows (exact repeats once)."""
    s = distinct_rows(series_of({feed.name: feed}))
    return s.df.select(*QUAD)


def relabel_country(feed: WideFeed, country: str, label: str = DEFAULT.unknown_label) -> DataFrame:
    """Distinct rows with the province set to ``label`` for ``country``."""
    rows = distinct_feed_rows(feed)
    matched = F.coalesce(F.col(COUNTRY) == F.lit(country), F.lit(False))
    return rows.select(relabel_province(country, label).alias(PROVINCE), COUNTRY, LAT, LONG,
                       matched.alias("changed"))


def repair_coordinates(feed: WideFeed, donor: WideFeed, config: MartConfig = DEFAULT) -> DataFrame:
    """Distinct relabelled rows with coordinates copied from the donor feed."""
    rows = relabel_country(feed, config.relabel_country(feed.name), config.unknown_label) \
        if config.relabel_country(feed.name) else distinct_feed_rows(feed)
    lat, long, hit = repaired_coordinates(resolve_donors(donor.df, config.repair_rules))
    return rows.select(PROVINCE, COUNTRY, lat.alias(LAT), long.alias(LONG), hit.alias("repaired"))


def compare_places(left: DataFrame, right: DataFrame, keys=QUAD) -> DataFrame:
    """Every key tuple of either side, labelled 'both', 'left_only' or
    'right_only'; NULLs equal NULLs."""
    tagged = left.select(*keys, F.lit(1).alias("_l"), F.lit(0).alias("_r")).unionByName(
        right.select(*keys, F.lit(0).alias("_l"), F.lit(1).alias("_r"))
    )
    sides = tagged.groupBy(*keys).agg(F.max("_l").alias("_l"), F.max("_r").alias("_r"))
    merge = (
        F.when((F.col("_l") == 1) & (F.col("_r") == 1), F.lit("both"))
        .when(F.col("_l") == 1, F.lit("left_only"))
        .otherwise(F.lit("right_only"))
    )
    return sides.select(*keys, merge.alias("_merge"))


def reconcile_locations(left: WideFeed, right: WideFeed) -> DataFrame:
    return compare_places(left.df.select(*QUAD), right.df.select(*QUAD))


def missing_locations(left: WideFeed, right: WideFeed) -> DataFrame:
    return reconcile_locations(left, right).where(F.col("_merge") != "both")


def mismatched_locations(repaired: WideFeed, donor: WideFeed, config: MartConfig = DEFAULT) -> DataFrame:
    """Places on one side only: ``repaired`` after relabel and coordinate
    repair (left) against the donor feed as given (right)."""
    left = repair_coordinates(repaired, donor, config).select(*QUAD)
    return compare_places(left, donor.df.select(*QUAD)).where(F.col("_merge") != "both")


@F.pandas_udf(StringType())
def name_key(s: pd.Series) -> pd.Series:
    """Comparison key of a place name: NFC form, trimmed, lower-cased."""
    return s.map(lambda v: None if v is None else unicodedata.normalize("NFC", v).strip().lower())


def name_variants(feeds: dict[str, WideFeed]) -> DataFrame:
    """Keys with more than one exact spelling across the feeds.

    Only the distinct spellings reach the Python key function.
    """
    spellings = None
    for w in feeds.values():
        part = w.df.select(COUNTRY, PROVINCE)
        spellings = part if spellings is None else spellings.unionByName(part)
    spellings = spellings.distinct()
    keyed = spellings.select(
        name_key(F.col(COUNTRY)).alias("country_key"), name_key(F.col(PROVINCE)).alias("province_key")
    )
    return keyed.groupBy("country_key", "province_key").agg(F.count(F.lit(1)).alias("n_spellings")).where(
        F.col("n_spellings") > 1
    )


def region_fanout(feeds: dict[str, WideFeed], config: MartConfig = DEFAULT) -> DataFrame:
    """Places (province read with the unknown label) with several coordinate pairs."""
    rows = None
    for name, w in feeds.items():
        part = w.df.select(
            F.lit(name).alias(FEED),
            COUNTRY,
            normalize_unknown(F.col(PROVINCE), config.unknown_value, config.unknown_label).alias(PROVINCE),
            LAT,
            LONG,
        )
        rows = part if rows is None else rows.unionByName(part)
    per_place = rows.groupBy(COUNTRY, PROVINCE).agg(
        F.count_distinct(F.struct(LAT, LONG)).alias("n_pairs"),
        F.array_sort(F.collect_set(FEED)).alias("feeds"),
    )
    return per_place.where(F.col("n_pairs") > 1).select(COUNTRY, PROVINCE, F.col("n_pairs").cast("bigint"), "feeds")


def unknown_merge(feeds: dict[str, WideFeed], config: MartConfig = DEFAULT) -> DataFrame:
    """Countries with both a NULL-province and an 'Unknown' row in one feed."""
    rows = None
    for name, w in feeds.items():
        relabel = config.relabel_country(name)
        prov = relabel_province(relabel, config.unknown_label) if relabel else F.col(PROVINCE)
        part = w.df.select(F.lit(name).alias(FEED), COUNTRY, prov.alias(PROVINCE), LAT, LONG)
        rows = part if rows is None else rows.unionByName(part)
    unknown = rows.where(F.col(PROVINCE).isNull() | (F.col(PROVINCE) == F.lit(config.unknown_value)))
    per_country = unknown.groupBy(FEED, COUNTRY).agg(
        F.count_if(F.col(PROVINCE).isNull()).alias("_null"),
        F.count_if(F.col(PROVINCE) == F.lit(config.unknown_value)).alias("_unknown"),
        F.count_distinct(F.struct(LAT, LONG)).alias("_pairs"),
    )
    return per_country.where((F.col("_null") > 0) & (F.col("_unknown") > 0)).select(
        FEED, COUNTRY, (F.col("_pairs") == 1).alias("same_coordinates")
    )
