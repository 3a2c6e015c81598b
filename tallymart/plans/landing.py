"""Landing build: wide cumulative feeds to long tables of daily changes.

Per feed, in this order:

1. exact repeated rows count once; two different rows for one place
   (country, province after the relabel) are an error;
2. on the repaired feed only: relabel the country reported as a whole, then
   copy drifting coordinates from the donor feed;
3. daily change = count minus the previous day column's count (the first
   day keeps its count), NULL if either is NULL, negatives floored at 0;
4. a NULL or 'Unknown' province becomes 'UNK'.

Steps 1-2 run at place grain (one row per place and feed); step 3 happens
while the arrays are exploded, so the long table is never shuffled.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallymart.config import COUNTRY, DEFAULT, LAT, LONG, PROVINCE, MartConfig
from tallymart.functions.cleaning import normalize_unknown
from tallymart.operators.repair import repaired_coordinates, resolve_donors
from tallymart.operators.series import (
    CONFLICT,
    FEED,
    SeriesSet,
    distinct_rows,
    explode_days,
    fail_on_conflicts,
    series_of,
    unique_locations,
)
from tallymart.sources.feeds import WideFeed

LANDING_COLUMNS = (FEED, PROVINCE, COUNTRY, LAT, LONG, "date", "delta")


def relabel_key(config: MartConfig) -> F.Column:
    """Province after the per-feed country relabel."""
    expr = F.col(PROVINCE)
    for feed, country in config.relabel:
        expr = F.when(
            (F.col(FEED) == F.lit(feed)) & (F.col(COUNTRY) == F.lit(country)),
            F.lit(config.unknown_label),
        ).otherwise(expr)
    return expr


def clean_series(feeds: dict[str, WideFeed], config: MartConfig = DEFAULT, *,
                 repair: bool = True, check: bool = True, lenient: bool = False) -> SeriesSet:
    """Steps 1-2: unique, relabelled and repaired place rows of every feed.

    With ``check`` the plan fails lazily on a place with two different rows;
    without it the caller checks :func:`~tallymart.operators.series.conflicts`.
    ``lenient`` only removes exact repeats and keeps every distinct row, for
    reports that count rule breaches instead of failing on them.
    """
    if lenient:
        s = distinct_rows(series_of(feeds))
        s = s.with_df(s.df.withColumn(PROVINCE, relabel_key(config)))
    else:
        s = unique_locations(series_of(feeds), relabel_key(config))
        if check:
            s = fail_on_conflicts(s)
    if repair and config.repair_rules and config.repair_feed in feeds and config.donor_feed in feeds:
        donors = resolve_donors(feeds[config.donor_feed].df, config.repair_rules, skip_conflicts=lenient)
        applies = F.col(FEED) == F.lit(config.repair_feed)
        lat, long, _ = repaired_coordinates(donors, applies)
        s = s.with_df(s.df.withColumns({LAT: lat, LONG: long}))
    return s


def landing_rows(s: SeriesSet, config: MartConfig = DEFAULT, start=None, end=None) -> DataFrame:
    """Steps 3-4: long landing rows (feed, place, date, floored delta) of the days from ``start`` to ``end``."""
    if CONFLICT in s.df.columns:
        s = s.with_df(s.df.drop(CONFLICT))
    long_rows = explode_days(s, signed=False, keep_counts=False, start=start, end=end)
    return long_rows.select(
        FEED,
        normalize_unknown(F.col(PROVINCE), config.unknown_value, config.unknown_label).alias(PROVINCE),
        COUNTRY,
        LAT,
        LONG,
        "date",
        "delta",
    )


def build_landing_rows(feeds: dict[str, WideFeed], config: MartConfig = DEFAULT,
                       repair: bool = True, start=None, end=None) -> DataFrame:
    """Landing rows of all feeds from ``start`` to ``end``, failing lazily on duplicate places."""
    return landing_rows(clean_series(feeds, config, repair=repair), config, start, end)


def landing_table_name(feed: str) -> str:
    return f"landing_{feed}"
