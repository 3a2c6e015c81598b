"""Build the mart although some places are faulty.

One wrong row makes :func:`~tallymart.plans.mart.build_mart` reject a whole delivery.  Here the
places that break a rule are set aside first, in all feeds, and the mart is built from the others.
What was set aside is published with the mart, each row with its reasons.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallymart.config import COUNTRY, DEFAULT, LAT, LONG, PROVINCE, MartConfig
from tallymart.functions.cleaning import normalize_unknown
from tallymart.operators.repair import donor_pairs, repaired_coordinates, resolve_donors, rule_match
from tallymart.operators.series import CONFLICT, COUNTS, FEED, SeriesSet, series_of, unique_locations
from tallymart.plans.landing import relabel_key
from tallymart.plans.mart import VIEW_NAME, build_mart, place_coordinates, place_days
from tallymart.sources.delivered import SeriesFeed
from tallymart.sources.feeds import WideFeed
from tallymart.sources.store import TableStore, checkpoint_root, materialize

QUARANTINE_TABLE = "quarantine"
#: Province of a place, with all unknown ones under one label.
PLACE = "place"


def _place(config: MartConfig) -> Column:
    return normalize_unknown(F.col(PROVINCE), config.unknown_value, config.unknown_label)


def _flagged_rows(feeds: dict[str, WideFeed], config: MartConfig) -> SeriesSet:
    """Relabelled and repaired rows, one per location, with what is wrong with their location."""
    s = unique_locations(series_of(feeds), relabel_key(config))
    rows = s.df.withColumn("donors_differ", F.lit(False))
    if config.donor_feed in feeds and config.repair_feed in feeds:
        donor, own = feeds[config.donor_feed].df, F.col(FEED) == config.repair_feed
        unsure = [config.repair_rules[r["rule"]] for r in donor_pairs(donor, config.repair_rules).where("n_pairs > 1").collect()]
        lat, long, _ = repaired_coordinates(resolve_donors(donor, config.repair_rules, skip_conflicts=True), own)
        matches = reduce(lambda a, b: a | b, [F.coalesce(rule_match(r), F.lit(False)) for r in unsure], F.lit(False))
        rows = rows.withColumns({LAT: lat, LONG: long, "donors_differ": own & matches})
    return s.with_df(materialize(rows.withColumn(PLACE, _place(config)), "flagged", checkpoint_root(rows.sparkSession)))


def judged_places(s: SeriesSet, config: MartConfig = DEFAULT) -> DataFrame:
    """``country_region``, ``place`` and its ``reasons`` for every place of flagged rows; a good one has none."""
    limit = config.max_name_length
    of_rows = {
        "two different rows in one feed": F.col(CONFLICT),
        "donors have different coordinates": F.col("donors_differ"),
        "name missing or too long": F.col(COUNTRY).isNull() | (F.length(COUNTRY) > limit) | (F.length(PLACE) > limit),
    }
    reasons = F.array_compact(F.array(*[F.when(when, F.lit(text)) for text, when in of_rows.items()]))
    rows = s.df.select(COUNTRY, PLACE, F.explode_outer(reasons).alias("reason"))
    empty = F.exists("days", lambda day: reduce(lambda a, b: a | b, [day[m].isNull() for _, m in config.measures]))
    several = place_coordinates(s, config).where("fanout").select(COUNTRY, PROVINCE, F.lit("several coordinate pairs"))
    missing = place_days(s, config).where(empty).select(COUNTRY, PROVINCE, F.lit("a day without any count"))
    return rows.union(several).union(missing).groupBy(COUNTRY, PLACE).agg(F.array_sort(F.collect_set("reason")).alias("reasons"))


def build_mart_quarantine(feeds: dict[str, WideFeed], store: TableStore, config: MartConfig = DEFAULT,
                          view_name: str | None = VIEW_NAME) -> DataFrame:
    """Build the mart from the good places; report all places with their totals.

    Returns ``country_region``, ``province_state``, ``loaded`` and the totals ``confirmed``, ``recovered``
    and ``deaths`` in the star view, which are NULL for a place that was set aside.  All rows of the donor feed
    give coordinates, set aside or not.  The table ``quarantine`` has each different row set aside, as it was given, and
    is replaced together with the mart.  If no place is good, the build fails and old tables stay.
    """
    s = _flagged_rows(feeds, config)
    spark = s.df.sparkSession
    places = materialize(judged_places(s, config), "places", checkpoint_root(spark)).withColumnsRenamed({COUNTRY: "_country", PLACE: "_place"})
    same = F.col(COUNTRY).eqNullSafe(F.col("_country")) & (F.col(PLACE) == F.col("_place"))
    faulty = places.where(F.size("reasons") > 0)
    good = s.df.join(faulty, same, "left_anti").withColumnRenamed(COUNTS, "counts")
    kept = {f: SeriesFeed(f, good.where(F.col(FEED) == f).select(PROVINCE, COUNTRY, LAT, LONG, "counts"), (), axis) for f, axis in s.axes.items()}
    # A given row finds its place by the province that it gets in the mart.
    given = series_of(feeds).df
    given = given.select("*", relabel_key(config).alias("_relabelled")).withColumn(PLACE, normalize_unknown(F.col("_relabelled"), config.unknown_value, config.unknown_label))
    aside = given.join(faulty, same).select(FEED, PROVINCE, COUNTRY, LAT, LONG, COUNTS, "reasons").dropDuplicates()
    mart = build_mart(kept, store, config, repair=False, view_name=view_name, also={QUARANTINE_TABLE: aside})
    totals = mart.view().groupBy(COUNTRY, PROVINCE).agg(
        *[F.sum(config.measure(f)).alias(f) for f in ("confirmed", "recovered", "deaths")])
    found = places.join(totals.withColumnRenamed(PROVINCE, PLACE), same, "left")
    return found.select(F.col("_country").alias(COUNTRY), F.col("_place").alias(PROVINCE), (F.size("reasons") == 0).alias("loaded"), "confirmed", "recovered", "deaths")
