"""One spelling for every place in all feeds.

Feeds spell some places differently: other case, spaces around the name, another Unicode form.  The mart
compares names exactly, so such a place would have its cases in one row and its recoveries in another.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallymart.config import COUNTRY, DEFAULT, LAT, LONG, PROVINCE, MartConfig
from tallymart.plans.mart import VIEW_NAME, Mart, build_mart
from tallymart.plans.reconcile import name_key
from tallymart.sources.delivered import SeriesFeed
from tallymart.sources.feeds import WideFeed
from tallymart.sources.store import TableStore, checkpoint_root, materialize

SPELLINGS_TABLE = "replaced_spellings"
#: Columns of a replacement: the place as it is called from now on.
NEW_COUNTRY, NEW_PROVINCE = "new_country_region", "new_province_state"


def replaced_spellings(feeds: dict[str, WideFeed], config: MartConfig = DEFAULT) -> DataFrame:
    """Every place whose name changes, as spelt now, with its new names.

    Names are alike when equal in NFC form, trimmed and in lower case.  Alike countries take one spelling, and so
    do alike provinces of alike countries: the donor feed's, else that of the first other feed that
    has one; of several in one feed, the smallest by code points.  A NULL province stays NULL.
    """
    order = [config.donor_feed, *(f for f in config.feeds if f != config.donor_feed)]
    places = None
    for rank, feed in enumerate(f for f in order if f in feeds):
        part = feeds[feed].df.select(COUNTRY, PROVINCE, F.lit(rank).alias("rank"))
        places = part if places is None else places.union(part)
    places = places.groupBy(COUNTRY, PROVINCE).agg(F.min("rank").alias("rank"))
    keyed = places.withColumns({"country_key": name_key(F.col(COUNTRY)), "province_key": name_key(F.col(PROVINCE))})
    keyed = materialize(keyed, "spellings", checkpoint_root(places.sparkSession))

    def chosen(name: str, new: str, *keys: str) -> DataFrame:
        """The spelling of each group that has several."""
        groups = keyed.where(F.col(name).isNotNull()).groupBy(*keys).agg(
            F.min(F.struct("rank", name))[name].alias(new), (F.min(name) != F.max(name)).alias("several"))
        return groups.where("several").drop("several")

    named = keyed.join(chosen(COUNTRY, NEW_COUNTRY, "country_key"), "country_key", "left").join(
        chosen(PROVINCE, NEW_PROVINCE, "country_key", "province_key"), ["country_key", "province_key"], "left")
    new = named.select(COUNTRY, PROVINCE, F.coalesce(NEW_COUNTRY, COUNTRY).alias(NEW_COUNTRY), F.coalesce(NEW_PROVINCE, PROVINCE).alias(NEW_PROVINCE))
    return new.where((F.col(COUNTRY) != F.col(NEW_COUNTRY)) | (F.col(PROVINCE) != F.col(NEW_PROVINCE)))


def conformed_feeds(feeds: dict[str, WideFeed], replaced: DataFrame) -> dict[str, WideFeed]:
    """The feeds with the names in ``replaced`` put in place of the old ones."""
    old = replaced.withColumnsRenamed({COUNTRY: "_country", PROVINCE: "_province"})
    same = (F.col(COUNTRY) == F.col("_country")) & F.col(PROVINCE).eqNullSafe(F.col("_province"))

    def conformed(feed: WideFeed) -> SeriesFeed:
        # The day cells travel as one array, not as a thousand columns.
        rows = feed.df.select(PROVINCE, COUNTRY, LAT, LONG, feed.counts().alias("counts")).join(old, same, "left")
        found = F.col("_country").isNotNull()
        return SeriesFeed(feed.name, rows.select(
            F.when(found, F.col(NEW_PROVINCE)).otherwise(F.col(PROVINCE)).alias(PROVINCE),
            F.when(found, F.col(NEW_COUNTRY)).otherwise(F.col(COUNTRY)).alias(COUNTRY), LAT, LONG, "counts"), (), feed.dates)

    return {name: conformed(feed) for name, feed in feeds.items()}


def build_mart_conformed(feeds: dict[str, WideFeed], store: TableStore, config: MartConfig = DEFAULT,
                         view_name: str | None = VIEW_NAME) -> Mart:
    """Build the mart from feeds with one spelling per place.

    The table ``replaced_spellings`` is published together with the mart.  All rules hold for the new names: if one feed
    has different rows for two spellings of a place, the build fails and old tables stay.
    """
    replaced = materialize(replaced_spellings(feeds, config), "replaced", checkpoint_root(store.spark))
    return build_mart(conformed_feeds(feeds, replaced), store, config, view_name=view_name, also={SPELLINGS_TABLE: replaced})
