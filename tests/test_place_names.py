"""Feeds that spell a place differently meet in one mart row (all rows invented)."""

from __future__ import annotations

import pytest

from golden import CONFIG, CONFIRMED, DEATHS, RECOVERED, feeds
from tallymart.plans.mart import MartValidationError, mart_frames
from tallymart.plans.place_names import SPELLINGS_TABLE, build_mart_conformed, conformed_feeds, replaced_spellings
from tallymart.plans.reconcile import name_variants
from tallymart.sources.store import TableStore


def rows(df):
    return sorted(map(tuple, df.collect()), key=repr)


def test_feeds_without_variants_give_the_plain_mart(spark, fresh):
    mart = build_mart_conformed(feeds(spark), TableStore(spark, fresh), CONFIG, view_name=None)
    assert rows(mart.view()) == rows(mart_frames(feeds(spark), CONFIG).view())


def test_spelling_of_the_donor_feed_wins(spark, fresh):
    confirmed = [*CONFIRMED, ("São X", "LAND", 1.0, 1.0, 1, 2, 3, 4), ("only here ", "Land", 2.0, 2.0, 1, 1, 1, 1)]
    deaths = [*DEATHS, ("São X ", "Land", 1.0, 1.0, 0, 1, 1, 1)]
    recovered = [*RECOVERED, ("são x", " land", 1.0, 1.0, 0, 0, 2, 2), ("Only Here", "land", 2.0, 2.0, 0, 0, 0, 1)]
    given = feeds(spark, confirmed, deaths, recovered)
    store = TableStore(spark, fresh)
    view = build_mart_conformed(given, store, CONFIG, view_name=None).view().where("country_region = 'Land'")
    totals = view.groupBy("province_state").sum("confirmed_cases", "death_cases", "recovered_cases")
    assert rows(totals) == [("São X ", 4, 1, 2), ("only here ", 1, 0, 1)]
    assert store.read(SPELLINGS_TABLE).count() == 3
    assert name_variants(conformed_feeds(given, replaced_spellings(given, CONFIG))).count() == 0


def test_two_spellings_with_different_rows_in_one_feed_fail(spark, fresh):
    confirmed = [*CONFIRMED, ("A", "Land", 1.0, 1.0, 1, 2, 3, 4), ("a", "Land", 1.0, 1.0, 1, 2, 3, 5)]
    with pytest.raises(MartValidationError):
        build_mart_conformed(feeds(spark, confirmed=confirmed), TableStore(spark, fresh), CONFIG, view_name=None)
    assert not TableStore(spark, fresh).exists("f_cases")
