"""Worked-out results on feeds that break a rule or have odd rows (all invented)."""

from __future__ import annotations

import datetime as dt

from golden import CONFIG, CONFIRMED, DEATHS, feeds
from tallymart.plans import mart, quality, reports
from tallymart.plans.landing import clean_series
from tallymart.sources.queries import read_query
from tallymart.sources.store import TableStore


def totals(view):
    return {r["country_region"]: r["n"] for r in view.groupBy("country_region").agg({"confirmed_cases": "sum"}).withColumnRenamed("sum(confirmed_cases)", "n").collect()}


def test_region_build_leaves_the_view_right(spark, fresh):
    store = TableStore(spark, fresh)
    before = totals(mart.build_mart(feeds(spark), store, CONFIG, view_name=None).view())
    more = feeds(spark, confirmed=[*CONFIRMED, (None, "Andorra", 42.5, 1.5, 1, 1, 1, 1)])
    regions = mart.build_mart(more, store, CONFIG, view_name=None, tables=(mart.REGION_TABLE,)).region
    assert regions.where("country_region = 'Andorra'").count() == 1
    assert totals(mart.published_mart(store, CONFIG).view()) == before
    mart.build_mart(more, store, CONFIG, view_name=None, tables=(mart.FACT_TABLE,))
    assert totals(mart.published_mart(store, CONFIG).view()) == before | {"Andorra": 1}


def test_region_build_keeps_every_coordinate_pair(spark, fresh):
    built = mart.build_mart(feeds(spark), TableStore(spark, fresh), CONFIG, repair=False, view_name=None, tables=(mart.REGION_TABLE,))
    assert built.region.where("country_region = 'Syria'").count() == 2


def test_conflicting_donors_are_reported_not_raised(spark):
    deaths = [*DEATHS, ("Aleppo", "Syria", 36.25, 37.125, 0, 0, 0, 0)]
    assert quality.check_constraints(feeds(spark, deaths=deaths), CONFIG).count() > 0


def test_week_across_new_year_is_one_row(spark):
    m = mart.mart_frames(feeds(spark), CONFIG)
    got = reports.weekly_country_totals(m.fact, m.region, m.dates).where("country_region = 'Syria'").orderBy("week_start").collect()
    assert [(r["week_start"], r["confirmed"]) for r in got] == [(dt.date(2020, 12, 27), 5), (dt.date(2021, 1, 3), 3)]


def test_growth_averages_the_days_there_are(spark):
    days = [("a", dt.date(2021, 1, d), n) for d, n in ((1, 70), (2, 10), (7, 30), (8, 5))]
    got = reports.country_growth(spark.createDataFrame(days, "country_region string, date date, confirmed bigint")).orderBy("date").collect()
    assert [r["confirmed_avg"] for r in got] == [70, 40, 110 / 3, 15]


def test_coordinate_pairs_of_places(spark):
    got = {r["country_region"]: r for r in mart.coordinate_pairs(clean_series(feeds(spark), CONFIG, repair=False), CONFIG).where("province_state = 'UNK'").collect()}
    assert [tuple(p) for p in got["Syria"]["coordinates"]] == [(34.75, 39.0), (34.8125, 38.9375)] and got["Syria"]["several"]
    assert [tuple(p) for p in got["China"]["coordinates"]] == [(None, None)] and not got["China"]["several"]


def test_query_text_may_break_lines(spark):
    assert read_query(spark, "select\n1").first()[0] == 1
