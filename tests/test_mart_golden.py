"""The mart built from the small invented feeds matches worked-out values."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from golden import CONFIG, CONFIRMED, feeds
from tallymart.plans import mart, quality, reconcile, reports
from tallymart.sources.feeds import wide_feed
from tallymart.plans.landing import build_landing_rows
from tallymart.sources.store import TableStore

D = [dt.date(2020, 12, 30), dt.date(2020, 12, 31), dt.date(2021, 1, 1), dt.date(2021, 1, 3)]


def deltas(landing, feed, country, province):
    rows = (
        landing.where((F.col("feed") == feed) & (F.col("country_region") == country)
                      & (F.col("province_state") == province))
        .orderBy("date").select("delta").collect()
    )
    return [r[0] for r in rows]


def test_landing_deltas(spark):
    landing = build_landing_rows(feeds(spark), CONFIG).cache()
    assert deltas(landing, "confirmed", "Canada", "Ontario") == [10, 5, 0, 8]
    assert deltas(landing, "deaths", "Canada", "Ontario") == [1, 0, 1, 0]
    assert deltas(landing, "recovered", "Canada", "Ontario") == []
    assert deltas(landing, "recovered", "Canada", "UNK") == [4, 2, 3, 0]
    assert deltas(landing, "recovered", "China", "Hebei") == [0, 1, 0, 2]
    assert deltas(landing, "confirmed", "China", "UNK") == [0, 2, 0, 1]
    assert deltas(landing, "confirmed", "Korea, South", "UNK") == [5, None, None, 2]
    assert deltas(landing, "recovered", "Syria", "UNK") == [0, 1, 0, 1]
    counts = {r["feed"]: r["count"] for r in landing.groupBy("feed").count().collect()}
    assert counts == {"confirmed": 20, "deaths": 20, "recovered": 20}


def test_repair_copies_donor_coordinates(spark):
    landing = build_landing_rows(feeds(spark), CONFIG)
    hebei = landing.where("feed = 'recovered' AND province_state = 'Hebei'").select("lat", "long").distinct().collect()
    syria = landing.where("feed = 'recovered' AND country_region = 'Syria'").select("lat", "long").distinct().collect()
    assert [tuple(r) for r in hebei] == [(39.5, 116.125)]
    assert [tuple(r) for r in syria] == [(34.75, 39.0)]


def test_mart_tables_and_view(spark):
    m = mart.mart_frames(feeds(spark), CONFIG)
    region = [tuple(r) for r in m.region.orderBy("sk_region").select("sk_region", "country_region", "province_state").collect()]
    assert region == [
        (1, "Canada", "Ontario"), (2, "Canada", "UNK"), (3, "China", "Hebei"),
        (4, "China", "UNK"), (5, "Korea, South", "UNK"), (6, "Syria", "UNK"),
    ]
    assert m.dates.count() == 5  # includes the skipped 2021-01-02
    assert m.fact.count() == 24
    assert m.view().count() == 24


def test_country_report_and_kpis(spark):
    view = mart.mart_frames(feeds(spark), CONFIG).view()
    rep = [tuple(r) for r in reports.country_report(view).orderBy("ordinal").collect()]
    assert rep == [
        (1, "Canada", 23, 9, 2), (2, "China", 9, 3, 1), (3, "Korea, South", 7, 4, 2), (4, "Syria", 8, 2, 1),
    ]
    kpi = reports.kpi_totals(reports.country_report(view, "2021-01-01")).first()
    assert (kpi["confirmed"], kpi["recovered"], kpi["deaths"]) == (21, 8, 4)
    syria = reports.country_report(view, country="Syria").collect()
    assert [tuple(r) for r in syria] == [(4, "Syria", 8, 2, 1)]  # ordinal given before the filter
    empty = reports.kpi_totals(reports.country_report(view, "2021-01-03", "2021-01-01")).first()
    assert (empty["confirmed"], empty["confirmed_text"]) == (0, "0")


def test_running_totals_keep_history(spark):
    view = mart.mart_frames(feeds(spark), CONFIG).view()
    running = [tuple(r) for r in reports.running_totals(reports.daily_totals(view)).orderBy("date").collect()]
    assert running == [(D[0], 18, 1, 5), (D[1], 26, 2, 10), (D[2], 31, 4, 14), (D[3], 47, 6, 18)]
    series = reports.cumulative_series(view, "2021-01-01")
    got = {(r["date"], r["variable"]): r["value"] for r in series.collect()}
    assert len(got) == 6
    assert got[(D[2], "confirmed_acu")] == 31 and got[(D[3], "recovered_acu")] == 18


def test_reconciliation(spark):
    f = feeds(spark)
    merged = reconcile.reconcile_locations(f["recovered"], f["confirmed"])
    counts = {r["_merge"]: r["count"] for r in merged.groupBy("_merge").count().collect()}
    assert counts == {"both": 2, "left_only": 3, "right_only": 3}
    left = reconcile.mismatched_locations(f["recovered"], f["deaths"], CONFIG)
    assert sorted((r["country_region"], r["province_state"], r["_merge"]) for r in left.collect()) == [
        ("Canada", "Ontario", "right_only"), ("Canada", "UNK", "left_only"),
    ]


def test_fanout_without_repair(spark):
    m = mart.mart_frames(feeds(spark), CONFIG, repair=False, on_conflict="keep")
    assert m.region.count() == 8
    assert m.fact.count() == 32
    kpi = reports.kpi_totals(reports.country_report(m.view())).first()
    assert (kpi["confirmed"], kpi["recovered"], kpi["deaths"]) == (61, 23, 8)


def test_fanout_is_an_error_by_default(spark, fresh):
    with pytest.raises(mart.MartValidationError, match="coordinate pairs"):
        mart.build_mart(feeds(spark), TableStore(spark, fresh), CONFIG, repair=False)


def test_build_publishes_and_reruns_identically(spark, fresh):
    store = TableStore(spark, fresh)
    first = mart.build_mart(feeds(spark), store, CONFIG)
    a = sorted(tuple(r) for r in first.view().collect())
    second = mart.build_mart(feeds(spark), store, CONFIG)
    b = sorted(tuple(r) for r in second.view().collect())
    assert a == b and len(a) == 24
    totals = {r["metric"]: r["balanced"] for r in quality.reconcile_fact_totals(second, CONFIG).collect()}
    assert totals == {"confirmed": True, "deaths": True, "recovered": True}


def test_rejected_build_keeps_old_tables(spark, fresh):
    store = TableStore(spark, fresh)
    mart.build_mart(feeds(spark), store, CONFIG)
    before = store.current()
    # An invented second, different row for Ontario in the confirmed feed.
    bad = CONFIRMED + [("Ontario", "Canada", 51.25, -85.25, 10, 15, 12, 21)]
    with pytest.raises(mart.MartValidationError, match="two different rows"):
        mart.build_mart(feeds(spark, confirmed=bad), store, CONFIG)
    assert store.current() == before


def test_exact_repeats_count_once_and_order_does_not_matter(spark):
    base = mart.mart_frames(feeds(spark), CONFIG).view()
    expected = sorted(tuple(r) for r in base.collect())
    shuffled_schema = "country_region string, d_1_3_21 bigint, lat double, d_12_31_20 bigint, province_state string, long double, d_1_1_21 bigint, d_12_30_20 bigint"
    def reorder(r):
        return (r[1], r[7], r[2], r[5], r[0], r[3], r[6], r[4])
    confirmed = [reorder(r) for r in reversed(CONFIRMED + CONFIRMED[:2])]
    f = feeds(spark)
    f["confirmed"] = wide_feed("confirmed", spark.createDataFrame(confirmed, shuffled_schema))
    got = sorted(tuple(r) for r in mart.mart_frames(f, CONFIG).view().collect())
    assert got == expected


def test_batch_requests_all_countries_and_one_country(spark):
    from tallymart.plans import requests

    view = mart.mart_frames(feeds(spark), CONFIG).view()
    # invented dashboard requests: all countries (sentinel and NULL), one country, reversed range
    asked = spark.createDataFrame(
        [(1, "Todos", None, None), (2, None, dt.date(2021, 1, 1), None), (3, "Syria", None, None),
         (4, "Canada", dt.date(2021, 1, 3), dt.date(2021, 1, 1))],
        "request_id bigint, country string, start_date date, end_date date",
    )
    kpis = {r["request_id"]: (r["confirmed"], r["recovered"], r["deaths"])
            for r in requests.batch_kpis(view, asked).collect()}
    assert kpis == {1: (47, 18, 6), 2: (21, 8, 4), 3: (8, 2, 1), 4: (0, 0, 0)}
    table = {(r["request_id"], r["country_region"]): r["ordinal"]
             for r in requests.batch_country_reports(view, asked).collect()}
    assert table[(3, "Syria")] == 4 and table[(1, "Canada")] == 1 and len(table) == 9
    series = requests.batch_cumulative_series(view, asked).where("request_id = 2").collect()
    assert {(r["date"], r["variable"]): r["value"] for r in series}[(D[3], "confirmed_acu")] == 47
