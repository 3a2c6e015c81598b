"""Edge cases of the mart rules, on small invented feeds."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from golden import CONFIG, CONFIRMED, DEATHS, RECOVERED, SCHEMA, feeds
from tallymart.config import COUNTRY, PROVINCE, MartConfig, RepairRule
from tallymart.operators.repair import DonorConflictError, repair_coordinates, resolve_donors
from tallymart.plans import mart
from tallymart.plans.landing import build_landing_rows
from tallymart.sources.feeds import read_feed_csv, wide_feed
from tallymart.sources.store import TableStore


def test_rule_without_donor_changes_nothing(spark):
    config = MartConfig(relabel=CONFIG.relabel, repair_rules=(RepairRule(COUNTRY, "Nowhere"),))
    rows = build_landing_rows(feeds(spark), config)
    syria = rows.where("feed = 'recovered' AND country_region = 'Syria'").select("lat").distinct().collect()
    assert [r[0] for r in syria] == [34.8125]


def test_null_donor_sets_null(spark):
    config = MartConfig(relabel=CONFIG.relabel, repair_rules=(RepairRule(PROVINCE, "Unknown"),))
    rows = build_landing_rows(feeds(spark), config)
    china = rows.where("feed = 'recovered' AND country_region = 'China' AND province_state = 'UNK'")
    assert {tuple(r) for r in china.select("lat", "long").distinct().collect()} == {(None, None)}


def test_two_donor_pairs_fail(spark):
    # an invented second Syria row with other coordinates in the donor feed
    deaths = DEATHS + [("Aleppo", "Syria", 36.2, 37.1, 0, 0, 0, 0)]
    donor = spark.createDataFrame(deaths, SCHEMA)
    with pytest.raises(DonorConflictError):
        resolve_donors(donor, (RepairRule(COUNTRY, "Syria"),))


def test_last_matching_rule_wins(spark):
    # invented rows: one recovered row matches a province rule and a country rule
    schema = "province_state string, country_region string, lat double, long double"
    rows = spark.createDataFrame([("Hebei", "Chinaland", 9.0, 9.0)], schema)
    donor = spark.createDataFrame([("Hebei", "Elsewhere", 39.5, 116.125), ("Xian", "Chinaland", 1.0, 2.0)], schema)
    by_country_last = (RepairRule(PROVINCE, "Hebei"), RepairRule(COUNTRY, "Chinaland"))
    got = repair_coordinates(rows, donor, by_country_last, flag="repaired").first()
    assert (got["lat"], got["long"], got["repaired"]) == (1.0, 2.0, True)
    got = repair_coordinates(rows, donor, tuple(reversed(by_country_last))).first()
    assert (got["lat"], got["long"]) == (39.5, 116.125)


def test_null_measure_rejects_the_fact(spark, fresh):
    # a place only one feed has, with an empty cell: its measure has no value
    confirmed = CONFIRMED + [("Solo", "Testland", 1.0, 2.0, 1, None, 3, 4)]
    with pytest.raises(mart.MartValidationError, match="NULL measures"):
        mart.build_mart(feeds(spark, confirmed=confirmed), TableStore(spark, fresh), CONFIG)


def test_empty_feeds_fail_before_writing(spark, fresh):
    store = TableStore(spark, fresh)
    with pytest.raises(mart.MartValidationError, match="no dated rows"):
        mart.build_mart(feeds(spark, confirmed=[], deaths=[], recovered=[]), store, CONFIG)
    assert store.current() == {}


def test_large_counts_do_not_overflow(spark):
    big = [("Ontario", "Canada", 51.25, -85.25, 3_000_000_000, 5_000_000_000, 5_000_000_001, 9_000_000_000)]
    rows = build_landing_rows(feeds(spark, confirmed=big), CONFIG)
    got = [r[0] for r in rows.where("feed = 'confirmed'").orderBy("date").select("delta").collect()]
    assert got == [3_000_000_000, 2_000_000_000, 1, 3_999_999_999]


def test_provinces_differing_in_case_are_two_places(spark):
    recovered = RECOVERED + [("HEBEI", "China", 39.5, 116.125, 0, 0, 0, 0)]
    region = mart.mart_frames(feeds(spark, recovered=recovered), CONFIG).region
    names = {r[0] for r in region.where("country_region = 'China'").select("province_state").collect()}
    assert names == {"Hebei", "HEBEI", "UNK"}


def test_csv_feed_read_by_header(spark, fresh):
    # invented CSV feed; columns out of order, NA and 5.0 cells, a quoted comma
    text = (
        "Country/Region,Province/State,1/3/21,Lat,Long,12/31/20\n"
        '"Korea, South",,NA,36.0,127.75,5.0\n'
        "China,Hebei,6,39.5,116.125,1\n"
    )
    path = f"{fresh}/confirmed.csv"
    with open(path, "w", encoding="utf-8") as fh:
        fh.write(text)
    feed = read_feed_csv(spark, path, "confirmed")
    assert feed.day_columns == ("d_12_31_20", "d_1_3_21")
    rows = {r["country_region"]: (r["d_12_31_20"], r["d_1_3_21"]) for r in feed.df.collect()}
    assert rows == {"Korea, South": (5, None), "China": (1, 6)}


def test_bad_day_header_fails(spark):
    df = spark.createDataFrame([], SCHEMA + ", Notes string")
    with pytest.raises(ValueError):
        wide_feed("confirmed", df)


def test_approximate_location_count_within_five_percent(spark, data_root):
    from tallymart import entrypoints

    folder = f"{data_root}/sf0.01"
    exact = {r["feed"]: r["n_locations"] for r in entrypoints.count_locations(spark, folder).collect()}
    approx = {r["feed"]: r["n_locations"] for r in entrypoints.approx_count_locations(spark, folder).collect()}
    assert set(exact) == set(approx) == {"confirmed", "deaths", "recovered"}
    for feed, n in exact.items():
        assert abs(approx[feed] - n) <= 0.05 * n
