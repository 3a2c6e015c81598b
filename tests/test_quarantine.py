"""Faulty places are set aside and the others loaded (all rows invented)."""

from __future__ import annotations

from golden import CONFIG, CONFIRMED, DEATHS, RECOVERED, feeds
from tallymart.plans import mart, quarantine
from tallymart.plans.quarantine import QUARANTINE_TABLE, build_mart_quarantine
from tallymart.sources.store import TableStore


def report(df):
    return {(r["country_region"], r["province_state"]): (r["confirmed"], r["recovered"], r["deaths"]) if r["loaded"] else None for r in df.collect()}


def test_good_feeds_load_whole(spark, fresh):
    store = TableStore(spark, fresh)
    got = report(build_mart_quarantine(feeds(spark), store, CONFIG, view_name=None))
    view = mart.mart_frames(feeds(spark), CONFIG).view()
    expected = view.groupBy("country_region", "province_state").sum("confirmed_cases", "recovered_cases", "death_cases")
    assert got == {tuple(r[:2]): tuple(r[2:]) for r in expected.collect()}
    assert store.read(QUARANTINE_TABLE).count() == 0


def test_each_fault_sets_its_place_aside(spark, fresh):
    confirmed = [
        *CONFIRMED, ("Twice", "A", 1.0, 1.0, 1, 2, 3, 4), ("Twice", "A", 1.0, 1.0, 1, 2, 3, 5), ("Moved", "A", 1.0, 1.0, 1, 1, 1, 1),
        ("Empty", "A", 1.0, 1.0, 1, None, 3, 4), ("n" * 101, "A", 1.0, 1.0, 1, 1, 1, 1), ("n" * 100, "A", 1.0, 1.0, 1, 1, 1, 1)]
    deaths = [*DEATHS, ("Moved", "A", 1.0, None, 1, 1, 1, 1), ("Aleppo", "Syria", 36.25, 37.125, 0, 0, 0, 1)]
    changed = feeds(spark, confirmed=confirmed, deaths=deaths)
    store = TableStore(spark, fresh)
    got = report(build_mart_quarantine(changed, store, CONFIG, view_name=None))
    assert {p for p, totals in got.items() if totals is None} == {("A", "Twice"), ("A", "Moved"), ("A", "Empty"), ("A", "n" * 101), ("Syria", "UNK")}
    assert got["A", "n" * 100] == (1, 0, 0) and got["Syria", "Aleppo"] == (0, 0, 1) and got["China", "Hebei"] == (6, 3, 1)
    rows = store.read(QUARANTINE_TABLE).collect()
    assert len(rows) == 2 + 2 + 1 + 1 + 3 and all(r["reasons"] for r in rows)
    assert {r["lat"] for r in rows if r["country_region"] == "Syria" and r["feed"] == "recovered"} == {RECOVERED[-1][2]}


def test_empty_days_are_found_before_days_become_rows(spark):
    flagged = quarantine._flagged_rows(feeds(spark), CONFIG)
    plan = quarantine.judged_places(flagged, CONFIG)._jdf.queryExecution().optimizedPlan().toString()
    assert "posexplode" not in plan
