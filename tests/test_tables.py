"""Table schemas, empty-table creation, the store's commit and report order."""

from __future__ import annotations

import datetime as dt

from golden import CONFIG, feeds
from tallymart.plans import mart, reports


def test_reports_are_sorted(spark):
    view = mart.mart_frames(feeds(spark), CONFIG).view()
    ordinals = [r["ordinal"] for r in reports.country_report(view).collect()]
    assert ordinals == sorted(ordinals)
    keys = [(r["date"], r["variable"]) for r in reports.cumulative_series(view).collect()]
    assert keys == sorted(keys)
    assert keys[0] == (dt.date(2020, 12, 30), "confirmed_acu")


def test_days_per_year(spark):
    from tallymart.operators.calendar import generate_calendar

    got = {r["year"]: r["n_days"] for r in reports.days_per_year(generate_calendar(spark, "2019-01-01", "2022-12-31")).collect()}
    assert got == {2019: 365, 2020: 366, 2021: 365, 2022: 365}
