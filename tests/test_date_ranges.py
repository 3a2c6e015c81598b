"""Reports on a date range make rows for its days only, and agree with the whole view."""

from __future__ import annotations

import itertools
from datetime import date

from golden import CONFIG, DAYS, SCHEMA, feeds
from tallymart.operators.series import explode_days, series_of
from tallymart.plans import mart, reports, requests
from tallymart.sources.feeds import wide_feed

ENDS = [None, "2020-12-01", "2020-12-31", "2021-01-02", "2021-01-03", "2021-02-01"]


def rows(df):
    return sorted(map(str, df.collect()))


def test_only_days_in_range_become_rows(spark):
    s = series_of(feeds(spark))
    whole = explode_days(s).collect()
    for start, end in itertools.product(ENDS, ENDS):
        inside = [r for r in whole if (start or "") <= str(r["date"]) <= (end or "9")]
        assert rows(explode_days(s, start=start, end=end)) == sorted(map(str, inside))


def test_days_of_each_feeds_own_axis(spark):
    short = wide_feed("recovered", spark.createDataFrame([("a", "b", 1.0, 1.0, 3, 4)], ", ".join(SCHEMA.split(", ")[:6])))
    s = series_of(feeds(spark) | {"recovered": short})
    late = explode_days(s, start=date(2021, 1, 1)).groupBy("feed").count().collect()
    assert {r["feed"]: r["count"] for r in late} == {"confirmed": 10, "deaths": 10}
    assert explode_days(s, end=date(2020, 12, 31)).where("feed = 'recovered'").count() == len(DAYS) - 2


def test_ranged_mart_equals_its_part_of_the_view(spark):
    view = mart.mart_frames(feeds(spark), CONFIG).view()
    for start, end in (("2020-12-31", "2021-01-01"), ("2021-01-02", None), ("2021-02-01", None)):
        ranged = mart.mart_frames(feeds(spark), CONFIG, start=start, end=end)
        assert rows(ranged.view()) == rows(reports.filter_date_range(view, start, end))


def test_requests_get_the_report_of_their_range(spark):
    """Countries start and end on different days here, so their ordinals depend on the range."""
    days = {"Aland": (1, 2), "Bland": (2, 4), "Éland": (4, 5), "a land": (1, 5)}
    made = [(date(2021, 1, d), c, None, d * k, k, None if d == 2 else 1)
            for k, (c, (a, b)) in enumerate(days.items(), 1) for d in range(a, b + 1)]
    view = spark.createDataFrame(made, "date date, country_region string, province_state string, confirmed_cases long, recovered_cases long, death_cases long")
    ends = [None, date(2020, 1, 1), date(2021, 1, 2), date(2021, 1, 4), date(2022, 1, 1)]
    asked = [(i, *r) for i, r in enumerate(itertools.product([None, "Todos", "Éland", "nowhere"], ends, ends))]
    got = requests.batch_country_reports(view, spark.createDataFrame(asked, "request_id long, country string, start_date date, end_date date"))
    want = []
    for i, country, start, end in asked:
        inside = [r for r in made if (start or date.min) <= r[0] <= (end or date.max)]
        for k, name in enumerate(sorted({r[1] for r in inside}), 1):
            if country in (None, "Todos", name):
                sums = [sum(r[m] or 0 for r in inside if r[1] == name) for m in (3, 4, 5)]
                want.append((i, k, name, *sums))
    assert sorted(map(tuple, got.collect())) == sorted(want)
