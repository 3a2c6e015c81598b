"""Cases around places, and forecasts (all rows invented)."""

from __future__ import annotations

import datetime as dt
import math
import random

from tallymart.plans.forecast import forecast_cases, forecast_origins

VIEW = "date date, country_region string, province_state string, lat double, long double, confirmed_cases bigint"
DAY = dt.date(2021, 1, 1)


def kilometres(a, b):
    """Distance by the angle between two points, not by the haversine formula."""
    (la, lo), (lb, ob) = [tuple(map(math.radians, p)) for p in (a, b)]
    u, v = [(math.cos(x) * math.cos(y), math.cos(x) * math.sin(y), math.sin(x)) for x, y in ((la, lo), (lb, ob))]
    return 6371 * 2 * math.asin(min(1, math.dist(u, v) / 2))


def test_forecasts_depend_on_earlier_days_only(spark):
    rnd = random.Random(5)
    rows = [(f"c{c}", DAY + dt.timedelta(d), int(50 * c * (1.5 + math.sin(d / 25 + c)) * rnd.uniform(0.7, 1.3)))
            for c in range(12) for d in range(170) if rnd.random() > 0.02]
    schema = "country_region string, date date, confirmed bigint"
    whole = {(r[0], r[1]): r for r in forecast_cases(spark.createDataFrame(rows, schema)).collect()}
    last = max(r[1] for r in rows)
    assert {o for _, o in whole} == {dt.date(2021, 3, 31), dt.date(2021, 4, 30), dt.date(2021, 5, 31), last} and len(whole) == 48
    assert all(0 <= r["low"] <= r["forecast"] <= r["high"] for r in whole.values())
    assert all((r["actual"] is None) == (r["origin"] == last) for r in whole.values())
    known = spark.createDataFrame([r for r in rows if r[1] <= dt.date(2021, 4, 30)], schema)
    for r in forecast_cases(known).collect():
        assert (r["actual"] is None) == (r["origin"] == dt.date(2021, 4, 30))
        assert all(math.isclose(r[c], whole[r[0], r[1]][c], rel_tol=1e-9, abs_tol=1e-9) for c in ("forecast", "low", "high"))


def test_few_or_no_days(spark):
    schema = "country_region string, date date, confirmed bigint"
    assert forecast_cases(spark.createDataFrame([], schema)).count() == 0
    short = forecast_cases(spark.createDataFrame([("a", DAY, 3)], schema)).collect()
    assert len(short) == 1 and 0 <= short[0]["low"] <= short[0]["forecast"] <= short[0]["high"]
    assert forecast_origins(DAY, dt.date(2021, 3, 31)) == [dt.date(2021, 3, 31)]
