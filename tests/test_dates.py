"""Day headers, calendar attributes and calendar ranges."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from tallymart.functions.dates import DayHeaderError, header_date, parse_day_header
from tallymart.operators.calendar import generate_calendar

# Expected calendar rows in dimension column order.
CALENDAR_ROWS = [
    (20200229, dt.date(2020, 2, 29), 29, 7, "Saturday", 8, 202002, 2, "February", 202001, 1, 202001, 1, 2020),
    (20201231, dt.date(2020, 12, 31), 31, 5, "Thursday", 52, 202012, 12, "December", 202004, 4, 202002, 2, 2020),
    (20210101, dt.date(2021, 1, 1), 1, 6, "Friday", 0, 202101, 1, "January", 202101, 1, 202101, 1, 2021),
    (20210103, dt.date(2021, 1, 3), 3, 1, "Sunday", 1, 202101, 1, "January", 202101, 1, 202101, 1, 2021),
    (20210630, dt.date(2021, 6, 30), 30, 4, "Wednesday", 26, 202106, 6, "June", 202102, 2, 202101, 1, 2021),
    (20210701, dt.date(2021, 7, 1), 1, 5, "Thursday", 26, 202107, 7, "July", 202103, 3, 202102, 2, 2021),
    (20211205, dt.date(2021, 12, 5), 5, 1, "Sunday", 49, 202112, 12, "December", 202104, 4, 202102, 2, 2021),
]


@pytest.mark.parametrize(
    "header, expected",
    [("d_1_1_68", dt.date(2068, 1, 1)), ("d_1_1_69", dt.date(1969, 1, 1)),
     ("d_01_02_20", dt.date(2020, 1, 2)), ("d_2_1_20", dt.date(2020, 2, 1))],
)
def test_header_dates(header, expected):
    assert header_date(header) == expected


@pytest.mark.parametrize("header", ["Notes", "d_2_30_20", "d_13_1_20", "2_1_20"])
def test_bad_headers_fail(header):
    with pytest.raises(DayHeaderError):
        header_date(header)


def test_spark_header_parse_agrees(spark):
    headers = ["d_1_1_68", "d_1_1_69", "d_01_02_20", "d_12_31_99", "Notes", "d_2_30_20"]
    rows = spark.createDataFrame([(h,) for h in headers], "h string").select(
        "h", parse_day_header(F.col("h")).alias("d")).collect()
    got = {r["h"]: r["d"] for r in rows}
    for h in headers:
        try:
            want = header_date(h)
        except DayHeaderError:
            want = None
        assert got[h] == want


def test_calendar_rows(spark):
    cal = generate_calendar(spark, "2020-01-01", "2021-12-31")
    wanted = {r[0] for r in CALENDAR_ROWS}
    got = [tuple(r) for r in cal.where(F.col("sk_date").isin(*wanted)).orderBy("sk_date").collect()]
    assert got == CALENDAR_ROWS


def test_calendar_years_and_sunday_weeks(spark):
    cal = generate_calendar(spark, "2019-01-01", "2022-12-31")
    per_year = {r["year"]: r["n"] for r in cal.groupBy("year").agg(F.count_distinct("date").alias("n")).collect()}
    assert per_year == {2019: 365, 2020: 366, 2021: 365, 2022: 365}
    for r in cal.select("date", "week_of_year").collect():
        assert r["week_of_year"] == int(r["date"].strftime("%U"))


def test_calendar_edges(spark):
    assert generate_calendar(spark, "2021-03-01", "2021-03-01").count() == 1
    assert generate_calendar(spark, "2021-03-02", "2021-03-01").count() == 0
