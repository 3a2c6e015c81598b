"""Date expressions: day-column headers, calendar parts, names and keys.

Everything here returns a :class:`pyspark.sql.Column` built from Spark's
built-in functions, so it runs inside whole-stage code generation.  The
only plain-Python code is :func:`header_date`, which maps a column *name*
(schema metadata, not data) to its date while a plan is being built.
"""

from __future__ import annotations

import datetime as _dt
import re

from pyspark.sql import Column
from pyspark.sql import functions as F

# Day columns are named d_<month>_<day>_<two-digit year>, leading zeros optional.
DAY_HEADER_PATTERN = r"^d_(\d{1,2})_(\d{1,2})_(\d{2})$"
_DAY_HEADER = re.compile(DAY_HEADER_PATTERN)

# Two-digit years from this value up are read as 19xx, below it as 20xx
# (the strptime '%y' convention).
CENTURY_PIVOT = 69


class DayHeaderError(ValueError):
    """A column that should name a day does not."""


def full_year(yy: int) -> int:
    return 1900 + yy if yy >= CENTURY_PIVOT else 2000 + yy


def header_date(name: str) -> _dt.date:
    """Date named by a day-column header such as ``d_2_1_20``.

    Raises :class:`DayHeaderError` for anything that is not a real date.
    """
    m = _DAY_HEADER.match(name)
    if m is None:
        raise DayHeaderError(f"column {name!r} is not a day header d_<M>_<d>_<yy>")
    month, day, yy = (int(g) for g in m.groups())
    try:
        return _dt.date(full_year(yy), month, day)
    except ValueError as exc:
        raise DayHeaderError(f"column {name!r} names no calendar day: {exc}") from None


def day_header_name(d: _dt.date) -> str:
    """Inverse of :func:`header_date`: the canonical header of a day."""
    return f"d_{d.month}_{d.day}_{d.year % 100:02d}"


def csv_header_to_day_header(name: str) -> str:
    """Map a CSV day header ``M/d/yy`` to the ``d_M_d_yy`` column name."""
    parts = name.strip().split("/")
    if len(parts) == 3 and all(p.isdigit() for p in parts):
        return "d_" + "_".join(parts)
    return name


def parse_day_header(header: Column) -> Column:
    """Spark expression: the date named by a day header, NULL if it is none."""
    month = F.regexp_extract(header, DAY_HEADER_PATTERN, 1)
    day = F.regexp_extract(header, DAY_HEADER_PATTERN, 2)
    yy = F.regexp_extract(header, DAY_HEADER_PATTERN, 3)
    year = F.when(yy.cast("int") >= CENTURY_PIVOT, yy.cast("int") + 1900).otherwise(
        yy.cast("int") + 2000
    )
    text = F.concat_ws("-", year.cast("string"), F.lpad(month, 2, "0"), F.lpad(day, 2, "0"))
    return F.when(header.rlike(DAY_HEADER_PATTERN), F.try_to_date(text, "yyyy-MM-dd"))


def parse_slash_date(text: Column) -> Column:
    """Spark expression for ``M/d/yy`` text, with the 19xx/20xx pivot."""
    d = F.try_to_date(text, "M/d/yy")
    return F.when(F.year(d) >= 2000 + CENTURY_PIVOT, F.add_months(d, -1200)).otherwise(d)


def sunday_week(d: Column) -> Column:
    """Week of year 0-53 with weeks starting on Sunday; days before the
    year's first Sunday are week 0 (strftime '%U')."""
    return F.floor((F.dayofyear(d) + 7 - F.dayofweek(d)) / 7).cast("int")


def semester(d: Column) -> Column:
    """1 for January-June, 2 for July-December."""
    return F.when(F.quarter(d) < 3, F.lit(1)).otherwise(F.lit(2))


def date_key(d: Column) -> Column:
    """Integer key yyyyMMdd."""
    return (F.year(d) * 10000 + F.month(d) * 100 + F.dayofmonth(d)).cast("int")


def month_key(d: Column) -> Column:
    return (F.year(d) * 100 + F.month(d)).cast("int")


def quarter_key(d: Column) -> Column:
    return (F.year(d) * 100 + F.quarter(d)).cast("int")


def semester_key(d: Column) -> Column:
    return (F.year(d) * 100 + semester(d)).cast("int")


def day_name(d: Column) -> Column:
    """Full English day name, such as 'Sunday'."""
    return F.date_format(d, "EEEE")


def month_name(d: Column) -> Column:
    """Full English month name, such as 'February'."""
    return F.date_format(d, "MMMM")


CALENDAR_COLUMNS = (
    "sk_date",
    "date",
    "day_of_month",
    "day_of_week",
    "day_of_week_name",
    "week_of_year",
    "sk_month",
    "month_of_year",
    "month_of_year_name",
    "sk_quarter",
    "quarter_of_year",
    "sk_semester",
    "semester_of_year",
    "year",
)


def calendar_attributes(d: Column) -> list[Column]:
    """The fourteen calendar-dimension columns of one date, in table order."""
    return [
        date_key(d).alias("sk_date"),
        d.alias("date"),
        F.dayofmonth(d).alias("day_of_month"),
        F.dayofweek(d).alias("day_of_week"),
        day_name(d).alias("day_of_week_name"),
        sunday_week(d).alias("week_of_year"),
        month_key(d).alias("sk_month"),
        F.month(d).alias("month_of_year"),
        month_name(d).alias("month_of_year_name"),
        quarter_key(d).alias("sk_quarter"),
        F.quarter(d).alias("quarter_of_year"),
        semester_key(d).alias("sk_semester"),
        semester(d).cast("int").alias("semester_of_year"),
        F.year(d).alias("year"),
    ]


def epoch_micros(ts: Column) -> Column:
    """Microseconds since 1970-01-01 of a wall-clock timestamp.

    The value is read as timestamp_ntz, so differences do not depend on the
    session time zone or its daylight-saving shifts.
    """
    return F.timestamp_diff("MICROSECOND", F.lit("1970-01-01 00:00:00").cast("timestamp_ntz"),
                            ts.cast("timestamp_ntz"))


def as_date(c: Column) -> Column:
    """ISO text or a timestamp as a date."""
    return c.cast("date")


def as_timestamp(c: Column) -> Column:
    """A date or ISO text as a wall-clock timestamp (midnight for dates)."""
    return c.cast("timestamp_ntz")
