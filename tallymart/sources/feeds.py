"""Wide cumulative feeds: one row per reported place, one column per day.

A feed is bound by column *name*: identifier columns are looked up by name
and every other column must be a day header, which is mapped to its date
when the plan is built.  Day columns may come in any order; the feed's day
axis is always sorted by date.
"""

from __future__ import annotations

import datetime as _dt
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallymart.config import COUNTRY, ID_COLUMNS, LAT, LONG, PROVINCE, MartConfig, DEFAULT
from tallymart.functions.dates import csv_header_to_day_header, header_date

# Header of the source CSV files -> plain column names used in the mart.
CSV_ID_HEADERS = {
    "Province/State": PROVINCE,
    "Country/Region": COUNTRY,
    "Lat": LAT,
    "Long": LONG,
}


@dataclass(frozen=True)
class WideFeed:
    """A wide feed with its day axis resolved from the header."""

    name: str
    df: DataFrame
    day_columns: tuple[str, ...]  # sorted by date
    dates: tuple[_dt.date, ...]

    @property
    def n_days(self) -> int:
        return len(self.dates)

    def counts(self) -> Column:
        """All day cells of a row as one array in date order."""
        # One SQL expression instead of a Column object per day: a feed has
        # about a thousand day columns and each Column is a JVM call.
        if not self.day_columns:
            return F.expr("CAST(array() AS array<bigint>)")
        return F.expr("array(" + ", ".join(f"`{c}`" for c in self.day_columns) + ")")

    def date_axis(self) -> Column:
        """Literal array of the feed's dates, aligned with :meth:`counts`."""
        return date_array(self.dates)

    def header_positions(self) -> list[tuple[int, str, _dt.date]]:
        """(1-based table position, header, date) of every day column."""
        out = []
        for pos, name in enumerate(self.df.columns, start=1):
            if name not in ID_COLUMNS:
                out.append((pos, name, header_date(name)))
        return out


def date_array(dates) -> Column:
    """Literal array<date> of ``dates`` as one SQL expression."""
    if not dates:
        return F.expr("CAST(array() AS array<date>)")
    return F.expr("array(" + ", ".join(f"DATE'{d.isoformat()}'" for d in dates) + ")")


def wide_feed(name: str, df: DataFrame) -> WideFeed:
    """Bind a wide DataFrame by header; fail on a day column that is no date."""
    missing = [c for c in ID_COLUMNS if c not in df.columns]
    if missing:
        raise ValueError(f"feed {name!r} lacks identifier columns {missing}")
    days = [(header_date(c), c) for c in df.columns if c not in ID_COLUMNS]
    seen: dict[_dt.date, str] = {}
    for d, c in days:
        if d in seen:
            raise ValueError(f"feed {name!r}: columns {seen[d]!r} and {c!r} name the same day")
        seen[d] = c
    days.sort()
    types = dict(df.dtypes)
    wanted = {PROVINCE: "string", COUNTRY: "string", LAT: "double", LONG: "double"}
    if all(types[c] == t for c, t in wanted.items()) and all(types[c] == "bigint" for _, c in days):
        return WideFeed(name, df, tuple(c for _, c in days), tuple(d for d, _ in days))
    typed = df.selectExpr(*[f"CAST(`{c}` AS {wanted.get(c, 'bigint')}) AS `{c}`" for c in df.columns])
    return WideFeed(name, typed, tuple(c for _, c in days), tuple(d for d, _ in days))


def feed_table_path(folder: str, feed: str) -> str:
    return f"{folder.rstrip('/')}/feed_{feed}.parquet"


def read_feed_tables(spark: SparkSession, folder: str,
                     config: MartConfig = DEFAULT) -> dict[str, WideFeed]:
    """Read the typed wide feeds ``feed_<name>.parquet`` found in ``folder``."""
    return {
        f: wide_feed(f, spark.read.parquet(feed_table_path(folder, f))) for f in config.feeds
    }


def read_feed_csv(spark: SparkSession, path: str, name: str,
                  null_tokens: tuple[str, ...] = ("", "NA", "NaN", "nan", "N/A")) -> WideFeed:
    """Read one headered wide CSV feed by header name.

    Cells are read as text and cast by name: listed null tokens become NULL
    and '5.0' is read as 5, while a count such as '5.7' fails the job.  Each file is
    read on its own, because files of one feed may carry different days.
    """
    raw = spark.read.csv(path, header=True, escape='"', multiLine=False, inferSchema=False,
                         enforceSchema=False)
    renamed = raw.toDF(*[CSV_ID_HEADERS.get(c, csv_header_to_day_header(c)) for c in raw.columns])

    tokens = ", ".join("'" + t.replace("'", "''") + "'" for t in null_tokens)

    def cell(c: str) -> str:
        return f"CASE WHEN trim(`{c}`) IN ({tokens}) THEN NULL ELSE trim(`{c}`) END"

    cols = []
    for c in renamed.columns:
        if c in (PROVINCE, COUNTRY):
            cols.append(f"CASE WHEN `{c}` IN ({tokens}) THEN NULL ELSE `{c}` END AS `{c}`")
        elif c in (LAT, LONG):
            cols.append(f"CAST({cell(c)} AS double) AS `{c}`")
        else:
            cols.append(rf"CAST(regexp_replace({cell(c)}, '\\.0+$', '') AS bigint) AS `{c}`")
    return wide_feed(name, renamed.selectExpr(*cols))


def read_feed_csvs(spark: SparkSession, paths: dict[str, str]) -> dict[str, WideFeed]:
    """Read a named set of wide CSV feeds, one file each."""
    return {name: read_feed_csv(spark, p, name) for name, p in paths.items()}
