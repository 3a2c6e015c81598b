"""Per-place series: wide rows as arrays, de-duplicated, unpivoted, differenced.

A wide feed row already holds one place's whole history, so the daily
change is computed *inside the row* (``count[i] - count[i-1]``) while the
row is exploded.  No window, sort or shuffle by place is needed for it.

The only shuffle here is the one that removes exact repeats and detects two
different rows for one place, and it moves compact array rows keyed by
place, each once with its digest; copies of one row collapse in the map-side partial aggregate, so a
hot group of repeats never lands whole in one task.
"""

from __future__ import annotations

import datetime as _dt
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallymart.config import COUNTRY, LAT, LONG, PROVINCE
from tallymart.functions.cleaning import clamp_non_negative
from tallymart.sources.feeds import WideFeed, date_array

FEED = "feed"
COUNTS = "n_cases"
CONFLICT = "_conflict"
FINGERPRINT = "fingerprint"


@dataclass(frozen=True)
class SeriesSet:
    """Rows of several feeds as arrays over each feed's own day axis.

    ``df`` has columns feed, province_state, country_region, lat, long and
    n_cases (array<bigint>, aligned with ``axes[feed]``).
    """

    df: DataFrame
    axes: dict[str, tuple[_dt.date, ...]]

    def with_df(self, df: DataFrame) -> "SeriesSet":
        return SeriesSet(df, self.axes)

    def date_at(self, pos: Column) -> Column:
        """Date of 0-based position ``pos`` on the row's own feed axis."""
        branches = None
        for feed, axis in self.axes.items():
            if not axis:
                continue
            value = _axis_lookup(axis, pos)
            cond = F.col(FEED) == F.lit(feed)
            branches = F.when(cond, value) if branches is None else branches.when(cond, value)
        return branches if branches is not None else F.lit(None).cast("date")

    def first_date(self) -> Column:
        return self._axis_end(0)

    def last_date(self) -> Column:
        return self._axis_end(-1)

    def days_between(self, start, end) -> tuple[Column, Column]:
        """First position and number of positions that hold the days from ``start`` to ``end``.

        Both depend on the row's own feed axis.  An end that is ``None`` is open.
        """
        low, high = _as_date(start) or _dt.date.min, _as_date(end) or _dt.date.max
        first = count = F.lit(0)
        for feed, axis in self.axes.items():
            inside = [i for i, day in enumerate(axis) if low <= day <= high]
            if inside:
                of_feed = F.col(FEED) == F.lit(feed)
                first = F.when(of_feed, F.lit(inside[0])).otherwise(first)
                count = F.when(of_feed, F.lit(inside[-1] - inside[0] + 1)).otherwise(count)
        return first, count

    def _axis_end(self, i: int) -> Column:
        branches = None
        for feed, axis in self.axes.items():
            if not axis:
                continue
            cond = F.col(FEED) == F.lit(feed)
            value = F.lit(axis[i])
            branches = F.when(cond, value) if branches is None else branches.when(cond, value)
        return branches if branches is not None else F.lit(None).cast("date")


def _as_date(day) -> _dt.date | None:
    return _dt.date.fromisoformat(day) if isinstance(day, str) else day


def _axis_lookup(axis: tuple[_dt.date, ...], pos: Column) -> Column:
    contiguous = all((b - a).days == 1 for a, b in zip(axis, axis[1:]))
    if contiguous:
        return F.date_add(F.lit(axis[0]), pos.cast("int"))
    return F.element_at(date_array(axis), pos.cast("int") + 1)


def series_of(feeds: dict[str, WideFeed]) -> SeriesSet:
    """All feeds as one DataFrame of array rows, in feed order."""
    frames = [
        w.df.select(
            F.lit(name).alias(FEED),
            PROVINCE,
            COUNTRY,
            LAT,
            LONG,
            w.counts().alias(COUNTS),
        )
        for name, w in feeds.items()
    ]
    df = frames[0]
    for f in frames[1:]:
        df = df.unionByName(f)
    return SeriesSet(df, {name: w.dates for name, w in feeds.items()})


def distinct_rows(s: SeriesSet) -> SeriesSet:
    """Exact repeated rows once (full-row comparison, NULLs equal)."""
    return s.with_df(s.df.dropDuplicates())


def row_fingerprint() -> Column:
    """SHA-256 of a place row's values (JSON text of its fields, in order)."""
    return F.sha2(F.to_json(F.struct(F.col(PROVINCE), F.col(LAT), F.col(LONG), F.col(COUNTS))), 256)


def unique_locations(s: SeriesSet, key_province: Column | None = None, fingerprint: bool = False) -> SeriesSet:
    """One row per feed and place, flagging places with two different rows.

    Rows are grouped by (feed, country, key province), the key province
    defaulting to the province itself.  Identical copies collapse in the
    map-side partial aggregate, so a hot group of copies never reaches one
    task whole.  Rows are told apart by their digests, so each group moves one
    row with its smallest and largest digest; if these differ, the group is
    flagged in ``_conflict``.  The kept row is the one with the smallest digest,
    which ``fingerprint`` adds as a column.  Flag and rows come from the one aggregate,
    so the feeds are read once whether the flag is checked lazily or eagerly.
    """
    key = key_province if key_province is not None else F.col(PROVINCE)
    grouped = (
        s.df.withColumns({"_key_province": key, "_digest": row_fingerprint()})
        .groupBy(FEED, COUNTRY, "_key_province")
        .agg(F.min_by(F.struct(LAT, LONG, COUNTS), "_digest").alias("_row"), F.min("_digest").alias(FINGERPRINT), F.max("_digest").alias("_last"))
    )
    out = grouped.select(
        FEED,
        F.col("_key_province").alias(PROVINCE),
        COUNTRY,
        *[F.col("_row").getField(c).alias(c) for c in (LAT, LONG, COUNTS)],
        (F.col(FINGERPRINT) != F.col("_last")).alias(CONFLICT),
        *([FINGERPRINT] if fingerprint else []),
    )
    return s.with_df(out)


def conflicts(s: SeriesSet) -> DataFrame:
    """(feed, country, province) of places flagged by :func:`unique_locations`."""
    return s.df.where(F.col(CONFLICT)).select(FEED, COUNTRY, PROVINCE)


def fail_on_conflicts(s: SeriesSet) -> SeriesSet:
    """Lazily fail the job when a place has two different rows in one feed."""
    message = F.concat(
        F.lit("two different rows for one place in feed "),
        F.col(FEED),
        F.lit(": "),
        F.col(COUNTRY),
        F.lit(" / "),
        F.coalesce(F.col(PROVINCE), F.lit("NULL")),
    )
    checked = s.df.where(F.when(~F.col(CONFLICT), F.lit(True)).otherwise(F.raise_error(message)))
    return s.with_df(checked.drop(CONFLICT))


def explode_days(s: SeriesSet, *, signed: bool = True, keep_counts: bool = True,
                 keep_signed: bool = False, start=None, end=None) -> DataFrame:
    """One row per series row and day: date, n_cases and the daily change.

    ``delta`` is the count minus the previous day column's count; the first
    day keeps its count; NULL when either is NULL.  With ``signed=False``
    negatives become 0 (NULL stays NULL).  With ``start`` or ``end``, other days
    never become rows; the first day kept still counts from the day before it.
    """
    base = [c for c in s.df.columns if c != COUNTS]
    if start is None and end is None:
        first, days = F.lit(0), F.col(COUNTS)
    else:
        first, count = s.days_between(start, end)
        days = F.slice(COUNTS, first + 1, count)
    exploded = s.df.select(*base, F.col(COUNTS), F.posexplode(days).alias("_pos", "_n"))
    pos = F.col("_pos") + first
    change = F.when(pos == 0, F.col("_n")).otherwise(
        F.col("_n") - F.get(F.col(COUNTS), pos - 1)
    )
    cols = [*base, s.date_at(pos).alias("date")]
    if keep_counts:
        cols.append(F.col("_n").alias("n_cases"))
    cols.append((change if signed else clamp_non_negative(change)).alias("delta"))
    if keep_signed:
        cols.append(change.alias("signed_delta"))
    return exploded.select(*cols)
