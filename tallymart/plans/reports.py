"""Dashboard reports over the star view: country table, KPIs, trend line.

Parameters follow the dashboard: an inclusive date range (``None`` for an
open end) and a country selector, where ``None`` or the all-countries
sentinel means no country filter.

Totals are partial-aggregated map-side, so a country holding a large share
of all rows reaches the shuffle as one partial row per task.  Windows here
run over rows that are already one per day or one per country.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallymart.config import COUNTRY, DEFAULT, MartConfig
from tallymart.functions.cleaning import clamp_non_negative, format_count
from tallymart.operators.numbering import sequence_numbers

# Report column -> view measure, in report column order.
REPORT_MEASURES = (
    ("confirmed", "confirmed_cases"),
    ("recovered", "recovered_cases"),
    ("deaths", "death_cases"),
)
# Running-total columns of the trend line, in its column order.
RUNNING = (("confirmed_acu", "confirmed"), ("deaths_acu", "deaths"), ("recovered_acu", "recovered"))


def is_all(country: str | None, config: MartConfig = DEFAULT) -> bool:
    return country is None or country == config.all_countries


def filter_date_range(df: DataFrame, start=None, end=None, column: str = "date") -> DataFrame:
    """Rows with ``column`` in [start, end]; a ``None`` end is open."""
    c = F.col(column)
    if start is not None:
        df = df.where(c >= F.lit(start).cast("date"))
    if end is not None:
        df = df.where(c <= F.lit(end).cast("date"))
    return df


def filter_country(df: DataFrame, country: str | None, config: MartConfig = DEFAULT) -> DataFrame:
    """Rows of one country (exact match); ``None`` or the sentinel keeps all."""
    return df if is_all(country, config) else df.where(F.col(COUNTRY) == F.lit(country))


def _sums(prefix_measures=REPORT_MEASURES) -> list[Column]:
    return [F.sum(m).cast("bigint").alias(r) for r, m in prefix_measures]


def country_totals(view: DataFrame) -> DataFrame:
    """Per country: confirmed, recovered and deaths summed."""
    return view.groupBy(COUNTRY).agg(*_sums())


def country_ordinals(totals: DataFrame) -> DataFrame:
    """1-based position of each country in code-point order."""
    numbered = sequence_numbers(totals, [F.col(COUNTRY).asc()], "ordinal")
    return numbered.select(F.col("ordinal").cast("int").alias("ordinal"), COUNTRY,
                           *[r for r, _ in REPORT_MEASURES])


def country_report(view: DataFrame, start=None, end=None, country: str | None = None,
                   config: MartConfig = DEFAULT) -> DataFrame:
    """Country table for a range: ordinals are given before the country filter."""
    ranged = filter_date_range(view, start, end)
    return sort_rows(filter_country(country_ordinals(country_totals(ranged)), country, config), "ordinal")


def kpi_totals(report: DataFrame) -> DataFrame:
    """Grand totals of a country table, 0 when it is empty, with display text."""
    sums = report.agg(*[F.coalesce(F.sum(r), F.lit(0)).cast("bigint").alias(r) for r, _ in REPORT_MEASURES])
    return sums.select(
        *[r for r, _ in REPORT_MEASURES], *[format_count(F.col(r)).alias(f"{r}_text") for r, _ in REPORT_MEASURES]
    )


def daily_totals(view: DataFrame) -> DataFrame:
    """Per date present in the view: the three measures summed."""
    return view.groupBy("date").agg(*_sums())


def running_totals(daily: DataFrame) -> DataFrame:
    """Running sums of daily totals in date order (one row per date)."""
    upto = Window.orderBy("date").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return daily.select("date", *[F.sum(src).over(upto).cast("bigint").alias(acu) for acu, src in RUNNING])


def melt_running(running: DataFrame) -> DataFrame:
    """Long form (date, variable, value) of the running totals."""
    return running.unpivot("date", [acu for acu, _ in RUNNING], "variable", "value").select(
        "date", "variable", F.col("value").cast("bigint").alias("value")
    )


def cumulative_series(view: DataFrame, start=None, end=None, country: str | None = None,
                      config: MartConfig = DEFAULT) -> DataFrame:
    """Trend line: running totals over all history, then cut to the range."""
    running = running_totals(daily_totals(filter_country(view, country, config)))
    return sort_rows(melt_running(filter_date_range(running, start, end)), "date", "variable")


def country_daily(view: DataFrame) -> DataFrame:
    """Per (country, date): the three measures summed over its places."""
    return view.groupBy(COUNTRY, "date").agg(*_sums())


def country_growth(daily: DataFrame) -> DataFrame:
    """Per country and date of ``daily``: mean confirmed over the seven calendar days up to that date.

    Days without a row are left out of the mean.  A country has one row per day at most.
    """
    week = Window.partitionBy(COUNTRY).orderBy(F.unix_date("date")).rangeBetween(-6, 0)
    return daily.select(COUNTRY, "date", F.avg("confirmed").over(week).alias("confirmed_avg"))


def distinct_countries(places: DataFrame) -> DataFrame:
    """Countries of the star view or, cheaper, of the region dimension that it shows."""
    return places.select(COUNTRY).distinct()


def date_bounds_of(df: DataFrame, column: str = "date") -> DataFrame:
    return df.agg(F.min(column).alias("min_date"), F.max(column).alias("max_date"))


def sort_rows(df: DataFrame, *columns: str) -> DataFrame:
    """Ascending sort on ``columns`` with NULLs last (Spark puts them first)."""
    return df.orderBy(*[F.col(c).asc_nulls_last() for c in columns])


def days_per_year(dates: DataFrame) -> DataFrame:
    """Distinct calendar days per year of a calendar dimension."""
    return dates.groupBy("year").agg(F.count_distinct("date").cast("bigint").alias("n_days"))


def preview_rows(view: DataFrame, n: int = 1000) -> DataFrame:
    """The first ``n`` view rows by date, country, province (NULLs last)."""
    order = [F.col(c).asc_nulls_last() for c in ("date", COUNTRY, "province_state")]
    return view.orderBy(*order).limit(n)


def _period_totals(fact: DataFrame, region: DataFrame, days: DataFrame, period: str, config: MartConfig) -> DataFrame:
    """Per country and ``period`` of ``days`` (``sk_date`` and the period): daily measures (negatives as 0) summed.

    Fact rows that have their country already, as those of ``Mart.located``, are summed by country where they
    are made.  Others are reduced to one row per place and period before they meet the region dimension.
    """
    dated = fact.join(F.broadcast(days), "sk_date")  # one row per calendar day
    measures = [clamp_non_negative(F.col(m)).alias(m) for _, m in config.measures]
    if COUNTRY in fact.columns:
        return dated.select(COUNTRY, period, *measures).groupBy(COUNTRY, period).agg(*_sums())
    per_place = dated.select("sk_region", period, *measures).groupBy("sk_region", period).agg(*[F.sum(m).alias(m) for _, m in config.measures])
    return per_place.join(region.select("sk_region", COUNTRY), "sk_region").groupBy(COUNTRY, period).agg(*_sums())


def monthly_country_totals(fact: DataFrame, region: DataFrame, dates: DataFrame,
                           config: MartConfig = DEFAULT) -> DataFrame:
    """Per (country, sk_month): daily measures (negatives as 0) summed."""
    return _period_totals(fact, region, dates.select("sk_date", "sk_month"), "sk_month", config)


def landing_country_totals(landing: DataFrame, config: MartConfig = DEFAULT) -> DataFrame:
    """Per country with landing rows: each feed's non-NULL changes summed
    (0 when a feed has none), without the dimensions."""
    feed_of = {m: f for f, m in config.measures}
    return landing.groupBy(COUNTRY).agg(
        *[
            F.coalesce(F.sum(F.when(F.col("feed") == F.lit(feed_of[m]), F.col("delta"))), F.lit(0))
            .cast("bigint")
            .alias(r)
            for r, m in REPORT_MEASURES
        ]
    )


def weekly_country_totals(fact: DataFrame, region: DataFrame, dates: DataFrame,
                          config: MartConfig = DEFAULT) -> DataFrame:
    """Per country and calendar week, named by its Sunday: daily measures (negatives as 0) summed."""
    week = dates.select("sk_date", F.date_sub("date", F.dayofweek("date") - 1).alias("week_start"))
    return _period_totals(fact, region, week, "week_start", config)
