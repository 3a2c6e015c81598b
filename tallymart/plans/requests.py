"""Answer every logged dashboard request in one job.

A request names a country selector and an inclusive date range.  Instead
of filtering the star view once per request, the view is reduced once to
per-country daily totals, then to *prefix sums* on a complete day grid per
country (one row per country and day of the data's span).  A request's
total over [start, end] is then ``P(end) - P(start - 1)``: two equi-join
lookups, whatever the length of the range.

Scopes: every country is a scope, and "all countries" is one more scope
(NULL), so KPI and trend requests of either kind use the same lookups.
Joins use null-safe keys for that reason.

Sizes: the grid holds countries x days rows (days are bounded by the
calendar span, not by the data volume); the request table is joined by
date, and each request fans out only to the rows it returns.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallymart.config import COUNTRY, DEFAULT, MartConfig
from tallymart.plans.reports import REPORT_MEASURES, RUNNING, country_daily, date_bounds_of
from tallymart.sources.store import checkpoint_root

SCOPE = "scope"
MEASURES = [r for r, _ in REPORT_MEASURES]


def clamp_requests(requests: DataFrame, first: _dt.date | None, last: _dt.date | None,
                   config: MartConfig = DEFAULT) -> DataFrame:
    """request_id, scope, and the range cut to the data span (lo, hi).

    ``has_days`` is false when the cut range is empty (start after end, or
    outside the data).
    """
    is_all = F.col("country").isNull() | (F.col("country") == F.lit(config.all_countries))
    lo = F.greatest(F.coalesce(F.col("start_date"), F.lit(first)), F.lit(first))
    hi = F.least(F.coalesce(F.col("end_date"), F.lit(last)), F.lit(last))
    out = requests.select(
        "request_id",
        F.when(is_all, F.lit(None).cast("string")).otherwise(F.col("country")).alias(SCOPE),
        lo.cast("date").alias("lo"),
        hi.cast("date").alias("hi"),
    )
    if first is None:
        return out.withColumn("has_days", F.lit(False))
    return out.withColumn("has_days", F.col("lo") <= F.col("hi"))


def scope_daily(daily: DataFrame) -> DataFrame:
    """Per (scope, date) with view rows: the daily sums.

    The all-country scope is summed from the per-country rows (one per
    country and day).
    """
    per_country = daily.withColumnRenamed(COUNTRY, SCOPE)
    overall = per_country.groupBy("date").agg(*[F.sum(m).cast("bigint").alias(m) for m in MEASURES])
    return per_country.unionByName(overall.withColumn(SCOPE, F.lit(None).cast("string")))


def prefix_grid(daily: DataFrame, first: _dt.date, last: _dt.date) -> DataFrame:
    """Per scope and *every* day of [first, last]: prefix sums up to that day
    (``p_<measure>``) and the number of days with data so far (``n_days``)."""
    days = daily.select(SCOPE).distinct().select(
        SCOPE, F.explode(F.sequence(F.lit(first), F.lit(last), F.expr("INTERVAL 1 DAY"))).alias("date")
    )
    data = daily.select(
        F.col(SCOPE).alias("_scope"), F.col("date").alias("_date"), *MEASURES, F.lit(1).alias("_has")
    )
    # null-safe: the all-countries scope is NULL
    on = F.col(SCOPE).eqNullSafe(F.col("_scope")) & (F.col("date") == F.col("_date"))
    filled = days.join(data, on, "left").drop("_scope", "_date")
    upto = Window.partitionBy(SCOPE).orderBy("date").rowsBetween(Window.unboundedPreceding, 0)
    return filled.select(
        SCOPE,
        "date",
        *[F.coalesce(F.sum(m).over(upto), F.lit(0)).cast("bigint").alias(f"p_{m}") for m in MEASURES],
        F.coalesce(F.sum("_has").over(upto), F.lit(0)).cast("bigint").alias("n_days"),
    )


def _range_totals(pairs: DataFrame, grid: DataFrame, scope_col: Column) -> DataFrame:
    """Add each measure's total over [lo, hi] and the days with data in it."""
    before = grid.select(
        F.col(SCOPE).alias("_scope_b"),
        F.col("date").alias("_date_b"),
        *[F.col(f"p_{m}").alias(f"b_{m}") for m in MEASURES],
        F.col("n_days").alias("b_days"),
    )
    cond = scope_col.eqNullSafe(F.col("_scope_b")) & (F.date_sub(F.col("lo"), 1) == F.col("_date_b"))
    joined = pairs.join(before, cond, "left")
    return joined.select(
        *[c for c in pairs.columns if not c.startswith("p_") and c != "n_days"],
        *[(F.col(f"p_{m}") - F.coalesce(F.col(f"b_{m}"), F.lit(0))).cast("bigint").alias(m) for m in MEASURES],
        (F.col("n_days") - F.coalesce(F.col("b_days"), F.lit(0))).alias("days_in_range"),
    )


def range_tables(ranges: DataFrame, grid: DataFrame) -> DataFrame:
    """``countries`` of each date range (``lo``, ``hi``): the country table as an array, with ordinals.

    The grid has every country on every day, so a day's prefix sums form an array in which a
    country always has the same place.  A range takes the arrays of two days and subtracts
    them; countries without data in the range are left out before the rest are numbered.
    """
    sums = F.sort_array(F.collect_list(F.struct(SCOPE, *[f"p_{m}" for m in MEASURES], "n_days")))
    by_day = grid.groupBy("date").agg(sums.alias("upto")).withColumn("next_day", F.date_add("date", 1))
    ends = by_day.select(F.col("date").alias("hi"), "upto")
    starts = by_day.select(F.col("next_day").alias("lo"), F.col("upto").alias("before"))

    def in_range(country: Column, place: Column) -> Column:
        earlier = F.get(F.col("before"), place)
        change = {c: country[c] - F.coalesce(earlier[c], F.lit(0)) for c in (*[f"p_{m}" for m in MEASURES], "n_days")}
        return F.struct(country[SCOPE].alias(COUNTRY), *[change[f"p_{m}"].alias(m) for m in MEASURES], change["n_days"].alias("n_days"))

    totals = ranges.join(ends, "hi").join(starts, "lo", "left").select("lo", "hi", F.transform("upto", in_range).alias("totals"))
    reported = totals.select("lo", "hi", F.filter("totals", lambda c: c["n_days"] > 0).alias("reported"))
    numbered = F.transform("reported", lambda c, k: F.struct((k + 1).alias("ordinal"), *[c[f].alias(f) for f in (COUNTRY, *MEASURES)]))
    return reported.select("lo", "hi", numbered.alias("countries"))


def country_days(view: DataFrame) -> DataFrame:
    """Per-country daily totals, checkpointed.

    Every request is answered from this table (countries x days, not view
    sized); the checkpoint keeps the view from being recomputed for each
    lookup and survives the loss of an executor.
    """
    checkpoint_root(view.sparkSession)
    return country_daily(view).checkpoint(eager=True)


def _span(daily: DataFrame):
    b = date_bounds_of(daily).first()
    return b["min_date"], b["max_date"]


def batch_country_reports(view: DataFrame, requests: DataFrame, config: MartConfig = DEFAULT) -> DataFrame:
    """request_id, ordinal, country_region and totals for every request.

    Ordinals count the countries with view rows in the request's range, in
    code-point order, before the request's country filter.  Countries are ranked
    once per distinct range, and a request becomes only the rows that it returns.
    """
    per_country = country_days(view)
    first, last = _span(per_country)
    spark = view.sparkSession
    if first is None:
        return spark.createDataFrame([], "request_id bigint, ordinal int, country_region string, "
                                         "confirmed bigint, recovered bigint, deaths bigint")
    grid = prefix_grid(per_country.withColumnRenamed(COUNTRY, SCOPE), first, last)
    req = clamp_requests(requests, first, last, config).where("has_days")
    tables = range_tables(req.select("lo", "hi").distinct(), grid)
    wanted = F.filter("countries", lambda c: F.col(SCOPE).isNull() | (c[COUNTRY] == F.col(SCOPE)))
    chosen = req.join(tables, ["lo", "hi"]).select("request_id", F.inline(wanted))
    return chosen.select("request_id", "ordinal", COUNTRY, *MEASURES)


def batch_kpis(view: DataFrame, requests: DataFrame, config: MartConfig = DEFAULT) -> DataFrame:
    """One row per request: totals over its countries and range, 0 if none."""
    per_country = country_days(view)
    first, last = _span(per_country)
    req = clamp_requests(requests, first, last, config)
    if first is None:
        return req.select("request_id", *[F.lit(0).cast("bigint").alias(m) for m in MEASURES])
    grid = prefix_grid(scope_daily(per_country), first, last)
    at_end = grid.withColumnRenamed(SCOPE, "_scope_e").withColumnRenamed("date", "_date_e")
    cond = F.col(SCOPE).eqNullSafe(F.col("_scope_e")) & (F.col("hi") == F.col("_date_e")) & F.col("has_days")
    pairs = req.join(at_end, cond, "left").drop("_scope_e", "_date_e")
    totals = _range_totals(pairs, grid, F.col(SCOPE))
    return totals.select(
        "request_id",
        *[F.when(F.col("has_days"), F.coalesce(F.col(m), F.lit(0))).otherwise(F.lit(0)).cast("bigint").alias(m)
          for m in MEASURES],
    )


def batch_cumulative_series(view: DataFrame, requests: DataFrame, config: MartConfig = DEFAULT) -> DataFrame:
    """request_id, date, variable, value: each request's trend line.

    Running totals are computed once per scope over all history; each
    request then picks the dates of its range that have data.
    """
    per_country = country_days(view)
    first, last = _span(per_country)
    spark = view.sparkSession
    if first is None:
        return spark.createDataFrame([], "request_id bigint, date date, variable string, value bigint")
    daily = scope_daily(per_country)
    upto = Window.partitionBy(SCOPE).orderBy("date").rowsBetween(Window.unboundedPreceding, 0)
    running = daily.select(
        F.col(SCOPE).alias("_scope"), "date",
        *[F.sum(src).over(upto).cast("bigint").alias(acu) for acu, src in RUNNING],
    )
    req = clamp_requests(requests, first, last, config).where("has_days")
    span = F.when(F.col("lo") <= F.col("hi"), F.sequence("lo", "hi", F.expr("INTERVAL 1 DAY")))
    days = req.select("request_id", SCOPE, F.explode(span).alias("date"))
    hit = days.join(running, F.col(SCOPE).eqNullSafe(F.col("_scope")) & (days["date"] == running["date"]))
    wide = hit.select("request_id", days["date"].alias("date"), *[acu for acu, _ in RUNNING])
    return wide.unpivot(["request_id", "date"], [acu for acu, _ in RUNNING], "variable", "value").select(
        "request_id", "date", "variable", F.col("value").cast("bigint").alias("value")
    )
