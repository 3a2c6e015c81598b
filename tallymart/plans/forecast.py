"""Two-week forecasts of confirmed cases per country, with a range learned from earlier misses.

A forecast starts from twice the cases of the last seven days and follows part of the latest weekly trend.
How much of it, and how wide the range must be, is learned afresh for every origin from the forecasts of the
weeks before whose outcome was known by then.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallymart.config import COUNTRY
from tallymart.sources.store import checkpoint_root, materialize

HORIZON = 14
#: Days of known outcomes that an origin learns from.
LEARN_DAYS = 56
#: An origin has at least this many days of data, its own day included.
MIN_DAYS = 90
#: Shares of known outcomes below the range and below its upper end.  It is meant to hold 8 of 10, and is a little wider
#: than that took in the weeks before, since the course of an outbreak changes in between.
RANGE = (0.08, 0.92)
#: Low, middle and high logarithm of outcome over forecast while no outcome is known, in the first weeks of the data.
UNLEARNT = (-1.0, 0.0, 1.0)


def forecast_origins(first: dt.date, last: dt.date) -> list[dt.date]:
    """The last day, and each last day of a month from the 90th day on."""
    days = (first + dt.timedelta(n) for n in range(MIN_DAYS - 1, (last - first).days + 1))
    return sorted({last, *(d for d in days if (d + dt.timedelta(1)).day == 1)})


def _daily_sums(daily: DataFrame, first: dt.date, last: dt.date) -> DataFrame:
    """Per country and day: log cases foretold by the last week, the weekly trend, and what came.

    Days without a row count 0.  A country has one row per day of the calendar at most.
    """
    grid = daily.select(COUNTRY).distinct().select(COUNTRY, F.explode(F.sequence(F.lit(first), F.lit(last))).alias("date"))
    days = grid.join(daily.select(COUNTRY, "date", "confirmed"), [COUNTRY, "date"], "left").fillna(0, ["confirmed"])
    by_day = Window.partitionBy(COUNTRY).orderBy("date")

    def total(start: int, end: int):
        return F.coalesce(F.sum("confirmed").over(by_day.rowsBetween(start, end)), F.lit(0))

    ended = F.col("date") <= F.lit(last - dt.timedelta(HORIZON))
    sums = days.select(COUNTRY, "date", total(-6, 0).alias("week"), total(-13, -7).alias("before"), F.when(ended, total(1, HORIZON)).alias("actual"))
    return sums.select(COUNTRY, "date", "actual", F.log1p(2 * F.col("week")).alias("level"),
                       (F.log1p("week") - F.log1p("before")).alias("trend"), (F.log1p("actual") - F.log1p(2 * F.col("week"))).alias("growth"))


def forecast_cases(daily: DataFrame) -> DataFrame:
    """Per country and origin: ``actual`` cases of the next 14 days, their ``forecast`` and its range.

    ``daily`` has ``country_region``, ``date`` and ``confirmed``.  ``actual`` is NULL where the data end before.
    An empty table gives no rows.
    """
    spark = daily.sparkSession
    daily = materialize(daily, "country-days", checkpoint_root(spark))
    first, last = daily.agg(F.min("date"), F.max("date")).first()
    if first is None:
        return spark.createDataFrame([], f"{COUNTRY} string, origin date, actual bigint, forecast double, low double, high double")
    origins = forecast_origins(first, last)
    # Outcomes known at an origin: those of forecasts made at least two weeks before it.
    learnt = [(o, o - dt.timedelta(HORIZON + n)) for o in origins for n in range(LEARN_DAYS)]
    known = F.broadcast(spark.createDataFrame(learnt, "origin date, date date"))  # 56 rows a month
    days = materialize(_daily_sums(daily, first, last), "country-sums", checkpoint_root(spark))

    past = days.join(known, "date").where(F.col("date") >= F.lit(first + dt.timedelta(13)))
    share = past.groupBy("origin").agg(F.coalesce(F.try_divide(F.sum(F.col("growth") * F.col("trend")), F.sum(F.col("trend") * F.col("trend"))), F.lit(0.0)).alias("share"))
    share = F.broadcast(share)  # one row per origin
    miss = F.round(F.col("growth") - F.col("share") * F.col("trend"), 3)  # rounded, so that few values are counted
    misses = past.join(share, "origin").groupBy("origin", "share").agg(F.percentile(miss, [RANGE[0], 0.5, RANGE[1]]).alias("miss"))

    every = F.broadcast(spark.createDataFrame([(o,) for o in origins], "origin date"))
    made = days.withColumnRenamed("date", "origin").join(every, "origin").join(F.broadcast(misses), "origin", "left")
    expected = F.col("level") + F.coalesce("share", F.lit(0.0)) * F.col("trend")

    def cases(quantile: int):
        return F.greatest(F.expm1(expected + F.coalesce(F.col("miss")[quantile], F.lit(UNLEARNT[quantile]))), F.lit(0.0))

    return made.select(COUNTRY, "origin", "actual", cases(1).alias("forecast"), cases(0).alias("low"), cases(2).alias("high"))
