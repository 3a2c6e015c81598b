"""Calendar dimension rows for a range of days."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallymart.functions.dates import calendar_attributes


def calendar_days(bounds: DataFrame, start: str = "min_date", end: str = "max_date") -> DataFrame:
    """One ``date`` row per day from ``start`` to ``end`` of each bounds row.

    A range whose start is after its end, or with a NULL end, gives no rows
    (``sequence`` alone would count down).  The calendar grows with the
    span of days, not with the data, so one task per range is enough.
    """
    s, e = F.col(start), F.col(end)
    # The guard sits inside the expression: a filter in front would not stop
    # constant folding from evaluating a reversed literal range.
    days = F.when(s <= e, F.sequence(s, e, F.expr("INTERVAL 1 DAY")))
    return bounds.select(F.explode(days).alias("date"))


def calendar(bounds: DataFrame, start: str = "min_date", end: str = "max_date") -> DataFrame:
    """Calendar-dimension rows (14 columns) for every day of the bounds."""
    return with_calendar_attributes(calendar_days(bounds, start, end), F.col("date"))


def with_calendar_attributes(days: DataFrame, d: Column) -> DataFrame:
    return days.select(*calendar_attributes(d))


def generate_calendar(spark, start, end) -> DataFrame:
    """Calendar rows for literal ``start`` and ``end`` dates, both included."""
    bounds = spark.range(1).select(
        F.lit(start).cast("date").alias("min_date"), F.lit(end).cast("date").alias("max_date")
    )
    return calendar(bounds)
