"""Star-schema mart: region and date dimensions, daily fact, star view.

Two ways to get the mart:

* :func:`mart_frames` returns lazy DataFrames whose plans fail (via
  ``raise_error``) on any rule breach; reporting queries run on it.
* :func:`build_mart` is the rebuild job: it validates every rule with
  explicit checks, stages all tables unpublished and publishes them in one
  commit, so a rejected build leaves the previous tables in place.

Data moves between executors at three points only: the place-grain
de-duplication of the feeds, one hash exchange of place rows by
(country, province) that the sums of a place and the region lookup both
reuse, and the range exchange that numbers the region dimension.  Daily rows are made last.
"""

from __future__ import annotations

import datetime as _dt
from dataclasses import dataclass, replace
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallymart.config import COUNTRY, DEFAULT, LAT, LONG, PROVINCE, MartConfig
from tallymart.functions.cleaning import clamp_non_negative, normalize_unknown
from tallymart.functions.dates import date_key
from tallymart.operators.calendar import calendar
from tallymart.operators.numbering import sequence_numbers
from tallymart.operators.restate import restated_counts
from tallymart.operators.series import CONFLICT, COUNTS, FEED, SeriesSet, conflicts
from tallymart.plans.landing import clean_series, landing_rows, landing_table_name
from tallymart.sources import schemas
from tallymart.sources.feeds import WideFeed
from tallymart.sources.schemas import conform
from tallymart.sources.store import TableStore, checkpoint_root, materialize, new_version

REGION_COLUMNS = ("sk_region", PROVINCE, COUNTRY, LAT, LONG)
VIEW_PLACE = ("date", COUNTRY, PROVINCE, LAT, LONG)
FACT_TABLE = "f_cases"
REGION_TABLE = "d_region"
DATE_TABLE = "d_date"
#: The fact with a place's days and region attributes in one row, from which the star view is read.
PLACES_TABLE = "f_cases_by_place"
VIEW_NAME = "cases_view"
#: Place rows that one task turns into daily rows.  Sums by day then stay small in it, however large the feeds are.
TASK_ROWS = 1024


class MartValidationError(ValueError):
    """The feeds break a rule of the mart; nothing was published."""


def _normalized(s: SeriesSet, config: MartConfig) -> SeriesSet:
    return s.with_df(
        s.df.withColumn(PROVINCE, normalize_unknown(F.col(PROVINCE), config.unknown_value, config.unknown_label))
    )


def _with_days(s: SeriesSet) -> DataFrame:
    """Place rows of feeds that have at least one day column."""
    feeds = [f for f, axis in s.axes.items() if axis]
    return s.df.where(F.col(FEED).isin(feeds)) if feeds else s.df.limit(0)


def date_bounds(s: SeriesSet) -> DataFrame:
    """Earliest and latest landing date, from each place row's day axis.

    Every place row has a landing row for each day of its feed, so this
    equals min/max over the landing rows without exploding them.
    """
    return _with_days(s).agg(
        F.min(s.first_date()).alias("min_date"), F.max(s.last_date()).alias("max_date")
    )


def region_places(s: SeriesSet, config: MartConfig = DEFAULT) -> DataFrame:
    """Distinct (country, province, lat, long) of the landing rows."""
    n = _normalized(s, config)
    return _with_days(n).select(COUNTRY, PROVINCE, LAT, LONG).distinct()


def place_coordinates(s: SeriesSet, config: MartConfig = DEFAULT) -> DataFrame:
    """One row per (country, province) of the landing rows, with its
    coordinates and ``fanout``: whether the place has more than one
    distinct (lat, long) pair (NULL equal to NULL).

    Only fixed-width aggregates are used, so Spark hash-aggregates with a
    map-side partial step.
    """
    n = _normalized(s, config)

    def constant(c: str) -> Column:
        nulls = F.count_if(F.col(c).isNull())
        return (nulls == F.count(F.lit(1))) | ((nulls == 0) & (F.min(c) == F.max(c)))

    return _with_days(n).groupBy(COUNTRY, PROVINCE).agg(
        F.min(LAT).alias(LAT), F.min(LONG).alias(LONG), (~(constant(LAT) & constant(LONG))).alias("fanout")
    )


def coordinate_pairs(s: SeriesSet, config: MartConfig = DEFAULT) -> DataFrame:
    """One row per (country, province) with its distinct (lat, long) pairs in
    ascending order, NULLs last, and whether there are ``several``."""
    ordered = F.struct(F.col(LAT).isNull(), LAT, F.col(LONG).isNull(), LONG)
    pairs = F.transform(F.sort_array(F.collect_list(ordered)), lambda p: F.struct(p[LAT].alias(LAT), p[LONG].alias(LONG)))
    places = region_places(s, config).groupBy(COUNTRY, PROVINCE).agg(pairs.alias("coordinates"))
    return places.withColumn("several", F.size("coordinates") > 1)


def region_dimension(s: SeriesSet, config: MartConfig = DEFAULT, on_conflict: str = "error") -> DataFrame:
    """Numbered places: sk_region from 1 in (country, province, lat, long)
    order, text by code points, NULLs last.

    In "error" mode each place has one coordinate pair (a place with more
    keeps a ``fanout`` flag for the caller to reject); in "keep" mode every
    distinct pair of a place is its own region row.
    """
    order = [F.col(c).asc_nulls_last() for c in (COUNTRY, PROVINCE, LAT, LONG)]
    if on_conflict == "error":
        places = place_coordinates(s, config)
        numbered = sequence_numbers(places, order, "sk_region")
        return numbered.select(*REGION_COLUMNS, "fanout")
    numbered = sequence_numbers(region_places(s, config), order, "sk_region")
    return numbered.select(*REGION_COLUMNS, F.lit(False).alias("fanout"))


def region_breaches(region: DataFrame, config: MartConfig = DEFAULT) -> DataFrame:
    """One row: rows with a NULL or too long name, and places with several
    coordinate pairs."""
    limit = config.max_name_length
    return region.agg(
        F.count_if(F.col(COUNTRY).isNull() | F.col(PROVINCE).isNull()).alias("null_name"),
        F.count_if((F.length(COUNTRY) > limit) | (F.length(PROVINCE) > limit)).alias("long_name"),
        F.count_if(F.col("fanout")).alias("fanout"),
    )


def checked_region(region: DataFrame, config: MartConfig = DEFAULT, on_conflict: str = "error") -> DataFrame:
    """``region`` whose plan fails on a bad name or, in "error" mode, on a
    place with several coordinate pairs."""
    limit = config.max_name_length
    bad_name = F.col(COUNTRY).isNull() | F.col(PROVINCE).isNull() | (F.length(COUNTRY) > limit) | (
        F.length(PROVINCE) > limit
    )
    name = F.concat_ws(" / ", F.coalesce(F.col(COUNTRY), F.lit("NULL")), F.coalesce(F.col(PROVINCE), F.lit("NULL")))
    out = region.where(
        F.when(~bad_name, F.lit(True)).otherwise(F.raise_error(F.concat(F.lit("region name missing or too long: "), name)))
    )
    if on_conflict == "error":
        out = out.where(
            F.when(~F.col("fanout"), F.lit(True)).otherwise(
                F.raise_error(F.concat(F.lit("place has several coordinate pairs: "), name))
            )
        )
    return out.select(*REGION_COLUMNS)


def _changes() -> Column:
    """Daily changes of a row's counts, floored at 0; the first day keeps its count."""
    before = F.concat(F.array(F.lit(0).cast("bigint")), F.col(COUNTS))
    return F.zip_with(COUNTS, before, lambda n, previous: clamp_non_negative(n - previous))


def _summed(rows: Column) -> Column:
    """Sum by position of the arrays in ``rows``, skipping NULLs; NULL if there are none."""
    def add(a: Column, b: Column) -> Column:
        return F.zip_with(a, b, lambda x, y: F.coalesce(x + y, x, y))

    first = F.get(rows, F.lit(0))
    return F.when(F.size(rows) <= 1, first).otherwise(F.aggregate(F.slice(rows, 2, F.greatest(F.size(rows), F.lit(1))), first, add))


def _positions(s: SeriesSet, config: MartConfig, start, end) -> Column:
    """Literal array of all days from ``start`` to ``end``, each with its position on every feed's axis, or -1."""
    at = {m: {day: i for i, day in enumerate(s.axes.get(f, ()))} for f, m in config.measures}
    days = [d for d in sorted(set().union(*at.values())) if (start is None or str(d) >= str(start)) and (end is None or str(d) <= str(end))]

    def literal(values: list, kind: str) -> Column:
        # Cut from one text, since a plan with some thousand literals takes long to prepare.
        return F.split(F.lit(",".join(map(str, values))), ",").cast(f"array<{kind}>")

    days = days or [_dt.date.max]  # a day that no feed has
    return F.arrays_zip(literal(days, "date").alias("date"), *[literal([p.get(d, -1) for d in days], "int").alias(m) for m, p in at.items()])


def place_tasks(s: SeriesSet) -> int:
    """Tasks among which to deal stored place rows.

    The number is always given to the exchange: without one, Spark merges small partitions by their bytes, and a
    place's days take far more room as rows than in the exchange.
    """
    return max(-(-s.df.count() // TASK_ROWS), s.df.sparkSession.sparkContext.defaultParallelism)


def place_days(s: SeriesSet, config: MartConfig = DEFAULT, start=None, end=None, tasks: int | None = None) -> DataFrame:
    """One row per (country, province) with its ``days``, an array of dates and measures, from ``start`` to ``end`` if given.

    A measure sums its own feed's changes, other feeds' rows counting 0 and NULL changes skipped, so it
    is NULL only when every row of the day is that feed's with a NULL change.  Each feed has one row for a location,
    as :func:`~tallymart.plans.landing.clean_series` leaves it, so a place has a few rows at most.
    What needs an exchange or a sort is done on these rows, a thousandth of the daily ones.  They are dealt among
    ``tasks``, by default as many as the session's shuffle partitions.
    """
    measures = [m for _, m in config.measures]
    dealt = _normalized(s, config).df.repartition(*([tasks] if tasks else []), COUNTRY, PROVINCE)
    rows = dealt.withColumn("_changes", _changes())
    lists = rows.groupBy(COUNTRY, PROVINCE).agg(
        *[F.collect_list(F.when(F.col(FEED) == F.lit(f), F.col("_changes"))).alias(m) for f, m in config.measures])
    days = _positions(s, config, start, end)

    def of_place(changes: Column) -> Column:
        def on_day(day: Column) -> Column:
            there = {m: changes[m].isNotNull() & (day[m] >= 0) for m in measures}

            def value(m: str) -> Column:
                others = reduce(or_, [there[o] for o in measures if o != m], F.lit(False))
                return F.coalesce(F.get(changes[m], day[m]), F.when(others, F.lit(0).cast("bigint"))).alias(m)

            return F.when(reduce(or_, there.values()), F.struct(day["date"].alias("date"), *map(value, measures)))

        return F.transform(days, on_day)

    # As the only element of an array, the sums are computed once and not for every day.
    summed = F.array(F.struct(*[_summed(F.col(m)).alias(m) for m in measures]))
    return lists.select(COUNTRY, PROVINCE, F.array_compact(F.get(F.transform(summed, of_place), F.lit(0))).alias("days"))


def _daily_rows(places: DataFrame, config: MartConfig) -> DataFrame:
    """``places`` with a row for each of its ``days``: date, the other columns, measures."""
    kept = [c for c in places.columns if c != "days"]
    rows = places.select(*kept, F.posexplode("days").alias("_pos", "_day"))
    return rows.select("_day.date", *kept, *[f"_day.{m}" for _, m in config.measures])


def daily_measures(s: SeriesSet, config: MartConfig = DEFAULT, start=None, end=None) -> DataFrame:
    """Per (date, country, province): each feed's summed daily change, as in :func:`place_days`."""
    return _daily_rows(place_days(s, config, start, end), config)


def located_places(places: DataFrame, region: DataFrame) -> DataFrame:
    """``places`` with their key and coordinates in the region dimension, once for each matching region row."""
    return places.join(region.select(*REGION_COLUMNS), [COUNTRY, PROVINCE], "left").select(*REGION_COLUMNS, "days")


def located_fact(places: DataFrame, config: MartConfig = DEFAULT) -> DataFrame:
    """Daily fact rows of :func:`located_places`, with the attributes of their region."""
    rows = _daily_rows(places, config)
    return rows.select(*REGION_COLUMNS, date_key(F.col("date")).alias("sk_date"), *[m for _, m in config.measures])


def _fact_columns(located: DataFrame, config: MartConfig) -> DataFrame:
    return located.select("sk_region", "sk_date", *[m for _, m in config.measures])


def checked_fact(fact: DataFrame, config: MartConfig = DEFAULT, check_keys: bool = True) -> DataFrame:
    """``fact`` whose plan fails on a NULL measure or a missing key."""
    bad = None
    for _, m in config.measures:
        bad = F.col(m).isNull() if bad is None else bad | F.col(m).isNull()
    if check_keys:
        bad = bad | F.col("sk_region").isNull() | F.col("sk_date").isNull()
    return fact.where(
        F.when(~bad, F.lit(True)).otherwise(
            F.raise_error(F.concat(F.lit("fact row with NULL measure or key, sk_date "), F.col("sk_date").cast("string")))
        )
    )


def fact_breaches(fact: DataFrame, config: MartConfig = DEFAULT) -> DataFrame:
    null_measure = None
    for _, m in config.measures:
        null_measure = F.col(m).isNull() if null_measure is None else null_measure | F.col(m).isNull()
    return fact.agg(
        F.count_if(null_measure).alias("null_measure"),
        F.count_if(F.col("sk_region").isNull() | F.col("sk_date").isNull()).alias("missing_key"),
        F.count(F.lit(1)).alias("rows"),
    )


def star_view(located: DataFrame, dates: DataFrame, config: MartConfig = DEFAULT, start=None, end=None) -> DataFrame:
    """Fact rows with their region's attributes joined to the days; orphan facts keep NULL attributes.

    Negative measures show as 0 and NULL stays NULL.  A date range, when
    given, is applied to the fact's sk_date as well.
    """
    f = located
    if start is not None:
        f = f.where(F.col("sk_date") >= date_key(F.lit(start).cast("date")))
    if end is not None:
        f = f.where(F.col("sk_date") <= date_key(F.lit(end).cast("date")))
    joined = f.join(F.broadcast(dates.select("sk_date", "date")), "sk_date", "left")  # one row per calendar day
    view = joined.select(*VIEW_PLACE, *[clamp_non_negative(F.col(m)).alias(m) for _, m in config.measures])
    if start is not None:
        view = view.where(F.col("date") >= F.lit(start).cast("date"))
    if end is not None:
        view = view.where(F.col("date") <= F.lit(end).cast("date"))
    return view


@dataclass(frozen=True)
class Mart:
    """The mart's tables as DataFrames.

    ``located`` has the fact's rows with their region's attributes.  These are joined once per place;
    joining them to every fact row would exchange the whole fact.
    """

    landing: DataFrame
    region: DataFrame
    dates: DataFrame
    fact: DataFrame
    config: MartConfig = DEFAULT
    located: DataFrame | None = None

    def view(self, start=None, end=None) -> DataFrame:
        located = self.fact.join(self.region, "sk_region", "left") if self.located is None else self.located
        return star_view(located, self.dates, self.config, start, end)


def mart_frames(feeds: dict[str, WideFeed], config: MartConfig = DEFAULT, *, repair: bool = True,
                on_conflict: str = "error", start=None, end=None) -> Mart:
    """Mart over the feeds whose plans fail on any rule breach.

    With ``start`` or ``end`` (inclusive), only days within them become landing and fact
    rows, and only these are checked for missing measures.  Dimensions stay whole.

    The cleaned place rows (the feeds de-duplicated into arrays, a fraction
    of the wide input's size) are written once to the shared checkpoint
    folder; the dimensions and the fact all read them from there instead of
    scanning the wide feeds again.
    """
    s = clean_series(feeds, config, repair=repair, check=True)
    s = s.with_df(materialize(s.df, "series", checkpoint_root(s.df.sparkSession)))
    region = checked_region(region_dimension(s, config, on_conflict), config, on_conflict)
    located = checked_fact(located_fact(located_places(place_days(s, config, start, end, place_tasks(s)), region), config), config)
    dates = calendar(date_bounds(s))
    return Mart(landing_rows(s, config, start, end), region, dates, _fact_columns(located, config), config, located)


LANDING_TABLES = tuple(landing_table_name(f) for f in DEFAULT.feeds)
ALL_TABLES = (*LANDING_TABLES, REGION_TABLE, DATE_TABLE, FACT_TABLE)


def build_mart(feeds: dict[str, WideFeed], store: TableStore, config: MartConfig = DEFAULT, *,
               repair: bool = True, on_conflict: str = "error", view_name: str | None = VIEW_NAME,
               tables: tuple[str, ...] = ALL_TABLES, also: dict[str, DataFrame] | None = None,
               restate: bool = False) -> Mart:
    """Full, repeatable rebuild of the landing, dimension and fact tables.

    Every rule the chosen ``tables`` depend on is checked before anything
    is published: two different rows for one place, conflicting repair
    donors, empty feeds, bad or fanned-out region names, NULL measures and
    missing keys.  On success the tables are published in one commit, along with
    those in ``also``, and the star view is registered as a temporary view.  With ``restate``, later
    corrections are carried back to earlier days, so daily changes add up to the last count.
    """
    spark = store.spark
    if FACT_TABLE in tables:
        tables = (*tables, REGION_TABLE, DATE_TABLE)  # a fact's keys hold only with the regions and days of its build
    elif REGION_TABLE in tables:
        on_conflict = "keep"  # several coordinates of a place matter only once facts point to it
    work = checkpoint_root(spark, fallback=f"{store.root}/_work")
    s = clean_series(feeds, config, repair=repair, check=False)
    s = s.with_df(materialize(s.df, "series", work))

    dup = conflicts(s).limit(5).collect()
    if dup:
        raise MartValidationError(f"places with two different rows: {[tuple(r) for r in dup]}")
    s = s.with_df(s.df.drop(CONFLICT))
    if restate:
        counts = restated_counts(F.col(COUNTS), max(map(len, s.axes.values())))
        s = s.with_df(materialize(s.df.withColumn(COUNTS, counts), "restated", work))

    bounds = date_bounds(s).first()
    if bounds["min_date"] is None:
        raise MartValidationError("the feeds hold no dated rows; nothing to build")

    version = new_version()
    staged: dict[str, str] = {}
    if REGION_TABLE in tables:
        region = materialize(region_dimension(s, config, on_conflict), "region", work)
        rb = region_breaches(region, config).first()
        region = region.select(*REGION_COLUMNS)
        if rb["null_name"] or rb["long_name"]:
            raise MartValidationError(f"region names NULL: {rb['null_name']}, too long: {rb['long_name']}")
        if on_conflict == "error" and rb["fanout"]:
            raise MartValidationError(f"{rb['fanout']} places have several coordinate pairs")
        if FACT_TABLE in tables:
            staged[PLACES_TABLE] = store.stage(PLACES_TABLE, located_places(place_days(s, config, tasks=place_tasks(s)), region), version)
            located = located_fact(spark.read.parquet(staged[PLACES_TABLE]), config)
            staged[FACT_TABLE] = store.stage(FACT_TABLE, conform(located, schemas.FACT), version)
            fb = fact_breaches(spark.read.parquet(staged[FACT_TABLE]), config).first()
            if fb["null_measure"] or fb["missing_key"]:
                raise MartValidationError(
                    f"fact rows with NULL measures: {fb['null_measure']}, with missing keys: {fb['missing_key']}"
                )
        staged[REGION_TABLE] = store.stage(REGION_TABLE, conform(region, schemas.REGION), version)
    for feed in config.feeds:
        name = landing_table_name(feed)
        if feed in s.axes and name in tables:
            rows = landing_rows(s.with_df(s.df.where(F.col(FEED) == F.lit(feed))), config)
            staged[name] = store.stage(name, conform(rows, schemas.LANDING), version)
    if DATE_TABLE in tables:
        dates = conform(calendar(date_bounds(s)), schemas.CALENDAR).coalesce(1)
        staged[DATE_TABLE] = store.stage(DATE_TABLE, dates, version)
    for name, rows in (also or {}).items():
        staged[name] = store.stage(name, rows, version)
    store.commit(staged, version)
    mart = published_mart(store, config)
    own = {name: spark.read.parquet(staged[t]) for name, t in (("region", REGION_TABLE), ("dates", DATE_TABLE)) if t in staged}
    if own and FACT_TABLE not in tables:
        return replace(mart, **own, fact=None, located=None)
    if view_name and all(t is not None for t in (mart.region, mart.dates, mart.fact)):
        mart.view().createOrReplaceTempView(view_name)
    return mart


def published_mart(store: TableStore, config: MartConfig = DEFAULT) -> Mart:
    """The mart as last published in ``store`` (tables not built are None).

    Regions, places and days come from the build that published the fact, since its keys fit no other.
    """
    paths = store.current()
    if FACT_TABLE in paths:
        paths.pop(PLACES_TABLE, None)
        paths |= {t: path for t, path in store.published_with(FACT_TABLE).items() if t in (REGION_TABLE, DATE_TABLE, PLACES_TABLE)}
    spark = store.spark

    def table(name):
        return spark.read.parquet(paths[name]) if name in paths else None

    landing = None
    for feed in config.feeds:
        part = table(landing_table_name(feed))
        if part is not None:
            part = part.select(F.lit(feed).alias(FEED), "*")
            landing = part if landing is None else landing.unionByName(part)
    places = table(PLACES_TABLE)
    located = None if places is None else located_fact(places, config)
    return Mart(landing, table(REGION_TABLE), table(DATE_TABLE), table(FACT_TABLE), config, located)
