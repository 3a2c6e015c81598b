"""Ready-to-run jobs: each takes a Spark session and the folder of input
tables and returns its result as a DataFrame.

The input folder holds the wide feeds ``feed_<name>.parquet`` and the
logs ``roster_drops``, ``feed_drops``, ``report_requests`` and ``delivery_lines``.  Jobs that
write tables use a :class:`~tallymart.sources.store.TableStore` under the
session's warehouse folder; streaming jobs keep their checkpoints there.

Reporting jobs answer the dashboard's standard request: the first half of
2021 for all countries (see :data:`REPORT_START`, :data:`REPORT_END`).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tallymart.config import DEFAULT
from tallymart.operators.series import FEED
from tallymart.plans import deliveries, forecast, history, mart, nearby, place_names, profile, quality, quarantine, reconcile, reports, requests, revisions, snapshots
from tallymart.operators.calendar import calendar
from tallymart.plans.landing import build_landing_rows, clean_series
from tallymart.sources.delivered import delivered_feeds
from tallymart.sources.feeds import read_feed_tables
from tallymart.sources.queries import read_query
from tallymart.sources.store import TableStore, new_version
from tallymart.streaming import deliveries as watch
from tallymart.streaming import landing as landing_stream
from tallymart.streaming import snapshots as ingest

# The dashboard's standard request: first half of 2021, all countries.
REPORT_START = "2021-01-01"
REPORT_END = "2021-06-30"
REPORT_COUNTRY = "Todos"
# Country of the standard view slice.
SLICE_COUNTRY = "Torkelashash"
PREVIEW_ROWS = 1000
# Peak days: every date on which a place confirmed as many cases as never before or after.
# The join holds one row per place in memory and streams the days past it; a window would sort them all.
PEAK_DAYS = """
SELECT /*+ SHUFFLE_HASH(peak) */ day.country_region, day.province_state, day.date, day.confirmed_cases
FROM star_view AS day
JOIN (SELECT country_region, province_state, max(confirmed_cases) AS highest
      FROM star_view GROUP BY country_region, province_state) AS peak
  ON day.country_region = peak.country_region AND day.province_state = peak.province_state AND day.confirmed_cases = peak.highest
WHERE peak.highest > 0
"""


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def _feeds(spark, folder, names=None):
    feeds = read_feed_tables(spark, folder)
    return {k: v for k, v in feeds.items() if names is None or k in names}


def _store(spark: SparkSession) -> TableStore:
    return TableStore.in_warehouse(spark)


def _scratch(spark: SparkSession, kind: str) -> str:
    return f"{_store(spark).root}/_runs/{kind}-{new_version()}"


def _stream_source(folder: str, table: str) -> str:
    """Path pattern that streams the one file of a table.

    Spark's file stream source watches folders; a one-file glob lets it read
    a table stored as a single Parquet file.
    """
    return f"{folder.rstrip('/')}/{table}.parque[t]"


def _view(spark, folder, start=None, end=None) -> DataFrame:
    return mart.mart_frames(_feeds(spark, folder), start=start, end=end).view()


# ---- feeds and long series -------------------------------------------------

def read_wide_feeds(spark, folder):
    """Each feed's day columns with their table position and date, bound by header name."""
    return profile.header_map(spark, _feeds(spark, folder))


def profile_feeds(spark, folder):
    """Per feed: row count, column count and names, number of days and day range."""
    raw = {f: _table(spark, folder, f"feed_{f}") for f in DEFAULT.feeds}
    return profile.profile_feeds(_feeds(spark, folder), raw)


def count_locations(spark, folder):
    """Per feed: distinct (country, province) pairs, a NULL province counting as a value."""
    return profile.count_locations(_feeds(spark, folder))


def approx_count_locations(spark, folder):
    """Per feed: HyperLogLog estimate of the distinct places, for very large feeds."""
    return profile.approx_count_locations(_feeds(spark, folder))


def wide_to_long(spark, folder):
    """One row per feed row and day column, empty cells kept as NULL."""
    return profile.wide_to_long(_feeds(spark, folder))


def signed_delta(spark, folder):
    """Daily change of each place's count with downward revisions kept negative."""
    return profile.signed_delta(_feeds(spark, folder))


def first_observations(spark, folder):
    """Each distinct feed row's first-day date and count."""
    return profile.first_observations(_feeds(spark, folder))


def downward_revisions(spark, folder):
    """Per feed and place with a negative change: how often, and how much clipping adds."""
    return profile.downward_revisions(_feeds(spark, folder))


def reporting_gaps(spark, folder):
    """Per feed and place with an empty cell: gaps and lateness of the last report."""
    return profile.reporting_gaps(_feeds(spark, folder))


def export_long_series(spark, folder):
    """Write each feed's long series (counts and signed changes) as CSV and read it back."""
    paths = profile.export_long_series(_feeds(spark, folder), _scratch(spark, "export"))
    return profile.read_exported(spark, paths)


# ---- place repair and reconciliation --------------------------------------

def relabel_country(spark, folder):
    """Distinct recovered rows with the country reported as a whole relabelled."""
    feeds = _feeds(spark, folder)
    return reconcile.relabel_country(feeds["recovered"], DEFAULT.relabel_country("recovered"))


def repair_coordinates(spark, folder):
    """Distinct recovered rows with drifting coordinates copied from the deaths feed."""
    feeds = _feeds(spark, folder)
    return reconcile.repair_coordinates(feeds["recovered"], feeds["deaths"])


def reconcile_locations(spark, folder):
    """All places of raw recovered and confirmed, labelled by the side they appear on."""
    feeds = _feeds(spark, folder)
    return reconcile.reconcile_locations(feeds["recovered"], feeds["confirmed"])


def missing_locations(spark, folder):
    """Places found in only one of raw recovered and confirmed."""
    feeds = _feeds(spark, folder)
    return reconcile.missing_locations(feeds["recovered"], feeds["confirmed"])


def mismatched_locations(spark, folder):
    """Places on one side only of repaired recovered versus deaths."""
    feeds = _feeds(spark, folder)
    return reconcile.mismatched_locations(feeds["recovered"], feeds["deaths"])


def name_variants(spark, folder):
    """Place names that differ across feeds only in case, surrounding space or Unicode form."""
    return reconcile.name_variants(_feeds(spark, folder))


def region_fanout(spark, folder):
    """Places with more than one coordinate pair across the feeds."""
    return reconcile.region_fanout(_feeds(spark, folder))


def unknown_merge(spark, folder):
    """Countries whose NULL-province and 'Unknown' rows merge under the unknown label."""
    return reconcile.unknown_merge(_feeds(spark, folder))


def check_constraints(spark, folder):
    """Breach counts of the key, not-null and length rules of a load."""
    return quality.check_constraints(_feeds(spark, folder))


# ---- mart build -------------------------------------------------------------

def build_landing(spark, folder):
    """Validate and publish the three landing tables; return their rows."""
    m = mart.build_mart(_feeds(spark, folder), _store(spark), tables=mart.LANDING_TABLES, view_name=None)
    return m.landing.select(*[FEED, "province_state", "country_region", "lat", "long", "date", "delta"])


def build_region_dim(spark, folder):
    """Validate and publish the region dimension; return it."""
    return mart.build_mart(_feeds(spark, folder), _store(spark), tables=(mart.REGION_TABLE,), view_name=None).region


def build_date_dim(spark, folder):
    """Publish the gap-free calendar over the landing dates; return it."""
    return mart.build_mart(_feeds(spark, folder), _store(spark), tables=(mart.DATE_TABLE,), view_name=None).dates


def build_fact(spark, folder):
    """Validate and publish the daily fact table; return it."""
    return mart.build_mart(_feeds(spark, folder), _store(spark), tables=(mart.FACT_TABLE,), view_name=None).fact


def build_mart(spark, folder):
    """Full validated rebuild of all mart tables; return the star view."""
    return mart.build_mart(_feeds(spark, folder), _store(spark)).view()


def build_fact_keep_conflicts(spark, folder):
    """Fact without coordinate repair, keeping one row per matching region row."""
    m = mart.mart_frames(_feeds(spark, folder), repair=False, on_conflict="keep")
    return m.fact


def place_coordinates(spark, folder):
    """Per place: its coordinate pairs over all feeds, and whether there are several."""
    return mart.coordinate_pairs(clean_series(_feeds(spark, folder)))


def mart_sql_query(spark, folder, query: str = PEAK_DAYS):
    """Publish the mart and answer a SQL text over its ``star_view``."""
    mart.build_mart(_feeds(spark, folder), _store(spark), view_name="star_view")
    return read_query(spark, query)


def build_mart_quarantine(spark, folder):
    """Build the mart from the places without faults; report all places and whether they were loaded."""
    return quarantine.build_mart_quarantine(_feeds(spark, folder), _store(spark))


def build_mart_conformed(spark, folder):
    """Build the mart after giving every place one spelling in all feeds; return the star view."""
    return place_names.build_mart_conformed(_feeds(spark, folder), _store(spark)).view()


def build_mart_restated(spark, folder):
    """Build the mart with later corrections carried back to earlier days; return the star view."""
    return mart.build_mart(_feeds(spark, folder), _store(spark), restate=True).view()


def mart_history(spark, folder):
    """Build every complete delivery in turn and return all versions of the star view's rows."""
    store = TableStore(spark, _scratch(spark, "history"))
    return history.record_deliveries(_table(spark, folder, "delivery_lines"), store).versions()


def reconcile_fact_totals(spark, folder):
    """After a build, landing, fact and view totals per measure and whether they agree."""
    m = mart.build_mart(_feeds(spark, folder), _store(spark))
    return quality.reconcile_fact_totals(m)


def daily_measures(spark, folder):
    """Per date and place: the three feeds' daily changes side by side."""
    return mart.daily_measures(clean_series(_feeds(spark, folder)))


def date_bounds(spark, folder):
    """Earliest and latest landing date."""
    return mart.date_bounds(clean_series(_feeds(spark, folder)))


def star_view(spark, folder):
    """The star view over the mart built from the feeds."""
    return _view(spark, folder)


# ---- reports ----------------------------------------------------------------

def country_totals(spark, folder):
    """Per country: totals of the standard date range straight from the landing rows."""
    rows = build_landing_rows(_feeds(spark, folder), start=REPORT_START, end=REPORT_END)
    return reports.landing_country_totals(reports.filter_date_range(rows, REPORT_START, REPORT_END))


def country_report(spark, folder):
    """The dashboard's country table for the standard request."""
    view = _view(spark, folder, REPORT_START, REPORT_END)
    return reports.country_report(view, REPORT_START, REPORT_END, REPORT_COUNTRY)


def kpi_totals(spark, folder):
    """Headline totals of the standard request, with display text."""
    return reports.kpi_totals(country_report(spark, folder))


def cumulative_series(spark, folder):
    """Trend line of the standard request: running totals over all history, cut to the range."""
    view = _view(spark, folder, end=REPORT_END)  # totals run from the first day
    return reports.cumulative_series(view, REPORT_START, REPORT_END, REPORT_COUNTRY)


def daily_totals(spark, folder):
    """Per date: the three measures summed over all places."""
    return reports.daily_totals(_view(spark, folder))


def running_totals(spark, folder):
    """Per date: running totals of the daily sums."""
    return reports.running_totals(reports.daily_totals(_view(spark, folder)))


def distinct_countries(spark, folder):
    """Countries a dashboard user can filter on."""
    return reports.distinct_countries(mart.mart_frames(_feeds(spark, folder)).region)


def preview_rows(spark, folder):
    """The first rows of the star view in date, country, province order."""
    return reports.preview_rows(_view(spark, folder), PREVIEW_ROWS)


def view_slice(spark, folder):
    """Star-view rows of one country in the standard date range."""
    m = mart.mart_frames(_feeds(spark, folder), start=REPORT_START, end=REPORT_END)
    return reports.filter_country(m.view(REPORT_START, REPORT_END), SLICE_COUNTRY)


def country_daily(spark, folder):
    """Per country and date: the three measures summed over its places."""
    return reports.country_daily(_view(spark, folder))


def country_growth(spark, folder):
    """Per country and date: 7-day average of the daily confirmed changes."""
    return reports.country_growth(reports.country_daily(_view(spark, folder)))


def forecast_cases(spark, folder):
    """Per country and month end: confirmed cases of the next two weeks, as foretold and as they came."""
    return forecast.forecast_cases(reports.country_daily(_view(spark, folder)))


def nearby_cases(spark, folder):
    """Per place and week: confirmed cases there and within 100 km."""
    return nearby.nearby_cases(_view(spark, folder))


def monthly_country_totals(spark, folder):
    """Per country and month: measure totals through the calendar dimension."""
    m = mart.mart_frames(_feeds(spark, folder))
    return reports.monthly_country_totals(m.located, m.region, m.dates)


def days_per_year(spark, folder):
    """Distinct calendar days per year of the calendar built from the landing dates."""
    return reports.days_per_year(calendar(mart.date_bounds(clean_series(_feeds(spark, folder)))))


def weekly_country_totals(spark, folder):
    """Per country and Sunday-started week: measure totals through the calendar dimension."""
    m = mart.mart_frames(_feeds(spark, folder))
    return reports.weekly_country_totals(m.located, m.region, m.dates)


def batch_country_reports(spark, folder):
    """The country table of every logged dashboard request, in one job."""
    return requests.batch_country_reports(_view(spark, folder), _table(spark, folder, "report_requests"))


def batch_kpis(spark, folder):
    """Headline totals of every logged dashboard request, 0 when it selects nothing."""
    return requests.batch_kpis(_view(spark, folder), _table(spark, folder, "report_requests"))


def batch_cumulative_series(spark, folder):
    """The trend line of every logged dashboard request."""
    return requests.batch_cumulative_series(_view(spark, folder), _table(spark, folder, "report_requests"))


# ---- snapshots and deliveries ----------------------------------------------

def read_snapshot_files(spark, folder):
    """Delivered snapshot lines with the mapped columns kept by name."""
    return snapshots.snapshot_lines(_table(spark, folder, "roster_drops"))


def snapshot_load_log(spark, folder):
    """Per snapshot file: line count, rule breaches, acceptance and the newest valid file."""
    return snapshots.load_log(_table(spark, folder, "roster_drops"))


def refresh_snapshot(spark, folder):
    """Replace the snapshot table with the newest valid file in one commit."""
    store = TableStore(spark, _scratch(spark, "snapshot"))
    return snapshots.refresh_snapshot(_table(spark, folder, "roster_drops"), store)


def late_snapshot_files(spark, folder):
    """Snapshot files that landed after a newer file had already landed."""
    return snapshots.late_snapshot_files(_table(spark, folder, "roster_drops"))


def delivery_timeouts(spark, folder):
    """Per delivery folder: first file, last required file, missing feeds and timeout flag."""
    return deliveries.delivery_timeouts(_table(spark, folder, "feed_drops"))


def ingest_on_arrival(spark, folder):
    """Stream snapshot lines and keep the snapshot table at the newest valid file."""
    root = _scratch(spark, "ingest")
    return ingest.ingest_on_arrival(
        spark, _stream_source(folder, "roster_drops"), TableStore(spark, root), f"{root}/_checkpoint"
    )


def rebuild_when_complete(spark, folder):
    """Watch the delivery listing; rebuild the mart from the files of the newest complete delivery."""
    root = _scratch(spark, "watch")
    lines = _table(spark, folder, "delivery_lines")
    keeper = watch.MartKeeper(TableStore(spark, f"{root}/mart"), lambda delivery: delivered_feeds(lines, delivery))
    return watch.rebuild_when_complete(
        spark, _stream_source(folder, "feed_drops"), TableStore(spark, root), f"{root}/_checkpoint", keeper
    )


def feed_delivery_build(spark, folder):
    """Rebuild the mart from the CSV text of the newest complete delivery; return the star view."""
    lines = _table(spark, folder, "delivery_lines")
    newest = deliveries.newest_delivery_with_files(lines)
    if newest is None:
        raise mart.MartValidationError("no delivery has all its files; nothing to build")
    return mart.build_mart(delivered_feeds(lines, newest), _store(spark)).view()


def count_revisions(spark, folder):
    """Every cumulative count that a later delivery changed, with its old and new value."""
    return revisions.count_revisions(_table(spark, folder, "delivery_lines"))


def stream_landing(spark, folder):
    """Streaming landing build: feed rows become daily-change landing rows as they arrive."""
    root = _scratch(spark, "stream-landing")
    templates = landing_stream.templates_from_tables(spark, folder)
    sources = {f: _stream_source(folder, f"feed_{f}") for f in DEFAULT.feeds}
    job = landing_stream.stream_landing(spark, sources, templates, root, f"{root}/_checkpoint")
    return job.landing(spark)


def stream_country_totals(spark, folder):
    """Per-country totals kept up to date while feed rows stream in."""
    root = _scratch(spark, "stream-totals")
    store = TableStore(spark, root)
    templates = landing_stream.templates_from_tables(spark, folder)
    sources = {f: _stream_source(folder, f"feed_{f}") for f in DEFAULT.feeds}
    landing_stream.stream_landing(spark, sources, templates, root, f"{root}/_checkpoint", store=store)
    return store.read(landing_stream.TOTALS_TABLE)
