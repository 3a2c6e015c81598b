"""Streaming landing build and country totals.

Feed rows stream in from the three feeds' folders.  Each feed stream is
turned into place rows (arrays over the feed's day axis, whose columns are
known from the feed's schema) and the three streams are unioned.  Per
micro-batch:

* places are de-duplicated within the batch, and compared with the places
  accepted in earlier batches through a registry of (place, SHA-256 of the
  row) kept per batch, so each batch reads only narrow key rows: an
  identical row is a repeat and is dropped, a different row for a known
  place fails the job, a new place is accepted;
* accepted places get the relabel and coordinate repair, and their daily
  changes are appended to the feed's landing table;
* per-country sums of the batch's landing rows are kept per batch, and the
  totals table is republished as their sum.

The coordinate donors come from the donor feed's table as it stands when
the stream starts (a place's donor may otherwise arrive after the place).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallymart.config import COUNTRY, DEFAULT, LAT, LONG, PROVINCE, MartConfig
from tallymart.operators.repair import repaired_coordinates, resolve_donors
from tallymart.operators.series import CONFLICT, COUNTS, FEED, SeriesSet, conflicts, unique_locations
from tallymart.plans.landing import landing_rows, landing_table_name, relabel_key
from tallymart.sources.feeds import WideFeed, feed_table_path, wide_feed
from tallymart.streaming.common import BatchLog, run_available

# Registry of accepted places: the key and a SHA-256 fingerprint of the row.
PLACE_SCHEMA = "feed string, province_state string, country_region string, fingerprint string"
# Rows of one feed's landing table.
FEED_LANDING_SCHEMA = (
    "province_state string, country_region string, lat double, long double, date date, delta bigint"
)
SUMS_SCHEMA = "country_region string, confirmed bigint, recovered bigint, deaths bigint"
TOTALS_TABLE = "stream_country_totals"


class DuplicatePlaceError(ValueError):
    """A place arrived again with a different row."""


class LandingStream:
    def __init__(self, root: str, axes: dict, donors, config: MartConfig = DEFAULT, store=None):
        self.root = root.rstrip("/")
        self.axes = axes
        self.donors = donors
        self.config = config
        self.store = store
        self.batches = None

    def log(self, spark: SparkSession) -> BatchLog:
        if self.batches is None:
            self.batches = BatchLog(spark, self.root)
        return self.batches

    def process(self, rows: DataFrame, batch_id: int) -> None:
        spark = rows.sparkSession
        batches = self.log(spark)
        s = unique_locations(SeriesSet(rows, self.axes), relabel_key(self.config), fingerprint=True)
        # the batch's place rows are written once, so its source files are
        # read once however many checks and joins follow
        staged = spark.read.parquet(
            batches.write("staged", s.df, batch_id, record=False)
        )
        bad = conflicts(s.with_df(staged)).limit(3).collect()
        if bad:
            raise DuplicatePlaceError(f"places with two different rows: {[tuple(r) for r in bad]}")
        batch = staged.drop(CONFLICT)
        prior = batches.read("places", PLACE_SCHEMA, batch_id)
        key = (
            (batch[FEED] == prior[FEED])
            & (batch[COUNTRY] == prior[COUNTRY])
            & batch[PROVINCE].eqNullSafe(prior[PROVINCE])
        )
        matched = batch.join(prior, key, "left").select(
            *[batch[c] for c in batch.columns],
            prior[FEED].isNotNull().alias("_known"),
            (prior["fingerprint"] == batch["fingerprint"]).alias("_same"),
        )
        changed = matched.where(F.col("_known") & ~F.col("_same")).select(FEED, COUNTRY, PROVINCE).limit(3).collect()
        if changed:
            raise DuplicatePlaceError(f"places that arrived again with a different row: {[tuple(r) for r in changed]}")
        new = matched.where(~F.col("_known")).drop("_known", "_same")
        written = {"accepted": batches.write("accepted", new, batch_id, record=False)}
        accepted = spark.read.parquet(written["accepted"])
        written["places"] = batches.write(
            "places", accepted.select(FEED, PROVINCE, COUNTRY, "fingerprint"), batch_id, record=False
        )
        lat, long, _ = repaired_coordinates(self.donors, F.col(FEED) == F.lit(self.config.repair_feed))
        repaired = accepted.withColumns({LAT: lat, LONG: long}).drop("fingerprint")
        landing = landing_rows(SeriesSet(repaired, self.axes), self.config)
        for feed in self.axes:
            name = landing_table_name(feed)
            written[name] = batches.write(name, landing.where(F.col(FEED) == F.lit(feed)).drop(FEED), batch_id,
                                          record=False)
        sums = country_sums(self.landing_of(spark, [written[landing_table_name(f)] for f in self.axes]), self.config)
        written["sums"] = batches.write("sums", sums, batch_id, record=False)
        batches.record(batch_id, written)
        if self.store is not None:
            all_sums = batches.read("sums", SUMS_SCHEMA, batch_id + 1)
            self.store.replace({TOTALS_TABLE: total_sums(all_sums)})

    def landing_of(self, spark: SparkSession, paths: list[str]) -> DataFrame:
        """Landing rows (with the feed column) of one batch's per-feed folders."""
        out = None
        for feed, path in zip(self.axes, paths):
            part = spark.read.schema(FEED_LANDING_SCHEMA).parquet(path).select(F.lit(feed).alias(FEED), "*")
            out = part if out is None else out.unionByName(part)
        return out

    def landing(self, spark: SparkSession) -> DataFrame:
        """All appended landing rows of the three landing tables, with the feed."""
        out = None
        for feed in self.axes:
            part = self.log(spark).read(landing_table_name(feed), FEED_LANDING_SCHEMA)
            part = part.select(F.lit(feed).alias(FEED), "*")
            out = part if out is None else out.unionByName(part)
        return out


def country_sums(landing: DataFrame, config: MartConfig = DEFAULT) -> DataFrame:
    """Per country: each feed's non-NULL changes summed, 0 when none."""
    measures = {"confirmed": "confirmed", "recovered": "recovered", "deaths": "deaths"}
    return landing.groupBy(COUNTRY).agg(
        *[F.coalesce(F.sum(F.when(F.col(FEED) == F.lit(f), F.col("delta"))), F.lit(0)).cast("bigint").alias(c)
          for f, c in measures.items()]
    )


def total_sums(sums: DataFrame) -> DataFrame:
    return sums.groupBy(COUNTRY).agg(*[F.sum(c).cast("bigint").alias(c) for c in ("confirmed", "recovered", "deaths")])


def feed_stream(spark: SparkSession, name: str, template: WideFeed, source: str,
                max_files_per_trigger: int | None) -> DataFrame:
    """Stream of place rows of one feed, read by the template's header."""
    reader = spark.readStream.schema(template.df.schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    rows = reader.parquet(source)
    return rows.select(
        F.lit(name).alias(FEED), PROVINCE, COUNTRY, LAT, LONG, template.counts().alias(COUNTS)
    )


def stream_landing(spark: SparkSession, sources: dict[str, str], templates: dict[str, WideFeed],
                   root: str, checkpoint: str, config: MartConfig = DEFAULT, store=None,
                   max_files_per_trigger: int | None = None) -> LandingStream:
    """Run the streaming landing build over all available feed files.

    ``sources`` maps each feed to the folder its Parquet files arrive in;
    ``templates`` gives each feed's header (its day columns).
    """
    donor = templates.get(config.donor_feed)
    donors = resolve_donors(donor.df, config.repair_rules) if donor is not None else []
    axes = {name: t.dates for name, t in templates.items()}
    job = LandingStream(root, axes, donors, config, store)
    streams = [feed_stream(spark, n, templates[n], sources[n], max_files_per_trigger) for n in sources]
    union = streams[0]
    for s in streams[1:]:
        union = union.unionByName(s)
    run_available(union.writeStream.foreachBatch(job.process).option("checkpointLocation", checkpoint))
    return job


def templates_from_tables(spark: SparkSession, folder: str, config: MartConfig = DEFAULT) -> dict[str, WideFeed]:
    return {f: wide_feed(f, spark.read.parquet(feed_table_path(folder, f))) for f in config.feeds}
