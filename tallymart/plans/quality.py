"""Data-quality reports: rule breaches of a load and balance of a build.

The checks count breaches instead of failing, so a data team can see every
problem of a delivery at once.  Every (table, rule) pair is reported, with
0 when the rule holds.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallymart.config import COUNTRY, DEFAULT, PROVINCE, MartConfig
from tallymart.functions.cleaning import normalize_unknown
from tallymart.functions.dates import date_key
from tallymart.operators.series import FEED, SeriesSet, distinct_rows, explode_days, series_of
from tallymart.plans.landing import clean_series
from tallymart.plans.mart import Mart, region_dimension
from tallymart.sources.feeds import WideFeed


def feed_breaches(feeds: dict[str, WideFeed], config: MartConfig = DEFAULT) -> DataFrame:
    """table_name, rule, violations for the key and name rules of each feed."""
    limit = config.max_name_length
    distinct = distinct_rows(series_of(feeds)).df
    dup = (
        distinct.groupBy(FEED, COUNTRY, PROVINCE).agg(F.count(F.lit(1)).alias("n"))
        .groupBy(FEED).agg(F.count_if(F.col("n") > 1).alias("duplicate_location"))
    )
    long_name = distinct.groupBy(FEED).agg(
        F.count_if((F.length(COUNTRY) > limit) | (F.length(PROVINCE) > limit)).alias("long_name")
    )
    null_country = None
    for name, w in feeds.items():
        part = w.df.agg(F.count_if(F.col(COUNTRY).isNull()).alias("null_country")).select(
            F.lit(name).alias(FEED), "null_country"
        )
        null_country = part if null_country is None else null_country.unionByName(part)
    per_feed = null_country.join(dup, FEED, "left").join(long_name, FEED, "left")
    return per_feed.select(
        F.concat(F.lit("feed_"), F.col(FEED)).alias("table_name"),
        F.inline(
            F.array(
                *[
                    F.struct(F.lit(rule).alias("rule"), F.coalesce(F.col(rule), F.lit(0)).cast("bigint").alias("violations"))
                    for rule in ("duplicate_location", "null_country", "long_name")
                ]
            )
        ),
    )


def row_measures(s: SeriesSet, config: MartConfig = DEFAULT) -> DataFrame:
    """Per (date, country, province): each feed's summed daily change, of any number of rows.

    A measure sums its own feed's changes, other feeds' rows counting 0 and
    NULL changes skipped, so it is NULL only when every row of the group is
    that feed's with a NULL change.  Place rows are hash-partitioned by
    (country, province) *before* they are exploded: the aggregate (and a
    later region lookup on the same keys) then needs no exchange of the
    long rows.
    """
    by_place = s.df.withColumn(PROVINCE, normalize_unknown(F.col(PROVINCE), config.unknown_value, config.unknown_label)).repartition(COUNTRY, PROVINCE)
    long_rows = explode_days(s.with_df(by_place), signed=False, keep_counts=False)
    return long_rows.groupBy("date", COUNTRY, PROVINCE).agg(
        *[
            F.sum(F.when(F.col(FEED) == F.lit(f), F.col("delta")).otherwise(F.lit(0).cast("bigint"))).alias(m)
            for f, m in config.measures
        ]
    )


def fact_table(measures: DataFrame, region: DataFrame, config: MartConfig = DEFAULT) -> DataFrame:
    """Daily fact keyed by sk_region and sk_date (yyyyMMdd of the date)."""
    keyed = measures.join(region.select("sk_region", COUNTRY, PROVINCE), [COUNTRY, PROVINCE], "left")
    return keyed.select(
        F.col("sk_region").cast("bigint").alias("sk_region"),
        date_key(F.col("date")).alias("sk_date"),
        *[F.col(m) for _, m in config.measures],
    )


def check_constraints(feeds: dict[str, WideFeed], config: MartConfig = DEFAULT) -> DataFrame:
    """One row per (table_name, rule): violations and ok.

    The region dimension and the fact are built from all distinct feed rows
    without failing, so their breaches can be counted.
    """
    s = clean_series(feeds, config, lenient=True)
    region = region_dimension(s, config, on_conflict="keep")
    fanout = region.groupBy(COUNTRY, PROVINCE).agg(F.count(F.lit(1)).alias("n")).agg(
        F.count_if(F.col("n") > 1).alias("violations")
    ).select(F.lit("d_region").alias("table_name"), F.lit("fanout").alias("rule"), "violations")
    region = region.drop("fanout")
    fact = fact_table(row_measures(s, config), region, config)
    null_measure = None
    for _, m in config.measures:
        null_measure = F.col(m).isNull() if null_measure is None else null_measure | F.col(m).isNull()
    fact_rules = fact.agg(
        F.count_if(null_measure).alias("null_measure"),
        F.count_if(F.col("sk_region").isNull() | F.col("sk_date").isNull()).alias("missing_key"),
    ).select(
        F.lit("f_cases").alias("table_name"),
        F.inline(F.array(
            F.struct(F.lit("null_measure").alias("rule"), F.col("null_measure").cast("bigint").alias("violations")),
            F.struct(F.lit("missing_key").alias("rule"), F.col("missing_key").cast("bigint").alias("violations")),
        )),
    )
    rows = feed_breaches(feeds, config).unionByName(fanout.withColumn("violations", F.col("violations").cast("bigint")))
    rows = rows.unionByName(fact_rules)
    return rows.withColumn("ok", F.col("violations") == 0)


def reconcile_fact_totals(mart: Mart, config: MartConfig = DEFAULT) -> DataFrame:
    """Per metric: landing, fact and view totals and whether they agree."""
    landing = mart.landing.groupBy(FEED).agg(F.sum("delta").alias("landing_total"))
    fact = mart.fact.agg(*[F.sum(m).alias(m) for _, m in config.measures])
    view = mart.view().agg(*[F.sum(m).alias(m) for _, m in config.measures])
    spark = mart.fact.sparkSession
    metrics = spark.createDataFrame([(f, m) for f, m in config.measures], "metric string, measure string")

    def long_form(df: DataFrame, name: str) -> DataFrame:
        return df.select(
            F.inline(F.array(*[F.struct(F.lit(m).alias("measure"), F.col(m).cast("bigint").alias(name))
                               for _, m in config.measures]))
        )

    out = (
        metrics.join(landing.withColumnRenamed(FEED, "metric"), "metric", "left")
        .join(long_form(fact, "fact_total"), "measure", "left")
        .join(long_form(view, "view_total"), "measure", "left")
    )
    totals = [F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c) for c in ("landing_total", "fact_total", "view_total")]
    return out.select("metric", *totals).withColumn(
        "balanced", (F.col("landing_total") == F.col("fact_total")) & (F.col("fact_total") == F.col("view_total"))
    )
