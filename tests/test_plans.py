"""Physical plans: no Python in the mart, one exchange of place rows for the fact."""

from __future__ import annotations

from golden import CONFIG, feeds
from tallymart.entrypoints import PEAK_DAYS
from tallymart.plans import mart, reports


def executed(df) -> str:
    df.write.format("noop").mode("overwrite").save()
    return df._jdf.queryExecution().executedPlan().toString()


def test_mart_plans_have_no_python(spark):
    m = mart.mart_frames(feeds(spark), CONFIG)
    for df in (m.fact, m.view(), reports.country_report(m.view()), m.landing):
        plan = executed(df)
        assert "EvalPython" not in plan and "PythonUDF" not in plan


def test_fact_shuffles_long_rows_once(spark):
    m = mart.mart_frames(feeds(spark), CONFIG)
    plan = executed(m.fact)
    # the place rows are hash-partitioned by place once; the daily aggregate
    # and the region lookup reuse that partitioning
    assert plan.count("hashpartitioning(country_region") == 1
    assert "Generate posexplode" in plan


def test_daily_changes_need_no_window(spark):
    m = mart.mart_frames(feeds(spark), CONFIG)
    plan = executed(m.landing)
    assert "Window" not in plan


def test_view_joins_regions_before_days_become_rows(spark):
    m = mart.mart_frames(feeds(spark), CONFIG)
    plan = executed(m.view())
    # operators are listed from the last to the first; above the daily rows there is only the calendar
    above = plan[:plan.index("Generate posexplode")]
    assert above.count("Join") == 1 and "Aggregate" not in above.split("Join")[0] and "hashpartitioning" not in above


def test_tasks_grow_with_the_places(spark, monkeypatch):
    monkeypatch.setattr(mart, "TASK_ROWS", 1)
    m = mart.mart_frames(feeds(spark), CONFIG)
    places = sum(f.df.distinct().count() for f in feeds(spark).values())
    assert places > 8
    assert m.fact.rdd.getNumPartitions() > 8  # the session's number of shuffle partitions


def test_tasks_are_not_merged_when_places_take_few_bytes(spark, monkeypatch):
    monkeypatch.setattr(mart, "TASK_ROWS", 1)
    partitions, threshold = "spark.sql.shuffle.partitions", "spark.sql.autoBroadcastJoinThreshold"
    before = {name: spark.conf.get(name) for name in (partitions, threshold)}
    try:
        spark.conf.set(partitions, "64")
        spark.conf.set(threshold, "-1")
        m = mart.mart_frames(feeds(spark), CONFIG)
        assert 8 < m.fact.rdd.getNumPartitions() < 64
        # The join with the regions keeps the places where they are.
        plan = executed(m.fact).split("Initial Plan")[0]
        assert plan.count("hashpartitioning(country_region") == 2 and plan.count("REPARTITION_BY_NUM") == 1
    finally:
        for name, value in before.items():
            spark.conf.set(name, value)


def test_periods_are_summed_by_country_where_days_are_made(spark):
    m = mart.mart_frames(feeds(spark), CONFIG)
    for totals in (reports.weekly_country_totals, reports.monthly_country_totals):
        found = totals(m.located, m.region, m.dates)
        assert "hashpartitioning(sk_region" not in executed(found)
        assert sorted(found.collect()) == sorted(totals(m.fact, m.region, m.dates).collect())


def test_peak_days_sort_no_daily_rows(spark):
    schema = "country_region string, province_state string, date string, confirmed_cases long"
    rows = [("A", "x", "d1", 3), ("A", "x", "d2", 1), ("A", "x", "d3", 3), ("A", "y", "d1", 0), ("B", "x", "d1", None), ("B", "x", "d2", 2)]
    spark.createDataFrame(rows, schema).createOrReplaceTempView("star_view")
    found = spark.sql(PEAK_DAYS)
    assert sorted(found.collect()) == [("A", "x", "d1", 3), ("A", "x", "d3", 3), ("B", "x", "d2", 2)]
    plan = executed(found)
    assert "Window" not in plan and "Sort" not in plan
