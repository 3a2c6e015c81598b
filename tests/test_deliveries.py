"""Delivery completeness, timeouts and the rebuild trigger."""

from __future__ import annotations

import csv
import datetime as dt
import os

from pyspark.sql import functions as F

from golden import CONFIG, CONFIRMED, DEATHS, RECOVERED, feeds
from tallymart.plans.mart import mart_frames
from tallymart.sources.store import TableStore
from tallymart.streaming.deliveries import MartKeeper, mart_on_csv_arrival, rebuild_when_complete

T = dt.datetime(2022, 1, 1, 0, 0, 0)
SCHEMA = "path string, arrived_at timestamp_ntz, size_bytes bigint"


def sightings(spark):
    """Invented listing: a complete folder, one complete only 601 s in, one
    missing a feed (with a wrong-case stray), and repeated sightings."""
    def s(sec):
        return T + dt.timedelta(seconds=sec)

    rows = [
        ("incoming/20220101_000_0000/confirmed.csv", s(0), 10),
        ("incoming/20220101_000_0000/deaths.csv", s(30), 10),
        ("incoming/20220101_000_0000/recovered.csv", s(600), 10),
        ("incoming/20220101_000_0000/recovered.csv", s(900), 12),
        ("incoming/20220102_000_0001/README.txt", s(0), 1),
        ("incoming/20220102_000_0001/confirmed.csv", s(5), 10),
        ("incoming/20220102_000_0001/deaths.csv", s(6), 10),
        ("incoming/20220102_000_0001/recovered.csv", s(601), 10),
        ("incoming/20220103_000_0002/confirmed.csv", s(0), 10),
        ("incoming/20220103_000_0002/Deaths.csv", s(1), 10),
        ("incoming/20220103_000_0002/recovered.csv", s(2), 10),
    ]
    return spark.createDataFrame(rows, SCHEMA)


def written(spark, fresh):
    """The sightings as a folder of files, one each."""
    data = sightings(spark)
    for i, r in enumerate(data.select("path").collect()):
        data.where(F.col("path") == r[0]).coalesce(1).write.mode("append").parquet(f"{fresh}/in/p={i:02d}")
    return f"{fresh}/in/*"


def test_stream_builds_newest_complete_once(spark, fresh):
    asked = []
    keeper = MartKeeper(TableStore(spark, f"{fresh}/mart"), lambda d: asked.append(d) or feeds(spark), CONFIG)
    store, source = TableStore(spark, f"{fresh}/store"), written(spark, fresh)
    got = rebuild_when_complete(spark, source, store, f"{fresh}/ck", keeper, max_files_per_trigger=2)
    assert {r["delivery"] for r in got.collect()} == {"incoming/20220101_000_0000", "incoming/20220102_000_0001"}
    assert asked[-1] == keeper.built_from() == "incoming/20220102_000_0001"
    assert "incoming/20220103_000_0002" not in asked
    asked.clear()
    rebuild_when_complete(spark, source, store, f"{fresh}/ck", keeper)
    assert asked == []


def put(folder, delivery, names, confirmed=CONFIRMED, header="Province/State,Country/Region,Lat,Long,12/30/20,12/31/20,1/1/21,1/3/21"):
    """Write some of an invented delivery's CSV files."""
    os.makedirs(f"{folder}/{delivery}", exist_ok=True)
    for name in names:
        rows = {"confirmed.csv": confirmed, "deaths.csv": DEATHS, "recovered.csv": RECOVERED}.get(name, [])
        with open(f"{folder}/{delivery}/{name}", "w", encoding="utf-8", newline="") as out:
            out.write(header + "\r\n")
            csv.writer(out).writerows(rows)


def test_mart_follows_arriving_files(spark, fresh):
    """Files arrive one by one: an old delivery last, a broken one and one without all files at the end."""
    folder, three = f"{fresh}/in", ["confirmed.csv", "deaths.csv", "recovered.csv"]
    store = TableStore(spark, f"{fresh}/mart")
    run = lambda n=None: mart_on_csv_arrival(spark, folder, store, f"{fresh}/ck", CONFIG, max_files_per_trigger=n)
    put(folder, "a/2", three[:2])
    assert run(1).mart() is None
    put(folder, "a/2", three[2:])
    put(folder, "a/4", three[:2])
    put(folder, "a/3", three, confirmed=[*CONFIRMED, ("Ontario", "Canada", 51.25, -85.25, 10, 15, 12, 99)])
    put(folder, "a/31", three, confirmed=[("Solo", "Testland", 1.0, 2.0, "many", 1, 1, 1)])
    put(folder, "a/32", three, header="Province/State,Country/Region,Lat,Long")
    put(folder, "a/1", [*three, "notes.txt"], confirmed=CONFIRMED[:1])
    keeper = run(2)
    assert keeper.built_from() == "a/2"
    assert {r["delivery"] for r in keeper.rejected().collect()} == {"a/3", "a/31", "a/32"}
    assert sorted(map(str, keeper.mart().view().collect())) == sorted(map(str, mart_frames(feeds(spark), CONFIG).view().collect()))
    before = store.current()
    assert run().store.current() == before
