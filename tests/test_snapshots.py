"""Snapshot loads: validation, newest valid file, load log and late files."""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import functions as F

from tallymart.plans import snapshots
from tallymart.sources.store import TableStore
from tallymart.streaming.snapshots import SnapshotIngest, ingest_csv_files, ingest_on_arrival

SCHEMA = "file_name string, line_no int, arrived_at timestamp_ntz, id bigint, name string, note string"
T0 = dt.datetime(2021, 1, 15, 1, 0, 0)


def lines(spark):
    """Invented snapshot deliveries: one good, one with a repeated id, one
    with a NULL id, one with a 101-character name, and an older file that
    lands last."""
    rows = []

    def add(file, minutes, items):
        for i, (k, name) in enumerate(items, start=2):
            rows.append((file, i, T0 + dt.timedelta(minutes=minutes), k, name, "x"))

    add("snapshot_20210101T000000_000_0000.csv", 0, [(1, "Peñón"), (2, "Río, Alto"), (3, " Ávila ")])
    add("snapshot_20210102T000000_000_0001.csv", 10, [(1, "a"), (1, "b")])
    add("snapshot_20210103T000000_000_0002.csv", 20, [(None, "a"), (2, "b")])
    add("snapshot_20210104T000000_000_0003.csv", 30, [(7, "n" * 101)])
    add("snapshot_20201231T000000_000_0004.csv", 40, [(9, None)])
    return spark.createDataFrame(rows, SCHEMA)


def test_load_log(spark):
    log = {r["file_name"][9:17]: r for r in snapshots.load_log(lines(spark)).collect()}
    assert log["20210101"]["accepted"] and log["20210101"]["newest_valid"]
    assert log["20210102"]["duplicate_ids"] == 1 and not log["20210102"]["accepted"]
    assert log["20210103"]["null_ids"] == 1 and not log["20210103"]["accepted"]
    assert log["20210104"]["long_names"] == 1 and not log["20210104"]["accepted"]
    assert log["20201231"]["accepted"] and not log["20201231"]["newest_valid"]
    assert sum(r["newest_valid"] for r in log.values()) == 1


def test_refresh_keeps_text_exact(spark, fresh):
    store = TableStore(spark, fresh)
    got = sorted(tuple(r) for r in snapshots.refresh_snapshot(lines(spark), store).collect())
    assert got == [(1, "Peñón"), (2, "Río, Alto"), (3, " Ávila ")]


def test_refresh_without_valid_file_keeps_rows(spark, fresh):
    store = TableStore(spark, fresh)
    snapshots.refresh_snapshot(lines(spark), store)
    bad = lines(spark).where(F.col("file_name").contains("20210102"))
    got = sorted(tuple(r) for r in snapshots.refresh_snapshot(bad, store).collect())
    assert got == [(1, "Peñón"), (2, "Río, Alto"), (3, " Ávila ")]


def test_late_files(spark):
    late = [tuple(r) for r in snapshots.late_snapshot_files(lines(spark)).collect()]
    assert late == [("snapshot_20201231T000000_000_0004.csv", T0 + dt.timedelta(minutes=40),
                     "snapshot_20210104T000000_000_0003.csv", 600)]


def test_stream_equals_batch_in_any_batching(spark, fresh):
    src = f"{fresh}/incoming"
    data = lines(spark)
    # one Parquet file per delivered snapshot, so the stream sees several batches
    for i, r in enumerate(data.select("file_name").distinct().orderBy(F.desc("file_name")).collect()):
        data.where(F.col("file_name") == r[0]).coalesce(1).write.parquet(f"{src}/part={i}")
    store = TableStore(spark, f"{fresh}/store")
    got = ingest_on_arrival(spark, f"{src}/*", store, f"{fresh}/ck", max_files_per_trigger=1)
    assert sorted(tuple(r) for r in got.collect()) == [(1, "Peñón"), (2, "Río, Alto"), (3, " Ávila ")]
    # a restart reads nothing new and changes nothing
    before = store.current()
    ingest_on_arrival(spark, f"{src}/*", store, f"{fresh}/ck", max_files_per_trigger=1)
    assert store.current() == before


def test_file_that_turns_invalid_is_taken_back(spark, fresh):
    """Rows arrive one per batch; each file's second row spoils it, the first file's excepted."""
    rows = [("snapshot_1.csv", 2, T0, 1, "a"), ("snapshot_2.csv", 2, T0, 5, "b"), ("snapshot_2.csv", 3, T0, 5, "c"), ("snapshot_1.csv", 3, T0, 2, "d")]
    for name, chosen, expected in (("some", rows, [(1, "a"), (2, "d")]), ("none", rows[1:3], [])):
        for i, r in enumerate(chosen):
            spark.createDataFrame([(*r, "x")], SCHEMA).coalesce(1).write.parquet(f"{fresh}/{name}/part={i}")
        store = TableStore(spark, f"{fresh}/store-{name}")
        got = ingest_on_arrival(spark, f"{fresh}/{name}/*", store, f"{fresh}/ck-{name}", max_files_per_trigger=1)
        assert sorted(map(tuple, got.collect())) == expected
    store = TableStore(spark, f"{fresh}/store-before")
    store.replace({"snapshot": spark.createDataFrame([(8, "old")], "id bigint, name string")})
    got = ingest_on_arrival(spark, f"{fresh}/none/*", store, f"{fresh}/ck-before", max_files_per_trigger=1)
    assert got.collect() == [(8, "old")]


def test_batch_reads_only_files_it_adds_to(spark, fresh):
    """Twelve invented files of one line, then a second line for one of them; the last batch is also run twice."""
    ingest = SnapshotIngest(TableStore(spark, fresh))
    names = [f"snapshot_{i:02}.csv" for i in range(12)]
    batches = [[(n, 2, T0, 1, n, "x") for n in names], [(names[11], 3, T0, 1, "again", "x")], [(names[10], 3, T0, 2, "more", "x")]]
    for number in (0, 1, 2, 2):
        ingest.process(spark.createDataFrame(batches[number], SCHEMA), number)
    written = [ingest.files(k) for k in (1, 2, 3)]
    assert [log.count() for log in written] == [12, 12, 12]
    kept = {r["file_name"]: (r["n_rows"], r["accepted"], r["batch"]) for r in written[-1].collect()}
    assert kept == {n: (1, True, 0) for n in names[:10]} | {names[10]: (2, True, 2), names[11]: (2, False, 1)}
    last = written[-1].where("batch = 2").first()
    assert spark.read.parquet(last["path"]).count() == 2
    assert sorted(map(tuple, ingest.store.read("snapshot").collect())) == [(1, names[10]), (2, "more")]


def test_csv_files_on_arrival(spark, fresh):
    """Invented files with their columns in different orders."""
    def put(name, text):
        with open(f"{fresh}/in/{name}", "w", encoding="utf-8", newline="") as out:
            out.write(text)

    os.makedirs(f"{fresh}/in")
    names = [' a, "b" ', "two\r\nlines\n", "é", None]
    put("snapshot_2.csv", 'note,name,id\n' + ",".join(["x", '" a, ""b"" "', "1"]) + '\n,"two\r\nlines\n",2\nx,é,3\nx,"",4\n')
    put("snapshot_1.csv", "id,name\n1,old\n")
    run = lambda: ingest_csv_files(spark, f"{fresh}/in", store, f"{fresh}/ck", max_files_per_trigger=1)
    store = TableStore(spark, f"{fresh}/store")
    assert sorted(map(tuple, run().collect())) == list(enumerate(names, 1))
    put("snapshot_3.csv", "id,name\nmany,x\n")
    put("snapshot_4.csv", "name\nx\n")
    put("snapshot_5.txt", "id,name\n9,x\n")
    assert sorted(map(tuple, run().collect())) == list(enumerate(names, 1))
    put("snapshot_6.csv", "id,name\n9,x\n")
    assert run().collect() == [(9, "x")]
