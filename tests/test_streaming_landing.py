"""Streaming landing build equals the batch build, however rows arrive."""

from __future__ import annotations

import pytest
from pyspark.errors import StreamingQueryException

from golden import CONFIG, CONFIRMED, DEATHS, RECOVERED, SCHEMA, feeds
from tallymart.plans.landing import build_landing_rows
from tallymart.sources.store import TableStore
from tallymart.streaming.landing import TOTALS_TABLE, stream_landing


def write_in_pieces(spark, rows, folder):
    # one file per row, plus an exact repeat of the first row
    for i, r in enumerate(rows + rows[:1]):
        spark.createDataFrame([r], SCHEMA).coalesce(1).write.parquet(f"{folder}/p={i:02d}")


def run(spark, fresh, confirmed=CONFIRMED, store=None):
    sources = {}
    for name, rows in (("confirmed", confirmed), ("deaths", DEATHS), ("recovered", RECOVERED)):
        write_in_pieces(spark, rows, f"{fresh}/{name}")
        sources[name] = f"{fresh}/{name}/*"
    templates = feeds(spark)
    return stream_landing(spark, sources, templates, f"{fresh}/out", f"{fresh}/ck", CONFIG, store=store,
                          max_files_per_trigger=2)


def test_stream_equals_batch(spark, fresh):
    store = TableStore(spark, f"{fresh}/store")
    job = run(spark, fresh, store=store)
    expected = sorted(tuple(r) for r in build_landing_rows(feeds(spark), CONFIG).collect())
    got = sorted(tuple(r) for r in job.landing(spark).collect())
    assert got == expected
    totals = {r["country_region"]: (r["confirmed"], r["recovered"], r["deaths"])
              for r in store.read(TOTALS_TABLE).collect()}
    assert totals == {"Canada": (23, 9, 2), "China": (9, 3, 1), "Korea, South": (7, 4, 2), "Syria": (8, 2, 1)}


def test_changed_row_for_a_known_place_fails(spark, fresh):
    # an invented second, different row for Ontario
    changed = CONFIRMED + [("Ontario", "Canada", 51.25, -85.25, 10, 15, 12, 99)]
    with pytest.raises(StreamingQueryException, match="different row"):
        run(spark, fresh, confirmed=changed)
