"""Every job with a DuckDB statement returns the same rows as DuckDB."""

from __future__ import annotations

import math
import os
from collections import Counter

import duckdb
import pytest

from tallymart import entrypoints, oracles

STATEMENTS = oracles.by_job()


def normal(v):
    if isinstance(v, float):
        return None if math.isnan(v) else round(v, 6)
    if isinstance(v, dict):
        v = tuple(v.values())
    if isinstance(v, (list, tuple)):
        return tuple(normal(x) for x in v)
    return v


def bag(rows):
    return Counter(tuple(normal(v) for v in r) for r in rows)


@pytest.fixture(scope="module")
def tables(data_root):
    return f"{data_root}/sf0.001"


@pytest.fixture(scope="module")
def duck(tables):
    con = duckdb.connect()
    for f in os.listdir(tables):
        if f.endswith(".parquet"):
            con.sql(f"CREATE VIEW {f[:-8]} AS SELECT * FROM read_parquet('{tables}/{f}')")
    return con


@pytest.mark.parametrize("name", sorted(STATEMENTS))
def test_job_matches_duckdb(spark, tables, duck, name):
    job = getattr(entrypoints, name)
    got = job(spark, tables)
    rel = duck.sql(STATEMENTS[name])
    assert got.columns == rel.columns
    assert bag(got.collect()) == bag(rel.fetchall())
