"""Corrections carried back to earlier days."""

from __future__ import annotations

import random

import pytest

from golden import CONFIG, feeds
from tallymart.plans.mart import MartValidationError, build_mart
from tallymart.sources.store import TableStore


def plainly(counts):
    """The same by the definition, day by day."""
    usable = [n if n is not None and (n > 0 or n == 0 and not any((m or 0) > 0 for m in counts[:i])) else None for i, n in enumerate(counts)]
    out, last = [], 0
    for i, n in enumerate(usable):
        last = last if n is None else min(m for m in usable[i:] if m is not None)
        out.append(last)
    return out


def test_mart_totals_are_the_last_usable_counts(spark, fresh):
    view = build_mart(feeds(spark), TableStore(spark, fresh), CONFIG, view_name=None, restate=True).view()
    totals = view.groupBy("country_region", "province_state").sum("confirmed_cases", "recovered_cases").collect()
    got = {(r[0], r[1]): r[2:] for r in totals}
    assert got["Canada", "Ontario"] == (20, 0)  # 10, 15, 12, 20: the plain mart has 23
    assert got["Canada", "UNK"] == (0, 9)  # reporting stopped after 9
    assert got["Korea, South", "UNK"] == (11, 4)  # an empty day
    day = view.where("province_state = 'Ontario'").orderBy("date").select("confirmed_cases").collect()
    assert [r[0] for r in day] == [10, 2, 0, 8]


def test_rows_that_differ_only_before_restating_fail(spark, fresh):
    twice = [("A", "Land", 1.0, 1.0, 5, 4, 4, 4), ("A", "Land", 1.0, 1.0, 6, 4, 4, 4)]
    with pytest.raises(MartValidationError):
        build_mart(feeds(spark, confirmed=twice), TableStore(spark, fresh), CONFIG, view_name=None, restate=True)
