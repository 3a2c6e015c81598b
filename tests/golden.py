"""Small hand-made feeds with worked-out expected results.

All rows are invented for the tests.  They cover a downward revision, an
empty cell, both unknown labels, NULL coordinates, a quoted comma,
coordinate drift under a province rule and a country rule, a feed at a
coarser grain, a year boundary and a skipped day.
"""

from __future__ import annotations

from tallymart.config import COUNTRY, PROVINCE, MartConfig, RepairRule
from tallymart.sources.feeds import wide_feed

DAYS = ["d_12_30_20", "d_12_31_20", "d_1_1_21", "d_1_3_21"]
SCHEMA = "province_state string, country_region string, lat double, long double, " + ", ".join(
    f"{d} bigint" for d in DAYS
)

CONFIRMED = [
    ("Ontario", "Canada", 51.25, -85.25, 10, 15, 12, 20),
    ("Hebei", "China", 39.5, 116.125, 1, 1, 4, 6),
    ("Unknown", "China", None, None, 0, 2, 2, 3),
    (None, "Korea, South", 36.0, 127.75, 5, None, 9, 11),
    (None, "Syria", 34.75, 39.0, 2, 3, 5, 8),
]
DEATHS = [
    ("Ontario", "Canada", 51.25, -85.25, 1, 1, 2, 2),
    ("Hebei", "China", 39.5, 116.125, 0, 0, 1, 1),
    ("Unknown", "China", None, None, 0, 0, 0, 0),
    (None, "Korea, South", 36.0, 127.75, 0, 1, 1, 2),
    (None, "Syria", 34.75, 39.0, 0, 0, 0, 1),
]
RECOVERED = [
    (None, "Canada", 56.125, -106.25, 4, 6, 9, 0),
    ("Hebei", "China", 37.875, 114.875, 0, 1, 1, 3),
    ("Unknown", "China", None, None, 0, 0, 0, 0),
    (None, "Korea, South", 36.0, 127.75, 1, 2, 3, 4),
    (None, "Syria", 34.8125, 38.9375, 0, 1, 1, 2),
]

# Relabel and repair rules that fit the invented places above.
CONFIG = MartConfig(
    relabel=(("recovered", "Canada"),),
    repair_rules=(
        RepairRule(COUNTRY, "Timor-Leste"),
        RepairRule(PROVINCE, "Hebei"),
        RepairRule(PROVINCE, "Henan"),
        RepairRule(COUNTRY, "Mozambique"),
        RepairRule(COUNTRY, "Syria"),
    ),
)


def feeds(spark, confirmed=CONFIRMED, deaths=DEATHS, recovered=RECOVERED, schema=SCHEMA):
    return {
        "confirmed": wide_feed("confirmed", spark.createDataFrame(confirmed, schema)),
        "deaths": wide_feed("deaths", spark.createDataFrame(deaths, schema)),
        "recovered": wide_feed("recovered", spark.createDataFrame(recovered, schema)),
    }
