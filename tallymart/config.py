"""Parameters of a cumulative-count mart.

The transforms are written for cumulative-count feeds in general: the
identifier columns, the feed names, the unknown label, the relabel and the
coordinate repair rules are all arguments.  :data:`DEFAULT` is the setting
for the three case feeds this project ships with.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from tallymart.functions.cleaning import UNKNOWN_LABEL, UNKNOWN_VALUE

COUNTRY = "country_region"
PROVINCE = "province_state"
LAT = "lat"
LONG = "long"
# Identifier columns of a wide feed, in table order; every other column is a day.
ID_COLUMNS = (PROVINCE, COUNTRY, LAT, LONG)
LOCATION = (COUNTRY, PROVINCE)


@dataclass(frozen=True)
class RepairRule:
    """Match rows whose ``column`` equals ``value`` exactly."""

    column: str
    value: str


@dataclass(frozen=True)
class MartConfig:
    # Feed name -> fact measure column, in fact column order.
    measures: tuple[tuple[str, str], ...] = (
        ("confirmed", "confirmed_cases"),
        ("deaths", "death_cases"),
        ("recovered", "recovered_cases"),
    )
    unknown_value: str = UNKNOWN_VALUE
    unknown_label: str = UNKNOWN_LABEL
    # Feed -> country whose rows all get the unknown label as province there,
    # because that feed reports the country only as a whole.
    relabel: tuple[tuple[str, str], ...] = (("recovered", "Quiharashga"),)
    # Coordinates of these places drift in the repaired feed; the donor feed
    # holds the right ones.  Rules apply in order; a later match wins.
    repair_feed: str = "recovered"
    donor_feed: str = "deaths"
    repair_rules: tuple[RepairRule, ...] = field(
        default_factory=lambda: (
            RepairRule(COUNTRY, "Ixwenashjor"),
            RepairRule(PROVINCE, "Sanequiash"),
            RepairRule(PROVINCE, "Ashpraquiga"),
            RepairRule(COUNTRY, "Lofenashnol"),
            RepairRule(COUNTRY, "Groriashrü"),
        )
    )
    # Longest place name the mart accepts.
    max_name_length: int = 100
    # Country selector meaning "all countries" in dashboard requests.
    all_countries: str = "Todos"

    @property
    def feeds(self) -> tuple[str, ...]:
        return tuple(f for f, _ in self.measures)

    def measure(self, feed: str) -> str:
        return dict(self.measures)[feed]

    def relabel_country(self, feed: str) -> str | None:
        return dict(self.relabel).get(feed)


DEFAULT = MartConfig()
