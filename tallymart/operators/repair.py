"""Place repairs: relabel a country's provinces and copy drifting coordinates.

Coordinate rules match rows on one column.  The donor feed's rows matching a
rule give the right coordinates; a rule with no donor does nothing, a NULL
donor sets NULL, and two different donor pairs for one rule are an error.
Rules apply in order, so the last matching rule with a donor wins.

The donor lookup is one aggregate over the donor feed's identifier columns
(pruned and filtered at the scan).  Its result has at most one row per rule,
a bound set by the configuration, so it is read on the driver and inlined
into the plan as literals: no join and no broadcast of data-sized input.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallymart.config import COUNTRY, LAT, LONG, PROVINCE, RepairRule
from tallymart.functions.cleaning import set_where


class DonorConflictError(ValueError):
    """A repair rule found two different coordinate pairs in the donor feed."""


@dataclass(frozen=True)
class Donor:
    rule: RepairRule
    lat: float | None
    long: float | None


def relabel_province(country: str | None, label: str) -> Column:
    """Province set to ``label`` on every row of ``country`` (exact match)."""
    if country is None:
        return F.col(PROVINCE)
    return set_where(F.col(COUNTRY) == F.lit(country), label, F.col(PROVINCE))


def rule_match(rule: RepairRule) -> Column:
    return F.col(rule.column) == F.lit(rule.value)


def donor_pairs(donor: DataFrame, rules: tuple[RepairRule, ...]) -> DataFrame:
    """Per rule index: number of distinct donor (lat, long) pairs and one pair."""
    if not rules:
        return donor.sparkSession.createDataFrame([], "rule int, n_pairs bigint, pair struct<lat:double,long:double>")
    any_rule = None
    for r in rules:
        any_rule = rule_match(r) if any_rule is None else any_rule | rule_match(r)
    tags = F.array_compact(F.array(*[F.when(rule_match(r), F.lit(i)) for i, r in enumerate(rules)]))
    pair = F.struct(F.col(LAT).alias("lat"), F.col(LONG).alias("long"))
    return (
        donor.select(COUNTRY, PROVINCE, LAT, LONG)
        .where(any_rule)
        .select(F.explode(tags).alias("rule"), pair.alias("pair"))
        .groupBy("rule")
        .agg(F.count_distinct("pair").alias("n_pairs"), F.min("pair").alias("pair"))
    )


def resolve_donors(donor: DataFrame, rules: tuple[RepairRule, ...], skip_conflicts: bool = False) -> list[Donor]:
    """Donor coordinates per rule; raises :class:`DonorConflictError`, or skips the rule.

    The result is bounded by the number of rules.
    """
    rows = donor_pairs(donor, rules).collect()
    donors = []
    for row in sorted(rows, key=lambda r: r["rule"]):
        rule = rules[row["rule"]]
        if row["n_pairs"] > 1 and skip_conflicts:
            continue
        if row["n_pairs"] > 1:
            raise DonorConflictError(
                f"repair rule {rule.column} = {rule.value!r} has {row['n_pairs']} different donor coordinates"
            )
        donors.append(Donor(rule, row["pair"]["lat"], row["pair"]["long"]))
    return donors


def repaired_coordinates(donors: list[Donor], applies: Column | None = None) -> tuple[Column, Column, Column]:
    """(lat, long, repaired) expressions for rows, rules applied in order."""
    lat, long, hit = F.col(LAT), F.col(LONG), F.lit(False)
    for d in donors:
        m = rule_match(d.rule)
        if applies is not None:
            m = applies & m
        lat = F.when(m, F.lit(d.lat).cast("double")).otherwise(lat)
        long = F.when(m, F.lit(d.long).cast("double")).otherwise(long)
        hit = hit | F.coalesce(m, F.lit(False))
    return lat, long, hit


def repair_coordinates(rows: DataFrame, donor: DataFrame, rules: tuple[RepairRule, ...],
                       flag: str | None = None) -> DataFrame:
    """``rows`` with lat/long copied from ``donor`` for places under ``rules``."""
    lat, long, hit = repaired_coordinates(resolve_donors(donor, rules))
    out = rows.withColumns({LAT: lat, LONG: long} if flag is None else {LAT: lat, LONG: long, flag: hit})
    return out
