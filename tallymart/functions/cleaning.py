"""Column expressions that clean place labels and measures."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Label given to a missing or unassigned province, and the literal value
# feeds use for unassigned counts.
UNKNOWN_LABEL = "UNK"
UNKNOWN_VALUE = "Unknown"


def normalize_unknown(province: Column, unknown_value: str = UNKNOWN_VALUE,
                      label: str = UNKNOWN_LABEL) -> Column:
    """NULL or exactly ``unknown_value`` becomes ``label``; anything else stays."""
    return F.coalesce(F.nullif(province, F.lit(unknown_value)), F.lit(label))


def clamp_non_negative(c: Column) -> Column:
    """Negative values become 0; NULL stays NULL (unlike ``greatest``)."""
    return F.when(c < 0, F.lit(0).cast("bigint")).otherwise(c)


def set_where(predicate: Column, value, otherwise: Column) -> Column:
    """``value`` where ``predicate`` holds, else the original column."""
    return F.when(predicate, F.lit(value)).otherwise(otherwise)


def null_safe_equal(a: Column, b: Column) -> Column:
    return a.eqNullSafe(b)


def format_count(c: Column) -> Column:
    """A count with a comma every three digits and no decimals ('1,234,567')."""
    return F.format_number(c.cast("double"), 0)
