"""Expressions for matching the loan book's manually entered codes. Whitespace is not trimmed."""

from pyspark.sql import Column
from pyspark.sql.functions import array_position, col, lit, lower, upper, when

# Guarantor burden tiers, from lowest (1) to highest (4).
BURDEN_TIERS = ("LOW", "MEDIUM", "HIGH", "VERY_HIGH")


def has_status(status: str) -> Column:
    """Check whether the ``status`` column equals the given value, ignoring case."""
    return lower("status") == status.lower()


def is_non_performing() -> Column:
    """Check whether an ageing row's classification is null or not exactly 'standard'."""
    return ~col("npa_classification").eqNullSafe("standard")


def burden_level(tier: Column) -> Column:
    """Return the 1-based index of ``tier`` in :data:`BURDEN_TIERS`, ignoring case, else null."""
    position = array_position(lit(list(BURDEN_TIERS)), upper(tier))
    return when(position > 0, position)
