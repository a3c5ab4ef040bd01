"""Arithmetic on money and counts. Missing values stay null and never become NaN or infinity."""

from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    bround,
    coalesce,
    col,
    lit,
    rint,
    try_divide,
    when,
)

CENTS_PER_UNIT = 100


def or_zero(value: Column | str) -> Column:
    """Return ``value``, replacing null with 0."""
    return coalesce(value, lit(0))


def flag(condition: Column) -> Column:
    """Return 1 where ``condition`` is true, and 0 where it is false or null."""
    return when(condition, 1).otherwise(0)


def clip_at_zero(value: Column) -> Column:
    """Clip negative values to 0. Unlike ``F.greatest``, this preserves nulls."""
    return when(value < 0, 0).otherwise(value)


def safe_divide(
    numerator: Column | str, divisor: Column | str, decimals: int | None = None
) -> Column:
    """Divide, returning null for a zero divisor. Round half to even if ``decimals`` is given."""
    quotient = try_divide(numerator, divisor)
    return quotient if decimals is None else bround(quotient, decimals)


def deterministic_mean(ratio: Column) -> Column:
    """Aggregate ratios between 0 and 1 into a mean that is bit-for-bit reproducible.

    A sum of doubles depends on row order, which is enough to change decision tree splits
    between runs.
    """
    return avg(ratio.cast("decimal(19, 18)")).cast("double")


def to_cents(amount: Column) -> Column:
    """Convert an amount to cents, as an integer-valued double where possible.

    Integer-valued doubles sum exactly, so totals do not depend on partitioning and running totals
    can be subtracted without floating-point error. Fractional cents are preserved.
    """
    scaled = amount * CENTS_PER_UNIT
    rounded = rint(scaled)
    return when(rounded / CENTS_PER_UNIT == amount, rounded).otherwise(scaled)


def from_cents(cents: Column) -> Column:
    """Convert cents to currency units; the inverse of :func:`to_cents`."""
    return cents / CENTS_PER_UNIT


def money_ratio(amount_col: str, divisor_col: str) -> Column:
    """Return the ratio of two amounts, rounded to 4 decimal places.

    Dividing in cents prevents floating-point error from changing how exact ties are rounded.
    """
    return safe_divide(to_cents(col(amount_col)), to_cents(col(divisor_col)), 4)


def sum_money(amount: Column) -> Column:
    """Sum ``amount`` over a group, returning 0 if all values are null."""
    return from_cents(or_zero(F.sum(to_cents(amount))))


class Amounts(NamedTuple):
    """A collection of monetary amounts, summarised by their total in cents and their count."""

    total_cents: Column
    number: Column

    def mean(self) -> Column:
        """Return the mean amount, or null if the count is zero."""
        return safe_divide(self.total_cents, self.number * CENTS_PER_UNIT)

    def mean_above(self, other: "Amounts") -> Column:
        """Return this mean minus the mean of ``other``, rounded to the cent (half to even).

        A common denominator prevents floating-point error from changing how exact ties are rounded.
        """
        numerator = self.total_cents * other.number - other.total_cents * self.number
        return from_cents(
            safe_divide(numerator, self.number.cast("double") * other.number, 0)
        )
