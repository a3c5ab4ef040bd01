"""Sets of calendar months, stored as bitmaps of 64-bit words (bigints).

Grouping by :func:`month_word_index` and taking ``bit_or`` of :func:`month_bitmask` gives exact
distinct month counts, with roughly one row per five years instead of one per month.
"""

from pyspark.sql import Column
from pyspark.sql.functions import call_function, floor, lit, month, pmod, year

MONTHS_PER_WORD = 64


def month_number(timestamp: Column) -> Column:
    """Return the zero-based calendar month index, counted from year 0."""
    return year(timestamp) * 12 + month(timestamp) - 1


def month_word_index(month_index: Column) -> Column:
    """Return the index of the bitmap word that holds the given month."""
    return floor(month_index / MONTHS_PER_WORD)


def month_bitmask(month_index: Column) -> Column:
    """Return a bitmap word with only the given month's bit set."""
    return call_function(
        "shiftleft", lit(1).cast("long"), pmod(month_index, MONTHS_PER_WORD)
    )
