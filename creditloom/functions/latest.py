"""Find the latest non-null value of a column with a plain ``max`` aggregate.

Each value is wrapped in a struct that sorts by timestamp, so the maximum is the latest. This needs
no window function, allows partial aggregation before the shuffle, and merges across micro-batches.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import struct, when


def timestamped_value(value: Column, timestamp: Column, *tie_breakers: str) -> Column:
    """Return a struct with a ``value`` field that sorts by timestamp, or null for a null value.

    Null timestamps sort last. Ties are broken by the ``tie_breakers`` columns and then by the
    value itself.
    """
    sortable_struct = struct(
        timestamp.isNull().alias("undated"),
        timestamp.alias("moment"),
        *tie_breakers,
        value.alias("value")
    )
    return when(value.isNotNull(), sortable_struct)


def latest_non_null(value: Column, timestamp: Column, *tie_breakers: str) -> Column:
    """Return a group's latest non-null ``value``, ordered as in :func:`timestamped_value`."""
    return F.max(timestamped_value(value, timestamp, *tie_breakers))["value"]
