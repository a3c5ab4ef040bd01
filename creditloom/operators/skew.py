"""Utilities for detecting skewed keys and splitting them so they are not sorted in one task."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql.functions import (
    asc_nulls_last,
    col,
    desc,
    expr,
    monotonically_increasing_id,
    shiftright,
)

from creditloom.storage.scratch import materialize

# Row count above which a key is heavy (skewed). The session config overrides the default.
HEAVY_ROWS_SETTING = "spark.creditloom.heavyKeyRows"
DEFAULT_HEAVY_ROWS = 4_000

# Split at most this many of the largest keys. Any other key holds at most 0.01% of the rows.
MAX_HEAVY_KEYS = 10_000

# A slice has at most 2**14 rows.
SLICE_BITS = 14


def find_heavy_keys(rows: DataFrame, key: str) -> list[int]:
    """Return the most frequent integer keys above the threshold, eagerly scanning only ``key``.

    Operators return exact results whether or not a key is classified as heavy. The classification
    only affects load balancing.
    """
    threshold = int(
        rows.sparkSession.conf.get(HEAVY_ROWS_SETTING, str(DEFAULT_HEAVY_ROWS))
    )
    key_counts = rows.filter(col(key).isNotNull()).groupBy(key).count()
    heavy_counts = key_counts.filter(col("count") > threshold).orderBy(desc("count"))
    return [row[key] for row in heavy_counts.take(MAX_HEAVY_KEYS)]


def isin_keys(key: str, keys: Sequence[int]) -> Column:
    """Like ``isin``, but with one call into the JVM instead of one per key."""
    return expr(
        f"{key} IN ({', '.join(f'{value:d}' for value in keys)})" if keys else "false"
    )


def with_slice_id(rows: DataFrame, key: str, order_by: Sequence[str]) -> DataFrame:
    """Add a ``_slice`` ID that splits each key into bounded slices along a unique ``order_by``.

    Rows are range-partitioned, which stays balanced under skew, then sorted and numbered within
    each partition, so IDs increase in sort order. Range boundaries are sampled, so the result is
    materialized to keep the IDs stable across reads.
    """
    sort_cols = [asc_nulls_last(column) for column in (key, *order_by)]
    sorted_df = rows.repartitionByRange(*sort_cols).sortWithinPartitions(*sort_cols)
    row_id = monotonically_increasing_id()
    return materialize(sorted_df.withColumn("_slice", shiftright(row_id, SLICE_BITS)))


def ordered_window(partition_by: Sequence[str], order_by: Sequence[str]) -> WindowSpec:
    """Return a window with the same sort order as the slices: ascending, nulls last."""
    return Window.partitionBy(*partition_by).orderBy(*map(asc_nulls_last, order_by))
