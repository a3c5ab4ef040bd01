"""Running totals that spread hot keys across multiple tasks.

A window partitioned by member or branch sorts all of a hot key's rows in a single task, and an
inequality self-join is quadratic in their number. Here a hot key's rows are split into consecutive
slices. Each slice is totalled with a regular aggregation, a window over those totals gives each
slice its starting offset, and running totals are computed within each slice from that offset.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import col, lit

from creditloom.functions.amounts import or_zero
from creditloom.operators.frames import alias_columns, union_by_name
from creditloom.operators.measures import Measures, merge_exprs, total, values
from creditloom.operators.skew import (
    find_heavy_keys,
    with_slice_id,
    isin_keys,
    ordered_window,
)


def running_totals(
    df: DataFrame, key: str, order_by: Sequence[str], measures: Measures
) -> DataFrame:
    """Add ``measures`` aggregated over the preceding rows of each ``key``, dropping null keys.

    ``order_by`` must be unique within a key, and a key's first row has null measures. Regular keys
    use a plain window; only heavy keys are sliced.
    """
    heavy_keys = find_heavy_keys(df, key)
    is_heavy = isin_keys(key, heavy_keys)
    regular_df = (
        df.filter(col(key).isNotNull() & ~is_heavy)
        .withColumns(values(measures))
        .withColumns(aggregate_preceding_rows(measures, [key], order_by))
    )
    if not heavy_keys:
        return regular_df
    return union_by_name(
        [
            regular_df,
            sliced_running_totals(df.filter(is_heavy), key, order_by, measures),
        ]
    )


def sliced_running_totals(
    df: DataFrame, key: str, order_by: Sequence[str], measures: Measures
) -> DataFrame:
    """Like :func:`running_totals`, for keys that are all heavy. Materializes all input columns."""
    sliced_df = with_slice_id(df, key, order_by).withColumns(
        {**values(measures), "_own": lit(True)}
    )
    offsets_df = (
        sliced_df.groupBy(key, "_slice")
        .agg(*alias_columns(**merge_exprs(measures), _own=lit(False)))
        .withColumns(aggregate_preceding_rows(measures, [key], ["_slice"]))
    )
    return (
        union_by_name([sliced_df, offsets_df])
        .withColumns(
            aggregate_preceding_rows(measures, [key, "_slice"], ["_own", *order_by])
        )
        .filter("_own")
        .drop("_slice", "_own")
    )


def with_cumulative_count_below(
    counts_df: DataFrame, key: str, value_col: str, count_col: str
) -> DataFrame:
    """Add ``count_below``, the sum of ``count_col`` over all smaller values of the same key.

    ``counts_df`` must have one row per ``key`` and ``value_col``.
    """
    totals_df = sliced_running_totals(
        counts_df, key, [value_col], {"count_below": total(col(count_col))}
    )
    return totals_df.withColumn("count_below", or_zero("count_below"))


def aggregate_preceding_rows(
    measures: Measures, partition_by: Sequence[str], order_by: Sequence[str]
) -> dict[str, Column]:
    """Return window expressions that aggregate each measure's column over all preceding rows."""
    preceding_window = ordered_window(partition_by, order_by).rowsBetween(
        Window.unboundedPreceding, -1
    )
    return {
        name: expr.over(preceding_window)
        for name, expr in merge_exprs(measures).items()
    }
