"""Run lengths of consecutive rows (gaps and islands), without sorting a hot key in one task.

Each row is modelled as a step that resets the current run if ``_ends`` is true, then increments it
by ``_adds``. Any sequence of steps reduces to a single step, which allows a key to be split.

A non-skewed key is processed in one window partition. A heavy key is split into consecutive slices.
Each slice is reduced to one step, a window over those steps computes the run length carried into
each slice, and the slices are then processed independently, like non-skewed keys.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count_if,
    create_map,
    explode,
    lag,
    lead,
    lit,
    max_by,
    when,
)

from creditloom.operators.frames import alias_columns, union_by_name
from creditloom.operators.skew import with_slice_id, isin_keys, ordered_window

# Sort order within a slice: a carry-in step summarising all earlier slices, the slice's own rows,
# and a no-op sentinel step if later slices follow.
_BEFORE, _OWN, _AFTER = range(3)


def run_lengths(
    df: DataFrame,
    key: str,
    order_by: Sequence[str],
    extends: Column,
    heavy: Sequence[int],
) -> DataFrame:
    """Return ``key``, ``order_by`` and the cumulative ``run_length`` for each row in a run.

    Rows are ordered by ``order_by`` within each key, nulls last. ``extends`` is a predicate on
    those columns: a matching row extends the current run, and any other row ends it. The last row
    of each key is always returned and is flagged with ``is_last``. Duplicate rows of the ``heavy``
    keys are collapsed into one output row.
    """
    extends, is_heavy = extends.eqNullSafe(True), isin_keys(key, heavy)

    def to_steps(input_df: DataFrame, row_count: Column) -> DataFrame:
        step_cols = alias_columns(
            _part=lit(_OWN), _ends=~extends, _adds=when(extends, row_count).otherwise(0)
        )
        return input_df.select(key, *order_by, *step_cols)

    non_skewed_df = df.filter(col(key).isNotNull() & ~is_heavy)
    step_dfs = [to_steps(non_skewed_df, lit(1)).withColumn("_slice", lit(0))]
    if heavy:
        deduplicated_df = df.filter(is_heavy).groupBy(key, *order_by).count()
        sliced_df = with_slice_id(
            to_steps(deduplicated_df, col("count")), key, order_by
        )
        step_dfs += [sliced_df, _slice_boundary_steps(sliced_df, key, order_by)]

    sort_cols = ["_part", *order_by]
    slice_window = ordered_window([key, "_slice"], sort_cols)
    is_last = lead(key).over(slice_window).isNull()
    return (
        union_by_name(step_dfs)
        .withColumns({"_run": _cumulative_run_ends(slice_window), "is_last": is_last})
        .filter((col("_adds") > 0) | col("is_last"))
        .withColumn(
            "run_length",
            _cumulative_increments(ordered_window([key, "_slice", "_run"], sort_cols)),
        )
        .filter(col("_part") == _OWN)
        .select(key, *order_by, "run_length", "is_last")
    )


def _slice_boundary_steps(
    sliced_df: DataFrame, key: str, order_by: Sequence[str]
) -> DataFrame:
    """Build the carry-in step before each slice and the sentinel step after it."""
    slice_summaries = (
        sliced_df.withColumn(
            "_run", _cumulative_run_ends(ordered_window([key, "_slice"], order_by))
        )
        .groupBy(key, "_slice", "_run")
        .agg(F.sum("_adds").alias("_length"))
        .groupBy(key, "_slice")
        .agg(*alias_columns(_ends=F.max("_run") > 0, _adds=max_by("_length", "_run")))
    )
    key_window = ordered_window([key], ["_slice"])
    carry_in = lag("_open").over(key_window)
    sentinel = lead(lit(0).cast("long")).over(key_window)
    boundary_steps = create_map(lit(_BEFORE), carry_in, lit(_AFTER), sentinel)
    return (
        slice_summaries.withColumn("_run", _cumulative_run_ends(key_window))
        .withColumn(
            "_open", _cumulative_increments(ordered_window([key, "_run"], ["_slice"]))
        )
        .withColumn("_margins", boundary_steps)
        .select(key, "_slice", explode("_margins").alias("_part", "_adds"))
        .filter(col("_adds").isNotNull())
    )


def _cumulative_window(window: WindowSpec) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, Window.currentRow)


def _cumulative_run_ends(window: WindowSpec) -> Column:
    return count_if("_ends").over(_cumulative_window(window))


def _cumulative_increments(window: WindowSpec) -> Column:
    return F.sum("_adds").over(_cumulative_window(window))
