"""Point-in-time joins that aggregate a key's events before each row's cutoff.

Rather than joining rows to events pairwise, both are unioned into one timeline per key, which is
scanned once.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    expr,
    hour,
    lit,
    make_dt_interval,
    row_number,
    sort_array,
)

from creditloom.operators.frames import alias_columns, union_by_name
from creditloom.operators.joins import lookup_join
from creditloom.operators.measures import (
    Measures,
    partial_result_measures,
    merge_exprs,
    values,
)
from creditloom.operators.running import aggregate_preceding_rows, sliced_running_totals
from creditloom.operators.skew import find_heavy_keys, isin_keys

# Maximum number of cutoffs in one key's schedule.
MAX_SCHEDULE_CUTOFFS = 24


def aggregate_before_cutoff(
    df: DataFrame,
    cutoff_col: str,
    events_df: DataFrame,
    event_time: Column,
    key: str,
    measures: Measures,
) -> DataFrame:
    """Add ``measures`` to each row, aggregated over its key's events strictly before its cutoff.

    Measures are null if there are no such events. Null keys, cutoffs and event times never match.

    Regular keys need one shuffle and one window. Heavy keys are detected first and handled by
    :func:`sliced_aggregate_before_cutoff`. Both inputs are therefore read more than once, so
    materialize them if they are expensive to compute.
    """
    heavy_keys = find_heavy_keys(
        union_by_name([df.select(key), events_df.select(key)]), key
    )
    is_heavy = isin_keys(key, heavy_keys)
    can_match = col(key).isNotNull() & col(cutoff_col).isNotNull()
    timeline_df = union_by_name(
        [
            df.filter(can_match & ~is_heavy).withColumn("_asked", lit(True)),
            _select_dated_events(
                events_df.filter(~is_heavy), event_time.alias(cutoff_col), key, measures
            ),
        ]
    )
    # Events have a null _asked and nulls sort last, so events exactly at the cutoff are excluded.
    window_exprs = aggregate_preceding_rows(measures, [key], [cutoff_col, "_asked"])
    result_dfs = [
        timeline_df.withColumns(window_exprs).filter("_asked").drop("_asked"),
        df.filter(~can_match),
    ]
    if heavy_keys:
        heavy_df = df.filter(can_match & is_heavy)
        heavy_events_df = events_df.filter(is_heavy)
        result_dfs.append(
            sliced_aggregate_before_cutoff(
                heavy_df, cutoff_col, heavy_events_df, event_time, key, measures
            )
        )
    return union_by_name(result_dfs)


def sliced_aggregate_before_cutoff(
    df: DataFrame,
    cutoff_col: str,
    events_df: DataFrame,
    event_time: Column,
    key: str,
    measures: Measures,
) -> DataFrame:
    """Like :func:`aggregate_before_cutoff`, for keys that are all heavy, such as branches.

    Events and cutoffs are pre-aggregated per timestamp, so no single timestamp can overload a
    task. The resulting timeline is scanned in slices and joined back on key and cutoff.
    """
    cutoffs_df = df.select(key, cutoff_col, lit(True).alias("_asked")).dropna()
    timeline_df = (
        union_by_name(
            [
                _select_dated_events(
                    events_df, event_time.alias(cutoff_col), key, measures
                ),
                cutoffs_df,
            ]
        )
        .groupBy(key, cutoff_col)
        .agg(*alias_columns(**merge_exprs(measures), _asked=F.max("_asked")))
    )
    totals_df = sliced_running_totals(
        timeline_df, key, [cutoff_col], partial_result_measures(measures)
    )
    return lookup_join(df, totals_df.filter("_asked").drop("_asked"), key, cutoff_col)


def build_cutoff_schedules(
    df: DataFrame, cutoff_col: str, key: str, *group_cols: str
) -> DataFrame:
    """Build each key's schedule (``agenda``): the sorted timestamps just before its first cutoffs.

    A key gets a separate schedule for each combination of values in ``group_cols``.
    """
    cutoff_window = Window.partitionBy(key, *group_cols).orderBy(cutoff_col)
    return (
        df.filter(col(key).isNotNull() & col(cutoff_col).isNotNull())
        .withColumn("_place", row_number().over(cutoff_window))
        .filter(col("_place") <= MAX_SCHEDULE_CUTOFFS)
        .groupBy(key, *group_cols)
        .agg(sort_array(collect_list(_just_before(cutoff_col))).alias("agenda"))
    )


def snap_to_next_cutoff(event_time_col: str) -> Column:
    """Round ``event_time_col`` up to the next ``agenda`` entry, or null if it follows all cutoffs.

    Snapping does not change the result of :func:`aggregate_before_cutoff`, but lets all events
    between two cutoffs be combined before the shuffle. This helps when events far outnumber
    cutoffs. Events past the end of a full schedule keep their timestamp, because they may precede
    cutoffs that were truncated from it.
    """
    entries = (f"get(agenda, {index})" for index in range(MAX_SCHEDULE_CUTOFFS))
    when_clauses = " ".join(
        f"WHEN {event_time_col} <= {entry} THEN {entry}" for entry in entries
    )
    after_full_schedule = f"{event_time_col} > get(agenda, {MAX_SCHEDULE_CUTOFFS - 1})"
    return expr(
        f"CASE WHEN {after_full_schedule} THEN {event_time_col} {when_clauses} END"
    )


def snap_to_next_cutoff_by_hour(
    events_df: DataFrame, event_time_col: str, df: DataFrame, cutoff_col: str, key: str
) -> DataFrame:
    """Add ``moment`` using :func:`snap_to_next_cutoff`, for keys that far exceed one schedule.

    Each hour has its own schedule, and an event with no later cutoff in its hour snaps to the end
    of the hour. The hour is part of the join key, which spreads a key's events across tasks.
    """
    cutoffs_df = df.select(
        key, cutoff_col, _hour_end(_just_before(cutoff_col)).alias("_hour")
    ).distinct()
    hourly_df = events_df.withColumn("_hour", _hour_end(col(event_time_col))).dropna(
        subset=event_time_col
    )
    joined_df = lookup_join(
        hourly_df,
        build_cutoff_schedules(cutoffs_df, cutoff_col, key, "_hour"),
        key,
        "_hour",
    )
    snapped_df = joined_df.withColumn(
        "moment", coalesce(snap_to_next_cutoff(event_time_col), "_hour")
    )
    return snapped_df.drop("_hour", "agenda")


def _just_before(cutoff_col: str) -> Column:
    return col(cutoff_col) - expr("INTERVAL 1 MICROSECOND")


def _hour_end(timestamp: Column) -> Column:
    hour_start = timestamp.cast("date").cast("timestamp_ntz") + make_dt_interval(
        hours=hour(timestamp)
    )
    return hour_start + expr("INTERVAL '59:59.999999' MINUTE TO SECOND")


def _select_dated_events(
    events_df: DataFrame, event_time: Column, key: str, measures: Measures
) -> DataFrame:
    valid_df = events_df.filter(col(key).isNotNull() & event_time.isNotNull())
    return valid_df.select(key, event_time, *alias_columns(**values(measures)))
