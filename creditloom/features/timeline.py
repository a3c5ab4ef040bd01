"""Point-in-time aggregation of each borrower's event timeline as of loan disbursal."""

from collections.abc import Mapping
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, explode, expr, lit

from creditloom.features.loans import select_disbursed_loans
from creditloom.functions.instants import day_interval
from creditloom.operators.frames import alias_columns, union_by_name
from creditloom.operators.measures import Measures, partial_result_measures, values
from creditloom.operators.point_in_time import aggregate_before_cutoff


class EventHistory(NamedTuple):
    """Member ``events``, the ``measures`` to aggregate, and the ``features`` derived from them.

    Features use the value of each measure as of disbursal. They can also use its value at any of
    the ``lookbacks`` (days before disbursal) via :func:`measure_at_lookback`.
    """

    events: DataFrame
    moment: Column
    measures: Measures
    features: Mapping[str, Column]
    lookbacks: tuple[int, ...] = ()


def measure_at_lookback(lookback: int, measure: str) -> Column:
    """Return the value of a measure as of ``lookback`` days before disbursal."""
    return col(_lookback_column_name(measure, lookback))


def build_cutoffs(loans: DataFrame, lookbacks: tuple[int, ...]) -> DataFrame:
    """Build one ``cutoff`` row for each disbursal, plus one for each ``lookback`` before it."""
    return (
        select_disbursed_loans(loans, "member_id")
        .withColumn("lookback", explode(lit([0, *lookbacks])))
        .withColumn("cutoff", col("disbursed_at") - day_interval(col("lookback")))
    )


def compute_point_in_time_features(
    loans: DataFrame, *histories: EventHistory
) -> DataFrame:
    """Compute the features of all ``histories`` per loan, from events strictly before disbursal.

    Skew detection and event sorting each run once, regardless of the number of histories.
    """
    lookbacks = tuple(
        sorted({lookback for history in histories for lookback in history.lookbacks})
    )
    measures = partial_result_measures(
        {
            name: measure
            for history in histories
            for name, measure in history.measures.items()
        }
    )
    features = {
        name: column
        for history in histories
        for name, column in history.features.items()
    }
    events = union_by_name(
        history.events.select(
            "member_id",
            *alias_columns(moment=history.moment, **values(history.measures)),
        )
        for history in histories
    )
    cutoffs = build_cutoffs(loans, lookbacks)
    aggregated = aggregate_before_cutoff(
        cutoffs, "cutoff", events, col("moment"), "member_id", measures
    )
    if lookbacks:
        pivot_exprs = (
            expr(
                f"max(IF(lookback = {lookback}, {name}, NULL)) AS {_lookback_column_name(name, lookback)}"
            )
            for lookback in (0, *lookbacks)
            for name in measures
        )
        aggregated = aggregated.groupBy("loan_id", "disbursed_at").agg(*pivot_exprs)
    return aggregated.select("loan_id", *alias_columns(**features))


def _lookback_column_name(measure: str, lookback: int) -> str:
    return f"{measure}_{lookback}_days_before" if lookback else measure
