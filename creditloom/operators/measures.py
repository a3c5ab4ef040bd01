"""Mergeable aggregates, computed first over rows and then over their partial results."""

from collections.abc import Callable, Mapping
from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import col


class Measure(NamedTuple):
    """A per-row expression and an aggregate function that can also merge its partial results."""

    value: Column
    fold: Callable[[Column | str], Column]


Measures = Mapping[str, Measure]


def total(value: Column) -> Measure:
    """Return a measure that sums ``value``."""
    return Measure(value, F.sum)


def count_measure(condition: Column) -> Measure:
    """Return a measure that counts the rows matching ``condition``."""
    return total(condition.cast("long"))


def max_measure(value: Column) -> Measure:
    """Return a measure that takes the maximum of ``value``."""
    return Measure(value, F.max)


def values(measures: Measures) -> dict[str, Column]:
    """Return the per-row input expression of each measure."""
    return {name: measure.value for name, measure in measures.items()}


def aggregate_exprs(measures: Measures) -> dict[str, Column]:
    """Return the expressions that aggregate each measure over the input rows."""
    return {name: measure.fold(measure.value) for name, measure in measures.items()}


def partial_result_measures(measures: Measures) -> dict[str, Measure]:
    """Return equivalent measures that read partial results from columns of the same name."""
    return {
        name: Measure(col(name), measure.fold) for name, measure in measures.items()
    }


def merge_exprs(measures: Measures) -> dict[str, Column]:
    """Return the expressions that merge each measure's partial results."""
    return aggregate_exprs(partial_result_measures(measures))
