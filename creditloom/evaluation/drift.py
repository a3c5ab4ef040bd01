"""Feature drift from baseline to later loans, measured by the population stability index (PSI)."""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    collect_list,
    expr,
    get,
    greatest,
    lit,
    log,
    posexplode,
    rint,
    when,
)

from creditloom.functions.amounts import flag, or_zero, safe_divide
from creditloom.functions.instants import timestamp_literal, quarter_start
from creditloom.operators.frames import literal_array, alias_columns
from creditloom.operators.joins import lookup_join
from creditloom.operators.running import with_cumulative_count_below
from creditloom.storage.scratch import materialize

# Values are binned by baseline decile, indexed from 0. Nulls go in an extra, final bin.
NUM_QUANTILES = 10
NULL_BIN = NUM_QUANTILES

# Round to this many decimals so that floating-point error does not move a value across a cut point.
DECIMALS = 6

# Lower bound on a bin's proportion, which keeps the logarithm finite for empty bins.
MIN_BIN_PROPORTION = 0.0001


def compute_psi_by_quarter(
    table: DataFrame, features: Sequence[str], baseline_end: datetime
) -> DataFrame:
    """Compute ``psi`` for each feature and each disbursal quarter after the baseline.

    The baseline is the loans disbursed before ``baseline_end``; if it is empty, PSI is null.
    A PSI above about 0.25 usually calls for retraining. The table is scanned once and aggregated
    into value counts.
    """
    disbursed_at = col("disbursed_at")
    quarter = when(
        disbursed_at >= timestamp_literal(baseline_end), quarter_start(disbursed_at)
    )
    in_baseline = col("quarter_start").isNull()
    value = col("value")
    feature_values = array(*(col(name).cast("double") for name in features))
    # Skip rounding for whole numbers to avoid its conversion through a decimal string.
    rounded = when(value == rint(value), value).otherwise(F.round(value, DECIMALS))
    feature_name = get(literal_array(features, "string"), "place")
    value_counts = materialize(
        table.select(*alias_columns(quarter_start=quarter, cells=feature_values))
        .select("quarter_start", posexplode("cells").alias("place", "value"))
        .groupBy("place", "quarter_start", rounded.alias("value"))
        .count()
        .select(feature_name.alias("feature"), "quarter_start", "value", "count")
    )
    bin_index = sum(flag(get("cuts", i) < value) for i in range(NUM_QUANTILES - 1))
    bin_counts = (
        F.sum(when(col("bin") == i, col("count"))) for i in range(NULL_BIN + 1)
    )
    histograms = materialize(
        lookup_join(
            value_counts,
            _compute_cut_points(value_counts.filter(in_baseline & value.isNotNull())),
            "feature",
        )
        .withColumn("bin", when(value.isNull(), NULL_BIN).otherwise(bin_index))
        .groupBy("feature", "quarter_start")
        .agg(*alias_columns(rows=F.sum("count"), bins=array(*map(or_zero, bin_counts))))
    )
    baselines = histograms.filter(in_baseline).select(
        "feature", *alias_columns(baseline_rows=col("rows"), baseline_bins=col("bins"))
    )
    psi = sum(map(_psi_term, range(NULL_BIN + 1)))
    return lookup_join(histograms.filter(~in_baseline), baselines, "feature").select(
        "feature",
        "quarter_start",
        *alias_columns(
            baseline_rows=or_zero("baseline_rows"),
            quarter_rows=col("rows"),
            baseline_nulls=or_zero(col("baseline_bins")[NULL_BIN]),
            quarter_nulls=col("bins")[NULL_BIN],
            psi=when(col("baseline_rows").isNotNull(), psi),
        ),
    )


def _compute_cut_points(value_counts: DataFrame) -> DataFrame:
    """Compute each feature's exact deciles as ``cuts``, without sorting it in a single task."""
    totals = value_counts.groupBy("feature").agg(F.sum("count").alias("size"))
    ranked = lookup_join(
        with_cumulative_count_below(value_counts, "feature", "value", "count"),
        totals,
        "feature",
    )

    def decile_index(count_expr: str) -> Column:
        return expr(
            f"least({NUM_QUANTILES} * ({count_expr}) DIV size, {NUM_QUANTILES - 1})"
        )

    is_cut_point = decile_index("count_below + count") > decile_index("count_below")
    return (
        ranked.filter(is_cut_point)
        .groupBy("feature")
        .agg(collect_list("value").alias("cuts"))
    )


def _psi_term(number: int) -> Column:
    actual = greatest(safe_divide(col("bins")[number], "rows"), lit(MIN_BIN_PROPORTION))
    expected = greatest(
        safe_divide(col("baseline_bins")[number], "baseline_rows"),
        lit(MIN_BIN_PROPORTION),
    )
    return (actual - expected) * log(actual / expected)
