"""Medians of groups that are too large for a single task."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import avg, col, count, greatest, least, percentile_approx

from creditloom.operators.frames import alias_columns
from creditloom.operators.joins import lookup_join
from creditloom.operators.running import with_cumulative_count_below
from creditloom.storage.scratch import materialize

# An approximate quantile has a relative rank error of at most 1 / SKETCH_ACCURACY.
SKETCH_ACCURACY = 10_000

# Quantiles that bracket the median, with a margin of 50 times the sketch's maximum error.
_MEDIAN_QUANTILE_BOUNDS = (0.495, 0.505)


def approximate_medians(df: DataFrame, key: str, value_col: str) -> DataFrame:
    """Compute each key's non-null ``value_count`` and approximate ``median`` in a single pass."""
    return df.groupBy(key).agg(
        *alias_columns(
            value_count=count(value_col),
            median=percentile_approx(value_col, 0.5, SKETCH_ACCURACY),
        )
    )


def exact_medians(df: DataFrame, key: str, value_col: str) -> DataFrame:
    """Compute the exact ``median`` of each key that has a non-null value.

    For an even count, this is the mean of the two middle values.

    Spark's built-in ``median`` holds all of a group's distinct values in one task. Here approximate
    quantiles bound the median first. Values are clamped to those bounds, which preserves the
    median and lets about 99% of the rows be combined map-side before the shuffle.
    """
    non_null_df = df.select(key, value_col).filter(col(value_col).isNotNull())
    bounds_df = materialize(
        non_null_df.groupBy(key).agg(
            *alias_columns(
                size=count(value_col),
                edges=percentile_approx(
                    value_col, _MEDIAN_QUANTILE_BOUNDS, SKETCH_ACCURACY
                ),
            )
        )
    )
    clamped = least(greatest(value_col, col("edges")[0]), col("edges")[1])
    counts_df = (
        lookup_join(non_null_df, bounds_df, key)
        .groupBy(key, "size", clamped.alias(value_col))
        .count()
    )

    midpoint = col("size") / 2
    middle_df = with_cumulative_count_below(counts_df, key, value_col, "count").filter(
        midpoint.between(col("count_below"), col("count_below") + col("count"))
    )
    return middle_df.groupBy(key).agg(avg(value_col).alias("median"))
