"""Impute and standardise matrix rows using training set statistics."""

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_append,
    avg,
    coalesce,
    col,
    concat,
    posexplode,
    size,
    stddev_pop,
    transform,
    when,
    zip_with,
)

from creditloom.functions.amounts import or_zero
from creditloom.operators.frames import literal_array, alias_columns
from creditloom.preparation.recipe import Recipe


@dataclass(frozen=True)
class Scaling:
    """The mean and population standard deviation of each matrix column's non-null values.

    Constant columns get a standard deviation of 1, and all-null columns have a mean of ``None``.
    """

    means: list[float | None]
    deviations: list[float]

    @classmethod
    def fit(cls, df: DataFrame, width: int) -> "Scaling":
        """Compute statistics for the ``features`` arrays, of length ``width``, in one scan."""
        values_df = df.select(posexplode("features").alias("position", "value"))
        means, stds, _ = _compute_column_stats(values_df, width)
        return cls(means, stds)

    @classmethod
    def fit_sparse(cls, df: DataFrame, recipe: Recipe) -> "Scaling":
        """Fit like :meth:`fit`, using the ``numbers`` and ``indicators`` produced by ``recipe``.

        Indicator statistics are derived from the frequency of ones, so zeros are never processed
        and the cost per row is independent of the number of levels.
        """
        num_numeric = len(recipe.number_columns)
        width = recipe.width
        index, value = col("place"), col("value")
        # Append an always-active indicator to count the rows.
        active_indices = array_append("indicators", width - num_numeric).cast(
            "array<double>"
        )
        values_df = df.select(
            posexplode(concat("numbers", active_indices)).alias("place", "value")
        )
        position = when(index < num_numeric, index).otherwise(
            num_numeric + value.cast("int")
        )
        means, stds, counts = _compute_column_stats(
            values_df.withColumn("position", position), width + 1
        )
        if counts[width]:
            frequencies = [count / counts[width] for count in counts[num_numeric:]]
            means[num_numeric:] = frequencies
            stds[num_numeric:] = [math.sqrt(p * (1 - p)) or 1.0 for p in frequencies]
        return cls(means[:width], stds[:width])

    @classmethod
    def fit_filled(cls, df: DataFrame, recipe: Recipe) -> "Scaling":
        """Fit means with :meth:`fit_sparse`, then standard deviations after mean imputation.

        Only ``numbers`` can contain nulls, so it is imputed before the dense array is built.
        """
        means = cls.fit_sparse(df, recipe).means
        imputed_values = cls(means[: len(recipe.number_columns)], []).filled(
            col("numbers")
        )
        imputed_df = df.withColumn("numbers", imputed_values).withColumn(
            "features", recipe.written_out()
        )
        return cls(means, cls.fit(imputed_df, recipe.width).deviations)

    def filled(self, features: Column) -> Column:
        """Impute nulls in ``features`` with the column mean, or 0 if the column has no mean."""
        means = literal_array(self.means, "double")
        return zip_with(
            features, means, lambda value, mean: or_zero(coalesce(value, mean))
        )

    def filled_row(self) -> Column:
        """Impute like :meth:`filled`, for a matrix row whose ``features`` start with ``numbers``.

        Spark evaluates higher-order functions, and the expressions that build their input arrays,
        without codegen. Only ``numbers`` can contain nulls, so only it goes through ``zip_with``;
        indicators are copied unchanged.
        """
        fill_values = literal_array(
            (0.0 if mean is None else mean for mean in self.means), "double"
        )
        num_numeric = size("numbers")
        imputed_values = zip_with(
            "numbers",
            F.slice(fill_values, 1, num_numeric),
            lambda value, fill: coalesce(value, fill),
        )
        return concat(
            imputed_values, F.slice("features", num_numeric + 1, len(self.means))
        )

    def z_scores(self, features: Column) -> Column:
        """Standardise ``features`` to z-scores, preserving nulls."""
        means = literal_array(self.means, "double")
        stds = literal_array(self.deviations, "double")
        return transform(features, lambda value, i: (value - means[i]) / stds[i])

    def filled_z_scores(self, features: Column) -> Column:
        """Return :meth:`z_scores` with nulls imputed as 0, the standardised mean."""
        return transform(self.z_scores(features), or_zero)


def _compute_column_stats(
    values_df: DataFrame, width: int
) -> tuple[list[float | None], list[float], list[int]]:
    """Compute the mean, standard deviation and non-null count of ``value`` per ``position``."""
    is_constant = F.min("value").eqNullSafe(F.max("value"))
    stats_df = values_df.groupBy("position").agg(
        *alias_columns(
            mean=when(is_constant, F.min("value")).otherwise(avg("value")),
            deviation=when(is_constant, 1.0).otherwise(stddev_pop("value")),
            count=F.count("value"),
        )
    )
    means = [None] * width
    stds = [1.0] * width
    counts = [0] * width
    for position, mean, std, count in stats_df.collect():
        means[position], stds[position], counts[position] = mean, std or 1.0, count
    return means, stds, counts
