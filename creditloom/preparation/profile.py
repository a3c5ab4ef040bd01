"""Profile a feature table and choose a preprocessing action for each feature.

Values are unpivoted and aggregated by feature, so one scan covers all features and each task
shuffles one row per feature. Features missing from the table are skipped.
"""

from itertools import combinations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrays_zip,
    avg,
    broadcast,
    coalesce,
    col,
    count,
    covar_pop,
    desc_nulls_last,
    expr,
    inline,
    lit,
    log1p,
    nanvl,
    posexplode,
    row_number,
    signum,
    stddev_pop,
    stddev_samp,
    struct,
    when,
)
from pyspark.sql.types import BooleanType

from creditloom.features.catalog import get_categorical_features, get_numeric_features
from creditloom.functions.amounts import flag, clip_at_zero, or_zero, safe_divide
from creditloom.operators.frames import (
    literal_array,
    literal_rows,
    alias_columns,
    create_names_df,
    union_by_name,
)

# Features with a standard deviation above this threshold are log-transformed.
LOG_SCALE_STD_THRESHOLD = 10_000

# Standard deviation bands, evaluated in order. The first matching condition sets the band.
STD_BANDS = {
    "NaN Std (Drop)": "std IS NULL",
    "Zero Std (Drop)": "std = 0",
    "Near Zero Std": "std < 0.01",
    "Low Std": "std < 1",
    "Medium Std": "std < 100",
    "High Std": "std < 10000",
    "Very High Std": "std >= 10000",
}


def log_transform(value: Column) -> Column:
    """Return ``log1p(value)``, clipping negative inputs to 0."""
    return log1p(clip_at_zero(value))


def category_as_string(df: DataFrame, feature: str) -> Column:
    """Return a categorical feature as a string, mapping booleans to 'False' or 'True'."""
    if isinstance(df.schema[feature].dataType, BooleanType):
        return when(col(feature), "True").when(~col(feature), "False")
    return col(feature)


def unpivot_numeric_features(df: DataFrame) -> DataFrame:
    """Unpivot the numeric features into rows of ``fpd``, ``feature`` and ``value``.

    Each feature also gets a null placeholder row, so it appears in the profile of an empty table.
    """
    features = get_numeric_features(df.columns)
    numeric_df = df.selectExpr(
        "fpd", *(f"CAST({name} AS DOUBLE) AS {name}" for name in features)
    )
    values_df = numeric_df.unpivot("fpd", None, "feature", "value")
    return union_by_name(
        [values_df, create_names_df(df.sparkSession, "feature", features)]
    )


def null_counts(df: DataFrame) -> DataFrame:
    """Return the ``null_count`` of each feature that has missing values."""
    features = get_numeric_features(df.columns) + get_categorical_features(df.columns)
    counts_df = df.selectExpr(
        *(f"count(*) - count({name}) AS {name}" for name in features)
    )
    return counts_df.unpivot([], None, "feature", "null_count").filter(
        col("null_count") > 0
    )


def compute_feature_stds(df: DataFrame) -> DataFrame:
    """Compute each numeric feature's sample ``std``, raw and log-transformed, and its row count.

    Values are grouped by column index to avoid copying and hashing a feature name for each one.
    """

    def sample_std(value: Column) -> Column:
        is_constant = (count(value) > 1) & (F.min(value) == F.max(value))
        return when(is_constant, 0.0).otherwise(stddev_samp(value))

    features = get_numeric_features(df.columns)
    value = col("value")
    feature_array = array(*(col(name).cast("double") for name in features)).cast(
        "array<double>"
    )
    values_df = df.select("fpd", posexplode(feature_array).alias("place", "value"))
    placeholder_df = literal_rows(
        df.sparkSession, zip(range(len(features))), place="int"
    )
    feature_name = literal_array(features, "string")[col("place")]
    return (
        union_by_name([values_df, placeholder_df])
        .groupBy("place")
        .agg(
            *alias_columns(
                std=sample_std(value),
                log_std=sample_std(log_transform(value)),
                row_count=count("fpd"),
            )
        )
        .select(feature_name.alias("feature"), "std", "log_std", "row_count")
    )


def rank_features_by_std(df: DataFrame) -> DataFrame:
    """Rank numeric features by standard deviation, adding their band and its feature count."""
    band = coalesce(
        *(when(expr(condition), name) for name, condition in STD_BANDS.items())
    )
    banded_df = compute_feature_stds(df).select(
        "feature", "std", band.alias("category")
    )
    # Both windows process only one row per feature.
    return banded_df.withColumns(
        {
            "features_in_category": count("*").over(Window.partitionBy("category")),
            "std_rank": row_number().over(
                Window.orderBy(desc_nulls_last("std"), "feature")
            ),
        }
    )


def summarise_stds_after_pruning(df: DataFrame) -> DataFrame:
    """Summarise table size and standard deviations in one row, after pruning and log transforms."""
    action = _numeric_action()
    final_std = when(action == "log", col("log_std")).when(action == "keep", col("std"))
    return compute_feature_stds(df).agg(
        *alias_columns(
            row_count=F.max("row_count"),
            feature_count=count(final_std) + len(get_categorical_features(df.columns)),
            min_std=F.min(final_std),
            max_std=F.max(final_std),
            mean_std=avg(final_std),
        )
    )


def correlations(df: DataFrame) -> DataFrame:
    """Compute the pairwise Pearson ``correlation`` of the numeric features.

    Each pair uses the rows where both are non-null, counted in ``pair_rows``. The result is null
    unless both features vary within those rows. Value pairs feed directly into a partial
    aggregation, so each task shuffles one row per feature pair.
    """
    features = sorted(get_numeric_features(df.columns))
    x, y = col("first"), col("second")
    both_vary = (F.min(x) < F.max(x)) & (F.min(y) < F.max(y))
    pearson = safe_divide(covar_pop(x, y), stddev_pop(x) * stddev_pop(y))
    clipped_pearson = when(F.abs(pearson) > 1, signum(pearson)).otherwise(pearson)
    correlations_df = (
        df.select(array(*features).cast("array<double>").alias("cells"))
        .select("cells", posexplode("cells").alias("a", "first"))
        .select("a", "first", posexplode("cells").alias("b", "second"))
        .filter((col("a") < col("b")) & x.isNotNull() & y.isNotNull())
        .groupBy("a", "b")
        .agg(
            *alias_columns(
                pair_rows=count("*"), correlation=when(both_vary, clipped_pearson)
            )
        )
    )
    feature_pairs = (
        (*left, *right) for left, right in combinations(enumerate(features), 2)
    )
    column_types = {
        "a": "int",
        "feature_a": "string",
        "b": "int",
        "feature_b": "string",
    }
    pairs_df = literal_rows(df.sparkSession, feature_pairs, **column_types).join(
        correlations_df, ["a", "b"], "left"
    )
    return pairs_df.select(
        "feature_a",
        "feature_b",
        *alias_columns(
            pair_rows=or_zero("pair_rows"), correlation=nanvl("correlation", lit(None))
        ),
    )


def level_counts(df: DataFrame) -> DataFrame:
    """Return the ``row_count`` per categorical ``feature`` and ``level``, including null levels."""
    structs = [
        struct(*alias_columns(feature=lit(name), level=category_as_string(df, name)))
        for name in get_categorical_features(df.columns)
    ]
    struct_array = array(*structs).cast("array<struct<feature: string, level: string>>")
    levels_df = df.select(inline(struct_array))
    return levels_df.groupBy("feature", "level").agg(count("*").alias("row_count"))


def drop_all_null_features(counts_df: DataFrame) -> DataFrame:
    """Remove all-null features from the output of :func:`level_counts`."""
    non_null_features_df = (
        counts_df.filter(col("level").isNotNull()).select("feature").distinct()
    )
    # Safe to broadcast: at most one row per categorical feature in the catalog.
    return counts_df.join(broadcast(non_null_features_df), "feature", "semi")


def choose_numeric_actions(df: DataFrame) -> dict[str, str]:
    """Choose whether to drop, log-transform or keep each numeric feature, in catalog order."""
    features = get_numeric_features(df.columns)
    if not features:
        return {}
    actions = dict(
        compute_feature_stds(df).select("feature", _numeric_action()).collect()
    )
    return {feature: actions[feature] for feature in features}


def log_transform_cells(df: DataFrame) -> DataFrame:
    """Unpivot the high-variance features into ``raw_value`` and log-transformed ``value``."""
    log_features = [
        feature
        for feature, action in choose_numeric_actions(df).items()
        if action == "log"
    ]
    feature_values = arrays_zip(
        literal_array((f"{feature}_log" for feature in log_features), "string").alias(
            "feature"
        ),
        array(*log_features).cast("array<double>").alias("raw_value"),
    )
    raw_df = df.select("installment_id", inline(feature_values))
    return raw_df.withColumn("value", log_transform(col("raw_value")))


def decisions(df: DataFrame) -> DataFrame:
    """Return each feature's ``kind``, preprocessing ``action`` and number of output columns."""
    action = _numeric_action()
    is_used = action.isin("keep", "log")
    numeric_df = compute_feature_stds(df).select(
        "feature",
        *alias_columns(
            kind=lit("numeric"), action=action, output_columns=flag(is_used)
        ),
    )
    placeholder_df = create_names_df(
        df.sparkSession, "feature", get_categorical_features(df.columns)
    )
    num_levels = count("level")
    categorical_df = (
        union_by_name([level_counts(df), placeholder_df])
        .groupBy("feature")
        .agg(
            *alias_columns(
                kind=lit("categorical"),
                action=when(num_levels == 0, "drop_all_null").otherwise("encode"),
                output_columns=clip_at_zero(num_levels - 1),
            )
        )
    )
    return union_by_name([categorical_df, numeric_df])


def _numeric_action() -> Column:
    std = col("std")
    return (
        when(std.isNull(), "drop_no_std")
        .when(std == 0, "drop_zero_std")
        .when(std > LOG_SCALE_STD_THRESHOLD, "log")
        .otherwise("keep")
    )
