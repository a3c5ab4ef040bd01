"""Null imputation: the median for numeric features and a dedicated level for categorical ones."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import avg, coalesce, col, lit, when

from creditloom.features.catalog import get_categorical_features
from creditloom.functions.amounts import or_zero
from creditloom.operators.frames import alias_columns, create_names_df, union_by_name
from creditloom.operators.medians import exact_medians
from creditloom.preparation import profile
from creditloom.storage.scratch import materialize

UNKNOWN_LEVEL = "Unknown"


def feature_medians(df: DataFrame) -> DataFrame:
    """Compute the exact ``median`` of each numeric ``feature`` that has a non-null value."""
    return materialize(
        exact_medians(profile.unpivot_numeric_features(df), "feature", "value")
    )


def impute_nulls(df: DataFrame, medians_df: DataFrame) -> DataFrame:
    """Impute null features. Numeric columns become doubles, since a median may be fractional."""
    numeric_columns = {
        feature: coalesce(feature, lit(median))
        for feature, median in medians_df.collect()
    }
    categorical_columns = {
        feature: coalesce(profile.category_as_string(df, feature), lit(UNKNOWN_LEVEL))
        for feature in get_categorical_features(df.columns)
    }
    return df.withColumns(numeric_columns | categorical_columns)


def imputation_report(
    df: DataFrame, imputed_df: DataFrame, medians_df: DataFrame
) -> DataFrame:
    """Report each feature's fill value, number of imputed values, and mean after imputation."""
    values_df = profile.unpivot_numeric_features(imputed_df)
    numeric_df = values_df.groupBy("feature").agg(avg("value").alias("mean_after"))
    categorical_df = create_names_df(
        df.sparkSession, "feature", get_categorical_features(df.columns)
    )
    features_df = union_by_name(
        [numeric_df, categorical_df.withColumn("fill_text", lit(UNKNOWN_LEVEL))]
    )
    has_fill_value = col("median").isNotNull() | col("fill_text").isNotNull()
    return (
        features_df.join(medians_df, "feature", "left")
        .join(profile.null_counts(df), "feature", "left")
        .select(
            "feature",
            *alias_columns(
                fill_number=col("median"),
                fill_text=col("fill_text"),
                filled_cells=or_zero(when(has_fill_value, col("null_count"))),
                mean_after=col("mean_after"),
            ),
        )
    )
