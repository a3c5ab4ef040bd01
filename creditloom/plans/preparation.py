"""Jobs that profile the feature table and preprocess it into model input."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count

from creditloom.evaluation.auc import exact_auc
from creditloom.features.table import build_categorical_table, feature_table
from creditloom.labels.first_payment import label_installments
from creditloom.operators.medians import approximate_medians
from creditloom.preparation import imputation, profile, splits
from creditloom.preparation.recipe import Recipe
from creditloom.preparation.scaling import Scaling
from creditloom.settings import DEFAULT_AS_OF, SEED
from creditloom.sources.loan_book import LoanBook
from creditloom.storage.output import JobOutput
from creditloom.storage.scratch import materialize, materialize_with_cleanup

# Round feature values to this many decimals so that floating-point error does not break ties.
TIE_DECIMALS = 6


def feature_null_report(
    spark: SparkSession, source: str, *, as_of: datetime = DEFAULT_AS_OF
) -> DataFrame:
    """Return the null count of each feature that has missing values."""
    return profile.null_counts(feature_table(LoanBook(spark, source), as_of))


def feature_std_report(
    spark: SparkSession, source: str, *, as_of: datetime = DEFAULT_AS_OF
) -> DataFrame:
    """Rank and bucket the numeric features by standard deviation."""
    return profile.rank_features_by_std(feature_table(LoanBook(spark, source), as_of))


def feature_pruning(
    spark: SparkSession, source: str, *, as_of: datetime = DEFAULT_AS_OF
) -> DataFrame:
    """Decide whether to drop, log-transform, encode or keep each feature."""
    return profile.decisions(_materialize_features(spark, source, as_of))


def final_std_summary(
    spark: SparkSession, source: str, *, as_of: datetime = DEFAULT_AS_OF
) -> DataFrame:
    """Summarise feature table size and standard deviations after pruning and log transforms."""
    return profile.summarise_stds_after_pruning(
        feature_table(LoanBook(spark, source), as_of)
    )


def category_level_counts(
    spark: SparkSession, source: str, *, as_of: datetime = DEFAULT_AS_OF
) -> DataFrame:
    """Count rows per level of each categorical feature, including nulls."""
    counts = profile.level_counts(
        build_categorical_table(LoanBook(spark, source), as_of)
    )
    return profile.drop_all_null_features(materialize(counts))


def approx_feature_medians(
    spark: SparkSession, source: str, *, as_of: datetime = DEFAULT_AS_OF
) -> DataFrame:
    """Approximate each numeric feature's median in one pass, for low-cost imputation."""
    unpivoted_df = profile.unpivot_numeric_features(
        feature_table(LoanBook(spark, source), as_of)
    )
    return approximate_medians(unpivoted_df, "feature", "value")


def feature_auc_ranking(
    spark: SparkSession, source: str, *, as_of: datetime = DEFAULT_AS_OF
) -> DataFrame:
    """Compute each numeric feature's univariate ROC-AUC to detect target leakage."""
    unpivoted_df = profile.unpivot_numeric_features(
        feature_table(LoanBook(spark, source), as_of)
    )
    return exact_auc(unpivoted_df, "feature", F.round("value", TIE_DECIMALS))


def feature_correlations(
    spark: SparkSession, source: str, *, as_of: datetime = DEFAULT_AS_OF
) -> DataFrame:
    """Compute pairwise correlations to find redundant numeric features that pruning keeps."""
    return profile.correlations(_materialize_features(spark, source, as_of))


def log_transform_features(
    spark: SparkSession, source: str, *, as_of: datetime = DEFAULT_AS_OF
) -> DataFrame:
    """Return the raw and log-transformed values of high-variance features."""
    return profile.log_transform_cells(_materialize_features(spark, source, as_of))


def one_hot_encoding(
    spark: SparkSession, source: str, *, as_of: datetime = DEFAULT_AS_OF
) -> DataFrame:
    """One-hot encode the categorical features, dropping the first level of each."""
    categorical_df = materialize(
        build_categorical_table(LoanBook(spark, source), as_of)
    )
    recipe = Recipe.fit(categorical_df)
    indicators = col("features").cast("array<int>")
    encoded_df = recipe.cells(
        recipe.apply(categorical_df), "installment_id", value=indicators
    )
    return encoded_df.withColumnRenamed("feature", "column_name")


def model_matrix(
    spark: SparkSession,
    source: str,
    *,
    as_of: datetime = DEFAULT_AS_OF,
    output: str | None = None
) -> DataFrame:
    """Write the numeric model input to ``model_matrix``, and return it in long format.

    The stored table has one row per installment, with its numeric values and one-hot indices.
    Reports cover the preprocessing recipe, the level-to-index mapping and the remaining nulls.
    """
    features_df = _materialize_features(spark, source, as_of)
    job_output = JobOutput(spark, output)
    recipe = Recipe.fit(features_df)
    encoded_df = recipe.apply(features_df).select(
        "installment_id", "numbers", "indicators", "fpd"
    )
    matrix = job_output.table("model_matrix").replace(encoded_df)
    numeric_values = recipe.cells(matrix, value=col("numbers"))
    null_counts = (
        numeric_values.filter("value IS NULL")
        .groupBy("feature")
        .agg(count("*").alias("null_count"))
    )
    job_output.record("recipe", recipe.decisions)
    job_output.report_all(levels=recipe.levels, remaining_nulls=null_counts)
    unpivoted_df = recipe.cells(
        matrix, "installment_id", "fpd", value=recipe.written_out()
    )
    return unpivoted_df.select("installment_id", "feature", "value", "fpd")


def impute_missing_features(
    spark: SparkSession,
    source: str,
    *,
    as_of: datetime = DEFAULT_AS_OF,
    output: str | None = None
) -> DataFrame:
    """Write the imputed feature table to ``filled_features``, and return an imputation report."""
    features_df = _materialize_features(spark, source, as_of)
    medians = imputation.feature_medians(features_df)
    output_table = JobOutput(spark, output).table("filled_features")
    imputed_df = output_table.replace(imputation.impute_nulls(features_df, medians))
    return imputation.imputation_report(features_df, imputed_df, medians)


def balanced_sample(
    spark: SparkSession,
    source: str,
    *,
    as_of: datetime = DEFAULT_AS_OF,
    seed: int = SEED
) -> DataFrame:
    """Flag a reproducible sample of labels with equal numbers of defaults and non-defaults."""
    labels = label_installments(LoanBook(spark, source).installments, as_of)
    return splits.with_balanced_sample(labels.select("installment_id", "fpd"), seed)


def stratified_split(
    spark: SparkSession,
    source: str,
    *,
    as_of: datetime = DEFAULT_AS_OF,
    seed: int = SEED
) -> DataFrame:
    """Assign the labels to an exact 80/20 train/test split, stratified by class."""
    labels = label_installments(LoanBook(spark, source).installments, as_of)
    return splits.with_fold(labels.select("installment_id", "fpd"), seed=seed)


def standardize_features(
    spark: SparkSession, source: str, *, as_of: datetime = DEFAULT_AS_OF
) -> DataFrame:
    """Standardise the model matrix using the training fold's means and standard deviations."""
    features_df = _materialize_features(spark, source, as_of)
    recipe = Recipe.fit(features_df)
    matrix = recipe.apply(splits.with_fold(features_df))
    scaler = Scaling.fit_sparse(matrix.filter(col("fold") == "train"), recipe)
    features_col = col("features")
    scaled_df = recipe.cells(
        matrix,
        "installment_id",
        "fold",
        value=features_col,
        z=scaler.z_scores(features_col),
    )
    return scaled_df.select("installment_id", "feature", "fold", "value", "z")


def _materialize_features(
    spark: SparkSession, source: str, as_of: datetime
) -> DataFrame:
    """Materialize the feature table for jobs that scan it more than once."""
    return materialize_with_cleanup(
        spark, lambda: feature_table(LoanBook(spark, source), as_of)
    )
