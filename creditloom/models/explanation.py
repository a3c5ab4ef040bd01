"""Model explainability: coefficients, per-loan reason codes and feature importances."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_append,
    col,
    count,
    desc,
    expr,
    lit,
    min_by,
    posexplode,
    row_number,
    sort_array,
    struct,
    when,
    zip_with,
)

from creditloom.features.catalog import DOMAIN_BY_FEATURE, FEATURES_BY_DOMAIN
from creditloom.functions.amounts import or_zero
from creditloom.models.classifiers import logistic_regression
from creditloom.models.experiment import fit_estimator
from creditloom.models.scorecard import Scorecard, build_input_vector
from creditloom.operators.frames import (
    literal_array,
    literal_rows,
    alias_columns,
    create_names_df,
    union_by_name,
)
from creditloom.preparation.recipe import Recipe
from creditloom.preparation.scaling import Scaling

TOP_FEATURES = 20
REASONS_PER_LOAN = 3

# The loss is flat along correlated features, so their coefficients converge long after it does.
_CONVERGENCE_TOLERANCE = 1e-12


@dataclass(frozen=True)
class StandardisedModel:
    """A logistic regression fitted on all labelled rows, using imputed, standardised features."""

    recipe: Recipe
    scaling: Scaling
    slopes: list[float]
    intercept: float

    @classmethod
    def fit(cls, features_df: DataFrame) -> "StandardisedModel | None":
        """Fit to convergence on a feature table. Return ``None`` if either class is missing."""
        if features_df.select("fpd").distinct().count() < 2:
            return None
        recipe = Recipe.fit(features_df)
        matrix_df = recipe.apply(features_df)
        base_scaling = Scaling.fit_filled(matrix_df, recipe)
        # Append a constant column so fitting works with no features. It affects no coefficient.
        scaling = Scaling([*base_scaling.means, 0.0], [*base_scaling.deviations, 1.0])
        model = fit_estimator(
            matrix_df.withColumn("features", array_append("features", 0.0)),
            build_input_vector(scaling, standardised=True),
            lambda row_count: logistic_regression(row_count).setTol(
                _CONVERGENCE_TOLERANCE
            ),
        )
        return cls(
            recipe, scaling, model.coefficients.toArray()[:-1].tolist(), model.intercept
        )

    def terms(self) -> Column:
        """Return the log-odds contribution of each element of a row's ``features``."""
        z_scores = self.scaling.filled_z_scores(col("features"))
        return zip_with(
            z_scores, literal_array(self.slopes, "double"), lambda z, coef: z * coef
        )


def get_standardised_coefficients(features_df: DataFrame) -> DataFrame:
    """Return each matrix column's :class:`StandardisedModel` coefficient, if a model can be fit."""
    spark = features_df.sparkSession
    model = StandardisedModel.fit(features_df)
    intercept_rows = [("intercept", model.intercept)] if model else []
    intercept_df = literal_rows(
        spark, intercept_rows, feature="string", coefficient="double"
    )
    if not model:
        return intercept_df
    coefficients_df = literal_rows(
        spark, enumerate(model.slopes), position="long", coefficient="double"
    )
    named_coefficients_df = model.recipe.columns().join(coefficients_df, "position")
    return union_by_name(
        [named_coefficients_df.select("feature", "coefficient"), intercept_df]
    )


def compute_reason_codes(labelled_df: DataFrame, loans_df: DataFrame) -> DataFrame:
    """Return the features that add most to each loan's log odds in a model fit on ``labelled_df``.

    ``loans_df`` must have the same features. Contributions are ranked within each row to avoid a
    shuffle, with ties broken by feature name. The result is empty if either class is missing.
    """
    model = StandardisedModel.fit(labelled_df)
    candidate_exprs = []
    start = 1
    if model:
        loans_df = model.recipe.apply(loans_df).withColumn("terms", model.terms())
        for feature, width in model.recipe.widths.items():
            negated_sum = f"aggregate(slice(terms, {start}, {width}), 0D, (sum, term) -> sum - term)"
            if width == 1:
                negated_sum = f"0D - element_at(terms, {start})"
            candidate_exprs.append(f"struct({negated_sum}, '{feature}')")
            start += width
    candidates = expr(f"array({', '.join(candidate_exprs)})")
    ranked = sort_array(
        candidates.cast("array<struct<relief: double, feature: string>>")
    )
    reasons = posexplode(F.slice(ranked, 1, REASONS_PER_LOAN)).alias("place", "reason")
    return loans_df.select("loan_id", "member_id", reasons).select(
        "loan_id",
        (col("place") + 1).alias("reason_rank"),
        "member_id",
        "reason.feature",
        (0 - col("reason.relief")).alias("contribution"),
    )


def get_feature_importances(spark: SparkSession, scorecard: Scorecard) -> DataFrame:
    """Return each matrix column's importance: its share of a tree ensemble's split gain."""
    importances = enumerate(scorecard.classifier.featureImportances.toArray().tolist())
    importances_df = literal_rows(
        spark, importances, position="long", importance="double"
    )
    domains_df = literal_rows(
        spark, DOMAIN_BY_FEATURE.items(), source="string", domain="string"
    )
    joined_df = (
        scorecard.recipe.columns()
        .join(importances_df, "position")
        .join(domains_df, "source")
    )
    return joined_df.select(
        lit(scorecard.name).alias("model"), "domain", "feature", "importance"
    )


def select_top_features(
    importances_df: DataFrame, top_n: int = TOP_FEATURES
) -> DataFrame:
    """Select each model's ``top_n`` features from the output of :func:`get_feature_importances`."""
    rank_window = Window.partitionBy("model").orderBy(desc("importance"), "feature")
    rank = row_number().over(rank_window).alias("importance_rank")
    ranked_df = importances_df.select("model", rank, "feature", "importance")
    return ranked_df.filter(col("importance_rank") <= top_n)


def aggregate_importance_by_domain(importances_df: DataFrame) -> DataFrame:
    """Return each domain's feature count, total importance and top feature for a single model."""
    sort_key = when(col("feature").isNotNull(), struct(-col("importance"), "feature"))
    return (
        union_by_name(
            [
                importances_df,
                create_names_df(
                    importances_df.sparkSession, "domain", FEATURES_BY_DOMAIN
                ),
            ]
        )
        .groupBy("domain")
        .agg(
            *alias_columns(
                feature_count=count("feature"),
                total_importance=or_zero(F.sum("importance")),
                top_feature=min_by("feature", sort_key),
                top_importance=F.max("importance"),
            )
        )
    )
