"""Train classifiers on a feature table using shared preprocessing and a shared split."""

import math
from collections.abc import Callable
from dataclasses import dataclass
from datetime import datetime
from functools import cached_property, partial

from pyspark.ml import Estimator, Transformer
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit

from creditloom.models.classifiers import CLASSIFIERS, build_estimator
from creditloom.models.scorecard import Scorecard, build_input_vector
from creditloom.operators.concurrent import run_concurrently
from creditloom.preparation.recipe import Recipe
from creditloom.preparation.scaling import Scaling
from creditloom.preparation.splits import (
    stratified_limit_condition,
    holdout_condition,
    filter_fold,
    with_fold,
    with_fold_by_date,
)
from creditloom.storage.scratch import materialize

# Target rows per training partition, with a minimum of four partitions. The session config
# overrides the default. Sampling is per partition, so changing it acts like changing the seed.
PARTITION_ROWS_SETTING = "spark.creditloom.fitPartitionRows"
DEFAULT_PARTITION_ROWS = 250_000
MIN_PARTITIONS = 4


def fit_estimator(
    df: DataFrame, input_vector: Column, estimator_factory: Callable[[int], Estimator]
) -> Transformer:
    """Build an estimator for the row count of ``df`` and fit it on ``df``.

    Classifiers sample by row position, so the data is first repartitioned and sorted by id. This
    makes the model independent of input order, file layout and cluster configuration.
    """
    row_count = df.count()
    if row_count == 0:
        raise ValueError("There are no labelled rows to learn from.")
    partition_rows = int(
        df.sparkSession.conf.get(PARTITION_ROWS_SETTING, str(DEFAULT_PARTITION_ROWS))
    )
    train_df = (
        df.select("installment_id", "fpd", input_vector)
        .repartition(
            max(MIN_PARTITIONS, math.ceil(row_count / partition_rows)), "installment_id"
        )
        .sortWithinPartitions("installment_id")
        .persist()
    )
    try:
        model = estimator_factory(row_count).fit(train_df)
    finally:
        train_df.unpersist()
    if getattr(model, "hasSummary", False):
        # The training summary references the session, which would be shipped with every scoring
        # task and is no longer serialisable once an Observation has been used in it.
        model._java_obj.setSummary(df.sparkSession._jvm.scala.Option.empty())
    return model


@dataclass(frozen=True)
class Experiment:
    """A feature table with a ``fold`` column, and the preprocessing shared by all models.

    ``examples`` holds the training matrix, encoded and materialized once for reuse across models.
    """

    table: DataFrame
    recipe: Recipe
    scaling: Scaling
    examples: DataFrame

    @classmethod
    def prepare(
        cls,
        features_df: DataFrame,
        split: Callable[[DataFrame], DataFrame] = with_fold,
        max_fit_rows: int | None = None,
    ) -> "Experiment":
        """Profile and split a feature table. It is scanned repeatedly, so materialize it first."""
        steps = partial(Recipe.fit, features_df), partial(split, features_df)
        recipe, features_df = run_concurrently(features_df.sparkSession, *steps)
        return cls.of(features_df, recipe, max_fit_rows)

    @classmethod
    def as_of_date(cls, features_df: DataFrame, test_from: datetime) -> "Experiment":
        """Create an out-of-time experiment that trains only on data known before ``test_from``."""
        features_df = materialize(with_fold_by_date(features_df, test_from))
        return cls.of(features_df, Recipe.fit(filter_fold(features_df, "train")))

    @classmethod
    def of(
        cls, features_df: DataFrame, recipe: Recipe, max_fit_rows: int | None = None
    ) -> "Experiment":
        """Create an experiment, fitting imputation and scaling on the full training fold.

        If ``max_fit_rows`` is set, all models train on the same sample of at most that many rows.
        """
        if not recipe.width:
            raise ValueError(
                "No feature varies among the rows, so nothing can be learned."
            )
        train_df = filter_fold(features_df, "train")
        matrix_df = recipe.apply(train_df)

        def build_examples() -> DataFrame:
            sampled_df = (
                matrix_df.filter(stratified_limit_condition(train_df, max_fit_rows))
                if max_fit_rows
                else matrix_df
            )
            sparse_df = sampled_df.select(
                "installment_id", "fpd", "fold", "numbers", "indicators"
            )
            return materialize(sparse_df).withColumn("features", recipe.written_out())

        fit_scaling = partial(Scaling.fit_sparse, matrix_df, recipe)
        return cls(
            features_df,
            recipe,
            *run_concurrently(features_df.sparkSession, fit_scaling, build_examples),
        )

    @cached_property
    def in_validation(self) -> Column:
        """Predicate for the 20% of training rows that a classifier may hold out for validation."""
        is_training = col("fold") == "train"
        return is_training & holdout_condition(
            self.table.filter(is_training), "validation"
        )

    def fit(self, name: str, **param_overrides: object) -> Scorecard:
        """Fit the classifier ``name`` on the training fold, applying any ``param_overrides``."""
        spec = CLASSIFIERS[name]
        train_df = self.examples
        if spec.holds_back_validation:
            train_df = train_df.filter(~self.in_validation)

        def create_estimator(row_count: int) -> Estimator:
            estimator = build_estimator(train_df.sparkSession, name, row_count)
            for param_name, value in param_overrides.items():
                estimator.set(estimator.getParam(param_name), value)
            return estimator

        input_vector = build_input_vector(self.scaling, spec.needs_standard_scale)
        classifier = fit_estimator(train_df, input_vector, create_estimator)
        return Scorecard(name, self.recipe, self.scaling, classifier)

    def scores(
        self, scorecard: Scorecard, *keep_cols: str, only: Column | None = None
    ) -> DataFrame:
        """Score labelled rows, returning ``fold``, ``probability``, ``prediction`` and ``model``.

        The result is materialized, so filtering it afterwards saves no work. Use ``only`` to
        filter before scoring.
        """
        input_df = self.table if only is None else self.table.filter(only)
        scored_df = scorecard.score(
            input_df, "installment_id", "fpd", "fold", *keep_cols
        )
        return materialize(scored_df).withColumn("model", lit(scorecard.name))
