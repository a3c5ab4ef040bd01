"""The five candidate classifiers and their hyperparameters."""

import json
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.ml import Estimator
from pyspark.ml.classification import (
    DecisionTreeClassifier,
    GBTClassifier,
    LogisticRegression,
    RandomForestClassifier,
)
from pyspark.ml.param import TypeConverters
from pyspark.sql import SparkSession

from creditloom.models.network import DenseNetwork
from creditloom.settings import SEED

# The session config key ``<prefix><classifier>.<parameter>`` overrides that estimator parameter.
SETTINGS_PREFIX = "spark.creditloom.model."

# Input and output columns shared by all classifiers.
COLUMN_PARAMS = {
    "featuresCol": "vector",
    "labelCol": "fpd",
    "probabilityCol": "class_probabilities",
}

# Spark's maximum supported tree depth, used to approximate unpruned trees.
MAX_TREE_DEPTH = 30


@dataclass(frozen=True)
class ClassifierSpec:
    """An estimator factory that takes the training row count, plus training and scoring options."""

    estimator: Callable[[int], Estimator]
    needs_standard_scale: bool = False
    holds_back_validation: bool = False
    even_odds_are_default: bool = False
    ranks_features: bool = False


def logistic_regression(row_count: int) -> LogisticRegression:
    """Build an L2-regularized logistic regression without feature standardization.

    The objective is the summed log loss plus half the sum of squared coefficients. Spark minimizes
    the mean loss, so the penalty is divided by the row count.
    """
    return LogisticRegression(
        family="binomial",
        regParam=1 / row_count,
        standardization=False,
        maxIter=1000,
        tol=1e-7,
        **COLUMN_PARAMS,
    )


def _decision_tree(_: int) -> DecisionTreeClassifier:
    return DecisionTreeClassifier(
        impurity="gini",
        maxDepth=MAX_TREE_DEPTH,
        cacheNodeIds=True,
        seed=SEED,
        **COLUMN_PARAMS,
    )


def _random_forest(_: int) -> RandomForestClassifier:
    return RandomForestClassifier(
        numTrees=100,
        impurity="gini",
        maxDepth=MAX_TREE_DEPTH,
        featureSubsetStrategy="sqrt",
        bootstrap=True,
        # Cache each row's node id to avoid sending the growing forest with every task.
        cacheNodeIds=True,
        seed=SEED,
        **COLUMN_PARAMS,
    )


def _boosted_trees(_: int) -> GBTClassifier:
    estimator = GBTClassifier(
        maxIter=200,
        maxDepth=5,
        stepSize=0.1,
        subsamplingRate=0.8,
        featureSubsetStrategy="0.8",
        seed=SEED,
        featuresCol=COLUMN_PARAMS["featuresCol"],
        labelCol=COLUMN_PARAMS["labelCol"],
    )
    return estimator.setProbabilityCol(COLUMN_PARAMS["probabilityCol"])


def _neural_network(_: int) -> DenseNetwork:
    return DenseNetwork(
        hiddenUnits=[64, 32, 16],
        dropout=[0.3, 0.2, 0.0],
        stepSize=0.001,
        maxIter=30,
        batchSize=32,
        seed=SEED,
        **COLUMN_PARAMS,
    )


CLASSIFIERS = {
    "logistic_regression": ClassifierSpec(logistic_regression),
    "decision_tree": ClassifierSpec(_decision_tree),
    "random_forest": ClassifierSpec(_random_forest, ranks_features=True),
    "boosted_trees": ClassifierSpec(_boosted_trees, ranks_features=True),
    "neural_network": ClassifierSpec(
        _neural_network,
        needs_standard_scale=True,
        holds_back_validation=True,
        even_odds_are_default=True,
    ),
}


def build_estimator(spark: SparkSession, name: str, row_count: int) -> Estimator:
    """Build the estimator for classifier ``name``, applying overrides from the session config."""
    estimator = CLASSIFIERS[name].estimator(row_count)
    prefix = f"{SETTINGS_PREFIX}{name}."
    for key, value in spark.conf.getAll.items():
        if key.startswith(prefix):
            param = estimator.getParam(key.removeprefix(prefix))
            is_string = param.typeConverter is TypeConverters.toString
            estimator.set(param, value if is_string else json.loads(value))
    return estimator
