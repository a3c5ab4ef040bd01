"""Tests for classifier training, explainability, persistence and scoring."""

from datetime import datetime

import numpy as np
import pytest
from pyspark.sql import Observation
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, expr, lit, when

from creditloom.features.catalog import FEATURES_BY_DOMAIN
from creditloom.features.table import BookSummary
from creditloom.features.underwriting import build_underwriting_table
from creditloom.models import explanation
from creditloom.models.classifiers import CLASSIFIERS, SETTINGS_PREFIX, build_estimator
from creditloom.models.experiment import Experiment
from creditloom.models.scorecard import Scorecard
from creditloom.plans import labels, models
from creditloom.preparation.scaling import Scaling
from creditloom.preparation.splits import stratified_fold_index
from creditloom.settings import DEFAULT_AS_OF
from creditloom.sources.loan_book import LoanBook
from creditloom.storage.scratch import materialize
from creditloom.storage.tables import StoredTable
from tests.support import (
    collect_by_key,
    column_names,
    collect_sorted_rows,
    session_settings,
)

# Minimum ROC-AUC that each classifier must reach on the largest test loan book.
AUC_FLOORS = {
    "logistic_regression": 0.68,
    "decision_tree": 0.52,
    "random_forest": 0.66,
    "boosted_trees": 0.68,
    "neural_network": 0.62,
}


@pytest.fixture(scope="module")
def experiment(sample_features):
    return Experiment.prepare(sample_features)


@pytest.fixture
def shared_experiment(monkeypatch, experiment, small_models):
    monkeypatch.setattr(models, "_experiment", lambda *_: experiment)


def newton_fit(features, targets):
    """Fit L2-regularised logistic regression with Newton's method.

    Minimises the summed log loss plus half the sum of squared coefficients.
    Returns the coefficients followed by the unpenalised intercept.
    """
    features = np.column_stack([features, np.ones(len(features))])
    penalty = np.diag([1.0] * (features.shape[1] - 1) + [0.0])
    weights = np.zeros(features.shape[1])
    for _ in range(50):
        probs = 1 / (1 + np.exp(-features @ weights))
        hessian = features.T * (probs * (1 - probs)) @ features + penalty
        weights -= np.linalg.solve(
            hessian, features.T @ (probs - targets) + penalty @ weights
        )
    return weights


def as_arrays(matrix_df):
    rows = matrix_df.select("features", "fpd").collect()
    return np.array([row.features for row in rows], float), np.array(
        [row.fpd for row in rows]
    )


def test_coefficients_match_newton_solution(experiment):
    features, targets = as_arrays(experiment.recipe.apply(experiment.table))
    features = np.where(np.isnan(features), np.nanmean(features, axis=0), features)
    optimum = newton_fit(
        (features - features.mean(axis=0)) / features.std(axis=0), targets
    )

    actual = dict(
        collect_sorted_rows(explanation.get_standardised_coefficients(experiment.table))
    )
    expected = dict(
        zip([*column_names(experiment.recipe), "intercept"], optimum, strict=True)
    )
    assert actual == pytest.approx(expected, abs=1e-4)


def test_single_class_yields_no_coefficients_or_reason_codes(experiment):
    non_default_df = experiment.table.where("fpd = 0")
    assert explanation.get_standardised_coefficients(non_default_df).isEmpty()
    assert explanation.compute_reason_codes(
        non_default_df, non_default_df.withColumn("member_id", lit(1))
    ).isEmpty()


def test_reason_codes_match_top_contributions_of_newton_solution(
    spark, sample_book, experiment, monkeypatch
):
    book = LoanBook(spark, sample_book)
    recipe = experiment.recipe
    summary = BookSummary.of(book, DEFAULT_AS_OF)
    monkeypatch.setattr(BookSummary, "of", lambda *_: summary)
    features, targets = as_arrays(recipe.apply(experiment.table))
    features = np.where(np.isnan(features), np.nanmean(features, axis=0), features)
    *coefficients, _ = newton_fit(
        (features - features.mean(axis=0)) / features.std(axis=0), targets
    )
    loans = recipe.apply(summary.describe_loans(book.loans))
    loans = collect_by_key(loans.select("loan_id", "member_id", "features"))
    sources = np.array([source for *_, source in collect_sorted_rows(recipe.columns())])

    reason_codes = collect_sorted_rows(models.score_reason_codes(spark, sample_book))
    expected_ranks = [
        (loan_id, rank, member_id)
        for loan_id, (member_id, _) in loans.items()
        for rank in (1, 2, 3)
    ]
    assert [row[:3] for row in reason_codes] == expected_ranks
    for loan_id, rank, _, feature, contribution in reason_codes[::7]:
        scaled = (
            np.array(loans[loan_id][1], float) - features.mean(axis=0)
        ) / features.std(axis=0)
        terms = np.nan_to_num(scaled) * coefficients
        feature_contributions = {
            source: terms[sources == source].sum() for source in set(sources)
        }
        assert contribution == pytest.approx(feature_contributions[feature], abs=0.002)
        assert contribution == pytest.approx(
            sorted(feature_contributions.values())[-rank], abs=0.002
        )


def test_logistic_regression_matches_newton_solution_on_training_set(experiment):
    features, targets = as_arrays(
        experiment.recipe.apply(experiment.table.where("fold = 'train'"))
    )
    features = np.where(np.isnan(features), np.nanmean(features, axis=0), features)
    *coefficients, intercept = newton_fit(features, targets)
    model = experiment.fit("logistic_regression").classifier
    log_odds = features @ model.coefficients.toArray() + model.intercept
    np.testing.assert_allclose(log_odds, features @ coefficients + intercept, atol=0.01)


@pytest.mark.parametrize("name", ["boosted_trees", "neural_network"])
def test_scorecard_round_trip_preserves_scores(
    spark, experiment, small_models, tmp_path, name
):
    assert not Scorecard.is_saved_in(spark, str(tmp_path))
    fitted = experiment.fit(name)
    fitted.save(spark, str(tmp_path))
    reloaded = Scorecard.load(spark, str(tmp_path))
    assert (reloaded.recipe, reloaded.scaling) == (fitted.recipe, fitted.scaling)
    assert collect_sorted_rows(experiment.scores(reloaded)) == collect_sorted_rows(
        experiment.scores(fitted)
    )


def test_model_is_independent_of_test_rows_and_partitioning(experiment, small_models):
    is_test = col("fold") == "test"
    perturbed_df = experiment.table.repartition(3).withColumns(
        {
            "fpd": when(is_test, 1 - col("fpd")).otherwise(col("fpd")),
            "member_age": when(is_test, 0).otherwise(col("member_age")),
        }
    )
    perturbed = Experiment.prepare(perturbed_df, split=lambda df: df)
    assert perturbed.scaling.means == pytest.approx(experiment.scaling.means)
    expected_df, actual_df = (
        experiment.scores(exp.fit("random_forest")) for exp in (experiment, perturbed)
    )
    assert collect_sorted_rows(expected_df) == collect_sorted_rows(actual_df)


@pytest.mark.parametrize("name", CLASSIFIERS)
def test_fit_handles_loan_book_without_defaults(experiment, small_models, name):
    single_class = Experiment.of(experiment.table.where("fpd = 0"), experiment.recipe)
    assert (
        single_class.scores(single_class.fit(name)).agg(avg("probability")).first()[0]
        < 0.5
    )


def test_scoring_works_in_session_with_observed_metrics(
    spark, experiment, small_models
):
    spark.range(1).observe(Observation(), F.count("*")).collect()
    assert (
        experiment.scores(experiment.fit("random_forest")).count()
        == experiment.table.count()
    )


def test_prepare_raises_on_empty_input(sample_features):
    with pytest.raises(ValueError, match="nothing can be learned"):
        Experiment.prepare(sample_features.limit(0))


def test_top_features_are_ranked_per_model(
    spark, sample_book, experiment, shared_experiment
):
    ranked = collect_sorted_rows(models.feature_importance_top20(spark, sample_book))
    for name in ("boosted_trees", "random_forest"):
        _, ranks, columns, importances = zip(
            *(row for row in ranked if row[0] == name), strict=True
        )
        assert list(ranks) == list(range(1, 21))
        assert len(set(columns) & set(column_names(experiment.recipe))) == 20
        assert (
            list(importances) == sorted(importances, reverse=True)
            and 0 < sum(importances) <= 1
        )


def test_domain_importances_sum_to_one(
    spark, sample_book, experiment, shared_experiment
):
    domains = collect_by_key(models.domain_top_features(spark, sample_book))
    assert set(domains) == set(FEATURES_BY_DOMAIN)
    assert sum(count for count, *_ in domains.values()) == len(
        column_names(experiment.recipe)
    )
    assert sum(total for _, total, *_ in domains.values()) == pytest.approx(1)
    source_by_column = {
        name: source
        for _, name, source in collect_sorted_rows(experiment.recipe.columns())
    }
    for domain, (_, total, top_feature, top_importance) in domains.items():
        assert source_by_column[top_feature] in FEATURES_BY_DOMAIN[domain]
        assert top_importance <= total


def test_borrower_segments_cover_all_rows(
    spark, sample_book, experiment, shared_experiment
):
    segments = collect_by_key(models.auc_by_borrower_history(spark, sample_book))
    for segment, condition in {"first_time": "= 0", "repeat": "> 0"}.items():
        segment_pdf = (
            experiment.table.where(f"prior_loan_count {condition}")
            .toArrow()
            .to_pandas()
        )
        test_pdf = segment_pdf[segment_pdf.fold == "test"]
        *counts, auc, somers_d = segments[segment]
        assert counts == [
            len(segment_pdf),
            segment_pdf.fpd.sum(),
            len(test_pdf),
            test_pdf.fpd.sum(),
        ]
        assert somers_d == pytest.approx(2 * auc - 1)


def test_cutoffs_cover_the_test_fold(spark, sample_book, experiment, shared_experiment):
    bands_pdf = models.score_cutoff_table(spark, sample_book).toArrow().to_pandas()
    assert bands_pdf.row_count.sum() == experiment.table.where("fold = 'test'").count()
    middle_band = bands_pdf[bands_pdf.cutoff == 0.25].iloc[0]
    assert middle_band.defaults_avoided_share > middle_band.declined_share


def test_unlabelled_loans_are_scored_and_stored(
    spark, awkward_book, small_models, tmp_path
):
    scores_df = models.score_unlabelled_loans(spark, awkward_book, output=str(tmp_path))
    labelled_ids = {
        loan_id
        for _, loan_id, *_ in collect_sorted_rows(labels.fpd_label(spark, awkward_book))
    }
    loans = collect_sorted_rows(
        LoanBook(spark, awkward_book).loans.select("loan_id", "member_id")
    )
    rows = collect_sorted_rows(scores_df)
    assert [row[:2] for row in rows] == [
        loan for loan in loans if loan[0] not in labelled_ids
    ]
    assert all(0 <= probability <= 1 for _, _, probability, _ in rows)
    assert (
        collect_sorted_rows(
            StoredTable(spark, str(tmp_path / "unlabelled_scores")).read()
        )
        == rows
    )


def test_session_settings_override_hyperparameters(spark):
    prefix = f"{SETTINGS_PREFIX}boosted_trees."
    with session_settings(
        spark, {f"{prefix}maxDepth": 3, f"{prefix}featureSubsetStrategy": 0.5}
    ):
        estimator = build_estimator(spark, "boosted_trees", 1_000)
    assert (estimator.getMaxDepth(), estimator.getFeatureSubsetStrategy()) == (3, "0.5")
    assert estimator.getMaxIter() == 200


def test_max_fit_rows_caps_training_set_without_pruning_or_dropping_scores(experiment):
    capped = Experiment.of(experiment.table, experiment.recipe, max_fit_rows=200)
    train_df = experiment.table.where("fold = 'train'")
    default_rate = train_df.agg(avg("fpd")).first()[0]
    sampled_df = train_df.join(capped.examples, "installment_id", "semi")
    assert sampled_df.agg(F.count("*"), F.sum("fpd")).first() == (
        200,
        round(200 * default_rate),
    )

    tree = capped.fit("decision_tree")
    assert tree.classifier._java_obj.rootNode().impurityStats().count() == 200
    assert tree.score(sampled_df, "fpd").where("probability != fpd").isEmpty()
    assert capped.scores(tree).count() == experiment.table.count()


@pytest.mark.parametrize("name", ["decision_tree", "random_forest"])
def test_trees_are_unpruned_regardless_of_row_count(spark, name):
    estimator = build_estimator(spark, name, 10**10)
    assert (estimator.getMinInstancesPerNode(), estimator.getMaxDepth()) == (1, 30)


@pytest.mark.parametrize("name", sorted(set(CLASSIFIERS) - {"logistic_regression"}))
def test_model_is_independent_of_default_parallelism(
    spark, experiment, small_models, name
):
    conf = spark.sparkContext._jsc.sc().conf()
    scores = []
    try:
        for parallelism in (1, 16):
            conf.set("spark.default.parallelism", str(parallelism))
            assert spark.sparkContext.defaultParallelism == parallelism
            scores.append(collect_sorted_rows(experiment.scores(experiment.fit(name))))
    finally:
        conf.remove("spark.default.parallelism")
    assert scores[0] == scores[1]


def test_stratified_folds_split_each_class_evenly(experiment):
    fold_counts_df = experiment.table.groupBy(
        "fpd", stratified_fold_index(experiment.table, 3)
    ).count()
    for label in (0, 1):
        fold_sizes = [
            count
            for fpd, _, count in collect_sorted_rows(fold_counts_df)
            if fpd == label
        ]
        assert len(fold_sizes) == 3 and max(fold_sizes) - min(fold_sizes) <= 1


def test_backtest_does_not_leak_post_split_data(spark, sample_book):
    split_date = datetime(2024, 7, 1)
    underwriting_df = build_underwriting_table(
        LoanBook(spark, sample_book), DEFAULT_AS_OF, "fpd_deadline"
    )
    underwriting_df = materialize(
        underwriting_df.withColumn("gender", expr("string(loan_id % 3)"))
    )
    is_post_split = (
        f"greatest(fpd_deadline, disbursed_at) >= TIMESTAMP_NTZ '{split_date}'"
    )
    assert not underwriting_df.where(
        f"{is_post_split} AND disbursed_at < TIMESTAMP_NTZ '{split_date}'"
    ).isEmpty()
    perturbations = {
        "fpd": "1 - fpd",
        "gender": "'new'",
        "loan_cycle": "loan_id * 1000",
    }
    perturbed_df = underwriting_df.withColumns(
        {
            name: expr(f"IF({is_post_split}, {value}, {name})")
            for name, value in perturbations.items()
        }
    )
    baseline, perturbed = (
        Experiment.as_of_date(df, split_date).fit("logistic_regression", maxIter=5)
        for df in (underwriting_df, perturbed_df)
    )
    assert baseline.recipe == perturbed.recipe
    np.testing.assert_allclose(
        baseline.classifier.coefficients, perturbed.classifier.coefficients, 1e-6
    )


@pytest.mark.slow
def test_underwriting_backtest_exceeds_min_auc_each_quarter(spark, data_folder):
    quarters = collect_by_key(
        models.underwriting_backtest(spark, str(data_folder / "sf0.1"))
    )
    assert list(map(str, quarters)) == [
        "2024-07-01",
        "2024-10-01",
        "2025-01-01",
        "2025-04-01",
    ]
    assert all(auc > 0.58 for _, _, auc, _ in quarters.values())


def test_single_pass_scaling_matches_imputed_matrix_statistics(experiment):
    matrix_df = experiment.recipe.apply(experiment.table)
    features, _ = as_arrays(matrix_df)
    assert np.isnan(features).any()
    features = np.where(np.isnan(features), np.nanmean(features, axis=0), features)
    scaling = Scaling.fit_filled(matrix_df, experiment.recipe)
    assert scaling.means == pytest.approx(features.mean(axis=0).tolist(), rel=1e-9)
    assert scaling.deviations == pytest.approx(features.std(axis=0).tolist(), rel=1e-9)
    imputer = Scaling.fit(matrix_df, experiment.recipe.width)
    imputed_df = matrix_df.withColumn("features", imputer.filled(col("features")))
    assert scaling == Scaling(
        imputer.means, Scaling.fit(imputed_df, experiment.recipe.width).deviations
    )


def test_backtest_scores_only_evaluated_loans(spark, sample_book, scored_rows):
    quarters = models.underwriting_backtest(spark, sample_book).collect()
    assert quarters
    assert scored_rows == {
        "logistic_regression": sum(row.test_rows for row in quarters)
    }
