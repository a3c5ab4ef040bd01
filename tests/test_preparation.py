"""Tests for feature selection, encoding, imputation, train/test splitting and scaling."""

import json
import math
from collections import Counter

import numpy as np
import pytest
from pyspark.ml.functions import vector_to_array
from pyspark.sql.functions import array_compact, col, expr

from creditloom.models.scorecard import build_input_vector
from creditloom.plans import preparation
from creditloom.preparation import imputation, profile, splits
from creditloom.preparation.recipe import Recipe
from creditloom.preparation.scaling import Scaling
from creditloom.storage.tables import StoredTable
from tests.support import (
    collect_by_key,
    column_names,
    create_df,
    read_report,
    collect_sorted_rows,
)


@pytest.fixture
def small_table(spark):
    return create_df(
        spark,
        "installment_id long, loan_cycle int, member_age long, penalty_count long,"
        " savings_balance double, max_par30_amount double, gender string, occupation string,"
        " is_collateral_based boolean, fpd int",
        [
            (1, 1, 9, 0, -5.0, None, "b", None, True, 0),
            (2, 2, None, 0, 90_000.0, 0.0, "B", None, False, 1),
            (3, None, None, 0, None, 50_000.0, "", None, None, 0),
        ],
    )


@pytest.fixture
def shared_features(monkeypatch, sample_features):
    monkeypatch.setattr(
        preparation, "feature_table", lambda book, as_of: sample_features
    )


def create_labelled_df(spark, num_non_defaults, num_defaults):
    is_default = (col("id") < num_defaults).cast("int")
    df = spark.range(num_non_defaults + num_defaults)
    return df.select(col("id").alias("installment_id"), is_default.alias("fpd"))


def test_recipe_drops_log_transforms_encodes_and_imputes_features(small_table):
    recipe = Recipe.fit(small_table)
    assert recipe.dropped == ["member_age", "penalty_count", "occupation"]
    assert column_names(recipe) == [
        *("loan_cycle", "savings_balance_log", "max_par30_amount_log"),
        *("gender_B", "gender_b", "is_collateral_based_True"),
    ]
    assert collect_sorted_rows(
        recipe.apply(small_table).select("installment_id", "features")
    ) == [
        (1, [1, 0, 0, 0, 1, 1]),
        (2, [2, pytest.approx(math.log(90_001)), 0, 1, 0, 0]),
        (3, [None, None, pytest.approx(math.log(50_001)), 0, 0, 0]),
    ]


def test_unseen_category_is_encoded_as_zeros(spark):
    recipe = Recipe.fit(create_df(spark, "gender string", [["a"], ["b"], ["c"]]))
    encoded_df = recipe.apply(create_df(spark, "gender string", [["c"], ["new"]]))
    assert collect_by_key(encoded_df.drop("numbers")) == {
        "c": ([1], [0, 1]),
        "new": ([], [0, 0]),
    }


def test_high_cardinality_features_are_encoded_sparsely(spark):
    df = spark.range(120_000).selectExpr(
        "id", "string(id % 2) AS gender", "lpad(string(id), 6, '0') AS occupation"
    )
    recipe = Recipe.fit(df)
    assert recipe.encoded == {"gender": 1, "occupation": 119_999}
    expected = array_compact(expr("array(IF(id % 2 = 1, 0, NULL), int(nullif(id, 0)))"))
    assert recipe.apply(df).where(col("indicators") == expected).count() == 120_000


def test_correlations_use_pairwise_complete_rows(spark):
    df = create_df(
        spark,
        "loan_cycle int, member_age long, penalty_count long, savings_balance double",
        [
            (1, 5, 7, 1e12 + 3),
            (2, 5, None, 1e12 + 1),
            (3, None, None, 1e12 + 2),
            (None, 6, 8, None),
        ],
    )
    assert {
        row[:2]: row[2:] for row in collect_sorted_rows(profile.correlations(df))
    } == {
        ("loan_cycle", "member_age"): (2, None),
        ("loan_cycle", "penalty_count"): (1, None),
        ("loan_cycle", "savings_balance"): (3, pytest.approx(-0.5)),
        ("member_age", "penalty_count"): (2, pytest.approx(1)),
        ("member_age", "savings_balance"): (2, None),
        ("penalty_count", "savings_balance"): (1, None),
    }


def test_std_at_threshold_is_rated_very_high_but_not_log_transformed(spark):
    df = create_df(
        spark, "savings_balance double, fpd int", [(-1e4, 0), (0.0, 0), (1e4, 1)]
    )
    (ranked_row,) = collect_sorted_rows(profile.rank_features_by_std(df))
    assert ranked_row == ("savings_balance", 1e4, "Very High Std", 1, 1)
    assert profile.choose_numeric_actions(df) == {"savings_balance": "keep"}


def test_imputation_replaces_only_nulls(small_table):
    imputed_df = imputation.impute_nulls(
        small_table, imputation.feature_medians(small_table)
    )
    assert imputed_df.columns == small_table.columns
    assert collect_sorted_rows(imputed_df) == [
        (1, 1, 9, 0, -5, 25_000, "b", "Unknown", "True", 0),
        (2, 2, 9, 0, 90_000, 0, "B", "Unknown", "False", 1),
        (3, 1.5, 9, 0, 44_997.5, 50_000, "", "Unknown", "Unknown", 0),
    ]


def test_scaling_handles_constant_and_all_null_columns(spark):
    train_df = create_df(
        spark, "features array<double>", [[[1.0, 0.1, None]], [[5.0, 0.1, None]]]
    )
    scaling = Scaling.fit(train_df, 3)
    features = col("features")
    test_df = create_df(
        spark, "id int, features array<double>", [(1, [7.0, 1.1, 4.0]), (2, [None] * 3)]
    )
    transforms = (scaling.z_scores, scaling.filled, scaling.filled_z_scores)
    transformed_df = test_df.select(
        "id", *(transform(features) for transform in transforms)
    )
    assert collect_by_key(transformed_df) == {
        1: ([2, 1, None], [7, 1.1, 4], [2, 1, 0]),
        2: ([None, None, None], [3, 0.1, 0], [0, 0, 0]),
    }


@pytest.mark.parametrize(
    ("sizes", "test_rows"),
    [((10, 5), {0: 2, 1: 1}), ((13, 2), {0: 3}), ((0, 7), {1: 1}), ((0, 0), {})],
)
def test_split_holds_out_20_percent_of_each_class(spark, sizes, test_rows):
    split_rows = collect_sorted_rows(
        splits.with_fold(create_labelled_df(spark, *sizes))
    )
    assert len(split_rows) == sum(sizes)
    assert Counter(fpd for _, fpd, fold in split_rows if fold != "train") == test_rows


@pytest.mark.parametrize("sizes", [(50, 7), (3, 40), (9, 0)])
def test_balanced_sample_downsamples_to_minority_class_size(spark, sizes):
    sample_rows = collect_sorted_rows(
        splits.with_balanced_sample(create_labelled_df(spark, *sizes))
    )
    assert all(is_sampled is not None for _, _, is_sampled in sample_rows)
    sampled_counts = Counter(fpd for _, fpd, is_sampled in sample_rows if is_sampled)
    assert sampled_counts[0] == sampled_counts[1] == min(sizes)


def test_split_and_sample_jobs_preserve_all_labelled_rows(spark, awkward_book):
    split_rows = collect_sorted_rows(preparation.stratified_split(spark, awkward_book))
    sample_rows = collect_sorted_rows(preparation.balanced_sample(spark, awkward_book))
    assert [row[:2] for row in split_rows] == [row[:2] for row in sample_rows]
    class_counts = Counter(fpd for _, fpd, _ in split_rows)
    test_counts = Counter(fpd for _, fpd, fold in split_rows if fold == "test")
    assert test_counts == {fpd: round(count / 5) for fpd, count in class_counts.items()}
    assert sum(is_sampled for _, _, is_sampled in sample_rows) == 2 * min(
        class_counts.values()
    )


def test_standardisation_is_fitted_on_training_rows_only(
    spark, sample_book, shared_features
):
    scaled_pdf = (
        preparation.standardize_features(spark, sample_book).toArrow().to_pandas()
    )
    fold_by_id = {
        row_id: fold
        for row_id, _, fold in collect_sorted_rows(
            preparation.stratified_split(spark, sample_book)
        )
    }
    assert (scaled_pdf.installment_id.map(fold_by_id) == scaled_pdf.fold).all()

    train_values = scaled_pdf[scaled_pdf.fold == "train"].groupby("feature").value
    stds = train_values.std(ddof=0).replace(0, 1)
    expected = (
        scaled_pdf.value - scaled_pdf.feature.map(train_values.mean())
    ) / scaled_pdf.feature.map(stds)
    np.testing.assert_allclose(scaled_pdf.z, expected, atol=1e-9)


def test_approximate_medians_are_within_rank_tolerance(
    spark, sample_book, sample_features, shared_features
):
    features_pdf = sample_features.toArrow().to_pandas()
    estimates = collect_sorted_rows(
        preparation.approx_feature_medians(spark, sample_book)
    )
    assert len(estimates) == 62
    for feature, count, median in estimates:
        values = features_pdf[feature].dropna()
        assert count == len(values)
        assert (
            max((values < median).sum(), (values > median).sum()) <= 0.501 * count + 1
        )


def test_model_matrix_is_stored_with_its_recipe(
    spark, sample_book, sample_features, shared_features, tmp_path
):
    preparation.model_matrix(spark, sample_book, output=str(tmp_path))
    stored_df = StoredTable(spark, str(tmp_path / "model_matrix")).read()
    saved_recipe = json.loads(next(tmp_path.glob("reports/*/recipe.json")).read_text())
    assert stored_df.count() == sample_features.count()
    expected_names = saved_recipe["kept"] + [
        f"{feature}_log" for feature in saved_recipe["logged"]
    ]
    assert stored_df.schema["numbers"].metadata["names"] == expected_names
    level_counts = Counter(row["feature"] for row in read_report(tmp_path, "levels"))
    assert {
        feature: count - 1 for feature, count in level_counts.items()
    } == saved_recipe["encoded"]
    assert (
        "caste_category" in saved_recipe["dropped"]
        and "interest_burden" in saved_recipe["logged"]
    )
    features_with_nulls = {
        row["feature"] for row in read_report(tmp_path, "remaining_nulls")
    }
    assert (
        "member_age" in features_with_nulls
        and "max_overdue_0_30" not in features_with_nulls
    )


@pytest.mark.parametrize("condition", ["true", "installment_id = 2", "false"])
def test_sparse_scaling_matches_dense_scaling(small_table, condition):
    recipe = Recipe.fit(small_table)
    assert recipe.width > len(recipe.number_columns) > 0
    matrix_df = recipe.apply(small_table.where(condition))
    sparse = Scaling.fit_sparse(matrix_df, recipe)
    dense = Scaling.fit(matrix_df, recipe.width)
    assert sparse.means == pytest.approx(dense.means)
    assert sparse.deviations == pytest.approx(dense.deviations)


def test_indicators_are_densified_without_per_level_lookup(spark):
    recipe = Recipe(["loan_cycle"], [], [], {"gender": 2, "occupation": 3}, levels=None)
    active_indices = [[], [0], [4], [1, 2], [0, 4]]
    sparse_df = create_df(
        spark,
        "numbers array<double>, indicators array<int>",
        [([7.0], indices) for indices in active_indices],
    )
    dense_df = sparse_df.select("indicators", recipe.written_out().alias("features"))
    assert collect_sorted_rows(dense_df) == [
        (indices, [7, *(i in indices for i in range(5))])
        for indices in sorted(active_indices)
    ]
    assert "lambda" not in dense_df._jdf.queryExecution().analyzed().toString()


@pytest.mark.parametrize(
    "left_out",
    [
        [],
        ["gender", "is_collateral_based"],
        ["loan_cycle", "savings_balance", "max_par30_amount"],
    ],
)
def test_numeric_only_imputation_matches_full_vector_imputation(small_table, left_out):
    df = small_table.drop(*left_out)
    recipe = Recipe.fit(df)
    matrix_df = recipe.apply(df)
    for train_filter in ("true", "installment_id = 3"):
        scaling = Scaling.fit_sparse(matrix_df.where(train_filter), recipe)
        actual_col = vector_to_array(build_input_vector(scaling, standardised=False))
        pairs = matrix_df.select(actual_col, scaling.filled(col("features"))).collect()
        assert len(pairs) == 3 and all(vector == expected for vector, expected in pairs)


def test_input_vector_skips_imputation_of_indicators(small_table):
    recipe = Recipe.fit(small_table)
    matrix_df = recipe.apply(small_table)
    vectors_df = matrix_df.select(
        build_input_vector(Scaling.fit_sparse(matrix_df, recipe), standardised=False)
    )
    plan = vectors_df._jdf.queryExecution().analyzed().toString()
    assert "zip_with(numbers" in plan and "zip_with(features" not in plan


def test_feature_stds_are_computed_without_grouping_by_feature_name(small_table):
    stds_df = profile.compute_feature_stds(small_table)
    assert collect_by_key(stds_df.select("feature", "std", "row_count")) == {
        "loan_cycle": (pytest.approx(math.sqrt(0.5)), 3),
        "member_age": (None, 3),
        "penalty_count": (0, 3),
        "savings_balance": (pytest.approx(90_005 * math.sqrt(0.5)), 3),
        "max_par30_amount": (pytest.approx(50_000 * math.sqrt(0.5)), 3),
    }
    assert (
        "keys=[feature" not in stds_df._jdf.queryExecution().executedPlan().toString()
    )
