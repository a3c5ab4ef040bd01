"""Verify that each job with a reference SQL query returns the same result as that query."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from creditloom.cli import discover_jobs
from creditloom.operators import skew
from creditloom.plans import features, preparation
from creditloom.plans.statements import list_sql_jobs, load_statement
from creditloom.storage.scratch import materialize
from tests.support import assert_same_rows, collect_sorted_rows, run_sql

# Use a time zone with DST and a threshold low enough to trigger skew handling on a small dataset.
EDGE_CASE_SETTINGS = {
    "spark.sql.session.timeZone": "America/New_York",
    skew.HEAVY_ROWS_SETTING: 20,
}

# Row counts for reports that produce rows even when the input is empty.
FIXED_ROW_COUNTS = {
    "load_loan_book": 12,
    "orphan_key_report": 13,
    "fpd_label_summary": 1,
    "grace_period_sensitivity": 2,
    "collateral_ratio_buckets": 3,
    "feature_std_report": 62,
    "feature_auc_ranking": 62,
    "feature_correlations": 1891,
    "feature_pruning": 69,
    "impute_missing_features": 69,
    "final_std_summary": 1,
}


def run_all_jobs(spark, book_dir, settings=None):
    """Run all jobs with reference SQL and return completed (columns, rows) futures by job name.

    Jobs spend most of their time waiting on small datasets, so they run concurrently in a separate
    session. A dozen of them need the same feature table, so it is materialized once and shared.
    """
    session = spark.newSession()
    for key, value in (settings or {}).items():
        session.conf.set(key, value)
    features_df = materialize(features.loan_feature_table(session, book_dir))

    def run_job(name):
        result_df = discover_jobs()[name](session, book_dir)
        return result_df.columns, collect_sorted_rows(result_df)

    with pytest.MonkeyPatch.context() as patch, ThreadPoolExecutor(
        max_workers=6
    ) as pool:
        for module in (features, preparation):
            patch.setattr(module, "feature_table", lambda book, as_of: features_df)
        return {name: pool.submit(run_job, name) for name in list_sql_jobs()}


@pytest.fixture(scope="module")
def sample_results(spark, sample_book):
    return run_all_jobs(spark, sample_book)


@pytest.fixture(scope="module")
def awkward_results(spark, awkward_book):
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(skew, "SLICE_BITS", 3)
        return run_all_jobs(spark, awkward_book, EDGE_CASE_SETTINGS)


@pytest.fixture(scope="module")
def empty_results(spark, empty_book):
    return run_all_jobs(spark, empty_book)


def assert_job_matches_sql(results, book_dir, name):
    columns, rows = results[name].result()
    expected_columns, expected_rows = run_sql(book_dir, load_statement(name))
    assert columns == expected_columns
    assert_same_rows(rows, expected_rows)


@pytest.mark.parametrize("name", list_sql_jobs())
def test_job_matches_sql_on_sample_data(sample_results, sample_book, name):
    assert_job_matches_sql(sample_results, sample_book, name)


@pytest.mark.parametrize("name", list_sql_jobs())
def test_job_matches_sql_on_edge_case_data(awkward_results, awkward_book, name):
    assert_job_matches_sql(awkward_results, awkward_book, name)


@pytest.mark.parametrize("name", list_sql_jobs())
def test_job_returns_expected_row_count_on_empty_input(empty_results, name):
    _, rows = empty_results[name].result()
    assert len(rows) == FIXED_ROW_COUNTS.get(name, 0)


def test_approx_monthly_depositors_is_within_tolerance(spark, data_folder):
    book_dir = str(data_folder / "sf0.1")
    _, exact = run_sql(book_dir, load_statement("_exact_monthly_depositors"))
    approx = collect_sorted_rows(features.approx_monthly_depositors(spark, book_dir))
    for (*actual, estimate), (*expected, exact_count) in zip(
        approx, sorted(exact), strict=True
    ):
        assert actual == expected
        assert abs(estimate - exact_count) <= max(2, 0.05 * exact_count)
