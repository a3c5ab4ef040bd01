"""Tests for labels and features against hand-computed values, plus query plan checks."""

from datetime import datetime, timedelta

import pytest
from pyspark.sql.functions import col

from creditloom.cli import discover_jobs
from creditloom.features import savings_history
from creditloom.features.catalog import FEATURES
from creditloom.features.table import BookSummary
from creditloom.labels.store import get_label_table, upsert_labels
from creditloom.plans import features, labels, underwriting
from creditloom.settings import DEFAULT_AS_OF
from creditloom.sources.loan_book import LoanBook
from tests.awkward_book import generate_edge_case_tables
from tests.support import (
    assert_same_rows,
    collect_by_key,
    get_executed_plan,
    collect_sorted_rows,
    write_book,
)

ONE_MICROSECOND = timedelta(microseconds=1)


def day(offset_days: int) -> datetime:
    return datetime(2024, 1, 1) + timedelta(offset_days)


def first_installment(
    installment_id: int, due_date: datetime | None, paid_at: datetime | None
) -> dict:
    return {
        "id": installment_id,
        "installment_number": 1,
        "due_date": due_date,
        "paid_at": paid_at,
    }


def test_fpd_label_respects_grace_period_boundary(spark, tmp_path):
    installments = [
        first_installment(1, day(0), day(5)),
        first_installment(2, day(0), day(5) + ONE_MICROSECOND),
        first_installment(3, day(0), None),
        first_installment(4, DEFAULT_AS_OF - timedelta(5) - ONE_MICROSECOND, None),
        first_installment(5, DEFAULT_AS_OF - timedelta(5), None),
        first_installment(6, None, day(0)),
        {**first_installment(7, day(0), None), "installment_number": 2},
    ]
    labels_df = labels.fpd_label(
        spark, write_book(tmp_path, loan_installments=installments)
    )
    assert collect_sorted_rows(labels_df.select("installment_id", "fpd")) == [
        (1, 0),
        (2, 1),
        (3, 1),
        (4, 1),
    ]


def test_upsert_writes_only_new_or_changed_labels(spark, tmp_path):
    unchanged_rows = [
        first_installment(1, day(0), day(1)),
        first_installment(2, day(0), None),
    ]
    later_due_row = first_installment(4, day(30), None)
    initial_book, updated_book = (
        LoanBook(
            spark,
            write_book(
                tmp_path / name,
                loan_installments=[*unchanged_rows, overdue_row, later_due_row],
            ),
        )
        for name, overdue_row in [
            ("earlier", first_installment(3, day(0), None)),
            ("later", first_installment(3, day(0), day(40))),
        ]
    )
    table = get_label_table(spark, str(tmp_path / "labels"))
    assert upsert_labels(table, initial_book.installments, day(20)) == 3
    assert upsert_labels(table, updated_book.installments, day(50)) == 2
    assert upsert_labels(table, updated_book.installments, day(50)) == 0
    assert table.version() == 1

    labels_df = labels.refresh_label_table(
        spark, updated_book.folder, as_of=day(90), output=str(tmp_path)
    )
    assert collect_by_key(
        labels_df.select("installment_id", "first_labelled_at", "last_changed_at")
    ) == {
        1: (day(20), day(20)),
        2: (day(20), day(20)),
        3: (day(20), day(50)),
        4: (day(50), day(50)),
    }


def test_prior_loan_count_excludes_loans_with_same_timestamp(spark, tmp_path):
    disbursals = [
        (7, day(0)),
        (7, day(9)),
        (7, day(9)),
        (7, day(9) + ONE_MICROSECOND),
        (7, None),
        (None, day(9)),
    ]
    loans = [
        {"id": loan_id, "member_id": member_id, "disbursed_at": disbursed_at}
        for loan_id, (member_id, disbursed_at) in enumerate(disbursals)
    ]
    counts_df = features.prior_loan_count(
        spark, write_book(tmp_path, loan_accounts=loans)
    )
    assert [count for _, count in collect_sorted_rows(counts_df)] == [0, 1, 1, 3, 0, 0]


def test_null_attendance_resets_consecutive_missed_count(spark, tmp_path):
    attendance_flags = [0, 0, 1, 0, None, 0, 0, 0]
    book_dir = write_book(
        tmp_path,
        meeting_records=[
            {"id": -n, "group_id": 1, "meeting_date": day(n)} for n in range(8)
        ],
        attendance_records=[
            {"member_id": 1, "meeting_id": -n, "present": present}
            for n, present in enumerate(attendance_flags)
        ],
    )
    assert collect_sorted_rows(features.max_consecutive_missed(spark, book_dir)) == [
        (1, 3)
    ]


def test_savings_lookback_windows_include_start_and_exclude_disbursal_time(
    spark, tmp_path
):
    credits = {
        day(20) - ONE_MICROSECOND: 1000.0,
        day(20): 10.0,
        day(110): 40.0,
        day(200): 9999.0,
    }
    book_dir = write_book(
        tmp_path,
        loan_accounts=[{"id": 1, "member_id": 1, "disbursed_at": day(200)}],
        savings_accounts=[{"id": 1, "member_id": 1}],
        savings_transactions=[
            {
                "savings_account_id": 1,
                "fin_st_dt": posted_at,
                "sav_cr": credit,
                "sav_dr": 100.0,
            }
            for posted_at, credit in credits.items()
        ],
    )
    features_df = underwriting.savings_features_at_disbursal(spark, book_dir)
    assert collect_sorted_rows(features_df) == [(1, 2, 90, 25.0, 40 - 505.0, 3.5)]


@pytest.mark.parametrize("windfall", [1e15, 1e300])
def test_large_credit_outside_lookback_window_causes_no_precision_loss(
    spark, tmp_path, windfall
):
    credits = {day(0): windfall, day(150): 10.0125, day(160): 10.0075}
    book_dir = write_book(
        tmp_path,
        loan_accounts=[{"id": 1, "member_id": 1, "disbursed_at": day(200)}],
        savings_accounts=[{"id": 1, "member_id": 1}],
        savings_transactions=[
            {"savings_account_id": 1, "fin_st_dt": posted_at, "sav_cr": credit}
            for posted_at, credit in credits.items()
        ],
    )
    features_df = underwriting.savings_features_at_disbursal(spark, book_dir)
    assert features_df.first().avg_monthly_deposit == 10.01


def make_records(columns: str, *rows: tuple) -> list[dict]:
    return [dict(zip(columns.split(), row, strict=True)) for row in rows]


def days_ago(days: int) -> datetime:
    return DEFAULT_AS_OF - timedelta(days)


@pytest.fixture(scope="module")
def village(tmp_path_factory):
    """Write a synthetic loan book small enough to verify by hand: two groups, three members, four loans."""
    return write_book(
        tmp_path_factory.mktemp("village"),
        members=make_records(
            "id group_id status created_at",
            (1, 7, "Active", days_ago(400)),
            (2, 7, "EXITED", days_ago(100)),
            (3, 8, "INACTIVE", days_ago(59)),
        ),
        meeting_records=make_records(
            "id group_id meeting_date",
            *(
                (1, 7, days_ago(181)),
                (2, 7, days_ago(180)),
                (3, 7, days_ago(90)),
                (4, 8, days_ago(91)),
                (5, 8, days_ago(0)),
            ),
        ),
        attendance_records=make_records(
            "member_id meeting_id present",
            (1, 1, 1),
            (1, 1, 1),
            (1, 2, 1),
            (1, 3, 0),
            (2, 3, None),
        ),
        loan_accounts=make_records(
            "id member_id branch_id loan_product_id disbursed_at sanctioned_amount max_loan_amount"
            " thrift_eligibility_multiplier",
            (1, 1, 5, 1, days_ago(300), 600.0, 1000.0, 3.0),
            (2, 1, 5, 2, days_ago(50), 100.0, 200.0, 3.0),
            (3, 2, 5, 2, days_ago(40), 200.0, 200.0, 3.0),
            (4, 3, 5, None, None, None, None, None),
        ),
        loan_installments=make_records(
            "id loan_id installment_number due_date paid_at",
            (1, 1, 2, days_ago(270), days_ago(270)),
            (2, 1, 3, days_ago(240), days_ago(239)),
            (3, 2, 1, days_ago(20), days_ago(21)),
            (4, 3, 1, days_ago(10), days_ago(1)),
        ),
        loan_ageing_snapshot=make_records(
            "loan_account_id member_id branch_id snapshot_date npa_classification",
            *[(1, 1, 5, days_ago(1), "standard")] * 3,
            (3, 2, 5, days_ago(1), None),
        ),
        savings_accounts=make_records(
            "id member_id balance", (1, 1, 150.0), (2, 1, -50.0)
        ),
        kyc_submissions=make_records(
            "id member_id status created_at reviewed_at",
            (1, 1, "rejected", days_ago(390), days_ago(380)),
            (2, 1, "APPROVED", days_ago(64), days_ago(60)),
            (3, 1, "PENDING", days_ago(5), None),
        ),
    )


EXPECTED_FEATURE_ROWS = {
    "attendance_trend_features": [
        (1, 4, 2, 0.75, 0.5, -0.25),
        (2, 0, 0, None, None, None),
    ],
    "group_profile_features": [(7, 2, 13, days_ago(90), 1), (8, 1, 1, days_ago(91), 0)],
    "loan_limit_utilization": [
        (1, 300, 200, 1),
        (2, 200, 50, 0),
        (3, 0, None, 1),
        (4, None, None, 0),
    ],
    "kyc_member_features": [(1, days_ago(60), "PENDING", 4, 3, 1, 340)],
    "kyc_loan_timing": [(1, -240, 0), (2, 10, 1), (3, None, 0), (4, None, 0)],
    "group_default_rate": [(7, 2, 1, 0.5), (8, 1, 0, 0.0)],
    "group_repayment_rate": [(7, 2, 0.375)],
    "group_stability_ratio": [(7, 2, 1, 0.5), (8, 1, 0, None)],
    "branch_features": [(5, 0.25, 300.0, 0.5, 0.75, 2)],
    "fpd_vintage_curves": [
        (datetime(2025, 4, 1), fpd, month, 1, fpd * month, fpd * month)
        for fpd in (0, 1)
        for month in (0, 1)
    ],
}


@pytest.mark.parametrize("name", EXPECTED_FEATURE_ROWS)
def test_features_match_hand_computed_values(spark, village, name):
    assert (
        collect_sorted_rows(discover_jobs()[name](spark, village))
        == EXPECTED_FEATURE_ROWS[name]
    )


def test_features_at_disbursal_do_not_leak_future_events(spark, awkward_book, tmp_path):
    cutoff = DEFAULT_AS_OF - timedelta(180)
    event_time_columns = {
        "savings_transactions": "fin_st_dt",
        "loan_ageing_snapshot": "snapshot_date",
        "guarantor_exposure_snapshots": "snapshot_date",
        "meeting_records": "meeting_date",
    }
    tables = generate_edge_case_tables()
    for name, column in event_time_columns.items():
        tables[name] = [
            row for row in tables[name] if row[column] and row[column] < cutoff
        ]
    for row in tables["loan_installments"]:
        if row["paid_at"] and row["paid_at"] >= cutoff:
            row["paid_at"] = None

    full_history_df, truncated_history_df = (
        underwriting.underwriting_feature_table(spark, book_dir)
        .filter(f"disbursed_at <= TIMESTAMP_NTZ '{cutoff}'")
        .drop("fpd")
        for book_dir in (awkward_book, write_book(tmp_path, **tables))
    )
    assert full_history_df.count() > 50
    assert_same_rows(
        collect_sorted_rows(full_history_df), collect_sorted_rows(truncated_history_df)
    )


def test_new_loans_get_same_features_as_equivalent_existing_loans(spark, awkward_book):
    book = LoanBook(spark, awkward_book)
    summary = BookSummary.of(book, DEFAULT_AS_OF)
    guaranteed_ids_df = book.guarantees.select("loan_id")
    existing_loans_df = book.loans.join(guaranteed_ids_df, "loan_id", "anti").filter(
        "loan_id BETWEEN 1 AND 60"
    )
    new_loans_df = existing_loans_df.withColumn("loan_id", col("loan_id") + 10_000)

    expected_df = summary.describe_loans(book.loans).join(
        existing_loans_df, "loan_id", "semi"
    )
    actual_df = summary.narrowed_to(new_loans_df).describe_loans(new_loans_df)
    assert actual_df.columns == ["loan_id", "member_id", *FEATURES]
    assert_same_rows(
        collect_sorted_rows(actual_df.withColumn("loan_id", col("loan_id") - 10_000)),
        collect_sorted_rows(expected_df),
    )


def test_fpd_label_uses_column_pruning_and_predicate_pushdown(spark, sample_book):
    plan = get_executed_plan(labels.fpd_label(spark, sample_book))
    assert "EqualTo(installment_number,1)" in plan
    assert "total_due" not in plan and "Exchange" not in plan


@pytest.mark.parametrize(
    "name",
    [
        "prior_closure_history",
        "max_consecutive_missed",
        "last5_meetings_attendance",
        "savings_activity_features",
        "branch_features_at_disbursal",
    ],
)
def test_time_ordered_features_avoid_cross_joins_and_python_udfs(
    spark, sample_book, name
):
    plan = get_executed_plan(discover_jobs()[name](spark, sample_book))
    for operator in (
        "CartesianProduct",
        "NestedLoopJoin",
        "SinglePartition",
        "Python",
        "collect_",
    ):
        assert operator not in plan


def test_high_volume_account_transactions_are_preaggregated_between_disbursals(
    spark, tmp_path
):
    disbursal_times = [
        day(1) + timedelta(minutes=30 * n) + n % 3 * ONE_MICROSECOND for n in range(40)
    ]
    disbursal_times += [day(1) + timedelta(hours=3, seconds=100 * n) for n in range(30)]
    deposit_times = [day(1) + timedelta(seconds=15 * n) for n in range(5_000)]
    book_dir = write_book(
        tmp_path,
        loan_accounts=[
            dict(id=n, member_id=1, disbursed_at=ts)
            for n, ts in enumerate(disbursal_times)
        ],
        savings_accounts=[dict(id=7, member_id=1)],
        savings_transactions=[
            dict(savings_account_id=7, fin_st_dt=day(0), sav_dr=1.0),
            *(
                dict(savings_account_id=7, fin_st_dt=ts, sav_cr=1.0)
                for ts in deposit_times
            ),
        ],
    )
    book = LoanBook(spark, book_dir)
    history = savings_history.history(
        book.loans, book.transactions, book.savings_accounts
    )
    assert history.events.count() < 200
    features_df = underwriting.savings_features_at_disbursal(spark, book_dir)
    deposit_counts = [
        sum(ts < disbursed_at for ts in deposit_times)
        for disbursed_at in disbursal_times
    ]
    actual_df = features_df.select(
        "loan_id", "deposit_consistency_months", "deposit_to_withdrawal_ratio"
    )
    assert collect_sorted_rows(actual_df) == [
        (n, min(count, 1), count) for n, count in enumerate(deposit_counts)
    ]
