"""Point-in-time modelling table, limited to data known at disbursal to avoid look-ahead bias."""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from creditloom.features import (
    arrears,
    attendance_history,
    branches,
    groups,
    guarantors,
    prior_loans,
    repayment,
    savings_history,
)
from creditloom.features.loans import select_disbursed_loans, loan_size_features
from creditloom.features.timeline import EventHistory, compute_point_in_time_features
from creditloom.labels.first_payment import label_installments
from creditloom.operators.concurrent import materialize_all, run_concurrently
from creditloom.operators.frames import join_all
from creditloom.operators.joins import lookup_join
from creditloom.sources.loan_book import LoanBook

# Loan terms that are fixed by the time of disbursal.
LOAN_TERM_COLUMNS = (
    "loan_cycle",
    "sanctioned_amount",
    "num_installments",
    "loan_to_max_ratio",
    "collateral_coverage_ratio",
)


def build_underwriting_table(
    book: LoanBook, as_of: datetime, *label_columns: str
) -> DataFrame:
    """Build one row per label whose loan was disbursed, with features as of disbursal.

    Any additional ``label_columns`` are appended after ``fpd``.
    """
    loans, members = book.loans, book.members
    borrower_features, recent_attendance, *context_features = materialize_all(
        book.spark,
        lambda: compute_point_in_time_features(loans, *_build_borrower_histories(book)),
        lambda: attendance_history.compute_recent_attendance_at_disbursal(
            loans, members, book.attendance, book.meetings
        ),
        lambda: groups.compute_default_rates_at_disbursal(loans, members, book.ageing),
        lambda: branches.compute_performance_at_disbursal(loans, book.ageing),
        lambda: guarantors.compute_features_at_disbursal(
            loans, book.guarantees, book.exposure_snapshots
        ),
    )
    loan_terms = select_disbursed_loans(
        loans.withColumns(loan_size_features()), *LOAN_TERM_COLUMNS
    )
    base_features = join_all(
        loan_terms, [borrower_features, recent_attendance], "loan_id"
    )
    base_features = base_features.select(
        *base_features.drop("max_consecutive_missed").columns, "max_consecutive_missed"
    )
    features = join_all(base_features, context_features, "loan_id").drop(
        "member_count", "defaulted_members"
    )
    labels = label_installments(book.installments, as_of)
    labelled = lookup_join(labels, features, "loan_id", how="inner")
    return labelled.select("installment_id", *features.columns, "fpd", *label_columns)


def _build_borrower_histories(book: LoanBook) -> list[EventHistory]:
    return run_concurrently(
        book.spark,
        lambda: EventHistory(book.loans, col("disbursed_at"), *prior_loans.count()),
        lambda: savings_history.history(
            book.loans, book.transactions, book.savings_accounts
        ),
        lambda: arrears.build_history(book.ageing),
        lambda: repayment.history(book.loans, book.installments),
        lambda: attendance_history.history(book.attendance, book.meetings),
    )
