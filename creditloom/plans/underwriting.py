"""Jobs that compute point-in-time features as of each loan's disbursal.

The standard features include a loan's own arrears, and this target leakage inflates model scores.
These jobs use only data available at underwriting: rows dated at or after a disbursal never affect
that loan's features.
"""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from creditloom.evaluation.drift import compute_psi_by_quarter
from creditloom.features import (
    arrears,
    attendance_history,
    branches,
    groups,
    guarantors,
    repayment,
    savings_history,
)
from creditloom.features.timeline import compute_point_in_time_features
from creditloom.features.underwriting import build_underwriting_table
from creditloom.operators.concurrent import run_concurrently
from creditloom.settings import DEFAULT_AS_OF
from creditloom.sources.loan_book import LoanBook
from creditloom.storage.output import JobOutput
from creditloom.storage.scratch import scratch_scope

# The drift baseline covers loans disbursed before this timestamp, one year before the extract.
DEFAULT_BASELINE_END = datetime(2024, 7, 1)


def underwriting_feature_table(
    spark: SparkSession,
    source: str,
    *,
    as_of: datetime = DEFAULT_AS_OF,
    output: str | None = None,
) -> DataFrame:
    """Overwrite ``underwriting_features`` with the label and all features as of disbursal."""
    output_table = JobOutput(spark, output).table("underwriting_features")
    with scratch_scope():
        return output_table.replace(
            build_underwriting_table(LoanBook(spark, source), as_of)
        )


def feature_drift_report(
    spark: SparkSession,
    source: str,
    *,
    as_of: datetime = DEFAULT_AS_OF,
    baseline_end: datetime = DEFAULT_BASELINE_END,
) -> DataFrame:
    """Compute the quarterly drift (PSI) of each point-in-time feature to show when to retrain."""
    features_df = build_underwriting_table(LoanBook(spark, source), as_of)
    features = features_df.drop(
        "installment_id", "loan_id", "disbursed_at", "fpd"
    ).columns
    return compute_psi_by_quarter(features_df, features, baseline_end)


def savings_features_at_disbursal(spark: SparkSession, source: str) -> DataFrame:
    """Compute the borrower's savings features before each disbursal."""
    book = LoanBook(spark, source)
    history = savings_history.history(
        book.loans, book.transactions, book.savings_accounts
    )
    return compute_point_in_time_features(book.loans, history)


def ageing_features_at_disbursal(spark: SparkSession, source: str) -> DataFrame:
    """Compute the borrower's arrears before each disbursal, excluding the loan's own default."""
    book = LoanBook(spark, source)
    return compute_point_in_time_features(
        book.loans, arrears.build_history(book.ageing)
    )


def repayment_history_at_disbursal(spark: SparkSession, source: str) -> DataFrame:
    """Compute the borrower's payment delay and on-time payment rate before each disbursal."""
    book = LoanBook(spark, source)
    return compute_point_in_time_features(
        book.loans, repayment.history(book.loans, book.installments)
    )


def attendance_features_at_disbursal(spark: SparkSession, source: str) -> DataFrame:
    """Compute the borrower's recent attendance and longest absence before each disbursal."""
    book = LoanBook(spark, source)
    loans_df = book.loans
    attendance_df = book.attendance
    meetings_df = book.meetings
    recent_attendance_df, longest_absence_df = run_concurrently(
        spark,
        lambda: attendance_history.compute_recent_attendance_at_disbursal(
            loans_df, book.members, attendance_df, meetings_df
        ),
        lambda: compute_point_in_time_features(
            loans_df, attendance_history.history(attendance_df, meetings_df)
        ),
    )
    return recent_attendance_df.join(longest_absence_df, "loan_id")


def group_default_rate_at_disbursal(spark: SparkSession, source: str) -> DataFrame:
    """Compute the fraction of the borrower's group that had defaulted before each disbursal."""
    book = LoanBook(spark, source)
    return groups.compute_default_rates_at_disbursal(
        book.loans, book.members, book.ageing
    )


def branch_features_at_disbursal(spark: SparkSession, source: str) -> DataFrame:
    """Compute the branch's historical performance before each disbursal."""
    book = LoanBook(spark, source)
    return branches.compute_performance_at_disbursal(book.loans, book.ageing)


def guarantor_features_at_disbursal(spark: SparkSession, source: str) -> DataFrame:
    """Aggregate guarantor exposure from the latest snapshots before each disbursal."""
    book = LoanBook(spark, source)
    return guarantors.compute_features_at_disbursal(
        book.loans, book.guarantees, book.exposure_snapshots
    )
