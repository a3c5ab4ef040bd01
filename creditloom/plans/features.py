"""Jobs that each compute one feature group over the full extract."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from creditloom.features import (
    arrears,
    attendance,
    branches,
    groups,
    guarantors,
    kyc,
    loans,
    members,
    prior_loans,
    repayment,
    savings,
)
from creditloom.features.table import feature_table
from creditloom.operators.frames import alias_columns
from creditloom.operators.joins import lookup_join
from creditloom.settings import DEFAULT_AS_OF
from creditloom.sources.loan_book import LoanBook
from creditloom.storage.scratch import materialize


def loan_feature_table(
    spark: SparkSession, source: str, *, as_of: datetime = DEFAULT_AS_OF
) -> DataFrame:
    """Join the features of all eight domains for each labelled first installment."""
    return feature_table(LoanBook(spark, source), as_of)


def loan_product_features(spark: SparkSession, source: str) -> DataFrame:
    """Compare each loan with its product's maximum amount and rate, and with its collateral."""
    return LoanBook(spark, source).loans.select(
        "loan_id", *alias_columns(**loans.loan_size_features())
    )


def member_profile_features(
    spark: SparkSession, source: str, *, as_of: datetime = DEFAULT_AS_OF
) -> DataFrame:
    """Return each member's age and tenure in days, identity flag and demographics."""
    return members.build_member_profiles(LoanBook(spark, source).members, as_of)


def member_borrowing_features(
    spark: SparkSession, source: str, *, as_of: datetime = DEFAULT_AS_OF
) -> DataFrame:
    """Compute each member's time to first loan, borrowing frequency and interval between loans."""
    book = LoanBook(spark, source)
    return members.compute_borrowing_frequency(book.loans, book.members, as_of)


def member_ageing_features(spark: SparkSession, source: str) -> DataFrame:
    """Flag members who were ever non-performing, and compute each member's peak arrears."""
    return arrears.compute_peak_arrears_per_member(LoanBook(spark, source).ageing)


def prior_loan_count(spark: SparkSession, source: str) -> DataFrame:
    """For each loan, count the loans previously disbursed to the same borrower."""
    return prior_loans.per_loan(LoanBook(spark, source).loans, prior_loans.count())


def prior_repayment_history(spark: SparkSession, source: str) -> DataFrame:
    """For each loan, compute the mean delay and on-time rate of the borrower's prior loans."""
    book = LoanBook(spark, source)
    loans_with_payments = repayment.with_payment_counts(
        prior_loans.select_disbursal_columns(book.loans), book.installments
    )
    return prior_loans.per_loan(
        materialize(loans_with_payments), prior_loans.punctuality_features()
    )


def prior_delinquency_history(spark: SparkSession, source: str) -> DataFrame:
    """For each loan, compute the borrower's prior non-performing loan count and peak arrears."""
    book = LoanBook(spark, source)
    loans_with_arrears = prior_loans.with_arrears(
        prior_loans.select_disbursal_columns(book.loans), book.ageing
    )
    return prior_loans.per_loan(
        materialize(loans_with_arrears), prior_loans.delinquency_features()
    )


def prior_closure_history(spark: SparkSession, source: str) -> DataFrame:
    """For each loan, compute the count, duration and recency of the borrower's closed loans."""
    return prior_loans.per_loan(
        LoanBook(spark, source).loans, prior_loans.closure_features()
    )


def savings_account_features(
    spark: SparkSession, source: str, *, as_of: datetime = DEFAULT_AS_OF
) -> DataFrame:
    """Compute each saver's account count, total balance and savings tenure in months."""
    return savings.summarise_accounts(LoanBook(spark, source).savings_accounts, as_of)


def savings_to_loan_ratio(
    spark: SparkSession, source: str, *, as_of: datetime = DEFAULT_AS_OF
) -> DataFrame:
    """Compute the ratio of the borrower's savings to each loan's amount."""
    book = LoanBook(spark, source)
    loans_with_savings = lookup_join(
        book.loans,
        savings.summarise_accounts(book.savings_accounts, as_of),
        "member_id",
    )
    return loans_with_savings.select(
        "loan_id", *alias_columns(**savings.loan_coverage_features())
    )


def loan_limit_utilization(
    spark: SparkSession, source: str, *, as_of: datetime = DEFAULT_AS_OF
) -> DataFrame:
    """Compute each loan's utilisation of the limit set by its product and borrower's savings."""
    book = LoanBook(spark, source)
    loans_with_savings = lookup_join(
        book.loans,
        savings.summarise_accounts(book.savings_accounts, as_of),
        "member_id",
    )
    return loans_with_savings.select(
        "loan_id", *alias_columns(**savings.limit_utilisation_features())
    )


def penalty_features(
    spark: SparkSession, source: str, *, as_of: datetime = DEFAULT_AS_OF
) -> DataFrame:
    """Count penalties per member, and flag members with a penalty in the last 90 days."""
    return savings.penalties(LoanBook(spark, source).penalties, as_of)


def savings_flow_features(
    spark: SparkSession, source: str, *, as_of: datetime = DEFAULT_AS_OF
) -> DataFrame:
    """Compute each member's deposit and withdrawal totals, their ratio and recent mean credit."""
    book = LoanBook(spark, source)
    return savings.compute_transaction_features(
        book.transactions, book.savings_accounts, as_of
    ).select(
        "member_id",
        "total_deposits",
        "total_withdrawals",
        "deposit_to_withdrawal_ratio",
        "avg_monthly_deposit",
    )


def savings_activity_features(
    spark: SparkSession, source: str, *, as_of: datetime = DEFAULT_AS_OF
) -> DataFrame:
    """Compute savings consistency and recency for each member with a dated transaction."""
    book = LoanBook(spark, source)
    savings_features = savings.per_member(
        book.transactions, book.savings_accounts, as_of
    )
    return savings_features.filter(col("last_savings_txn_date").isNotNull()).select(
        "member_id",
        "active_months",
        "last_savings_txn_date",
        "deposit_consistency_months",
        "days_since_last_savings_txn",
        "inactive_savings_months",
    )


def deposit_growth_trend(
    spark: SparkSession, source: str, *, as_of: datetime = DEFAULT_AS_OF
) -> DataFrame:
    """Compare each depositor's mean deposit over the last 90 days with their earlier mean."""
    book = LoanBook(spark, source)
    avg_deposit_cols = ["avg_recent_deposit", "avg_older_deposit"]
    savings_features = savings.compute_transaction_features(
        book.transactions, book.savings_accounts, as_of
    )
    depositors = savings_features.dropna(how="all", subset=avg_deposit_cols)
    return depositors.select("member_id", *avg_deposit_cols, "deposit_growth_trend")


def approx_monthly_depositors(spark: SparkSession, source: str) -> DataFrame:
    """Compute the deposit count and approximate distinct depositor count per month."""
    book = LoanBook(spark, source)
    return savings.count_monthly_depositors(book.transactions, book.savings_accounts)


def kyc_member_features(spark: SparkSession, source: str) -> DataFrame:
    """Return each member's latest KYC status, review time, and attempt and rejection counts."""
    book = LoanBook(spark, source)
    return kyc.per_member(book.kyc_submissions, book.members)


def kyc_loan_timing(spark: SparkSession, source: str) -> DataFrame:
    """Compute whether the borrower's KYC review preceded each disbursal, and by how long."""
    book = LoanBook(spark, source)
    loans_with_kyc = lookup_join(
        book.loans, kyc.get_latest_checks(book.kyc_submissions), "member_id"
    )
    return loans_with_kyc.select(
        "loan_id", *alias_columns(**kyc.review_timing_features())
    )


def last5_meetings_attendance(spark: SparkSession, source: str) -> DataFrame:
    """Count how many of a group's five latest meetings each member attended."""
    book = LoanBook(spark, source)
    return attendance.compute_recent_attendance(book.attendance, book.meetings)


def max_consecutive_missed(spark: SparkSession, source: str) -> DataFrame:
    """Compute each member's longest streak of consecutive missed meetings."""
    book = LoanBook(spark, source)
    return attendance.compute_absence_streaks(book.attendance, book.meetings).drop(
        "current_missed"
    )


def attendance_trend_features(
    spark: SparkSession, source: str, *, as_of: datetime = DEFAULT_AS_OF
) -> DataFrame:
    """Compute each member's overall and last-180-day attendance rates, and their difference."""
    book = LoanBook(spark, source)
    return attendance.compute_attendance_trend(book.attendance, book.meetings, as_of)


def group_default_rate(spark: SparkSession, source: str) -> DataFrame:
    """Compute the share of each lending group's members who ever had a non-performing loan."""
    book = LoanBook(spark, source)
    return groups.compute_default_rates(book.members, book.ageing)


def group_repayment_rate(spark: SparkSession, source: str) -> DataFrame:
    """Average loan-level on-time repayment rates per member, then per lending group."""
    book = LoanBook(spark, source)
    loans_with_payments = repayment.with_payment_counts(book.loans, book.installments)
    return groups.compute_repayment_rates(loans_with_payments, book.members)


def group_stability_ratio(spark: SparkSession, source: str) -> DataFrame:
    """Compute the share of each lending group's members who are still active."""
    return groups.compute_retention_rates(LoanBook(spark, source).members)


def group_profile_features(
    spark: SparkSession, source: str, *, as_of: datetime = DEFAULT_AS_OF
) -> DataFrame:
    """Return each lending group's size and age, and whether it has met in the last 90 days."""
    book = LoanBook(spark, source)
    return groups.build_group_profiles(book.members, book.meetings, as_of)


def guarantor_latest_exposure(spark: SparkSession, source: str) -> DataFrame:
    """Return the latest non-null value of each exposure metric per guarantor."""
    return guarantors.get_latest_exposure(LoanBook(spark, source).exposure_snapshots)


def guarantor_features(spark: SparkSession, source: str) -> DataFrame:
    """Aggregate guarantor count, exposure, liabilities and risk flags per loan."""
    book = LoanBook(spark, source)
    return guarantors.compute_features_per_loan(
        book.guarantees, book.exposure_snapshots
    )


def circular_guarantee_audit(spark: SparkSession, source: str) -> DataFrame:
    """Detect members in guarantee cycles to validate the reported circular guarantee flag."""
    book = LoanBook(spark, source)
    return guarantors.find_guarantee_cycles(
        book.guarantees, book.loans, book.exposure_snapshots
    )


def branch_features(spark: SparkSession, source: str) -> DataFrame:
    """Summarise each branch's NPA, repayment and approval rates, loan size and products."""
    book = LoanBook(spark, source)
    loans_with_payments = repayment.with_payment_counts(book.loans, book.installments)
    return branches.compute_branch_performance(loans_with_payments, book.ageing)
