"""The first-payment default label."""

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, when

from creditloom.functions.amounts import flag
from creditloom.functions.instants import day_interval, timestamp_literal
from creditloom.operators.joins import lookup_join
from creditloom.settings import GRACE_DAYS

# Loan columns included in each labelled row.
LOAN_DETAIL_COLUMNS = (
    "member_id",
    "branch_id",
    "loan_product_id",
    "loan_cycle",
    "loan_number",
    "sanctioned_amount",
    "interest_rate",
    "outstanding_principal",
    "disbursed_at",
    "loan_status",
    "purpose",
    "num_installments",
    "repayment_frequency",
    "processing_fee",
    "insurance_fee",
    "loan_created_at",
    "loan_updated_at",
    "emi_calculation_method",
    "outstanding_interest",
    "is_collateral_based",
    "collateral_value",
    "collateral_proof_urls",
    "repayment_start_date",
    "principal_per_installment",
    "interest_per_installment",
    "collection_frequency_cd",
)


def get_first_installments(installments: DataFrame) -> DataFrame:
    """Return installments numbered 1. A rescheduled loan may have two, and some loans have none."""
    return installments.filter(col("installment_number") == 1)


def payment_deadline(grace_days: int | Column) -> Column:
    """Return the latest time at which an installment can be paid without defaulting."""
    return col("due_date") + day_interval(grace_days)


def missed_deadline(grace_days: int | Column) -> Column:
    """Return 0 if the installment was paid by its deadline, and 1 otherwise."""
    return 1 - flag(col("paid_at") <= payment_deadline(grace_days))


def fpd_label(as_of: datetime, grace_days: int | Column) -> Column:
    """Return 1 if the deadline was missed, 0 if it was met, and null until it has passed."""
    return when(
        payment_deadline(grace_days) < timestamp_literal(as_of),
        missed_deadline(grace_days),
    )


def label_installments(
    installments: DataFrame, as_of: datetime, grace_days: int = GRACE_DAYS
) -> DataFrame:
    """Compute the ``fpd`` label for each first installment whose deadline is before ``as_of``.

    The label uses only dates, because installment statuses and amounts are often inconsistent.
    """
    matured_installments = get_first_installments(installments).filter(
        payment_deadline(grace_days) < timestamp_literal(as_of)
    )
    return matured_installments.select(
        col("id").alias("installment_id"),
        "loan_id",
        "due_date",
        "paid_at",
        payment_deadline(grace_days).alias("fpd_deadline"),
        fpd_label(as_of, grace_days).alias("fpd"),
    )


def join_loans(labels: DataFrame, loans: DataFrame) -> DataFrame:
    """Left join each label's IDs and ``fpd`` to ``loans``; loan columns are null if unmatched."""
    return lookup_join(
        labels.select("installment_id", "loan_id", "fpd"), loans, "loan_id"
    )


def build_label_spine(labels: DataFrame, loans: DataFrame) -> DataFrame:
    """Join each label to the :data:`LOAN_DETAIL_COLUMNS` of its loan."""
    columns_to_prefix = ("status", "created_at", "updated_at")
    loan_details = loans.withColumnsRenamed(
        {name: f"loan_{name}" for name in columns_to_prefix}
    )
    return join_loans(labels, loan_details.select("loan_id", *LOAN_DETAIL_COLUMNS))


def get_unlabelled_loans(loans: DataFrame, labels: DataFrame) -> DataFrame:
    """Return loans without a label: applications, recent loans and loans without a schedule."""
    return loans.join(labels.select("loan_id").distinct(), "loan_id", "anti")
