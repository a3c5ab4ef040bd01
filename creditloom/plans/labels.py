"""Jobs that build and summarise first-payment default (FPD) labels."""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from creditloom.features import loans, prior_loans
from creditloom.features.members import DEMOGRAPHIC_COLUMNS
from creditloom.labels import store, summaries
from creditloom.labels.first_payment import (
    label_installments,
    build_label_spine,
    join_loans,
)
from creditloom.labels.vintages import compute_vintage_curves
from creditloom.operators.joins import lookup_join
from creditloom.settings import DEFAULT_AS_OF, GRACE_DAYS
from creditloom.sources.loan_book import LoanBook
from creditloom.storage.output import JobOutput


def fpd_label(
    spark: SparkSession, source: str, *, as_of: datetime = DEFAULT_AS_OF
) -> DataFrame:
    """Label each first installment past its grace period as a default (1) or non-default (0)."""
    return label_installments(LoanBook(spark, source).installments, as_of)


def loan_spine(
    spark: SparkSession, source: str, *, as_of: datetime = DEFAULT_AS_OF
) -> DataFrame:
    """Left-join labels to loan details, keeping labels with no matching loan."""
    book = LoanBook(spark, source)
    return build_label_spine(label_installments(book.installments, as_of), book.loans)


def fpd_label_summary(
    spark: SparkSession, source: str, *, as_of: datetime = DEFAULT_AS_OF
) -> DataFrame:
    """Count the first installments eligible for labelling, and report the class balance."""
    return summaries.compute_class_balance(LoanBook(spark, source).installments, as_of)


def grace_period_sensitivity(
    spark: SparkSession,
    source: str,
    *,
    as_of: datetime = DEFAULT_AS_OF,
    grace_periods: Sequence[int] = (GRACE_DAYS, 30),
) -> DataFrame:
    """Compare default rates across grace periods."""
    return summaries.compute_default_rates_by_grace_period(
        LoanBook(spark, source).installments, as_of, grace_periods
    )


def fpd_rate_by_segment(
    spark: SparkSession, source: str, *, as_of: datetime = DEFAULT_AS_OF
) -> DataFrame:
    """Compute the default rate by demographics, branch type and first-time or repeat borrower."""
    book = LoanBook(spark, source)
    loans_with_prior_count = prior_loans.with_prior_loan_features(
        book.loans, book.loans, prior_loans.count()
    )
    labelled_loans = join_loans(
        label_installments(book.installments, as_of), loans_with_prior_count
    )
    enriched_loans = lookup_join(
        labelled_loans,
        book.members.select("member_id", *DEMOGRAPHIC_COLUMNS),
        "member_id",
    )
    return summaries.by_segment(
        enriched_loans.withColumn("borrower", prior_loans.borrower_segment()),
        [*DEMOGRAPHIC_COLUMNS, "branch_type", "borrower"],
    )


def fpd_vintage_curves(
    spark: SparkSession, source: str, *, as_of: datetime = DEFAULT_AS_OF
) -> DataFrame:
    """Compute vintage curves by disbursal quarter to show how well FPD predicts a bad loan."""
    book = LoanBook(spark, source)
    labels = label_installments(book.installments, as_of)
    return compute_vintage_curves(labels, book.loans, book.ageing, as_of)


def collateral_ratio_buckets(
    spark: SparkSession, source: str, *, as_of: datetime = DEFAULT_AS_OF
) -> DataFrame:
    """Count labelled loans with a collateral value above, equal to or below the loan amount."""
    book = LoanBook(spark, source)
    labels = label_installments(book.installments, as_of)
    return loans.count_by_collateral_bucket(join_loans(labels, book.loans))


def refresh_label_table(
    spark: SparkSession,
    source: str,
    *,
    as_of: datetime = DEFAULT_AS_OF,
    output: str | None = None,
) -> DataFrame:
    """Upsert this extract's labels into the ``labels`` table, and return the updated table."""
    table = store.get_label_table(spark, JobOutput(spark, output).path("labels"))
    store.upsert_labels(table, LoanBook(spark, source).installments, as_of)
    return table.read()
