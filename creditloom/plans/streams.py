"""Streaming jobs that incrementally update an output table.

Each job processes the files added since its last run with the same ``output`` and returns the
output table. With a trigger interval in ``every``, such as '10 minutes', it runs until stopped.
"""

from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession

from creditloom.features.table import BookSummary
from creditloom.labels.first_payment import label_installments
from creditloom.models.experiment import Experiment
from creditloom.models.scorecard import Scorecard
from creditloom.settings import DEFAULT_AS_OF
from creditloom.sources.loan_book import LoanBook
from creditloom.storage.output import JobOutput
from creditloom.storage.scratch import materialize
from creditloom.streaming import branches, members, scoring
from creditloom.streaming.sink import read_table_or_empty, run


def stream_fpd_rate_by_branch(
    spark: SparkSession,
    source: str,
    *,
    as_of: datetime = DEFAULT_AS_OF,
    output: str | None = None,
    every: str | None = None,
) -> DataFrame:
    """Update the default rate per branch and due month as installments arrive.

    An installment is counted once its grace period has ended at ``as_of``, regardless of arrival
    time, so a later ``as_of`` includes more installments even without new files. When ``every`` is
    set, ``as_of`` advances with wall-clock time. Rows are treated as immutable; use
    ``refresh_label_table`` to capture payments recorded later for the same installment.
    """
    book = LoanBook(spark, source)
    job_output = JobOutput(spark, output)
    outcomes_table = job_output.table("first_payment_outcomes", "branch_id", "due_date")
    rates_table = job_output.table("branch_default_rates", "branch_id", "due_month")

    def publish_rates(elapsed: timedelta) -> None:
        outcome_counts = read_table_or_empty(outcomes_table, branches.OUTCOME_SCHEMA)
        rates_table.replace(branches.default_rates(outcome_counts, as_of + elapsed))

    installments = book.stream("loan_installments")
    run(
        branches.first_payment_outcomes_writer(
            installments, book.loans, outcomes_table
        ),
        every,
        publish_rates,
    )
    return rates_table.read()


def stream_branch_npa_rate(
    spark: SparkSession,
    source: str,
    *,
    output: str | None = None,
    every: str | None = None,
) -> DataFrame:
    """Update each branch's non-performing rate and loan count as ageing snapshots arrive."""
    ageing = LoanBook(spark, source).stream("loan_ageing_snapshot")
    job_output = JobOutput(spark, output)
    table = job_output.table("branch_npa_rates", "branch_id")
    seen_loans_table = job_output.table(
        "branch_npa_loans", clustered_by="loan_account_id"
    )
    run(branches.npa_rates_writer(ageing, table, seen_loans_table), every)
    return read_table_or_empty(table, branches.NPA_SCHEMA)


def stream_savings_features(
    spark: SparkSession,
    source: str,
    *,
    output: str | None = None,
    every: str | None = None,
) -> DataFrame:
    """Update each member's savings totals and consistency as transactions are posted."""
    book = LoanBook(spark, source)
    table = JobOutput(spark, output).table("member_savings", "member_id")
    transactions = book.stream("savings_transactions")
    run(
        members.savings_totals_writer(transactions, book.savings_accounts, table), every
    )
    return read_table_or_empty(table, members.SAVINGS_SCHEMA)


def stream_missed_meeting_runs(
    spark: SparkSession,
    source: str,
    *,
    output: str | None = None,
    every: str | None = None,
) -> DataFrame:
    """Update each member's current and longest streak of missed meetings."""
    book = LoanBook(spark, source)
    job_output = JobOutput(spark, output)
    table = job_output.table("missed_meeting_runs", "member_id")
    attendance = book.stream("attendance_records")
    attendance_table = job_output.table("attendance_register", clustered_by="member_id")
    run(
        members.missed_meeting_runs_writer(
            attendance, book.meetings, table, attendance_table
        ),
        every,
    )
    return read_table_or_empty(table, members.MISSED_RUN_SCHEMA)


def stream_latest_exposure(
    spark: SparkSession,
    source: str,
    *,
    output: str | None = None,
    every: str | None = None,
) -> DataFrame:
    """Update each guarantor's latest exposure, handling out-of-order snapshots."""
    snapshots = LoanBook(spark, source).stream("guarantor_exposure_snapshots")
    table = JobOutput(spark, output).table("guarantor_exposure", "guarantor_member_id")
    run(members.latest_exposure_writer(snapshots, table), every)
    return read_table_or_empty(table, members.EXPOSURE_SCHEMA)


def stream_loan_scoring(
    spark: SparkSession,
    source: str,
    *,
    as_of: datetime = DEFAULT_AS_OF,
    output: str | None = None,
    every: str | None = None,
    classifier: str = "boosted_trees",
) -> DataFrame:
    """Score incoming loans with the scorecard in ``scorecards``, fitting one if none exists."""
    book = LoanBook(spark, source)
    job_output = JobOutput(spark, output)
    summary = BookSummary.of(book, as_of)
    scorecard_path = job_output.path("scorecards")
    if not Scorecard.is_saved_in(spark, scorecard_path):
        features_df = summary.describe_labels(
            label_installments(book.installments, as_of), book.loans
        )
        Experiment.prepare(materialize(features_df)).fit(classifier).save(
            spark, scorecard_path
        )

    loan_stream = book.stream("loan_accounts").withColumnRenamed("id", "loan_id")
    table = job_output.table("loan_scores")
    run(
        scoring.loan_scores(
            loan_stream, summary, Scorecard.load(spark, scorecard_path), table
        ),
        every,
    )
    return read_table_or_empty(table, scoring.SCORE_SCHEMA)
