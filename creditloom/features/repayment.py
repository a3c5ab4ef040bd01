"""Installment repayment punctuality, used by the group, branch and prior-loan features."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import bround, col, lit

from creditloom.features.loans import select_disbursed_loans
from creditloom.features.timeline import EventHistory
from creditloom.functions.amounts import flag, clip_at_zero, safe_divide
from creditloom.functions.instants import elapsed_days, later_of
from creditloom.operators.frames import alias_columns
from creditloom.operators.joins import lookup_join
from creditloom.operators.measures import Measure, aggregate_exprs, total
from creditloom.operators.point_in_time import (
    build_cutoff_schedules,
    snap_to_next_cutoff,
)
from creditloom.storage.scratch import materialize

# Counts that are additive over any set of payments: all payments, on-time payments, payments with
# a due date, and whole days late for those with a due date.
PAYMENT_COUNT_COLUMNS = (
    "payments",
    "payments_on_time",
    "payments_with_due_date",
    "days_late",
)


def compute_installment_payment_counts(installments: DataFrame) -> DataFrame:
    """Compute :data:`PAYMENT_COUNT_COLUMNS` for each paid installment.

    An installment without a due date counts as late.
    """
    due_date = col("due_date")
    paid_at = col("paid_at")
    return installments.filter(paid_at.isNotNull()).select(
        "loan_id",
        "paid_at",
        *alias_columns(
            payments=lit(1),
            payments_on_time=flag(paid_at <= due_date),
            payments_with_due_date=flag(due_date.isNotNull()),
            days_late=clip_at_zero(elapsed_days(due_date, paid_at)),
        ),
    )


def with_payment_counts(loans: DataFrame, installments: DataFrame) -> DataFrame:
    """Add :data:`PAYMENT_COUNT_COLUMNS` to each loan; they are null for loans with no payments."""
    counts = (
        compute_installment_payment_counts(installments)
        .groupBy("loan_id")
        .agg(*alias_columns(**aggregate_exprs(payment_count_measures())))
    )
    return loans.join(counts, "loan_id", "left")


def on_time_rate() -> Column:
    """Return the unrounded on-time payment rate from :data:`PAYMENT_COUNT_COLUMNS`."""
    return safe_divide("payments_on_time", "payments")


def payment_count_measures() -> dict[str, Measure]:
    """Return the measures that sum :data:`PAYMENT_COUNT_COLUMNS`."""
    return {name: total(col(name)) for name in PAYMENT_COUNT_COLUMNS}


def punctuality() -> dict[str, Column]:
    """Return the mean delay and on-time rate features from :data:`PAYMENT_COUNT_COLUMNS`."""
    return {
        "avg_installment_delay_days": safe_divide(
            "days_late", "payments_with_due_date", 2
        ),
        "pct_ontime_installments": bround(on_time_rate(), 4),
    }


def history(loans: DataFrame, installments: DataFrame) -> EventHistory:
    """Build the event history for a borrower's payment punctuality as of each disbursal.

    A payment is included only when both it and its own loan's disbursal precede the cutoff.
    """
    disbursals = select_disbursed_loans(loans, "member_id")
    cutoff_schedules = build_cutoff_schedules(disbursals, "disbursed_at", "member_id")
    loans_with_cutoffs = materialize(
        lookup_join(disbursals, cutoff_schedules, "member_id", how="inner")
    )
    interval_counts = materialize(
        lookup_join(
            compute_installment_payment_counts(installments),
            loans_with_cutoffs,
            "loan_id",
            how="inner",
        )
        .withColumn("known_from", later_of(col("paid_at"), col("disbursed_at")))
        .groupBy("member_id", snap_to_next_cutoff("known_from").alias("moment"))
        .agg(*alias_columns(**aggregate_exprs(payment_count_measures())))
    )
    return EventHistory(
        interval_counts, col("moment"), payment_count_measures(), punctuality()
    )
