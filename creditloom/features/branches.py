"""Branch performance features."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, count_distinct, lit

from creditloom.features import repayment
from creditloom.features.loans import select_disbursed_loans
from creditloom.functions.amounts import (
    to_cents,
    flag,
    from_cents,
    deterministic_mean,
    or_zero,
    safe_divide,
)
from creditloom.functions.codes import is_non_performing
from creditloom.functions.instants import later_of
from creditloom.operators.frames import alias_columns, union_by_name
from creditloom.operators.measures import total
from creditloom.operators.point_in_time import sliced_aggregate_before_cutoff


def compute_branch_performance(loans: DataFrame, ageing: DataFrame) -> DataFrame:
    """Compute each branch's NPA, repayment and approval rates, mean loan size and product count.

    ``loans`` must include the columns added by ``repayment.with_payment_counts``.
    """
    has_branch = col("branch_id").isNotNull()
    npa_rates = (
        ageing.filter(has_branch)
        .groupBy("branch_id")
        .agg(avg(flag(is_non_performing())).alias("branch_npa_rate"))
    )
    loan_stats = (
        loans.filter(has_branch)
        .groupBy("branch_id")
        .agg(
            *alias_columns(
                branch_avg_sanctioned_amount=from_cents(
                    avg(to_cents(col("sanctioned_amount")))
                ),
                branch_avg_repayment_rate=deterministic_mean(repayment.on_time_rate()),
                branch_approval_rate=safe_divide(count("disbursed_at"), count("*")),
                branch_product_diversity=count_distinct("loan_product_id"),
            )
        )
    )
    return npa_rates.join(loan_stats, "branch_id", "full")


def compute_performance_at_disbursal(loans: DataFrame, ageing: DataFrame) -> DataFrame:
    """Compute branch performance features as of each loan's disbursal."""
    events = _build_branch_events(loans, ageing)
    measure_columns = [
        name for name in events.columns if name not in ("branch_id", "happened_at")
    ]
    branch_totals = sliced_aggregate_before_cutoff(
        select_disbursed_loans(loans, "branch_id"),
        "disbursed_at",
        events,
        col("happened_at"),
        "branch_id",
        {name: total(col(name)) for name in measure_columns},
    )
    return branch_totals.select(
        "loan_id",
        *alias_columns(
            branch_npa_rate=safe_divide("npa_rows", "ageing_rows"),
            branch_avg_sanctioned_amount=from_cents(
                safe_divide("sanctioned_cents", "sanctioned")
            ),
            branch_approval_rate=safe_divide(or_zero("payouts"), "applications"),
            branch_product_diversity=or_zero("new_products"),
        ),
    )


def _build_branch_events(loans: DataFrame, ageing: DataFrame) -> DataFrame:
    """Union snapshots, applications, disbursals and first product uses as increments per branch."""
    applied_at = col("created_at")
    amount = col("sanctioned_amount")
    one = lit(1)
    snapshots = ageing.select(
        "branch_id",
        *alias_columns(
            happened_at=col("snapshot_date"),
            ageing_rows=one,
            npa_rows=flag(is_non_performing()),
        ),
    )
    applications = loans.select(
        "branch_id",
        *alias_columns(
            happened_at=applied_at,
            applications=one,
            sanctioned=flag(amount.isNotNull()),
            sanctioned_cents=to_cents(amount),
        ),
    )
    disbursals = loans.select(
        "branch_id",
        *alias_columns(
            happened_at=later_of(applied_at, col("disbursed_at")), payouts=one
        ),
    )
    first_product_uses = (
        loans.filter(col("loan_product_id").isNotNull())
        .groupBy("branch_id", "loan_product_id")
        .agg(*alias_columns(happened_at=F.min(applied_at), new_products=one))
        .drop("loan_product_id")
    )
    return union_by_name([snapshots, applications, disbursals, first_product_uses])
