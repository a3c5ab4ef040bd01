"""Guarantor features: exposure, burden and circular guarantees."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, count_if

from creditloom.features.loans import select_disbursed_loans
from creditloom.functions.amounts import sum_money
from creditloom.functions.codes import burden_level
from creditloom.functions.latest import timestamped_value
from creditloom.operators.components import strongly_connected_components
from creditloom.operators.frames import alias_columns
from creditloom.operators.joins import lookup_join
from creditloom.operators.measures import max_measure
from creditloom.operators.point_in_time import aggregate_before_cutoff
from creditloom.storage.scratch import materialize

GUARANTOR_KEY = "guarantor_member_id"

# Metrics reported in an exposure snapshot. Any of them may be null in a given snapshot.
EXPOSURE_COLUMNS = (
    "active_guarantee_count",
    "borrowers_overdue_count",
    "circular_guarantee_flag",
    "guarantor_burden_tier",
    "contingent_principal",
)


def get_latest_exposure(snapshots: DataFrame, *extra_aggs: Column) -> DataFrame:
    """Return ``extra_aggs`` followed by the latest non-null value of each metric, per guarantor.

    This is a single aggregation, so ``snapshots`` may also be a streaming DataFrame.
    """
    return (
        snapshots.filter(col(GUARANTOR_KEY).isNotNull())
        .groupBy(GUARANTOR_KEY)
        .agg(
            *extra_aggs,
            *(
                F.max(column)["value"].alias(name)
                for name, column in _timestamped_exposure_columns().items()
            )
        )
    )


def compute_features_per_loan(guarantees: DataFrame, snapshots: DataFrame) -> DataFrame:
    """Compute guarantor count, burden, liabilities and risk indicators for each guaranteed loan."""
    return _aggregate_per_loan(
        lookup_join(guarantees, get_latest_exposure(snapshots), GUARANTOR_KEY)
    )


def compute_features_at_disbursal(
    loans: DataFrame, guarantees: DataFrame, snapshots: DataFrame
) -> DataFrame:
    """Compute guarantor features for each disbursed loan from snapshots dated before disbursal."""
    disbursals = select_disbursed_loans(loans)
    loan_guarantees = lookup_join(
        guarantees.select("loan_id", GUARANTOR_KEY), disbursals, "loan_id", how="inner"
    )
    timestamped_exposure = aggregate_before_cutoff(
        materialize(loan_guarantees),
        "disbursed_at",
        snapshots,
        col("snapshot_date"),
        GUARANTOR_KEY,
        {
            name: max_measure(column)
            for name, column in _timestamped_exposure_columns().items()
        },
    )
    exposure = timestamped_exposure.withColumns(
        {name: col(name)["value"] for name in EXPOSURE_COLUMNS}
    )
    loan_features = disbursals.select("loan_id").join(
        _aggregate_per_loan(exposure), "loan_id", "left"
    )
    return loan_features.fillna(0, "guarantor_count")


def find_guarantee_cycles(
    guarantees: DataFrame, loans: DataFrame, snapshots: DataFrame
) -> DataFrame:
    """Find members in guarantee cycles of any length, with their reported circular guarantee flag."""
    guaranteed_loans = lookup_join(
        guarantees, loans.select("loan_id", "member_id"), "loan_id", how="inner"
    )
    components = strongly_connected_components(
        guaranteed_loans.select(
            *alias_columns(src=col(GUARANTOR_KEY), dst=col("member_id"))
        )
    )
    cycle_members = components.select(
        *alias_columns(
            member_id=col("vertex"), circle_id=col("component"), circle_size=col("size")
        )
    )
    reported_flags = get_latest_exposure(snapshots).select(
        *alias_columns(
            member_id=col(GUARANTOR_KEY), reported_flag=col("circular_guarantee_flag")
        )
    )
    return cycle_members.join(reported_flags, "member_id", "left")


def _timestamped_exposure_columns() -> dict[str, Column]:
    return {
        name: timestamped_value(col(name), col("snapshot_date"))
        for name in EXPOSURE_COLUMNS
    }


def _aggregate_per_loan(guarantees: DataFrame) -> DataFrame:
    """Aggregate guarantees, already joined with guarantor exposure, to one row per loan."""
    return (
        guarantees.filter(col("loan_id").isNotNull())
        .groupBy("loan_id")
        .agg(
            *alias_columns(
                guarantor_count=count("*"),
                avg_guarantor_burden_tier=avg(
                    burden_level(col("guarantor_burden_tier"))
                ),
                total_contingent_liability=sum_money(col("contingent_principal")),
                guarantors_with_overdue=count_if(col("borrowers_overdue_count") > 0),
                has_circular_guarantee=F.max(
                    col("circular_guarantee_flag").cast("int")
                ),
                avg_active_guarantees_per_guar=avg("active_guarantee_count"),
            )
        )
    )
