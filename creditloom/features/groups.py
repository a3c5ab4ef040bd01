"""Lending group features: defaults, repayment, retention and activity."""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, lit, when

from creditloom.features import repayment
from creditloom.features.loans import select_disbursed_loans
from creditloom.functions.amounts import flag, deterministic_mean, or_zero, safe_divide
from creditloom.functions.codes import has_status, is_non_performing
from creditloom.functions.instants import (
    day_interval,
    elapsed_months,
    timestamp_literal,
    later_of,
)
from creditloom.operators.concurrent import materialize_all
from creditloom.operators.frames import join_all, alias_columns
from creditloom.operators.joins import lookup_join
from creditloom.operators.measures import count_measure
from creditloom.operators.point_in_time import aggregate_before_cutoff

# A group that has not met for this many days is dormant.
DORMANT_AFTER_DAYS = 90


def get_disbursals_with_group(loans: DataFrame, members: DataFrame) -> DataFrame:
    """Return disbursed loans with the borrower's ``member_id`` and ``group_id``."""
    memberships = members.select("member_id", "group_id")
    return lookup_join(
        select_disbursed_loans(loans, "member_id"), memberships, "member_id"
    )


def compute_default_rates(members: DataFrame, ageing: DataFrame) -> DataFrame:
    """Compute the share of each group's members who ever had a non-performing loan."""
    counts = (
        _with_first_default(members, ageing)
        .groupBy("group_id")
        .agg(
            *alias_columns(
                member_count=count("*"), defaulted_members=count("defaulted")
            )
        )
    )
    return counts.withColumn(
        "group_default_rate", safe_divide("defaulted_members", "member_count")
    )


def compute_default_rates_at_disbursal(
    loans: DataFrame, members: DataFrame, ageing: DataFrame
) -> DataFrame:
    """Compute the group default rate as of each disbursal, among members who had joined by then."""
    joined_at = col("created_at")
    event_times = alias_columns(
        joined=joined_at, defaulted=later_of(joined_at, col("defaulted_at"))
    )
    disbursals, member_events = materialize_all(
        loans.sparkSession,
        lambda: get_disbursals_with_group(loans, members),
        lambda: _with_first_default(members, ageing).select("group_id", *event_times),
    )
    counts = aggregate_before_cutoff(
        disbursals,
        "disbursed_at",
        member_events.unpivot(
            "group_id", ["joined", "defaulted"], "event", "happened_at"
        ),
        col("happened_at"),
        "group_id",
        {
            event: count_measure(col("event") == event)
            for event in ("joined", "defaulted")
        },
    )
    return counts.select(
        "loan_id",
        *alias_columns(
            member_count=or_zero("joined"),
            defaulted_members=or_zero("defaulted"),
            group_default_rate=safe_divide("defaulted", "joined"),
        ),
    )


def compute_repayment_rates(loans: DataFrame, members: DataFrame) -> DataFrame:
    """Compute each group's on-time rate from the output of ``repayment.with_payment_counts``.

    Loan rates are averaged per member and then per group, so members are weighted equally
    regardless of how much they borrow.
    """
    member_rates = (
        loans.filter(col("payments").isNotNull())
        .groupBy("member_id")
        .agg(deterministic_mean(repayment.on_time_rate()).alias("rate"))
    )
    return (
        member_rates.join(_filter_group_members(members), "member_id")
        .groupBy("group_id")
        .agg(
            *alias_columns(
                rated_members=count("*"),
                group_avg_repayment_rate=deterministic_mean(col("rate")),
            )
        )
    )


def compute_retention_rates(members: DataFrame) -> DataFrame:
    """Compute the share of each group's members who are still active, or null if none are."""
    total_count = count("*")
    active_count = count_if(has_status("active"))
    return (
        _filter_group_members(members)
        .groupBy("group_id")
        .agg(
            *alias_columns(
                total_members_ever=total_count,
                active_members_now=active_count,
                group_stability_ratio=when(
                    active_count > 0, safe_divide(active_count, total_count)
                ),
            )
        )
    )


def per_member(members: DataFrame, loans: DataFrame, ageing: DataFrame) -> DataFrame:
    """Return the group's default rate, repayment rate and stability for each member of a group."""
    rates = [
        compute_default_rates(members, ageing),
        compute_repayment_rates(loans, members),
    ]
    group_features = join_all(compute_retention_rates(members), rates, "group_id")
    return lookup_join(members, group_features, "group_id", how="inner").select(
        "member_id",
        "group_default_rate",
        "group_avg_repayment_rate",
        "group_stability_ratio",
    )


def build_group_profiles(
    members: DataFrame, meetings: DataFrame, as_of: datetime
) -> DataFrame:
    """Compute each group's size, age since its first member joined, and whether it met recently."""
    as_of_ts = timestamp_literal(as_of)
    group_stats = (
        _filter_group_members(members)
        .groupBy("group_id")
        .agg(
            count("*").alias("group_size"),
            elapsed_months(F.min("created_at"), as_of_ts).alias("group_age_months"),
        )
    )
    last_meetings = (
        meetings.filter(col("meeting_date") < as_of_ts)
        .groupBy("group_id")
        .agg(F.max("meeting_date").alias("last_meeting_date"))
    )
    is_active = flag(
        col("last_meeting_date") >= as_of_ts - day_interval(DORMANT_AFTER_DAYS)
    )
    return group_stats.join(last_meetings, "group_id", "left").withColumn(
        "group_is_active", is_active
    )


def _filter_group_members(members: DataFrame) -> DataFrame:
    return members.filter(col("group_id").isNotNull())


def _with_first_default(members: DataFrame, ageing: DataFrame) -> DataFrame:
    """Return group members with ``defaulted`` (true or null) and, if known, ``defaulted_at``."""
    defaulters = (
        ageing.filter(is_non_performing())
        .groupBy("member_id")
        .agg(*alias_columns(defaulted=lit(True), defaulted_at=F.min("snapshot_date")))
    )
    return _filter_group_members(members).join(defaulters, "member_id", "left")
