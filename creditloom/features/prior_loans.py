"""Features based on the outcomes of a borrower's prior loans.

A prior loan belongs to the same member and was disbursed strictly before the current loan. Each
loan is reduced to one row of counts, which are aggregated cumulatively in disbursal order, so the
cost is linear in the number of loans per member.
"""

from functools import reduce
from operator import add
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, lit, when

from creditloom.features import repayment
from creditloom.functions.amounts import or_zero, safe_divide
from creditloom.functions.codes import has_status, is_non_performing
from creditloom.functions.instants import elapsed_days
from creditloom.operators.frames import alias_columns
from creditloom.operators.joins import lookup_join
from creditloom.operators.measures import Measure, max_measure, count_measure, total
from creditloom.operators.point_in_time import aggregate_before_cutoff

# Ageing columns holding the overdue amount, bucketed by days past due.
OVERDUE_BUCKETS = (
    "overdue_0_30",
    "overdue_31_60",
    "overdue_61_90",
    "overdue_91_180",
    "overdue_181_365",
    "overdue_365_plus",
)


class FeatureGroup(NamedTuple):
    """Measures to aggregate over prior loans, and the features derived from them."""

    measures: dict[str, Measure]
    features: dict[str, Column]


def with_prior_loan_features(
    loans: DataFrame, past_loans: DataFrame, *feature_groups: FeatureGroup
) -> DataFrame:
    """Add the features of all ``feature_groups`` to ``loans`` in one scan of ``past_loans``."""
    measures = {
        name: measure
        for group in feature_groups
        for name, measure in group.measures.items()
    }
    features = {
        name: column
        for group in feature_groups
        for name, column in group.features.items()
    }
    aggregated = aggregate_before_cutoff(
        loans, "disbursed_at", past_loans, col("disbursed_at"), "member_id", measures
    )
    return aggregated.select(*loans.columns, *alias_columns(**features))


def select_disbursal_columns(loans: DataFrame) -> DataFrame:
    """Select the columns needed to order each borrower's loans by disbursal time."""
    return loans.select("loan_id", "member_id", "disbursed_at")


def per_loan(loans: DataFrame, feature_group: FeatureGroup) -> DataFrame:
    """Compute one feature group per ``loan_id``, using ``loans`` as the source of prior loans."""
    return with_prior_loan_features(
        select_disbursal_columns(loans), loans, feature_group
    ).select("loan_id", *feature_group.features)


def count() -> FeatureGroup:
    """Return the feature group that counts prior loans."""
    return FeatureGroup(
        {"earlier": total(lit(1))}, {"prior_loan_count": or_zero("earlier")}
    )


def borrower_segment() -> Column:
    """Classify the borrower as 'first_time' or 'repeat', using the feature from :func:`count`."""
    return when(col("prior_loan_count") > 0, "repeat").otherwise("first_time")


def punctuality_features() -> FeatureGroup:
    """Return features for the mean payment delay and on-time rate across prior loans.

    Requires the columns added by ``repayment.with_payment_counts``.
    """
    return FeatureGroup(repayment.payment_count_measures(), repayment.punctuality())


def delinquency_features() -> FeatureGroup:
    """Return features for the non-performing count and peak overdue amount of prior loans.

    Requires the columns added by :func:`with_arrears`.
    """
    return FeatureGroup(
        {
            "npa_loans": count_measure(col("went_npa")),
            "overdue": max_measure(col("peak_overdue")),
        },
        {
            "prior_npa_loan_count": or_zero("npa_loans"),
            "max_overdue_amount_ever": or_zero("overdue"),
        },
    )


def closure_features() -> FeatureGroup:
    """Return features for closed prior loans: count, mean duration and days since last closure."""
    closed_at = when(has_status("closed"), col("updated_at"))
    return FeatureGroup(
        {
            "closed": count_measure(has_status("closed")),
            "closed_with_date": count_measure(closed_at.isNotNull()),
            "days_open": total(elapsed_days(col("disbursed_at"), closed_at)),
            "last_closed_at": max_measure(closed_at),
        },
        {
            "completed_loans_count": or_zero("closed"),
            "days_since_last_loan_closed": elapsed_days(
                col("last_closed_at"), col("disbursed_at")
            ),
            "avg_prior_loan_duration": safe_divide("days_open", "closed_with_date", 2),
        },
    )


def with_arrears(loans: DataFrame, ageing: DataFrame) -> DataFrame:
    """Add each loan's ``peak_overdue`` and ``went_npa`` (whether it was ever non-performing).

    A snapshot booked against another member counts towards the peak but does not set ``went_npa``.
    """
    total_overdue = reduce(add, map(or_zero, OVERDUE_BUCKETS))
    ageing_by_loan_member = ageing.groupBy(
        "loan_id", col("member_id").alias("booked_on")
    ).agg(
        *alias_columns(
            overdue=F.max(total_overdue), non_performing=bool_or(is_non_performing())
        )
    )
    matches_borrower = col("booked_on") == col("member_id")
    arrears = (
        lookup_join(
            ageing_by_loan_member,
            loans.select("loan_id", "member_id"),
            "loan_id",
            how="inner",
        )
        .groupBy("loan_id")
        .agg(
            *alias_columns(
                peak_overdue=F.max("overdue"),
                went_npa=bool_or(col("non_performing") & matches_borrower),
            )
        )
    )
    return loans.join(arrears, "loan_id", "left")
