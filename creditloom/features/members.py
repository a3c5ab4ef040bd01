"""Member demographics and borrowing frequency features."""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, when

from creditloom.features.loans import select_disbursed_loans
from creditloom.functions.amounts import flag, safe_divide
from creditloom.functions.instants import (
    DAYS_PER_YEAR,
    elapsed_days,
    timestamp_literal,
    parse_timestamp,
)
from creditloom.operators.frames import alias_columns
from creditloom.operators.measures import max_measure
from creditloom.operators.running import running_totals

DEMOGRAPHIC_COLUMNS = ("gender", "occupation", "caste_category", "marital_status")


def birth_dates(members: DataFrame) -> DataFrame:
    """Parse each member's manually entered birth date to a timestamp and report the parse status."""
    parse_status = (
        when(col("date_of_birth").isNull(), "missing")
        .when(col("born_at").isNull(), "invalid")
        .otherwise("parsed")
    )
    parsed = members.withColumn("born_at", parse_timestamp(col("date_of_birth")))
    return parsed.select("member_id", "born_at", parse_status.alias("outcome"))


def build_member_profiles(members: DataFrame, as_of: datetime) -> DataFrame:
    """Return each member's age and tenure in days, identity verification flag and demographics."""
    as_of_ts = timestamp_literal(as_of)
    return members.withColumn("born_at", parse_timestamp(col("date_of_birth"))).select(
        "member_id",
        *alias_columns(
            member_age=elapsed_days(col("born_at"), as_of_ts),
            member_tenure=elapsed_days(col("created_at"), as_of_ts),
            is_aadhar_verified=flag(col("aadhar_number").isNotNull()),
        ),
        *DEMOGRAPHIC_COLUMNS,
    )


def get_registration_dates(members: DataFrame) -> DataFrame:
    """Return each member's registration time as ``registered_at``."""
    return members.select("member_id", col("created_at").alias("registered_at"))


def compute_borrowing_frequency(
    loans: DataFrame, members: DataFrame, as_of: datetime
) -> DataFrame:
    """Compute each borrower's days to first loan, loan frequency and mean gap between disbursals.

    Each gap is floored to whole days before averaging, so the mean needs the previous disbursal of
    every loan and cannot be derived from just the first and last.
    """
    disbursed_at = col("disbursed_at")
    with_previous_disbursal = running_totals(
        select_disbursed_loans(loans, "member_id"),
        "member_id",
        ["disbursed_at", "loan_id"],
        {"previous": max_measure(disbursed_at)},
    )
    borrower_stats = with_previous_disbursal.groupBy("member_id").agg(
        *alias_columns(
            total_loans=count("*"),
            first_payout=F.min(disbursed_at),
            mean_gap=avg(elapsed_days(col("previous"), disbursed_at)),
        )
    )
    registered_at = col("registered_at")
    tenure_years = elapsed_days(registered_at, timestamp_literal(as_of)) / DAYS_PER_YEAR
    return borrower_stats.join(
        get_registration_dates(members), "member_id", "left"
    ).select(
        "member_id",
        "total_loans",
        *alias_columns(
            days_to_first_loan=elapsed_days(registered_at, col("first_payout")),
            avg_loan_gap_days=col("mean_gap"),
            loan_frequency_per_year=safe_divide("total_loans", tenure_years),
        ),
    )
