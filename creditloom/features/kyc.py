"""Know your customer (KYC) features from members' identity checks."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, count, count_if

from creditloom.features.members import get_registration_dates
from creditloom.functions.amounts import flag
from creditloom.functions.codes import has_status
from creditloom.functions.instants import elapsed_days
from creditloom.functions.latest import latest_non_null
from creditloom.operators.frames import alias_columns


def get_latest_checks(submissions: DataFrame) -> DataFrame:
    """Return each member's latest KYC state, with attempt and rejection counts.

    Each field takes its latest non-null value, so a pending submission does not erase an earlier
    review. ``kyc_approved_at`` is the time of that review, regardless of its outcome.
    """
    submitted_at = col("created_at")
    reviewed_at = col("reviewed_at")
    return (
        submissions.filter(col("member_id").isNotNull())
        .groupBy("member_id")
        .agg(
            *alias_columns(
                kyc_approved_at=latest_non_null(reviewed_at, submitted_at, "id"),
                kyc_status=latest_non_null(col("status"), submitted_at, "id"),
                kyc_days_to_review=latest_non_null(
                    elapsed_days(submitted_at, reviewed_at), submitted_at, "id"
                ),
                kyc_attempt_count=count("*"),
                kyc_rejected_count=count_if(has_status("rejected")),
            )
        )
    )


def per_member(submissions: DataFrame, members: DataFrame) -> DataFrame:
    """Return the output of :func:`get_latest_checks` with the days from registration to review."""
    days_to_review = elapsed_days(col("registered_at"), col("kyc_approved_at"))
    return (
        get_latest_checks(submissions)
        .join(get_registration_dates(members), "member_id", "left")
        .withColumn("days_registration_to_kyc_approval", days_to_review)
        .drop("registered_at")
    )


def review_timing_features() -> dict[str, Column]:
    """Return expressions for whether the KYC review preceded disbursal, and by how many days."""
    approved_at = col("kyc_approved_at")
    disbursed_at = col("disbursed_at")
    return {
        "days_kyc_to_loan_sanction": elapsed_days(approved_at, disbursed_at),
        "kyc_completed_before_loan": flag(approved_at < disbursed_at),
    }
