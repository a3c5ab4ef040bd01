"""Point-in-time attendance features for a borrower, as of loan disbursal."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode, lit, sequence

from creditloom.features.attendance import (
    NUM_RECENT_MEETINGS,
    compute_absence_run_lengths,
)
from creditloom.features.groups import get_disbursals_with_group
from creditloom.features.timeline import EventHistory
from creditloom.functions.amounts import or_zero
from creditloom.operators.concurrent import materialize_all
from creditloom.operators.joins import lookup_join
from creditloom.operators.measures import max_measure, total
from creditloom.operators.point_in_time import aggregate_before_cutoff
from creditloom.operators.running import running_totals
from creditloom.storage.scratch import materialize


def history(attendance: DataFrame, meetings: DataFrame) -> EventHistory:
    """Build the event history for the borrower's longest absence streak."""
    absence_runs = compute_absence_run_lengths(
        attendance, _filter_dated_meetings(meetings)
    ).select("member_id", "meeting_date", "run_length")
    measures = {"run_length": max_measure(col("run_length"))}
    features = {"max_consecutive_missed": or_zero("run_length")}
    return EventHistory(
        materialize(absence_runs), col("meeting_date"), measures, features
    )


def compute_recent_attendance_at_disbursal(
    loans: DataFrame, members: DataFrame, attendance: DataFrame, meetings: DataFrame
) -> DataFrame:
    """Count the borrower's attendance at their group's latest meetings strictly before disbursal."""
    numbered_meetings, disbursals = materialize_all(
        loans.sparkSession,
        lambda: _with_meeting_number(_filter_dated_meetings(meetings)),
        lambda: get_disbursals_with_group(loans, members),
    )
    measures = {"number": max_measure(col("number"))}
    meeting_date = col("meeting_date")
    last_meeting = aggregate_before_cutoff(
        disbursals,
        "disbursed_at",
        numbered_meetings,
        meeting_date,
        "group_id",
        measures,
    )
    recent_attendance = disbursals.join(
        _count_recent_attendance(last_meeting, numbered_meetings, attendance),
        "loan_id",
        "left",
    )
    return recent_attendance.select(
        "loan_id", or_zero("came").alias("last5_meetings_attendance")
    )


def _filter_dated_meetings(meetings: DataFrame) -> DataFrame:
    return meetings.filter(col("meeting_date").isNotNull())


def _with_meeting_number(meetings: DataFrame) -> DataFrame:
    """Add ``number``, the 1-based position of each meeting within its group."""
    measures = {"number": total(lit(1))}
    prior_counts = running_totals(
        meetings, "group_id", ["meeting_date", "meeting_id"], measures
    )
    return prior_counts.withColumn("number", or_zero("number") + 1)


def _count_recent_attendance(
    disbursals: DataFrame, numbered_meetings: DataFrame, attendance: DataFrame
) -> DataFrame:
    """Sum the borrower's attendance as ``came`` over recent meetings up to each loan's ``number``.

    Joining on meeting number bounds the rows matched per loan, regardless of the group's age, and
    avoids fanning out each attendance row to all of the member's loans.
    """
    last_number = col("number")
    meeting_keys = disbursals.withColumn(
        "number",
        explode(sequence(last_number - (NUM_RECENT_MEETINGS - 1), last_number)),
    )
    recent_meetings = lookup_join(
        meeting_keys, numbered_meetings, "group_id", "number", how="inner"
    )
    attendance_counts = attendance.groupBy("member_id", "meeting_id").agg(
        F.sum("present").alias("came")
    )
    return (
        lookup_join(
            recent_meetings, attendance_counts, "member_id", "meeting_id", how="inner"
        )
        .groupBy("loan_id")
        .agg(F.sum("came").alias("came"))
    )
