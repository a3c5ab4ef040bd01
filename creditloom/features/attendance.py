"""Group meeting attendance features per member.

Meetings are ordered by date and then id, with null dates last. Attendance rows are not
deduplicated, so duplicate and conflicting rows all count.
"""

from datetime import datetime

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count_if,
    desc,
    desc_nulls_first,
    row_number,
    when,
)

from creditloom.functions.amounts import or_zero, safe_divide
from creditloom.functions.instants import day_interval, timestamp_literal
from creditloom.operators.frames import alias_columns
from creditloom.operators.joins import lookup_join
from creditloom.operators.skew import find_heavy_keys
from creditloom.operators.streaks import run_lengths

NUM_RECENT_MEETINGS = 5

# Groups meet roughly monthly, so six months covers enough meetings to compute a rate.
RECENT_ATTENDANCE_DAYS = 180


def compute_recent_attendance(attendance: DataFrame, meetings: DataFrame) -> DataFrame:
    """Count each member's attendance at the most recent meetings of any group.

    Spark also applies the rank limit before the shuffle, so each task shuffles at most
    :data:`NUM_RECENT_MEETINGS` rows per group.
    """
    recency_window = Window.partitionBy("group_id").orderBy(
        desc_nulls_first("meeting_date"), desc("meeting_id")
    )
    recent_meetings = (
        meetings.filter(col("group_id").isNotNull())
        .withColumn("recency", row_number().over(recency_window))
        .filter(col("recency") <= NUM_RECENT_MEETINGS)
        .select("meeting_id")
    )
    return (
        lookup_join(
            attendance.filter(col("member_id").isNotNull()),
            recent_meetings,
            "meeting_id",
            how="semi",
        )
        .groupBy("member_id")
        .agg(or_zero(F.sum("present")).alias("last5_meetings_attendance"))
    )


def join_meeting_dates(attendance: DataFrame, meetings: DataFrame) -> DataFrame:
    """Add ``meeting_date``, dropping rows with a null ``member_id`` or no matching meeting."""
    member_attendance = attendance.filter(col("member_id").isNotNull())
    return lookup_join(
        member_attendance,
        meetings.select("meeting_id", "meeting_date"),
        "meeting_id",
        how="inner",
    )


def compute_absence_run_lengths(
    attendance: DataFrame, meetings: DataFrame
) -> DataFrame:
    """Return the absence ``run_length`` at each missed meeting and each member's last meeting."""
    return run_lengths(
        join_meeting_dates(attendance, meetings),
        "member_id",
        ["meeting_date", "meeting_id", "present"],
        extends=col("present") == 0,
        heavy=find_heavy_keys(attendance, "member_id"),
    )


def compute_absence_streaks(attendance: DataFrame, meetings: DataFrame) -> DataFrame:
    """Compute the longest and current absence streaks of each member with attendance records."""
    run_length = col("run_length")
    return (
        compute_absence_run_lengths(attendance, meetings)
        .groupBy("member_id")
        .agg(
            *alias_columns(
                max_consecutive_missed=F.max(run_length),
                current_missed=F.max(when(col("is_last"), run_length).otherwise(0)),
            )
        )
    )


def compute_attendance_trend(
    attendance: DataFrame, meetings: DataFrame, as_of: datetime
) -> DataFrame:
    """Compute each member's overall and recent attendance rates and their difference.

    Rows with a null ``present`` are ignored. Undated meetings count towards the overall rate only.
    A negative ``attendance_trend`` means that the recent rate is below the overall rate.
    """
    as_of_ts = timestamp_literal(as_of)
    is_recent = col("meeting_date") >= as_of_ts - day_interval(RECENT_ATTENDANCE_DAYS)
    is_marked = col("present").isNotNull()
    is_present = col("present") > 0
    overall_rate = safe_divide(count_if(is_present), count_if(is_marked))
    recent_rate = safe_divide(
        count_if(is_present & is_recent), count_if(is_marked & is_recent)
    )
    return (
        join_meeting_dates(attendance, meetings)
        .groupBy("member_id")
        .agg(
            *alias_columns(
                marked_meetings=count_if(is_marked),
                recent_marked_meetings=count_if(is_marked & is_recent),
                attendance_rate=overall_rate,
                recent_attendance_rate=recent_rate,
                attendance_trend=recent_rate - overall_rate,
            )
        )
    )
