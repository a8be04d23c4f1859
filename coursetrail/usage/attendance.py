"""Course attendance metrics by user and local date."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import lag, lead

from coursetrail.functions.columns import named_exprs
from coursetrail.functions.times import LOCAL_ZONE, local_date
from coursetrail.matching.courses import get_active_students, get_course_assignments

_ENROLLMENT_KEYS = ("user_id", "course_id")


def active_days(logs: DataFrame, zone: str = LOCAL_ZONE) -> DataFrame:
    """Aggregate logs to one row per user, course and local date with activity."""
    return (
        logs.where(
            "user_id IS NOT NULL AND course_id IS NOT NULL AND timestamp IS NOT NULL"
        )
        .groupBy(*_ENROLLMENT_KEYS, local_date("timestamp", zone).alias("day"))
        .agg(
            *named_exprs(
                day_rows="count(DISTINCT id)", took_part="bool_or(participated = 1)"
            )
        )
    )


def daily_course_activity(logs: DataFrame, zone: str = LOCAL_ZONE) -> DataFrame:
    """Count requests, users, participants and exact rolling 7-day users per course and day.

    Each active day is exploded into up to seven days, stopping before the user's next active day.
    Each user therefore appears once per day, so the rolling count needs no distinct aggregation.
    """
    next_day = lead("day").over(Window.partitionBy(*_ENROLLMENT_KEYS).orderBy("day"))
    day_offset_expr = (
        "explode(sequence(0, least(6, datediff(next_day, day) - 1))) AS age"
    )
    return (
        active_days(logs, zone)
        .withColumn("next_day", next_day)
        .selectExpr("*", day_offset_expr)
        .groupBy("course_id", *named_exprs(local_date="date_add(day, age)"))
        .agg(
            *named_exprs(
                log_rows="sum(if(age = 0, day_rows, 0))",
                users="count_if(age = 0)",
                participants="count_if(age = 0 AND took_part)",
                users_7_days="count(*)",
            )
        )
        .where("users > 0")
    )


def last_attendance(
    enrollments: DataFrame,
    logs: DataFrame,
    eligible_submissions: DataFrame,
    assignments: DataFrame,
    zone: str = LOCAL_ZONE,
) -> DataFrame:
    """Return the last activity dates and longest absence for each active student in a course."""
    previous_day = lag("day").over(Window.partitionBy(*_ENROLLMENT_KEYS).orderBy("day"))
    activity_summary = (
        active_days(logs, zone)
        .withColumn("previous_day", previous_day)
        .groupBy(*_ENROLLMENT_KEYS)
        .agg(
            *named_exprs(
                days="count(*)",
                last_seen="max(day)",
                last_participated="max(if(took_part, day, NULL))",
                longest_absence="max(datediff(day, previous_day)) - 1",
            )
        )
    )
    last_submissions = (
        eligible_submissions.join(get_course_assignments(assignments), "assignment_id")
        .groupBy(*_ENROLLMENT_KEYS)
        .agg(local_date(F.max("submitted_at"), zone).alias("last_submitted"))
    )
    return (
        get_active_students(enrollments)
        .join(activity_summary, list(_ENROLLMENT_KEYS), "left")
        .join(last_submissions, list(_ENROLLMENT_KEYS), "left")
        .selectExpr(
            *_ENROLLMENT_KEYS,
            "ifnull(days, 0) AS active_days",
            "last_seen",
            "last_participated",
            "last_submitted",
            "longest_absence",
        )
    )
