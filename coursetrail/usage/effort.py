"""Student activity in the lookback window before each submission."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from coursetrail.functions.times import HOUR_US, from_micros, to_micros
from coursetrail.matching.courses import get_course_assignments
from coursetrail.matching.inputs import with_submit_time
from coursetrail.operators.nearest import filter_by_probe_buckets
from coursetrail.operators.ranges import sum_over_ranges

READING_CONTROLLERS = ("pages", "files")


def work_before_submission(
    eligible_submissions: DataFrame,
    assignments: DataFrame,
    logs: DataFrame,
    lookback_hours: int = 24,
) -> DataFrame:
    """Summarize the student's course requests in the ``lookback_hours`` before each submission."""
    join_keys = ["user_id", "course_id"]
    probes = (
        with_submit_time(eligible_submissions)
        .join(get_course_assignments(assignments), "assignment_id")
        .selectExpr(
            "submission_id",
            *join_keys,
            f"at_us - {lookback_hours * HOUR_US} AS from_us",
            "at_us AS until_us",
        )
    )
    course_logs = logs.where("user_id IS NOT NULL AND course_id IS NOT NULL")
    events = course_logs.where("timestamp IS NOT NULL").select(
        *join_keys,
        "id",
        to_micros("timestamp").alias("at_us"),
        col("web_application_controller")
        .isin(*READING_CONTROLLERS)
        .alias("is_reading"),
    )
    radius_us = lookback_hours * HOUR_US // 2
    window_midpoints = probes.selectExpr(*join_keys, f"from_us + {radius_us} AS at_us")
    candidate_events = filter_by_probe_buckets(
        events, window_midpoints, join_keys, radius_us
    )
    sum_exprs = {"log_rows": "1", "reading_rows": "if(is_reading, 1, 0)"}
    return sum_over_ranges(
        probes, candidate_events.distinct(), join_keys, sum_exprs, with_extent=True
    ).select(
        "submission_id",
        "course_id",
        *sum_exprs,
        from_micros("first_us").alias("first_time"),
        from_micros("last_us").alias("last_time"),
    )
