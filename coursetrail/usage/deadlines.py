"""Submission status and submit attempts relative to assignment deadlines."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import desc, expr, isnotnull, isnull, when

from coursetrail.functions.evidence import (
    DEFAULT_RULES,
    MatchRules,
    is_external_tool,
    is_submit_route,
    extract_primary_assignment_id,
)
from coursetrail.functions.times import abs_diff_micros
from coursetrail.matching.courses import get_active_students, join_assignment_course
from coursetrail.matching.inputs import filter_eligible_submissions
from coursetrail.operators.joins import tiled_join
from coursetrail.operators.ranking import first_per_key
from coursetrail.sources.tables import Tables

_USER_ASSIGNMENT_KEYS = ["user_id", "assignment_id"]


def late_and_missing_work(
    tables: Tables, rules: MatchRules = DEFAULT_RULES
) -> DataFrame:
    """Classify each active student's work as ``on_time``, ``late``, ``missing`` or ``unknown``.

    The first submission for each deadline determines the status. External tools record the grading
    time, so a late timestamp from one is inconclusive. Work that was not on time includes the last
    submit request before the deadline. Submissions and requests are deduplicated to one row per
    student and assignment before joining the roster, and a tiled join spreads large courses across
    tasks to avoid skew.
    """
    deadlines = tables.assignment_deadlines.where("due_at IS NOT NULL")
    course_deadlines = join_assignment_course(
        deadlines, tables.assignments, tables.courses
    )
    students = get_active_students(tables.enrollments).select("user_id", "course_id")
    roster = tiled_join(
        students,
        course_deadlines.select("course_id", "assignment_id", "due_at"),
        ["course_id"],
    )
    eligible_submissions = filter_eligible_submissions(tables.submissions, rules)
    first_submissions = first_per_key(
        eligible_submissions, _USER_ASSIGNMENT_KEYS, ["submitted_at", "submission_id"]
    )
    status = (
        when(isnull("submitted_at"), "missing")
        .when(expr("submitted_at <= due_at"), "on_time")
        .when(is_external_tool("submission_type"), "unknown")
        .otherwise("late")
    )
    return (
        roster.join(first_submissions, _USER_ASSIGNMENT_KEYS, "left")
        .join(
            _get_last_submit_attempts(tables.web_logs, deadlines, rules),
            _USER_ASSIGNMENT_KEYS,
            "left",
        )
        .withColumns(
            {"status": status, "distance_us": abs_diff_micros("submitted_at", "due_at")}
        )
        .withColumn("tried", expr("if(status = 'on_time', NULL, tried)"))
        .selectExpr(
            *_USER_ASSIGNMENT_KEYS,
            "course_id",
            "due_at",
            "submission_id",
            "submitted_at",
            "status",
            "if(status = 'late', distance_us, NULL) AS late_us",
            "tried.id AS tried_log_id",
            "tried.timestamp AS tried_at",
            "tried.http_status AS tried_status",
        )
    )


def _get_last_submit_attempts(
    logs: DataFrame, deadlines: DataFrame, rules: MatchRules
) -> DataFrame:
    on_time_attempts = (
        logs.where(is_submit_route(rules) & isnotnull("user_id"))
        .withColumn("assignment_id", extract_primary_assignment_id())
        .join(deadlines, "assignment_id")
        .where("timestamp <= due_at")
    )
    last_attempts = first_per_key(
        on_time_attempts, _USER_ASSIGNMENT_KEYS, [desc("timestamp"), desc("id")]
    )
    return last_attempts.selectExpr(
        *_USER_ASSIGNMENT_KEYS, "struct(id, timestamp, http_status) AS tried"
    )
