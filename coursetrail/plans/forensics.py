"""Submission forensics: match an audited login's submissions to their originating web requests."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from coursetrail.functions.columns import named_exprs
from coursetrail.functions.evidence import DEFAULT_RULES, MatchRules
from coursetrail.geo.resolve import enrich_geo
from coursetrail.matching.best import best_match
from coursetrail.matching.courses import (
    IS_ACTIVE,
    IS_STUDENT,
    join_active_students,
    join_assignment_course,
)
from coursetrail.matching.inputs import (
    filter_eligible_submissions,
    prefilter_logs,
    with_submit_time,
)
from coursetrail.operators.joins import lookup_join, repeat_rows
from coursetrail.operators.localize import localize_timestamps
from coursetrail.plans.options import DEFAULT_OPTIONS, AuditOptions
from coursetrail.plans.scope import AuditScope
from coursetrail.sources.tables import Tables
from coursetrail.storage.scratch import materialize

# Columns of the submissions extract: the submission columns, followed by the columns of the
# best-matching log row mapped to their output names.
_SUBMISSION_COLUMNS = (
    "submitted_at AS timestamp_est",
    "username",
    "course_sis_id",
    "course_name",
    "assignment",
    "attempt",
    "workflow_state",
    "submission_type",
    "score",
    "graded_at",
)
_BEST_MATCH_COLUMNS = {
    "remote_ip": "ip_at_submit",
    "url": "url_at_submit",
    "http_method": "http_method",
    "http_status": "http_status",
    "web_application_controller": "controller",
    "web_application_action": "action",
    "user_agent": "user_agent",
}


def submission_forensics(
    tables: Tables,
    requests: DataFrame,
    ip_geo: DataFrame,
    options: AuditOptions = DEFAULT_OPTIONS,
) -> DataFrame:
    """Return each valid request's submissions with course, best-matching log row and geolocation."""
    forensic_rows = build_forensic_rows(
        tables, AuditScope(requests, tables.pseudonyms), options
    )
    return enrich_geo(forensic_rows, ip_geo).drop("at_us")


def build_forensic_rows(
    tables: Tables, scope: AuditScope, options: AuditOptions = DEFAULT_OPTIONS
) -> DataFrame:
    """Build submission forensics without geolocation, keeping the UTC time ``at_us`` for sorting.

    Only submissions by active students in an existing course are included. Unless
    ``options.dedupe`` is set, a submission appears k * k * n times for k copies of its login and n
    of its enrollment. This keeps the extract comparable with those produced by joining the tables
    in the database.
    """
    matches = match_submissions_in_scope(
        tables, scope, options.rules, list(_BEST_MATCH_COLUMNS)
    )
    submissions = get_extract_submissions(matches, tables, scope, options.dedupe)
    return localize_timestamps(
        project_submissions(with_submit_time(submissions)), options.zone
    )


def get_extract_submissions(
    eligible: DataFrame, tables: Tables, scope: AuditScope, dedupe: bool
) -> DataFrame:
    """Join submissions to their course and request, keeping duplicates unless ``dedupe`` is set."""
    in_scope = scope.join_logins(eligible, "submitted_at")
    with_course = join_assignment_course(in_scope, tables.assignments, tables.courses)
    student_submissions = join_active_students(with_course, tables.enrollments, dedupe)
    return (
        student_submissions
        if dedupe
        else repeat_rows(student_submissions, "login_rows", "login_rows")
    )


def match_submissions_in_scope(
    tables: Tables, scope: AuditScope, rules: MatchRules, log_columns: Sequence[str]
) -> DataFrame:
    """Match each in-scope submission once, even if multiple audit requests cover it.

    A request's time range filters only the submissions; the best-matching log row may fall up to
    one match window outside it.
    """
    in_scope = scope.restrict(
        filter_eligible_submissions(tables.submissions, rules), "submitted_at"
    )
    eligible = materialize(in_scope)
    logs = scope.restrict(tables.web_logs, "timestamp", rules.window_minutes)
    return best_match(
        eligible, prefilter_logs(logs, eligible, rules), rules, log_columns
    )


def project_submissions(submissions: DataFrame) -> DataFrame:
    """Select the request ID, submission ID, UTC submission time and extract columns."""
    return submissions.selectExpr(
        "request_id",
        "submission_id",
        "at_us",
        *_SUBMISSION_COLUMNS,
        *(f"{column} AS {alias}" for column, alias in _BEST_MATCH_COLUMNS.items()),
        "log_time",
        "match_tier",
    )


def excluded_submissions(
    tables: Tables, scope: AuditScope, rules: MatchRules = DEFAULT_RULES
) -> DataFrame:
    """Return in-scope submissions excluded from the extract, with the first applicable reason."""
    assignment_contexts = tables.assignments.selectExpr(
        "id AS assignment_id",
        "context_type <=> 'Course' AS in_course",
        "context_id AS course_id",
    )
    courses = tables.courses.selectExpr("id AS course_id", "true AS course_exists")
    enrollment_counts = tables.enrollments.groupBy("user_id", "course_id").agg(
        *named_exprs(
            student=f"count_if({IS_STUDENT})",
            active=f"count_if({IS_STUDENT} AND {IS_ACTIVE})",
        )
    )
    reason_expr = """CASE WHEN handed_in IS NOT TRUE THEN 'state'
                     WHEN submission_type IS NULL THEN 'no_type'
                     WHEN in_course IS NULL THEN 'no_assignment'
                     WHEN NOT in_course THEN 'not_course'
                     WHEN course_exists IS NULL THEN 'no_course'
                     WHEN student IS NULL THEN 'not_enrolled'
                     WHEN student = 0 THEN 'not_student'
                     WHEN active = 0 THEN 'not_active' END AS reason"""
    with_course = (
        scope.join_logins(tables.submissions, "submitted_at")
        .withColumn("handed_in", col("workflow_state").isin(*rules.states))
        .join(assignment_contexts, "assignment_id", "left")
        .join(courses, "course_id", "left")
    )
    return (
        lookup_join(with_course, enrollment_counts, ["user_id", "course_id"], "left")
        .selectExpr(
            "request_id", "id AS submission_id", "user_id", "submitted_at", reason_expr
        )
        .where("reason IS NOT NULL")
    )
