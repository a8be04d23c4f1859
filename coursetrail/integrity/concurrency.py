"""Detect concurrent sessions from different IPs, and side activity during quizzes."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr

from coursetrail.functions.columns import named_exprs
from coursetrail.functions.times import HOUR_US, from_micros, to_micros
from coursetrail.matching.claims import get_assignment_events, with_last_event
from coursetrail.operators.overlaps import find_conflicting_spans
from coursetrail.operators.ranges import sum_over_ranges
from coursetrail.operators.spans import with_span_times
from coursetrail.storage.scratch import materialize
from coursetrail.usage.sessions import SESSION_KEYS, filter_session_rows

SIDE_CONTROLLERS = ("pages", "files", "discussion_topics", "conversations")


def concurrent_sessions(logs: DataFrame) -> DataFrame:
    """Find sessions that overlap another session of the same user started from a different IP."""
    sessions = (
        filter_session_rows(logs)
        .where("remote_ip <> ''")
        .withColumn("at_us", to_micros("timestamp"))
        .groupBy(*SESSION_KEYS)
        .agg(
            *named_exprs(
                label="min(struct(at_us, id, remote_ip)).remote_ip",
                from_us="min(at_us)",
                to_us="max(at_us)",
            )
        )
    )
    overlapping = find_conflicting_spans(
        materialize(sessions), ["user_id"], "session_id"
    )
    return with_span_times(overlapping).selectExpr(
        *SESSION_KEYS,
        "label AS ip",
        "started_at",
        "ended_at",
        "rivals",
        "longest_overlap_us",
    )


def quiz_side_activity(
    eligible_submissions: DataFrame, logs: DataFrame, max_quiz_hours: int = 4
) -> DataFrame:
    """Count content and message requests during each quiz, in total and from other sessions."""
    quiz_take_logs = logs.where(
        "web_application_controller = 'quizzes' AND web_application_action = 'take'"
    )
    quizzes = eligible_submissions.where("submission_type = 'online_quiz'")
    attempts = materialize(
        with_last_event(quizzes, get_assignment_events(quiz_take_logs, "session_id"))
        .where(f"at_us - last.at_us <= {max_quiz_hours * HOUR_US}")
        .selectExpr(
            "submission_id",
            "user_id",
            "last.id AS start_log_id",
            "last.session_id",
            "last.at_us + 1 AS from_us",
            "at_us AS until_us",
        )
    )
    side_requests = (
        logs.where(col("web_application_controller").isin(*SIDE_CONTROLLERS))
        .where("user_id IS NOT NULL AND timestamp IS NOT NULL")
        .select("id", "user_id", "session_id", to_micros("timestamp").alias("at_us"))
        .distinct()
    )
    request_counts = sum_over_ranges(
        _key_by_user_and_session(attempts),
        _key_by_user_and_session(side_requests),
        ["user_id", "own_session", "session"],
        {"opened": "1", "with_session": "if(session_id IS NULL, 0, 1)"},
    )
    sign_expr = (
        "CASE WHEN session_id IS NULL THEN 0 WHEN own_session THEN -1 ELSE 1 END"
    )
    started_at = from_micros(expr("from_us - 1")).alias("started_at")
    return request_counts.groupBy("submission_id", "start_log_id", started_at).agg(
        *named_exprs(
            side_rows="sum(if(own_session, 0, opened))",
            other_session_rows=f"sum(with_session * {sign_expr})",
        )
    )


def _key_by_user_and_session(df: DataFrame) -> DataFrame:
    """Emit each row once at user level and, if it has a session, again at session level.

    Counts for other sessions are the difference between the two levels.
    """
    stack_expr = "stack(2, false, '', true, session_id) AS (own_session, session)"
    return df.selectExpr("*", stack_expr).where("session IS NOT NULL")
