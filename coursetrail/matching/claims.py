"""Find log evidence of activity that the submissions table doesn't record."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr

from coursetrail.functions.evidence import (
    DEFAULT_RULES,
    MatchRules,
    is_external_tool,
    is_submit_route,
    extract_primary_assignment_id,
)
from coursetrail.functions.times import from_micros, to_micros
from coursetrail.matching.inputs import build_submission_probes, with_submit_time
from coursetrail.operators.joins import union_all
from coursetrail.operators.running import (
    running_max,
    lowest,
    total,
    with_running_aggregates,
)

_USER_ASSIGNMENT_KEYS = ("user_id", "assignment_id")


def get_assignment_events(logs: DataFrame, *details: str) -> DataFrame:
    """Return distinct web requests that have a user, a timestamp and an assignment id."""
    return (
        logs.withColumns(
            {
                "assignment_id": extract_primary_assignment_id(),
                "at_us": to_micros("timestamp"),
            }
        )
        .where(
            "user_id IS NOT NULL AND timestamp IS NOT NULL AND assignment_id IS NOT NULL"
        )
        .select(*_USER_ASSIGNMENT_KEYS, "at_us", "id", *details)
        .distinct()
    )


def with_last_event(submissions: DataFrame, events: DataFrame) -> DataFrame:
    """As-of join eligible submissions to :func:`get_assignment_events`, with unbounded lookback.

    ``last`` is a struct of the latest event at or before the submission, with ties broken by
    highest id. ``events_before`` counts all events at or before the submission.
    """
    event_fields = ", ".join(
        column for column in events.columns if column not in _USER_ASSIGNMENT_KEYS
    )
    probes = build_submission_probes(submissions)
    timeline = with_running_aggregates(
        union_all([probes, events]),
        _USER_ASSIGNMENT_KEYS,
        ["at_us", "id"],
        before={
            "events_before": total("if(id IS NULL, 0, 1)"),
            "last": running_max(f"if(id IS NULL, NULL, struct({event_fields}))"),
        },
    )
    return timeline.where("id IS NULL").select(*probes.columns, "events_before", "last")


def external_tool_launches(submissions: DataFrame, logs: DataFrame) -> DataFrame:
    """Return each external tool submission's launch count and last launch before grade passback."""
    launches = get_assignment_events(
        logs.where("web_application_controller = 'external_tools'"), "remote_ip"
    )
    return (
        with_last_event(
            submissions.where(is_external_tool("submission_type")), launches
        )
        .withColumn("launched_at", from_micros("last.at_us"))
        .selectExpr(
            "submission_id",
            "events_before AS launches",
            "last.id AS log_id",
            "launched_at",
            "last.remote_ip",
            "at_us - last.at_us AS delay_us",
        )
    )


def unrecorded_submit_attempts(
    submissions: DataFrame, logs: DataFrame, rules: MatchRules = DEFAULT_RULES
) -> DataFrame:
    """Return submit requests with no submission in the window, plus the next submission time."""
    return (
        match_submit_attempts(submissions, logs, rules)
        .where("NOT recorded")
        .drop("recorded")
    )


def match_submit_attempts(
    submissions: DataFrame, logs: DataFrame, rules: MatchRules = DEFAULT_RULES
) -> DataFrame:
    """Match each submit request to the first eligible submission at or after it.

    ``recorded`` is true if a submission falls within the window before or after the request.
    """
    attempts = get_assignment_events(
        logs.where(is_submit_route(rules)), "http_status", "remote_ip"
    )
    submit_times = with_submit_time(submissions).selectExpr(
        *_USER_ASSIGNMENT_KEYS, "at_us", "at_us AS submitted_us"
    )
    timeline = with_running_aggregates(
        union_all([attempts, submit_times.distinct()]),
        _USER_ASSIGNMENT_KEYS,
        ["at_us", "id"],
        before={"previous_us": running_max("submitted_us")},
        after={"next_us": lowest("submitted_us")},
    )
    is_recorded = expr(
        f"least(at_us - previous_us, next_us - at_us) <= {rules.window_us}"
    )
    return timeline.where("id IS NOT NULL").select(
        col("id").alias("log_id"),
        *_USER_ASSIGNMENT_KEYS,
        from_micros("at_us").alias("log_time"),
        "http_status",
        "remote_ip",
        from_micros("next_us").alias("next_submitted_at"),
        is_recorded.eqNullSafe(True).alias("recorded"),
    )
