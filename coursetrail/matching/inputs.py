"""Filter and project submissions and web logs for matching."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import array, col, expr, when

from coursetrail.functions.evidence import (
    DEFAULT_RULES,
    NEARBY_TIER,
    MatchRules,
    evidence_tier,
    extract_assignment_ids,
)
from coursetrail.functions.times import to_micros
from coursetrail.operators.nearest import prefilter_events

ADDRESS_COLUMNS = ("remote_ip",)


def filter_eligible_submissions(
    submissions: DataFrame, rules: MatchRules = DEFAULT_RULES
) -> DataFrame:
    """Keep submissions that were actually submitted, and rename ``id`` to ``submission_id``."""
    return (
        submissions.where(col("workflow_state").isin(*rules.states))
        .where("submission_type IS NOT NULL AND submitted_at IS NOT NULL")
        .where("user_id IS NOT NULL AND assignment_id IS NOT NULL")
        .withColumnRenamed("id", "submission_id")
    )


def with_submit_time(submissions: DataFrame) -> DataFrame:
    """Add the submission time in microseconds as ``at_us``."""
    return submissions.withColumn("at_us", to_micros("submitted_at"))


def build_submission_probes(submissions: DataFrame) -> DataFrame:
    """Select the id, user, assignment and time of each eligible submission."""
    return with_submit_time(submissions).select(
        "submission_id", "user_id", "assignment_id", "at_us"
    )


def prefilter_logs(
    logs: DataFrame, submissions: DataFrame, rules: MatchRules
) -> DataFrame:
    """Filter logs to a superset of the match candidates. ``submissions`` must be cheap to reread."""
    events = logs.withColumn("at_us", to_micros("timestamp"))
    filtered_events = prefilter_events(
        events, with_submit_time(submissions), ["user_id"], rules.window_us
    )
    return filtered_events.select(logs.columns)


def classify_log_evidence(
    logs: DataFrame, rules: MatchRules, details: Sequence[str]
) -> DataFrame:
    """Assign an evidence tier to each valid log row and select the columns needed for matching.

    ``tags`` lists the assignment ids for which the row is stronger evidence than tier 3.
    """
    valid_logs = logs.where("user_id IS NOT NULL AND timestamp IS NOT NULL")
    classified_logs = valid_logs.withColumn("evidence_tier", evidence_tier(rules))
    tags = when(expr(f"evidence_tier < {NEARBY_TIER}"), extract_assignment_ids(rules))
    return classified_logs.withColumns(
        {"at_us": to_micros("timestamp"), "tags": tags.otherwise(array())}
    ).selectExpr("user_id", "at_us", "id", "evidence_tier", "tags", *details)
