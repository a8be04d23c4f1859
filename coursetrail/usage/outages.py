"""Detect platform outages and the submission attempts they affected."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import explode, expr, sequence

from coursetrail.functions.columns import named_exprs
from coursetrail.functions.evidence import DEFAULT_RULES, MatchRules
from coursetrail.functions.times import HOUR_US, MINUTE_US, floor_to, to_micros
from coursetrail.matching.claims import match_submit_attempts
from coursetrail.operators.spans import number_islands, with_span_times
from coursetrail.storage.scratch import materialize

SERVER_ERROR = "http_status BETWEEN 500 AND 599"


def outage_windows(
    logs: DataFrame,
    bucket_minutes: int = 15,
    min_errors: int = 3,
    min_error_rate: float = 0.25,
) -> DataFrame:
    """Merge adjacent time buckets that meet the 5xx count and rate thresholds into outages."""
    bucket_us = bucket_minutes * MINUTE_US
    request_counts = materialize(
        logs.where("timestamp IS NOT NULL")
        .withColumn("from_us", floor_to(to_micros("timestamp"), bucket_us))
        .selectExpr("id", "from_us", "user_id", f"{SERVER_ERROR} AS failed")
        .groupBy(
            "from_us", "failed", *named_exprs(affected="if(failed, user_id, NULL)")
        )
        .agg(*named_exprs(requests="count(DISTINCT id)"))
    )
    agg_exprs = {"log_rows": "sum(requests)", "errors": "sum(if(failed, requests, 0))"}
    outage_buckets = (
        request_counts.groupBy("from_us")
        .agg(*named_exprs(**agg_exprs))
        .where(f"errors >= {min_errors} AND errors >= {min_error_rate} * log_rows")
        .selectExpr("from_us", f"from_us + {bucket_us} AS to_us")
    )
    # This is the only unpartitioned step. Its input is bounded: at most one row per time bucket.
    islands = number_islands(outage_buckets, [], 0, "run")
    agg_exprs["users_affected"] = "count(DISTINCT affected)"
    outages = (
        request_counts.join(islands, "from_us")
        .groupBy("run")
        .agg(*named_exprs(from_us="min(from_us)", to_us="max(to_us)", **agg_exprs))
    )
    return with_span_times(outages).select("started_at", "ended_at", *agg_exprs)


def outage_claims(
    outages: DataFrame,
    eligible_submissions: DataFrame,
    logs: DataFrame,
    rules: MatchRules = DEFAULT_RULES,
) -> DataFrame:
    """Find students whose submit attempts failed with a server error during one of ``outages``.

    Returns one row per outage, user and assignment, with the time of the next submission after the
    first failure, if any. Even a short delay can miss a deadline, so every case is included;
    ``recorded`` indicates whether every failed attempt has a submission within the match window.
    """
    hours = sequence(expr(f"from_us DIV {HOUR_US}"), expr(f"to_us DIV {HOUR_US}"))
    outages_by_hour = outages.select(
        "started_at",
        to_micros("started_at").alias("from_us"),
        to_micros("ended_at").alias("to_us"),
    ).withColumn("hour", explode(hours))
    return (
        match_submit_attempts(eligible_submissions, logs.where(SERVER_ERROR), rules)
        .withColumn("at_us", to_micros("log_time"))
        .join(
            outages_by_hour,
            expr(f"at_us DIV {HOUR_US} = hour AND at_us >= from_us AND at_us < to_us"),
        )
        .groupBy(
            *named_exprs(outage_started_at="started_at"), "user_id", "assignment_id"
        )
        .agg(
            *named_exprs(
                attempts="count(*)",
                first_attempt_at="min(log_time)",
                next_submitted_at="min(next_submitted_at)",
                recorded="every(recorded)",
            )
        )
    )
