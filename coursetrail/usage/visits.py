"""Sessionize user activity into visits separated by an inactivity gap."""

from pyspark.sql import DataFrame

from coursetrail.functions.columns import named_exprs
from coursetrail.functions.times import MINUTE_US, floor_to, to_micros
from coursetrail.operators.spans import number_islands, with_span_times

INACTIVITY_GAP_MINUTES = 30


def activity_visits(
    logs: DataFrame, gap_minutes: int = INACTIVITY_GAP_MINUTES
) -> DataFrame:
    """Return each user's numbered visits. A gap longer than ``gap_minutes`` starts a new visit."""
    visits = merge_into_visits(build_activity_spans(logs, gap_minutes), gap_minutes)
    return with_span_times(visits).select(
        "user_id", "visit_no", "started_at", "ended_at", "log_rows", "participations"
    )


def build_activity_spans(logs: DataFrame, gap_minutes: int) -> DataFrame:
    """Pre-aggregate logs to one span per user and time bucket.

    The bucket width equals the inactivity gap, so a bucket never holds rows from two visits. This
    limits skew: even a bot produces only a few dozen rows per day.
    """
    return (
        logs.where("user_id IS NOT NULL AND timestamp IS NOT NULL")
        .select("id", "user_id", "participated", to_micros("timestamp").alias("at_us"))
        .distinct()
        .groupBy("user_id", floor_to("at_us", gap_minutes * MINUTE_US).alias("slot"))
        .agg(
            *named_exprs(
                from_us="min(at_us)",
                to_us="max(at_us)",
                log_rows="count(*)",
                participations="count_if(participated = 1)",
            )
        )
        .drop("slot")
    )


def merge_into_visits(spans: DataFrame, gap_minutes: int) -> DataFrame:
    """Merge each user's spans, or existing visits, that are at most ``gap_minutes`` apart."""
    return (
        number_islands(spans, ["user_id"], gap_minutes * MINUTE_US, "visit_no")
        .groupBy("user_id", "visit_no")
        .agg(
            *named_exprs(
                from_us="min(from_us)",
                to_us="max(to_us)",
                log_rows="sum(log_rows)",
                participations="sum(participations)",
            )
        )
    )
