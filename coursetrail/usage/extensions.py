"""Deadline extensions that compensate for time lost to outages."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode, expr, lit, sequence, when

from coursetrail.functions.columns import named_exprs
from coursetrail.functions.evidence import (
    DEFAULT_RULES,
    MatchRules,
    is_submit_route,
    extract_primary_assignment_id,
)
from coursetrail.functions.times import (
    DAY_US,
    HOUR_US,
    floor_to,
    from_micros,
    to_micros,
)
from coursetrail.operators.joins import broadcast_if_small, lookup_join
from coursetrail.operators.ranges import sum_over_ranges
from coursetrail.storage.scratch import materialize, materialize_with_count
from coursetrail.usage.outages import SERVER_ERROR

_USER_ASSIGNMENT_KEYS = ["user_id", "assignment_id"]
_OUTPUT_COLUMNS = [
    *_USER_ASSIGNMENT_KEYS,
    "course_id",
    "due_at",
    "submitted_at",
    "status",
]
_OUTAGE_ROW_BYTES = 64


def outage_extensions(
    work_status: DataFrame,
    outages: DataFrame,
    logs: DataFrame,
    lookback_hours: int = 24,
    rules: MatchRules = DEFAULT_RULES,
) -> DataFrame:
    """Compute extensions for late and missing work affected by ``outages`` before its deadline.

    ``lost_us`` is the downtime within the ``lookback_hours`` before the deadline. ``new_due_at``
    adds it to the deadline or to the end of the last overlapping outage, whichever is later.
    ``covered`` indicates whether the work was submitted by then. As evidence, ``errors`` counts the
    student's server errors during that downtime, and ``failed_submits`` counts those that were
    submit requests for this assignment. Intervals are start-inclusive and end-exclusive.

    Downtime is computed once per deadline and errors are counted with cumulative sums, so neither
    large courses nor high-traffic accounts cause join fan-out.
    """
    outage_days = _explode_outage_days(outages)
    due_us = to_micros("due_at")
    window_bounds = {"from_us": due_us - lookback_hours * HOUR_US, "until_us": due_us}
    overdue_work = materialize(
        work_status.where("status <> 'on_time'")
        .select(*_OUTPUT_COLUMNS)
        .withColumns(window_bounds)
    )
    downtime = _compute_outage_overlap(
        overdue_work.select(*window_bounds).distinct(), outage_days
    )
    extensions = materialize(lookup_join(overdue_work, downtime, ["until_us"]))
    errors = materialize(_get_outage_errors(logs, outage_days, rules))
    probes = extensions.select(*_USER_ASSIGNMENT_KEYS, *window_bounds)
    failed_submits = (
        errors.join(probes, _USER_ASSIGNMENT_KEYS)
        .where("at_us >= from_us AND at_us < until_us")
        .groupBy(*_USER_ASSIGNMENT_KEYS)
        .agg(*named_exprs(failed_submits="count(*)"))
    )
    return (
        extensions.join(
            sum_over_ranges(probes, errors, ["user_id"], {"errors": "1"}),
            _USER_ASSIGNMENT_KEYS,
        )
        .join(failed_submits, _USER_ASSIGNMENT_KEYS, "left")
        .selectExpr(
            *_OUTPUT_COLUMNS,
            "lost_us",
            "new_due_at",
            "(submitted_at <= new_due_at) IS TRUE AS covered",
            "errors",
            "ifnull(failed_submits, 0) AS failed_submits",
        )
    )


def _explode_outage_days(outages: DataFrame) -> DataFrame:
    """Explode each outage (``down_us`` to ``up_us``) into one row per ``day`` that it spans."""
    spans = outages.select(to_micros("started_at"), to_micros("ended_at")).toDF(
        "down_us", "up_us"
    )
    outage_days, row_count = materialize_with_count(
        _explode_by_day(spans, "down_us", "up_us")
    )
    return broadcast_if_small(outage_days, row_count * _OUTAGE_ROW_BYTES)


def _explode_by_day(spans: DataFrame, start_col: str, end_col: str) -> DataFrame:
    days = sequence(floor_to(start_col, DAY_US), col(end_col), lit(DAY_US))
    return spans.withColumn("day", explode(days))


def _compute_outage_overlap(
    lookback_windows: DataFrame, outage_days: DataFrame
) -> DataFrame:
    """Sum downtime per deadline, clipping overlaps by day to avoid double-counting at midnight."""
    overlap_expr = (
        f"least(until_us, up_us, day + {DAY_US}) - greatest(from_us, down_us, day)"
    )
    new_due_at = from_micros(expr("greatest(until_us, max(up_us)) + sum(overlap)"))
    return (
        _explode_by_day(lookback_windows, "from_us", "until_us")
        .join(outage_days, "day")
        .withColumn("overlap", expr(overlap_expr))
        .where("overlap > 0")
        .groupBy("until_us")
        .agg(F.sum("overlap").alias("lost_us"), new_due_at.alias("new_due_at"))
    )


def _get_outage_errors(
    logs: DataFrame, outage_days: DataFrame, rules: MatchRules
) -> DataFrame:
    """Return users' server errors during outages. Only submit requests get an ``assignment_id``."""
    assignment_id = when(is_submit_route(rules), extract_primary_assignment_id()).alias(
        "assignment_id"
    )
    return (
        logs.where(f"{SERVER_ERROR} AND user_id IS NOT NULL")
        .select("id", "user_id", to_micros("timestamp").alias("at_us"), assignment_id)
        .withColumn("day", floor_to("at_us", DAY_US))
        .join(outage_days, "day")
        .where("at_us >= down_us AND at_us < up_us")
        .select("id", "at_us", *_USER_ASSIGNMENT_KEYS)
        .distinct()
    )
