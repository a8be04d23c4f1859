"""Sort-based matching for cases where a pairwise join would be too expensive.

Web requests are partitioned into *lanes*. Each request goes to its user's general lane, plus one
lane per assignment for which it is stronger evidence. A submission's best match is its nearest
neighbour in one of its three lanes, so cost stays linear however many submissions share candidates.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from coursetrail.functions.columns import named_exprs
from coursetrail.functions.evidence import (
    NEARBY_TIER,
    PARTICIPATION_TIER,
    SUBMIT_TIER,
    MatchRules,
)
from coursetrail.operators.joins import lookup_join
from coursetrail.operators.nearest import (
    with_time_bucket,
    explode_window_buckets,
    find_nearest_events,
)

LANE_KEYS = ("user_id", "match_tier", "lane")
USER_BUCKET_KEYS = ["user_id", "bucket"]


def count_probes_per_bucket(probes: DataFrame, rules: MatchRules) -> DataFrame:
    """Count the submissions probing each user and time bucket, with their assignment id range."""
    agg_exprs = named_exprs(
        reached="count(*)", lowest="min(assignment_id)", highest="max(assignment_id)"
    )
    return (
        explode_window_buckets(probes, rules.window_us)
        .groupBy(*USER_BUCKET_KEYS)
        .agg(*agg_exprs)
    )


def assign_logs_to_lanes(
    classified_logs: DataFrame,
    bucket_stats: DataFrame,
    rules: MatchRules,
    details: Sequence[str],
) -> DataFrame:
    """Explode logs in the ``bucket_stats`` buckets into one row per lane that may be probed."""
    return (
        lookup_join(
            with_time_bucket(classified_logs, rules.window_us),
            bucket_stats,
            USER_BUCKET_KEYS,
        )
        .selectExpr("*", "explode(array(NULL) || tags) AS tag")
        .where("tag IS NULL OR (tag >= lowest AND tag <= highest)")
        .selectExpr(
            "user_id",
            f"if(tag IS NULL, {NEARBY_TIER}, evidence_tier) AS match_tier",
            "ifnull(tag, 0L) AS lane",
            "at_us",
            "id",
            *details,
        )
    )


def find_nearest_in_lanes(
    probes: DataFrame, lanes: DataFrame, rules: MatchRules, details: Sequence[str]
) -> DataFrame:
    """Find the nearest request in each of a submission's lanes.

    The result includes each submission's best match for this or any narrower window.
    """
    lane_probes = probes.selectExpr(
        "*",
        f"""stack(3, {SUBMIT_TIER}, assignment_id,
                     {PARTICIPATION_TIER}, assignment_id,
                     {NEARBY_TIER}, 0L) AS (match_tier, lane)""",
    )
    nearest = find_nearest_events(lane_probes, lanes, LANE_KEYS, rules.window_us).where(
        "event IS NOT NULL"
    )
    return nearest.selectExpr(
        "submission_id",
        "match_tier",
        "event.id AS log_id",
        "event.at_us - at_us AS offset_us",
        *(f"event.{column}" for column in details),
    )


def with_best_match_lane(matches: DataFrame) -> DataFrame:
    """Add the ``lane`` that contains all candidates in each match's tier."""
    return matches.selectExpr(
        "*", f"if(match_tier = {NEARBY_TIER}, 0L, assignment_id) AS lane"
    )
