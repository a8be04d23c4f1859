"""Detect students who repeatedly submit from the same IP at around the same time."""

from pyspark.sql import DataFrame

from coursetrail.functions.columns import named_exprs
from coursetrail.functions.evidence import NEARBY_TIER, is_external_tool
from coursetrail.functions.times import MINUTE_US
from coursetrail.matching.inputs import with_submit_time
from coursetrail.operators.joins import lookup_join, tiled_join
from coursetrail.operators.nearest import explode_window_buckets, find_nearest_events
from coursetrail.storage.scratch import materialize

_BUCKET_KEYS = ["assignment_id", "remote_ip", "bucket"]


def shared_address_submissions(
    matches: DataFrame, max_gap_minutes: int = 10
) -> DataFrame:
    """Find user pairs who submitted multiple assignments from one IP within ``max_gap_minutes``."""
    radius_us = max_gap_minutes * MINUTE_US
    confident_matches = matches.where(f"match_tier < {NEARBY_TIER} AND remote_ip <> ''")
    submissions = materialize(
        with_submit_time(
            confident_matches.where(~is_external_tool("submission_type"))
        ).select("user_id", "assignment_id", "remote_ip", "at_us")
    )
    probes = _find_candidate_pairs(submissions, radius_us).join(
        submissions.distinct().withColumnRenamed("user_id", "user_a"),
        ["user_a", "assignment_id"],
    )
    peer_submissions = submissions.withColumnRenamed("user_id", "user_b").selectExpr(
        "*", "0 AS id"
    )
    return (
        find_nearest_events(
            probes,
            peer_submissions,
            ["user_b", "assignment_id", "remote_ip"],
            radius_us,
        )
        .where("event IS NOT NULL")
        .groupBy("user_a", "user_b")
        .agg(
            *named_exprs(
                assignments="count(DISTINCT assignment_id)",
                addresses="count(DISTINCT remote_ip)",
                closest_us="min(abs(event.at_us - at_us))",
            )
        )
        .where("assignments >= 2")
    )


def _find_candidate_pairs(submissions: DataFrame, radius_us: int) -> DataFrame:
    """Return ``user_a, user_b, assignment_id`` rows covering all qualifying pairs' co-occurrences.

    Prefix filtering avoids generating every pair for a large group, such as an exam hall behind one
    gateway. With assignments ordered by their largest bucket, a pair that co-occurs twice does so
    at least once before either user's last assignment. Pairs are therefore generated only from the
    earlier assignments. The only assignment this can miss, the lesser of the two users' last ones,
    is added back for each candidate pair.
    """
    bucket_users = (
        explode_window_buckets(submissions, radius_us // 2)
        .select(*_BUCKET_KEYS, "user_id")
        .distinct()
    )
    shared_buckets = bucket_users.groupBy(*_BUCKET_KEYS).count().where("count > 1")
    shared_bucket_users = lookup_join(bucket_users, shared_buckets, _BUCKET_KEYS)
    max_bucket_sizes = shared_buckets.groupBy("assignment_id").agg(
        *named_exprs(crowd="max(count)")
    )
    last_assignments = (
        lookup_join(shared_bucket_users, max_bucket_sizes, ["assignment_id"])
        .groupBy("user_id")
        .agg(*named_exprs(last="max(struct(crowd, assignment_id))"))
    )
    prefix_rows = materialize(
        lookup_join(shared_bucket_users, last_assignments, ["user_id"]).where(
            "assignment_id <> last.assignment_id"
        )
    )
    left = prefix_rows.selectExpr(*_BUCKET_KEYS, "user_id AS user_a", "last AS last_a")
    right = prefix_rows.selectExpr(*_BUCKET_KEYS, "user_id AS user_b", "last AS last_b")
    assignments_expr = "explode(array(assignment_id, least(last_a, last_b).assignment_id)) AS assignment_id"
    pairs = tiled_join(left, right, _BUCKET_KEYS).where("user_a < user_b")
    return pairs.selectExpr("user_a", "user_b", assignments_expr).distinct()
