"""Quality metrics and reliability checks for matches."""

from collections.abc import Sequence
from dataclasses import replace

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat_ws, expr, greatest, lit, sha2, when

from coursetrail.functions.columns import named_exprs, null_if_empty
from coursetrail.functions.evidence import (
    DEFAULT_RULES,
    NEARBY_TIER,
    MatchRules,
    evidence_tier,
    extract_assignment_ids,
)
from coursetrail.functions.times import MINUTE_US
from coursetrail.matching.best import (
    best_match,
    select_best_matches,
    shortlist_candidates,
)
from coursetrail.matching.courses import join_assignment_course
from coursetrail.matching.inputs import (
    ADDRESS_COLUMNS,
    classify_log_evidence,
    build_submission_probes,
)
from coursetrail.matching.lanes import (
    LANE_KEYS,
    count_probes_per_bucket,
    assign_logs_to_lanes,
    find_nearest_in_lanes,
    with_best_match_lane,
)
from coursetrail.operators.joins import lookup_join
from coursetrail.operators.medians import exact_median
from coursetrail.operators.ranges import count_distinct_nearby
from coursetrail.operators.ranking import top_per_key
from coursetrail.storage.scratch import materialize

COMPARED_WINDOWS = (1, 5, 10, 20, 60)

_TIER_COUNTS = {
    "tier_1": "count_if(match_tier = 1)",
    "tier_2": "count_if(match_tier = 2)",
    "tier_3": "count_if(match_tier = 3 AND log_id IS NOT NULL)",
    "unmatched": "count_if(log_id IS NULL)",
}


def summarize_quality_by_course(
    matches: DataFrame, assignments: DataFrame, courses: DataFrame
) -> DataFrame:
    """Return submission counts by match tier and the median time distance for each course."""
    course_matches = materialize(
        join_assignment_course(matches, assignments, courses).select(
            "course_id", "course_name", "match_tier", "log_id", "distance_us"
        )
    )
    counts = course_matches.groupBy("course_id", "course_name").agg(
        *named_exprs(submissions="count(*)", **_TIER_COUNTS)
    )
    medians = exact_median(
        course_matches, ["course_id"], "distance_us", "median_distance_us"
    )
    return counts.join(medians, "course_id", "left")


def compute_window_sensitivity(
    submissions: DataFrame,
    logs: DataFrame,
    rules: MatchRules = DEFAULT_RULES,
    windows: Sequence[int] = COMPARED_WINDOWS,
) -> DataFrame:
    """Count matches by tier, and changed best matches, per window size and submission type.

    Logs are searched once with the widest window, and that shortlist is reused for narrower ones.
    """
    window_minutes = sorted({*windows, rules.window_minutes})
    widest_rules = replace(rules, window_minutes=window_minutes[-1])
    sort_key = "struct(match_tier, abs(offset_us), offset_us, log_id)"
    agg_exprs = {
        f"within_{width}": f"min(if(abs(offset_us) <= {width * MINUTE_US}, {sort_key}, NULL))"
        for width in window_minutes
    }
    best_matches = (
        shortlist_candidates(submissions, logs, widest_rules, ())
        .groupBy("submission_id")
        .agg(*named_exprs(**agg_exprs))
    )
    stack_args = ", ".join(f"{width}, within_{width}" for width in window_minutes)
    matches_by_window = (
        submissions.join(best_matches, "submission_id", "left")
        .selectExpr(
            "submission_type",
            f"within_{rules.window_minutes}.log_id AS usual_log_id",
            f"stack({len(window_minutes)}, {stack_args}) AS (window_minutes, winner)",
        )
        .selectExpr("*", "winner.match_tier", "winner.log_id")
    )
    return matches_by_window.groupBy("window_minutes", "submission_type").agg(
        *named_exprs(
            **_TIER_COUNTS, changed="count_if(log_id IS DISTINCT FROM usual_log_id)"
        )
    )


def url_prefix_false_matches(
    submissions: DataFrame, logs: DataFrame, rules: MatchRules = DEFAULT_RULES
) -> DataFrame:
    """Find submissions whose match changes when URLs must contain the exact assignment id.

    Strict matching can only demote candidates, so a best match with the exact assignment id is
    unaffected. Only the few remaining submissions are rematched.
    """
    loose_rules = replace(rules, strict_url=False)
    strict_rules = replace(rules, strict_url=True)
    exact_ids = when(
        evidence_tier(rules) < NEARBY_TIER, extract_assignment_ids(strict_rules)
    )
    loose_matches = best_match(
        submissions,
        logs.withColumn("in_full", exact_ids),
        loose_rules,
        [*ADDRESS_COLUMNS, "in_full"],
    )
    prefix_matches = materialize(
        loose_matches.where(
            f"match_tier < {NEARBY_TIER} AND NOT array_contains(in_full, assignment_id)"
        )
        .drop("in_full", "offset_us")
        .withColumnsRenamed(
            {
                "log_id": "loose_log_id",
                "match_tier": "loose_tier",
                "remote_ip": "loose_ip",
            }
        )
    )
    return best_match(prefix_matches, logs, strict_rules).selectExpr(
        "submission_id",
        "loose_log_id",
        "loose_tier",
        "log_id AS strict_log_id",
        "match_tier AS strict_tier",
        "loose_ip IS DISTINCT FROM remote_ip AS address_changed",
    )


def ambiguous_matches(
    submissions: DataFrame, logs: DataFrame, rules: MatchRules = DEFAULT_RULES
) -> DataFrame:
    """Find matches with ties, multiple IPs in their tier, or a request shared across assignments."""
    probes = build_submission_probes(submissions)
    classified_logs = classify_log_evidence(logs, rules, ADDRESS_COLUMNS)
    lane_logs = assign_logs_to_lanes(
        classified_logs, count_probes_per_bucket(probes, rules), rules, ADDRESS_COLUMNS
    )
    lanes = materialize(lane_logs.distinct())
    top_candidates = select_best_matches(
        find_nearest_in_lanes(probes, lanes.drop(*ADDRESS_COLUMNS), rules, ())
    )
    best_matches = materialize(
        with_best_match_lane(probes.join(top_candidates, "submission_id"))
    )
    lanes_with_ip = lanes.withColumn("ip", null_if_empty("remote_ip"))
    ip_counts = count_distinct_nearby(
        best_matches, lanes_with_ip, LANE_KEYS, rules.window_us, "ip", "addresses"
    )
    assignments_per_log = best_matches.groupBy("log_id").agg(
        *named_exprs(assignments_won="count(DISTINCT assignment_id)")
    )
    ambiguity_cols = ("tied_rows", "addresses", "assignments_won")
    return (
        lookup_join(ip_counts, assignments_per_log, ["log_id"])
        .join(_count_ties(best_matches, lanes), "submission_id")
        .where(greatest(*ambiguity_cols) > 1)
        .select("submission_id", "log_id", "match_tier", *ambiguity_cols)
    )


def _count_ties(best_matches: DataFrame, lanes: DataFrame) -> DataFrame:
    """Count candidates with the same tier and time distance as each best match.

    Ties can occur at only two timestamps: the submission time plus or minus that distance.
    """
    tie_times = expr(
        "explode(array_distinct(array(at_us - offset_us, at_us + offset_us)))"
    )
    return (
        best_matches.withColumn("at_us", tie_times)
        .join(lanes.groupBy(*LANE_KEYS, "at_us").count(), [*LANE_KEYS, "at_us"])
        .groupBy("submission_id")
        .agg(*named_exprs(tied_rows="sum(count)"))
    )


def sample_matches(
    matches: DataFrame, sample_size: int = 25, seed: str = "review"
) -> DataFrame:
    """Draw a stratified sample by tier and submission type, with weights summing to stratum size.

    Submissions are ordered by a hash of ``seed`` and their id, so the sample is deterministic
    regardless of input order or partitioning.
    """
    stratum_cols = ["match_tier", "submission_type"]
    matched = materialize(
        matches.where("log_id IS NOT NULL").select(
            "submission_id", *stratum_cols, "log_id"
        )
    )
    sort_key = sha2(concat_ws(":", lit(seed), "submission_id"), 256)
    sampled = top_per_key(matched, stratum_cols, [sort_key], sample_size, "draw_no")
    weight = col("count") / F.max("draw_no").over(Window.partitionBy(*stratum_cols))
    return sampled.join(matched.groupBy(*stratum_cols).count(), stratum_cols).select(
        *sampled.columns, weight.alias("weight")
    )
