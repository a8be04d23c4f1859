"""Find the web request most likely to have created each submission.

The user's requests within the window are ranked by strongest tier, then smallest time distance,
earliest time and lowest id. This is a heuristic: a tier 3 match is based only on proximity in time.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from coursetrail.functions.evidence import DEFAULT_RULES, MatchRules
from coursetrail.functions.times import abs_diff_micros
from coursetrail.matching.candidates import (
    attach_candidates,
    candidate_order,
    join_candidate_pairs,
)
from coursetrail.matching.inputs import (
    ADDRESS_COLUMNS,
    classify_log_evidence,
    build_submission_probes,
)
from coursetrail.matching.lanes import (
    USER_BUCKET_KEYS,
    count_probes_per_bucket,
    assign_logs_to_lanes,
    find_nearest_in_lanes,
)
from coursetrail.operators.nearest import explode_window_buckets
from coursetrail.operators.ranking import first_per_key

MATCH_COLUMNS = (
    "submission_id",
    "match_tier",
    "log_id",
    "log_time",
    "remote_ip",
    "distance_us",
)

# Limits join fan-out: the maximum number of submissions paired with a single web request.
MAX_PAIRWISE_SUBMISSIONS = 16


def best_match(
    submissions: DataFrame,
    logs: DataFrame,
    rules: MatchRules = DEFAULT_RULES,
    details: Sequence[str] = ADDRESS_COLUMNS,
) -> DataFrame:
    """Add the best-matching web request to each eligible submission.

    Adds ``match_tier``, ``log_id``, ``log_time``, ``offset_us``, ``distance_us`` and the log
    columns in ``details``. Unmatched submissions get tier 3 and nulls in the other added columns.
    """
    return attach_best_match(
        submissions,
        select_best_matches(shortlist_candidates(submissions, logs, rules, details)),
    )


def shortlist_candidates(
    submissions: DataFrame, logs: DataFrame, rules: MatchRules, details: Sequence[str]
) -> DataFrame:
    """Return candidates that include each submission's best match for this or any narrower window.

    Most users submit only a few items at a time, so their candidates come from a pairwise join.
    In skewed buckets, where one user has many submissions, that would cost submissions times
    requests, so a sort-based search finds the same matches. Both paths scale linearly.
    """
    probes = build_submission_probes(submissions)
    classified_logs = classify_log_evidence(logs, rules, details)
    bucketed_probes = explode_window_buckets(probes, rules.window_us)
    skewed_buckets = count_probes_per_bucket(probes, rules).where(
        f"reached > {MAX_PAIRWISE_SUBMISSIONS}"
    )
    if skewed_buckets.isEmpty():
        return join_candidate_pairs(bucketed_probes, classified_logs, rules, details)
    regular_probes = bucketed_probes.join(skewed_buckets, USER_BUCKET_KEYS, "left_anti")
    skewed_probes = bucketed_probes.join(
        skewed_buckets, USER_BUCKET_KEYS, "left_semi"
    ).drop("bucket")
    lanes = assign_logs_to_lanes(classified_logs, skewed_buckets, rules, details)
    regular_candidates = join_candidate_pairs(
        regular_probes, classified_logs, rules, details
    )
    return regular_candidates.unionByName(
        find_nearest_in_lanes(skewed_probes, lanes, rules, details)
    )


def select_best_matches(candidates: DataFrame) -> DataFrame:
    """Return the top-ranked candidate for each submission."""
    return first_per_key(candidates, ["submission_id"], candidate_order())


def attach_best_match(submissions: DataFrame, best_matches: DataFrame) -> DataFrame:
    """Join best matches to their submissions and derive ``log_time`` and ``distance_us``."""
    return (
        attach_candidates(submissions, best_matches)
        .withColumn(
            "log_time", expr("submitted_at + offset_us * INTERVAL 1 MICROSECOND")
        )
        .withColumn("distance_us", abs_diff_micros("log_time", "submitted_at"))
    )
