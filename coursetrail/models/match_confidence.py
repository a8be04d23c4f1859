"""Estimate the probability that a match based only on time proximity has the correct IP address."""

from pyspark.ml.feature import VectorAssembler
from pyspark.sql import DataFrame

from coursetrail.functions.columns import named_exprs
from coursetrail.functions.evidence import (
    DEFAULT_RULES,
    NEARBY_TIER,
    SUBMIT_TIER,
    MatchRules,
    extract_primary_assignment_id,
)
from coursetrail.functions.times import MINUTE_US, SECOND_US
from coursetrail.matching.best import best_match
from coursetrail.matching.inputs import (
    ADDRESS_COLUMNS,
    classify_log_evidence,
    build_submission_probes,
    with_submit_time,
)
from coursetrail.matching.lanes import count_probes_per_bucket, assign_logs_to_lanes
from coursetrail.models.probability import with_probability
from coursetrail.operators.nearest import (
    filter_by_probe_buckets,
    find_nearest_events_excluding,
)
from coursetrail.operators.ranges import sum_over_ranges
from coursetrail.storage.scratch import materialize

# ``weak`` is the best tier 3 candidate and ``facing`` the nearest on the submission's other side.
_FEATURES = {
    "distance": f"log1p(abs(weak.at_us - at_us) / {SECOND_US})",
    "minutes": f"abs(weak.at_us - at_us) / {MINUTE_US}",
    "comes_after": "if(weak.at_us > at_us, 1, 0)",
    "same_work": "if(weak.about = assignment_id, 1, 0)",
    "other_work": "if(weak.about <> assignment_id, 1, 0)",
    "confirmed": "if(facing.remote_ip = weak.remote_ip, 1, 0)",
    "contradicted": "if(facing.remote_ip NOT IN ('', weak.remote_ip), 1, 0)",
    "two_sessions": "if(facing.session_id <> weak.session_id, 1, 0)",
    "company": "ln(candidates)",
    "agreement": "at_address / candidates",
    "unanimous": "if(at_address = candidates, 1, 0)",
}


def estimate_match_confidence(
    eligible: DataFrame, logs: DataFrame, rules: MatchRules = DEFAULT_RULES
) -> DataFrame:
    """Estimate the probability that the best tier 3 candidate has the correct IP address.

    Tier 1 matches provide the labels, with every fifth submission id held out for testing. The
    features exclude higher-tier evidence, so the model can be applied to tier 3 matches.
    """
    role_sql = f"""CASE WHEN match_tier = {NEARBY_TIER} THEN 'apply'
                    WHEN submission_id % 5 = 0 THEN 'test' ELSE 'train' END"""
    label_sql = f"if(match_tier = {SUBMIT_TIER}, weak.remote_ip = remote_ip, NULL)"
    nearby_logs = materialize(_filter_nearby_logs(eligible, logs, rules))
    weak_candidates = materialize(
        _with_weak_candidates(best_match(eligible, logs, rules), nearby_logs, rules)
    )
    model_columns = named_exprs(role=role_sql, label=label_sql, **_FEATURES)
    rows = materialize(
        _with_address_agreement(weak_candidates, nearby_logs, rules).select(
            "submission_id", *model_columns
        )
    )
    training = rows.where("role = 'train'").selectExpr("*", "1 AS weight")
    encoder = VectorAssembler(inputCols=list(_FEATURES), outputCol="features")
    return with_probability(rows, training, encoder, prior_strength=5).drop(*_FEATURES)


def _filter_nearby_logs(
    eligible: DataFrame, logs: DataFrame, rules: MatchRules
) -> DataFrame:
    detail_columns = ["remote_ip", "session_id", "about"]
    classified_logs = classify_log_evidence(
        logs.withColumn("about", extract_primary_assignment_id()), rules, detail_columns
    )
    return filter_by_probe_buckets(
        classified_logs, build_submission_probes(eligible), ["user_id"], rules.window_us
    ).distinct()


def _with_weak_candidates(
    best_matches: DataFrame, nearby_logs: DataFrame, rules: MatchRules
) -> DataFrame:
    """Return tier 1 and tier 3 matches with their ``weak`` and ``facing`` candidates."""
    matches = (
        with_submit_time(best_matches)
        .where(f"match_tier IN ({SUBMIT_TIER}, {NEARBY_TIER}) AND remote_ip <> ''")
        .select(
            "submission_id",
            "user_id",
            "assignment_id",
            "at_us",
            "match_tier",
            "remote_ip",
        )
    )
    sort_key_sql = "struct(abs(event.at_us - at_us), event.at_us, event.id, event)"
    return (
        find_nearest_events_excluding(
            matches, nearby_logs, ["user_id"], rules.window_us, avoid="assignment_id"
        )
        .where("event IS NOT NULL")
        .groupBy(*matches.columns)
        .agg(
            *named_exprs(
                earlier=f"min(if(event.at_us <= at_us, {sort_key_sql}, NULL))",
                later=f"min(if(event.at_us > at_us, {sort_key_sql}, NULL))",
            )
        )
        .selectExpr(
            "*",
            "least(earlier, later).event AS weak",
            "if(earlier <> later, greatest(earlier, later).event, NULL) AS facing",
        )
        .where("weak.remote_ip <> ''")
        .drop("earlier", "later")
    )


def _with_address_agreement(
    weak_candidates: DataFrame, nearby_logs: DataFrame, rules: MatchRules
) -> DataFrame:
    """Count tier 3 ``candidates`` with an IP, and those sharing the best one's IP (``at_address``).

    The tier 3 count is all requests in the window minus those that are higher-tier evidence. An
    empty address is a wildcard that matches any IP.
    """
    events = (
        assign_logs_to_lanes(
            nearby_logs.where("remote_ip <> ''"),
            count_probes_per_bucket(weak_candidates, rules),
            rules,
            ADDRESS_COLUMNS,
        )
        .selectExpr("*", f"if(match_tier = {NEARBY_TIER}, 1, -1) AS sign")
        .selectExpr("*", "explode(array('', remote_ip)) AS address")
    )
    probes = weak_candidates.selectExpr(
        "*", "stack(2, 1, 0L, -1, assignment_id) AS (sign, lane)"
    ).selectExpr(
        "submission_id",
        "user_id",
        "sign",
        "lane",
        "explode(array('', weak.remote_ip)) AS address",
        f"at_us - {rules.window_us} AS from_us",
        f"at_us + {rules.window_us} + 1 AS until_us",
    )
    counts = (
        sum_over_ranges(
            probes, events, ["user_id", "sign", "lane", "address"], {"signed": "sign"}
        )
        .groupBy("submission_id")
        .agg(
            *named_exprs(
                candidates="sum(if(address = '', signed, 0))",
                at_address="sum(if(address = '', 0, signed))",
            )
        )
    )
    return weak_candidates.join(counts, "submission_id")
