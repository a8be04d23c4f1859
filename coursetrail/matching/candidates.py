"""Generate and rank match candidates: the submitting user's web requests within the time window."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import asc_nulls_last, col, expr, row_number

from coursetrail.functions.evidence import (
    DEFAULT_RULES,
    NEARBY_TIER,
    MatchRules,
    match_tier,
)
from coursetrail.functions.times import SECOND_US
from coursetrail.matching.inputs import (
    ADDRESS_COLUMNS,
    classify_log_evidence,
    build_submission_probes,
)
from coursetrail.operators.joins import lookup_join, tiled_join
from coursetrail.operators.nearest import (
    with_time_bucket,
    explode_window_buckets,
    filter_by_probe_buckets,
)
from coursetrail.operators.running import total, with_running_aggregates
from coursetrail.storage.scratch import (
    drop_materialized,
    materialize,
    materialize_with_count,
)

_SUBMISSIONS_PER_TILE = 8


def join_candidate_pairs(
    bucketed_probes: DataFrame,
    classified_logs: DataFrame,
    rules: MatchRules,
    details: Sequence[str],
) -> DataFrame:
    """Interval-join submissions to web requests.

    Uses an equi-join on user and time bucket, so a submission is compared only with requests less
    than three windows away, and a high-volume user is spread over as many tasks as buckets.
    """
    pairs = lookup_join(
        _bucket_logs(classified_logs, rules), bucketed_probes, ["user_id", "bucket"]
    )
    return _filter_and_tier_pairs(pairs, rules, details)


def _bucket_logs(classified_logs: DataFrame, rules: MatchRules) -> DataFrame:
    return with_time_bucket(classified_logs, rules.window_us).withColumnRenamed(
        "at_us", "log_us"
    )


def _filter_and_tier_pairs(
    pairs: DataFrame, rules: MatchRules, details: Sequence[str]
) -> DataFrame:
    return (
        pairs.where(f"abs(log_us - at_us) <= {rules.window_us}")
        .withColumn("match_tier", match_tier("evidence_tier", "tags", "assignment_id"))
        .selectExpr(
            "submission_id",
            "match_tier",
            "id AS log_id",
            "log_us - at_us AS offset_us",
            *details,
        )
    )


def candidate_order() -> list[Column]:
    """Return the best-first sort order: tier, then time distance, timestamp and log id."""
    sort_keys = ("match_tier", F.abs("offset_us"), "offset_us", "log_id")
    return [asc_nulls_last(key) for key in sort_keys]


def attach_candidates(submissions: DataFrame, candidates: DataFrame) -> DataFrame:
    """Left-join candidates to their submissions. Unmatched submissions default to tier 3."""
    return submissions.join(candidates, "submission_id", "left").fillna(
        {"match_tier": NEARBY_TIER}
    )


def join_nearby_logs(
    submissions: DataFrame,
    logs: DataFrame,
    rules: MatchRules = DEFAULT_RULES,
    details: Sequence[str] = ADDRESS_COLUMNS,
) -> DataFrame:
    """Join each eligible submission to its distinct candidates, or to nulls if it has none.

    Submissions in a skewed bucket are split into tiles to spread the join across multiple tasks.
    """
    probes = build_submission_probes(submissions)
    nearby_logs = filter_by_probe_buckets(
        classify_log_evidence(logs, rules, details),
        probes,
        ["user_id"],
        rules.window_us,
    )
    bucketed_probes = explode_window_buckets(probes, rules.window_us)
    events = _bucket_logs(nearby_logs.distinct(), rules)
    pairs = tiled_join(
        bucketed_probes, events, ["user_id", "bucket"], _SUBMISSIONS_PER_TILE
    )
    return attach_candidates(submissions, _filter_and_tier_pairs(pairs, rules, details))


def rank_candidates(
    submissions: DataFrame,
    logs: DataFrame,
    rules: MatchRules = DEFAULT_RULES,
    crowd: int = 1 << 16,
) -> DataFrame:
    """Rank all candidates for each eligible submission, with the best match at rank 1.

    ``crowd`` is the skew threshold: a submission with more candidates than this is ranked across
    multiple tasks, with the same result.
    """
    evidence_cols = ("log_id", "match_tier", "offset_us", "remote_ip")
    candidates = materialize(
        join_nearby_logs(submissions, logs, rules).select(
            "submission_id", *evidence_cols
        )
    )
    counts = candidates.groupBy("submission_id").count()
    skewed_keys, num_skewed = materialize_with_count(counts.where(col("count") > crowd))
    if num_skewed:
        regular, skewed = (
            candidates.join(skewed_keys, "submission_id", how)
            for how in ("anti", "semi")
        )
        ranked = _count_higher_ranked(regular).unionByName(
            _count_higher_ranked_in_chunks(skewed, rules)
        )
    else:
        drop_materialized(skewed_keys)
        ranked = _count_higher_ranked(candidates)
    return ranked.selectExpr(
        "submission_id", "better + 1L AS candidate_rank", *evidence_cols
    )


def _count_higher_ranked(candidates: DataFrame) -> DataFrame:
    """Add ``better``, the number of higher-ranked candidates for the same submission."""
    rank_window = Window.partitionBy("submission_id").orderBy(*candidate_order())
    return candidates.withColumn("better", row_number().over(rank_window) - 1)


def _count_higher_ranked_in_chunks(
    candidates: DataFrame, rules: MatchRules
) -> DataFrame:
    """Like :func:`_count_higher_ranked`, but sort each tier and second of distance separately."""
    cost = expr(f"match_tier * {rules.window_us + 1}L + ifnull(abs(offset_us), 0)")
    return with_running_aggregates(
        candidates.withColumn("cost", cost),
        ["submission_id"],
        ["cost", "offset_us", "log_id"],
        before={"better": total("1")},
        chunk=expr(f"cost DIV {SECOND_US}"),
    ).drop("cost")
