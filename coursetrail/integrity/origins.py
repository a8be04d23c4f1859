"""Detect changes in an account's IP address, country and user agent."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, expr, lit

from coursetrail.functions.columns import named_exprs
from coursetrail.functions.evidence import DEFAULT_RULES, NEARBY_TIER, MatchRules
from coursetrail.functions.times import (
    HOUR_US,
    MINUTE_US,
    floor_to,
    from_micros,
    to_micros,
)
from coursetrail.geo.resolve import enrich_geo, with_country
from coursetrail.matching.best import best_match
from coursetrail.matching.inputs import with_submit_time
from coursetrail.operators.joins import (
    lookup_join,
    materialize_distinct_keys,
    union_all,
)
from coursetrail.operators.running import running_max, total, with_running_aggregates
from coursetrail.storage.layout import estimate_write_tasks
from coursetrail.storage.scratch import materialize

_CLIENT_COLUMNS = ("remote_ip", "user_agent")
_NOVELTY_FLAG_COLUMNS = {
    "new_address": "remote_ip",
    "new_agent": "user_agent",
    "new_country": "country",
}


def rapid_country_changes(
    logs: DataFrame, ip_geo: DataFrame, max_gap_minutes: int = 60
) -> DataFrame:
    """Find country changes between a user's consecutive requests at most ``max_gap_minutes`` apart.

    A single shuffle by user and hour serves both deduplication and ordering. The partition count
    scales with the size of the logs, so partition size doesn't grow.
    """
    num_partitions = estimate_write_tasks(logs.sparkSession, logs.count())
    located = with_country(logs, ip_geo, num_partitions).select(
        "user_id", to_micros("timestamp").alias("at_us"), "id", "country"
    )
    # A non-nullable hour is used as the chunk key unchanged, so this partitioning is reused.
    hourly = located.withColumn("hour", coalesce(floor_to("at_us", HOUR_US), lit(0)))
    deduplicated = hourly.repartition(num_partitions, "user_id", "hour").distinct()
    previous_agg = {"previous": running_max("struct(at_us, id, country)")}
    return (
        with_running_aggregates(
            deduplicated,
            ["user_id"],
            ["at_us", "id"],
            before=previous_agg,
            chunk=col("hour"),
        )
        .where(
            f"country <> previous.country AND at_us - previous.at_us <= {max_gap_minutes * MINUTE_US}"
        )
        .withColumn("log_time", from_micros("at_us"))
        .selectExpr(
            "id AS log_id",
            "user_id",
            "log_time",
            "country",
            "previous.id AS previous_log_id",
            "previous.country AS previous_country",
            "at_us - previous.at_us AS gap_us",
        )
    )


def unusual_submit_origin(
    eligible_submissions: DataFrame,
    logs: DataFrame,
    ip_geo: DataFrame,
    rules: MatchRules = DEFAULT_RULES,
    recent_hours: int = 24,
) -> DataFrame:
    """Flag whether each confidently matched submission has a new IP, user agent or country.

    Values are compared with the user's history. This excludes the ``recent_hours`` before the
    submission, or the submitting visit itself would mark them as already seen.
    """
    matches = best_match(eligible_submissions, logs, rules, _CLIENT_COLUMNS).where(
        f"match_tier < {NEARBY_TIER}"
    )
    history_cutoff = f"at_us - {recent_hours * HOUR_US} AS at_us"
    submissions = materialize(
        enrich_geo(with_submit_time(matches), ip_geo).selectExpr(
            "submission_id", "user_id", history_cutoff, *_NOVELTY_FLAG_COLUMNS.values()
        )
    )
    history = materialize(
        logs.where("timestamp IS NOT NULL")
        .join(
            materialize_distinct_keys(submissions, ["user_id"]), "user_id", "left_semi"
        )
        .select(
            "user_id", to_micros("timestamp").alias("at_us"), "id", *_CLIENT_COLUMNS
        )
    )
    history_counts = _count_history_rows(submissions, history)
    flagged = _flag_unseen_values(submissions, history, ip_geo).join(
        history_counts, "submission_id"
    )
    return flagged.selectExpr(
        "submission_id",
        "user_id",
        "remote_ip AS ip",
        "country",
        "history_rows",
        *_NOVELTY_FLAG_COLUMNS,
    )


def _count_history_rows(submissions: DataFrame, history: DataFrame) -> DataFrame:
    events = history.select("user_id", "at_us", "id")
    running_totals = with_running_aggregates(
        union_all(
            [submissions.select("submission_id", "user_id", "at_us"), events.distinct()]
        ),
        ["user_id"],
        ["at_us", "submission_id"],
        before={"history_rows": total("if(id IS NULL, 0, 1)")},
    )
    return running_totals.where("id IS NULL").select("submission_id", "history_rows")


def _flag_unseen_values(
    submissions: DataFrame, history: DataFrame, ip_geo: DataFrame
) -> DataFrame:
    """Flag values not seen before the cutoff. Only each value's first use needs to be joined."""
    stack_args = ", ".join(
        f"'{flag}', {column}" for flag, column in _NOVELTY_FLAG_COLUMNS.items()
    )
    unpivot_expr = (
        f"stack({len(_NOVELTY_FLAG_COLUMNS)}, {stack_args}) AS (trait, value)"
    )
    join_keys = ["user_id", "trait", "value"]
    clients = history.groupBy("user_id", *_CLIENT_COLUMNS).agg(
        *named_exprs(first_use="min(at_us)")
    )
    first_seen = (
        enrich_geo(clients, ip_geo)
        .selectExpr("user_id", "first_use", unpivot_expr)
        .groupBy(*join_keys)
        .agg(*named_exprs(first_us="min(first_use)"))
    )
    return (
        lookup_join(
            submissions.selectExpr("*", unpivot_expr), first_seen, join_keys, "left"
        )
        .withColumn(
            "is_new", expr("if(value <> '', ifnull(first_us >= at_us, true), NULL)")
        )
        .groupBy(*submissions.columns)
        .agg(
            *named_exprs(
                **{
                    flag: f"max(if(trait = '{flag}', is_new, NULL))"
                    for flag in _NOVELTY_FLAG_COLUMNS
                }
            )
        )
    )


def resubmission_changes(
    eligible_submissions: DataFrame, logs: DataFrame, rules: MatchRules = DEFAULT_RULES
) -> DataFrame:
    """Compare each resubmission with the previous attempt. Single attempts skip log matching."""
    group_keys = ["user_id", "assignment_id"]
    resubmitted_keys = (
        eligible_submissions.groupBy(*group_keys).count().where("count > 1")
    )
    resubmitted = lookup_join(
        eligible_submissions, resubmitted_keys, group_keys, "left_semi"
    )
    confident_client_exprs = (
        f"if(match_tier < {NEARBY_TIER} AND {c} <> '', {c}, NULL) AS {c}"
        for c in _CLIENT_COLUMNS
    )
    attempts = materialize(
        with_submit_time(
            best_match(resubmitted, logs, rules, _CLIENT_COLUMNS)
        ).selectExpr(
            *group_keys, "at_us", "submission_id", "score", *confident_client_exprs
        )
    )
    previous_agg = {
        "previous": running_max(
            "struct(at_us, submission_id, score, remote_ip, user_agent)"
        )
    }
    return (
        with_running_aggregates(
            attempts, group_keys, ["at_us", "submission_id"], before=previous_agg
        )
        .where("previous IS NOT NULL")
        .selectExpr(
            "submission_id",
            "previous.submission_id AS previous_id",
            "at_us - previous.at_us AS gap_us",
            "score",
            "previous.score AS previous_score",
            "remote_ip <> previous.remote_ip AS address_changed",
            "user_agent <> previous.user_agent AS agent_changed",
        )
    )
