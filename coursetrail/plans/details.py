"""Drill-down queries on an audited login, for following up on the extracts."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import array, expr

from coursetrail.functions.columns import named_exprs
from coursetrail.functions.evidence import DEFAULT_RULES, MatchRules
from coursetrail.functions.times import LOCAL_ZONE, from_micros, to_micros, utc_to_local
from coursetrail.matching.inputs import ADDRESS_COLUMNS, with_submit_time
from coursetrail.operators.joins import union_all
from coursetrail.operators.localize import localize_timestamps
from coursetrail.operators.nearest import (
    filter_by_probe_buckets,
    find_nearest_events_excluding,
)
from coursetrail.operators.ranges import count_distinct_nearby
from coursetrail.operators.running import running_max, total, with_running_aggregates
from coursetrail.plans.forensics import match_submissions_in_scope
from coursetrail.plans.options import DEFAULT_OPTIONS, AuditOptions
from coursetrail.plans.scope import AuditScope
from coursetrail.sources.tables import Tables
from coursetrail.storage.scratch import materialize

# Maps each content kind to its foreign key in the web log, lookup table and title column.
_CONTENT_LOOKUPS = {
    "assignment": ("assignment_id", "assignments", "title"),
    "quiz": ("quiz_id", "quizzes", "title"),
    "discussion": ("discussion_id", "discussion_topics", "title"),
    "conversation": ("conversation_id", "lms_conversations", "subject"),
}


def build_timeline(
    tables: Tables, scope: AuditScope, options: AuditOptions = DEFAULT_OPTIONS
) -> DataFrame:
    """Merge web requests and submissions into one numbered timeline per audit request."""
    logs = (
        scope.join_logins(tables.web_logs, "timestamp")
        .withColumn("at_us", to_micros("timestamp"))
        .selectExpr("request_id", "at_us", "'log' AS kind", "id AS event_id")
        .distinct()
    )
    matches = with_submit_time(
        match_submissions_in_scope(tables, scope, options.rules, ())
    )
    submissions = scope.join_logins(matches, "submitted_at").selectExpr(
        "request_id",
        "at_us",
        "'submission' AS kind",
        "submission_id AS event_id",
        "log_id",
    )
    numbered = with_running_aggregates(
        materialize(union_all([logs, submissions])),
        ["request_id"],
        ["at_us", "kind", "event_id"],
        before={"earlier": total("1"), "previous_us": running_max("at_us")},
    )
    local_time = utc_to_local(from_micros("at_us"), options.zone)
    return numbered.withColumn("local_time", local_time).selectExpr(
        "request_id",
        "earlier + 1 AS position",
        "kind",
        "event_id",
        "local_time",
        "at_us - previous_us AS pause_us",
        "log_id AS matched_log_id",
    )


def summarize_content_access(
    tables: Tables, scope: AuditScope, time_zone: str = LOCAL_ZONE
) -> DataFrame:
    """Summarize access to assignments, quizzes, discussions and messages per audit request."""
    stack_args = ", ".join(
        f"'{kind}', {id_col}" for kind, (id_col, _, _) in _CONTENT_LOOKUPS.items()
    )
    access_events = (
        scope.join_logins(tables.web_logs, "timestamp")
        .selectExpr(
            "*", f"stack({len(_CONTENT_LOOKUPS)}, {stack_args}) AS (kind, item_id)"
        )
        .where("item_id IS NOT NULL")
        .select("request_id", "kind", "item_id", "id", "timestamp", "participated")
        .distinct()
    )
    agg_exprs = {
        "log_rows": "count(*)",
        "participations": "count_if(participated = 1)",
        "first_time": "min(timestamp)",
        "last_time": "max(timestamp)",
    }
    item_stats = access_events.groupBy("request_id", "kind", "item_id").agg(
        *named_exprs(**agg_exprs)
    )
    titles = union_all(
        tables[table_name].selectExpr(
            f"'{kind}' AS kind", "id AS item_id", f"{title_col} AS title"
        )
        for kind, (_, table_name, title_col) in _CONTENT_LOOKUPS.items()
    )
    enriched = localize_timestamps(
        item_stats.join(titles, ["kind", "item_id"], "left"), time_zone
    )
    return enriched.select("request_id", "kind", "item_id", "title", *agg_exprs)


def find_accounts_sharing_ip(
    tables: Tables, scope: AuditScope, rules: MatchRules = DEFAULT_RULES
) -> DataFrame:
    """Find other accounts that used each audited submission's IP within the matching window.

    A campus gateway can have thousands of submissions and accounts. To avoid a many-to-many join,
    accounts are counted with a running sum and the nearest in time is found by sorting.
    """
    matches = with_submit_time(
        match_submissions_in_scope(tables, scope, rules, ADDRESS_COLUMNS)
    )
    probes = materialize(
        matches.where("remote_ip <> ''").selectExpr(
            "submission_id", "user_id", "submitted_at", "at_us", "remote_ip AS ip"
        )
    )
    ip_events = (
        tables.web_logs.where("user_id IS NOT NULL")
        .withColumn("at_us", to_micros("timestamp"))
        .selectExpr("remote_ip AS ip", "at_us", "user_id AS id")
    )
    nearby_events = materialize(
        filter_by_probe_buckets(ip_events, probes, ["ip"], rules.window_us)
    )
    probes_with_counts = count_distinct_nearby(
        probes, nearby_events, ["ip"], rules.window_us, "id", "users"
    )
    tagged_events = nearby_events.withColumn("tags", array("id"))
    nearest = (
        find_nearest_events_excluding(
            probes_with_counts, tagged_events, ["ip"], rules.window_us, avoid="user_id"
        )
        .withColumn("distance_us", expr("abs(event.at_us - at_us)"))
        .groupBy(*probes_with_counts.columns)
        .agg(
            *named_exprs(
                nearest="min(if(event IS NULL, NULL, struct(distance_us, event.id)))"
            )
        )
    )
    # Subtract the submitting user, who is always counted through the matched web request.
    return scope.join_logins(nearest, "submitted_at").selectExpr(
        "request_id",
        "submission_id",
        "ip",
        "users - 1 AS other_users",
        "nearest.id AS nearest_user_id",
        "nearest.distance_us AS nearest_us",
    )


def check_completeness(tables: Tables, requests: DataFrame) -> DataFrame:
    """Count late-arriving log rows, received after each valid audit request's time range ended.

    An extract generated before ``complete_at`` (UTC) is missing rows that are now in the log.
    """
    scoped_logs = AuditScope(requests, tables.pseudonyms).join_logins(
        tables.web_logs, "timestamp"
    )
    arrival_stats = (
        scoped_logs.selectExpr(
            "request_id", "id", "received_at", "received_at >= end_utc AS is_late"
        )
        .distinct()
        .groupBy("request_id")
        .agg(
            *named_exprs(
                all_rows="count(*)", late="count_if(is_late)", latest="max(received_at)"
            )
        )
    )
    return requests.join(arrival_stats, "request_id", "left").selectExpr(
        "request_id",
        "ifnull(all_rows, 0) AS log_rows",
        "ifnull(late, 0) AS late_rows",
        "greatest(latest, end_utc) AS complete_at",
    )
