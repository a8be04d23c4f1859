"""Login session summaries and the navigation paths that lead to a submit request."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from coursetrail.functions.columns import named_exprs
from coursetrail.functions.evidence import DEFAULT_RULES, MatchRules, is_submit_route
from coursetrail.functions.times import to_micros
from coursetrail.operators.joins import lookup_join
from coursetrail.operators.running import with_lag_values
from coursetrail.storage.scratch import materialize

ROUTE_SQL = "ifnull(web_application_controller, '?') || '#' || ifnull(web_application_action, '?')"
SESSION_KEYS = ("user_id", "session_id")


def filter_session_rows(logs: DataFrame) -> DataFrame:
    """Keep log rows that have a user ID, a timestamp and a non-empty session ID."""
    return logs.where(
        "user_id IS NOT NULL AND timestamp IS NOT NULL AND session_id <> ''"
    )


def summarize_sessions(logs: DataFrame) -> DataFrame:
    """Return each session's time range, entry/exit URLs and row, IP, user agent and user counts."""
    client_stats = (
        filter_session_rows(logs)
        .select(*SESSION_KEYS, "remote_ip", "user_agent", "timestamp", "id", "url")
        .distinct()
        .groupBy(*SESSION_KEYS, "remote_ip", "user_agent")
        .agg(
            *named_exprs(
                client_rows="count(*)",
                entry="min(struct(timestamp, id, url))",
                exit="max(struct(timestamp, id, url))",
            )
        )
    )
    sessions = client_stats.groupBy(*SESSION_KEYS).agg(
        *named_exprs(
            started_at="min(entry).timestamp",
            ended_at="max(exit).timestamp",
            log_rows="sum(client_rows)",
            addresses="count(DISTINCT nullif(remote_ip, ''))",
            agents="count(DISTINCT nullif(user_agent, ''))",
            entry_url="min(entry).url",
            exit_url="max(exit).url",
        )
    )
    summaries = materialize(sessions)
    user_counts = summaries.groupBy("session_id").agg(
        *named_exprs(session_users="count(*)")
    )
    return lookup_join(summaries, user_counts, ["session_id"]).select(
        *summaries.columns, "session_users"
    )


def submit_paths(logs: DataFrame, rules: MatchRules = DEFAULT_RULES) -> DataFrame:
    """Count submit requests by their route and the three preceding routes in the session."""
    step_cols = ["step_1", "step_2", "step_3"]
    requests = filter_session_rows(logs).select(
        *SESSION_KEYS,
        "id",
        "http_status",
        to_micros("timestamp").alias("at_us"),
        expr(f"{ROUTE_SQL} AS route"),
        is_submit_route(rules).alias("submits"),
    )
    return (
        with_lag_values(
            requests.distinct(), SESSION_KEYS, ["at_us", "id"], "route", step_cols[::-1]
        )
        .where("submits")
        .fillna("(start)", step_cols)
        .groupBy(*step_cols, expr("route AS submit_route"))
        .agg(
            *named_exprs(
                submits="count(*)",
                users="count(DISTINCT user_id)",
                failures="count_if(http_status >= 400)",
            )
        )
    )
