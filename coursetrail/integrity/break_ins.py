"""Detect possible brute-force login attacks."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from coursetrail.functions.columns import named_exprs
from coursetrail.functions.times import (
    HOUR_US,
    MINUTE_US,
    floor_to,
    from_micros,
    to_micros,
)
from coursetrail.operators.joins import materialize_distinct_keys, union_all
from coursetrail.operators.running import lowest, total, with_running_aggregates
from coursetrail.operators.spans import number_islands, with_span_times
from coursetrail.storage.scratch import materialize

_FAILED_LOGIN_SQL = """web_application_controller = 'login' AND web_application_action = 'create'
                     AND http_status BETWEEN 400 AND 499"""


def break_in_attempts(
    logs: DataFrame,
    max_gap_minutes: int = 20,
    min_failures: int = 5,
    lookahead_hours: int = 24,
) -> DataFrame:
    """Find bursts of failed logins per IP, and the accounts first seen on that IP around each one.

    A gap longer than ``max_gap_minutes`` ends a burst. ``known_users`` counts users seen on the IP
    before the burst, and ``new_users`` counts those first seen from its start until
    ``lookahead_hours`` after its end. ``first_user_id`` and ``arrived_at`` identify the earliest
    new user. Many known users suggest mistyped passwords behind a shared gateway; a new user on an
    IP with no known users suggests a successful attack.

    Only rows for IPs with a burst are shuffled, aggregated to one first-seen row per user. Counts
    are running totals, which avoids joining each of a gateway's bursts to all of its users.
    """
    valid_logs = logs.where("timestamp IS NOT NULL AND remote_ip <> ''").withColumns(
        {"ip": col("remote_ip"), "at_us": to_micros("timestamp")}
    )
    candidate_bursts = _find_failure_bursts(
        valid_logs.where(_FAILED_LOGIN_SQL), max_gap_minutes * MINUTE_US
    )
    bursts = materialize(candidate_bursts.where(col("failures") >= min_failures))
    first_seen = materialize(
        valid_logs.where("user_id IS NOT NULL")
        .join(materialize_distinct_keys(bursts, ["ip"]), "ip", "left_semi")
        .groupBy("ip", "user_id")
        .agg(*named_exprs(at_us="min(at_us)", edge="0"))
    )
    window_end = f"to_us + {lookahead_hours * HOUR_US}"
    boundaries = bursts.selectExpr(
        "*", f"stack(2, from_us, -1, {window_end}, 1) AS (at_us, edge)"
    )
    running_totals = with_running_aggregates(
        union_all([boundaries, first_seen]),
        ["ip"],
        ["at_us", "edge"],
        before={"users": total("int(edge = 0)")},
        after={"next": lowest("if(edge = 0, struct(at_us, user_id), NULL)")},
    )
    aggregations = {
        "known_users": "min(users)",
        "new_users": "sum(edge * users)",
        "first": f"min(if(next.at_us <= {window_end}, next, NULL))",
    }
    burst_stats = (
        running_totals.where("edge <> 0")
        .groupBy(*bursts.columns)
        .agg(*named_exprs(**aggregations))
    )
    return with_span_times(burst_stats).select(
        *("ip", "started_at", "ended_at", "failures", "known_users", "new_users"),
        col("first.user_id").alias("first_user_id"),
        from_micros("first.at_us").alias("arrived_at"),
    )


def _find_failure_bursts(failures: DataFrame, max_gap_us: int) -> DataFrame:
    """Sessionize failed logins into bursts per IP.

    Failures are pre-aggregated into buckets of width ``max_gap_us``, which is safe because no gap
    within a bucket is long enough to end a burst.
    """
    buckets = (
        failures.select("id", "ip", "at_us")
        .distinct()
        .groupBy("ip", floor_to("at_us", max(max_gap_us, 1)))
        .agg(
            *named_exprs(from_us="min(at_us)", to_us="max(at_us)", failures="count(*)")
        )
    )
    return (
        number_islands(buckets, ["ip"], max_gap_us, "burst")
        .groupBy("ip", "burst")
        .agg(
            *named_exprs(
                from_us="min(from_us)", to_us="max(to_us)", failures="sum(failures)"
            )
        )
        .drop("burst")
    )
