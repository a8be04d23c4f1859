"""Platform usage by geographic location and IP address."""

from pyspark.sql import DataFrame

from coursetrail.functions.columns import named_exprs
from coursetrail.functions.report_text import format_location
from coursetrail.functions.times import LOCAL_ZONE, local_date
from coursetrail.geo.resolve import enrich_geo
from coursetrail.operators.joins import lookup_join
from coursetrail.storage.scratch import materialize

_GEO_LEVELS = ("country", "region", "city")


def activity_by_location(logs: DataFrame, ip_geo: DataFrame) -> DataFrame:
    """Count requests, users and IPs per city, with region and country subtotals and a grand total.

    Logs are pre-aggregated to one row per IP and user. This shrinks the input to the join and
    rollup and limits skew from shared gateways.
    """
    traffic = logs.groupBy("remote_ip", "user_id").agg(
        *named_exprs(requests="count(DISTINCT id)")
    )
    geo_traffic = enrich_geo(traffic, ip_geo).selectExpr(
        *traffic.columns,
        *(
            f"if({column} <> '', {column}, '(unknown)') AS {column}"
            for column in _GEO_LEVELS
        ),
    )
    measures = {
        "log_rows": "sum(requests)",
        "users": "count(DISTINCT user_id)",
        "addresses": "count(DISTINCT nullif(remote_ip, ''))",
    }
    return (
        geo_traffic.rollup(*_GEO_LEVELS)
        .agg(
            *named_exprs(
                level=f"{len(_GEO_LEVELS)} - bit_count(grouping_id())", **measures
            )
        )
        .fillna("(all)", _GEO_LEVELS)
        .select("level", *_GEO_LEVELS, *measures)
    )


def user_address_history(
    logs: DataFrame, ip_geo: DataFrame, time_zone: str = LOCAL_ZONE
) -> DataFrame:
    """List each user's IPs with location, first and last use, and share of the user's requests."""
    ip_usage = materialize(
        logs.where("user_id IS NOT NULL AND timestamp IS NOT NULL AND remote_ip <> ''")
        .selectExpr("id", "user_id", "remote_ip AS ip", "timestamp")
        .distinct()
        .withColumn("day", local_date("timestamp", time_zone))
        .groupBy("user_id", "ip")
        .agg(
            *named_exprs(
                first_seen="min(timestamp)",
                last_seen="max(timestamp)",
                log_rows="count(*)",
                active_days="count(DISTINCT day)",
            )
        )
    )
    user_totals = ip_usage.groupBy("user_id").agg(
        *named_exprs(user_rows="sum(log_rows)")
    )
    return (
        enrich_geo(lookup_join(ip_usage, user_totals, ["user_id"]), ip_geo)
        .withColumn("place", format_location("city", "region", "country"))
        .selectExpr(
            "user_id",
            "ip",
            "place",
            "isp",
            "first_seen",
            "last_seen",
            "log_rows",
            "active_days",
            "log_rows / user_rows AS share",
        )
    )
