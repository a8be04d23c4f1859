"""Heavy hitters: traffic sources that are too common in the log to identify an individual."""

import math

from pyspark.sql import DataFrame

from coursetrail.functions.columns import named_exprs

_UNPIVOT_SOURCES_SQL = (
    "stack(3, 'address', remote_ip, 'agent', user_agent, 'user', string(user_id))"
)
_MERGE_GROUPS = 256


def find_heavy_hitters(logs: DataFrame, min_share: float = 0.001) -> DataFrame:
    """Find the IPs, user agents and users that account for at least ``min_share`` of log rows.

    Builds frequent-item sketches in one pass and merges them in two stages, without shuffling raw
    values. The count error is less than a quarter of the threshold, and the reporting cutoff is
    three quarters of it. So every value that reaches the threshold is returned, and none below
    half of it.
    """
    max_items_tracked = math.ceil(12 / min_share)
    top_k = math.ceil(2 / min_share)
    partial_sketches = (
        logs.selectExpr(f"{_UNPIVOT_SOURCES_SQL} AS (kind, value)")
        .where("value <> ''")
        .selectExpr("*", f"spark_partition_id() % {_MERGE_GROUPS} AS part")
        .groupBy("kind", "part")
        .agg(
            *named_exprs(
                sketch=f"approx_top_k_accumulate(value, {max_items_tracked})",
                part_rows="count(*)",
            )
        )
    )
    return (
        partial_sketches.groupBy("kind")
        .agg(
            *named_exprs(
                sketch=f"approx_top_k_combine(sketch, {max_items_tracked})",
                total_rows="sum(part_rows)",
            )
        )
        .selectExpr(
            "kind", "total_rows", f"inline(approx_top_k_estimate(sketch, {top_k}))"
        )
        .where(f"count >= {0.75 * min_share}D * total_rows")
        .selectExpr("kind", "item AS value", "count AS log_rows", "total_rows")
    )
