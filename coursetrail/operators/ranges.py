"""Aggregates over a time range per probe, at a cost that is linear in probes plus events."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import zeroifnull

from coursetrail.functions.columns import named_exprs
from coursetrail.operators.nearest import with_time_bucket, explode_window_buckets
from coursetrail.operators.running import (
    running_max,
    lowest,
    total,
    with_running_aggregates,
)


def sum_over_ranges(
    probes: DataFrame,
    events: DataFrame,
    keys: Sequence[str],
    sum_exprs: Mapping[str, str],
    *,
    with_extent: bool = False,
) -> DataFrame:
    """Sum SQL expressions over events with the same key in each probe's ``[from_us, until_us)``.

    Probes must be distinct rows. Each sum is the difference between the running totals at the two
    endpoints. ``with_extent`` adds ``first_us`` and ``last_us``, the earliest and latest event
    times in the range.
    """
    endpoints = probes.selectExpr(
        "*", "stack(2, from_us, -1, greatest(from_us, until_us), 1) AS (at_us, _edge)"
    )
    event_values = events.selectExpr(
        *keys, "at_us", *(f"{expr} AS _{name}" for name, expr in sum_exprs.items())
    )
    before = {name: total(f"_{name}") for name in sum_exprs}
    after = {}
    agg_exprs = {name: f"sum(_edge * {name})" for name in sum_exprs}
    if with_extent:
        event_time = "if(_edge IS NULL, at_us, NULL)"
        before["last_us"], after["first_us"] = running_max(event_time), lowest(
            event_time
        )
        agg_exprs["first_us"] = "min(if(first_us < until_us, first_us, NULL))"
        agg_exprs["last_us"] = "max(if(last_us >= from_us, last_us, NULL))"
    combined = endpoints.unionByName(event_values, allowMissingColumns=True)
    cumulative = with_running_aggregates(
        combined, keys, ["at_us", "_edge"], before=before, after=after
    )
    return (
        cumulative.where("_edge IS NOT NULL")
        .groupBy(*probes.columns)
        .agg(*named_exprs(**agg_exprs))
    )


def count_distinct_nearby(
    probes: DataFrame,
    events: DataFrame,
    keys: Sequence[str],
    radius_us: int,
    value_col: str,
    output_col: str,
) -> DataFrame:
    """Add the exact distinct count of non-null ``value_col`` among events in each probe's radius.

    An event is in range for an interval as wide as a bucket, so a value is present for a prefix
    of a bucket, a suffix, or both. That gives at most three +1 or -1 deltas per value and bucket,
    and a probe's count is the running sum of the deltas at its timestamp.
    """
    bucket_keys = [*keys, "bucket"]
    presence = (
        explode_window_buckets(events.where(f"{value_col} IS NOT NULL"), radius_us)
        .groupBy(*bucket_keys, value_col)
        .agg(
            *named_exprs(
                leaves=f"max(if(bucket > at_us - {radius_us}, at_us + {radius_us} + 1, NULL))",
                enters=f"min(if(bucket <= at_us - {radius_us}, at_us - {radius_us}, NULL))",
            )
        )
    )
    deltas = presence.selectExpr(
        *bucket_keys,
        """stack(3, if(leaves IS NULL, NULL, bucket), 1,
                    leaves, -1,
                    if(enters < leaves, leaves, enters), 1) AS (at_us, _step)""",
    ).where("at_us IS NOT NULL")
    combined = with_time_bucket(probes, radius_us).unionByName(
        deltas, allowMissingColumns=True
    )
    distinct_count = zeroifnull(
        F.sum("_step").over(Window.partitionBy(*bucket_keys).orderBy("at_us"))
    )
    return (
        combined.withColumn(output_col, distinct_count)
        .where("_step IS NULL")
        .select(*probes.columns, output_col)
    )
