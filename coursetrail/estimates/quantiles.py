"""Approximate quantiles of ingestion delays and match distances, using Spark's quantile sketch."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame

from coursetrail.functions.columns import named_exprs
from coursetrail.functions.times import to_micros

# The relative rank error of an estimate is at most 1 / ACCURACY.
ACCURACY = 10_000


def estimate_match_distance_quantiles(matches: DataFrame) -> DataFrame:
    """Estimate quantiles of the time between a submission and its best match, by tier and type."""
    return (
        matches.where("log_id IS NOT NULL")
        .groupBy("match_tier", "submission_type")
        .agg(
            *named_exprs(matches="count(*)"),
            *_approx_percentiles("distance_us", (50, 90, 99)),
        )
    )


def estimate_log_delay_quantiles(logs: DataFrame) -> DataFrame:
    """Estimate ingestion delay quantiles per UTC day, to show how long an audit should wait."""
    return (
        logs.where("timestamp IS NOT NULL")
        .withColumn("delay_us", to_micros("received_at") - to_micros("timestamp"))
        .groupBy(*named_exprs(log_date="CAST(timestamp AS date)"))
        .agg(
            *named_exprs(log_rows="count(*)"),
            *_approx_percentiles("delay_us", (50, 95, 99)),
            *named_exprs(max_us="max(delay_us)"),
        )
    )


def _approx_percentiles(column: str, percentiles: Sequence[int]) -> list[Column]:
    """Return a column per percentile. Spark builds one shared sketch, so they are monotonic."""
    fractions = ", ".join(str(p / 100) for p in percentiles)
    percentiles_sql = f"percentile_approx({column}, array({fractions}), {ACCURACY})"
    return named_exprs(
        **{f"p{p}_us": f"{percentiles_sql}[{i}]" for i, p in enumerate(percentiles)}
    )
