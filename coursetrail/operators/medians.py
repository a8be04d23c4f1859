"""Exact medians of groups too large to hold in memory."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import avg

from coursetrail.functions.times import floor_to
from coursetrail.operators.running import total, with_running_aggregates


def exact_median(
    df: DataFrame,
    keys: Sequence[str],
    value_col: str,
    output_col: str,
    chunk_width: int = 1 << 16,
) -> DataFrame:
    """Compute the median of an integer column per key, averaging the middle two for even counts.

    Spark's built-in ``median`` collects a group's values in one buffer. Here each group is split
    into chunks of at most ``chunk_width`` distinct values. Keys with only nulls are omitted.
    """
    value_counts = (
        df.where(f"{value_col} IS NOT NULL").groupBy(*keys, value_col).count()
    )
    cumulative = with_running_aggregates(
        value_counts,
        keys,
        [value_col],
        before={"below": total("count")},
        after={"above": total("count")},
        chunk=floor_to(value_col, chunk_width),
    )
    return (
        cumulative.where("abs(below - above) <= count")
        .groupBy(*keys)
        .agg(avg(value_col).alias(output_col))
    )
