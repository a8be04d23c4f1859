"""Gaps-and-islands grouping of time spans."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if

from coursetrail.functions.times import from_micros


def number_islands(
    spans: DataFrame, keys: Sequence[str], max_gap_us: int, output_col: str
) -> DataFrame:
    """Number each key's islands (sequences of spans at most ``max_gap_us`` apart), from 1.

    Spans run from ``from_us`` to ``to_us``. One task processes all spans of a key, so pre-aggregate
    events into time buckets to bound the span count by the time range rather than event volume.
    """
    window = Window.partitionBy(*keys).orderBy("from_us", "to_us")
    prev_max_end = F.max("to_us").over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    flagged = spans.withColumn("_breaks", col("from_us") - prev_max_end > max_gap_us)
    return flagged.withColumn(output_col, count_if("_breaks").over(window) + 1).drop(
        "_breaks"
    )


def with_span_times(spans: DataFrame) -> DataFrame:
    """Add each span's endpoints as the UTC timestamps ``started_at`` and ``ended_at``."""
    timestamp_cols = {
        "started_at": from_micros("from_us"),
        "ended_at": from_micros("to_us"),
    }
    return spans.withColumns(timestamp_cols)
