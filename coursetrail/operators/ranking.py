"""Top-N rows per key."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from coursetrail.functions.columns import ColumnOrName


def top_per_key(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[ColumnOrName],
    limit: int,
    rank_col: str,
) -> DataFrame:
    """Return the first ``limit`` rows per key, numbered from 1 in ``rank_col``.

    For limits up to ``spark.sql.optimizer.windowGroupLimitThreshold``, Spark applies the limit in
    every map task, so a hot key shuffles only ``limit`` rows per task.
    """
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return df.withColumn(rank_col, row_number).where(f"{rank_col} <= {limit}")


def first_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[ColumnOrName]
) -> DataFrame:
    """Return the first row per key."""
    return top_per_key(df, keys, order_by, 1, "_rank").drop("_rank")
