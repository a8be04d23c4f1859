"""Shared storage helpers for reading empty tables and sizing write parallelism."""

import math

from pyspark.sql import DataFrame, SparkSession

# Sorting this many full log rows takes about 120 MB, which fits in a task without spilling.
ROWS_PER_TASK = 250_000


def create_empty_df(spark: SparkSession, schema: str) -> DataFrame:
    """Create an empty DataFrame. ``limit(0)`` lets the optimizer recognize that it is empty."""
    return spark.createDataFrame([], schema).limit(0)


def estimate_write_tasks(spark: SparkSession, row_count: int) -> int:
    """Return a task count that uses all cores and limits the number of rows per task.

    Adaptive query execution sizes tasks by bytes, which is a poor fit for writing many small files.
    """
    cores = spark.sparkContext.defaultParallelism
    return max(1, min(cores, row_count), math.ceil(row_count / ROWS_PER_TASK))
