"""Ingestion jobs over a folder of source tables."""

from pyspark.sql import DataFrame, SparkSession

from coursetrail.sources.snapshot import profile_tables, write_snapshot
from coursetrail.sources.tables import Tables
from coursetrail.storage.scratch import new_scratch_path


def load_source_tables(
    spark: SparkSession, folder: str, root: str | None = None
) -> DataFrame:
    """Validate the platform tables, write a snapshot of them and profile the snapshot."""
    root = root or new_scratch_path(spark, "snapshot")
    return profile_tables(write_snapshot(spark, Tables.load(spark, folder), root))
