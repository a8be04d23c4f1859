"""Export case files for all requests in a folder of source tables."""

from pyspark.sql import DataFrame, SparkSession

from coursetrail.casefiles.handover import export_case_files, measure_case_files
from coursetrail.sources.tables import Tables
from coursetrail.storage.scratch import new_scratch_path


def hand_over_case_files(
    spark: SparkSession, folder: str, root: str | None = None
) -> DataFrame:
    """Export each folder's two workbooks and Word summary, then read them back for metrics."""
    tables = Tables.open(spark, folder)
    root = root or new_scratch_path(spark, "case-files")
    return measure_case_files(
        export_case_files(tables, tables.audit_requests, root), root
    ).drop("path")
