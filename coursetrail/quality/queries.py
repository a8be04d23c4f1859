"""Data quality checks over a folder of source tables."""

from pyspark.sql import DataFrame, SparkSession

from coursetrail.quality import keys, logins
from coursetrail.sources.tables import Tables


def dangling_references(spark: SparkSession, folder: str) -> DataFrame:
    """Count the null and dangling values of each foreign key."""
    return keys.dangling_references(Tables.open(spark, folder))


def login_conflicts(spark: SparkSession, folder: str) -> DataFrame:
    """Find shared, duplicate and near-duplicate logins."""
    tables = Tables.open(spark, folder)
    return logins.login_conflicts(tables.pseudonyms, tables.audit_requests)
