"""Snapshot the platform tables so that all audits see the same data."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from coursetrail.operators.joins import union_all
from coursetrail.sources.schemas import PLATFORM_TABLES, get_schema_ddl
from coursetrail.sources.tables import Tables, table_path
from coursetrail.storage import versions
from coursetrail.storage.daily_table import PARTITION_COLUMN


def write_snapshot(spark: SparkSession, tables: Tables, root: str) -> Tables:
    """Write a snapshot of the platform tables under ``root`` and return its tables.

    The new snapshot replaces the previous one only after all its tables are written. Audits still
    reading the previous snapshot are unaffected. The log keeps all its rows, but is partitioned by
    UTC date and sorted by user so that audits can skip most of it.
    """
    source_dfs = {
        name: tables[name].select(*columns) for name, columns in PLATFORM_TABLES.items()
    }
    staging_path = versions.new_staging_path(
        root, versions.get_latest_version_number(spark, root) + 1, versions.FULL
    )
    sort_columns = [PARTITION_COLUMN, "user_id", "id"]
    logs = source_dfs.pop("web_logs").withColumn(
        PARTITION_COLUMN, col("timestamp").cast("date")
    )
    clustered_df = logs.repartitionByRange(*sort_columns).sortWithinPartitions(
        *sort_columns
    )
    clustered_df.write.partitionBy(PARTITION_COLUMN).parquet(
        table_path(staging_path, "web_logs")
    )
    for name, df in source_dfs.items():
        df.write.parquet(table_path(staging_path, name))
    versions.publish(spark, staging_path)
    return open_snapshot(spark, root)


def open_snapshot(spark: SparkSession, root: str) -> Tables:
    """Open the latest snapshot under ``root``. The log includes its ``log_date`` column."""
    latest_version = next(versions.iter_versions_desc(spark, root), None)
    if latest_version is None:
        raise FileNotFoundError(f"There is no complete snapshot under {root}")
    log_reader = spark.read.schema(
        f"{get_schema_ddl('web_logs')}, {PARTITION_COLUMN} date"
    )
    logs = log_reader.parquet(table_path(latest_version.path, "web_logs"))
    return Tables.load(spark, latest_version.path).replace(web_logs=logs)


def profile_tables(tables: Tables) -> DataFrame:
    """Count rows, nulls and empty strings per column, scanning each platform table once."""
    return union_all(_profile_table(name, tables[name]) for name in PLATFORM_TABLES)


def _profile_table(name: str, df: DataFrame) -> DataFrame:
    metric_exprs = []
    for column, column_type in PLATFORM_TABLES[name].items():
        empty_count_sql = (
            f"count_if({column} = '')" if column_type == "string" else "0L"
        )
        metric_exprs.append(
            f"""named_struct('column_name', '{column}', 'row_count', count(*),
                             'null_count', count_if({column} IS NULL), 'empty_count', {empty_count_sql})"""
        )
    metrics_df = df.selectExpr(f"array({', '.join(metric_exprs)}) AS measures")
    return metrics_df.selectExpr(f"'{name}' AS table_name", "inline(measures)")
