"""Ingest raw log files into the date-partitioned log table."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr

from coursetrail.functions.columns import named_exprs
from coursetrail.functions.strict_json import json_object_sql
from coursetrail.sources.schemas import SCHEMAS, get_schema_ddl
from coursetrail.storage.daily_table import PARTITION_COLUMN, DatePartitionedTable
from coursetrail.storage.keyed_table import KeyedTable
from coursetrail.storage.scratch import materialize

NO_DATE = "none"


def get_log_table(spark: SparkSession, root: str) -> DatePartitionedTable:
    """Return the log table: one row per web request, partitioned by UTC date, sorted by user."""
    return DatePartitionedTable(
        spark, f"{root}/web_logs", get_schema_ddl("web_logs"), cluster_by=["user_id"]
    )


def get_quarantine_table(spark: SparkSession, root: str) -> KeyedTable:
    """Return the table of rejected lines, with their source file and rejection reason."""
    schema = "source_file string, line string, reason string, copies bigint"
    return KeyedTable(
        spark, f"{root}/quarantined_lines", schema, ["source_file", "line"]
    )


def with_log_date(logs: DataFrame) -> DataFrame:
    """Drop rows with a null timestamp and add the UTC date partition column."""
    return logs.where("timestamp IS NOT NULL").withColumn(
        PARTITION_COLUMN, col("timestamp").cast("date")
    )


def read_log_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read raw log files as lines, each with its source file path."""
    return spark.read.text(path).selectExpr(
        "_metadata.file_path AS source_file", "value AS line"
    )


def land_log_lines(lines: DataFrame, root: str) -> DataFrame:
    """Ingest JSON lines under ``root`` and return line counts by outcome and date.

    The outcome is ``corrupt``, ``no_time``, ``repeat`` (a duplicate within this batch) or
    ``stored``. The first two are quarantined. A field of the wrong type is read as null.
    Ingesting the same files again is idempotent.
    """
    spark = lines.sparkSession
    validated_df = materialize(_parse_and_validate_lines(lines))
    rejected_df = validated_df.where("reason IS NOT NULL")
    valid_df = with_log_date(
        validated_df.where("reason IS NULL").select(*SCHEMAS["web_logs"])
    )
    get_quarantine_table(spark, root).merge(
        rejected_df.groupBy("source_file", "line", "reason").agg(
            *named_exprs(copies="count(*)")
        )
    )
    get_log_table(spark, root).append_new(valid_df)
    return _count_outcomes(valid_df, rejected_df)


def _parse_and_validate_lines(lines: DataFrame) -> DataFrame:
    """Parse each line, keeping the raw text only for lines with a rejection ``reason``."""
    parsed_json = expr(json_object_sql("line", get_schema_ddl("web_logs")))
    reason_sql = """CASE WHEN parsed IS NULL THEN 'corrupt'
                     WHEN parsed.timestamp IS NULL THEN 'no_time'
                     WHEN parsed.id IS NULL THEN 'corrupt' END"""
    validated_df = lines.withColumn("parsed", parsed_json).withColumn(
        "reason", expr(reason_sql)
    )
    return validated_df.selectExpr(
        "parsed.*", "source_file", "reason", "if(reason IS NULL, NULL, line) AS line"
    )


def _count_outcomes(valid_df: DataFrame, rejected_df: DataFrame) -> DataFrame:
    valid_counts_df = (
        valid_df.groupBy(PARTITION_COLUMN)
        .agg(*named_exprs(lines="count(*)", ids="count(DISTINCT id)"))
        .selectExpr(
            "stack(2, 'stored', ids, 'repeat', lines - ids) AS (outcome, line_count)",
            f"CAST({PARTITION_COLUMN} AS string) AS {PARTITION_COLUMN}",
        )
        .where("line_count > 0")
    )
    rejected_counts_df = rejected_df.groupBy(
        *named_exprs(outcome="reason", log_date=f"'{NO_DATE}'")
    ).agg(*named_exprs(line_count="count(*)"))
    return rejected_counts_df.unionByName(valid_counts_df)
