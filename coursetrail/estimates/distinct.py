"""Approximate distinct counts of IP addresses and users, using HyperLogLog sketches."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql.functions import (
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    trunc,
)

from coursetrail.functions.columns import named_exprs
from coursetrail.functions.times import LOCAL_ZONE, local_date
from coursetrail.storage.keyed_table import KeyedTable

# 2**14 registers give a standard error of 0.8% in at most 16 kB.
PRECISION = 14


def get_daily_summary_table(spark: SparkSession, path: str) -> KeyedTable:
    """Return the table of :func:`summarize_days` results. Merges upsert on ``log_date``."""
    schema = "log_date date, log_rows bigint, address_sketch binary, user_sketch binary"
    return KeyedTable(spark, path, schema, ["log_date"])


def summarize_days(logs: DataFrame) -> DataFrame:
    """Aggregate each UTC day of the log into a row count and bounded-size HLL sketches."""
    return (
        logs.where("timestamp IS NOT NULL")
        .groupBy(*named_exprs(log_date="CAST(timestamp AS date)"))
        .agg(
            *named_exprs(
                log_rows="count(*)",
                address_sketch=f"hll_sketch_agg(nullif(remote_ip, ''), {PRECISION})",
                user_sketch=f"hll_sketch_agg(user_id, {PRECISION})",
            )
        )
    )


def estimate_distinct_by_period(summaries: DataFrame) -> DataFrame:
    """Estimate distinct IPs and users per day, per month and overall, without scanning the log."""
    period_sql = "explode(array(string(log_date), date_format(log_date, 'yyyy-MM'), 'all')) AS period"
    return (
        summaries.selectExpr("*", period_sql)
        .groupBy("period")
        .agg(
            *named_exprs(
                log_rows="sum(log_rows)",
                addresses="hll_sketch_estimate(hll_union_agg(address_sketch))",
                users="hll_sketch_estimate(hll_union_agg(user_sketch))",
            )
        )
    )


def estimate_course_reach(logs: DataFrame, zone: str = LOCAL_ZONE) -> DataFrame:
    """Estimate weekly and cumulative distinct users per course, with weeks in local time."""
    weekly_sketches = (
        logs.where(
            "course_id IS NOT NULL AND user_id IS NOT NULL AND timestamp IS NOT NULL"
        )
        .groupBy(
            "course_id",
            trunc(local_date("timestamp", zone), "week").alias("week_start"),
        )
        .agg(hll_sketch_agg("user_id", PRECISION).alias("sketch"))
    )
    cumulative_sketch = hll_union_agg("sketch").over(
        Window.partitionBy("course_id").orderBy("week_start")
    )
    return weekly_sketches.select(
        "course_id",
        "week_start",
        hll_sketch_estimate("sketch").alias("users"),
        hll_sketch_estimate(cumulative_sketch).alias("users_to_date"),
    )
