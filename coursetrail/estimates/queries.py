"""Approximate queries over a folder of source tables."""

from pyspark.sql import DataFrame, SparkSession

from coursetrail.estimates import distinct, frequent, quantiles
from coursetrail.matching.best import best_match
from coursetrail.matching.inputs import filter_eligible_submissions
from coursetrail.sources.tables import Tables
from coursetrail.storage.scratch import new_scratch_path


def approx_distinct_addresses(
    spark: SparkSession, folder: str, summary_path: str | None = None
) -> DataFrame:
    """Upsert the daily summaries and use them to estimate distinct IP addresses and users."""
    summary_table = distinct.get_daily_summary_table(
        spark, summary_path or new_scratch_path(spark, "summaries")
    )
    summary_table.merge(distinct.summarize_days(Tables.open(spark, folder).web_logs))
    return distinct.estimate_distinct_by_period(summary_table.read())


def approx_course_reach(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate distinct users per course and week."""
    return distinct.estimate_course_reach(Tables.open(spark, folder).web_logs)


def approx_match_distance(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate quantiles of the time between submissions and their best-matching web requests."""
    tables = Tables.open(spark, folder)
    matches = best_match(
        filter_eligible_submissions(tables.submissions), tables.web_logs, details=()
    )
    return quantiles.estimate_match_distance_quantiles(matches)


def approx_log_delay(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate quantiles of the log ingestion delay per day."""
    return quantiles.estimate_log_delay_quantiles(Tables.open(spark, folder).web_logs)


def approx_heavy_sources(spark: SparkSession, folder: str) -> DataFrame:
    """Find heavy hitters in the log, such as gateways, common user agents and bots."""
    return frequent.find_heavy_hitters(Tables.open(spark, folder).web_logs)
