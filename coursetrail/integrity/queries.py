"""Integrity signals over a folder of source tables."""

from pyspark.sql import DataFrame, SparkSession

from coursetrail.geo.resolve import build_location_lookup
from coursetrail.integrity import access, break_ins, coincidences, concurrency, origins
from coursetrail.matching.best import best_match
from coursetrail.matching.inputs import filter_eligible_submissions
from coursetrail.sources.tables import Tables


def rapid_country_changes(spark: SparkSession, folder: str) -> DataFrame:
    """Find accounts that appear in two countries within an hour."""
    tables = Tables.open(spark, folder)
    ip_geo = build_location_lookup(tables.geo_primary, tables.geo_fallback)
    return origins.rapid_country_changes(tables.web_logs, ip_geo)


def unusual_submit_origin(spark: SparkSession, folder: str) -> DataFrame:
    """Flag whether each submission's IP, user agent and country are new for the student."""
    tables = Tables.open(spark, folder)
    ip_geo = build_location_lookup(tables.geo_primary, tables.geo_fallback)
    eligible_submissions = filter_eligible_submissions(tables.submissions)
    return origins.unusual_submit_origin(eligible_submissions, tables.web_logs, ip_geo)


def resubmission_changes(spark: SparkSession, folder: str) -> DataFrame:
    """Compare each resubmission with the previous attempt."""
    tables = Tables.open(spark, folder)
    return origins.resubmission_changes(
        filter_eligible_submissions(tables.submissions), tables.web_logs
    )


def concurrent_sessions(spark: SparkSession, folder: str) -> DataFrame:
    """Find overlapping sessions of the same account from different IPs."""
    return concurrency.concurrent_sessions(Tables.open(spark, folder).web_logs)


def quiz_side_activity(spark: SparkSession, folder: str) -> DataFrame:
    """Count content and message requests made during each quiz."""
    tables = Tables.open(spark, folder)
    return concurrency.quiz_side_activity(
        filter_eligible_submissions(tables.submissions), tables.web_logs
    )


def shared_address_submissions(spark: SparkSession, folder: str) -> DataFrame:
    """Find student pairs who repeatedly submitted from one IP within minutes of each other."""
    tables = Tables.open(spark, folder)
    matches = best_match(
        filter_eligible_submissions(tables.submissions), tables.web_logs
    )
    return coincidences.shared_address_submissions(matches)


def unenrolled_course_access(spark: SparkSession, folder: str) -> DataFrame:
    """Find users who accessed a course without an active enrollment."""
    tables = Tables.open(spark, folder)
    return access.unenrolled_course_access(
        tables.web_logs, tables.enrollments, tables.courses
    )


def break_in_attempts(spark: SparkSession, folder: str) -> DataFrame:
    """Find bursts of failed logins per IP, and the new accounts then seen on that IP."""
    return break_ins.break_in_attempts(Tables.open(spark, folder).web_logs)
