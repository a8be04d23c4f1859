"""Entry points that build usage reports from a folder of source tables."""

from pyspark.sql import DataFrame, SparkSession

from coursetrail.geo.resolve import build_location_lookup
from coursetrail.matching.inputs import filter_eligible_submissions
from coursetrail.sources.tables import Tables
from coursetrail.usage import (
    attendance,
    deadlines,
    effort,
    extensions,
    outages,
    places,
    sessions,
    visits,
)


def session_summaries(spark: SparkSession, folder: str) -> DataFrame:
    """Return one summary row per login session."""
    return sessions.summarize_sessions(Tables.open(spark, folder).web_logs)


def submit_paths(spark: SparkSession, folder: str) -> DataFrame:
    """Return the navigation paths that lead to a submit request."""
    return sessions.submit_paths(Tables.open(spark, folder).web_logs)


def activity_visits(spark: SparkSession, folder: str) -> DataFrame:
    """Return each user's visits with their start and end times."""
    return visits.activity_visits(Tables.open(spark, folder).web_logs)


def outage_windows(spark: SparkSession, folder: str) -> DataFrame:
    """Return platform outage windows, for verifying reports of downtime."""
    return outages.outage_windows(Tables.open(spark, folder).web_logs)


def outage_claims(spark: SparkSession, folder: str) -> DataFrame:
    """Find students whose submit attempts failed during an outage and may merit an extension."""
    tables = Tables.open(spark, folder)
    eligible_submissions = filter_eligible_submissions(tables.submissions)
    return outages.outage_claims(
        outages.outage_windows(tables.web_logs), eligible_submissions, tables.web_logs
    )


def late_and_missing_work(spark: SparkSession, folder: str) -> DataFrame:
    """Classify each student's work as on time, late or missing, and flag on-time attempts."""
    return deadlines.late_and_missing_work(Tables.open(spark, folder))


def outage_extensions(spark: SparkSession, folder: str) -> DataFrame:
    """Return students owed an outage extension, the extended deadline and whether they met it."""
    tables = Tables.open(spark, folder)
    work_status = deadlines.late_and_missing_work(tables)
    downtime = outages.outage_windows(tables.web_logs)
    return extensions.outage_extensions(work_status, downtime, tables.web_logs)


def daily_course_activity(spark: SparkSession, folder: str) -> DataFrame:
    """Aggregate activity by course and local date."""
    return attendance.daily_course_activity(Tables.open(spark, folder).web_logs)


def last_attendance(spark: SparkSession, folder: str) -> DataFrame:
    """Return the latest access, participation and submission for each active student."""
    tables = Tables.open(spark, folder)
    eligible_submissions = filter_eligible_submissions(tables.submissions)
    return attendance.last_attendance(
        tables.enrollments, tables.web_logs, eligible_submissions, tables.assignments
    )


def work_before_submission(spark: SparkSession, folder: str) -> DataFrame:
    """Measure the student's course activity in the day before each submission."""
    tables = Tables.open(spark, folder)
    eligible_submissions = filter_eligible_submissions(tables.submissions)
    return effort.work_before_submission(
        eligible_submissions, tables.assignments, tables.web_logs
    )


def activity_by_location(spark: SparkSession, folder: str) -> DataFrame:
    """Aggregate traffic by country, region and city."""
    tables = Tables.open(spark, folder)
    ip_geo = build_location_lookup(tables.geo_primary, tables.geo_fallback)
    return places.activity_by_location(tables.web_logs, ip_geo)


def user_address_history(spark: SparkSession, folder: str) -> DataFrame:
    """Return the IP address history of each user."""
    tables = Tables.open(spark, folder)
    ip_geo = build_location_lookup(tables.geo_primary, tables.geo_fallback)
    return places.user_address_history(tables.web_logs, ip_geo)
