"""Audit jobs that read a directory of source tables and process all its ``audit_requests``.

Jobs that write files take an output ``root``, which defaults to a new scratch directory.
"""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from coursetrail.geo.resolve import build_location_lookup
from coursetrail.plans import (
    activity,
    details,
    exports,
    forensics,
    report,
    requests,
    scope,
)
from coursetrail.plans.delivery import count_outputs, prepare_outputs
from coursetrail.plans.options import CORRECTED_OPTIONS
from coursetrail.plans.retention import retain_log
from coursetrail.sources.tables import Tables
from coursetrail.storage.scratch import materialize, new_scratch_path

# Midnight local time on January 1, expressed in UTC.
RETENTION_CUTOFF = datetime(2026, 1, 1, 5)


def _load_inputs(
    spark: SparkSession, source_dir: str
) -> tuple[Tables, DataFrame, DataFrame]:
    """Load the source tables, valid requests and IP geolocation lookup."""
    tables = Tables.open(spark, source_dir)
    ip_geo = build_location_lookup(tables.geo_primary, tables.geo_fallback)
    return tables, requests.get_valid_requests(tables.audit_requests), ip_geo


def _load_audit_scope(
    spark: SparkSession, source_dir: str
) -> tuple[Tables, scope.AuditScope]:
    tables = Tables.open(spark, source_dir)
    valid_requests = requests.get_valid_requests(tables.audit_requests)
    return tables, scope.AuditScope(valid_requests, tables.pseudonyms)


def _get_folder_owners(tables: Tables) -> DataFrame:
    return materialize(
        exports.get_latest_request_per_folder(
            requests.get_valid_requests(tables.audit_requests)
        )
    )


def _write_export(
    spark: SparkSession, source_dir: str, root: str, kind: str
) -> tuple[DataFrame, exports.Output]:
    """Write one output kind and return the folder owners and the written output."""
    tables = Tables.open(spark, source_dir)
    owners = _get_folder_owners(tables)
    (output,) = prepare_outputs(tables, owners, [kind])
    exports.export(output, owners, root)
    return owners, output


def validate_requests(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return each request's status, plus the UTC range and output folder for valid requests."""
    validated = requests.validate_requests(
        Tables.open(spark, source_dir).audit_requests
    )
    return validated.select("request_id", "status", "start_utc", "end_utc", "folder")


def select_logins(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return the users matching each valid request; a shared login matches multiple users."""
    tables = Tables.open(spark, source_dir)
    logins = scope.select_logins(
        tables.pseudonyms, requests.get_valid_requests(tables.audit_requests)
    )
    return logins.select(
        "request_id", "username", "user_id", "login_rows", "start_utc", "end_utc"
    )


def label_activity(spark: SparkSession, source_dir: str) -> DataFrame:
    """Enrich every web log row, audited or not, with the titles of the requested content."""
    tables = Tables.open(spark, source_dir)
    return activity.label_activity(tables.web_logs, tables)


def activity_log(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return each audited login's web requests with content titles, local times and geolocation."""
    return activity.activity_log(*_load_inputs(spark, source_dir))


def submission_forensics(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return each audited login's submissions with the most likely originating web request."""
    return forensics.submission_forensics(*_load_inputs(spark, source_dir)).drop(
        "submission_id"
    )


def submission_forensics_corrected(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return deduplicated submission forensics, using exact assignment ID matches in URLs."""
    return forensics.submission_forensics(
        *_load_inputs(spark, source_dir), CORRECTED_OPTIONS
    )


def summary_lines(spark: SparkSession, source_dir: str) -> DataFrame:
    """Build each request's summary report, grouped by course."""
    tables, valid_requests, ip_geo = _load_inputs(spark, source_dir)
    return report.summary_lines(
        forensics.submission_forensics(tables, valid_requests, ip_geo), valid_requests
    )


def summary_lines_flat(spark: SparkSession, source_dir: str) -> DataFrame:
    """Build each request's summary report as a single chronological list."""
    tables, valid_requests, ip_geo = _load_inputs(spark, source_dir)
    submissions = forensics.submission_forensics(tables, valid_requests, ip_geo)
    return report.summary_lines(
        submissions.drop("course_sis_id", "course_name"), valid_requests
    )


def group_by_course(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return the courses in each report with their submission counts and line offsets."""
    normalized = report.normalize_report_input(
        forensics.submission_forensics(*_load_inputs(spark, source_dir))
    )
    return report.group_by_course(report.fill_report_defaults(normalized))


def export_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Count the rows per folder and output as a dry run, without exporting them."""
    tables = Tables.open(spark, source_dir)
    return count_outputs(tables, _get_folder_owners(tables))


def excluded_submissions(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return the submissions excluded from each audited login's extract, with the reason."""
    return forensics.excluded_submissions(*_load_audit_scope(spark, source_dir))


def audit_timeline(spark: SparkSession, source_dir: str) -> DataFrame:
    """Build a timeline of web requests and submissions for each audit request."""
    return details.build_timeline(*_load_audit_scope(spark, source_dir))


def audit_content_access(spark: SparkSession, source_dir: str) -> DataFrame:
    """Summarize the content each audited login accessed, with access counts and times."""
    return details.summarize_content_access(*_load_audit_scope(spark, source_dir))


def audit_address_neighbours(spark: SparkSession, source_dir: str) -> DataFrame:
    """Find other accounts active on the same IP address as each audited submission."""
    return details.find_accounts_sharing_ip(*_load_audit_scope(spark, source_dir))


def audit_completeness(spark: SparkSession, source_dir: str) -> DataFrame:
    """Report the delay until the last log row in each audit's time range arrived."""
    tables = Tables.open(spark, source_dir)
    return details.check_completeness(
        tables, requests.get_valid_requests(tables.audit_requests)
    )


def retain_web_logs(
    spark: SparkSession,
    source_dir: str,
    root: str | None = None,
    cutoff: datetime = RETENTION_CUTOFF,
) -> DataFrame:
    """Copy the log, dropping expired rows not under an audit hold, and return row counts by date."""
    tables = Tables.open(spark, source_dir)
    root = root or new_scratch_path(spark, "retained")
    return retain_log(tables, tables.audit_requests, cutoff, root)
