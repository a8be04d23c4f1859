"""Matching jobs that run on a folder of source tables."""

from pyspark.sql import DataFrame, SparkSession

from coursetrail.matching import best, candidates, claims, courses, inputs, reliability
from coursetrail.sources.tables import Tables


def _load_matching_inputs(
    spark: SparkSession, folder: str
) -> tuple[DataFrame, DataFrame]:
    tables = Tables.open(spark, folder)
    return inputs.filter_eligible_submissions(tables.submissions), tables.web_logs


def eligible_submissions(spark: SparkSession, folder: str) -> DataFrame:
    """Return submissions that were actually submitted and are eligible for matching."""
    return inputs.filter_eligible_submissions(Tables.open(spark, folder).submissions)


def join_active_students(spark: SparkSession, folder: str) -> DataFrame:
    """Return auditable submissions: those from active students, with one row per enrollment."""
    tables = Tables.open(spark, folder)
    submissions = inputs.filter_eligible_submissions(tables.submissions)
    course_submissions = courses.join_assignment_course(
        submissions, tables.assignments, tables.courses
    )
    return courses.join_active_students(course_submissions, tables.enrollments).select(
        "submission_id",
        "user_id",
        "assignment",
        "course_id",
        "course_sis_id",
        "course_name",
    )


def best_match(spark: SparkSession, folder: str) -> DataFrame:
    """Find the web request most likely to have created each submission."""
    return best.best_match(*_load_matching_inputs(spark, folder)).select(
        *best.MATCH_COLUMNS
    )


def match_candidates(spark: SparkSession, folder: str) -> DataFrame:
    """List each submission's candidate web requests with their tier and rank."""
    return candidates.rank_candidates(*_load_matching_inputs(spark, folder))


def match_quality_by_course(spark: SparkSession, folder: str) -> DataFrame:
    """Summarize the strength of the log evidence for each course's submissions."""
    tables = Tables.open(spark, folder)
    matches = best.best_match(*_load_matching_inputs(spark, folder), details=())
    return reliability.summarize_quality_by_course(
        matches, tables.assignments, tables.courses
    )


def match_window_sensitivity(spark: SparkSession, folder: str) -> DataFrame:
    """Compare match results across narrower and wider time windows."""
    return reliability.compute_window_sensitivity(*_load_matching_inputs(spark, folder))


def url_prefix_false_matches(spark: SparkSession, folder: str) -> DataFrame:
    """Find false matches caused by a URL for another assignment with the same id prefix."""
    return reliability.url_prefix_false_matches(*_load_matching_inputs(spark, folder))


def ambiguous_matches(spark: SparkSession, folder: str) -> DataFrame:
    """Find matches that are too ambiguous to rely on in an audit."""
    return reliability.ambiguous_matches(*_load_matching_inputs(spark, folder))


def sample_matches_for_review(spark: SparkSession, folder: str) -> DataFrame:
    """Return a deterministic, weighted sample of matches for manual review."""
    matches = best.best_match(*_load_matching_inputs(spark, folder), details=())
    return reliability.sample_matches(matches)


def unrecorded_submit_attempts(spark: SparkSession, folder: str) -> DataFrame:
    """Find logged submit requests with no corresponding submission."""
    return claims.unrecorded_submit_attempts(*_load_matching_inputs(spark, folder))


def external_tool_launches(spark: SparkSession, folder: str) -> DataFrame:
    """Find the last external tool launch before each grade passback."""
    return claims.external_tool_launches(*_load_matching_inputs(spark, folder))
