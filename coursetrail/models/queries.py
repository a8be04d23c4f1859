"""Entry points that fit each model to a folder of source tables."""

from pyspark.sql import DataFrame, SparkSession

from coursetrail.geo.resolve import build_location_lookup
from coursetrail.matching.inputs import filter_eligible_submissions
from coursetrail.models.expected_score import estimate_expected_scores
from coursetrail.models.match_confidence import estimate_match_confidence
from coursetrail.models.participation import estimate_participation
from coursetrail.models.rhythms import cluster_activity_rhythms
from coursetrail.models.session_anomalies import score_session_anomalies
from coursetrail.models.session_owner import predict_session_owners
from coursetrail.sources.tables import Tables
from coursetrail.usage.effort import work_before_submission


def learn_match_confidence(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate the probability that a weak match has the submission's true IP address."""
    tables = Tables.open(spark, folder)
    return estimate_match_confidence(
        filter_eligible_submissions(tables.submissions), tables.web_logs
    )


def learn_participation(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate the participation probability for log rows with no ``participated`` flag."""
    return estimate_participation(Tables.open(spark, folder).web_logs)


def learn_expected_score(spark: SparkSession, folder: str) -> DataFrame:
    """Predict each graded submission's score from the activity that preceded it."""
    tables = Tables.open(spark, folder)
    eligible = filter_eligible_submissions(tables.submissions)
    activity = work_before_submission(eligible, tables.assignments, tables.web_logs)
    return estimate_expected_scores(activity, eligible)


def learn_activity_rhythms(spark: SparkSession, folder: str) -> DataFrame:
    """Cluster users by their hourly activity in local time."""
    return cluster_activity_rhythms(Tables.open(spark, folder).web_logs)


def learn_session_owner(spark: SparkSession, folder: str) -> DataFrame:
    """Predict which user owns each anonymous session."""
    return predict_session_owners(Tables.open(spark, folder).web_logs)


def learn_session_anomalies(spark: SparkSession, folder: str) -> DataFrame:
    """Rank sessions by how far they deviate from their user's typical behaviour."""
    tables = Tables.open(spark, folder)
    ip_geo = build_location_lookup(tables.geo_primary, tables.geo_fallback)
    return score_session_anomalies(tables.web_logs, ip_geo)
