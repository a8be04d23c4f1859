"""The activity log: an audited login's web requests, enriched with human-readable labels."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, struct

from coursetrail.functions.times import HOUR_US, LOCAL_ZONE, floor_to, to_micros
from coursetrail.geo.resolve import enrich_geo
from coursetrail.operators.joins import fits_broadcast_threshold, lookup_join
from coursetrail.operators.localize import localize_timestamps
from coursetrail.plans.scope import AuditScope
from coursetrail.sources.tables import Tables
from coursetrail.storage.layout import estimate_write_tasks

# Maps each foreign key in the web log to its lookup table and label columns.
_TITLE_LOOKUPS = {
    "discussion_id": ("discussion_topics", ["title AS discussion_topic"]),
    "conversation_id": ("lms_conversations", ["subject AS conversation_subject"]),
    "assignment_id": ("assignments", ["title AS assignment"]),
    "quiz_id": ("quizzes", ["title AS quiz"]),
    "course_id": ("courses", ["sis_source_id AS course_sis_id", "name AS course_name"]),
}

# Columns of the activity extract. Geolocation columns are later inserted after the IP address.
_COLUMNS = (
    "timestamp AS timestamp_est",
    "username",
    "remote_ip AS ip",
    "user_agent",
    "http_method",
    "http_status",
    "session_id",
    "url",
    "web_application_controller AS controller",
    "web_application_action AS action",
    "web_application_context_type AS context_type",
    "web_application_context_id AS context_id",
    "discussion_topic",
    "conversation_subject",
    "assignment",
    "quiz",
    "course_sis_id",
    "course_name",
)


def activity_log(
    tables: Tables, requests: DataFrame, ip_geo: DataFrame, time_zone: str = LOCAL_ZONE
) -> DataFrame:
    """Return distinct log rows per valid audit request, with labels, local time and geolocation."""
    activity = build_activity_rows(
        tables, AuditScope(requests, tables.pseudonyms), time_zone
    )
    return enrich_geo(activity, ip_geo).drop("at_us")


def build_activity_rows(
    tables: Tables, scope: AuditScope, time_zone: str = LOCAL_ZONE
) -> DataFrame:
    """Build the activity log without geolocation, with the UTC time ``at_us`` as a sort key.

    Rows are deduplicated before conversion to local time, so two web requests an hour apart are
    both kept when daylight saving time ends.

    The log is read twice so that its row count can size the deduplication tasks. Rows are
    partitioned by audit request and hour. Such rows share most string values, so colocating them
    greatly improves compression in this and any later shuffle.
    """
    scoped_logs = scope.join_logins(tables.web_logs, "timestamp")
    deduplicated = (
        project_activity(label_activity(scoped_logs, tables))
        .withColumn("at_us", to_micros("timestamp_est"))
        .withColumn("_hour", floor_to("at_us", HOUR_US))
        .repartition(
            estimate_write_tasks(scoped_logs.sparkSession, scoped_logs.count()),
            "request_id",
            "_hour",
        )
        .distinct()
    )
    return localize_timestamps(deduplicated.drop("_hour"), time_zone)


def label_activity(logs: DataFrame, tables: Tables) -> DataFrame:
    """Add the titles of the content each log row references; null and unmatched ids yield null.

    Small lookup tables are broadcast. Large ones would each shuffle the wide log rows, so in that
    case the distinct id combinations are labelled instead and attached with a single join.
    """
    lookups = {
        key: tables[table_name].selectExpr("id AS _labelled_id", *label_exprs)
        for key, (table_name, label_exprs) in _TITLE_LOOKUPS.items()
    }
    if all(fits_broadcast_threshold(lookup) for lookup in lookups.values()):
        return _with_titles(logs, lookups)
    composite_key = struct(*_TITLE_LOOKUPS)
    labelled_ids = _with_titles(
        logs.select(*_TITLE_LOOKUPS).distinct(), lookups
    ).withColumn("_ids", composite_key)
    return lookup_join(
        logs.withColumn("_ids", composite_key),
        labelled_ids.drop(*_TITLE_LOOKUPS),
        ["_ids"],
    ).drop("_ids")


def _with_titles(df: DataFrame, lookups: dict[str, DataFrame]) -> DataFrame:
    """Left-join each title lookup. Null join keys are salted to avoid skew and never match."""
    salt = f"xxhash64({', '.join(lookups)})"
    for key, lookup in lookups.items():
        join_condition = expr(
            f"coalesce({key}, {salt}) = _labelled_id AND {key} IS NOT NULL"
        )
        df = df.join(lookup, join_condition, "left").drop("_labelled_id")
    return df


def project_activity(labelled_logs: DataFrame) -> DataFrame:
    """Select ``request_id`` and the activity extract columns."""
    return labelled_logs.selectExpr("request_id", *_COLUMNS)
