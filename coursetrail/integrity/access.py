"""Detect course access without an active enrollment."""

from pyspark.sql import DataFrame

from coursetrail.functions.columns import named_exprs
from coursetrail.matching.courses import IS_ACTIVE, select_course_labels


def unenrolled_course_access(
    logs: DataFrame, enrollments: DataFrame, courses: DataFrame
) -> DataFrame:
    """Find users who successfully accessed an existing course without an active enrollment."""
    enrollment_keys = ["user_id", "course_id"]
    aggregations = {
        "log_rows": "count(*)",
        "participations": "count_if(participated = 1)",
        "first_seen": "min(timestamp)",
        "last_seen": "max(timestamp)",
    }
    access_stats = (
        logs.where("user_id IS NOT NULL AND timestamp IS NOT NULL")
        .where("http_status >= 200 AND http_status < 400")
        .select(*enrollment_keys, "id", "timestamp", "participated")
        .distinct()
        .groupBy(*enrollment_keys)
        .agg(*named_exprs(**aggregations))
    )
    active_counts = enrollments.groupBy(*enrollment_keys).agg(
        *named_exprs(active=f"count_if({IS_ACTIVE})")
    )
    return (
        access_stats.join(active_counts, enrollment_keys, "left")
        .where("ifnull(active, 0) = 0")
        .join(select_course_labels(courses), "course_id")
        .selectExpr(
            *enrollment_keys,
            "course_name",
            "active IS NOT NULL AS ever_enrolled",
            *aggregations,
        )
    )
