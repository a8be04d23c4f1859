"""Join submissions to courses and enrollments."""

from pyspark.sql import DataFrame

from coursetrail.functions.columns import named_exprs
from coursetrail.operators.joins import lookup_join, repeat_rows

IS_STUDENT = "type = 'StudentEnrollment'"
IS_ACTIVE = "workflow_state = 'active'"


def get_course_assignments(assignments: DataFrame) -> DataFrame:
    """Return assignments that belong to a course, excluding those with a group or no context."""
    return assignments.where(
        "context_type = 'Course' AND context_id IS NOT NULL"
    ).selectExpr(
        "id AS assignment_id", "title AS assignment", "context_id AS course_id"
    )


def select_course_labels(courses: DataFrame) -> DataFrame:
    """Select course ids and names, aliased to their output column names."""
    return courses.selectExpr(
        "id AS course_id", "sis_source_id AS course_sis_id", "name AS course_name"
    )


def join_assignment_course(
    df: DataFrame, assignments: DataFrame, courses: DataFrame
) -> DataFrame:
    """Add the assignment title and course, dropping rows with no matching assignment or course."""
    return df.join(get_course_assignments(assignments), "assignment_id").join(
        select_course_labels(courses), "course_id"
    )


def get_active_students(enrollments: DataFrame) -> DataFrame:
    """Count active student enrollments per user and course."""
    return (
        enrollments.where(f"{IS_STUDENT} AND {IS_ACTIVE}")
        .where("user_id IS NOT NULL AND course_id IS NOT NULL")
        .groupBy("user_id", "course_id")
        .agg(*named_exprs(enrollment_rows="count(*)"))
    )


def join_active_students(
    df: DataFrame, enrollments: DataFrame, dedupe: bool = False
) -> DataFrame:
    """Keep rows for each course's active students, once per enrollment unless ``dedupe`` is set."""
    enrolled = lookup_join(
        df, get_active_students(enrollments), ["user_id", "course_id"]
    )
    result = enrolled if dedupe else repeat_rows(enrolled, "enrollment_rows")
    return result.drop("enrollment_rows")
