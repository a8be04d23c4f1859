"""Schemas of all input tables. All timestamps are in UTC."""

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql.types import TimestampType

from coursetrail.functions.times import instant_to_utc

TIMESTAMP_TYPE = "timestamp_ntz"

# Tables sourced from the learning platform.
PLATFORM_TABLES = {
    "web_logs": {
        "id": "bigint",
        "user_id": "bigint",
        "timestamp": TIMESTAMP_TYPE,
        "remote_ip": "string",
        "user_agent": "string",
        "http_method": "string",
        "http_status": "int",
        "session_id": "string",
        "url": "string",
        "web_application_controller": "string",
        "web_application_action": "string",
        "web_application_context_type": "string",
        "web_application_context_id": "bigint",
        "assignment_id": "bigint",
        "quiz_id": "bigint",
        "conversation_id": "bigint",
        "discussion_id": "bigint",
        "course_id": "bigint",
        "participated": "int",
        "received_at": TIMESTAMP_TYPE,
    },
    "submissions": {
        "id": "bigint",
        "user_id": "bigint",
        "assignment_id": "bigint",
        "attempt": "int",
        "submitted_at": TIMESTAMP_TYPE,
        "workflow_state": "string",
        "submission_type": "string",
        "score": "double",
        "graded_at": TIMESTAMP_TYPE,
    },
    "pseudonyms": {"user_id": "bigint", "unique_id": "string"},
    "assignments": {
        "id": "bigint",
        "title": "string",
        "context_type": "string",
        "context_id": "bigint",
    },
    "courses": {"id": "bigint", "sis_source_id": "string", "name": "string"},
    "enrollments": {
        "user_id": "bigint",
        "course_id": "bigint",
        "type": "string",
        "workflow_state": "string",
    },
    "quizzes": {"id": "bigint", "title": "string"},
    "lms_conversations": {"id": "bigint", "subject": "string"},
    "discussion_topics": {"id": "bigint", "title": "string"},
}

_PROVIDER_RESPONSE_SCHEMA = {"ip": "string", "status": "int", "body": "string"}
GEO_RESPONSE_TABLES = {
    "geo_primary": _PROVIDER_RESPONSE_SCHEMA,
    "geo_fallback": _PROVIDER_RESPONSE_SCHEMA,
}

# Platform tables, assignment deadlines, audit requests and geolocation provider responses.
SCHEMAS = {
    **PLATFORM_TABLES,
    "assignment_deadlines": {"assignment_id": "bigint", "due_at": TIMESTAMP_TYPE},
    "audit_requests": {
        "request_id": "bigint",
        "username": "string",
        "start_text": "string",
        "end_text": "string",
        "output_name": "string",
    },
    **GEO_RESPONSE_TABLES,
}


class MissingColumnsError(ValueError):
    """Raised when a source is missing columns required by its table's schema."""


def get_schema_ddl(table: str, columns: Iterable[str] | None = None) -> str:
    """Return the schema of a table, or of a subset of its columns, as a DDL string."""
    schema = SCHEMAS[table]
    return ", ".join(f"{column} {schema[column]}" for column in columns or schema)


def require_columns(table: str, actual_columns: Iterable[str]) -> None:
    """Raise ``MissingColumnsError`` unless every schema column is present (case-insensitive)."""
    lowercase_columns = {column.lower() for column in actual_columns}
    missing_columns = [
        column for column in SCHEMAS[table] if column not in lowercase_columns
    ]
    if missing_columns:
        raise MissingColumnsError(
            f"The source of {table} lacks the columns: {', '.join(missing_columns)}"
        )


def conform_to_schema(rows: DataFrame, table: str, **extra_columns: str) -> DataFrame:
    """Select and cast source columns to match the table's schema plus any ``extra_columns``.

    Boolean flags are cast to 1 or 0, and timezone-aware timestamps are converted to UTC.
    """
    require_columns(table, rows.columns)
    target_schema = SCHEMAS[table] | extra_columns
    tz_aware_columns = [
        field.name
        for field in rows.schema
        if field.name.lower() in target_schema
        and isinstance(field.dataType, TimestampType)
    ]
    utc_df = rows.withColumns(
        {column: instant_to_utc(column) for column in tz_aware_columns}
    )
    return utc_df.selectExpr(
        *(
            f"CAST({name} AS {data_type}) AS {name}"
            for name, data_type in target_schema.items()
        )
    )
