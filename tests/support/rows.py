"""Helpers for building small source tables. All users, addresses and text are synthetic."""

from collections import Counter
from datetime import datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from coursetrail.sources.schemas import SCHEMAS, get_schema_ddl
from coursetrail.sources.tables import Tables

NOON = datetime(2025, 9, 10, 12)
MICROSECOND = timedelta(microseconds=1)
SECOND = timedelta(seconds=1)
MINUTE = timedelta(minutes=1)
HOUR = timedelta(hours=1)

SUBMIT_FIELDS = {
    "web_application_controller": "submissions",
    "web_application_action": "create",
    "http_method": "POST",
}

_ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "double": pa.float64(),
    "string": pa.utf8(),
    "timestamp_ntz": pa.timestamp("us"),
}


def log_row(log_id: int, time: datetime | None = NOON, **overrides) -> dict:
    """Build a minimal web log row for user 1."""
    return {
        "id": log_id,
        "user_id": 1,
        "timestamp": time,
        "received_at": time or NOON,
        **overrides,
    }


def submission_row(
    submission_id: int, time: datetime | None = NOON, **overrides
) -> dict:
    """Build an eligible submission row for user 1 and assignment 12."""
    return {
        "id": submission_id,
        "user_id": 1,
        "assignment_id": 12,
        "submitted_at": time,
        "workflow_state": "submitted",
        "submission_type": "online_upload",
        **overrides,
    }


def request_row(request_id: int, username: str | None = "ana", **overrides) -> dict:
    """Build a valid audit request row covering autumn 2025."""
    date_range = {"start_text": "2025-08-26", "end_text": "2025-12-01"}
    return {"request_id": request_id, "username": username, **date_range, **overrides}


def make_arrow_table(name: str, rows: list[dict]) -> pa.Table:
    """Build source table ``name`` as an Arrow table, filling missing fields with null."""
    schema = pa.schema(
        {column: _ARROW_TYPES[data_type] for column, data_type in SCHEMAS[name].items()}
    )
    return pa.Table.from_pylist(rows, schema)


def make_source_df(spark: SparkSession, name: str, rows: list[dict]) -> DataFrame:
    """Build source table ``name`` as a DataFrame, filling missing fields with null."""
    return spark.createDataFrame(make_arrow_table(name, rows), get_schema_ddl(name))


def write_tables(folder: Path, **tables: list[dict]) -> str:
    """Write all source tables to ``folder`` as Parquet. Omitted tables are written empty."""
    folder.mkdir(parents=True, exist_ok=True)
    for name in SCHEMAS:
        pq.write_table(
            make_arrow_table(name, tables.get(name, [])), folder / f"{name}.parquet"
        )
    return str(folder)


def make_sample_tables(
    spark: SparkSession, folder: Path, **tables: list[dict]
) -> Tables:
    """Create sample tables with students ana (1) and ben (2) in one course with assignment 12."""
    enrollment = {
        "course_id": 5,
        "type": "StudentEnrollment",
        "workflow_state": "active",
    }
    default_tables = {
        "pseudonyms": [
            {"user_id": 1, "unique_id": "ana"},
            {"user_id": 2, "unique_id": "ben"},
        ],
        "courses": [{"id": 5, "name": "Biology"}],
        "assignments": [
            {"id": 12, "title": "Lab 1", "context_type": "Course", "context_id": 5}
        ],
        "enrollments": [{"user_id": 1, **enrollment}, {"user_id": 2, **enrollment}],
    }
    return Tables.open(spark, write_tables(folder, **{**default_tables, **tables}))


def collect_multiset(df: DataFrame, *columns: str) -> Counter:
    """Collect the given columns (all by default) as a multiset of tuples."""
    return Counter(tuple(row) for row in df.select(*(columns or df.columns)).collect())


def collect_dict(df: DataFrame, key_col: str, value_col: str) -> dict:
    """Collect two columns as a dict, asserting that the keys are unique."""
    pairs = df.select(key_col, value_col).collect()
    assert len({pair[0] for pair in pairs}) == len(pairs)
    return dict(pairs)
