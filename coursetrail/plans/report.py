"""Build the summary report as a DataFrame of numbered, styled lines.

A report is never collected into a single row or task. Line numbers are computed from running totals
of each entry's line count.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import asc_nulls_last, coalesce, col, expr, lit, lower
from pyspark.sql.types import StringType, TimestampType

from coursetrail.functions.columns import named_exprs, quote_identifier
from coursetrail.functions.evidence import is_external_tool
from coursetrail.functions.report_text import (
    format_report_time,
    format_location,
    format_report_title,
)
from coursetrail.functions.times import (
    HOUR_US,
    floor_to,
    instant_to_utc,
    parse_iso_time,
    to_micros,
)
from coursetrail.operators.joins import lookup_join, union_all
from coursetrail.operators.running import total, with_running_aggregates
from coursetrail.plans.options import EXTERNAL_TOOL_NOTICE
from coursetrail.storage.scratch import materialize

# Candidate source columns for each report field, in order of preference.
_FIELD_SOURCE_COLUMNS = {
    "time": ("timestamp_est", "submitted_at"),
    "assignment": ("assignment",),
    "submission_type": ("submission_type",),
    "ip": ("ip_at_submit", "remote_ip"),
    "city": ("city",),
    "region": ("region",),
    "country": ("country",),
    "course_name": ("course_name",),
}

# Report text and line templates. Each template pairs a style with a SQL expression for its text.
UNKNOWN_ASSIGNMENT = "(Unknown Assignment)"
UNKNOWN_COURSE = "(Unknown Course)"
_TITLE_LINE = ("title", "title")
_LABEL_LINE = ("label", "'Assignments Submitted:'")
_COURSE_LINES = (
    ("blank", "''"),
    ("heading", "'Course Name: ' || course_name"),
    _LABEL_LINE,
)
_ITEM_LINE = ("item", "item")
_SUBMITTED_LINE = ("detail", "'Submitted: ' || submitted_text")
_ENTRY_LINES = (
    _ITEM_LINE,
    _SUBMITTED_LINE,
    ("detail", "'IP Address: ' || ip_text"),
    ("detail", "'IP Address Location: ' || place"),
)
_EXTERNAL_ENTRY_LINES = (_ITEM_LINE, ("notice", "notice"), _SUBMITTED_LINE)

_ENTRY_LINE_COUNT_SQL = (
    f"if(is_external, {len(_EXTERNAL_ENTRY_LINES)}, {len(_ENTRY_LINES)})"
)
_ENTRY_SORT_COLUMNS = (
    "time",
    "assignment",
    "submission_type",
    "ip",
    "submitted_text",
    "place",
)
_MAX_TIME_SENTINEL = 2**63 - 1


def normalize_report_input(
    df: DataFrame, passthrough_cols: Sequence[str] = ("request_id",)
) -> DataFrame:
    """Map any submissions DataFrame to the report schema, matching on full column names.

    ``time`` is the input wall-clock time, parsed if it is a string, and ``time_text`` is its raw
    text. Fields without a source column are null, except that a missing assignment defaults to
    ``UNKNOWN_ASSIGNMENT`` and a missing ``course_name`` is omitted.
    """
    columns_by_lower_name = {name.lower(): name for name in reversed(df.columns)}
    source_cols = {
        field: next(
            (
                columns_by_lower_name[name]
                for name in candidates
                if name in columns_by_lower_name
            ),
            None,
        )
        for field, candidates in _FIELD_SOURCE_COLUMNS.items()
    }
    field_exprs = {
        field: quote_identifier(name) if name else "NULL"
        for field, name in source_cols.items()
    }
    field_exprs["time_text"] = field_exprs.pop("time")
    if not source_cols["assignment"]:
        field_exprs["assignment"] = f"'{UNKNOWN_ASSIGNMENT}'"
    if not source_cols["course_name"]:
        del field_exprs["course_name"]
    return df.select(
        *passthrough_cols,
        _to_timestamp_ntz(df, source_cols["time"]).alias("time"),
        *named_exprs(
            **{field: f"CAST({sql} AS string)" for field, sql in field_exprs.items()}
        ),
    )


def select_report_columns(df: DataFrame) -> DataFrame:
    """Select ``request_id`` and the source columns that :func:`normalize_report_input` can use."""
    source_cols = {
        name for candidates in _FIELD_SOURCE_COLUMNS.values() for name in candidates
    }
    return df.select(
        "request_id", *(name for name in df.columns if name.lower() in source_cols)
    )


def _to_timestamp_ntz(df: DataFrame, col_name: str | None) -> Column:
    if col_name is None:
        return expr("CAST(NULL AS timestamp_ntz)")
    match df.schema[col_name].dataType:
        case StringType():
            return parse_iso_time(quote_identifier(col_name))
        case TimestampType():
            return instant_to_utc(quote_identifier(col_name))
        case _:
            return expr(f"CAST({quote_identifier(col_name)} AS timestamp_ntz)")


def fill_report_defaults(df: DataFrame) -> DataFrame:
    """Add non-null display columns to the result of :func:`normalize_report_input`."""
    display_cols = {
        "item": expr("ifnull(assignment, '')"),
        "submitted_text": coalesce(format_report_time("time"), "time_text", lit("")),
        "ip_text": expr("ifnull(ip, '')"),
        "place": format_location("city", "region", "country"),
        "is_external": is_external_tool("submission_type"),
    }
    if "course_name" in df.columns:
        display_cols["course_name"] = coalesce("course_name", lit(UNKNOWN_COURSE))
    return df.withColumns(display_cols).drop("time_text", "city", "region", "country")


def summary_lines(
    submissions: DataFrame, requests: DataFrame, notice: str = EXTERNAL_TOOL_NOTICE
) -> DataFrame:
    """Build each valid request's report as rows of ``request_id, line_no, style, text``.

    Submissions are grouped by course name, or form a flat list if that column is absent. A request
    without submissions still gets a title line.
    """
    entries = materialize(fill_report_defaults(normalize_report_input(submissions)))
    requests_with_title = requests.withColumn(
        "title", format_report_title("username", "start_local", "end_local")
    )
    if "course_name" in entries.columns:
        section_keys = ["request_id", "course_name"]
        courses = group_by_course(entries)
        headers = [
            _render_lines(requests_with_title, [_TITLE_LINE], "0"),
            _render_lines(courses, _COURSE_LINES, "1 + course_offset"),
        ]
        with_offsets = lookup_join(
            add_entry_offsets(entries, section_keys), courses, section_keys
        )
        offset_sql = f"1 + course_offset + {len(_COURSE_LINES)} + entry_offset"
    else:
        headers = [_render_lines(requests_with_title, [_TITLE_LINE, _LABEL_LINE], "0")]
        with_offsets = add_entry_offsets(entries, ["request_id"])
        offset_sql = "2 + entry_offset"
    lines_sql = f"if(is_external, {_build_line_array_sql(_EXTERNAL_ENTRY_LINES)}, {_build_line_array_sql(_ENTRY_LINES)})"
    return union_all(
        [
            *headers,
            _explode_numbered_lines(
                with_offsets.withColumn("notice", lit(notice)), lines_sql, offset_sql
            ),
        ]
    )


def count_lines(submissions: DataFrame, requests: DataFrame) -> DataFrame:
    """Add the ``submissions`` and ``lines`` counts of each request's course-grouped report."""
    course_sizes = _aggregate_course_sizes(
        fill_report_defaults(normalize_report_input(submissions))
    )
    request_totals = course_sizes.groupBy("request_id").agg(
        *named_exprs(n="sum(submissions)", length="sum(length)")
    )
    return requests.join(request_totals, "request_id", "left").selectExpr(
        *requests.columns,
        "ifnull(n, 0) AS submissions",
        "1 + ifnull(length, 0) AS lines",
    )


def group_by_course(entries: DataFrame) -> DataFrame:
    """Aggregate by request and course name, adding the total line count of preceding courses.

    Courses with the same name are merged. Names that differ only in case remain separate and are
    ordered by their first submission.
    """
    course_window = Window.partitionBy("request_id").orderBy(
        lower("course_name"), asc_nulls_last("first_time"), "course_name"
    )
    offset = F.sum("length").over(course_window) - col("length")
    return (
        _aggregate_course_sizes(entries)
        .withColumn("course_offset", offset)
        .drop("length")
    )


def _aggregate_course_sizes(entries: DataFrame) -> DataFrame:
    return entries.groupBy("request_id", "course_name").agg(
        *named_exprs(
            submissions="count(*)",
            first_time="min(time)",
            length=f"{len(_COURSE_LINES)} + sum({_ENTRY_LINE_COUNT_SQL})",
        )
    )


def add_entry_offsets(entries: DataFrame, section_keys: Sequence[str]) -> DataFrame:
    """Add ``entry_offset``, the line count of the section's preceding entries in local time order."""
    hour_bucket = coalesce(
        floor_to(to_micros("time"), HOUR_US), lit(_MAX_TIME_SENTINEL)
    )
    aggregates = {"entry_offset": total(_ENTRY_LINE_COUNT_SQL)}
    return with_running_aggregates(
        entries, section_keys, _ENTRY_SORT_COLUMNS, before=aggregates, chunk=hour_bucket
    )


def _build_line_array_sql(templates: Sequence[tuple[str, str]]) -> str:
    structs = (
        f"struct('{style}' AS style, {text} AS text)" for style, text in templates
    )
    return f"array({', '.join(structs)})"


def _render_lines(
    df: DataFrame, templates: Sequence[tuple[str, str]], offset_sql: str
) -> DataFrame:
    return _explode_numbered_lines(df, _build_line_array_sql(templates), offset_sql)


def _explode_numbered_lines(
    df: DataFrame, lines_sql: str, offset_sql: str
) -> DataFrame:
    exploded = df.selectExpr("*", f"posexplode({lines_sql}) AS (_position, _line)")
    return exploded.selectExpr(
        "request_id", f"1L + {offset_sql} + _position AS line_no", "_line.*"
    )
