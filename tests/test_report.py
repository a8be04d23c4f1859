"""Tests for summary report line generation."""

from datetime import datetime

import pytest

from coursetrail.plans.report import summary_lines
from coursetrail.plans.requests import get_valid_requests
from tests.support.rows import HOUR, NOON, request_row, make_source_df

TITLE = ("title", "ana logs summary report (2025-08-26 to 2025-12-01)")
LABEL = ("label", "Assignments Submitted:")


@pytest.fixture
def report(spark):
    """Return a function that builds the report lines for request 1 from submission rows."""
    requests_df = get_valid_requests(
        make_source_df(spark, "audit_requests", [request_row(1)])
    )

    def build_report_lines(rows, schema):
        submissions_df = spark.createDataFrame(rows, schema).selectExpr(
            "*", "1L AS request_id"
        )
        report_rows = sorted(
            summary_lines(submissions_df, requests_df, notice="It's outside.").collect()
        )
        assert [row.line_no for row in report_rows] == list(
            range(1, len(report_rows) + 1)
        )
        return [(row.style, row.text) for row in report_rows]

    return build_report_lines


def test_submissions_are_grouped_by_course(report):
    rows = [
        (
            "Biology",
            "Lab 1",
            datetime(2025, 9, 1, 0, 5),
            "online_upload",
            "192.0.2.4",
            "",
            "XA",
        ),
        (
            "algebra",
            "Drill",
            datetime(2025, 9, 2, 13),
            "External_Tool",
            "192.0.2.5",
            "Bree",
            "XA",
        ),
        (None, None, datetime(2025, 9, 3, 9, 30), "online_quiz", None, None, None),
    ]
    schema = """course_name string, assignment string, timestamp_est timestamp_ntz,
        submission_type string, ip_at_submit string, city string, country string"""
    assert report(rows, schema) == [
        TITLE,
        ("blank", ""),
        ("heading", "Course Name: (Unknown Course)"),
        LABEL,
        ("item", ""),
        ("detail", "Submitted: 09/03/2025 at 09:30 AM"),
        ("detail", "IP Address: "),
        ("detail", "IP Address Location: "),
        ("blank", ""),
        ("heading", "Course Name: algebra"),
        LABEL,
        ("item", "Drill"),
        ("notice", "It's outside."),
        ("detail", "Submitted: 09/02/2025 at 01:00 PM"),
        ("blank", ""),
        ("heading", "Course Name: Biology"),
        LABEL,
        ("item", "Lab 1"),
        ("detail", "Submitted: 09/01/2025 at 12:05 AM"),
        ("detail", "IP Address: 192.0.2.4"),
        ("detail", "IP Address Location: XA"),
    ]


def test_course_names_differing_only_in_case_sort_by_first_submission(report):
    rows = [
        ("ART", None),
        ("art", NOON),
        ("Art", NOON + HOUR),
        ("art", NOON + 2 * HOUR),
    ]
    lines = report(rows, "course_name string, submitted_at timestamp_ntz")
    assert [text[-3:] for style, text in lines if style == "heading"] == [
        "art",
        "Art",
        "ART",
    ]


def test_report_without_submissions_contains_only_title(report):
    assert report([], "course_name string") == [TITLE]


def test_minimal_schema_with_string_timestamps_produces_ungrouped_list(report):
    rows = [
        (timestamp, "external_tool", ip)
        for timestamp, ip in [
            (None, "d"),
            ("2025", "c"),
            ("2025-09-02T13:00", "b"),
            ("2025-9-1", "a"),
        ]
    ]
    lines = report(rows, "timestamp_est string, type string, remote_ip string")
    assert lines[:3] == [TITLE, LABEL, ("item", "(Unknown Assignment)")]
    assert [text for _, text in lines[3::4]] == [
        "Submitted: 09/01/2025 at 12:00 AM",
        "Submitted: 09/02/2025 at 01:00 PM",
        "Submitted: 2025",
        "Submitted: ",
    ]
    assert [text for _, text in lines[4::4]] == [f"IP Address: {ip}" for ip in "abcd"]
