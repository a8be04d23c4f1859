"""Tests for timestamp parsing, time zone conversion and formatting."""

from datetime import UTC, datetime
from zoneinfo import ZoneInfo

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import expr, lit

from coursetrail.functions.report_text import format_report_time
from coursetrail.functions.times import (
    LOCAL_ZONE,
    from_micros,
    local_to_utc,
    parse_local_time,
    to_micros,
    utc_to_local,
)
from coursetrail.operators.localize import localize_timestamps
from coursetrail.plans.requests import validate_requests
from tests.support.rows import (
    collect_dict,
    request_row,
    make_source_df,
    collect_multiset,
)

EXPECTED_UTC_BY_INPUT = {
    "2025-08-26": datetime(2025, 8, 26, 4),
    "2025-8-6 1:2:3": datetime(2025, 8, 6, 5, 2, 3),
    "\n 2025-12-01t23:59:59\t": datetime(2025, 12, 2, 4, 59, 59),
    " 2025-12-01 \t 00:00:00": datetime(2025, 12, 1, 5),
    "2024-02-29": datetime(2024, 2, 29, 5),
    "2025-03-09 02:30:00": datetime(2025, 3, 9, 7, 30),
    "2025-11-02T01:30:00": datetime(2025, 11, 2, 5, 30),
}
INVALID_TIMES = [
    None,
    "",
    "2025",
    "2025-10",
    "25-10-06",
    "0000-01-01",
    "2025-02-29",
    "2025-13-01",
    "2025-08-26T",
    "2025-08-26 10:00",
    "2025-08-26 24:00:00",
    "2025-08-26 10:00:60",
    "2025-08-26 T10:00:00",
    "2025-08-26 10:00:00Z",
    "2025-08-26 10:00:00.5",
    "2025-08-26\nnow",
]


def evaluate(spark, values, value_type, expression):
    df = spark.createDataFrame([(value,) for value in values], f"value {value_type}")
    return collect_dict(df.withColumn("result", expression), "value", "result")


def test_parses_local_times_and_returns_null_for_invalid_input(spark):
    expected = EXPECTED_UTC_BY_INPUT | dict.fromkeys(INVALID_TIMES)
    assert (
        evaluate(spark, expected, "string", local_to_utc(parse_local_time("value")))
        == expected
    )


def test_format_report_time_ignores_session_time_zone(spark):
    expected = {
        datetime(2025, 9, 1, 0, 5, 59): "09/01/2025 at 12:05 AM",
        datetime(2025, 9, 1, 12, 0): "09/01/2025 at 12:00 PM",
        datetime(2026, 3, 8, 2, 30): "03/08/2026 at 02:30 AM",
        None: None,
    }
    assert (
        evaluate(spark, expected, "timestamp_ntz", format_report_time("value"))
        == expected
    )


@settings(max_examples=5, deadline=None, database=None, derandomize=True)
@given(st.sets(st.datetimes(datetime(1930, 1, 1), datetime(2037, 1, 1)), min_size=30))
def test_conversion_matches_zoneinfo_and_preserves_microseconds(spark, times):
    local_time = utc_to_local(from_micros(to_micros("value")))
    assert evaluate(spark, times, "timestamp_ntz", local_time) == {
        time: time.replace(tzinfo=UTC)
        .astimezone(ZoneInfo(LOCAL_ZONE))
        .replace(tzinfo=None)
        for time in times
    }


def test_localizes_all_timestamp_columns_regardless_of_name_or_time_zone(spark):
    df = spark.range(1).select(
        expr("TIMESTAMP_NTZ'2025-11-02 05:30:00.000001'").alias("a.b"),
        lit("2025-11-02 05:30:00").alias("text"),
        expr("TIMESTAMP_LTZ'2025-11-02 06:30:00Z'").alias("zoned at"),
        expr("CAST(NULL AS timestamp_ntz)").alias("never"),
    )
    assert localize_timestamps(df).first().asDict() == {
        "a.b": datetime(2025, 11, 2, 1, 30, 0, 1),
        "text": "2025-11-02 05:30:00",
        "zoned at": datetime(2025, 11, 2, 1, 30),
        "never": None,
    }


def test_validate_requests_assigns_first_matching_status(spark):
    rows = [
        request_row(1, "", start_text="soon"),
        request_row(2, start_text="soon", end_text=None),
        request_row(3, end_text=None),
        request_row(4, end_text="2025-08-26 00:00:00"),
        request_row(
            5, start_text="2025-03-09 02:30:00", end_text="2025-03-09 03:15:00"
        ),
        request_row(6, " ana ", output_name=""),
    ]
    validated_df = validate_requests(make_source_df(spark, "audit_requests", rows))
    assert sorted(collect_multiset(validated_df, "request_id", "status", "folder")) == [
        (1, "bad_username", None),
        (2, "bad_start", None),
        (3, "bad_end", None),
        (4, "bad_range", None),
        (5, "valid", "ana"),
        (6, "valid", " ana "),
    ]
