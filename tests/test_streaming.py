"""Streaming jobs converge to the batch result despite out-of-order arrival and crashes."""

import os
from collections import Counter

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from coursetrail.definitions import definition
from coursetrail.geo.resolve import build_location_lookup, resolve_geo
from coursetrail.plans.requests import get_valid_requests
from coursetrail.sources.tables import Tables, table_path
from coursetrail.streaming.audits import LiveActivityLog
from coursetrail.streaming.job import read_table_stream
from coursetrail.streaming.landing import LogLanding
from coursetrail.streaming.matches import LiveMatches, union_input_streams
from coursetrail.streaming.places import LiveGeoCache, NewCountryAlerts
from coursetrail.streaming.usage import LiveVisits, SubmitErrorMonitor
from tests.support.expected import assert_matches_sql
from tests.support.rows import (
    HOUR,
    MICROSECOND,
    MINUTE,
    NOON,
    SUBMIT_FIELDS,
    make_arrow_table,
    log_row,
    make_source_df,
    collect_multiset,
)


@pytest.fixture
def arriving(spark, tmp_path):
    """Return a factory that streams the given batches of a table's rows in order."""

    def make_stream(table_name, *batches):
        source_dir = tmp_path / f"arriving-{table_name}"
        source_dir.mkdir()
        for batch_index, rows in enumerate(batches):
            path = source_dir / f"{batch_index}.parquet"
            pq.write_table(make_arrow_table(table_name, rows), path)
            os.utime(path, (path.stat().st_mtime + batch_index,) * 2)
        return read_table_stream(spark, table_name, str(source_dir), files_per_batch=1)

    return make_stream


@pytest.fixture
def root(tmp_path):
    return str(tmp_path / "job")


def split_into_two_batches(data_dir, table_name):
    """Split a table's rows round-robin into two batches, ignoring event time."""
    rows = pq.read_table(table_path(data_dir, table_name)).to_pylist()
    return rows[::2], rows[1::2]


def run_with_crash_and_restart(make_job, stream_df):
    """Crash after batch 1 is applied but before Spark commits it, then restart with a new job."""
    job = make_job()
    original_apply = job.apply

    def apply_then_fail(batch_df, batch_id):
        original_apply(batch_df, batch_id)
        if batch_id == 1:
            raise InterruptedError("stopped for the test")

    job.apply = apply_then_fail
    with pytest.raises(StreamingQueryException, match="stopped for the test"):
        job.catch_up(stream_df)
    return make_job().catch_up(stream_df)


def test_landing_deduplicates_rows(spark, arriving, root):
    late = log_row(2, received_at=NOON + HOUR + MICROSECOND, user_id=None)
    on_time = log_row(1, received_at=NOON + HOUR)
    null_timestamp = log_row(3, None)
    stream_df = arriving(
        "web_logs",
        [on_time, null_timestamp],
        [late, late, on_time],
        [null_timestamp, late],
    )
    result_df = run_with_crash_and_restart(lambda: LogLanding(spark, root), stream_df)
    assert sorted(result_df.collect()) == [("2025-09-10", 2, 1, 1), ("none", 1, 1, 0)]


def test_live_activity_log_equals_batch_result(spark, awkward_folder, arriving, root):
    tables = Tables.open(spark, awkward_folder)
    requests_df = get_valid_requests(tables.audit_requests)
    ip_geo_df = build_location_lookup(tables.geo_primary, tables.geo_fallback)
    stream_df = arriving(
        "web_logs", *split_into_two_batches(awkward_folder, "web_logs")
    )
    result_df = run_with_crash_and_restart(
        lambda: LiveActivityLog(tables, requests_df, ip_geo_df, root), stream_df
    )
    assert_matches_sql(result_df, awkward_folder, definition("activity_log"))


def test_live_matches_equal_batch_result(spark, awkward_folder, arriving, root):
    streams = (
        arriving(t, *split_into_two_batches(awkward_folder, t))
        for t in ("submissions", "web_logs")
    )
    result_df = run_with_crash_and_restart(
        lambda: LiveMatches(spark, root), union_input_streams(*streams)
    )
    assert_matches_sql(result_df, awkward_folder, definition("best_match"))


def test_geo_cache_resolves_each_ip_once_and_late_rows_update_first_seen(
    spark, arriving, root
):
    requested_ips = []
    empty_geo_df = make_source_df(spark, "geo_primary", [])

    def record_and_resolve(ips_df):
        requested_ips.extend(row.ip for row in ips_df.collect())
        return resolve_geo(ips_df, empty_geo_df, empty_geo_df)

    stream_df = arriving(
        "web_logs",
        [log_row(1, remote_ip="a"), log_row(2, remote_ip="")],
        [log_row(3, NOON - HOUR, remote_ip="a"), log_row(4, None, remote_ip="b")],
    )
    cache_df = run_with_crash_and_restart(
        lambda: LiveGeoCache(spark, root, record_and_resolve), stream_df
    )
    assert sorted(
        collect_multiset(cache_df, "ip", "source", "first_seen", "last_seen")
    ) == [
        ("a", "none", NOON - HOUR, NOON),
        ("b", "none", None, None),
    ]
    assert requested_ips == ["a", "b"]


def test_late_row_merges_two_visits(spark, arriving, root):
    first = log_row(1)
    second = log_row(2, NOON + HOUR)
    after_timeout = log_row(3, NOON + 90 * MINUTE + MICROSECOND)
    late = log_row(4, NOON + 30 * MINUTE, participated=1)
    stream_df = arriving(
        "web_logs", [first, second, after_timeout], [late, first], [late, log_row(5)]
    )
    visits_df = run_with_crash_and_restart(lambda: LiveVisits(spark, root), stream_df)
    assert sorted(visits_df.collect()) == [
        (1, NOON, NOON + HOUR, 4, 1),
        (1, after_timeout["timestamp"], after_timeout["timestamp"], 1, 0),
    ]


def test_windows_count_distinct_submits_and_users(spark, arriving, root):
    midnight = NOON + 12 * HOUR
    failed_submit = log_row(1, midnight, http_status=400, **SUBMIT_FIELDS)
    stream_df = arriving(
        "web_logs",
        [
            log_row(2, midnight - MICROSECOND, **SUBMIT_FIELDS),
            log_row(3, midnight, http_status=500),
        ],
        [failed_submit],
        [
            failed_submit,
            log_row(4, midnight + MINUTE, http_status=503, **SUBMIT_FIELDS),
        ],
    )
    windows_df = run_with_crash_and_restart(
        lambda: SubmitErrorMonitor(spark, root), stream_df
    )
    assert collect_multiset(windows_df) == Counter(
        (midnight - offset * MINUTE, 3 if offset else 2, 2, 1)
        for offset in (0, 15, 30, 45)
    )


def test_late_row_retracts_alert(spark, arriving, root):
    ip_geo_df = spark.createDataFrame(
        [(ip, ip.upper()) for ip in "abc"], "ip string, country string"
    )
    stream_df = arriving(
        "web_logs",
        [log_row(n, NOON + n * HOUR, remote_ip=ip) for n, ip in enumerate("abc")],
        [
            log_row(7, NOON - HOUR, remote_ip="b"),
            log_row(8, NOON - 2 * HOUR, remote_ip="lost"),
        ],
    )
    alerts_df = run_with_crash_and_restart(
        lambda: NewCountryAlerts(spark, root, ip_geo_df), stream_df
    )
    assert sorted(alerts_df.collect()) == [
        (1, "A", "B", 0, NOON, "a"),
        (1, "C", "B", 2, NOON + 2 * HOUR, "c"),
    ]
