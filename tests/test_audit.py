"""End-to-end audit tests covering deduplication, date ranges and CLI output."""

import csv
from datetime import datetime
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from coursetrail import cli
from coursetrail.definitions import definition
from coursetrail.geo.resolve import build_location_lookup
from coursetrail.plans import queries
from coursetrail.plans.forensics import submission_forensics
from coursetrail.plans.options import AuditOptions
from coursetrail.plans.requests import create_single_request, get_valid_requests
from coursetrail.plans.scope import AuditScope
from coursetrail.sources.schemas import PLATFORM_TABLES, SCHEMAS
from coursetrail.sources.snapshot import write_snapshot
from coursetrail.storage import files
from tests.support.expected import assert_matches_sql
from tests.support.rows import (
    MINUTE,
    log_row,
    request_row,
    make_sample_tables,
    submission_row,
    collect_multiset,
)

USERNAMES = ("ana", "ben")
DST_FALL_BACK_TIME = datetime(2025, 11, 2, 5, 45)


@pytest.fixture
def root(tmp_path):
    return tmp_path / "out"


@pytest.fixture
def school(spark, tmp_path):
    """Create tables where Ana's activity spans the DST fall-back and Ben has one log row."""
    logs = [
        log_row(n, DST_FALL_BACK_TIME + n * 10 * MINUTE, url=f"/{n}")
        for n in (3, 0, 2, 1)
    ]
    logs.append(log_row(9, user_id=2, url='/a,"b"\r\n', remote_ip=""))
    return make_sample_tables(
        spark,
        tmp_path / "tables",
        web_logs=logs,
        submissions=[submission_row(1, DST_FALL_BACK_TIME)],
        audit_requests=[
            request_row(1),
            request_row(2, "ben"),
            request_row(3, end_text="never"),
        ],
    )


def list_part_files(root: Path, name: str, kind: str) -> list[Path]:
    return sorted((root / f"folders/folder={name}/output={name}-{kind}").glob("part-*"))


def read_activity_rows(root: Path, name: str) -> list[dict]:
    rows = []
    for path in list_part_files(root, name, "activity"):
        with path.open(newline="", encoding="utf-8") as csv_file:
            rows += csv.DictReader(csv_file)
    return rows


def test_duplicate_logins_and_enrollments_fan_out_unless_deduplicated(spark, tmp_path):
    enrollment = {"user_id": 1, "course_id": 5, "type": "StudentEnrollment"}
    last_minute = datetime(2025, 12, 1, 4, 59)
    tables = make_sample_tables(
        spark,
        tmp_path,
        pseudonyms=[{"user_id": 1, "unique_id": "ana"}] * 2,
        enrollments=[{**enrollment, "workflow_state": "active"}] * 3,
        submissions=[
            submission_row(1, last_minute),
            submission_row(2, last_minute + MINUTE),
        ],
        web_logs=[log_row(1, last_minute + 5 * MINUTE, url="/after-the-range")],
        audit_requests=[request_row(1)],
    )
    requests_df = get_valid_requests(tables.audit_requests)
    ip_geo = build_location_lookup(tables.geo_primary, tables.geo_fallback)
    for dedupe, expected_count in ((False, 12), (True, 1)):
        forensics_df = submission_forensics(
            tables, requests_df, ip_geo, AuditOptions(dedupe=dedupe)
        )
        assert collect_multiset(forensics_df, "submission_id", "url_at_submit") == {
            (1, "/after-the-range"): expected_count
        }


def made_up_provider(ip):
    return 200, '{"country": "XA"}'


def test_cli_accepts_geo_lookup_providers(spark, tmp_path, root):
    make_sample_tables(
        spark, tmp_path / "tables", web_logs=[log_row(1, remote_ip="192.0.2.1")]
    )
    args = ["ana", "2025-08-26", "2025-12-01", "--lookups"]
    args += [f"{__name__}:made_up_provider"] * 2
    cli.main(["login", str(tmp_path / "tables"), str(root), *args], spark)
    assert read_activity_rows(root, "ana")[0]["country"] == "XA"


def test_cli_requires_only_platform_tables(spark, school, tmp_path, root, capsys):
    for name in SCHEMAS.keys() - PLATFORM_TABLES.keys():
        (tmp_path / "tables" / f"{name}.parquet").unlink()
    args = ["ana", "2025-08-26", "2025-12-01", "--zone", "Asia/Tokyo"]
    cli.main(["login", str(tmp_path / "tables"), str(root), *args], spark)
    assert "ana-summary" in capsys.readouterr().out
    assert (
        read_activity_rows(root, "ana")[0]["timestamp_est"]
        == "2025-11-02 14:45:00.000000"
    )


def test_cli_reports_invalid_arguments(spark, school, tmp_path, root, capsys):
    with pytest.raises(SystemExit):
        cli.main(
            ["login", str(tmp_path / "tables"), str(root), "ana", "2025-08-26", "x"],
            spark,
        )
    assert "bad_end" in capsys.readouterr().err


def test_scope_supports_maximum_date_range(spark, school):
    request_df = get_valid_requests(
        create_single_request(spark, "ana", "0001-01-01", "9999-12-31 23:59:59")
    )
    scope = AuditScope(request_df, school.pseudonyms)
    assert scope.restrict(school.web_logs, "timestamp", margin_minutes=20).count() == 4


def test_cli_runs_requests_against_snapshot(spark, school, tmp_path, root, capsys):
    snapshot_dir = str(tmp_path / "snapshots")
    write_snapshot(
        spark, school.replace(web_logs=school.web_logs.where("id = 2")), snapshot_dir
    )
    cli.main(
        ["requests", str(tmp_path / "tables"), str(root), "--snapshot", snapshot_dir],
        spark,
    )
    assert "bad_end" in capsys.readouterr().out
    assert [row["url"] for row in read_activity_rows(root, "ana")] == ["/2"]
