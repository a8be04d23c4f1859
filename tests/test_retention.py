"""Tests for applying a retention cutoff and audit holds to the log. All rows are synthetic."""

from datetime import datetime

import pytest

from coursetrail import cli
from coursetrail.plans.retention import retain_log
from coursetrail.sources.landing import get_log_table
from coursetrail.storage import layout
from tests.support.plans import physical_plan
from tests.support.rows import (
    MICROSECOND,
    MINUTE,
    log_row,
    request_row,
    make_sample_tables,
    collect_multiset,
)

START = datetime(2025, 8, 26, 4)
END = datetime(2025, 12, 1, 5)
CUTOFF = datetime(2026, 1, 1, 5)
MARGIN = 20 * MINUTE

RETAINED_ROWS = [
    log_row(1, START - MARGIN, url=" /kept "),
    log_row(2),
    log_row(3, END + MARGIN - MICROSECOND),
    log_row(4, CUTOFF, user_id=None),
]
EXPIRED_ROWS = [
    log_row(5, START - MARGIN - MICROSECOND),
    log_row(6, END + MARGIN),
    log_row(7, user_id=2),
    log_row(8, user_id=None),
    log_row(9, CUTOFF - MICROSECOND),
    log_row(10, None),
]


@pytest.fixture(scope="module")
def folder(tmp_path_factory):
    return tmp_path_factory.mktemp("retention")


@pytest.fixture(scope="module")
def school(spark, folder):
    requests = [request_row(1), request_row(2), request_row(3, "ben", end_text="never")]
    logs = (RETAINED_ROWS + EXPIRED_ROWS) * 2
    return make_sample_tables(
        spark, folder / "tables", web_logs=logs, audit_requests=requests
    )


@pytest.fixture(scope="module")
def counts(school, folder):
    return collect_multiset(
        retain_log(school, school.audit_requests, CUTOFF, str(folder / "new"))
    )


def test_retains_recent_and_audit_hold_rows_unchanged_without_duplicates(
    spark, school, folder, counts
):
    retained_df = get_log_table(spark, str(folder / "new")).read().drop("log_date")
    assert collect_multiset(retained_df) == collect_multiset(
        school.web_logs.where("id <= 4").distinct()
    )
    assert sorted(counts.elements()) == [
        ("2025-08-26", 2, 1, 1, 1),
        ("2025-09-10", 3, 2, 1, 1),
        ("2025-12-01", 2, 1, 1, 1),
        ("2026-01-01", 2, 1, 0, 1),
    ]


def test_cli_rerun_with_timezone_aware_cutoff_is_idempotent(
    spark, folder, counts, capsys
):
    files_before = set(folder.rglob("*.parquet"))
    cli.main(
        ["retain", str(folder / "tables"), str(folder / "new"), "2026-01-01T00:00-05"],
        spark,
    )
    assert (
        set(folder.rglob("*.parquet")) == files_before
        and "2025-09-10" in capsys.readouterr().out
    )


def test_rejects_target_containing_expired_rows(school, folder, counts):
    with pytest.raises(ValueError, match="holds expired rows"):
        retain_log(school, school.audit_requests, CUTOFF + MINUTE, str(folder / "new"))


def test_id_comparison_partition_count_scales_with_log_size(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(layout, "ROWS_PER_TASK", 10)
    logs = [log_row(n) for n in range(100)] * 2
    tables = make_sample_tables(
        spark, tmp_path / "in", web_logs=logs, audit_requests=[request_row(1)]
    )
    counts_df = retain_log(tables, tables.audit_requests, CUTOFF, str(tmp_path / "out"))
    plan_nodes = [
        node for node in physical_plan(counts_df).split("\n\n") if "id#" in node
    ]
    first_node = next(
        node for node in plan_nodes if ") Exchange" in node or ") HashAggregate" in node
    )
    assert (
        ") Exchange" in first_node
        and f", {layout.estimate_write_tasks(spark, len(logs))})" in first_node
    )
    assert counts_df.collect() == [("2025-09-10", 100, 0, 100, 100)]
