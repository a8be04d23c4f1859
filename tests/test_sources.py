"""Tests for loading source tables from files, raw logs and a database."""

import json
import re
import uuid
from datetime import datetime

import pytest

from coursetrail import cli
from coursetrail.plans.requests import create_single_request, get_valid_requests
from coursetrail.plans.scope import AuditScope
from coursetrail.sources.landing import (
    land_log_lines,
    get_quarantine_table,
    get_log_table,
    read_log_lines,
)
from coursetrail.sources.latest_attempts import LatestAttempts
from coursetrail.sources.schemas import SCHEMAS, MissingColumnsError, conform_to_schema
from coursetrail.sources.snapshot import open_snapshot, write_snapshot
from coursetrail.sources.tables import Tables
from tests.support.plans import physical_plan
from tests.support.rows import (
    HOUR,
    NOON,
    log_row,
    collect_dict,
    make_sample_tables,
    make_source_df,
    submission_row,
    collect_multiset,
)


@pytest.fixture
def derby(spark, tmp_path):
    """Yield the JDBC URL and a SQL execution function for an in-memory database in Spark's JVM."""
    spark._jvm.System.setProperty(
        "derby.stream.error.file", str(tmp_path / "derby.log")
    )
    url = f"jdbc:derby:memory:{uuid.uuid4().hex};create=true"
    connection = spark._jvm.java.sql.DriverManager.getConnection(url)
    yield url, connection.createStatement().execute
    connection.close()


def test_conform_to_schema_casts_types_and_drops_extra_columns(spark):
    raw_df = make_source_df(spark, "web_logs", [log_row(2**60 + 1)]).selectExpr(
        "* EXCEPT (participated, timestamp)",
        "true AS participated",
        "TIMESTAMP_LTZ'2025-11-02 09:30:00Z' AS Timestamp",
        "'x' AS extra",
    )
    conformed_df = conform_to_schema(raw_df, "web_logs")
    assert conformed_df.dtypes == list(SCHEMAS["web_logs"].items())
    assert collect_multiset(conformed_df, "id", "participated", "timestamp") == {
        (2**60 + 1, 1, datetime(2025, 11, 2, 9, 30)): 1
    }


def test_missing_columns_error_includes_column_names(spark, tmp_path):
    spark.range(1).write.parquet(str(tmp_path / "courses.parquet"))
    with pytest.raises(MissingColumnsError, match="courses.*sis_source_id, name"):
        Tables.load(spark, str(tmp_path))["courses"]


def test_missing_table_error_includes_table_name(spark):
    with pytest.raises(LookupError, match="web_logs"):
        Tables(courses=spark.range(1))["web_logs"]


def test_snapshot_is_published_atomically(spark, tmp_path, capsys):
    root = str(tmp_path / "snapshots")
    source_tables = make_sample_tables(spark, tmp_path / "tables")
    with pytest.raises(FileNotFoundError):
        open_snapshot(spark, root)
    first_snapshot = write_snapshot(spark, source_tables, root)
    updated_tables = source_tables.replace(
        courses=make_source_df(spark, "courses", [{"id": 5, "name": "Botany"}])
    )
    failing_df = spark.range(1).selectExpr("id", "string(assert_true(id > 0)) AS title")
    with pytest.raises(Exception, match="is not true"):
        write_snapshot(spark, updated_tables.replace(quizzes=failing_df), root)
    assert open_snapshot(spark, root).courses.first().name == "Biology"
    assert write_snapshot(spark, updated_tables, root).courses.first().name == "Botany"
    assert first_snapshot.courses.first().name == "Biology"
    cli.main(["expirable", root], spark)
    assert re.findall("/v0*([0-9]+)-full", capsys.readouterr().out) == ["1"]


def test_snapshot_preserves_all_log_rows_and_supports_partition_pruning(
    spark, tmp_path
):
    logs = [log_row(1), log_row(1), log_row(2, None), log_row(3, NOON + 48 * HOUR)]
    source_tables = make_sample_tables(spark, tmp_path / "tables", web_logs=logs)
    snapshot = write_snapshot(spark, source_tables, str(tmp_path / "snapshots"))
    (snapshot_dir,) = (tmp_path / "snapshots").iterdir()
    for tables in (snapshot, Tables.load(spark, str(snapshot_dir))):
        assert collect_multiset(tables.web_logs.drop("log_date")) == collect_multiset(
            source_tables.web_logs
        )
        request_df = get_valid_requests(
            create_single_request(spark, "ana", "2025-09-10", "2025-09-11")
        )
        scoped_df = AuditScope(request_df, tables.pseudonyms).restrict(
            tables.web_logs, "timestamp"
        )
        assert "PartitionFilters: [isnotnull(log_date" in physical_plan(scoped_df)
        assert collect_multiset(scoped_df, "id") == {(1,): 2}


def test_log_ingestion_is_idempotent_and_quarantines_invalid_lines(spark, tmp_path):
    valid_line = json.dumps(
        {"id": 2**60 + 1, "timestamp": "2026-03-08T02:30:00.000001", "url": ""}
    )
    # These lines are intentionally malformed.
    corrupt_lines = [
        valid_line[:20],
        valid_line[:20],
        "",
        "[]",
        "null",
        valid_line * 2,
        valid_line.replace("id", "no"),
    ]
    (tmp_path / "raw.json").write_text(
        "\n".join([valid_line, valid_line, *corrupt_lines, '{"id": 2}'])
    )
    root = str(tmp_path / "landed")
    for _ in range(2):
        counts_df = land_log_lines(
            read_log_lines(spark, str(tmp_path / "raw.json")), root
        )
        assert sorted(counts_df.collect()) == [
            ("corrupt", "none", len(corrupt_lines)),
            ("no_time", "none", 1),
            ("repeat", "2026-03-08", 1),
            ("stored", "2026-03-08", 1),
        ]
        assert collect_multiset(
            get_log_table(spark, root).read(), "id", "timestamp", "url", "user_id"
        ) == {(2**60 + 1, datetime(2026, 3, 8, 2, 30, 0, 1), "", None): 1}
        quarantined = collect_dict(
            get_quarantine_table(spark, root).read(), "line", "copies"
        )
        assert quarantined == {
            line: corrupt_lines.count(line) for line in corrupt_lines
        } | {'{"id": 2}': 1}


def test_upsert_keeps_latest_attempt_regardless_of_batch_order(spark, tmp_path):
    batches = [
        [submission_row(5, attempt=None), submission_row(6, NOON - HOUR, attempt=9)],
        [
            submission_row(2, attempt=1),
            submission_row(3, attempt=1),
            submission_row(8, None),
        ],
    ]
    for name, batch_order in (("forward", [0, 1]), ("backward", [1, 0, 1])):
        attempts = LatestAttempts(spark, str(tmp_path / name))
        for index in batch_order:
            attempts.upsert(make_source_df(spark, "submissions", batches[index]))
        assert collect_multiset(attempts.table.read(), "submission_id") == {(3,): 1}
        assert collect_multiset(attempts.quarantine.read(), "id") == {(8,): 1}
