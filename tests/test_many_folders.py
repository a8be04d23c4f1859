"""Test that exports avoid per-folder work in a single process. All test data is synthetic."""

import pytest
from pyspark.sql import DataFrameWriter

from coursetrail.plans import exports
from coursetrail.plans.exports import ACTIVITY, Output
from coursetrail.streaming.audits import AuditQueue
from tests.support.plans import measure_shuffle_rows
from tests.support.rows import (
    log_row,
    collect_dict,
    request_row,
    make_sample_tables,
    make_source_df,
    collect_multiset,
)

TEXTS = [
    None,
    "",
    " ",
    ' a,"b" ',
    '""',
    "\r",
    "\n",
    "a\r\nb",
    "\\",
    "#",
    "NULL",
    "\x00",
    "é😀\t",
]


@pytest.fixture
def no_partitioned_writes(monkeypatch):
    """Fail if the export uses Spark's partitioned write, which costs milliseconds per folder."""
    save = DataFrameWriter.save

    def guarded_save(writer, path=None, *args, **kwargs):
        assert not str(path).endswith("/folders")
        save(writer, path, *args, **kwargs)

    monkeypatch.setattr(DataFrameWriter, "save", guarded_save)


@pytest.fixture(scope="module")
def school(spark, tmp_path_factory):
    rows = {"web_logs": [log_row(1, url="/ana"), log_row(2, user_id=2, url="/ben")]}
    folder = tmp_path_factory.mktemp("tables")
    return make_sample_tables(spark, folder, audit_requests=[request_row(1)], **rows)


def make_owners(spark, count):
    return spark.range(count).selectExpr(
        "id AS request_id", "'f' || id folder", "'f' || id stem"
    )


def test_reexport_leaves_no_stale_rows_when_extract_size_changes(spark, tmp_path):
    for size in (1, 5, 4, 0, 1):
        df = spark.range(size).selectExpr(
            "0L AS request_id", "id AS at_us", f"id + {size} value"
        )
        exports.export(
            Output(ACTIVITY, df, size, 2), make_owners(spark, 1), str(tmp_path)
        )
        parts = sorted(tmp_path.glob("folders/*/*/part-*"))
        values = [
            int(value) for part in parts for value in part.read_text().split()[1:]
        ]
        assert values == list(range(size, 2 * size))


def test_only_multipart_extracts_are_shuffled_for_splitting(spark):
    df = spark.range(5000).selectExpr(
        "if(id < 30, -1, id DIV 5) AS request_id", "id AS at_us"
    )
    ordered = exports.order_by_time(Output(ACTIVITY, df, 5000, 20))
    assert max(measure_shuffle_rows(ordered)) == 30
    assert collect_multiset(ordered, "part") == {(0,): 4990, (1,): 10}


def test_later_request_overwrites_shared_folder(
    spark, school, tmp_path, no_partitioned_writes
):
    queue = AuditQueue(spark, school, str(tmp_path))
    for batch_id, username in enumerate(["ana", "ben"]):
        request = request_row(batch_id, username, output_name="shared")
        queue.apply(make_source_df(spark, "audit_requests", [request]), batch_id)
    assert collect_dict(queue.result(), "request_id", "status") == {
        0: "overwritten",
        1: "written",
    }
    contents = [part.read_text() for part in tmp_path.glob("folders/*/*/*")]
    assert len(contents) == 2 and all(
        "ben" in text and "ana" not in text for text in contents
    )
