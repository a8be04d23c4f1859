"""Tests for reruns that overwrite only changed outputs. Changes and corruption are simulated."""

import shutil

import pytest
from coursetrail.plans import exports
from coursetrail.plans.exports import ACTIVITY, Output
from coursetrail.plans.options import AuditOptions
from coursetrail.plans.rerun import UNCHANGED
from tests.support.rows import (
    collect_dict,
)

CSV_OPTIONS = AuditOptions(extract_format="csv")


@pytest.fixture(scope="module")
def home(tmp_path_factory):
    return tmp_path_factory.mktemp("rerun")


def written(report_df) -> dict:
    rows = report_df.collect()
    return {
        (row.folder, row.kind): row.outcome for row in rows if row.outcome != UNCHANGED
    }


def test_fingerprint_detects_changes_but_ignores_partitioning(spark):
    def compute_fingerprints(extracts, partitions=1, **output_options):
        rows = [
            (request_id, *row)
            for request_id, extract in enumerate(extracts)
            for row in extract
        ]
        df = spark.createDataFrame(
            rows, "request_id long, at_us long, city string, isp string"
        )
        requests_df = spark.range(len(extracts)).selectExpr(
            "id AS request_id", "string(id) AS folder"
        )
        output = Output(
            ACTIVITY, df.repartition(partitions), len(rows), **output_options
        )
        return collect_dict(
            exports.fingerprint_exports(requests_df, output), "request_id", "content"
        )

    row_a, row_b = (1, "x", None), (2, "y", "z")
    extracts = [
        [],
        [row_a],
        [row_a] * 3,
        [row_a, row_a, row_b],
        [row_a, row_b, row_b],
        [(2, "x", None)],
    ]
    extracts += [[(1, None, "x")], [(1, "x", "")], [(1, "", "x")], [row_a] * 20_000]
    fingerprints = compute_fingerprints(extracts)
    assert len(set(fingerprints.values())) == len(extracts)
    assert (
        compute_fingerprints([extract[::-1] for extract in extracts], partitions=5)
        == fingerprints
    )
    for output_options in ({"file_format": "parquet"}, {"rows_per_part": 2}):
        assert not set(
            compute_fingerprints(extracts[:3], **output_options).values()
        ) & set(fingerprints.values())
