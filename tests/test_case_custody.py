"""Test case file manifests and integrity checks. All file names and contents are synthetic."""

import hashlib

import pytest
from pyspark.errors import SparkRuntimeException

from coursetrail import cli
from coursetrail.casefiles.custody import (
    get_case_manifest,
    record_case_files,
    verify_case_files,
)
from tests.support.rows import collect_dict, collect_multiset


def write(root, contents):
    for path, content in contents.items():
        (root / path).parent.mkdir(parents=True, exist_ok=True)
        (root / path).write_text(content)


def record_files(spark, root, paths):
    rows = [(path, path.split("/")[1], "activity", 1) for path in paths]
    schema = "path string, folder string, kind string, request_id bigint"
    record_case_files(spark.createDataFrame(rows, schema).coalesce(1), str(root))


def test_verify_detects_integrity_failures_and_traces_misplaced_files(spark, tmp_path):
    contents = {f"cases/{name}/a.xlsx": name for name in ("ana", "ben", "cai", "dee")}
    contents |= {"cases/eve/a.xlsx": "no rows", "cases/fay/é%3A.xlsx": "no rows"}
    write(tmp_path, contents)
    record_files(spark, tmp_path, contents)
    (tmp_path / "cases/dee/a.xlsx").unlink()
    write(
        tmp_path,
        {"cases/ben/a.xlsx": "ana", "cases/cai/a.xlsx": "", "cases/ana/.hidden": ""},
    )
    write(tmp_path, {"cases/forged/deep/a.xlsx": "dee", "cases/loose": "no rows"})
    report_df = verify_case_files(spark, str(tmp_path))
    assert sorted(
        collect_multiset(report_df, "path", "folder", "status", "content_of").elements()
    ) == [
        ("cases/ana/.hidden", None, "unexpected", None),
        ("cases/ana/a.xlsx", "ana", "intact", None),
        ("cases/ben/a.xlsx", "ben", "altered", "cases/ana/a.xlsx"),
        ("cases/cai/a.xlsx", "cai", "altered", None),
        ("cases/dee/a.xlsx", "dee", "missing", None),
        ("cases/eve/a.xlsx", "eve", "intact", None),
        ("cases/fay/é%3A.xlsx", "fay", "intact", None),
        ("cases/forged/deep/a.xlsx", None, "unexpected", "cases/dee/a.xlsx"),
        ("cases/loose", None, "unexpected", None),
    ]


def test_rerun_updates_checksums_only_for_its_own_files(spark, tmp_path, capsys):
    paths = ["cases/ana/a.xlsx", "cases/ben/a.xlsx"]
    write(tmp_path, dict.fromkeys(paths, "first"))
    record_files(spark, tmp_path, paths)
    write(tmp_path, dict.fromkeys(paths, "second"))
    record_files(spark, tmp_path, paths[:1])
    assert collect_dict(
        get_case_manifest(spark, str(tmp_path)).read(), "folder", "sha256"
    ) == {
        "ana": hashlib.sha256(b"second").hexdigest(),
        "ben": hashlib.sha256(b"first").hexdigest(),
    }
    with pytest.raises(SystemExit, match="1 findings"):
        cli.main(["verify", str(tmp_path)], spark)
    assert "altered: activity in 'cases/ben/a.xlsx'" in capsys.readouterr().out


def test_unreadable_file_prevents_manifest_commit(spark, tmp_path):
    write(tmp_path, {"cases/ana/a.xlsx": "ana"})
    with pytest.raises(SparkRuntimeException, match="Cannot read cases/ben/a.xlsx"):
        record_files(spark, tmp_path, ["cases/ana/a.xlsx", "cases/ben/a.xlsx"])
    assert not get_case_manifest(spark, str(tmp_path)).version
