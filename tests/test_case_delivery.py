"""Test incremental delivery of case files. All file corruption is simulated."""

import zipfile

from pyspark.sql.functions import lit

from coursetrail import cli
from coursetrail.casefiles.custody import verify_case_files
from coursetrail.casefiles.delivery import deliver_case_files
from tests.support.rows import (
    log_row,
    collect_dict,
    request_row,
    make_sample_tables,
    submission_row,
    collect_multiset,
)


def test_rewrites_only_changed_corrupted_or_missing_files(spark, tmp_path, capsys):
    tables = make_sample_tables(
        spark,
        tmp_path / "tables",
        web_logs=[log_row(1), log_row(2, user_id=2)],
        submissions=[submission_row(1, score=5.0)],
        audit_requests=[request_row(1), request_row(2, "ben")],
    )
    root = tmp_path / "out"
    command = ["requests", str(tmp_path / "tables"), str(root), "--case-files"]

    def get_mtimes():
        return {path.name: path.stat().st_mtime_ns for path in root.glob("cases/*/*")}

    cli.main(command, spark)
    (root / "cases/ben/ben-summary.docx").write_bytes(b"forged")
    (root / "cases/ben/ben-submissions.xlsx").unlink()
    mtimes_before = get_mtimes()
    cli.main([*command, "--changed-only", "--rows-per-part", "7"], spark)
    assert (
        capsys.readouterr().out.count("|unchanged|2 ") == 3
        and get_mtimes() == mtimes_before
    )

    regraded_tables = tables.replace(
        submissions=tables.submissions.withColumn("score", lit(7.25))
    )
    report_df = deliver_case_files(
        regraded_tables, tables.audit_requests, str(root), repair=True
    )
    unchanged_files = {"ana-activity.xlsx", "ana-summary.docx", "ben-activity.xlsx"}
    assert collect_dict(report_df, "file_name", "outcome") == dict.fromkeys(
        unchanged_files, "unchanged"
    ) | {
        "ana-submissions.xlsx": "changed",
        "ben-submissions.xlsx": "repaired",
        "ben-summary.docx": "repaired",
    }
    assert {
        name for name, _ in get_mtimes().items() & mtimes_before.items()
    } == unchanged_files
    with zipfile.ZipFile(root / "cases/ana/ana-submissions.xlsx") as workbook:
        assert any(b">7.25<" in workbook.read(name) for name in workbook.namelist())
    assert collect_multiset(verify_case_files(spark, str(root)), "status") == {
        ("intact",): 6
    }
