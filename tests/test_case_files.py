"""Test exported XLSX and DOCX files with an independent parser. All test data is synthetic."""

import json
import posixpath
from datetime import datetime, timedelta
from pathlib import Path
from xml.etree.ElementTree import fromstring
from zipfile import ZipFile

import pytest

from coursetrail import cli
from coursetrail.casefiles.archives import read_documents, read_workbooks
from coursetrail.casefiles.handover import export_case_files
from coursetrail.plans.options import EXTERNAL_TOOL_NOTICE
from tests.support.rows import (
    MINUTE,
    NOON,
    log_row,
    request_row,
    make_sample_tables,
    make_source_df,
    submission_row,
)

DST_FALL_BACK_TIME = datetime(2025, 11, 2, 5, 45, 0, 123_456)
EDGE_CASE_TEXT = ' =SUM(A1) <b>&amp; "x" _x0041_x0042_\t\r\n\x00\x1b￾😀 '
EXPECTED_STORED_TEXT = ' =SUM(A1) <b>&amp; "x" _x0041_x0042_\t\r\n���😀 '
FOLDERS = ["../../up", "a/b/", "A/b", "/", 'c:"?*%\x00', "é" * 200]


def members(path: Path) -> dict:
    with ZipFile(path) as archive:
        return {name: fromstring(archive.read(name)) for name in archive.namelist()}


def read_sheets(path: Path) -> dict[str, list[dict]]:
    """Return each sheet's rows as dicts keyed by header, parsing values by declared cell type."""

    def parse_cell(cell):
        text = "".join(cell.itertext())
        if cell.get("t"):
            return datetime.fromisoformat(text) if cell.get("t") == "d" else text
        return (
            datetime(1899, 12, 30) + timedelta(float(text))
            if cell.get("s")
            else float(text)
        )

    parts, sheets = members(path), {}
    for sheet in parts["xl/workbook.xml"].iterfind(".//{*}sheet"):
        rows = parts[f"xl/worksheets/sheet{sheet.get('sheetId')}.xml"].findall(
            ".//{*}row"
        )
        assert [int(row.get("r")) for row in rows] == list(range(1, len(rows) + 1))
        header, *data = (
            {cell.get("r")[0]: parse_cell(cell) for cell in row} for row in rows
        )
        assert header["A"] == "timestamp_est" and len(header) in (22, 23)
        sheets[sheet.get("name")] = [
            {header[col]: row[col] for col in row} for row in data
        ]
    return sheets


def read_paragraphs(path: Path) -> list[tuple]:
    """Return the emphasis, bullet level and plain text of each paragraph."""
    return [
        (
            "".join(style.tag[-1] for style in paragraph.iterfind(".//{*}rPr/*")),
            [int(*level.attrib.values()) for level in paragraph.iterfind(".//{*}ilvl")],
            "".join(paragraph.itertext()),
        )
        for paragraph in members(path)["word/document.xml"].iterfind(".//{*}p")
    ]


@pytest.fixture(scope="module")
def school(spark, tmp_path_factory):
    context_ids = [999_999_999_999_999, 10**15, -(2**63), None, 0]
    logs = [
        log_row(
            n,
            DST_FALL_BACK_TIME + n * 10 * MINUTE,
            url=f"/{n}",
            web_application_context_id=context_id,
        )
        for n, context_id in enumerate(context_ids)
    ]
    logs.append(
        log_row(
            9,
            datetime(1890, 1, 1, 17),
            url=EDGE_CASE_TEXT,
            user_agent="",
            session_id="7",
        )
    )
    requests = [
        request_row(1, start_text="1800-01-01"),
        request_row(2, end_text="never"),
    ]
    requests += [
        request_row(n, "ben", output_name=name) for n, name in enumerate(FOLDERS, 3)
    ]
    return make_sample_tables(
        spark,
        tmp_path_factory.mktemp("tables"),
        web_logs=logs[::-1],
        assignments=[
            {
                "id": 12,
                "title": EDGE_CASE_TEXT,
                "context_type": "Course",
                "context_id": 5,
            }
        ],
        submissions=[
            submission_row(1, score=0.1),
            submission_row(
                2, NOON + MINUTE, score=float("nan"), submission_type="external_tool"
            ),
        ],
        audit_requests=requests,
    )


@pytest.fixture(scope="module")
def root(tmp_path_factory):
    return tmp_path_factory.mktemp("handed-over") / "out"


@pytest.fixture(scope="module")
def files(school, root):
    return export_case_files(school, school.audit_requests, str(root), sheet_rows=4)


def test_workbook_preserves_order_and_types_and_splits_rows_across_sheets(files, root):
    sheets = read_sheets(root / "cases/ana/ana-activity.xlsx")
    assert {name: len(rows) for name, rows in sheets.items()} == {
        "Activity": 4,
        "Activity 2": 2,
    }
    earliest_row, *rows = sheets["Activity"] + sheets["Activity 2"]
    assert earliest_row == {
        "timestamp_est": datetime(1890, 1, 1, 12),
        "username": "ana",
        "user_agent": "",
        "session_id": "7",
        "url": EXPECTED_STORED_TEXT.replace("_x00", "_x005F_x00"),
    }
    assert rows[0]["timestamp_est"] == datetime(2025, 11, 2, 1, 45, 0, 123_456)
    assert [(row["timestamp_est"].minute, row.get("context_id")) for row in rows] == [
        (45, 999_999_999_999_999.0),
        (55, "1000000000000000"),
        (5, "-9223372036854775808"),
        (15, None),
        (25, 0.0),
    ]
    (submissions,) = read_sheets(root / "cases/ana/ana-submissions.xlsx").values()
    assert [row["score"] for row in submissions] == [0.1, "NaN"]


def test_summary_is_styled_and_has_no_markup(files, root):
    title = EXPECTED_STORED_TEXT.replace("\t\r\n", "")
    assert read_paragraphs(root / "cases/ana/ana-summary.docx") == [
        ("b", [], "ana logs summary report (1800-01-01 to 2025-12-01)"),
        ("", [], ""),
        ("b", [], "Course Name: Biology"),
        ("", [], "Assignments Submitted:"),
        ("", [0], title),
        ("", [1], "Submitted: 09/10/2025 at 08:00 AM"),
        ("", [1], "IP Address: "),
        ("", [1], "IP Address Location: "),
        ("", [0], title),
        ("i", [1], EXTERNAL_TOOL_NOTICE),
        ("", [1], "Submitted: 09/10/2025 at 08:01 AM"),
    ]


def test_readers_preserve_whitespace(files, root):
    ana_files = files.where("folder = 'ana'")
    rows = read_workbooks(ana_files.where("kind = 'activity'"), str(root))
    assert (
        rows.where("sheet = 'Activity' AND row_no = 2").first().cells["url"]
        == EXPECTED_STORED_TEXT
    )
    lines = read_documents(ana_files.where("kind = 'summary'"), str(root))
    assert lines.where("line_no = 5").first().text == EXPECTED_STORED_TEXT


def test_content_types_and_relationships_match_archive_parts(files, root):
    for row in files.where("request_id IN (1, 3)").collect():
        parts = members(root / row.path)
        declared = {
            entry.get("PartName") for entry in parts.pop("[Content_Types].xml")
        } - {None}
        referenced = {
            posixpath.normpath(f"/{name}/../../{relationship.get('Target')}")
            for name in parts
            if name.endswith(".rels")
            for relationship in parts[name]
        }
        assert (
            declared
            == referenced
            == {f"/{name}" for name in parts if name.endswith(".xml")}
        )


def test_writes_three_files_per_folder_even_without_data(files, root):
    file_rows = files.collect()
    written = [path for path in root.parent.rglob("*") if path.is_file()]
    assert sorted(written) == sorted(root / row.path for row in file_rows)
    assert {path.parent.parent for path in written} == {root / "cases"}
    assert len({str(path.parent).lower() for path in written}) == len(written) / 3 == 7
    workbooks = {row.folder: row for row in file_rows if row.kind == "activity"}
    assert [
        (workbooks[f].file_name[:-14], Path(workbooks[f].path).name[:-14])
        for f in FOLDERS
    ] == [
        *(("up", "up"), ("b", "b"), ("b", "b"), ("", "")),
        *(('c:"?*%\x00', "c%3A%22%3F%2A%25%00"), ("é" * 200, "é" * 50)),
    ]
    assert read_sheets(root / workbooks["/"].path) == {"Activity": []}


def test_rerun_overwrites_only_its_own_files(spark, school, tmp_path):
    def run_export(*requests):
        export_case_files(
            school,
            make_source_df(spark, "audit_requests", list(requests)),
            str(tmp_path),
        )

    run_export(request_row(1), request_row(2, output_name="other"))
    (tmp_path / "cases/ana/notes.txt").write_text("kept")
    old_inodes = {path: path.stat().st_ino for path in tmp_path.glob("cases/*/*")}
    run_export(request_row(3, "ben", output_name="ana"))
    changed = {
        p.name
        for p in tmp_path.glob("cases/*/*")
        if p.stat().st_ino != old_inodes.pop(p)
    }
    assert changed == {"ana-activity.xlsx", "ana-submissions.xlsx", "ana-summary.docx"}
    assert not old_inodes and read_sheets(tmp_path / "cases/ana/ana-activity.xlsx") == {
        "Activity": []
    }


def test_cli_exports_geolocated_case_files_using_provider_urls(spark, tmp_path, capsys):
    make_sample_tables(
        spark, tmp_path / "tables", web_logs=[log_row(1, remote_ip="192.0.2.1")]
    )
    (tmp_path / "second-192.0.2.1").write_text(
        json.dumps({"success": True, "city": "Bree"})
    )
    providers = [f"{tmp_path.as_uri()}/{name}-{{ip}}" for name in ("first", "second")]
    args = [
        str(tmp_path / "tables"),
        str(tmp_path / "out"),
        "ana",
        "2025-08-26",
        "2025-12-01",
    ]
    options = ["--provider-urls", *providers, "--geo-cache", str(tmp_path / "cache")]
    cli.main(["login", *args, "--case-files", *options], spark)
    assert "cases/ana/ana-summary.docx" in capsys.readouterr().out
    assert (
        read_sheets(tmp_path / "out/cases/ana/ana-activity.xlsx")["Activity"][0]["city"]
        == "Bree"
    )
    cli.main(["verify", str(tmp_path / "out")], spark)
    assert "|intact|3 " in capsys.readouterr().out
