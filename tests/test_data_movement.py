"""Test how often rows are shuffled and written, and with which columns. All data is synthetic."""

from datetime import datetime
from xml.parsers.expat import ExpatError
from zipfile import ZipFile

import pytest

from coursetrail.casefiles import archives, handover
from coursetrail.geo.resolve import RESOLVED_SCHEMA
from coursetrail.integrity.origins import rapid_country_changes
from coursetrail.models.session_anomalies import score_session_anomalies
from coursetrail.plans.exports import ACTIVITY, Output
from coursetrail.plans.requests import get_valid_requests
from coursetrail.plans.retention import retain_log
from coursetrail.sources.landing import get_log_table, with_log_date
from coursetrail.storage import layout
from coursetrail.streaming.audits import LiveActivityLog
from tests.support.plans import physical_plan, count_plan_nodes, capture_write_plans
from tests.support.rows import (
    HOUR,
    MINUTE,
    NOON,
    log_row,
    request_row,
    make_sample_tables,
    collect_multiset,
)


@pytest.fixture(scope="module")
def school(spark, tmp_path_factory):
    """Ana has a two-day session at home, with a duplicate row, and a short session abroad."""
    home, abroad = (
        {"session_id": name, "remote_ip": name} for name in ("home", "abroad")
    )
    logs = [
        log_row(1, **home),
        log_row(1, **home),
        log_row(2, NOON - 24 * HOUR, **home),
    ]
    logs.append(log_row(3, NOON + MINUTE, **abroad))
    folder = tmp_path_factory.mktemp("tables")
    return make_sample_tables(
        spark, folder, web_logs=logs, audit_requests=[request_row(1)]
    )


def test_ingested_rows_are_shuffled_once_and_written_once(
    spark, school, tmp_path, monkeypatch
):
    table = get_log_table(spark, str(tmp_path))
    plans = capture_write_plans(monkeypatch)
    table.append_new(with_log_date(school.web_logs))
    assert len(plans) == 1 and count_plan_nodes(plans, "Exchange", "url") == 1
    assert collect_multiset(table.read(), "id") == {(1,): 1, (2,): 1, (3,): 1}


def test_sheets_are_validated_and_read_without_building_xml_tree(
    spark, tmp_path, monkeypatch
):
    df = spark.range(3).selectExpr(
        "1L AS request_id", "id AS at_us", "'é</row>' || id AS url"
    )
    owners = spark.sql("SELECT 1L AS request_id, 'ana' AS folder, 'ana' AS stem")
    files = handover.case_files(owners)
    handover.write_case_files([Output(ACTIVITY, df, 3)], files, str(tmp_path))
    monkeypatch.delattr(archives, "iterparse")
    monkeypatch.setattr(archives, "_CHUNK_BYTES", 1)
    with ZipFile(tmp_path / "cases/ana/ana-activity.xlsx") as workbook:
        actual = [
            dict(cells)["url"] for _, _, cells in archives._iter_sheet_rows(workbook)
        ]
        (tmp_path / "cut").write_bytes(workbook.read("xl/worksheets/sheet1.xml")[:-5])
    assert actual == ["url", "é</row>0", "é</row>1", "é</row>2"]
    with pytest.raises(ExpatError), (tmp_path / "cut").open("rb") as truncated_sheet:
        list(archives._iter_row_xml(truncated_sheet))


def test_large_batch_deduplication_shuffles_only_keys(
    spark, school, tmp_path, configure
):
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    table = get_log_table(spark, str(tmp_path))
    batch_df = with_log_date(school.web_logs)
    table.append_new(batch_df.where("id = 1"))
    new_df = table.unseen(batch_df, key_bytes=1 << 40)
    assert count_plan_nodes([physical_plan(new_df)], "Exchange", "url") == 0
    assert collect_multiset(new_df, "id") == {(2,): 1, (3,): 1}


@pytest.fixture
def ip_geo(spark):
    countries = {"home": "XA", "abroad": "XB"}
    rows = [
        (ip, "primary", country, None, None, None) for ip, country in countries.items()
    ]
    return spark.createDataFrame(rows, RESOLVED_SCHEMA)


def test_activity_is_shuffled_once_with_digests(
    school, ip_geo, tmp_path, configure, monkeypatch
):
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    job = LiveActivityLog(
        school, get_valid_requests(school.audit_requests), ip_geo, str(tmp_path)
    )
    plans = capture_write_plans(monkeypatch)
    job.apply(school.web_logs, 0)
    assert count_plan_nodes(plans, "Exchange", "url", "digest") == 1
    assert collect_multiset(job.result(), "country") == {("XA",): 2, ("XB",): 1}


def test_workbook_rows_are_shuffled_once_before_xml_serialization(
    spark, tmp_path, monkeypatch
):
    df = spark.range(3).selectExpr(
        "id AS request_id", "id AS at_us", "string(id) AS url"
    )
    owners = spark.range(3).selectExpr(
        "id AS request_id", "'f' || id folder", "'f' || id stem"
    )
    plans = []
    monkeypatch.setattr(
        handover,
        "write_archives",
        lambda xml_df, *_: plans.append(physical_plan(xml_df)),
    )
    files = handover.case_files(owners)
    handover.write_case_files([Output(ACTIVITY, df, 3)], files, str(tmp_path))
    assert (
        count_plan_nodes(plans, "Exchange", "xml") == 0
        and count_plan_nodes(plans, "Exchange", "url") == 1
    )


def test_retention_avoids_hash_aggregate_on_full_rows(school, tmp_path, monkeypatch):
    plans = capture_write_plans(monkeypatch)
    counts = retain_log(
        school, school.audit_requests, datetime(2025, 9, 10), str(tmp_path)
    )
    assert count_plan_nodes(plans, "HashAggregate", "url") == 0
    assert sorted(counts.collect()) == [
        ("2025-09-09", 1, 0, 1, 1),
        ("2025-09-10", 2, 0, 0, 2),
    ]


def test_session_scoring_does_not_shuffle_user_agents(
    school, ip_geo, no_broadcasts, monkeypatch
):
    monkeypatch.setattr(layout, "ROWS_PER_TASK", 1)
    plans = capture_write_plans(monkeypatch)
    scored = score_session_anomalies(school.web_logs, ip_geo)
    assert count_plan_nodes(plans, "Exchange", "user_agent") == 0
    assert sorted(
        collect_multiset(scored, "session_id", "log_rows", "score", "main_reason")
    ) == [
        ("abroad", 1, 1.386, "country"),
        ("home", 2, 1.386, "country"),
    ]


def test_country_change_partitions_scale_with_log_size(
    spark, ip_geo, no_broadcasts, monkeypatch
):
    monkeypatch.setattr(layout, "ROWS_PER_TASK", 100)
    logs = spark.range(4000).selectExpr(
        "id",
        "id DIV 2000 AS user_id",
        "TIMESTAMP_NTZ'2025-09-01' + id * INTERVAL 30 MINUTES AS timestamp",
        "if(id % 2 = 0, 'home', 'abroad') AS remote_ip",
    )
    changes = rapid_country_changes(logs, ip_geo)
    partition_sizes = collect_multiset(
        changes.selectExpr("spark_partition_id() AS task")
    )
    assert partition_sizes.total() == 3998 and max(partition_sizes.values()) < 200
