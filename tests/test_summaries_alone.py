"""Tests for summaries delivered without their extracts. All data is synthetic."""

from coursetrail.plans.delivery import prepare_outputs
from coursetrail.plans.exports import SUBMISSIONS, SUMMARY
from coursetrail.plans.requests import get_valid_requests
from tests.support.plans import capture_write_plans
from tests.support.rows import (
    log_row,
    request_row,
    make_sample_tables,
    submission_row,
    collect_multiset,
)


def test_standalone_summary_prunes_unused_columns(spark, tmp_path, monkeypatch):
    tables = make_sample_tables(
        spark,
        tmp_path,
        web_logs=[log_row(1, remote_ip="192.0.2.1", user_agent="Browser/1")],
        submissions=[
            submission_row(1),
            submission_row(2, submission_type="external_tool"),
        ],
        geo_primary=[{"ip": "192.0.2.1", "status": 200, "body": '{"city": "Town"}'}],
        audit_requests=[request_row(1)],
    )
    requests_df = get_valid_requests(tables.audit_requests)
    _, summary_with_extract = prepare_outputs(
        tables, requests_df, [SUBMISSIONS, SUMMARY]
    )
    plans = capture_write_plans(monkeypatch)
    (standalone_summary,) = prepare_outputs(tables, requests_df, [SUMMARY])
    assert not [plan for plan in plans if "user_agent" in plan]
    assert collect_multiset(standalone_summary.rows) == collect_multiset(
        summary_with_extract.rows
    )
    assert ("IP Address Location: Town",) in collect_multiset(
        standalone_summary.rows, "text"
    )
