"""Test how activity log rows are partitioned across tasks. All rows are synthetic."""

from collections import Counter

from coursetrail.functions.times import HOUR_US
from coursetrail.plans.activity import build_activity_rows
from coursetrail.plans.requests import get_valid_requests
from coursetrail.plans.scope import AuditScope
from coursetrail.storage import layout
from tests.support.plans import physical_plan, count_plan_nodes
from tests.support.rows import (
    MINUTE,
    NOON,
    log_row,
    request_row,
    make_sample_tables,
    collect_multiset,
)


def test_spreads_skewed_login_across_partitions_without_splitting_hours(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(layout, "ROWS_PER_TASK", 100)
    logs = [log_row(n, NOON + n * 10 * MINUTE) for n in range(1200)] * 2
    tables = make_sample_tables(
        spark, tmp_path, web_logs=logs, audit_requests=[request_row(1)]
    )
    scope = AuditScope(get_valid_requests(tables.audit_requests), tables.pseudonyms)
    activity_df = build_activity_rows(tables, scope)
    assert count_plan_nodes([physical_plan(activity_df)], "Exchange", "url") == 1
    task_hour_counts = collect_multiset(
        activity_df.selectExpr(
            "spark_partition_id() AS task", f"at_us DIV {HOUR_US} AS hour"
        )
    )
    assert list(task_hour_counts.values()) == [6] * 200
    assert max(Counter(task for task, _ in task_hour_counts.elements()).values()) < 200
