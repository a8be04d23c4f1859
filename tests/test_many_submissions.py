"""Test extracts with too many submissions to broadcast. All test data is synthetic."""

import pyarrow.parquet as pq

from coursetrail.functions.evidence import DEFAULT_RULES
from coursetrail.operators.nearest import prefilter_events
from coursetrail.plans.forensics import match_submissions_in_scope
from coursetrail.plans.requests import get_valid_requests
from coursetrail.plans.scope import AuditScope
from tests.support.plans import measure_shuffle_rows
from tests.support.rows import (
    HOUR,
    MINUTE,
    NOON,
    log_row,
    collect_dict,
    request_row,
    make_sample_tables,
    submission_row,
    collect_multiset,
)


def test_log_rows_far_from_all_submissions_are_not_shuffled(
    spark, tmp_path, no_broadcasts
):
    tables = make_sample_tables(
        spark,
        tmp_path,
        web_logs=[log_row(n, NOON + n * HOUR) for n in range(1000)],
        submissions=[submission_row(n, NOON + n * MINUTE) for n in (20, 30, 40)],
        audit_requests=[request_row(1)],
    )
    scope = AuditScope(get_valid_requests(tables.audit_requests), tables.pseudonyms)
    matches = match_submissions_in_scope(tables, scope, DEFAULT_RULES, ["url"])
    assert max(measure_shuffle_rows(matches)) < 50
    assert collect_dict(matches, "submission_id", "log_id") == {20: 0, 30: None, 40: 1}


def test_prefilter_keeps_all_events_within_tolerance(spark, no_broadcasts):
    events = spark.range(-6000, 6000).selectExpr(
        "pmod(id, 3) AS key", "id DIV 2 AS at_us"
    )
    probes = spark.range(-3000, 3000, 251).selectExpr(
        "int(pmod(id, 3)) AS key", "id AS at_us"
    )
    pairs = events.join(probes.toDF("key", "centre"), "key").where(
        "abs(at_us - centre) <= 5"
    )
    filtered = collect_multiset(prefilter_events(events, probes, ["key"], 5))
    assert (
        collect_multiset(pairs, "key", "at_us") <= filtered <= collect_multiset(events)
    )
    assert filtered.total() < 1000
