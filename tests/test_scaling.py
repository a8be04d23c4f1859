"""Tests for the physical plan properties needed to scale to large inputs."""

from collections import Counter

import pytest
from pyspark.sql.functions import spark_partition_id

from coursetrail.definitions import definition
from coursetrail.functions.times import MINUTE_US
from coursetrail.geo.resolve import enrich_geo, build_location_lookup
from coursetrail.matching import candidates
from coursetrail.matching.inputs import filter_eligible_submissions
from coursetrail.operators.bloom import BloomFilter
from coursetrail.operators.joins import lookup_join, salt_hot_keys
from coursetrail.operators.nearest import find_nearest_events
from coursetrail.operators.ranges import count_distinct_nearby
from coursetrail.operators.running import total, with_running_aggregates
from coursetrail.plans import exports, queries
from coursetrail.plans.activity import label_activity
from coursetrail.plans.exports import ACTIVITY, Output
from coursetrail.plans.requests import create_single_request, get_valid_requests
from coursetrail.plans.scope import AuditScope
from coursetrail.sources.landing import get_log_table, with_log_date
from coursetrail.sources.tables import Tables
from coursetrail.storage import layout
from coursetrail.storage.daily_table import DatePartitionedTable
from tests.support.campus import SKEWED_USER_ID
from tests.support.catalog import discover_queries
from tests.support.expected import assert_matches_sql
from tests.support.plans import physical_plan, measure_shuffle_rows
from tests.support.rows import log_row, make_source_df, submission_row, collect_multiset

NO_BROADCASTS = {"spark.sql.autoBroadcastJoinThreshold": "-1"}
EAGER_SKEW_SPLITTING = {
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
}


@pytest.fixture
def tables(spark, awkward_folder):
    return Tables.open(spark, awkward_folder)


def test_scope_is_broadcast_only_within_size_threshold(tables, configure):
    configure(NO_BROADCASTS)
    requests_df = get_valid_requests(tables.audit_requests)
    small_scope = AuditScope(requests_df, tables.pseudonyms)
    large_scope = AuditScope(requests_df, tables.pseudonyms, broadcast_bytes=0)
    broadcast_df, shuffle_df = (
        s.join_logins(tables.web_logs, "timestamp") for s in (small_scope, large_scope)
    )
    assert "SortMergeJoin" not in physical_plan(broadcast_df)
    broadcast_nodes = [
        node
        for node in physical_plan(shuffle_df).split("\n\n")
        if ") BroadcastExch" in node
    ]
    assert all("_salts" in node for node in broadcast_nodes)
    assert collect_multiset(broadcast_df, "request_id", "id") == collect_multiset(
        shuffle_df, "request_id", "id"
    )


def test_large_scope_shuffles_only_audited_user_rows(spark, tables, configure):
    configure(
        NO_BROADCASTS | {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    )
    logins_df = make_source_df(
        spark, "pseudonyms", [{"user_id": 12, "unique_id": "ana"}]
    )
    request_df = get_valid_requests(
        create_single_request(spark, "ana", "2000-01-01", "2036-01-01")
    )
    all_logins_df = logins_df.union(
        logins_df.withColumn("user_id", logins_df.user_id + 18)
    )
    scope = AuditScope(request_df, all_logins_df, broadcast_bytes=100)
    scoped_df = scope.join_logins(tables.web_logs, "timestamp")
    expected = collect_multiset(
        tables.web_logs.where("user_id IN (12, 30) AND timestamp IS NOT NULL"), "id"
    )
    shuffle_row_counts = measure_shuffle_rows(scoped_df)
    assert (
        expected.total() in shuffle_row_counts
        and max(shuffle_row_counts) < tables.web_logs.count() / 10
    )
    assert collect_multiset(scoped_df, "id") == expected


def test_log_is_filtered_before_shuffle_when_users_exceed_broadcast_threshold(
    spark, configure
):
    configure(NO_BROADCASTS)
    timestamp_expr = "TIMESTAMP_NTZ'2025-09-10 12:00' AS timestamp"
    logs_df = spark.range(100_000).selectExpr("id AS user_id", timestamp_expr)
    logins_df = spark.range(0, 100_000, 50).selectExpr(
        "id AS user_id", "'ana' AS unique_id"
    )
    request_df = get_valid_requests(
        create_single_request(spark, "ana", "2025-09-10", "2025-09-10 12:00:00")
    )
    scoped_df = AuditScope(request_df, logins_df, broadcast_bytes=5000).join_logins(
        logs_df, "timestamp"
    )
    assert max(
        measure_shuffle_rows(scoped_df)
    ) < 3000 and "Python" not in physical_plan(scoped_df)
    assert collect_multiset(scoped_df, "user_id") == collect_multiset(
        logins_df, "user_id"
    )


@pytest.mark.parametrize(
    ("max_bytes", "admitted"), [(1 << 20, 0.01), (4200, 0.2), (8, 1)]
)
def test_bloom_filter_has_no_false_negatives_and_respects_bounds(
    spark, max_bytes, admitted
):
    members_df = spark.range(-3000, 3000).selectExpr("int(id * 7) AS key")
    bloom_filter = BloomFilter.of(members_df, "key", 6000, max_bytes)
    assert bloom_filter.words * 8 <= max_bytes
    probes_df = spark.range(-21_000, 21_000).selectExpr("id", "id % 7 = 0 AS member")
    match_counts = collect_multiset(bloom_filter.admit(probes_df, "id"), "member")
    assert match_counts[True,] == 6000 and match_counts[False,] <= admitted * 36_000


def test_hot_key_salt_count_is_proportional_to_frequency(spark):
    skewed_df = spark.range(8000).selectExpr("if(id % 2 = 0, 0, id) AS key", "id")
    salted_df, lookup_df = salt_hot_keys(
        skewed_df, spark.range(3).toDF("key"), "key", "id"
    )
    assert collect_multiset(lookup_df, "key") == {(0,): 4, (1,): 1, (2,): 1}
    assert max(collect_multiset(salted_df, "key", "_salt").values()) < 1100


def test_late_row_deduplication_shuffle_is_bounded_by_batch_size(
    spark, tmp_path, configure
):
    configure(NO_BROADCASTS)
    table = DatePartitionedTable(
        spark, str(tmp_path), "id bigint, user_id bigint", cluster_by=["user_id"]
    )
    df = spark.range(200_000).selectExpr(
        "id",
        "nullif(id % 997, 5) AS user_id",
        "date_add('2025-09-01', int(id % 20)) AS log_date",
    )
    table.append_new(df.where("id < 199980"))
    new_df = table.unseen(df.where("id >= 199960 OR id = 5"), key_bytes=1000)
    assert sum(measure_shuffle_rows(new_df)) <= 41
    assert sorted(row.id for row in new_df.collect()) == list(range(199_980, 200_000))


def test_skewed_bucket_join_is_distributed_across_partitions(spark, no_broadcasts):
    submissions_df = make_source_df(
        spark, "submissions", [submission_row(n) for n in range(2000)]
    )
    logs_df = make_source_df(spark, "web_logs", [log_row(n) for n in range(2000)])
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(
            candidates, "attach_candidates", lambda eligible_df, pairs_df: pairs_df
        )
        pairs_df = candidates.join_nearby_logs(
            filter_eligible_submissions(submissions_df), logs_df
        )
    partition_sizes = [
        row[1] for row in pairs_df.groupBy(spark_partition_id()).count().collect()
    ]
    assert (
        sum(partition_sizes) == 2000 * 2000
        and max(partition_sizes) < sum(partition_sizes) / 5
    )


def test_single_audit_pushes_down_filters_and_prunes_partitions_and_columns(
    spark, tables, tmp_path
):
    log_table = get_log_table(spark, str(tmp_path))
    log_table.append_new(with_log_date(tables.web_logs))
    logins_df = make_source_df(
        spark, "pseudonyms", [{"user_id": SKEWED_USER_ID, "unique_id": "ana"}]
    )
    request_df = get_valid_requests(
        create_single_request(spark, "ana", "2025-11-01", "2025-11-03")
    )
    scoped_df = AuditScope(request_df, logins_df).join_logins(
        log_table.read(), "timestamp"
    )
    scan = physical_plan(scoped_df.select("request_id", "id")).partition(
        "(1) Scan parquet"
    )[2]
    scan_details = dict(
        line.split(": ", 1) for line in scan.split("\n\n")[0].splitlines()[1:]
    )
    assert "2025-11-01" in scan_details["PartitionFilters"]
    assert "GreaterThanOrEqual(timestamp," in scan_details["PushedFilters"]
    assert f"LessThanOrEqual(user_id,{SKEWED_USER_ID})" in scan_details["PushedFilters"]
    assert (
        scan_details["ReadSchema"]
        == "struct<id:bigint,user_id:bigint,timestamp:timestamp_ntz>"
    )


def make_skewed_traffic(spark):
    """Return skewed logs (80% with IP "0", 10% with a null IP) and a location lookup table."""
    ip_expr = "CASE id % 10 WHEN 0 THEN string(id) WHEN 1 THEN NULL ELSE '0' END"
    logs_df = spark.range(0, 20_000, 1, 8).selectExpr(
        f"{ip_expr} AS ip", "sha1(string(id)) AS url"
    )
    body_expr = "to_json(named_struct('city', 'Town ' || id)) AS body"
    responses_df = spark.range(100).selectExpr(
        "string(id) AS ip", "200 AS status", body_expr
    )
    return logs_df, build_location_lookup(responses_df, responses_df)


def test_aqe_splits_skewed_partition_in_lookup_join(spark, configure):
    configure(NO_BROADCASTS | EAGER_SKEW_SPLITTING)
    enriched_df = lookup_join(*make_skewed_traffic(spark), ["ip"], "left")
    assert len(enriched_df.collect()) == 20_000
    assert "skew=true" in physical_plan(enriched_df)


@pytest.mark.parametrize("adaptive", ["true", "false"])
def test_hot_ip_is_enriched_without_shuffle_when_lookup_is_large(
    spark, configure, adaptive
):
    configure(NO_BROADCASTS | {"spark.sql.adaptive.enabled": adaptive})
    logs_df, ip_geo_df = make_skewed_traffic(spark)
    enriched_df = enrich_geo(logs_df, ip_geo_df)
    assert max(measure_shuffle_rows(enriched_df)) == 1999
    assert collect_multiset(enriched_df) == collect_multiset(
        logs_df.join(ip_geo_df, "ip", "left"), *enriched_df.columns
    )
    rows = enriched_df.withColumn("task", spark_partition_id()).collect()
    assert (
        max(Counter(row.task for row in rows if row.city == "Town 0").values()) < 2100
    )


def test_hybrid_join_materializes_expensive_input(spark, configure):
    configure(NO_BROADCASTS)
    logs_df, ip_geo_df = make_skewed_traffic(spark)
    enriched_df = enrich_geo(logs_df.distinct(), ip_geo_df)
    assert "Range" not in physical_plan(enriched_df) and enriched_df.count() == 20_000


@pytest.mark.parametrize("rows_per_task", [100, 1_000_000])
def test_export_file_splits_are_independent_of_task_count(
    spark, tmp_path, monkeypatch, rows_per_task
):
    monkeypatch.setattr(layout, "ROWS_PER_TASK", rows_per_task)
    df = spark.range(4300).selectExpr(
        "id DIV 3500 AS request_id", f"-id * {MINUTE_US} AS at_us", "-id AS value"
    )
    requests_df = spark.createDataFrame(
        [(0, "busy"), (1, "calm")], "request_id long, stem string"
    )
    exports.export_table(
        Output(ACTIVITY, df, 4300, 1000), requests_df, str(tmp_path), "csv"
    )
    large_export, small_export = (
        [
            path.read_text().split()[1:]
            for path in sorted(tmp_path.rglob(f"*{name}*/part-*.csv"))
        ]
        for name in ("busy", "calm")
    )
    assert [len(part) for part in large_export + small_export] == [
        1000,
        1000,
        1000,
        500,
        800,
    ]
    assert [int(value) for part in large_export for value in part] == list(
        range(-3499, 1)
    )


@pytest.mark.parametrize(
    "name", ["activity_log", "label_activity", "submission_forensics"]
)
def test_results_match_sql_with_auto_broadcast_disabled(
    spark, awkward_folder, configure, name
):
    configure(NO_BROADCASTS | EAGER_SKEW_SPLITTING)
    result_df = discover_queries()[name](spark, awkward_folder)
    assert_matches_sql(result_df, awkward_folder, definition(name))


@pytest.mark.parametrize(
    "name", ["rapid_country_changes", "submit_paths", "work_before_submission"]
)
def test_running_aggregates_scan_the_log_once(spark, awkward_folder, name):
    result_df = discover_queries()[name](spark, awkward_folder)
    result_df.collect()
    final_plan = (
        result_df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .partition("== Initial Plan")[0]
    )
    assert (
        sum(
            "FileScan" in node and "timestamp#" in node
            for node in final_plan.splitlines()
        )
        == 1
    )


def test_joining_large_title_tables_shuffles_the_log_once(tables, configure):
    configure(NO_BROADCASTS)
    plan_nodes = physical_plan(label_activity(tables.web_logs, tables)).split("\n\n")
    assert (
        sum(") Exchange" in node and "user_agent" in node for node in plan_nodes) == 1
    )


@pytest.mark.parametrize("operator", ["running", "nearest", "distinct"])
def test_single_hot_key_is_distributed_across_partitions(spark, configure, operator):
    configure({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    df = spark.range(20_000).selectExpr("1 AS key", f"id * {MINUTE_US} AS at_us", "id")
    results = {
        "running": with_running_aggregates(
            df, ["key"], ["at_us"], before={"n": total("1")}
        ),
        "nearest": find_nearest_events(df, df, ["key"], 20 * MINUTE_US),
        "distinct": count_distinct_nearby(df, df, ["key"], 20 * MINUTE_US, "id", "n"),
    }
    rows = results[operator].selectExpr("*", "spark_partition_id() AS task").collect()
    assert max(Counter(row.task for row in rows).values()) < len(rows) / 5
