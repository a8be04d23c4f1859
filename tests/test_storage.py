"""Tests for keyed, date-partitioned and scratch tables."""

from datetime import date

import pytest

from coursetrail.functions.times import DAY_US
from coursetrail.storage.daily_table import (
    DatePartitionedTable,
    build_range_filter_sql,
    build_day_overlap_sql,
    include_adjacent_days,
)
from coursetrail.storage.files import exists
from coursetrail.storage.keyed_table import KeyedTable
from coursetrail.storage.scratch import (
    drop_materialized,
    discarding_intermediates,
    materialize,
    materialize_with_count,
)
from coursetrail.storage.versions import list_superseded_paths
from tests.support.rows import collect_dict

SCHEMA = "key int, value string"


def test_merge_upserts_and_deletes_across_compactions(spark, tmp_path):
    table = KeyedTable(
        spark, str(tmp_path), SCHEMA, ["key"], cluster_by=["key"], max_changes=2
    )
    assert table.read().collect() == []
    expected_states = [{}]
    for step in range(5):
        upserts = {step: "new", None: f"step {step}"}
        table.merge(
            spark.createDataFrame(list(upserts.items()), SCHEMA),
            deletes=spark.createDataFrame([(step - 2,)], "key int"),
        )
        expected_states.append(
            {k: v for k, v in (expected_states[-1] | upserts).items() if k != step - 2}
        )
        assert collect_dict(table.read(), "key", "value") == expected_states[-1]
    assert len(list(tmp_path.glob("*-full-*"))) == 2
    assert collect_dict(table.read(as_of=2), "key", "value") == expected_states[2]
    assert list_superseded_paths(spark, str(tmp_path)) == sorted(
        map(str, tmp_path.glob("v*0[123]-*-*"))
    )


def test_failed_merge_leaves_table_unchanged(spark, tmp_path):
    table = KeyedTable(spark, str(tmp_path), SCHEMA, ["key"])
    table.merge(spark.createDataFrame([(1, "kept")], SCHEMA))
    failing_df = spark.range(8).selectExpr(
        "int(id) AS key", "string(assert_true(id < 7)) AS value"
    )
    with pytest.raises(Exception, match="is not true"):
        table.merge(failing_df)
    assert (table.version, table.read().collect()) == (1, [(1, "kept")])
    table.merge(spark.createDataFrame([(2, "added")], SCHEMA))
    assert collect_dict(table.read(), "key", "value") == {1: "kept", 2: "added"}


def test_merge_with_explicit_version_is_idempotent(spark, tmp_path):
    table = KeyedTable(spark, str(tmp_path), SCHEMA, ["key"])
    for value in ("first", "replayed"):
        table.merge(spark.createDataFrame([(1, value)], SCHEMA), version=5)
    assert table.read().collect() == [(1, "first")]


def test_partitioned_table_deduplicates_rows_and_reads_only_requested_dates(
    spark, tmp_path
):
    monday = date(2025, 9, 1)
    tuesday = date(2025, 9, 2)
    friday = date(2025, 9, 5)
    table = DatePartitionedTable(spark, str(tmp_path / "table"), "id int")
    assert table.read().collect() == []
    for rows in (
        [(1, monday), (1, monday)],
        [],
        [(1, monday), (2, monday), (3, tuesday)],
    ):
        days = table.append_new(spark.createDataFrame(rows, "id int, log_date date"))
        assert days == sorted({day for _, day in rows})
    assert collect_dict(table.read(), "id", "log_date") == {
        1: monday,
        2: monday,
        3: tuesday,
    }
    assert all(
        str(tuesday) in path for path in table.read([tuesday, friday]).inputFiles()
    )


def test_append_is_idempotent_for_date_in_gregorian_cutover_gap(spark, tmp_path):
    table = DatePartitionedTable(spark, str(tmp_path / "table"), "id int")
    df = spark.createDataFrame([(1, date(1582, 10, 10))], "id int, log_date date")
    for _ in range(2):
        table.append_new(df)
    assert table.read().collect() == df.collect()


def test_adjacent_days_stay_within_valid_date_range():
    assert include_adjacent_days([date.min]) == {date.min, date(1, 1, 2)}


def test_empty_merge_is_noop(spark, tmp_path):
    table = KeyedTable(spark, str(tmp_path), SCHEMA, ["key"], max_changes=1)
    for step in range(3):
        df = spark.createDataFrame([(step, "kept")], SCHEMA)
        table.merge(df.where("key < 0").distinct())
        table.merge(deletes=df.limit(0))
        assert table.version == len(list(tmp_path.iterdir())) == step
        table.merge(df)


def test_intermediate_tables_are_written_to_shared_checkpoint_dir(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(spark.sparkContext, "getCheckpointDir", lambda: f"{tmp_path}/")
    materialized_df, row_count = materialize_with_count(spark.range(5), "id > 2")
    assert row_count == 2
    checkpoint_dir = spark.conf.get("spark.checkpoint.dir", None) or str(tmp_path)
    assert all(
        checkpoint_dir.removeprefix("file:") in path
        for path in materialized_df.inputFiles()
    )


def test_drop_materialized_ignores_derived_dataframes(spark):
    materialized_df = materialize(spark.range(1))
    path = materialized_df.inputFiles()[0]
    drop_materialized(materialized_df.select("id"), spark.read.parquet(path))
    assert exists(spark, path)
    drop_materialized(materialized_df)
    assert not exists(spark, path)


def test_cleanup_context_drops_only_tables_materialized_inside_it(spark):
    before_df = materialize(spark.range(1))
    with discarding_intermediates(spark):
        inside_df = materialize(before_df)
    after_df = materialize(before_df)
    files_exist = [
        exists(spark, df.inputFiles()[0]) for df in (before_df, inside_df, after_df)
    ]
    assert files_exist == [True, False, True]


def test_retained_table_is_dropped_when_outer_context_exits(spark):
    with discarding_intermediates(spark):
        with discarding_intermediates(spark) as retain:
            intermediate_df = materialize(spark.range(1))
            result_df = retain(materialize(intermediate_df))
        assert not exists(spark, intermediate_df.inputFiles()[0])
        assert result_df.collect() == [(0,)]
    assert not exists(spark, result_df.inputFiles()[0])


def test_multi_year_backfill_filter_is_compact_and_keeps_matching_rows(spark):
    daily_ranges = [
        (n, n, n, False) if n % 100 else (n, None, None, True) for n in range(3650)
    ]
    condition = build_range_filter_sql("user_id", daily_ranges[::-1])
    assert condition.count("IS NULL") <= 32
    days_df = spark.range(3650).selectExpr(
        "id", "date_from_unix_date(int(id)) AS log_date"
    )
    in_range_df = days_df.selectExpr("*", "if(id % 100 = 0, NULL, id) AS user_id")
    assert in_range_df.where(condition).count() == 3650
    assert days_df.selectExpr("*", "id + 200 AS user_id").where(condition).isEmpty()


def test_overlap_filter_merges_consecutive_days_into_one_range():
    days = [date(1970, 1, day) for day in (9, 2, 1, 3, 2)]
    assert build_day_overlap_sql("a", "z", days, 5).split(" OR ") == [
        f"z >= -5 AND a <= {3 * DAY_US + 5}",
        f"z >= {8 * DAY_US - 5} AND a <= {9 * DAY_US + 5}",
    ]
    assert build_day_overlap_sql("a", "z", [], 5) == "false"
