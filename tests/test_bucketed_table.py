"""Test hash-bucketed tables, including the geolocation cache."""

import random
import shutil
from dataclasses import replace

import pyarrow.parquet as pq
import pytest

from coursetrail.geo.cache import geo_cache, update_geo_cache
from coursetrail.storage import files
from coursetrail.storage.bucketed_table import BucketedTable, list_superseded_segments
from tests.support.plans import physical_plan, measure_shuffle_rows
from tests.support.rows import collect_dict, collect_multiset

SCHEMA = "key string, value int"


def addresses(spark, start: int, stop: int):
    return spark.range(start, stop).selectExpr("string(id) AS ip")


def nowhere(ips_df):
    return ips_df.selectExpr("ip", "'none' AS source")


def count_parquet_rows(paths) -> int:
    return sum(
        pq.read_metadata(str(path).removeprefix("file:")).num_rows for path in paths
    )


def test_preserves_entries_across_merges_splits_and_segment_expiry(spark, tmp_path):
    table = BucketedTable(spark, str(tmp_path), SCHEMA, "key", bucket_rows=40)
    expected, rng = {}, random.Random(1)
    assert table.read().collect() == []
    for batch_index, batch_size in enumerate([20, 1, 1, 30, 2, 0, 700, 3]):
        batch = {f"{rng.random()} é'": batch_index for _ in range(batch_size)}
        table.add(spark.createDataFrame(list(batch.items()), SCHEMA).coalesce(1))
        expected |= batch
        assert collect_dict(table.read(), "key", "value") == expected
    assert table.version == 7
    superseded_segments = list_superseded_segments(spark, str(tmp_path))
    for folder in superseded_segments:
        shutil.rmtree(folder)
    assert superseded_segments and count_parquet_rows(
        tmp_path.rglob("*.parquet")
    ) == len(expected)
    keys_df = spark.createDataFrame(
        zip([*list(expected)[::3], "absent", None]), "key string"
    )
    assert collect_dict(table.read_matching(keys_df), "key", "value") == dict(
        list(expected.items())[::3]
    )


def test_interrupted_add_leaves_table_unchanged(spark, tmp_path, monkeypatch):
    def raise_interrupted(*args):
        raise InterruptedError

    table = BucketedTable(spark, str(tmp_path), SCHEMA, "key")
    table.add(spark.sql("SELECT 'kept' AS key"))
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(files, "touch", raise_interrupted)
        table.add(spark.sql("SELECT 'lost' AS key"))
    table.add(spark.sql("SELECT 'added' AS key, 1 AS value"))
    assert collect_dict(table.read(), "key", "value") == {"kept": None, "added": 1}


def test_small_update_does_not_shuffle_or_rewrite_cache(spark, tmp_path, configure):
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    cache = replace(geo_cache(spark, str(tmp_path)), bucket_rows=2000)
    update_geo_cache(cache, addresses(spark, 0, 100_000), nowhere)
    ips_df = addresses(spark, 99_995, 100_010)
    cache_hits_df = cache.read_matching(ips_df)
    assert measure_shuffle_rows(cache_hits_df) == [] and cache_hits_df.count() == 5
    assert (
        count_parquet_rows(
            path for path in cache_hits_df.inputFiles() if "bucket=" in path
        )
        < 15 * 500
    )

    files_before = set(tmp_path.rglob("*.parquet"))
    update_geo_cache(cache, ips_df, nowhere)
    assert count_parquet_rows(set(tmp_path.rglob("*.parquet")) - files_before) == 10
    assert "Exchange" not in physical_plan(cache.read())
    assert collect_multiset(cache.read().groupBy("run_no").count()) == {
        (1, 100_000): 1,
        (2, 10): 1,
    }
