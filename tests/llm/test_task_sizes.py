"""Tests that shuffle partition counts scale with text size without changing the results."""

import re

import pytest
from pyspark.sql.functions import spark_partition_id

from coursetrail.llm import exact_duplicates
from coursetrail.llm.frames import (
    grouped_by,
    get_shuffle_partitions,
    with_sized_shuffle_partitions,
)
from coursetrail.llm.repeated_passages import remove_repeated_passages
from tests.llm.corpus import to_multiset, make_corpus_df, random_text
from tests.llm.test_repeated_passages import brute_force_repeated_passages
from tests.support.plans import physical_plan

TASK_BYTES = "coursetrail.llm.frames.TASK_BYTES"


@pytest.mark.parametrize(("size", "tasks"), [(0, 8), (30 << 30, 480), (1 << 40, 16384)])
def test_shuffle_partitions_scale_with_input_size(spark, size, tasks):
    with with_sized_shuffle_partitions(spark, size):
        assert get_shuffle_partitions(spark.range(1)) == tasks
    assert get_shuffle_partitions(spark.range(1)) == 8


def test_mark_exact_duplicates_scales_shuffle_partitions(spark, monkeypatch):
    def spy_grouped_by(df, key):
        partition_counts.append(get_shuffle_partitions(df))
        return grouped_by(df, key)

    partition_counts = []
    monkeypatch.setattr(exact_duplicates, "grouped_by", spy_grouped_by)
    monkeypatch.setattr(TASK_BYTES, 5000)
    docs = make_corpus_df(spark, [(n, str(n // 2).ljust(840)) for n in range(60)])
    result_df = exact_duplicates.mark_exact_duplicates(docs).select("doc_id", "keep_id")
    assert to_multiset(result_df) == to_multiset(
        (n, n | 1) for n in range(60)
    ) and partition_counts == [12]


def test_more_partitions_remove_same_passages_and_distribute_duplicates(
    spark, monkeypatch, no_broadcasts
):
    monkeypatch.setattr(TASK_BYTES, 16 << 10)
    texts = [
        (n, f"{random_text(n % 7, 30)} {random_text(n // 2, 80)}") for n in range(30)
    ]
    rows = [*texts, *texts[1:2] * 60, (None, texts[0][1]), (40, None), (41, "")]
    cleaned_df = remove_repeated_passages(make_corpus_df(spark, rows).repartition(8))
    partition_counts = {
        int(n) for n in re.findall(r"_salt#\d+L?, (\d+)\)", physical_plan(cleaned_df))
    }
    assert len(partition_counts) == 1 and min(partition_counts) > 8
    results = cleaned_df.withColumn("task", spark_partition_id()).collect()
    actual = [(*row[:3], tuple(row.spans), bytes(row.kept)) for row in results]
    assert to_multiset(actual) == to_multiset(brute_force_repeated_passages(rows, 100))
    assert len({row.task for row in results if row.doc_id == 1}) > 1
