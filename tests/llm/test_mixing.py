"""Tests for mixing sources according to target weights."""

from collections import Counter
from itertools import cycle

import pytest

from coursetrail.definitions import definition
from coursetrail.llm.mixing import (
    MixOptions,
    assign_round_robin_weights,
    mix_sources,
    plan_mix,
)
from coursetrail.llm.queries import source_mix
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    assert_matches_sql,
    to_multiset,
    make_corpus_df,
    random_text,
    write_corpus,
)


def weights(spark, *rows):
    return spark.createDataFrame(rows, "source string, weight double")


@pytest.mark.parametrize(
    "rows", [None, EDGE_CASE_ROWS, []], ids=["stored", "odd", "empty"]
)
def test_sizes_and_targets_match_sql_definition(spark, tiny_folder, tmp_path, rows):
    folder = tiny_folder if rows is None else write_corpus(tmp_path, documents=rows)
    assert_matches_sql(
        source_mix(spark, folder), folder, definition("source_mix_targets")
    )


def test_excess_is_redistributed_until_no_source_exceeds_its_cap(spark):
    sizes = {"a": 2, "b": 13, "c": 80, "unweighted": 5}
    docs = make_corpus_df(
        spark, [(1, "w " * size, None, source) for source, size in sizes.items()]
    )
    weights_df = weights(
        spark, ("a", 1.0), ("b", 1.0), ("c", 0.5), ("c", 0.5), ("absent", 9.0)
    )
    targets = {row.source: row.target for row in plan_mix(docs, weights_df).collect()}
    assert targets == {"a": 6, "b": 39, "c": 55, "unweighted": 0}


def test_targets_match_iterative_redistribution(spark):
    sources = [*"abcdeéZ😀", None]
    rows = [
        (n, random_text(n, n % 7 * (n % 9) ** 2), None, sources[n % 9])
        for n in range(99)
    ]
    sizes = Counter()
    for _, text, _, source in rows:
        sizes[source] += len(text.split())
    source_weights = dict(
        zip(
            sorted(sizes, key=lambda source: (source is None, source)), cycle([5, 2, 1])
        )
    )
    targets, capped = dict.fromkeys(sizes, 0), set()
    while (remaining := sizes.total() - sum(targets.values())) > 1e-6:
        per_weight = remaining / sum(
            source_weights[source] for source in sizes.keys() - capped
        )
        targets = {
            s: min(targets[s] + per_weight * source_weights[s], 3 * sizes[s])
            for s in sizes
        }
        capped = {source for source in sizes if targets[source] == 3 * sizes[source]}
    docs = make_corpus_df(spark, rows)
    plan = plan_mix(docs, assign_round_robin_weights(docs, [5, 2, 1])).collect()
    assert {row.source: row.target for row in plan} == pytest.approx(targets) and len(
        capped
    ) > 1
    assert {row.source: row.source_size for row in plan} == sizes


def test_copy_count_is_sampling_rate_rounded_down_or_up(spark, no_broadcasts):
    rows = [
        (n, "w " * (1 + n % 5), None, "hot" if n % 4 else None) for n in range(8000)
    ]
    docs = make_corpus_df(spark, rows)
    weights_df = weights(spark, ("hot", 2.0), (None, 3.0))
    plan = plan_mix(docs, weights_df).collect()
    for source, copies in {"hot": {0, 1}, None: {2, 3}}.items():
        source_rows = [row for row in plan if row.source == source]
        assert {row.copies for row in source_rows} == copies
        assert sum(row.taken for row in source_rows) == pytest.approx(
            source_rows[0].target, rel=0.04
        )
    assert to_multiset(plan_mix(docs, weights_df, MixOptions(seed=1))) != to_multiset(
        plan
    )
    assert to_multiset(plan_mix(docs.repartition(7), weights_df)) == to_multiset(plan)


def test_small_sources_are_within_tolerance_of_targets(spark, small_folder):
    totals = (
        source_mix(spark, small_folder)
        .groupBy("source", "target")
        .sum("taken")
        .collect()
    )
    assert all(
        sampled == pytest.approx(target, rel=0.05) for _, target, sampled in totals
    )


def test_mix_replicates_full_rows_according_to_plan(spark):
    docs = make_corpus_df(spark, EDGE_CASE_ROWS)
    weights_df = assign_round_robin_weights(docs, [5, 2, 1])
    planned_copies = Counter()
    for row in plan_mix(docs, weights_df).collect():
        planned_copies[row.doc_id] += row.copies
    mixed_df = mix_sources(docs, weights_df)
    assert mixed_df.columns == docs.columns
    rows = mixed_df.collect()
    assert Counter(row.doc_id for row in rows) == planned_copies
    assert set(rows) <= set(docs.collect())
