"""Tests comparing the generic operators with brute-force results on random rows with many ties."""

import random
import statistics
from collections import Counter
from itertools import groupby

import pytest

from coursetrail.functions.times import MINUTE_US
from coursetrail.operators.joins import repeat_rows, tiled_join
from coursetrail.operators.medians import exact_median
from coursetrail.operators.nearest import (
    find_nearest_events,
    find_nearest_events_excluding,
)
from coursetrail.operators.overlaps import find_conflicting_spans
from coursetrail.operators.ranges import count_distinct_nearby, sum_over_ranges
from coursetrail.operators.running import (
    running_max,
    lowest,
    number_runs,
    total,
    with_lag_values,
    with_running_aggregates,
)
from tests.support.rows import collect_dict, collect_multiset

RADIUS_US = 20 * MINUTE_US


def random_rows(seed, count):
    """Generate ``key, at_us, id, value`` rows on a jittered five-minute grid around the epoch."""
    rng = random.Random(seed)
    return [
        (
            rng.choice([0, 0, 0, 1, 2, rng.randrange(30)]),
            rng.randint(-60, 60) * 5 * MINUTE_US + rng.choice([0, 0, 0, 1, -1]),
            row_id,
            rng.randrange(4),
        )
        for row_id in rng.sample(range(-count, count), count)
    ]


def make_df(spark, rows, schema="key int, at_us bigint, id int, value int"):
    return spark.createDataFrame(rows, schema)


EVENTS = random_rows(seed=1, count=400)
PROBES = random_rows(seed=2, count=150)


def get_events_within_radius(key, at_us):
    return [
        event
        for event in EVENTS
        if event[0] == key and abs(event[1] - at_us) <= RADIUS_US
    ]


def test_running_aggregates_cross_chunk_boundaries(spark):
    result_df = with_running_aggregates(
        make_df(spark, EVENTS),
        ["key"],
        ["at_us", "id"],
        before={"sum": total("value"), "top": running_max("id")},
        after={"next": lowest("if(value = 0, at_us, NULL)")},
    )
    expected = Counter()
    for row in EVENTS:
        preceding = [other for other in EVENTS if other[0] == row[0] and other < row]
        following = [other for other in EVENTS if other[0] == row[0] and other > row]
        max_id = max((other[2] for other in preceding), default=None)
        next_us = min((other[1] for other in following if other[3] == 0), default=None)
        expected[(*row, sum(other[3] for other in preceding), max_id, next_us)] += 1
    assert collect_multiset(result_df) == expected


def test_lag_values_cross_multiple_chunks(spark):
    result_df = with_lag_values(
        make_df(spark, EVENTS), ["key"], ["at_us", "id"], "id", ["a", "b", "c"]
    )
    expected = Counter()
    for _, rows in groupby(sorted(EVENTS), key=lambda row: row[0]):
        lag_ids = [None] * 3
        for row in rows:
            expected[(row[2], *lag_ids)] += 1
            lag_ids = [row[2], *lag_ids[:2]]
    assert collect_multiset(result_df, "id", "a", "b", "c") == expected


def test_run_numbering_continues_across_chunks(spark):
    values = "aabbbbbcacaaa"
    rows = [
        (key, i // 3, i % 3, value) for key in (1, 2) for i, value in enumerate(values)
    ]
    df = make_df(spark, rows, "key int, part int, position int, value string")
    numbered_df = number_runs(df, ["key"], "part", "position", "value", "run")
    runs = [row.run for row in sorted(numbered_df.collect())]
    assert runs == [1, 1, 2, 2, 2, 2, 2, 3, 4, 5, 6, 6, 6] * 2


@pytest.mark.parametrize("avoiding", [False, True])
def test_candidates_include_nearest_event(spark, avoiding):
    probes_df = make_df(spark, PROBES).toDF("key", "at_us", "probe", "own")
    events_df = make_df(spark, EVENTS).selectExpr(
        "*", "array_distinct(array(value, value % 2)) AS tags"
    )
    if avoiding:
        result_df = find_nearest_events_excluding(
            probes_df, events_df, ["key"], RADIUS_US, avoid="own"
        )
    else:
        result_df = find_nearest_events(
            probes_df, events_df.union(events_df), ["key"], RADIUS_US
        )
    rows = result_df.where("event IS NOT NULL").collect()
    for key, at_us, probe_id, excluded_tag in PROBES:
        candidates = [
            (row.event.at_us, row.event.id) for row in rows if row.probe == probe_id
        ]
        eligible = [
            (event_us, event_id)
            for _, event_us, event_id, value in get_events_within_radius(key, at_us)
            if not (avoiding and excluded_tag in (value, value % 2))
        ]
        assert set(candidates) <= set(eligible)
        if eligible:
            assert (
                min((abs(event_us - at_us), event_us, i) for event_us, i in eligible)[
                    1:
                ]
                in candidates
            )


def test_counts_distinct_values_within_radius(spark):
    counts_df = count_distinct_nearby(
        make_df(spark, PROBES).drop("value"),
        make_df(spark, EVENTS),
        ["key"],
        RADIUS_US,
        "value",
        "n",
    )
    assert collect_dict(counts_df, "id", "n") == {
        probe_id: len({event[3] for event in get_events_within_radius(key, at_us)})
        for key, at_us, probe_id, _ in PROBES
    }


def test_range_sums_include_start_and_exclude_end(spark):
    ranges = [
        (key, at_us, at_us + (value - 1) * 5 * RADIUS_US, probe_id)
        for key, at_us, probe_id, value in PROBES
    ]
    probes_df = make_df(
        spark, ranges, "key int, from_us bigint, until_us bigint, probe int"
    )
    result_df = sum_over_ranges(
        probes_df, make_df(spark, EVENTS), ["key"], {"sum": "value"}, with_extent=True
    )
    expected = Counter()
    for key, start, end, probe_id in ranges:
        events_in_range = [
            event for event in EVENTS if event[0] == key and start <= event[1] < end
        ]
        timestamps = sorted(event[1] for event in events_in_range) or [None]
        expected[
            probe_id,
            sum(event[3] for event in events_in_range),
            timestamps[0],
            timestamps[-1],
        ] += 1
    assert (
        collect_multiset(result_df, "probe", "sum", "first_us", "last_us") == expected
    )


@pytest.mark.parametrize("seed", [3, 4])
def test_finds_conflicts_among_nested_overlapping_and_adjacent_spans(spark, seed):
    rng = random.Random(seed)
    spans = [
        (
            key,
            span_id,
            str(min(value, seed - 2)),
            at_us,
            at_us + rng.choice([0, 1, 2, 7, 40]) * RADIUS_US,
        )
        for key, at_us, span_id, value in random_rows(seed, 250)
    ]
    spans_df = make_df(
        spark, spans, "key int, id int, label string, from_us bigint, to_us bigint"
    )
    expected = Counter()
    for key, span_id, label, start, end in spans:
        signed_overlaps = [
            min(end, s[4]) - max(start, s[3])
            for s in spans
            if s[0] == key and s[2] != label
        ]
        overlaps = [length for length in signed_overlaps if length >= 0]
        if overlaps:
            expected[span_id, len(overlaps), max(overlaps)] += 1
    conflicts_df = find_conflicting_spans(spans_df, ["key"], "id")
    assert (
        collect_multiset(conflicts_df, "id", "rivals", "longest_overlap_us") == expected
    )


def test_exact_medians(spark):
    medians_df = exact_median(
        make_df(spark, EVENTS), ["key"], "at_us", "median", chunk_width=RADIUS_US
    )
    assert collect_dict(medians_df, "key", "median") == {
        key: statistics.median(row[1] for row in rows)
        for key, rows in groupby(sorted(EVENTS), key=lambda row: row[0])
    }


def test_tiled_join_matches_inner_join_and_distributes_hot_key(spark):
    left_df = make_df(spark, EVENTS).selectExpr("key", "id AS a")
    right_df = make_df(spark, PROBES).selectExpr("key", "id AS b")
    joined_df = tiled_join(left_df, right_df, ["key"], tile_rows=10)
    assert collect_multiset(joined_df) == collect_multiset(
        left_df.join(right_df, "key")
    )
    assert (
        len(
            collect_multiset(
                joined_df.where("key = 0").selectExpr("spark_partition_id() AS task")
            )
        )
        > 4
    )


def test_repeats_rows_by_product_of_factors(spark):
    df = make_df(spark, [(2, 3), (1, 1), (5, 0)], "a bigint, b bigint")
    assert collect_multiset(repeat_rows(df, "a", "a", "b")) == {(2, 3): 12, (1, 1): 1}
