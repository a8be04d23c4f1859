"""Tests for periodic run detection against a brute-force search. The repetitive texts are synthetic."""

import hashlib
import random
import re
import time
from fractions import Fraction

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from coursetrail.llm.basic_factors import BasicFactors, find_runs
from coursetrail.llm.periodic_runs import RunThresholds, collapse_runs, remove_loops
from coursetrail.llm.queries import run_digests
from tests.llm.corpus import EDGE_CASE_ROWS, to_multiset, make_corpus_df, random_text
from tests.support.plans import physical_plan

WORD_PATTERN = r"[^\x20\x09-\x0D]+"


def reference_runs(words, min_length=24, min_exponent=3):
    """Return maximal periodic runs as ``(start, length, period)`` by checking every period."""
    codes = np.unique(np.array(words, object), return_inverse=True)[1]
    min_periods = {}
    for period in range(1, int(len(words) / min_exponent) + 1):
        matches = np.concatenate([[0], codes[period:] == codes[:-period], [0]])
        for start, stop in np.flatnonzero(np.diff(matches)).reshape(-1, 2).tolist():
            if stop - start + period >= max(min_length, min_exponent * period):
                min_periods.setdefault((start, stop - start + period), period)
    runs = [(*span, period) for span, period in min_periods.items()]
    return sorted(runs, key=lambda run: (run[0], run[2]))


def reference_digests(doc_id, text):
    words = re.findall(WORD_PATTERN, text or "")
    runs = reference_runs(words)
    dropped = {
        n
        for start, length, period in runs
        for n in range(start + period, start + length)
    }
    top_run = max(runs, key=lambda run: Fraction(run[1], run[2]), default=None)
    top_run_stats = (
        (*top_run, 1000 * top_run[1] // top_run[2]) if top_run else (None,) * 4
    )
    serialized_runs = "".join(
        f"{start},{length},{period}\n" for start, length, period in runs
    )
    collapsed = " ".join(word for n, word in enumerate(words) if n not in dropped)
    digests = (
        hashlib.sha256(part.encode()).hexdigest()
        for part in (serialized_runs, collapsed)
    )
    return doc_id, len(runs), *top_run_stats, *digests


def find_sequence_runs(sequences, **thresholds):
    sequence_ids = np.repeat(np.arange(len(sequences)), [len(seq) for seq in sequences])
    symbols = np.unique(
        [symbol for seq in sequences for symbol in seq], return_inverse=True
    )[1]
    return list(
        zip(
            *(
                column.tolist()
                for column in find_runs(symbols, sequence_ids, **thresholds)
            )
        )
    )


def fibonacci_word(length):
    previous, current = "a", "ab"
    while len(current) < length:
        previous, current = current, current + previous
    return current[:length]


nested_repeats = st.recursive(
    st.text("abc", min_size=1, max_size=3),
    lambda inner: st.builds(
        lambda a, n, b: (a * n + b)[:150], inner, st.integers(1, 9), inner
    ),
    max_leaves=6,
)


@settings(deadline=None, max_examples=500)
@given(st.lists(nested_repeats | st.just(""), max_size=3), st.sampled_from([2, 2.5, 3]))
def test_runs_match_brute_force(sequences, exponent):
    expected, offset = [], 0
    for sequence in sequences:
        expected += [
            (offset + start, *rest)
            for start, *rest in reference_runs([*sequence], 2, exponent)
        ]
        offset += len(sequence)
    assert find_sequence_runs(sequences, min_exponent=exponent) == expected


@pytest.mark.parametrize(
    "sequence",
    [
        fibonacci_word(700),
        "".join("ab"[n.bit_count() % 2] for n in range(600)),
        "ab" * 70 + "a" + "ab" * 90,
        ("a" * 50 + "b") * 3 + "a" * 80,
        "a" * 33 + "b" + "a" * 50 + "b" + "a" * 50,
    ],
    ids=[
        "fibonacci",
        "thue-morse",
        "two chains",
        "chains of one length",
        "a cut chain",
    ],
)
def test_highly_repetitive_sequences_match_brute_force(sequence):
    assert find_sequence_runs([sequence]) == reference_runs([*sequence], 2, 2)


def test_progression_yields_at_most_three_candidate_periods():
    factors = BasicFactors(np.zeros(5000, int), np.zeros(5000, int))
    for occurrences in factors.doubling():
        periods = np.concatenate([periods for _, periods in occurrences.proposals()])
        assert len(periods) <= 3 * 5000
        assert (
            (occurrences.width <= periods) & (periods < 2 * occurrences.width)
        ).all()


def test_word_repeated_a_million_times_yields_single_run():
    start_time = time.process_time()
    runs = find_runs(np.zeros(10**6, int), np.zeros(10**6, int))
    assert [column.tolist() for column in runs] == [[0], [10**6], [1]]
    assert time.process_time() - start_time < 30


def test_collapses_runs_and_preserves_remaining_text(spark):
    rows = [
        (1, " Go\ton:" + " é 😀\n" * 12 + "end.\n"),
        (2, "ha " * 23),
        (3, "ha " * 24),
        (4, "ha " * 12 + "Ha " + "ha " * 12),
        (5, ("la " * 30 + "stop ") * 3),
    ]
    collapsed_df = collapse_runs(make_corpus_df(spark, rows).coalesce(1))
    assert sorted(collapsed_df.collect()) == [
        (1, 27, 22, [(2, 24, 2)], " Go\ton: é 😀\nend.\n"),
        (2, 23, 0, [], rows[1][1]),
        (3, 24, 23, [(0, 24, 1)], "ha "),
        (4, 25, 0, [], rows[3][1]),
        (5, 93, 91, [(0, 30, 1), (0, 93, 31), (31, 30, 1), (62, 30, 1)], "la stop "),
    ]


def test_min_exponent_accepts_two_and_rejects_lower_values(spark):
    result = collapse_runs(
        make_corpus_df(spark, [(1, "it is it is so so")]), RunThresholds(2, 2)
    ).first()
    assert (result.runs, result.collapsed) == ([(0, 4, 2), (4, 2, 1)], "it is so")
    with pytest.raises(ValueError, match="min_exponent"):
        RunThresholds(min_exponent=1.5)


def test_digests_handle_edge_case_rows_overlapping_runs_and_tied_exponents(spark):
    rng = random.Random(1)
    units = [f"{random_text(n, rng.randint(1, 12), 'ab')} " for n in range(8)]
    repetitive_rows = [
        (
            n,
            "".join(rng.choice(units) * rng.randint(1, 14) for _ in range(6))
            * (1 + n % 4),
        )
        for n in range(60)
    ]
    ties = [(100, "a b " * 24 + "c " * 24), (101, "c " * 24 + "a b " * 24)]
    near_ties = [
        (
            102,
            f"{random_text(1, 1001)} " * 3
            + f"{random_text(1, 1)} - "
            + f"{random_text(2, 1000)} " * 3,
        )
    ]
    rows = (
        EDGE_CASE_ROWS[:-1]
        + repetitive_rows
        + ties
        + [(n, text + random_text(2, 1)) for n, text in near_ties]
    )
    assert to_multiset(run_digests(make_corpus_df(spark, rows))) == to_multiset(
        reference_digests(*row[:2]) for row in rows
    )


def test_finds_run_at_end_of_very_long_text(spark):
    prefix = EDGE_CASE_ROWS[-1][1]
    unit = f" {random_text(5, 30_000)}"
    result = collapse_runs(make_corpus_df(spark, [(1, prefix + unit * 3)])).first()
    assert (
        result.runs == [(200_000, 90_000, 30_000)] and result.collapsed == prefix + unit
    )


def test_run_digests_handles_empty_input_and_does_not_shuffle(spark):
    assert run_digests(make_corpus_df(spark, [])).collect() == []
    docs = spark.range(3).selectExpr("id AS doc_id", "'a' AS text")
    assert "Exchange" not in physical_plan(run_digests(docs))


def test_remove_loops_preserves_other_columns(spark):
    clean_text = random_text(1, 100)
    unchanged_rows = [
        (1, clean_text, "en", "a"),
        (1, clean_text, "en", "a"),
        (None, None),
        (2, ""),
        (3, " \t"),
    ]
    docs = make_corpus_df(
        spark,
        [*unchanged_rows, (4, clean_text + " buy now" * 20, "en"), (5, "ha " * 50)],
    )
    expected = [*unchanged_rows, (4, f"{clean_text} buy now", "en")]
    assert remove_loops(docs).columns == docs.columns
    assert to_multiset(remove_loops(docs)) == to_multiset(
        make_corpus_df(spark, [*expected, (5, "ha ")])
    )
    assert to_multiset(remove_loops(docs, max_dropped_share=0.5)) == to_multiset(
        make_corpus_df(spark, expected)
    )
    assert remove_loops(make_corpus_df(spark, [])).isEmpty()
