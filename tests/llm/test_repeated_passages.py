"""Tests for suffix sorting against ``sorted`` and passage deduplication against a brute-force scan."""

import hashlib
import logging
import re

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import xxhash64

from coursetrail.llm.queries import passage_repeats
from coursetrail.llm.repeated_passages import (
    PassageSearchConfig,
    remove_repeated_passages,
)
from coursetrail.llm.suffix_array import DIFFERENCE_COVER, PERIOD, SuffixSorter
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    to_multiset,
    make_corpus_df,
    random_text,
    read_rows,
)

BYTE_RUN_STRATEGY = st.tuples(
    st.sampled_from([b"\0", b"a", b"ab", b"ab\xff"]), st.integers(1, 90)
)


def brute_force_repeated_passages(rows, length):
    seen, results = set(), {}
    for doc_id, text in sorted(
        {row[:2] for row in rows}, key=lambda r: (r[0] is None, r[0] or 0)
    ):
        content = (text or "").encode()
        removed_mask = bytearray(len(content))
        for start in range(len(content) - length + 1):
            if (window := content[start : start + length]) in seen:
                removed_mask[start : start + length] = b"\1" * length
            seen.add(window)
        spans = tuple(match.span() for match in re.finditer(b"\1+", removed_mask))
        retained = bytes(
            byte
            for byte, is_removed in zip(content, removed_mask, strict=True)
            if not is_removed
        )
        results[doc_id, text] = (
            doc_id,
            len(content),
            sum(removed_mask),
            spans,
            retained,
        )
    return [results[row[:2]] for row in rows]


def check(spark, rows, config):
    results = remove_repeated_passages(make_corpus_df(spark, rows), config).collect()
    actual = [(*row[:3], tuple(row.spans), bytes(row.kept)) for row in results]
    assert to_multiset(actual) == to_multiset(
        brute_force_repeated_passages(rows, config.length)
    )


def test_difference_cover_generates_all_residues():
    assert {
        (a - b) % PERIOD for a in DIFFERENCE_COVER for b in DIFFERENCE_COVER
    } == set(range(PERIOD))


@settings(deadline=None, max_examples=200)
@given(st.lists(BYTE_RUN_STRATEGY, max_size=8), st.integers(1, 3), st.integers(20, 500))
def test_suffixes_are_sorted_lexicographically(runs, copies, bucket_size):
    text = b"".join(unit * count for unit, count in runs) * copies
    sorter = SuffixSorter(np.frombuffer(text, np.uint8))
    buckets = sorter.sorted_buckets(np.arange(len(text)), bucket_size)
    suffix_array = [start for bucket in buckets for start in bucket.tolist()]
    assert suffix_array == sorted(range(len(text)), key=lambda start: text[start:])


def test_buckets_stay_near_target_size():
    text = np.frombuffer(random_text(1, 5000).encode(), np.uint8)
    buckets = SuffixSorter(text).sorted_buckets(np.arange(len(text)), 2000)
    assert max(map(len, buckets)) < 2500


def test_passage_repeats_matches_brute_force(spark, tiny_folder):
    expected = [
        (doc_id, n_bytes, n_removed, len(spans), hashlib.sha256(retained).hexdigest())
        for doc_id, n_bytes, n_removed, spans, retained in brute_force_repeated_passages(
            read_rows(tiny_folder), 100
        )
    ]
    assert to_multiset(passage_repeats(spark, tiny_folder)) == to_multiset(expected)


def test_text_with_lower_hash_retains_passage_when_doc_ids_tie(spark):
    passage = random_text(1, 40, "abcdefgh")
    docs = make_corpus_df(spark, [(1, f"<{passage}"), (1, f"[[{passage}")])
    first, second = (row.text for row in docs.orderBy(xxhash64("text")).collect())
    result_df = remove_repeated_passages(docs).select("n_bytes", "n_removed")
    assert dict(result_df.collect()) == {len(first): 0, len(second): len(passage)}


def test_handles_edge_case_rows_and_length_boundary(spark):
    passage = random_text(1, 40, "abcdefgh")
    long_text = EDGE_CASE_ROWS[-1][1]
    boundary_rows = [
        (1, passage),
        (2, f"<{passage[5:104]}>"),
        (3, f"[{passage[5:105]}]"),
    ]
    split_rows = [(4, passage[:60]), (5, passage[60:120]), (6, passage[:100])]
    periodic_rows = [(7, "a" * 70_000), (8, "é" * 51), (9, "ab " * 500)]
    rows = [
        *EDGE_CASE_ROWS,
        *boundary_rows,
        *split_rows,
        *periodic_rows,
        (10, long_text[50_000:140_000]),
    ]
    check(spark, rows, PassageSearchConfig())


def test_handles_empty_input(spark):
    check(spark, [], PassageSearchConfig())


@pytest.mark.parametrize("length", [8, 41])
def test_frequent_passage_is_distributed_across_shards(
    spark, no_broadcasts, caplog, length
):
    infixes = [random_text(0, 12), "", ""]
    rows = [
        (n, random_text(n, 2, "ab") + infixes[n % 3] + random_text(n + 1, 3, "ab"))
        for n in range(600)
    ]
    with caplog.at_level(logging.INFO, "coursetrail"):
        check(
            spark,
            rows,
            PassageSearchConfig(length, shard_bytes=600, bucket_suffixes=100),
        )
    assert caplog.text.count("meet again") >= 1 + (length > 8)


def test_whole_characters_option_preserves_utf8_boundaries(spark):
    """The two texts' first characters share a 3-byte suffix, and their last share a 3-byte prefix."""
    passage = random_text(1, 40)
    docs = make_corpus_df(
        spark, [(1, f"\U0001f600{passage}😀"), (2, f"\U0005f600{passage}😁"), (3, None)]
    )
    byte_level_row = remove_repeated_passages(docs).where("doc_id = 2").first()
    assert byte_level_row.kept == b"\xf1\x81"
    char_level_df = remove_repeated_passages(docs, whole_characters=True)
    assert sorted(
        char_level_df.selectExpr("doc_id", "string(kept)", "n_removed").collect()
    ) == [
        (1, f"\U0001f600{passage}😀", 0),
        (2, "\U0005f600😁", len(passage.encode())),
        (3, "", 0),
    ]
