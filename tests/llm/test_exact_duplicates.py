"""Tests for exact deduplication using Grace hash partitioning."""

import hashlib
import logging

import pytest

from coursetrail.definitions import definition
from coursetrail.llm.exact_duplicates import (
    ContentHashTable,
    drop_exact_duplicates,
    mark_exact_duplicates,
)
from coursetrail.llm.queries import exact_duplicate_groups
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    assert_matches_sql,
    to_multiset,
    make_corpus_df,
    random_text,
    write_corpus,
)

REFERENCE_SQL = definition("exact_duplicate_groups")


def test_query_matches_reference_sql(spark, small_folder):
    assert_matches_sql(
        exact_duplicate_groups(spark, small_folder), small_folder, REFERENCE_SQL
    )


@pytest.mark.parametrize("rows", [EDGE_CASE_ROWS, []], ids=["odd", "empty"])
def test_edge_cases_match_reference_sql(spark, tmp_path, rows):
    folder = write_corpus(tmp_path, documents=rows)
    assert_matches_sql(
        mark_exact_duplicates(make_corpus_df(spark, rows)), folder, REFERENCE_SQL
    )


def test_duplicate_groups_match_pairwise_comparison(spark):
    rows = [(n, random_text(n % 150, 1, "aA ") if n % 11 else None) for n in range(300)]
    expected = []
    for doc_id, text in rows:
        matching_ids = [
            other_id
            for other_id, other_text in rows
            if (other_text or "") == (text or "")
        ]
        digest = hashlib.sha256((text or "").encode()).hexdigest()
        expected.append(
            (
                doc_id,
                max(matching_ids),
                len(matching_ids),
                doc_id == max(matching_ids),
                digest,
            )
        )
    assert to_multiset(
        mark_exact_duplicates(make_corpus_df(spark, rows))
    ) == to_multiset(expected)


def test_overflowing_buckets_are_repartitioned(spark, tmp_path, no_broadcasts, caplog):
    rows = [
        (n, f"text {n % 400}" if n % 3 else "a third of all rows") for n in range(1500)
    ]
    with caplog.at_level(logging.INFO, "coursetrail"):
        result = mark_exact_duplicates(make_corpus_df(spark, rows), table_bytes=160)
    assert "spilled at level 1" in caplog.text
    assert_matches_sql(result, write_corpus(tmp_path, documents=rows), REFERENCE_SQL)


def test_deduplication_keeps_one_row_per_text_and_preserves_columns(spark):
    expected_rows = [
        (3, "a", "en"),
        (4, "A"),
        (6, None),
        (7, "b", "de"),
        (7, "c"),
        (None, "d"),
        (None, "e"),
    ]
    duplicate_rows = [
        (1, "a", "fr"),
        (None, "a"),
        (5, ""),
        (7, "b", "de"),
        (7, "b", "en"),
        (None, "d"),
    ]
    docs = make_corpus_df(spark, expected_rows + duplicate_rows)
    result = drop_exact_duplicates(docs)
    assert result.columns == docs.columns
    assert to_multiset(result) == to_multiset(make_corpus_df(spark, expected_rows))
    assert drop_exact_duplicates(make_corpus_df(spark, [])).isEmpty()


def test_hash_table_resolves_collisions_by_content(monkeypatch):
    monkeypatch.setattr("xxhash.xxh3_64_intdigest", lambda content: 5)
    table = ContentHashTable(capacity_bytes=400)
    records = [(b"a", 1, 1), (b"b", None, 1), (b"a", 7, 2), (b"c", 2, 1)]
    records += [(b"d", 3, 1), (b"b", 0, 1)]
    assert [table.add(record) for record in records] == [
        True,
        True,
        True,
        True,
        False,
        True,
    ]
    assert table.records == [(b"a", 7, 3), (b"b", 0, 2), (b"c", 2, 1)]
