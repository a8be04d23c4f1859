"""Tests for the corpus pipeline, running each stage on the previous stage's output."""

from collections import Counter

import pytest

import corpus_pipeline
from coursetrail.llm.tokenizer import Tokenizer
from coursetrail.storage.scratch import materialize
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    to_multiset,
    make_corpus_df,
    random_text,
    write_corpus,
)
from tests.llm.test_packing import needs_vocabulary, unpack_sequences

pytestmark = needs_vocabulary


def test_each_stage_drops_only_expected_rows(spark, tmp_path):
    clean_rows = [(n, random_text(n, 120), "en", f"source{n % 4}") for n in range(40)]
    dropped_by_stage = {
        "language_id": [(100, "12 34", "en", "source0"), (101, None, "en", "source0")],
        "near_dedup": [
            (102, clean_rows[0][1], "en", None),
            (103, f"{clean_rows[1][1]} end"),
            clean_rows[2],
        ],
        "decontamination": [
            (104, f"{random_text(104, 50)} {random_text(999, 10)}", "en", "source1")
        ],
    }
    folder = write_corpus(tmp_path, benchmark=[(1, random_text(999, 30))])
    docs = make_corpus_df(
        spark, clean_rows + [row for rows in dropped_by_stage.values() for row in rows]
    )
    stages = dict(corpus_pipeline.STAGES)
    assert list(stages) == [*dropped_by_stage, "mixing", "packing"]
    for name, dropped in dropped_by_stage.items():
        filtered_df = materialize(stages[name](spark, docs, folder))
        assert filtered_df.columns == docs.columns
        assert to_multiset(filtered_df) + to_multiset(
            make_corpus_df(spark, dropped)
        ) == to_multiset(docs)
        docs = filtered_df
    mixed_df = materialize(stages["mixing"](spark, docs, folder))
    source_counts = Counter(row.source for row in mixed_df.collect())
    assert (
        mixed_df.columns == docs.columns
        and source_counts["source0"] > 10 > source_counts["source2"]
    )
    sequences = stages["packing"](spark, mixed_df, folder).collect()
    assert to_multiset(unpack_sequences(sequences, Tokenizer.load())) == to_multiset(
        mixed_df.select("doc_id", "text")
    )


@pytest.mark.parametrize("rows", [EDGE_CASE_ROWS, []], ids=["odd", "empty"])
def test_pipeline_handles_edge_case_rows(spark, tmp_path, rows):
    sequences = corpus_pipeline.run(
        spark, write_corpus(tmp_path, documents=rows)
    ).collect()
    doc_counts = Counter(unpack_sequences(sequences, Tokenizer.load()))
    assert doc_counts.keys() <= {row[:2] for row in rows} and bool(doc_counts) == bool(
        rows
    )
    assert all(copies <= corpus_pipeline.MAX_REPEATS for copies in doc_counts.values())
