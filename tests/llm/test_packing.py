"""Tests for sequence packing: comparison with a naive best-fit search and text-to-token round trips."""

import json
import os
from collections import defaultdict
from itertools import pairwise

import numpy as np
import pyarrow.parquet as pq
import pytest
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st

from coursetrail.llm.packing import (
    PackOptions,
    as_matrix,
    best_fit_decreasing,
    pack_documents,
    write_packed,
)
from coursetrail.llm.queries import packed_sequences
from coursetrail.llm.tokenizer import (
    SPLIT_PATTERN,
    JsonTokenizer,
    ByteBPETokenizer,
    Tokenizer,
)
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    to_multiset,
    make_corpus_df,
    random_text,
    read_rows,
)

BYTE_TOKENIZER = ByteBPETokenizer({bytes([value]): value for value in range(256)})
FRAGMENTS = [*"  \n\n\t\xa0\x1c\x85.,'sé1²語", "the", "'ll", "00"]
needs_vocabulary = pytest.mark.skipif(
    "TOKENIZER_DIR" not in os.environ, reason="no vocabulary"
)


def unpack_sequences(sequences, tokenizer):
    """Validate each sequence's layout and return the decoded ``(doc_id, text)`` of every document."""
    segments = defaultdict(dict)
    codec = tokenizer.open()
    for row in sequences:
        ids = np.frombuffer(row.input_ids, row.dtype).tolist()
        bounds, padding = list(pairwise(row.cu_seqlens)), len(ids) - row.n_tokens
        positions = [n for start, end in bounds for n in range(end - start)] + [
            0
        ] * padding
        assert np.frombuffer(row.position_ids, row.dtype).tolist() == positions
        assert ids[row.n_tokens :] == [codec.end_id] * padding
        for doc_id, doc_number, offset, (start, end) in zip(
            row.doc_ids, row.doc_numbers, row.doc_offsets, bounds, strict=True
        ):
            assert ids[end - 1] == codec.end_id or end - start == len(ids)
            segments[doc_id, row.matrix_id, doc_number][offset] = ids[start:end]
    return [
        (
            key[0],
            codec.decode(
                [token_id for offset in sorted(parts) for token_id in parts[offset]]
            ),
        )
        for key, parts in segments.items()
    ]


@settings(deadline=None)
@given(
    st.integers(1, 40).flatmap(
        lambda n: st.tuples(st.just(n), st.lists(st.integers(1, n)))
    )
)
def test_best_fit_decreasing_matches_linear_search(case):
    (capacity, sizes), loads = case, []
    for size in sorted(sizes, reverse=True):
        best_load = max(
            (load for load in loads if load + size <= capacity), default=None
        )
        if best_load is None:
            loads.append(size)
        else:
            loads[loads.index(best_load)] += size
    bins = best_fit_decreasing(sizes, capacity)
    assert sorted(index for items in bins for index in items) == list(range(len(sizes)))
    assert sorted(sum(sizes[index] for index in items) for items in bins) == sorted(
        loads
    )


@needs_vocabulary
def test_packed_sequences_are_lossless_with_low_padding(spark, small_folder):
    sequences = packed_sequences(spark, small_folder).collect()
    expected = [row[:2] for row in read_rows(small_folder)]
    assert to_multiset(unpack_sequences(sequences, Tokenizer.load())) == to_multiset(
        expected
    )
    assert sum(row.n_tokens for row in sequences) > 0.98 * 2048 * len(sequences)


@pytest.fixture(scope="module")
def encoders():
    """Return the library's codec and an unchunked reference encoder with the same vocabulary."""
    tokenizer = Tokenizer.load()
    pattern = SPLIT_PATTERN.replace(r"\s++$|", "")
    reference = tiktoken.Encoding(
        "", pat_str=pattern, mergeable_ranks=tokenizer.ranks, special_tokens={}
    )
    return tokenizer.open(), reference


@needs_vocabulary
def test_long_texts_match_reference_encoding_and_round_trip(encoders):
    codec, reference = encoders
    texts = [
        random_text(1, 40_000, "the's \n é1.") + "<|endoftext|>",
        "\n" * 50_001 + "a",
        "語" * 40_000,
    ]
    for text in texts + [
        f"information{separator}" * 5000 for separator in ("\t", ",", "\r\n", "")
    ]:
        assert codec.encode(text).tolist() == [
            *reference.encode_ordinary(text),
            codec.end_id,
        ]
    for run in (
        "a" * 300_000,
        " " * 2_000_000,
        "a" + "\n" * 2_000_000 + "a",
        "😀" * 40_000,
    ):
        assert codec.decode(codec.encode(run).tolist()) == run


@needs_vocabulary
@settings(deadline=None, max_examples=2000)
@given(st.lists(st.sampled_from(FRAGMENTS)).map("".join))
def test_chunking_at_every_allowed_boundary_preserves_token_ids(encoders, text):
    codec, reference = encoders
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr("coursetrail.llm.tokenizer._PIECE_CHARS", 1)
        assert codec.encode(text).tolist()[:-1] == reference.encode_ordinary(text)


@needs_vocabulary
@pytest.mark.parametrize(
    ("name", "end_id"), [("byte_bpe_50k.json", 50_256), ("piece_bpe_32k.model", 2)]
)
def test_other_vocabulary_formats_round_trip(spark, name, end_id):
    tokenizer = Tokenizer.load(os.path.join(os.environ["TOKENIZER_DIR"], name))
    rows = [*EDGE_CASE_ROWS, (1, " no <|endoftext|> or </s> ends this ")]
    sequences = pack_documents(make_corpus_df(spark, rows), tokenizer).collect()
    assert tokenizer.open().end_id == end_id
    assert to_multiset(unpack_sequences(sequences, tokenizer)) == to_multiset(
        (row[0], row[1] or "") for row in rows
    )


@pytest.mark.parametrize(("end_token", "end_id"), [("end", 0), ("absent", 70_001)])
def test_json_tokenizer_does_not_truncate_or_overflow(spark, end_token, end_id):
    model = {
        "type": "WordLevel",
        "vocab": {"end": 0, "?": 1, "far": 70_000},
        "unk_token": "?",
    }
    truncation = {
        "max_length": 1,
        "stride": 0,
        "strategy": "LongestFirst",
        "direction": "Right",
    }
    config = {
        "model": model,
        "pre_tokenizer": {"type": "Whitespace"},
        "truncation": truncation,
    }
    tokenizer = JsonTokenizer(json.dumps(config), end_token)
    packed_df = pack_documents(
        make_corpus_df(spark, [(1, "far too far")]), tokenizer, PackOptions(length=4)
    )
    assert as_matrix(packed_df.toArrow()).tolist() == [[70_000, 1, 70_000, end_id]]


def test_unknown_vocabulary_format_raises():
    with pytest.raises(ValueError, match="words.txt"):
        Tokenizer.load("words.txt")


@pytest.mark.parametrize("rows", [EDGE_CASE_ROWS, []], ids=["odd", "empty"])
def test_edge_case_rows_round_trip_through_storage(spark, tmp_path, rows):
    options = PackOptions(length=256, matrix_tokens=500)
    stored = write_packed(
        make_corpus_df(spark, rows), f"{tmp_path}/packed", BYTE_TOKENIZER, options
    ).collect()
    assert to_multiset(unpack_sequences(stored, BYTE_TOKENIZER)) == to_multiset(
        (row[0], row[1] or "") for row in rows
    )
    assert len({(row.matrix_id, row.row) for row in stored}) == len(stored)


def test_stored_sequences_with_large_token_ids_load_as_matrices(spark, tmp_path):
    tokenizer = ByteBPETokenizer(BYTE_TOKENIZER.ranks | {b"ab": 70_000})
    docs = make_corpus_df(spark, [(1, "abcde"), (2, "ff")]).coalesce(1)
    write_packed(docs, f"{tmp_path}/packed", tokenizer, PackOptions(length=4))
    table = pq.read_table(f"{tmp_path}/packed")
    assert as_matrix(table).tolist() == [
        [70_000, 99, 100, 101],
        [102, 102, 70_001, 70_001],
    ]
    assert as_matrix(table, "position_ids").tolist() == [[0, 1, 2, 3], [0, 1, 2, 0]]
    assert table["cu_seqlens"].to_pylist() == [[0, 4], [0, 3, 4]]


def test_interleaving_puts_duplicates_in_separate_sequences(spark):
    docs = spark.range(30, numPartitions=1).selectExpr(
        "id DIV 3 AS doc_id", "'text' AS text"
    )
    for row in pack_documents(
        docs, BYTE_TOKENIZER, PackOptions(interleave=3)
    ).collect():
        assert row.doc_ids == list(range(10))
