"""Tokenize documents and pack them into fixed-length sequences.

A document is split only if it exceeds the sequence length. Segments are bin-packed with best-fit
decreasing, using a segment tree over the remaining capacities (Ding et al., "Fewer Truncations
Improve Language Modeling", 2024). Each task packs bounded-size matrices one at a time, so there is
no shuffle and no key skew. Which documents share a matrix depends on the input partitioning.
"""

from collections import defaultdict
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import partial
from itertools import accumulate, batched
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import from_arrow_schema

from coursetrail.llm.arrays import split_batches
from coursetrail.llm.frames import select_id_and_text
from coursetrail.llm.tokenizer import Tokenizer

SEQUENCE_SCHEMA = pa.schema(
    {
        "matrix_id": pa.int64(),
        "row": pa.int32(),
        "n_tokens": pa.int32(),
        "doc_ids": pa.list_(pa.int64()),
        "doc_numbers": pa.list_(pa.int32()),
        "doc_offsets": pa.list_(pa.int64()),
        "cu_seqlens": pa.list_(pa.int32()),
        "dtype": pa.utf8(),
        "input_ids": pa.binary(),
        "position_ids": pa.binary(),
    }
)
_MAX_POOL_DOCUMENTS = 1 << 17
_TOKENS_PER_BATCH = 1 << 18


@dataclass(frozen=True)
class PackOptions:
    """Options that control the shape of the packed matrices."""

    length: int = 2048
    """Number of tokens per sequence."""
    matrix_tokens: int = 1 << 22
    """Approximate tokens per matrix. Larger values reduce padding but use more memory."""
    interleave: int = 1
    """Number of matrices to round-robin adjacent documents across, to keep duplicates apart."""

    def __post_init__(self) -> None:
        if min(self.length, self.matrix_tokens, self.interleave) < 1:
            raise ValueError("length, matrix_tokens and interleave must be positive")


class _Document(NamedTuple):
    row_id: int
    doc_id: int | None
    ids: np.ndarray


class CapacityTree:
    """Segment tree of open sequences by remaining capacity, with logarithmic best-fit lookup.

    Leaf ``c`` stores ``c`` if some sequence has exactly that capacity left. Each internal node
    stores the maximum of its children.
    """

    def __init__(self, length: int) -> None:
        self._leaves = 1 << length.bit_length()
        self._largest = [0] * (2 * self._leaves)
        self._sequences: dict[int, list[int]] = defaultdict(list)

    def put(self, sequence_idx: int, capacity: int) -> None:
        """Add a sequence that can hold ``capacity`` more tokens."""
        self._sequences[capacity].append(sequence_idx)
        self._set(capacity, capacity)

    def take(self, min_capacity: int) -> tuple[int, int] | None:
        """Remove the best-fit sequence and return its index and capacity, or None if none fits."""
        if self._largest[1] < min_capacity:
            return None
        node = 1
        while node < self._leaves:
            node = 2 * node + (self._largest[2 * node] < min_capacity)
        capacity = node - self._leaves
        sequence_idx = self._sequences[capacity].pop()
        if not self._sequences[capacity]:
            self._set(capacity, 0)
        return sequence_idx, capacity

    def _set(self, capacity: int, value: int) -> None:
        node = self._leaves + capacity
        while node and self._largest[node] != value:
            self._largest[node] = value
            value = max(value, self._largest[node ^ 1])
            node //= 2


def best_fit_decreasing(sizes: Sequence[int], length: int) -> list[list[int]]:
    """Return the segment indices packed into each sequence. Sizes must be from 1 to ``length``."""
    tree, sequences = CapacityTree(length), []
    for segment_idx in sorted(range(len(sizes)), key=sizes.__getitem__, reverse=True):
        sequence_idx, capacity = tree.take(sizes[segment_idx]) or (
            len(sequences),
            length,
        )
        if sequence_idx == len(sequences):
            sequences.append([])
        sequences[sequence_idx].append(segment_idx)
        if capacity > sizes[segment_idx]:
            tree.put(sequence_idx, capacity - sizes[segment_idx])
    return sequences


def pack_documents(
    docs: DataFrame, tokenizer: Tokenizer, options: PackOptions = PackOptions()
) -> DataFrame:
    """Tokenize and pack documents, returning one ``SEQUENCE_SCHEMA`` row per sequence.

    ``input_ids`` and ``position_ids`` each hold ``length`` integers of the NumPy type ``dtype``.
    Positions restart at each segment, and ``cu_seqlens`` holds the segment boundaries. Entries
    after ``n_tokens`` are padding, with the end-of-text token ID and position 0. For each segment,
    ``doc_numbers`` gives its document's index within the matrix and ``doc_offsets`` gives its start
    offset in that document, so every text can be reconstructed.

    Each document ends with the end-of-text token; a null or empty text produces only that token.
    Invalid UTF-8 is replaced with U+FFFD. All rows are packed, including duplicates and null IDs.
    """
    input_df = select_id_and_text(docs).selectExpr(
        "monotonically_increasing_id() AS row_id",
        "doc_id",
        "make_valid_utf8(text) AS text",
    )
    return input_df.mapInArrow(
        partial(_pack_batches, tokenizer, options), from_arrow_schema(SEQUENCE_SCHEMA)
    )


def write_packed(
    docs: DataFrame,
    path: str,
    tokenizer: Tokenizer,
    options: PackOptions = PackOptions(),
) -> DataFrame:
    """Write packed sequences to a new Parquet directory and read them back. No matrix spans files."""
    pack_documents(docs, tokenizer, options).write.parquet(path)
    return docs.sparkSession.read.parquet(path)


def as_matrix(
    sequences: pa.Table | pa.RecordBatch, column: str = "input_ids"
) -> np.ndarray:
    """Decode the token or position IDs of one or more sequences into a 2D array for training."""
    values = np.frombuffer(
        b"".join(sequences[column].to_pylist()), sequences["dtype"][0].as_py()
    )
    return values.reshape(len(sequences), -1)


def _pack_batches(
    tokenizer: Tokenizer, options: PackOptions, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    codec = tokenizer.open()
    dtype = "<u2" if max(codec.size, options.length) <= 1 << 16 else "<u4"
    documents = (
        _Document(row["row_id"], row["doc_id"], codec.encode(row["text"]).astype(dtype))
        for batch in split_batches(batches)
        for row in batch.to_pylist()
    )
    for pool in _iter_document_pools(
        documents, options.matrix_tokens * options.interleave
    ):
        for matrix_idx in range(min(options.interleave, len(pool))):
            rows = _pack_matrix(
                pool[matrix_idx :: options.interleave],
                options.length,
                codec.end_id,
                dtype,
            )
            for chunk in batched(rows, max(1, _TOKENS_PER_BATCH // options.length)):
                yield pa.RecordBatch.from_pylist(list(chunk), SEQUENCE_SCHEMA)
        pool.clear()


def _iter_document_pools(
    documents: Iterator[_Document], target_tokens: int
) -> Iterator[list[_Document]]:
    pool, n_tokens = [], 0
    for document in documents:
        pool.append(document)
        if (n_tokens := n_tokens + len(document.ids)) >= target_tokens or len(
            pool
        ) == _MAX_POOL_DOCUMENTS:
            yield pool
            pool, n_tokens = [], 0
    yield pool


def _pack_matrix(
    documents: list[_Document], length: int, pad_id: int, dtype: str
) -> Iterator[dict]:
    segments = [
        (doc_number, offset, document.ids[offset : offset + length])
        for doc_number, document in enumerate(documents)
        for offset in range(0, len(document.ids), length)
    ]
    position_range = np.arange(length, dtype=dtype)
    sizes = [len(ids) for _, _, ids in segments]
    for row_idx, segment_indices in enumerate(best_fit_decreasing(sizes, length)):
        doc_numbers, offsets, segment_tokens = zip(
            *(segments[idx] for idx in segment_indices), strict=True
        )
        cu_seqlens = list(accumulate(map(len, segment_tokens), initial=0))
        padding = np.zeros(length - cu_seqlens[-1], dtype)
        positions = [position_range[: len(tokens)] for tokens in segment_tokens]
        yield {
            "matrix_id": documents[0].row_id,
            "row": row_idx,
            "n_tokens": cu_seqlens[-1],
            "doc_ids": [documents[doc_number].doc_id for doc_number in doc_numbers],
            "doc_numbers": doc_numbers,
            "doc_offsets": offsets,
            "cu_seqlens": cu_seqlens,
            "dtype": dtype,
            "input_ids": b"".join([*segment_tokens, np.full_like(padding, pad_id)]),
            "position_ids": b"".join([*positions, padding]),
        }
