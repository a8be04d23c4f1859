"""NumPy and Arrow helpers for code that runs inside Spark tasks."""

from collections.abc import Iterable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SLICE_BYTES = 1 << 20


def slice_by_weight(weights: np.ndarray, limit: int) -> Iterator[slice]:
    """Return consecutive slices whose total weight, excluding the last element, is below ``limit``."""
    slice_ids = (np.cumsum(weights, dtype=np.int64) - weights) // limit
    offsets = [*find_run_starts(slice_ids).tolist(), len(weights)]
    return (slice(start, stop) for start, stop in pairwise(offsets))


def slice_by_text_bytes(
    texts: pa.Array, max_bytes: int = SLICE_BYTES
) -> Iterator[slice]:
    """Return slices of about ``max_bytes``, keeping working memory independent of Spark's batch size."""
    return slice_by_weight(pc.binary_length(texts).fill_null(0).to_numpy(), max_bytes)


def split_batches(
    batches: Iterable[pa.RecordBatch],
    column: str = "text",
    max_bytes: int = SLICE_BYTES,
) -> Iterator[pa.RecordBatch]:
    """Split batches so that each holds about ``max_bytes`` of ``column``."""
    for batch in batches:
        for row_slice in slice_by_text_bytes(batch[column], max_bytes):
            yield batch[row_slice]


def flatten_text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of all texts and their offsets. Nulls are treated as empty."""
    texts = texts.cast(pa.large_binary()).fill_null(b"")
    _, offset_buffer, data_buffer = texts.buffers()
    offsets = np.frombuffer(offset_buffer, np.int64, len(texts) + 1, 8 * texts.offset)
    return (
        np.frombuffer(data_buffer or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def sliding_uint64_view(data: np.ndarray, padding: int = 0) -> np.ndarray:
    """Return a view whose element ``i`` is bytes ``i`` to ``i + 7`` as a little-endian uint64.

    The view has ``len(data) + padding`` elements; bytes past the end read as zero.
    """
    padded = np.concatenate([data, np.zeros(padding + 8, np.uint8)])
    return np.ndarray((len(data) + padding,), "<u8", padded, strides=(1,))


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Return the start offset of each consecutive segment, followed by the end offset of the last."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the indices ``start, ..., start + length - 1`` of all ranges."""
    offsets = lengths_to_offsets(lengths)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], lengths)


def is_run_start(values: np.ndarray) -> np.ndarray:
    """Return a mask marking the first element and each one that differs from its predecessor."""
    mask = np.ones(len(values), bool)
    np.not_equal(values[1:], values[:-1], out=mask[1:])
    return mask


def find_run_starts(values: np.ndarray) -> np.ndarray:
    """Return the start index of each run of equal values."""
    return np.flatnonzero(is_run_start(values))


def sum_segments(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Sum each segment along the last axis. Empty segments sum to zero."""
    sums = np.zeros((*values.shape[:-1], len(offsets) - 1), values.dtype)
    non_empty = np.flatnonzero(np.diff(offsets))
    if len(non_empty):
        sums[..., non_empty] = np.add.reduceat(values, offsets[non_empty], axis=-1)
    return sums


def to_list_array(values: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.ListArray:
    """Build an Arrow list array with one list per segment of ``values``."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def matrix_to_list_array(matrix: np.ndarray) -> pa.ListArray:
    """Build an Arrow list array with one list per matrix row."""
    return to_list_array(matrix.ravel(), np.arange(len(matrix) + 1) * matrix.shape[1])


def rebatch_by_key(
    batches: Iterable[pa.RecordBatch],
    key: str,
    min_size: int,
    size_column: str | None = None,
) -> Iterator[pa.RecordBatch]:
    """Rebatch input sorted by ``key``, splitting at the first key boundary after ``min_size`` rows.

    If ``size_column`` is given, ``min_size`` is measured in bytes of that column instead of rows.
    """
    pending = None
    for batch in batches:
        pending = batch if pending is None else pa.concat_batches([pending, batch])
        starts = offsets = find_run_starts(pending[key].to_numpy())
        if size_column:
            offsets = lengths_to_offsets(
                pc.binary_length(pending[size_column]).to_numpy()
            )[starts]
        first_group = 0
        while (
            next_group := np.searchsorted(offsets, offsets[first_group] + min_size)
        ) < len(starts):
            yield pending[starts[first_group] : starts[next_group]]
            first_group = next_group
        pending = pending[starts[first_group] :]
    if pending is not None:
        yield pending
