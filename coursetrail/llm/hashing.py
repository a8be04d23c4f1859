"""Vectorised 64-bit hash functions and a size-bounded Bloom filter."""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from coursetrail.llm.arrays import concat_ranges, sum_segments, flatten_text_bytes

# The multipliers of the SplitMix64 generator.
_GOLDEN = 0x9E3779B97F4A7C15
_FIRST = 0xBF58476D1CE4E5B9
_SECOND = 0x94D049BB133111EB


def mix64(values: np.ndarray, seed: int = 0) -> np.ndarray:
    """Apply a seeded pseudorandom bijection to 64-bit integers."""
    mixed = values.astype(np.uint64)
    mixed += np.uint64((seed + 1) * _GOLDEN % 2**64)
    for shift, multiplier in ((30, _FIRST), (27, _SECOND)):
        mixed ^= mixed >> np.uint64(shift)
        mixed *= np.uint64(multiplier)
    mixed ^= mixed >> np.uint64(31)
    return mixed


def combine_hashes(hashes: np.ndarray, next_hashes: np.ndarray) -> np.ndarray:
    """Combine each sequence hash with the hash of its next element."""
    return hashes * np.uint64(_GOLDEN) + next_hashes


def hash_strings(strings: pa.Array) -> np.ndarray:
    """Return a 64-bit hash of each string."""
    text_bytes, offsets = flatten_text_bytes(strings)
    byte_positions = concat_ranges(np.zeros(len(strings), np.int64), np.diff(offsets))
    return mix64(sum_segments(mix64(byte_positions << 8 | text_bytes), offsets))


def hash_windows(hashes: np.ndarray, width: int) -> np.ndarray:
    """Hash the window of ``width`` elements starting at each position, zero-padding at the end."""
    padded = np.concatenate([hashes, np.zeros(width - 1, np.uint64)])
    window_hashes = padded[: len(hashes)]
    for offset in range(1, width):
        window_hashes = combine_hashes(
            window_hashes, padded[offset : offset + len(hashes)]
        )
    return mix64(window_hashes)


@dataclass(frozen=True)
class HashFilter:
    """A Bloom filter for pruning non-matching rows before an exact join.

    It has no false negatives. Its size is bounded, so a very large set only raises the false
    positive rate.
    """

    blocks: np.ndarray

    @classmethod
    def of(
        cls, df: DataFrame, column: str, expected_count: int, max_bytes: int = 8 << 20
    ) -> "HashFilter":
        """Build the filter on the executors from a bigint column of about ``expected_count`` hashes."""
        num_blocks = max(1, min(expected_count, max_bytes // 8))
        bitmask_sql = " | ".join(
            f"shiftleft(1L, int({column} >> {shift} & 63))" for shift in (0, 6)
        )
        populated_blocks = (
            df.groupBy(expr(f"({column} >>> 12) % {num_blocks} AS block"))
            .agg(expr(f"bit_or({bitmask_sql}) AS bits"))
            .toArrow()
        )
        blocks = np.zeros(num_blocks, np.int64)
        blocks[populated_blocks["block"].to_numpy()] = populated_blocks[
            "bits"
        ].to_numpy()
        return cls(blocks.view(np.uint64))

    def may_hold(self, hashes: np.ndarray) -> np.ndarray:
        """Return a membership mask for ``hashes``, which may include false positives."""
        block = self.blocks[((hashes >> 12) % len(self.blocks)).view(np.int64)]
        return (block >> (hashes & 63) & block >> (hashes >> 6 & 63) & 1).astype(bool)
