"""Blockwise suffix sorting with a difference cover.

The suffixes at a sample of positions are ranked first. The sample is a difference cover: for any
two positions, some shift smaller than the period moves both onto sampled positions. Two suffixes
that match over their first period can therefore be ordered by comparing two ranks, however long
their common prefix is, and only the ranks and one bucket are ever in memory (Karkkainen, "Fast BWT
in small space by blockwise suffix sorting", 2007).
"""

from collections.abc import Iterator

import numpy as np

from coursetrail.llm.arrays import is_run_start, sliding_uint64_view
from coursetrail.llm.hashing import mix64

PERIOD = 31
# Every residue modulo the period is the difference of two of these offsets.
DIFFERENCE_COVER = (0, 1, 3, 8, 12, 18)
MAX_BYTES = 1 << 25

_COVER_MASK = np.isin(
    np.add.outer(np.arange(PERIOD), np.arange(PERIOD)) % PERIOD, DIFFERENCE_COVER
)
_SHIFTS = (_COVER_MASK[:, None] & _COVER_MASK).argmax(axis=2)
_COVER_INDEX = np.cumsum(_COVER_MASK[0]) - 1
_KEY_BYTES = 5


class _PartialSuffixOrder:
    """Partially sorted suffixes whose ties are broken by successive sort keys."""

    def __init__(self, suffixes: np.ndarray) -> None:
        self.suffixes = suffixes.copy()
        self.begins = np.arange(len(suffixes)) == 0
        self._tied = np.arange(len(suffixes))

    def tied(self) -> np.ndarray:
        """Return the suffixes that are still tied."""
        return self.suffixes[self._tied]

    def tie_groups(self) -> tuple[np.ndarray, np.ndarray]:
        """Return the start index in :meth:`tied` and the size of each tie group."""
        starts = np.flatnonzero(self.begins[self._tied])
        return starts, np.diff(starts, append=len(self._tied))

    def refine(self, keys: np.ndarray) -> None:
        """Sort each tie group by one key per tied suffix: 8 bytes on the first call, then 5."""
        group_ids = np.cumsum(self.begins[self._tied], dtype=np.uint64) - 1
        keys = group_ids << 8 * _KEY_BYTES | keys.view(np.uint64)
        order = np.argsort(keys)
        self.suffixes[self._tied] = self.tied()[order]
        self.begins[self._tied] = is_group_start = is_run_start(keys[order])
        self._tied = self._tied[~(is_group_start & np.roll(is_group_start, -1))]


class SuffixSorter:
    """Sorts the suffixes of a text of at most ``MAX_BYTES`` using a ranked difference cover sample."""

    def __init__(self, content: np.ndarray) -> None:
        if len(content) > MAX_BYTES:
            raise ValueError(f"At most {MAX_BYTES} bytes can be sorted at once")
        self._size = len(content)
        self._words = sliding_uint64_view(content, padding=PERIOD)
        sample = np.add.outer(
            np.arange(0, self._size + PERIOD, PERIOD), DIFFERENCE_COVER
        ).ravel()
        self._ranks = self._size - 1 - sample
        self._sorted_sample = self._rank_sample(sample[sample < self._size])

    def sorted_buckets(
        self, suffixes: np.ndarray, bucket_size: int
    ) -> Iterator[np.ndarray]:
        """Yield the given suffixes (start offsets) in sorted order, one bucket at a time.

        Bucket boundaries are evenly spaced suffixes of the sample. Suffixes that share their first
        8 bytes always fall in the same bucket.
        """
        num_buckets = -(-len(suffixes) // bucket_size)
        splitter_indices = (
            np.arange(1, num_buckets) * len(self._sorted_sample) // max(num_buckets, 1)
        )
        splitters = self._bytes_at(self._sorted_sample[splitter_indices])
        bucket_ids = np.searchsorted(splitters, self._bytes_at(suffixes))
        for bucket_id in range(num_buckets):
            if len(bucket := suffixes[bucket_ids == bucket_id]):
                ordering = self._by_first_period(bucket)
                while len(ordering.tied()):
                    self._split_at_pivots(ordering)
                yield ordering.suffixes

    def agree(self, left: np.ndarray, right: np.ndarray, length: int) -> np.ndarray:
        """Return whether each pair of suffixes shares its first ``length`` bytes.

        ``length`` must be at least 8, and every suffix must be at least ``length`` bytes long.
        """
        matching = np.arange(len(left))
        for offset in (length - 8, *range(0, length - 8, 8)):
            matching = matching[
                self._words[left[matching] + offset]
                == self._words[right[matching] + offset]
            ]
        return np.bincount(matching, minlength=len(left)) > 0

    def _bytes_at(self, positions: np.ndarray) -> np.ndarray:
        return self._words[positions].byteswap()

    def _by_first_period(self, suffixes: np.ndarray) -> _PartialSuffixOrder:
        ordering = _PartialSuffixOrder(suffixes)
        ordering.refine(self._bytes_at(suffixes))
        for depth in range(8, PERIOD, _KEY_BYTES):
            ordering.refine(
                self._bytes_at(ordering.tied() + depth) >> 64 - 8 * _KEY_BYTES
            )
        return ordering

    def _rank_sample(self, sample: np.ndarray) -> np.ndarray:
        """Rank the sampled suffixes by prefix doubling and return them in sorted order.

        Depths are multiples of the period, so lookups stay within the sample. Positions past the
        end get increasingly negative ranks, so a suffix sorts before longer ones that start with it.
        """
        ordering = self._by_first_period(sample)
        depth = PERIOD
        while True:
            self._ranks[_slots(ordering.suffixes)] = np.cumsum(ordering.begins)
            next_positions = ordering.tied() + depth
            if not len(next_positions):
                return ordering.suffixes
            next_ranks = self._ranks.take(_slots(next_positions), mode="clip")
            ordering.refine(
                np.where(
                    next_positions < self._size,
                    next_ranks,
                    self._size - 1 - next_positions,
                )
                + depth
            )
            depth *= 2

    def _split_at_pivots(self, ordering: _PartialSuffixOrder) -> None:
        """Run one quicksort partition step on all tie groups at once, comparing by sample rank."""
        tied, (starts, sizes) = ordering.tied(), ordering.tie_groups()
        pivot_offsets = (mix64(tied[starts] + sizes) >> 1).view(np.int64) % sizes
        pivots = np.repeat(tied[starts + pivot_offsets], sizes)
        shifts = _SHIFTS[tied % PERIOD, pivots % PERIOD]
        suffix_ranks = self._ranks[_slots(tied + shifts)]
        pivot_ranks = self._ranks[_slots(pivots + shifts)]
        ordering.refine(np.sign(suffix_ranks - pivot_ranks) + 1)


def _slots(positions: np.ndarray) -> np.ndarray:
    """Map sampled text positions to their indices in the sample."""
    periods = positions // PERIOD
    return periods * len(DIFFERENCE_COVER) + _COVER_INDEX[positions - periods * PERIOD]
