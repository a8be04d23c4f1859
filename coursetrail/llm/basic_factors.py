"""Find periodic runs in a batch of sequences using a dictionary of basic factors.

A basic factor is a substring whose length is a power of two, and the dictionary gives equal factors
the same integer name (Crochemore et al., "New simple efficient algorithms computing powers and runs
in strings", 2014). A run with a period in ``[width, 2 * width)`` starts with a factor of that width
which recurs one period later. The later occurrences of a factor in that distance range form one
arithmetic progression, and regardless of its length, only three of its terms can be the period.
"""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np

from coursetrail.llm.arrays import is_run_start

_UNIQUE = -1


class PeriodicRuns(NamedTuple):
    """Maximal periodic substrings, sorted by start and then by period."""

    starts: np.ndarray
    lengths: np.ndarray
    periods: np.ndarray


class Occurrences(NamedTuple):
    """Start positions of the repeated factors of one width, sorted by name and then by position."""

    width: int
    names: np.ndarray
    places: np.ndarray

    def proposals(self) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield the start positions and periods of candidate runs.

        A progression of three or more later occurrences means that the factor is itself periodic and
        occurs in overlapping chains. A longer period must then point either to the first occurrence
        in another chain, or to the one at the same distance from its chain's end as this one.
        """
        stride = int(self.places.max()) + 2 * self.width + 1
        keys = self.names * stride + self.places
        gaps = np.diff(keys, append=keys[-1] + stride)
        anchors = np.flatnonzero(gaps < 2 * self.width)
        first = np.searchsorted(keys, keys[anchors] + self.width)
        last = np.searchsorted(keys, keys[anchors] + 2 * self.width) - 1
        anchors, first, last = (
            index[first <= last] for index in (anchors, first, last)
        )
        chain_ends = np.flatnonzero(2 * gaps > self.width)
        steps_to_end = chain_ends[np.searchsorted(chain_ends, anchors)] - anchors
        aligned = chain_ends[np.searchsorted(chain_ends, first)] - steps_to_end
        is_interior = (first < aligned) & (aligned < last)
        for term, is_new in (
            (first, slice(None)),
            (aligned, is_interior),
            (last, first < last),
        ):
            positions = self.places[anchors[is_new]]
            yield positions, self.places[term[is_new]] - positions


class BasicFactors:
    """A dictionary of basic factors over concatenated sequences.

    Only factors that repeat within their own sequence are named, so ordinary prose needs only a few
    doubling rounds. Each width that has repeated factors uses four bytes per symbol.
    """

    def __init__(self, symbols: np.ndarray, sequence_ids: np.ndarray) -> None:
        self._keys = sequence_ids.astype(np.int64) * (len(symbols) + 1) + symbols
        self._names: list[np.ndarray] = []

    def doubling(self) -> Iterator[Occurrences]:
        """Yield the repeated factors of width 1, 2, 4 and so on, naming each from its two halves."""
        size, width = len(self._keys), 1
        keys, positions = self._keys, np.arange(size)
        while True:
            order = np.argsort(keys, kind="stable")
            is_group_start = is_run_start(keys[order])
            is_repeated = ~(is_group_start & np.append(is_group_start[1:], True))
            if not is_repeated.any():
                return
            occurrences = Occurrences(
                width,
                np.cumsum(is_group_start)[is_repeated],
                positions[order[is_repeated]],
            )
            names = np.full(size + 1, _UNIQUE, np.int32)
            names[occurrences.places] = occurrences.names
            self._names.append(names)
            yield occurrences
            positions = positions[
                (names[positions] != _UNIQUE) & (names[positions + width] != _UNIQUE)
            ]
            keys = (
                names[positions].astype(np.int64) * (size + 1)
                + names[positions + width]
            )
            width *= 2

    def equal(self, level: int, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Return whether the factors of width ``2 ** level`` at two distinct positions are equal."""
        names = self._names[level]
        return (names[left] == names[right]) & (names[left] != _UNIQUE)

    def common_lengths(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Return the longest common prefix length for each pair of distinct positions.

        :meth:`doubling` must have been exhausted first, so that all widths are named.
        """
        lengths = np.zeros(len(left), np.int64)
        for level in reversed(range(len(self._names))):
            lengths[self.equal(level, left + lengths, right + lengths)] += 1 << level
        return lengths


def find_runs(
    symbols: np.ndarray,
    sequence_ids: np.ndarray,
    min_length: int = 2,
    min_exponent: float = 2,
) -> PeriodicRuns:
    """Find all runs spanning at least ``min_length`` symbols and ``min_exponent`` smallest periods.

    ``sequence_ids`` gives each symbol's sequence and must be in ascending order. Symbols must be
    integers from 0 up to ``len(symbols)``, and ``min_exponent`` must be at least 2.
    """
    factors = BasicFactors(symbols, sequence_ids)
    candidates = [np.empty((2, 0), np.int64)]
    for occurrences in factors.doubling():
        for positions, periods in occurrences.proposals():
            is_left_maximal = ~factors.equal(0, positions - 1, positions + periods - 1)
            candidates.append(
                np.stack([positions[is_left_maximal], periods[is_left_maximal]])
            )
    starts, periods = np.concatenate(candidates, axis=1)
    lengths = periods + factors.common_lengths(starts, starts + periods)
    is_long_enough = lengths >= np.maximum(min_length, min_exponent * periods)
    return _deduplicate_runs(
        starts[is_long_enough], lengths[is_long_enough], periods[is_long_enough]
    )


def _deduplicate_runs(
    starts: np.ndarray, lengths: np.ndarray, periods: np.ndarray
) -> PeriodicRuns:
    """Keep the smallest period for each run, since candidates may also include its multiples."""
    order = np.lexsort((periods, lengths, starts))
    order = order[is_run_start(starts[order]) | is_run_start(lengths[order])]
    order = order[np.lexsort((periods[order], starts[order]))]
    return PeriodicRuns(starts[order], lengths[order], periods[order])
