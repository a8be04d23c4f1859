"""MinHash signatures and exact Jaccard similarity for sets of word shingles."""

import math
from dataclasses import dataclass
from functools import cached_property
from itertools import accumulate, pairwise

import numpy as np
import pyarrow as pa

from coursetrail.llm.arrays import (
    is_run_start,
    lengths_to_offsets,
    concat_ranges,
    sum_segments,
)
from coursetrail.llm.hashing import combine_hashes, hash_windows, mix64
from coursetrail.llm.words import NON_BLANK, Words

COORDINATES_PER_WORD = 32
"""Number of sketch coordinates packed into a 64-bit word, at two bits each."""
LOW_BITS = 0x5555_5555_5555_5555

_BITS_PER_SHINGLE = 4
_BITMAP_THRESHOLD = 64


@dataclass(frozen=True)
class MinHashConfig:
    """Similarity threshold and signature parameters for near-duplicate detection."""

    shingle_words: int = 5
    percent: int = 80
    """Minimum Jaccard similarity of two shingle sets, as a percentage."""
    coordinates: int = 96
    miss_probability: float = 1e-5
    """Maximum false-negative rate of the signature filter for a pair exactly at ``percent``."""
    minima_per_coordinate: int = 1
    """Increase this if shingles are so short, or the corpus so large, that few are rare."""

    def __post_init__(self) -> None:
        if (
            min(self.shingle_words, self.minima_per_coordinate) < 1
            or not 0 < self.percent <= 100
        ):
            raise ValueError(
                "Sizes must be positive, and percent must lie between 1 and 100"
            )
        if self.coordinates % COORDINATES_PER_WORD or self.min_matches < 1:
            raise ValueError(
                f"Take a larger multiple of {COORDINATES_PER_WORD} coordinates"
            )

    @property
    def min_matches(self) -> int:
        """The highest threshold on matching coordinates that satisfies ``miss_probability``."""
        n = self.coordinates
        p = (self.percent / 100) ** self.minima_per_coordinate
        binomial_cdf = accumulate(
            math.comb(n, k) * p**k * (1 - p) ** (n - k) for k in range(n)
        )
        return sum(probability <= self.miss_probability for probability in binomial_cdf)

    def shingle_sets(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return each text's distinct shingle hashes as a flat array with per-text offsets."""
        words = Words.split(texts, NON_BLANK)
        padded, starts, offsets = self._lay_out(words, words.hashes())
        return _deduplicate_shingles(
            hash_windows(padded, self.shingle_words)[starts], offsets
        )

    def signatures(self, shingles: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Compute MinHash signatures, one row per shingle set.

        Each coordinate has its own hash functions, so a value also identifies its coordinate.
        """
        shape = (self.coordinates, self.minima_per_coordinate)
        multipliers = mix64(np.arange(math.prod(shape))).reshape(shape) | 1
        non_empty = np.flatnonzero(np.diff(offsets))
        values = np.zeros((self.coordinates, len(offsets) - 1), np.uint64)
        permuted = np.empty_like(shingles)
        for coordinate, factors in zip(values, multipliers, strict=True):
            for factor in factors:
                np.multiply(shingles, factor, out=permuted)
                min_hashes = np.minimum.reduceat(permuted, offsets[non_empty])
                coordinate[non_empty] = combine_hashes(
                    coordinate[non_empty], min_hashes
                )
        return np.ascontiguousarray(mix64(values).T)

    def exact_sets(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Like :meth:`shingle_sets`, but return small collision-free ids instead of hashes."""
        words = Words.split(texts, NON_BLANK)
        padded, starts, offsets = self._lay_out(words, words.codes + 1)
        shingles = padded[starts]
        for step in range(1, self.shingle_words):
            extended_shingles = pa.array(
                shingles * (len(words.vocabulary) + 1) + padded[starts + step]
            )
            shingles = (
                extended_shingles.dictionary_encode().indices.to_numpy().astype(np.intp)
            )
        return _deduplicate_shingles(shingles, offsets)

    def _lay_out(self, words: Words, values: np.ndarray) -> tuple[np.ndarray, ...]:
        """Return word values zero-padded after each text, shingle starts and per-text offsets."""
        padding = self.shingle_words - 1
        word_counts = words.counts()
        text_offsets = lengths_to_offsets(word_counts + padding)
        padded = np.zeros(text_offsets[-1], values.dtype)
        padded[concat_ranges(text_offsets[:-1], word_counts)] = values
        shingle_counts = np.maximum(word_counts - padding, word_counts > 0)
        return (
            padded,
            concat_ranges(text_offsets[:-1], shingle_counts),
            lengths_to_offsets(shingle_counts),
        )


class SimilarityComparator:
    """Compares texts within a batch using their signatures and exact shingle sets."""

    def __init__(
        self, config: MinHashConfig, texts: pa.Array, signatures: np.ndarray
    ) -> None:
        self._percent = config.percent
        self._min_matches = config.min_matches
        self._signatures = signatures
        self._shingles, self._bounds = config.exact_sets(texts)
        self._sizes = np.diff(self._bounds)
        doc_freqs = np.bincount(self._shingles)
        self._shared = sum_segments(
            (doc_freqs[self._shingles] > 1).astype(np.int64), self._bounds
        )
        self._held = np.zeros(len(doc_freqs), np.int32)

    def similar(self, query: int, candidates: np.ndarray) -> np.ndarray:
        """Return the candidates that meet both the signature match and exact Jaccard thresholds."""
        candidates = self._reaching(
            query, candidates, np.minimum(self._shared[candidates], self._shared[query])
        )
        if len(candidates) >= _BITMAP_THRESHOLD:
            candidates = self._reaching(
                query, candidates, self._most_in_common(query, candidates)
            )
        match_counts = np.count_nonzero(
            self._signatures[candidates] == self._signatures[query], axis=1
        )
        candidates = candidates[match_counts >= self._min_matches]
        return self._reaching(query, candidates, self.intersections(query, candidates))

    def intersections(self, query: int, candidates: np.ndarray) -> np.ndarray:
        """Return the exact number of shingles that each candidate shares with ``query``."""
        query_shingles = self._shingles[self._bounds[query] : self._bounds[query + 1]]
        sizes = self._sizes[candidates]
        self._held[query_shingles] = 1
        in_query = self._held[
            self._shingles[concat_ranges(self._bounds[candidates], sizes)]
        ]
        self._held[query_shingles] = 0
        return sum_segments(in_query, lengths_to_offsets(sizes)).astype(np.int64)

    def _most_in_common(self, query: int, candidates: np.ndarray) -> np.ndarray:
        """Return an upper bound on the size of each candidate's intersection with ``query``.

        Each bit in which two bitmaps differ implies a shingle that is in only one of the sets.
        Templated texts collide often enough to pass the match threshold. This bound has no false
        negatives, is much more selective, and costs a small fraction of a full comparison.
        """
        diff_bits = self._bitmaps.take(candidates, axis=0)
        diff_bits ^= self._bitmaps[query]
        hamming_distances = np.bitwise_count(diff_bits).sum(axis=1, dtype=np.int64)
        return (self._sizes[query] + self._sizes[candidates] - hamming_distances) // 2

    @cached_property
    def _bitmaps(self) -> np.ndarray:
        """One bitmap per set; each bit is the parity of the number of shingles mapped to it."""
        num_sets = len(self._sizes)
        num_bits = 64 * (1 + _BITS_PER_SHINGLE * len(self._shingles) // (64 * num_sets))
        counts = np.zeros(num_sets * num_bits, np.uint8)
        bit_positions = np.repeat(np.arange(num_sets) * num_bits, self._sizes)
        bit_positions += self._shingles % num_bits
        np.add.at(counts, bit_positions, np.uint8(1))
        return np.packbits(counts & 1).view(np.uint64).reshape(num_sets, -1)

    def _reaching(
        self, query: int, candidates: np.ndarray, intersection_sizes: np.ndarray
    ) -> np.ndarray:
        union_sizes = self._sizes[query] + self._sizes[candidates] - intersection_sizes
        return candidates[100 * intersection_sizes >= self._percent * union_sizes]


def _deduplicate_shingles(
    shingles: np.ndarray, offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    for start, stop in pairwise(offsets.tolist()):
        shingles[start:stop].sort()
    is_first = is_run_start(shingles)
    is_first[offsets[offsets < len(shingles)]] = True
    return shingles[is_first], lengths_to_offsets(is_first)[offsets]


def hash_shingle_sets(shingles: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Return a 128-bit digest of each full shingle set, as two 64-bit columns."""
    return np.stack(
        [sum_segments(mix64(shingles, seed), offsets) for seed in (1, 2)], axis=1
    )


def compute_sketches(signatures: np.ndarray) -> np.ndarray:
    """Pack the low two bits of each coordinate. A sketch mismatch implies a signature mismatch."""
    bit_fields = (signatures & 3).reshape(len(signatures), -1, COORDINATES_PER_WORD)
    return np.bitwise_or.reduce(
        bit_fields << np.arange(0, 64, 2, dtype=np.uint64), axis=2
    )


def count_sketch_mismatches(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Count the coordinates in which two sketches differ, for each pair of rows."""
    diff_bits = left ^ right
    return sum(
        np.bitwise_count((diff_bits | diff_bits >> 1) & LOW_BITS).T.astype(np.int32)
    )
