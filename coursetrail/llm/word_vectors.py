"""Random-indexing word vectors and document-level pooling.

Each token has a sparse index vector of random signs. Its word vector is the sum of its neighbours'
index vectors across the corpus (Sahlgren, "An Introduction to Random Indexing", 2005). Tokens are
case-sensitive words and runs of punctuation. They are hashed into a fixed number of slots, so the
table size is independent of the corpus. Only tokens with the same word shape can collide.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col

from coursetrail.llm.arrays import (
    is_run_start,
    matrix_to_list_array,
    split_batches,
    sum_segments,
    flatten_text_bytes,
)
from coursetrail.llm.hashing import hash_strings, mix64
from coursetrail.llm.words import Words, build_byte_class_table

_TOKEN_BYTE_CLASSES = build_byte_class_table(
    rb"[0-9A-Za-z\x80-\xFF]", rb"[^\x20\x09-\x0D]"
)
_FIRST_BYTE_CLASSES = np.frombuffer(
    build_byte_class_table(rb"[a-z\x80-\xFF]", rb"[0-9]", rb"[A-Z]"), np.uint8
)
_CAPITAL, _SHAPES = 3, 5
_SIGNS = (1, -1, 1, -1)
_LAGS = (1, 2)


@dataclass(frozen=True)
class RandomIndexingConfig:
    """Embedding table size and context window settings for random indexing."""

    dimensions: int = 48
    slots_per_shape: int = 8192
    window: int = 2
    seed: int = 0

    @property
    def shape(self) -> tuple[int, int]:
        """The table shape as ``(slots, dimensions)``."""
        return _SHAPES * self.slots_per_shape, self.dimensions

    def slots(self, words: Words) -> np.ndarray:
        """Hash tokens to slots by word shape: punctuation, lowercase, digits, Title or UPPER."""
        data, offsets = flatten_text_bytes(words.vocabulary)
        shape_ids = _FIRST_BYTE_CLASSES[data[offsets[:-1]]].astype(np.int64)
        shape_ids += (shape_ids == _CAPITAL) & (
            _FIRST_BYTE_CLASSES[data[offsets[1:] - 1]] == _CAPITAL
        )
        hash_buckets = (hash_strings(words.vocabulary) % self.slots_per_shape).view(
            np.int64
        )
        return (shape_ids * self.slots_per_shape + hash_buckets)[words.codes]

    def index_vectors(self) -> list[tuple[int, np.ndarray]]:
        """Return the sparse index vectors as ``(sign, dimension index per slot)`` pairs."""
        dim_indices = (
            mix64(np.arange(len(_SIGNS) * self.shape[0]), self.seed) % self.dimensions
        )
        return list(
            zip(
                _SIGNS, dim_indices.view(np.int64).reshape(len(_SIGNS), -1), strict=True
            )
        )


@dataclass(frozen=True)
class WordVectors:
    """Unit-length word vectors, stored one row per dimension. Slots with no context are zero."""

    indexing: RandomIndexingConfig
    table: np.ndarray

    @classmethod
    def learn(
        cls, docs: DataFrame, indexing: RandomIndexingConfig = RandomIndexingConfig()
    ) -> "WordVectors":
        """Fit vectors on the corpus and remove their common component (mostly function words)."""
        sums = compute_context_sums(docs, indexing).astype(np.float64)
        normalized = _l2_normalize(sums)
        centred = normalized - _l2_normalize(sums.sum(axis=0)) * sums.any(
            axis=1, keepdims=True
        )
        return cls(indexing, np.ascontiguousarray(_l2_normalize(centred).T, np.float32))

    @property
    def emphasis(self) -> np.ndarray:
        """Feature weights for :meth:`pool`, scaled so each vector counts as much as one scalar."""
        dimensions = len(self.table)
        return np.repeat([dimensions**-0.5, 1], [2 * dimensions, len(_LAGS) + 2])

    def pool(self, texts: pa.Array) -> np.ndarray:
        """Pool token vectors into one feature row per text, or zeros if it has no tokens.

        The features are the mean and standard deviation of each dimension, the mean cosine
        similarity at lags 1 and 2, the ratio of distinct slots to tokens, and the log token count.
        """
        words = Words.split(texts, _TOKEN_BYTE_CLASSES, fold_case=False)
        slots = self.indexing.slots(words)
        text_indices = words.owners()
        counts = words.counts()

        def mean_per_text(values: np.ndarray) -> np.ndarray:
            return sum_segments(values, words.bounds) / np.maximum(counts, 1)

        features = []
        similarities = {lag: np.zeros(len(slots), np.float32) for lag in _LAGS}
        for dimension in self.table:
            values = dimension.take(slots)
            means = mean_per_text(values)
            features += (
                means,
                np.sqrt(np.maximum(mean_per_text(values * values) - means**2, 0)),
            )
            for lag, dot_products in similarities.items():
                dot_products[lag:] += values[lag:] * values[:-lag]
        for lag, dot_products in similarities.items():
            dot_products[lag:] *= text_indices[lag:] == text_indices[:-lag]
            features.append(mean_per_text(dot_products))
        distinct_mask = is_run_start(
            np.sort(text_indices * self.table.shape[1] + slots)
        ).astype(np.float32)
        return np.stack(
            [*features, mean_per_text(distinct_mask), np.log1p(counts)], axis=1
        )


def compute_context_sums(docs: DataFrame, indexing: RandomIndexingConfig) -> np.ndarray:
    """Sum the index vectors of each slot's context tokens across the corpus."""
    sum_exprs = (
        F.sum(col("sums")[dimension]) for dimension in range(indexing.dimensions)
    )
    slot_sums = (
        docs.selectExpr("string(text) AS text")
        .mapInArrow(partial(_sum_contexts, indexing), "slot bigint, sums array<bigint>")
        .groupBy("slot")
        .agg(array(*sum_exprs).alias("sums"))
        .toArrow()
    )
    sums = np.zeros(indexing.shape, np.int64)
    values = slot_sums["sums"].combine_chunks().flatten().to_numpy()
    sums[slot_sums["slot"].to_numpy()] = values.reshape(-1, indexing.dimensions)
    return sums


def _sum_contexts(
    indexing: RandomIndexingConfig, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    index_vectors = indexing.index_vectors()
    sums = np.zeros(indexing.shape, np.int64)
    for batch in split_batches(batches):
        words = Words.split(batch["text"], _TOKEN_BYTE_CLASSES, fold_case=False)
        slots = indexing.slots(words)
        text_indices = words.owners()
        for distance in range(1, indexing.window + 1):
            same_text = text_indices[distance:] == text_indices[:-distance]
            pair = slots[:-distance][same_text], slots[distance:][same_text]
            for target_slots, context_slots in (pair, pair[::-1]):
                row_offsets = target_slots * indexing.dimensions
                for sign, dim_indices in index_vectors:
                    np.add.at(
                        sums.reshape(-1),
                        row_offsets + dim_indices.take(context_slots),
                        sign,
                    )
    nonzero_slots = np.flatnonzero(sums.any(axis=1))
    yield pa.record_batch(
        {"slot": nonzero_slots, "sums": matrix_to_list_array(sums[nonzero_slots])}
    )


def _l2_normalize(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.maximum(np.linalg.norm(vectors, axis=-1, keepdims=True), 1e-9)
