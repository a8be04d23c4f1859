"""Detect benchmark passages in training documents by winnowing.

In every window of words, the k-gram with the minimum hash is the fingerprint (Schleimer et al.,
"Winnowing: Local Algorithms for Document Fingerprinting", 2003). The choice depends on the window
alone, so a document that contains a window of a benchmark item also contains its fingerprint. The
two sets of fingerprints are joined, and each hit is verified against the full window, word for word.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, struct

from coursetrail.functions.columns import named_exprs
from coursetrail.llm.arrays import (
    lengths_to_offsets,
    to_list_array,
    concat_ranges,
    slice_by_weight,
    split_batches,
)
from coursetrail.llm.frames import broadcast_ids_if_small, select_id_and_text
from coursetrail.llm.hashing import HashFilter, hash_windows
from coursetrail.llm.words import ALPHANUMERIC, Words
from coursetrail.operators.joins import hybrid_join
from coursetrail.storage.scratch import (
    discarding_intermediates,
    materialize,
    materialize_with_count,
    materialize_with_metrics,
)

_WINDOW_SCHEMA = "item_id string, fingerprint bigint, lead bigint, words array<string>"
_PROBE_SCHEMA = (
    "row bigint, doc_id bigint, text_hash bigint, n_words bigint,"
    " fingerprint bigint, position bigint, first bigint, context array<string>"
)
_WINDOW_SLICE_SQL = "if(start < first, NULL, slice(context, start - first + 1, width))"
_WORDS_PER_BATCH = 1 << 19


@dataclass(frozen=True)
class WinnowingConfig:
    """Minimum match length (``window``) and fingerprint k-gram length (``gram``), in words.

    ``gram`` has no effect on the result: longer k-grams give more fingerprints and fewer false
    positives to verify.
    """

    window: int = 10
    gram: int = 6

    def __post_init__(self) -> None:
        if min(self.window, self.gram) < 1:
            raise ValueError("window and gram must be positive")

    def grams(self, hashes: np.ndarray, width: int) -> tuple[np.ndarray, int]:
        """Return the k-gram hashes for windows of ``width`` words, and the k-gram count per window."""
        gram_size = min(self.gram, width)
        return hash_windows(hashes, gram_size) ^ np.uint64(width), width - gram_size + 1


def measure_contamination(
    docs_df: DataFrame,
    benchmark_df: DataFrame,
    config: WinnowingConfig = WinnowingConfig(),
) -> DataFrame:
    """Measure the word overlap of each row of ``docs_df`` with ``benchmark_df`` (``item_id, text``).

    Words are runs of ASCII letters, digits and non-ASCII characters, with A to Z lower-cased. An
    item shorter than the window counts as one window. A word is a hit if any matching window covers
    it. The result has ``doc_id``, ``text_hash``, ``n_words``, ``n_hit``, the sorted ``items`` as
    strings, and the maximal ``spans`` of hit words, zero-based and end-exclusive.

    Null and empty texts have no words, and long ones are never truncated. Each row is evaluated
    independently, regardless of its id. Rows sharing an ``item_id`` count as one item; an item with
    a null id produces hits but is not listed.
    """
    items_df = benchmark_df.selectExpr(
        "string(item_id) AS item_id", "string(text) AS text"
    )
    windows_df, metrics = materialize_with_metrics(
        items_df.mapInArrow(
            partial(_fingerprint_item_windows, config), _WINDOW_SCHEMA
        ).distinct(),
        count="count(*)",
        widths="collect_set(size(words))",
    )
    bloom_filter = HashFilter.of(windows_df, "fingerprint", metrics["count"])
    scanned_df = materialize(
        select_id_and_text(docs_df)
        .selectExpr(
            "*", "monotonically_increasing_id() AS row", "xxhash64(text) AS text_hash"
        )
        .mapInArrow(
            partial(_scan_documents, config, list(metrics["widths"]), bloom_filter),
            _PROBE_SCHEMA,
        )
    )
    hits_df = _extend_hits(scanned_df, windows_df)
    starts_sql = "filter(hit, (word, i) -> NOT get(hit, i - 1) <=> word - 1)"
    inclusive_ends_sql = "filter(hit, (word, i) -> NOT get(hit, i + 1) <=> word + 1)"
    spans_sql = f"zip_with({starts_sql}, {inclusive_ends_sql}, (a, z) -> named_struct('start', a, 'end', z + 1))"
    return (
        scanned_df.where("fingerprint IS NULL")
        .join(hits_df, "row", "left")
        .selectExpr(
            "doc_id",
            "text_hash",
            "n_words",
            "bigint(ifnull(array_size(hit), 0)) AS n_hit",
            "ifnull(items, array()) AS items",
            f"ifnull({spans_sql}, array()) AS spans",
        )
    )


def drop_contaminated(
    docs_df: DataFrame,
    benchmark_df: DataFrame,
    config: WinnowingConfig = WinnowingConfig(),
) -> DataFrame:
    """Return the rows of ``docs_df``, unchanged, with no hits in :func:`measure_contamination`."""
    with discarding_intermediates(docs_df.sparkSession) as retain:
        contaminated_df = measure_contamination(docs_df, benchmark_df, config).where(
            "n_hit > 0"
        )
        contaminated_keys_df, num_keys = materialize_with_count(
            contaminated_df.select("doc_id", "text_hash").distinct()
        )
        retain(contaminated_keys_df)
    join_condition = expr("doc.doc_id <=> doc_id AND xxhash64(doc.text) = text_hash")
    nested_df = docs_df.select(struct("*").alias("doc"))
    return nested_df.join(
        broadcast_ids_if_small(contaminated_keys_df, num_keys),
        join_condition,
        "left_anti",
    ).select("doc.*")


def winnow(hashes: np.ndarray, window_size: int) -> np.ndarray:
    """Return the positions of the minimum hash in each sliding window, including ties."""
    num_windows = len(hashes) - window_size + 1
    if num_windows < 1:
        return np.empty(0, np.intp)
    min_hashes = hashes[:num_windows].copy()
    for offset in range(1, window_size):
        np.minimum(min_hashes, hashes[offset : offset + num_windows], out=min_hashes)
    is_minimum = np.zeros(len(hashes), bool)
    for offset in range(window_size):
        is_minimum[offset : offset + num_windows] |= (
            hashes[offset : offset + num_windows] == min_hashes
        )
    return np.flatnonzero(is_minimum)


def find_candidate_windows(probes_df: DataFrame, windows_df: DataFrame) -> DataFrame:
    """Return the ``start`` and ``words`` of each candidate window around a matching fingerprint.

    A fingerprint has only a few possible offsets within a window. This bounds the join fan-out per
    probe, even for a phrase that thousands of items share.
    """
    offset_aggs = named_exprs(places="collect_set(struct(lead, size(words) AS width))")
    fingerprints_df = windows_df.groupBy("fingerprint").agg(*offset_aggs)
    return (
        hybrid_join(
            probes_df.where("fingerprint IS NOT NULL"), fingerprints_df, "fingerprint"
        )
        .selectExpr("*", "inline(places)")
        .withColumn("start", expr("position - lead"))
        .selectExpr("row", "start", f"{_WINDOW_SLICE_SQL} AS words")
    )


def _extend_hits(probes_df: DataFrame, windows_df: DataFrame) -> DataFrame:
    """Return the ``hit`` word positions and ``items`` for each ``row`` that matches a full window."""
    window_items_df = windows_df.groupBy("words").agg(
        *named_exprs(holders="collect_set(item_id)")
    )
    hit_positions_sql = "transform(collect_set((start, last)), found -> sequence(found.start, found.last))"
    return (
        hybrid_join(
            find_candidate_windows(probes_df, windows_df), window_items_df, "words"
        )
        .where("holders IS NOT NULL")
        .withColumn("last", expr("start + size(words) - 1"))
        .groupBy("row")
        .agg(
            *named_exprs(
                hit=f"sort_array(array_distinct(flatten({hit_positions_sql})))",
                items="sort_array(array_distinct(flatten(collect_set(holders))))",
            )
        )
    )


def _fingerprint_item_windows(
    config: WinnowingConfig, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield every window of every item with its fingerprint and that k-gram's offset (``lead``)."""
    for batch in split_batches(batches):
        words = Words.split(batch["text"], ALPHANUMERIC)
        hashes = words.hashes()
        word_counts = words.counts()
        widths = np.minimum(word_counts, config.window)
        for width in np.unique(widths[widths > 0]).tolist():
            item_indices = np.flatnonzero(widths == width)
            windows_per_item = word_counts[item_indices] - width + 1
            starts = concat_ranges(words.bounds[item_indices], windows_per_item)
            gram_hashes, grams_per_window = config.grams(hashes, width)
            fingerprint_offsets = sliding_window_view(gram_hashes, grams_per_window)[
                starts
            ].argmin(axis=1)
            yield pa.record_batch(
                {
                    "item_id": batch["item_id"].take(
                        np.repeat(item_indices, windows_per_item)
                    ),
                    "fingerprint": gram_hashes[starts + fingerprint_offsets].view(
                        np.int64
                    ),
                    "lead": fingerprint_offsets,
                    "words": _build_word_lists(
                        words, starts, np.full(len(starts), width)
                    ),
                }
            )


def _scan_documents(
    config: WinnowingConfig,
    widths: Sequence[int],
    bloom_filter: HashFilter,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Yield a null-fingerprint row per document, and a probe row per fingerprint that may match.

    Probe rows include the surrounding words, so hits can be verified without shuffling full texts.
    """
    for batch in split_batches(batches):
        words = Words.split(batch["text"], ALPHANUMERIC)
        hashes = words.hashes()
        doc_columns = {name: batch[name] for name in ("row", "doc_id", "text_hash")}
        doc_columns["n_words"] = pa.array(words.counts())
        nulls = pa.nulls(len(batch), pa.int64())
        null_probe_columns = {"fingerprint": nulls, "position": nulls, "first": nulls}
        null_probe_columns["context"] = pa.nulls(len(batch), pa.list_(pa.utf8()))
        yield pa.record_batch(doc_columns | null_probe_columns)
        for width in widths:
            gram_hashes, grams_per_window = config.grams(hashes, width)
            positions = winnow(gram_hashes, grams_per_window)
            positions = positions[bloom_filter.may_hold(gram_hashes[positions])]
            doc_indices = np.searchsorted(words.bounds, positions, "right") - 1
            doc_starts = words.bounds[doc_indices]
            context_starts = np.maximum(positions - (grams_per_window - 1), doc_starts)
            context_lengths = (
                np.minimum(positions + width, words.bounds[doc_indices + 1])
                - context_starts
            )
            for chunk in slice_by_weight(context_lengths, _WORDS_PER_BATCH):
                probe_columns = {
                    "fingerprint": gram_hashes[positions[chunk]].view(np.int64),
                    "position": positions[chunk] - doc_starts[chunk],
                    "first": context_starts[chunk] - doc_starts[chunk],
                    "context": _build_word_lists(
                        words, context_starts[chunk], context_lengths[chunk]
                    ),
                }
                chunk_doc_columns = {
                    name: column.take(doc_indices[chunk])
                    for name, column in doc_columns.items()
                }
                yield pa.record_batch(chunk_doc_columns | probe_columns)


def _build_word_lists(
    words: Words, starts: np.ndarray, lengths: np.ndarray
) -> pa.ListArray:
    flat_words = words.vocabulary.take(words.codes[concat_ranges(starts, lengths)])
    return to_list_array(flat_words.cast(pa.utf8()), lengths_to_offsets(lengths))
