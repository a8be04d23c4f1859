"""Exact substring deduplication using suffix arrays over shards of the corpus.

A *window* is a substring of ``length`` bytes. All occurrences of a window must end up in the same
suffix array, and each array must fit in a single task, so the corpus is sharded by content:

1. A window's *anchor* is its minimizer: the short substring with the smallest hash. Equal windows
   have equal anchors. Adjacent windows usually share an anchor and are shuffled as one *piece*.
2. Pieces whose anchor is unique in the corpus contain no duplicates, so their text is not shuffled.
   The rest are partitioned into shards by anchor.
3. Each shard's suffixes are sorted, which makes equal windows adjacent. Every occurrence after the
   first is a duplicate.
4. A hot anchor with too many pieces is salted across several shards. The first occurrences from
   each shard are re-sharded with progressively longer anchors until each anchor fits in one shard.
"""

import logging
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, xxhash64

from coursetrail.functions.columns import named_exprs
from coursetrail.llm.arrays import (
    is_run_start,
    lengths_to_offsets,
    sliding_uint64_view,
    to_list_array,
    concat_ranges,
    slice_by_weight,
    split_batches,
    sum_segments,
    flatten_text_bytes,
    rebatch_by_key,
)
from coursetrail.llm.frames import (
    grouped_by,
    select_id_and_text,
    with_shuffle_cleanup,
    get_shuffle_partitions,
    with_sized_shuffle_partitions,
)
from coursetrail.llm.hashing import combine_hashes, mix64
from coursetrail.llm.suffix_array import MAX_BYTES, SuffixSorter
from coursetrail.operators.joins import lookup_join, salt_hot_keys, union_all
from coursetrail.storage.scratch import (
    drop_materialized,
    materialize,
    materialize_with_count,
    materialize_with_metrics,
)

logger = logging.getLogger(__name__)

# ``doc, tie`` identify and order a document. A piece contains ``windows`` windows beginning at byte
# ``start``, and ``lead`` is the byte offset of its anchor relative to ``start``.
_DOCUMENT_KEYS = ["doc", "tie"]
_POSITION_SCHEMA = "doc bigint, tie bigint, start bigint, windows bigint, lead bigint"
_CLEANED_SCHEMA = (
    "doc_id bigint, n_bytes bigint, n_removed bigint,"
    " spans array<struct<start: bigint, end: bigint>>, kept binary"
)
_SEGMENT_BYTES = 1 << 16
_ANCHOR_BATCH_BYTES = 1 << 16
_POSITION_BITS = 20
_WIDTH_REDUCTION_FACTOR = 4


@dataclass(frozen=True)
class PassageSearchConfig:
    """Search settings. Only ``length``, the minimum passage size in bytes, affects the result."""

    length: int = 100
    shard_bytes: int = 1 << 21
    """Approximate bytes of text per suffix array."""
    bucket_suffixes: int = 1 << 16
    """Approximate number of suffixes sorted at a time."""

    def __post_init__(self) -> None:
        if not 8 <= self.length <= _SEGMENT_BYTES:
            raise ValueError(f"length must lie between 8 and {_SEGMENT_BYTES}")
        if not 0 < self.shard_bytes <= MAX_BYTES // 8 or self.bucket_suffixes < 1:
            raise ValueError(
                f"Sizes must be positive, and shard_bytes at most {MAX_BYTES // 8}"
            )

    @property
    def anchor_bytes(self) -> int:
        """Anchor size: long enough to rarely match by chance, short enough for many windows to share."""
        return max(8, self.length // 32 * 8)

    @property
    def max_lead(self) -> int:
        """Maximum offset of an anchor within its window."""
        return self.length - self.anchor_bytes

    @property
    def anchor_pieces(self) -> int:
        """Number of pieces one anchor may contribute to a shard, a small fraction of its size."""
        return max(4, self.shard_bytes // (16 * (self.length + self.max_lead // 2)))


def remove_repeated_passages(
    docs: DataFrame,
    config: PassageSearchConfig = PassageSearchConfig(),
    whole_characters: bool = False,
) -> DataFrame:
    """Remove from each row the bytes covered by a window that also occurs earlier in the corpus.

    Earlier means in a document with a smaller ``doc_id``, or at a lower offset in the same one.
    Windows are taken from the UTF-8 input, may overlap, and never cross documents. The result has
    ``doc_id``, ``n_bytes``, ``n_removed``, the maximal removed ``spans`` (end-exclusive), and the
    ``kept`` bytes, in which a removal may have split a character. With ``whole_characters``,
    partially covered characters are retained so that ``kept`` can be cast to a string.

    Null text is treated as empty, and null IDs sort last. Rows with the same ID and text count as
    one document and get the same result. Different texts with the same ID are ordered by hash.
    Very long texts are searched in full.
    """
    texts = select_id_and_text(docs).selectExpr(
        "doc_id",
        f"ifnull(doc_id, {2**63 - 1}) AS doc",
        "xxhash64(text) AS tie",
        "binary(text) AS content",
    )
    segments = _split_into_segments(texts, config.length)
    anchors, metrics = materialize_with_metrics(
        segments.mapInArrow(
            partial(_find_anchors, config), f"{_POSITION_SCHEMA}, anchor bigint"
        ),
        piece_bytes=f"ifnull(sum(windows + {config.length - 1}), 0)",
    )
    spark = docs.sparkSession
    default_partitions = get_shuffle_partitions(docs)
    with with_shuffle_cleanup(spark), with_sized_shuffle_partitions(
        spark, metrics["piece_bytes"]
    ):
        duplicates = union_all(list(_find_repeated_windows(segments, anchors, config)))
        texts_with_removals = _with_removals(
            texts, duplicates, config, default_partitions
        )
    return texts_with_removals.mapInArrow(
        partial(_remove_spans, whole_characters), _CLEANED_SCHEMA
    )


def _with_removals(
    texts: DataFrame,
    duplicates: DataFrame,
    config: PassageSearchConfig,
    default_partitions: int,
) -> DataFrame:
    """Join each text with ``removals``, the byte spans to remove from it.

    The join is evaluated lazily, so it runs with the session's default shuffle partition count. If
    it needs more partitions, it must repartition explicitly and handle skew by salting hot IDs.
    """
    span_expr = f"struct(start, start + windows + {config.length - 1} AS end)"
    n_partitions = get_shuffle_partitions(texts)
    removals = (
        duplicates.repartition(n_partitions, *_DOCUMENT_KEYS)
        .groupBy(_DOCUMENT_KEYS)
        .agg(*named_exprs(removals=f"sort_array(collect_set({span_expr}))"))
    )
    if n_partitions == default_partitions:
        return lookup_join(texts, removals, _DOCUMENT_KEYS, "left")
    join_keys = [*_DOCUMENT_KEYS, "_salt"]
    salted = salt_hot_keys(texts, removals, "doc", "spark_partition_id()")
    texts, removals = (df.repartition(n_partitions, *join_keys) for df in salted)
    return texts.join(removals, join_keys, "left").drop("_salt")


def _find_repeated_windows(
    segments: DataFrame, anchors: DataFrame, config: PassageSearchConfig
) -> Iterator[DataFrame]:
    """Yield materialized ``doc, tie, start, windows`` DataFrames that together cover all duplicates."""
    piece_specs = _find_pieces_with_shared_anchors(anchors, config)
    pieces = segments.join(piece_specs, [*_DOCUMENT_KEYS, "offset"]).mapInArrow(
        partial(_extract_pieces, config.length),
        f"{_POSITION_SCHEMA}, shards bigint, content binary",
    )
    width = config.max_lead + 1
    pieces = pieces.withColumn("anchor", _anchor_hash(width, config))
    while True:
        salt = f"pmod(xxhash64(doc, tie, start DIV {config.length * 4}), shards)"
        sharded = pieces.withColumn("shard", xxhash64("anchor", expr(salt))).drop(
            "anchor"
        )
        shard_results = grouped_by(sharded, "shard").mapInArrow(
            partial(_search_shards, config), f"{_POSITION_SCHEMA}, content binary"
        )
        results, n_unresolved = materialize_with_count(
            shard_results, "content IS NOT NULL"
        )
        drop_materialized(piece_specs)
        yield results.where("content IS NULL").select(
            *_DOCUMENT_KEYS, "start", "windows"
        )
        if not n_unresolved:
            return
        logger.info(
            "Repeated passages: %d pieces of crowded anchors meet again", n_unresolved
        )
        width = -(-width // _WIDTH_REDUCTION_FACTOR)
        pieces = _split_pieces_by_lead(
            results.where("content IS NOT NULL"), width, config
        )


def _split_into_segments(texts: DataFrame, length: int) -> DataFrame:
    """Split texts into overlapping segments, each holding the windows starting from its ``offset``."""
    segment_expr = f"struct(offset, substring(content, offset + 1, {_SEGMENT_BYTES + length - 1}) AS content)"
    offsets_expr = f"sequence(0, length(content) - {length}, {_SEGMENT_BYTES})"
    return texts.where(F.length("content") >= length).selectExpr(
        *_DOCUMENT_KEYS,
        f"inline(transform({offsets_expr}, offset -> {segment_expr})) AS (offset, content)",
    )


def _find_pieces_with_shared_anchors(
    anchors: DataFrame, config: PassageSearchConfig
) -> DataFrame:
    """Return the ``pieces`` to extract from each segment, without shuffling any text."""
    shared_anchors = lookup_join(
        anchors, _compute_shard_counts(anchors, config), ["anchor"]
    )
    piece_specs = materialize(
        shared_anchors.withColumn(
            "offset", expr(f"int(start - start % {_SEGMENT_BYTES})")
        )
        .repartition(*_DOCUMENT_KEYS, "offset")
        .groupBy(*_DOCUMENT_KEYS, "offset")
        .agg(*named_exprs(pieces="collect_set((start, windows, lead, shards))"))
    )
    drop_materialized(anchors)
    return piece_specs


def _compute_shard_counts(pieces: DataFrame, config: PassageSearchConfig) -> DataFrame:
    """Return each non-unique ``anchor`` with the number of ``shards`` to salt it across."""
    counts = pieces.groupBy("anchor").count().where("count > 1")
    return counts.selectExpr(
        "anchor", f"ceil(count / {config.anchor_pieces}) AS shards"
    )


def _anchor_hash(width: int, config: PassageSearchConfig) -> Column:
    """Hash the bytes shared by all windows whose ``lead`` falls in the same bucket of size ``width``.

    With a single bucket this is the anchor itself; with a width of 1 it is the whole window.
    """
    min_lead = f"(lead - lead % {width})"
    max_lead = f"least({min_lead} + {width - 1}, {config.max_lead})"
    anchor_size = f"{config.length} - ({max_lead} - {min_lead})"
    return expr(
        f"xxhash64(substring(content, int(lead % {width}) + 1, int({anchor_size})))"
    )


def _split_pieces_by_lead(
    pieces: DataFrame, width: int, config: PassageSearchConfig
) -> DataFrame:
    """Split pieces at ``lead`` bucket boundaries, giving each sub-piece a longer anchor."""
    buckets_expr = f"sequence((lead - windows + 1) DIV {width}, lead DIV {width})"
    sub_pieces = (
        pieces.distinct()
        .withColumn(
            "least", expr(f"explode(transform({buckets_expr}, n -> n * {width}))")
        )
        .withColumn("skipped", expr(f"int(greatest(lead - least - {width - 1}, 0))"))
        .withColumn("windows", expr("least(windows, lead - least + 1) - skipped"))
        .selectExpr(
            *_DOCUMENT_KEYS,
            "start + skipped AS start",
            "windows",
            "lead - skipped AS lead",
            f"substring(content, skipped + 1, int(windows) + {config.length - 1}) AS content",
        )
        .withColumn("anchor", _anchor_hash(width, config))
    )
    return lookup_join(
        sub_pieces, _compute_shard_counts(sub_pieces, config), ["anchor"]
    )


def _find_anchors(
    config: PassageSearchConfig, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in split_batches(batches, "content", _ANCHOR_BATCH_BYTES):
        content, offsets = flatten_text_bytes(batch["content"])
        block_hashes = mix64(sliding_uint64_view(content, config.anchor_bytes))
        hashes = block_hashes[: len(content)]
        for block_offset in range(8, config.anchor_bytes, 8):
            hashes = combine_hashes(
                hashes, block_hashes[block_offset : block_offset + len(content)]
            )
        anchor_positions = _sliding_window_argmin(hashes, config.max_lead + 1)
        start_limits = offsets[1:] - (config.length - 1)
        is_boundary = is_run_start(anchor_positions)
        is_boundary[offsets[:-1]] = is_boundary[start_limits] = True
        boundaries = np.flatnonzero(is_boundary)
        row_indices = np.searchsorted(offsets, boundaries[:-1], "right") - 1
        in_bounds = boundaries[:-1] < start_limits[row_indices]
        starts, row_indices = boundaries[:-1][in_bounds], row_indices[in_bounds]
        yield pa.record_batch(
            {name: batch[name].take(row_indices) for name in _DOCUMENT_KEYS}
            | {
                "start": starts
                + (batch["offset"].to_numpy() - offsets[:-1])[row_indices],
                "windows": np.diff(boundaries)[in_bounds],
                "lead": anchor_positions[starts] - starts,
                "anchor": hashes[anchor_positions[starts]].view(np.int64),
            }
        )


def _sliding_window_argmin(hashes: np.ndarray, width: int) -> np.ndarray:
    """Return the position of the minimum of every ``width`` consecutive hashes, by upper bits."""
    keys = hashes >> _POSITION_BITS << _POSITION_BITS | np.arange(
        len(hashes), dtype=np.uint64
    )
    current_width = 1
    while current_width < width:
        step = min(current_width, width - current_width)
        keys = np.minimum(keys[:-step], keys[step:])
        current_width += step
    return (keys & (1 << _POSITION_BITS) - 1).view(np.int64)


def _extract_pieces(
    length: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in split_batches(batches, "content"):
        content, offsets = flatten_text_bytes(batch["content"])
        row_indices = np.repeat(
            np.arange(len(batch)), batch["pieces"].value_lengths().to_numpy()
        )
        piece_specs = pa.RecordBatch.from_struct_array(batch["pieces"].flatten())
        starts = (
            piece_specs["start"].to_numpy()
            + (offsets[:-1] - batch["offset"].to_numpy())[row_indices]
        )
        sizes = piece_specs["windows"].to_numpy() + (length - 1)
        for chunk in slice_by_weight(sizes, 1 << 19):
            yield pa.record_batch(
                {name: batch[name].take(row_indices[chunk]) for name in _DOCUMENT_KEYS}
                | {name: piece_specs[name][chunk] for name in piece_specs.schema.names}
                | {
                    "content": _extract_byte_ranges(
                        content, starts[chunk], sizes[chunk]
                    )
                }
            )


def _search_shards(
    config: PassageSearchConfig, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield runs of windows: duplicates with null content, unresolved ones with their content."""
    for shard in rebatch_by_key(batches, "shard", config.shard_bytes, "content"):
        shard = shard.sort_by(
            [(name, "ascending") for name in (*_DOCUMENT_KEYS, "start")]
        )
        doc, tie, start, windows, lead, shards = (
            shard[name].to_numpy()
            for name in (*_DOCUMENT_KEYS, "start", "windows", "lead", "shards")
        )
        positions = np.cumsum(is_run_start(doc) | is_run_start(tie)) << 32 | start
        window_positions = concat_ranges(positions, windows)
        is_duplicate = (
            _find_first_occurrences(shard["content"], positions, config)
            < window_positions
        )
        offsets = lengths_to_offsets(windows)
        is_boundary = is_run_start(is_duplicate)
        is_boundary[offsets[1:-1]] |= ~is_duplicate[offsets[1:-1]] | (
            np.diff(positions) != windows[:-1]
        )
        run_starts = np.flatnonzero(is_boundary)
        sizes = np.diff(run_starts, append=len(is_duplicate))
        piece_idx = np.searchsorted(offsets, run_starts, "right") - 1
        should_emit = is_duplicate[run_starts] | (shards[piece_idx] > 1)
        run_starts = run_starts[should_emit]
        sizes = sizes[should_emit]
        piece_idx = piece_idx[should_emit]
        skipped = run_starts - offsets[piece_idx]
        unresolved = ~is_duplicate[run_starts]
        content, byte_offsets = flatten_text_bytes(shard["content"])
        texts = _extract_byte_ranges(
            content,
            byte_offsets[piece_idx] + skipped,
            (sizes + config.length - 1) * unresolved,
        )
        yield pa.record_batch(
            {
                "doc": doc[piece_idx],
                "tie": tie[piece_idx],
                "start": start[piece_idx] + skipped,
                "windows": sizes,
                "lead": (lead[piece_idx] - skipped) * unresolved,
                "content": pc.if_else(unresolved, texts, None),
            }
        )


def _find_first_occurrences(
    pieces: pa.Array, positions: np.ndarray, config: PassageSearchConfig
) -> np.ndarray:
    """Return the position of the first occurrence in the shard for each window of each piece.

    Identical pieces are deduplicated before the suffixes are sorted.
    """
    encoded = pieces.dictionary_encode()
    codes, (content, offsets) = encoded.indices.to_numpy(), flatten_text_bytes(
        encoded.dictionary
    )
    first_piece_positions = np.full(len(encoded.dictionary), positions.max())
    np.minimum.at(first_piece_positions, codes, positions)
    first_positions = concat_ranges(first_piece_positions, np.diff(offsets))
    window_counts = np.diff(offsets) - (config.length - 1)
    sorter = SuffixSorter(content)
    for suffixes in sorter.sorted_buckets(
        concat_ranges(offsets[:-1], window_counts), config.bucket_suffixes
    ):
        matches_previous = sorter.agree(suffixes[:-1], suffixes[1:], config.length)
        group_starts = np.flatnonzero(np.concatenate([[True], ~matches_previous]))
        min_positions = np.minimum.reduceat(first_positions[suffixes], group_starts)
        first_positions[suffixes] = np.repeat(
            min_positions, np.diff(group_starts, append=len(suffixes))
        )
    return first_positions[concat_ranges(offsets[codes], window_counts[codes])]


def _remove_spans(
    whole_characters: bool, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in split_batches(batches, "content"):
        content, offsets = flatten_text_bytes(batch["content"])
        counts = batch["removals"].value_lengths().fill_null(0).to_numpy()
        row_indices = np.repeat(np.arange(len(batch)), counts)
        removals = batch["removals"].flatten()
        starts = removals.field("start").to_numpy() + offsets[row_indices]
        max_ends = np.maximum.accumulate(
            removals.field("end").to_numpy() + offsets[row_indices]
        )
        is_start = is_run_start(row_indices) | (starts > np.roll(max_ends, 1))
        row_indices = row_indices[is_start]
        starts = starts[is_start]
        ends = max_ends[np.roll(is_start, -1)]
        if whole_characters:
            starts, ends = _align_to_utf8_boundaries(content, offsets, starts, ends)
        span_offsets = np.searchsorted(row_indices, np.arange(len(batch) + 1))
        n_removed = sum_segments(ends - starts, span_offsets)
        boundaries = np.concatenate(
            [[0], np.column_stack([starts, ends]).ravel(), [len(content)]]
        )
        keep_mask = np.repeat(
            np.arange(len(boundaries) - 1) % 2 == 0, np.diff(boundaries)
        )
        spans = pa.record_batch(
            {"start": starts - offsets[row_indices], "end": ends - offsets[row_indices]}
        )
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"],
                "n_bytes": np.diff(offsets),
                "n_removed": n_removed,
                "spans": to_list_array(spans.to_struct_array(), span_offsets),
                "kept": _to_binary_array(
                    content[keep_mask], np.diff(offsets) - n_removed
                ),
            }
        )


def _align_to_utf8_boundaries(
    content: np.ndarray, offsets: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Shrink spans to UTF-8 character boundaries, skipping up to three continuation bytes per end."""
    is_continuation = np.append(content & 0xC0 == 0x80, False)
    is_continuation[offsets] = False
    for _ in range(3):
        starts = starts + is_continuation[starts]
        ends = ends - is_continuation[ends]
    return starts, ends


def _extract_byte_ranges(
    content: np.ndarray, starts: np.ndarray, sizes: np.ndarray
) -> pa.Array:
    return _to_binary_array(content[concat_ranges(starts, sizes)], sizes)


def _to_binary_array(content: np.ndarray, sizes: np.ndarray) -> pa.Array:
    buffers = [
        None,
        pa.py_buffer(lengths_to_offsets(sizes).astype(np.int32)),
        pa.py_buffer(content),
    ]
    return pa.Array.from_buffers(pa.binary(), len(sizes), buffers)
