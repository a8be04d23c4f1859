"""Detect and collapse periodic runs: word sequences that repeat consecutively in a text.

These are typical of degenerate model output, scraped tickers and keyword stuffing. A run is a
maximal periodic span, taken with its smallest period, so no adjacent word extends it. Runs never
cross document boundaries, so each task processes its own partition without a shuffle.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, isnotnull, when
from pyspark.sql.types import StructType

from coursetrail.llm.arrays import to_list_array, split_batches, flatten_text_bytes
from coursetrail.llm.basic_factors import PeriodicRuns, find_runs
from coursetrail.llm.frames import select_id_and_text
from coursetrail.llm.words import NON_BLANK, Words

_RUN_RESULT_SCHEMA = """n_words bigint, n_dropped bigint,
    runs array<struct<start bigint, length bigint, period bigint>>, collapsed string"""


@dataclass(frozen=True)
class RunThresholds:
    """Minimum length, in both words and periods, for a run to be collapsed."""

    min_words: int = 24
    min_exponent: float = 3

    def __post_init__(self) -> None:
        if not self.min_exponent >= 2:
            raise ValueError(
                f"min_exponent must be at least 2, not {self.min_exponent}"
            )


def collapse_runs(
    docs: DataFrame, thresholds: RunThresholds = RunThresholds()
) -> DataFrame:
    """Return ``doc_id``, ``n_words``, ``n_dropped``, ``runs`` and the ``collapsed`` text per row.

    Words are split on ASCII whitespace, compared exactly and indexed from 0. Runs have a ``start``,
    ``length`` and ``period``, may overlap or nest, and are sorted by start and period. A word and
    its preceding whitespace are dropped if it falls in any run after that run's first period.
    Everything else is preserved, so a text without runs is returned unchanged.

    Null text is treated as empty. IDs do not affect the result: every row is returned, and
    identical texts get identical results. Each text is processed in full regardless of length,
    using a few hundred bytes of memory per word.
    """
    return _detect_runs(select_id_and_text(docs), thresholds)


def remove_loops(
    docs: DataFrame,
    thresholds: RunThresholds = RunThresholds(),
    max_dropped_share: float = 1,
) -> DataFrame:
    """Collapse runs in the ``text`` column of any DataFrame, as in :func:`collapse_runs`.

    A row is filtered out if more than ``max_dropped_share`` of its words are dropped, since the
    remaining text is rarely useful. Null and empty texts, duplicate rows and all other columns,
    regardless of name, are preserved. Long texts are processed in full.
    """
    input_df = docs.selectExpr("struct(*) AS doc", "ifnull(string(text), '') AS text")
    collapsed_text = when(isnotnull("doc.text"), col("collapsed"))
    return (
        _detect_runs(input_df, thresholds)
        .where(col("n_dropped") <= col("n_words") * max_dropped_share)
        .select(col("doc").withField("text", collapsed_text).alias("doc"))
        .select("doc.*")
    )


def _detect_runs(df: DataFrame, thresholds: RunThresholds) -> DataFrame:
    """Detect runs in ``text`` and return the results alongside the first input column."""
    schema = StructType([df.schema[0], *StructType.fromDDL(_RUN_RESULT_SCHEMA)])
    return df.mapInArrow(partial(_collapse_run_batches, thresholds), schema)


def _collapse_run_batches(
    thresholds: RunThresholds, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in split_batches(batches):
        words = Words.split(batch["text"], NON_BLANK, fold_case=False)
        row_indices = words.owners()
        runs = find_runs(
            words.codes, row_indices, thresholds.min_words, thresholds.min_exponent
        )
        span_starts, span_ends = _find_dropped_spans(runs)
        run_fields = {
            "start": runs.starts - words.bounds[row_indices[runs.starts]],
            "length": runs.lengths,
            "period": runs.periods,
        }
        run_offsets = np.searchsorted(runs.starts, words.bounds)
        dropped_counts = np.bincount(
            row_indices[span_starts], span_ends - span_starts, len(batch)
        )
        yield pa.record_batch(
            {
                batch.column_names[0]: batch[0],
                "n_words": words.counts(),
                "n_dropped": dropped_counts.astype(np.int64),
                "runs": to_list_array(
                    pa.record_batch(run_fields).to_struct_array(), run_offsets
                ),
                "collapsed": _remove_word_spans(
                    batch["text"], words, span_starts, span_ends
                ),
            }
        )


def _find_dropped_spans(runs: PeriodicRuns) -> tuple[np.ndarray, np.ndarray]:
    """Return the start and exclusive end index of each maximal span of dropped words."""
    order = np.argsort(runs.starts + runs.periods)
    starts = (runs.starts + runs.periods)[order]
    max_ends = np.maximum.accumulate((runs.starts + runs.lengths)[order])
    gaps = np.flatnonzero(starts[1:] > max_ends[:-1])
    return np.append(starts[:1], starts[gaps + 1]), np.append(
        max_ends[gaps], max_ends[-1:]
    )


def _remove_word_spans(
    texts: pa.Array, words: Words, span_starts: np.ndarray, span_ends: np.ndarray
) -> pa.Array:
    """Remove each span, from the end of the preceding word to the end of the span's last word."""
    if not len(span_starts):
        return texts
    word_sizes = pc.binary_length(words.vocabulary).to_numpy()
    boundary_words = np.stack([span_starts, span_ends], axis=1).ravel() - 1
    split_points = (
        words.starts[boundary_words] + word_sizes[words.codes[boundary_words]]
    )
    content, offsets = flatten_text_bytes(texts)
    chunk_sizes = np.diff(split_points, prepend=0, append=len(content))
    retained_bytes = content[
        np.repeat(np.arange(len(chunk_sizes)) % 2 == 0, chunk_sizes)
    ]
    shifts = np.append(0, np.cumsum(chunk_sizes[1::2]))[
        np.searchsorted(split_points[1::2], offsets, "right")
    ]
    buffers = pa.py_buffer(offsets - shifts), pa.py_buffer(retained_bytes)
    return pa.LargeStringArray.from_buffers(len(texts), *buffers).cast(texts.type)
