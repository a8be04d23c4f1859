"""Redact personal data and the terms that could disclose it.

Protected entities are direct identifiers plus any words the caller specifies. A term's disclosure
risk for an entity is their pointwise mutual information divided by the entity's information
content (Sanchez and Batet, "C-sanitized: a privacy model for document redaction and sanitization",
2016). Both are estimated from the whole corpus:

    disclosure = log(N * together / (with_entity * with_term)) / log(N / with_entity)

All counts are row counts, and ``together`` counts rows where the term is in the entity's context
window. A score of 1 means the term never occurs without the entity. Terms are runs of ASCII
letters, digits and non-ASCII characters, with A to Z lower-cased.
"""

from collections.abc import Iterator, Mapping
from dataclasses import dataclass, field
from functools import partial
from itertools import batched

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, make_valid_utf8
from pyspark.sql.pandas.types import from_arrow_schema

from coursetrail.functions.columns import named_exprs
from coursetrail.llm.arrays import (
    is_run_start,
    lengths_to_offsets,
    concat_ranges,
    slice_by_weight,
    split_batches,
    flatten_text_bytes,
)
from coursetrail.llm.frames import select_id_and_text
from coursetrail.llm.hashing import HashFilter, hash_strings
from coursetrail.llm.identifiers import (
    IDENTIFIER_PREFILTER_PATTERN,
    Span,
    find_identifiers,
)
from coursetrail.llm.words import ALPHANUMERIC, Words
from coursetrail.operators.joins import broadcast_if_small, lookup_join
from coursetrail.storage.scratch import (
    drop_materialized,
    discarding_intermediates,
    materialize,
    materialize_with_count,
    materialize_with_metrics,
)

PROTECTED = "protected"
GENERALISED = "generalised"
REMOVED = "removed"

_SPAN_TYPE = pa.struct({"kind": pa.utf8(), "start": pa.int64(), "end": pa.int64()})
_SANITIZED_SCHEMA = pa.schema(
    {"doc_id": pa.int64(), "spans": pa.list_(_SPAN_TYPE), "sanitized": pa.utf8()}
)
_ROWS_PER_BATCH = 1 << 19
_BATCHES_PER_AGGREGATION = 32


@dataclass(frozen=True)
class SanitizationPolicy:
    """Protected entities and disclosure thresholds for sanitization."""

    generalise_from: float = 0.9
    remove_from: float = 0.99
    context_words: int = 10
    """Size of the context window, in words on each side of an entity."""
    min_texts: int = 1
    """Minimum number of distinct texts in which a term must co-occur with an entity. 1 catches a
    rare name next to an address mentioned once; higher values ignore chance co-occurrences."""
    min_texts_to_spread: int = 2
    """The same minimum for a term that also occurs without the entity, as it is masked there too."""
    protected_words: tuple[str, ...] = ()
    """Single words, such as names or diagnoses, to protect like the direct identifiers."""
    broader: Mapping[str, str] = field(default_factory=dict)
    """Generalisation for each lower-cased term. Others get a name, number or word placeholder."""


def find_disclosing_terms(
    docs: DataFrame, policy: SanitizationPolicy = SanitizationPolicy()
) -> DataFrame:
    """Return the hash of each ``term`` that reaches a threshold, with its maximum ``disclosure``."""
    texts = _prepare_texts(docs)
    cooccurrences = materialize(
        _filter_candidate_texts(texts, policy)
        .mapInArrow(
            partial(_extract_cooccurrences, policy),
            "text_hash bigint, entity bigint, term bigint",
        )
        .groupBy("entity", "term")
        .agg(*named_exprs(together="count(*)", texts="count(DISTINCT text_hash)"))
        .where(col("texts") >= policy.min_texts)
    )
    entity_counts = cooccurrences.where("term IS NULL").selectExpr(
        "entity", "together AS with_entity"
    )
    cooccurrences = cooccurrences.where("term IS NOT NULL")
    term_counts = (
        texts.select("text")
        .mapInArrow(_count_document_frequencies, "term bigint, n bigint")
        .groupBy("term")
        .agg(*named_exprs(with_term="sum(n)"))
    )
    undisclosed_ratio_sql = (
        f"try_divide(ln(with_term / together), ln({texts.count()} / with_entity))"
    )
    return (
        lookup_join(cooccurrences.join(entity_counts, "entity"), term_counts, ["term"])
        .where(f"together = with_term OR texts >= {policy.min_texts_to_spread}")
        .groupBy("term")
        .agg(*named_exprs(disclosure=f"max(1 - {undisclosed_ratio_sql})"))
        .where(col("disclosure") >= min(policy.generalise_from, policy.remove_from))
    )


def sanitize(
    docs: DataFrame, policy: SanitizationPolicy = SanitizationPolicy()
) -> DataFrame:
    """Return each row's ``doc_id``, ``spans`` (``kind, start, end``) and ``sanitized`` text.

    Spans use code point offsets and are sorted by start. A span's kind is a direct identifier kind,
    ``protected``, ``generalised`` or ``removed``. A generalised term is replaced by a broader term,
    and any other span by its kind in brackets. Overlapping spans get a single replacement, based on
    the first span's kind. A disclosing term is masked in every text, including texts that do not
    mention the entity it discloses.

    Null text is treated as empty, and invalid UTF-8 bytes become U+FFFD. Texts are never truncated.
    Ids are ignored: every row is counted and returned, and identical texts get identical results.
    """
    texts = _prepare_texts(docs)
    with discarding_intermediates(docs.sparkSession) as retain:
        terms, num_terms = materialize_with_count(find_disclosing_terms(docs, policy))
        retain(terms)
    term_filter = HashFilter.of(terms, "term", num_terms)
    kind_sql = f"if(disclosure >= {policy.remove_from}D, '{REMOVED}', '{GENERALISED}')"
    masks, metrics = materialize_with_metrics(
        texts.mapInArrow(
            partial(_find_candidate_terms, policy, term_filter),
            "text_hash bigint, size int, term bigint, start bigint, end bigint",
        )
        .join(terms, "term")
        .groupBy("text_hash", "size")
        .agg(
            *named_exprs(masks=f"collect_set(struct({kind_sql} AS kind, start, end))")
        ),
        size="ifnull(sum(64 + 64 * size(masks)), 0)",
    )
    drop_materialized(terms)
    texts_with_masks = texts.join(
        broadcast_if_small(masks, metrics["size"]), ["text_hash", "size"], "left"
    )
    return texts_with_masks.mapInArrow(
        partial(_sanitize_batches, policy), from_arrow_schema(_SANITIZED_SCHEMA)
    )


def _prepare_texts(docs: DataFrame) -> DataFrame:
    texts = select_id_and_text(docs).withColumn("text", make_valid_utf8("text"))
    return texts.selectExpr(
        "*", "xxhash64(text) AS text_hash", "octet_length(text) AS size"
    )


def _filter_candidate_texts(texts: DataFrame, policy: SanitizationPolicy) -> DataFrame:
    """Filter out texts that cannot mention an entity."""
    return (
        texts
        if policy.protected_words
        else texts.where(texts.text.rlike(IDENTIFIER_PREFILTER_PATTERN))
    )


class _WordOffsets:
    """Code point offsets of the words in a batch's concatenated texts."""

    def __init__(self, texts: pa.Array) -> None:
        self.words = Words.split(texts, ALPHANUMERIC)
        self.origins = lengths_to_offsets(pc.utf8_length(texts).to_numpy())
        continuation_offsets = np.flatnonzero(
            flatten_text_bytes(texts)[0] & 0xC0 == 0x80
        )
        self.starts = self.words.starts - np.searchsorted(
            continuation_offsets, self.words.starts
        )
        self.ends = (
            self.starts
            + pc.utf8_length(self.words.vocabulary).to_numpy()[self.words.codes]
        )

    def places(
        self, word_indices: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return each given word's row index and its start and end offsets in that row's text."""
        row_indices = np.searchsorted(self.words.bounds, word_indices, "right") - 1
        text_offsets = self.origins[row_indices]
        return (
            row_indices,
            self.starts[word_indices] - text_offsets,
            self.ends[word_indices] - text_offsets,
        )

    def touched(
        self, mentions: list[list[Span]]
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return each mention's row index and the half-open range of words that it overlaps."""
        flat_spans = [
            (row, start, end)
            for row, spans in enumerate(mentions)
            for _, start, end in spans
        ]
        row_indices, starts, ends = np.array(flat_spans, np.int64).reshape(-1, 3).T
        start_words = np.searchsorted(
            self.ends, self.origins[row_indices] + starts, "right"
        )
        return (
            row_indices,
            start_words,
            np.searchsorted(self.starts, self.origins[row_indices] + ends),
        )

    def outside(self, start_words: np.ndarray, end_words: np.ndarray) -> np.ndarray:
        """Return a boolean mask of the words outside all of the given half-open word ranges."""
        is_outside = np.ones(len(self.starts), bool)
        is_outside[concat_ranges(start_words, end_words - start_words)] = False
        return is_outside


def _find_entity_mentions(
    texts: pa.Array, policy: SanitizationPolicy
) -> list[list[Span]]:
    """Return the spans of the protected entities in each text."""
    mentions = [find_identifiers(text) for text in texts.to_pylist()]
    if policy.protected_words:
        offsets = _WordOffsets(texts)
        protected_words = pc.ascii_lower(
            pa.array(policy.protected_words, pa.large_utf8())
        )
        is_protected = pc.is_in(offsets.words.vocabulary, protected_words).to_numpy(
            zero_copy_only=False
        )
        matches = offsets.places(np.flatnonzero(is_protected[offsets.words.codes]))
        for row, start, end in np.transpose(matches).tolist():
            mentions[row].append(Span(PROTECTED, start, end))
    return mentions


def _extract_cooccurrences(
    policy: SanitizationPolicy, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield each row's distinct (entity, context term) pairs, plus a null-term pair per entity."""
    for batch in split_batches(batches):
        mentions, offsets = _find_entity_mentions(batch["text"], policy), _WordOffsets(
            batch["text"]
        )
        mention_texts = [
            text[start:end].lower()
            for text, spans in zip(batch["text"].to_pylist(), mentions, strict=True)
            for _, start, end in spans
        ]
        entity_hashes = hash_strings(pa.array(mention_texts, pa.utf8())).view(np.int64)
        row_indices, start_words, end_words = offsets.touched(mentions)
        term_hashes = offsets.words.hashes().view(np.int64) * offsets.outside(
            start_words, end_words
        )
        window_starts = np.maximum(
            start_words - policy.context_words, offsets.words.bounds[row_indices]
        )
        sizes = (
            np.minimum(
                end_words + policy.context_words, offsets.words.bounds[row_indices + 1]
            )
            - window_starts
        )
        for row_slice in slice_by_weight(
            np.bincount(row_indices, sizes), _ROWS_PER_BATCH
        ):
            mention_slice = slice(
                *np.searchsorted(row_indices, [row_slice.start, row_slice.stop])
            )
            context_terms = term_hashes[
                concat_ranges(window_starts[mention_slice], sizes[mention_slice])
            ]
            pairs = {
                "row": np.repeat(row_indices[mention_slice], sizes[mention_slice]),
                "entity": np.repeat(entity_hashes[mention_slice], sizes[mention_slice]),
                "term": pa.array(context_terms, mask=context_terms == 0),
            }
            distinct_pairs = (
                pa.table(pairs).group_by(list(pairs), use_threads=False).aggregate([])
            )
            text_hashes = batch["text_hash"].take(
                distinct_pairs["row"].combine_chunks()
            )
            yield from distinct_pairs.set_column(
                0, "text_hash", text_hashes
            ).to_batches()


def _count_document_frequencies(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Count the rows containing each term, pre-aggregating over a bounded number of batches."""

    def count_batch(batch: pa.RecordBatch) -> pa.RecordBatch:
        words = Words.split(batch["text"], ALPHANUMERIC)
        term_row_keys = np.sort(words.codes * len(batch) + words.owners())
        counts = np.bincount(term_row_keys[is_run_start(term_row_keys)] // len(batch))
        return pa.record_batch(
            {"term": hash_strings(words.vocabulary).view(np.int64), "n": counts}
        )

    for partial_counts in batched(
        map(count_batch, split_batches(batches)), _BATCHES_PER_AGGREGATION
    ):
        by_term = pa.Table.from_batches(partial_counts).group_by(
            "term", use_threads=False
        )
        yield from by_term.aggregate([("n", "sum")]).rename_columns(
            ["term", "n"]
        ).to_batches()


def _find_candidate_terms(
    policy: SanitizationPolicy,
    term_filter: HashFilter,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Yield the offsets of every word outside an entity mention that may be a disclosing term."""
    for batch in split_batches(batches):
        offsets = _WordOffsets(batch["text"])
        term_hashes = offsets.words.hashes()
        is_candidate = term_filter.may_hold(term_hashes)
        has_candidate = (
            np.bincount(offsets.words.owners()[is_candidate], minlength=len(batch)) > 0
        )
        mentions = _find_entity_mentions(
            pc.if_else(has_candidate, batch["text"], ""), policy
        )
        word_indices = np.flatnonzero(
            is_candidate & offsets.outside(*offsets.touched(mentions)[1:])
        )
        row_indices, starts, ends = offsets.places(word_indices)
        key_columns = {
            name: batch[name].take(row_indices) for name in ("text_hash", "size")
        }
        span_columns = {
            "term": term_hashes[word_indices].view(np.int64),
            "start": starts,
            "end": ends,
        }
        yield pa.record_batch(key_columns | span_columns)


def _sanitize_batches(
    policy: SanitizationPolicy, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in split_batches(batches):
        rows = []
        for row, spans in zip(
            batch.to_pylist(), _find_entity_mentions(batch["text"], policy), strict=True
        ):
            spans += (Span(**mask) for mask in row["masks"] or ())
            spans.sort(key=lambda span: span.start)
            rows.append(
                row
                | {"spans": spans, "sanitized": _mask_spans(row["text"], spans, policy)}
            )
        yield pa.RecordBatch.from_pylist(rows, _SANITIZED_SCHEMA)


def _mask_spans(text: str, spans: list[Span], policy: SanitizationPolicy) -> str:
    parts, cursor = [], 0
    for kind, start, end in spans:
        if start >= cursor:
            replacement = (
                _generalise_term(text[start:end], policy)
                if kind == GENERALISED
                else f"[{kind}]"
            )
            parts += (text[cursor:start], replacement)
        cursor = max(cursor, end)
    return "".join([*parts, text[cursor:]])


def _generalise_term(term: str, policy: SanitizationPolicy) -> str:
    category = (
        "number" if term[0].isdigit() else "name" if term[0].isupper() else "word"
    )
    return policy.broader.get(term.lower(), f"[{category}]")
