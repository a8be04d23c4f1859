"""Word-level language identification with a linear-chain conditional random field (CRF).

Each word is scored on its prefixes, suffixes, character n-grams and lexicon membership. Learned
transitions favour staying in the same language, and forward-backward over the whole text gives
each word's marginal probabilities. A code-switched text therefore gets one label per span, and the
language of a document is the one with the largest expected fraction of its words.

A word is a run of letters in one script. Scripts written without spaces are split into word-sized
tokens, so that they carry the same weight as equivalent content in any other script.
"""

from collections.abc import Collection
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, arrow_udf, col, exists, make_valid_utf8

from coursetrail.functions.columns import named_exprs
from coursetrail.llm.arrays import (
    is_run_start,
    lengths_to_offsets,
    to_list_array,
    concat_ranges,
    sum_segments,
    flatten_text_bytes,
    slice_by_text_bytes,
)
from coursetrail.llm.crf import Posterior
from coursetrail.llm.hashing import combine_hashes, hash_strings, mix64
from coursetrail.llm.optimizer import Adam
from coursetrail.llm.words import Words, build_byte_class_table
from coursetrail.operators.joins import broadcast_if_small
from coursetrail.storage.scratch import drop_materialized, materialize_with_metrics

UNDETERMINED = "und"

_PREDICTION_SCHEMA = """lang string, score double, familiarity double,
    runs array<struct<lang: string, start: int, end: int>>"""
_LETTERS = build_byte_class_table(rb"[A-Za-z\x80-\xFF]")
# Scripts written without spaces, and the most common space-delimited scripts.
_IDEOGRAPHIC_PATTERN = r"[\p{Han}\p{Hiragana}\p{Katakana}ー]"
_UNSPACED_SCRIPT_PATTERN = r"[\p{Khmer}\p{Lao}\p{Myanmar}\p{Thai}]"
_SPACED_SCRIPTS = "Arabic Bengali Cyrillic Devanagari Greek Hangul Hebrew Latin".split()
_WORD_PATTERN = "|".join(
    [
        f"{_IDEOGRAPHIC_PATTERN}{{1,2}}",
        f"{_UNSPACED_SCRIPT_PATTERN}{{1,4}}",
        *(rf"[\p{{{script}}}\pM]+" for script in _SPACED_SCRIPTS),
    ]
)
_NON_LETTER_PATTERN = r"(\A\PL|[^\pL\pM])\PL*"
_FEATURE_BITS, _TRIGRAM_BITS = 17, 20
_COVERAGE_THRESHOLD = 0.8
_LONGEST_GRAM, _LONGEST_AFFIX = 3, 4
_LEXICON_COUNT = 3
_MAX_SPLICE_LENGTH = 24


@dataclass(frozen=True)
class LanguageTrainingConfig:
    """Sampling limits and hyperparameters for training the model."""

    max_passages: int = 2400
    """Maximum number of passages collected for training, split evenly across languages."""
    passage_chars: int = 400
    steps: int = 40
    penalty: float = 1.0
    seed: int = 0


@dataclass(frozen=True)
class Lexicons:
    """Lookup from a word hash to a code for the set of languages in which the word is common."""

    words: np.ndarray
    languages: np.ndarray

    @classmethod
    def of(cls, words: Words, labels: np.ndarray) -> "Lexicons":
        """Build the lexicons from labelled words."""
        hashes = hash_strings(pc.utf8_lower(words.vocabulary))[words.codes]
        unique_hashes, codes = np.unique(hashes, return_inverse=True)
        languages = np.zeros(len(unique_hashes), np.uint64)
        for label in np.unique(labels):
            is_common = (
                np.bincount(codes[labels == label], minlength=len(unique_hashes))
                >= _LEXICON_COUNT
            )
            languages = combine_hashes(languages, is_common)
        return cls(unique_hashes, languages)

    def holding(self, hashes: np.ndarray) -> np.ndarray:
        """Return the lexicon membership code for each word hash, or 0 if it is not found."""
        indices = np.searchsorted(self.words, hashes) % len(self.words)
        return self.languages[indices] * (self.words[indices] == hashes)


class _Features:
    """Hashed character-level and word-level features for a vocabulary."""

    def __init__(self, vocabulary: pa.Array, lexicons: Lexicons) -> None:
        lowercased = pc.utf8_lower(vocabulary)
        joined_text = flatten_text_bytes(lowercased)[0].tobytes().decode()
        code_points = np.frombuffer(joined_text.encode("utf-32-le"), "<u4").astype(
            np.uint64
        )
        self._lengths = pc.utf8_length(lowercased).to_numpy()
        self._bounds = lengths_to_offsets(self._lengths)
        starts, ends = self._bounds[:-1], self._bounds[1:]

        def hash_ngrams(
            start_positions: np.ndarray,
            remaining_chars: np.ndarray,
            step: int,
            max_length: int,
        ) -> list:
            ngrams = [np.zeros(len(start_positions), np.uint64)]
            for n in range(max_length):
                next_chars = code_points.take(
                    start_positions + step * n, mode="clip"
                ) * (remaining_chars > n)
                ngrams.append(combine_hashes(ngrams[-1], next_chars))
            return ngrams[1:]

        def hash_to_buckets(
            feature_groups: list[np.ndarray], first_seed: int
        ) -> list[np.ndarray]:
            hashes = (
                mix64(values, seed)
                for seed, values in enumerate(feature_groups, first_seed)
            )
            return [(values >> 64 - _FEATURE_BITS).view(np.int64) for values in hashes]

        positions = np.arange(len(code_points))
        word_hashes = hash_strings(lowercased)
        ngrams = hash_ngrams(
            positions, np.repeat(ends, self._lengths) - positions, 1, _LONGEST_GRAM
        )
        prefixes = hash_ngrams(starts, self._lengths, 1, _LONGEST_AFFIX)
        suffixes = hash_ngrams(ends - 1, self._lengths, -1, _LONGEST_AFFIX)
        self._trigrams = (mix64(ngrams[-1]) >> 64 - _TRIGRAM_BITS).view(np.int64)
        self._of_chars = hash_to_buckets(ngrams, 0)
        self._of_words = hash_to_buckets(
            [*prefixes, *suffixes, word_hashes, lexicons.holding(word_hashes)],
            len(ngrams),
        )

    def scores(self, weights: np.ndarray) -> np.ndarray:
        """Return emission scores with one row per language and one column per word."""
        char_scores = sum(weights.take(buckets, axis=0) for buckets in self._of_chars)
        word_scores = sum(weights.take(buckets, axis=0) for buckets in self._of_words)
        return (
            sum_segments(np.ascontiguousarray(char_scores.T), self._bounds)
            + word_scores.T
        )

    def trigrams(self, codes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the trigram hash at each character of the given words, and the count per word."""
        lengths = self._lengths[codes]
        return self._trigrams[concat_ranges(self._bounds[codes], lengths)], lengths

    def known_shares(self, known_trigrams: np.ndarray, languages: int) -> np.ndarray:
        """Return the fraction of each word's trigrams that are known in each language (row)."""
        flags = np.unpackbits(
            known_trigrams.take(self._trigrams, axis=0), axis=1, count=languages
        )
        return (
            sum_segments(np.ascontiguousarray(flags.T, np.float32), self._bounds)
            / self._lengths
        )

    def gradient(self, score_grads: np.ndarray) -> np.ndarray:
        """Backpropagate a gradient with respect to :meth:`scores` to the weights."""
        buckets = np.concatenate(self._of_chars + self._of_words)
        columns = []
        for word_grads in score_grads:
            char_grads = np.repeat(word_grads, self._lengths)
            feature_grads = [char_grads] * len(self._of_chars) + [word_grads] * len(
                self._of_words
            )
            columns.append(
                np.bincount(buckets, np.concatenate(feature_grads), 1 << _FEATURE_BITS)
            )
        return np.stack(columns, axis=1, dtype=np.float32)


@dataclass(frozen=True)
class LanguageModel:
    """A trained model. Its size scales with the number of languages, not with the corpus."""

    languages: tuple[str, ...] = ()
    lexicons: Lexicons | None = None
    weights: np.ndarray | None = None
    transitions: np.ndarray | None = None
    known: np.ndarray | None = None
    """For each trigram hash, a bitmask of the languages in whose training sample it is attested."""

    def predict(self, text: Column) -> Column:
        """Return a struct of the predicted ``lang``, its ``score`` and same-language word ``runs``.

        The score is the expected fraction of words in ``lang``. Ties go to the first language in
        code point order. Run offsets are zero-based, end-exclusive and count only words containing
        a letter. A null text, or one with no letters, yields ``und`` with score 0 and no runs, as
        does every text if the model has no languages.

        The score only compares the trained languages, so it may be high for a text in none of them.
        ``familiarity`` is the fraction of a word's trigrams known in its predicted language,
        averaged over all words. It is near 0 for an unseen script, and low for noise.
        """

        def predict_batch(texts: pa.Array) -> pa.Array:
            return pa.concat_arrays(
                [
                    self._predict(texts[row_slice])
                    for row_slice in slice_by_text_bytes(texts)
                ]
            )

        return arrow_udf(predict_batch, _PREDICTION_SCHEMA)(make_valid_utf8(text))

    def _predict(self, texts: pa.Array) -> pa.StructArray:
        words = _tokenize_words(
            texts if self.languages else pa.nulls(len(texts), pa.utf8())
        )
        word_counts = words.counts()
        is_first_word = is_run_start(words.owners())
        marginals = trigram_coverage = np.zeros((1, 0), np.float32)
        if word_counts.any():
            features = _Features(words.vocabulary, self.lexicons)
            scores = features.scores(self.weights)
            trigram_coverage = features.known_shares(self.known, len(self.languages))
            marginals = Posterior(
                scores.take(words.codes, 1), self.transitions, is_first_word
            ).marginals
        lang_fractions = sum_segments(
            marginals.astype(np.float64), words.bounds
        ) / np.maximum(word_counts, 1)
        lang_names = pa.array([*self.languages, UNDETERMINED])
        labels = marginals.argmax(axis=0)
        run_starts = np.flatnonzero(is_first_word | is_run_start(labels))
        run_offsets = np.searchsorted(run_starts, words.bounds)
        text_starts = np.repeat(words.bounds[:-1], np.diff(run_offsets))
        runs = {
            "lang": lang_names.take(labels[run_starts]),
            "start": pa.array(run_starts - text_starts, pa.int32()),
            "end": pa.array(
                np.append(run_starts, len(labels))[1:] - text_starts, pa.int32()
            ),
        }
        coverage_sums = sum_segments(
            trigram_coverage[labels, words.codes].astype(np.float64), words.bounds
        )
        predictions = {
            "lang": lang_names.take(
                np.where(
                    word_counts > 0, lang_fractions.argmax(axis=0), len(self.languages)
                )
            ),
            "score": lang_fractions.max(axis=0).round(4),
            "familiarity": (coverage_sums / np.maximum(word_counts, 1)).round(4),
            "runs": to_list_array(pa.record_batch(runs).to_struct_array(), run_offsets),
        }
        return pa.record_batch(predictions).to_struct_array()


def train_language_model(
    labelled_df: DataFrame, config: LanguageTrainingConfig = LanguageTrainingConfig()
) -> LanguageModel:
    """Train the model on a bounded sample of passages from ``text, lang`` rows.

    Rows with a null in either column are skipped, and passages are deduplicated. Each document has
    a single label, so code-switched text is synthesised by splicing short runs of their words.
    """
    sample = _sample_passages(labelled_df, config)
    words = _tokenize_words(sample["text"].combine_chunks())
    if not len(words.codes):
        return LanguageModel()
    languages = sorted(set(sample["lang"].filter(words.counts() > 0).to_pylist()))
    passage_labels = (
        pc.index_in(sample["lang"], pa.array(languages)).fill_null(0).to_numpy()
    )
    labels = np.repeat(passage_labels, words.counts())
    lexicons = Lexicons.of(words, labels)
    order = _block_shuffled_indices(len(labels), np.random.default_rng(config.seed))
    features = _Features(words.vocabulary, lexicons)
    crf_params = _fit_crf(features, words.codes[order], labels[order], config)
    text_ids = np.repeat(
        np.unique(sample["seed"], return_inverse=True)[1], words.counts()
    )
    attested_masks = [
        _find_attested_trigrams(
            features, words.codes[labels == label], text_ids[labels == label]
        )
        for label in range(len(languages))
    ]
    known_trigrams = np.packbits(np.stack(attested_masks, axis=1), axis=1)
    return LanguageModel(tuple(languages), lexicons, *crf_params, known_trigrams)


def identify_languages(docs_df: DataFrame, model: LanguageModel) -> DataFrame:
    """Return each row's ``doc_id`` with the ``lang_pred``, ``score`` and ``runs`` of its full text.

    Each prediction depends only on that row's text; see :meth:`LanguageModel.predict`.
    """
    predictions_df = docs_df.select("doc_id", model.predict(col("text")).alias("found"))
    return predictions_df.selectExpr(
        "doc_id", "found.lang AS lang_pred", "found.score", "found.runs"
    )


def filter_by_language(
    docs_df: DataFrame,
    model: LanguageModel,
    min_score: float = 0.5,
    min_familiarity: float = 0.5,
    languages: Collection[str] | None = None,
) -> DataFrame:
    """Filter ``docs_df`` to rows with at least ``min_score`` of their words in one language.

    If ``languages`` is given, that language must be one of them. Texts with no letters are dropped,
    and ``min_familiarity`` drops unseen scripts and gibberish; see :meth:`LanguageModel.predict`.
    A model with no languages drops only texts with no letters. The filter depends only on each
    row's full text, so duplicate rows are either all kept or all dropped.
    """
    if not model.languages:
        return docs_df.where(col("text").rlike(r"\p{L}"))
    allowed_languages = model.languages if languages is None else languages

    def passes_filter(prediction: Column) -> Column:
        is_confident = (prediction["score"] >= min_score) & (
            prediction["familiarity"] >= min_familiarity
        )
        return is_confident & prediction["lang"].isin(*allowed_languages)

    return docs_df.where(exists(array(model.predict(col("text"))), passes_filter))


def _tokenize_words(texts: pa.Array) -> Words:
    """Split on ASCII non-letters, then re-split the distinct tokens that aren't purely Latin."""
    tokens = Words.split(texts, _LETTERS)
    needs_split = pc.match_substring_regex(tokens.vocabulary, r"\P{Latin}|\PL")
    letters = pc.replace_substring_regex(
        tokens.vocabulary.filter(needs_split), _NON_LETTER_PATTERN, " "
    )
    segmented = pc.replace_substring_regex(letters, _WORD_PATTERN, r" \0 ")
    subtokens = Words.split(
        pc.replace_with_mask(tokens.vocabulary, needs_split, segmented), _LETTERS
    )
    subtoken_counts = subtokens.counts()[tokens.codes]
    codes = subtokens.codes[
        concat_ranges(subtokens.bounds[tokens.codes], subtoken_counts)
    ]
    return Words(
        subtokens.vocabulary,
        codes,
        lengths_to_offsets(subtoken_counts)[tokens.bounds],
        tokens.starts.repeat(subtoken_counts),
    )


def _find_attested_trigrams(
    features: _Features, codes: np.ndarray, text_ids: np.ndarray
) -> np.ndarray:
    """Return a mask of the trigram hashes attested in one language's sampled words.

    A trigram must occur in at least two texts, so that noise in the sample isn't treated as known.
    The minimum drops to one if the sample is so sparse that two would leave much of it uncovered.
    """
    trigrams, lengths = features.trigrams(codes)
    text_trigram_pairs = np.unique(text_ids.repeat(lengths) << _TRIGRAM_BITS | trigrams)
    doc_freqs = np.bincount(
        text_trigram_pairs % (1 << _TRIGRAM_BITS), minlength=1 << _TRIGRAM_BITS
    )
    return doc_freqs >= (
        2 if np.mean(doc_freqs[trigrams] >= 2) >= _COVERAGE_THRESHOLD else 1
    )


def _sample_passages(
    labelled_df: DataFrame, config: LanguageTrainingConfig
) -> pa.Table:
    """Sample passages, stratified by language and uniformly within each language."""
    passage_chars = config.passage_chars
    texts_df = labelled_df.where("lang IS NOT NULL AND text <> ''").selectExpr(
        "string(lang) AS lang",
        "make_valid_utf8(text) AS text",
        f"int(ceil(length(text) / {passage_chars})) AS passages",
        f"xxhash64({config.seed}, text) AS seed",
    )
    distinct_df = texts_df.select("lang", "seed", "passages").distinct()
    totals_df, metrics = materialize_with_metrics(
        distinct_df.groupBy("lang").agg(*named_exprs(total="sum(passages)")),
        languages="count(*)",
        size="ifnull(sum(48 + octet_length(lang)), 0)",
    )
    quota = config.max_passages / max(metrics["languages"], 1)
    rank_sql = f"(xxhash64(seed, n) >>> 11) / {2**53}D * total"
    sampled_indices_sql = (
        f"filter(sequence(0, passages - 1), n -> {rank_sql} < {quota}D)"
    )
    extract_passage_sql = f"n -> named_struct('rank', {rank_sql}, 'text', substring(text, n * {passage_chars} + 1, {passage_chars}))"
    sample = (
        texts_df.join(broadcast_if_small(totals_df, metrics["size"]), "lang")
        .selectExpr(
            f"inline(transform({sampled_indices_sql}, {extract_passage_sql}))",
            "lang",
            "seed",
        )
        .distinct()
        .orderBy("rank", "lang", "text")
        .limit(config.max_passages)
        .toArrow()
    )
    drop_materialized(totals_df)
    return sample


def _block_shuffled_indices(size: int, rng: np.random.Generator) -> np.ndarray:
    """Split ``range(size)`` into short contiguous blocks and shuffle the blocks."""
    offsets = lengths_to_offsets(
        rng.integers(1, _MAX_SPLICE_LENGTH, size, endpoint=True)
    )
    starts = offsets[offsets < size]
    order = rng.permutation(len(starts))
    return concat_ranges(starts[order], np.diff(starts, append=size)[order])


def _fit_crf(
    features: _Features,
    codes: np.ndarray,
    labels: np.ndarray,
    config: LanguageTrainingConfig,
) -> tuple[np.ndarray, np.ndarray]:
    """Fit weights and transitions to one labelled sequence by L2-regularised maximum likelihood."""
    num_labels = labels.max() + 1
    transition_counts = np.bincount(
        labels[:-1] * num_labels + labels[1:], minlength=num_labels**2
    ).reshape(num_labels, num_labels)
    weights = np.zeros((1 << _FEATURE_BITS, num_labels), np.float32)
    transitions = np.log(
        (transition_counts + 1) / (transition_counts + 1).sum(axis=1, keepdims=True)
    )
    optimizer = Adam(weights, transitions, rate=0.05)
    is_first_word = np.arange(len(labels)) == 0
    one_hot_labels = labels == np.arange(num_labels)[:, None]
    for _ in range(config.steps):
        scores = features.scores(weights)
        posterior = Posterior(scores.take(codes, 1), transitions, is_first_word)
        score_grads = [
            np.bincount(codes, row, scores.shape[1])
            for row in posterior.marginals - one_hot_labels
        ]
        optimizer.step(
            features.gradient(np.array(score_grads)) + config.penalty * weights,
            posterior.expected_transitions() - transition_counts,
        )
    return weights, transitions
