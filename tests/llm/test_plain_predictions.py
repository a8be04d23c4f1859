"""Tests for the language and quality classifiers against unbatched, word-by-word implementations."""

import math
import re

import numpy as np
import pytest

from coursetrail.llm.language import LanguageModel, Lexicons, identify_languages
from coursetrail.llm.network import MLPClassifier
from coursetrail.llm.quality import QualityModel, score_quality
from coursetrail.llm.word_vectors import RandomIndexingConfig, WordVectors
from tests.llm.corpus import make_corpus_df, random_text

TEXTS = [
    None,
    "",
    " \t",
    "42 + 7",
    "a",
    "Ab, ab; AB... éß 1a!",
    random_text(99, 300, "abcé"),
]
TEXTS += [random_text(n, n, "abcAB1.é") for n in range(1, 30)]

# The multipliers of the SplitMix64 generator.
GOLDEN = 0x9E3779B97F4A7C15
FIRST = 0xBF58476D1CE4E5B9
SECOND = 0x94D049BB133111EB


def mix_hash(value, seed=0):
    value = (value + (seed + 1) * GOLDEN) % 2**64
    value = (value ^ value >> 30) * FIRST % 2**64
    value = (value ^ value >> 27) * SECOND % 2**64
    return value ^ value >> 31


def word_hash(word):
    return mix_hash(
        sum(mix_hash(n << 8 | byte) for n, byte in enumerate(word.encode()))
    )


def ngram_hash(characters, width):
    padded = characters[:width].ljust(width, "\0")
    return sum(
        ord(character) * GOLDEN**n for n, character in enumerate(reversed(padded))
    )


def word_features(word, lexicon):
    features = [
        (n - 1, ngram_hash(word[start:], n))
        for n in (1, 2, 3)
        for start in range(len(word))
    ]
    affixes = [
        ngram_hash(chars, n) for chars in (word, word[::-1]) for n in (1, 2, 3, 4)
    ]
    features += enumerate(
        [*affixes, word_hash(word), lexicon.get(word_hash(word), 0)], 3
    )
    return [mix_hash(value, kind) >> 47 for kind, value in features]


def reference_language_prediction(text, model, lexicon):
    words = re.findall("[a-zéß]+", (text or "").lower())
    if not words:
        return "und", 0
    scores = [model.weights[word_features(word, lexicon)].sum(axis=0) for word in words]
    forward = [scores[0]]
    backward = [np.zeros(len(model.languages))]
    for score in scores[1:]:
        forward.append(
            np.logaddexp.reduce(forward[-1][:, None] + model.transitions, axis=0)
            + score
        )
    for score in scores[:0:-1]:
        backward.insert(
            0, np.logaddexp.reduce(model.transitions + score + backward[0], axis=1)
        )
    mean_posteriors = np.exp(
        np.add(forward, backward) - np.logaddexp.reduce(forward[-1])
    ).mean(axis=0)
    return model.languages[mean_posteriors.argmax()], mean_posteriors.max()


def token_slot(token, slots_per_shape):
    shapes = [r"[^0-9A-Za-zéß].*", "[a-zéß].*", "[0-9].*", "[A-Z].*[^A-Z]", "[A-Z].*"]
    shape = next(n for n, pattern in enumerate(shapes) if re.fullmatch(pattern, token))
    return shape * slots_per_shape + word_hash(token) % slots_per_shape


def reference_quality_score(text, model):
    tokens = re.findall(r"[0-9A-Za-zéß]+|[^0-9A-Za-zéß\s]+", text or "")
    slots = [
        token_slot(token, model.vectors.indexing.slots_per_shape) for token in tokens
    ]
    vectors = model.vectors.table.T[slots]
    network = model.network
    n_tokens = len(slots)
    pooled = np.zeros(len(network.centre))
    if n_tokens:
        similarities = (
            sum(map(np.dot, vectors, vectors[lag:])) / n_tokens for lag in (1, 2)
        )
        count_features = len(set(slots)) / n_tokens, math.log(1 + n_tokens)
        moments = (
            stat for values in vectors.T for stat in (values.mean(), values.std())
        )
        pooled = np.array([*moments, *similarities, *count_features])
    inputs = (pooled - network.centre) / network.scale
    logit = network.outer_bias[0]
    for weights, bias, output_weight in zip(
        network.inner.T, network.inner_bias, network.outer
    ):
        logit += output_weight * max(inputs @ weights + bias, 0)
    return 1 / (1 + math.exp(-logit / network.temperature))


def test_language_predictions_and_scores_match_reference(spark):
    normal = np.random.default_rng(0).normal
    lexicon = dict(
        sorted((word_hash(word), n) for n, word in enumerate(["a", "ab", "éß"], 1))
    )
    model = LanguageModel(
        ("x", "y", "z"),
        Lexicons(
            np.array([*lexicon], np.uint64), np.array([*lexicon.values()], np.uint64)
        ),
        normal(0, 0.3, (1 << 17, 3)).astype(np.float32),
        normal(0, 1, (3, 3)),
        np.zeros((1 << 20, 1), np.uint8),
    )
    predictions = sorted(
        identify_languages(make_corpus_df(spark, enumerate(TEXTS)), model).collect()
    )
    for row, text in zip(predictions, TEXTS, strict=True):
        language, score = reference_language_prediction(text, model, lexicon)
        assert (row.lang_pred, row.score) == (language, pytest.approx(score, abs=2e-4))


def test_quality_scores_match_reference(spark):
    normal = np.random.default_rng(0).normal
    indexing = RandomIndexingConfig(8, 16)
    vectors = WordVectors(
        indexing, normal(0, 0.4, indexing.shape[::-1]).astype(np.float32)
    )
    layers = (normal(0, 0.5, shape) for shape in ((20, 6), 6, 6, 1))
    model = QualityModel(
        vectors, MLPClassifier(normal(size=20), np.full(20, 1.5), *layers, 2.0)
    )
    predictions = sorted(
        score_quality(make_corpus_df(spark, enumerate(TEXTS)), model).collect()
    )
    expected = [reference_quality_score(text, model) for text in TEXTS]
    assert [row.score for row in predictions] == pytest.approx(expected, abs=1e-4)
    assert max(expected) - min(expected) > 0.1
