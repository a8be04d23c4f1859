"""Tests for the quality classifier's word vectors, MLP and held-out accuracy."""

import numpy as np
import pyarrow as pa
import pytest

from coursetrail.llm.network import fit_temperature, fit_mlp
from coursetrail.llm.quality import score_quality, train_quality_model
from coursetrail.llm.queries import quality_scores
from coursetrail.llm.word_vectors import RandomIndexingConfig, compute_context_sums
from coursetrail.llm.words import NON_BLANK, Words
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    to_multiset,
    make_corpus_df,
    random_text,
    read_rows,
    write_corpus,
)


def test_word_vector_is_sum_of_neighbour_index_vectors(spark):
    indexing = RandomIndexingConfig(dimensions=16, slots_per_shape=64)
    texts = [random_text(n, n % 9, "abC") for n in range(40)]
    expected = np.zeros(indexing.shape, int)
    for text in texts:
        slots = indexing.slots(
            Words.split(pa.array([text]), NON_BLANK, fold_case=False)
        ).tolist()
        for pos, slot in enumerate(slots):
            for neighbour in slots[max(pos - 2, 0) : pos] + slots[pos + 1 : pos + 3]:
                for sign, dimensions in indexing.index_vectors():
                    expected[slot, dimensions[neighbour]] += sign
    np.testing.assert_array_equal(
        compute_context_sums(make_corpus_df(spark, enumerate(texts)), indexing),
        expected,
    )


def test_mlp_learns_nonlinear_boundary_and_is_calibrated():
    rng = np.random.default_rng(0)
    features = rng.normal(size=(8000, 2))
    true_probs = 1 / (1 + np.exp(-4 * features.prod(axis=1)))
    labels = (rng.random(8000) < true_probs).astype(int)
    predicted_probs = fit_mlp(features[:4000], labels[:4000]).probabilities(
        features[4000:]
    )
    assert np.abs(predicted_probs - true_probs[4000:]).mean() < 0.05


def test_temperature_scaling_corrects_overconfidence():
    rng = np.random.default_rng(0)
    logits = rng.normal(0, 2, 20_000)
    labels = rng.random(20_000) < 1 / (1 + np.exp(-logits))
    assert fit_temperature(3 * logits, labels) == pytest.approx(3, rel=0.08)


def test_held_out_predictions_are_accurate_without_label_leakage(
    spark, small_folder, tmp_path
):
    labels = dict(read_rows(small_folder, "labels"))
    predictions = {
        row.doc_id: row for row in quality_scores(spark, small_folder).collect()
    }
    held_out = {
        doc_id: label
        for doc_id, label in labels.items()
        if predictions[doc_id].held_out
    }
    n_errors = sum(
        predictions[doc_id].predicted != label for doc_id, label in held_out.items()
    )
    assert n_errors < 0.5 * list(held_out.values()).count(0)
    flipped = labels | {doc_id: 1 - label for doc_id, label in held_out.items()}
    folder = write_corpus(
        tmp_path, documents=read_rows(small_folder)[::-1], labels=flipped.items()
    )
    assert to_multiset(quality_scores(spark, folder)) == to_multiset(
        predictions.values()
    )


def test_handles_edge_case_rows_and_labels(spark):
    docs = make_corpus_df(spark, EDGE_CASE_ROWS)
    labels = [(9001, 0), (9007, 1), (9007, 1), (9008, 0), (9008, 1)]
    labels += [(None, 1), (5, 0), (9004, None)]
    predictions = score_quality(
        docs, train_quality_model(docs, make_corpus_df(spark, labels, "labels"))
    ).collect()
    assert len(predictions) == len(EDGE_CASE_ROWS) and all(
        0 <= row.score <= 1 for row in predictions
    )
    assert (
        len({row.score for row in predictions if row.doc_id in (9001, 9002, 9003)}) == 1
    )


@pytest.mark.parametrize(
    ("rows", "labels", "scores"),
    [
        ([], [], []),
        ([(1, "a")], [], [0.5]),
        ([(1, "a"), (2, None)], [(1, 1), (2, 1)], [0.75] * 2),
    ],
    ids=["no documents", "no labels", "one label"],
)
def test_score_falls_back_to_smoothed_prior_when_a_class_is_missing(
    spark, rows, labels, scores
):
    docs = make_corpus_df(spark, rows)
    model = train_quality_model(docs, make_corpus_df(spark, labels, "labels"))
    assert [row.score for row in score_quality(docs, model).collect()] == scores
