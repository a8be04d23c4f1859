"""Tests for language identification and the underlying forward-backward algorithm."""

import string
from dataclasses import replace
from itertools import pairwise, product

import numpy as np
import pytest

from coursetrail.llm.crf import Posterior
from coursetrail.llm.language import (
    identify_languages,
    filter_by_language,
    train_language_model,
)
from coursetrail.llm.queries import document_languages
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    to_multiset,
    make_corpus_df,
    random_text,
    read_rows,
    write_corpus,
)
from tests.support.plans import physical_plan

ALPHABETS = {"el": "αβγδεζηθ", "north": "abcdefghij", "south": "ghijklmnop"}


def make_language_text(lang, num_words, seed=999):
    return random_text(seed, num_words, ALPHABETS[lang])


@pytest.fixture(scope="module")
def model(spark):
    rows = [
        (n, make_language_text(lang, 80, n), lang)
        for lang in ALPHABETS
        for n in range(20)
    ]
    return train_language_model(
        make_corpus_df(spark, [*rows, (1, None, "el"), (2, "unlabelled", None)])
    )


def test_forward_backward_matches_brute_force():
    rng = np.random.default_rng(0)
    scores = rng.normal(size=(3, 6))
    transitions = rng.normal(size=(3, 3))
    start_mask = np.array([True, False, False, True, True, False])
    marginals = np.zeros((3, 6))
    transition_counts = np.zeros((3, 3))
    for labels in product(range(3), repeat=6):
        label_pairs = [
            pair
            for pair, is_start in zip(pairwise(labels), start_mask[1:], strict=True)
            if not is_start
        ]
        weight = np.exp(
            scores[labels, range(6)].sum()
            + sum(transitions[pair] for pair in label_pairs)
        )
        marginals[labels, range(6)] += weight
        for pair in label_pairs:
            transition_counts[pair] += weight
    posterior = Posterior(scores, transitions, start_mask)
    normalizer = marginals[:, 0].sum()
    np.testing.assert_allclose(posterior.marginals, marginals / normalizer, rtol=1e-4)
    np.testing.assert_allclose(
        posterior.expected_transitions(), transition_counts / normalizer, rtol=1e-4
    )


def test_evidence_propagates_across_long_sequence():
    scores = np.zeros((2, 1000))
    self_loop_prob = 0.9995
    scores[0, 500] = 50
    transitions = np.log(
        [[self_loop_prob, 1 - self_loop_prob], [1 - self_loop_prob, self_loop_prob]]
    )
    marginals = Posterior(scores, transitions, np.arange(1000) == 0).marginals
    expected = 0.5 + 0.5 * (2 * self_loop_prob - 1) ** abs(np.arange(1000) - 500)
    np.testing.assert_allclose(marginals[0], expected, atol=1e-3)


def test_held_out_accuracy_is_high_without_label_leakage(spark, small_folder, tmp_path):
    rows = read_rows(small_folder)
    predictions = {
        row.doc_id: row for row in document_languages(spark, small_folder).collect()
    }
    is_correct = [
        predictions[i].lang_pred == lang
        for i, _, lang, _ in rows
        if predictions[i].held_out
    ]
    assert len(predictions) == len(rows) and 200 < len(is_correct) < 300
    assert np.mean(is_correct) > 0.99
    masked_rows = [
        (i, text, "xx" if predictions[i].held_out else lang)
        for i, text, lang, _ in rows
    ]
    masked_predictions = document_languages(
        spark, write_corpus(tmp_path, documents=masked_rows[::-1])
    ).collect()
    assert all(
        row.lang_pred == predictions[row.doc_id].lang_pred for row in masked_predictions
    )
    assert all(
        row.score == pytest.approx(predictions[row.doc_id].score, abs=2e-4)
        for row in masked_predictions
    )


def test_mixed_language_text_has_one_run_per_language(spark, model):
    text = f"{make_language_text('north', 30)}, 42 — {make_language_text('el', 10).upper()}\n{make_language_text('south', 20)}"
    (row,) = identify_languages(make_corpus_df(spark, [(1, text)]), model).collect()
    assert row.runs == [("north", 0, 30), ("el", 30, 40), ("south", 40, 60)]
    assert (row.lang_pred, row.score) == ("north", pytest.approx(0.5, abs=0.02))


def test_texts_without_letters_are_undetermined(spark, model):
    rows = [*EDGE_CASE_ROWS, (1, "12 + 3 — 😀 ²")]
    predictions = identify_languages(make_corpus_df(spark, rows), model).collect()
    undetermined = [
        (row.doc_id, row.score, len(row.runs))
        for row in predictions
        if row.lang_pred == "und"
    ]
    assert to_multiset(undetermined) == to_multiset(
        (doc_id, 0, 0) for doc_id in (1, 9001, 9002, 9003, None)
    )
    assert len(predictions) == len(rows) and all(
        0 <= row.score <= 1 for row in predictions
    )
    assert (
        next(row for row in predictions if row.doc_id == 9011).runs[-1].end == 200_000
    )


def test_filter_keeps_texts_with_dominant_language(spark, model):
    valid_rows = [
        (1, make_language_text("el", 9)),
        (1, make_language_text("el", 9)),
        (None, make_language_text("north", 30)),
    ]
    rejected_rows = [
        (1, None),
        (3, "1 2 3"),
        (4, " ".join(make_language_text(lang, 20) for lang in ALPHABETS)),
    ]
    assert to_multiset(
        filter_by_language(make_corpus_df(spark, valid_rows + rejected_rows), model)
    ) == to_multiset(make_corpus_df(spark, valid_rows))


def test_unsegmented_script_stays_dominant_with_few_latin_words(spark):
    def make_cjk_text(seed, num_clauses):
        return random_text(
            seed, num_clauses, [chr(0x4E00 + n) for n in range(300)]
        ).replace(" ", "，")

    rows = [(n, make_cjk_text(n, 80), "zh") for n in range(20)]
    rows += [(n, random_text(n, 80), "en") for n in range(20)]
    mixed_rows = [
        (1, f"{make_cjk_text(99, 200)}read the news"),
        (2, f"{random_text(99, 40)}—{make_cjk_text(99, 2)}"),
    ]
    predictions = identify_languages(
        make_corpus_df(spark, mixed_rows),
        train_language_model(make_corpus_df(spark, rows)),
    )
    chinese, english = sorted(predictions.collect())
    assert (chinese.lang_pred, english.lang_pred) == (
        "zh",
        "en",
    ) and chinese.score > 0.98
    assert [(run.lang, run.end - run.start) for run in chinese.runs][1:] == [("en", 3)]


def test_filter_drops_unseen_scripts_noise_and_excluded_languages(spark, small_folder):
    russian = (
        "Это обычный русский текст о погоде, новостях и жизни большого города. " * 9
    )
    outliers = [
        (-1, russian, "en"),
        (-2, random_text(1, 200, string.ascii_lowercase), "de"),
    ]
    outliers.append((-3, "今天的天气很好，我们一起去公园散步。" * 9, "fr"))
    rows = read_rows(small_folder)
    docs = make_corpus_df(spark, rows + outliers)
    model = train_language_model(docs)
    retained_ids = [row.doc_id for row in filter_by_language(docs, model).collect()]
    assert min(retained_ids) >= 0 and len(retained_ids) > 0.98 * len(rows)
    french_docs = filter_by_language(docs, model, languages=["fr"])
    assert physical_plan(french_docs).count("ArrowEvalPython (") == 1
    labels = [row.lang for row in french_docs.collect()]
    assert labels.count("fr") > 0.97 * max(
        len(labels), [row[2] for row in rows].count("fr")
    )


def test_ties_resolve_to_first_language(spark, model):
    uniform_model = replace(
        model, weights=0 * model.weights, transitions=0 * model.transitions
    )
    (row,) = identify_languages(
        make_corpus_df(spark, [(1, make_language_text("south", 9))]), uniform_model
    ).collect()
    assert (row.lang_pred, row.score) == ("el", 0.3333)


@pytest.mark.parametrize(
    "rows", [[], [(1, "no label"), (2, "...", "en")]], ids=["empty", "bare"]
)
def test_handles_no_usable_training_data(spark, rows):
    docs = make_corpus_df(spark, rows)
    model = train_language_model(docs)
    predictions = identify_languages(docs, model).collect()
    assert [row.lang_pred for row in predictions] == ["und"] * len(rows)
    assert to_multiset(filter_by_language(docs, model)) == to_multiset(
        make_corpus_df(spark, rows[:1])
    )
