"""Tests for redacting direct identifiers and disclosing terms. All personal data here is synthetic."""

import hashlib
import math
import re
import time
from collections import Counter, defaultdict

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from coursetrail.llm.identifiers import IDENTIFIER_KINDS, find_identifiers
from coursetrail.llm.queries import personal_data
from coursetrail.llm.sanitization import (
    SanitizationPolicy,
    find_disclosing_terms,
    sanitize,
)
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    ascii_lower,
    to_multiset,
    make_corpus_df,
    read_rows,
)

PATTERNS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([ -]?[0-9])+",
    "phone": r"\+[0-9][ ().0-9-]+[0-9]",
}
FRAGMENTS = [
    *"a@.+- _(é0",
    "x@y.z",
    "255.",
    "256",
    "1.2.",
    "0001",
    "4111111111111111",
    "+1555",
]
BACKGROUND_DOCUMENTS = [(n, f"write to the office of town{n}") for n in range(200)]
PII_DOCUMENTS = [
    (301, "Zoë Quill: write to zq@mail.example of the Harbour office"),
    (302, "😀 the Harbour Quill, ZQ@mail.example"),
    (303, "Harbour without anyone"),
    (304, "Harbour 10.0.0.1"),
]


def reference_spans(text):
    def is_valid(kind, match):
        digits = [int(digit) for digit in re.findall("[0-9]", match)]
        luhn = sum(
            sum(divmod(d * (1 + i % 2), 10)) for i, d in enumerate(reversed(digits))
        )
        if kind == "ip":
            return max(map(int, match.split("."))) <= 255
        if kind == "card":
            return 12 <= len(digits) <= 19 and luhn % 10 == 0
        return kind == "email" or 9 <= len(digits) <= 15

    matches = (
        (kind, match)
        for kind in IDENTIFIER_KINDS
        for match in re.finditer(PATTERNS[kind], text)
    )
    spans = [
        (kind, *match.span()) for kind, match in matches if is_valid(kind, match[0])
    ]
    return sorted(spans, key=lambda span: span[1])


@settings(deadline=None, max_examples=1500)
@given(st.lists(st.sampled_from(FRAGMENTS), max_size=25).map("".join))
def test_identifiers_match_reference_patterns(text):
    assert find_identifiers(text) == reference_spans(text)


@pytest.mark.parametrize("unit", ["a", "1", "1.", "a@", "@a.b", "+1 ", "1 "])
def test_long_runs_take_linear_time(unit):
    start_time = time.process_time()
    find_identifiers(unit * 200_000 + " 1.2.3." + "9" * 5000)
    assert time.process_time() - start_time < 5


def reference_disclosures(texts):
    """Return each text's disclosing-term spans by counting all term-identifier co-occurrences."""
    term_counts = Counter()
    entity_counts = Counter()
    cooccurrences = defaultdict(list)
    candidates_by_doc = []
    for text in texts:
        words = list(re.finditer(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", ascii_lower(text)))
        overlaps = {
            (start, end): [
                n for n, w in enumerate(words) if w.start() < end and w.end() > start
            ]
            for _, start, end in reference_spans(text)
        }
        identifier_indices = {n for indices in overlaps.values() for n in indices}
        candidates = {
            n: word for n, word in enumerate(words) if n not in identifier_indices
        }
        context_pairs = {
            (text[start:end].lower(), candidates[n][0])
            for (start, end), indices in overlaps.items()
            for n in candidates.keys() & range(indices[0] - 10, indices[-1] + 11)
        }
        term_counts.update({word[0] for word in words})
        entity_counts.update({text[start:end].lower() for start, end in overlaps})
        candidates_by_doc.append(candidates.values())
        for pair in context_pairs:
            cooccurrences[pair].append(text)
    max_disclosure = defaultdict(float)
    for (entity, term), pair_texts in cooccurrences.items():
        pmi = math.log(
            len(texts) * len(pair_texts) / (entity_counts[entity] * term_counts[term])
        )
        if len(set(pair_texts)) >= 2 or len(pair_texts) == term_counts[term]:
            max_disclosure[term] = max(
                max_disclosure[term], pmi / math.log(len(texts) / entity_counts[entity])
            )
    kinds = {
        t: "removed" if d >= 0.99 else "generalised"
        for t, d in max_disclosure.items()
        if d >= 0.9
    }
    return [
        [(kinds[w[0]], *w.span()) for w in words if w[0] in kinds]
        for words in candidates_by_doc
    ]


def test_personal_data_matches_reference_identifiers_and_disclosing_terms(
    spark, small_folder
):
    results = {row.doc_id: row for row in personal_data(spark, small_folder).collect()}
    ids, texts, *_ = zip(*read_rows(small_folder))
    disclosures = reference_disclosures(texts)
    for doc_id, text, term_spans in zip(ids, texts, disclosures):
        spans, row = reference_spans(text), results[doc_id]
        serialized_spans = ",".join(":".join(map(str, span)) for span in spans)
        assert list(row[1:5]) == [
            sum(span[0] == kind for span in spans) for kind in IDENTIFIER_KINDS
        ]
        assert row.base_sha256 == hashlib.sha256(serialized_spans.encode()).hexdigest()
        sorted_spans = sorted(spans + term_spans, key=lambda span: span[1])
        assert row.spans == ",".join(":".join(map(str, span)) for span in sorted_spans)
        assert bool(row.spans) == bool(spans)
    assert any(disclosures)


def test_disclosure_is_mutual_information_over_information_content(spark):
    terms_df = find_disclosing_terms(
        make_corpus_df(spark, BACKGROUND_DOCUMENTS + PII_DOCUMENTS),
        SanitizationPolicy(0.5, min_texts=2),
    )
    harbour_score = math.log(204 * 2 / (2 * 4)) / math.log(204 / 2)
    assert sorted(row.disclosure for row in terms_df.collect()) == pytest.approx(
        [harbour_score, 1]
    )


def test_disclosing_terms_are_generalised_or_removed_in_every_text(
    spark, no_broadcasts
):
    results = sanitize(
        make_corpus_df(spark, BACKGROUND_DOCUMENTS + PII_DOCUMENTS),
        SanitizationPolicy(0.8, min_texts=2),
    ).collect()
    assert {row.doc_id: row.sanitized for row in results} == dict(
        BACKGROUND_DOCUMENTS
    ) | {
        301: "Zoë [removed]: write to [email] of the [name] office",
        302: "😀 the [name] [removed], [email]",
        303: "[name] without anyone",
        304: "[name] [ip]",
    }
    spans = next(row.spans for row in results if row.doc_id == 302)
    assert spans == [("generalised", 6, 13), ("removed", 14, 19), ("email", 21, 36)]


def test_redacting_texts_without_identifiers_requires_repeated_cooccurrence(spark):
    recurring_rows = [
        (400 + n, f"Quillfeather town{n} q@mail.example") for n in range(21)
    ]
    duplicate_rows = [(500, "rarely c@mail.example")] * 3
    no_identifier_rows = [(1000, "Quillfeather has been ill"), (1001, "rarely ill")]
    sanitized_df = sanitize(
        make_corpus_df(
            spark,
            BACKGROUND_DOCUMENTS + recurring_rows + duplicate_rows + no_identifier_rows,
        )
    ).where("doc_id >= 1000")
    assert {row.sanitized for row in sanitized_df.collect()} == {
        "[name] has been ill",
        "rarely ill",
    }


def test_protected_words_and_their_disclosing_terms_are_redacted(spark):
    rows = [
        (1, "zorvex to Glimmerpox"),
        (2, "glimmerpox: the zorvex"),
        (3, "the zorvex of town"),
    ]
    policy = SanitizationPolicy(
        protected_words=("GlimmerPox",), broader={"zorvex": "drug"}
    )
    sanitized_df = sanitize(
        make_corpus_df(spark, BACKGROUND_DOCUMENTS + rows), policy
    ).where("size(spans) > 0")
    assert {row.sanitized for row in sanitized_df.collect()} == {
        "drug to [protected]",
        "[protected]: the drug",
        "the drug of town",
    }


def test_handles_edge_case_rows_overlapping_spans_and_single_occurrence_name(spark):
    long_text = EDGE_CASE_ROWS[-1][1]
    prefix = f"{long_text}{' one' * 9}"
    cases = {"+4222222222222@a.example!": "[email]!", "one": "one"}
    cases[f"{prefix} Quillfeather a@b.example"] = f"{prefix} [removed] [email]"
    sanitized_df = sanitize(
        make_corpus_df(spark, EDGE_CASE_ROWS + [(None, text) for text in cases])
    )
    expected = [(row[0], row[1] or "") for row in EDGE_CASE_ROWS] + [
        (None, t) for t in cases.values()
    ]
    assert to_multiset(sanitized_df.select("doc_id", "sanitized")) == to_multiset(
        expected
    )


def test_handles_empty_input(spark):
    assert sanitize(make_corpus_df(spark, [])).collect() == []
