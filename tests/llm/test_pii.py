"""Tests for PII patterns, CRF inference, and PII detection and redaction in text.

Patterns are checked against reference regexes, and the CRF against brute force.
All personal data and credentials here are synthetic.
"""

from __future__ import annotations

import hashlib
import re
from itertools import product

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from quartercast.llm import chain_field, pii, pii_examples, pii_patterns, queries
from quartercast.llm.word_shapes import extract_shape_features, tokenize_for_shapes
from tests.llm.support import EDGE_CASE_ROWS, make_documents_df, make_text_batch

REFERENCE_DETECTORS = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
    "ip": (r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", pii_patterns.is_ip),
    "card": (r"[0-9]([ -]?[0-9])+", pii_patterns.is_card),
    "phone": (r"\+[0-9][ ().0-9-]+[0-9]", pii_patterns.is_phone),
}
FRAGMENTS = [
    *"a1.@+- (_é",
    "255",
    "256",
    "1.2.",
    "a.b",
    "4111111111111111",
    "+4930123456",
]


@pytest.fixture(scope="module")
def tagger(spark):
    return pii.fit_tagger(pii_examples.starter_table(spark))


@settings(deadline=None, max_examples=500)
@given(st.lists(st.sampled_from(FRAGMENTS), max_size=30).map("".join))
def test_linear_time_patterns_match_reference_regexes(text):
    expected = [
        (kind, *match.span())
        for kind, (pattern, is_valid) in REFERENCE_DETECTORS.items()
        for match in re.finditer(pattern, text)
        if is_valid(match[0])
    ]
    assert list(pii_patterns.find_pattern_spans(text)) == expected


def test_validators_handle_boundary_values():
    assert pii_patterns.is_card("4111 1111 1111 1111") and pii_patterns.is_card(
        "378282246310005"
    )
    assert not pii_patterns.is_card("4111 1111 1111 1112") and not pii_patterns.is_card(
        "0" * 20
    )
    assert pii_patterns.is_ip("0" * 5000 + "1.255.0.00") and not pii_patterns.is_ip(
        "1.2.3.256"
    )
    assert not list(
        pii_patterns.find_pattern_spans("a" * 200_000 + " @ . " + "7" * 200_000)
    )


def test_viterbi_and_forward_backward_match_brute_force():
    rng = np.random.default_rng(0)
    bounds = np.array([0, 4, 4, 5, 8])
    emissions = rng.normal(size=(8, 3))
    transitions = rng.normal(size=(3, 3))
    labels = chain_field.viterbi(emissions, transitions, bounds)
    log_partition, marginals, _ = chain_field.forward_backward(
        emissions, transitions, bounds
    )
    for start, end in (0, 4), (4, 5), (5, 8):
        paths = np.array(list(product(range(3), repeat=end - start)))
        padded_paths = np.pad(paths, [(0, 0), (1, 1)])
        scores = emissions[range(start, end), paths].sum(axis=1)
        scores += transitions[padded_paths[:, :-1], padded_paths[:, 1:]].sum(axis=1)
        probs = np.exp(scores) / np.exp(scores).sum()
        assert labels[start:end].tolist() == paths[scores.argmax()].tolist()
        np.testing.assert_allclose(
            marginals[start:end], np.tensordot(probs, np.eye(3)[paths], 1)
        )
        log_partition -= np.log(np.exp(scores).sum())
    assert log_partition == pytest.approx(0)


def test_tagger_matches_full_viterbi_and_is_accurate_on_held_out_sentences(tagger):
    sentences, expected_spans = zip(
        *pii_examples.generate_example_sentences(400, seed=1)
    )
    tokens = tokenize_for_shapes(make_text_batch(sentences))
    crf = tagger.field
    features, contexts = extract_shape_features(tokens)
    emissions = crf.emissions(features)[contexts]
    viterbi_labels = chain_field.viterbi(emissions, crf.transitions, tokens.bounds)
    assert (
        crf.decode(features, contexts, tokens.bounds).tolist()
        == viterbi_labels.tolist()
    )
    predicted_spans = tagger.tag(make_text_batch(sentences))
    true_positives = sum(
        len(set(a) & set(b)) for a, b in zip(predicted_spans, expected_spans)
    )
    assert true_positives > 0.96 * max(
        sum(map(len, predicted_spans)), sum(map(len, expected_spans))
    )


def test_redacts_handwritten_sentences(spark, tagger):
    cases = {
        "Écris à jo@example.org ou 10.0.0.1.": "Écris à [EMAIL] ou [IP].",
        "we met Dr. Ada Quill at 12 Elm Street today": "we met Dr. [NAME] at [ADDRESS] today",
        "ring me on (202) 555-0143 after six": "ring me on [PHONE] after six",
        "use +1 (202) 555-0143 4111111111111111 now": "use [PHONE] [CARD] now",
        "write to jo [at] example [dot] org please": "write to [EMAIL] please",
        "set password=0a1b2c3d4e5f6a7b8c and go": "set password=[SECRET] and go",
        "set password=Tr0ub4dor!3xyz, and go": "set password=[SECRET], and go",
        "use api_key=my_test_Aa1Bb2Cc3Dd4Ee5Ff6Gg7Hh8 here": "use api_key=[SECRET] here",
        "Call me on 020 7946 0958 tomorrow.": "Call me on [PHONE] tomorrow.",
        "Dear Ada Quill, it left on 2021-03-04.": "Dear [NAME], it left on 2021-03-04.",
        "Mrs. O'Quill and Prof. Jo-Ann McQuill met.": "Mrs. [NAME] and Prof. [NAME] met.",
        "IBAN: DE00 1234 5678 1234 5678 90 is mine": "IBAN: [ACCOUNT] is mine",
        "born on 12/03/1985, moved on 01/02/1990": "born on [BIRTH_DATE], moved on 01/02/1990",
    }
    non_pii_texts = [
        "Licensed under the Example License, Version 2.0. Look at New York at 10:30 on 2024-05-06.",
        "The secret is patience. In 1999 there were 1,234,567 of them, see section 3.2.1.",
        "neither 4111111111111112 nor 300.1.2.3 is real",
        "The The The The | at | at | STOP!! STOP!!",
    ]
    cases |= {text: text for text in non_pii_texts}
    redacted_rows = pii.redact(
        make_documents_df(spark, list(enumerate(cases))), tagger
    ).collect()
    assert [row.text for row in redacted_rows] == list(cases.values())


def test_handles_edge_case_rows(spark, tagger):
    long_text = EDGE_CASE_ROWS[3][1]
    docs_df = make_documents_df(spark, [*EDGE_CASE_ROWS, (1, f"{long_text} a@b.cc")])
    assert pii.redact(docs_df, tagger).collect() == [
        *EDGE_CASE_ROWS,
        (1, f"{long_text} [EMAIL]"),
    ]
    result_rows = pii.detect_pii(docs_df, tagger, keep=["spans"]).collect()
    assert [len(row.spans) for row in result_rows] == [0] * len(EDGE_CASE_ROWS) + [1]
    assert pii.detect_pii(make_documents_df(spark, []), tagger).collect() == []


def test_untrained_tagger_returns_only_pattern_matches(spark):
    untrained_tagger = pii.fit_tagger(pii_examples.starter_table(spark, 0))
    assert untrained_tagger.find(make_text_batch(["Dr. Ada a@b.cc"])) == [
        {("email", 8, 14): True}
    ]


def test_query_counts_and_hashes_pattern_spans(spark, tmp_path):
    rows = [(1, "😀 10.0.0.1 then a@b.cc and Dr. Ada Quill"), (2, None)]
    make_documents_df(spark, rows).write.parquet(str(tmp_path / "documents.parquet"))
    pattern_spans = "email:16:22,ip:2:10"
    assert sorted(queries.personal_data(spark, str(tmp_path)).collect()) == [
        (
            1,
            1,
            1,
            0,
            0,
            hashlib.sha256(pattern_spans.encode()).hexdigest(),
            f"{pattern_spans},name:31:40",
        ),
        (2, 0, 0, 0, 0, hashlib.sha256(b"").hexdigest(), ""),
    ]
