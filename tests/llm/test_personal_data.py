"""Test PII patterns against reference regular expressions, and the tagger on held-out notes.

All names, addresses, numbers and passwords here are synthetic test data.
"""

import hashlib
import re
from dataclasses import replace
from itertools import product

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from hangarcast.llm import personal_data, queries, skip_chain
from hangarcast.llm.example_notes import generate_example_notes
from tests.compare import assert_same_rows
from tests.llm.texts import documents, generate_text

PATTERNS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
FRAGMENTS = [
    *"@.-_+ (a0é٣",
    "a@b.c",
    "1.2.",
    "255",
    "256",
    "+1 555",
    "4111 1111 1111 1111",
]
STORY = "Vessary left Lindale early. Nobody saw Ilka. Then Dr. Ilka Vessary wrote to the Vessarys."


@pytest.fixture(scope="module")
def model(spark):
    return personal_data.fit_pii_tagger(generate_example_notes(spark))


def naive_spans(text):
    def is_valid(kind, match):
        digits = [int(digit) for digit in re.findall("[0-9]", match)]
        luhn_sum = sum(
            sum(divmod(d * (1 + i % 2), 10)) for i, d in enumerate(reversed(digits))
        )
        if kind == "ip":
            return max(map(int, match.split("."))) <= 255
        if kind == "card":
            return 16 <= len(digits) <= 19 and luhn_sum % 10 == 0
        return kind == "email" or 8 <= len(digits) <= 15

    matches = (
        (kind, m)
        for kind, pattern in PATTERNS.items()
        for m in re.finditer(pattern, text)
    )
    return [
        (kind, *match.span()) for kind, match in matches if is_valid(kind, match[0])
    ]


def extract_entities(model, text):
    return [text[span.start : span.end] for span in model.tag([text], [[]])[0]]


@settings(max_examples=1500, deadline=None)
@given(st.lists(st.sampled_from(FRAGMENTS), max_size=25))
def test_pattern_spans_match_reference_regexes(fragments):
    assert personal_data.find_pattern_spans("".join(fragments)) == naive_spans(
        "".join(fragments)
    )


def test_corpus_report_adds_only_secrets_and_cards_missed_by_patterns(
    spark, corpus_dir, corpus
):
    def build_expected_row(doc_id, text):
        base = naive_spans(text)
        added = [
            ("secret", *match.span(1))
            for match in re.finditer(r'token = "(\w+)"', text)
        ]
        cards = [
            m.span() for m in re.finditer(r"\b[0-9]{16}\b", text) if naive_spans(m[0])
        ]
        added += [("number", *span) for span in cards if ("card", *span) not in base]
        base_csv, all_csv = (
            ",".join("%s:%d:%d" % s for s in spans) for spans in (base, base + added)
        )
        counts = (sum(span[0] == kind for span in base) for kind in PATTERNS)
        return (doc_id, *counts, hashlib.sha256(base_csv.encode()).hexdigest(), all_csv)

    expected = [
        build_expected_row(*doc) for doc in corpus.select("doc_id", "text").collect()
    ]
    assert_same_rows(queries.personal_data_report(spark, corpus_dir), expected)


def test_skip_edges_propagate_name_label_to_other_mentions(model):
    assert extract_entities(model, STORY) == [
        "Vessary",
        "Ilka",
        "Ilka Vessary",
        "Vessarys",
    ]
    linear_chain_model = replace(model, couplings=model.couplings * [1, 1, 0, 0])
    assert not {"Vessary", "Vessarys"} & set(
        extract_entities(linear_chain_model, STORY)
    )
    assert model.tag([STORY, "Vessary left early."], [[], []])[1] == []


def test_belief_propagation_is_exact_on_acyclic_graph():
    graph = skip_chain.TokenGraph(["Ilka Vessary met Ilka and the Vessarys"], [[]])
    unary = np.random.default_rng(0).normal(size=(4, 4))
    couplings = np.array([0.5, 1, 2, 1.5])
    expected, nodes = np.zeros((4, 4)), np.arange(4)
    for labels in map(np.array, product(range(4), repeat=4)):
        agreement_counts = [
            (labels[src] == labels[dst]).sum() for src, dst in graph.edges
        ]
        expected[labels, nodes] += np.exp(
            unary[labels, nodes].sum() + couplings @ agreement_counts
        )
    assert [len(src) for src, _ in graph.edges] == [0, 1, 1, 1]
    assert np.allclose(graph.propagate(unary, couplings)[0], expected / expected.sum(0))


def test_precision_and_recall_on_held_out_notes(spark, model):
    prediction_col = personal_data.pii_spans(spark, "text", model)
    rows = (
        generate_example_notes(spark, 400, seed=1)
        .select("spans", prediction_col)
        .collect()
    )
    true_positives = sum(
        len(set(expected) & set(predicted)) for expected, predicted in rows
    )
    assert true_positives / sum(len(predicted) for _, predicted in rows) >= 0.95
    assert true_positives / sum(len(expected) for expected, _ in rows) >= 0.9


def test_masking_handles_edge_cases(spark, model):
    long_text = (
        f"{generate_text(100_000, 1)} {'a' * 100_000} {'9' * 100_000} {'Word ' * 5000}"
    )
    masked = {
        None: None,
        "": "",
        "😀 to a.b@example.com, 10.0.0.1 or 300.1.1.1": "😀 to [EMAIL], [IP] or 300.1.1.1",
        "4111111111111111@example.com +1 (555) 555-0100": "[EMAIL] [PHONE]",
        "+1 555 555-0100 4111111111111111 4111111111111112": "[NUMBER] [NUMBER] 4111111111111112",
        "+1 555 555-0100 100.100.0.1": "[NUMBER] [IP]",
        "password: hunter22, SSN 123-45-6789": "password: [SECRET], SSN [NUMBER]",
        f"Mrs. Oravel {long_text}met Oravel": f"Mrs. [NAME] {long_text}met [NAME]",
    }
    rows = [(doc_id, text) for doc_id in (None, 1, 1) for text in masked]
    actual_df = personal_data.mask_pii(documents(spark, rows), model)
    assert_same_rows(
        actual_df, documents(spark, [(doc_id, masked[text]) for doc_id, text in rows])
    )


def test_handles_untrained_model_and_empty_input(spark):
    untrained_model = personal_data.fit_pii_tagger(generate_example_notes(spark, 0))
    docs_df = documents(spark, [(None, None), (1, "Dr. Ilka at 10.0.0.1")])
    pii_df = personal_data.find_pii(docs_df, untrained_model)
    assert pii_df.collect() == [(None, []), (1, [("ip", 12, 20)])]
    assert personal_data.find_pii(documents(spark, []), untrained_model).collect() == []
