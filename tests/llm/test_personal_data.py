"""Well-formed PII is always detected, and boosted trees classify the ambiguous candidates.

All addresses and numbers in these tests are synthetic.
"""

import hashlib
import re

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.helpers import collect_tuples
from tests.llm.helpers import (
    make_corpus_df,
    make_document,
    format_spans,
    make_edge_case_documents,
    generate_text,
)
from watchtally.llm.boosting import fit_trees, predict_log_odds
from watchtally.llm.personal_candidates import CANDIDATE_PATTERNS
from watchtally.llm.personal_data import Redactor, fit_redactor, redact
from watchtally.llm.personal_examples import generate_synthetic_examples

UNTRAINED_REDACTOR = Redactor([], 1.0, dict.fromkeys(CANDIDATE_PATTERNS, np.inf))
TEXT_FRAGMENTS = [*"@.-+ ()_\né\U0001f600", "a", "b.c", "0", "1.", "255.", "256"]
TEXT_FRAGMENTS += ["555", "4111 1111", "0" * 7]


def passes_luhn(digits):
    values = (int(digit) * (1 + i % 2) for i, digit in enumerate(reversed(digits)))
    return sum(value - 9 * (value > 9) for value in values) % 10 == 0


REFERENCE_RULES = {
    "email": (
        r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
        lambda text, digits: True,
    ),
    "ip": (
        r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
        lambda text, digits: max(map(int, text.split("."))) <= 255,
    ),
    "card": (
        r"[0-9]([\x20-]?[0-9])+",
        lambda text, digits: 14 <= len(digits) <= 19 and passes_luhn(digits),
    ),
    "phone": (
        r"\+[0-9][\x20().0-9-]+[0-9]",
        lambda text, digits: 10 <= len(digits) <= 15,
    ),
}


def reference_spans(text):
    spans = [
        (kind, *match.span())
        for kind, (pattern, is_valid) in REFERENCE_RULES.items()
        for match in re.finditer(pattern, text or "")
        if is_valid(match[0], re.findall("[0-9]", match[0]))
    ]
    return sorted(spans, key=lambda span: span[1])


def reference_base_digest(doc_id, text):
    spans = reference_spans(text)
    counts = (sum(span[0] == kind for span in spans) for kind in REFERENCE_RULES)
    return dict(
        enumerate(
            (doc_id, *counts, hashlib.sha256(format_spans(spans).encode()).hexdigest())
        )
    )


@pytest.fixture(scope="module")
def redactor(spark):
    rows = [
        make_document(n, generate_text(n)) for n in range(300)
    ] + make_edge_case_documents()
    return fit_redactor(generate_synthetic_examples(make_corpus_df(spark, rows)))


@settings(deadline=None, max_examples=500)
@given(st.lists(st.sampled_from(TEXT_FRAGMENTS), max_size=50).map("".join))
def test_rule_based_spans_match_reference_regexes(text):
    assert [span[:3] for span in UNTRAINED_REDACTOR.find([text])[0]] == reference_spans(
        text
    )


def test_long_repetitive_input_is_scanned_in_linear_time():
    runs = [unit * 50_000 for unit in ("a", "1", "0", "a.", "+", ":")]
    assert UNTRAINED_REDACTOR.find([f"{run} @" for run in runs]) == [[]] * len(runs)
    assert UNTRAINED_REDACTOR.find([f"{runs[2]}1.2.3.4"])[0][0][:3] == ("ip", 0, 50_007)


def test_boosted_trees_learn_feature_interaction():
    features = np.random.default_rng(1).integers(10, size=(3000, 4))
    labels = (features[:, 0] > 3) ^ (features[:, 2] > 6)
    trees = fit_trees(features[:2000], labels[:2000], count=20)
    assert ((predict_log_odds(trees, features[2000:]) > 0) == labels[2000:]).all()


def test_unseen_examples_are_redacted_with_high_precision_and_recall(spark, redactor):
    contexts = make_corpus_df(
        spark, [make_document(n, generate_text(n, lang="fr")) for n in range(300)]
    )
    examples = generate_synthetic_examples(contexts, 1500, seed=7).collect()
    predictions = redactor.find([example.text for example in examples])
    outcomes = [
        (bool(example.spans), bool(spans))
        for example, spans in zip(examples, predictions)
    ]
    tp, fn, fp = map(outcomes.count, [(True, True), (True, False), (False, True)])
    assert tp / (tp + fn) > 0.97 and tp / (tp + fp) > 0.95


def test_redaction_uses_context_and_replaces_only_detected_spans(spark, redactor):
    expected = {
        "\U0001f600 write to jo@example.com or 10.0.0.1": "\U0001f600 write to [EMAIL] or [IP]",
        "ask jo [at] example [dot] com today": "ask [LIKELY_EMAIL] today",
        "please call 2025550143 soon": "please call [LIKELY_PHONE] soon",
        "your order 2025550143 ships": "your order 2025550143 ships",
        "it is 4111 1111 1111 1111 or 4111 1111 1111 1112": "it is [CARD] or [LIKELY_CARD]",
        "seen on 2024-01-15 at 12:30:05": "seen on 2024-01-15 at 12:30:05",
    }
    docs = make_corpus_df(
        spark, [make_document(n, text) for n, text in enumerate(expected)]
    )
    assert collect_tuples(redact(docs, redactor), "doc_id", "text") == list(
        enumerate(expected.values())
    )


def test_edge_case_documents_are_unchanged(spark, redactor):
    docs = make_corpus_df(spark, make_edge_case_documents())
    clean_docs = redact(docs, redactor).filter("size(spans) = 0")
    assert collect_tuples(clean_docs, "doc_id", "text") == collect_tuples(
        docs, "doc_id", "text"
    )


def test_handles_empty_corpus(spark):
    empty_df = make_corpus_df(spark, [])
    assert generate_synthetic_examples(empty_df, 10).count() == 10
    assert redact(
        empty_df, fit_redactor(generate_synthetic_examples(empty_df, 0))
    ).isEmpty()
