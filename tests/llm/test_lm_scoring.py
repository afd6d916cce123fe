"""Tests for GRU numerical correctness, training and the exact unigram baseline."""

import math
import random
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.helpers import assert_rows_equal, collect_dicts, collect_tuples
from tests.llm.helpers import (
    make_corpus_df,
    make_document,
    make_edge_case_documents,
    generate_text,
    split_words,
)
from watchtally.llm.batches import lengths_to_offsets
from watchtally.llm.gru import END_TOKEN, MAX_LANES, WINDOW_SIZE, Network
from watchtally.llm.lm_scoring import score_documents

TOKENS, HIDDEN = 20, 3


@pytest.fixture
def network():
    untrained = Network.from_frequencies(np.arange(TOKENS, 0, -1.0), HIDDEN, seed=0)
    return Network(
        untrained.layout, np.random.default_rng(1).normal(size=len(untrained.weights))
    )


def reference_log_likelihood(network, tokens):
    inputs, recurrent, classes, outputs = network.layout.views(network.weights)
    state, prev_token, total, starts = (
        np.zeros(HIDDEN),
        END_TOKEN,
        0.0,
        network.layout.class_starts,
    )
    for token in tokens:
        input_proj = inputs[prev_token].reshape(3, -1)
        hidden_proj = (recurrent @ state).reshape(3, -1)
        update_gate, reset_gate = 1 / (1 + np.exp(-input_proj[:2] - hidden_proj[:2]))
        state = update_gate * state + (1 - update_gate) * np.tanh(
            input_proj[2] + reset_gate * hidden_proj[2]
        )
        class_id = np.searchsorted(starts, token, side="right") - 1
        prev_token = token
        class_exp, token_exp = (
            np.exp(layer @ [*state, 1]) for layer in (classes, outputs)
        )
        in_class_prob = (
            token_exp[token] / token_exp[starts[class_id] : starts[class_id + 1]].sum()
        )
        total += math.log(class_exp[class_id] / class_exp.sum() * in_class_prob)
    return total


def reference_base_scores(rows, is_held_out):
    tokenized_docs = [[*split_words(row[1]), None] for row in rows]
    counts = Counter(
        t
        for row, tokens in zip(rows, tokenized_docs)
        if not is_held_out(row[0])
        for t in tokens
    )
    train_tokens = counts.total()
    smoothed_total = train_tokens + 0.1 * (len(counts) + 1)
    return [
        {
            "doc_id": row[0],
            "held_out": is_held_out(row[0]),
            "n_tokens": len(tokens),
            "n_known": sum(token in counts for token in tokens),
            "train_tokens": train_tokens,
            "base_score": sum(
                math.log10((counts[token] + 0.1) / smoothed_total) for token in tokens
            ),
        }
        for row, tokens in zip(rows, tokenized_docs)
    ]


def test_backpropagation_matches_finite_differences(network):
    rng = np.random.default_rng(2)
    window = rng.integers(TOKENS, size=(7, 4))
    state = rng.normal(size=(HIDDEN, 4))
    window[3, 1] = END_TOKEN

    def compute_loss(weights):
        perturbed = Network(network.layout, weights)
        return -perturbed._predict(perturbed._run(window[:-1], state)[0], window[1:])[
            0
        ].mean()

    deltas = np.eye(len(network.weights)) * 1e-6
    expected = [
        (compute_loss(network.weights + d) - compute_loss(network.weights - d)) / 2e-6
        for d in deltas
    ]
    assert network.gradient(window[:-1], window[1:], state)[0] == pytest.approx(
        expected, abs=1e-7
    )


def test_hidden_state_persists_across_windows_and_resets_between_documents(network):
    rng = np.random.default_rng(3)
    sizes = (
        0,
        5,
        WINDOW_SIZE * MAX_LANES // 2 + 50,
        40,
        WINDOW_SIZE * MAX_LANES // 2 + 9,
        1,
    )
    documents = [[*rng.integers(1, TOKENS, size), END_TOKEN] for size in sizes]
    result = network.log_likelihoods(
        np.concatenate(documents), lengths_to_offsets(np.add(sizes, 1))
    )
    assert result == pytest.approx(
        [reference_log_likelihood(network, d) for d in documents], rel=1e-10
    )


def test_counts_are_exact_for_listed_words_joined_words_and_edge_cases(spark):
    rows = [
        make_document(n, generate_text(n, n).title(), None) for n in range(60)
    ] + make_edge_case_documents()
    rows += [make_document(n, f"{'x' * 100}\n</s> É é") for n in (61, 62, 63)]
    held_out = F.col("doc_id") % 3 == 0
    docs = make_corpus_df(spark, rows)
    result = collect_dicts(
        score_documents(docs, held_out, own_tokens=30, listed_words=90, rounds=2)
    )
    expected = reference_base_scores(
        rows, lambda doc_id: doc_id is not None and doc_id % 3 == 0
    )
    assert_rows_equal(
        [{name: row[name] for name in expected[0]} for row in result], expected
    )
    assert all(-math.inf < row["score"] < 0 for row in result)


def test_network_learns_word_order_unlike_unigram_baseline(spark):
    rng = random.Random(4)
    cycle = [f"w{n}" for n in range(12)]
    rows = [
        make_document(n, " ".join((cycle * 9)[rng.randrange(12) :])) for n in range(600)
    ]
    rows.append(
        make_document(
            -1, " ".join(rng.sample(rows[0][1].split(), rows[0][1].count("w")))
        )
    )
    scores = score_documents(make_corpus_df(spark, rows), F.col("doc_id") <= 0).filter(
        "held_out"
    )
    (_, shuffled, shuffled_base), (_, ordered, ordered_base) = collect_tuples(
        scores, "doc_id", "score", "base_score"
    )
    assert (
        shuffled_base == pytest.approx(ordered_base)
        and shuffled < shuffled_base < 4 * ordered
    )


def test_handles_empty_training_set(spark):
    assert score_documents(make_corpus_df(spark, []), F.lit(False), rounds=1).isEmpty()
    (row,) = collect_dicts(
        score_documents(
            make_corpus_df(spark, [make_document(1, "a b")]), F.lit(True), rounds=1
        )
    )
    assert (row["n_tokens"], row["n_known"], row["train_tokens"]) == (3, 0, 0)
    assert row["base_score"] == pytest.approx(0) and row["score"] < 0
