"""Tests for the log-bilinear model: gradient, normalisation, token counts and held-out likelihood."""

from __future__ import annotations

from collections import Counter
from dataclasses import replace
from math import log10
from random import Random
from unittest.mock import patch

import numpy as np
import pytest

from farelane.llm import lm_scoring, queries
from farelane.llm.lm_scoring import score_documents, train_language_model
from farelane.llm.log_bilinear import LogBilinear
from tests.comparing import assert_same_rows
from tests.llm.corpora import (
    make_documents_df,
    assign_random_ids,
    make_edge_case_rows,
    generate_text,
    words_of,
)


@pytest.fixture
def network() -> LogBilinear:
    rng = np.random.default_rng(1)
    model = LogBilinear.untrained(
        rng.dirichlet(np.ones(7)), context=2, dimensions=3, seed=0
    )
    return replace(model, parameters=rng.normal(0, 0.7, len(model.parameters)))


def test_unit_probabilities_sum_to_one(network):
    contexts = np.repeat(np.random.default_rng(2).integers(7, size=(100, 2)), 7, axis=0)
    probabilities = np.exp(
        network.log_probabilities(contexts, np.tile(np.arange(7), 100))
    )
    assert probabilities.reshape(100, 7).sum(axis=1) == pytest.approx(1, rel=1e-5)


def test_nce_gradient_matches_finite_differences(network):
    rng = np.random.default_rng(3)
    contexts = rng.integers(7, size=(9, 2))
    targets = rng.integers(7, size=9)
    noise = rng.integers(7, size=4)

    def nce_loss(parameters: np.ndarray) -> float:
        inputs, positions, outputs, biases = network._parts(parameters)
        logits = (
            inputs[contexts].reshape(9, -1) @ positions @ outputs.T + biases - np.log(4)
        )
        return np.mean(
            np.logaddexp(0, -logits[np.arange(9), targets])
            + np.logaddexp(0, logits[:, noise]).sum(axis=1)
        )

    deltas = 1e-5 * np.eye(len(network.parameters))
    numerical_gradient = [
        (nce_loss(network.parameters + delta) - nce_loss(network.parameters - delta))
        / 2e-5
        for delta in deltas
    ]
    assert network.nce_gradient(contexts, targets, noise) == pytest.approx(
        numerical_gradient, abs=1e-6
    )


@pytest.mark.parametrize("frequent_words", [5, 100_000])
def test_counts_and_base_scores_are_exact(spark, frequent_words):
    rng = Random(4)
    rows = assign_random_ids(
        rng, [generate_text(rng, size) for size in (*range(40), 30_000)]
    ) + make_edge_case_rows(generate_text(rng, 20))
    train_rows = rows[::2]

    def tokenize(text):
        return [*(word.lower() for word in words_of(text)), None]

    counts = Counter(token for _, text in train_rows for token in tokenize(text))
    smoothed_total = counts.total() + 0.5 * (len(counts) + 1)
    expected = [
        (
            doc_id,
            len(tokens),
            sum(token in counts for token in tokens),
            sum(log10((counts[t] + 0.5) / smoothed_total) for t in tokens),
        )
        for doc_id, tokens in ((doc_id, tokenize(text)) for doc_id, text in rows)
    ]
    model = train_language_model(
        make_documents_df(spark, train_rows),
        word_units=3,
        frequent_words=frequent_words,
    )
    scored_df = score_documents(make_documents_df(spark, rows), model)
    assert (model.train_tokens, model.distinct_tokens) == (counts.total(), len(counts))
    assert_same_rows(
        scored_df.select("doc_id", "n_tokens", "n_known", "base_score"), expected
    )
    assert all(row.score < 0 and row.perplexity > 1 for row in scored_df.collect())


def test_text_probabilities_are_normalised_and_depend_on_word_order(spark):
    model = train_language_model(
        make_documents_df(spark, enumerate(["up down"] * 60_000)).coalesce(1),
        word_units=1,
    )
    texts = ["", "up", "down", "up up", "up down", "down up", "down down"]
    scored_df = score_documents(make_documents_df(spark, enumerate(texts)), model)
    probabilities = {row.text: 10**row.score for row in scored_df.collect()}
    assert 0.8 < probabilities["up down"] < sum(probabilities.values()) <= 1


@pytest.mark.parametrize(
    ("texts", "options", "passes"), [(1, {}, 3), (1100, {}, 3), (1, {"epochs": 2}, 2)]
)
def test_epoch_count_is_independent_of_corpus_size(spark, texts, options, passes):
    with patch.object(
        lm_scoring, "_trained", side_effect=lambda initial_model, *_: initial_model
    ) as mock_train:
        train_language_model(
            make_documents_df(spark, enumerate(["up down " * 500] * texts)), **options
        )
    assert mock_train.call_count == passes * len(lm_scoring._TRAINING_STAGES)


def test_model_trained_on_empty_corpus_has_no_known_tokens(spark):
    model = train_language_model(make_documents_df(spark, []))
    [row] = score_documents(
        make_documents_df(spark, [(1, "two words")]), model
    ).collect()
    assert (row.n_tokens, row.n_known, row.base_score) == (
        3,
        0,
        pytest.approx(0),
    ) and row.score < 0


def test_model_beats_unigram_baseline_on_held_out_documents(spark, medium_data):
    scores = (
        queries.language_model_scores(spark, medium_data).toPandas().query("held_out")
    )
    assert (scores.score - scores.base_score).sum() / scores.n_tokens.sum() > 0.1
    assert (scores.score > scores.base_score).mean() > 0.9
