"""Tests for the masked language model's window network and scoring. Texts are synthetic, some deliberately shuffled."""

import random

import numpy as np
import pyarrow as pa
import pytest

from tests.llm.support import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    documents,
    split_on_whitespace,
)
from weekwave.llm.masked_lm import TrainingSettings, fit_masked_model, score_documents
from weekwave.llm.queries import is_held_out, load_documents
from weekwave.llm.window_network import WindowNetwork

NETWORK = WindowNetwork(n_tokens=11, radius=2, embedding_size=3, hidden_size=4)
SETTINGS = TrainingSettings(
    n_words=40, n_endings=8, mask_share=0.5, epochs=2, syncs_per_epoch=2
)


def counting_text(seed, n_words=200):
    """Generate numbered words that increment by one or two, so each word is highly predictable from its context."""
    steps = np.random.default_rng(seed).integers(1, 3, n_words)
    return " ".join(f"w{number % 40}" for number in seed + np.cumsum(steps))


def parameters():
    initial_weights = NETWORK.initial_parameters(np.arange(11, 0, -1), 0)
    return initial_weights + np.random.default_rng(0).normal(
        0, 0.5, len(initial_weights)
    )


def log_probability_at(network, weights, tokens, position):
    padded, positions = network.pad(np.array(tokens), np.array([0, len(tokens)]))
    return network.log_probabilities(weights, padded, positions[[position]])[0]


@pytest.fixture(scope="module")
def model(spark):
    return fit_masked_model(
        documents(spark, [*map(counting_text, range(120)), *EDGE_CASE_TEXTS]), SETTINGS
    )


def test_prediction_ignores_masked_token_and_uses_bidirectional_context():
    probabilities = [
        np.exp(log_probability_at(NETWORK, parameters(), [1, 2, token, 3, 4], 2))
        for token in range(11)
    ]
    assert sum(probabilities) == pytest.approx(1)
    windows = ([1, 2, 5, 3, 4], [9, 2, 5, 3, 4], [1, 2, 5, 3, 9])
    assert (
        len(
            {log_probability_at(NETWORK, parameters(), tokens, 2) for tokens in windows}
        )
        == 3
    )


def test_gradient_matches_finite_differences():
    tokens = np.array([3, 0, 10, 4, 4, 1, 9, 2])
    weights = parameters()
    padded, positions = NETWORK.pad(tokens, np.array([0, 5, 8]))
    positions, gradient = positions[np.argsort(tokens)], np.zeros_like(weights)
    NETWORK.add_gradient(weights, padded, positions, gradient)

    def loss(delta):
        return -NETWORK.log_probabilities(weights + delta, padded, positions).sum()

    numerical_gradient = [
        (loss(delta) - loss(-delta)) / 2e-6 for delta in 1e-6 * np.eye(len(weights))
    ]
    np.testing.assert_allclose(gradient, numerical_gradient, atol=1e-6)


def test_held_out_text_has_lower_perplexity_than_shuffled_text(spark, model):
    fluent = counting_text(1000)
    shuffled = " ".join(random.Random(0).sample(fluent.split(), 200))
    scores = collect_by_id(
        score_documents(documents(spark, [fluent, shuffled, "zq xjv " * 100]), model)
    )
    assert scores[0].pseudo_perplexity < 4
    assert scores[1].pseudo_perplexity > 40 and scores[2].pseudo_perplexity > 40


def test_document_log_likelihood_is_sum_of_token_scores(spark, model):
    texts = [*EDGE_CASE_TEXTS, counting_text(1, 30), counting_text(2, 5000)]
    scores = collect_by_id(score_documents(documents(spark, texts), model))
    for doc_id, text in enumerate(texts):
        tokens = model.vocabulary.encode(pa.array([text or ""]))[0]
        log_probs = [
            float(log_probability_at(model.network, model.parameters, tokens, i))
            for i in range(len(tokens))
        ]
        assert scores[doc_id].n_tokens == len(split_on_whitespace(text))
        expected = sum(log_probs) - model.vocabulary.spelling_costs[tokens].sum()
        assert scores[doc_id].log_likelihood == pytest.approx(expected, rel=1e-4)
    assert scores[0][1:] == (0, 0.0, None)


def test_vocabulary_counts_every_word(model):
    assert model.vocabulary.counts.sum() == 120 * 200 + sum(
        len(split_on_whitespace(text)) for text in EDGE_CASE_TEXTS
    )


def test_trained_model_outperforms_unigram_baseline_on_held_out_sample_data(
    spark, data_dir
):
    docs = load_documents(spark, data_dir)
    untrained, trained = (
        collect_by_id(
            score_documents(
                docs.filter(is_held_out()),
                fit_masked_model(docs.filter(~is_held_out()), settings),
            )
        )
        for settings in (TrainingSettings(epochs=0), TrainingSettings())
    )
    assert (
        np.mean(
            [
                trained[doc_id].log_likelihood > untrained[doc_id].log_likelihood
                for doc_id in trained
            ]
        )
        > 0.9
    )
