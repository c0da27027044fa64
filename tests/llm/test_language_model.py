import math
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from casemill.llm import jobs
from casemill.llm.documents import BLOCK_BYTES
from casemill.llm.gru import END_TOKEN, Network, Trainer
from casemill.llm.language_model import (
    LanguageModelConfig,
    score_documents,
    train_language_model,
)
from tests.llm.corpora import EDGE_CASE_ROWS, ascii_lower, documents, prose, split_words


@pytest.fixture
def network():
    untrained = Network.from_counts(
        np.array([90, 40, 9, 8, 7, 3, 2, 1, 1]), classes=4, hidden=3
    )
    return untrained.with_vector(
        np.random.default_rng(1).normal(0, 0.7, len(untrained.vector))
    )


def tokenize(text):
    return [*split_words(ascii_lower(text)), None]


def test_gradient_matches_finite_differences(network):
    rng = np.random.default_rng(2)
    inputs = rng.integers(9, size=(6, 4))
    targets = rng.integers(-1, 9, size=(6, 4))
    state = rng.normal(size=(3, 4))
    perturbations = 1e-6 * np.eye(len(network.vector))
    loss_plus, loss_minus = (
        np.array(
            [
                network.with_vector(network.vector + sign * perturbation).backpropagate(
                    inputs, targets, state
                )[0]
                for perturbation in perturbations
            ]
        )
        for sign in (1, -1)
    )
    assert network.backpropagate(inputs, targets, state)[1] == pytest.approx(
        (loss_plus - loss_minus) / 2e-6, abs=1e-6
    )


def test_batched_windowed_scores_match_full_sequence_scores(network):
    rng = np.random.default_rng(3)
    texts = [
        np.append(rng.integers(1, 9, size=size), END_TOKEN)
        for size in (5, 0, 9000, 300, 5)
    ]
    expected = [
        -network.backpropagate(
            np.roll(text, 1)[:, None], text[:, None], np.zeros((3, 1))
        )[0]
        for text in texts
    ]
    assert network.log_likelihoods(
        np.concatenate(texts), np.array(list(map(len, texts)))
    ) == pytest.approx(expected)


@pytest.mark.parametrize("output_scale", [1, 200])
def test_float32_scores_match_float64_reference(network, output_scale):
    network = network.with_vector(network.vector.astype(np.float32))
    for layer in network.unpack(network.vector)[-2:]:
        layer *= output_scale
    weights = network.unpack(network.vector.astype(np.float64))

    def reference_log_likelihood(text):
        state, total = np.zeros(3), 0
        for word, target in zip([END_TOKEN, *text], text):
            input_proj = (
                weights.from_input @ np.append(weights.embedding[word], 1)
            ).reshape(3, 3)
            state_proj = (weights.from_state @ state).reshape(3, 3)
            update, reset = 1 / (1 + np.exp(-input_proj[:2] - state_proj[:2]))
            state = (1 - update) * state + update * np.tanh(
                input_proj[2] + reset * state_proj[2]
            )
            class_logits, word_logits = (
                layer @ np.append(state, 1) for layer in weights[-2:]
            )
            target_class = network.class_of[target]
            total += class_logits[target_class] - np.logaddexp.reduce(class_logits)
            total += word_logits[target] - np.logaddexp.reduce(
                word_logits[network.class_of == target_class]
            )
        return total

    rng = np.random.default_rng(5)
    texts = [
        np.append(rng.integers(1, 9, size=size), END_TOKEN) for size in (40, 0, 7, 40)
    ]
    # Use enough copies to span several windows.
    scores = network.log_likelihoods(
        np.concatenate(texts * 1000), np.array(list(map(len, texts * 1000)))
    )
    assert scores == pytest.approx(
        list(map(reference_log_likelihood, texts)) * 1000, rel=2e-6
    )


def test_repeated_words_reuse_input_projection(network):
    matmul_costs = []

    class MatmulCountingArray(np.ndarray):
        def __array_ufunc__(self, ufunc, method, *operands, out=(), **kwargs):
            if out:
                kwargs["out"] = tuple(map(np.asarray, out))
            result = getattr(ufunc, method)(*map(np.asarray, operands), **kwargs)
            if ufunc is np.matmul:
                matmul_costs.append(result.size * operands[0].shape[-1])
            return np.asarray(result).view(MatmulCountingArray)

    def count_multiplications(inputs):
        matmul_costs.clear()
        instrumented = network.with_vector(network.vector.view(MatmulCountingArray))
        instrumented.backpropagate(inputs, np.ones_like(inputs), np.zeros((3, 4)))
        return sum(matmul_costs)

    # Each distinct word costs one input-weight product in the forward pass and one in the backward pass.
    cost_per_word = 2 * network.unpack(network.vector).from_input[:, :-1].size
    distinct_inputs = np.arange(1, 9).reshape(2, 4)
    assert (
        count_multiplications(distinct_inputs)
        - count_multiplications(np.ones_like(distinct_inputs))
        >= 7 * cost_per_word
    )


def test_padding_only_window_has_zero_loss_and_gradient(network):
    loss, gradient, _ = network.backpropagate(
        np.ones((2, 4), int), np.full((2, 4), -1), np.zeros((3, 4))
    )
    assert loss == 0 and not gradient.any()


def test_updates_match_reference_adam_with_gradient_clipping(network):
    trainer = Trainer(network, window=4, lanes=8, learning_rate=0.02)
    rng = np.random.default_rng(6)
    params = network.vector.copy()
    mean = 0
    variance = 0
    for step, std in enumerate([1e-5, 0.1, 50, 0.1], start=1):
        gradient_sum = rng.normal(0, std, len(params))
        gradient = gradient_sum / 32 / max(1, np.linalg.norm(gradient_sum / 32))
        mean = 0.9 * mean + 0.1 * gradient
        variance = 0.99 * variance + 0.01 * gradient**2
        params -= (
            0.02
            * (1 - 0.99**step) ** 0.5
            / (1 - 0.9**step)
            * mean
            / (np.sqrt(variance) + 1e-6)
        )
        trainer._descend(gradient_sum, 32)
        assert trainer.network.vector == pytest.approx(params, abs=1e-12)


def test_network_learns_long_range_dependency():
    valid, invalid = (
        [[2, 4, 4, 4, 4, last, END_TOKEN], [3, 4, 4, 4, 4, 5 - last, END_TOKEN]]
        for last in (2, 3)
    )
    trainer = Trainer(
        Network.from_counts(np.ones(5), classes=2, hidden=12),
        window=16,
        lanes=8,
        learning_rate=0.02,
    )
    trainer.learn(np.random.default_rng(4).choice(valid, 8000).ravel())
    valid_scores, invalid_scores = (
        trainer.network.log_likelihoods(np.ravel(texts), np.array([7, 7]))
        for texts in (valid, invalid)
    )
    assert np.exp(valid_scores).sum() > 0.9 and np.exp(invalid_scores).sum() < 0.05


def test_counts_and_base_scores_match_unigram_reference(spark):
    rows = [
        *((seed, prose(seed, 50, vocabulary=40)) for seed in range(30)),
        *EDGE_CASE_ROWS,
    ]
    train_rows = rows[10:]
    model = train_language_model(
        documents(spark, train_rows),
        LanguageModelConfig(vocabulary=16, lookup_words=30),
    )
    counts = Counter(token for row in train_rows for token in tokenize(row[1]))
    assert (model.n_tokens, model.n_distinct) == (counts.total(), len(counts))

    def expected_row(doc_id, text, *_):
        token_counts = [counts[token] for token in tokenize(text)]
        base_score = sum(
            math.log10((count + 1) / (model.n_tokens + model.n_distinct + 1))
            for count in token_counts
        )
        return (
            doc_id,
            len(token_counts),
            sum(map(bool, token_counts)),
            round(base_score, 4),
        )

    rows.append((50, "never SEEN before"))
    scored_rows = score_documents(documents(spark, rows), model).collect()
    assert Counter(
        (*row[:3], round(row.base_score, 4)) for row in scored_rows
    ) == Counter(expected_row(*row) for row in rows)
    assert all(-math.inf < row.score < 0 for row in scored_rows)


def test_first_token_probabilities_sum_to_one(spark):
    docs = documents(
        spark, [(seed, prose(seed, 20, vocabulary=30)) for seed in range(20)]
    )
    model = train_language_model(
        docs, LanguageModelConfig(vocabulary=8, classes=3, lookup_words=20)
    )
    # Zeroing the input weights makes the network ignore prior tokens, so the end token always has the same score.
    model.network.unpack(model.network.vector).from_input[:] = 0
    words = sorted({word for row in docs.collect() for word in row.text.split()})
    scored_df = score_documents(
        documents(spark, [*enumerate(["", "unseen", *words])]), model
    )
    scores = dict(scored_df.select("doc_id", "score").collect())
    end_score = scores.pop(0)
    assert 10**end_score + sum(
        10 ** (score - end_score) for score in scores.values()
    ) == pytest.approx(1, abs=1e-5)


def test_scores_are_consistent_across_blocks_of_large_batch(spark):
    texts = [prose(seed, 400 + seed, vocabulary=60) for seed in range(7)]
    model = train_language_model(
        documents(spark, list(enumerate(texts))),
        LanguageModelConfig(vocabulary=16, lookup_words=30),
    )
    repeated_texts = texts * (2 * BLOCK_BYTES // len("".join(texts)) + 1)
    single_block_scores, multi_block_scores = (
        np.array(
            sorted(
                score_documents(
                    documents(spark, list(enumerate(batch))).coalesce(1), model
                ).collect()
            )
        )[:, 1:]
        for batch in (texts, repeated_texts)
    )
    assert multi_block_scores == pytest.approx(
        np.resize(single_block_scores, multi_block_scores.shape)
    )


def test_empty_tables(spark):
    model = train_language_model(documents(spark, []))
    assert score_documents(documents(spark, []), model).count() == 0
    assert score_documents(documents(spark, [(1, "a b")]), model).first()[:4] == (
        1,
        3,
        0,
        0,
    )


def test_model_beats_unigram_baseline_on_held_out_documents(spark, medium_data):
    held_out_df = jobs.language_model_scores(spark, medium_data).filter("held_out")
    score, base_score, n_tokens = held_out_df.agg(
        F.sum("score"), F.sum("base_score"), F.sum("n_tokens")
    ).first()
    assert 10 ** ((base_score - score) / n_tokens) < 0.7
