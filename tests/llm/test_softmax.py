import numpy as np
import pytest

from casemill.llm import softmax


def test_fast_exp_is_accurate_within_input_rounding_error():
    values = np.linspace(-60, 60, 200_001, dtype=np.float32)
    actual = values.copy()
    softmax.fast_exp_inplace(actual)
    relative_errors = np.abs(actual / np.exp(values.astype(np.float64)) - 1)
    assert (relative_errors < 7e-7 + np.abs(values) * np.finfo(np.float32).eps).all()


@pytest.mark.parametrize("has_vector_exp", [False, True])
def test_softmax_normalizes_each_state_over_its_own_range(monkeypatch, has_vector_exp):
    monkeypatch.setattr(softmax, "_HAS_VECTOR_EXP", has_vector_exp)
    rng = np.random.default_rng(0)
    weights = rng.normal(size=(9, 4)).astype(np.float32)
    states = rng.uniform(-1, 1, (6, 4)).astype(np.float32)
    # The first range has a single weight row, and the third has no states.
    weight_offsets = np.array([0, 1, 4, 6, 9])
    state_offsets = np.array([0, 1, 4, 4, 6])
    targets = np.array([0, 3, 1, 3, 8, 6])
    range_mask = np.repeat(range(4), np.diff(weight_offsets))[:, None] == np.repeat(
        range(4), np.diff(state_offsets)
    )
    exp_logits = np.exp(weights.astype(np.float64) @ states.T) * range_mask
    probabilities = exp_logits / exp_logits.sum(axis=0)
    logit_gradients = probabilities - np.eye(9)[:, targets]

    output = softmax.Softmax(weights, states, targets, weight_offsets, state_offsets)
    weight_gradients = np.zeros_like(weights)
    assert output.scores == pytest.approx(
        np.log(probabilities[targets, range(6)]), abs=3e-6
    )
    assert output.backpropagate(weight_gradients) == pytest.approx(
        logit_gradients.T @ weights[:, :-1], abs=3e-6
    )
    assert weight_gradients == pytest.approx(logit_gradients @ states, abs=3e-6)
