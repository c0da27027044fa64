"""A NumPy GRU language model with a class-factored softmax.

P(word | history) = P(class | state) * P(word | class, state), where a class is a range of word ids.
Sequences are batched as rows of the hidden state, so every time step consists of matrix products.
A word's input projection is independent of its position, so it is computed once for all its occurrences.
The input preceding a sequence's first word is the end token, which also resets the hidden state.
"""

from itertools import pairwise
from typing import NamedTuple

import numpy as np

from casemill.llm.documents import block_slices
from casemill.llm.softmax import Softmax

END_TOKEN = 0

_SCORING_BATCH_SIZE = 32768

# Use 0-d arrays to avoid converting Python scalars at every time step.
_ONE = np.array(1, np.float32)
_HALF = np.array(0.5, np.float32)


class Parameters(NamedTuple):
    """Views into the flat parameter vector that is trained, averaged and serialized.

    The last column of `from_input`, `to_class` and `to_word` is the bias, multiplied by a constant feature of 1.
    """

    embedding: np.ndarray
    from_input: np.ndarray
    from_state: np.ndarray
    to_class: np.ndarray
    to_word: np.ndarray


class Network:
    """GRU language model. `class_starts` holds the first word id of each class, followed by the vocabulary size."""

    def __init__(
        self, class_starts: np.ndarray, hidden: int, vector: np.ndarray | None = None
    ):
        self.class_starts = class_starts
        self.hidden = hidden
        n_classes = len(class_starts) - 1
        vocab_size = class_starts[-1]
        self.class_of = np.repeat(
            np.arange(n_classes, dtype=np.int16), np.diff(class_starts)
        )
        gate_shapes = [(3 * hidden, hidden + 1), (3 * hidden, hidden)]
        self._shapes = [
            (vocab_size, hidden),
            *gate_shapes,
            (n_classes, hidden + 1),
            (vocab_size, hidden + 1),
        ]
        self._ends = np.cumsum([rows * columns for rows, columns in self._shapes])
        self.vector = np.zeros(self._ends[-1], np.float32) if vector is None else vector

    @classmethod
    def from_counts(cls, counts: np.ndarray, classes: int, hidden: int) -> "Network":
        """Initialize an untrained model that approximates the unigram distribution of the positive `counts`.

        Classes are balanced by the sum of square-root counts, so frequent words fall into small classes.
        """
        sqrt_counts = np.sqrt(counts)
        class_ids = (
            (np.cumsum(sqrt_counts) - sqrt_counts) * classes // sqrt_counts.sum()
        )
        network = cls(
            np.flatnonzero(np.diff(class_ids, prepend=-1, append=classes)), hidden
        )
        weights = network.unpack(network.vector)
        rng = np.random.default_rng(0)
        for matrix in (weights.from_input, weights.from_state):
            matrix[:] = rng.normal(0, hidden**-0.5, matrix.shape)
        for matrix in (weights.embedding, weights.to_class, weights.to_word):
            matrix[:] = rng.normal(0, 0.1, matrix.shape)
        weights.from_input[:, -1] = 0
        class_counts = np.add.reduceat(counts, network.class_starts[:-1])
        weights.to_class[:, -1] = np.log(class_counts / counts.sum())
        weights.to_word[:, -1] = np.log(counts / class_counts[network.class_of])
        return network

    def with_vector(self, vector: np.ndarray) -> "Network":
        return Network(self.class_starts, self.hidden, vector)

    def unpack(self, vector: np.ndarray) -> Parameters:
        segments = zip(pairwise([0, *self._ends.tolist()]), self._shapes)
        return Parameters(
            *(vector[start:end].reshape(shape) for (start, end), shape in segments)
        )

    def log_likelihoods(self, tokens: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        """Return each sequence's natural log probability, carrying the hidden state through the whole sequence.

        Sequences are sorted by descending length, so the active ones are always the leading rows.
        """
        weights = self.unpack(self.vector)
        cell = _GRUCell(weights, _append_bias_column(weights.embedding))
        order = np.argsort(-lengths, kind="stable")
        sequence_starts = (np.cumsum(lengths) - lengths)[order]
        active_counts = len(lengths) - np.cumsum(np.bincount(lengths))[:-1]
        state = np.zeros((len(lengths), self.hidden), self.vector.dtype)
        totals = np.zeros(len(lengths))
        for window in block_slices(active_counts, _SCORING_BATCH_SIZE):
            batch_sizes = active_counts[window]
            offsets = np.cumsum(batch_sizes) - batch_sizes
            sequence_ids = np.arange(batch_sizes.sum()) - np.repeat(
                offsets, batch_sizes
            )
            positions = sequence_starts.take(sequence_ids) + np.repeat(
                np.arange(window.start, window.stop), batch_sizes
            )
            inputs = tokens.take(positions - 1).astype(np.intp)
            states = np.empty((len(positions), self.hidden), state.dtype)
            for offset, batch_size in zip(offsets.tolist(), batch_sizes.tolist()):
                step = slice(offset, offset + batch_size)
                prev_state = state[:batch_size]
                state = states[step]
                cell.advance(inputs[step], prev_state, state)
            totals[order[: batch_sizes[0]]] += np.bincount(
                sequence_ids, self._output(weights, states, tokens.take(positions))[0]
            )
        return totals

    def backpropagate(
        self, inputs: np.ndarray, targets: np.ndarray, state: np.ndarray
    ) -> tuple[float, np.ndarray, np.ndarray]:
        """Return the loss, gradient and final (hidden, batch) state for a window of (time, batch) tokens.

        Backpropagation is truncated at the start of the window. Negative targets are padding.
        """
        weights = self.unpack(self.vector)
        gradient = np.zeros_like(self.vector)
        grads = self.unpack(gradient)
        hidden_size = self.hidden
        dtype = gradient.dtype
        word_ids, counts, ranks = _unique_by_frequency(inputs)
        embeddings = _append_bias_column(weights.embedding.take(word_ids, axis=0))
        cell = _GRUCell(weights, embeddings)
        state = state.T.astype(dtype)
        states = np.empty((*inputs.shape, hidden_size), dtype)
        activations = []
        for step, is_end in enumerate(inputs == END_TOKEN):
            prev_state = state
            state = states[step]
            boundary_rows = is_end.nonzero()[0]
            if len(boundary_rows):
                prev_state = prev_state.copy()
                prev_state[boundary_rows] = 0
            activations.append(
                (
                    prev_state,
                    boundary_rows,
                    *cell.advance(ranks[step], prev_state, state),
                )
            )

        log_probs, state_grads = self._output(
            weights, states.reshape(-1, hidden_size), targets.ravel(), grads
        )

        state_grad = np.zeros_like(state)
        cell_grads = np.empty((*inputs.shape, 3 * hidden_size), dtype)
        update_grad, reset_grad, recurrent_grad, candidate_grad = gate_grads = np.empty(
            (4, *state.shape), dtype
        )
        # NumPy copies a gate's features faster as a single void item than as a short row.
        gate_dtype = np.dtype((np.void, hidden_size * dtype.itemsize))
        gate_grads_view = gate_grads.view(gate_dtype)[:, :, 0].T
        for cell_grad, output_grad in zip(
            cell_grads[::-1], state_grads.reshape(states.shape)[::-1]
        ):
            (
                prev_state,
                boundary_rows,
                update,
                reset,
                candidate,
                recurrent_term,
                state_delta,
            ) = activations.pop()
            state_grad += output_grad
            gated_grad = np.multiply(state_grad, update, out=update)
            state_grad -= gated_grad
            np.multiply(state_grad, state_delta, out=update_grad)
            np.subtract(
                _ONE, np.square(candidate, out=candidate_grad), out=candidate_grad
            )
            candidate_grad *= gated_grad
            np.multiply(candidate_grad, reset, out=recurrent_grad)
            np.subtract(candidate_grad, recurrent_grad, out=reset_grad)
            reset_grad *= recurrent_term
            # The reset gate scales the candidate's recurrent term but not its input term, so their gradients differ.
            cell_grad_view = cell_grad.view(gate_dtype)
            cell_grad_view[:] = gate_grads_view[:, :3]
            grads.from_state[:] += cell_grad.T.dot(prev_state)
            state_grad += np.matmul(cell_grad, weights.from_state, out=gated_grad)
            cell_grad_view[:, 2] = gate_grads_view[:, 3]
            if len(boundary_rows):
                state_grad[boundary_rows] = 0

        word_grads = _sum_by_word(
            cell_grads.reshape(-1, 3 * hidden_size), counts, ranks.ravel()
        )
        np.matmul(word_grads.T, embeddings, out=grads.from_input)
        grads.embedding[word_ids] = word_grads @ weights.from_input[:, :-1]
        return -float(log_probs.sum()), gradient, state.T

    def _output(
        self,
        weights: Parameters,
        states: np.ndarray,
        targets: np.ndarray,
        grads: Parameters | None = None,
    ) -> tuple[np.ndarray, np.ndarray | None]:
        """Return the log probability of each target given its row of `states`, or 0 for padding.

        If `grads` is given, write the output layer gradients to it and also return the state gradients.
        """
        n_classes = len(weights.to_class)
        classes = self.class_of.take(targets)
        classes[targets < 0] = n_classes
        order = classes.argsort(kind="stable")
        classes = classes.take(order)
        class_offsets = classes.searchsorted(
            np.arange(n_classes + 1, dtype=classes.dtype)
        )
        valid_rows = order[: class_offsets[-1]]
        padding_rows = order[class_offsets[-1] :]
        log_probs = np.zeros(len(order), states.dtype)
        if not len(valid_rows):
            return log_probs, np.zeros_like(states)
        states = _append_bias_column(states.take(valid_rows, axis=0))

        class_softmax = Softmax(
            weights.to_class,
            states,
            classes[: len(valid_rows)],
            np.array([0, n_classes]),
            class_offsets[[0, -1]],
        )
        state_grads = class_softmax.backpropagate(grads.to_class) if grads else None
        word_softmax = Softmax(
            weights.to_word,
            states,
            targets.take(valid_rows),
            self.class_starts,
            class_offsets,
        )
        log_probs[valid_rows] = class_softmax.scores + word_softmax.scores
        if grads:
            state_grads += word_softmax.backpropagate(grads.to_word)
            inverse_order = np.zeros_like(order)
            inverse_order[valid_rows] = np.arange(len(valid_rows))
            state_grads = state_grads.take(inverse_order, axis=0)
            state_grads[padding_rows] = 0
        return log_probs, state_grads


class Trainer:
    """Trains a copy of a network with Adam and truncated backpropagation through time."""

    def __init__(self, network: Network, window: int, lanes: int, learning_rate: float):
        self.network = network.with_vector(network.vector.copy())
        self.window = window
        self.lanes = lanes
        self.learning_rate = learning_rate
        self.mean = np.zeros_like(network.vector)
        self.variance = np.zeros_like(network.vector)
        self.updates = 0

    def learn(self, tokens: np.ndarray) -> None:
        """Train one pass over concatenated texts, split into parallel streams. Each token is a target once."""
        batch_size = int(np.clip(len(tokens) // self.window**2, 1, self.lanes))
        padding = (0, -len(tokens) % batch_size)
        inputs = (
            np.pad(np.roll(tokens, 1), padding, constant_values=END_TOKEN)
            .reshape(batch_size, -1)
            .T.copy()
        )
        targets = (
            np.pad(tokens, padding, constant_values=-1).reshape(batch_size, -1).T.copy()
        )
        state = np.zeros((self.network.hidden, batch_size), np.float32)
        for start in range(0, len(inputs), self.window):
            window = slice(start, start + self.window)
            _, gradient, state = self.network.backpropagate(
                inputs[window], targets[window], state
            )
            self._descend(gradient, self.window * batch_size)

    def _descend(self, gradient: np.ndarray, n_tokens: int) -> None:
        """Take an Adam step on the mean gradient, clipped to norm 1. Overwrites the summed `gradient` as scratch space.

        The moments are stored as decayed sums (scaled by 10 and 100), which saves two passes over the vector.
        """
        gradient *= 1 / max(n_tokens, float(np.linalg.norm(gradient)))
        self.updates += 1
        self.mean *= 0.9
        self.mean += gradient
        self.variance *= 0.99
        self.variance += np.square(gradient, out=gradient)
        step = np.sqrt(self.variance, out=gradient)
        step += 10 * 1e-6
        np.divide(self.mean, step, out=step)
        step *= (
            self.learning_rate
            * (1 - 0.99**self.updates) ** 0.5
            / (1 - 0.9**self.updates)
        )
        self.network.vector -= step


class _GRUCell:
    """A GRU cell whose inputs are row indices into `embeddings`."""

    def __init__(self, weights: Parameters, embeddings: np.ndarray):
        n_gates = 2 * weights.embedding.shape[1]
        # Compute the gate sigmoid as (1 + tanh(x / 2)) / 2 to avoid overflow.
        self.state_to_gates = weights.from_state[:n_gates].T.copy() / 2
        self.state_to_candidate = weights.from_state[n_gates:].T.copy()
        self.in_gates = embeddings @ (weights.from_input[:n_gates].T / 2)
        self.in_candidate = embeddings @ weights.from_input[n_gates:].T

    def advance(
        self, inputs: np.ndarray, state: np.ndarray, out: np.ndarray
    ) -> tuple[np.ndarray, ...]:
        """Write the next state to `out`. Return both gates, the candidate, its recurrent term and the state delta."""
        gates = state.dot(self.state_to_gates)
        recurrent_term = state.dot(self.state_to_candidate)
        gates += self.in_gates.take(inputs, axis=0)
        np.tanh(gates, out=gates)
        gates += _ONE
        gates *= _HALF
        update = gates[:, : state.shape[1]].copy()
        reset = gates[:, state.shape[1] :].copy()
        recurrent_term *= reset
        candidate = self.in_candidate.take(inputs, axis=0)
        candidate += recurrent_term
        np.tanh(candidate, out=candidate)
        state_delta = candidate - state
        state_delta *= update
        np.add(state, state_delta, out=out)
        return update, reset, candidate, recurrent_term, state_delta


def _unique_by_frequency(
    tokens: np.ndarray,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the distinct word ids by ascending frequency, their counts, and each token's rank in that order."""
    counts = np.bincount(tokens.ravel())
    compact_dtype = np.min_scalar_type(tokens.size)
    word_ids = np.flatnonzero(counts > 0)
    word_ids = word_ids[
        np.argsort(counts[word_ids].astype(compact_dtype), kind="stable")
    ]
    ranks = np.empty(len(counts), compact_dtype)
    ranks[word_ids] = np.arange(len(word_ids))
    return word_ids, counts[word_ids], ranks.take(tokens)


def _sum_by_word(
    values: np.ndarray, counts: np.ndarray, ranks: np.ndarray
) -> np.ndarray:
    """Sum per-token rows into one row per distinct word, batching words that have the same count."""
    order = ranks.argsort(kind="stable")
    ones = np.ones(counts[-1], values.dtype)
    sums = np.empty((len(counts), values.shape[1]), values.dtype)
    for start, end in pairwise(
        [0, *(np.flatnonzero(counts[1:] > counts[:-1]) + 1).tolist(), len(counts)]
    ):
        count, n_words = int(counts[start]), end - start
        token_indices = order[: count * n_words]
        order = order[count * n_words :]
        if count == 1:
            values.take(token_indices, axis=0, out=sums[start:end], mode="clip")
        else:
            terms = values.take(
                token_indices.reshape(n_words, count).T, axis=0, mode="clip"
            )
            ones[:count].dot(terms.reshape(count, -1), out=sums[start:end].ravel())
    return sums


def _append_bias_column(matrix: np.ndarray) -> np.ndarray:
    augmented = np.empty((len(matrix), matrix.shape[1] + 1), matrix.dtype)
    augmented[:, :-1], augmented[:, -1] = matrix, 1
    return augmented
