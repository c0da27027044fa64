"""Batched softmax over multiple row ranges of an output layer, and its gradient."""

import math
import platform
from itertools import pairwise

import numpy as np

# Up to this magnitude, exponentials and their sums fit in float32 without subtracting the maximum logit.
_MAX_SAFE_LOGIT = 60

# On other architectures NumPy's exp is not vectorized and is slower than `fast_exp_inplace`.
_HAS_VECTOR_EXP = platform.machine() in ("x86_64", "AMD64")
_CACHE_BLOCK_SIZE = 1 << 15

# Adding this in float32 rounds to an integer and leaves it in the low mantissa bits.
_ROUNDING_CONSTANT = 1.5 * 2**23
_A, _B = 25.039115, 8.6778417


class Softmax:
    """Compute `scores`, the log probabilities of `targets` (row indices into `layer`). States must be in [-1, 1].

    Each group of states, delimited by `state_offsets`, is normalized over the matching range of `row_offsets`.
    All logit blocks share one buffer, so many small ranges cost little more than a single large one.
    """

    def __init__(
        self,
        layer: np.ndarray,
        states: np.ndarray,
        targets: np.ndarray,
        row_offsets: np.ndarray,
        state_offsets: np.ndarray,
    ):
        self.layer, self.states = layer, states
        widths = state_offsets[1:] - state_offsets[:-1]
        block_ends = ((row_offsets[1:] - row_offsets[:-1]) * widths).cumsum()
        self.odds = logits = np.empty(block_ends[-1], states.dtype)
        block_bounds = zip(
            pairwise(row_offsets.tolist()),
            pairwise(state_offsets.tolist()),
            pairwise([0, *block_ends.tolist()]),
        )
        self.blocks = [
            (
                slice(row_start, row_end),
                slice(col_start, col_end),
                logits[start:end].reshape(row_end - row_start, -1),
            )
            for (row_start, row_end), (col_start, col_end), (start, end) in block_bounds
            if end > start
        ]
        base_offsets = block_ends - row_offsets[1:] * widths - state_offsets[:-1]
        self.places = (
            base_offsets.repeat(widths)
            + targets * widths.repeat(widths)
            + np.arange(len(targets))
        )

        for rows, cols, block in self.blocks:
            layer[rows].dot(states[cols].T, out=block)
        # The L1 norms of the weight rows bound the logits, and a small layer is faster to scan than the logits.
        is_bounded = (
            4 * layer.size < logits.size
            and np.abs(layer).dot(np.ones_like(layer[0])).max() <= _MAX_SAFE_LOGIT
        )
        needs_shift = (
            not is_bounded and max(logits.max(), -logits.min()) > _MAX_SAFE_LOGIT
        )
        if needs_shift:
            for *_, block in self.blocks:
                block -= block.max(axis=0)
        target_logits = logits.take(self.places)
        if needs_shift or _HAS_VECTOR_EXP or logits.dtype != np.float32:
            np.exp(logits, out=logits)
        else:
            fast_exp_inplace(logits)
        self.totals = np.empty_like(target_logits)
        ones = np.ones(len(layer), states.dtype)
        for rows, cols, block in self.blocks:
            ones[rows].dot(block, out=self.totals[cols])
        self.scores = target_logits - np.log(self.totals)

    def backpropagate(self, layer_grads: np.ndarray) -> np.ndarray:
        """Write the loss gradients into `layer_grads` and return the state gradients, excluding the last (bias) feature.

        This overwrites `self.odds`, so it can only be called once.
        """
        np.subtract.at(self.odds, self.places, self.totals)
        inv_totals = 1 / self.totals
        state_grads = np.empty_like(self.states[:, :-1])
        weights = self.layer[:, :-1]
        for rows, cols, logit_grads in self.blocks:
            logit_grads *= inv_totals[cols]
            logit_grads.dot(self.states[cols], out=layer_grads[rows])
            np.matmul(logit_grads.T, weights[rows], out=state_grads[cols])
        return state_grads


def fast_exp_inplace(values: np.ndarray) -> None:
    """Exponentiate float32 values of magnitude up to `_MAX_SAFE_LOGIT` in place, accurate to their rounding error.

    Uses e^x = 2^n * 2^f, where the integer n is added to the exponent bits. For |f| <= 1/2,
    2^f = 1 + 2Bf / (A - Bf + f^2) with a relative error within 5e-7, where A and B are minimax coefficients.
    """
    for start in range(0, len(values), _CACHE_BLOCK_SIZE):
        chunk = values[start : start + _CACHE_BLOCK_SIZE]
        chunk *= math.log2(math.e)
        rounded = chunk + _ROUNDING_CONSTANT
        scratch = rounded - _ROUNDING_CONSTANT
        chunk -= scratch
        np.square(np.subtract(chunk, _B / 2, out=scratch), out=scratch)
        scratch += _A - _B * _B / 4
        chunk /= scratch
        chunk *= 2 * _B
        chunk += 1
        exponent = rounded.view(np.int32)
        bits = chunk.view(np.int32)
        exponent <<= 23
        bits += exponent
