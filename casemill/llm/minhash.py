"""Shingle sets, 8-bit MinHash signatures, and multi-index hashing keys for Hamming search."""

import math
from itertools import product
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from casemill.llm.words import rolling_hashes, splitmix64, split_words

# These limits let a chunk's symbols and its table number fit in one 64-bit key, so keys never collide.
_MAX_WIDTH = 7
_MAX_CHUNKS = 32
_SYMBOL_VALUES = 256


def shingle_sets(texts: pa.Array, width: int) -> list[np.ndarray]:
    """Return the sorted, distinct 64-bit hashes of each text's lowercased `width`-word shingles.

    A text shorter than `width` words yields a single shingle, and a text with no words yields none.
    """
    words = split_words(texts, lower=True)
    hashes = rolling_hashes(words.hashes, width)
    sets = []
    for start, word_count in zip(words.firsts.tolist(), words.counts.tolist()):
        if word_count < width:
            sets.append(
                rolling_hashes(
                    words.hashes[start : start + word_count], max(word_count, 1)
                )
            )
        else:
            sorted_hashes = np.sort(hashes[start : start + word_count - width + 1])
            sets.append(
                sorted_hashes[np.append(True, sorted_hashes[1:] != sorted_hashes[:-1])]
            )
    return sets


class HammingIndex(NamedTuple):
    """Multi-index over signatures of `chunks` chunks of `width` symbols, allowing one mismatch per chunk.

    By the pigeonhole principle, two signatures that differ in fewer than 2 * chunks symbols have a
    chunk with at most one mismatch, so every pair within `radius` shares a key.
    """

    chunks: int
    width: int

    @classmethod
    def for_similarity(cls, similarity: float, miss_rate: float) -> "HammingIndex":
        """Return an index whose false negative rate for pairs at exactly `similarity` is at most `miss_rate`.

        Wider chunks are preferred because they put fewer dissimilar texts in the same bucket.
        """
        mismatch_prob = (1 - similarity) * (1 - 1 / _SYMBOL_VALUES)
        for width, chunks in product(
            range(_MAX_WIDTH, 2, -1), range(1, _MAX_CHUNKS + 1)
        ):
            if cls(chunks, width)._beyond_radius(mismatch_prob) <= miss_rate:
                return cls(chunks, width)
        raise ValueError(
            f"No index finds a similarity of {similarity} with a miss rate of {miss_rate}"
        )

    @property
    def length(self) -> int:
        return self.chunks * self.width

    @property
    def radius(self) -> int:
        return 2 * self.chunks - 1

    def signatures(self, sets: list[np.ndarray]) -> np.ndarray:
        """Return a `length`-byte signature per set, with an 8-bit hash of its minimum under each permutation."""
        sizes = np.array([len(shingles) for shingles in sets])
        starts = (np.cumsum(sizes) - sizes)[sizes > 0]
        values = (np.concatenate(sets) >> 32).astype(np.uint32)
        seeds = splitmix64(np.arange(1, self.length + 1)).view(np.uint32).reshape(-1, 2)
        minima = np.zeros((self.length, len(starts)), np.uint32)
        permuted = np.empty_like(values)
        for minimum, (mask, multiplier) in zip(minima, seeds):
            np.bitwise_xor(values, mask, out=permuted)
            permuted *= multiplier | 1
            np.minimum.reduceat(permuted, starts, out=minimum)
        signatures = np.zeros((len(sets), self.length), np.uint8)
        signatures[sizes > 0] = splitmix64(minima.astype(np.uint64)).astype(np.uint8).T
        return signatures

    def keys(self, signatures: np.ndarray) -> np.ndarray:
        """Return `length` bucket keys per signature, formed by omitting each symbol of each chunk in turn."""
        chunks = signatures.reshape(len(signatures), self.chunks, self.width)
        kept_positions = [
            np.delete(np.arange(self.width), omitted) for omitted in range(self.width)
        ]
        packed = np.zeros((*chunks.shape, 8), np.uint8)
        packed[..., 2 : self.width + 1] = chunks[:, :, kept_positions]
        return packed.view("<i8").reshape(len(signatures), self.length) | np.arange(
            self.length
        )

    def _beyond_radius(self, mismatch_prob: float) -> float:
        distance_pmf = np.ones(1)
        for _ in range(self.length):
            distance_pmf = np.convolve(distance_pmf, [1 - mismatch_prob, mismatch_prob])
        return math.fsum(distance_pmf[self.radius + 1 :])
