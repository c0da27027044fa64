"""A suffix array over the word codes of one shard, with vectorized multi-pattern search."""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np


class Matches(NamedTuple):
    """Suffix array ranges [`low`, `high`) whose suffixes start with the first `length` words of `pattern`."""

    pattern: np.ndarray
    low: np.ndarray
    high: np.ndarray
    length: np.ndarray


class SuffixArray:
    """All suffixes of `codes` in lexicographic order. The last code must be 0, a sentinel no pattern may contain."""

    def __init__(self, codes: np.ndarray):
        self.codes = codes
        self.positions = _sort_suffixes(codes)

    def search(self, patterns: np.ndarray, owner_ids: np.ndarray) -> Matches:
        """Binary-search every suffix of `patterns`, where a negative code terminates a pattern.

        Each suffix narrows its suffix array range one word at a time. A range is reported at the greatest
        length for which it is valid, so a pattern's last range is its longest match. Results are in
        ascending order of length. Identical matches are deduplicated per owner id, keeping the first.
        """
        matches = [
            Matches(*[np.empty(0, np.int64)] * 4),
            *self._narrow(patterns, owner_ids),
        ]
        return Matches(*map(np.concatenate, zip(*matches)))

    def _narrow(self, patterns: np.ndarray, owner_ids: np.ndarray) -> Iterator[Matches]:
        active = np.flatnonzero(patterns > 0)
        low = np.zeros_like(active)
        high = np.full_like(active, len(self.codes))
        depth = 0
        while len(active):
            target_codes = patterns[active + depth]
            next_low = self._first_at_least(target_codes, low, high, depth)
            next_high = self._first_at_least(target_codes + 1, next_low, high, depth)
            if depth:
                narrowed = np.flatnonzero(next_high - next_low < high - low)
                narrowed = narrowed[
                    np.unique(
                        owner_ids[active[narrowed]] * len(self.codes) + low[narrowed],
                        return_index=True,
                    )[1]
                ]
                yield Matches(
                    active[narrowed],
                    low[narrowed],
                    high[narrowed],
                    np.full(len(narrowed), depth),
                )
            has_match = next_low < next_high
            active = active[has_match]
            low = next_low[has_match]
            high = next_high[has_match]
            depth = depth + 1

    def _first_at_least(
        self, target_codes: np.ndarray, low: np.ndarray, high: np.ndarray, depth: int
    ) -> np.ndarray:
        low, high = low.copy(), high.copy()
        active = np.flatnonzero(low < high)
        while len(active):
            mid = (low[active] + high[active]) // 2
            is_less = self.codes[self.positions[mid] + depth] < target_codes[active]
            low[active[is_less]] = mid[is_less] + 1
            high[active[~is_less]] = mid[~is_less]
            active = active[low[active] < high[active]]
        return low


def _sort_suffixes(codes: np.ndarray) -> np.ndarray:
    """Sort suffixes by prefix doubling: start with as many codes as fit in 63 bits, then re-sort only the ties."""
    size = len(codes)
    bits_per_code = int(codes.max() + 1).bit_length()
    depth = 63 // bits_per_code
    padded = np.append(codes + 1, np.zeros(depth, np.int64))
    keys = np.zeros(size, np.int64)
    for offset in range(depth):
        keys = keys << bits_per_code | padded[offset : offset + size]
    positions = np.arange(size)
    unresolved = np.arange(size)
    ranks = np.zeros(size + 1, np.int64)
    while len(unresolved):
        order = np.argsort(keys)
        positions[unresolved] = positions[unresolved][order]
        is_group_start = np.diff(keys[order], prepend=-1, append=-1) != 0
        ranks[positions[unresolved]] = np.maximum.accumulate(
            np.where(is_group_start[:-1], unresolved + 1, 0)
        )
        unresolved = unresolved[~(is_group_start[:-1] & is_group_start[1:])]
        tied = positions[unresolved]
        keys = ranks[tied] * (size + 1) + ranks[np.minimum(tied + depth, size)]
        depth *= 2
    return positions
