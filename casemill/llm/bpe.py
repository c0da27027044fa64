"""Count the SentencePiece BPE tokens in every prefix of a text using dynamic programming.

A token sequence is the BPE encoding of its text if and only if every adjacent pair, when concatenated,
encodes back to the same pair (Berglund and van der Merwe, 2023). Each prefix therefore has a unique last
token: the suffix token that is compatible with the last token of the preceding prefix. The recurrence is

    count[i] = count[i - length of last[i]] + cost of last[i]

No token extends from a word into the following whitespace, or across an unmergeable character such as a
newline or most Chinese characters, so words are counted independently. The computation is vectorized over
all words in a batch, advancing one character per step, and shared prefixes are computed only once.
"""

from collections.abc import Iterator
from functools import cache

import numpy as np
import pandas as pd
import sentencepiece

SPACE = "▁"

_NO_TOKEN = -1
_NO_MERGE = np.iinfo(np.int32).max
_CODE_POINTS = 0x110000
# With this many words or fewer remaining, a plain loop is faster than vectorized steps.
_SMALL_BATCH_WORDS = 48


class PrefixTokenCounter:
    """Prefix token counter for one BPE model. Out-of-vocabulary characters cost one token per UTF-8 byte."""

    def __init__(self, model_path: str):
        scores = _load_piece_scores(
            sentencepiece.SentencePieceProcessor(model_file=model_path)
        )
        self.pieces = list(scores)
        rank_by_score = {
            score: rank
            for rank, score in enumerate(sorted(set(scores.values()), reverse=True))
        }
        self.ranks = {piece: rank_by_score[score] for piece, score in scores.items()}
        ids = {piece: token for token, piece in enumerate(self.pieces)}

        # Reserve four extra token IDs for out-of-vocabulary characters of one to four bytes.
        self.size = len(ids) + 4
        self.length = np.array([*map(len, ids), 1, 1, 1, 1])
        self.cost = np.array([1] * len(ids) + [1, 2, 3, 4], np.int32)
        self.symbol = (
            len(ids) + np.digitize(np.arange(_CODE_POINTS), [0x80, 0x800, 0x10000])
        ).astype(np.int32)
        for piece in filter(lambda piece: len(piece) == 1, ids):
            self.symbol[ord(piece)] = ids[piece]
        self.symbol[ord(" ")] = ids[SPACE]
        self.never_merges = np.ones(self.size, bool)
        self.never_merges[
            [ids[character] for piece in ids if len(piece) > 1 for character in piece]
        ] = False

        self._index_endings(ids)
        self._record_merges(ids)

    def count_prefixes(self, texts: list[str]) -> np.ndarray:
        """Return the token counts of each text's prefixes of length 0 to len(text), concatenated in input order."""
        # The model prepends a space to each text. That slot is later reused for the empty prefix.
        symbols = self.symbol[
            np.frombuffer(" ".join(["", *texts]).encode("utf-32-le"), np.uint32)
        ]
        sizes = np.array([len(text) + 1 for text in texts])
        text_starts = np.cumsum(sizes) - sizes
        is_space = symbols == self.symbol[ord(SPACE)]
        is_unmergeable = self.never_merges[symbols]
        is_word_start = (
            is_space & ~np.roll(is_space, 1)
            | is_unmergeable
            | np.roll(is_unmergeable, 1)
        )
        is_word_start[text_starts] = True
        word_starts = np.flatnonzero(is_word_start)
        word_lengths = np.diff(word_starts, append=len(symbols))

        counts = self._count_within_words(symbols, word_starts, word_lengths)
        word_totals = counts[word_starts + word_lengths - 1]
        token_offsets = np.cumsum(word_totals) - word_totals
        first_words = np.searchsorted(word_starts, text_starts)
        token_offsets -= np.repeat(
            token_offsets[first_words], np.diff(first_words, append=len(word_starts))
        )
        counts += np.repeat(token_offsets.astype(np.int32), word_lengths)
        counts[text_starts] = 0
        return counts

    def _count_within_words(
        self, symbols: np.ndarray, starts: np.ndarray, lengths: np.ndarray
    ) -> np.ndarray:
        last, counts = symbols.copy(), self.cost[symbols]
        positions = starts
        ends = starts + lengths
        prefix_ids = symbols[starts].astype(np.int64)
        depth = 1
        while (is_active := positions + 1 < ends).sum() > _SMALL_BATCH_WORDS:
            positions = positions[is_active] + 1
            ends = ends[is_active]
            depth = depth + 1
            prefix_ids, unique_prefixes = pd.factorize(
                prefix_ids[is_active] * self.size + symbols[positions]
            )
            prefix_positions = np.empty(len(unique_prefixes), np.int64)
            prefix_positions[prefix_ids] = positions
            tokens = self._last_tokens(symbols, last, prefix_positions, depth)
            prev_counts = np.where(
                self.length[tokens] < depth,
                counts[prefix_positions - self.length[tokens]],
                0,
            )
            last[positions], counts[positions] = (
                tokens[prefix_ids],
                (prev_counts + self.cost[tokens])[prefix_ids],
            )
        for next_position, end in zip(positions[is_active] + 1, ends[is_active]):
            word = slice(next_position - depth, end)
            counts[word] = self._finish_word(
                symbols[word],
                last[word][:depth].tolist(),
                counts[word][:depth].tolist(),
            )
        return counts

    def _last_tokens(
        self, symbols: np.ndarray, last: np.ndarray, positions: np.ndarray, depth: int
    ) -> np.ndarray:
        """Return the longest token ending at each position that is compatible with the preceding token."""
        tokens = self._longest_ending(
            symbols, positions, np.full(len(positions), depth)
        )
        pending = np.flatnonzero(self.length[tokens] < depth)
        while len(pending := pending[self.shorter[tokens[pending]] != _NO_TOKEN]):
            candidates = tokens[pending]
            pending = pending[
                ~self._stay_apart(
                    last[positions[pending] - self.length[candidates]], candidates
                )
            ]
            tokens[pending] = self.shorter[tokens[pending]]
        return tokens

    def _finish_word(
        self, symbols: np.ndarray, last: list[int], counts: list[int]
    ) -> list[int]:
        """Apply the recurrence to the remainder of one long word using a scalar loop."""

        @cache
        def is_compatible(left: int, right: int) -> bool:
            if max(left, right) >= len(self.pieces):
                return True
            pair = [self.pieces[left], self.pieces[right]]
            return list(self._merges("".join(pair)))[-1][0] == pair

        positions = np.arange(len(last), len(symbols))
        for end, token in zip(
            (positions + 1).tolist(),
            self._longest_ending(symbols, positions, positions + 1).tolist(),
        ):
            while (start := end - self.length[token]) and not is_compatible(
                last[start - 1], token
            ):
                token = int(self.shorter[token])
            last.append(token)
            counts.append((counts[start - 1] if start else 0) + self.cost[token])
        return counts

    def _longest_ending(
        self, symbols: np.ndarray, positions: np.ndarray, max_lengths: np.ndarray
    ) -> np.ndarray:
        """Return the longest token ending at each position, limited to `max_lengths` characters."""
        longest = symbols[positions]
        rows = np.arange(len(positions))
        nodes = np.zeros(len(positions), np.int64)
        lookback = 0
        while len(rows):
            nodes = (
                self.ending_steps.get_indexer(
                    nodes * self.size + symbols[positions[rows] - lookback]
                )
                + 1
            )
            tokens = self.ending_tokens[nodes]
            longest[rows[tokens != _NO_TOKEN]] = tokens[tokens != _NO_TOKEN]
            lookback += 1
            is_active = (nodes > 0) & (max_lengths[rows] > lookback)
            rows, nodes = rows[is_active], nodes[is_active]
        return longest

    def _stay_apart(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Check pair compatibility: replay both tokens' merges and verify no cross-boundary merge takes priority."""
        pair_ids, pairs = pd.factorize(left.astype(np.int64) * self.size + right)
        is_compatible = np.zeros(len(pairs), bool)
        rows = np.arange(len(pairs))
        left = self.first_step[pairs // self.size]
        right = self.first_step[pairs % self.size]
        while len(rows):
            boundary_pairs = self.right_end[left] * self.size + self.left_end[right]
            boundary_rank = self.merge_ranks[
                self.merge_pairs.get_indexer(boundary_pairs)
            ]
            left_rank = self.next_rank[left]
            right_rank = self.next_rank[right]
            # Rank ties are broken in favor of the leftmost merge.
            crosses_boundary = (boundary_rank < left_rank) & (
                boundary_rank <= right_rank
            )
            is_finished = np.minimum(left_rank, right_rank) == _NO_MERGE
            is_compatible[rows[is_finished & ~crosses_boundary]] = True
            is_active = ~(is_finished | crosses_boundary)
            left = left + (left_rank <= right_rank)
            right = right + (left_rank > right_rank)
            rows = rows[is_active]
            left = left[is_active]
            right = right[is_active]
        return is_compatible[pair_ids]

    def _merges(self, text: str) -> Iterator[tuple[list[str], int]]:
        """Run standard BPE, yielding the parts and rank before each merge, then the final parts with `_NO_MERGE`."""
        parts = list(text)
        while True:
            candidates = (
                (self.ranks.get(a + b, _NO_MERGE), i)
                for i, (a, b) in enumerate(zip(parts, parts[1:]))
            )
            rank, i = min(candidates, default=(_NO_MERGE, 0))
            yield parts, rank
            if rank == _NO_MERGE:
                return
            parts = [*parts[:i], parts[i] + parts[i + 1], *parts[i + 2 :]]

    def _index_endings(self, ids: dict[str, int]) -> None:
        """Build a trie of reversed pieces and link each piece to its longest proper suffix in the vocabulary."""
        nodes = {"": 0}
        transitions = []
        self.shorter = np.full(self.size, _NO_TOKEN, np.int32)
        for piece, token in ids.items():
            for suffix in (piece[start:] for start in reversed(range(len(piece)))):
                if suffix not in nodes:
                    transitions.append(nodes[suffix[1:]] * self.size + ids[suffix[0]])
                    nodes[suffix] = len(nodes)
                if suffix in ids and suffix != piece:
                    self.shorter[token] = ids[suffix]
        self.ending_steps = pd.Index(transitions)
        self.ending_tokens = np.array(
            [ids.get(suffix, _NO_TOKEN) for suffix in nodes], np.int32
        )

    def _record_merges(self, ids: dict[str, int]) -> None:
        """Build the merge rank table and each token's merge history (first part, last part and next rank per step)."""
        splits = (
            (piece, piece[:i], piece[i:]) for piece in ids for i in range(1, len(piece))
        )
        merges = {
            ids[a] * self.size + ids[b]: self.ranks[piece]
            for piece, a, b in splits
            if a in ids and b in ids
        }
        self.merge_pairs = pd.Index(list(merges))
        self.merge_ranks = np.array([*merges.values(), _NO_MERGE])
        histories = [
            [
                (ids[parts[0]], ids[parts[-1]], rank)
                for parts, rank in self._merges(piece)
            ]
            for piece in ids
        ]
        histories += [
            [(token, token, _NO_MERGE)] for token in range(len(ids), self.size)
        ]
        if any(
            len(history) != length for history, length in zip(histories, self.length)
        ):
            raise ValueError(
                "The vocabulary holds a piece that its own merges do not reach"
            )
        self.first_step = np.cumsum(self.length) - self.length
        all_steps = np.array([step for history in histories for step in history])
        self.left_end, self.right_end, self.next_rank = all_steps.T.copy()


def _load_piece_scores(model: sentencepiece.SentencePieceProcessor) -> dict[str, float]:
    """Return the scores of all non-special pieces, after validating the assumptions the recurrence relies on."""
    special_checks = (
        model.is_control,
        model.is_unknown,
        model.is_byte,
        model.is_unused,
    )
    regular_ids = (
        token
        for token in range(model.vocab_size())
        if not any(check(token) for check in special_checks)
    )
    scores = {model.id_to_piece(token): model.get_score(token) for token in regular_ids}
    # Probe with a ligature, whitespace and an uppercase letter to detect normalization beyond escaping spaces.
    probe = " ﬁ  A\t\n "
    if not (
        model.normalize(probe) == f" {probe}".replace(" ", SPACE)
        and model.is_byte(model.piece_to_id("<0x00>"))
        and all(score.is_integer() for score in scores.values())
        and all(
            SPACE not in piece.lstrip(SPACE) and scores.keys() >= set(piece)
            for piece in scores
        )
    ):
        raise ValueError(
            "Needs a BPE model with byte fallback, no normalization, and no pieces across words"
        )
    return scores
