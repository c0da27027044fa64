"""Vectorized word splitting and hashing for batches of texts, without creating a Python object per word."""

from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

WHITE_SPACE = b" \t\n\v\f\r"

_ODD_MULTIPLIER = 0x9E3779B97F4A7C15
_LOW_BYTE_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)
# Words longer than this are rare, so they are hashed individually.
_LONG_WORD_BYTES = 32


@dataclass(frozen=True)
class Words:
    """The words of a batch of texts, stored in order as byte ranges into `data`, with a word count per text."""

    data: bytes
    starts: np.ndarray
    ends: np.ndarray
    counts: np.ndarray

    def __len__(self) -> int:
        return len(self.starts)

    @cached_property
    def firsts(self) -> np.ndarray:
        """Index of the first word of each text."""
        return np.cumsum(self.counts) - self.counts

    @cached_property
    def owners(self) -> np.ndarray:
        """Index of the text that each word belongs to."""
        return np.repeat(np.arange(len(self.counts)), self.counts)

    def of_texts(self, mask: np.ndarray) -> "Words":
        """Return the words of the texts selected by a boolean mask."""
        word_mask = np.repeat(mask, self.counts)
        return Words(
            self.data, self.starts[word_mask], self.ends[word_mask], self.counts[mask]
        )

    def strings(self) -> pa.Array:
        offsets = np.append(np.column_stack([self.starts, self.ends]), len(self.data))
        buffers = [None, pa.py_buffer(offsets), pa.py_buffer(self.data)]
        words_and_gaps = pa.Array.from_buffers(
            pa.large_string(), 2 * len(self), buffers
        )
        return words_and_gaps.take(np.arange(0, 2 * len(self), 2))

    @cached_property
    def hashes(self) -> np.ndarray:
        """64-bit hash of each word, deterministic across processes."""
        uint64_view = np.ndarray(
            len(self.data) + 1, "<u8", self.data + bytes(8), strides=(1,)
        )
        lengths = self.ends - self.starts
        hashes = splitmix64(
            uint64_view[self.starts] & _LOW_BYTE_MASKS[np.minimum(lengths, 8)]
        ) + lengths.view(np.uint64)
        pending = np.flatnonzero(lengths > 8)
        for offset in range(8, _LONG_WORD_BYTES, 8):
            remaining_bytes = lengths[pending] - offset
            chunk = (
                uint64_view[self.starts[pending] + offset]
                & _LOW_BYTE_MASKS[np.minimum(remaining_bytes, 8)]
            )
            hashes[pending] = splitmix64(hashes[pending]) ^ chunk
            pending = pending[remaining_bytes > 8]
        for index in pending:
            hashes[index] = xxhash.xxh3_64_intdigest(
                self.data[self.starts[index] : self.ends[index]]
            )
        return splitmix64(hashes)

    def windows(self, width: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the start index and hash of every n-gram of `width` words that does not cross a text boundary."""
        hashes = rolling_hashes(self.hashes, width)
        ngram_starts = np.flatnonzero(
            self.owners[: len(hashes)] == self.owners[width - 1 :]
        )
        return ngram_starts, hashes[ngram_starts]


def concat_utf8(texts: pa.Array) -> tuple[bytes, np.ndarray]:
    """Concatenate the texts as newline-terminated UTF-8 and return the bytes with each text's start offset."""
    terminated = pc.binary_join_element_wise(texts.cast(pa.string()), "", "\n")
    offsets = np.frombuffer(terminated.buffers()[1], np.int32, len(terminated) + 1)
    return terminated.buffers()[2][: int(offsets[-1])].to_pybytes(), offsets[
        :-1
    ].astype(np.int64)


def byte_mask(data: bytes, byte_set: bytes) -> np.ndarray:
    """Return a boolean mask of the bytes of `data` that are in `byte_set`."""
    return np.frombuffer(
        data.translate(bytes(code in byte_set for code in range(256))), bool
    )


def split_words(
    texts: pa.Array, separators: bytes = WHITE_SPACE, lower: bool = False
) -> Words:
    """Split texts into words on ASCII `separators`, which must include the newline. `lower` affects only A to Z."""
    data, offsets = concat_utf8(texts)
    if lower:
        data = data.lower()
    boundaries = np.flatnonzero(np.diff(byte_mask(data, separators), prepend=True))
    starts = boundaries[0::2].copy()
    ends = boundaries[1::2].copy()
    return Words(
        data,
        starts,
        ends,
        np.diff(np.searchsorted(starts, offsets), append=len(starts)),
    )


def splitmix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijective bit mixer, to 64-bit values."""
    mixed = values.view(np.uint64) ^ (values.view(np.uint64) >> 30)
    mixed *= 0xBF58476D1CE4E5B9
    mixed ^= mixed >> 27
    mixed *= 0x94D049BB133111EB
    mixed ^= mixed >> 31
    return mixed


def rolling_hashes(values: np.ndarray, width: int) -> np.ndarray:
    """Compute a rolling hash for every window of `width` values along the last axis."""
    length = values.shape[-1]
    n_windows = max(length - width + 1, 0)
    prefix_sums = np.zeros((*values.shape[:-1], length + 1), np.uint64)
    np.cumsum(
        values * _powers(_ODD_MULTIPLIER, length), axis=-1, out=prefix_sums[..., 1:]
    )
    return splitmix64(
        (prefix_sums[..., width:] - prefix_sums[..., :n_windows])
        * _powers(pow(_ODD_MULTIPLIER, -1, 1 << 64), n_windows)
    )


def expand_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges [start, start + length) into one array."""
    return np.repeat(starts - np.cumsum(lengths) + lengths, lengths) + np.arange(
        lengths.sum()
    )


def matrix_to_binary(matrix: np.ndarray) -> pa.Array:
    """Serialize each matrix row as one binary value."""
    row_type = pa.binary(matrix.shape[1] * matrix.itemsize)
    return pa.Array.from_buffers(
        row_type, len(matrix), [None, pa.py_buffer(matrix.tobytes())]
    ).cast(pa.binary())


def binary_to_matrix(values: pa.Array, dtype: type) -> np.ndarray:
    """Deserialize the output of `matrix_to_binary`. Requires at least one value."""
    return np.frombuffer(b"".join(values.to_pylist()), dtype).reshape(len(values), -1)


def _powers(base: int, count: int) -> np.ndarray:
    return np.cumprod(np.full(count, base, np.uint64))
