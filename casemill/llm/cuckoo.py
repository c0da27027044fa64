"""A cuckoo filter over 64-bit hashes (Fan et al., 2014): approximate membership that supports deletion."""

import random

import numpy as np

from casemill.llm.words import splitmix64

_SLOTS_PER_BUCKET = 4
_LOAD_FACTOR = 0.75
_MAX_KICKS = 500


class CuckooFilter:
    """Buckets of four 16-bit fingerprints, with no false negatives and a false positive rate of about 1 in 10,000."""

    def __init__(self, serialized: bytes):
        self._table = (
            np.frombuffer(serialized, "<u2").reshape(-1, _SLOTS_PER_BUCKET).copy()
        )

    @classmethod
    def of(cls, hashes: np.ndarray) -> "CuckooFilter":
        """Build a filter containing the hashes, with spare capacity."""
        num_buckets = (
            1 << int(len(hashes) / _SLOTS_PER_BUCKET / _LOAD_FACTOR).bit_length()
        )
        while not (
            cuckoo_filter := cls(bytes(2 * _SLOTS_PER_BUCKET * num_buckets))
        ).insert(hashes):
            num_buckets *= 2
        return cuckoo_filter

    def to_bytes(self) -> bytes:
        return self._table.tobytes()

    def contains(self, hashes: np.ndarray) -> np.ndarray:
        fingerprints, primary, alternate = self._places(hashes)
        return (
            (self._table[primary] == fingerprints[:, None])
            | (self._table[alternate] == fingerprints[:, None])
        ).any(axis=1)

    def insert(self, hashes: np.ndarray) -> bool:
        """Insert hashes. Return False on overflow, in which case an entry was lost and the filter must be rebuilt."""
        return all(self._insert_one(*entry) for entry in zip(*self._places(hashes)))

    def delete(self, hashes: np.ndarray) -> None:
        """Delete hashes. Each must have been inserted previously."""
        for fingerprint, primary, alternate in zip(*self._places(hashes)):
            bucket = self._table[
                primary if fingerprint in self._table[primary] else alternate
            ]
            bucket[np.flatnonzero(bucket == fingerprint)[0]] = 0

    def _places(self, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        mixed = (splitmix64(hashes) >> 1).astype(np.int64)
        fingerprints = (mixed >> 32) % 0xFFFF + 1
        primary = mixed % len(self._table)
        return fingerprints, primary, self._other_bucket(primary, fingerprints)

    def _other_bucket(self, bucket: np.ndarray, fingerprint: np.ndarray) -> np.ndarray:
        return bucket ^ (fingerprint * 0x5BD1E995 >> 8) % len(self._table)

    def _insert_one(self, fingerprint: int, primary: int, alternate: int) -> bool:
        bucket = alternate if self._table[primary].all() else primary
        rng = random.Random(int(fingerprint))
        for _ in range(_MAX_KICKS):
            slots = self._table[bucket]
            slot = rng.randrange(_SLOTS_PER_BUCKET) if slots.all() else slots.argmin()
            fingerprint, slots[slot] = int(slots[slot]), fingerprint
            if not fingerprint:
                return True
            bucket = self._other_bucket(bucket, fingerprint)
        return False
