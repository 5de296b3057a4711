"""A vectorized cuckoo filter (Fan et al., CoNEXT 2014) for arrays of 64-bit keys."""

from __future__ import annotations

import numpy as np

from tradehall.llm.batches import splitmix64_finalize

SLOTS_PER_BUCKET = 4
MAX_KICKS = 500

_FINGERPRINT_DTYPE = np.dtype("<u2")
_EMPTY_SLOT = 0


class FilterFullError(Exception):
    """Raised when a fingerprint cannot be placed. It is lost, so the filter must be rebuilt from the keys."""


class CuckooFilter:
    """An approximate multiset with no false negatives and a false positive rate of at most about 1 in 8,000."""

    def __init__(self, buckets: np.ndarray):
        self.buckets = buckets

    @classmethod
    def holding(cls, keys: np.ndarray) -> CuckooFilter:
        """Build a filter from distinct ``keys``, with capacity for about twice as many."""
        num_buckets = 1 << (2 * len(keys) // SLOTS_PER_BUCKET).bit_length()
        while True:
            cuckoo_filter = cls(
                np.zeros((num_buckets, SLOTS_PER_BUCKET), _FINGERPRINT_DTYPE)
            )
            try:
                cuckoo_filter.insert(keys)
            except FilterFullError:
                num_buckets *= 2
            else:
                return cuckoo_filter

    @classmethod
    def from_bytes(cls, data: bytes) -> CuckooFilter:
        return cls(
            np.frombuffer(data, _FINGERPRINT_DTYPE).reshape(-1, SLOTS_PER_BUCKET).copy()
        )

    def to_bytes(self) -> bytes:
        return self.buckets.tobytes()

    def may_hold(self, keys: np.ndarray) -> np.ndarray:
        fingerprints, primary_idx = self._address(keys)
        candidates = np.hstack(
            [
                self.buckets[primary_idx],
                self.buckets[self._other(primary_idx, fingerprints)],
            ]
        )
        return (candidates == fingerprints[:, None]).any(axis=1)

    def insert(self, keys: np.ndarray) -> None:
        """Insert ``keys``, one per bucket per step. Evicted and unplaced fingerprints retry in their alternate bucket."""
        fingerprints, target_idx = self._address(keys)
        rng = np.random.default_rng(0)
        for _ in range(MAX_KICKS):
            bucket_idx, first_idx = np.unique(target_idx, return_index=True)
            is_empty = self.buckets[bucket_idx] == _EMPTY_SLOT
            slots = np.where(
                is_empty.any(axis=1),
                is_empty.argmax(axis=1),
                rng.integers(SLOTS_PER_BUCKET, size=len(bucket_idx)),
            )
            fingerprints[first_idx], self.buckets[bucket_idx, slots] = (
                self.buckets[bucket_idx, slots],
                fingerprints[first_idx],
            )
            is_pending = fingerprints != _EMPTY_SLOT
            if not is_pending.any():
                return
            fingerprints, target_idx = (
                fingerprints[is_pending],
                self._other(target_idx, fingerprints)[is_pending],
            )
        raise FilterFullError

    def delete(self, keys: np.ndarray) -> None:
        """Remove one fingerprint per key. Only previously inserted keys may be deleted."""
        fingerprints, primary_idx = self._address(keys)
        while len(fingerprints):
            in_primary = (self.buckets[primary_idx] == fingerprints[:, None]).any(
                axis=1
            )
            bucket_idx, first_idx = np.unique(
                np.where(
                    in_primary, primary_idx, self._other(primary_idx, fingerprints)
                ),
                return_index=True,
            )
            matches = self.buckets[bucket_idx] == fingerprints[first_idx, None]
            if not matches.any(axis=1).all():
                raise KeyError("a key to delete is not in the filter")
            self.buckets[bucket_idx, matches.argmax(axis=1)] = _EMPTY_SLOT
            fingerprints = np.delete(fingerprints, first_idx)
            primary_idx = np.delete(primary_idx, first_idx)

    def _address(self, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return each key's fingerprint (never ``_EMPTY_SLOT``) and primary bucket index."""
        hashes = splitmix64_finalize(keys.astype(np.uint64))
        return np.maximum(hashes >> 48, 1).astype(_FINGERPRINT_DTYPE), self._bucket(
            hashes
        )

    def _other(self, bucket_idx: np.ndarray, fingerprints: np.ndarray) -> np.ndarray:
        return bucket_idx ^ self._bucket(
            splitmix64_finalize(fingerprints.astype(np.uint64))
        )

    def _bucket(self, hashes: np.ndarray) -> np.ndarray:
        return (hashes & (len(self.buckets) - 1)).astype(np.int64)
