"""A cuckoo filter (Fan, Andersen, Kaminsky and Mitzenmacher, 2014) over 64-bit hashes."""

from __future__ import annotations

import random

import numpy as np

SLOTS_PER_BUCKET = 4
MAX_EVICTIONS = 500
TARGET_LOAD_FACTOR = 0.8

_HASH_MULTIPLIER = 0x5BD1E995


class FilterFull(Exception):
    """Raised when an insert finds no free slot. The filter has lost an entry and must be rebuilt with more capacity."""


class CuckooFilter:
    """An approximate set with deletion, no false negatives, and a false positive rate of about 1 in 10,000.

    Each item is stored as a 16-bit fingerprint in one of two buckets. Zero marks an empty slot.
    """

    def __init__(self, data: bytes):
        self.buckets = np.frombuffer(data, "<u2").reshape(-1, SLOTS_PER_BUCKET).copy()

    @classmethod
    def with_room_for(cls, capacity: int) -> CuckooFilter:
        num_buckets = (
            2 ** int(capacity / TARGET_LOAD_FACTOR / SLOTS_PER_BUCKET).bit_length()
        )
        return cls(bytes(2 * SLOTS_PER_BUCKET * num_buckets))

    def __bytes__(self) -> bytes:
        return self.buckets.tobytes()

    def may_hold(self, hashes: np.ndarray) -> np.ndarray:
        fingerprints, first, second = self._places(hashes)
        return (
            (self.buckets[first] == fingerprints[:, None])
            | (self.buckets[second] == fingerprints[:, None])
        ).any(axis=1)

    def insert(self, item_hash: int) -> None:
        fingerprint, first, bucket = self._places(item_hash)
        if self._replace(first, 0, fingerprint) or self._replace(
            bucket, 0, fingerprint
        ):
            return
        rng = random.Random(item_hash)
        for _ in range(MAX_EVICTIONS):
            slot = rng.randrange(SLOTS_PER_BUCKET)
            fingerprint, self.buckets[bucket, slot] = (
                int(self.buckets[bucket, slot]),
                fingerprint,
            )
            bucket = self._other_bucket(bucket, fingerprint)
            if self._replace(bucket, 0, fingerprint):
                return
        raise FilterFull

    def delete(self, item_hash: int) -> None:
        """Delete a previously inserted item. Deleting a non-member could remove an item with the same fingerprint."""
        fingerprint, first, second = self._places(item_hash)
        if not (
            self._replace(first, fingerprint, 0)
            or self._replace(second, fingerprint, 0)
        ):
            raise KeyError(item_hash)

    def _places(self, hashes):
        fingerprints = (hashes >> 32) % 0xFFFF + 1
        first = hashes % len(self.buckets)
        return fingerprints, first, self._other_bucket(first, fingerprints)

    def _other_bucket(self, buckets, fingerprints):
        return (buckets ^ (fingerprints * _HASH_MULTIPLIER >> 8)) % len(self.buckets)

    def _replace(self, bucket: int, old: int, new: int) -> bool:
        slots = self.buckets[bucket].tolist()
        if old in slots:
            self.buckets[bucket, slots.index(old)] = new
        return old in slots
