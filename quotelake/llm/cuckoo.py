"""A cuckoo filter (Fan, Andersen, Kaminsky and Mitzenmacher, 2014) over 64-bit hashes."""

from __future__ import annotations

from random import Random

import numpy as np

_SLOTS = 4
_MAX_EVICTIONS = 500
# An odd multiplier that distributes fingerprints across buckets.
_HASH_MULTIPLIER = 0x5BD1E995


class CuckooFilter:
    """An approximate set with deletion, no false negatives and about 1 in 10,000 false positives.

    Each member is stored as a 16-bit fingerprint (tag) in one of two buckets. Either bucket index
    can be derived from the other and the tag. Members with the same tag and buckets occupy separate
    slots, so deleting one does not remove the other.
    """

    def __init__(self, content: bytes):
        self._buckets = np.frombuffer(content, "<u2").reshape(-1, _SLOTS).copy()

    @classmethod
    def holding(cls, hashes: np.ndarray) -> CuckooFilter:
        """Build a filter from distinct hashes, with a load factor of at most 50%."""
        n_buckets = 1 << (2 * len(hashes) // _SLOTS).bit_length()
        while not (cuckoo_filter := cls(bytes(n_buckets * _SLOTS * 2))).insert(hashes):
            n_buckets *= 2
        return cuckoo_filter

    def to_bytes(self) -> bytes:
        """Serialize the filter to the format the constructor accepts."""
        return self._buckets.tobytes()

    def may_contain(self, hashes: np.ndarray) -> np.ndarray:
        """Test each hash for membership. False means it is definitely absent."""
        tags, primary = self._locate(hashes)
        slots = np.hstack(
            [self._buckets[primary], self._buckets[self._other(primary, tags)]]
        )
        return (slots == tags[:, None]).any(axis=1)

    def insert(self, hashes: np.ndarray) -> bool:
        """Insert hashes. Return False if the filter overflowed and must be rebuilt."""
        tags, primary = self._locate(hashes)
        rng = Random(0)
        return all(
            self._place(*entry, rng) for entry in zip(tags.tolist(), primary.tolist())
        )

    def delete(self, hashes: np.ndarray) -> None:
        """Delete hashes, all of which must be in the filter."""
        for tag, index in zip(*self._locate(hashes)):
            bucket = self._buckets[
                index if tag in self._buckets[index] else self._other(index, tag)
            ]
            bucket[bucket.tolist().index(tag)] = 0

    def _locate(self, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return each hash's tag and primary bucket. Tags are nonzero, as 0 marks an empty slot."""
        return (hashes >> 40) % 0xFFFF + 1, hashes % len(self._buckets)

    def _other(
        self, bucket: np.ndarray | int, tag: np.ndarray | int
    ) -> np.ndarray | int:
        return (bucket ^ (tag * _HASH_MULTIPLIER >> 8)) % len(self._buckets)

    def _place(self, tag: int, bucket: int, rng: Random) -> bool:
        for _ in range(_MAX_EVICTIONS):
            for candidate in (bucket, self._other(bucket, tag)):
                if 0 in (slots := self._buckets[candidate].tolist()):
                    self._buckets[candidate, slots.index(0)] = tag
                    return True
            slot = rng.randrange(_SLOTS)
            tag, self._buckets[bucket, slot] = int(self._buckets[bucket, slot]), tag
            bucket = self._other(bucket, tag)
        return False
