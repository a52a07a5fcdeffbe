"""64-bit array hashing that is deterministic across processes, and a minimal perfect hash."""

import itertools

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

# The increment and the two multipliers of the SplitMix64 generator.
_GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)
_FIRST_MULTIPLIER = np.uint64(0xBF58476D1CE4E5B9)
_SECOND_MULTIPLIER = np.uint64(0x94D049BB133111EB)


def hash_strings(values: pa.Array) -> np.ndarray:
    """Return an unsigned 64-bit hash of each string or binary value."""
    byte_strings = values.cast(pa.large_binary()).to_numpy(zero_copy_only=False)
    return np.fromiter(
        map(xxhash.xxh3_64_intdigest, byte_strings), np.uint64, len(byte_strings)
    )


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finaliser, a uint64 bijection where each bit depends on all others."""
    values = (values ^ (values >> 30)) * _FIRST_MULTIPLIER
    values = (values ^ (values >> 27)) * _SECOND_MULTIPLIER
    return values ^ (values >> 31)


def generate_salts(count: int) -> np.ndarray:
    """Generate deterministic, pseudorandom odd 64-bit salts, one per function in a hash family."""
    return mix64(np.arange(1, count + 1, dtype=np.uint64) * _GOLDEN_GAMMA) | 1


class PerfectHash:
    """A hash-and-displace minimal perfect hash that maps n distinct keys to exactly n slots.

    Keys are hashed into n buckets. A multi-key bucket stores the first seed that maps all its keys
    to free slots, and a singleton bucket stores a remaining slot directly. A lookup probes a single
    slot and compares the stored key to rule out false positives.
    """

    def __init__(self, keys: pa.Array) -> None:
        hashes = hash_strings(keys)
        if len(np.unique(hashes)) < len(keys):
            raise ValueError("the keys of a perfect hash must have distinct hashes")
        self._seeds = np.zeros(len(keys), np.int32)
        self._positions = np.full(len(keys), -1, np.int32)
        if len(keys):
            self._place(hashes)
        self._keys = keys.cast(pa.large_binary()).take(self._positions)

    def find(self, keys: pa.Array) -> np.ndarray:
        """Return each key's index in the original key array, or -1 if it is not found."""
        if not len(self._seeds):
            return np.full(len(keys), -1)
        hashes = hash_strings(keys)
        seeds = self._seeds[self._reduced(hashes)]
        slots = np.where(seeds < 0, ~seeds, self._displaced(hashes, seeds))
        is_match = pc.equal(self._keys.take(slots), keys.cast(pa.large_binary()))
        return np.where(
            is_match.to_numpy(zero_copy_only=False), self._positions[slots], -1
        )

    def _place(self, hashes: np.ndarray) -> None:
        buckets = self._reduced(hashes)
        bucket_order = np.argsort(buckets, kind="stable")
        sizes = np.bincount(buckets)[buckets[bucket_order]]
        for size in range(sizes.max(), 1, -1):
            pending = bucket_order[sizes == size].reshape(-1, size)
            seeds = itertools.count(1)
            while len(pending):
                seed = np.int32(next(seeds))
                slots = self._displaced(hashes[pending], seed)
                _, inverse, counts = np.unique(
                    slots, return_inverse=True, return_counts=True
                )
                collision_free = (
                    (self._positions[slots] < 0) & (counts[inverse] == 1)
                ).all(axis=1)
                self._positions[slots[collision_free]] = pending[collision_free]
                self._seeds[buckets[pending[collision_free, 0]]] = seed
                pending = pending[~collision_free]
        singletons = bucket_order[sizes == 1]
        free_slots = np.flatnonzero(self._positions < 0)
        self._positions[free_slots] = singletons
        self._seeds[buckets[singletons]] = ~free_slots

    def _displaced(self, hashes: np.ndarray, seeds: np.ndarray) -> np.ndarray:
        return self._reduced(mix64(hashes + seeds.astype(np.uint64)))

    def _reduced(self, hashes: np.ndarray) -> np.ndarray:
        return (hashes % len(self._seeds)).astype(np.int64)
