"""MinHash LSH with tensored banding, and exact verification of candidate pairs.

Standard banding computes independent minhashes for every hash table. Here each text gets a small
set of half keys, and each pair of them forms the key of one table (Andoni and Indyk, 2006). By
default, 128 minhashes produce 32 half keys and therefore 496 tables of eight minhashes each, which
would otherwise require 3,968 minhashes.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from moundline.llm.hashing import hash_strings, mix64, generate_salts
from moundline.llm.kernels import lengths_to_offsets
from moundline.llm.words import NOT_SPACE, hash_ngrams, split_words

_PARITY_BITS_PER_SHINGLE = 4
_MIN_PARITY_BITS = 512
_COMPARISON_BATCH_WORDS = 1 << 18


class Sketches(NamedTuple):
    """Compact summaries of a batch of texts, with one entry per text in each field."""

    groups: np.ndarray
    sizes: np.ndarray
    half_keys: np.ndarray
    parities: np.ndarray

    def take(self, rows: np.ndarray) -> "Sketches":
        """Select sketches by row indices or a boolean mask."""
        return Sketches(*(field[rows] for field in self))


@dataclass(frozen=True)
class BandingConfig:
    """Similarity threshold and LSH parameters for near-duplicate detection.

    Texts are split on ASCII whitespace, and A to Z are lowercased. A text's shingle set holds its
    distinct n-grams of `shingle_words` words; a shorter text is one shingle, and a text without
    words has none. Texts are near duplicates if the Jaccard similarity of their shingle sets is at
    least `threshold_percent`.
    """

    shingle_words: int = 5
    threshold_percent: int = 80
    half_keys: int = 32
    hashes_per_half: int = 4

    def __post_init__(self) -> None:
        if not 0 < self.threshold_percent <= 100:
            raise ValueError("the threshold must be a percentage above 0")
        if min(self.shingle_words, self.hashes_per_half, self.half_keys - 1) < 1:
            raise ValueError(
                "shingles and half keys cannot be empty, and a table takes two halves"
            )

    def miss_chance(self, similarity: float) -> float:
        """Return the probability that two texts with this similarity collide in no hash table."""
        p_match = similarity**self.hashes_per_half
        n_keys = self.half_keys
        return (1 - p_match) ** n_keys + n_keys * p_match * (1 - p_match) ** (
            n_keys - 1
        )

    def sketch(self, texts: pa.Array) -> tuple[np.ndarray, pa.Array]:
        """Return each text's shingle count and half keys. Texts without shingles have no keys.

        Each half key is prefixed with its index, so a text's keys are in ascending order.
        """
        shingle_sets = list(self._hashed_sets(texts))
        sizes = np.array([len(shingle_set) for shingle_set in shingle_sets])
        shingles = np.concatenate(shingle_sets).astype(np.uint32)
        starts = lengths_to_offsets(sizes)[:-1][sizes > 0]
        factors = generate_salts(self.half_keys * self.hashes_per_half).astype(
            np.uint32
        )
        minhashes = np.stack(
            [np.minimum.reduceat(shingles * factor, starts) for factor in factors]
        )
        keys = generate_salts(self.half_keys)[:, None]
        for chunk in np.split(minhashes, self.hashes_per_half):
            keys = mix64(keys ^ chunk)
        key_indices = np.arange(self.half_keys, dtype=np.uint64)[:, None]
        keys = key_indices * self._stride + keys % self._stride
        offsets = lengths_to_offsets(sizes > 0) * self.half_keys
        return sizes, pa.ListArray.from_arrays(offsets, keys.T.ravel().view(np.int64))

    def parities(self, texts: pa.Array) -> list[bytes]:
        """Return a parity bitmap of power-of-two length per text, where each shingle flips one bit.

        The Hamming distance between two bitmaps is a lower bound on the number of differing
        shingles, even after folding to a shorter length. Dissimilar pairs can therefore be pruned
        without reading their texts.
        """
        bitmaps = []
        for shingles in self._hashed_sets(texts):
            min_bits = max(len(shingles) * _PARITY_BITS_PER_SHINGLE, _MIN_PARITY_BITS)
            n_bits = 1 << (min_bits - 1).bit_length()
            flip_counts = np.bincount(
                shingles.view(np.int64) & (n_bits - 1), minlength=n_bits
            )
            bitmaps.append(np.packbits(flip_counts.astype(np.uint8) & 1).tobytes())
        return bitmaps

    def candidates(
        self, first_half: int, left: Sketches, right: Sketches
    ) -> np.ndarray:
        """Return candidate pairs [left row, right row] among texts that all share `first_half`.

        Candidates belong to different groups, collide in a table whose key starts with this half
        key, and pass the parity filter. Pairs that share an earlier half key are handled there.
        """
        key_index = first_half // self._stride
        left_keys, right_keys = (
            compute_table_keys(side.half_keys, key_index) for side in (left, right)
        )
        pairs = [np.empty((2, 0), np.int64)]
        for left_rows, right_rows in self._close_parities(left, right):
            collides = (left_keys[left_rows] == right_keys[right_rows]).any(axis=1)
            seen = (
                left.half_keys[left_rows, :key_index]
                == right.half_keys[right_rows, :key_index]
            ).any(axis=1)
            pairs.append(np.stack([left_rows, right_rows])[:, collides & ~seen])
        return np.concatenate(pairs, axis=1)

    def linked(self, left_text: bytes, right_text: bytes) -> bool:
        """Check whether two UTF-8 texts are near duplicates by exact Jaccard similarity."""
        left_shingles = self._shingles(left_text)
        right_shingles = self._shingles(right_text)
        intersection_size = len(left_shingles & right_shingles)
        union_size = len(left_shingles) + len(right_shingles) - intersection_size
        return (
            intersection_size > 0
            and 100 * intersection_size >= self.threshold_percent * union_size
        )

    @property
    def _stride(self) -> int:
        return 2**63 // self.half_keys

    def _shingles(self, text: bytes) -> set[tuple[bytes, ...]]:
        words = text.lower().split()
        length = min(self.shingle_words, len(words))
        return set(zip(*(words[offset:] for offset in range(length)), strict=False))

    def _hashed_sets(self, texts: pa.Array) -> Iterator[np.ndarray]:
        words = split_words(texts, NOT_SPACE)
        hashes = hash_strings(words.distinct)[words.codes]
        shingles = hash_ngrams(hashes, self.shingle_words)
        for start, end in pairwise(words.offsets.tolist()):
            if end - start < self.shingle_words:
                yield hash_ngrams(hashes[start:end], max(end - start, 1))
            else:
                sorted_shingles = np.sort(
                    shingles[start : end - self.shingle_words + 1]
                )
                yield sorted_shingles[
                    np.append(True, sorted_shingles[1:] != sorted_shingles[:-1])
                ]

    def _close_parities(
        self, left: Sketches, right: Sketches
    ) -> Iterator[tuple[np.ndarray, ...]]:
        """Yield the row indices of cross-group pairs that pass the parity filter.

        At threshold t, near-duplicate sets differ in at most (1 - t) / (1 + t) of their total size.
        """
        threshold = self.threshold_percent
        lengths = np.array([len(bitmap) for bitmap in left.parities])
        for length in set(lengths):
            left_rows = np.flatnonzero(lengths == length)
            size_in_range = 100 * right.sizes >= threshold * left.sizes[left_rows].min()
            size_in_range &= (
                threshold * right.sizes <= 100 * left.sizes[left_rows].max()
            )
            if not size_in_range.any():
                continue
            right_rows = np.flatnonzero(size_in_range)
            right_batch = right.take(right_rows)
            n_words = min(length, *map(len, right_batch.parities)) // 8
            right_bitmaps = _fold_bitmaps(right_batch.parities, n_words)[:, None]
            batch_size = max(1, _COMPARISON_BATCH_WORDS // right_bitmaps.size)
            for batch_rows in np.split(
                left_rows, range(batch_size, len(left_rows), batch_size)
            ):
                left_batch = left.take(batch_rows)
                bit_diffs = np.bitwise_count(
                    _fold_bitmaps(left_batch.parities, n_words)[:, :, None]
                    ^ right_bitmaps
                )
                max_distance = (
                    (left_batch.sizes[:, None] + right_batch.sizes)
                    * (100 - threshold)
                    // (100 + threshold)
                )
                is_close = bit_diffs.sum(axis=0, dtype=np.uint32) <= max_distance
                row, column = np.nonzero(
                    is_close & (left_batch.groups[:, None] != right_batch.groups)
                )
                yield batch_rows[row], right_rows[column]


def compute_table_keys(half_keys: np.ndarray, key_index: int) -> np.ndarray:
    """Compute each text's table keys by pairing the half key at `key_index` with each later one."""
    unsigned_keys = half_keys.view(np.uint64)
    return mix64(unsigned_keys[:, key_index, None]) ^ unsigned_keys[:, key_index + 1 :]


def _fold_bitmaps(bitmaps: np.ndarray, n_words: int) -> np.ndarray:
    """XOR-fold variable-length bitmaps to `n_words` 64-bit words, indexed by [word, bitmap]."""
    stacked = np.frombuffer(b"".join(bitmaps), np.uint64).reshape(-1, n_words)
    starts = lengths_to_offsets([len(bitmap) for bitmap in bitmaps])[:-1] // (
        8 * n_words
    )
    return np.ascontiguousarray(np.bitwise_xor.reduceat(stacked, starts).T)
