"""Pre-tokenization and caching utilities shared by the tokenizer operators.

The two standard split patterns depend only on whether a character is a letter, a number, whitespace
or something else. Their matches can therefore be computed for a whole batch of texts from an array
of character classes, which is several times faster than using a regular expression.
"""

from collections.abc import Callable, Iterable
from itertools import chain
from typing import Any

import numpy as np
import pyarrow as pa

from moundline.llm.kernels import (
    TokenizedBatch,
    to_byte_buffer,
    from_byte_buffer,
    numbered,
    lengths_to_offsets,
)

# Split patterns for byte-level and word-level BPE vocabularies, respectively.
SPACED_PATTERN = (
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
)
WORD_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
_CONTRACTIONS = ("s", "t", "re", "ve", "m", "ll", "d")

_UNKNOWN, LETTER, NUMBER, SPACE, OTHER = range(5)
_NUM_CODE_POINTS = 0x110000
_MAX_CACHED_KEY_LENGTH = 64


def from_lists(token_lists: Iterable[list[str]]) -> TokenizedBatch:
    """Build a `TokenizedBatch` from one list of pre-tokens per text."""
    token_lists = list(token_lists)
    flat_tokens = pa.array(list(chain.from_iterable(token_lists)), pa.large_string())
    return numbered(flat_tokens, lengths_to_offsets([*map(len, token_lists)]))


class PreTokenSplitter:
    """Vectorized splitter for the standard patterns. Calls `classify` once per distinct character."""

    def __init__(self, classify: Callable[[str], int]) -> None:
        self._classify = classify
        self._classes = np.full(_NUM_CODE_POINTS, _UNKNOWN, np.uint8)

    def spaced(self, texts: pa.Array) -> TokenizedBatch:
        """Return the `SPACED_PATTERN` matches: runs of one character class, with any leading space."""
        chars = _Characters(texts)
        classes = self._classes_of(chars.points)
        split_mask = chars.changes(classes)
        is_space = classes == SPACE
        is_last_space = is_space[:-1] & ~is_space[1:] & ~chars.edges[1:-1]
        split_mask[:-2] |= is_last_space
        split_mask[1:-1] &= ~(is_last_space & (chars.points[:-1] == ord(" ")))
        chars.cut_contractions(split_mask)
        return numbered(*chars.pieces(np.flatnonzero(split_mask)))

    def words(self, texts: pa.Array) -> TokenizedBatch:
        """Return the `WORD_PATTERN` matches: same-class runs, with digits split and whitespace dropped."""
        chars = _Characters(texts)
        classes = self._classes_of(chars.points)
        split_mask = chars.changes(classes)
        split_mask[:-1] |= classes == NUMBER
        chars.cut_contractions(split_mask)
        split_positions = np.flatnonzero(split_mask)
        tokens, offsets = chars.pieces(split_positions)
        keep_mask = classes[split_positions[:-1]] != SPACE
        return numbered(
            tokens.filter(keep_mask), lengths_to_offsets(keep_mask)[offsets]
        )

    def _classes_of(self, code_points: np.ndarray) -> np.ndarray:
        classes = self._classes.take(code_points)
        unclassified = np.unique(code_points[classes == _UNKNOWN])
        if not len(unclassified):
            return classes
        self._classes[unclassified] = [
            self._classify(chr(code_point)) for code_point in unclassified
        ]
        return self._classes.take(code_points)


class _Characters:
    """Concatenated texts as code points. Mask index `i` is the boundary before character `i`."""

    def __init__(self, texts: pa.Array) -> None:
        self._data, self._offsets = to_byte_buffer(texts)
        self._starts = np.flatnonzero(np.append(self._data & 0xC0 != 0x80, True))
        self.points = np.frombuffer(
            self._data.tobytes().decode().encode("utf-32-le"), "<u4"
        )
        self.edges = np.zeros(len(self._starts), bool)
        self.edges[np.searchsorted(self._starts, self._offsets)] = True

    def changes(self, classes: np.ndarray) -> np.ndarray:
        split_mask = self.edges.copy()
        split_mask[1:-1] |= classes[1:] != classes[:-1]
        return split_mask

    def cut_contractions(self, split_mask: np.ndarray) -> None:
        apostrophes = np.flatnonzero(split_mask[:-1] & (self.points == ord("'")))
        for suffix in _CONTRACTIONS:
            matches = apostrophes
            for offset, letter in enumerate(suffix, 1):
                matches = matches[~self.edges[matches + offset]]
                matches = matches[self.points[matches + offset] == ord(letter)]
            split_mask[matches + 1], split_mask[matches + 1 + len(suffix)] = False, True

    def pieces(self, split_positions: np.ndarray) -> tuple[pa.Array, np.ndarray]:
        byte_offsets = self._starts[split_positions]
        tokens = from_byte_buffer(self._data, byte_offsets).view(pa.large_string())
        return tokens, np.searchsorted(byte_offsets, self._offsets)


class WorkerCache(dict):
    """Bounded cache that memoizes `compute` for at most `capacity` short keys.

    When full, it evicts the newest half, because frequent keys are almost always seen early.
    """

    def __init__(self, compute: Callable[[str], Any], capacity: int) -> None:
        super().__init__()
        self._compute = compute
        self._capacity = capacity

    def __missing__(self, key: str) -> Any:
        value = self._compute(key)
        if len(key) <= _MAX_CACHED_KEY_LENGTH:
            if len(self) >= self._capacity:
                while len(self) > self._capacity // 2:
                    self.popitem()
            self[key] = value
        return value

    def get_all(self, keys: pa.Array) -> list[Any]:
        """Return the value for each key, computing it on a cache miss."""
        return list(map(self.__getitem__, keys.to_numpy(zero_copy_only=False)))
