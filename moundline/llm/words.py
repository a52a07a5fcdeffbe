"""Vectorized word tokenization and n-gram hashing for batches of texts."""

import re

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from moundline.llm.hashing import mix64, generate_salts
from moundline.llm.kernels import (
    TokenizedBatch,
    to_byte_buffer,
    from_byte_buffer,
    numbered,
    lengths_to_offsets,
    offsets_to_parent_indices,
)


def _byte_class(pattern: bytes) -> np.ndarray:
    return np.array(
        [bool(re.fullmatch(pattern, bytes([value]))) for value in range(256)]
    )


# Lookup tables of word bytes. Both include all non-ASCII bytes, so they never split a character.
NOT_SPACE = _byte_class(rb"[^\x20\x09-\x0D]")
NOT_PUNCTUATION = _byte_class(rb"[0-9A-Za-z\x80-\xFF]")


def split_words(texts: pa.Array, word_bytes: np.ndarray) -> TokenizedBatch:
    """Tokenize each text into maximal runs of `word_bytes`, lowercasing only ASCII letters."""
    data, offsets = to_byte_buffer(texts)
    in_word = word_bytes.take(data)
    continues_word = np.zeros(len(data) + 1, bool)
    continues_word[1:-1] = in_word[1:] & in_word[:-1]
    continues_word[offsets] = False
    starts = np.flatnonzero(in_word & ~continues_word[:-1])
    inclusive_ends = np.flatnonzero(in_word & ~continues_word[1:])
    lowercase_bytes = np.frombuffer(data[in_word].tobytes().lower(), np.uint8)
    words = from_byte_buffer(
        lowercase_bytes, lengths_to_offsets(inclusive_ends - starts + 1)
    ).view(pa.large_string())
    return numbered(words, np.searchsorted(starts, offsets))


def split_terms(texts: pa.Array) -> TokenizedBatch:
    """Tokenize each text with Unicode-aware lowercasing, dropping ASCII punctuation."""
    return split_words(pc.utf8_lower(texts), NOT_PUNCTUATION)


def deduplicate_per_text(
    codes: np.ndarray, offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted, distinct 32-bit codes of each `offsets` segment, and the new offsets."""
    keys = np.sort(offsets_to_parent_indices(offsets) << 32 | codes)
    keys = keys[np.diff(keys, prepend=-1) > 0]
    return keys & 0xFFFFFFFF, np.searchsorted(keys, np.arange(len(offsets)) << 32)


def hash_ngrams(word_hashes: np.ndarray, ngram_size: int) -> np.ndarray:
    """Hash the word n-gram starting at each position; n-grams may cross text boundaries."""
    num_ngrams = max(len(word_hashes) - ngram_size + 1, 0)
    weighted_sums = np.zeros(num_ngrams, np.uint64)
    for offset, weight in enumerate(generate_salts(ngram_size)):
        weighted_sums += word_hashes[offset : offset + num_ngrams] * weight
    return mix64(weighted_sums)
