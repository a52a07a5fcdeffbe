"""Byte-level BPE encoding and decoding using a file of ranked byte sequences.

Encoding has two tiers. Pre-tokens that exactly match a vocabulary entry are looked up with a
minimal perfect hash. The rest go through BPE merges, with results cached per worker. No shuffle is
required, and only the vocabulary is broadcast.
"""

import base64
from dataclasses import dataclass
from heapq import heapify, heappop, heappush
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql.functions import array, coalesce, col, lit
from pyspark.sql.types import BinaryType

from moundline.llm import pre_tokens
from moundline.llm.hashing import PerfectHash
from moundline.llm.kernels import (
    TokenizedBatch,
    to_byte_buffer,
    from_byte_buffer,
    concat_by_offsets,
    lengths_to_offsets,
    share,
    sanitize_text,
    with_kernel_columns,
)
from moundline.llm.pre_tokens import SPACED_PATTERN, PreTokenSplitter, WorkerCache

# Packed sequences store each token ID as a little-endian unsigned 32-bit integer.
PACKED_ID_DTYPE = np.dtype("<u4")

_CLASSES = {
    r"\p{L}": pre_tokens.LETTER,
    r"\p{N}": pre_tokens.NUMBER,
    r"\s": pre_tokens.SPACE,
}


@dataclass(frozen=True)
class Vocabulary:
    """Byte sequence ranks, which double as token IDs, and the pre-tokenization pattern."""

    ranks: dict[bytes, int]
    pattern: str = SPACED_PATTERN

    def __post_init__(self) -> None:
        if any(bytes([value]) not in self.ranks for value in range(256)):
            raise ValueError("a byte-level vocabulary must rank all 256 single bytes")


def read_vocabulary(path: str, pattern: str = SPACED_PATTERN) -> Vocabulary:
    """Read a rank file with one base64-encoded byte sequence and its rank per line."""
    entries = (
        line.split(b" ") for line in Path(path).read_bytes().splitlines() if line
    )
    return Vocabulary(
        {base64.b64decode(token): int(rank) for token, rank in entries}, pattern
    )


def encode(
    docs_df: DataFrame,
    vocabulary: Vocabulary,
    text_col: str = "text",
    packed: bool = False,
    verify: bool = False,
    cache_entries: int = 300_000,
) -> DataFrame:
    """Tokenize `text_col`, adding or replacing the `token_ids` and `n_tokens` columns.

    IDs are returned as an array or, if `packed`, as one binary buffer of `PACKED_ID_DTYPE` values.
    Null or empty text yields no tokens. Text is never truncated, special-token strings are treated
    as ordinary text, and duplicate rows are preserved. With `verify`, the IDs are decoded in the
    same pass and `round_trip` indicates whether the result matches the input.
    """
    encoder = share(docs_df.sparkSession, _Encoder(vocabulary, cache_entries))
    token_lookup = (
        share(docs_df.sparkSession, _build_token_lookup(vocabulary)) if verify else None
    )

    def encode_batch(texts: pa.Array) -> list[pa.Array | np.ndarray]:
        encoded = encoder.value.encode(texts)
        ids, offsets = _unpack_ids(encoded)
        columns = [
            encoded if packed else pa.ListArray.from_arrays(offsets, ids),
            np.diff(offsets),
        ]
        if verify:
            decoded = _decode_ids(token_lookup.value, ids, offsets)
            columns.append(pc.equal(decoded, texts.cast(decoded.type)))
        return columns

    fields = ["token_ids binary" if packed else "token_ids array<int>", "n_tokens long"]
    fields += ["round_trip boolean"] if verify else []
    return with_kernel_columns(
        docs_df, sanitize_text(text_col), encode_batch, ", ".join(fields)
    )


def decode(
    df: DataFrame, vocabulary: Vocabulary, ids_col: str = "token_ids"
) -> DataFrame:
    """Decode token IDs to bytes, adding or replacing the `decoded` column.

    IDs may be arrays or packed binary. Null or empty sequences decode to empty bytes. An unknown
    ID indicates a vocabulary mismatch and fails the job.
    """
    token_lookup = share(df.sparkSession, _build_token_lookup(vocabulary))
    packed = isinstance(df.schema[ids_col].dataType, BinaryType)

    def decode_batch(sequences: pa.Array) -> tuple[pa.Array]:
        if packed:
            ids, offsets = _unpack_ids(sequences)
        else:
            ids = sequences.flatten()
            offsets = lengths_to_offsets(pc.list_value_length(sequences))
        return (_decode_ids(token_lookup.value, ids, offsets),)

    empty_ids = lit(b"") if packed else array()
    return with_kernel_columns(
        df, coalesce(col(ids_col), empty_ids), decode_batch, "decoded binary"
    )


def merge_bytes(piece: bytes, ranks: dict[bytes, int]) -> list[int]:
    """Encode a pre-token by repeatedly merging the lowest-ranked adjacent pair, leftmost on ties.

    Segments form a linked list over byte offsets. Candidate merges are kept in a heap, and entries
    invalidated by earlier merges are skipped. Runs in O(n log n) for n bytes.
    """
    size, get_rank = len(piece), ranks.get
    next_pos = list(range(1, size + 2))
    prev_pos = list(range(-1, size))
    heap = [
        (rank, start, start + 1, start + 2)
        for start in range(size - 1)
        if (rank := get_rank(piece[start : start + 2])) is not None
    ]
    heapify(heap)
    while heap:
        _, start, middle, end = heappop(heap)
        if next_pos[start] != middle or next_pos[middle] != end:
            continue
        next_pos[start], next_pos[middle], prev_pos[end] = end, -1, start
        if start and (rank := get_rank(piece[prev_pos[start] : end])) is not None:
            heappush(heap, (rank, prev_pos[start], start, end))
        if end < size and (rank := get_rank(piece[start : next_pos[end]])) is not None:
            heappush(heap, (rank, start, end, next_pos[end]))
    return [
        ranks[piece[start:end]] for start, end in enumerate(next_pos[:size]) if end > 0
    ]


class _Encoder:
    def __init__(self, vocabulary: Vocabulary, cache_entries: int) -> None:
        ranks = vocabulary.ranks
        ids = np.fromiter(ranks.values(), PACKED_ID_DTYPE)
        self._pattern = regex.compile(vocabulary.pattern)
        self._cutter = PreTokenSplitter(_CharacterClasses())
        self._whole = PerfectHash(pa.array(list(ranks), pa.large_binary()))
        self._whole_ids = from_byte_buffer(
            ids, np.arange(len(ids) + 1) * PACKED_ID_DTYPE.itemsize
        )
        self._merged = WorkerCache(
            lambda piece: np.array(
                merge_bytes(piece.encode(), ranks), PACKED_ID_DTYPE
            ).tobytes(),
            cache_entries,
        )

    def encode(self, texts: pa.Array) -> pa.Array:
        """Return the packed token IDs for each text."""
        pieces = self._split(texts)
        positions = self._whole.find(pieces.distinct)
        miss_indices = np.flatnonzero(positions < 0)
        merged_ids = pa.array(
            self._merged.get_all(pieces.distinct.take(miss_indices)), pa.large_binary()
        )
        positions[miss_indices] = len(self._whole_ids) + np.arange(len(miss_indices))
        id_lookup = pa.concat_arrays([self._whole_ids, merged_ids])
        return concat_by_offsets(
            id_lookup.take(positions[pieces.codes]), pieces.offsets
        )

    def _split(self, texts: pa.Array) -> TokenizedBatch:
        if self._pattern.pattern == SPACED_PATTERN:
            return self._cutter.spaced(texts)
        return pre_tokens.from_lists(map(self._pattern.findall, texts.to_pylist()))


class _CharacterClasses:
    """Classifies characters as letters, numbers or whitespace using tiktoken's Unicode version.

    tiktoken skips input that its pattern does not match, so encoding with a character class as the
    pattern acts as a membership test.
    """

    def __init__(self) -> None:
        base_kwargs = {
            "mergeable_ranks": {bytes([n]): n for n in range(256)},
            "special_tokens": {},
        }
        self._tests = {
            char_class: tiktoken.Encoding(pattern, pat_str=pattern, **base_kwargs)
            for pattern, char_class in _CLASSES.items()
        }

    def __call__(self, character: str) -> int:
        matches = (
            char_class
            for char_class, encoding in self._tests.items()
            if encoding.encode_ordinary(character)
        )
        return next(matches, pre_tokens.OTHER)


def _build_token_lookup(vocabulary: Vocabulary) -> pa.Array:
    id_to_token = {rank: token for token, rank in vocabulary.ranks.items()}
    return pa.array(
        map(id_to_token.get, range(max(id_to_token) + 1)), pa.large_binary()
    )


def _decode_ids(
    token_lookup: pa.Array, ids: pa.Array | np.ndarray, offsets: np.ndarray
) -> pa.Array:
    pieces = token_lookup.take(ids)
    if pieces.null_count:
        raise ValueError("a token id is null or not in the vocabulary")
    return concat_by_offsets(pieces, offsets)


def _unpack_ids(sequences: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    data, offsets = to_byte_buffer(sequences)
    if (offsets % PACKED_ID_DTYPE.itemsize).any():
        raise ValueError("a packed sequence ends in the middle of an id")
    return data.view(PACKED_ID_DTYPE), offsets // PACKED_ID_DTYPE.itemsize
