"""Map-side token counting with a `tokenizers` file.

A tokenizer encodes each pre-token independently, so a text's token count is the sum of its
pre-tokens' counts. Counts for frequent pre-tokens come from a compact broadcast lookup table, and
each worker encodes and caches the rest. The table is only an optimisation: results are the same
with any table, so it can be reused across runs.
"""

import json
import re
import unicodedata
from collections.abc import Iterable, Iterator
from functools import partial, reduce
from itertools import count, groupby

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import PreTokenizer

from moundline.llm import pre_tokens
from moundline.llm.hashing import PerfectHash
from moundline.llm.kernels import (
    TokenizedBatch,
    lengths_to_offsets,
    share,
    iter_slices,
    sanitize_text,
    with_kernel_columns,
)
from moundline.llm.pre_tokens import WORD_PATTERN, PreTokenSplitter, WorkerCache

_SUMMARY_SCHEMA = pa.schema({"piece": pa.large_string(), "uses": pa.int64()})

# The normalizer and pre-tokenizer config of word-level BPE files. Python runs these steps several
# times faster than the library, which also tracks character offsets.
_WORD_NORMALIZERS = [
    {"type": "NFC"},
    {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
    {"type": "Lowercase"},
]
_WORD_PRE_TOKENIZERS = [
    {
        "type": "Split",
        "pattern": {"Regex": WORD_PATTERN},
        "behavior": "Removed",
        "invert": True,
    },
    {
        "type": "ByteLevel",
        "add_prefix_space": False,
        "trim_offsets": True,
        "use_regex": False,
    },
]


def count_tokens(
    docs: DataFrame,
    tokenizer_path: str,
    frequent_pre_tokens: Iterable[str] = (),
    text_col: str = "text",
    cache_entries: int = 1_000_000,
) -> DataFrame:
    """Add or replace the `n_tokens` column without a shuffle.

    Counts match the `tokenizers` library without BOS/EOS tokens, truncation or padding. A special
    token's literal string counts as that token. Null or empty texts have 0 tokens, long texts are
    counted in full, and duplicate rows are preserved. Token counts for `frequent_pre_tokens`, as
    returned by `find_frequent_pre_tokens`, are broadcast.
    """
    counter = share(
        docs.sparkSession,
        _TokenCounter(_open(tokenizer_path), frequent_pre_tokens, cache_entries),
    )
    return with_kernel_columns(
        docs,
        sanitize_text(text_col),
        lambda texts: [counter.value.count(texts)],
        "n_tokens long",
    )


def find_frequent_pre_tokens(
    docs: DataFrame,
    tokenizer_path: str,
    text_col: str = "text",
    table_size: int = 1 << 16,
) -> list[str]:
    """Return up to `table_size` of the most frequent pre-tokens across all documents.

    Each task keeps a top-k summary of that size, and the summaries are merged by tree aggregation.
    The ranking is approximate near the cutoff, which does not affect token counts.
    """
    steps = share(docs.sparkSession, _open(tokenizer_path))
    merge_summaries = partial(_merge_top_k, size=table_size)

    def count_pre_tokens(texts: pa.Array) -> pa.Table:
        tokenized, _ = steps.value.split(texts)
        return pa.table(
            [tokenized.distinct, np.bincount(tokenized.codes)], schema=_SUMMARY_SCHEMA
        )

    def summarise_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        counts = (
            pa.concat_tables(map(count_pre_tokens, iter_slices(batch[0])))
            for batch in batches
        )
        for summary in reduce(
            merge_summaries, counts, _SUMMARY_SCHEMA.empty_table()
        ).to_batches():
            yield pa.record_batch({"summary": [summary.serialize().to_pybytes()]})

    def add_summary(acc: pa.Table, row: tuple[bytes]) -> pa.Table:
        summary = pa.ipc.read_record_batch(pa.py_buffer(row[0]), _SUMMARY_SCHEMA)
        return merge_summaries(acc, pa.table(summary))

    summaries = docs.select(sanitize_text(text_col)).mapInArrow(
        summarise_partition, "summary binary"
    )
    top_k = summaries.rdd.treeAggregate(
        _SUMMARY_SCHEMA.empty_table(), add_summary, merge_summaries, depth=3
    )
    return top_k["piece"].to_pylist()


def _merge_top_k(one: pa.Table, other: pa.Table, size: int) -> pa.Table:
    combined = pa.concat_tables([one, other])
    encoded = combined["piece"].combine_chunks().dictionary_encode()
    counts = np.bincount(
        encoded.indices.to_numpy(), combined["uses"].to_numpy()
    ).astype(np.int64)
    top_indices = np.argsort(-counts, kind="stable")[:size]
    return pa.table(
        [encoded.dictionary.take(top_indices), counts[top_indices]],
        schema=_SUMMARY_SCHEMA,
    )


class _TokenizerStages:
    """Exposes a tokenizer's pre-tokenization and per-pre-token encoding as separate stages."""

    def __init__(self, tokenizer: Tokenizer) -> None:
        self._tokenizer = tokenizer
        added_tokens = tokenizer.get_added_tokens_decoder().values()
        if any(
            token.lstrip or token.rstrip or token.single_word for token in added_tokens
        ) or (tokenizer.normalizer and any(token.normalized for token in added_tokens)):
            raise ValueError("added tokens must match the raw text wherever they stand")
        longest_first = sorted(
            (token.content for token in added_tokens), key=len, reverse=True
        )
        self._special = re.compile("|".join(map(re.escape, longest_first)) or "(?!)")

    def split(self, texts: pa.Array) -> tuple[TokenizedBatch, list[int]]:
        """Return each text's pre-tokens, excluding special tokens, and its special token count."""
        split_texts = [self._special.split(text) for text in texts.to_pylist()]
        normalized = [[*map(self._normalized, segments)] for segments in split_texts]
        return self._cut(normalized), [len(segments) - 1 for segments in split_texts]

    def length(self, pre_token: str) -> int:
        """Return the number of tokens in a pre-token."""
        return len(self._tokenizer.model.tokenize(pre_token))

    def _normalized(self, text: str) -> str:
        normalizer = self._tokenizer.normalizer
        return normalizer.normalize_str(text) if normalizer else text

    def _cut(self, texts: list[list[str]]) -> TokenizedBatch:
        pre_tokenize = self._tokenizer.pre_tokenizer.pre_tokenize_str
        return pre_tokens.from_lists(
            [
                pre_token
                for segment in segments
                for pre_token, _ in pre_tokenize(segment)
            ]
            for segments in texts
        )


class _WordTokenizerStages(_TokenizerStages):
    """Tokenizer stages for a word-level BPE file, with pre-tokens kept as plain text.

    Python and the library may use different Unicode versions, so the library classifies each
    character and normalises any text containing a character added after Unicode 3.2.
    """

    def __init__(self, tokenizer: Tokenizer) -> None:
        super().__init__(tokenizer)
        self._cutter = PreTokenSplitter(
            partial(_classify_character, tokenizer.pre_tokenizer)
        )
        self._recent = re.compile(f"[^{_build_legacy_unicode_ranges()}]")
        self._symbols = _byte_symbols()

    def length(self, pre_token: str) -> int:
        return super().length(
            pre_token.encode().decode("latin-1").translate(self._symbols)
        )

    def _normalized(self, text: str) -> str:
        if not text.isascii() and self._recent.search(text):
            return super()._normalized(text)
        # Unlike Python, the library does not special-case a word-final sigma when lowercasing.
        return unicodedata.normalize("NFC", text).replace("Σ", "σ").lower()

    def _cut(self, texts: list[list[str]]) -> TokenizedBatch:
        return self._cutter.words(pa.array([*map(" ".join, texts)], pa.large_string()))


def _open(path: str) -> _TokenizerStages:
    tokenizer = Tokenizer.from_file(path)
    if tokenizer.pre_tokenizer is None:
        raise ValueError(f"{path} does not cut texts into pre-tokens")
    config = json.loads(tokenizer.to_str())
    normalizers = (config["normalizer"] or {}).get("normalizers")
    pre_tokenizers = config["pre_tokenizer"].get("pretokenizers")
    is_word_level = (
        normalizers == _WORD_NORMALIZERS and pre_tokenizers == _WORD_PRE_TOKENIZERS
    )
    return (
        _WordTokenizerStages(tokenizer)
        if is_word_level
        else _TokenizerStages(tokenizer)
    )


def _classify_character(pre_tokenizer: PreTokenizer, character: str) -> int:
    """Infer a character's class by probing the pre-tokenizer.

    Whitespace is dropped, adjacent letters form one pre-token, and adjacent digits are split.
    """
    n_pre_tokens = len(pre_tokenizer.pre_tokenize_str(character * 2))
    if n_pre_tokens != 1:
        return pre_tokens.NUMBER if n_pre_tokens else pre_tokens.SPACE
    is_letter = len(pre_tokenizer.pre_tokenize_str(f"a{character}")) == 1
    return pre_tokens.LETTER if is_letter else pre_tokens.OTHER


def _build_legacy_unicode_ranges() -> str:
    """Return regex character class ranges for the BMP code points assigned in Unicode 3.2."""
    category = unicodedata.ucd_3_2_0.category
    runs = groupby(
        range(0x10000), lambda code_point: category(chr(code_point)) not in ("Cn", "Cs")
    )
    assigned_runs = (list(run) for is_assigned, run in runs if is_assigned)
    return "".join(f"\\u{run[0]:04x}-\\u{run[-1]:04x}" for run in assigned_runs)


def _byte_symbols() -> str:
    """Return the byte-level BPE alphabet, which maps space and non-printable bytes to U+0100 onwards."""
    substitutes = map(chr, count(0x100))
    byte_chars = map(chr, range(256))
    return "".join(
        char if char.isprintable() and char != " " else next(substitutes)
        for char in byte_chars
    )


class _TokenCounter:
    def __init__(
        self,
        steps: _TokenizerStages,
        frequent_pre_tokens: Iterable[str],
        cache_entries: int,
    ) -> None:
        lookup_keys = sorted(set(frequent_pre_tokens))
        self._steps = steps
        self._table = PerfectHash(pa.array(lookup_keys, pa.large_string()))
        self._lengths = np.fromiter(map(steps.length, lookup_keys), np.int32)
        self._others = WorkerCache(steps.length, cache_entries)

    def count(self, texts: pa.Array) -> np.ndarray:
        tokenized, special_token_counts = self._steps.split(texts)
        positions = self._table.find(tokenized.distinct)
        in_table = positions >= 0
        lengths = np.empty(len(positions), np.int64)
        lengths[in_table] = self._lengths[positions[in_table]]
        lengths[~in_table] = self._others.get_all(tokenized.distinct.filter(~in_table))
        return (
            np.diff(lengths_to_offsets(lengths[tokenized.codes])[tokenized.offsets])
            + special_token_counts
        )
