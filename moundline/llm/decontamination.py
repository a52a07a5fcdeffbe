"""Detect benchmark contamination in training documents by winnowing (Schleimer et al., 2003).

Documents and benchmark items are fingerprinted with the minimum k-gram hash in each window of
words. The minimum depends only on the window, so a shared window always yields a shared
fingerprint. After joining on fingerprints, each candidate match is verified and extended against
the surrounding words. No window is missed, and hash collisions cannot cause false positives.

Documents are never shuffled. A bounded-size Bloom filter of the benchmark fingerprints discards
nearly all document fingerprints map-side. Only the remainder enter the join, each with a few
words of context.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_join,
    coalesce,
    col,
    collect_set,
    flatten,
    get,
    inline,
    instr,
    lit,
    monotonically_increasing_id,
    repeat,
    reverse,
    sequence,
    sort_array,
    struct,
    when,
    zip_with,
)

from moundline.llm.bloom import build_bloom_filter
from moundline.llm.hashing import hash_strings, mix64
from moundline.llm.kernels import (
    TokenizedBatch,
    offsets_to_parent_indices,
    share,
    sanitize_text,
    with_kernel_columns,
)
from moundline.llm.words import NOT_PUNCTUATION, hash_ngrams, split_words
from moundline.operators.materialize import checkpoint_df, materialize
from moundline.operators.skew import attach, with_join_hint

_WINNOWED_SCHEMA = """n_words long,
    marks array<struct<fingerprint: long, window: int, first: long, context: array<string>>>"""


@dataclass(frozen=True)
class WinnowingConfig:
    """Winnowing settings. An overlap is any `window_words` consecutive words of a benchmark item.

    A shorter item forms a single window, and an item without words has none. Words are runs of
    ASCII letters, digits and non-ASCII characters, with A-Z lowercased. `gram_words` only affects
    performance: shorter k-grams yield fewer fingerprints, and longer ones fewer false candidates.
    """

    window_words: int = 10
    gram_words: int = 7

    def __post_init__(self) -> None:
        if not 1 <= self.gram_words <= self.window_words:
            raise ValueError("a k-gram must have a word, and must fit into a window")

    def of_items(self, texts: pa.Array) -> tuple[np.ndarray, pa.Array]:
        """Return each item's word count and fingerprints, capping the window at the item length."""
        words = split_words(texts, NOT_PUNCTUATION)
        item_window_sizes = np.minimum(np.diff(words.offsets), self.window_words)
        window_sizes = np.unique(item_window_sizes[item_window_sizes > 0]).tolist()
        return self._marks(
            words,
            window_sizes,
            lambda size, text_indices, _: item_window_sizes[text_indices] == size,
        )

    def of_documents(
        self,
        window_sizes: Sequence[int],
        predicate: Callable[[np.ndarray], np.ndarray],
        texts: pa.Array,
    ) -> tuple[np.ndarray, pa.Array]:
        """Return each text's word count and fingerprints passing `predicate` at each window size."""
        words = split_words(texts, NOT_PUNCTUATION)
        return self._marks(
            words, window_sizes, lambda _, __, fingerprints: predicate(fingerprints)
        )

    def _marks(
        self,
        words: TokenizedBatch,
        window_sizes: Sequence[int],
        predicate: Callable[..., np.ndarray],
    ) -> tuple[np.ndarray, pa.Array]:
        hashes = hash_strings(words.distinct)[words.codes]
        text_indices = offsets_to_parent_indices(words.offsets)
        words_remaining = words.offsets[1:][text_indices] - np.arange(len(text_indices))
        records, record_text_indices = [], []
        for window_size in window_sizes or [self.window_words]:
            gram_size = min(self.gram_words, window_size)
            gram_hashes = hash_ngrams(hashes, gram_size)
            positions = winnow(
                gram_hashes, window_size - gram_size + 1, words_remaining >= window_size
            )
            fingerprints = mix64(gram_hashes[positions] + window_size)
            keep_mask = predicate(window_size, text_indices[positions], fingerprints)
            positions = positions[keep_mask]
            context_starts = positions - (window_size - gram_size)
            fields = {
                "fingerprint": fingerprints[keep_mask].view(np.int64),
                "window": np.full(len(positions), window_size, np.int32),
                "first": context_starts - words.offsets[text_indices[positions]],
                "context": _extract_contexts(
                    words,
                    text_indices[positions],
                    context_starts,
                    2 * window_size - gram_size,
                ),
            }
            records.append(pa.record_batch(fields).to_struct_array())
            record_text_indices.append(text_indices[positions])
        record_text_indices = np.concatenate(record_text_indices)
        sort_order = np.argsort(record_text_indices, kind="stable")
        offsets = np.searchsorted(
            record_text_indices[sort_order], np.arange(len(words.offsets))
        )
        records_by_text = pa.ListArray.from_arrays(
            offsets, pa.concat_arrays(records).take(sort_order)
        )
        return np.diff(words.offsets), records_by_text


DEFAULT_WINNOWING = WinnowingConfig()


def winnow(hashes: np.ndarray, width: int, is_valid_start: np.ndarray) -> np.ndarray:
    """Return the indices of the minimum hash in each window of size `width`, rightmost on ties."""
    num_windows = max(len(hashes) - width + 1, 0)
    min_hashes = hashes[:num_windows]
    min_offsets = np.zeros(num_windows, np.int32)
    for offset in range(1, width):
        shifted_hashes = hashes[offset : offset + num_windows]
        min_offsets = np.maximum(
            min_offsets, (shifted_hashes <= min_hashes) * np.int32(offset)
        )
        min_hashes = np.minimum(min_hashes, shifted_hashes)
    is_selected = np.zeros(len(hashes), bool)
    is_selected[
        (np.arange(num_windows) + min_offsets)[is_valid_start[:num_windows]]
    ] = True
    return np.flatnonzero(is_selected)


def find_overlaps(
    docs_df: DataFrame,
    benchmark_df: DataFrame,
    config: WinnowingConfig = DEFAULT_WINNOWING,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Return each document's ID, `n_words` and overlaps with a benchmark of `item_id` and `text`.

    `n_hit` counts the words covered by any matching window, `spans` lists them as half-open word
    index ranges [`start`, `end`), and `item_ids` holds the sorted, distinct IDs of matched items.
    Null or empty text has no words, and text is never truncated. Items with a null ID count towards
    matches but are omitted from `item_ids`. Each row is evaluated independently, regardless of its
    ID, and other columns are ignored.
    """
    search = _OverlapSearch(benchmark_df, config)
    winnowed_df = search.winnowed(
        docs_df.select(col(id_col).alias("id"), col(text_col).alias("text"))
    )
    winnowed_df = _materialize_with_row_ids(winnowed_df)
    joined_df = winnowed_df.drop("marks").join(
        with_join_hint(materialize(search.overlaps(winnowed_df))), "row_no", "left"
    )
    matched_positions = coalesce("hit", array())
    return joined_df.select(
        col("id").alias(id_col),
        "n_words",
        F.size(matched_positions).cast("long").alias("n_hit"),
        _collapse_to_spans(matched_positions).alias("spans"),
        coalesce("item_ids", array()).alias("item_ids"),
    )


def drop_contaminated(
    docs_df: DataFrame,
    benchmark_df: DataFrame,
    config: WinnowingConfig = DEFAULT_WINNOWING,
    text_col: str = "text",
) -> DataFrame:
    """Drop rows in which `find_overlaps` finds a match and return the rest unchanged.

    Rows without candidate fingerprints bypass the join. Only candidate rows are checkpointed and
    joined, at the cost of scanning the documents twice.
    """
    search = _OverlapSearch(benchmark_df, config)
    winnowed_df = search.winnowed(
        docs_df.select(struct("*").alias("row"), col(text_col).alias("text"))
    )
    candidates_df = _materialize_with_row_ids(winnowed_df.filter(F.size("marks") > 0))
    contaminated = materialize(search.overlaps(candidates_df).select("row_no"))
    unmatched_df = candidates_df.select("row_no", "row").join(
        with_join_hint(contaminated), "row_no", "left_anti"
    )
    return (
        winnowed_df.filter(F.size("marks") == 0)
        .select("row.*")
        .union(unmatched_df.select("row.*"))
    )


class _OverlapSearch:
    def __init__(self, benchmark_df: DataFrame, config: WinnowingConfig) -> None:
        items_df = benchmark_df.select("item_id", "text")
        winnowed_df = with_kernel_columns(
            items_df, sanitize_text("text"), config.of_items, _WINNOWED_SCHEMA
        )
        fingerprints_df = (
            winnowed_df.select("item_id", inline("marks")).drop("first").distinct()
        )
        fingerprints_df = fingerprints_df.withColumnRenamed("context", "item_context")
        self._items = materialize(fingerprints_df, lengths=collect_set("window"))
        self._winnowing = config

    def winnowed(self, df: DataFrame) -> DataFrame:
        """Replace `text` with `n_words` and `marks`, the fingerprints that pass the Bloom filter."""
        bloom_filter = share(
            df.sparkSession, build_bloom_filter(self._items, "fingerprint")
        )
        compute_fingerprints = partial(
            self._winnowing.of_documents, sorted(self._items.figures["lengths"])
        )
        return with_kernel_columns(
            df,
            sanitize_text("text"),
            lambda texts: compute_fingerprints(bloom_filter.value.might_contain, texts),
            _WINNOWED_SCHEMA,
        ).drop("text")

    def overlaps(self, winnowed_df: DataFrame) -> DataFrame:
        """Return the matched word positions (`hit`) and `item_ids` for each overlapping `row_no`.

        A context is shorter than two windows, so at most one matching run can span a full window.
        """
        fingerprints_df = winnowed_df.select("row_no", inline("marks"))
        candidates_df = attach(
            fingerprints_df, self._items, ["fingerprint", "window"], "inner"
        )
        word_matches = zip_with(
            "context",
            "item_context",
            lambda doc_word, item_word: when(doc_word == item_word, "="),
        )
        candidates_df = candidates_df.withColumn(
            "agreement", array_join(word_matches, "", "-")
        )
        match_mask = col("agreement")
        window_pattern = repeat(lit("="), col("window"))
        first_offset = instr(match_mask, window_pattern) - 1
        last_offset = F.length(match_mask) - instr(reverse(match_mask), window_pattern)
        matched_positions = sequence(
            col("first") + first_offset, col("first") + last_offset
        )
        return (
            candidates_df.filter(match_mask.contains(window_pattern))
            .groupBy("row_no")
            .agg(
                sort_array(
                    array_distinct(flatten(collect_set(matched_positions)))
                ).alias("hit"),
                sort_array(collect_set("item_id")).alias("item_ids"),
            )
        )


def _extract_contexts(
    words: TokenizedBatch, text_indices: np.ndarray, starts: np.ndarray, length: int
) -> pa.Array:
    """Extract `length` words from each start position, padding with nulls outside the text."""
    positions = starts[:, None] + np.arange(length)
    out_of_bounds = (positions < words.offsets[text_indices, None]) | (
        positions >= words.offsets[text_indices + 1, None]
    )
    codes = pa.array(
        words.codes[np.where(out_of_bounds, 0, positions)].ravel(),
        mask=out_of_bounds.ravel(),
    )
    return pa.ListArray.from_arrays(
        np.arange(len(starts) + 1) * length, words.distinct.take(codes)
    )


def _materialize_with_row_ids(df: DataFrame) -> DataFrame:
    """Add a unique `row_no` and checkpoint the result so the IDs stay stable across retries."""
    return checkpoint_df(df.select(monotonically_increasing_id().alias("row_no"), "*"))


def _collapse_to_spans(positions: Column) -> Column:
    """Collapse sorted positions into half-open [`start`, `end`) spans of consecutive values."""
    starts = F.filter(
        positions, lambda pos, i: ~get(positions, i - 1).eqNullSafe(pos - 1)
    )
    inclusive_ends = F.filter(
        positions, lambda pos, i: ~get(positions, i + 1).eqNullSafe(pos + 1)
    )
    return zip_with(
        starts,
        inclusive_ends,
        lambda start, last: struct(start.alias("start"), (last + 1).alias("end")),
    )
