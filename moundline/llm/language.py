"""Language identification with a byte-level bidirectional GRU.

Each text is split into segments, the network classifies every byte, and the per-byte probabilities
are averaged over the document. Fixed-length segments allow thousands of sequences to be batched
regardless of text length. Prediction is a single pass with no shuffle.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    col,
    explode,
    greatest,
    length,
    lit,
    struct,
    substring,
    xxhash64,
)

from moundline.llm import gru
from moundline.llm.kernels import (
    to_byte_buffer,
    lengths_to_offsets,
    offsets_to_parent_indices,
    sanitize_text,
    with_kernel_columns,
)
from moundline.llm.sampling import balanced_sample

UNDETERMINED = "und"

_LETTER = r"\p{L}"
_MIN_STEPS = 200
_STEPS_PER_LANGUAGE = 50
_SEGMENT_BYTES = 64
# Sized so that a batch's hidden states fit in the CPU cache.
_SEGMENTS_PER_BATCH = 512


@dataclass(frozen=True)
class LanguageModel:
    """Language labels and their classifier network, which is None if there are no languages."""

    languages: tuple[str, ...]
    network: gru.Network | None

    def probabilities(self, texts: pa.Array) -> np.ndarray:
        """Return per-language probabilities for each text; an empty text gets all zeros."""
        data, offsets = to_byte_buffer(texts)
        symbols, text_indices = _split_into_segments(data, offsets)
        totals = np.zeros((len(texts), len(self.languages)))
        for start in range(0, len(text_indices), _SEGMENTS_PER_BATCH):
            batch = slice(start, start + _SEGMENTS_PER_BATCH)
            byte_probs = gru.predict_positions(self.network, symbols[:, batch])
            np.add.at(totals, text_indices[batch], byte_probs.sum(axis=0).T)
        return totals / np.maximum(totals.sum(axis=1, keepdims=True), 1)


def train_language_model(
    docs: DataFrame,
    text_col: str = "text",
    lang_col: str = "lang",
    max_documents: int = 4_000,
    segments_per_document: int = 16,
    units: int = 16,
    steps: int | None = None,
) -> LanguageModel:
    """Train a language classifier on the labelled rows whose text contains a letter.

    Training uses a class-balanced sample of at most `max_documents` rows, each contributing
    `segments_per_document` evenly spaced segments. Duplicate rows count once. Training is
    deterministic, and empty input produces a model with no languages. By default, `steps` scales
    with the number of languages.
    """
    examples = docs.select(
        col(lang_col).alias("label"), sanitize_text(text_col).alias("text")
    )
    valid_examples = examples.filter(
        col("label").isNotNull() & col("text").rlike(_LETTER)
    )
    text_bytes = col("text").cast("binary")
    max_offset = greatest(length(text_bytes) - _SEGMENT_BYTES, lit(0))
    segments = (
        substring(text_bytes, (max_offset * fraction).cast("int") + 1, _SEGMENT_BYTES)
        for fraction in np.linspace(0, 1, segments_per_document).tolist()
    )
    segmented = valid_examples.select(
        "label", xxhash64("text").alias("draw"), array(*segments).alias("cuts")
    )
    sample = balanced_sample(segmented, col("draw"), max_documents)
    table = sample.select("label", explode("cuts").alias("segment")).toArrow()
    if not len(table):
        return LanguageModel((), None)
    languages, labels = np.unique(table["label"].to_numpy(), return_inverse=True)
    symbols, _ = _split_into_segments(
        *to_byte_buffer(table["segment"].combine_chunks())
    )
    steps = steps or max(_MIN_STEPS, _STEPS_PER_LANGUAGE * len(languages))
    return LanguageModel(tuple(languages), gru.train(symbols, labels, units, steps))


def identify_language(
    docs: DataFrame, model: LanguageModel, text_col: str = "text"
) -> DataFrame:
    """Add or replace the predicted language `lang_pred` and its probability `score`.

    Prediction uses only the text column, without truncation. Null text, text with no letters, or a
    model with no languages yields `und` with score 0. Ties resolve to the language that sorts
    first, and duplicate rows are preserved.
    """
    labels = np.array([*model.languages, UNDETERMINED], object)

    def kernel(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        label_indices = np.full(len(texts), -1)
        scores = np.zeros(len(texts))
        if model.languages:
            has_letter = pc.match_substring_regex(texts, _LETTER).to_numpy(
                zero_copy_only=False
            )
            probs = model.probabilities(texts.filter(has_letter))
            label_indices[has_letter], scores[has_letter] = probs.argmax(
                axis=1
            ), probs.max(axis=1)
        return labels[label_indices], scores

    return with_kernel_columns(
        docs, sanitize_text(text_col), kernel, "lang_pred string, score double"
    )


def filter_by_language_score(
    docs: DataFrame,
    model: LanguageModel,
    min_score: float = 0.5,
    text_col: str = "text",
) -> DataFrame:
    """Keep rows that score at least `min_score` for a known language, leaving columns unchanged.

    Null texts and texts with no letters are dropped. A model with no languages keeps all other rows.
    """
    if not model.languages:
        return docs.filter(sanitize_text(text_col).rlike(_LETTER))
    nested_docs = docs.select(struct("*").alias("row"), col(text_col).alias("text"))
    is_accepted = (col("lang_pred") != UNDETERMINED) & (col("score") >= min_score)
    return identify_language(nested_docs, model).filter(is_accepted).select("row.*")


def _split_into_segments(
    data: np.ndarray, offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return padded byte segments indexed by [position, segment], and each segment's text index."""
    segment_offsets = lengths_to_offsets(-(-np.diff(offsets) // _SEGMENT_BYTES))
    text_indices = offsets_to_parent_indices(segment_offsets)
    start_bytes = (
        np.arange(len(text_indices)) - segment_offsets[text_indices]
    ) * _SEGMENT_BYTES
    valid_mask = (
        np.arange(_SEGMENT_BYTES)
        < (np.diff(offsets)[text_indices] - start_bytes)[:, None]
    )
    symbols = np.full(valid_mask.shape, gru.PADDING, np.int16)
    symbols[valid_mask] = data
    return np.ascontiguousarray(symbols.T), text_indices
