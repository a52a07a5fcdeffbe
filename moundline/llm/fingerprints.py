"""I-Match document fingerprints with randomised lexicons (Chowdhury 2002; Kolcz et al., 2004).

The lexicon contains the terms within an inverse document frequency (IDF) band, which excludes both
common words and the typos and identifiers that distinguish near-duplicates. A signature is the hash
of a text's sorted distinct lexicon terms. Changing one term changes the hash, so additional
signatures use random subsets of the lexicon that may omit that term. The subsets get progressively
smaller, so the fraction of matching signatures decreases gradually as two texts diverge.
"""

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_compact,
    array_join,
    coalesce,
    col,
    log,
    lower,
    size,
    transform,
    when,
    zip_with,
)

from moundline.llm.bloom import BloomFilter, build_bloom_filter
from moundline.llm.hashing import hash_strings, mix64, generate_salts
from moundline.llm.kernels import (
    from_byte_buffer,
    lengths_to_offsets,
    offsets_to_parent_indices,
    share,
    iter_slices,
    sanitize_text,
    with_kernel_columns,
)
from moundline.llm.words import deduplicate_per_text, split_terms
from moundline.operators.materialize import materialize

# Natural-log IDF bounds, for document frequencies from 1 in 5 down to 1 in 50,000.
IDF_BAND = (math.log(5), math.log(50_000))


def compute_document_frequencies(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """Return each hashed `term` in the corpus with the number of `documents` containing it."""

    def count_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for terms in map(split_terms, iter_slices(batch[0])):
                codes, _ = deduplicate_per_text(terms.codes, terms.offsets)
                hashes = hash_strings(terms.distinct).view(np.int64)
                yield pa.record_batch({"term": hashes, "documents": np.bincount(codes)})

    counts = docs.select(sanitize_text(text_col)).mapInArrow(
        count_terms, "term long, documents long"
    )
    return counts.groupBy("term").agg(F.sum("documents").alias("documents"))


def build_lexicon(
    docs: DataFrame,
    text_col: str = "text",
    idf_band: tuple[float, float] = IDF_BAND,
    min_documents: int = 3,
) -> BloomFilter:
    """Build a Bloom filter of terms whose IDF, ln(rows / rows with the term), is in `idf_band`.

    `min_documents` excludes typos, which would fall within the band in a small corpus. The upper
    IDF bound limits the size of the lexicon, and therefore the filter, regardless of corpus size.
    """
    idf = log(docs.count() / col("documents"))
    terms = compute_document_frequencies(docs, text_col).filter(
        col("documents") >= min_documents
    )
    return build_bloom_filter(
        materialize(terms.filter(idf.between(*idf_band)).select("term")), "term"
    )


def with_signatures(
    docs: DataFrame,
    lexicon: BloomFilter,
    text_col: str = "text",
    output_col: str = "signatures",
    num_subsets: int = 16,
    sampling_decay: float = 0.75,
    min_terms: int = 5,
) -> DataFrame:
    """Add or replace `output_col` with an array of `num_subsets` signatures per row.

    Signature i samples a fraction `sampling_decay ** i` of the lexicon and is null if the text has
    no term in that subset. The first signature is never null. Texts with fewer than `min_terms`
    lexicon terms use all their terms, to avoid collisions between unrelated short texts. Null,
    empty and wordless texts all get the same signatures. Texts are never truncated, and identical
    texts always get identical signatures.
    """
    broadcast_lexicon = share(docs.sparkSession, lexicon)

    def kernel(texts: pa.Array) -> list[pa.Array]:
        hashes, offsets = _extract_sorted_term_hashes(
            texts, broadcast_lexicon.value, min_terms
        )
        signatures, null_masks = [], []
        for i, salt in enumerate(generate_salts(num_subsets)):
            in_subset = (mix64(hashes ^ salt) >> 32) < int(sampling_decay**i * 2**32)
            bounds = lengths_to_offsets(in_subset)[offsets]
            signatures.append(
                hash_strings(
                    from_byte_buffer(hashes[in_subset], bounds * hashes.itemsize)
                )
            )
            null_masks.append((np.diff(bounds) == 0) & (i > 0))
        values = np.column_stack(signatures).ravel().view(np.int64)
        values = pa.array(values, mask=np.column_stack(null_masks).ravel())
        return [
            pa.ListArray.from_arrays(np.arange(len(texts) + 1) * num_subsets, values)
        ]

    return with_kernel_columns(
        docs, sanitize_text(text_col), kernel, f"`{output_col}` array<long>"
    )


def signature_similarity(left: Column, right: Column) -> Column:
    """Return the fraction of matching signatures, ignoring positions where both are null."""
    matches = zip_with(
        left, right, lambda a, b: when(coalesce(a, b).isNotNull(), a.eqNullSafe(b))
    )
    return size(F.filter(matches, lambda is_match: is_match)) / size(
        array_compact(matches)
    )


def format_signatures(signatures: Column) -> Column:
    """Format signatures as a colon-separated hex string, leaving nulls blank."""
    return lower(array_join(transform(signatures, F.hex), ":", ""))


def _extract_sorted_term_hashes(
    texts: pa.Array, lexicon: BloomFilter, min_terms: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted hashes of each text's distinct lexicon terms, and the per-text offsets.

    Texts with fewer than `min_terms` lexicon terms fall back to all their distinct terms.
    """
    terms = split_terms(texts)
    hashes, ranks = np.unique(hash_strings(terms.distinct), return_inverse=True)
    codes, offsets = deduplicate_per_text(ranks[terms.codes], terms.offsets)
    term_mask = lexicon.might_contain(hashes)[codes]
    term_mask |= (np.diff(lengths_to_offsets(term_mask)[offsets]) < min_terms)[
        offsets_to_parent_indices(offsets)
    ]
    return hashes[codes[term_mask]], lengths_to_offsets(term_mask)[offsets]
