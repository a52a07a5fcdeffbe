"""Document toxicity scoring by ordinal regression on word and word-stem features.

Spark extracts features from a bounded sample of graded documents and selects those associated with
the grade. The resulting small problem is fitted in NumPy, and scoring is a single pass without a
shuffle.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    collect_set,
    count_if,
    desc,
    explode,
    greatest,
    lit,
    log,
    max_by,
    sqrt,
    xxhash64,
)

from moundline.llm.hashing import hash_strings
from moundline.llm.kernels import lengths_to_offsets, sanitize_text, with_kernel_columns
from moundline.llm.ordinal import OrdinalModel, fit_ordinal
from moundline.llm.sampling import balanced_sample
from moundline.llm.words import deduplicate_per_text, split_terms
from moundline.operators.materialize import materialize
from moundline.session import get_shuffle_partitions

_STEM_LENGTHS = (4, 6)
# Select a feature only if the fraction of its documents above some grade threshold differs from
# the overall fraction by more than this many standard errors.
_MIN_EVIDENCE = 3.0
# A weight's prior standard deviation grows with the evidence above that minimum, which keeps the
# weights of spurious features near zero.
_PRIOR_STD_PER_EVIDENCE = 3.0
_MAX_PRIOR_STD = 10.0


@dataclass(frozen=True)
class SeverityModel:
    """An ordinal regression with its grades and selected feature hashes, both sorted ascending."""

    grades: np.ndarray
    features: np.ndarray
    regression: OrdinalModel


def train_severity_model(
    docs: DataFrame,
    grades: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    max_documents: int = 20_000,
    max_features: int = 2_000,
    top_grades: int = 1,
) -> SeverityModel:
    """Train on the documents that have an integer `grade` in `grades`; higher is more severe.

    At most `max_documents` ids are sampled, balanced across grades and reweighted to the original
    grade distribution. Null ids and grades are ignored. An id or text with several grades is
    deduplicated to its highest grade. With no training examples, the model always predicts grade 0.

    For binary labels, `top_grades` adds severity levels: examples with the highest grade are ranked
    by an initial fit and split into that many quantile bins, and the model is refitted on those.
    """
    valid_grades = grades.select(
        col(id_col).alias("id"), col("grade").cast("int")
    ).dropna()
    labels = valid_grades.groupBy("id").agg(F.max("grade").alias("label"))
    sample = broadcast(balanced_sample(labels, xxhash64("id"), max_documents))
    texts = docs.select(col(id_col).alias("id"), sanitize_text(text_col).alias("text"))
    labelled = texts.join(sample, "id").groupBy("text")
    labelled = labelled.agg(
        F.max("label").alias("grade"), max_by("weight", "label").alias("weight")
    )
    labelled = labelled.repartition(get_shuffle_partitions(docs.sparkSession), "text")
    examples = materialize(labelled, grades=collect_set("grade"))
    if len(examples.figures["grades"]) < 2:
        constant_grade = np.array(examples.figures["grades"] or [0])
        return SeverityModel(
            constant_grade,
            np.empty(0, np.uint64),
            OrdinalModel(np.empty(0), np.empty(0)),
        )

    features, evidence = _select_features(examples.frame, max_features)

    def kernel(texts: pa.Array) -> list[pa.Array]:
        indices, offsets = _find_feature_indices(texts, features)
        return [pa.ListArray.from_arrays(offsets, indices)]

    features_df = with_kernel_columns(
        examples.frame, col("text"), kernel, "numbers array<int>"
    )
    table = features_df.withColumn("text", xxhash64("text")).toArrow().sort_by("text")
    index_lists = table["numbers"].combine_chunks()
    sparse_features = (
        index_lists.flatten().to_numpy().astype(np.intp),
        index_lists.offsets.to_numpy(),
    )
    sample_weights = table["weight"].to_numpy()
    prior_stds = np.minimum(
        (evidence - _MIN_EVIDENCE) * _PRIOR_STD_PER_EVIDENCE, _MAX_PRIOR_STD
    )

    def fit_model(targets: np.ndarray) -> SeverityModel:
        distinct_grades, ranks = np.unique(targets, return_inverse=True)
        regression = fit_ordinal(
            *sparse_features, ranks, sample_weights / sample_weights.min(), prior_stds
        )
        return SeverityModel(distinct_grades, features, regression)

    train_grades = table["grade"].to_numpy()
    model = fit_model(train_grades)
    if top_grades == 1:
        return model
    scores = model.regression.scores(*sparse_features)
    is_top_grade = train_grades == train_grades.max()
    bin_edges = np.quantile(scores[is_top_grade], np.arange(1, top_grades) / top_grades)
    return fit_model(train_grades + is_top_grade * np.searchsorted(bin_edges, scores))


def score_severity(
    docs: DataFrame, model: SeverityModel, text_col: str = "text"
) -> DataFrame:
    """Add the model's prediction columns, replacing any existing columns with the same names.

    `severity` is the expected grade, `grade` is the most likely grade (the lower one in a tie), and
    `p_toxic` is the probability of a grade above 0. Texts are never truncated. A null or empty text
    scores the same as any text with none of the model's features. Duplicate rows are preserved.
    """

    def kernel(texts: pa.Array) -> tuple[np.ndarray, ...]:
        probabilities = model.regression.probabilities(
            *_find_feature_indices(texts, model.features)
        )
        p_toxic = np.minimum(probabilities[:, model.grades > 0].sum(axis=1), 1)
        return (
            probabilities @ model.grades,
            model.grades[probabilities.argmax(axis=1)],
            p_toxic,
        )

    output_schema = "severity double, grade int, p_toxic double"
    return with_kernel_columns(docs, sanitize_text(text_col), kernel, output_schema)


def _select_features(
    examples: DataFrame, max_features: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted hashes and evidence scores of the features most associated with the grade.

    Evidence is the square root of a likelihood-ratio statistic. Unlike a z-score, it does not
    overrate rare words that happen to appear in two or three toxic texts.
    """

    def kernel(texts: pa.Array) -> list[pa.Array]:
        hashes, codes, offsets = _extract_features(texts)
        distinct_hashes, ranks = np.unique(hashes, return_inverse=True)
        indices, offsets = deduplicate_per_text(ranks[codes].ravel(), offsets)
        return [
            pa.ListArray.from_arrays(offsets, distinct_hashes[indices].view(np.int64))
        ]

    features_df = with_kernel_columns(
        examples, col("text"), kernel, "features array<long>"
    )
    grade_counts = dict(examples.groupBy("grade").count().collect())

    def kl_divergence(threshold: int) -> Column:
        feature_rate = count_if(col("grade") > threshold) / F.count("*")
        n_above = sum(
            count for grade, count in grade_counts.items() if grade > threshold
        )
        base_rate = n_above / sum(grade_counts.values())
        return sum(
            coalesce(observed * log(observed / expected), lit(0.0))
            for observed, expected in (
                (feature_rate, base_rate),
                (1 - feature_rate, 1 - base_rate),
            )
        )

    max_divergence = greatest(lit(0.0), *map(kl_divergence, sorted(grade_counts)[:-1]))
    evidence = F.round(sqrt(2 * F.count("*") * max_divergence), 6)
    top_features = (
        features_df.select("grade", explode("features").alias("feature"))
        .groupBy("feature")
        .agg(evidence.alias("evidence"))
        .filter(col("evidence") > _MIN_EVIDENCE)
        .orderBy(desc("evidence"), "feature")
        .limit(max_features)
        .toArrow()
    )
    hashes = top_features["feature"].to_numpy().view(np.uint64)
    order = np.argsort(hashes)
    return hashes[order], top_features["evidence"].to_numpy()[order]


def _extract_features(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the hashes of each distinct word and its stems, the word codes in order, and offsets.

    The offsets delimit the texts in `hashes[codes].ravel()`.
    """
    words = split_terms(texts)
    stems = (
        pc.utf8_slice_codeunits(words.distinct, 0, length) for length in _STEM_LENGTHS
    )
    hashes = np.column_stack(
        [hash_strings(terms) for terms in (words.distinct, *stems)]
    )
    return hashes, words.codes, hashes.shape[1] * words.offsets


def _find_feature_indices(
    texts: pa.Array, features: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the indices of the `features` present in each text, and the per-text offsets."""
    hashes, codes, offsets = _extract_features(texts)
    indices = np.searchsorted(features, hashes)
    is_selected = (np.searchsorted(features, hashes, "right") > indices)[codes].ravel()
    return deduplicate_per_text(
        indices[codes].ravel()[is_selected], lengths_to_offsets(is_selected)[offsets]
    )
