import math
from collections import Counter

import pyarrow as pa
import pytest
from pyspark.sql.functions import col, lit

from moundline.llm.fingerprints import (
    format_signatures,
    build_lexicon,
    signature_similarity,
    with_signatures,
)
from moundline.llm.hashing import hash_strings
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_by_doc_id,
    make_documents,
    generate_text,
    with_conflicting_columns,
)

TEXTS = [f"the {generate_text(seed, 300)}" for seed in range(200)]
DOCUMENT_FREQUENCIES = Counter(word for text in TEXTS for word in set(text.split()))
LEXICON = {word for word, count in DOCUMENT_FREQUENCIES.items() if 3 <= count <= 40}


@pytest.fixture(scope="module")
def lexicon(spark):
    return build_lexicon(with_conflicting_columns(make_documents(spark, TEXTS)))


def compute_signatures(spark, lexicon, texts):
    signatures_df = with_signatures(
        with_conflicting_columns(make_documents(spark, texts)), lexicon
    )
    return [
        signatures for (signatures,) in collect_by_doc_id(signatures_df, "signatures")
    ]


def members(lexicon):
    matches = lexicon.might_contain(hash_strings(pa.array(list(DOCUMENT_FREQUENCIES))))
    return {
        word
        for word, is_member in zip(DOCUMENT_FREQUENCIES, matches, strict=True)
        if is_member
    }


def test_lexicon_contains_terms_within_idf_band(spark, lexicon):
    assert members(lexicon) == LEXICON
    narrow_lexicon = build_lexicon(
        make_documents(spark, TEXTS), idf_band=(math.log(19), math.log(30))
    )
    assert members(narrow_lexicon) == {
        word for word, count in DOCUMENT_FREQUENCIES.items() if 7 <= count <= 10
    }


def test_signatures_depend_only_on_set_of_lexicon_terms(spark, lexicon):
    text = TEXTS[0]
    terms = sorted(LEXICON.intersection(text.split()))
    equivalent_texts = [
        text,
        ", ".join(terms).upper(),
        f"{text} the typpo",
        f"{text} " * 500,
    ]
    results = compute_signatures(
        spark, lexicon, [*equivalent_texts, " ".join(terms[1:]), *TEXTS[1:]]
    )
    assert results[:4] == [results[0]] * 4
    assert len({signatures[0] for signatures in results}) == len(TEXTS) + 1


def test_similarity_decreases_as_more_words_are_replaced(spark, lexicon):
    original_words = TEXTS[0].split()
    replacement_words = TEXTS[1].split()
    texts = [
        " ".join(replacement_words[:count] + original_words[count:])
        for count in (0, 8, 60, 301)
    ]
    signatures_df = with_signatures(make_documents(spark, texts), lexicon)
    baseline = lit(collect_by_doc_id(signatures_df, "signatures")[0][0]).cast(
        "array<long>"
    )
    similarity_df = signatures_df.withColumn(
        "likeness", signature_similarity(col("signatures"), baseline)
    )
    (identical_score,), (small_edit_score,), (large_edit_score,), (unrelated_score,) = (
        collect_by_doc_id(similarity_df, "likeness")
    )
    assert (
        1
        == identical_score
        > small_edit_score
        > large_edit_score
        >= unrelated_score
        == 0
    )


def test_edge_case_texts_have_distinct_signatures_unless_null_or_blank(spark, lexicon):
    signatures_df = with_signatures(make_documents(spark, EDGE_CASE_TEXTS * 2), lexicon)
    formatted = collect_by_doc_id(
        signatures_df.withColumn("shown", format_signatures(col("signatures"))), "shown"
    )
    assert formatted[: len(EDGE_CASE_TEXTS)] == formatted[len(EDGE_CASE_TEXTS) :]
    assert formatted[0] == formatted[1] == formatted[2]
    assert len(set(formatted)) == len(EDGE_CASE_TEXTS) - 2


def test_empty_input_yields_empty_lexicon(spark):
    empty_lexicon = build_lexicon(make_documents(spark, []))
    assert not members(empty_lexicon)
    assert compute_signatures(spark, empty_lexicon, []) == []
