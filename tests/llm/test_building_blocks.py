from random import Random

import numpy as np
import pyarrow as pa
import pytest
import regex
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col, lit, xxhash64

from moundline.llm import pre_tokens
from moundline.llm.bloom import build_bloom_filter
from moundline.llm.components import connected_components
from moundline.llm.hashing import PerfectHash, generate_salts
from moundline.llm.kernels import iter_slices, sanitize_text, with_kernel_columns
from moundline.llm.sampling import balanced_sample
from moundline.llm.words import NOT_PUNCTUATION, NOT_SPACE, split_words
from moundline.operators.frames import create_literal_df
from moundline.operators.materialize import materialize
from tests.llm.corpus import make_documents
from tests.support.compare import collect_sorted_rows
from tests.support.spark import get_physical_plan

TRICKY_TEXT_LISTS = st.lists(
    st.text("'strevmldA é²1 \n\N{NO-BREAK SPACE}!🙂_", max_size=14), max_size=5
)


def as_lists(tokenized):
    tokens = tokenized.distinct.take(tokenized.codes).to_pylist()
    return [
        tokens[start:end]
        for start, end in zip(tokenized.offsets, tokenized.offsets[1:], strict=False)
    ]


def classify(character):
    char_classes = {
        r"\p{L}": pre_tokens.LETTER,
        r"\p{N}": pre_tokens.NUMBER,
        r"\s": pre_tokens.SPACE,
    }
    return next(
        (
            char_class
            for pattern, char_class in char_classes.items()
            if regex.match(pattern, character)
        ),
        pre_tokens.OTHER,
    )


@settings(max_examples=400, deadline=None, database=None)
@given(TRICKY_TEXT_LISTS)
def test_pre_token_splitter_matches_regex_patterns(texts):
    splitter = pre_tokens.PreTokenSplitter(classify)
    array = pa.array(["skipped", *texts])[1:]
    spaced_regex = regex.compile(pre_tokens.SPACED_PATTERN)
    word_regex = regex.compile(pre_tokens.WORD_PATTERN)
    assert as_lists(splitter.spaced(array)) == [
        spaced_regex.findall(text) for text in texts
    ]
    assert as_lists(splitter.words(array)) == [
        word_regex.findall(text) for text in texts
    ]


@settings(deadline=None, database=None)
@given(TRICKY_TEXT_LISTS)
def test_split_words_respects_document_boundaries(texts):
    array = pa.array(texts, pa.string())
    lowercased = [t.encode().lower().decode() for t in texts]
    for word_bytes, pattern in [
        (NOT_SPACE, r"[^\x20\x09-\x0D]+"),
        (NOT_PUNCTUATION, r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"),
    ]:
        expected = [regex.findall(pattern, text) for text in lowercased]
        assert as_lists(split_words(array, word_bytes)) == expected


@pytest.mark.parametrize("count", [0, 1, 2, 3, 7, 30_000])
def test_perfect_hash_finds_only_indexed_keys(count):
    keys = pa.array([f"key {i}" for i in range(count + 500)])
    assert PerfectHash(keys[:count]).find(keys).tolist() == [*range(count), *[-1] * 500]


def test_perfect_hash_rejects_duplicate_keys():
    with pytest.raises(ValueError, match="distinct"):
        PerfectHash(pa.array(["twice", "twice"]))


def test_iter_slices_limits_size_without_splitting_values():
    values = ["x" * 300_000] * 9 + ["y" * 3_000_000, "z"]
    chunks = list(iter_slices(pa.array(values)))
    assert [value for chunk in chunks for value in chunk.to_pylist()] == values
    assert max(map(len, chunks)) == 4


def test_kernel_runs_once_under_filter_and_receives_valid_utf8(spark):
    # The bytes are deliberately invalid UTF-8.
    docs_df = make_documents(spark, ["ok"]).withColumn(
        "text", lit(b"a\xff").cast("string")
    )
    result_df = with_kernel_columns(
        docs_df, sanitize_text("text"), lambda texts: [texts], "text string"
    )
    filtered_df = result_df.filter(col("text") != "")
    assert get_physical_plan(filtered_df).count("ArrowEvalPython") == 1
    assert collect_sorted_rows(filtered_df) == [(0, "a\N{REPLACEMENT CHARACTER}")]


def test_bloom_filter_has_no_false_negatives_and_few_false_positives(spark):
    hashes = generate_salts(104_000)
    members_df = spark.createDataFrame(pa.table({"key": hashes[:4000].view(np.int64)}))
    matches = build_bloom_filter(materialize(members_df), "key").might_contain(hashes)
    assert matches[:4000].all()
    assert matches[4000:].sum() <= 20


def test_balanced_sample_is_bounded_keeps_rare_labels_and_ignores_partitioning(spark):
    labelled_df = spark.range(5000).withColumn("label", (col("id") < 10).cast("int"))
    sample = collect_sorted_rows(balanced_sample(labelled_df, xxhash64("id"), 100))
    assert 40 < len(sample) <= 100
    assert [weight for _, label, weight in sample if label] == [1.0] * 10
    assert sample == collect_sorted_rows(
        balanced_sample(labelled_df.repartition(3), xxhash64("id"), 100)
    )


def test_connected_components_merges_long_chains_across_tasks(spark):
    nodes = Random(1).sample(range(1000), 120)
    chains = nodes[:80], nodes[80:]
    edges = [edge for chain in chains for edge in zip(chain, chain[1:], strict=False)]
    edges += [*edges[:5], (2000, 2000)]
    Random(2).shuffle(edges)
    edges_df = create_literal_df(spark, edges, "one long, other long")
    expected = {
        node: min(chain) for chain in chains for node in chain if node != min(chain)
    }
    assert sorted(connected_components(edges_df, 40).collect()) == sorted(
        expected.items()
    )
