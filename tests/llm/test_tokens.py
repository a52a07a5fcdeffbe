from random import Random

import numpy as np
import pytest
import tiktoken
from pyspark.errors import PythonException
from tokenizers import Tokenizer

from moundline.llm import byte_bpe
from moundline.llm.inputs import (
    BYTE_BPE_RANKS,
    WORD_BPE_TOKENIZER,
    resolve_tokenizer_path,
)
from moundline.llm.token_counts import count_tokens, find_frequent_pre_tokens
from moundline.operators.frames import create_literal_df
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_by_doc_id,
    make_documents,
    generate_text,
    with_conflicting_columns,
)
from tests.support.spark import get_physical_plan


def generate_bmp_texts():
    """Generate texts that interleave all Basic Multilingual Plane characters with letters."""
    code_points = [
        code_point for code_point in range(0x10000) if not 0xD800 <= code_point < 0xE000
    ]
    return [
        "'s a".join(map(chr, code_points[i : i + 16]))
        for i in range(0, len(code_points), 16)
    ]


TEXTS = [
    *EDGE_CASE_TEXTS,
    *EDGE_CASE_TEXTS,
    generate_text(0, 30_000),
    *generate_bmp_texts(),
]


@pytest.fixture(scope="module")
def vocabulary():
    return byte_bpe.read_vocabulary(resolve_tokenizer_path(BYTE_BPE_RANKS))


def make_tiktoken_encoding(vocabulary):
    pattern = vocabulary.pattern
    ranks = vocabulary.ranks
    return tiktoken.Encoding(
        "own", pat_str=pattern, mergeable_ranks=ranks, special_tokens={}
    )


@pytest.mark.parametrize("name", [BYTE_BPE_RANKS, "byte_bpe_multi_50k.tiktoken"])
def test_token_ids_match_tiktoken_and_round_trip(spark, name):
    vocabulary = byte_bpe.read_vocabulary(resolve_tokenizer_path(name))
    encoded_df = byte_bpe.encode(
        with_conflicting_columns(make_documents(spark, TEXTS)),
        vocabulary,
        cache_entries=50,
    )
    rows = collect_by_doc_id(
        byte_bpe.decode(encoded_df, vocabulary), "token_ids", "n_tokens", "decoded"
    )
    encoding = make_tiktoken_encoding(vocabulary)
    for text, row in zip(TEXTS, rows, strict=True):
        ids = encoding.encode_ordinary(text or "")
        assert row == (ids, len(ids), (text or "").encode())


def test_encode_supports_packed_ids_and_custom_split_pattern(spark, vocabulary):
    custom_vocabulary = byte_bpe.Vocabulary(
        vocabulary.ranks, r"\p{N}{1,3}|\s*[^\s\p{N}]+|\s+"
    )
    encoded_df = byte_bpe.encode(
        make_documents(spark, EDGE_CASE_TEXTS), custom_vocabulary, packed=True
    )
    encoding = make_tiktoken_encoding(custom_vocabulary)
    texts = [text or "" for text in EDGE_CASE_TEXTS]
    expected = [
        (np.array(encoding.encode_ordinary(t), "<u4").tobytes(), t.encode())
        for t in texts
    ]
    assert (
        collect_by_doc_id(
            byte_bpe.decode(encoded_df, custom_vocabulary), "token_ids", "decoded"
        )
        == expected
    )


def test_merge_breaks_rank_ties_leftmost_first_and_handles_long_words(vocabulary):
    encoding = make_tiktoken_encoding(vocabulary)
    rng = Random(0)
    for word in ["aaaaaaa", "ababababa", "".join(rng.choices("abe", k=60_000))]:
        merged = byte_bpe.merge_bytes(word.encode(), vocabulary.ranks)
        assert merged == encoding.encode_ordinary(word)


def test_decode_returns_empty_bytes_for_null_and_raises_on_unknown_ids(
    spark, vocabulary
):
    def decode_ids(ids):
        df = create_literal_df(spark, [(0, ids)], "doc_id long, token_ids array<int>")
        return collect_by_doc_id(byte_bpe.decode(df, vocabulary), "decoded")

    assert decode_ids(None) == [(b"",)]
    with pytest.raises(PythonException):
        decode_ids([len(vocabulary.ranks)])


@pytest.mark.parametrize("name", [WORD_BPE_TOKENIZER, "byte_bpe_50k.json"])
def test_counts_match_reference_tokenizer_with_and_without_lookup_table(spark, name):
    path = resolve_tokenizer_path(name)
    docs = with_conflicting_columns(make_documents(spark, TEXTS))
    tokenizer = Tokenizer.from_file(path)
    expected = [
        (len(tokenizer.encode(text or "", add_special_tokens=False)),) for text in TEXTS
    ]
    for frequent_pre_tokens in [
        (),
        find_frequent_pre_tokens(docs, path, table_size=500),
    ]:
        counts_df = count_tokens(docs, path, frequent_pre_tokens, cache_entries=50)
        assert "Exchange" not in get_physical_plan(counts_df)
        assert collect_by_doc_id(counts_df, "n_tokens") == expected


def test_finds_most_frequent_pre_tokens(spark):
    docs = make_documents(
        spark, ["Rare often OFTEN always always", "always! often seldom always"]
    )
    path = resolve_tokenizer_path(WORD_BPE_TOKENIZER)
    assert find_frequent_pre_tokens(docs, path, table_size=2) == ["always", "often"]


@pytest.mark.parametrize("texts", [[], [None]])
def test_empty_or_null_input_has_no_tokens(spark, vocabulary, texts):
    docs = make_documents(spark, texts)
    path = resolve_tokenizer_path(WORD_BPE_TOKENIZER)
    assert find_frequent_pre_tokens(docs, path) == []
    assert collect_by_doc_id(count_tokens(docs, path), "n_tokens") == [(0,)] * len(
        texts
    )
    decoded_df = byte_bpe.decode(byte_bpe.encode(docs, vocabulary), vocabulary)
    assert collect_by_doc_id(decoded_df, "token_ids", "decoded") == [([], b"")] * len(
        texts
    )
