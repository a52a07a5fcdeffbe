"""Integration tests for the operators on full tables, individually and as a pipeline."""

import os
from random import Random

import numpy as np
import pytest
from pyspark.sql.functions import (
    avg,
    col,
    crc32,
    length,
    lit,
    octet_length,
    regexp_count,
    sha2,
    size,
    split,
    when,
)
from tokenizers import Tokenizer

import corpus_pipeline
from moundline.llm import byte_bpe, queries
from moundline.llm.inputs import (
    BYTE_BPE_RANKS,
    WORD_BPE_TOKENIZER,
    read_text_table,
    resolve_tokenizer_path,
)
from moundline.llm.line_templates import DEFAULT_TREE_CONFIG
from moundline.operators.frames import create_literal_df
from moundline.sources.tables import get_table_path
from tests.llm import test_decontamination, test_line_templates
from tests.llm.corpus import (
    collect_by_doc_id,
    generate_words,
    generate_text,
    with_conflicting_columns,
)
from tests.support.compare import assert_matches_sql, assert_same_rows


@pytest.fixture(scope="module")
def docs(spark, tiny_dir):
    return read_text_table(spark, tiny_dir, "documents")


@pytest.mark.parametrize("query", [queries.near_duplicates, queries.benchmark_overlaps])
def test_query_matches_reference_sql(spark, tiny_dir, query):
    assert_matches_sql(query(spark, tiny_dir), query.__name__, tiny_dir)


def test_cleaned_texts_match_brute_force(spark, tiny_dir, docs):
    texts = [text for (text,) in collect_by_doc_id(docs, "text")]
    cleaned = [
        text
        for (text,) in collect_by_doc_id(
            queries.template_lines(spark, tiny_dir), "text"
        )
    ]
    assert (
        cleaned
        == test_line_templates.brute_force_clean_texts(texts, DEFAULT_TREE_CONFIG)
        != texts
    )


def test_token_counts_match_reference_tokenizer(spark, tiny_dir, docs):
    tokenizer = Tokenizer.from_file(resolve_tokenizer_path(WORD_BPE_TOKENIZER))
    expected = []
    for doc_id, text in docs.select("doc_id", "text").collect():
        count = len(tokenizer.encode(text, add_special_tokens=False))
        expected.append((doc_id, len(text.encode()), count, count > 2048))
    assert_same_rows(queries.token_counts(spark, tiny_dir), expected)


def test_flags_toxic_holdout_documents(spark, tmp_path):
    large_dir = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")
    labels = read_text_table(spark, large_dir, "labels")
    is_holdout = col("doc_id") % 4 == 0
    (tmp_path / "documents.parquet").symlink_to(get_table_path(large_dir, "documents"))
    labels.filter(~is_holdout).write.parquet(get_table_path(str(tmp_path), "labels"))
    predictions_df = queries.toxicity_severity(spark, str(tmp_path)).withColumnRenamed(
        "toxic", "flagged"
    )
    grouped_by_label = predictions_df.join(labels.filter(is_holdout), "doc_id").groupBy(
        "toxic"
    )
    flag_rates = dict(grouped_by_label.agg(avg(col("flagged").cast("int"))).collect())
    assert flag_rates[1] > 0.85
    assert flag_rates[0] < 0.01


def test_byte_bpe_round_trip_preserves_text(spark, tiny_dir, docs):
    decoded_df = queries.byte_bpe_round_trip(spark, tiny_dir).select(
        "doc_id", "decoded_sha256"
    )
    assert_same_rows(decoded_df, docs.select("doc_id", sha2("text", 256)))


def test_predicts_languages_despite_incorrect_holdout_labels(spark, tmp_path, docs):
    is_holdout = crc32(col("doc_id").cast("string")) % 4 == 2
    mislabelled_df = docs.withColumn(
        "lang", when(is_holdout, "wrong").otherwise(col("lang"))
    )
    mislabelled_df.write.parquet(get_table_path(str(tmp_path), "documents"))
    predictions_df = (
        queries.document_languages(spark, str(tmp_path))
        .filter("held_out")
        .join(docs, "doc_id")
    )
    assert (
        np.mean([row.lang_pred == row.lang for row in predictions_df.collect()]) > 0.95
    )


def test_archives_and_extracts_article_for_every_page(spark, tiny_dir):
    pages = read_text_table(spark, tiny_dir, "pages")
    payload_sizes_df = queries.warc_round_trip(spark, tiny_dir).select(
        "page_id", "payload_bytes"
    )
    assert_same_rows(payload_sizes_df, pages.select("page_id", octet_length("html")))
    block_count = size(split("text", "\n\n"))
    block_counts_df = queries.page_texts(spark, tiny_dir).select("page_id", block_count)
    assert_same_rows(
        block_counts_df, pages.select("page_id", regexp_count("html", lit("<p>|<h1>")))
    )


def run_pipeline(spark, data_dir, rows, benchmark_items):
    df = create_literal_df(spark, rows, "doc_id long, text string, lang string")
    df = df.withColumns({"source": lit(None).cast("string"), "n_chars": length("text")})
    with_conflicting_columns(df).coalesce(2).write.parquet(
        get_table_path(str(data_dir), "documents")
    )
    test_decontamination.make_benchmark(spark, benchmark_items).write.parquet(
        get_table_path(str(data_dir), "benchmark")
    )
    return corpus_pipeline.run(spark, str(data_dir))


def test_pipeline_applies_every_stage(spark, tmp_path):
    # The documents, their two languages and the benchmark item are synthetic.
    clean_rows = [(doc_id, generate_text(doc_id, 120), "one") for doc_id in range(8)]
    clean_rows += [
        (doc_id, " ".join(generate_words(Random(doc_id), 120, "да не ко мы")), "two")
        for doc_id in range(8, 16)
    ]
    clean_rows += [(None, generate_text(16, 20_000), None)]
    rows = [
        (doc_id, f"{text}\nPage {len(text)} of 9", lang)
        for doc_id, text, lang in clean_rows
    ]
    benchmark_text = generate_text(99, 20)
    rows += [(20, None, "one"), (21, "", "one"), (22, "12 + 30", "one"), rows[0]]
    rows += [
        (23, f"{clean_rows[1][1]} ba", "one"),
        (24, f"{generate_text(24, 90)} {benchmark_text}", "one"),
    ]

    result_df = run_pipeline(spark, tmp_path, rows, [(1, benchmark_text)])
    decoded_df = byte_bpe.decode(
        result_df, byte_bpe.read_vocabulary(resolve_tokenizer_path(BYTE_BPE_RANKS))
    )
    actual_df = decoded_df.select(
        "doc_id", col("decoded").cast("string"), "lang", "round_trip"
    )
    assert_same_rows(actual_df, [(*row, True) for row in clean_rows])


def test_pipeline_handles_empty_tables(spark, tmp_path):
    assert run_pipeline(spark, tmp_path, [], []).collect() == []
