"""Queries that run each corpus operator on its full table and return one row per input row."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array_join,
    col,
    crc32,
    length,
    octet_length,
    sha2,
    size,
    sort_array,
    substring_index,
    when,
)

from moundline.llm import byte_bpe, warc
from moundline.llm.decontamination import find_overlaps
from moundline.llm.inputs import (
    BYTE_BPE_RANKS,
    WORD_BPE_TOKENIZER,
    repartition_if_small,
    read_text_table,
    resolve_tokenizer_path,
)
from moundline.llm.kernels import sanitize_text
from moundline.llm.language import identify_language, train_language_model
from moundline.llm.line_templates import report_template_lines
from moundline.llm.main_text import extract_main_text, train_block_tree
from moundline.llm.minhash import BandingConfig
from moundline.llm.near_duplicates import find_near_duplicate_groups
from moundline.llm.page_layouts import generate_labelled_pages
from moundline.llm.token_counts import count_tokens, find_frequent_pre_tokens
from moundline.llm.toxicity import score_severity, train_severity_model
from moundline.session import new_workspace_path

CONTEXT_TOKENS = 2048


def near_duplicates(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's near-duplicate group, at 80% similarity of two-word shingles."""
    return find_near_duplicate_groups(
        _read_documents(spark, sf_dir), BandingConfig(shingle_words=2)
    )


def benchmark_overlaps(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Report how many words in each document overlap benchmark items, and which items they match."""
    overlaps = find_overlaps(
        _read_documents(spark, sf_dir), read_text_table(spark, sf_dir, "benchmark")
    )
    item_ids_csv = array_join(sort_array(col("item_ids").cast("array<string>")), ",")
    return overlaps.select(
        "doc_id",
        "n_words",
        "n_hit",
        size("item_ids").cast("long").alias("n_items"),
        sha2(item_ids_csv, 256).alias("items_sha256"),
        (col("n_hit") > 0).alias("contaminated"),
    )


def template_lines(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Remove boilerplate lines from each document and list their templates, newline-separated."""
    cleaned = report_template_lines(
        _read_documents(spark, sf_dir).select("doc_id", "text")
    )
    return cleaned.withColumn("templates", array_join("templates", "\n"))


def toxicity_severity(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Score each document's expected severity and flag it as toxic if `p_toxic` exceeds 0.5.

    The labels are binary, so the toxic class is split in two: 0 is clean, 1 mild and 2 severe.
    """
    grades = read_text_table(spark, sf_dir, "labels").select(
        "doc_id", col("toxic").alias("grade")
    )
    docs = read_text_table(spark, sf_dir, "documents")
    scored = score_severity(
        repartition_if_small(docs), train_severity_model(docs, grades, top_grades=2)
    )
    is_toxic = col("p_toxic") > 0.5
    return scored.select(
        "doc_id", "severity", "grade", "p_toxic", is_toxic.alias("toxic")
    )


def token_counts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's byte and token counts, and whether it exceeds the context window."""
    docs = _read_documents(spark, sf_dir)
    tokenizer_path = resolve_tokenizer_path(WORD_BPE_TOKENIZER)
    return count_tokens(
        docs, tokenizer_path, find_frequent_pre_tokens(docs, tokenizer_path)
    ).select(
        "doc_id",
        octet_length(sanitize_text("text")).cast("long").alias("n_bytes"),
        "n_tokens",
        (col("n_tokens") > CONTEXT_TOKENS).alias("over_limit"),
    )


def byte_bpe_round_trip(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Encode and decode each document, returning digests of its token ids and decoded text."""
    vocabulary = byte_bpe.read_vocabulary(resolve_tokenizer_path(BYTE_BPE_RANKS))
    encoded = byte_bpe.encode(_read_documents(spark, sf_dir), vocabulary, packed=True)
    return byte_bpe.decode(encoded, vocabulary).select(
        "doc_id",
        "n_tokens",
        sha2("token_ids", 256).alias("ids_sha256"),
        sha2("decoded", 256).alias("decoded_sha256"),
    )


def document_languages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Predict each document's language, holding out a quarter of the documents from training.

    A row with a null id belongs to no fold: its `held_out` is null and it is excluded from training.
    """
    is_held_out = crc32(col("doc_id").cast("string")) % 4 == 2
    docs = read_text_table(spark, sf_dir, "documents").withColumn(
        "held_out", is_held_out
    )
    model = train_language_model(docs.filter(~col("held_out")))
    predictions = identify_language(repartition_if_small(docs), model)
    return predictions.select("doc_id", "held_out", "lang_pred", "score")


def warc_round_trip(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write pages to WARC, normalise the archives and read each record's metadata back by index."""
    workspace = new_workspace_path(spark, "warc")
    streams_dir = f"{workspace}/streams"
    archives_dir = f"{workspace}/archives"
    warc.write_pages(read_text_table(spark, sf_dir, "pages"), streams_dir)
    warc.normalise_archives(spark, streams_dir, archives_dir)
    fields = col("fields")
    declared_size = col("http_fields")["content-length"].cast("long")
    payload_size = when(col("record_type") == "revisit", declared_size).otherwise(
        length("payload")
    )
    return warc.read_archives(
        warc.read_index(spark, archives_dir), archives_dir
    ).select(
        fields[warc.PAGE_FIELD.lower()].cast("long").alias("page_id"),
        payload_size.alias("payload_bytes"),
        substring_index(fields["warc-payload-digest"], ":", -1).alias("payload_digest"),
        "record_type",
        fields[warc.ORIGINAL_FIELD.lower()].cast("long").alias("refers_to"),
    )


def page_texts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Extract the main text of each page."""
    tree = train_block_tree(generate_labelled_pages(spark))
    pages = extract_main_text(
        repartition_if_small(read_text_table(spark, sf_dir, "pages")), tree
    )
    return pages.select(
        "page_id", "url", "text", length("text").cast("long").alias("n_chars")
    )


def _read_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    return repartition_if_small(read_text_table(spark, sf_dir, "documents"))
