"""Deduplication of passages shared by a few texts, using only DataFrame functions."""

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_intersect,
    col,
    collect_list,
    collect_set,
    count,
    count_distinct,
    dense_rank,
    desc_nulls_last,
    explode,
    greatest,
    isnull,
    lit,
    regexp_extract_all,
    sequence,
    size,
    transform,
    translate,
    xxhash64,
)

from moundline.llm.keys import TEXT_KEY
from moundline.llm.near_duplicates import DEFAULT_BANDING
from moundline.operators.materialize import checkpoint_df, materialize
from moundline.operators.sifting import split_by_bloom_filter
from moundline.operators.skew import GROUP_ROWS_COLUMN, attach


def find_redundant_passages(
    passages: DataFrame, texts: DataFrame, max_texts: int
) -> DataFrame:
    """Return the text key and `line_no` of redundant copies of each `passage` in 2 to `max_texts` texts.

    Near duplicates that share a passage all keep it, so they can still be detected as near
    duplicates, and copies in other texts are redundant. If there are no near duplicates, the text
    with the smallest key keeps the passage.
    """
    passages = checkpoint_df(passages)
    row_count = count("*").alias(GROUP_ROWS_COLUMN)
    text_count = count_distinct(TEXT_KEY).alias("holders")
    shared_passages = passages.groupBy("passage").agg(row_count, text_count)
    shared_passages = materialize(
        shared_passages.filter(col("holders").between(2, max_texts))
    )
    if not shared_passages.row_count:
        return passages.select(TEXT_KEY, "line_no").limit(0)
    occurrences = attach(passages, shared_passages, ["passage"], "left_semi")
    occurrences = checkpoint_df(
        occurrences.groupBy("passage", TEXT_KEY, "line_no").agg(row_count)
    )
    candidate_keys = materialize(
        occurrences.select(TEXT_KEY, GROUP_ROWS_COLUMN).distinct()
    )
    _, texts = split_by_bloom_filter(texts, candidate_keys, [TEXT_KEY])
    texts = attach(texts, candidate_keys, [TEXT_KEY], "left_semi").distinct()

    pairs = occurrences.groupBy("passage").agg(collect_set(TEXT_KEY).alias("keys"))
    pairs = pairs.withColumn(TEXT_KEY, explode("keys")).withColumn(
        "other", explode("keys")
    )
    pairs = pairs.filter(col(TEXT_KEY) < col("other")).groupBy(TEXT_KEY, "other")
    near_dups = _filter_near_duplicate_pairs(
        checkpoint_df(pairs.agg(collect_list("passage").alias("shared"))), texts
    )
    exempt = near_dups.select(
        explode(array(TEXT_KEY, "other")).alias(TEXT_KEY), "shared"
    )
    exempt = exempt.select(explode("shared").alias("passage"), TEXT_KEY).distinct()

    occurrences = occurrences.join(
        exempt.withColumn("spared", lit(True)), ["passage", TEXT_KEY], "left"
    )
    priority_window = Window.partitionBy("passage").orderBy(
        desc_nulls_last("spared"), TEXT_KEY
    )
    occurrences = occurrences.withColumn("rank", dense_rank().over(priority_window))
    return occurrences.filter(isnull("spared") & (col("rank") > 1)).select(
        TEXT_KEY, "line_no"
    )


def _filter_near_duplicate_pairs(pairs: DataFrame, texts: DataFrame) -> DataFrame:
    """Keep the (text key, `other`) pairs that meet the default Jaccard similarity threshold."""
    shingle_sets = checkpoint_df(
        texts.select(TEXT_KEY, _shingles(col("text")).alias("shingles"))
    )
    other_sets = shingle_sets.toDF("other", "other_shingles")
    pairs = pairs.join(shingle_sets.hint("merge"), TEXT_KEY).join(
        other_sets.hint("merge"), "other"
    )
    intersection_size = size(array_intersect("shingles", "other_shingles")).cast("long")
    total_size = size("shingles").cast("long") + size("other_shingles")
    threshold_percent = DEFAULT_BANDING.threshold_percent
    return pairs.filter(
        (100 + threshold_percent) * intersection_size >= threshold_percent * total_size
    )


def _shingles(text: Column) -> Column:
    """Return a text's distinct shingle hashes. The one-element array ensures it is split only once."""
    shingle_size = DEFAULT_BANDING.shingle_words

    def hash_shingles(words: Column) -> Column:
        starts = sequence(lit(1), greatest(size(words) - shingle_size + 1, lit(1)))
        return transform(
            starts, lambda start: xxhash64(F.slice(words, start, shingle_size))
        )

    lowercased = translate(text, ascii_uppercase, ascii_lowercase)
    words = regexp_extract_all(lowercased, lit(r"\S+"), 0)
    return array_distinct(transform(array(words), hash_shingles)[0])
