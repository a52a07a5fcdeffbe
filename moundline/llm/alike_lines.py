"""Find near-duplicate lines that recur across texts, using only DataFrame functions.

A form represents all lines that differ only in their numbers. Two forms in the same leaf are
similar if their word overlap meets both forms' thresholds. Small leaves use an all-pairs
comparison. Large leaves compare only forms that share one of their rarest words, which produces
no false negatives (prefix filtering; Chaudhuri et al., 2006).
"""

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_except,
    array_intersect,
    array_max,
    array_min,
    array_union,
    col,
    collect_list,
    collect_set,
    count,
    explode,
    flatten,
    greatest,
    lit,
    row_number,
    size,
    sort_array,
    struct,
)

from moundline.operators.materialize import Materialized, checkpoint_df, materialize
from moundline.operators.skew import GROUP_ROWS_COLUMN, attach

# These two settings affect only the cost of the search, not which forms are found.
_SMALL_LEAF_FORMS = 128
_HUBS = 8


def find_recurring_forms(forms_df: DataFrame, min_texts: int) -> DataFrame:
    """Return each `form` that, together with similar forms, occurs in at least `min_texts` texts.

    Input rows include the `leaf` (blocking key), distinct `words` (not shared across leaves),
    `needed` (minimum word overlap) and `texts` (which may be capped at `min_texts` entries). The
    output column `varies` lists words missing from at least one similar form the search compared.
    """
    leaf_sizes_df = forms_df.groupBy("leaf").agg(count("*").alias(GROUP_ROWS_COLUMN))
    large_leaves = materialize(
        leaf_sizes_df.filter(col(GROUP_ROWS_COLUMN) > _SMALL_LEAF_FORMS)
    )
    small_leaf_forms_df = attach(forms_df, large_leaves, ["leaf"], "left_anti")
    pairs_df = small_leaf_forms_df.join(
        _alias_as_other(small_leaf_forms_df, "leaf").hint("merge"), "leaf"
    )
    frequent_df = forms_df.filter(size("texts") >= min_texts).select(
        "form", array().alias("varies")
    )
    result_dfs = [frequent_df, _filter_recurring_forms(pairs_df, min_texts)]
    if large_leaves.row_count:
        large_leaf_forms_df = checkpoint_df(
            attach(forms_df, large_leaves, ["leaf"], "left_semi")
        )
        result_dfs += _search_large_leaves(large_leaf_forms_df, min_texts)
    varying_words = array_distinct(flatten(collect_list("varies")))
    return (
        reduce(DataFrame.unionByName, result_dfs)
        .groupBy("form")
        .agg(varying_words.alias("varies"))
    )


def _search_large_leaves(forms_df: DataFrame, min_texts: int) -> list[DataFrame]:
    """Resolve common templates against a few hub forms per word, then fully search the rest."""
    prefix_index = _build_prefix_index(forms_df)
    if not prefix_index.row_count:
        return []
    left_forms = materialize(forms_df)
    right_forms = materialize(_alias_as_other(forms_df))

    def probe_index(probe_df: DataFrame, index: DataFrame) -> DataFrame:
        index = materialize(index.select("word", col("form").alias("other_form")))
        pairs_df = (
            attach(probe_df, index, ["word"], "inner")
            .select("form", "other_form")
            .distinct()
        )
        pairs_df = attach(checkpoint_df(pairs_df), right_forms, ["other_form"], "inner")
        return _filter_recurring_forms(
            attach(pairs_df, left_forms, ["form"], "inner"), min_texts
        )

    rank = row_number().over(Window.partitionBy("word").orderBy("form"))
    hubs_df = prefix_index.frame.withColumn("rank", rank).filter(col("rank") <= _HUBS)
    resolved_df = checkpoint_df(probe_index(prefix_index.frame, hubs_df))
    unresolved = prefix_index.frame.filter(col("n_texts") < min_texts).join(
        resolved_df, "form", "left_anti"
    )
    unresolved = materialize(unresolved)
    return (
        [resolved_df, probe_index(unresolved.frame, prefix_index.frame)]
        if unresolved.row_count
        else [resolved_df]
    )


def _build_prefix_index(forms_df: DataFrame) -> Materialized:
    """Index each form by all of its words except the `needed - 1` most frequent.

    Similar forms share at least one indexed word. Words that occur in only one form or one text
    cannot match any additional text and are excluded.
    """
    words_df = forms_df.select(
        "form", "needed", "texts", explode("words").alias("word")
    )
    in_multiple_texts = F.min(array_min("texts")) != F.max(array_max("texts"))
    word_counts = words_df.groupBy("word").agg(
        count("*").alias("uses"), in_multiple_texts.alias("spread")
    )
    word_counts = word_counts.filter(col("spread") & (col("uses") > 1))
    word_counts = materialize(
        word_counts.select("word", "uses", col("uses").alias(GROUP_ROWS_COLUMN))
    )
    words_df = words_df.select("form", "needed", size("texts").alias("n_texts"), "word")
    ranked = attach(words_df, word_counts, ["word"], "inner").groupBy(
        "form", "needed", "n_texts"
    )
    ranked = ranked.agg(
        sort_array(collect_list(struct("uses", "word"))).alias("ranked")
    )
    prefix_length = greatest(size("ranked") - col("needed") + 1, lit(0))
    prefix_word = explode(F.slice("ranked.word", 1, prefix_length))
    return materialize(ranked.select("form", "n_texts", prefix_word.alias("word")))


def _alias_as_other(forms_df: DataFrame, *kept: str) -> DataFrame:
    aliased_cols = (
        col(name).alias(f"other_{name}")
        for name in ("form", "words", "needed", "texts")
    )
    return forms_df.select(*kept, *aliased_cols)


def _filter_recurring_forms(pairs_df: DataFrame, min_texts: int) -> DataFrame:
    """Return forms that, together with their matches in `pairs_df`, reach `min_texts` texts."""
    overlap = size(array_intersect("words", "other_words"))
    similar_df = pairs_df.filter(overlap >= greatest("needed", "other_needed"))
    texts = flatten(collect_set(array_union("texts", "other_texts")))
    varying_words = flatten(collect_set(array_except("words", "other_words")))
    form_stats_df = similar_df.groupBy("form").agg(
        size(array_distinct(texts)).alias("n_texts"),
        array_distinct(varying_words).alias("varies"),
    )
    return form_stats_df.filter(col("n_texts") >= min_texts).drop("n_texts")
