"""Template-based boilerplate line removal, using only DataFrame functions.

Lines are parsed like log messages, with a fixed-depth parse tree (He et al., 2017):

1. Any token containing a digit is treated as a variable.
2. The tree assigns each line to a leaf by token count and then by leading tokens.
3. Two lines in a leaf are similar if most of their tokens match by position.
4. A line is dropped if it and similar lines occur in enough documents. Unlike incremental merging,
   this does not depend on line order or on unrelated lines in the leaf.
5. A line's template has wildcards for numeric tokens and where similar lines were found to differ.
6. A long line shared verbatim by fewer documents is kept in one of them, or in near duplicates.

The tree is never built in memory: each leaf is a grouping key, and only lines in frequent leaves
are tokenised.
"""

import operator
from dataclasses import dataclass, replace
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_contains,
    array_except,
    array_join,
    array_remove,
    array_size,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    greatest,
    lit,
    octet_length,
    posexplode,
    regexp_replace,
    row_number,
    sequence,
    size,
    sort_array,
    split,
    struct,
    substring_index,
    transform,
    trim,
    when,
    xxhash64,
)

from moundline.llm.alike_lines import find_recurring_forms
from moundline.llm.keys import TEXT_KEY, key_rows_by_text, text_key
from moundline.llm.shared_passages import find_redundant_passages
from moundline.operators.materialize import Materialized, checkpoint_df, materialize
from moundline.operators.skew import GROUP_ROWS_COLUMN, attach
from moundline.session import get_broadcast_threshold

WILDCARD = "<*>"


@dataclass(frozen=True)
class TemplateTreeConfig:
    """Settings for generalising lines into templates and detecting recurring ones.

    - `min_documents`: number of distinct texts a template must occur in to be recurring. Duplicate
      texts count once, so a heavily duplicated document is not mistaken for boilerplate.
    - `leading_tokens`: number of tree levels below the token count level.
    - `similarity`: fraction of a line's tokens that must be numeric or match a similar line. At
      least half must be matching words, so mostly numeric lines only match verbatim.
    - `passage_tokens`: longer lines count as repeated once two texts contain them verbatim.
    """

    min_documents: int = 5
    leading_tokens: int = 2
    similarity: float = 0.7
    passage_tokens: int = 50

    def __post_init__(self) -> None:
        if self.min_documents < 1:
            raise ValueError("min_documents must be positive")


DEFAULT_TREE_CONFIG = TemplateTreeConfig()


def report_template_lines(
    docs: DataFrame,
    config: TemplateTreeConfig = DEFAULT_TREE_CONFIG,
    text_col: str = "text",
) -> DataFrame:
    """Return every row with recurring lines removed from its text, plus details of the removals.

    Adds the line counts `n_lines` and `n_dropped`, and `templates` with the template of each
    dropped line, replacing existing columns with those names. Text is split on `\\n`, and retained
    lines are unchanged, including blank ones. Null text stays null and has zero lines; empty text
    has one. Texts and lines are never truncated. IDs are ignored and duplicate rows are preserved.
    """
    cleaned_df = _clean_documents(docs, config, text_col)
    report_cols = ["n_lines", "n_dropped", "templates"]
    input_cols = (
        col("row")[name].alias(name)
        for name in docs.columns
        if name.lower() not in report_cols
    )
    return cleaned_df.select(*input_cols, *report_cols)


def drop_template_lines(
    docs: DataFrame,
    config: TemplateTreeConfig = DEFAULT_TREE_CONFIG,
    text_col: str = "text",
) -> DataFrame:
    """Remove recurring lines, and drop rows that have no tokens left as a result."""
    is_emptied = (col("n_dropped") > 0) & ~col("row")[text_col].rlike(r"\S")
    return _clean_documents(docs, config, text_col).filter(~is_emptied).select("row.*")


def _clean_documents(
    docs: DataFrame, config: TemplateTreeConfig, text_col: str
) -> DataFrame:
    recurring_df = _find_recurring_lines(docs, config, text_col).drop("form")
    dropped_df = recurring_df.unionByName(
        _find_repeated_passages(docs, config, text_col)
    ).repartition(TEXT_KEY)
    dropped_df = dropped_df.groupBy(TEXT_KEY, "line_no").agg(
        F.max("varies").alias("varies")
    )
    dropped_df = dropped_df.groupBy(TEXT_KEY)
    dropped_df = dropped_df.agg(
        sort_array(collect_list(struct("line_no", "varies"))).alias("cuts")
    )
    rows = attach(
        key_rows_by_text(docs, text_col),
        _materialize_for_shuffle_join(dropped_df),
        [TEXT_KEY],
    )
    rows = rows.withColumn("cuts", coalesce("cuts", array()))
    rows = rows.withColumn("lines", _evaluate_once(split(col("row")[text_col], "\n")))
    lines = col("lines")
    retained_line_nos = array_except(
        sequence(lit(0), array_size(lines) - 1), col("cuts.line_no")
    )
    cleaned_text = array_join(
        transform(retained_line_nos, lambda line_no: lines[line_no]), "\n"
    )
    templates = transform(
        "cuts",
        lambda removal: _render_template(
            lines[removal.line_no], removal.varies, config
        ),
    )
    return rows.select(
        col("row").withField(f"`{text_col}`", cleaned_text).alias("row"),
        coalesce(array_size(lines), lit(0)).cast("long").alias("n_lines"),
        size("cuts").cast("long").alias("n_dropped"),
        templates.alias("templates"),
    )


def _find_recurring_lines(
    docs: DataFrame, config: TemplateTreeConfig, text_col: str
) -> DataFrame:
    """Return the text key, line number and variable words of each line to drop."""
    lines = _explode_lines(docs, text_col).withColumn(
        "leaf", _leaf_key(col("line"), config)
    )
    frequent_leaves = lines.groupBy("leaf").agg(count("*").alias(GROUP_ROWS_COLUMN))
    frequent_leaves = frequent_leaves.filter(
        col(GROUP_ROWS_COLUMN) >= config.min_documents
    )
    lines = attach(
        lines, _materialize_for_shuffle_join(frequent_leaves), ["leaf"], "left_semi"
    )
    lines = lines.withColumn("line", _generalise_line(col("line"))).withColumn(
        "form", xxhash64("line")
    )
    lines = checkpoint_df(lines)
    recurring_forms = materialize(
        find_recurring_forms(_aggregate_forms(lines, config), config.min_documents)
    )
    return attach(
        lines.select(TEXT_KEY, "line_no", "form"), recurring_forms, ["form"], "inner"
    )


def _find_repeated_passages(
    docs: DataFrame, config: TemplateTreeConfig, text_col: str
) -> DataFrame:
    """Find redundant copies of long lines that occur in too few texts to count as boilerplate."""
    text, line = col(text_col), col("line")
    passages = _explode_lines(docs, text_col).filter(
        _token_count(line) > config.passage_tokens
    )
    passages = passages.select(TEXT_KEY, "line_no", xxhash64(line).alias("passage"))
    texts = docs.select(text_key(text), text.alias("text"))
    return find_redundant_passages(
        passages, texts, config.min_documents - 1
    ).withColumn("varies", array())


def _explode_lines(docs: DataFrame, text_col: str) -> DataFrame:
    """Return the text key, line number and whitespace-normalised text of each non-blank line."""
    text = col(text_col)
    return (
        docs.select(text_key(text), text.alias("text"))
        .select(TEXT_KEY, posexplode(split("text", "\n")).alias("line_no", "line"))
        .filter(col("line").rlike(r"\S"))
        .withColumn("line", _normalise_whitespace(col("line")))
    )


def _aggregate_forms(lines: DataFrame, config: TemplateTreeConfig) -> DataFrame:
    """Return one row per form: its `words`, the matches `needed` and up to `min_documents` texts."""
    form_texts = lines.select("form", xxhash64(TEXT_KEY).alias("text")).distinct()
    rank = row_number().over(Window.partitionBy("form").orderBy("text"))
    form_texts = form_texts.withColumn("rank", rank).filter(
        col("rank") <= config.min_documents
    )
    # Add the line content only after ranking so that it is shuffled once.
    form_texts = form_texts.unionByName(
        lines.select("form", "leaf", "line"), allowMissingColumns=True
    )
    line_aggs = (F.max(name).alias(name) for name in ("leaf", "line"))
    forms = form_texts.groupBy("form").agg(
        *line_aggs, collect_list("text").alias("texts")
    )
    forms = (
        checkpoint_df(forms)
        .withColumn("tokens", _evaluate_once(split(_mask_numbers(col("line")), " ")))
        .withColumn("words", _evaluate_once(_hash_tokens(col("tokens"), col("leaf"))))
    )
    token_count = size("tokens")
    numeric_count = token_count - size("words")
    min_matches = greatest(
        ceil(config.similarity * token_count) - numeric_count, ceil(token_count / 2)
    )
    return forms.select(
        "form", "leaf", "words", min_matches.cast("int").alias("needed"), "texts"
    )


def _token_count(line: Column) -> Column:
    return octet_length(line) - octet_length(F.replace(line, lit(" "))) + 1


def _leaf_key(line: Column, config: TemplateTreeConfig) -> Column:
    prefix = substring_index(line, " ", config.leading_tokens)
    return xxhash64(_token_count(line), _mask_numbers(prefix))


def _generalise_line(line: Column) -> Column:
    """Replace numeric tokens with wildcards, unless they make up most of the line."""
    word_count = size(array_remove(split(_mask_numbers(line), " "), WILDCARD))
    should_mask = line.rlike(r"\d") & (2 * word_count >= _token_count(line))
    return when(should_mask, _mask_numbers(line)).otherwise(line)


def _hash_tokens(tokens: Column, leaf: Column) -> Column:
    """Hash each non-numeric token together with its leaf and position."""

    def hash_word(token: Column, position: Column) -> Column:
        return when(token != WILDCARD, _hash_token(token, position, leaf))

    return array_compact(transform(tokens, hash_word))


def _hash_token(token: Column, position: Column, leaf: Column) -> Column:
    return xxhash64(leaf, position, token)


def _evaluate_once(expr: Column) -> Column:
    """Make Spark evaluate an expression once per row instead of inlining it into array lambdas."""
    return explode(array(expr))


def _normalise_whitespace(line: Column) -> Column:
    """Trim and collapse whitespace. Substring checks let most lines skip the much slower regex."""
    has_irregular_whitespace = reduce(
        operator.or_, map(line.contains, ("  ", "\t", "\r", "\v", "\f"))
    )
    return trim(
        when(has_irregular_whitespace, regexp_replace(line, r"\s+", " ")).otherwise(
            line
        )
    )


def _mask_numbers(line: Column) -> Column:
    masked = regexp_replace(line, r"(?<![^ ])[^ \d]*+\d[^ ]*+", WILDCARD)
    return when(line.rlike(r"\d"), masked).otherwise(line)


def _render_template(
    line: Column, variable_hashes: Column, config: TemplateTreeConfig
) -> Column:
    """Render a line's template as text. The one-element array makes Spark split it only once."""

    def render_tokens(parsed: Column) -> Column:
        def render_token(token: Column, position: Column) -> Column:
            is_variable = array_contains(
                variable_hashes, _hash_token(token, position, parsed.leaf)
            )
            return when(is_variable, WILDCARD).otherwise(token)

        return array_join(transform(parsed.tokens, render_token), " ")

    line = _normalise_whitespace(line)
    parsed = struct(
        split(_generalise_line(line), " ").alias("tokens"),
        _leaf_key(line, config).alias("leaf"),
    )
    return transform(array(parsed), render_tokens)[0]


def _materialize_for_shuffle_join(df: DataFrame) -> Materialized:
    """Materialize a join input that grows with the corpus, forcing a shuffle join at any size."""
    materialized = materialize(df)
    min_shuffle_bytes = get_broadcast_threshold(df.sparkSession) + 1
    return replace(
        materialized, size_bytes=max(materialized.size_bytes, min_shuffle_bytes)
    )
