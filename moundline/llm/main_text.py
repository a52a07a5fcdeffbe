"""Main text extraction from web pages, using a decision tree to classify text blocks.

Each page is parsed, classified and reassembled within one task, so no shuffle is needed.
"""

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, xxhash64

from moundline.llm.decision_tree import Tree, decide, fit_tree
from moundline.llm.html_blocks import FEATURES, extract_blocks
from moundline.llm.kernels import sanitize_text, with_kernel_columns

BLOCK_SEPARATOR = "\n\n"

_LABELLED_BLOCK_SCHEMA = pa.schema(
    {"features": pa.list_(pa.float64()), "main": pa.bool_()}
)


def label_blocks(pages: DataFrame) -> DataFrame:
    """Return each `html` block's `features` and a `main` label, true for blocks of `main_text`."""

    def label_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for page in batch.to_pylist():
                main_blocks = set(page["main_text"].split(BLOCK_SEPARATOR))
                blocks = extract_blocks(page["html"])
                rows += [
                    {"features": block.features, "main": block.text in main_blocks}
                    for block in blocks
                ]
            yield pa.RecordBatch.from_pylist(rows, _LABELLED_BLOCK_SCHEMA)

    labelled_df = pages.filter(col("main_text").isNotNull())
    sanitized_df = labelled_df.select(
        *(sanitize_text(name).alias(name) for name in ("html", "main_text"))
    )
    return sanitized_df.mapInArrow(
        label_batches, "features array<double>, main boolean"
    )


def train_block_tree(
    pages: DataFrame,
    max_blocks: int = 50_000,
    max_depth: int = 8,
    min_leaf: int = 10,
    leaf_cost: float = 6,
) -> Tree:
    """Train a decision tree on up to `max_blocks` blocks from pages with `html` and `main_text`.

    Pages with null main text are ignored. With no training blocks, the tree rejects every block.
    """
    blocks = label_blocks(pages).orderBy(xxhash64("features"), "main").limit(max_blocks)
    table = blocks.toArrow()
    features = (
        table["features"]
        .combine_chunks()
        .flatten()
        .to_numpy()
        .reshape(-1, len(FEATURES))
    )
    return fit_tree(features, table["main"].to_numpy(), max_depth, min_leaf, leaf_cost)


def extract_page_text(html: str, tree: Tree) -> str:
    """Return the blocks classified as main text, in page order and separated by blank lines."""
    main_blocks = (
        block.text for block in extract_blocks(html) if decide(tree, block.features)
    )
    return BLOCK_SEPARATOR.join(main_blocks)


def extract_main_text(
    pages: DataFrame, tree: Tree, html_col: str = "html"
) -> DataFrame:
    """Add a `text` column with each page's main text, replacing any existing `text` column.

    Null or empty HTML, or a page without an article, produces an empty string. Pages are never
    truncated, malformed markup is repaired much as in a browser, and duplicate rows are preserved.
    """

    def extract_batch(html_batch: pa.Array) -> list[list[str]]:
        return [[extract_page_text(html, tree) for html in html_batch.to_pylist()]]

    return with_kernel_columns(
        pages, sanitize_text(html_col), extract_batch, "text string"
    )
