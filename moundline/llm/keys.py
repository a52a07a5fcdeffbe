"""Content-based keys for joining results back to documents without relying on document ids."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    lit,
    sha2,
    struct,
    substring,
    unhex,
    xxhash64,
)

TEXT_KEY = "text_key"


def text_key(text: Column) -> Column:
    """Return a 128-bit content hash with negligible collision risk, treating null as empty."""
    return unhex(substring(sha2(coalesce(text, lit("")), 256), 1, 32)).alias(TEXT_KEY)


def key_rows_by_text(docs: DataFrame, text_col: str) -> DataFrame:
    """Add the text key and nest the original columns in a `row` struct to avoid name collisions.

    The leading `row_hash` distinguishes rows with the same text, so a join can spread them across
    partitions.
    """
    hash_cols = (
        docs[f"`{name}`"]
        for name, dtype in docs.drop(text_col).dtypes
        if "map<" not in dtype
    )
    row_hash = xxhash64(lit(0), *hash_cols).alias("row_hash")
    return docs.select(row_hash, text_key(col(text_col)), struct("*").alias("row"))
