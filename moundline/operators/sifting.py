"""Bloom filter pre-filtering, to avoid shuffling rows that a join or aggregation won't affect."""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    call_function,
    col,
    count,
    lit,
    pmod,
    xxhash64,
)

from moundline.operators.materialize import Materialized, checkpoint_df, materialize
from moundline.session import get_broadcast_threshold

_WORD, _MARKS = "_word", "_marks"
_WORD_BITS = 64
_BYTES_PER_WORD = 24


def split_by_bloom_filter(
    df: DataFrame, lookup: Materialized, keys: Sequence[str]
) -> tuple[DataFrame, DataFrame]:
    """Split `df` into rows whose key is definitely not in `lookup` and rows whose key may be.

    The Bloom filter is sized to fit the broadcast threshold, so more keys mean more false
    positives. With too many keys, every row is a possible match. Null is treated as a regular key.
    """
    num_words = min(
        lookup.row_count + 1,
        get_broadcast_threshold(df.sparkSession) // _BYTES_PER_WORD,
    )
    if lookup.row_count >= num_words * _WORD_BITS:
        return df.limit(0), df
    key_hash = xxhash64(*(col(key).cast(df.schema[key].dataType) for key in keys))
    word_index = pmod(key_hash, lit(num_words))
    one = lit(1).cast("long")
    bit_positions = (
        pmod(F.hash(key_hash, lit(seed)), lit(_WORD_BITS)) for seed in range(3)
    )
    first_bit, second_bit, third_bit = (
        call_function("shiftleft", one, position) for position in bit_positions
    )
    bitmask = first_bit.bitwiseOR(second_bit).bitwiseOR(third_bit)
    bloom_df = checkpoint_df(
        lookup.frame.groupBy(word_index.alias(_WORD)).agg(bit_or(bitmask).alias(_MARKS))
    )
    joined_df = df.join(broadcast(bloom_df), word_index == col(_WORD), "left")
    might_match = col(_MARKS).bitwiseAND(bitmask).eqNullSafe(bitmask)
    return joined_df.filter(~might_match).drop(_WORD, _MARKS), joined_df.filter(
        might_match
    ).drop(_WORD, _MARKS)


def resolve_duplicate_keys(
    df: DataFrame, key: str, resolve_fn: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Resolve duplicate keys with `resolve_fn`, which must leave rows with a unique key unchanged.

    Only the key column is shuffled in full. `df` is read three times and must not change.
    """
    duplicate_keys_df = (
        df.groupBy(key).agg(count("*").alias("_rows")).filter(col("_rows") > 1)
    )
    unique_df, candidates_df = split_by_bloom_filter(
        df, materialize(duplicate_keys_df.select(key)), [key]
    )
    return unique_df.unionByName(resolve_fn(candidates_df))


def drop_exact_duplicates(df: DataFrame, key: str) -> DataFrame:
    """Return the distinct rows. Optimized for wide rows where few share a `key`."""
    return resolve_duplicate_keys(
        df, key, lambda candidates_df: candidates_df.distinct()
    )
