"""Strict JSON parsing with Spark's VARIANT type.

`from_json` accepts single quotes and trailing text, cannot distinguish a malformed document from
one with missing keys, and nulls a whole array if one element is invalid. A variant preserves each
value's type, so fields can be validated independently. The few documents that Spark would reject or
alter are reparsed in Python; all others stay in the JVM.
"""

from collections.abc import Callable, Collection
from functools import partial
from typing import Any

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    arrow_udf,
    coalesce,
    col,
    concat,
    explode,
    inline,
    lit,
    schema_of_variant,
    struct,
    try_parse_json,
    try_validate_utf8,
    try_variant_get,
    when,
    xxhash64,
)
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType, IntegralType, StringType

from moundline.functions.json_text import within_limits

# Flags rows whose JSON had to be reparsed by the `json_text` fallback parser.
REPARSED_COL = "_reread"

# A variant holds integers as BIGINT and, beyond that range, as decimals of 19 digits or more.
_INTEGER_TYPES = ("BIGINT", *(f"DECIMAL({precision},0)" for precision in range(19, 39)))


def with_json_object(
    df: DataFrame, output_col: str, source: Column, text_keys: Collection[str] = ()
) -> DataFrame:
    """Parse text or UTF-8 bytes into the variant `output_col`; null unless a single JSON object.

    Duplicate keys use the last value. A number, array or object under one of `text_keys` becomes a
    string of its JSON text, with all digits preserved. Also adds `REPARSED_COL`.
    """
    text = try_validate_utf8(source.cast("string"))
    # Spark stops parsing after the first value. To detect trailing content, wrap the text in an
    # array with its checksum: if the checksum is the second element, nothing followed the value.
    checksum = xxhash64(source)
    wrapped_json = concat(lit("["), text, lit(","), checksum.cast("string"), lit("]"))
    parsed_df = df.withColumn(output_col, try_parse_json(wrapped_json))
    is_valid = is_object(col(output_col), "$[0]") & (
        try_variant_get(output_col, "$[1]", "bigint") == checksum
    )
    document = when(is_valid, try_variant_get(output_col, "$[0]", "variant"))
    # The generator blocks predicate pushdown, so downstream filters do not parse the text again.
    parsed_df = parsed_df.withColumn(output_col, explode(array(document)))

    needs_reparse = col(output_col).isNull()
    if text_keys:
        # Keys may contain Unicode-escaped letters, which can only be resolved by parsing.
        needs_reparse |= text.rlike(
            rf'"(?:{"|".join(text_keys)})"\s*:\s*[-\d\[{{]|\\u00[4-7]'
        )
    rewrite = partial(within_limits, text_keys=text_keys)
    rewritten_df = parsed_df.withColumn(
        REPARSED_COL, apply_sparse_udf(rewrite, when(needs_reparse, text), StringType())
    )
    result_struct = struct(
        coalesce(try_parse_json(REPARSED_COL), col(output_col)).alias(output_col),
        col(REPARSED_COL).isNotNull().alias(REPARSED_COL),
    )
    return rewritten_df.select(*df.columns, inline(array(result_struct)))


def apply_sparse_udf(
    func: Callable[[str], Any], text: Column, return_type: DataType
) -> Column:
    """Apply `func` as an Arrow UDF to a mostly null column; null or empty input returns null."""
    arrow_type = to_arrow_type(return_type)

    @arrow_udf(return_type)
    def apply_batch(texts: pa.Array) -> pa.Array:
        if texts.null_count == len(texts):
            return pa.nulls(len(texts), arrow_type)
        results = [func(value) if value else None for value in texts.to_pylist()]
        return pa.array(results, arrow_type)

    return apply_batch(text)


def is_object(variant: Column, path: str = "$") -> Column:
    """Check whether the value at `path` is a JSON object; never returns null."""
    return try_variant_get(variant, path, "struct<>").isNotNull()


def is_integer(variant: Column, path: str) -> Column:
    """Check whether the value at `path` is a JSON integer, excluding quoted digits and `12.0`."""
    return _get_json_type(variant, path).isin(*_INTEGER_TYPES)


def elements(variant: Column, path: str) -> Column:
    """Return the elements of the array at `path`, or null if there is no array."""
    return try_variant_get(variant, path, "array<variant>")


def get_typed_field(variant: Column, path: str, data_type: DataType) -> Column:
    """Extract `path` as `data_type`, or null on a type mismatch; any value converts to a string."""
    converted = try_variant_get(variant, path, data_type.simpleString())
    if isinstance(data_type, IntegralType):
        return when(_get_json_type(variant, path) == "BIGINT", converted)
    return converted


def _get_json_type(variant: Column, path: str) -> Column:
    return schema_of_variant(try_variant_get(variant, path, "variant"))
