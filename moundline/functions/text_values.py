"""Strict conversion of text to typed values.

Spark's casts are lenient: they trim whitespace and accept `NaN`, `1d` or a bare year as a date.
Input is validated against a strict format instead, so malformed values are not silently coerced.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import when
from pyspark.sql.types import (
    DataType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    TimestampType,
)

_INTEGER_PATTERN = r"[+-]?[0-9]++"
_DATE_PATTERN = r"(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}"

# Required text format for each data type.
_PATTERNS_BY_TYPE = {
    IntegerType(): _INTEGER_PATTERN,
    LongType(): _INTEGER_PATTERN,
    DoubleType(): r"[+-]?(?:[0-9]++\.?[0-9]*+|\.[0-9]++)(?:[eE][+-]?[0-9]++)?",
    DateType(): _DATE_PATTERN,
    TimestampType(): _DATE_PATTERN + r"T[0-9]{2}:[0-9]{2}:[0-9]{2}Z",
}


def strict_cast(text: Column, data_type: DataType) -> Column:
    """Cast `text` to `data_type`; return null if malformed, out of range or an invalid date."""
    if data_type == StringType():
        return text
    value = text.try_cast(data_type)
    is_valid = text.rlike(rf"^{_PATTERNS_BY_TYPE[data_type]}\z")
    if data_type == DoubleType():
        is_valid &= F.abs(value) < float("inf")
    return when(is_valid, value)
