from datetime import UTC, date, datetime

import pytest
from pyspark.sql.types import DateType, DoubleType, IntegerType, LongType, TimestampType

from moundline.functions.text_values import strict_cast
from tests.support.spark import evaluate_on_texts

# For each data type: valid strings mapped to their expected values, and invalid strings.
CASES = {
    IntegerType(): (
        {"7": 7, "+7": 7, "-007": -7, "2147483647": 2**31 - 1},
        [
            "2147483648",
            " 7",
            "7\n",
            "7.0",
            "1e2",
            "\N{ARABIC-INDIC DIGIT SEVEN}",
            "-",
            "",
            None,
        ],
    ),
    LongType(): ({"-9223372036854775808": -(2**63)}, ["9223372036854775808", "7L"]),
    DoubleType(): (
        {"91.4": 91.4, "5": 5.0, "5.": 5.0, "-.5": -0.5, "1E-2": 0.01},
        ["91,4", "NaN", "Infinity", "1e999", "1d", "0x1p3", ".", "n/a", "1.0 "],
    ),
    DateType(): (
        {"2024-02-29": date(2024, 2, 29)},
        ["2023-02-29", "2024-7-3", "2024", "2024-07-03 10:00", "0000-01-01"],
    ),
    TimestampType(): (
        {"2024-07-03T23:05:00Z": datetime(2024, 7, 3, 23, 5, tzinfo=UTC)},
        [
            "2024-07-03T24:00:00Z",
            "2024-07-03T23:05:60Z",
            "2024-07-03T23:05:00+00:00",
            "TBD",
        ],
    ),
}


@pytest.mark.parametrize("kind", CASES, ids=str)
def test_strict_cast_parses_valid_strings_and_nulls_invalid_ones(spark, kind):
    valid, invalid = CASES[kind]
    values = evaluate_on_texts(
        spark, lambda text: strict_cast(text, kind), [*valid, *invalid]
    )
    assert values == [*valid.values(), *[None] * len(invalid)]
