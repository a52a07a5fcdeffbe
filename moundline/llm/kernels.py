"""Run numpy kernels over a text column in slices of bounded size."""

import pickle
from collections.abc import Callable, Iterator, Sequence
from typing import Any, NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast, cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    coalesce,
    inline,
    lit,
    make_valid_utf8,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

_BATCH_BYTES_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
_BATCH_BYTES = 4 << 20
_SLICE_BYTES = 1 << 20


class TokenizedBatch(NamedTuple):
    """Dictionary-encoded tokens: text `i` has `distinct[codes[offsets[i]:offsets[i + 1]]]`."""

    distinct: pa.Array
    codes: np.ndarray
    offsets: np.ndarray


def numbered(tokens: pa.Array, offsets: np.ndarray) -> TokenizedBatch:
    """Dictionary-encode tokens so that each distinct token is hashed or looked up only once."""
    encoded = tokens.dictionary_encode()
    return TokenizedBatch(encoded.dictionary, encoded.indices.to_numpy(), offsets)


def configure_arrow_batch_size(spark: SparkSession) -> None:
    """Limit the session's Arrow batches to 4 MB, unless a size is already configured.

    Spark's default suits narrow rows. With documents, each Python worker and its JVM buffers would
    hold several hundred megabytes.
    """
    if spark.conf.get(_BATCH_BYTES_SETTING, None) is None:
        spark.conf.set(_BATCH_BYTES_SETTING, str(_BATCH_BYTES))


def sanitize_text(text_col: str) -> Column:
    """Prepare text for kernels: replace nulls with empty strings and invalid UTF-8 with U+FFFD."""
    return coalesce(make_valid_utf8(F.col(text_col)), lit(""))


def with_kernel_columns(
    df: DataFrame,
    source: Column,
    kernel: Callable[[pa.Array], Sequence[Any]],
    schema_ddl: str,
) -> DataFrame:
    """Apply `kernel` to `source` and add or replace the columns declared in `schema_ddl`.

    The kernel receives about 1 MB of whole values at a time and returns one array per field.
    Expanding its result with the `inline` generator stops downstream filters from re-evaluating it.
    """
    schema = StructType.fromDDL(schema_ddl)
    arrow_fields = list(to_arrow_schema(schema))

    def to_struct_array(columns: Sequence[Any]) -> pa.Array:
        arrays = [
            pa.array(col, field.type)
            for col, field in zip(columns, arrow_fields, strict=True)
        ]
        return pa.StructArray.from_arrays(arrays, fields=arrow_fields)

    @arrow_udf(schema)
    def compute(values: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [to_struct_array(kernel(chunk)) for chunk in iter_slices(values)]
        )

    output_names = {name.lower() for name in schema.names}
    replaced_cols = [df[name] for name in df.columns if name.lower() in output_names]
    return df.select("*", inline(array(compute(source)))).drop(*replaced_cols)


def iter_slices(values: pa.Array) -> Iterator[pa.Array]:
    """Yield slices of about 1 MB from a string or list array, never splitting a value."""
    length_fn = (
        pc.list_value_length if pa.types.is_list(values.type) else pc.binary_length
    )
    sizes = length_fn(values).to_numpy()
    slice_ids = (np.cumsum(sizes) - sizes) // _SLICE_BYTES
    _, starts, lengths = np.unique(slice_ids, return_index=True, return_counts=True)
    for start, length in zip(starts, lengths, strict=True):
        yield values.slice(start, length)


def to_byte_buffer(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return all values as a contiguous byte buffer, with the offsets that delimit them."""
    values = values.cast(pa.large_binary())
    _, offsets, data = values.buffers()
    bounds = np.frombuffer(offsets, np.int64)[
        values.offset : values.offset + len(values) + 1
    ]
    return np.frombuffer(data, np.uint8)[bounds[0] : bounds[-1]], bounds - bounds[0]


def from_byte_buffer(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build a zero-copy binary array over `data`, with values delimited by `offsets`."""
    buffers = [None, pa.py_buffer(offsets.astype(np.int64)), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


def concat_by_offsets(values: pa.Array, offsets: np.ndarray) -> pa.Array:
    """Concatenate each group of binary values delimited by `offsets` into one value."""
    data, bounds = to_byte_buffer(values)
    return from_byte_buffer(data, bounds[offsets])


def lengths_to_offsets(lengths: Sequence[int] | np.ndarray) -> np.ndarray:
    """Convert lengths to start offsets, followed by the final end offset."""
    return np.concatenate(([0], np.cumsum(lengths, dtype=np.int64)))


def offsets_to_parent_indices(offsets: np.ndarray) -> np.ndarray:
    """Return each item's group index, for groups delimited by `offsets`."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def share(spark: SparkSession, value: Any) -> Broadcast:
    """Broadcast an object along with its code, using cloudpickle.

    Each Python worker deserialises it once and reuses it across tasks, including any internal cache.
    """
    return spark.sparkContext.broadcast(_CloudpickleWrapper(value))


class _CloudpickleWrapper:
    def __init__(self, value: Any) -> None:
        self._value = value

    def __reduce__(self) -> tuple:
        return pickle.loads, (cloudpickle.dumps(self._value),)
