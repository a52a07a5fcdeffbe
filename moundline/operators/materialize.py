"""Checkpoint DataFrames to storage that survives executor loss, collecting metrics in one pass."""

import json
from dataclasses import dataclass
from typing import Any

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BinaryType, MapType, StringType, StructType

from moundline.session import ensure_checkpoint_dir

_OBSERVATION_NAME = "materialized"
_WORD_BYTES = 8


@dataclass(frozen=True)
class Materialized:
    """A checkpointed DataFrame with its size, null-free columns and custom metrics (`figures`)."""

    frame: DataFrame
    row_count: int
    size_bytes: int
    never_null: frozenset[str]
    figures: dict[str, Any]


def checkpoint_df(frame: DataFrame) -> DataFrame:
    """Eagerly checkpoint `frame` to the shared checkpoint directory, truncating its lineage."""
    ensure_checkpoint_dir(frame.sparkSession)
    return frame.checkpoint()


def materialize(frame: DataFrame, **metric_exprs: Column) -> Materialized:
    """Checkpoint `frame`, computing its size and the `metric_exprs` aggregates in the same pass."""
    non_null_counts_sql = ", ".join(f"count(`{name}`)" for name in frame.columns)
    observed_df = frame.observe(
        _OBSERVATION_NAME,
        F.count("*").alias("_rows"),
        F.expr(f"sum({_row_size_sql(frame.schema)})").alias("_bytes"),
        F.expr(f"array({non_null_counts_sql})").alias("_values"),
        *(expr.alias(name) for name, expr in metric_exprs.items()),
    )
    checkpointed_df, metrics = _checkpoint_with_metrics(observed_df)
    row_count = metrics.pop("_rows")
    size_bytes = metrics.pop("_bytes") or 0
    non_null_counts = zip(frame.columns, metrics.pop("_values"), strict=True)
    non_null_cols = frozenset(
        name for name, count in non_null_counts if count == row_count
    )
    return Materialized(checkpointed_df, row_count, size_bytes, non_null_cols, metrics)


def checkpoint_where(
    frame: DataFrame, condition: Column, **metric_exprs: Column
) -> tuple[DataFrame, dict[str, Any]]:
    """Checkpoint rows matching `condition`, computing metrics over all rows in the same pass."""
    observed_df = frame.observe(
        _OBSERVATION_NAME, *(expr.alias(name) for name, expr in metric_exprs.items())
    )
    return _checkpoint_with_metrics(observed_df.filter(condition))


def _checkpoint_with_metrics(
    observed_df: DataFrame,
) -> tuple[DataFrame, dict[str, Any]]:
    checkpointed_df = checkpoint_df(observed_df)
    # Read the metrics from the executed plan. An `Observation` object would leave a Spark 4.1
    # session unserializable, which breaks every later MLlib model that has a training summary.
    metrics = observed_df._jdf.queryExecution().observedMetrics()
    return checkpointed_df, json.loads(metrics.apply(_OBSERVATION_NAME).json())


def _row_size_sql(schema: StructType, prefix: str = "") -> str:
    """Build SQL estimating a row or struct's bytes: a word per field plus variable-length data."""
    terms = [f"{_WORD_BYTES * (len(schema) + 1)}L"]
    for field in schema:
        field_path = f"{prefix}`{field.name}`"
        if isinstance(field.dataType, StructType):
            terms.append(_row_size_sql(field.dataType, f"{field_path}."))
        elif isinstance(field.dataType, StringType | BinaryType | ArrayType | MapType):
            terms.append(f"coalesce(octet_length(string({field_path})), 0)")
    return " + ".join(terms)
