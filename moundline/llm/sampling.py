"""Size-limited stratified sampling of labelled rows for classifier training."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, count, greatest, lit

from moundline.operators.materialize import materialize
from moundline.operators.skew import GROUP_ROWS_COLUMN, attach


def balanced_sample(examples: DataFrame, row_hash: Column, max_rows: int) -> DataFrame:
    """Sample at most `max_rows` distinct rows by the 64-bit `row_hash`, with equal quotas per `label`.

    A label with fewer rows than its quota keeps them all. `weight` is the number of input rows that
    each sampled row represents. Sampling is deterministic regardless of row order or partitioning,
    and is applied before the rows are shuffled.
    """
    label_counts = examples.groupBy("label").agg(count("*").alias(GROUP_ROWS_COLUMN))
    labels = materialize(label_counts.withColumn("size", col(GROUP_ROWS_COLUMN)))
    downsample_factor = col("size") * labels.row_count / max_rows
    sample_key = (row_hash / 2.0**64 + 0.5) * downsample_factor
    sampled = attach(examples, labels, ["label"]).filter(sample_key <= 1).distinct()
    sampled = sampled.orderBy(sample_key, "label").limit(max_rows)
    return sampled.select(
        *examples.columns, greatest(downsample_factor, lit(1.0)).alias("weight")
    )
