"""Test helpers for inspecting and configuring Spark."""

from contextlib import contextmanager

from pyspark.sql.functions import col, spark_partition_id

from moundline.operators.frames import create_literal_df
from moundline.session import HEAVY_GROUP_ROWS_KEY
from tests.support.compare import collect_column

# Force small inputs onto the large-scale code paths: disable broadcast joins and split groups.
LARGE_SCALE_SETTINGS = {
    HEAVY_GROUP_ROWS_KEY: "10",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
}


@contextmanager
def settings(spark, values):
    """Temporarily override session config, restoring the previous values on exit."""
    previous_values = {key: spark.conf.get(key, None) for key in values}
    for key, value in values.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in previous_values.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def get_physical_plan(df):
    """Return the initial physical plan as a string."""
    return df._jdf.queryExecution().executedPlan().toString()


def evaluate_on_texts(spark, column_fn, texts):
    """Apply a column function to the given strings and return the results in input order."""
    df = create_literal_df(spark, enumerate(texts), "number int, text string")
    return collect_column(
        df.withColumn("result", column_fn(col("text"))), "result", "number"
    )


def get_max_partition_fraction(df):
    """Return the fraction of rows in the largest partition."""
    sizes = [size for _, size in df.groupBy(spark_partition_id()).count().collect()]
    return max(sizes) / sum(sizes)


def measure_shuffle_bytes(spark, job):
    """Return the number of shuffle bytes the session writes while `job` runs."""
    executor_sources = (
        spark.sparkContext._jsc.sc().env().metricsSystem().getSourcesByName("executor")
    )
    counter = executor_sources.head().metricRegistry().counter("shuffleBytesWritten")
    bytes_before = counter.getCount()
    job()
    return counter.getCount() - bytes_before
