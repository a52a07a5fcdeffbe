from pathlib import Path

from pyspark.sql import functions as F
from pyspark.sql.functions import array, lit, repeat, struct

from moundline.operators.frames import create_literal_df
from moundline.operators.materialize import materialize
from moundline.session import CHECKPOINT_DIR_KEY


def test_reports_row_count_non_null_columns_and_custom_metrics(spark):
    df = create_literal_df(spark, [(1, "a"), (2, None)], "key int, label string")
    materialized = materialize(df, top=F.max("key"))
    assert (materialized.row_count, materialized.never_null, materialized.figures) == (
        2,
        {"key"},
        {"top": 2},
    )


def test_size_includes_top_level_and_nested_long_strings(spark):
    text = repeat(lit("x"), 10_000)
    df = spark.range(10).select(
        text.alias("plain"),
        struct(text.alias("inner")).alias("nested"),
        array(text).alias("a"),
    )
    assert 300_000 <= materialize(df).size_bytes <= 310_000


def test_writes_to_configured_checkpoint_dir(spark):
    checkpoint_dir = Path(spark.conf.get(CHECKPOINT_DIR_KEY))
    existing_checkpoints = set(checkpoint_dir.glob("*/rdd-*"))
    materialized = materialize(spark.range(5))
    assert set(checkpoint_dir.glob("*/rdd-*")) - existing_checkpoints
    assert materialized.frame.count() == 5
