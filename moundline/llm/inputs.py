"""Load input tables and locate tokenizer files for the corpus queries and pipeline."""

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from moundline.llm.kernels import configure_arrow_batch_size
from moundline.sources.tables import get_table_path

BYTE_BPE_RANKS = "byte_bpe_50k.tiktoken"
WORD_BPE_TOKENIZER = "word_bpe_49k.json"

_MIN_BYTES_PER_TASK = 1 << 20
_ROW_GROUP_BYTES = 128 << 20


def read_text_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a text table from `data_dir` and size the session's Arrow batches for documents."""
    configure_arrow_batch_size(spark)
    return spark.read.parquet(get_table_path(data_dir, name))


def repartition_if_small(df: DataFrame) -> DataFrame:
    """Repartition `df` if its few small files would leave cores idle; otherwise return it as is.

    Kernels cost far more per byte than the scan, and Spark cannot split a Parquet row group.
    """
    spark, files = df.sparkSession, df.inputFiles()
    num_cores = spark.sparkContext.defaultParallelism
    if not 0 < len(files) < num_cores:
        return df
    (total_bytes,) = (
        spark.read.format("binaryFile").load(files).agg(F.sum("length")).first()
    )
    num_partitions = min(num_cores, total_bytes // _MIN_BYTES_PER_TASK)
    is_unsplittable = total_bytes <= len(files) * _ROW_GROUP_BYTES
    return (
        df.repartition(num_partitions)
        if is_unsplittable and num_partitions > len(files)
        else df
    )


def resolve_tokenizer_path(name: str, tokenizer_dir: str | None = None) -> str:
    """Return the path of a vocabulary file in `tokenizer_dir` (default: `$TOKENIZER_DIR`)."""
    return os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], name)
