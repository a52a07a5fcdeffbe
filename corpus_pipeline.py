"""From raw documents to token ids: language, boilerplate, near duplicates, benchmark leaks, BPE.

Each stage takes the session, the previous stage's output, and the data directory. All but the last
preserve their input columns. `run` writes each stage's output as Parquet to shared storage, so
losing an executor only requires recomputing part of one stage.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import length

from moundline.llm import byte_bpe
from moundline.llm.decontamination import drop_contaminated
from moundline.llm.inputs import (
    BYTE_BPE_RANKS,
    repartition_if_small,
    read_text_table,
    resolve_tokenizer_path,
)
from moundline.llm.kernels import configure_arrow_batch_size
from moundline.llm.language import filter_by_language_score, train_language_model
from moundline.llm.line_templates import drop_template_lines
from moundline.llm.near_duplicates import drop_near_duplicates
from moundline.session import build_session, new_workspace_path


def identify_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Train a language classifier on the document labels and drop low-confidence documents."""
    configure_arrow_batch_size(spark)
    return filter_by_language_score(
        repartition_if_small(docs), train_language_model(docs)
    )


def drop_boilerplate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove lines with a recurring template, drop documents left empty, and update `n_chars`."""
    cleaned_df = drop_template_lines(repartition_if_small(docs))
    return cleaned_df.withColumn("n_chars", length("text").cast("long"))


def keep_one_of_each(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate texts sharing 80% of their five-word shingles, keeping each group's lowest id."""
    configure_arrow_batch_size(spark)
    return drop_near_duplicates(repartition_if_small(docs))


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain a whole benchmark item or ten consecutive words of one."""
    return drop_contaminated(
        repartition_if_small(docs), read_text_table(spark, sf_dir, "benchmark")
    )


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Encode each document as token ids with a round-trip check, treating null text as empty."""
    configure_arrow_batch_size(spark)
    vocabulary = byte_bpe.read_vocabulary(resolve_tokenizer_path(BYTE_BPE_RANKS))
    encoded_df = byte_bpe.encode(repartition_if_small(docs), vocabulary, verify=True)
    return encoded_df.select(
        "doc_id", "lang", "source", "n_tokens", "token_ids", "round_trip"
    )


STAGES = [
    ("language_id", identify_languages),
    ("line_dedup", drop_boilerplate),
    ("near_dedup", keep_one_of_each),
    ("decontamination", decontaminate),
    ("byte_bpe", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the `documents` table in `sf_dir` and return the final output."""
    workspace = new_workspace_path(spark, "corpus")
    docs = read_text_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        stage(spark, docs, sf_dir).write.parquet(f"{workspace}/{name}")
        docs = spark.read.parquet(f"{workspace}/{name}")
    return docs


def main() -> None:
    """Run the pipeline from the command line."""
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument(
        "data", help="folder with documents.parquet and benchmark.parquet"
    )
    parser.add_argument("output", help="new folder for the token ids, as Parquet")
    args = parser.parse_args()
    run(build_session("corpus pipeline"), args.data).write.parquet(args.output)


if __name__ == "__main__":
    main()
