"""Load CSV files into typed tables and quarantine invalid lines."""

import logging
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count_if, when

from moundline.operators.materialize import checkpoint_df, materialize
from moundline.operators.skew import attach
from moundline.pitching.deliveries import judged_pitch_lines, judged_run_value_lines
from moundline.schemas import DELIVERED_PITCH_SCHEMA, RUN_VALUE_SCHEMA
from moundline.sources.stored_table import StoredTable

logger = logging.getLogger(__name__)

_LINE_KEY = ["file_name", "line_no"]


@dataclass(frozen=True)
class IngestTables:
    """Output tables for a load's accepted and quarantined lines."""

    accepted: StoredTable
    quarantine: StoredTable


def _open_tables(lines: DataFrame, output_path: str) -> IngestTables:
    spark = lines.sparkSession
    return IngestTables(
        StoredTable(spark, f"{output_path}/accepted"),
        StoredTable(spark, f"{output_path}/quarantine"),
    )


def load_pitch_lines(lines: DataFrame, output_path: str) -> IngestTables:
    """Append pitch lines idempotently, keyed by file name and line number."""
    verdict = col("verdict")
    validated = materialize(
        judged_pitch_lines(lines).withColumn(
            "line_text", when(verdict == "rejected", col("line_text"))
        ),
        **{
            name: count_if(verdict == name)
            for name in ("skipped", "rejected", "accepted")
        },
    )
    rejected, accepted = (
        validated.frame.filter(verdict == name) for name in ("rejected", "accepted")
    )
    tables = _open_tables(lines, output_path)
    _append_new_lines(
        tables.quarantine, rejected.select("line_id", *_LINE_KEY, "line_text", "reason")
    )
    _append_new_lines(
        tables.accepted,
        accepted.select("line_id", *_LINE_KEY, *DELIVERED_PITCH_SCHEMA.names),
    )
    logger.info("Read %d pitch lines: %s", validated.row_count, validated.figures)
    return tables


def _append_new_lines(table: StoredTable, lines: DataFrame) -> None:
    if table.exists():
        file_names = materialize(lines.select("file_name").distinct())
        existing_keys = attach(
            table.read().select(*_LINE_KEY), file_names, ["file_name"], "left_semi"
        )
        lines = lines.join(existing_keys, _LINE_KEY, "left_anti").select(*lines.columns)
    table.append(lines)


def load_run_value_editions(lines: DataFrame, output_path: str) -> IngestTables:
    """Store each file as a lookup edition, replacing any earlier edition with the same name."""
    validated = checkpoint_df(judged_run_value_lines(lines))
    is_valid = col("status") == "ok"
    tables = _open_tables(lines, output_path)
    for table, df in (
        (tables.quarantine, validated.filter(~is_valid)),
        (
            tables.accepted,
            validated.filter(is_valid).select(
                "line_id", *_LINE_KEY, *RUN_VALUE_SCHEMA.names
            ),
        ),
    ):
        if table.exists():
            file_names = lines.select("file_name").distinct()
            df = df.unionByName(table.read().join(file_names, "file_name", "left_anti"))
        table.replace(df)
    return tables
