"""Write a recalibrated run-value lookup as a new edition."""

from pyspark.sql import DataFrame

from moundline.operators.materialize import checkpoint_df
from moundline.pitching.recalibration import recalibrate_lookup
from moundline.schemas import RUN_VALUE_SCHEMA
from moundline.sources.csv_files import write_csv


def write_recalibrated_lookup(
    pitches: DataFrame, run_values: DataFrame, output_path: str
) -> DataFrame:
    """Write the recalibrated lookup as CSV usable by any job, and return it with its statistics.

    The output path must not exist yet, so the active lookup can never be overwritten.
    """
    lookup = checkpoint_df(recalibrate_lookup(pitches, run_values))
    write_csv(lookup.select(*RUN_VALUE_SCHEMA.names).hint("rebalance"), output_path)
    return lookup
