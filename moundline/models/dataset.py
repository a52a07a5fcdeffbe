"""Dataset preparation and train/test split for the run-value model."""

import logging
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, col, count, count_if, lit, pmod, when, xxhash64

from moundline.operators.materialize import Materialized, materialize
from moundline.pitching.features import (
    FEATURES,
    materialize_baselines,
    is_usable,
    get_usable_pitches,
    with_features,
)
from moundline.pitching.pitches import PITCHER_SEASON_KEY
from moundline.pitching.targets import with_target

logger = logging.getLogger(__name__)

SEED = 42
TRAIN_SHARE = 0.8

ID_COLUMNS = ("pitch_id", *PITCHER_SEASON_KEY, "pitch_type")

_NUM_SPLIT_BUCKETS = 1_000_000


def seeded_hash(seed: int, *columns: Column | str) -> Column:
    """Return a deterministic, pseudorandom hash of the seed and the given columns."""
    return xxhash64(lit(seed), *columns)


def assign_split(seed: int = SEED, train_fraction: float = TRAIN_SHARE) -> Column:
    """Assign `train` or `test` by hashing the pitch ID.

    Duplicates land in the same split, which is stable across file layouts, partitions and retries.
    """
    bucket = pmod(seeded_hash(seed, "pitch_id"), lit(_NUM_SPLIT_BUCKETS))
    return (
        when(bucket < train_fraction * _NUM_SPLIT_BUCKETS, "train")
        .otherwise("test")
        .alias("side")
    )


def assign_pitch_splits(
    pitches: DataFrame, run_values: DataFrame, seed: int = SEED
) -> DataFrame:
    """Return each usable pitch's row count (`copies`) and train/test split (`side`)."""
    usable_df = with_target(pitches, run_values).filter(is_usable())
    return (
        usable_df.groupBy("pitch_id")
        .agg(count("*").alias("copies"))
        .select("*", assign_split(seed))
    )


def build_feature_vectors(pitches: DataFrame, run_values: DataFrame) -> DataFrame:
    """Return each usable pitch's feature array and target, and log the rejected row count."""
    labelled_df = with_target(pitches, run_values)
    baselines = materialize_baselines(labelled_df, rejected=~is_usable())
    _log_rejected(baselines.figures["rejected"], baselines.figures["pitch_count"])
    return with_features(labelled_df.filter(is_usable()), baselines).select(
        *ID_COLUMNS, array(*FEATURES).alias("features"), "target"
    )


@dataclass(frozen=True)
class ModelDataset:
    """Materialized usable pitches with their features, target and split, plus row counts."""

    frame: DataFrame
    pitches_read: int
    train_rows: int
    test_rows: int

    @property
    def rejected(self) -> int:
        """The number of rows missing a feature or the target."""
        return self.pitches_read - self.train_rows - self.test_rows

    @property
    def train(self) -> DataFrame:
        """The training set."""
        return self.frame.filter(col("side") == "train")

    @property
    def test(self) -> DataFrame:
        """The held-out test set."""
        return self.frame.filter(col("side") == "test")


def build_model_dataset(
    pitches: DataFrame, run_values: DataFrame, baselines: Materialized | None = None
) -> ModelDataset:
    """Build and checkpoint the dataset, since training and scoring read it many times."""
    baselines = baselines or materialize_baselines(pitches)
    usable_df = get_usable_pitches(pitches, run_values, baselines)
    materialized = materialize(
        usable_df.select(*ID_COLUMNS, *FEATURES, "target", assign_split()),
        train_rows=count_if(col("side") == "train"),
        test_rows=count_if(col("side") == "test"),
    )
    dataset = ModelDataset(
        materialized.frame, baselines.figures["pitch_count"], **materialized.figures
    )
    _log_rejected(dataset.rejected, dataset.pitches_read)
    return dataset


def _log_rejected(rejected_count: int, total_count: int) -> None:
    logger.info(
        "%d of %d pitches lack a feature or the target", rejected_count, total_count
    )
