"""Tables that merge late-arriving updates: current games, revised pitches and their features.

Every merge keeps the newer version, so loads are idempotent and may arrive in any order. Each
merge reads and rewrites only the partitions affected by its load.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    array_union,
    coalesce,
    col,
    explode,
    lit,
    struct,
)

from moundline.games.messages import MESSAGE_ORDER, get_valid_messages
from moundline.operators.frames import get_latest_per_key
from moundline.operators.materialize import checkpoint_df, materialize
from moundline.operators.sifting import split_by_bloom_filter, drop_exact_duplicates
from moundline.operators.skew import attach, with_join_hint
from moundline.pitching.corrections import REVISION_ORDER
from moundline.pitching.features import (
    FEATURE_SOURCE_COLUMNS,
    FEATURE_TABLE_COLUMNS,
    with_features,
)
from moundline.schemas import DELIVERED_PITCH_SCHEMA, PITCH_REVISION_SCHEMA
from moundline.sources.stored_table import (
    KeyedTable,
    hash_partition_expr,
    id_range_partition_expr,
)


def _filter_newer_than_stored(
    updates: DataFrame,
    table: KeyedTable,
    key: str,
    order_by: Sequence[str],
    *stored_columns: str,
) -> DataFrame:
    """Return the latest update for each key, unless the stored row is at least as recent.

    The result includes `stored_columns` from the stored row, or nulls if the key is new.
    """
    latest = checkpoint_df(get_latest_per_key(updates, [key], order_by))
    stored_versions = table.read_around(latest).select(
        key, struct(*order_by).alias("stored"), *stored_columns
    )
    is_newer = col("stored").isNull() | (struct(*order_by) > col("stored"))
    return (
        latest.join(stored_versions, key, "left")
        .filter(is_newer)
        .select(*updates.columns, *stored_columns)
    )


class GamesTable:
    """One row per game, from its latest valid message."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._table = KeyedTable(
            spark, path, ["game_pk"], id_range_partition_expr(spark, "game_pk")
        )

    def merge(self, messages: DataFrame, topic: str) -> None:
        """Upsert games, replacing the entire row when a newer message has arrived."""
        games = get_valid_messages(messages, topic)
        if self._table.exists():
            changes = _filter_newer_than_stored(
                games, self._table, "game_pk", MESSAGE_ORDER
            )
        else:
            changes = get_latest_per_key(games, ["game_pk"], MESSAGE_ORDER)
        self._table.merge(changes)

    def read(self) -> DataFrame:
        """Return the current games."""
        return self._table.read()


class PitchTable:
    """One row per pitch, reflecting the provider's latest revision.

    A withdrawn pitch is kept as a tombstone, so an older revision that arrives after the withdrawal
    cannot restore it. Each row also records the table version that last changed it and every
    pitcher it has been attributed to, which lets derived tables refresh incrementally.
    """

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._table = KeyedTable(
            spark, path, ["pitch_id"], id_range_partition_expr(spark, "pitch_id")
        )

    def version(self) -> int:
        """Return the table version, which is the number of committed loads."""
        return self._table.latest().number if self._table.exists() else 0

    def add(self, pitches: DataFrame) -> None:
        """Insert pitches that are not yet in the table, dropping exact duplicates."""
        new_pitches = drop_exact_duplicates(
            pitches.select(*DELIVERED_PITCH_SCHEMA.names), "pitch_id"
        )
        if self._table.exists():
            new_pitches = new_pitches.join(
                self._table.read_around(pitches), "pitch_id", "left_anti"
            )
        revision_defaults = {
            "revision_id": lit(None).cast("long"),
            "revised_at": lit(None).cast("timestamp"),
            "withdrawn": lit(False),
            "pitchers": array("pitcher_id"),
        }
        new_rows = self._stamped(new_pitches.withColumns(revision_defaults))
        if self._table.exists():
            self._table.merge(new_rows)
        else:
            self._table.fill(new_rows)

    def merge(self, revisions: DataFrame) -> None:
        """Apply corrections, additions and withdrawals; any revision overrides the original row."""
        changes = _filter_newer_than_stored(
            revisions, self._table, "pitch_id", REVISION_ORDER, "pitchers"
        )
        pitcher_history = array_union(
            coalesce("pitchers", array()), array("pitcher_id")
        )
        self._table.merge(
            self._stamped(changes.withColumn("pitchers", pitcher_history))
        )

    def read(self) -> DataFrame:
        """Return the non-withdrawn pitches, each with its current `revision_id`, if any."""
        active_pitches = self._table.read().filter(~col("withdrawn"))
        return active_pitches.select(*DELIVERED_PITCH_SCHEMA.names, "revision_id")

    def changed_since(self, version: int) -> DataFrame:
        """Return pitches added, revised or withdrawn after `version`, with all their `pitchers`."""
        return self._table.read_rewritten_since(version).filter(
            col("changed_in") > version
        )

    def _stamped(self, df: DataFrame) -> DataFrame:
        changed_in = lit(self.version() + 1).alias("changed_in")
        return df.select(*PITCH_REVISION_SCHEMA.names, "pitchers", changed_in)


class FeatureTable:
    """Features for the pitches in a `PitchTable`, hash-partitioned by pitcher.

    Each row stores its source values, so recomputing a pitcher reads only that pitcher's partition.
    Each load is identified by the pitch table version it reflects.
    """

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._table = KeyedTable(
            spark, path, ["pitch_id"], hash_partition_expr(spark, "pitcher_id")
        )

    def refresh(self, pitches: PitchTable) -> None:
        """Build the table, or recompute the pitchers whose pitches changed since the last refresh.

        A changed pitch can shift its pitcher's baselines and therefore all their features. It
        affects both its current pitcher and the one still recorded for it in this table.
        """
        load_id = str(pitches.version())
        if not self._table.exists():
            self._table.replace(_features_with_sources(pitches.read()), load_id)
        if self._table.has_load(load_id):
            return
        changes = pitches.changed_since(int(self._table.latest().load))
        changed_pitches = materialize(
            changes.select(*FEATURE_SOURCE_COLUMNS, "withdrawn", "pitchers")
        )
        pitchers = changed_pitches.frame.select(explode("pitchers").alias("pitcher_id"))
        affected_pitchers = materialize(pitchers.distinct())
        partition_rows = self._table.read_around(affected_pitchers.frame).select(
            "sources.*"
        )
        affected_pitches = attach(
            partition_rows, affected_pitchers, ["pitcher_id"], "left_semi"
        )
        unchanged, maybe_changed = split_by_bloom_filter(
            affected_pitches, changed_pitches, ["pitch_id"]
        )
        unchanged = unchanged.unionByName(
            maybe_changed.join(with_join_hint(changed_pitches), "pitch_id", "left_anti")
        )
        active_pitches = unchanged.unionByName(
            changed_pitches.frame.filter(~col("withdrawn")).select(
                *FEATURE_SOURCE_COLUMNS
            )
        )
        self._table.replace_groups(
            affected_pitchers,
            _features_with_sources(checkpoint_df(active_pitches)),
            load_id,
        )

    def read(self) -> DataFrame:
        """Return the stored features."""
        return self._table.read().drop("sources")


def _features_with_sources(pitches: DataFrame) -> DataFrame:
    inputs = pitches.select(
        *FEATURE_SOURCE_COLUMNS, struct(*FEATURE_SOURCE_COLUMNS).alias("sources")
    )
    return with_features(inputs).select(*FEATURE_TABLE_COLUMNS, "sources")


def apply_revisions(
    pitches: DataFrame, revisions: DataFrame, output_path: str
) -> FeatureTable:
    """Merge new pitches and then `revisions` into the `pitches` and `features` tables."""
    spark = revisions.sparkSession
    pitch_table = PitchTable(spark, f"{output_path}/pitches")
    feature_table = FeatureTable(spark, f"{output_path}/features")
    pitch_table.add(pitches)
    if pitch_table.version() == 1:
        feature_table.refresh(pitch_table)
    pitch_table.merge(revisions)
    feature_table.refresh(pitch_table)
    return feature_table
