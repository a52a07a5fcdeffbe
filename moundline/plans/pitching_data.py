"""Load the relational table `pitching_data`, whose measure columns are all non-nullable."""

import logging
import uuid
from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    coalesce,
    col,
    count_if,
    greatest,
    lit,
    struct,
    when,
)
from pyspark.sql.types import DoubleType, StructField, StructType

from moundline.operators.frames import number_rows, stamp_rows
from moundline.operators.materialize import (
    Materialized,
    checkpoint_where,
    checkpoint_df,
    materialize,
)
from moundline.operators.sifting import drop_exact_duplicates
from moundline.pitching.features import (
    DIFF_FEATURES,
    FEATURE_SOURCE_COLUMNS,
    materialize_baselines,
    with_features,
)
from moundline.pitching.pitches import all_not_null, arrived_before
from moundline.pitching.targets import with_target
from moundline.sources.database import JdbcConfig, DatabaseTable
from moundline.sources.stored_table import (
    DELETED_COLUMN,
    KeyedTable,
    AutoIncrementTable,
    StoredTable,
    validate_columns,
    id_range_partition_expr,
)

logger = logging.getLogger(__name__)

TABLE_NAME = "pitching_data"

_TRACKED_MEASURES = ("start_speed", "spin_rate", "extension", "az", "ax", "x0", "z0")

# The table's columns, excluding the id.
TABLE_MEASURES = (*_TRACKED_MEASURES, *DIFF_FEATURES, "delta_run_value")

# Summation order shifts a baseline by less than this, which should not trigger an update.
_FLOAT_TOLERANCE = 1e-11


@dataclass(frozen=True)
class UpsertReport:
    """Counts of inserted, updated, unchanged and deleted rows for one load."""

    inserted: int
    updated: int = 0
    unchanged: int = 0
    deleted: int = 0


class PitchingData:
    """The target table (in `database` if given, otherwise under `output_path`) and its quarantine.

    Use either `load`, which writes only the id and measures, or `upsert`, which also stores
    `pitch_id` and `first_load` with each row.
    """

    def __init__(
        self, spark: SparkSession, output_path: str, database: JdbcConfig | None = None
    ) -> None:
        self.quarantine = StoredTable(spark, f"{output_path}/quarantine")
        self.table: KeyedTable | DatabaseTable
        if database is None:
            path = f"{output_path}/{TABLE_NAME}"
            self.table = KeyedTable(
                spark, path, ["pitch_id"], id_range_partition_expr(spark, "pitch_id")
            )
            self._plain_table = StoredTable(spark, path)
            self._with_ids = stamp_rows
        else:
            # Database ids may be limited to 32 bits and must be deterministic across task retries.
            self.table = DatabaseTable(spark, database, TABLE_NAME, ["pitch_id"])
            self._plain_table = self.table
            self._with_ids = number_rows

    def load(self, pitches: DataFrame, run_values: DataFrame) -> None:
        """Overwrite the table with the complete rows of `pitches`; retries add no duplicates."""
        accepted = _quarantine_incomplete_rows(
            _select_inputs(pitches, run_values),
            materialize_baselines(pitches),
            self.quarantine,
        )
        self._plain_table.replace(
            self._with_ids(accepted, "id", 1).select("id", *TABLE_MEASURES)
        )

    def upsert(
        self, pitches: DataFrame, run_values: DataFrame, load_no: int
    ) -> UpsertReport:
        """Sync the table with a full snapshot of pitches, writing only the changes."""
        deduplicated = checkpoint_df(
            drop_exact_duplicates(_select_inputs(pitches, run_values), "pitch_id")
        )
        accepted = _quarantine_incomplete_rows(
            deduplicated, materialize_baselines(deduplicated), self.quarantine
        )
        if self.table.exists():
            report = self._merge(accepted, load_no)
        else:
            self.table.replace(self._as_new_rows(accepted, load_no, first_id=1))
            report = UpsertReport(inserted=self.table.read().count())
        logger.info("Load %d of %s: %s", load_no, TABLE_NAME, report)
        return report

    def _as_new_rows(
        self, measures: DataFrame, load_no: int, first_id: int
    ) -> DataFrame:
        rows_with_ids = self._with_ids(
            measures.select("pitch_id", *TABLE_MEASURES), "id", first_id
        )
        first_load = lit(load_no).alias("first_load")
        return rows_with_ids.select("pitch_id", "id", first_load, *TABLE_MEASURES)

    def _merge(self, accepted: DataFrame, load_no: int) -> UpsertReport:
        stored = self.table.read()
        validate_columns(
            TABLE_NAME,
            stored.columns,
            ["pitch_id", "id", "first_load", *TABLE_MEASURES],
        )
        previous = stored.withColumn("was", struct(*TABLE_MEASURES)).drop(
            *TABLE_MEASURES
        )
        is_new = col("id").isNull()
        is_deleted = col("start_speed").isNull()
        max_abs_diff = greatest(
            *(F.abs(col(m) - col(f"was.{m}")) for m in TABLE_MEASURES)
        )
        is_changed = is_new | is_deleted | (max_abs_diff > _FLOAT_TOLERANCE)
        changes, metrics = checkpoint_where(
            accepted.join(previous, "pitch_id", "full"),
            is_changed,
            inserted=count_if(is_new),
            updated=count_if(is_changed & ~is_new & ~is_deleted),
            unchanged=count_if(~is_changed),
            deleted=count_if(is_deleted),
            last_id=coalesce(F.max("id"), lit(0)),
        )
        new_rows = self._as_new_rows(
            changes.filter(is_new), load_no, metrics.pop("last_id") + 1
        )
        existing_rows = changes.filter(~is_new).drop("was")
        self.table.merge(
            new_rows.unionByName(existing_rows).withColumn(DELETED_COLUMN, is_deleted)
        )
        return UpsertReport(**metrics)


class ExistingPitchingData:
    """A `pitching_data` table shared with other writers: an auto-increment `id` plus the measures.

    The table has no pitch key, so a separate ledger records each load's pitch ids before the
    insert. A pitch counts as loaded once the table confirms that its load was committed.
    """

    def __init__(
        self, spark: SparkSession, output_path: str, database: JdbcConfig | None = None
    ) -> None:
        self.quarantine = StoredTable(spark, f"{output_path}/quarantine")
        self._ledger = StoredTable(spark, f"{output_path}/ledger")
        self.table: AutoIncrementTable | DatabaseTable
        if database is None:
            self.table = AutoIncrementTable(spark, f"{output_path}/{TABLE_NAME}")
        else:
            self.table = DatabaseTable(spark, database, TABLE_NAME)

    def append(self, pitches: DataFrame, run_values: DataFrame, since: date) -> int:
        """Append complete pitches that are not yet loaded, and return the number inserted.

        Pitches that arrived before `since` are skipped, but still contribute to the baselines.
        """
        self.table.check(
            StructType([StructField(name, DoubleType()) for name in TABLE_MEASURES])
        )
        recent_pitches = pitches.filter(~arrived_before(since))
        deduplicated = checkpoint_df(
            _select_inputs(recent_pitches, run_values).distinct()
        )
        accepted = _quarantine_incomplete_rows(
            deduplicated, materialize_baselines(pitches), self.quarantine
        )
        if self._ledger.exists():
            failed_loads = [
                load_id
                for load_id in self._ledger.loads()
                if not self.table.has_load(load_id)
            ]
            loaded_pitches = self._ledger.read().filter(~col("load").isin(failed_loads))
            accepted = accepted.join(loaded_pitches, "pitch_id", "left_anti")
        new_rows = materialize(accepted)
        load_id = uuid.uuid4().hex
        if new_rows.row_count or not self.table.exists():
            self._ledger.append(
                new_rows.frame.select("pitch_id", lit(load_id).alias("load")), load_id
            )
            self.table.insert(new_rows.frame, "pitch_id", load_id)
        logger.info("Appended %d rows to %s", new_rows.row_count, TABLE_NAME)
        return new_rows.row_count


def _quarantine_incomplete_rows(
    inputs: DataFrame, baselines: Materialized, quarantine: StoredTable
) -> DataFrame:
    """Return complete rows; overwrite the quarantine with the rest, listing missing columns."""
    source_columns = {name: DIFF_FEATURES.get(name, name) for name in TABLE_MEASURES}
    is_complete = all_not_null(*source_columns.values())
    null_checks = (
        when(col(source).isNull(), name) for name, source in source_columns.items()
    )
    missing_columns = array_compact(array(*null_checks)).alias("missing_columns")
    quarantine.replace(inputs.filter(~is_complete).select("pitch_id", missing_columns))
    return with_features(inputs.filter(is_complete), baselines).select(
        "pitch_id", *TABLE_MEASURES
    )


def _select_inputs(pitches: DataFrame, run_values: DataFrame) -> DataFrame:
    """Select only the columns needed to derive the table's measures."""
    run_value = col("target").alias("delta_run_value")
    required_columns = dict.fromkeys([*FEATURE_SOURCE_COLUMNS, *_TRACKED_MEASURES])
    return with_target(pitches, run_values).select(*required_columns, run_value)
