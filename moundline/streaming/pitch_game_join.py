"""Interval join of the pitch and game message streams, independent of arrival order.

Without a watermark, Spark's stream-stream join would keep both streams in state indefinitely and
match every pitch with every duplicate message for its game. Instead, time is bucketed into periods
of twice the join tolerance, so each message covers the end of one period and the start of the next.
All duplicates of a listing then reduce to two timestamps per period. Both sides are stored
partitioned by period, and a micro-batch reads only its own games in the affected periods. New
pitches are joined to all coverage windows of their games, and earlier pitches only to the windows
that the micro-batch has extended.
"""

from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    call_function,
    coalesce,
    col,
    collect_set,
    inline,
    lit,
    pmod,
    struct,
    unix_micros,
    when,
)

from moundline.games.messages import LISTING_COLUMNS, get_valid_messages
from moundline.operators.frames import create_empty_df
from moundline.operators.materialize import Materialized, checkpoint_df, materialize
from moundline.operators.skew import attach
from moundline.pitching.pitches import all_not_null
from moundline.sources.dated_folders import rebalance_by, overwrite_partitions
from moundline.sources.files import Folder
from moundline.sources.stored_table import StoredTable
from moundline.streaming.runner import StreamJob, get_load_name

_PITCH_COLUMNS = ("pitch_id", "game_pk", "pitcher_id", "loaded", "period")
_COVERAGE_KEYS = (*LISTING_COLUMNS, "period")
_JOIN_KEYS = ["game_pk", "period"]


def pitch_game_matches(
    pitches: DataFrame,
    messages: DataFrame,
    topic: str,
    output_path: str,
    tolerance: timedelta = timedelta(days=8),
) -> StreamJob:
    """Append each pitch once per listing of its game sent within `tolerance` of its `loaded_at`."""
    matches = StoredTable(pitches.sparkSession, f"{output_path}/matches")
    state_path = f"{output_path}/seen"

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        is_pitch = all_not_null("pitch_id")
        deduplicated = batch_df.groupBy(
            *dict.fromkeys(_PITCH_COLUMNS + _COVERAGE_KEYS)
        ).agg(_union_coverage().alias("cover"))
        incoming = _materialize_with_bounds(
            deduplicated.withColumn("batch_id", lit(batch_id))
        )
        previous_state = checkpoint_df(
            _read_previous_batches(incoming, state_path, batch_id)
        )
        old_pitches = previous_state.filter(is_pitch).select(*_PITCH_COLUMNS)
        new_pitches = incoming.frame.filter(is_pitch).join(
            old_pitches, "pitch_id", "left_anti"
        )
        new_coverage = incoming.frame.filter(~is_pitch)

        grouped_coverage = new_coverage.unionByName(
            previous_state.filter(~is_pitch)
        ).groupBy(*_COVERAGE_KEYS)
        previous_coverage = _union_coverage(col("batch_id") < batch_id).alias("before")
        listings = materialize(
            grouped_coverage.agg(_union_coverage().alias("now"), previous_coverage)
        )
        state_updates = rebalance_by(new_coverage.unionByName(new_pitches), "period")
        sorted_updates = state_updates.sortWithinPartitions(
            "period", "batch_id", "game_pk"
        )
        overwrite_partitions(sorted_updates, state_path, "period", "batch_id")
        matches.append(
            _find_new_matches(new_pitches, old_pitches, listings),
            get_load_name(batch_id),
        )

    tolerance_micros = tolerance // timedelta(microseconds=1)
    combined_stream = _assign_pitch_periods(pitches, tolerance_micros).unionByName(
        _build_coverage_windows(get_valid_messages(messages, topic), tolerance_micros),
        allowMissingColumns=True,
    )
    return StreamJob(combined_stream, write_batch, matches.read, output_path)


def _materialize_with_bounds(rows: DataFrame) -> Materialized:
    game_pk_bounds = array(F.min("game_pk"), F.max("game_pk"))
    return materialize(rows, periods=collect_set("period"), games=game_pk_bounds)


def _read_previous_batches(
    incoming: Materialized, path: str, batch_id: int
) -> DataFrame:
    """Read earlier micro-batches' state for the incoming games, without listing other periods."""
    spark = incoming.frame.sparkSession
    schema = incoming.frame.schema
    root = Folder(spark, path)
    partition_names = (f"period={period}" for period in incoming.figures["periods"])
    partition_paths = [
        f"{path}/{name}" for name in partition_names if root.child(name).exists()
    ]
    if not partition_paths:
        return create_empty_df(spark, schema)
    predicate = col("game_pk").between(*incoming.figures["games"]) & (
        col("batch_id") < batch_id
    )
    state = (
        spark.read.schema(schema)
        .option("basePath", path)
        .parquet(*partition_paths)
        .filter(predicate)
    )
    incoming_keys = materialize(incoming.frame.select(*_JOIN_KEYS).distinct())
    return attach(state, incoming_keys, _JOIN_KEYS, "left_semi")


def _period_index(timestamp_micros: Column, tolerance_micros: int) -> Column:
    period_length = lit(2 * tolerance_micros)
    return call_function(
        "div", timestamp_micros - pmod(timestamp_micros, period_length), period_length
    ).alias("period")


def _assign_pitch_periods(pitches: DataFrame, tolerance_micros: int) -> DataFrame:
    loaded_micros = unix_micros("loaded_at")
    return (
        pitches.filter(all_not_null("game_pk", "loaded_at"))
        .withColumns(
            {
                "loaded": loaded_micros,
                "period": _period_index(loaded_micros, tolerance_micros),
            }
        )
        .select(*_PITCH_COLUMNS)
    )


def _build_coverage_windows(games: DataFrame, tolerance_micros: int) -> DataFrame:
    """Emit two `cover` rows per message: a `since` bound in one period and `until` in the next."""
    sent_micros = unix_micros("msg_timestamp")
    null_bound = lit(None).cast("long")
    start = sent_micros - tolerance_micros
    end = sent_micros + tolerance_micros
    windows = (
        struct(
            _period_index(bound, tolerance_micros),
            struct(since.alias("since"), until.alias("until")).alias("cover"),
        )
        for bound, since, until in ((start, start, null_bound), (end, null_bound, end))
    )
    return games.select(*LISTING_COLUMNS, inline(array(*windows)))


def _union_coverage(condition: Column | None = None) -> Column:
    """Aggregate a period's coverage windows into their union, optionally filtered by `condition`."""
    coverage = col("cover") if condition is None else when(condition, col("cover"))
    return struct(
        F.min(coverage["since"]).alias("since"), F.max(coverage["until"]).alias("until")
    )


def _find_new_matches(
    new_pitches: DataFrame, old_pitches: DataFrame, listings: Materialized
) -> DataFrame:
    """Return the pitch-listing pairs that match for the first time in this micro-batch."""
    loaded_micros = col("loaded")

    def is_covered(coverage_column: str) -> Column:
        in_window = (loaded_micros >= col(f"{coverage_column}.since")) | (
            loaded_micros <= col(f"{coverage_column}.until")
        )
        return coalesce(in_window, lit(False))

    pairs = attach(new_pitches.select(*_PITCH_COLUMNS), listings, _JOIN_KEYS, "inner")
    extended_listings = materialize(listings.frame.filter(col("now") != col("before")))
    if extended_listings.row_count:
        pairs = pairs.unionByName(
            attach(old_pitches, extended_listings, _JOIN_KEYS, "inner").filter(
                ~is_covered("before")
            )
        )
    return pairs.filter(is_covered("now")).select(
        "pitch_id", "game_pk", "pitcher_id", *LISTING_COLUMNS[1:]
    )
