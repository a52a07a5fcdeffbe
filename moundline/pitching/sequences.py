"""Pitch sequence analysis within plate appearances and outings."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_position,
    avg,
    bool_and,
    coalesce,
    col,
    collect_list,
    concat_ws,
    count,
    count_if,
    element_at,
    floor,
    hypot,
    isnull,
    least,
    lit,
    size,
    sort_array,
    struct,
    try_divide,
    when,
)

from moundline.functions.outcomes import (
    MAX_STRIKES,
    STRIKE_OUTCOMES,
    is_legal_count,
    standardize_outcome,
    is_whiff,
)
from moundline.operators.materialize import checkpoint_df
from moundline.operators.ordered import (
    OrderedGroups,
    group_sum,
    lag_struct,
    preceding_count,
)
from moundline.pitching.pitches import (
    FASTBALL_TYPES,
    all_not_null,
    deduplicate_pitches,
    is_fastball,
)
from moundline.pitching.targets import with_target

_APPEARANCE_KEY = ("game_pk", "at_bat")
_PITCH_ORDER = ("pitch_number", "pitch_id")
_PAIR_KEY = ("pitcher_id", "previous_type", "next_type")
_LAST_PITCH_COLUMNS = ("pitcher_id", "batter_id", "event_type")
_COUNT_BASE = 10

# Distance in feet from the start of tracking (50 feet out) to the decision point and the plate.
_FLIGHT_FEET = {"release": 0.0, "decision": 26.2, "plate": 48.6}


def _build_ordered_groups(
    pitches: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    *columns: Column | str,
) -> OrderedGroups:
    """Group and order deduplicated pitches, dropping rows with a null group or sort key."""
    valid_df = pitches.filter(all_not_null(*keys, *order_by)).select(
        *keys, *order_by, *columns
    )
    return OrderedGroups.mostly_small(valid_df, keys, order_by, distinct=True)


def group_by_appearance(pitches: DataFrame, *columns: Column | str) -> OrderedGroups:
    """Group deduplicated pitches by plate appearance in pitch order, keeping `columns`."""
    return _build_ordered_groups(pitches, _APPEARANCE_KEY, _PITCH_ORDER, *columns)


def _is_consecutive_pitch() -> Column:
    prev_pitch_number = coalesce(col("before.pitch_number").cast("long"), lit(0))
    return col("pitch_number") == prev_pitch_number + 1


def _encode_count(balls: Column, strikes: Column) -> Column:
    """Encode a count as the digits of one long, which uses a quarter of a struct's sort memory."""
    return balls.cast("long") * _COUNT_BASE + strikes


def _count_after_pitch() -> Column:
    """Return the encoded count expected on the next pitch, or null if it cannot be determined."""
    outcome = standardize_outcome()
    balls = col("balls")
    strikes = col("strikes")
    return when(
        is_legal_count(),
        when(outcome == "ball", _encode_count(balls + 1, strikes))
        .when(outcome.isin(*STRIKE_OUTCOMES), _encode_count(balls, strikes + 1))
        .when(
            outcome == "foul",
            _encode_count(balls, least(strikes + 1, lit(MAX_STRIKES))),
        ),
    )


def find_count_inconsistencies(pitches: DataFrame) -> DataFrame:
    """Find pitches whose number or count is inconsistent with the previous pitch."""
    legal_count = when(is_legal_count(), _encode_count(col("balls"), col("strikes")))
    columns = [
        legal_count.alias("legal_count"),
        _count_after_pitch().alias("count_after"),
    ]
    appearance_groups = _build_ordered_groups(
        pitches, _APPEARANCE_KEY, _PITCH_ORDER, *columns
    ).with_columns(before=lag_struct("pitch_number", "count_after"))
    expected_count = when(
        col("before").isNull(), _encode_count(lit(0), lit(0))
    ).otherwise(col("before.count_after"))
    error_type = (
        when(~_is_consecutive_pitch(), "sequence_break")
        .when(isnull("legal_count"), "bad_count")
        .when(expected_count != col("legal_count"), "wrong_count")
    )
    expected_on_mismatch = when(col("problem") == "wrong_count", expected_count)
    return (
        appearance_groups.rows()
        .withColumn("problem", error_type)
        .filter(all_not_null("problem"))
        .select(
            "pitch_id",
            *_APPEARANCE_KEY,
            "pitch_number",
            "problem",
            floor(expected_on_mismatch / _COUNT_BASE)
            .cast("int")
            .alias("expected_balls"),
            (expected_on_mismatch % _COUNT_BASE).cast("int").alias("expected_strikes"),
        )
    )


def summarize_appearances(pitches: DataFrame, run_values: DataFrame) -> DataFrame:
    """Return each plate appearance's final pitcher, batter and event, pitch sequence and run value.

    Pitches are sorted in a small array per appearance, avoiding a window's partition-wide sort.
    """
    label = coalesce("pitch_type", lit("?")).alias("label")
    appearance_groups = group_by_appearance(
        with_target(pitches, run_values), *_LAST_PITCH_COLUMNS, label, "target"
    )
    pitch_number = col("pitch_number").cast("long")
    pitch_segment = struct(
        pitch_number.alias("number"),
        "pitch_id",
        (pitch_number + 1).alias("next_number"),
        lit(1).cast("long").alias("pitch_count"),
        col("label").alias("pitch_sequence"),
        col("target").alias("run_value"),
        lit(True).alias("unbroken"),
        *_LAST_PITCH_COLUMNS,
    )
    appearances_df = appearance_groups.aggregate(
        partial=[_concat_runs(pitch_segment)], merge=[_concat_runs(col("run"))]
    )
    has_no_gaps = (col("run.number") == 1) & col("run.unbroken")
    return appearances_df.select(
        *_APPEARANCE_KEY,
        *(
            f"run.{name}"
            for name in (
                *_LAST_PITCH_COLUMNS,
                "pitch_count",
                "pitch_sequence",
                "run_value",
            )
        ),
        (has_no_gaps & all_not_null("run.event_type")).alias("is_complete"),
    )


def _concat_runs(segment: Column) -> Column:
    """Aggregate pitch sequence segments, ordered by their first pitch, into one `run` struct."""
    segments = sort_array(collect_list(segment))
    num_boundaries = size(segments) - 1
    is_contiguous = F.slice(segments["number"], 2, num_boundaries) == F.slice(
        segments["next_number"], 1, num_boundaries
    )

    def get_last_value(name: str) -> Column:
        return element_at(segments, -1)[name].alias(name)

    def add_ignoring_nulls(acc: Column, value: Column) -> Column:
        return coalesce(coalesce(acc, lit(0.0)) + value, acc)

    return struct(
        F.min(segment["number"]).alias("number"),
        segments[0]["pitch_id"].alias("pitch_id"),
        get_last_value("next_number"),
        F.sum(segment["pitch_count"]).alias("pitch_count"),
        concat_ws("-", segments["pitch_sequence"]).alias("pitch_sequence"),
        aggregate(
            segments["run_value"], lit(None).cast("double"), add_ignoring_nulls
        ).alias("run_value"),
        (bool_and(segment["unbroken"]) & is_contiguous).alias("unbroken"),
        *map(get_last_value, _LAST_PITCH_COLUMNS),
    ).alias("run")


def _pair_consecutive_pitches(
    pitches: DataFrame, compare_cols: Sequence[str], *columns: str
) -> DataFrame:
    """Pair each pitch with the one directly preceding it in the appearance, stored as `before`.

    Both pitches must have the same pitcher and a non-null pitch type.
    """
    lag_cols = ("pitcher_id", "pitch_type", *compare_cols)
    type_exprs = {
        "previous_type": col("before.pitch_type"),
        "next_type": col("pitch_type"),
    }
    return (
        _build_ordered_groups(
            pitches, _APPEARANCE_KEY, _PITCH_ORDER, *lag_cols, *columns
        )
        .with_columns(before=lag_struct("pitch_number", *lag_cols))
        .rows()
        .filter(
            _is_consecutive_pitch() & (col("pitcher_id") == col("before.pitcher_id"))
        )
        .withColumns(type_exprs)
        .filter(all_not_null(*type_exprs))
    )


def summarize_pitch_pairs(pitches: DataFrame, run_values: DataFrame) -> DataFrame:
    """Summarize frequency, speed change and run value for each pitcher's pitch type transitions."""
    pairs_df = _pair_consecutive_pitches(
        with_target(pitches, run_values), ["start_speed"], "target"
    )
    pair_count = count("*")
    prev_type_total = F.sum(pair_count).over(
        Window.partitionBy("pitcher_id", "previous_type")
    )
    return pairs_df.groupBy(*_PAIR_KEY).agg(
        pair_count.alias("pair_count"),
        (pair_count / prev_type_total).alias("next_share"),
        avg(col("start_speed") - col("before.start_speed")).alias("avg_speed_change"),
        avg("target").alias("avg_run_value"),
    )


def _position_at(distance_ft: float) -> Column:
    """Return the (x, z) position after `distance_ft` of flight. Drag is untracked and ignored."""
    seconds = when(col("vy0") < 0, distance_ft / -col("vy0"))
    return struct(
        *(
            (
                col(start) + (col(velocity) + col(acceleration) * seconds / 2) * seconds
            ).alias(axis)
            for axis, start, velocity, acceleration in (
                ("x", "x0", "vx0", "ax"),
                ("z", "z0", "vz0", "az"),
            )
        )
    )


def compute_tunnels(pitches: DataFrame) -> DataFrame:
    """Compute the mean separation in feet of consecutive pitches, by pitcher and pitch type pair.

    A pair is deceptive if it is close at the batter's decision point and far apart at the plate.
    """
    positions_df = pitches.withColumns(
        {point: _position_at(feet) for point, feet in _FLIGHT_FEET.items()}
    )
    gap_exprs = {
        f"{point}_gap": hypot(
            *(col(point)[axis] - col("before")[point][axis] for axis in ("x", "z"))
        )
        for point in _FLIGHT_FEET
    }
    return (
        _pair_consecutive_pitches(positions_df, list(_FLIGHT_FEET))
        .withColumns(gap_exprs)
        .filter(all_not_null(*gap_exprs))
        .groupBy(*_PAIR_KEY)
        .agg(
            count("*").alias("pair_count"),
            *(avg(name).alias(name) for name in gap_exprs),
        )
    )


def summarize_times_through_order(
    pitches: DataFrame, run_values: DataFrame
) -> DataFrame:
    """Summarize each pitcher's results by the number of times a batter was faced in the game."""
    matchup_key = ["pitcher_id", "game_pk", "batter_id"]
    target_df = with_target(
        pitches.filter(all_not_null(*matchup_key, "at_bat")), run_values
    )
    appearances_df = checkpoint_df(
        deduplicate_pitches(
            target_df, *matchup_key, "at_bat", "target", is_whiff().alias("whiff")
        )
        .groupBy(*matchup_key, "at_bat")
        .agg(
            count("*").alias("pitches"),
            count("whiff").alias("swings"),
            count_if("whiff").alias("whiffs"),
            count("target").alias("valued"),
            F.sum("target").alias("run_value"),
        )
    )
    return (
        OrderedGroups.mostly_small(appearances_df, matchup_key, ["at_bat"])
        .with_columns(earlier=preceding_count())
        .rows()
        .groupBy("pitcher_id", (col("earlier") + 1).cast("int").alias("meeting"))
        .agg(
            count("*").alias("appearance_count"),
            F.sum("pitches").alias("pitch_count"),
            try_divide(F.sum("whiffs"), F.sum("swings")).alias("whiff_rate"),
            (100 * try_divide(F.sum("run_value"), F.sum("valued"))).alias(
                "run_value_per_100"
            ),
        )
    )


def compute_fatigue(
    pitches: DataFrame, run_values: DataFrame, pitches_per_stage: int = 15
) -> DataFrame:
    """Compute run value and fastball speed change from stage one, by pitcher and outing stage."""
    outing_groups = _build_ordered_groups(
        with_target(pitches, run_values),
        ["pitcher_id", "game_pk"],
        ["at_bat", *_PITCH_ORDER],
        array_position(lit(list(FASTBALL_TYPES)), col("pitch_type")).alias("fastball"),
        when(is_fastball(), col("start_speed")).alias("start_speed"),
        "target",
    ).with_columns(position=preceding_count())

    position = col("position")
    speed = col("start_speed")
    baseline_totals, baseline_speeds = {}, []
    for type_index, pitch_type in enumerate(FASTBALL_TYPES, start=1):
        matches_type = col("fastball") == type_index
        in_baseline = matches_type & (position < pitches_per_stage) & speed.isNotNull()
        baseline_totals[f"{pitch_type}_speed"] = group_sum(when(in_baseline, speed))
        baseline_totals[f"{pitch_type}_pitches"] = group_sum(when(in_baseline, 1))
        baseline_speeds.append(
            when(
                matches_type, col(f"{pitch_type}_speed") / col(f"{pitch_type}_pitches")
            )
        )

    return (
        outing_groups.with_columns(**baseline_totals)
        .rows()
        .groupBy(
            "pitcher_id",
            (floor(position / pitches_per_stage) + 1).cast("int").alias("stage"),
        )
        .agg(
            count_if(position % pitches_per_stage == 0).alias("outing_count"),
            count("*").alias("pitch_count"),
            avg(speed - coalesce(*baseline_speeds)).alias("avg_speed_change"),
            avg("target").alias("avg_run_value"),
        )
    )
