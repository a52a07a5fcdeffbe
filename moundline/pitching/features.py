"""Model features based on how each pitch differs from its pitcher's main fastball."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, try_element_at, when

from moundline.operators.materialize import Materialized, materialize
from moundline.operators.skew import GROUP_ROWS_COLUMN, attach
from moundline.pitching.baselines import (
    BASELINE_MEASURES,
    compute_daily_baselines,
    compute_season_baselines,
)
from moundline.pitching.pitches import (
    PITCHER_SEASON_KEY,
    all_not_null,
    mirror_by_handedness,
)
from moundline.pitching.targets import with_target

# Maps each difference feature to its source measure. A pitch contributes to its own fallback
# baseline, so a difference is null if and only if its measure is null.
DIFF_FEATURES = {"speed_diff": "start_speed", "az_diff": "az", "ax_diff": "ax"}

FEATURE_TABLE_COLUMNS = (
    "pitch_id",
    *PITCHER_SEASON_KEY,
    "ax",
    "x0",
    *BASELINE_MEASURES,
    *DIFF_FEATURES,
)

# Pitch columns needed to build the feature table.
FEATURE_SOURCE_COLUMNS = (
    "pitch_id",
    "pitcher_id",
    "pitcher_hand",
    "pitch_type",
    "game_date",
    "x0",
    *DIFF_FEATURES.values(),
)

# Inputs to the run-value model, in feature vector order.
FEATURES = (
    "speed_diff",
    "az_diff",
    "ax_diff",
    "start_speed",
    "x0",
    "z0",
    "ax",
    "az",
    "vx0",
    "vy0",
    "vz0",
)


def _diff_expressions() -> dict[str, Column]:
    return {
        "speed_diff": col("start_speed") - col("avg_fastball_speed"),
        "az_diff": col("az") - col("avg_fastball_az"),
        "ax_diff": F.abs(col("ax") - col("avg_fastball_ax")),
    }


def materialize_baselines(
    pitches: DataFrame, **count_conditions: Column
) -> Materialized:
    """Materialize the result of `compute_season_baselines` and measure its size for joins.

    `figures` holds the total `pitch_count` and the number of pitches matching each condition in
    `count_conditions`.
    """
    baselines = compute_season_baselines(pitches, **count_conditions).withColumnRenamed(
        "pitch_count", GROUP_ROWS_COLUMN
    )
    metric_columns = {"pitch_count": GROUP_ROWS_COLUMN} | {
        name: name for name in count_conditions
    }
    return materialize(
        baselines.select(
            *PITCHER_SEASON_KEY, *BASELINE_MEASURES, *metric_columns.values()
        ),
        **{
            name: coalesce(F.sum(column), lit(0))
            for name, column in metric_columns.items()
        },
    )


def with_features(
    pitches: DataFrame, baselines: Materialized | None = None
) -> DataFrame:
    """Mirror the pitches, join their season baselines and add the difference features.

    Baselines are computed from `pitches` by default. Passing them separately lets the caller
    filter rows and prune columns before the join.
    """
    baselines = baselines or materialize_baselines(pitches)
    return attach(
        mirror_by_handedness(pitches), baselines, PITCHER_SEASON_KEY
    ).withColumns(_diff_expressions())


def with_stored_features(
    pitches: DataFrame, career_baselines: Materialized
) -> DataFrame:
    """Like `with_features`, but use the output of `compute_career_baselines` on other pitches.

    `baseline_source` is `season` if the pitcher has a main fastball for that year, `maxima` if
    only the pitcher matches, and `none` for an unseen pitcher, whose differences are null.
    """
    main_fastball = try_element_at("seasons", col("year"))
    baseline_exprs = {
        baseline: coalesce(main_fastball[baseline], col("maxima")[measure])
        for baseline, measure in BASELINE_MEASURES.items()
    }
    source = when(main_fastball.isNotNull(), "season").when(
        all_not_null("maxima"), "maxima"
    )
    return (
        attach(mirror_by_handedness(pitches), career_baselines, ["pitcher_id"])
        .withColumns(baseline_exprs | {"baseline_source": source.otherwise("none")})
        .withColumns(_diff_expressions())
        .drop("seasons", "maxima")
    )


def with_point_in_time_features(pitches: DataFrame) -> DataFrame:
    """Like `with_features`, but use the main fastball as of the day before the game.

    There is no fallback if the season has no earlier fastball; `baseline_count` is then 0.
    """
    join_keys = ["pitcher_id", "game_date"]
    prior_baselines = (
        compute_daily_baselines(pitches)
        .select(*join_keys, "known.*")
        .withColumnsRenamed(
            {"pitch_type": "baseline_type", "pitch_count": "baseline_count"}
        )
    )
    features = attach(
        mirror_by_handedness(pitches), materialize(prior_baselines), join_keys
    ).withColumns(_diff_expressions())
    return features.fillna({"baseline_count": 0})


def with_features_and_target(
    pitches: DataFrame, run_values: DataFrame, baselines: Materialized | None = None
) -> DataFrame:
    """Add features and the run-value target to every pitch, keeping rows with nulls."""
    return with_features(
        with_target(pitches, run_values), baselines or materialize_baselines(pitches)
    )


def is_usable() -> Column:
    """Return whether a row from `with_target` is usable for training; needs no baselines."""
    return all_not_null(
        *(name for name in FEATURES if name not in DIFF_FEATURES), "target"
    )


def get_usable_pitches(
    pitches: DataFrame, run_values: DataFrame, baselines: Materialized | None = None
) -> DataFrame:
    """Return pitches with all features and a target. Baselines still come from all pitches."""
    usable_pitches = with_target(pitches, run_values).filter(is_usable())
    return with_features(usable_pitches, baselines or materialize_baselines(pitches))
