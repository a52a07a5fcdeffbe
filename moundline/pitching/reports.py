"""Season-level reports on pitchers, batters and pitch types."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    greatest,
    grouping_id,
    log2,
    row_number,
    try_divide,
    when,
)

from moundline.functions.outcomes import (
    OUTCOMES,
    is_legal_count,
    standardize_outcome,
    is_whiff,
)
from moundline.pitching.features import DIFF_FEATURES, with_features_and_target
from moundline.pitching.pitches import (
    KNOWN_TYPES,
    PITCH_FAMILIES,
    PITCHER_SEASON_KEY,
    all_not_null,
    deduplicate_pitches,
    season,
)
from moundline.pitching.targets import get_pitches_with_target, with_target

_HANDS = ("L", "R")


def summarize_arsenals(pitches: DataFrame, run_values: DataFrame) -> DataFrame:
    """Summarize the usage, shape and results of each pitch type per pitcher-season."""
    features_df = with_features_and_target(pitches, run_values)
    deduped_df = deduplicate_pitches(
        features_df.filter(all_not_null("pitcher_id", "game_date")),
        *PITCHER_SEASON_KEY,
        "pitch_type",
        "start_speed",
        "spin_rate",
        *DIFF_FEATURES,
        "target",
        is_whiff().cast("int").alias("whiff"),
    )
    pitch_count = count("*")
    return deduped_df.groupBy(*PITCHER_SEASON_KEY, "pitch_type").agg(
        pitch_count.alias("pitch_count"),
        (
            pitch_count
            / F.sum(pitch_count).over(Window.partitionBy(*PITCHER_SEASON_KEY))
        ).alias("usage_share"),
        avg("start_speed").alias("avg_speed"),
        *(avg(name).alias(f"avg_{name}") for name in ("spin_rate", *DIFF_FEATURES)),
        (100 * avg("target")).alias("run_value_per_100"),
        avg("whiff").alias("whiff_rate"),
    )


def rank_top_pitchers(
    pitches: DataFrame, run_values: DataFrame, top_n: int = 10, min_pitches: int = 50
) -> DataFrame:
    """Return each season's `top_n` pitchers by run value per 100 pitches; lower is better."""
    qualified_df = (
        get_pitches_with_target(pitches, run_values)
        .groupBy(*PITCHER_SEASON_KEY)
        .agg(
            count("*").alias("pitch_count"),
            F.sum("target").alias("run_value"),
            (100 * avg("target")).alias("run_value_per_100"),
        )
        .filter(col("pitch_count") >= min_pitches)
    )
    # Spark applies the top-N limit within each task before shuffling for this window.
    rank_window = Window.partitionBy("year").orderBy(
        F.round("run_value_per_100", 9), "pitcher_id"
    )
    return (
        qualified_df.withColumn("place", row_number().over(rank_window))
        .filter(col("place") <= top_n)
        .select(
            "year",
            "place",
            "pitcher_id",
            "pitch_count",
            "run_value",
            "run_value_per_100",
        )
    )


def compute_outcome_rates(pitches: DataFrame) -> DataFrame:
    """Compute the rate of each standard outcome by pitch type and legal count."""
    keys = ["pitch_type", "balls", "strikes"]
    outcome = standardize_outcome()
    outcome_category = (
        when(outcome.isin(*OUTCOMES), outcome).otherwise("other").alias("kind")
    )
    rates = (
        avg((col("kind") == name).cast("int")).alias(f"{name}_rate")
        for name in (*OUTCOMES, "other")
    )
    deduped_df = deduplicate_pitches(
        pitches.filter(is_legal_count()), *keys, outcome_category
    )
    return deduped_df.groupBy(*keys).agg(count("*").alias("pitch_count"), *rates)


def compute_platoon_totals(pitches: DataFrame, run_values: DataFrame) -> DataFrame:
    """Aggregate run value by season, pitch type and platoon matchup, with all subtotals.

    `totalled` is the grouping ID, a bitmask of the rolled-up dimensions: season (4), pitch type
    (2) and matchup (1). Pitches are pre-aggregated per pitcher so the cube expands fewer rows.
    """
    dimensions = ["year", "pitch_type", "matchup"]
    pitcher_hand = col("pitcher_hand")
    batter_hand = col("batter_hand")
    matchup = when(
        pitcher_hand.isin(*_HANDS) & batter_hand.isin(*_HANDS),
        when(pitcher_hand == batter_hand, "same").otherwise("opposite"),
    ).otherwise("unknown")
    target_df = with_target(pitches, run_values).withColumns(
        {"year": season(), "matchup": matchup}
    )
    pitcher_totals_df = (
        deduplicate_pitches(target_df, *dimensions, "pitcher_id", "target")
        .groupBy(*dimensions, "pitcher_id")
        .agg(
            count("*").alias("pitches"),
            count("target").alias("valued"),
            F.sum("target").alias("run_value"),
        )
    )
    totals_df = pitcher_totals_df.cube(*dimensions).agg(
        grouping_id().cast("int").alias("totalled"),
        F.sum("pitches").alias("pitch_count"),
        count_distinct("pitcher_id").alias("pitcher_count"),
        (100 * try_divide(F.sum("run_value"), F.sum("valued"))).alias(
            "run_value_per_100"
        ),
    )
    return totals_df.select(
        "totalled", *(name for name in totals_df.columns if name != "totalled")
    )


def compute_batter_discipline(pitches: DataFrame, run_values: DataFrame) -> DataFrame:
    """Compute plate discipline by batter, season and pitch family, excluding unknown outcomes."""
    pitch_type = col("pitch_type")
    outcome = col("outcome")
    family = coalesce(
        *(when(pitch_type.isin(*types), name) for name, types in PITCH_FAMILIES.items())
    )
    valid_df = with_target(pitches, run_values).filter(
        all_not_null("batter_id", "game_date")
        & pitch_type.isin(*KNOWN_TYPES)
        & outcome.isin(*OUTCOMES)
    )
    deduped_df = deduplicate_pitches(
        valid_df,
        "batter_id",
        season(),
        family.alias("family"),
        is_whiff().alias("whiff"),
        "target",
    )
    return deduped_df.groupBy("batter_id", "year", "family").agg(
        count("*").alias("pitch_count"),
        (count("whiff") / count("*")).alias("swing_rate"),
        avg(col("whiff").cast("int")).alias("whiff_rate"),
        (100 * avg("target")).alias("run_value_per_100"),
    )


def compute_mix_predictability(pitches: DataFrame) -> DataFrame:
    """Compute pitch type entropy in bits per pitcher-season, overall and conditional on the count.

    `best_guess_rate` is the accuracy of always predicting the most frequent type for the count.
    """
    pitch_type = col("pitch_type")
    valid_df = pitches.filter(
        all_not_null("pitcher_id", "game_date")
        & pitch_type.isin(*KNOWN_TYPES)
        & is_legal_count()
    )
    mix_by_count_df = (
        deduplicate_pitches(
            valid_df, "pitcher_id", season(), "balls", "strikes", pitch_type
        )
        .groupBy(*PITCHER_SEASON_KEY, "balls", "strikes")
        .agg(
            count("*").alias("pitches"),
            *(count_if(pitch_type == t).alias(t) for t in KNOWN_TYPES),
        )
    )

    def weighted_entropy(frequencies: list[Column], total: Column) -> Column:
        return sum(
            when(freq > 0, freq * log2(total / freq)).otherwise(0.0)
            for freq in frequencies
        )

    total_pitches = F.sum("pitches")
    weighted_count_entropy = weighted_entropy(
        [col(name) for name in KNOWN_TYPES], col("pitches")
    )
    return mix_by_count_df.groupBy(*PITCHER_SEASON_KEY).agg(
        total_pitches.alias("pitch_count"),
        (
            weighted_entropy([F.sum(name) for name in KNOWN_TYPES], total_pitches)
            / total_pitches
        ).alias("entropy"),
        (F.sum(weighted_count_entropy) / total_pitches).alias("entropy_given_count"),
        (F.sum(greatest(*KNOWN_TYPES)) / total_pitches).alias("best_guess_rate"),
    )
