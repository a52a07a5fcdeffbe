"""Query entry points that build pitch tables and reports from the tables in a data directory."""

from pyspark.sql import DataFrame, SparkSession

from moundline.pitching import (
    baselines,
    count_chain,
    intervals,
    matchups,
    opponents,
    quality,
    reports,
    scouting,
    sequences,
    similarity,
    strike_zone,
    trends,
)
from moundline.pitching.features import (
    DIFF_FEATURES,
    FEATURE_TABLE_COLUMNS,
    with_features,
    with_point_in_time_features,
)
from moundline.pitching.targets import with_target
from moundline.session import new_workspace_path
from moundline.sources.stored_table import KeyedTable
from moundline.sources.tables import (
    read_pitches,
    read_pitches_and_run_values,
    read_table,
)


def run_value_target(spark: SparkSession, data_dir: str) -> DataFrame:
    """Look up each pitch's run value by event and count, falling back to its standard outcome."""
    target_df = with_target(*read_pitches_and_run_values(spark, data_dir))
    return target_df.select(
        "pitch_id", "outcome", "delta_run_exp", "delta_run_exp_des", "target"
    )


def pitch_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build pitch features, mirrored by handedness and relative to the pitcher's main fastball."""
    return with_features(read_pitches(spark, data_dir)).select(*FEATURE_TABLE_COLUMNS)


def point_in_time_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build pitch features using fastball baselines from prior days only, to avoid data leakage."""
    features_df = with_point_in_time_features(read_pitches(spark, data_dir))
    return features_df.select(
        "pitch_id", "baseline_type", "baseline_count", *DIFF_FEATURES
    )


def fastball_baselines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize fastball types per pitcher-season and flag the main one."""
    return baselines.summarize_fastball_types(read_pitches(spark, data_dir))


def baseline_fallback(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each pitcher-season's baseline and whether it falls back to a career maximum."""
    return baselines.compute_season_baselines(read_pitches(spark, data_dir))


def baseline_hindsight(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure monthly lookahead bias: the gap between point-in-time and training baselines."""
    return baselines.compute_lookahead_bias(read_pitches(spark, data_dir))


def fastball_year_over_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute year-over-year changes in each main fastball, which shift all difference features."""
    return baselines.compute_yearly_changes(read_pitches(spark, data_dir))


def similar_fastballs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each pitcher-season's five nearest neighbours by fastball among other pitchers."""
    return similarity.find_similar_seasons(read_pitches(spark, data_dir))


def standardize_description_sql(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how the SQL function `standardize_description` maps each raw label in the data."""
    return quality.count_descriptions(read_pitches(spark, data_dir))


def pitch_measure_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each tracked measure per season: nulls, range, mean, median and spread."""
    return quality.profile_measures(read_pitches(spark, data_dir))


def run_value_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find labels and counts with no run value, so the lookup table can be extended."""
    return quality.find_missing_run_values(
        *read_pitches_and_run_values(spark, data_dir)
    )


def tracking_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find sensor readings that are outliers for the pitcher and pitch type."""
    return quality.find_outliers(read_pitches(spark, data_dir))


def late_pitch_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report which weekly runs missed late-arriving pitches and need a rerun."""
    return quality.summarize_late_arrivals(read_pitches(spark, data_dir))


def pitcher_hand_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find pitchers with missing or inconsistent handedness, which causes incorrect mirroring."""
    return quality.find_hand_conflicts(read_pitches(spark, data_dir))


def count_sequence_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find counts inconsistent with the previous pitch, which look up the wrong run value."""
    return sequences.find_count_inconsistencies(read_pitches(spark, data_dir))


def plate_appearances(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate pitches into plate appearances with their sequence, final event and run value."""
    return sequences.summarize_appearances(
        *read_pitches_and_run_values(spark, data_dir)
    )


def pitch_sequence_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the frequency and run value of each pitcher's pitch type transitions."""
    return sequences.summarize_pitch_pairs(
        *read_pitches_and_run_values(spark, data_dir)
    )


def pitch_tunnels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how far each pitcher's consecutive pitches diverge between release and the plate."""
    return sequences.compute_tunnels(read_pitches(spark, data_dir))


def times_through_order(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each pitcher's results by the number of times a batter was faced in the game."""
    return sequences.summarize_times_through_order(
        *read_pitches_and_run_values(spark, data_dir)
    )


def outing_fatigue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how each pitcher's speed and run value change as a game's pitch count rises."""
    return sequences.compute_fatigue(*read_pitches_and_run_values(spark, data_dir))


def pitcher_arsenal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the usage, shape and results of each pitch type per pitcher-season."""
    return reports.summarize_arsenals(*read_pitches_and_run_values(spark, data_dir))


def run_value_leaders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each season's top ten pitchers by run value per 100 pitches."""
    return reports.rank_top_pitchers(*read_pitches_and_run_values(spark, data_dir))


def outcome_rates_by_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute outcome rates by pitch type and count."""
    return reports.compute_outcome_rates(read_pitches(spark, data_dir))


def platoon_run_value_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate run value by season, pitch type and platoon matchup, with subtotals."""
    return reports.compute_platoon_totals(*read_pitches_and_run_values(spark, data_dir))


def batter_plate_discipline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each batter's swing and whiff rates on fastballs, breaking and off-speed pitches."""
    return reports.compute_batter_discipline(
        *read_pitches_and_run_values(spark, data_dir)
    )


def pitch_mix_predictability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the entropy of each pitcher's pitch mix, overall and conditional on the count."""
    return reports.compute_mix_predictability(read_pitches(spark, data_dir))


def pitcher_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each pitcher's season percentile ranks for speed, spin, whiff rate and run value."""
    return scouting.compute_percentiles(*read_pitches_and_run_values(spark, data_dir))


def statistic_stability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure each pitching statistic's year-over-year stability to separate signal from noise."""
    return scouting.compute_stability(*read_pitches_and_run_values(spark, data_dir))


def pitcher_projections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each pitcher's actual run value and its projection from the prior three seasons."""
    return scouting.project_run_values(*read_pitches_and_run_values(spark, data_dir))


def pitcher_workload(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each pitcher's rest days and trailing 7- and 28-day pitch counts."""
    return trends.compute_workload(read_pitches(spark, data_dir))


def velocity_drop_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find days when a pitcher's fastball speed fell well below their recent average."""
    return trends.detect_speed_drops(read_pitches(spark, data_dir))


def velocity_change_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Segment each pitcher's fastball speed into stable phases to locate sustained changes."""
    return trends.segment_speed_phases(read_pitches(spark, data_dir))


def count_outcome_chances(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each pitcher's strikeout, walk and ball-in-play probabilities from every count."""
    return count_chain.compute_outcome_probabilities(read_pitches(spark, data_dir))


def opponent_adjusted_run_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute opponent-adjusted pitcher and batter ratings per season."""
    return opponents.compute_adjusted_effects(
        *read_pitches_and_run_values(spark, data_dir)
    )


def run_value_intervals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a 95% bootstrap confidence interval for each pitcher's mean run value."""
    return intervals.compute_confidence_intervals(
        *read_pitches_and_run_values(spark, data_dir)
    )


def approx_distinct_matchups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert weekly sketches; estimate distinct pitchers, batters and matchups by week and season."""
    output_path = new_workspace_path(spark, "matchup-sketches")
    sketch_table = KeyedTable(
        spark, output_path, ["execution_date"], "year(execution_date)"
    )
    sketch_table.merge(matchups.build_weekly_sketches(read_pitches(spark, data_dir)))
    return matchups.estimate_week_and_season_counts(sketch_table.read())


def strike_zone_judgments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each pitch's plate location and classify the swing or call against the zone."""
    return strike_zone.with_zone_judgments(read_pitches(spark, data_dir))
