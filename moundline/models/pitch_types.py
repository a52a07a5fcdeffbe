"""Impute missing or unknown pitch type labels.

One pitcher's changeup can look like another's sinker, so each pitch's features also include
pitcher-level aggregates. Those aggregates use no labels. The model is a linear discriminant
analysis (LDA) classifier, fitted from one aggregation and applied as a column expression.
"""

import math
from dataclasses import replace

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    avg,
    coalesce,
    col,
    expr,
    lit,
    stddev_pop,
    struct,
    trim,
    upper,
    when,
)

from moundline.operators.materialize import materialize
from moundline.operators.moments import Moments, compute_class_moments
from moundline.operators.scaling import Scale, scale_aggregates, build_scales
from moundline.operators.skew import attach
from moundline.pitching.pitches import (
    KNOWN_TYPES,
    all_not_null,
    deduplicate_pitches,
    season,
)
from moundline.schemas import MEASURES

_REQUIRED_MEASURES = ("start_speed", "ax", "az")
_HORIZONTAL_MEASURES = ("ax", "x0", "vx0")
_INPUT_FEATURES = (
    "speed_spread",
    *(f"{view}_{name}" for name in MEASURES for view in ("own", "usual")),
)

# Added to each feature's variance so constant or collinear features cannot cause a singular matrix.
_SHRINKAGE = 0.01


def predict_pitch_types(pitches: DataFrame) -> DataFrame:
    """Predict each measured pitch's type, holding out the latest labelled season as `test`."""
    is_labelled = col("pitch_type").isin(*KNOWN_TYPES)
    measured_df = pitches.filter(all_not_null(*_REQUIRED_MEASURES))
    deduplicated = materialize(
        deduplicate_pitches(
            measured_df, "pitcher_id", "pitcher_hand", "pitch_type", season(), *MEASURES
        ),
        latest=F.max(when(is_labelled, col("year"))),
        **scale_aggregates(MEASURES),
    )
    split = (
        when(is_labelled & (col("year") == lit(deduplicated.figures["latest"])), "test")
        .when(is_labelled, "train")
        .otherwise("unlabelled")
    )
    features_df = _with_input_features(
        deduplicated.frame, build_scales(deduplicated.figures, MEASURES)
    )
    class_moments = compute_class_moments(
        features_df.filter(split == "train"), "pitch_type", _INPUT_FEATURES
    )
    predicted_type = _most_likely_type(class_moments).alias("predicted_type")
    return features_df.select(
        "pitch_id", "pitch_type", split.alias("side"), predicted_type
    )


def _with_input_features(pitches: DataFrame, scales: dict[str, Scale]) -> DataFrame:
    """Add each pitch's standardized measures and their per-pitcher means.

    Horizontal measures are mirrored by the pitcher's most frequently recorded hand. Missing
    measures are imputed with the pitcher's mean, and null pitcher IDs form a single group.
    """
    scales = scales | {
        name: replace(scales[name], mean=0.0) for name in _HORIZONTAL_MEASURES
    }
    scaled_df = pitches.withColumns(
        {name: scale.standardize(col(name)) for name, scale in scales.items()}
    )
    is_left = (upper(trim("pitcher_hand")) == "L").cast("double")
    pitcher_stats_df = scaled_df.groupBy("pitcher_id").agg(
        avg(is_left).alias("left_share"),
        stddev_pop("start_speed").alias("speed_spread"),
        *(coalesce(avg(name), lit(0.0)).alias(f"mean_{name}") for name in MEASURES),
    )
    left_share = when(all_not_null("pitcher_id"), col("left_share")).otherwise(is_left)
    feature_columns = {}
    for name in MEASURES:
        sign = (
            when(left_share > 0.5, -1).otherwise(1)
            if name in _HORIZONTAL_MEASURES
            else lit(1)
        )
        feature_columns[f"own_{name}"] = sign * coalesce(name, f"mean_{name}")
        feature_columns[f"usual_{name}"] = sign * col(f"mean_{name}")
    return attach(scaled_df, materialize(pitcher_stats_df), ["pitcher_id"]).withColumns(
        feature_columns
    )


def _most_likely_type(class_moments: dict[str, Moments]) -> Column:
    """Return the most likely pitch type, assuming all types share one covariance matrix."""
    if not class_moments:
        return lit(None).cast("string")
    total = sum(moments.row_count for moments in class_moments.values())
    pooled_covariance = (
        sum(moments.products for moments in class_moments.values()) / total
    )
    pooled_covariance += _SHRINKAGE * np.eye(len(_INPUT_FEATURES))
    scores = []
    for pitch_type, moments in class_moments.items():
        weights = np.linalg.solve(pooled_covariance, moments.means)
        intercept = math.log(moments.row_count / total) - weights @ moments.means / 2
        terms = (
            f"{weight}D * {name}"
            for name, weight in zip(_INPUT_FEATURES, weights, strict=True)
        )
        score = expr(" + ".join([f"{intercept}D", *terms]))
        scores.append(struct(score.alias("score"), lit(pitch_type).alias("pitch_type")))
    return array_max(array(*scores))["pitch_type"]
