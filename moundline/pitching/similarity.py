"""Nearest-neighbour search for pitchers with similar main fastballs."""

from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_set, size

from moundline.operators.materialize import materialize
from moundline.operators.neighbours import NeighbourSearch
from moundline.operators.scaling import scale_aggregates, build_scales
from moundline.pitching.baselines import BASELINE_MEASURES, get_main_fastballs
from moundline.pitching.pitches import PITCHER_SEASON_KEY, all_not_null

# Round so fastballs that differ only by floating-point error map to the same point.
_DECIMALS = 9


def find_similar_seasons(pitches: DataFrame, num_neighbours: int = 5) -> DataFrame:
    """Find each pitcher-season's nearest neighbours among other pitchers, by speed and movement."""
    feature_cols = list(BASELINE_MEASURES)
    fastballs = materialize(
        get_main_fastballs(pitches)
        .select(*PITCHER_SEASON_KEY, *feature_cols)
        .filter(all_not_null(*feature_cols)),
        seasons=size(collect_set("year")),
        **scale_aggregates(feature_cols),
    )
    standardized_df = fastballs.frame.withColumns(
        {
            name: F.round(scale.standardize(col(name)), _DECIMALS)
            for name, scale in build_scales(fastballs.figures, feature_cols).items()
        }
    )
    search = NeighbourSearch(
        *PITCHER_SEASON_KEY, feature_cols, num_neighbours, fastballs.figures["seasons"]
    )
    return search.run(replace(fastballs, frame=standardized_df)).select(
        *PITCHER_SEASON_KEY,
        "place",
        *(
            col(f"neighbour.{name}").alias(f"similar_{name}")
            for name in PITCHER_SEASON_KEY
        ),
        "distance",
    )
