"""K-means clustering of pitches by speed and movement, ignoring pitch type labels."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from moundline.models.dataset import SEED
from moundline.operators.frames import create_literal_df
from moundline.operators.kmeans import fit_k_means
from moundline.operators.materialize import materialize
from moundline.operators.scaling import scale_aggregates, build_scales
from moundline.pitching.features import with_features
from moundline.pitching.pitches import all_not_null, deduplicate_pitches
from moundline.sources.stored_table import StoredTable

SHAPE_FEATURES = ("start_speed", "az", "speed_diff", "ax")


def cluster_pitch_shapes(
    pitches: DataFrame, centroids_table: StoredTable, num_clusters: int = 8
) -> DataFrame:
    """Return each measured pitch's cluster and distance to its centroid, in standard deviations.

    Centroids are written to `centroids_table` in their original units, with the cluster sizes.
    """
    shapes = materialize(
        deduplicate_pitches(
            with_features(pitches).filter(all_not_null(*SHAPE_FEATURES)),
            *SHAPE_FEATURES,
        ),
        **scale_aggregates(SHAPE_FEATURES),
    )
    scales = build_scales(shapes.figures, SHAPE_FEATURES)
    scaled_df = shapes.frame.withColumns(
        {name: scales[name].standardize(col(name)) for name in SHAPE_FEATURES}
    )
    assignments_df, clusters = fit_k_means(
        scaled_df, SHAPE_FEATURES, num_clusters, SEED
    )

    centroid_rows = [
        (
            cluster_id,
            size,
            *(
                scales[name].restore(value)
                for name, value in zip(SHAPE_FEATURES, centroid, strict=True)
            ),
        )
        for cluster_id, (size, centroid) in enumerate(clusters)
    ]
    schema = "cluster_id int, pitch_count bigint, " + ", ".join(
        f"{name} double" for name in SHAPE_FEATURES
    )
    centroids_table.replace(
        create_literal_df(pitches.sparkSession, centroid_rows, schema)
    )
    return assignments_df.select("pitch_id", "cluster_id", "distance")
