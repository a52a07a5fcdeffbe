import random

from moundline.operators.frames import create_literal_df
from moundline.operators.kmeans import fit_k_means
from tests.support.compare import assert_same_rows


def make_points(spark, coordinates):
    return create_literal_df(spark, coordinates, "x double, y double")


def test_finds_separated_clusters_regardless_of_partitioning(spark):
    rng = random.Random(4)
    sizes_by_centroid = {(-2, 0): 50, (2, 2): 100, (2, -2): 150}
    points = make_points(
        spark,
        [
            (rng.gauss(x, 0.2), rng.gauss(y, 0.2))
            for (x, y), size in sizes_by_centroid.items()
            for _ in range(size)
        ],
    )
    assignments_df, clusters = fit_k_means(points, ["x", "y"], 3, seed=1)
    assert {
        tuple(map(round, centroid)): size for size, centroid in clusters
    } == sizes_by_centroid
    assert_same_rows(
        fit_k_means(points.repartition(5), ["x", "y"], 3, seed=1)[0], assignments_df
    )


def test_creates_one_cluster_per_distinct_point_when_fewer_than_k(spark):
    points = make_points(spark, [(0.0, 0.0), (0.0, 0.0), (0.001, 0.0), (1.0, 1.0)])
    assignments_df, clusters = fit_k_means(points, ["x", "y"], 8, seed=1)
    assert sorted(cluster.size for cluster in clusters) == [1, 1, 2]
    assert assignments_df.filter("distance > 0").isEmpty()
