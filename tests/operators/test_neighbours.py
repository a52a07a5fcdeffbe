import math
import random

import pytest

from moundline.operators.frames import create_literal_df
from moundline.operators.materialize import materialize
from moundline.operators.neighbours import NeighbourSearch
from tests.support.compare import assert_same_rows

NUM_NEIGHBOURS = 5


def scattered(chance):
    return [(chance.gauss(0, 1), chance.gauss(0, 1)) for _ in range(200)]


def crowded(chance):
    cluster = [(3 + chance.random() / 1e6, chance.random() / 1e6) for _ in range(60)]
    return [(0.5, 0.5)] * 100 + cluster + [(900.0, -900.0)] + scattered(chance)


def few(chance):
    return scattered(chance)[:4]


def brute_force_neighbours(points):
    for owner, item, *coords in points:
        candidates = (
            (math.dist(coords, other), o, i) for o, i, *other in points if o != owner
        )
        for rank, (distance, *neighbour) in enumerate(
            sorted(candidates)[:NUM_NEIGHBOURS], start=1
        ):
            yield owner, item, rank, *neighbour, distance


@pytest.mark.usefixtures("at_scale")
@pytest.mark.parametrize("layout", [scattered, crowded, few])
def test_finds_exact_nearest_neighbours_excluding_same_owner(spark, layout):
    points = [
        (*divmod(n, 3), *coords) for n, coords in enumerate(layout(random.Random(2)))
    ]
    materialized = materialize(
        create_literal_df(spark, points, "owner int, item int, x double, y double")
    )
    neighbours_df = NeighbourSearch(
        "owner", "item", ["x", "y"], NUM_NEIGHBOURS, most_per_owner=3
    ).run(materialized)
    assert_same_rows(
        neighbours_df.select(
            "owner", "item", "place", "neighbour.owner", "neighbour.item", "distance"
        ),
        list(brute_force_neighbours(points)),
    )
