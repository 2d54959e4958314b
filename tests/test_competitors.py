"""Nearest competitors against comparing every pair of businesses."""

from __future__ import annotations

import math
import random

import pytest

from reviewlake.operators.competitors import near_pairs, nearest_competitors


def metres(a, b):
    (lat, lon), (other_lat, other_lon) = (map(math.radians, p) for p in (a, b))
    half = math.sin((other_lat - lat) / 2) ** 2 + math.cos(lat) * math.cos(other_lat) * math.sin((other_lon - lon) / 2) ** 2
    return math.floor(2 * 6_371_000 * math.asin(math.sqrt(min(1, half))) + .5)


def places(rng):
    """A dense town, one crowded address, both poles, the date line, and the rest of the world."""
    town = [(36.1 + rng.gauss(0, .02), -115.1 + rng.gauss(0, .02)) for _ in range(80)]
    poles = [(side * (90 - rng.random() / 100), rng.uniform(-180, 180)) for side in (1, -1) for _ in range(8)]
    line = [(rng.gauss(0, .01), side * (180 - rng.random() / 100)) for side in (1, -1) for _ in range(8)]
    world = [(math.degrees(math.asin(rng.uniform(-1, 1))), rng.uniform(-180, 180)) for _ in range(40)]
    return [*town, *[(36.1, -115.1)] * 30, *poles, *line, *world, (90.0, 0.0), (-90.0, 0.0), (0.0, 180.0), (0.0, -180.0)]


@pytest.mark.parametrize("seed", [1, 2, 3])
def test_equals_comparing_all_pairs(spark, seed):
    rng = random.Random(seed)
    where = {f"b{i:03}": p for i, p in enumerate(places(rng))}
    kinds = {b: set(rng.choices(["Food", "Bars", "Rare", ""], [9, 4, .4, 1], k=rng.randint(1, 3))) for b in where}
    unplaced = [("x1", None, 1.0), ("x2", 0.0, 0.0), ("x3", 91.0, 1.0), ("x4", 36.1, float("nan")), ("x5", 36.1, -180.5)]
    business = spark.createDataFrame([(b, *p) for b, p in where.items()] + unplaced,
                                     "business_id string, latitude double, longitude double")
    category = spark.createDataFrame([(b, k) for b, own in kinds.items() for k in [*own, *own]] + [(x[0], "Food") for x in unplaced]
                                     + [("b000", None)], "business_id string, category string")
    expected = {}
    for b, p in where.items():
        near = sorted((metres(p, q), c) for c, q in where.items() if c != b and (kinds[b] & kinds[c]) - {""})
        expected.update({(b, i): (c, d) for i, (d, c) in enumerate(near[:10], 1)})
    found = {(r.business_id, r.position): (r.competitor_id, r.distance_m) for r in nearest_competitors(business, category).collect()}
    assert found == expected


def test_no_businesses(spark):
    none = spark.createDataFrame([], "business_id string, latitude double, longitude double, category string")
    assert nearest_competitors(none, none.select("business_id", "category")).count() == 0


def test_few_pairs_leave_the_search(spark):
    rng = random.Random(4)
    business = spark.createDataFrame([(f"b{i:03}", 36.1 + rng.uniform(-.1, .1), -115.1 + rng.uniform(-.1, .1)) for i in range(600)],
                                     "business_id string, latitude double, longitude double")
    category = business.selectExpr("business_id", "'Food' AS category")
    assert 600 * 10 <= near_pairs(business, category).count() <= 600 * 25
