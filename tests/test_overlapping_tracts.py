"""Dissolving tracts that overlap."""

from __future__ import annotations

import math
import random

import numpy as np
import pytest

from hazardlens.operators import shapes
from tests.test_geometry import SCHEMA, X0, Y0, poly, ring, square


def dissolved(spark, counties):
    rows = [(f"{county}{n:06d}", county, 1, shape) for county, tracts in counties.items() for n, shape in enumerate(tracts)]
    return {b.county_fips: b for b in shapes.dissolve(spark.createDataFrame(rows, SCHEMA)).collect()}


def test_shared_ground_counts_once(spark):
    frame = poly(ring([(0, 0), (9, 0), (9, 9), (0, 9)]), ring([(3, 3), (3, 6), (6, 6), (6, 3)]))
    found = dissolved(spark, {
        "01001": [poly(square(0, 0, 10)), poly(square(5, 5, 10, clockwise=True))],
        "01003": [poly(square(0, 0, 10)), poly(square(2, 2, 3))],  # one inside the other
        "01005": [poly(square(0, 0, 10)), poly(ring([(5, 0), (15, 0), (15, 10), (5, 10)]))],  # along a common line
        "01007": [frame, poly(square(4, 4, 4))],  # the second covers part of the first's hole
        "01009": [poly(ring([(0, 4), (10, 4), (10, 6), (0, 6)])), poly(ring([(4, 0), (6, 0), (6, 10), (4, 10)]))],
    })
    assert {k: (b.area, b.perimeter, b.polygons, b.holes) for k, b in found.items()} == {
        "01001": (pytest.approx(175), pytest.approx(60), 1, 0), "01003": (pytest.approx(100), pytest.approx(40), 1, 0),
        "01005": (pytest.approx(150), pytest.approx(50), 1, 0), "01007": (pytest.approx(76), pytest.approx(48), 1, 1),
        "01009": (pytest.approx(36), pytest.approx(40), 1, 0)}


def inside(path, x, y):
    """Which points of a raster lie in a closed path."""
    odd = np.zeros(x.shape, dtype=bool)
    for (xa, ya), (xb, yb) in zip(path, path[1:] + path[:1]):
        if ya != yb:
            odd ^= ((ya > y) != (yb > y)) & (x < xa + (y - ya) * (xb - xa) / (yb - ya))
    return odd


def test_random_overlaps_match_a_raster(spark):
    x, y = np.meshgrid(np.arange(-60, 160, 0.25) + 0.125, np.arange(-60, 160, 0.25) + 0.125)
    counties, covered = {}, {}
    for seed in range(25):
        rng = random.Random(seed)
        tracts, ground = [], np.zeros(x.shape, dtype=bool)
        for _ in range(2 + seed):
            cx, cy, n = rng.uniform(0, 100), rng.uniform(0, 100), rng.randint(3, 12)
            star = [(cx + math.cos(2 * math.pi * i / n) * r, cy + math.sin(2 * math.pi * i / n) * r)
                    for i, r in enumerate([rng.uniform(8, 50) for _ in range(n)])]
            if seed % 3 == 0:  # rectangles on a grid: many corners and borders coincide
                a, b, c, d = (10 * round(v / 10) for v in (cx, cx + rng.uniform(10, 50), cy, cy + rng.uniform(10, 50)))
                star = [(a, c), (b, c), (b, d), (a, d)]
            tracts.append(poly(ring(star)))
            ground |= inside(star, x, y)
        county = f"{seed + 1:05d}"
        counties[county], covered[county] = tracts, ground
    for county, b in dissolved(spark, counties).items():
        again = np.zeros(x.shape, dtype=bool)
        for rings in b.geometry.parts:
            for path in rings:
                again ^= inside([(p.x - X0, p.y - Y0) for p in path[:-1]], x, y)
        assert (again != covered[county]).mean() < 1e-4
        assert b.area == pytest.approx(covered[county].sum() / 16, rel=0.01)
