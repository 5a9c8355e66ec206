"""Dissolving tracts whose borders are slanted, split on one side only, or touch in a corner."""

from __future__ import annotations

import math
import random

import pytest

from hazardlens.operators import shapes
from tests.test_geometry import SCHEMA, X0, Y0, poly, ring


def mesh(seed: int, size: int, extra: bool):
    """Cells of a jittered grid; with ``extra``, every other cell has more vertices on its edges."""
    rng = random.Random(seed)
    at = {(i, j): (1000 * i + rng.uniform(-300, 300), 1000 * j + rng.uniform(-300, 300))
          for i in range(size + 1) for j in range(size + 1)}
    cells = []
    for i in range(size):
        for j in range(size):
            corners = [at[i, j], at[i + 1, j], at[i + 1, j + 1], at[i, j + 1]]
            path = []
            for (xa, ya), (xb, yb) in zip(corners, corners[1:] + corners[:1]):
                path.append((xa, ya))
                if extra and (i + j) % 2:
                    path.extend((xa + (xb - xa) * t, ya + (yb - ya) * t) for t in (0.3, 0.7))
            cells.append(path)
    border = ([at[i, 0] for i in range(size)] + [at[size, j] for j in range(size)]
              + [at[i, size] for i in range(size, 0, -1)] + [at[0, j] for j in range(size, 0, -1)])
    return cells, border


def area(path):
    return sum(xa * yb - xb * ya for (xa, ya), (xb, yb) in zip(path, path[1:] + path[:1])) / 2


@pytest.mark.parametrize("extra", [False, True])
def test_irregular_meshes_leave_only_their_border(spark, extra):
    rows, expected = [], {}
    for seed in range(12):
        cells, border = mesh(seed, 4 + seed, extra)
        county = f"{seed + 1:05d}"
        expected[county] = (area(border), sum(math.dist(a, b) for a, b in zip(border, border[1:] + border[:1])))
        rows += [(f"{county}{n:06d}", county, 1, poly(ring(c, clockwise=n % 3 == 0))) for n, c in enumerate(cells)]
    found = shapes.dissolve(spark.createDataFrame(rows, SCHEMA)).collect()
    assert len(found) == len(expected)
    for b in found:
        assert (b.polygons, b.holes) == (1, 0)
        assert (b.area, b.perimeter) == (pytest.approx(expected[b.county_fips][0], rel=1e-8),
                                         pytest.approx(expected[b.county_fips][1], rel=1e-8))


def test_hole_that_touches_its_shell_stays_a_hole(spark):
    # A square of side 4 with a diamond cut out whose lowest corner lies on the square's lower edge,
    # made of a left and a right tract; and the same with the corner in the square's own corner.
    left = ring([(0, 0), (2, 0), (1, 1), (2, 2), (2, 4), (0, 4)])
    right = ring([(2, 0), (4, 0), (4, 4), (2, 4), (2, 2), (3, 1)])
    whole = poly(ring([(0, 0), (4, 0), (4, 4), (0, 4)]), ring([(0, 0), (2, 1), (1, 2)]))
    rows = [("01001000100", "01001", 1, poly(left)), ("01001000200", "01001", 1, poly(right)),
            ("01003000100", "01003", 1, whole)]
    found = {b.county_fips: b for b in shapes.dissolve(spark.createDataFrame(rows, SCHEMA)).collect()}
    assert {k: (b.polygons, b.holes, b.area) for k, b in found.items()} == {
        "01001": (1, 1, pytest.approx(14.0)), "01003": (1, 1, pytest.approx(14.5))}
    shell = found["01001"].geometry.parts[0][0]
    assert {(p.x - X0, p.y - Y0) for p in shell} >= {(0, 0), (4, 0), (4, 4), (0, 4)}
