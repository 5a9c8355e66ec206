"""Points in counties, and intervals of the severity fit, on shapes and values made up for the tests."""

from __future__ import annotations

import math
import random

import numpy as np
import pytest

from hazardlens.functions.geometry import GEOMETRY
from hazardlens.operators import bootstrap, locate, stats


def ring(*points):
    return [{"x": float(x), "y": float(y)} for x, y in (*points, points[0])]


def square(x, y, side):
    return ring((x, y), (x + side, y), (x + side, y + side), (x, y + side))


def test_points_with_holes_pieces_and_slanted_borders(spark):
    shapes = [("01001", [[square(0, 0, 100_000), square(40_000, 40_000, 20_000)], [square(200_000, -50_000, 10_000)]]),
              ("01003", [[square(40_000, 40_000, 20_000)]]),
              ("01005", [[ring((-90_000, -90_000), (-10_000, -70_000), (-60_000, 55_000))]])]
    boundaries = spark.createDataFrame([(c, ("MultiPolygon", 3857, parts)) for c, parts in shapes],
                                       f"county_fips string, geometry {GEOMETRY.simpleString()}")
    rng = random.Random(3)
    points = [(i, rng.uniform(-100_000, 220_000), rng.uniform(-100_000, 110_000)) for i in range(3000)]

    def expected(x, y):
        def within(left, low, side):
            return left < x < left + side and low < y < low + side
        if within(40_000, 40_000, 20_000):
            return "01003"
        if within(0, 0, 100_000) or within(200_000, -50_000, 10_000):
            return "01001"
        corners = [(-90_000, -90_000), (-10_000, -70_000), (-60_000, 55_000)]
        turns = [(bx - ax) * (y - ay) - (by - ay) * (x - ax)
                 for (ax, ay), (bx, by) in zip(corners, corners[1:] + corners[:1])]
        return "01005" if min(turns) > 0 else None

    got = locate.containing_county(spark.createDataFrame([*points, (-1, None, None)], "i int, x double, y double"), boundaries)
    found = {r.i: r.located_fips for r in got.collect()}
    assert len(found) == 3001 and found.pop(-1) is None
    assert found == {i: expected(x, y) for i, x, y in points}


def test_events_against_their_codes(spark):
    boundaries = spark.createDataFrame([("01001", ("Polygon", 3857, [[square(0, 0, 200_000)]]))],
                                       f"county_fips string, geometry {GEOMETRY.simpleString()}")
    events = spark.createDataFrame(
        [(1, "C", "1", "1", 1.0, 1.0), (2, "Z", "1", "9", 1.0, 1.0), (3, "C", "1", "1", -5.0, 1.0),
         (4, "C", "x", None, 90.0, 1.0), (5, "C", "1", "1", None, 1.0)],
        "EVENT_ID long, CZ_TYPE string, STATE_FIPS string, CZ_FIPS string, BEGIN_LAT double, BEGIN_LON double")
    assert [tuple(r) for r in sorted(locate.located_event_counties(events, boundaries).collect())] == [
        (1, "C", "01001", "01001", True), (2, "Z", "01009", "01001", False), (3, "C", "01001", None, False),
        (4, "C", "99999", None, False)]


def test_resampled_fits_match_the_plain_fit(spark):
    rng = np.random.default_rng(5)
    rows = [(f"{c:05d}", float(v)) for c in range(12) for v in 3 * rng.weibull(0.7, 1 + c % 4)]
    sample = spark.createDataFrame(rows, "county_fips string, intensity double")
    fits = bootstrap.resampled_fits(sample, resamples=3, seed=8)
    drawn = bootstrap.drawn_counties(sample, "intensity", 8, 3).collect()
    for i in range(3):
        values = [(math.exp(v),) for r in drawn for d, t in zip(r.draws, r.times) if d == i for v in r.logs * int(t)]
        assert sum(t for r in drawn for d, t in zip(r.draws, r.times) if d == i) == 12
        fit = stats.fit_weibull(spark.createDataFrame(values, "intensity double")).first()
        assert tuple(fits[:, i]) == pytest.approx((fit["shape"], fit["scale"], fit["expected_severity"]), rel=1e-8)
    again = bootstrap.resampled_fits(sample.repartition(5), resamples=3, seed=8)
    assert np.allclose(fits, again, rtol=1e-12)


@pytest.mark.parametrize("rows", [[], [("01001", 2.0), ("01003", 2.0)]])
def test_nothing_to_fit_gives_null_limits(spark, rows):
    sample = spark.createDataFrame(rows, "county_fips string, intensity double")
    got = bootstrap.severity_interval(sample, stats.fit_weibull(sample), resamples=4).collect()
    assert [tuple(r) for r in got] == [(p, None, None, None, 0) for p in ("shape", "scale", "expected_severity")]
