"""Depot placement and service-area measures on small hand-made layouts."""

from __future__ import annotations

import math

import pytest

from hazardlens.operators import siting

GEO = "county_fips string, latitude double, longitude double, expected_annual_loss double, var_95 double, " \
      "lambda_hat double"


@pytest.fixture
def layout(spark):
    geo = spark.createDataFrame([
        ("01001", 30.0, -90.0, 2.0, 0.0, 0.1), ("01003", 32.0, -92.0, 6.0, 0.0, 0.1),
        ("01005", 40.0, -100.0, 0.0, 0.0, 0.0), ("01007", 42.0, -102.0, 0.0, 0.0, 0.0),
    ], GEO)
    assign = spark.createDataFrame([("01001", 0), ("01003", 0), ("01005", 1), ("01007", 1)],
                                   "county_fips string, depot_id int")
    return geo, assign


def test_depot_locations_weight_by_loss_and_list_every_depot(spark, layout):
    geo, assign = layout
    rows = {r.depot_id: r for r in siting.depot_locations(assign, geo, k=3).collect()}
    assert set(rows) == {0, 1, 2}
    assert rows[0].latitude == pytest.approx((2 * 30 + 6 * 32) / 8)
    assert rows[0].longitude == pytest.approx((2 * -90 + 6 * -92) / 8)
    # No loss served: the plain mean.
    assert (rows[1].latitude, rows[1].longitude) == (pytest.approx(41.0), pytest.approx(-101.0))
    assert rows[2].counties_served == 0 and rows[2].latitude is None and rows[2].avg_risk_per_county is None


def _km(lat1, lon1, lat2, lon2):
    p1, p2 = math.radians(lat1), math.radians(lat2)
    h = math.sin((p2 - p1) / 2) ** 2 + math.cos(p1) * math.cos(p2) * math.sin(math.radians(lon2 - lon1) / 2) ** 2
    return 2 * siting.EARTH_RADIUS_KM * math.asin(math.sqrt(h))


def test_load_balance_matches_direct_computation(spark, layout):
    geo, assign = layout
    depots = siting.depot_locations(assign, geo, k=2)
    rows = {r.depot_id: r for r in siting.depot_load_balance(assign, geo, depots).collect()}
    d0 = [_km(30, -90, 31.5, -91.5), _km(32, -92, 31.5, -91.5)]
    assert rows[0].counties == 2 and rows[0].loss_share == pytest.approx(1.0)
    assert rows[0].mean_distance_km == pytest.approx(sum(d0) / 2, rel=1e-9)
    assert rows[0].loss_weighted_distance_km == pytest.approx((2 * d0[0] + 6 * d0[1]) / 8, rel=1e-9)
    assert rows[0].max_distance_km == pytest.approx(max(d0), rel=1e-9)
    assert rows[1].loss_share == 0.0 and rows[1].loss_weighted_distance_km is None


def test_depot_points_are_lonlat_points(spark, layout):
    geo, assign = layout
    pts = {r.depot_id: r.geometry for r in siting.depot_points(siting.depot_locations(assign, geo, k=3)).collect()}
    assert pts[2] is None
    assert pts[1].kind == "Point" and pts[1].srid == 4326
    assert (pts[1].parts[0][0][0].x, pts[1].parts[0][0][0].y) == (pytest.approx(-101.0), pytest.approx(41.0))
