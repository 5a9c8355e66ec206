"""Dissolving tracts, WKT round trips, reprojection and centroids on small shapes."""

from __future__ import annotations

import math
import os

import pytest
from pyspark.sql import functions as F

from hazardlens.functions import geometry as G
from hazardlens.operators import layers, shapes
from tests.conftest import data_root

SCHEMA = ("TRACTFIPS string, STCOFIPS string, POPULATION long, "
          "geometry struct<kind:string,srid:int,parts:array<array<array<struct<x:double,y:double>>>>>")
# Large offsets, as in Web Mercator metres.
X0, Y0 = 1_000_000.0, 4_000_000.0


def ring(points, clockwise=False):
    pts = [{"x": X0 + x, "y": Y0 + y} for x, y in points]
    if clockwise:
        pts = pts[::-1]
    return pts + [pts[0]]


def square(x, y, size=1.0, clockwise=False):
    return ring([(x, y), (x + size, y), (x + size, y + size), (x, y + size)], clockwise)


def poly(*rings):
    return {"kind": "Polygon", "srid": 3857, "parts": [list(rings)]}


def tracts_df(spark):
    rows = [
        # County 01001: a wide tract below two squares; their shared corner (1, 1)
        # lies inside the wide tract's top edge (a T-junction). Mixed orientation.
        ("01001000100", "01001", 10, poly(ring([(0, 0), (2, 0), (2, 1), (0, 1)]))),
        ("01001000200", "01001", 10, poly(square(0, 1, clockwise=True))),
        ("01001000300", "01001", 10, poly(square(1, 1))),
        # County 01003: eight squares around the enclave county 01005.
        *[(f"01003{i:06d}", "01003", 5, poly(square(10 + dx, dy, clockwise=(i % 2 == 0))))
          for i, (dx, dy) in enumerate([(0, 0), (1, 0), (2, 0), (0, 1), (2, 1), (0, 2), (1, 2), (2, 2)])],
        ("01005000100", "01005", 7, poly(square(11, 1))),
        # County 01007: a tract with an island far away, and a null geometry.
        ("01007000100", "01007", 3, poly(square(30, 0))),
        ("01007000200", "01007", 3, poly(square(40, 5, clockwise=True))),
        ("01007000300", "01007", 3, None),
        # County 01009: one tract whose own shape has a hole.
        ("01009000100", "01009", 3, poly(ring([(50, 0), (54, 0), (54, 4), (50, 4)]),
                                          square(51, 1, 2, clockwise=False))),
    ]
    return spark.createDataFrame(rows, SCHEMA)


def test_repeated_tract_rows_count_once(spark):
    base = tracts_df(spark)
    doubled = base.unionByName(base.where(F.col("TRACTFIPS").isin("01001000200", "01003000001")))
    once = {r.county_fips: r for r in shapes.dissolve(base).collect()}
    twice = {r.county_fips: r for r in shapes.dissolve(doubled).collect()}
    for county in ("01001", "01003"):
        assert (twice[county].polygons, twice[county].holes) == (once[county].polygons, once[county].holes)
        assert twice[county].area == pytest.approx(once[county].area, abs=1e-6)
        assert twice[county].perimeter == pytest.approx(once[county].perimeter, abs=1e-6)


@pytest.fixture(scope="module")
def boundaries(spark):
    rows = shapes.dissolve(tracts_df(spark)).collect()
    return {r.county_fips: r for r in rows}


def test_t_junction_edges_cancel(boundaries):
    b = boundaries["01001"]
    assert (b.polygons, b.holes) == (1, 0)
    assert b.geometry.kind == "Polygon"
    assert b.area == pytest.approx(4.0, abs=1e-6)
    assert b.perimeter == pytest.approx(8.0, abs=1e-6)


def test_enclave_becomes_hole(boundaries):
    ring_county = boundaries["01003"]
    assert (ring_county.polygons, ring_county.holes) == (1, 1)
    assert ring_county.area == pytest.approx(8.0, abs=1e-6)
    assert ring_county.perimeter == pytest.approx(16.0, abs=1e-6)
    assert boundaries["01005"].area == pytest.approx(1.0, abs=1e-6)


def test_island_gives_multipolygon_and_nulls_are_skipped(boundaries):
    b = boundaries["01007"]
    assert b.geometry.kind == "MultiPolygon"
    assert (b.polygons, b.holes) == (2, 0)
    assert b.area == pytest.approx(2.0, abs=1e-6)


def test_tract_hole_is_kept(boundaries):
    b = boundaries["01009"]
    assert (b.polygons, b.holes) == (1, 1)
    assert b.area == pytest.approx(12.0, abs=1e-6)


def test_rings_are_closed_and_shells_come_first(boundaries):
    for b in boundaries.values():
        for polygon in b.geometry.parts:
            for r in polygon:
                assert (r[0].x, r[0].y) == (r[-1].x, r[-1].y)
            shell_area = abs(_twice_area(polygon[0]))
            assert all(abs(_twice_area(h)) < shell_area for h in polygon[1:])


def _twice_area(r):
    return sum(a.x * b.y - b.x * a.y for a, b in zip(r, r[1:]))


def test_area_law_on_generated_tracts(spark):
    data_dir = os.path.join(data_root(), "sf0.01")
    tracts = spark.read.parquet(os.path.join(data_dir, "tract_shapes.parquet"))
    dissolved = shapes.dissolve(tracts).select("county_fips", "area")
    tract_area = (tracts.where(F.col("geometry").isNotNull())
                  .groupBy(F.col("STCOFIPS").alias("county_fips"))
                  .agg(F.sum(G.polygon_area("geometry")).alias("tract_area")))
    rows = dissolved.join(tract_area, "county_fips", "full").collect()
    assert rows
    for r in rows:
        assert r.area == pytest.approx(r.tract_area, rel=1e-9)


def test_shape_checks_flag_every_problem(spark):
    bad = [
        ("A1", "01001", 1, None),
        ("A2", "1001", 1, poly(square(0, 0))),
        ("A3", "01001", 1, {"kind": "Polygon", "srid": 4326, "parts": [[square(0, 0)]]}),
        ("A4", "01001", 1, {"kind": "Polygon", "srid": 3857, "parts": []}),
        ("A5", "01001", 1, {"kind": "Polygon", "srid": 3857, "parts": [[ring([(0, 0), (1, 0)])[:2]]]}),
        ("A6", "01001", 1, {"kind": "Polygon", "srid": 3857,
                            "parts": [[ring([(0, 0), (1, 0), (2, 0)])]]}),
        ("A7", "01001", 1, poly(square(0, 0))),
    ]
    got = {r.TRACTFIPS: r.problems for r in shapes.shape_problems(spark.createDataFrame(bad, SCHEMA)).collect()}
    assert got["A1"] == ["null_geometry"]
    assert got["A2"] == ["bad_county"]
    assert got["A3"] == ["bad_srid"]
    assert got["A4"] == ["empty"]
    assert got["A5"] == ["open_ring", "short_ring", "zero_area"]
    assert got["A6"] == ["zero_area"]
    assert "A7" not in got


def test_wkt_round_trip_is_exact(spark, boundaries):
    df = spark.createDataFrame([(k, b.geometry.asDict(recursive=True)) for k, b in boundaries.items()],
                               "county_fips string, " + SCHEMA.split(", ", 3)[3])
    back = df.select("county_fips", "geometry",
                     G.from_wkt(G.to_wkt("geometry"), F.col("geometry.srid")).alias("again"))
    for r in back.collect():
        assert r.geometry == r.again
    text = df.where(F.col("county_fips") == "01003").select(G.to_wkt("geometry")).first()[0]
    assert text.startswith("POLYGON ((") and text.count("), (") == 1


def test_reprojection_and_centroid(spark):
    r = 6378137.0
    df = spark.createDataFrame([("c", poly(square(0, 0, 2), square(0.5, 0.5, 1, clockwise=True)))],
                               "county_fips string, " + SCHEMA.split(", ", 3)[3])
    moved = df.select(G.mercator_to_lonlat("geometry").alias("g")).first().g
    v = moved.parts[0][0][0]
    assert moved.srid == 4326
    assert v.x == pytest.approx(math.degrees(X0 / r), abs=1e-9)
    assert v.y == pytest.approx(math.degrees(math.atan(math.sinh(Y0 / r))), abs=1e-9)
    # A square with a centred square hole keeps its centre.
    c = df.select(G.centroid("geometry").alias("c")).first().c
    assert (c.x, c.y) == (pytest.approx(X0 + 1, abs=1e-6), pytest.approx(Y0 + 1, abs=1e-6))


def test_off_centre_hole_moves_centroid(spark):
    # 4x4 square minus the unit square at its lower-left corner.
    df = spark.createDataFrame([("c", poly(square(0, 0, 4), square(0, 0, 1)))],
                               "county_fips string, " + SCHEMA.split(", ", 3)[3])
    c = df.select(G.centroid("geometry").alias("c")).first().c
    expected = (16 * 2 - 1 * 0.5) / 15
    assert c.x == pytest.approx(X0 + expected, abs=1e-6)
    assert c.y == pytest.approx(Y0 + expected, abs=1e-6)


def test_risk_layer_fills_missing_frequency_with_zero(spark, boundaries):
    b = spark.createDataFrame([(k, v.geometry.asDict(recursive=True)) for k, v in boundaries.items()],
                              "county_fips string, " + SCHEMA.split(", ", 3)[3])
    freq = spark.createDataFrame([("01001", 0.5, 0.39, 10, 20), ("99999", 1.0, 0.6, 20, 20)],
                                 "county_fips string, lambda_hat double, prob_at_least_one_event double, "
                                 "total_events long, years_observed long")
    rows = {r.county_fips: r for r in layers.county_risk_layer(b, freq).collect()}
    assert set(rows) == set(boundaries)
    assert rows["01001"].lambda_hat_rounded == 0.5
    assert rows["01003"].lambda_hat_rounded == 0.0 and rows["01003"].years_observed == 0
