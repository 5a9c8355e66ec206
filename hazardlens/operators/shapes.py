"""Tract shapes: ingest, validation, and dissolving into county boundaries.

Dissolving takes three steps:

1. Every ring is oriented (shells counter-clockwise, holes clockwise) and cut into
   directed edges.
2. Edges with the same two end points cancel when they run in opposite directions,
   as those of neighbouring tracts do. Coordinates are compared as they are.
3. What is left of each county goes to a grouped pandas step. Edges are cut where they
   meet: at a neighbour's vertex (a T-junction), or where tracts overlap. Only pieces
   with ground on one side stay. They are stitched into rings; shells and holes are
   told apart by orientation, and each hole goes to the smallest shell containing it.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from hazardlens.functions.geometry import (
    GEOMETRY, WEB_MERCATOR, ring_twice_area, with_srid,
)
from hazardlens.operators.overlay import outline


def ingest_tracts(tracts: DataFrame) -> DataFrame:
    """Tract key, county key, population and geometry labelled Web Mercator."""
    return tracts.select("TRACTFIPS", "STCOFIPS", "POPULATION",
                         with_srid("geometry", WEB_MERCATOR).alias("geometry"))


CHECKS = ("bad_county", "bad_srid", "empty", "null_geometry", "open_ring", "short_ring", "zero_area")


def _problems() -> Column:
    """Sorted names of the checks that a tract fails.

    null_geometry; empty (no polygon, or a polygon without rings); short_ring
    (fewer than 4 vertices); open_ring (first and last vertex differ); zero_area
    (a shell with planar area 0); bad_srid (not 3857); bad_county (STCOFIPS not
    five digits).
    """
    g = F.col("geometry")
    parts = g["parts"]
    is_null = g.isNull()
    empty = ~is_null & ((F.coalesce(F.size(parts), F.lit(0)) <= 0)
                        | F.exists(parts, lambda p: F.coalesce(F.size(p), F.lit(0)) == 0))
    short = ~is_null & F.exists(parts, lambda p: F.exists(p, lambda r: F.size(r) < 4))
    open_ring = ~is_null & F.exists(parts, lambda p: F.exists(
        p, lambda r: (F.size(r) > 0) & ~F.element_at(r, 1).eqNullSafe(F.element_at(r, -1))))
    zero = ~is_null & F.exists(parts, lambda p: (F.size(p) > 0) & (ring_twice_area(p[0]) == 0))
    bad_srid = ~is_null & ~g["srid"].eqNullSafe(F.lit(WEB_MERCATOR))
    bad_county = ~F.coalesce(F.col("STCOFIPS").rlike(r"^[0-9]{5}$"), F.lit(False))
    flags = {
        "bad_county": bad_county, "bad_srid": bad_srid, "empty": empty, "null_geometry": is_null,
        "open_ring": open_ring, "short_ring": short, "zero_area": zero,
    }
    return F.filter(
        F.array(*[F.when(F.coalesce(flags[name], F.lit(False)), F.lit(name)) for name in CHECKS]),
        lambda x: x.isNotNull())


def shape_problems(tracts: DataFrame) -> DataFrame:
    """Every tract failing a check, with the sorted names of the failed checks."""
    return tracts.select("TRACTFIPS", "STCOFIPS", _problems().alias("problems")).where(F.size("problems") > 0)


def fit_tracts(tracts: DataFrame) -> DataFrame:
    """Tracts that pass every check and can be dissolved."""
    return tracts.where(F.size(_problems()) == 0)


def oriented_edges(tracts: DataFrame, key: str = "STCOFIPS") -> DataFrame:
    """Directed edges of all rings, shells counter-clockwise and holes clockwise."""
    polys = tracts.where(F.col("geometry").isNotNull()).select(
        F.col(key).alias("county_fips"), F.posexplode("geometry.parts").alias("poly", "rings"))
    rings = polys.select("county_fips", F.posexplode("rings").alias("ring_no", "ring"))
    twice = ring_twice_area(F.col("ring"))
    flip = ((F.col("ring_no") == 0) & (twice < 0)) | ((F.col("ring_no") > 0) & (twice > 0))
    oriented = rings.select("county_fips", F.when(flip, F.reverse("ring")).otherwise(F.col("ring")).alias("ring"))
    edges = oriented.select(
        "county_fips",
        F.explode(F.arrays_zip(F.slice("ring", 1, F.size("ring") - 1).alias("a"),
                               F.slice("ring", 2, F.size("ring")).alias("b"))).alias("e"))
    return edges.select(
        "county_fips",
        F.col("e.a.x").alias("ax"), F.col("e.a.y").alias("ay"),
        F.col("e.b.x").alias("bx"), F.col("e.b.y").alias("by"),
    ).where((F.col("ax") != F.col("bx")) | (F.col("ay") != F.col("by")))


def boundary_edges(edges: DataFrame) -> DataFrame:
    """Edges left after those that run both ways between the same two points cancel."""
    a = F.struct(F.col("ax").alias("x"), F.col("ay").alias("y"))
    b = F.struct(F.col("bx").alias("x"), F.col("by").alias("y"))
    left = (edges.groupBy("county_fips", F.least(a, b).alias("a"), F.greatest(a, b).alias("b"))
            .agg(F.sum(F.when(a < b, 1).otherwise(-1)).alias("cover"))
            .where(F.col("cover") != 0))
    start = F.when(F.col("cover") > 0, F.col("a")).otherwise(F.col("b"))
    end = F.when(F.col("cover") > 0, F.col("b")).otherwise(F.col("a"))
    return left.select("county_fips", start["x"].alias("ax"), start["y"].alias("ay"),
                       end["x"].alias("bx"), end["y"].alias("by"), F.abs("cover").alias("multiplicity"))


BOUNDARY_SCHEMA = T.StructType([
    T.StructField("county_fips", T.StringType()),
    T.StructField("geometry", GEOMETRY),
    T.StructField("area", T.DoubleType()),
    T.StructField("perimeter", T.DoubleType()),
    T.StructField("polygons", T.IntegerType()),
    T.StructField("holes", T.IntegerType()),
])


def _signed_twice_area(ring):
    x0, y0 = ring[0]
    s = 0.0
    for (xa, ya), (xb, yb) in zip(ring, ring[1:]):
        s += (xa - x0) * (yb - y0) - (xb - x0) * (ya - y0)
    return s


def _contains(ring, px, py):
    inside = False
    for (xa, ya), (xb, yb) in zip(ring, ring[1:]):
        if (ya > py) != (yb > py):
            xi = xa + (py - ya) * (xb - xa) / (yb - ya)
            if px < xi:
                inside = not inside
    return inside


def _simple_rings(ring):
    """Cut a closed ring wherever it comes back to a vertex, as where a hole touches its shell."""
    path, place = [], {}
    for p in ring:
        if p in place:
            at = place[p]
            yield [*path[at:], p]
            for q in path[at + 1:]:
                del place[q]
            del path[at + 1:]
        else:
            place[p] = len(path)
            path.append(p)


def _trace_rings(edges):
    """Closed rings from directed boundary edges; at a vertex with several exits the
    sharpest left turn is taken, which keeps touching rings apart."""
    out = {}
    for a, b in edges:
        out.setdefault(a, []).append(b)
    rings = []
    while out:
        start = next(iter(out))
        ring = [start]
        prev, cur = None, start
        while True:
            exits = out.get(cur)
            if not exits:
                raise ValueError(f"boundary does not close at {cur}")
            if len(exits) == 1 or prev is None:
                nxt = exits.pop(0) if prev is None else exits.pop()
            else:
                back = math.atan2(prev[1] - cur[1], prev[0] - cur[0])

                def turn(p):
                    return (back - math.atan2(p[1] - cur[1], p[0] - cur[0])) % (2 * math.pi) or 2 * math.pi
                best = min(range(len(exits)), key=lambda i: turn(exits[i]))
                nxt = exits.pop(best)
            if not exits:
                del out[cur]
            ring.append(nxt)
            prev, cur = cur, nxt
            if cur == start:
                break
        rings.extend(_simple_rings(ring))
    return rings


def _stitch(county: str, pdf: pd.DataFrame) -> dict:
    rings = _trace_rings(outline(pdf[["ax", "ay", "bx", "by"]].to_numpy(dtype=np.float64), pdf["multiplicity"].to_numpy()))
    shells, holes = [], []
    for r in rings:
        a2 = _signed_twice_area(r)
        (shells if a2 > 0 else holes).append((abs(a2) / 2, r))
    polys = [[s] for s in sorted(shells, key=lambda s: s[0])]
    for h_area, h in holes:
        (xa, ya), (xb, yb) = h[0], h[1]
        px, py = (xa + xb) / 2, (ya + yb) / 2
        owner = next((p for p in polys if _contains(p[0][1], px, py)), None)
        if owner is None:
            raise ValueError(f"hole of county {county} lies in no shell")
        owner.append((h_area, h))
    area = sum(s for s, _ in shells) - sum(h for h, _ in holes)
    perim = sum(math.hypot(xb - xa, yb - ya) for r in rings for (xa, ya), (xb, yb) in zip(r, r[1:]))
    parts = [[[{"x": x, "y": y} for x, y in ring] for _, ring in p] for p in polys]
    return {
        "county_fips": county,
        "geometry": {"kind": "Polygon" if len(parts) == 1 else "MultiPolygon", "srid": WEB_MERCATOR,
                     "parts": parts},
        "area": area, "perimeter": perim, "polygons": len(parts), "holes": len(holes),
    }


def _stitch_groups(pdf: pd.DataFrame) -> pd.DataFrame:
    row = _stitch(pdf["county_fips"].iloc[0], pdf)
    return pd.DataFrame([row])


def dissolve(tracts: DataFrame, key: str = "STCOFIPS") -> DataFrame:
    """One boundary per county: the union of its tracts' polygons, with area,
    perimeter and the number of polygons and holes. Ground that several tracts
    cover counts once. NULL geometries are skipped.

    A shape delivered twice for one county is the same area, so repeated
    (county, shape) rows are kept once before their edges are counted.
    """
    shaped = tracts.where(F.col("geometry").isNotNull()).dropDuplicates([key, "geometry"])
    edges = boundary_edges(oriented_edges(shaped, key))
    return edges.groupBy("county_fips").applyInPandas(_stitch_groups, BOUNDARY_SCHEMA)
