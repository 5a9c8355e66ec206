"""Geometry as a nested struct column, and expressions over it.

A shape is ``struct<kind, srid, parts>`` where ``parts`` is an array of polygons,
each an array of closed rings (shell first, then holes), each an array of
``struct<x, y>`` vertices. A point is the same struct with kind 'Point' and one
vertex. All functions here are higher-order Spark SQL expressions evaluated per
row on executors.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

from hazardlens.functions.columns import once

VERTEX = T.StructType([T.StructField("x", T.DoubleType()), T.StructField("y", T.DoubleType())])
GEOMETRY = T.StructType([
    T.StructField("kind", T.StringType()),
    T.StructField("srid", T.IntegerType()),
    T.StructField("parts", T.ArrayType(T.ArrayType(T.ArrayType(VERTEX)))),
])
WEB_MERCATOR = 3857
LONLAT = 4326
# Sphere radius of the Web Mercator projection, metres.
EARTH_RADIUS = 6378137.0


def col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def with_srid(geom, srid: int) -> Column:
    """Relabel the reference system without moving vertices; NULL stays NULL."""
    g = col(geom)
    return F.when(g.isNotNull(), g.withField("srid", F.lit(srid)))


def ring_twice_area(ring: Column) -> Column:
    """Twice the signed planar area of a closed ring (positive when counter-
    clockwise), with vertices shifted to the first one for precision."""
    x0, y0 = ring[0]["x"], ring[0]["y"]
    return F.aggregate(
        F.sequence(F.lit(1), F.greatest(F.size(ring) - 1, F.lit(1))),
        F.lit(0.0),
        lambda acc, i: acc + F.when(
            i < F.size(ring),
            (ring[i - 1]["x"] - x0) * (ring[i]["y"] - y0) - (ring[i]["x"] - x0) * (ring[i - 1]["y"] - y0),
        ).otherwise(F.lit(0.0)),
    )


def ring_length(ring: Column) -> Column:
    """Total edge length of a ring."""
    return F.aggregate(
        F.sequence(F.lit(1), F.greatest(F.size(ring) - 1, F.lit(1))),
        F.lit(0.0),
        lambda acc, i: acc + F.when(
            i < F.size(ring),
            F.hypot(ring[i]["x"] - ring[i - 1]["x"], ring[i]["y"] - ring[i - 1]["y"]),
        ).otherwise(F.lit(0.0)),
    )


def _fmt(v: Column) -> Column:
    # Casting a double to text gives a representation that parses back exactly.
    return v.cast("string")


def to_wkt(geom) -> Column:
    """WKT text: 'POLYGON ((x y, ...), (...))', 'MULTIPOLYGON (((...)), ((...)))' or
    'POINT (x y)', rings and vertices in stored order."""
    g = col(geom)

    def ring_text(r):
        return F.concat(F.lit("("), F.array_join(
            F.transform(r, lambda v: F.concat(_fmt(v["x"]), F.lit(" "), _fmt(v["y"]))), ", "), F.lit(")"))

    def poly_text(p):
        return F.concat(F.lit("("), F.array_join(F.transform(p, ring_text), ", "), F.lit(")"))

    polys = F.transform(g["parts"], poly_text)
    first_vertex = g["parts"][0][0][0]
    return (
        F.when(g.isNull(), F.lit(None).cast("string"))
        .when(g["kind"] == "Point",
              F.concat(F.lit("POINT ("), _fmt(first_vertex["x"]), F.lit(" "), _fmt(first_vertex["y"]), F.lit(")")))
        .when(g["kind"] == "Polygon", F.concat(F.lit("POLYGON "), polys[0]))
        .otherwise(F.concat(F.lit("MULTIPOLYGON ("), F.array_join(polys, ", "), F.lit(")")))
    )


def from_wkt(text, srid) -> Column:
    """Geometry struct from POLYGON, MULTIPOLYGON or POINT WKT; inverse of ``to_wkt``."""
    t = F.trim(col(text))
    kind = F.upper(F.regexp_extract(t, r"^([A-Za-z]+)", 1))
    body = F.trim(F.regexp_replace(t, r"^[A-Za-z]+\s*", ""))
    # Strip the outer parentheses of each level and split on the separators.
    multi_body = F.regexp_replace(F.regexp_replace(body, r"^\(\s*\(\s*\(", ""), r"\)\s*\)\s*\)$", "")
    poly_body = F.regexp_replace(F.regexp_replace(body, r"^\(\s*\(", ""), r"\)\s*\)$", "")
    point_body = F.regexp_replace(F.regexp_replace(body, r"^\(", ""), r"\)$", "")

    def vertex(s):
        xy = F.split(F.trim(s), r"\s+")
        return F.struct(xy[0].cast("double").alias("x"), xy[1].cast("double").alias("y"))

    def ring(s):
        return F.transform(F.split(s, r"\s*,\s*"), vertex)

    def polygon(s):
        return F.transform(F.split(s, r"\)\s*,\s*\("), ring)

    parts = (
        F.when(kind == "MULTIPOLYGON", F.transform(F.split(multi_body, r"\)\s*\)\s*,\s*\(\s*\("), polygon))
        .when(kind == "POLYGON", F.array(polygon(poly_body)))
        .when(kind == "POINT", F.array(F.array(F.array(vertex(point_body)))))
    )
    name = (F.when(kind == "MULTIPOLYGON", F.lit("MultiPolygon"))
            .when(kind == "POLYGON", F.lit("Polygon"))
            .when(kind == "POINT", F.lit("Point")))
    srid_col = srid if isinstance(srid, Column) else F.lit(srid)
    return F.when(t.isNotNull(), F.struct(name.alias("kind"), srid_col.cast("int").alias("srid"),
                                          parts.alias("parts")))


def mercator_to_lonlat(geom) -> Column:
    """Move every vertex from Web Mercator metres to degrees and label it 4326:
    lon = degrees(x / R), lat = degrees(atan(sinh(y / R)))."""
    g = col(geom)
    r = F.lit(EARTH_RADIUS)

    def move(v):
        return F.struct(F.degrees(v["x"] / r).alias("x"), F.degrees(F.atan(F.sinh(v["y"] / r))).alias("y"))

    parts = F.transform(g["parts"], lambda p: F.transform(p, lambda ring: F.transform(ring, move)))
    return F.when(g.isNotNull(), F.struct(g["kind"].alias("kind"), F.lit(LONLAT).alias("srid"),
                                          parts.alias("parts")))


def point(x, y, srid: int = LONLAT) -> Column:
    """Point geometry at (x, y); NULL when either is NULL."""
    xc, yc = col(x), col(y)
    v = F.struct(xc.cast("double").alias("x"), yc.cast("double").alias("y"))
    return F.when(xc.isNotNull() & yc.isNotNull(), F.struct(
        F.lit("Point").alias("kind"), F.lit(srid).alias("srid"), F.array(F.array(F.array(v))).alias("parts")))


def _ring_moments(ring: Column, x0: Column, y0: Column) -> Column:
    """Struct (a2, cx6, cy6): twice the signed area and the first moments (times 6)
    of a ring, relative to (x0, y0)."""
    def term(acc, i):
        xa, ya = ring[i - 1]["x"] - x0, ring[i - 1]["y"] - y0
        xb, yb = ring[i]["x"] - x0, ring[i]["y"] - y0
        cross = xa * yb - xb * ya
        return F.struct((acc["a2"] + cross).alias("a2"),
                        (acc["cx6"] + (xa + xb) * cross).alias("cx6"),
                        (acc["cy6"] + (ya + yb) * cross).alias("cy6"))

    zero = F.struct(F.lit(0.0).alias("a2"), F.lit(0.0).alias("cx6"), F.lit(0.0).alias("cy6"))
    return F.aggregate(F.sequence(F.lit(1), F.greatest(F.size(ring) - 1, F.lit(1))), zero,
                       lambda acc, i: F.when(i < F.size(ring), term(acc, i)).otherwise(acc))


def centroid(geom) -> Column:
    """Planar area-weighted centroid as struct(x, y): shells add, holes subtract
    (whatever their orientation) and every polygon counts. NULL for zero area."""
    g = col(geom)
    x0, y0 = g["parts"][0][0][0]["x"], g["parts"][0][0][0]["y"]

    def ring_contrib(ring, idx):
        def signed(m):
            # Shells count positively and holes negatively, whatever their orientation.
            sign = F.when(idx == 0, F.signum(m["a2"])).otherwise(-F.signum(m["a2"]))
            return F.struct((F.abs(m["a2"]) * F.when(idx == 0, 1.0).otherwise(-1.0)).alias("a2"),
                            (m["cx6"] * sign).alias("cx6"), (m["cy6"] * sign).alias("cy6"))

        return once(_ring_moments(ring, x0, y0), signed)

    zero = F.struct(F.lit(0.0).alias("a2"), F.lit(0.0).alias("cx6"), F.lit(0.0).alias("cy6"))

    def add(a, b):
        return F.struct((a["a2"] + b["a2"]).alias("a2"), (a["cx6"] + b["cx6"]).alias("cx6"),
                        (a["cy6"] + b["cy6"]).alias("cy6"))

    per_poly = F.transform(g["parts"], lambda p: F.aggregate(F.transform(p, ring_contrib), zero, add))

    def centre(tot):
        a3 = tot["a2"] * 3.0
        return F.when(g.isNotNull() & (tot["a2"] != 0),
                      F.struct((x0 + tot["cx6"] / a3).alias("x"), (y0 + tot["cy6"] / a3).alias("y")))

    return once(F.aggregate(per_poly, zero, add), centre)


def polygon_area(geom) -> Column:
    """Planar area: shells minus holes, summed over polygons."""
    g = col(geom)

    def poly_area(p):
        return F.aggregate(
            F.transform(p, lambda ring, idx: F.when(idx == 0, 1.0).otherwise(-1.0) * F.abs(ring_twice_area(ring)) / 2),
            F.lit(0.0), lambda a, b: a + b)

    return F.aggregate(F.transform(g["parts"], poly_area), F.lit(0.0), lambda a, b: a + b)


def perimeter(geom) -> Column:
    """Total length of all rings."""
    g = col(geom)
    return F.aggregate(
        F.transform(g["parts"], lambda p: F.aggregate(F.transform(p, ring_length), F.lit(0.0), lambda a, b: a + b)),
        F.lit(0.0), lambda a, b: a + b)

