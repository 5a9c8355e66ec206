"""Find the county whose boundary contains a point.

The map is cut into cells, flat and wide. Each cell lists the counties that reach into it,
each with its boundary edges of that height. A point then looks at one cell only: it is
inside a county if an odd number of those edges lies to its right. Holes and separate
pieces need no care of their own.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hazardlens.functions.columns import compose_fips
from hazardlens.functions.geometry import EARTH_RADIUS

CELL_WIDTH = 30_000.0
CELL_HEIGHT = 2_000.0


def _cell(position: Column, size: float) -> Column:
    return F.floor(position / F.lit(size))


def boundary_cells(boundaries: DataFrame) -> DataFrame:
    """One row per cell: row, col and counties, an array of (county_fips, edges)."""
    rings = boundaries.select("county_fips", F.explode(F.flatten("geometry.parts")).alias("ring"))
    edges = rings.select("county_fips", F.explode(F.arrays_zip(
        F.slice("ring", 1, F.size("ring") - 1).alias("a"), F.slice("ring", 2, F.size("ring")).alias("b"))).alias("e")).select(
        "county_fips", F.col("e.a.x").alias("ax"), F.col("e.a.y").alias("ay"),
        F.col("e.b.x").alias("bx"), F.col("e.b.y").alias("by")).where("ay != by")
    in_rows = edges.withColumn("row", F.explode(F.sequence(
        _cell(F.least("ay", "by"), CELL_HEIGHT), _cell(F.greatest("ay", "by"), CELL_HEIGHT))))
    strips = in_rows.groupBy("county_fips", "row").agg(
        F.collect_list(F.struct("ax", "ay", "bx", "by")).alias("edges"),
        F.min(F.least("ax", "bx")).alias("left"), F.max(F.greatest("ax", "bx")).alias("right"))
    return (strips.withColumn("col", F.explode(F.sequence(_cell(F.col("left"), CELL_WIDTH), _cell(F.col("right"), CELL_WIDTH))))
            .groupBy("row", "col").agg(F.collect_list(F.struct("county_fips", "edges")).alias("counties")))


def containing_county(points: DataFrame, boundaries: DataFrame, x: str = "x", y: str = "y") -> DataFrame:
    """Add ``located_fips``: the smallest county_fips whose boundary contains the point, null if none does.

    Points are in the metres of the boundaries; a null coordinate lies in no county."""
    def right_of_point(e: Column) -> Column:
        crossing = e["ax"] + (F.col(y) - e["ay"]) * (e["bx"] - e["ax"]) / (e["by"] - e["ay"])
        return ((e["ay"] > F.col(y)) != (e["by"] > F.col(y))) & (F.col(x) < crossing)

    inside = F.filter("counties", lambda c: F.size(F.filter(c["edges"], right_of_point)) % 2 == 1)
    return (points.withColumn("row", _cell(F.col(y), CELL_HEIGHT)).withColumn("col", _cell(F.col(x), CELL_WIDTH))
            .join(boundary_cells(boundaries), ["row", "col"], "left")
            .withColumn("located_fips", F.array_min(F.transform(inside, lambda c: c["county_fips"])))
            .drop("row", "col", "counties"))


def located_event_counties(events: DataFrame, boundaries: DataFrame) -> DataFrame:
    """The county that contains each event's begin point, beside the one that its codes name.

    Events without a begin point are left out."""
    lat, lon = F.col("BEGIN_LAT"), F.col("BEGIN_LON")
    on_map = (lat > -90) & (lat < 90)
    points = events.where(lat.isNotNull() & lon.isNotNull()).select(
        "EVENT_ID", "CZ_TYPE", compose_fips("STATE_FIPS", "CZ_FIPS").alias("coded_fips"),
        F.when(on_map, F.radians(lon) * EARTH_RADIUS).alias("x"),
        F.when(on_map, F.log(F.tan(F.lit(math.pi / 4) + F.radians(lat) / 2)) * EARTH_RADIUS).alias("y"))
    return containing_county(points, boundaries).select(
        "EVENT_ID", "CZ_TYPE", "coded_fips", "located_fips",
        F.coalesce(F.col("coded_fips") == F.col("located_fips"), F.lit(False)).alias("agrees"))
