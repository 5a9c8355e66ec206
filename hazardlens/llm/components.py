"""Connected components of a graph that is too large for one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hazardlens.llm.common import written


def connected_components(links: DataFrame) -> DataFrame:
    """``links`` has columns a and b (long); returns id and component, the smallest id reachable.

    Alternates two steps that keep components whole: every node hands its smallest
    neighbour to its larger neighbours, then to its smaller ones. Trees flatten to stars
    in a number of rounds that grows with the logarithm of their size. Only ids with a
    link to another id are returned.
    """
    edges = (links.filter("a != b").select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v"))
             .distinct())
    edges = written(edges, "links")
    while True:
        ends = (edges.select(F.col("u").alias("id"), F.lit(1).alias("above"), F.lit(0).alias("below"))
                .unionByName(edges.select(F.col("v").alias("id"), F.lit(0).alias("above"), F.lit(1).alias("below"))))
        # All trees are stars when each id has one link upwards or only links downwards.
        if ends.groupBy("id").agg(F.sum("above").alias("above"), F.max("below").alias("below")).filter(
                "above + below > 1").isEmpty():
            return edges.select(F.col("u").alias("id"), F.col("v").alias("component"))
        both = edges.unionByName(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))
        least = both.groupBy("u").agg(F.min("v").alias("m")).select("u", F.least("u", "m").alias("m"))
        outward = (both.filter("v > u").join(least, "u").select(F.col("v").alias("u"), F.col("m").alias("v"))
                   .distinct())
        least = outward.groupBy("u").agg(F.min("v").alias("m"))
        inward = (outward.join(least, "u").select(F.col("v").alias("u"), F.col("m").alias("v"))
                  .unionByName(least.select("u", F.col("m").alias("v"))).filter("u != v").distinct())
        edges = written(inward, "links")
