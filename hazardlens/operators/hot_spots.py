"""Groups of neighbouring counties with more severe episodes than chance would gather.

A county's group is itself and its nearest neighbours. How rare the group's total rate is shows
in random groups of the same size, drawn from all counties. Distances are compared block by
block, which suits thousands of counties; only each block's nearest candidates leave a task.
"""

from __future__ import annotations

import math
from functools import partial

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

NEIGHBOURS = 8
#: Counties at most so many kilometres farther than the last neighbour are neighbours too.
TIE_KM = 0.001
RADIUS_KM = 6371.0
BLOCK_ROWS = 2_000
#: Random groups for each group size; the error of a probability is then below 0.001.
DRAWS, DRAWS_PER_TASK = 1 << 19, 1 << 15


def _nearest_of_block(left: pd.DataFrame, right: pd.DataFrame, count: int) -> pd.DataFrame:
    """Candidates among ``right`` for each county of ``left``: its ``count`` nearest and all as near."""
    rates = right["rate"].to_numpy()
    lat, lon = (np.radians(right[c].to_numpy()) for c in ("latitude", "longitude"))
    found = []
    for county, y, x in zip(left["county_fips"], np.radians(left["latitude"]), np.radians(left["longitude"])):
        h = np.sin((lat - y) / 2) ** 2 + np.cos(y) * np.cos(lat) * np.sin((lon - x) / 2) ** 2
        km = 2 * RADIUS_KM * np.arcsin(np.sqrt(np.minimum(h, 1)))
        km[right["county_fips"].to_numpy() == county] = np.inf
        others = np.isfinite(km).sum()
        limit = np.partition(km, count - 1)[count - 1] if others >= count else np.finfo(float).max
        near = km <= limit + TIE_KM
        found.append(pd.DataFrame({"county_fips": county, "km": km[near], "rate": rates[near]}))
    return pd.concat(found) if found else pd.DataFrame({"county_fips": [], "km": [], "rate": []})


def neighbour_groups(rates: DataFrame, count: int = NEIGHBOURS) -> DataFrame:
    """Neighbours of each county in ``rates`` (county_fips, latitude, longitude, rate): an array of their rates."""
    blocks = max(1, math.ceil(rates.count() / BLOCK_ROWS))
    cut = rates.withColumn("block", F.pmod(F.xxhash64("county_fips"), F.lit(blocks)).cast("int"))
    others = F.explode(F.sequence(F.lit(0), F.lit(blocks - 1)))
    columns = [F.col(c).alias(c) for c in ("county_fips", "latitude", "longitude", "rate")]
    left = cut.select(*columns, F.col("block").alias("i"), others.alias("j")).groupBy("i", "j")
    right = cut.select(*columns, F.col("block").alias("j"), others.alias("i")).groupBy("i", "j")
    near = left.cogroup(right).applyInPandas(partial(_nearest_of_block, count=count),
                                             "county_fips string, km double, rate double")
    sorted_near = near.groupBy("county_fips").agg(F.array_sort(F.collect_list(F.struct("km", "rate"))).alias("near"))
    limit = F.when(F.size("near") > count, F.col("near")[count - 1]["km"] + TIE_KM)
    return sorted_near.select("county_fips", F.transform(
        F.filter("near", lambda n: limit.isNull() | (n["km"] <= limit)), lambda n: n["rate"]).alias("rates"))


def _random_totals(rates: np.ndarray, size: int, draws: int, seed: list[int]) -> np.ndarray:
    """Totals of random groups of ``size`` different counties."""
    rng = np.random.default_rng(seed)
    picks = np.empty((draws, 0), dtype=np.int64)
    for taken in range(size):
        pick = rng.integers(0, len(rates) - taken, draws)
        for earlier in range(taken):  # in ascending order, each pick at or below moves it up by one
            pick += pick >= picks[:, earlier]
        picks = np.sort(np.column_stack([picks, pick]), axis=1)
    return rates[picks].sum(axis=1)


def _count_at_least(batches):
    for rows in batches:
        for size, task, rates, totals in zip(rows["size"], rows["task"], rows["rates"], rows["totals"]):
            drawn = np.sort(_random_totals(np.asarray(rates), size, DRAWS_PER_TASK, [size, task]))
            yield pd.DataFrame({"size": size, "total": totals, "above": len(drawn) - np.searchsorted(drawn, totals)})


def county_hot_spots(layer: DataFrame, centroids: DataFrame) -> DataFrame:
    """Mean rate of each county's group and the chance that a random group has as many episodes.

    Rates are compared at four decimal places. A county alone on the map has no neighbours and
    a chance of 1.
    """
    points = (centroids.join(layer.select("county_fips", "lambda_hat_rounded"), "county_fips")
              .select("county_fips", "latitude", "longitude", F.col("lambda_hat_rounded").alias("rate")))
    none = F.array().cast("array<double>")
    groups = (points.join(neighbour_groups(points), "county_fips", "left")
              .withColumn("rates", F.coalesce("rates", none))
              .withColumn("whole", F.concat("rates", F.array("rate")))
              .select("county_fips", "rate", F.size("rates").alias("neighbours"), F.size("whole").alias("size"),
                      F.aggregate("whole", F.lit(0.0), lambda s, r: s + r).alias("sum"),
                      F.aggregate("whole", F.lit(0).cast("long"), lambda s, r: s + F.rint(r * 1e4).cast("long")).alias("total"))
              .cache())
    # One array of all counties' rates: they are as many as the map has.
    everyone = groups.agg(F.array_sort(F.collect_list(F.rint(F.col("rate") * 1e4).cast("long"))).alias("rates"))
    tasks = DRAWS // DRAWS_PER_TASK
    work = (groups.groupBy("size").agg(F.collect_set("total").alias("totals")).crossJoin(everyone)
            .withColumn("task", F.explode(F.sequence(F.lit(0), F.lit(tasks - 1)))).repartition(tasks, "task"))
    chances = (work.mapInPandas(_count_at_least, "size int, total long, above long")
               .groupBy("size", "total").agg((F.sum("above") / float(DRAWS)).alias("p_value")))
    return groups.join(chances, ["size", "total"]).select(
        "county_fips", F.col("rate").alias("lambda_hat"), "neighbours",
        (F.col("sum") / F.col("size")).alias("group_mean"), "p_value")
