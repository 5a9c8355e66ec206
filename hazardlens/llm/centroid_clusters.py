"""Exact k-means on integer vectors, with most distances ruled out by Ptolemy's inequality.

For any four points, d(x, c) * d(p, s) >= |d(x, p) * d(c, s) - d(x, s) * d(c, p)|. Each vector's
distances to a few fixed pivots are computed once and stored with it. In every round they give
a lower bound on its distance to each centroid; only centroids whose bound does not exceed the
best distance found are compared in full, on whole numbers. All results are exact and do not
depend on partitioning.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial
from itertools import combinations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hazardlens.llm.common import written

PIVOTS = 4
#: Bounds are lowered by this share of their terms, far more than their rounding errors.
SLACK = 1e-12
#: Components are smaller than this; squared distances of up to 128 components then fit a long.
LIMIT = 1 << 27
ASSIGNED = pa.schema([("vec_id", pa.int64()), ("cluster", pa.int32()), ("distance", pa.int64())])
SUMS = pa.schema([("cluster", pa.int32()), ("size", pa.int64()), ("sums", pa.list_(pa.int64()))])


def _matrix(column: pa.Array, dim: int, kind: type) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).astype(kind, copy=False).reshape(-1, dim)


def _lists(rows: np.ndarray) -> pa.Array:
    offsets = np.arange(len(rows) + 1, dtype=np.int32) * rows.shape[1]
    return pa.ListArray.from_arrays(pa.array(offsets), pa.array(rows.reshape(-1)))


def _squared(rows: np.ndarray, centre: np.ndarray) -> np.ndarray:
    away = rows - centre
    return np.einsum("ij,ij->i", away, away)


def _distances(rows: np.ndarray, points: np.ndarray) -> np.ndarray:
    """Distance of each row to each point."""
    away = np.empty((len(rows), len(points)))
    for number, point in enumerate(points):
        away[:, number] = np.sqrt(_squared(rows, point))
    return away


def _whole_vectors(batches: Iterator[pa.RecordBatch], dim: int, scale: int,
                   pivots: np.ndarray) -> Iterator[pa.RecordBatch]:
    """Scale, round down and keep complete vectors, and add their distances to the pivots."""
    for batch in batches:
        batch = batch.filter(pc.fill_null(pc.equal(pc.list_value_length(batch.column("vector")), dim), False))
        scaled = np.floor(_matrix(batch.column("vector"), dim, np.float64) * scale)
        fit = (np.abs(scaled) < LIMIT).all(axis=1)
        rows = scaled[fit].astype(np.int64)
        yield pa.record_batch([batch.column("vec_id").filter(pa.array(fit)), _lists(rows.astype(np.int32)),
                               _lists(_distances(rows, pivots))], names=["vec_id", "vector", "to_pivots"])


def _lower_bounds(to_pivots: np.ndarray, centres: np.ndarray, pivots: np.ndarray) -> np.ndarray:
    """Squared distance that each row has from each centre at least."""
    bounds = np.zeros((len(to_pivots), len(centres)))
    from_centres, between = _distances(centres, pivots), _distances(pivots, pivots)
    for p, s in combinations(range(len(pivots)), 2):
        if between[p, s]:
            one = np.outer(to_pivots[:, p], from_centres[:, s])
            other = np.outer(to_pivots[:, s], from_centres[:, p])
            np.maximum(bounds, (np.abs(one - other) - SLACK * (one + other)) / between[p, s], out=bounds)
    return bounds ** 2 * (1 - SLACK)


def nearest(rows: np.ndarray, to_pivots: np.ndarray, centres: np.ndarray,
            pivots: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Number of the nearest centre and squared distance to it; the smaller number wins ties."""
    bounds = _lower_bounds(to_pivots, centres, pivots)
    cluster = bounds.argmin(axis=1)
    guess, distance = cluster.copy(), _squared(rows, centres[cluster])
    for number, centre in enumerate(centres):
        open_ = np.flatnonzero((bounds[:, number] <= distance) & (guess != number))
        found = _squared(rows[open_], centre)
        closer = (found < distance[open_]) | ((found == distance[open_]) & (number < cluster[open_]))
        distance[open_[closer]], cluster[open_[closer]] = found[closer], number
    return cluster, distance


def _assigned(batches: Iterator[pa.RecordBatch], centres: np.ndarray, pivots: np.ndarray) -> Iterator[tuple]:
    for batch in batches:
        rows = _matrix(batch.column("vector"), centres.shape[1], np.int64)
        yield batch.column("vec_id"), rows, *nearest(
            rows, _matrix(batch.column("to_pivots"), len(pivots), np.float64), centres, pivots)


def _assign(batches: Iterator[pa.RecordBatch], **points: np.ndarray) -> Iterator[pa.RecordBatch]:
    for vec_id, _, cluster, distance in _assigned(batches, **points):
        yield pa.record_batch([vec_id, pa.array(cluster, pa.int32()), pa.array(distance)], schema=ASSIGNED)


def _sum_up(batches: Iterator[pa.RecordBatch], **points: np.ndarray) -> Iterator[pa.RecordBatch]:
    """Size and componentwise sum of each cluster's part in one partition."""
    centres = points["centres"]
    sums, sizes = np.zeros_like(centres), np.zeros(len(centres), dtype=np.int64)
    for _, rows, cluster, _ in _assigned(batches, **points):
        sizes += np.bincount(cluster, minlength=len(centres))
        for number in range(len(centres)):
            sums[number] += rows[cluster == number].sum(axis=0)
    yield pa.record_batch([pa.array(np.arange(len(centres)), pa.int32()), pa.array(sizes), _lists(sums)], schema=SUMS)


def cluster_vectors(vectors: DataFrame, k: int = 8, rounds: int = 10, dim: int = 64, scale: int = 1024,
                    salt: str = "3") -> tuple[DataFrame, DataFrame]:
    """Cluster the column ``embedding`` around k centroids.

    Each component x counts as floor(scale * x). The first centroids are the k vectors with the
    smallest SHA-256 of ``salt:vec_id``. Each round assigns every vector to its nearest centroid
    and moves each centroid to the mean of its vectors, rounded down; one without vectors stays.

    Returns (vec_id, cluster, distance) with the squared distance, one row per vector, and
    (cluster, centroid, cluster_inertia) with the distances summed up, one row per cluster that
    has vectors. Left out are vectors that are null, have another number of components than
    ``dim`` or hold null, NaN, infinity or a component whose scaled size is 2**27 or more.
    Repeated rows count each; a null vec_id comes last in the choice of first centroids. With
    fewer than k vectors, each is a first centroid. Without any, both tables are empty.
    """
    source = vectors.select(F.col("vec_id").cast("long"), F.col("embedding").alias("vector"))
    layout = "vec_id long, vector array<int>, to_pivots array<double>"

    def whole(pivots: np.ndarray) -> DataFrame:
        return source.mapInArrow(partial(_whole_vectors, dim=dim, scale=scale, pivots=pivots), layout)

    key = F.sha2(F.concat(F.lit(f"{salt}:"), F.col("vec_id").cast("string")).cast("binary"), 256)
    first = whole(np.zeros((0, dim), dtype=np.int64)).orderBy(key.asc_nulls_last(), "vector").limit(k).collect()
    centres = np.array([row["vector"] for row in first], dtype=np.int64).reshape(-1, dim)
    pivots = centres[:PIVOTS]
    rows = written(whole(pivots), "whole-vectors")
    if not len(centres):
        return (rows.select("vec_id", F.lit(0).alias("cluster"), F.lit(0).cast("long").alias("distance")),
                rows.select(F.lit(0).alias("cluster"), F.col("vector").cast("array<long>").alias("centroid"),
                            F.lit(0).cast("long").alias("cluster_inertia")))
    for _ in range(rounds):
        sums = (rows.mapInArrow(partial(_sum_up, centres=centres, pivots=pivots),
                                "cluster int, size long, sums array<long>")
                .groupBy("cluster").agg(F.sum("size").alias("size"),
                                        F.array(*[F.sum(F.col("sums")[i]) for i in range(dim)]).alias("sums")))
        centres = centres.copy()
        for row in sums.filter("size > 0").collect():
            centres[row["cluster"]] = [total // row["size"] for total in row["sums"]]
    assigned = written(rows.mapInArrow(partial(_assign, centres=centres, pivots=pivots),
                                       "vec_id long, cluster int, distance long"), "clusters")
    named = vectors.sparkSession.createDataFrame(list(enumerate(centres.tolist())), "cluster int, centroid array<long>")
    inertia = assigned.groupBy("cluster").agg(F.sum("distance").alias("cluster_inertia"))
    return assigned, named.join(inertia, "cluster")
