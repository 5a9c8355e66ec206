"""Service areas and depots: scaling, k-means, depot placement and layers.

K-means runs on MLlib. Each fit is followed by Lloyd steps done as Spark
aggregates until no county changes cluster, so the result is a true k-means fixed
point: every county is no farther from its own cluster's mean than from any other
cluster's mean. Of several starts the lowest-cost layout that uses all k
clusters is kept.
"""

from __future__ import annotations

import logging
import math
from concurrent.futures import ThreadPoolExecutor

from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hazardlens.functions.geometry import point
from hazardlens.session import checkpoint_root

log = logging.getLogger(__name__)

N_DEPOTS = 36
SEED = 36
N_STARTS = 10
MAX_ITER = 300
PARALLEL_STARTS = 10
# Points per partition of the k-means input; small inputs run as one task per job.
POINTS_PER_PARTITION = 200_000


def standardize(df: DataFrame, cols, suffix: str = "_z") -> DataFrame:
    """Z-scores with the population standard deviation; a constant column gives 0.
    The means and deviations are one row of scalars attached as literals."""
    cols = list(cols)
    stats = df.agg(*[F.avg(c).alias(f"m_{i}") for i, c in enumerate(cols)],
                   *[F.stddev_pop(c).alias(f"s_{i}") for i, c in enumerate(cols)]).first()
    out = df
    for i, c in enumerate(cols):
        m, s = stats[f"m_{i}"], stats[f"s_{i}"]
        z = (F.col(c) - F.lit(m)) / F.lit(s) if s else F.lit(0.0)
        out = out.withColumn(f"{c}{suffix}", z.cast("double"))
    return out


def scaled_coordinates(geo_risk: DataFrame) -> DataFrame:
    scaled = standardize(geo_risk, ["latitude", "longitude"])
    return scaled.select("county_fips", F.col("latitude_z").alias("lat_z"), F.col("longitude_z").alias("lon_z"))


def _nearest(features, centers) -> F.Column:
    """Index of the nearest centre (ties to the lower index); centres are k literal
    vectors, a bounded number."""
    dists = []
    for j, c in enumerate(centers):
        d = None
        for f, v in zip(features, c):
            term = (F.col(f) - F.lit(float(v))) ** 2
            d = term if d is None else d + term
        dists.append(F.struct(d.alias("d"), F.lit(j).alias("j")))
    return F.least(*dists)["j"] if len(dists) > 1 else F.lit(0)


def _means(df: DataFrame, features, label: str, k: int):
    rows = df.groupBy(label).agg(*[F.avg(f).alias(f) for f in features], F.count(F.lit(1)).alias("n")).collect()
    centers = [None] * k
    for r in rows:
        centers[r[label]] = [r[f] for f in features]
    return centers


def lloyd_polish(df: DataFrame, features, label: str, k: int) -> DataFrame:
    """Repeat assign-to-nearest-mean until no label changes. Each round is one
    aggregate of k means and one pass over the points. The cost falls in every round,
    so no layout comes twice and the rounds end."""
    cur = df
    while True:
        centers = _means(cur, features, label, k)
        if any(c is None for c in centers):
            return cur
        moved = cur.withColumn("_new", _nearest(features, centers))
        changed = moved.where(F.col("_new") != F.col(label)).limit(1).count()
        if not changed:
            return cur
        cur = moved.drop(label).withColumnRenamed("_new", label).checkpoint(eager=True)


def cost(df: DataFrame, features, label: str, k: int) -> float:
    """Sum of squared distances of points to their cluster means."""
    centers = _means(df, features, label, k)
    expr = None
    for j, c in enumerate(centers):
        if c is None:
            continue
        d = sum(((F.col(f) - F.lit(float(v))) ** 2 for f, v in zip(features, c)), F.lit(0.0))
        expr = F.when(F.col(label) == j, d) if expr is None else expr.when(F.col(label) == j, d)
    return float(df.agg(F.sum(expr)).first()[0] or 0.0)


def kmeans_layout(df: DataFrame, features, k: int = N_DEPOTS, seed: int = SEED, starts: int = N_STARTS,
                  key: str = "county_fips", label: str = "cluster") -> tuple[DataFrame, float]:
    """Best of ``starts`` k-means fits (seeds ``seed``, ``seed+1``, ...) that uses all
    ``k`` clusters. Returns (key, label and feature rows, cost).

    MLlib runs with tolerance 0, so a fit that stops before the iteration cap has
    centres equal to the means of their points: a fixed point. Cluster sizes and
    cost come from the fit's summary; only a fit that hit the cap is polished with
    further Lloyd steps.
    """
    features = list(features)
    # The input is usually the end of a long pipeline: evaluate it once, then size
    # the partitions from its count. The repartitioned points are materialised before
    # the starts run concurrently, so no start recomputes the pipeline on a cache miss.
    assembled = VectorAssembler(inputCols=features, outputCol="_features").transform(
        df.select(key, *features)).persist()
    n = assembled.count()
    if n < k:
        assembled.unpersist()
        raise ValueError(f"k-means with k={k} needs at least {k} rows, got {n}")
    points = assembled.repartition(max(1, math.ceil(n / POINTS_PER_PARTITION))).persist()
    points.count()
    assembled.unpersist()
    def fit(start: int):
        model = KMeans(k=k, seed=seed + start, maxIter=MAX_ITER, tol=0.0, featuresCol="_features",
                       predictionCol=label).fit(points)
        summary = model.summary
        labelled = model.transform(points).select(key, *features, F.col(label).cast("int").alias(label))
        if summary.numIter >= MAX_ITER:
            checkpoint_root(df.sparkSession)
            labelled = lloyd_polish(labelled, features, label, k)
            return labelled, cost(labelled, features, label, k), labelled.select(label).distinct().count()
        used = sum(1 for size in summary.clusterSizes if size > 0)
        return labelled, float(summary.trainingCost), used

    best, best_cost = None, None
    try:
        # Starts are independent; running them from a few driver threads lets
        # their small jobs share the cluster instead of queueing one by one.
        with ThreadPoolExecutor(max_workers=min(starts, PARALLEL_STARTS)) as pool:
            results = list(pool.map(fit, range(starts)))
        for start, (labelled, c, used) in enumerate(results):
            if used < k:
                log.info("start %d used only %d of %d clusters", start, used, k)
                continue
            if best_cost is None or c < best_cost:
                best, best_cost = labelled, c
        if best is None:
            raise ValueError(f"no k-means start used all {k} clusters")
        best = best.select(key, label, *features).persist()
        best.count()
    finally:
        points.unpersist()
    return best, best_cost


def depot_service_areas(scaled: DataFrame, k: int = N_DEPOTS, seed: int = SEED, starts: int = N_STARTS) -> DataFrame:
    """Service area (0..k-1) of each county, by k-means on scaled coordinates."""
    layout, _ = kmeans_layout(scaled, ["lat_z", "lon_z"], k, seed, starts, label="depot_id")
    return layout.select("county_fips", "depot_id")


def risk_weighted_clusters(geo_risk: DataFrame, k: int = N_DEPOTS, seed: int = SEED,
                           starts: int = N_STARTS) -> DataFrame:
    """Clusters on scaled latitude, longitude and expected loss (a third feature,
    not a weight)."""
    scaled = standardize(geo_risk, ["latitude", "longitude", "expected_annual_loss"])
    feats = ["latitude_z", "longitude_z", "expected_annual_loss_z"]
    layout, _ = kmeans_layout(scaled, feats, k, seed, starts, label="risk_weighted_cluster")
    return layout.select("county_fips", "risk_weighted_cluster")


def depot_count_sweep(scaled: DataFrame, counts=(12, 24, 36, 48), seed: int = SEED,
                      starts: int = N_STARTS) -> DataFrame:
    """Cost of the best layout for each depot count, with cluster size spread, to
    choose the number of depots (cost falls as k grows; look for the elbow). Counts
    above the number of counties have no layout and so NULL values."""
    rows = []
    n = scaled.count()
    for k in counts:
        if k > n:
            rows.append((int(k), None, None, None, None))
            continue
        layout, c = kmeans_layout(scaled, ["lat_z", "lon_z"], k, seed, starts, label="depot_id")
        sizes = layout.groupBy("depot_id").count().agg(F.min("count"), F.max("count")).first()
        rows.append((int(k), float(c), float(c) / n, int(sizes[0]), int(sizes[1])))
    return scaled.sparkSession.createDataFrame(
        rows, "depots int, cost double, cost_per_county double, smallest_area long, largest_area long")


def depot_locations(assignments: DataFrame, geo_risk: DataFrame, k: int = N_DEPOTS) -> DataFrame:
    """One depot per id 0..k-1 at the loss-weighted centre of its counties (plain
    centre when the total loss is not above 0; NULL without counties)."""
    j = assignments.join(geo_risk.select("county_fips", "latitude", "longitude", "expected_annual_loss"),
                         "county_fips")
    w = F.col("expected_annual_loss")
    total = F.sum(w)
    stats = j.groupBy("depot_id").agg(
        F.when(total > 0, F.sum(w * F.col("latitude")) / total).otherwise(F.avg("latitude")).alias("latitude"),
        F.when(total > 0, F.sum(w * F.col("longitude")) / total).otherwise(F.avg("longitude")).alias("longitude"),
        F.count(F.lit(1)).alias("counties_served"),
        total.alias("total_risk_served"),
        F.avg(w).alias("avg_risk_per_county"),
    )
    ids = assignments.sparkSession.range(k).select(F.col("id").cast("int").alias("depot_id"))
    return ids.join(stats, "depot_id", "left").select(
        "depot_id", "latitude", "longitude",
        F.coalesce("counties_served", F.lit(0)).cast("long").alias("counties_served"),
        F.coalesce("total_risk_served", F.lit(0.0)).alias("total_risk_served"),
        "avg_risk_per_county")


def depot_points(depots: DataFrame) -> DataFrame:
    """Depot locations as a point layer in longitude and latitude."""
    return depots.withColumn("geometry", point("longitude", "latitude"))


def service_area_layer(assignments: DataFrame, annual_loss: DataFrame, lonlat: DataFrame) -> DataFrame:
    """Each assigned county with its depot, expected loss and boundary."""
    return (
        assignments.join(annual_loss.select("county_fips", F.col("expected_annual_loss").alias("county_risk")),
                         "county_fips")
        .join(lonlat.select("county_fips", "geometry"), "county_fips")
        .select("county_fips", "depot_id", "county_risk", "geometry")
    )


def cluster_risk_totals(geo_risk: DataFrame, geographic: DataFrame, risk_weighted: DataFrame) -> DataFrame:
    """Counties and total expected loss per label of both clusterings."""
    loss = geo_risk.select("county_fips", "expected_annual_loss")

    def totals(labels: DataFrame, col: str, name: str) -> DataFrame:
        return (labels.join(loss, "county_fips").groupBy(F.col(col).alias("label"))
                .agg(F.count(F.lit(1)).alias("counties"), F.sum("expected_annual_loss").alias("total_loss"))
                .select(F.lit(name).alias("clustering"), F.col("label").cast("int"), "counties", "total_loss"))

    return totals(geographic, "depot_id", "geographic").unionByName(
        totals(risk_weighted, "risk_weighted_cluster", "risk_weighted"))


EARTH_RADIUS_KM = 6371.0088


def _great_circle_km(lat1, lon1, lat2, lon2, radius: float = EARTH_RADIUS_KM) -> F.Column:
    """Haversine distance in kilometres between two points given in degrees."""
    p1, p2 = F.radians(lat1), F.radians(lat2)
    dp, dl = p2 - p1, F.radians(lon2) - F.radians(lon1)
    h = F.pow(F.sin(dp / 2), 2) + F.cos(p1) * F.cos(p2) * F.pow(F.sin(dl / 2), 2)
    return 2 * radius * F.asin(F.sqrt(F.least(h, F.lit(1.0))))


def depot_travel_load(assignments: DataFrame, geo_risk: DataFrame, depots: DataFrame,
                      radius: float = 6371.0) -> DataFrame:
    """Per depot the loss it serves, and that loss times the great-circle distance in
    kilometres from each county centre to the depot; both 0 without counties."""
    loss = F.col("expected_annual_loss")
    km = _great_circle_km(F.col("latitude"), F.col("longitude"), F.col("d_lat"), F.col("d_lon"), radius)
    loads = (
        assignments.join(geo_risk.select("county_fips", "latitude", "longitude", "expected_annual_loss"), "county_fips")
        .join(depots.select("depot_id", F.col("latitude").alias("d_lat"), F.col("longitude").alias("d_lon")), "depot_id")
        .groupBy("depot_id").agg(F.sum(loss).alias("served"), F.sum(loss * km).alias("travel"))
    )
    return depots.select("depot_id").join(loads, "depot_id", "left").select(
        "depot_id", F.coalesce("served", F.lit(0.0)).alias("total_risk_served"),
        F.coalesce("travel", F.lit(0.0)).alias("travel_load"))


def depot_load_balance(assignments: DataFrame, geo_risk: DataFrame, depots: DataFrame) -> DataFrame:
    """How compact and how evenly loaded each service area is.

    Per depot: counties served, loss served and its share of all loss served, and
    the great-circle distance from each county centre to the depot -- mean, loss-
    weighted mean and greatest.
    """
    d = depots.select("depot_id", F.col("latitude").alias("d_lat"), F.col("longitude").alias("d_lon"))
    pts = assignments.join(geo_risk.select("county_fips", "latitude", "longitude", "expected_annual_loss"),
                           "county_fips")
    dist = _great_circle_km(F.col("latitude"), F.col("longitude"), F.col("d_lat"), F.col("d_lon"))
    w = F.col("expected_annual_loss")
    per_depot = (
        pts.join(d, "depot_id")
        .withColumn("km", dist)
        .groupBy("depot_id").agg(
            F.count(F.lit(1)).alias("counties"),
            F.sum(w).alias("loss_served"),
            F.avg("km").alias("mean_distance_km"),
            F.when(F.sum(w) > 0, F.sum(w * F.col("km")) / F.sum(w)).alias("loss_weighted_distance_km"),
            F.max("km").alias("max_distance_km"),
        )
    )
    total = per_depot.agg(F.sum("loss_served")).first()[0]
    share = F.col("loss_served") / F.lit(total) if total else F.lit(None).cast("double")
    return per_depot.select("depot_id", "counties", "loss_served", share.alias("loss_share"),
                            "mean_distance_km", "loss_weighted_distance_km", "max_distance_km")
