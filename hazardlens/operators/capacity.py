"""Which depots serve each county when every depot's capacity is limited.

Depots ask prices, and each county buys from where distance plus price is least. Prices at which
no depot sells more than it has give the plan with the least travel. With a little smoothing,
a county splits its demand between nearly equal offers; the prices then follow from Newton steps,
each one aggregate over the counties. The smoothing is reduced until the plan is provably within
``GAP`` of the best: for any prices, no plan can travel less than the counties' best offers say.
"""

from __future__ import annotations

from functools import partial

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Capacity of a depot, as a multiple of an even share of all demand.
HEADROOM = 1.2
GAP = 0.004
#: Sales above capacity that may remain, as a share of it.
EXCESS = 3e-7
#: Smaller parts of a county's demand go to its other depots.
LEAST_PART = 1e-9
RADIUS_KM = 6371.0
ROWS_PER_TASK = 5_000
PLAN = "county_fips string, depot_id int, served_loss double, distance_km double"


def _distances(rows: pd.DataFrame, depots: np.ndarray) -> np.ndarray:
    """Great-circle distance in kilometres from each county's centre to each depot."""
    lat, lon = (np.radians(rows[c].to_numpy(dtype=float))[:, None] for c in ("latitude", "longitude"))
    to_lat, to_lon = np.radians(depots).T
    h = np.sin((to_lat - lat) / 2) ** 2 + np.cos(lat) * np.cos(to_lat) * np.sin((to_lon - lon) / 2) ** 2
    return 2 * RADIUS_KM * np.arcsin(np.sqrt(np.minimum(h, 1)))


def _shares(offers: np.ndarray, smoothing: float) -> tuple[np.ndarray, np.ndarray]:
    """Share of each offer in a buyer's demand, and the smoothed best offer."""
    best = offers.min(axis=1, keepdims=True)
    weights = np.exp((best - offers) / smoothing)
    total = weights.sum(axis=1, keepdims=True)
    return weights / total, (best - smoothing * np.log(total))[:, 0]


def _totals(km: np.ndarray, demand: np.ndarray, prices: np.ndarray, smoothing: float) -> np.ndarray:
    """Travel, sum of best offers, sum of smoothed offers, sales per depot, and products of shares."""
    shares, smooth = _shares(km + prices, smoothing)
    sold = shares * demand[:, None]
    return np.concatenate([[(sold * km).sum(), (demand * (km + prices).min(axis=1)).sum(), (demand * smooth).sum()],
                           sold.sum(axis=0), (sold.T @ shares).ravel()])


def _sum_up(batches, depots: np.ndarray, prices: np.ndarray, smoothing: float):
    for rows in batches:
        sums = _totals(_distances(rows, depots), rows["demand"].to_numpy(), prices, smoothing)
        yield pd.DataFrame({"place": np.arange(len(sums)), "value": sums})


def _serve(batches, depots: np.ndarray, ids: np.ndarray, prices: np.ndarray, smoothing: float):
    for rows in batches:
        km = _distances(rows, depots)
        shares = _shares(km + prices, smoothing)[0]
        shares[shares < LEAST_PART] = 0
        shares /= shares.sum(axis=1, keepdims=True)
        county, depot = np.nonzero(shares)
        yield pd.DataFrame({"county_fips": rows["county_fips"].to_numpy()[county], "depot_id": ids[depot],
                            "served_loss": (shares * rows["demand"].to_numpy()[:, None])[county, depot],
                            "distance_km": km[county, depot]})


def depot_capacity_plan(depots: DataFrame, geo_risk: DataFrame, headroom: float = HEADROOM) -> DataFrame:
    """Loss that each depot serves of each county, with the least travel that capacities allow.

    A depot takes at most ``headroom`` times an even share of all loss. Counties without loss
    have no row. Raises if the depots that have a place cannot serve all loss.
    """
    places = depots.select("depot_id", "latitude", "longitude").orderBy("depot_id").collect()
    located = [p for p in places if p["latitude"] is not None]
    points = np.array([(p["latitude"], p["longitude"]) for p in located], dtype=float).reshape(-1, 2)
    demands = geo_risk.where("expected_annual_loss > 0").select(
        "county_fips", "latitude", "longitude", F.col("expected_annual_loss").alias("demand"))
    size = demands.agg(F.count("*").alias("n"), F.sum("demand").alias("total")).first()
    # Read some fifty times: few partitions, as many as the counties fill.
    counties, total = demands.repartition(1 + size["n"] // ROWS_PER_TASK).cache(), size["total"]
    if not total:
        return geo_risk.sparkSession.createDataFrame([], PLAN)
    capacity, k = headroom * total / len(places), len(points)
    spare = k * capacity - total  # bought by nobody: it takes the lowest prices
    if spare < 0:
        raise ValueError(f"{k} depots cannot serve all loss with {headroom} times an even share each")

    def totals(prices: np.ndarray, smoothing: float) -> np.ndarray:
        rows = (counties.mapInPandas(partial(_sum_up, depots=points, prices=prices, smoothing=smoothing),
                                     "place int, value double")
                .groupBy("place").agg(F.sum("value").alias("value")).collect())
        return np.array([r["value"] for r in sorted(rows)]) + _totals(np.zeros((1, k)), np.array([spare]), prices, smoothing)

    prices, smoothing = np.zeros(k), 200.0
    while True:
        prices, sums = _balance(totals, prices, smoothing, capacity)
        if sums[0] - (sums[1] - capacity * prices.sum()) <= GAP * sums[0]:
            break
        smoothing /= 3
    return counties.mapInPandas(partial(_serve, depots=points, ids=np.array([p["depot_id"] for p in located]),
                                        prices=prices, smoothing=smoothing), PLAN)


def _balance(totals, prices: np.ndarray, smoothing: float, capacity: float) -> tuple[np.ndarray, np.ndarray]:
    """Prices at which every depot sells its capacity, by Newton steps that never lower the smoothed bound."""
    k, sums = len(prices), totals(prices, smoothing)
    for _ in range(200):
        sold = sums[3:3 + k]
        if np.abs(sold - capacity).max() <= EXCESS * capacity:
            return prices, sums
        slope = (np.diag(sold) - sums[3 + k:].reshape(k, k)) / smoothing
        slope += np.eye(k) * 1e-9 * capacity / smoothing
        step = np.linalg.solve(slope, sold - capacity)
        step -= step.mean()  # raising all prices alike changes nothing
        gain = step @ (sold - capacity)
        size = min(1.0, 20 * smoothing / max(np.abs(step).max(), 1e-300))
        while True:
            tried = totals(prices + size * step, smoothing)
            before, after = sums[2] - capacity * prices.sum(), tried[2] - capacity * (prices + size * step).sum()
            if after >= before + 1e-4 * size * gain - 1e-12 * abs(before):
                break
            size /= 4
        prices, sums = prices + size * step, tried
    raise ValueError("the depots' prices did not settle")
