"""Years in which a county's rate of severe episodes changed.

Each county's yearly counts are cut into runs of constant rate at the least total cost: twice
the negative Poisson log-likelihood, plus a penalty for every run after the first. Dynamic
programming compares all ways to cut; a county's years are few, so each is one small task.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

PENALTY = 8.0
#: Costs closer than this are equal.
SAME = 1e-9
RUNS = "county_fips string, first_year int, last_year int, episodes long, rate double"


def _run_costs(counts: np.ndarray) -> np.ndarray:
    """Cost of the run from year i up to, not including, year j, at [i, j]; infinite if it is empty."""
    totals = np.concatenate([[0], np.cumsum(counts)]).astype(np.float64)
    episodes = totals[None, :] - totals[:, None]
    years = np.arange(len(totals))[None, :] - np.arange(len(totals))[:, None]
    with np.errstate(divide="ignore", invalid="ignore"):
        costs = np.where(episodes > 0, -2 * episodes * np.log(episodes / years), 0.0)
    return np.where(years > 0, costs, np.inf)


def best_cuts(counts: np.ndarray, penalty: float = PENALTY) -> list[int]:
    """Ends of the runs of the cheapest cut: of equal ones the fewest runs, then the earliest change."""
    costs, n = _run_costs(counts), len(counts)
    # rest[r][i]: least cost of the years from i on, in r + 1 runs.
    rest = [costs[:, n]]
    while len(rest) < n:
        rest.append((costs + rest[-1][None, :]).min(axis=1))
    totals = np.array([cost[0] + penalty * r for r, cost in enumerate(rest)])
    runs = int(np.flatnonzero(totals <= totals.min() + SAME)[0])
    ends, at = [], 0
    for left in range(runs, 0, -1):
        at = int(np.flatnonzero(costs[at] + rest[left - 1] <= rest[left][at] + SAME)[0])
        ends.append(at)
    return [*ends, n]


def _county_runs(rows: pd.DataFrame) -> pd.DataFrame:
    rows = rows.sort_values("year")
    counts, years = rows["event_count"].to_numpy(), rows["year"].to_numpy()
    ends = best_cuts(counts)
    spans = list(zip([0, *ends], ends))
    episodes = [int(counts[a:b].sum()) for a, b in spans]
    return pd.DataFrame({
        "county_fips": rows["county_fips"].iloc[0], "first_year": [years[a] for a, _ in spans],
        "last_year": [years[b - 1] for _, b in spans], "episodes": episodes,
        "rate": [e / (b - a) for e, (a, b) in zip(episodes, spans)]})


def change_years(panel: DataFrame) -> DataFrame:
    """One row per county and run of years with a steady rate, from a panel without gaps."""
    return panel.select("county_fips", "year", F.col("event_count").cast("long").alias("event_count")).groupBy(
        "county_fips").applyInPandas(_county_runs, RUNS)
