"""Hot spots against all random groups, and capacity plans against the best of all plans."""

from __future__ import annotations

import itertools
import math
import random

import pytest

from hazardlens.operators import capacity, hot_spots


def km(a, b):
    (y1, x1), (y2, x2) = (map(math.radians, p) for p in (a, b))
    h = math.sin((y2 - y1) / 2) ** 2 + math.cos(y1) * math.cos(y2) * math.sin((x2 - x1) / 2) ** 2
    return 2 * 6371 * math.asin(math.sqrt(h))


def spots(spark, places, rates):
    layer = spark.createDataFrame(list(rates.items()), "county_fips string, lambda_hat_rounded double")
    centres = spark.createDataFrame([(c, *p) for c, p in places.items()], "county_fips string, latitude double, longitude double")
    return {r.county_fips: r for r in hot_spots.county_hot_spots(layer, centres).collect()}


@pytest.mark.parametrize("block_rows", [5, 2000])
def test_hot_spots_match_all_groups(spark, monkeypatch, block_rows):
    monkeypatch.setattr(hot_spots, "BLOCK_ROWS", block_rows)
    rng = random.Random(5)
    places = {f"{i:05d}": (rng.uniform(30, 45), rng.uniform(-110, -80)) for i in range(14)}
    places["00014"] = places["00013"]  # equally far from all others
    rates = {c: round(rng.expovariate(2), 4) for c in places}
    found = spots(spark, places, rates)
    for county, place in places.items():
        away = sorted((km(place, p), c) for c, p in places.items() if c != county)
        group = [county, *(c for d, c in away if d <= away[7][0] + 0.001)]
        total = sum(round(rates[c] * 1e4) for c in group)
        every = list(itertools.combinations([round(r * 1e4) for r in rates.values()], len(group)))
        row = found[county]
        assert (row.lambda_hat, row.neighbours) == (rates[county], len(group) - 1)
        assert row.group_mean == pytest.approx(sum(rates[c] for c in group) / len(group))
        assert row.p_value == pytest.approx(sum(sum(g) >= total for g in every) / len(every), abs=0.005)


def test_few_counties(spark):
    one = spots(spark, {"01001": (30.0, -90.0)}, {"01001": 0.5})["01001"]
    assert tuple(one) == ("01001", 0.5, 0, 0.5, 1.0)
    two = spots(spark, {"01001": (30.0, -90.0), "01003": (31.0, -90.0)}, {"01001": 0.5, "01003": 0.0, "01005": 9.0})
    assert {(r.neighbours, r.p_value, r.group_mean) for r in two.values()} == {(1, 1.0, 0.25)}


def least_travel(distances, limit):
    """Travel of the best plan for counties with a demand of 1, by trying all depot loads."""
    best = {(0,) * len(distances[0]): 0.0}
    for row in distances:
        after = {}
        for load, cost in best.items():
            for j, d in enumerate(row):
                if load[j] < limit:
                    more = (*load[:j], load[j] + 1, *load[j + 1:])
                    after[more] = min(after.get(more, math.inf), cost + d)
        best = after
    return min(best.values())


@pytest.mark.parametrize("seed,scale", [(1, 1.0), (2, 1.0), (3, 1e-3)])
def test_capacity_plan_is_nearly_the_best(spark, seed, scale):
    rng = random.Random(seed)
    depots = [(j, rng.uniform(30, 45), rng.uniform(-110, -80)) for j in range(4)]
    # Most counties lie around the first depot, which can serve a few of them only.
    counties = [(f"{i:05d}", rng.gauss(depots[0][1], 2), rng.gauss(depots[0][2], 2), scale) for i in range(20)]
    geo = spark.createDataFrame([*counties, ("99001", 40.0, -90.0, 0.0), ("99003", 40.0, -90.0, None)],
                                "county_fips string, latitude double, longitude double, expected_annual_loss double")
    table = spark.createDataFrame(depots, "depot_id int, latitude double, longitude double")
    plan = capacity.depot_capacity_plan(table, geo, headroom=1.2).collect()
    served, loads = {}, {}
    for r in plan:
        served[r.county_fips] = served.get(r.county_fips, 0) + r.served_loss
        loads[r.depot_id] = loads.get(r.depot_id, 0) + r.served_loss
        assert r.distance_km == pytest.approx(km(counties[int(r.county_fips)][1:3], depots[r.depot_id][1:])) and r.served_loss > 0
    assert served == {c: pytest.approx(scale, rel=1e-9) for c, *_ in counties}
    assert max(loads.values()) <= 6 * scale * (1 + 1e-6)
    best = least_travel([[km(c[1:3], d[1:]) for d in depots] for c in counties], 6)
    assert best * 0.999999 <= sum(r.served_loss * r.distance_km for r in plan) / scale <= best * 1.01


def test_no_loss_has_no_plan(spark):
    table = spark.createDataFrame([(0, 40.0, -90.0), (1, None, None)], "depot_id int, latitude double, longitude double")
    schema = "county_fips string, latitude double, longitude double, expected_annual_loss double"
    assert capacity.depot_capacity_plan(table, spark.createDataFrame([("01001", 30.0, -90.0, 0.0)], schema)).count() == 0
    with pytest.raises(ValueError):
        capacity.depot_capacity_plan(table, spark.createDataFrame([("01001", 30.0, -90.0, 1.0)], schema))
