"""Damage totals, dispersion test, back-test and travel load on small rows made up for the tests."""

from __future__ import annotations

import math

import numpy as np
import pytest

from hazardlens.functions.columns import dollars
from hazardlens.operators import frequency, scenarios, siting, stats


def test_damage_texts(spark):
    texts = ["12.50K", " 3m ", "250", "0.1B", "K", "", "1,000", "5KK", None]
    rows = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "i int, t string")
    got = [r[1] for r in sorted(rows.select("i", dollars("t")).collect())]
    assert got == [12500.0, 3e6, 250.0, 1e8, None, None, None, None, None]


@pytest.mark.parametrize("degrees", [1, 2, 3, 8, 25])
@pytest.mark.parametrize("x", [0.5, 7.0, 60.0])
def test_chi_square_tail_matches_its_density(x, degrees):
    at = np.linspace(x, x + 400, 2_000_001)
    density = np.exp((degrees / 2 - 1) * np.log(at) - at / 2 - degrees / 2 * math.log(2) - math.lgamma(degrees / 2))
    assert stats.chi_square_tail(x, degrees) == pytest.approx(np.trapezoid(density, at), rel=1e-6)


def test_dispersion_of_yearly_counts(spark):
    panel = spark.createDataFrame([("a", 2000, 1), ("a", 2001, 3), ("a", 2002, 2), ("b", 2000, 4)],
                                  "county_fips string, year int, event_count long")
    a, b = sorted(frequency.poisson_dispersion_test(panel).collect())
    assert tuple(a) == ("a", 2.0, 1.0, 2, pytest.approx(math.exp(-0.5)))
    assert tuple(b) == ("b", 4.0, 0.0, 0, None)


def test_years_above_simulated_percentiles(spark):
    seen = spark.createDataFrame([("a", 0.0), ("a", 5.0), ("a", 9.0), ("a", None), ("b", None)],
                                 "county_fips string, intensity double")
    annual = spark.createDataFrame([("a", 1.5, 5.0, 8.0), ("b", 1.0, 1.0, 1.0)],
                                   "county_fips string, expected_annual_loss double, var_95 double, var_99 double")
    assert [tuple(r) for r in scenarios.loss_backtest(seen, annual).collect()] == [
        ("a", 3, pytest.approx(14 / 3), 1.5, 1, 1)]


def test_blocks_of_draws_do_not_change_the_losses(monkeypatch):
    n, loss = scenarios.simulate_county(7, 30.0, 0.8, 2.0, 500)
    monkeypatch.setattr(scenarios, "DRAWS_PER_BLOCK", 101)
    again = scenarios.simulate_county(7, 30.0, 0.8, 2.0, 500)
    assert (n == again[0]).all() and np.allclose(loss, again[1], rtol=1e-12)


def test_travel_load(spark):
    areas = spark.createDataFrame([("a", 0), ("b", 0)], "county_fips string, depot_id int")
    risk = spark.createDataFrame([("a", 0.0, 0.0, 2.0), ("b", 0.0, 2.0, 6.0)],
                                 "county_fips string, latitude double, longitude double, expected_annual_loss double")
    depots = spark.createDataFrame([(0, 0.0, 1.5), (1, None, None)], "depot_id int, latitude double, longitude double")
    degree = 6371.0 * math.pi / 180
    assert [tuple(r) for r in sorted(siting.depot_travel_load(areas, risk, depots).collect())] == [
        (0, 8.0, pytest.approx(2 * 1.5 * degree + 6 * 0.5 * degree)), (1, 0.0, 0.0)]
