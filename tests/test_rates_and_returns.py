"""Change years, smoothed rates and return periods against direct computations."""

from __future__ import annotations

import itertools
import math

import numpy as np
import pytest

from hazardlens.operators import return_periods, segments, shrinkage


def cost(counts, ends):
    total = 8.0 * (len(ends) - 1)
    for a, b in zip([0, *ends], ends):
        e = sum(counts[a:b])
        total -= 2 * e * math.log(e / (b - a)) if e else 0
    return total


def test_cuts_match_trying_all(spark):
    rng = np.random.default_rng(2)
    counties = {"00001": [3] * 9, "00002": [0] * 9, "00003": [0] * 4 + [9] * 5, "00004": [7]}
    for i in range(60):
        counties[f"1{i:04d}"] = rng.poisson(np.repeat(rng.uniform(0, 12, 3), 3)).tolist()
    rows = [(c, 2000 + y, n) for c, counts in counties.items() for y, n in enumerate(counts)]
    found = segments.change_years(spark.createDataFrame(rows, "county_fips string, year int, event_count long")).collect()
    for county, counts in counties.items():
        n = len(counts)
        cuts = [[*middle, n] for k in range(n) for middle in itertools.combinations(range(1, n), k)]
        least = min(cost(counts, c) for c in cuts)
        best = next(c for c in cuts if cost(counts, c) <= least + 1e-9)  # fewest runs, then earliest change
        expected = [(2000 + a, 1999 + b, sum(counts[a:b]), sum(counts[a:b]) / (b - a)) for a, b in zip([0, *best], best)]
        assert sorted(tuple(r)[1:] for r in found if r.county_fips == county) == expected


def log_likelihood(e, t, a, m):
    return sum(math.lgamma(a + x) - math.lgamma(a) + a * math.log(a / (a + m * y)) + x * math.log(m * y / (a + m * y))
               for x, y in zip(e, t))


def test_common_rates_are_the_most_likely(spark):
    rng = np.random.default_rng(3)
    for a, m, n in ((0.7, 3.0, 400), (6.0, 0.4, 900), (40.0, 20.0, 300)):
        t = rng.lognormal(0, 1.5, n)
        e = rng.poisson(rng.gamma(a, m / a, n) * t)
        rows = spark.createDataFrame(list(zip(e.tolist(), t.tolist())), "episodes long, exposure double")
        shape, mean = shrinkage.fit_common_rates(rows)
        assert (shape, mean) == (pytest.approx(a, rel=0.5), pytest.approx(m, rel=0.2))
        top = log_likelihood(e, t, shape, mean)
        for da, dm in ((1.01, 1), (0.99, 1), (1, 1.01), (1, 0.99), (1.01, 1.01), (0.99, 1.01)):
            assert log_likelihood(e, t, shape * da, mean * dm) < top


def test_smoothed_rates(spark):
    census = spark.createDataFrame([("01001", 100_000), ("01003", 1_000), ("01005", 0), ("01007", None), ("01009", 50_000)],
                                   "county_fips string, POPUNI long")
    schema = "county_fips string, total_events long, years_observed long"
    rows = {r.county_fips: r for r in shrinkage.smoothed_rates(
        census, spark.createDataFrame([("01001", 40, 10), ("01003", 9, 10)], schema)).collect()}
    assert sorted(rows) == ["01001", "01003", "01009"]
    assert (rows["01001"].raw_rate, rows["01003"].raw_rate, rows["01009"].raw_rate) == (4, pytest.approx(90), 0)
    assert 4 < rows["01001"].smoothed_rate < rows["01003"].smoothed_rate < 90 and rows["01009"].smoothed_rate > 0
    # Counts that spread less than Poisson counts have one common rate; without any panel there is none.
    even = shrinkage.smoothed_rates(census, spark.createDataFrame([("01001", 20, 10), ("01009", 10, 10)], schema)).collect()
    assert [r.smoothed_rate for r in even] == [pytest.approx(30 / 15.1)] * 3
    assert {r.smoothed_rate for r in shrinkage.smoothed_rates(census, spark.createDataFrame([], schema)).collect()} == {None}


@pytest.mark.parametrize("rate,shape,scale", [(0.3, 0.5, 2.0), (5.0, 1.0, 1.0), (800.0, 0.45, 3.0), (0.02, 1.5, 9.0), (30, 3.0, 1.0),
                                              (0.0201, 0.2, 1.0), (0.05, 0.15, 1.0)])
def test_return_losses_match_simulated_years(rate, shape, scale):
    rng = np.random.default_rng(4)
    years = 2_000_000 if rate < 50 else 40_000
    n = rng.poisson(rate, years)
    ends = np.cumsum(n)
    sums = np.concatenate([[0.0], np.cumsum(scale * rng.weibull(shape, ends[-1]))])
    loss = sums[ends] - sums[ends - n]
    for period, found in zip(return_periods.RETURN_YEARS, return_periods.return_losses(rate, shape, scale)):
        spread = 5 * math.sqrt(years / period) / years
        assert np.quantile(loss, 1 - 1 / period - spread) * 0.99 <= found <= np.quantile(loss, 1 - 1 / period + spread) * 1.01


def test_one_event_a_year_at_most_has_a_closed_form():
    """With a very small rate, a year's loss is at most one severity."""
    rate, shape, scale = 0.03, 0.8, 5.0
    for period, found in zip((50, 100, 250), return_periods.return_losses(rate, shape, scale)):
        single = scale * max(0.0, -math.log(1 / period / rate)) ** (1 / shape) if 1 / period < rate else 0.0
        assert found == pytest.approx(single, rel=0.08, abs=0.05)


def test_states_and_nation(spark):
    freq = spark.createDataFrame([("01001", 0.2), ("01003", 0.3), ("02001", 0.0)], "county_fips string, lambda_hat double")
    rows = {(r.state_fips, r.return_years): r.loss for r in return_periods.state_return_periods(freq, 0.6, 2.0).collect()}
    assert len(rows) == 9 and rows["02", 50] == rows["02", 250] == 0
    assert rows["01", 50] == rows[None, 50] < rows["01", 100] < rows["01", 250]
    assert {r.loss for r in return_periods.state_return_periods(freq, None, None).collect()} == {None}
