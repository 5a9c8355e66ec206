"""Fits, tests and simulations checked against brute force and theory."""

from __future__ import annotations

import itertools
import math

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from hazardlens.operators import frequency, scenarios, siting, stats


# ----------------------------------------------------------------- Weibull

def _numpy_weibull_mle(x: np.ndarray) -> tuple[float, float]:
    lx = np.log(x)
    k = 1.0
    for _ in range(200):
        w = x ** k
        g = (w * lx).sum() / w.sum() - 1 / k - lx.mean()
        dg = (w * lx * lx).sum() / w.sum() - ((w * lx).sum() / w.sum()) ** 2 + 1 / k ** 2
        k -= g / dg
    return k, float(np.mean(x ** k) ** (1 / k))


def test_weibull_fit_matches_direct_mle_and_recovers_truth(spark):
    rng = np.random.default_rng(7)
    x = 3.2 * rng.weibull(1.7, 20_000)
    df = spark.createDataFrame(pd.DataFrame({"intensity": x})).repartition(5)
    row = stats.fit_weibull(df, "intensity").first()
    k, s = _numpy_weibull_mle(x)
    assert row.shape == pytest.approx(k, rel=1e-7)
    assert row.scale == pytest.approx(s, rel=1e-7)
    assert row.n == len(x)
    assert row.expected_severity == pytest.approx(s * math.gamma(1 + 1 / k), rel=1e-7)
    assert row.shape == pytest.approx(1.7, rel=0.05) and row.scale == pytest.approx(3.2, rel=0.05)


def test_weibull_fit_of_empty_sample_is_null(spark):
    row = stats.fit_weibull(spark.createDataFrame([], "intensity double"), "intensity").first()
    assert row.n == 0 and row.shape is None


# ------------------------------------------------------- Kolmogorov-Smirnov

def _brute_force_p(m: int, n: int, d_obs: float) -> float:
    pooled = list(range(m + n))
    hits = total = 0
    for a_idx in itertools.combinations(pooled, m):
        a = set(a_idx)
        ca = cb = 0
        d = 0.0
        for v in pooled:
            if v in a:
                ca += 1
            else:
                cb += 1
            d = max(d, abs(ca / m - cb / n))
        total += 1
        hits += d >= d_obs - 1e-12
    return hits / total


@pytest.mark.parametrize("m,n", [(4, 5), (5, 5), (3, 7), (6, 4)])
def test_ks_exact_pvalue_matches_enumeration(m, n):
    attainable = sorted({abs(i / m - j / n) for i in range(m + 1) for j in range(n + 1)} - {0.0})
    for d in attainable:
        assert stats.ks_exact_pvalue(m, n, d) == pytest.approx(_brute_force_p(m, n, d), abs=1e-12)


def test_ks_statistic_with_ties_matches_numpy(spark):
    rng = np.random.default_rng(3)
    a = np.round(rng.normal(0, 1, 300), 1)
    b = np.round(rng.normal(0.2, 1, 250), 1)
    grid = np.union1d(a, b)
    expected = np.max(np.abs(np.searchsorted(np.sort(a), grid, "right") / len(a)
                             - np.searchsorted(np.sort(b), grid, "right") / len(b)))
    da = spark.createDataFrame(pd.DataFrame({"v": a}))
    db = spark.createDataFrame(pd.DataFrame({"v": b}))
    n_a, n_b, d = stats.ks_statistic(da, db, "v")
    assert (n_a, n_b) == (300, 250)
    assert d == pytest.approx(expected, abs=1e-12)


def test_gini_is_scale_free_and_lorenz_ends_at_one(spark):
    rows = [("01", 1.0), ("01", 2.0), ("01", 2.0), ("01", 5.0), ("02", 0.0), ("02", 0.0), ("03", 4.0)]
    df = spark.createDataFrame(rows, "s string, x double")
    g = {r.s: r.gini for r in frequency.gini(df, "x", "s").collect()}
    g10 = {r.s: r.gini for r in frequency.gini(df.withColumn("x", F.col("x") * 10), "x", "s").collect()}
    xs = np.array([1.0, 2.0, 2.0, 5.0])
    expected = 2 * np.sum(np.arange(1, 5) * xs) / (4 * xs.sum()) - 5 / 4
    assert g["01"] == pytest.approx(expected) and g10["01"] == pytest.approx(expected)
    assert g["02"] is None and g["03"] == pytest.approx(0.0)
    lor = frequency.lorenz_curve(df, "x", "s").collect()
    assert {r.s for r in lor} == {"01", "03"}
    last = max((r for r in lor if r.s == "01"), key=lambda r: r.position)
    assert (last.population_share, last.value_share) == (1.0, pytest.approx(1.0))


# ------------------------------------------------------------- simulation

RATES = [("00001", 0.0), ("00002", 0.05), ("00003", 0.5), ("00004", 2.0), ("00005", 9.0), ("00006", 800.0)]


def test_scenarios_match_theory(spark):
    shape, scale, trials = 1.3, 2.0, 10_000
    rates = spark.createDataFrame(RATES, "county_fips string, lambda_hat double")
    sims = scenarios.loss_scenarios(rates, shape, scale, trials, seed=11).toPandas()
    assert len(sims) == trials * len(RATES)
    m1, m2 = scale * math.gamma(1 + 1 / shape), scale ** 2 * math.gamma(1 + 2 / shape)
    for county, lam in RATES:
        s = sims[sims.county_fips == county]
        assert sorted(s.trial) == list(range(trials))
        if lam == 0:
            assert (s.n_events == 0).all() and (s.loss == 0).all()
            continue
        se_n = math.sqrt(lam / trials)
        assert abs(s.n_events.mean() - lam) < 5 * se_n
        p0 = math.exp(-lam)
        assert abs((s.loss == 0).mean() - p0) <= 5 * math.sqrt(p0 * (1 - p0) / trials) + 1e-12
        assert abs(s.loss.mean() - lam * m1) < 5 * math.sqrt(lam * m2 / trials)


def test_scenarios_do_not_depend_on_partitioning(spark):
    rates = spark.createDataFrame(RATES[:5], "county_fips string, lambda_hat double")
    a = scenarios.loss_scenarios(rates.coalesce(1), 1.3, 2.0, 500, seed=5).toPandas()
    b = scenarios.loss_scenarios(rates.repartition(7), 1.3, 2.0, 500, seed=5).toPandas()
    key = ["county_fips", "trial"]
    pd.testing.assert_frame_equal(a.sort_values(key).reset_index(drop=True), b.sort_values(key).reset_index(drop=True))
    c = scenarios.loss_scenarios(rates, 1.3, 2.0, 500, seed=6).toPandas()
    assert not np.allclose(a.sort_values(key).loss.to_numpy(), c.sort_values(key).loss.to_numpy())


def test_fused_summary_equals_summary_of_scenarios(spark):
    rates = spark.createDataFrame(RATES[:5], "county_fips string, lambda_hat double")
    fused = {r.county_fips: r for r in scenarios.annual_loss(rates, 1.3, 2.0, 2_000, seed=9).collect()}
    table = scenarios.loss_scenarios(rates, 1.3, 2.0, 2_000, seed=9)
    for r in scenarios.annual_loss_summary(table).collect():
        f = fused[r.county_fips]
        for c in ("expected_annual_loss", "var_95", "var_99", "std_dev"):
            assert f[c] == pytest.approx(r[c], abs=1e-9)


# -------------------------------------------------------------- clustering

def _blobs(n_per=25, k=8, seed=1):
    rng = np.random.default_rng(seed)
    rows = []
    for c in range(k):
        cx, cy = 10 * (c % 4), 10 * (c // 4)
        for i in range(n_per):
            rows.append((f"{c:02d}{i:03d}", cx + rng.normal(0, 0.5), cy + rng.normal(0, 0.5), c))
    return rows


def test_kmeans_layout_is_a_fixed_point_using_all_clusters(spark):
    rows = _blobs()
    df = spark.createDataFrame(rows, "county_fips string, a double, b double, truth int")
    layout, cost = siting.kmeans_layout(df, ["a", "b"], k=8, seed=36, starts=3, label="depot_id")
    got = layout.toPandas()
    assert got.depot_id.nunique() == 8
    means = got.groupby("depot_id")[["a", "b"]].mean()
    pts = got[["a", "b"]].to_numpy()
    d = ((pts[:, None, :] - means.to_numpy()[None, :, :]) ** 2).sum(axis=2)
    own = d[np.arange(len(got)), means.index.get_indexer(got.depot_id)]
    assert (own <= d.min(axis=1) + 1e-9).all()
    truth = {r[0]: r[3] for r in rows}
    pairs = {(truth[c], lab) for c, lab in zip(got.county_fips, got.depot_id)}
    assert len(pairs) == 8
    assert cost == pytest.approx(float(d.min(axis=1).sum()), rel=1e-9)


def test_kmeans_needs_k_rows(spark):
    df = spark.createDataFrame([("a", 1.0), ("b", 2.0)], "county_fips string, x double")
    with pytest.raises(ValueError):
        siting.kmeans_layout(df, ["x"], k=3, starts=1)


def _silhouette_numpy(x, labels):
    d = np.sqrt(((x[:, None, :] - x[None, :, :]) ** 2).sum(axis=2))
    out = []
    for i, li in enumerate(labels):
        own = labels == li
        if own.sum() <= 1:
            out.append(0.0)
            continue
        a = d[i, own].sum() / (own.sum() - 1)
        b = min(d[i, labels == lj].mean() for lj in set(labels) if lj != li)
        out.append(0.0 if max(a, b) == 0 else (b - a) / max(a, b))
    return np.array(out)


def _binomial_two_sided(n, k, p):
    pmf = [math.comb(n, i) * p ** i * (1 - p) ** (n - i) for i in range(n + 1)]
    return min(1.0, 2 * min(sum(pmf[:k + 1]), sum(pmf[k:])))


def test_rate_trend_matches_direct_binomial_test(spark):
    # Panel years 2005..2018: 7 before the 2012 split, 7 from it on.
    counts = {
        "01001": [0] * 7 + [0] * 7,          # no episodes at all
        "01003": [1] * 7 + [1] * 7,          # unchanged
        "01005": [0] * 7 + [3, 2, 4, 1, 3, 2, 5],   # none before, many after
        "01007": [6, 5, 7, 4, 6, 5, 6] + [0, 1, 0, 0, 1, 0, 0],
        "01009": [2, 0, 1, 0, 0, 1, 0] + [0, 1, 1, 2, 0, 1, 1],
    }
    rows = [(c, 2005 + i, v) for c, vs in counts.items() for i, v in enumerate(vs)]
    panel = spark.createDataFrame(rows, "county_fips string, year int, event_count long")
    got = {r.county_fips: r for r in frequency.county_rate_trend(panel).collect()}
    for county, vs in counts.items():
        k1, k2 = sum(vs[:7]), sum(vs[7:])
        r = got[county]
        assert (r.early_years, r.late_years, r.early_episodes, r.late_episodes) == (7, 7, k1, k2)
        assert r.p_value == pytest.approx(_binomial_two_sided(k1 + k2, k2, 0.5), rel=1e-9, abs=1e-15)
        assert r.rate_ratio == (pytest.approx(k2 / k1) if k1 else None)
    assert got["01001"].p_value == 1.0 and got["01001"].trend == "steady"
    assert got["01005"].trend == "rising" and got["01007"].trend == "falling"
    assert got["01003"].trend == "steady"


def test_rate_trend_handles_large_counts_and_uneven_periods(spark):
    # 3 years before the split and 9 after; counts large enough that P(0) underflows.
    rows = [("02001", 2009 + i, 300 if i < 3 else 290) for i in range(12)]
    panel = spark.createDataFrame(rows, "county_fips string, year int, event_count long")
    r = frequency.county_rate_trend(panel).first()
    n, k, p = 900 + 2610, 2610, 9 / 12
    expected = _binomial_two_sided_log(n, k, p)
    assert 0.05 < expected < 1
    assert r.p_value == pytest.approx(expected, rel=1e-8)
    assert r.trend == "steady"


def _binomial_two_sided_log(n, k, p):
    def logpmf(i):
        return (math.lgamma(n + 1) - math.lgamma(i + 1) - math.lgamma(n - i + 1)
                + i * math.log(p) + (n - i) * math.log1p(-p))
    lo = sum(math.exp(logpmf(i)) for i in range(k + 1))
    hi = sum(math.exp(logpmf(i)) for i in range(k, n + 1))
    return min(1.0, 2 * min(lo, hi))


def test_equal_sizes_give_the_share_of_paths_that_leave_the_band():
    from itertools import combinations

    from hazardlens.operators.stats import ks_exact_pvalue

    for n in (1, 2, 5):
        paths = [set(c) for c in combinations(range(2 * n), n)]
        for h in range(1, n + 1):
            outside = 0
            for ups in paths:
                height = [sum(1 if s in ups else -1 for s in range(t + 1)) for t in range(2 * n)]
                outside += max(map(abs, height)) >= h
            assert ks_exact_pvalue(n, n, h / n) == pytest.approx(outside / len(paths), abs=1e-9)


def test_exact_p_value_of_large_samples():
    from hazardlens.operators.stats import ks_exact_pvalue

    n, d = 40_000, 0.01
    limit = 2 * sum((-1) ** (k - 1) * math.exp(-k * k * n * d * d) for k in range(1, 50))
    assert ks_exact_pvalue(n, n, d) == pytest.approx(limit, rel=2e-3)


def test_empty_sample_has_no_statistic(spark):
    from hazardlens.operators.stats import ks_two_sample

    some = spark.createDataFrame([(1.0,), (2.0,)], "v double")
    row = ks_two_sample(some, some.limit(0), "v").first()
    assert tuple(row) == (2, 0, None, None)


def test_letters_after_a_number_make_a_code_unreadable(spark):
    from hazardlens.functions.columns import compose_fips

    rows = spark.createDataFrame([("6D", "1f"), ("6", "1"), (" 6.0 ", "037"), ("NaN", None)], "s string, c string")
    assert [r[0] for r in rows.select(compose_fips("s", "c")).collect()] == ["99999", "06001", "06037", "99999"]


def test_losses_are_null_without_a_severity_fit(spark):
    rates = spark.createDataFrame([("01001", 0.5), ("01003", 0.0)], "county_fips string, lambda_hat double")
    annual = scenarios.annual_loss(rates, None, None, trials=10).collect()
    assert sorted(tuple(r) for r in annual) == [("01001", *[None] * 4), ("01003", *[None] * 4)]
    years = scenarios.loss_scenarios(rates, None, None, trials=10)
    assert (years.count(), years.where("loss IS NOT NULL").count()) == (20, 0)
