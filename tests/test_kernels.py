"""Per-series kernels against brute-force or independent computations."""

import math
from itertools import combinations

import numpy as np
import pandas as pd

from tempora.functions import distributions as D
from tempora.kernels import regression as R


def _rng():
    return np.random.default_rng(7)


def test_adf_lag_zero_statistic_is_the_ols_t_ratio():
    y = np.cumsum(_rng().normal(size=30))
    r = R.adf_test(y)
    k = r["used_lag"]
    dy = np.diff(y)
    rows = np.arange(k, len(y) - 1)
    X = np.column_stack([np.ones(len(rows)), y[rows]] + [dy[rows - j] for j in range(1, k + 1)])
    beta, res, *_ = np.linalg.lstsq(X, dy[rows], rcond=None)
    s2 = float(res[0]) / (len(rows) - X.shape[1])
    t = beta[1] / math.sqrt(s2 * np.linalg.inv(X.T @ X)[1, 1])
    assert math.isclose(r["stat"], t, rel_tol=1e-9)
    assert r["nobs"] == len(y) - k - 1


def test_adf_separates_stationary_and_random_walk():
    rng = _rng()
    noise = rng.normal(size=300)
    walk = np.cumsum(rng.normal(size=300))
    assert R.adf_test(noise)["p_value"] < 0.01
    assert R.adf_test(walk)["p_value"] > 0.05
    assert R.adf_test(np.ones(50)) is None


def test_distribution_tails():
    assert math.isclose(D.t_two_sided_p(2.0, 10), 0.0733880, rel_tol=1e-5)
    assert math.isclose(D.chi2_sf(3.841459, 1), 0.05, rel_tol=1e-5)
    assert math.isclose(D.f_sf(4.964603, 1, 10), 0.05, rel_tol=1e-5)
    assert math.isclose(float(D.norm_ppf(np.array([0.975]))[0]), 1.959964, rel_tol=1e-6)


def test_pacf_durbin_levinson_solves_yule_walker():
    y = _rng().normal(size=200).cumsum()
    r = R.acf_values(y, 6)
    got = R.pacf_durbin_levinson(r, 6)
    for k in range(1, 7):
        Rm = np.array([[r[abs(i - j)] for j in range(k)] for i in range(k)])
        phi = np.linalg.solve(Rm, r[1:k + 1])
        assert math.isclose(got[k - 1], phi[-1], rel_tol=1e-9, abs_tol=1e-12)


def test_best_subset_matches_brute_force():
    rng = _rng()
    e = rng.normal(size=160)
    y = np.zeros(160)
    for t in range(3, 160):
        y[t] = 0.5 * y[t - 1] - 0.3 * y[t - 3] + e[t]
    max_lag = 5
    idx = np.arange(max_lag, len(y))
    n = len(idx)
    best = None
    for k in range(0, max_lag + 1):
        for sub in combinations(range(1, max_lag + 1), k):
            X = np.column_stack([np.ones(n)] + [y[idx - l] for l in sub])
            res = y[idx] - X @ np.linalg.lstsq(X, y[idx], rcond=None)[0]
            bic = n * math.log(float(res @ res) / n) + (k + 1) * math.log(n)
            cand = (round(bic, 9), k, sub)
            best = cand if best is None or cand < best else best
    assert R.best_subset_ar(y, max_lag) == list(best[2])


def test_granger_statistics():
    rng = _rng()
    x = rng.normal(size=120)
    y = np.zeros(120)
    for t in range(2, 120):
        y[t] = 0.3 * y[t - 1] + 0.8 * x[t - 2] + 0.1 * rng.normal()
    out = R.granger(y, x, 2)
    assert out["f_p"] < 1e-6 and out["n"] == 118
    assert math.isclose(out["chi2"], out["n"] * (math.exp(out["lr"] / out["n"]) - 1), rel_tol=1e-9)
