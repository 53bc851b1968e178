"""Least-squares kernels: autoregressions, unit-root and stationarity tests,
Granger causality and partial autocorrelation."""

from __future__ import annotations

import math
from itertools import combinations

import numpy as np

from tempora.functions import distributions as D


def ols(X: np.ndarray, y: np.ndarray):
    """Least squares; returns (beta, ssr, rank).  ``beta`` is None when X is rank deficient."""
    if X.shape[0] == 0:
        return None, float("nan"), 0
    beta, _, rank, _ = np.linalg.lstsq(X, y, rcond=None)
    if rank < X.shape[1]:
        return None, float("nan"), int(rank)
    r = y - X @ beta
    return beta, float(r @ r), int(rank)


def lag_design(y: np.ndarray, lags, start: int):
    """Rows t = start..n-1 (0-based) of [1, y_(t-l) for l in lags] and the targets y_t."""
    idx = np.arange(start, len(y))
    X = np.column_stack([np.ones(len(idx))] + [y[idx - l] for l in lags])
    return X, y[idx]


def ar_fit(y: np.ndarray, lags, start: int | None = None, least_norm: bool = False):
    """AR with intercept on the given lags by OLS over rows t >= max(lags) (or ``start``).

    Where the lags are linearly dependent there is no single solution: the
    result is None, or with ``least_norm`` the solution of least norm.
    """
    lags = list(lags)
    s = max(lags) if lags else 0
    s = s if start is None else start
    X, t = lag_design(y, lags, s)
    if len(t) < X.shape[1] + 1:
        return None
    beta, ssr, _ = ols(X, t)
    if beta is None and least_norm:
        beta = np.linalg.lstsq(X, t, rcond=None)[0]
        ssr = float(np.sum((t - X @ beta) ** 2))
    if beta is None:
        return None
    return {"const": float(beta[0]), "coefs": [float(b) for b in beta[1:]], "lags": lags, "ssr": ssr,
            "nobs": len(t), "resid": t - X @ beta}


def ar_predict(history: np.ndarray, model, steps: int) -> np.ndarray:
    """Recursive forecasts, using earlier forecasts in place of unknown values."""
    buf = list(history)
    out = []
    for _ in range(steps):
        v = model["const"] + sum(c * buf[-l] for c, l in zip(model["coefs"], model["lags"]))
        buf.append(v)
        out.append(v)
    return np.array(out)


def best_subset_ar(y: np.ndarray, max_lag: int = 15):
    """Lag subset of 1..max_lag minimising BIC on the common sample t > max_lag.

    Subsets that leave no residual degree of freedom are not scored, so short
    series get fewer lags.  A flat series needs none.

    Every subset is scored from one centred Gram matrix, solved in batches of
    equal size; ties go to fewer lags, then the lexicographically smaller list.
    """
    n_all = len(y)
    idx = np.arange(max_lag, n_all)
    n = len(idx)
    if n < 3:
        return None
    if np.ptp(y) == 0:
        return []
    L = np.column_stack([y[idx - l] for l in range(1, max_lag + 1)])
    t = y[idx]
    Lc = L - L.mean(axis=0)
    tc = t - t.mean()
    G = Lc.T @ Lc
    g = Lc.T @ tc
    yy = float(tc @ tc)
    best = (math.inf, 0, ())
    logn = math.log(n)
    if yy > 0:
        best = (n * math.log(yy / n) + logn, 0, ())
    for k in range(1, min(max_lag, n - 2) + 1):
        subsets = np.array(list(combinations(range(max_lag), k)))
        Gs = G[subsets[:, :, None], subsets[:, None, :]]
        gs = g[subsets]
        try:
            b = np.linalg.solve(Gs, gs[..., None])[..., 0]
        except np.linalg.LinAlgError:
            b = np.stack([np.linalg.lstsq(Gi, gi, rcond=None)[0] for Gi, gi in zip(Gs, gs)])
        ssr = yy - np.einsum("ij,ij->i", b, gs)
        with np.errstate(all="ignore"):
            bic = n * np.log(np.maximum(ssr, 1e-300) / n) + (k + 1) * logn
        order = np.lexsort((np.arange(len(subsets)), bic))
        j = order[0]
        cand = (float(bic[j]), k, tuple(int(v) + 1 for v in subsets[j]))
        if cand[0] < best[0] - 1e-9 * max(1.0, abs(best[0])):
            best = cand
        elif abs(cand[0] - best[0]) <= 1e-9 * max(1.0, abs(best[0])) and (cand[1], cand[2]) < (best[1], best[2]):
            best = cand
    return list(best[2])


# --- unit root, stationarity, causality -------------------------------------------------

def adf_maxlag(n: int) -> int:
    return min(int(math.ceil(12.0 * (n / 100.0) ** 0.25)), n // 2 - 2)


def adf_test(y: np.ndarray):
    """Augmented Dickey-Fuller with constant; lag by AIC on a common sample, then refit.

    Returns dict(stat, p_value, used_lag, nobs, crit) or None when too short or constant.
    """
    y = np.asarray(y, dtype=float)
    n = len(y)
    if n < 4 or np.ptp(y) == 0:
        return None
    maxlag = adf_maxlag(n)
    if maxlag < 0:
        return None
    dy = np.diff(y)

    def design(k, start):
        t = np.arange(start, n - 1)
        cols = [np.ones(len(t)), y[t]] + [dy[t - j] for j in range(1, k + 1)]
        return np.column_stack(cols), dy[t]

    best_k, best_aic = 0, math.inf
    for k in range(maxlag + 1):
        X, z = design(k, maxlag)
        if len(z) <= X.shape[1]:
            continue
        beta, ssr, _ = ols(X, z)
        if beta is None or not (ssr > 0):
            continue
        m = len(z)
        aic = -2 * (-m / 2 * (math.log(2 * math.pi) + math.log(ssr / m) + 1)) + 2 * X.shape[1]
        if aic < best_aic - 1e-12:
            best_k, best_aic = k, aic
    X, z = design(best_k, best_k)
    beta, ssr, _ = ols(X, z)
    if beta is None or len(z) <= X.shape[1]:
        return None
    m, k = X.shape
    s2 = ssr / (m - k)
    cov = s2 * np.linalg.inv(X.T @ X)
    stat = float(beta[1] / math.sqrt(cov[1, 1])) if cov[1, 1] > 0 else float("nan")
    return {"stat": stat, "p_value": D.adf_pvalue(stat), "used_lag": best_k, "nobs": m, "crit": D.adf_critical(m)}


def kpss_test(y: np.ndarray):
    """KPSS level-stationarity statistic with Bartlett-weighted long-run variance."""
    y = np.asarray(y, dtype=float)
    n = len(y)
    if n < 3 or np.ptp(y) == 0:
        return None
    lags = int(math.floor(12.0 * (n / 100.0) ** 0.25))
    e = y - y.mean()
    s = np.cumsum(e)
    lrv = float(e @ e)
    for j in range(1, min(lags, n - 1) + 1):
        lrv += 2.0 * (1.0 - j / (lags + 1.0)) * float(e[j:] @ e[:-j])
    lrv /= n
    stat = float(s @ s) / (n * n * lrv)
    return {"lags": lags, "stat": stat, "p_value": D.kpss_pvalue(stat)}


def granger_from_rss(rss_r, rss_u, N: int, lag: int):
    """F, chi-square and likelihood-ratio statistics from restricted and unrestricted sums of squares."""
    out = {"n": N, "f": None, "f_p": None, "chi2": None, "chi2_p": None, "lr": None, "lr_p": None}
    df2 = N - 2 * lag - 1
    if df2 < 1 or rss_r is None or rss_u is None or not (np.isfinite(rss_r) and np.isfinite(rss_u)) or rss_u <= 0:
        return out
    f = ((rss_r - rss_u) / lag) / (rss_u / df2)
    chi2 = N * (rss_r - rss_u) / rss_u
    lr = N * math.log(rss_r / rss_u)
    out.update(f=f, f_p=D.f_sf(f, lag, df2), chi2=chi2, chi2_p=D.chi2_sf(chi2, lag), lr=lr, lr_p=D.chi2_sf(lr, lag))
    return out


def granger(y: np.ndarray, x: np.ndarray, lag: int):
    """Tests that lags of x help predict y, on rows t = lag..n-1 of two gap-free series."""
    t = np.arange(lag, len(y))
    N = len(t)
    if N - 2 * lag - 1 < 1:
        return granger_from_rss(None, None, N, lag)
    ylags = [y[t - j] for j in range(1, lag + 1)]
    xlags = [x[t - j] for j in range(1, lag + 1)]
    _, rss_r, _ = ols(np.column_stack([np.ones(N)] + ylags), y[t])
    _, rss_u, _ = ols(np.column_stack([np.ones(N)] + ylags + xlags), y[t])
    return granger_from_rss(rss_r, rss_u, N, lag)


# --- autocorrelation ------------------------------------------------------------------------

def acf_values(y: np.ndarray, nlags: int) -> np.ndarray:
    """r_0..r_nlags with the whole-series mean and divisor n; None for a constant series."""
    c = np.asarray(y, dtype=float) - np.mean(y)
    d = float(c @ c)
    if d == 0:
        return None
    return np.array([float(c[k:] @ c[: len(c) - k]) / d for k in range(nlags + 1)])


def pacf_durbin_levinson(r: np.ndarray, nlags: int) -> np.ndarray:
    """phi_kk for k = 1..nlags from autocorrelations r (Durbin 1960)."""
    out = np.empty(nlags)
    phi = np.zeros(0)
    v = 1.0
    for k in range(1, nlags + 1):
        num = r[k] - (phi @ r[k - 1:0:-1] if k > 1 else 0.0)
        a = num / v
        phi = np.concatenate([phi - a * phi[::-1], [a]]) if k > 1 else np.array([a])
        v *= 1 - a * a
        out[k - 1] = a
    return out


def pacf_ols(y: np.ndarray, nlags: int):
    """Last coefficient of AR(k) with intercept fitted by OLS on t = k+1..n; None when too few rows."""
    n = len(y)
    out = []
    for k in range(1, nlags + 1):
        rows = n - k
        if rows < k + 2:
            out.append((k, rows, None))
            continue
        X, t = lag_design(y, range(1, k + 1), k)
        beta, _, _ = ols(X, t)
        out.append((k, rows, None if beta is None else float(beta[-1])))
    return out
