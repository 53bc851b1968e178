"""Per-series model jobs on monthly series: smoothing, autoregressions,
unit-root and stationarity tests, partial autocorrelation, diagnostics.

Spark reduces the raw readings to each series' monthly grid (bounded by
its calendar), then runs one NumPy kernel per series with
``applyInPandas``.  Only the grid crosses into Python.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tempora.functions import distributions as D
from tempora.kernels import filters, regression as R, smoothing as SM
from tempora.kernels.runner import per_series, side_by_side
from tempora.session import new_run_dir
from tempora.sources.monthly import monthly_means, read_monthly_grid, read_readings

S = "series_name"


def _series(pdf: pd.DataFrame):
    pdf = pdf.sort_values("month")
    return pdf[S].iloc[0], pdf["month"].to_numpy(), pdf["y"].to_numpy(dtype=float)


def _month_add(month, k: int):
    m = pd.Timestamp(month) + pd.DateOffset(months=k)
    return m.date()


def months_after(month, count: int) -> list:
    """First days of the ``count`` months that follow."""
    return (np.datetime64(month, "M") + np.arange(1, count + 1)).astype("datetime64[D]").tolist()


def _nan_to_none(v):
    return None if v is None or (isinstance(v, float) and not np.isfinite(v)) else v


# --- exponentially weighted means and smoothing --------------------------------------------

def ewma_adjusted(spark: SparkSession, base: str, halflife: float = 6.0) -> DataFrame:
    """Adjusted EWMA over the months present (no gap filling); null months only decay the weights."""
    a = filters.alpha_from(halflife=halflife)
    m = monthly_means(read_readings(spark, base)).select(S, "month", "y")

    def kernel(pdf):
        pdf = pdf.sort_values("month")
        y = pdf["y"].to_numpy(dtype=float)
        return pd.DataFrame({S: pdf[S], "month": pdf["month"], "y": y, "ewma": filters.ewma_adjusted(y, a)})

    return per_series(m, [S], kernel, "series_name string, month date, y double, ewma double")


def ewma_recursive(spark: SparkSession, base: str, span: float = 12.0) -> DataFrame:
    """Recursive EWMA seeded with the first value, on the gap-filled grid."""
    a = filters.alpha_from(span=span)

    def kernel(pdf):
        name, months, y = _series(pdf)
        return pd.DataFrame({S: name, "month": months, "y": y, "ewma": filters.ewma_recursive(y, a)})

    return per_series(read_monthly_grid(spark, base), [S], kernel, "series_name string, month date, y double, ewma double")


def simple_exp_smoothing(spark: SparkSession, base: str, alpha: float = 0.7) -> DataFrame:
    """Simple exponential smoothing with a fixed level weight and one-step fitted values."""

    def kernel(pdf):
        name, months, y = _series(pdf)
        level, fitted = SM.ses(y, alpha)
        return pd.DataFrame({S: name, "month": months, "y": y, "level": level, "fitted": fitted, "resid": y - fitted})

    return per_series(read_monthly_grid(spark, base), [S], kernel,
                      "series_name string, month date, y double, level double, fitted double, resid double")


def holt_additive(spark: SparkSession, base: str, alpha: float = 0.7, beta: float = 0.1) -> DataFrame:
    """Holt's linear trend with fixed weights and a least-squares initial state."""

    def kernel(pdf):
        name, months, y = _series(pdf)
        if len(y) < 3:
            return pd.DataFrame(columns=[S, "month", "y", "fitted", "level", "trend"])
        f, lv, tr = SM.holt_additive(y, alpha, beta)
        return pd.DataFrame({S: name, "month": months, "y": y, "fitted": f, "level": lv, "trend": tr})

    return per_series(read_monthly_grid(spark, base), [S], kernel,
                      "series_name string, month date, y double, fitted double, level double, trend double")


def holt_multiplicative(spark: SparkSession, base: str, alpha: float = 0.7, beta: float = 0.1) -> DataFrame:
    """Holt's exponential trend with fixed weights and an estimated positive initial state."""

    def kernel(pdf):
        name, months, y = _series(pdf)
        if len(y) < 3 or np.any(y <= 0):
            return pd.DataFrame(columns=[S, "month", "y", "fitted", "level", "trend", "l0", "g0"])
        l0, g0, f, lv, tr = SM.holt_multiplicative(y, alpha, beta)
        return pd.DataFrame({S: name, "month": months, "y": y, "fitted": f, "level": lv, "trend": tr, "l0": l0, "g0": g0})

    return per_series(read_monthly_grid(spark, base), [S], kernel,
                      "series_name string, month date, y double, fitted double, level double, trend double, l0 double, g0 double")


def holt_winters_fixed(spark: SparkSession, base: str, alpha: float = 0.7, beta: float = 0.1, gamma: float = 0.7) -> DataFrame:
    """Multiplicative trend and 12-month season with fixed weights, for positive series of two years or more."""

    def kernel(pdf):
        name, months, y = _series(pdf)
        if len(y) < 24 or np.any(y <= 0):
            return pd.DataFrame(columns=[S, "month", "y", "fitted", "level", "trend", "season"])
        f, lv, tr, se = SM.holt_winters_multiplicative_fixed(y, alpha, beta, gamma, 12)
        return pd.DataFrame({S: name, "month": months, "y": y, "fitted": f, "level": lv, "trend": tr, "season": se})

    return per_series(read_monthly_grid(spark, base), [S], kernel,
                      "series_name string, month date, y double, fitted double, level double, trend double, season double")


def holt_winters_holdout_forecast(spark: SparkSession, base: str, holdout: int = 36, out_path: str | None = None) -> DataFrame:
    """Additive Holt-Winters fitted on all but the last ``holdout`` months and scored on them.

    Also writes the forecast of the model refitted on every month under ``out_path``.
    """
    grid = read_monthly_grid(spark, base)
    path = out_path or new_run_dir(spark, "holt_winters_holdout_forecast")
    holt_winters_refit_forecast(grid, holdout).write.mode("overwrite").parquet(f"{path}/forecast")

    def kernel(names, _, ys):
        rows = []
        for name, y, st in zip(names, ys, SM.holt_winters_additive_fits([y[:-holdout] for y in ys], 12)):
            e = y[-holdout:] - SM.holt_winters_additive_forecast(st, holdout, 12)
            mse = float(np.mean(e**2))
            rows.append((name, len(y) - holdout, float(np.mean(np.abs(e))), mse, math.sqrt(mse)))
        return pd.DataFrame(rows, columns=[S, "train_n", "mae", "mse", "rmse"])

    return side_by_side(grid, 60, kernel, "series_name string, train_n int, mae double, mse double, rmse double")


def holt_winters_refit_forecast(grid: DataFrame, horizon: int = 36) -> DataFrame:
    """36-month forecast of the additive Holt-Winters model refitted on every month."""

    def kernel(names, months, ys):
        return pd.concat([
            pd.DataFrame({S: name, "step": np.arange(1, horizon + 1, dtype="int32"), "month": months_after(m[-1], horizon),
                          "yhat": SM.holt_winters_additive_forecast(st, horizon, 12)})
            for name, m, st in zip(names, months, SM.holt_winters_additive_fits(ys, 12))])

    return side_by_side(grid, 60, kernel, "series_name string, step int, month date, yhat double")


# --- autoregressions ------------------------------------------------------------------------

def ar_fit(spark: SparkSession, base: str) -> DataFrame:
    """AR(1) and AR(2) with intercept by conditional least squares."""

    def kernel(pdf):
        name, _, y = _series(pdf)
        rows = []
        for p in (1, 2):
            nobs = len(y) - p
            m = R.ar_fit(y, range(1, p + 1)) if nobs >= p + 2 else None
            if m is None:
                rows.append((name, p, max(nobs, 0), None, None, None, None))
                continue
            s2 = m["ssr"] / nobs
            aic = nobs * math.log(s2) + 2 * (p + 1) if s2 > 0 else None
            rows.append((name, p, nobs, m["const"], m["coefs"], s2, aic))
        return pd.DataFrame(rows, columns=[S, "p", "nobs", "const", "coefs", "sigma2", "aic"])

    return per_series(read_monthly_grid(spark, base), [S], kernel,
                      "series_name string, p int, nobs int, const double, coefs array<double>, sigma2 double, aic double")


SUBSET_LAGS = [1, 2, 3, 12, 13, 14]


def ar_subset_fit(spark: SparkSession, base: str, horizon: int = 13) -> DataFrame:
    """AR on lags 1, 2, 3, 12, 13, 14 and a recursive forecast past each series' end."""

    def kernel(pdf):
        name, months, y = _series(pdf)
        m = R.ar_fit(y, SUBSET_LAGS, least_norm=True) if len(y) >= 30 else None
        if m is None:
            return pd.DataFrame(columns=[S, "step", "month", "yhat", "coefs"])
        f = R.ar_predict(y, m, horizon)
        coefs = [m["const"], *m["coefs"]]
        return pd.DataFrame({S: name, "step": np.arange(1, horizon + 1, dtype="int32"),
                             "month": [_month_add(months[-1], h) for h in range(1, horizon + 1)], "yhat": f,
                             "coefs": [coefs] * horizon})

    return per_series(read_monthly_grid(spark, base), [S], kernel,
                      "series_name string, step int, month date, yhat double, coefs array<double>")


def _psi(coefs, lags, h):
    phi = np.zeros(max(lags) + 1 if lags else 1)
    for c, l in zip(coefs, lags):
        phi[l] = c
    psi = [1.0]
    for j in range(1, h):
        psi.append(sum(phi[i] * psi[j - i] for i in range(1, min(j, len(phi) - 1) + 1)))
    return np.array(psi)


def ar_forecast(spark: SparkSession, base: str, holdout: int = 12) -> DataFrame:
    """AR(2) on all but the last 12 months, predicting them with 95% intervals."""

    def kernel(pdf):
        name, months, y = _series(pdf)
        cols = [S, "step", "month", "yhat", "lower", "upper", "actual"]
        if len(y) < 20:
            return pd.DataFrame(columns=cols)
        train = y[:-holdout]
        m = R.ar_fit(train, [1, 2])
        if m is None:
            return pd.DataFrame(columns=cols)
        s2 = m["ssr"] / m["nobs"]
        f = R.ar_predict(train, m, holdout)
        psi = _psi(m["coefs"], [1, 2], holdout)
        se = np.sqrt(s2 * np.cumsum(psi**2))
        return pd.DataFrame({S: name, "step": np.arange(1, holdout + 1, dtype="int32"), "month": months[-holdout:],
                             "yhat": f, "lower": f - D.Z_975 * se, "upper": f + D.Z_975 * se, "actual": y[-holdout:]})

    return per_series(read_monthly_grid(spark, base), [S], kernel,
                      "series_name string, step int, month date, yhat double, lower double, upper double, actual double")


def ar_order_selection_forecast(spark: SparkSession, base: str, holdout: int = 12, max_lag: int = 15) -> DataFrame:
    """Best AR lag subset by BIC on the training months, refitted and predicting the last 12 months."""

    def kernel(pdf):
        name, months, y = _series(pdf)
        cols = [S, "step", "month", "lags", "yhat", "actual"]
        if len(y) < 40:
            return pd.DataFrame(columns=cols)
        train = y[:-holdout]
        lags = R.best_subset_ar(train, max_lag)
        if lags is None:
            return pd.DataFrame(columns=cols)
        m = R.ar_fit(train, lags, least_norm=True) if lags else {"const": float(np.mean(train)), "coefs": [], "lags": []}
        f = R.ar_predict(train, m, holdout)
        return pd.DataFrame({S: name, "step": np.arange(1, holdout + 1, dtype="int32"), "month": months[-holdout:],
                             "lags": [lags] * holdout, "yhat": f, "actual": y[-holdout:]})

    return per_series(read_monthly_grid(spark, base), [S], kernel,
                      "series_name string, step int, month date, lags array<int>, yhat double, actual double")


def ar_model_comparison(spark: SparkSession, base: str, holdout: int = 12, max_lag: int = 15) -> DataFrame:
    """Hold-out MSE of AR(1), AR(2) and the BIC-selected AR, ranked per series."""

    def kernel(pdf):
        name, months, y = _series(pdf)
        if len(y) < 40:
            return pd.DataFrame(columns=[S, "model", "mse", "rank"])
        train, test = y[:-holdout], y[-holdout:]
        sel = R.best_subset_ar(train, max_lag)
        rows = []
        for label, lags in (("ar1", [1]), ("ar2", [1, 2]), ("ar_selected", sel)):
            if lags is None:
                rows.append((label, None))
                continue
            m = R.ar_fit(train, lags, least_norm=True) if lags else {"const": float(np.mean(train)), "coefs": [], "lags": []}
            rows.append((label, None if m is None else float(np.mean((test - R.ar_predict(train, m, holdout)) ** 2))))
        out = pd.DataFrame(rows, columns=["model", "mse"])
        out["rank"] = out.sort_values(["mse", "model"]).reset_index().reset_index().set_index("index")["level_0"] + 1
        out.loc[out["mse"].isna(), "rank"] = None
        out.insert(0, S, name)
        return out

    return per_series(read_monthly_grid(spark, base), [S], kernel, "series_name string, model string, mse double, rank int")


# --- tests ------------------------------------------------------------------------------------

def adf_test(spark: SparkSession, base: str) -> DataFrame:
    """Augmented Dickey-Fuller test with constant and AIC lag choice per series."""

    def kernel(pdf):
        name, _, y = _series(pdf)
        r = R.adf_test(y)
        if r is None:
            return pd.DataFrame([(name, len(y), None, None, None, None, None, None, None, None)], columns=_ADF_COLS)
        c = r["crit"]
        return pd.DataFrame([(name, len(y), r["stat"], r["p_value"], r["used_lag"], r["nobs"], c["1%"], c["5%"], c["10%"],
                              bool(r["p_value"] <= 0.05))], columns=_ADF_COLS)

    return per_series(read_monthly_grid(spark, base), [S], kernel,
                      "series_name string, n int, adf_stat double, p_value double, used_lag int, nobs int, "
                      "crit_1 double, crit_5 double, crit_10 double, stationary boolean")


_ADF_COLS = [S, "n", "adf_stat", "p_value", "used_lag", "nobs", "crit_1", "crit_5", "crit_10", "stationary"]


def kpss_test(spark: SparkSession, base: str) -> DataFrame:
    """KPSS level-stationarity test per series."""

    def kernel(pdf):
        name, _, y = _series(pdf)
        r = R.kpss_test(y)
        if r is None:
            return pd.DataFrame([(name, len(y), None, None, None, None)], columns=[S, "n", "lags", "kpss_stat", "p_value", "stationary"])
        return pd.DataFrame([(name, len(y), r["lags"], r["stat"], r["p_value"], bool(r["p_value"] > 0.05))],
                            columns=[S, "n", "lags", "kpss_stat", "p_value", "stationary"])

    return per_series(read_monthly_grid(spark, base), [S], kernel,
                      "series_name string, n int, lags int, kpss_stat double, p_value double, stationary boolean")


def stationarity_scan(spark: SparkSession, base: str) -> DataFrame:
    """ADF after 0, 1 and 2 differences, and the smallest number of differences that is stationary."""

    def kernel(pdf):
        name, _, y = _series(pdf)
        rows = []
        v = y
        for d in range(3):
            r = R.adf_test(v) if len(v) >= 4 else None
            if r is None:
                rows.append([name, d, None, None, None, None, None])
            else:
                rows.append([name, d, r["nobs"], r["used_lag"], r["stat"], r["p_value"], bool(r["p_value"] <= 0.05)])
            v = np.diff(v)
        ok = [row[1] for row in rows if row[6]]
        for row in rows:
            row.append(min(ok) if ok else None)
        return pd.DataFrame(rows, columns=[S, "d", "nobs", "used_lag", "adf_stat", "p_value", "stationary", "min_d"])

    return per_series(read_monthly_grid(spark, base), [S], kernel,
                      "series_name string, d int, nobs int, used_lag int, adf_stat double, p_value double, "
                      "stationary boolean, min_d int")


def _decomposition_resid(y: np.ndarray, m: int = 12) -> np.ndarray:
    n = len(y)
    trend = np.full(n, np.nan)
    half = m // 2
    for t in range(half, n - half):
        trend[t] = (0.5 * y[t - half] + y[t - half + 1:t + half].sum() + 0.5 * y[t + half]) / m
    det = y - trend
    means = np.array([np.nanmean(det[j::m]) for j in range(m)])
    seas = means - means.mean()
    return y - trend - seas[np.arange(n) % m]


def detrend_comparison(spark: SparkSession, base: str) -> DataFrame:
    """ADF on log series minus a rolling mean, minus an EWMA, and on a decomposition residual."""
    a = filters.alpha_from(halflife=12)

    def kernel(pdf):
        name, _, y = _series(pdf)
        if len(y) == 0 or np.any(y <= 0):
            return pd.DataFrame(columns=[S, "method", "nobs", "adf_stat", "p_value", "stationary"])
        z = np.log(y)
        roll = pd.Series(z).rolling(12).mean().to_numpy()
        variants = {"rolling": z - roll, "ewma": z - filters.ewma_adjusted(z, a)}
        variants["decomposition"] = _decomposition_resid(z) if len(z) >= 24 else np.array([])
        rows = []
        for method, v in variants.items():
            v = v[~np.isnan(v)]
            r = R.adf_test(v) if len(v) >= 4 else None
            rows.append((name, method, None, None, None, None) if r is None else
                        (name, method, r["nobs"], r["stat"], r["p_value"], bool(r["p_value"] <= 0.05)))
        return pd.DataFrame(rows, columns=[S, "method", "nobs", "adf_stat", "p_value", "stationary"])

    return per_series(read_monthly_grid(spark, base), [S], kernel,
                      "series_name string, method string, nobs int, adf_stat double, p_value double, stationary boolean")


# --- partial autocorrelation and identification --------------------------------------------

def pacf_yule_walker(spark: SparkSession, base: str, max_lag: int = 40) -> DataFrame:
    """Yule-Walker partial autocorrelation (Durbin-Levinson) with 95% limits."""

    def kernel(pdf):
        name, _, y = _series(pdf)
        n = len(y)
        k = min(max_lag, n // 2 - 1)
        r = R.acf_values(y, max(k, 0))
        if r is None or k < 1:
            return pd.DataFrame(columns=[S, "lag", "pacf", "bound", "significant"])
        p = R.pacf_durbin_levinson(r, k)
        b = D.Z_975 / math.sqrt(n)
        return pd.DataFrame({S: name, "lag": np.arange(1, k + 1, dtype="int32"), "pacf": p, "bound": b,
                             "significant": np.abs(p) > b})

    return per_series(read_monthly_grid(spark, base), [S], kernel,
                      "series_name string, lag int, pacf double, bound double, significant boolean")


def pacf_ols(spark: SparkSession, base: str, max_lag: int = 20) -> DataFrame:
    """Partial autocorrelation as the last coefficient of successive OLS autoregressions."""

    def kernel(pdf):
        name, _, y = _series(pdf)
        k = min(max_lag, len(y) - 1)
        rows = [(name, lag, rows_used, v) for lag, rows_used, v in R.pacf_ols(y, k)]
        return pd.DataFrame(rows, columns=[S, "lag", "rows_used", "pacf"])

    return per_series(read_monthly_grid(spark, base), [S], kernel, "series_name string, lag int, rows_used int, pacf double")


def _acf_pacf_flags(w: np.ndarray, nl: int, z: float = D.Z_975):
    n = len(w)
    r = R.acf_values(w, nl)
    if r is None:
        return None
    prior = np.concatenate([[0.0], np.cumsum(r[1:nl] ** 2)])
    bound = z * np.sqrt((1 + 2 * prior) / n)
    pac = R.pacf_durbin_levinson(r, nl)
    return r[1:], bound, pac, z / math.sqrt(n)


def order_identification_report(spark: SparkSession, base: str) -> DataFrame:
    """Suggested p, q, P, Q from significant ACF and PACF lags after seasonal and first differencing."""

    def kernel(pdf):
        name, _, y = _series(pdf)
        w = y[13:] - y[12:-1] - y[1:-12] + y[:-13] if len(y) > 13 else np.array([])
        n = len(w)
        if n < 26:
            return pd.DataFrame(columns=[S, "n", "p", "q", "sp", "sq"])
        nl = min(24, n // 2 - 1)
        got = _acf_pacf_flags(w, nl, 1.96)
        if got is None:
            return pd.DataFrame([(name, n, 0, 0, 0, 0)], columns=[S, "n", "p", "q", "sp", "sq"])
        r, bound, pac, pb = got
        sig_a = np.abs(r) > bound
        sig_p = np.abs(pac) > pb
        q = max([k for k in (1, 2, 3) if sig_a[k - 1]], default=0)
        p = max([k for k in (1, 2, 3) if sig_p[k - 1]], default=0)
        sq = int(nl >= 12 and bool(sig_a[11]))
        sp = int(nl >= 12 and bool(sig_p[11]))
        return pd.DataFrame([(name, n, p, q, sp, sq)], columns=[S, "n", "p", "q", "sp", "sq"])

    return per_series(read_monthly_grid(spark, base), [S], kernel, "series_name string, n int, p int, q int, sp int, sq int")


def series_diagnostics(spark: SparkSession, base: str, max_lag: int = 24) -> DataFrame:
    """One report per series: ADF verdict, ACF with Bartlett bands and Yule-Walker PACF with limits."""

    def kernel(pdf):
        name, _, y = _series(pdf)
        n = len(y)
        nl = min(max_lag, n // 2 - 1)
        adf = R.adf_test(y)
        got = _acf_pacf_flags(y, nl) if nl >= 1 else None
        row = {S: name, "n": n, "adf_stat": None, "adf_p": None, "stationary": None,
               "acf": None, "acf_bound": None, "acf_significant_lags": None, "pacf": None, "pacf_bound": None,
               "pacf_significant_lags": None}
        if adf is not None:
            row.update(adf_stat=adf["stat"], adf_p=adf["p_value"], stationary=bool(adf["p_value"] <= 0.05))
        if got is not None:
            r, bound, pac, pb = got
            row.update(acf=list(r), acf_bound=list(bound), pacf=list(pac), pacf_bound=pb,
                       acf_significant_lags=[int(k) + 1 for k in np.where(np.abs(r) > bound)[0]],
                       pacf_significant_lags=[int(k) + 1 for k in np.where(np.abs(pac) > pb)[0]])
        return pd.DataFrame([row])

    return per_series(read_monthly_grid(spark, base), [S], kernel,
                      "series_name string, n int, adf_stat double, adf_p double, stationary boolean, acf array<double>, "
                      "acf_bound array<double>, acf_significant_lags array<int>, pacf array<double>, pacf_bound double, "
                      "pacf_significant_lags array<int>")


def residual_diagnostics(spark: SparkSession, base: str) -> DataFrame:
    """Standardised AR(2) residuals and normal Q-Q positions per series."""

    def kernel(pdf):
        name, months, y = _series(pdf)
        cols = [S, "month", "resid", "z", "rank", "qq_theory"]
        if len(y) < 6:
            return pd.DataFrame(columns=cols)
        m = R.ar_fit(y, [1, 2])
        if m is None:
            return pd.DataFrame(columns=cols)
        e = m["resid"]
        mo = months[2:]
        N = len(e)
        sd = float(np.std(e, ddof=1)) if N > 1 else 0.0
        z = (e - e.mean()) / sd if sd > 0 else np.full(N, np.nan)
        order = np.lexsort((np.arange(N), e))
        rank = np.empty(N, dtype="int32")
        rank[order] = np.arange(1, N + 1)
        return pd.DataFrame({S: name, "month": mo, "resid": e, "z": z, "rank": rank,
                             "qq_theory": D.norm_ppf((rank - 0.5) / N)})

    return per_series(read_monthly_grid(spark, base), [S], kernel,
                      "series_name string, month date, resid double, z double, rank int, qq_theory double")


def residual_report(spark: SparkSession, base: str, bins: int = 10, lags: int = 30) -> DataFrame:
    """Histogram and correlogram of each series' AR(2) residuals, to show whether the model leaves structure behind.

    Histogram rows hold a bin's edges and count of standardised residuals;
    correlogram rows hold a lag's autocorrelation between its Bartlett limits.
    """

    def kernel(pdf):
        name, _, y = _series(pdf)
        fit = R.ar_fit(y, [1, 2], least_norm=True) if len(y) >= 6 else None
        rows = []
        if fit is not None and np.std(fit["resid"], ddof=1) > 1e-9 * np.abs(y).max():
            e = fit["resid"]
            z, n = e / np.std(e, ddof=1), len(e)
            edges = np.linspace(z.min(), z.max(), bins + 1)
            places = np.clip(np.searchsorted(edges, z + 1e-9, side="right") - 1, 0, bins - 1)  # a value on an edge belongs above it
            counts = np.bincount(places, minlength=bins)
            rows += [(name, "histogram", i + 1, edges[i], edges[i + 1], float(counts[i])) for i in range(bins)]
            r = np.array([e[k:] @ e[:n - k] for k in range(1, min(lags, n - 1) + 1)]) / (e @ e)
            limits = D.Z_975 * np.sqrt((1 + 2 * np.concatenate([[0], np.cumsum(r**2)[:-1]])) / n)
            rows += [(name, "correlogram", k, -limit, limit, value) for k, (limit, value) in enumerate(zip(limits, r), 1)]
        return pd.DataFrame(rows, columns=[S, "part", "position", "low", "high", "value"])

    return per_series(read_monthly_grid(spark, base), [S], kernel,
                      "series_name string, part string, position int, low double, high double, value double")
