"""Values of the per-series model jobs against plain formulas, written out step by step."""

import numpy as np
import pandas as pd
import pytest

from conftest import data_dir
from tempora.plans import macro, series_models as jobs
from tempora.sources.monthly import read_monthly_grid
from tempora.sources.tables import MACRO_MEASURES, read_current_macro


@pytest.fixture(scope="module")
def base():
    return data_dir("sf0.01")


@pytest.fixture(scope="module")
def series(spark, base):
    grid = read_monthly_grid(spark, base).toPandas().sort_values("month")
    return {name: y.to_numpy() for name, y in grid.groupby("series_name")["y"]}


def _by_series(df, order):
    return {name: rows for name, rows in df.toPandas().sort_values(order).groupby("series_name")}


def _fit(y, lags, start=None):
    """Coefficients, residuals and normal matrix of a regression on an intercept and lags."""
    start = start or max(lags)
    x = np.array([[1.0, *[y[t - lag] for lag in lags]] for t in range(start, len(y))])
    coefficients = np.linalg.lstsq(x, y[start:], rcond=None)[0]
    return coefficients, y[start:] - x @ coefficients, x


def _predict(y, coefficients, lags, steps):
    y = list(y)
    for _ in range(steps):
        y.append(coefficients[0] + sum(c * y[-lag] for c, lag in zip(coefficients[1:], lags)))
    return np.array(y[-steps:])


def test_simple_exp_smoothing(spark, base, series):
    found = _by_series(jobs.simple_exp_smoothing(spark, base), "month")
    assert found.keys() == series.keys()
    for name, y in series.items():
        level, fitted = [y[0]], [y[0]]
        for value in y[1:]:
            fitted.append(level[-1])
            level.append(0.7 * value + 0.3 * level[-1])
        np.testing.assert_allclose(found[name][["level", "fitted", "resid"]], np.column_stack([level, fitted, y - fitted]), atol=1e-9)


def test_holt_winters_fixed(spark, base, series):
    found = _by_series(jobs.holt_winters_fixed(spark, base), "month")
    chosen = {name: y for name, y in series.items() if len(y) >= 24 and y.min() > 0}
    assert found.keys() == chosen.keys() and chosen
    for name, y in chosen.items():
        level = y[:12].mean()
        growth, season, rows = (y[12:24].mean() / level) ** (1 / 12), list(y[:12] / level), []
        for t, value in enumerate(y):
            ahead, s = level * growth, season[t]
            now = 0.7 * value / s + 0.3 * ahead
            season.append(0.7 * value / ahead + 0.3 * s)
            growth, level = 0.1 * now / level + 0.9 * growth, now
            rows.append((ahead * s, level, growth, season[-1]))
        np.testing.assert_allclose(found[name][["fitted", "level", "trend", "season"]], rows, rtol=1e-9)


def test_ar_fit(spark, base, series):
    found = jobs.ar_fit(spark, base).toPandas().set_index(["series_name", "p"])
    for name, y in series.items():
        for p in (1, 2):
            row, (coefficients, resid, x) = found.loc[(name, p)], _fit(y, range(1, p + 1))
            assert row["nobs"] == len(y) - p
            if row["const"] is None or np.isnan(row["const"]):
                assert len(resid) < p + 2 or np.linalg.matrix_rank(x) <= p
                continue
            np.testing.assert_allclose([row["const"], *row["coefs"]], coefficients, rtol=1e-6)
            assert row["sigma2"] == pytest.approx((resid**2).mean(), rel=1e-6)
            assert row["aic"] == pytest.approx(len(resid) * np.log((resid**2).mean()) + 2 * (p + 1), rel=1e-6)


def test_ar_forecasts(spark, base, series):
    lags = (1, 2, 3, 12, 13, 14)
    subset, plain = (_by_series(job(spark, base), "step") for job in (jobs.ar_subset_fit, jobs.ar_forecast))
    assert subset and plain
    for name, rows in subset.items():
        np.testing.assert_allclose(rows["yhat"], _predict(series[name], _fit(series[name], lags)[0], lags, 13), rtol=1e-6)
    for name, rows in plain.items():
        train, held_out = series[name][:-12], series[name][-12:]
        (c, a1, a2), resid, _ = _fit(train, (1, 2))
        psi = [1.0, a1]
        while len(psi) < 12:
            psi.append(a1 * psi[-1] + a2 * psi[-2])
        half = 1.959964 * np.sqrt((resid**2).mean() * np.cumsum(np.square(psi)))
        yhat = _predict(train, (c, a1, a2), (1, 2), 12)
        np.testing.assert_allclose(rows[["yhat", "lower", "upper", "actual"]], np.column_stack([yhat, yhat - half, yhat + half, held_out]), rtol=1e-6)


def test_pacf_is_the_last_coefficient(spark, base, series):
    for name, rows in _by_series(jobs.pacf_ols(spark, base), "lag").items():
        y = series[name]
        for row in rows.dropna().itertuples():
            assert row.rows_used == len(y) - row.lag
            assert row.pacf == pytest.approx(_fit(y, range(1, row.lag + 1))[0][-1], rel=1e-5, abs=1e-7)


def test_kpss(spark, base, series):
    for row in jobs.kpss_test(spark, base).dropna().collect():
        y = series[row["series_name"]]
        n, e = len(y), y - y.mean()
        lags = int(12 * (n / 100) ** 0.25)
        covered = sum((1 - j / (lags + 1)) * sum(e[t] * e[t - j] for t in range(j, n)) for j in range(1, min(lags, n - 1) + 1))
        stat = sum(e[:t + 1].sum() ** 2 for t in range(n)) / (n**2 * ((e**2).sum() + 2 * covered) / n)
        assert (row["n"], row["lags"]) == (n, lags) and row["kpss_stat"] == pytest.approx(stat, rel=1e-8)
        assert row["p_value"] == pytest.approx(np.interp(stat, [0.347, 0.463, 0.574, 0.739], [0.1, 0.05, 0.025, 0.01]))


def _unit_root(y):
    """(rows, lags, t-ratio) of the Dickey-Fuller regression with the lags of lowest AIC."""
    n, d = len(y), np.diff(y)
    most = min(int(np.ceil(12 * (n / 100) ** 0.25)), n // 2 - 2)

    def fit(k, start):
        x = np.array([[1.0, y[t], *[d[t - j] for j in range(1, k + 1)]] for t in range(start, len(d))])
        b, target = np.linalg.lstsq(x, d[start:], rcond=None)[0], d[start:]
        ssr = ((target - x @ b) ** 2).sum()
        return b, ssr, x

    aic = []
    for k in range(most + 1):
        _, ssr, x = fit(k, most)
        aic.append(len(x) * np.log(ssr / len(x)) + 2 * (k + 2))
    k = int(np.argmin(aic))
    b, ssr, x = fit(k, k)
    return len(x), k, b[1] / np.sqrt(ssr / (len(x) - k - 2) * np.linalg.inv(x.T @ x)[1, 1])


def test_stationarity_scan(spark, base, series):
    checked = 0
    for name, rows in _by_series(jobs.stationarity_scan(spark, base), "d").items():
        stationary = [row.d for row in rows.itertuples() if row.stationary]
        assert (rows["min_d"].isna().all() if not stationary else (rows["min_d"] == min(stationary)).all())
        for row in rows.dropna(subset=["adf_stat"]).itertuples():
            y = np.diff(series[name], n=row.d)
            if len(y) > 60:
                assert (row.nobs, row.used_lag, row.adf_stat) == pytest.approx(_unit_root(y), rel=1e-5)
                assert row.stationary == (row.p_value <= 0.05)
                checked += 1
    assert checked > 5


def test_residual_diagnostics_and_report(spark, base, series):
    residuals = _by_series(jobs.residual_diagnostics(spark, base), "month")
    report = _by_series(jobs.residual_report(spark, base), ["part", "position"])
    for name, rows in report.items():
        e = _fit(series[name], (1, 2))[1]
        n, z = len(e), e / np.std(e, ddof=1)
        np.testing.assert_allclose(residuals[name]["resid"], e, rtol=1e-5, atol=1e-6 * np.abs(series[name]).max())
        bins, lags = (rows[rows["part"] == part] for part in ("histogram", "correlogram"))
        assert len(bins) == 10 and bins["value"].sum() == n
        for row in bins.itertuples():
            last = row.position == 10
            assert row.value == sum(row.low - 1e-9 <= v and (last or v < row.high - 1e-9) for v in z)
        r = [sum(e[t] * e[t - k] for t in range(k, n)) / (e**2).sum() for k in lags["position"]]
        np.testing.assert_allclose(lags["value"], r, atol=1e-7)
        np.testing.assert_allclose(lags["high"], [1.959964 * np.sqrt((1 + 2 * sum(x * x for x in r[:k])) / n) for k in range(len(r))], rtol=1e-6)
        assert (lags["low"] == -lags["high"]).all() and len(lags) == min(30, n - 1)
    assert len(report) > 10


def test_correlation_matrix(spark, base):
    found = macro.correlation_matrix(spark, base).toPandas().set_index(["economy", "basis", "x", "y"])
    table = read_current_macro(spark, base).toPandas().sort_values(["economy", "year", "quarter"])
    for economy, rows in table.groupby("economy"):
        rows = rows.set_index(pd.PeriodIndex.from_fields(year=rows["year"], quarter=rows["quarter"], freq="Q"))[MACRO_MEASURES].asfreq("Q")
        for basis, values in (("level", rows), ("diff", rows.diff())):
            expected = values.corr(min_periods=2)
            got = found.loc[(economy, basis)]["corr"].unstack()[MACRO_MEASURES].loc[MACRO_MEASURES]
            np.testing.assert_allclose(got.to_numpy(float), expected.to_numpy(), atol=1e-8)
