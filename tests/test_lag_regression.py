"""Regressions from summed products against least squares on whole series."""

import numpy as np
import pandas as pd

from conftest import data_dir
from tempora.operators.lag_regression import lag_products, solve_products
from tempora.plans.traffic import WEEK, WEEK_LAGS, traffic_week_forecast
from tempora.sources.tables import read_traffic


def _least_squares(y, lags):
    start = max(lags)
    x = np.column_stack([np.ones(len(y) - start), *[y[start - lag:len(y) - lag] for lag in lags]])
    return np.linalg.lstsq(x, y[start:], rcond=None)[0]


def test_slices_give_the_fit_of_the_whole_series(spark):
    r = np.random.default_rng(0)
    rows = [(k, i, v) for k in "ab" for i, v in enumerate(r.normal(size=500).cumsum().tolist())] + [("flat", i, 1.0) for i in range(50)]
    products = lag_products(spark.createDataFrame(rows, "k string, at int, y double"), ["k"], "at", "y", (1, 3, 7), slice_rows=20).collect()
    found = {p.k: solve_products(np.array(p.products)) for p in products}
    assert found["flat"] is None
    for k in "ab":
        np.testing.assert_allclose(found[k], _least_squares(np.array([v for key, _, v in rows if key == k]), (1, 3, 7)), rtol=1e-8)


def test_week_forecasts_equal_a_plain_fit(spark):
    base = data_dir("sf0.1")
    found = traffic_week_forecast(spark, base).toPandas()
    readings = read_traffic(spark, base, ["sensor_id", "reading_ts", "vehicle_count"]).toPandas().dropna()
    readings["hour"] = readings["reading_ts"].dt.floor("h")
    checked = 0
    for sensor, rows in readings.groupby("sensor_id"):
        y = rows.groupby("hour")["vehicle_count"].sum().astype(float).asfreq("h").ffill()
        got = found[found["sensor_id"] == sensor].sort_values("step")
        if len(y) < 4 * WEEK:
            assert got.empty
            continue
        values, forecasts = y.to_numpy(), []
        for known in (values[:-WEEK], values):
            fit, run = _least_squares(known, WEEK_LAGS), list(known)
            for _ in range(WEEK):
                run.append(fit[0] + sum(c * run[-lag] for c, lag in zip(fit[1:], WEEK_LAGS)))
            forecasts.append(np.array(run[-WEEK:]))
        np.testing.assert_allclose(got["yhat"], forecasts[1], rtol=1e-6)
        np.testing.assert_allclose(got["rmse"], np.sqrt(((forecasts[0] - values[-WEEK:]) ** 2).mean()), rtol=1e-6)
        np.testing.assert_allclose(got["naive_rmse"], np.sqrt(((values[-2 * WEEK:-WEEK] - values[-WEEK:]) ** 2).mean()), rtol=1e-9)
        assert list(got["hour"]) == list(pd.date_range(y.index[-1], periods=WEEK + 1, freq="h")[1:])
        checked += 1
    assert checked
