"""Recursions over slices, and the jobs on hourly counts that use them, against one pass over each whole series."""

import numpy as np
import pytest

from conftest import data_dir
from tempora.kernels.regression import kpss_test
from tempora.operators.recursion import recursion
from tempora.plans import traffic


@pytest.mark.parametrize("factor", [1.0, 0.9, -0.5, 0.0])
def test_slices_continue_each_other(spark, factor):
    values = np.random.default_rng(0).normal(size=100).tolist()
    rows = [(k, i, v * (2 if k == "b" else 1)) for k, n in (("a", 100), ("b", 20), ("c", 1)) for i, v in enumerate(values[:n])]
    found = recursion(spark.createDataFrame(rows, "k string, at int, v double"), ["k"], "at", "v", factor, "s", slice_rows=10).collect()
    last, expected = {}, {}
    for k, i, v in rows:
        last[k] = expected[k, i] = factor * last.get(k, 0.0) + v
    assert {(r.k, r.at): r.s for r in found} == pytest.approx(expected)


@pytest.fixture(scope="module")
def hourly(spark):
    rows = traffic.hourly_series(spark, data_dir("sf0.1")).toPandas().sort_values("hour")
    return {sensor: y for sensor, y in rows.groupby("sensor_id")["y"]}


def test_stationarity_of_hourly_counts(spark, hourly):
    found = traffic.hourly_stationarity(spark, data_dir("sf0.1")).toPandas()
    assert len(found) == len(hourly)
    for row in found.itertuples():
        expected = kpss_test(hourly[row.sensor_id].to_numpy())
        assert (row.n, row.lags) == (len(hourly[row.sensor_id]), expected["lags"])
        assert row.kpss_stat == pytest.approx(expected["stat"], rel=1e-8) and row.stationary == (expected["p_value"] > 0.05)
