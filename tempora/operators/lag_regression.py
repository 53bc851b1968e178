"""Regressions of long series on their own lags, from sums that tasks can add up.

A series is cut into slices of time.  Each slice also gets the rows before it
that its lags reach back to, so it can pair values with lags on its own.  A
regression only needs the sums of all products of these columns.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def with_lags(series: DataFrame, keys: Sequence[str], at: str, value: str, lags: Sequence[int], slice_rows: int = 4096) -> DataFrame:
    """``series`` with columns ``lag_<n>`` that hold the value ``n`` rows before, found slice by slice.

    ``at`` numbers each key's rows without gaps.
    """
    size = max(slice_rows, max(lags))
    own = F.floor(F.col(at) / size)
    reached = F.when(F.pmod(F.col(at), F.lit(size)) >= size - max(lags), F.array(own, own + 1)).otherwise(F.array(own))
    order = Window.partitionBy(*keys, "_slice").orderBy(at)
    lagged = series.select("*", F.explode(reached).alias("_slice")).select(
        "*", *[F.lag(value, lag).over(order).alias(f"lag_{lag}") for lag in lags])
    return lagged.filter(F.floor(F.col(at) / size) == F.col("_slice")).drop("_slice")


def lag_products(series: DataFrame, keys: Sequence[str], at: str, value: str, lags: Sequence[int],
                 by: Sequence[str] = (), slice_rows: int = 4096) -> DataFrame:
    """One row per ``keys`` and ``by`` with ``rows`` and ``products``, the lower triangle of the columns' cross products.

    The columns are 1, the value at each lag, and the value itself.  Rows without all lags don't count.
    """
    complete = with_lags(series, keys, at, value, lags, slice_rows).filter(F.col(f"lag_{max(lags)}").isNotNull())
    columns = [F.lit(1.0), *[F.col(f"lag_{lag}") for lag in lags], F.col(value)]
    products = [F.sum(x * y) for i, x in enumerate(columns) for y in columns[:i + 1]]
    return complete.groupBy(*keys, *by).agg(F.count(F.lit(1)).alias("rows"), F.array(*products).alias("products"))


def solve_products(products: np.ndarray, dependent: float = 1e-12) -> np.ndarray | None:
    """Intercept and lag coefficients from a triangle of products; None if the columns are linearly dependent."""
    size = int((np.sqrt(8 * len(products) + 1) - 1) / 2)
    matrix = np.zeros((size, size))
    matrix[np.tril_indices(size)] = products
    matrix += np.tril(matrix, -1).T
    x, y = matrix[:-1, :-1], matrix[:-1, -1]
    length = np.sqrt(np.diag(x))
    if not np.isfinite(matrix).all() or (length <= 0).any():
        return None
    scaled = x / np.outer(length, length)
    if np.linalg.eigvalsh(scaled)[0] < dependent:
        return None
    return np.linalg.solve(scaled, y / length) / length
