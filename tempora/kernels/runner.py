"""Run a NumPy kernel once per series with ``applyInPandas``, or on many series side by side.

The kernels live in this package; registering it for pickling by value
lets Python workers run them without the package being installed on the
executors.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

import tempora

_registered = False


def ship_package() -> None:
    global _registered
    if not _registered:
        cloudpickle.register_pickle_by_value(tempora)
        _registered = True


def kernel_partitions(df: DataFrame) -> int:
    """Partition count for CPU-heavy kernel stages: at least twice the cluster's cores,
    and no fewer than other shuffles have.

    Kernel inputs are small in bytes but costly per row, so the count is
    set explicitly; adaptive execution would otherwise merge them into a
    few tasks by size.
    """
    spark = df.sparkSession
    shuffle = int(spark.conf.get("spark.sql.shuffle.partitions", "200"))
    return max(spark.sparkContext.defaultParallelism * 2, shuffle)


def per_series(df: DataFrame, keys: Sequence[str], fn: Callable[[pd.DataFrame], pd.DataFrame], schema: str) -> DataFrame:
    """Group by ``keys`` and run ``fn`` on each group's rows (one bounded series).

    The explicit hash repartition on ``keys`` satisfies the grouping, so it
    adds no second shuffle.
    """
    ship_package()
    return df.repartition(kernel_partitions(df), *keys).groupBy(*keys).applyInPandas(fn, schema=schema)


def per_row(df: DataFrame, fn: Callable, schema: str) -> DataFrame:
    """Run ``fn`` over Arrow batches of rows (each row is one packed task)."""
    ship_package()

    def run(batches):
        for pdf in batches:
            out = fn(pdf)
            if len(out):
                yield out

    return df.mapInPandas(run, schema=schema)


def packed_series(grid: DataFrame, min_months: int) -> DataFrame:
    """One row per series with its months and values as arrays (at most one entry per calendar month)."""
    packed = grid.groupBy("series_name").agg(F.sort_array(F.collect_list(F.struct("month", "y"))).alias("_pts"))
    return packed.select("series_name", F.col("_pts.month").alias("months"), F.col("_pts.y").alias("ys")).filter(F.size("months") >= min_months)


def side_by_side(grid: DataFrame, min_months: int, fn: Callable[[list, list, list], pd.DataFrame], schema: str) -> DataFrame:
    """Run ``fn`` on the names, months and values of up to 200 monthly series at a time.

    Iterative fits cost less this way than one by one, since each NumPy call
    serves all of them.
    """
    packed = packed_series(grid, min_months)

    def run(pdf):
        parts = [pdf.iloc[at:at + 200] for at in range(0, len(pdf), 200)]
        found = [fn(part["series_name"].tolist(), part["months"].tolist(), [np.asarray(y, dtype=float) for y in part["ys"]])
                 for part in parts]
        return pd.concat(found) if found else pdf.iloc[:0]

    return per_row(packed.repartition(kernel_partitions(packed), "series_name"), run, schema)
