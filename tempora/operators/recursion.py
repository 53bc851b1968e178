"""Smoothing and running totals of long series, in slices of time that run side by side.

Every slice is worked out as if nothing came before it.  What the slice before
hands over only fades by a constant factor per row, so the slices' last values
give every slice its start, and each row adds its share of it.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import DoubleType, StructField, StructType

from tempora.kernels.runner import ship_package
from tempora.session import stored


def fading_sum(values: np.ndarray, factor: float) -> np.ndarray:
    """s[t] = factor * s[t-1] + values[t], from a start of zero."""
    if factor == 1:
        return np.cumsum(values)
    out, last = np.empty(len(values)), 0.0
    for i, value in enumerate(values.tolist()):
        last = factor * last + value
        out[i] = last
    return out


def recursion(series: DataFrame, keys: Sequence[str], at: str, value: str, factor: float, name: str, slice_rows: int = 4096) -> DataFrame:
    """``series`` with the column ``name``: ``factor`` times its value in the row before, plus ``value``.

    ``at`` numbers each key's rows from 0 without gaps.  A factor of 1 gives running totals.
    """
    sliced = series.withColumn("_slice", F.floor(F.col(at) / slice_rows))
    schema = StructType(sliced.schema.fields + [StructField(name, DoubleType())])
    arrow = to_arrow_schema(schema)

    def one_slice(table: pa.Table) -> pa.Table:
        table = table.sort_by(at)
        return table.append_column(name, pa.array(fading_sum(table[value].to_numpy(), factor))).cast(arrow)

    ship_package()
    local = stored(sliced.groupBy(*keys, "_slice").applyInArrow(one_slice, schema), "slices")
    ends = local.groupBy(*keys, "_slice").agg(F.max_by(name, at).alias("end"), F.count(F.lit(1)).alias("rows"))
    in_order = ends.groupBy(*keys).agg(F.array_sort(F.collect_list(F.struct("_slice", "end", "rows"))).alias("ends"))
    start = F.struct(F.lit(0.0).alias("now"), F.array().cast("array<double>").alias("starts"))
    starts = F.aggregate("ends", start, lambda state, end: F.struct(
        (state["now"] * F.pow(F.lit(factor), end["rows"]) + end["end"]).alias("now"),
        F.array_append(state["starts"], state["now"]).alias("starts")))["starts"]
    handed = in_order.select(*keys, F.posexplode(starts).alias("_slice", "_start"))
    return local.join(handed, [*keys, "_slice"]).withColumn(
        name, F.col(name) + F.col("_start") * F.pow(F.lit(factor), F.col(at) % slice_rows + 1)).drop("_slice", "_start")
