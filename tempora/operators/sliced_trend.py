"""Hodrick-Prescott trend of long series, solved in slices of time.

The trend solves a system in which each row touches only two rows to either
side.  So two rows at the end of a slice part it from the next one.  Each slice
is solved for its own values and for one unit of each parting row beside it; a
small system then gives the parting rows, and every other row adds its shares.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tempora.kernels.filters import hp_trend, solve_pentadiagonal
from tempora.kernels.runner import ship_package
from tempora.session import stored

_PARTING = 2


def coupling(row: int, other: int, n: int, smoothness: float) -> float:
    """Entry of the trend's system for two rows of a series of ``n`` rows (five at least)."""
    first, step = min(row, other), abs(row - other)
    if step == 2:
        return smoothness
    if step == 1:
        return smoothness * (-2 if first in (0, n - 2) else -4)
    return 1 + smoothness * (1 if row in (0, n - 1) else 5 if row in (1, n - 2) else 6)


def solve_slice(y: np.ndarray, start: int, n: int, smoothness: float) -> tuple[np.ndarray, np.ndarray]:
    """(own, shares): each row's value if the parting rows were zero, and what one unit of each takes from it.

    The four shares belong to the two rows before the slice and to its own last two rows.
    """
    stop, shares = start + len(y), np.zeros((len(y), 2 * _PARTING))
    if len(y) == n:
        return hp_trend(y, smoothness), shares
    inner = range(start, stop if stop == n else stop - _PARTING)
    diagonals = [np.array([coupling(i, i + step, n, smoothness) for i in inner[:len(inner) - step]]) for step in range(3)]
    sides = [y[:len(inner)]]
    for parting in (start - 2, start - 1, stop - 2, stop - 1):
        side = np.zeros(len(inner))
        for i in range(max(parting - 2, start), min(parting + 3, inner.stop)):
            if parting >= 0 and (parting < start or parting >= inner.stop):
                side[i - start] = coupling(i, parting, n, smoothness)
        sides.append(side)
    own = y.copy()
    own[:len(inner)], *taken = solve_pentadiagonal(*diagonals, sides)
    shares[:len(inner)] = np.column_stack(taken)
    return own, shares


def solve_parting_rows(at: np.ndarray, own: np.ndarray, shares: np.ndarray, n: int, size: int, smoothness: float) -> np.ndarray:
    """Values of the parting rows of a series, two for each slice but the last, from the rows around them."""
    slices = -(-n // size)
    place = {t: i for i, t in enumerate(at.tolist())}
    parting = [k * size + size - _PARTING + i for k in range(slices - 1) for i in range(_PARTING)]
    number = {t: i for i, t in enumerate(parting)}
    matrix, side = np.zeros((len(parting), len(parting))), np.zeros(len(parting))
    for t, i in number.items():
        side[i] += own[place[t]]
        for other in range(t - 2, min(t + 3, n)):
            weight = coupling(t, other, n, smoothness)
            if other in number:
                matrix[i, number[other]] += weight
                continue
            side[i] -= weight * own[place[other]]
            for j, share in zip(range(_PARTING * (other // size - 1), _PARTING * (other // size + 1)), shares[place[other]]):
                if 0 <= j < len(parting):
                    matrix[i, j] -= weight * share
    return np.linalg.solve(matrix, side)


def sliced_trend(series: DataFrame, keys: Sequence[str], at: str, value: str, rows: str, smoothness: float, slice_rows: int = 2048) -> DataFrame:
    """``series`` with the column ``trend``.

    ``at`` numbers each key's rows from 0 without gaps, and ``rows`` holds their
    number.  Per slice, eight numbers of a key meet in one task.
    """
    sliced = series.withColumn("_slice", F.floor(F.col(at) / slice_rows))
    solved_fields = [T.StructField("_own", T.DoubleType()), T.StructField("_shares", T.ArrayType(T.DoubleType()))]
    key_fields = [series.schema[k] for k in keys]
    starts = T.StructType(key_fields + [T.StructField("_slice", T.LongType()), T.StructField("_beside", T.ArrayType(T.DoubleType()))])

    def one_slice(pdf: pd.DataFrame) -> pd.DataFrame:
        pdf = pdf.sort_values(at)
        own, shares = solve_slice(pdf[value].to_numpy(float), int(pdf[at].iloc[0]), int(pdf[rows].iloc[0]), smoothness)
        return pdf.assign(_own=own, _shares=list(shares))

    def join_slices(pdf: pd.DataFrame) -> pd.DataFrame:
        n = int(pdf[rows].iloc[0])
        found = solve_parting_rows(pdf[at].to_numpy(), pdf["_own"].to_numpy(), np.stack(pdf["_shares"]), n, slice_rows, smoothness)
        padded = np.concatenate([np.zeros(_PARTING), found, np.zeros(_PARTING)])
        beside = [padded[_PARTING * k:_PARTING * (k + 2)] for k in range(-(-n // slice_rows))]
        return pd.DataFrame({**{k: [pdf[k].iloc[0]] * len(beside) for k in keys}, "_slice": range(len(beside)), "_beside": beside})

    ship_package()
    solved = stored(sliced.groupBy(*keys, "_slice").applyInPandas(one_slice, T.StructType(sliced.schema.fields + solved_fields)), "slices")
    place = F.col(at) % slice_rows
    edges = solved.filter((place < _PARTING) | (place >= slice_rows - 2 * _PARTING)).select(*keys, at, rows, "_own", "_shares")
    beside = edges.groupBy(*keys).applyInPandas(join_slices, starts)
    taken = F.aggregate(F.zip_with("_shares", "_beside", lambda share, x: share * x), F.lit(0.0), lambda total, x: total + x)
    parting = (place >= slice_rows - _PARTING) & (F.col("_slice") < F.floor((F.col(rows) - 1) / slice_rows))
    own_value = F.element_at("_beside", (place - slice_rows + 2 * _PARTING + 1).cast("int"))
    return solved.join(beside, [*keys, "_slice"]).withColumn("trend", F.when(parting, own_value).otherwise(F.col("_own") - taken)).drop(
        "_slice", "_own", "_shares", "_beside")
