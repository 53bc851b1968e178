"""Reduce the buckets of time series with a caller's own rule.

Spark sorts each bucket's rows by time; the reducer gets them in pieces and
keeps only its own state.  So a bucket of any size takes little memory.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from typing import Any, Protocol

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_schema

from tempora.kernels.runner import kernel_partitions, ship_package


class Reducer(Protocol):
    """Collects one bucket.  A new one is made for each bucket."""

    def add(self, times: np.ndarray, values: np.ndarray) -> None:
        """Take the bucket's next rows, in time order."""

    def result(self) -> tuple[Any, ...]:
        """The bucket's values, one for each result column."""


def reduce_buckets(df: DataFrame, keys: Sequence[str], bucket: Column, time: str, value: str,
                   reducer: Callable[[], Reducer], result: str) -> DataFrame:
    """One row per key and ``bucket`` with the columns that ``result`` names, such as ``days bigint, fall double``.

    Rows with equal times come in the order of their values.
    """
    rows = df.select(*keys, bucket.alias("bucket"), F.col(time).alias("_time"), F.col(value).alias("_value"))
    group = [*keys, "bucket"]
    schema = T.StructType(rows.schema.fields[:-2] + T.StructType.fromDDL(result).fields)
    arrow = to_arrow_schema(schema)

    def reduce(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, state, done = None, None, []

        def finished() -> pa.RecordBatch:
            plain = [[x.item() if isinstance(x, np.generic) else x for x in row] for row in done]
            columns = list(zip(*plain)) or [[] for _ in arrow]
            return pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(columns, arrow)], schema=arrow)

        for batch in batches:
            if not batch.num_rows:
                continue
            new = np.zeros(batch.num_rows, bool)
            for name in group:
                column = batch[name]
                before, after = column.slice(0, len(column) - 1), column.slice(1)
                differ = pc.fill_null(pc.not_equal(before, after), False).to_numpy(zero_copy_only=False)
                new[1:] |= differ | (before.is_null().to_numpy(zero_copy_only=False) != after.is_null().to_numpy(zero_copy_only=False))
            starts = [0, *np.flatnonzero(new).tolist(), batch.num_rows]
            times, values = (batch[c].to_numpy(zero_copy_only=False) for c in ("_time", "_value"))
            for start, stop in zip(starts, starts[1:]):
                key = tuple(batch[name][start].as_py() for name in group)
                if state is None or key != current:
                    if state is not None:
                        done.append((*current, *state.result()))
                    current, state = key, reducer()
                state.add(times[start:stop], values[start:stop])
            if len(done) > 10_000:
                yield finished()
                done = []
        if state is not None:
            done.append((*current, *state.result()))
        yield finished()

    ship_package()
    return (rows.repartition(kernel_partitions(df), *group).sortWithinPartitions(*group, "_time", "_value")
            .mapInArrow(reduce, schema))


class First:
    """The first value and its time."""

    def __init__(self) -> None:
        self.first: tuple[Any, ...] | None = None

    def add(self, times: np.ndarray, values: np.ndarray) -> None:
        if self.first is None:
            self.first = (times[0], values[0])

    def result(self) -> tuple[Any, ...]:
        return self.first or (None, None)


class Drawdown:
    """Rows, the largest fall from an earlier high as a share of it, and the times of that high and of the low.

    Values are positive.  Of equal falls the earliest counts; without a fall there are no times.
    """

    def __init__(self) -> None:
        self.rows, self.high, self.high_time = 0, -np.inf, None
        self.fall, self.peak, self.trough = 0.0, None, None

    def add(self, times: np.ndarray, values: np.ndarray) -> None:
        seen = np.concatenate([[self.high], values])
        highs = np.maximum.accumulate(seen)
        at = np.maximum.accumulate(np.where(seen[1:] > highs[:-1], np.arange(len(values)), -1))  # where each high was reached
        falls = (highs[1:] - values) / highs[1:]
        i = int(falls.argmax())
        if falls[i] > self.fall:
            self.fall, self.trough = float(falls[i]), times[i]
            self.peak = times[at[i]] if at[i] >= 0 else self.high_time
        self.rows += len(values)
        if at[-1] >= 0:
            self.high, self.high_time = highs[-1], times[at[-1]]

    def result(self) -> tuple[Any, ...]:
        return self.rows, self.fall, self.peak, self.trough
