"""Calendar spines without a spine join.

``densify`` fills the steps between consecutive rows of each series: a
row's successor is found with ``lead`` and the gap is exploded in place.
Rows per series are bounded by the calendar once the data is aggregated to
one row per step, so the window by key never holds an unbounded group, and
no second table has to be joined back.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def densify(
    df: DataFrame,
    keys: Sequence[str],
    ts: str,
    step: Column,
    before: Callable[[Column], Column],
    carry: Sequence[str] = (),
    fill: dict[str, Column] | None = None,
    stop: Column | None = None,
) -> DataFrame:
    """Insert the missing steps after each row, up to the next row of the same key.

    ``step`` is the sequence increment, ``before(next_ts)`` the last step
    strictly before the next row.  Columns in ``carry`` repeat the row's value
    on inserted steps; ``fill`` gives inserted steps a constant; all other
    columns are null on inserted steps.  ``stop`` optionally caps the range.
    Adds ``_inserted`` (false on original rows).
    """
    fill = fill or {}
    w = Window.partitionBy(*keys).orderBy(ts)
    nxt = F.lead(F.col(ts)).over(w)
    staged = df.withColumn("_next", nxt)
    end = F.coalesce(before(F.col("_next")), F.col(ts))
    if stop is not None:
        end = F.least(end, stop)
    others = [c for c in df.columns if c not in (*keys, ts)]
    exploded = staged.select(*keys, *others, F.posexplode(F.sequence(F.col(ts), end, step)).alias("_pos", ts))
    cols = []
    for c in others:
        if c in carry:
            cols.append(F.col(c))
        elif c in fill:
            cols.append(F.when(F.col("_pos") == 0, F.col(c)).otherwise(fill[c]).alias(c))
        else:
            cols.append(F.when(F.col("_pos") == 0, F.col(c)).alias(c))
    return exploded.select(*keys, ts, *cols, (F.col("_pos") > 0).alias("_inserted"))
