"""Monthly series from raw text readings.

``monthly_means`` turns raw readings into one value per series and month;
``monthly_grid`` lays each series on its gap-free month grid, carrying the
last value over missing or null months.  Both scale with the data: the
first shuffle is on the near-unique ``reading_id``; the second aggregates
with map-side partial sums, so a series with a huge number of readings
still reaches the grid step as at most one row per month.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tempora.functions.calendar import parse_month
from tempora.sources.tables import read_table


def read_readings(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, "monthly_readings", ["reading_id", "series_name", "source", "period_text", "value"])


def parsed_readings(raw: DataFrame) -> DataFrame:
    """Readings with a ``month`` column (null when the period text is unreadable)."""
    return raw.withColumn("month", parse_month(F.col("period_text")))


def distinct_readings(raw: DataFrame) -> DataFrame:
    """One row per ``reading_id`` with its parsed month; unreadable periods keep a null month."""
    parsed = parsed_readings(raw)
    return parsed.groupBy("reading_id").agg(
        F.first("series_name").alias("series_name"),
        F.first("source").alias("source"),
        F.first("period_text").alias("period_text"),
        F.max("value").alias("value"),
        F.first("month").alias("month"),
    )


def monthly_means(raw: DataFrame) -> DataFrame:
    """(series_name, month, y, n_readings, n_null, source) over readable, distinct readings."""
    readings = distinct_readings(raw).filter(F.col("month").isNotNull())
    return readings.groupBy("series_name", "month").agg(
        F.avg("value").alias("y"),
        F.count(F.lit(1)).alias("n_readings"),
        F.count_if(F.col("value").isNull()).alias("n_null"),
        F.min("source").alias("source"),
    )


def monthly_grid(means: DataFrame) -> DataFrame:
    """Gap-free monthly grid per series from its first to its last valued month.

    Missing months and null means take the previous value.  Each series has at
    most one row per calendar month here, so the window by series is bounded.
    """
    w_all = Window.partitionBy("series_name")
    w = Window.partitionBy("series_name").orderBy("month")
    valued = F.when(F.col("y").isNotNull(), F.col("month"))
    staged = (
        means.select("series_name", "month", "y")
        .withColumn("_first", F.min(valued).over(w_all))
        .withColumn("_last", F.max(valued).over(w_all))
        .withColumn("_yff", F.last("y", ignorenulls=True).over(w.rowsBetween(Window.unboundedPreceding, 0)))
        .withColumn("_next", F.lead("month").over(w))
        .filter((F.col("month") >= F.col("_first")) & (F.col("month") <= F.col("_last")))
    )
    stop = F.least(F.coalesce(F.add_months(F.col("_next"), -1), F.col("month")), F.col("_last"))
    return staged.select(
        "series_name",
        F.explode(F.sequence(F.col("month"), stop, F.expr("INTERVAL 1 MONTH"))).alias("month"),
        F.col("_yff").alias("y"),
    )


def read_monthly_grid(spark: SparkSession, base: str) -> DataFrame:
    return monthly_grid(monthly_means(read_readings(spark, base)))
