"""Order-line jobs on business time: working-day calendars and promised delivery times."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tempora.functions.calendar import hour_of
from tempora.functions.durations import duration
from tempora.operators.working_days import business_buckets, working_day_table
from tempora.session import stored
from tempora.sources.tables import read_current_order_lines, read_table


def resample_custom_business(spark: SparkSession, base: str) -> DataFrame:
    """Category sales by the working days, business months and business hours of each country's holidays.

    Lines are added up per hour first, so the calendars only meet one row per category and hour.
    """
    lines = read_current_order_lines(spark, base, ["category", "order_date", "sales"])
    hourly = stored(lines.groupBy("category", hour_of(F.col("order_date")).alias("hour")).agg(
        F.count(F.lit(1)).alias("lines"), F.sum("sales").alias("sales")), "hourly_sales")
    span = hourly.agg(F.to_date(F.min("hour")).alias("first"), F.to_date(F.max("hour")).alias("last")).first()
    holidays = read_table(spark, base, "holiday_calendar").select(F.col("country").alias("calendar"), F.col("holiday_date").alias("day"))
    if span["first"] is None:
        span = {"first": dt.date(1970, 1, 1), "last": dt.date(1970, 1, 1)}
    table = working_day_table(holidays, span["first"], span["last"])
    return business_buckets(hourly, "hour", table).groupBy("calendar", "category", "rule", "bucket").agg(
        F.sum("lines").alias("lines"), F.sum("sales").alias("sales_sum"))


RESAMPLE_CUSTOM_BUSINESS_SQL = """
WITH cur AS (
  SELECT category, sales, order_date
  FROM (SELECT *, row_number() OVER (PARTITION BY row_id ORDER BY loaded_at DESC) rn FROM order_lines) WHERE rn = 1
), days AS (
  SELECT CAST(unnest(generate_series(min(order_date)::DATE - INTERVAL 1 YEAR, max(order_date)::DATE + INTERVAL 40 DAY, INTERVAL 1 DAY)) AS DATE) d
  FROM cur
), calendars AS (SELECT DISTINCT country FROM holiday_calendar),
working AS (
  SELECT country, d FROM calendars, days
  WHERE isodow(d) < 6 AND (country, d) NOT IN (SELECT (country, holiday_date) FROM holiday_calendar)
), anchors AS (
  SELECT country, 'C' rule, d::TIMESTAMP a FROM working
  UNION ALL SELECT country, 'CBM', max(d)::TIMESTAMP FROM working GROUP BY country, date_trunc('month', d)
  UNION ALL SELECT country, 'CBMS', min(d)::TIMESTAMP FROM working GROUP BY country, date_trunc('month', d)
  UNION ALL SELECT country, 'BH', d + to_hours(h) FROM working, generate_series(9, 16) t(h)
), asked AS (SELECT cur.*, country, rule FROM cur, calendars, (VALUES ('C'), ('CBM'), ('CBMS'), ('BH')) r(rule))
SELECT asked.country calendar, category, asked.rule, a bucket, count(*)::BIGINT lines, sum(sales) sales_sum
FROM asked ASOF JOIN anchors ON asked.country = anchors.country AND asked.rule = anchors.rule AND asked.order_date >= anchors.a
GROUP BY ALL
"""


#: How long an order may take to ship, by ship mode: a text, or a number and its unit.
PROMISES = {"standard": "6 days 12 hours", "expedited": "3 days 12 hours", "overnight": "1 days 12 hours 30 min", "pickup": (12, "h")}


def late_shipments(spark: SparkSession, base: str, promises: dict[str, str | tuple[float, str]] = PROMISES) -> DataFrame:
    """Current order lines that shipped later than their ship mode promises, and by how many hours."""
    lines = read_current_order_lines(spark, base, ["row_id", "ship_mode", "order_date", "ship_date"])
    promised = F.lit(None).cast("interval day to second")
    for mode, promise in promises.items():
        promised = F.when(F.col("ship_mode") == mode, duration(promise)).otherwise(promised)
    late = F.expr("timestampdiff(MICROSECOND, due, ship_date)") / 3.6e9
    return (lines.withColumn("due", (F.col("order_date") + promised).cast("timestamp_ntz")).filter("ship_date > due")
            .select("row_id", "ship_mode", "due", late.alias("late_hours")))


LATE_SHIPMENTS_SQL = """
WITH cur AS (
  SELECT row_id, ship_mode, ship_date, order_date + CASE ship_mode WHEN 'standard' THEN INTERVAL 156 HOUR WHEN 'expedited' THEN INTERVAL 84 HOUR
           WHEN 'overnight' THEN INTERVAL 2190 MINUTE WHEN 'pickup' THEN INTERVAL 12 HOUR END due
  FROM (SELECT *, row_number() OVER (PARTITION BY row_id ORDER BY loaded_at DESC) rn FROM order_lines) WHERE rn = 1
)
SELECT row_id, ship_mode, due, (epoch_us(ship_date) - epoch_us(due)) / 3.6e9 late_hours FROM cur WHERE ship_date > due
"""
