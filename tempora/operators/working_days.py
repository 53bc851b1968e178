"""Business periods by the working days of holiday calendars.

A table of days answers, for each calendar and day, which working day, business
month or business day's hours an event falls into.  The table holds one row per
calendar and day, however many events there are.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tempora.functions.calendar import weekday0

#: C: each working day; CBM and CBMS: last and first working day of each month; BH: hours of working days.
RULES = ["C", "CBM", "CBMS", "BH"]
#: A month has at least this many weekdays, so fewer holidays leave it a working day.
WEEKDAYS_OF_MONTH = 20


def working_day_table(holidays: DataFrame, first: dt.date, last: dt.date) -> DataFrame:
    """For each calendar and day: the latest working day, business month end and start up to it, and the working day before.

    ``holidays`` has calendar and day.  Columns: calendar, day, C, CBM, CBMS and before.
    """
    counted = holidays.groupBy("calendar").agg(F.count_distinct("day").alias("n"))
    start = F.add_months(F.trunc(F.lit(first), "month"), F.lit(-2) - F.floor(F.col("n") / WEEKDAYS_OF_MONTH).cast("int"))
    days = counted.select("calendar", F.explode(F.sequence(start, F.last_day(F.lit(last)), F.expr("INTERVAL 1 DAY"))).alias("day"))
    off = holidays.select("calendar", "day", F.lit(True).alias("off")).distinct()
    open_ = F.when((weekday0("day") < 5) & F.col("off").isNull(), F.col("day"))
    marked = days.join(off, ["calendar", "day"], "left").select("calendar", "day", open_.alias("working"))
    month = Window.partitionBy("calendar", F.trunc("day", "month"))
    ends = marked.select("*", F.max("working").over(month).alias("end"), F.min("working").over(month).alias("start"))
    so_far = Window.partitionBy("calendar").orderBy("day").rowsBetween(Window.unboundedPreceding, 0)

    def latest(anchor: Column) -> Column:
        return F.max(anchor).over(so_far)

    table = ends.select(
        "calendar", "day", latest(F.col("working")).alias("C"), latest(F.when(F.col("day") == F.col("end"), F.col("day"))).alias("CBM"),
        latest(F.when(F.col("day") == F.col("start"), F.col("day"))).alias("CBMS"))
    return table.withColumn("before", F.lag("C").over(Window.partitionBy("calendar").orderBy("day"))).filter(F.col("day") >= F.lit(first))


def business_buckets(events: DataFrame, hour: str, table: DataFrame, opens: int = 9, closes: int = 17) -> DataFrame:
    """Join events with every calendar and add (rule, bucket), one row per rule.

    ``hour`` is a column with whole hours.  Events outside opening hours count for the last open hour before them.
    """
    day = F.to_date(hour)
    found = events.withColumn("day", day).join(table, "day")
    in_hours = (F.col("C") == F.col("day")) & (F.hour(hour) >= opens)
    open_hour = F.when(in_hours, F.least(F.hour(hour), F.lit(closes - 1))).otherwise(closes - 1)
    open_day = F.when(in_hours, F.col("day")).otherwise(F.col("before"))
    midnight = {rule: F.col(rule).cast("timestamp_ntz") for rule in RULES[:3]}
    buckets = midnight | {"BH": open_day.cast("timestamp_ntz") + F.make_dt_interval(F.lit(0), open_hour)}
    rules = F.array(*[F.struct(F.lit(rule).alias("rule"), buckets[rule].alias("bucket")) for rule in RULES])
    return found.select("calendar", *events.columns, F.inline(rules))
