"""Road-sensor jobs: fixed-interval and daily resampling, hourly spines,
calendar features and profiles, weekend tests and count quantiles.

Readings are de-duplicated on ``reading_id`` (near unique, so the shuffle is
even).  A sensor that holds a large share of all readings is handled by
partial aggregation: every aggregate here is decomposable, and windows run
only after readings are reduced to one row per sensor and hour or day.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tempora.functions.calendar import floor_to_step, hour_of, weekday0
from tempora.functions.udfs import t_two_sided_p_udf
from tempora.kernels.regression import ar_predict
from tempora.kernels.runner import per_row
from tempora.operators.lag_regression import lag_products, solve_products, with_lags
from tempora.operators.recursion import recursion
from tempora.operators.sliced_trend import sliced_trend
from tempora.operators.spine import densify
from tempora.session import stored
from tempora.sources.tables import read_table, read_traffic


def resample_fixed_interval(spark: SparkSession, base: str, step_hours: int = 2) -> DataFrame:
    """Readings per sensor in fixed intervals counted from midnight: count, mean and sum."""
    r = read_traffic(spark, base, ["sensor_id", "reading_ts", "vehicle_count"])
    return r.groupBy("sensor_id", floor_to_step(F.col("reading_ts"), step_hours * 3600).alias("bucket")).agg(
        F.count(F.lit(1)).alias("readings"),
        F.avg("vehicle_count").alias("mean_count"),
        F.sum("vehicle_count").alias("sum_count"),
    )


RESAMPLE_FIXED_INTERVAL_SQL = """
WITH r AS (SELECT DISTINCT ON (reading_id) * FROM traffic_counts)
SELECT sensor_id, date_trunc('day', reading_ts) + (hour(reading_ts) // 2) * INTERVAL 2 HOUR AS bucket,
       count(*)::BIGINT readings, avg(vehicle_count) mean_count, sum(vehicle_count)::BIGINT sum_count
FROM r GROUP BY 1, 2
"""


def resample_dense(spark: SparkSession, base: str) -> DataFrame:
    """Every calendar day from each sensor's first to last reading, empty days summing to zero."""
    r = read_traffic(spark, base, ["sensor_id", "reading_ts", "vehicle_count"])
    daily = r.groupBy("sensor_id", F.to_date("reading_ts").alias("day")).agg(
        F.count(F.lit(1)).alias("readings"),
        F.coalesce(F.sum("vehicle_count"), F.lit(0)).alias("total"),
        F.avg("vehicle_count").alias("mean_count"),
    )
    dense = densify(
        daily, ["sensor_id"], "day", F.expr("INTERVAL 1 DAY"), lambda n: F.date_sub(n, 1),
        fill={"readings": F.lit(0).cast("bigint"), "total": F.lit(0).cast("bigint")},
    )
    return dense.select("sensor_id", "day", "readings", "total", "mean_count")


RESAMPLE_DENSE_SQL = """
WITH r AS (SELECT DISTINCT ON (reading_id) * FROM traffic_counts),
d AS (SELECT sensor_id, CAST(reading_ts AS DATE) AS dd, count(*) n, coalesce(sum(vehicle_count), 0) t, avg(vehicle_count) m FROM r GROUP BY 1, 2),
rng AS (SELECT sensor_id, min(dd) f, max(dd) l FROM d GROUP BY 1),
sp AS (SELECT sensor_id, CAST(unnest(generate_series(f, l, INTERVAL 1 DAY)) AS DATE) AS dd FROM rng)
SELECT sp.sensor_id, sp.dd AS day, coalesce(n, 0)::BIGINT readings, coalesce(t, 0)::BIGINT total, m AS mean_count
FROM sp LEFT JOIN d USING (sensor_id, dd)
"""


def time_extent(spark: SparkSession, base: str) -> DataFrame:
    """First and last reading per sensor, readings, distinct hours, hour span and missing hours."""
    r = read_traffic(spark, base, ["sensor_id", "reading_ts"])
    hourly = r.groupBy("sensor_id", hour_of(F.col("reading_ts")).alias("hour")).agg(
        F.count(F.lit(1)).alias("n"), F.min("reading_ts").alias("lo"), F.max("reading_ts").alias("hi")
    )
    per = hourly.groupBy("sensor_id").agg(
        F.min("lo").alias("first_ts"), F.max("hi").alias("last_ts"), F.sum("n").alias("readings"),
        F.count(F.lit(1)).alias("hours"), F.min("hour").alias("h0"), F.max("hour").alias("h1"),
    )
    span = (F.expr("timestampdiff(HOUR, h0, h1)") + 1).cast("bigint")
    return per.select(
        "sensor_id", "first_ts", "last_ts", "readings", "hours",
        span.alias("span_hours"), (span - F.col("hours")).alias("missing_hours"),
    )


TIME_EXTENT_SQL = """
WITH r AS (SELECT DISTINCT ON (reading_id) * FROM traffic_counts)
SELECT sensor_id, min(reading_ts) first_ts, max(reading_ts) last_ts, count(*)::BIGINT readings,
       count(DISTINCT date_trunc('hour', reading_ts))::BIGINT AS hours,
       (date_diff('hour', min(date_trunc('hour', reading_ts)), max(date_trunc('hour', reading_ts))) + 1)::BIGINT span_hours,
       (date_diff('hour', min(date_trunc('hour', reading_ts)), max(date_trunc('hour', reading_ts))) + 1
        - count(DISTINCT date_trunc('hour', reading_ts)))::BIGINT missing_hours
FROM r GROUP BY 1
"""


def series_calendar_spine(spark: SparkSession, base: str) -> DataFrame:
    """Every hour from each sensor's first to last reading hour, flagged when it holds a reading."""
    raw = read_table(spark, base, "traffic_counts", ["sensor_id", "reading_ts"])
    hours = raw.select("sensor_id", hour_of(F.col("reading_ts")).alias("hour")).distinct()
    dense = densify(hours, ["sensor_id"], "hour", F.expr("INTERVAL 1 HOUR"), lambda n: n - F.expr("INTERVAL 1 HOUR"))
    dense = dense.withColumn("_first", F.min("hour").over(Window.partitionBy("sensor_id")))
    return dense.select(
        "sensor_id", "hour",
        F.expr("timestampdiff(HOUR, _first, hour)").cast("bigint").alias("position"),
        (~F.col("_inserted")).alias("has_reading"),
    )


SERIES_CALENDAR_SPINE_SQL = """
WITH h AS (SELECT DISTINCT sensor_id, date_trunc('hour', reading_ts) hr FROM traffic_counts),
rng AS (SELECT sensor_id, min(hr) f, max(hr) l FROM h GROUP BY 1),
sp AS (SELECT sensor_id, f, unnest(generate_series(f, l, INTERVAL 1 HOUR)) hr FROM rng)
SELECT sp.sensor_id, sp.hr AS hour, date_diff('hour', f, sp.hr)::BIGINT position, h.hr IS NOT NULL has_reading
FROM sp LEFT JOIN h ON h.sensor_id = sp.sensor_id AND h.hr = sp.hr
"""


def calendar_features(spark: SparkSession, base: str) -> DataFrame:
    """Calendar parts, ISO week, weekend flag and text labels of every distinct reading."""
    r = read_traffic(spark, base, ["reading_id", "reading_ts"])
    ts = F.col("reading_ts")
    wd = weekday0(ts)
    return r.select(
        "reading_id", "reading_ts",
        F.year(ts).alias("year"), F.month(ts).alias("month"), F.dayofmonth(ts).alias("day"),
        F.hour(ts).alias("hour"), F.minute(ts).alias("minute"),
        wd.alias("weekday"), F.weekofyear(ts).alias("iso_week"), (wd >= 5).alias("is_weekend"),
        F.date_format(ts, "MMMM").alias("month_name"),
        F.date_format(ts, "EEE-MMMM-dd").alias("label"),
        F.concat_ws("-", F.year(ts).cast("string"), F.month(ts).cast("string")).alias("year_month"),
    )


CALENDAR_FEATURES_SQL = """
WITH r AS (SELECT DISTINCT ON (reading_id) * FROM traffic_counts)
SELECT reading_id, reading_ts, year(reading_ts)::INT AS year, month(reading_ts)::INT AS month, day(reading_ts)::INT AS day,
       hour(reading_ts)::INT AS hour, minute(reading_ts)::INT AS minute, (isodow(reading_ts) - 1)::INT weekday,
       weekofyear(reading_ts)::INT iso_week, isodow(reading_ts) >= 6 is_weekend,
       strftime(reading_ts, '%B') month_name, strftime(reading_ts, '%a-%B-%d') label,
       year(reading_ts) || '-' || month(reading_ts) year_month
FROM r
"""


def two_sample_ttest(spark: SparkSession, base: str) -> DataFrame:
    """Pooled two-sided t-test of weekend against weekday counts per sensor.

    Moments come from one partial aggregation; only the per-sensor result row
    reaches Python, for the Student-t tail probability.
    """
    r = read_traffic(spark, base, ["sensor_id", "reading_ts", "vehicle_count"]).filter(F.col("vehicle_count").isNotNull())
    v = F.col("vehicle_count").cast("double")
    wkend = weekday0(F.col("reading_ts")) >= 5
    m = r.groupBy("sensor_id").agg(
        F.count_if(wkend).alias("n_a"), F.count_if(~wkend).alias("n_b"),
        F.avg(F.when(wkend, v)).alias("mean_a"), F.avg(F.when(~wkend, v)).alias("mean_b"),
        F.var_samp(F.when(wkend, v)).alias("var_a"), F.var_samp(F.when(~wkend, v)).alias("var_b"),
    )
    df = F.col("n_a") + F.col("n_b") - 2
    pooled = F.sqrt(((F.col("n_a") - 1) * F.col("var_a") + (F.col("n_b") - 1) * F.col("var_b")) / df)
    ok = (F.col("n_a") >= 2) & (F.col("n_b") >= 2) & (F.col("pooled_sd") > 0)
    t = (F.col("mean_a") - F.col("mean_b")) / (F.col("pooled_sd") * F.sqrt(1.0 / F.col("n_a") + 1.0 / F.col("n_b")))
    out = m.withColumn("pooled_sd", F.when((F.col("n_a") >= 1) & (F.col("n_b") >= 1) & (df > 0), pooled))
    out = out.withColumn("t_stat", F.when(ok, t)).withColumn("df", df.cast("bigint"))
    return out.select(
        "sensor_id", "n_a", "n_b", "mean_a", "mean_b", "pooled_sd", "t_stat", "df",
        F.when(ok, t_two_sided_p_udf(F.col("t_stat"), F.col("df").cast("double"))).alias("p_value"),
    )


TWO_SAMPLE_TTEST_STATS_SQL = """
WITH r AS (SELECT DISTINCT ON (reading_id) * FROM traffic_counts WHERE vehicle_count IS NOT NULL),
m AS (SELECT sensor_id, count_if(isodow(reading_ts) >= 6)::BIGINT n_a, count_if(isodow(reading_ts) < 6)::BIGINT n_b,
        avg(vehicle_count) FILTER (WHERE isodow(reading_ts) >= 6) mean_a,
        avg(vehicle_count) FILTER (WHERE isodow(reading_ts) < 6) mean_b,
        var_samp(vehicle_count) FILTER (WHERE isodow(reading_ts) >= 6) va,
        var_samp(vehicle_count) FILTER (WHERE isodow(reading_ts) < 6) vb FROM r GROUP BY 1)
SELECT sensor_id, n_a, n_b, mean_a, mean_b, sqrt(((n_a - 1) * va + (n_b - 1) * vb) / (n_a + n_b - 2)) pooled_sd,
       (mean_a - mean_b) / (sqrt(((n_a - 1) * va + (n_b - 1) * vb) / (n_a + n_b - 2)) * sqrt(1.0 / n_a + 1.0 / n_b)) t_stat,
       (n_a + n_b - 2)::BIGINT df
FROM m
"""


def traffic_calendar_profile(spark: SparkSession, base: str) -> DataFrame:
    """Mean, count and maximum hourly vehicle count per sensor, weekday and hour of day."""
    r = read_traffic(spark, base, ["sensor_id", "reading_ts", "vehicle_count"]).filter(F.col("vehicle_count").isNotNull())
    wd = weekday0(F.col("reading_ts"))
    return (
        r.groupBy("sensor_id", wd.alias("weekday"), F.hour("reading_ts").alias("hour"))
        .agg(F.avg("vehicle_count").alias("mean_count"), F.count(F.lit(1)).alias("n"), F.max("vehicle_count").alias("max_count"))
        .select("sensor_id", "weekday", "hour", (F.col("weekday") >= 5).alias("is_weekend"), "mean_count", "n", "max_count")
    )


TRAFFIC_CALENDAR_PROFILE_SQL = """
WITH r AS (SELECT DISTINCT ON (reading_id) * FROM traffic_counts WHERE vehicle_count IS NOT NULL)
SELECT sensor_id, (isodow(reading_ts) - 1)::INT weekday, hour(reading_ts)::INT AS hour, isodow(reading_ts) >= 6 is_weekend,
       avg(vehicle_count) mean_count, count(*)::BIGINT n, max(vehicle_count) max_count
FROM r GROUP BY 1, 2, 3, 4
"""

COUNT_QUANTILES = [0.05, 0.25, 0.5, 0.75, 0.95]


def approx_hourly_count_quantiles(spark: SparkSession, base: str, accuracy: int = 10000) -> DataFrame:
    """Per-sensor count quantiles from mergeable sketches (rank error at most n / accuracy).

    ``percentile_approx`` builds a bounded-size summary per task and merges
    them, so a sensor with a third of all readings costs no more memory than
    any other; ``accuracy = 10000`` keeps the rank error near 0.0001 n.
    """
    r = read_traffic(spark, base, ["sensor_id", "vehicle_count"]).filter(F.col("vehicle_count").isNotNull())
    qs = F.array(*[F.lit(q) for q in COUNT_QUANTILES])
    agg = r.groupBy("sensor_id").agg(
        F.percentile_approx("vehicle_count", qs, accuracy).alias("vals"), F.count(F.lit(1)).alias("n")
    )
    return agg.select("sensor_id", F.inline(F.arrays_zip(qs.alias("q"), F.col("vals").alias("value"))), "n")


#: Turns a median absolute deviation into a standard deviation for normally distributed counts.
MAD_TO_STD = 1.4826


def sensor_incident_report(spark: SparkSession, base: str, deviations: float = 3) -> DataFrame:
    """Outages of each sensor, and runs of hours with far more or fewer vehicles than usual.

    Usual is the median of the sensor's counts at the same weekday and hour of
    day; far is over ``deviations`` robust standard deviations from it.  Median
    and spread come from one shuffle, and normal hours are dropped before runs
    are formed.
    """
    readings = read_traffic(spark, base, ["sensor_id", "reading_ts", "vehicle_count"])
    hourly = readings.groupBy("sensor_id", hour_of(F.col("reading_ts")).alias("hour")).agg(F.sum("vehicle_count").alias("n"))
    hour = F.expr("INTERVAL 1 HOUR")
    dense = densify(hourly, ["sensor_id"], "hour", hour, lambda following: following - hour)
    alike = Window.partitionBy("sensor_id", F.weekday("hour"), F.hour("hour"))
    judged = dense.withColumn("off", F.col("n") - F.median("n").over(alike)).withColumn("mad", F.median(F.abs("off")).over(alike))
    far = (F.col("mad") > 0) & (F.abs("off") > deviations * MAD_TO_STD * F.col("mad"))
    kind = F.when(F.col("n").isNull(), "silent").when(far, F.when(F.col("off") > 0, "high").otherwise("low"))
    odd = judged.withColumn("kind", kind).filter("kind IS NOT NULL")
    # Hours of one run keep their distance to their rank among the hours of that kind.
    rank = F.row_number().over(Window.partitionBy("sensor_id", "kind").orderBy("hour"))
    run = F.expr("timestampdiff(HOUR, TIMESTAMP_NTZ '1970-01-01', hour)") - rank
    return odd.withColumn("run", run).groupBy("sensor_id", "kind", "run").agg(
        F.min("hour").alias("start_hour"), F.max("hour").alias("end_hour"), F.count(F.lit(1)).alias("hours"),
        F.sum("off").alias("deviation"),
    ).drop("run")


SENSOR_INCIDENT_REPORT_SQL = """
WITH r AS (SELECT DISTINCT ON (reading_id) * FROM traffic_counts),
h AS (SELECT sensor_id, date_trunc('hour', reading_ts) hr, sum(vehicle_count)::DOUBLE n FROM r GROUP BY 1, 2),
sp AS (SELECT sensor_id, unnest(generate_series(min(hr), max(hr), INTERVAL 1 HOUR)) hr FROM h GROUP BY 1),
d AS (SELECT sp.sensor_id, sp.hr, n, isodow(sp.hr) wd, hour(sp.hr) hd FROM sp LEFT JOIN h USING (sensor_id, hr)),
m AS (SELECT sensor_id, wd, hd, median(n) med FROM d GROUP BY ALL),
o AS (SELECT d.*, n - med AS off FROM d JOIN m USING (sensor_id, wd, hd)),
s AS (SELECT sensor_id, wd, hd, median(abs(off)) mad FROM o GROUP BY ALL),
k AS (SELECT o.*, CASE WHEN n IS NULL THEN 'silent' WHEN mad > 0 AND off > 3 * 1.4826 * mad THEN 'high'
                       WHEN mad > 0 AND off < -3 * 1.4826 * mad THEN 'low' ELSE 'normal' END kind
      FROM o JOIN s USING (sensor_id, wd, hd)),
c AS (SELECT *, kind IS DISTINCT FROM lag(kind) OVER (PARTITION BY sensor_id ORDER BY hr) starts FROM k),
g AS (SELECT *, sum(starts::INT) OVER (PARTITION BY sensor_id ORDER BY hr) run FROM c)
SELECT sensor_id, kind, min(hr) start_hour, max(hr) end_hour, count(*)::BIGINT AS hours, sum(off) deviation
FROM g WHERE kind <> 'normal' GROUP BY sensor_id, kind, run
"""


def hourly_series(spark: SparkSession, base: str) -> DataFrame:
    """(sensor_id, hour, y): vehicles per hour from each sensor's first to last count; empty hours take the one before."""
    readings = read_traffic(spark, base, ["sensor_id", "reading_ts", "vehicle_count"]).filter("vehicle_count IS NOT NULL")
    counted = readings.groupBy("sensor_id", hour_of(F.col("reading_ts")).alias("hour")).agg(F.sum("vehicle_count").cast("double").alias("y"))
    an_hour = F.expr("INTERVAL 1 HOUR")
    dense = densify(counted, ["sensor_id"], "hour", an_hour, lambda following: following - an_hour, carry=["y"])
    return stored(dense.drop("_inserted"), "hourly_series")


HOURS_SINCE_FIRST = "timestampdiff(HOUR, first, hour)"


def smoothed_hourly_counts(spark: SparkSession, base: str, span: int = 24) -> DataFrame:
    """Every sensor's hourly counts with their exponentially weighted mean, worked out in slices of time."""
    hourly, alpha = hourly_series(spark, base), 2.0 / (span + 1)
    first = hourly.groupBy("sensor_id").agg(F.min("hour").alias("first"))
    series = hourly.join(first, "sensor_id").withColumn("at", F.expr(HOURS_SINCE_FIRST))
    weighted = series.withColumn("part", F.when(F.col("at") == 0, F.col("y")).otherwise(alpha * F.col("y")))
    return recursion(weighted, ["sensor_id"], "at", "part", 1 - alpha, "smoothed").select("sensor_id", "hour", "y", "smoothed")


def hourly_stationarity(spark: SparkSession, base: str) -> DataFrame:
    """KPSS test of every sensor's hourly counts: whether they keep to one level.

    Running totals and autocovariances come from slices of time, so no task holds a whole series.
    """
    hourly = hourly_series(spark, base)
    sensors = hourly.groupBy("sensor_id").agg(F.min("hour").alias("first"), F.count(F.lit(1)).alias("n"), F.avg("y").alias("mean"))
    sensors = sensors.withColumn("lags", F.floor(12 * F.pow(F.col("n") / 100, 0.25)).cast("int"))
    series = hourly.join(sensors, "sensor_id").select("sensor_id", F.expr(HOURS_SINCE_FIRST).alias("at"), (F.col("y") - F.col("mean")).alias("e"))
    totals = recursion(series, ["sensor_id"], "at", "e", 1.0, "total").groupBy("sensor_id").agg(F.sum(F.col("total") ** 2).alias("totals"))
    most = range(1, (sensors.agg(F.max("lags")).first()[0] or 1) + 1)
    products = with_lags(series, ["sensor_id"], "at", "e", most).groupBy("sensor_id").agg(
        F.sum(F.col("e") ** 2).alias("own"), F.array(*[F.coalesce(F.sum(F.col("e") * F.col(f"lag_{j}")), F.lit(0.0)) for j in most]).alias("with_lags"))
    weighted = F.transform("with_lags", lambda x, i: F.greatest(1 - (i + 1) / (F.col("lags") + 1.0), F.lit(0.0)) * x)
    variance = (F.col("own") + 2 * F.aggregate(weighted, F.lit(0.0), lambda total, x: total + x)) / F.col("n")
    found = sensors.join(totals, "sensor_id").join(products, "sensor_id").select(
        "sensor_id", "n", "lags", F.when((F.col("own") > 0) & (F.col("n") >= 3), F.col("totals") / (F.col("n") * F.col("n") * variance)).alias("kpss_stat"))
    return found.withColumn("stationary", F.col("kpss_stat") < KPSS_LIMIT)


def hourly_trend(spark: SparkSession, base: str, smoothness: float = 1e6) -> DataFrame:
    """Split every sensor's hourly counts into a Hodrick-Prescott trend and the cycle around it.

    This smoothness leaves waves of more than about eight days in the trend.
    """
    hourly = hourly_series(spark, base)
    sensors = hourly.groupBy("sensor_id").agg(F.min("hour").alias("first"), F.count(F.lit(1)).alias("rows"))
    series = hourly.join(sensors, "sensor_id").select("sensor_id", "hour", "y", F.expr(HOURS_SINCE_FIRST).alias("at"), "rows")
    return sliced_trend(series, ["sensor_id"], "at", "y", "rows", smoothness).select(
        "sensor_id", "hour", "y", "trend", (F.col("y") - F.col("trend")).alias("cycle"))


#: Value of the KPSS statistic that a stationary series exceeds in 5% of cases.
KPSS_LIMIT = 0.463

WEEK, WEEK_LAGS = 168, (1, 2, 24, 25, 168, 169)


def traffic_week_forecast(spark: SparkSession, base: str) -> DataFrame:
    """Every sensor's hourly counts for the next week, with the error of the same model on the last week.

    Counts are regressed on those of the last hours, the day before and the
    week before.  Each sensor's sums come from many tasks; only its last two
    weeks and the sums reach the forecast.
    """
    hourly = hourly_series(spark, base)
    sensors = hourly.groupBy("sensor_id").agg(
        F.min("hour").alias("first"), F.max("hour").alias("last"), F.count(F.lit(1)).alias("hours"),
        F.avg("y").alias("centre"), F.stddev_pop("y").alias("spread")).filter(f"hours >= {4 * WEEK} AND spread > 0")
    series = hourly.join(sensors, "sensor_id").select(
        "sensor_id", F.expr(HOURS_SINCE_FIRST).alias("at"), "hours", ((F.col("y") - F.col("centre")) / F.col("spread")).alias("y"))
    series = series.withColumn("held_out", F.col("at") >= F.col("hours") - WEEK)
    sums = lag_products(series, ["sensor_id"], "at", "y", WEEK_LAGS, by=["held_out"]).groupBy("sensor_id").agg(
        F.max(F.when(~F.col("held_out"), F.col("products"))).alias("earlier"), F.max(F.when(F.col("held_out"), F.col("products"))).alias("later"))
    recent = series.filter(F.col("at") >= F.col("hours") - WEEK - max(WEEK_LAGS)).groupBy("sensor_id").agg(
        F.array_sort(F.collect_list(F.struct("at", "y"))).alias("rows"))
    packed = sums.join(recent, "sensor_id").join(sensors, "sensor_id").select(
        "sensor_id", "last", "centre", "spread", "earlier", "later", F.col("rows.y").alias("recent"))
    found = per_row(packed, _week_forecasts, "sensor_id bigint, last timestamp_ntz, yhat array<double>, rmse double, naive_rmse double")
    return found.select("sensor_id", "last", "rmse", "naive_rmse", F.posexplode("yhat").alias("at", "yhat")).select(
        "sensor_id", (F.col("at") + 1).alias("step"), (F.col("last") + F.make_dt_interval(F.lit(0), F.col("at") + 1)).alias("hour"),
        "yhat", "rmse", "naive_rmse")


def _week_forecasts(sensors: pd.DataFrame) -> pd.DataFrame:
    out = []
    for s in sensors.itertuples():
        earlier, recent = np.array(s.earlier), np.array(s.recent)
        fits = solve_products(earlier), solve_products(earlier + np.array(s.later))
        if any(fit is None for fit in fits):
            continue
        known, held_out = recent[:-WEEK], recent[-WEEK:]
        tried, following = (ar_predict(history, {"const": fit[0], "coefs": fit[1:], "lags": WEEK_LAGS}, WEEK)
                            for history, fit in zip((known, recent), fits))
        rmse, naive = (s.spread * float(np.sqrt(((guess - held_out) ** 2).mean())) for guess in (tried, known[-WEEK:]))
        out.append((s.sensor_id, s.last, s.centre + s.spread * following, rmse, naive))
    return pd.DataFrame(out, columns=["sensor_id", "last", "yhat", "rmse", "naive_rmse"])
