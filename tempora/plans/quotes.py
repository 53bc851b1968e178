"""Daily-quote jobs: row shifts, rolling and expanding statistics, spines,
first values per year, extremes, monthly reports and the current-quote table.

Windows partition by ticker after the quotes are reduced to one row per
ticker and trading day, so a window partition never holds more rows than
the ticker has trading days, however many copies the raw table carries.
"""

from __future__ import annotations

import datetime as dt
import calendar as _cal

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tempora.functions.calendar import month_end_shift
from tempora.operators.ranks import exact_quantiles
from tempora.operators.reduce import Drawdown, reduce_buckets
from tempora.operators.spine import densify
from tempora.session import new_run_dir, stored
from tempora.sources.tables import latest_per_key, read_quotes_distinct, read_quotes_per_day, read_table



def _by_day():
    return Window.partitionBy("ticker").orderBy("trade_date")

CURRENT_QUOTES_CTE = """q AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY ticker, trade_date ORDER BY quote_id DESC) rn FROM daily_quotes) WHERE rn = 1
)"""


def resample_first_value(spark: SparkSession, base: str) -> DataFrame:
    """First close of every calendar year per ticker, labelled by year end; empty years are null."""
    q = read_quotes_per_day(spark, base, ["ticker", "trade_date", "close"])
    yearly = q.groupBy("ticker", F.year("trade_date").alias("year")).agg(
        F.min("trade_date").alias("first_date"), F.min_by("close", "trade_date").alias("first_close")
    )
    dense = densify(yearly, ["ticker"], "year", F.lit(1), lambda n: n - 1)
    return dense.select(
        "ticker", F.make_date(F.col("year"), F.lit(12), F.lit(31)).alias("year_end"), "first_date", "first_close"
    )


RESAMPLE_FIRST_VALUE_SQL = f"""
WITH {CURRENT_QUOTES_CTE},
y AS (SELECT ticker, year(trade_date) yr, min(trade_date) first_date, arg_min(close, trade_date) first_close FROM q GROUP BY 1, 2),
rng AS (SELECT ticker, min(yr) f, max(yr) l FROM y GROUP BY 1),
sp AS (SELECT ticker, unnest(generate_series(f, l)) yr FROM rng)
SELECT sp.ticker, make_date(sp.yr, 12, 31) year_end, first_date, first_close FROM sp LEFT JOIN y USING (ticker, yr)
"""


def yearly_drawdown(spark: SparkSession, base: str) -> DataFrame:
    """Each ticker's largest fall from an earlier high within every calendar year; years without closes are empty."""
    q = read_quotes_per_day(spark, base, ["ticker", "trade_date", "close"]).filter("close > 0 AND NOT isnan(close)")
    yearly = reduce_buckets(q, ["ticker"], F.year("trade_date"), "trade_date", "close", Drawdown,
                            "days bigint, drawdown double, peak_date date, trough_date date")
    dense = densify(yearly, ["ticker"], "bucket", F.lit(1), lambda n: n - 1, fill={"days": F.lit(0)})
    return dense.select("ticker", F.make_date("bucket", F.lit(12), F.lit(31)).alias("year_end"),
                        F.col("days").cast("bigint").alias("days"), "drawdown", "peak_date", "trough_date")


YEARLY_DRAWDOWN_SQL = f"""
WITH {CURRENT_QUOTES_CTE},
c AS (SELECT ticker, year(trade_date) yr, trade_date, close FROM q WHERE close > 0),
h AS (SELECT *, max(close) OVER (PARTITION BY ticker, yr ORDER BY trade_date) high FROM c),
f AS (SELECT *, (high - close) / high fall FROM h),
w AS (SELECT ticker, yr, count(*) AS days, max(fall) drawdown FROM f GROUP BY 1, 2),
t AS (SELECT ticker, yr, arg_min(high, trade_date) high, min(trade_date) trough_date FROM f JOIN w USING (ticker, yr) WHERE fall = drawdown AND fall > 0 GROUP BY 1, 2),
p AS (SELECT t.ticker, t.yr, any_value(trough_date) trough_date, min(trade_date) peak_date FROM t JOIN c ON c.ticker = t.ticker AND c.yr = t.yr AND close = high GROUP BY 1, 2),
sp AS (SELECT ticker, unnest(generate_series(min(yr), max(yr))) yr FROM w GROUP BY 1)
SELECT ticker, make_date(yr, 12, 31) year_end, coalesce(days, 0)::BIGINT AS days, drawdown, peak_date, trough_date
FROM sp LEFT JOIN w USING (ticker, yr) LEFT JOIN p USING (ticker, yr)
"""


def describe_series(spark: SparkSession, base: str) -> DataFrame:
    """Count, mean, std, min, exact quartiles and max of each ticker's closes."""
    q = stored(read_quotes_per_day(spark, base, ["ticker", "trade_date", "close"]), "closes")
    summary = q.groupBy("ticker").agg(
        F.count("close").alias("count"), F.avg("close").alias("mean"), F.stddev_samp("close").alias("std"),
        F.min("close").alias("min"), F.max("close").alias("max"))
    quartiles = exact_quantiles(q, ["ticker"], "close", {"p25": 0.25, "p50": 0.5, "p75": 0.75})
    return summary.join(quartiles, "ticker", "left").select("ticker", "count", "mean", "std", "min", "p25", "p50", "p75", "max")


DESCRIBE_SERIES_SQL = f"""
WITH {CURRENT_QUOTES_CTE}
SELECT ticker, count(close)::BIGINT AS count, avg(close) AS mean, stddev_samp(close) AS std, min(close) AS min,
       quantile_cont(close, 0.25) p25, quantile_cont(close, 0.5) p50, quantile_cont(close, 0.75) p75, max(close) AS max
FROM q GROUP BY 1
"""


def time_of_extremes(spark: SparkSession, base: str) -> DataFrame:
    """When each ticker's close and volume were lowest and highest; the earliest date wins ties."""
    q = read_quotes_distinct(spark, base, ["ticker", "trade_date", "close", "volume"])
    c, v, d = F.col("close"), F.col("volume"), F.col("trade_date")

    def key(x, sign):
        return F.when(x.isNotNull(), F.struct((x * sign).alias("v"), d.alias("d")))

    return q.groupBy("ticker").agg(
        F.min("close").alias("min_close"), F.min_by(d, key(c, 1)).alias("min_close_date"),
        F.max("close").alias("max_close"), F.min_by(d, key(c, -1)).alias("max_close_date"),
        F.min_by(d, key(v, 1)).alias("min_volume_date"), F.min_by(d, key(v, -1)).alias("max_volume_date"),
    )


TIME_OF_EXTREMES_SQL = """
WITH q AS (SELECT DISTINCT ON (quote_id) * FROM daily_quotes)
SELECT ticker, min(close) min_close,
       min(trade_date) FILTER (WHERE close = (SELECT min(close) FROM q q2 WHERE q2.ticker = q.ticker)) min_close_date,
       max(close) max_close,
       min(trade_date) FILTER (WHERE close = (SELECT max(close) FROM q q2 WHERE q2.ticker = q.ticker)) max_close_date,
       min(trade_date) FILTER (WHERE volume = (SELECT min(volume) FROM q q2 WHERE q2.ticker = q.ticker)) min_volume_date,
       min(trade_date) FILTER (WHERE volume = (SELECT max(volume) FROM q q2 WHERE q2.ticker = q.ticker)) max_volume_date
FROM q GROUP BY ticker
"""


def stepped_date_spine(spark: SparkSession, base: str, step_days: int = 7) -> DataFrame:
    """Every ``step_days``-th day from each ticker's first trading date, stopping before its last."""
    q = read_table(spark, base, "daily_quotes", ["ticker", "trade_date"])
    days = q.distinct()
    rng = days.groupBy("ticker").agg(F.min("trade_date").alias("start"), F.max("trade_date").alias("stop"))
    seq = F.when(
        F.col("stop") > F.col("start"),
        F.sequence(F.col("start"), F.date_sub(F.col("stop"), 1), F.expr(f"INTERVAL {step_days} DAYS")),
    ).otherwise(F.array().cast("array<date>"))
    spine = rng.select("ticker", "start", F.explode(seq).alias("day"))
    spine = spine.select("ticker", "day", (F.datediff("day", "start") / step_days).cast("int").alias("step"))
    traded = days.select("ticker", F.col("trade_date").alias("day"), F.lit(True).alias("traded"))
    return spine.join(traded, ["ticker", "day"], "left").select(
        "ticker", "day", "step", F.coalesce(F.col("traded"), F.lit(False)).alias("traded")
    )


STEPPED_DATE_SPINE_SQL = """
WITH d AS (SELECT DISTINCT ticker, trade_date FROM daily_quotes),
rng AS (SELECT ticker, min(trade_date) s, max(trade_date) e FROM d GROUP BY 1 HAVING max(trade_date) > min(trade_date)),
sp AS (SELECT ticker, s, CAST(unnest(generate_series(s, e - INTERVAL 1 DAY, INTERVAL 7 DAY)) AS DATE) AS dd FROM rng)
SELECT sp.ticker, sp.dd AS day, (date_diff('day', s, sp.dd) // 7)::INT step, d.trade_date IS NOT NULL traded
FROM sp LEFT JOIN d ON d.ticker = sp.ticker AND d.trade_date = sp.dd
"""


def period_bounds(start: str, end: str) -> tuple[dt.date, dt.date]:
    """Inclusive date bounds of a slice; a partial date means its whole year or month."""

    def lo(s: str) -> dt.date:
        parts = [int(p) for p in s.split("-")]
        return dt.date(parts[0], parts[1] if len(parts) > 1 else 1, parts[2] if len(parts) > 2 else 1)

    def hi(s: str) -> dt.date:
        parts = [int(p) for p in s.split("-")]
        if len(parts) == 1:
            return dt.date(parts[0], 12, 31)
        if len(parts) == 2:
            return dt.date(parts[0], parts[1], _cal.monthrange(parts[0], parts[1])[1])
        return dt.date(*parts)

    return lo(start), hi(end)


def slice_time_window(spark: SparkSession, base: str, start: str = "2017-01-01", end: str = "2018-03") -> DataFrame:
    """Quotes between two dates, both inclusive; the bounds reach the Parquet scan as pushed filters."""
    lo, hi = period_bounds(start, end)
    q = read_table(spark, base, "daily_quotes", ["quote_id", "ticker", "exchange", "trade_date", "close", "volume"])
    return q.filter((F.col("trade_date") >= F.lit(lo)) & (F.col("trade_date") <= F.lit(hi))).dropDuplicates(["quote_id"])


SLICE_TIME_WINDOW_SQL = """
SELECT DISTINCT ON (quote_id) quote_id, ticker, exchange, trade_date, close, volume FROM daily_quotes
WHERE trade_date BETWEEN DATE '2017-01-01' AND DATE '2018-03-31'
"""


def last_n_per_series(spark: SparkSession, base: str, n: int = 30) -> DataFrame:
    """The last ``n`` trading dates of every ticker, numbered from the end (a per-key top-k)."""
    q = read_quotes_per_day(spark, base, ["ticker", "trade_date", "close", "volume"])
    w = Window.partitionBy("ticker").orderBy(F.col("trade_date").desc())
    return (
        q.withColumn("from_end", F.row_number().over(w))
        .filter(F.col("from_end") <= n)
        .select("ticker", "trade_date", "from_end", "close", "volume")
    )


LAST_N_PER_SERIES_SQL = f"""
WITH {CURRENT_QUOTES_CTE}
SELECT * FROM (SELECT ticker, trade_date, row_number() OVER (PARTITION BY ticker ORDER BY trade_date DESC)::INT from_end, close, volume FROM q)
WHERE from_end <= 30
"""


def shift_rows(spark: SparkSession, base: str) -> DataFrame:
    """Previous and next row's close per ticker, and the change from the previous close."""
    q = read_quotes_per_day(spark, base, ["ticker", "trade_date", "close"])
    prev = F.lag("close").over(_by_day())
    return q.select(
        "ticker", "trade_date", "close", prev.alias("prev_close"), F.lead("close").over(_by_day()).alias("next_close"),
    ).withColumn("pct_change", F.when(F.col("prev_close") != 0, F.col("close") / F.col("prev_close") - 1))


SHIFT_ROWS_SQL = f"""
WITH {CURRENT_QUOTES_CTE},
s AS (SELECT ticker, trade_date, close, lag(close) OVER w prev_close, lead(close) OVER w next_close FROM q
      WINDOW w AS (PARTITION BY ticker ORDER BY trade_date))
SELECT *, CASE WHEN prev_close <> 0 THEN close / prev_close - 1 END pct_change FROM s
"""


def shift_month_end(spark: SparkSession, base: str) -> DataFrame:
    """Move each quote's date forward by one month-end offset, keeping its values."""
    q = read_quotes_distinct(spark, base, ["quote_id", "ticker", "trade_date", "close", "volume"])
    return q.select("quote_id", "ticker", "trade_date", month_end_shift(F.col("trade_date")).alias("shifted_date"), "close", "volume")


SHIFT_MONTH_END_SQL = """
SELECT DISTINCT ON (quote_id) quote_id, ticker, trade_date,
       CASE WHEN trade_date = last_day(trade_date) THEN last_day(trade_date + INTERVAL 1 MONTH) ELSE last_day(trade_date) END shifted_date,
       close, volume
FROM daily_quotes
"""


def rolling_mean_std(spark: SparkSession, base: str, window: int = 30) -> DataFrame:
    """Trailing ``window``-row mean and sample std of close, null until the window is full and non-null."""
    q = read_quotes_per_day(spark, base, ["ticker", "trade_date", "close"])
    f = _by_day().rowsBetween(-(window - 1), 0)
    full = (F.count(F.lit(1)).over(f) == window) & (F.count("close").over(f) == window)
    return q.select(
        "ticker", "trade_date", "close",
        F.when(full, F.avg("close").over(f)).alias(f"ma_{window}"),
        F.when(full, F.stddev_samp("close").over(f)).alias(f"std_{window}"),
    )


ROLLING_MEAN_STD_SQL = f"""
WITH {CURRENT_QUOTES_CTE},
s AS (SELECT ticker, trade_date, close, count(*) OVER w n, count(close) OVER w nc, avg(close) OVER w m, stddev_samp(close) OVER w sd FROM q
      WINDOW w AS (PARTITION BY ticker ORDER BY trade_date ROWS BETWEEN 29 PRECEDING AND CURRENT ROW))
SELECT ticker, trade_date, close, CASE WHEN n = 30 AND nc = 30 THEN m END ma_30, CASE WHEN n = 30 AND nc = 30 THEN sd END std_30 FROM s
"""


def expanding_mean(spark: SparkSession, base: str, min_periods: int = 3) -> DataFrame:
    """Mean of all closes so far per ticker once ``min_periods`` are present."""
    q = read_quotes_per_day(spark, base, ["ticker", "trade_date", "close"])
    f = _by_day().rowsBetween(Window.unboundedPreceding, 0)
    n = F.count("close").over(f)
    return q.select(
        "ticker", "trade_date", n.alias("n_so_far"), F.when(n >= min_periods, F.avg("close").over(f)).alias("expanding_mean")
    )


EXPANDING_MEAN_SQL = f"""
WITH {CURRENT_QUOTES_CTE},
s AS (SELECT ticker, trade_date, count(close) OVER w n_so_far, avg(close) OVER w m FROM q
      WINDOW w AS (PARTITION BY ticker ORDER BY trade_date ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW))
SELECT ticker, trade_date, n_so_far::BIGINT n_so_far, CASE WHEN n_so_far >= 3 THEN m END expanding_mean FROM s
"""


def price_monthly_report(spark: SparkSession, base: str) -> DataFrame:
    """Monthly close statistics and volume per ticker, labelled by month end."""
    q = read_quotes_per_day(spark, base, ["ticker", "trade_date", "close", "volume"])
    valued = F.when(F.col("close").isNotNull(), F.col("trade_date"))
    return q.groupBy("ticker", F.last_day("trade_date").alias("month_end")).agg(
        F.count(F.lit(1)).alias("trading_days"),
        F.avg("close").alias("close_mean"), F.min("close").alias("close_min"), F.max("close").alias("close_max"),
        F.min_by("close", valued).alias("close_first"), F.max_by("close", valued).alias("close_last"),
        F.sum("volume").alias("volume_sum"),
    )


PRICE_MONTHLY_REPORT_SQL = f"""
WITH {CURRENT_QUOTES_CTE}
SELECT ticker, last_day(trade_date) month_end, count(*)::BIGINT trading_days, avg(close) close_mean, min(close) close_min,
       max(close) close_max, arg_min(close, trade_date) FILTER (WHERE close IS NOT NULL) close_first,
       arg_max(close, trade_date) FILTER (WHERE close IS NOT NULL) close_last, sum(volume)::BIGINT volume_sum
FROM q GROUP BY 1, 2
"""


def current_quotes(raw: DataFrame) -> DataFrame:
    """Current quote per ticker and date (larger quote_id), its copy count and previous trade date."""
    counted = raw.withColumn("copies", F.size(F.collect_set("quote_id").over(Window.partitionBy("ticker", "trade_date"))))
    cur = latest_per_key(counted, ["ticker", "trade_date"], [F.col("quote_id").desc()])
    return cur.withColumn("prev_trade_date", F.lag("trade_date").over(_by_day())).select(
        "quote_id", "ticker", "exchange", "trade_date", "close", "volume", F.col("copies").cast("bigint"), "prev_trade_date"
    )


def write_current_quotes(df: DataFrame, path: str) -> None:
    """Write the current table partitioned by ticker; overwriting makes reruns idempotent."""
    df.write.mode("overwrite").partitionBy("ticker").parquet(path)


def ingest_daily_quotes(spark: SparkSession, base: str, out_path: str | None = None) -> DataFrame:
    """Load raw quotes into the current per-ticker, per-date table and return it as written."""
    raw = read_table(spark, base, "daily_quotes", ["quote_id", "ticker", "exchange", "trade_date", "close", "volume"])
    path = out_path or new_run_dir(spark, "ingest_daily_quotes")
    current = current_quotes(raw)
    write_current_quotes(current, path)
    return spark.read.schema(current.schema).parquet(path).select(
        "quote_id", "ticker", "exchange", "trade_date", "close", "volume", "copies", "prev_trade_date"
    )


INGEST_DAILY_QUOTES_SQL = """
WITH c AS (SELECT ticker, trade_date, count(DISTINCT quote_id)::BIGINT copies FROM daily_quotes GROUP BY 1, 2),
q AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY ticker, trade_date ORDER BY quote_id DESC) rn FROM daily_quotes) WHERE rn = 1)
SELECT quote_id, q.ticker, exchange, q.trade_date, close, volume, copies,
       lag(q.trade_date) OVER (PARTITION BY q.ticker ORDER BY q.trade_date) prev_trade_date
FROM q JOIN c USING (ticker, trade_date)
"""
