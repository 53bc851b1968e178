"""Order-line jobs: calendar resampling, daily profiles and lead times.

Every job starts from the current revision of each order line (latest
``loaded_at`` per ``row_id``).  Aggregations group on few, hot keys
(three categories), so they rely on map-side partial aggregation: each task
ships one partial row per key and bucket, whatever the skew.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tempora.functions.calendar import bucket
from tempora.operators.ranks import exact_quantiles, numbered
from tempora.session import new_run_dir, stored
from tempora.sources.ingest import SEEN, upsert
from tempora.sources.tables import read_current_order_lines, read_table

CALENDAR_RULES = ["W", "MS", "Q", "A"]


def resample_calendar(spark: SparkSession, base: str) -> DataFrame:
    """Category sales per week, month, quarter and year: count, sum, mean, min, max, std.

    All four rules come from one scan: each line is exploded into its four
    (rule, bucket) labels and a single aggregation computes every bucket.
    """
    lines = read_current_order_lines(spark, base, ["category", "order_date", "sales"])
    labels = F.array(*[F.struct(F.lit(r).alias("rule"), bucket(r, F.col("order_date")).alias("bucket")) for r in CALENDAR_RULES])
    return (
        lines.select("category", "sales", F.inline(labels))
        .groupBy("category", "rule", "bucket")
        .agg(
            F.count(F.lit(1)).alias("lines"),
            F.count("sales").alias("n_sales"),
            F.sum("sales").alias("sales_sum"),
            F.avg("sales").alias("sales_mean"),
            F.min("sales").alias("sales_min"),
            F.max("sales").alias("sales_max"),
            F.stddev_samp("sales").alias("sales_std"),
        )
    )


RESAMPLE_CALENDAR_SQL = """
WITH cur AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY row_id ORDER BY loaded_at DESC) rn FROM order_lines) WHERE rn = 1
), lab AS (
  SELECT category, sales, CAST(order_date AS DATE) d FROM cur
), b AS (
  SELECT category, 'W' rule, CAST(d + ((7 - isodow(d)) % 7) * INTERVAL 1 DAY AS DATE) bucket, sales FROM lab
  UNION ALL SELECT category, 'MS', CAST(date_trunc('month', d) AS DATE), sales FROM lab
  UNION ALL SELECT category, 'Q', CAST(last_day(CAST(date_trunc('quarter', d) AS DATE) + INTERVAL 2 MONTH) AS DATE), sales FROM lab
  UNION ALL SELECT category, 'A', make_date(year(d), 12, 31), sales FROM lab
)
SELECT category, rule, bucket, count(*)::BIGINT lines, count(sales)::BIGINT n_sales, sum(sales) sales_sum,
       avg(sales) sales_mean, min(sales) sales_min, max(sales) sales_max, stddev_samp(sales) sales_std
FROM b GROUP BY ALL
"""


def _sales_by(spark: SparkSession, base: str, rules: list[str]) -> DataFrame:
    lines = read_current_order_lines(spark, base, ["category", "order_date", "sales"])
    labels = F.array(*[F.struct(F.lit(r).alias("rule"), bucket(r, F.col("order_date")).alias("bucket")) for r in rules])
    return (
        lines.select("category", "sales", F.inline(labels))
        .groupBy("category", "rule", "bucket")
        .agg(F.count(F.lit(1)).alias("lines"), F.sum("sales").alias("sales_sum"))
    )


def resample_business_days(spark: SparkSession, base: str) -> DataFrame:
    """Category sales by business day (weekends on Friday) and by semi-month start."""
    return _sales_by(spark, base, ["B", "SMS"])


RESAMPLE_BUSINESS_DAYS_SQL = """
WITH cur AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY row_id ORDER BY loaded_at DESC) rn FROM order_lines) WHERE rn = 1
), lab AS (SELECT category, sales, CAST(order_date AS DATE) d FROM cur),
b AS (
  SELECT category, 'B' rule, CAST(d - greatest(isodow(d) - 5, 0) * INTERVAL 1 DAY AS DATE) bucket, sales FROM lab
  UNION ALL
  SELECT category, 'SMS', CASE WHEN day(d) < 15 THEN CAST(date_trunc('month', d) AS DATE)
                               ELSE CAST(date_trunc('month', d) + INTERVAL 14 DAY AS DATE) END, sales FROM lab
)
SELECT category, rule, bucket, count(*)::BIGINT lines, sum(sales) sales_sum FROM b GROUP BY ALL
"""


def resample_business_periods(spark: SparkSession, base: str) -> DataFrame:
    """Category sales by business month, quarter and year, named by their last or first weekday.

    Sales on a weekend after the last weekday count for the next period; those
    on a weekend before the first weekday count for the period before.
    """
    return _sales_by(spark, base, ["BM", "BQ", "BA", "BMS", "BQS", "BAS"])


RESAMPLE_BUSINESS_PERIODS_SQL = """
WITH cur AS (
  SELECT category, sales, CAST(order_date AS DATE) d
  FROM (SELECT *, row_number() OVER (PARTITION BY row_id ORDER BY loaded_at DESC) rn FROM order_lines) WHERE rn = 1
), days AS (
  SELECT CAST(unnest(generate_series(date_trunc('year', min(d)) - INTERVAL 1 YEAR,
                                     date_trunc('year', max(d)) + INTERVAL 2 YEAR - INTERVAL 1 DAY, INTERVAL 1 DAY)) AS DATE) w
  FROM cur
), weekdays AS (SELECT w FROM days WHERE isodow(w) < 6),
marks AS (
  SELECT unit, min(w) f, max(w) l
  FROM (SELECT u.unit, w, CASE u.unit WHEN 'M' THEN date_trunc('month', w) WHEN 'Q' THEN date_trunc('quarter', w)
                          ELSE date_trunc('year', w) END p
        FROM weekdays, (VALUES ('M'), ('Q'), ('A')) u(unit)) GROUP BY unit, p
), lab AS (SELECT cur.*, u.unit FROM cur, (VALUES ('M'), ('Q'), ('A')) u(unit)),
b AS (
  SELECT category, 'B' || lab.unit rule, l bucket, sales FROM lab ASOF JOIN marks ON lab.unit = marks.unit AND lab.d <= marks.l
  UNION ALL
  SELECT category, 'B' || lab.unit || 'S', f, sales FROM lab ASOF JOIN marks ON lab.unit = marks.unit AND lab.d >= marks.f
)
SELECT category, rule, bucket, count(*)::BIGINT lines, sum(sales) sales_sum FROM b GROUP BY ALL
"""


def daily_sum_monthly_mean(spark: SparkSession, base: str) -> DataFrame:
    """Mean of zero-filled daily category sales per month.

    Empty days contribute zero to the mean, so the month total is divided by
    the number of calendar days of the month inside the category's range.
    The day grid is never materialised: days per month follow from the range.
    """
    lines = read_current_order_lines(spark, base, ["category", "order_date", "sales"])
    days = stored(lines.groupBy("category", F.to_date("order_date").alias("day")).agg(F.sum("sales").alias("sales")), "daily_sales")
    monthly = days.groupBy("category", F.trunc("day", "month").alias("month")).agg(
        F.coalesce(F.sum("sales"), F.lit(0.0)).alias("total"),
    )
    rng = days.groupBy("category").agg(F.min("day").alias("first_day"), F.max("day").alias("last_day"))
    months = rng.select(
        "category", "first_day", "last_day",
        F.explode(F.sequence(F.trunc("first_day", "month"), F.trunc("last_day", "month"), F.expr("INTERVAL 1 MONTH"))).alias("month"),
    )
    ndays = F.datediff(F.least(F.last_day("month"), F.col("last_day")), F.greatest(F.col("month"), F.col("first_day"))) + 1
    return (
        months.join(monthly, ["category", "month"], "left")
        .select(
            "category", "month",
            ndays.cast("int").alias("days"),
            (F.coalesce(F.col("total"), F.lit(0.0)) / ndays).alias("mean_daily"),
            F.coalesce(F.col("total"), F.lit(0.0)).alias("total"),
        )
    )


DAILY_SUM_MONTHLY_MEAN_SQL = """
WITH cur AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY row_id ORDER BY loaded_at DESC) rn FROM order_lines) WHERE rn = 1
), d AS (SELECT category, CAST(order_date AS DATE) AS dd, sales FROM cur),
rng AS (SELECT category, min(dd) f, max(dd) l FROM d GROUP BY 1),
spine AS (SELECT category, CAST(unnest(generate_series(f, l, INTERVAL 1 DAY)) AS DATE) AS dd FROM rng),
daily AS (SELECT category, dd, coalesce(sum(sales), 0) s FROM d GROUP BY 1, 2)
SELECT spine.category, CAST(date_trunc('month', spine.dd) AS DATE) AS month, count(*)::INT AS days,
       avg(coalesce(daily.s, 0)) AS mean_daily, sum(coalesce(daily.s, 0)) AS total
FROM spine LEFT JOIN daily USING (category, dd) GROUP BY 1, 2
"""


ORDER_LINE_COLUMNS = [
    "row_id", "order_id", "order_date", "ship_date", "ship_mode", "customer_id", "customer_name", "segment",
    "country", "region", "state", "city", "postal_code", "product_id", "category", "sub_category",
    "product_name", "sales", "quantity", "discount", "profit", "loaded_at",
]


def null_profile(spark: SparkSession, base: str) -> DataFrame:
    """Rows, nulls and non-nulls of every raw order-line column, in one scan."""
    raw = read_table(spark, base, "order_lines")
    cols = raw.columns
    agg = raw.agg(F.count(F.lit(1)).alias("_rows"), *[F.count_if(F.col(c).isNull()).alias(f"_n_{i}") for i, c in enumerate(cols)])
    entries = F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(f"_n_{i}").alias("nulls")) for i, c in enumerate(cols)])
    return agg.select(F.col("_rows").alias("rows"), F.inline(entries)).select(
        "column_name", "rows", "nulls", (F.col("rows") - F.col("nulls")).alias("non_nulls")
    )


NULL_PROFILE_SQL = " UNION ALL ".join(
    f"SELECT '{c}' column_name, count(*)::BIGINT rows, count_if({c} IS NULL)::BIGINT nulls, count({c})::BIGINT non_nulls FROM order_lines"
    for c in ORDER_LINE_COLUMNS
)


CATEGORIES = ["home", "stationery", "electronics"]


def category_sales_side_by_side(spark: SparkSession, base: str) -> DataFrame:
    """Daily sales of the three categories as columns, one row per order day."""
    lines = read_current_order_lines(spark, base, ["category", "order_date", "sales"])
    return (
        lines.select(F.to_date("order_date").alias("order_day"), "category", "sales")
        .groupBy("order_day")
        .pivot("category", CATEGORIES)
        .agg(F.sum("sales"))
    )


CATEGORY_SALES_SIDE_BY_SIDE_SQL = """
WITH cur AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY row_id ORDER BY loaded_at DESC) rn FROM order_lines) WHERE rn = 1
)
SELECT CAST(order_date AS DATE) order_day,
       sum(sales) FILTER (WHERE category = 'home') home,
       sum(sales) FILTER (WHERE category = 'stationery') stationery,
       sum(sales) FILTER (WHERE category = 'electronics') electronics
FROM cur GROUP BY 1
"""


def ship_lead_times(spark: SparkSession, base: str) -> DataFrame:
    """Order-to-ship lead times per ship mode and category, counting unshipped and negative leads."""
    lines = read_current_order_lines(spark, base, ["ship_mode", "category", "order_date", "ship_date"])
    lead = F.expr("timestampdiff(SECOND, order_date, ship_date)").cast("double")
    return lines.groupBy("ship_mode", "category").agg(
        F.count(F.lit(1)).alias("lines"),
        F.count_if(F.col("ship_date").isNull()).alias("unshipped"),
        (F.avg(lead) / 3600.0).alias("mean_lead_hours"),
        (F.max(lead) / 3600.0).alias("max_lead_hours"),
        F.count_if(F.to_date("ship_date") < F.to_date("order_date")).alias("negative_leads"),
    )


SHIP_LEAD_TIMES_SQL = """
WITH cur AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY row_id ORDER BY loaded_at DESC) rn FROM order_lines) WHERE rn = 1
)
SELECT ship_mode, category, count(*)::BIGINT lines, count_if(ship_date IS NULL)::BIGINT unshipped,
       avg(epoch(ship_date) - epoch(order_date)) / 3600.0 mean_lead_hours,
       max(epoch(ship_date) - epoch(order_date)) / 3600.0 max_lead_hours,
       count_if(CAST(ship_date AS DATE) < CAST(order_date AS DATE))::BIGINT negative_leads
FROM cur GROUP BY 1, 2
"""


QUARTILES = {"q1": 0.25, "median": 0.5, "q3": 0.75}


def order_price_outliers(spark: SparkSession, base: str, reach: float = 1.5, margin: float = 1e-6) -> DataFrame:
    """Current order lines whose unit price lies far outside their product's quartiles, ranked by absolute sales.

    Neither the quartiles of a best-selling product nor the ranking over all lines needs its rows in one task.
    """
    lines = read_current_order_lines(spark, base, ["row_id", "product_id", "sales", "quantity"])
    priced = stored(lines.filter("sales IS NOT NULL AND quantity <> 0").withColumn("price", F.col("sales") / F.col("quantity")), "prices")
    fences = exact_quantiles(priced.select("product_id", "price", "row_id"), ["product_id"], "price", QUARTILES)
    far = F.lit(reach) * (F.col("q3") - F.col("q1"))
    side = F.when(F.col("price") < F.col("q1") - far - margin, "low").when(F.col("price") > F.col("q3") + far + margin, "high")
    found = stored(priced.join(fences, "product_id").withColumn("side", side).filter("side IS NOT NULL"), "outliers")
    return numbered(found, [], [F.abs("sales").desc(), F.col("row_id")]).select(
        "row_id", "product_id", "side", "price", F.col("median").alias("median_price"), "sales", F.col("row_number").alias("rank"))


ORDER_PRICE_OUTLIERS_SQL = """
WITH cur AS (
  SELECT row_id, product_id, sales, sales / quantity price
  FROM (SELECT *, row_number() OVER (PARTITION BY row_id ORDER BY loaded_at DESC) rn FROM order_lines)
  WHERE rn = 1 AND sales IS NOT NULL AND quantity <> 0
), f AS (
  SELECT product_id, quantile_cont(price, 0.25) q1, quantile_cont(price, 0.5) median, quantile_cont(price, 0.75) q3 FROM cur GROUP BY 1
), o AS (
  SELECT row_id, product_id, CASE WHEN price < q1 - 1.5 * (q3 - q1) - 1e-6 THEN 'low' WHEN price > q3 + 1.5 * (q3 - q1) + 1e-6 THEN 'high' END side,
         price, median, sales
  FROM cur JOIN f USING (product_id)
)
SELECT row_id, product_id, side, price, median median_price, sales, row_number() OVER (ORDER BY abs(sales) DESC, row_id) AS rank
FROM o WHERE side IS NOT NULL
"""


# --- ingest -----------------------------------------------------------------------------------

def ingest_order_lines(spark: SparkSession, base: str, out_path: str | None = None) -> DataFrame:
    """Current version of every valid order line, with the number of its versions.

    A later call with the same ``out_path`` adds its lines to the table, which is partitioned by order month.
    """
    return load_order_lines(read_table(spark, base, "order_lines"), out_path or new_run_dir(spark, "ingest_order_lines"))


def load_order_lines(batch: DataFrame, path: str) -> DataFrame:
    """Upsert a batch of lines under ``path``, write the invalid ones to ``quarantine`` and return the others.

    A line without sales, or shipped before its order day, is invalid until a later version mends it.
    """
    rows = batch.withColumn("order_month", F.trunc("order_date", "month"))
    current = upsert(rows, f"{path}/current", ["row_id"], ["loaded_at"], "loaded_at", "order_month")
    reason = F.when(F.col("sales").isNull(), "no sales").when(
        F.to_date("ship_date") < F.to_date("order_date"), "shipped before the order")
    judged = current.withColumn("reason", reason)
    judged.filter("reason IS NOT NULL").drop(SEEN).write.mode("overwrite").parquet(f"{path}/quarantine")
    return judged.filter("reason IS NULL").select(
        *batch.columns, F.to_date("order_date").alias("order_day"), F.size(SEEN).cast("bigint").alias("versions"))


INGEST_ORDER_LINES_SQL = """
WITH v AS (SELECT row_id, count(DISTINCT loaded_at)::BIGINT versions FROM order_lines GROUP BY 1),
c AS (SELECT DISTINCT * FROM order_lines QUALIFY rank() OVER (PARTITION BY row_id ORDER BY loaded_at DESC) = 1)
SELECT c.*, order_date::DATE order_day, versions FROM c JOIN v USING (row_id)
WHERE sales IS NOT NULL AND NOT coalesce(ship_date::DATE < order_date::DATE, false)
"""
