"""Keyword-interest jobs on weekly series: dense weeks, ordinals, scaling,
quantiles.  (Trend and seasonality scoring live in ``tempora.plans.scoring``.)

A series is a normalised keyword (lower case, trimmed) and a geography; a
null geography is its own series.  Each series first collapses to one row
per week (the latest fetch), which bounds every window by the calendar.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tempora.operators.spine import densify
from tempora.sources.tables import read_keyword_weeks

SERIES = ["keyword", "geo"]

KEYWORD_WEEKS_CTE = """kw AS (
  SELECT * FROM (SELECT lower(trim(keyword)) keyword, geo, week, interest, fetched_at, obs_id,
         row_number() OVER (PARTITION BY lower(trim(keyword)), geo, week ORDER BY fetched_at DESC, obs_id DESC) rn
         FROM keyword_interest) WHERE rn = 1
)"""


def forward_fill_dense(spark: SparkSession, base: str) -> DataFrame:
    """Every week from each series' first to last week, carrying the last known interest over gaps."""
    kw = read_keyword_weeks(spark, base).select(*SERIES, "week", F.col("interest").alias("raw"))
    dense = densify(kw, SERIES, "week", F.expr("INTERVAL 7 DAYS"), lambda n: F.date_sub(n, 7))
    w = Window.partitionBy(*SERIES).orderBy("week").rowsBetween(Window.unboundedPreceding, 0)
    filled = F.last("raw", ignorenulls=True).over(w)
    return dense.select(*SERIES, "week", "raw", filled.alias("filled")).withColumn(
        "was_filled", F.col("raw").isNull() & F.col("filled").isNotNull()
    )


FORWARD_FILL_DENSE_SQL = f"""
WITH {KEYWORD_WEEKS_CTE},
rng AS (SELECT keyword, geo, min(week) f, max(week) l FROM kw GROUP BY 1, 2),
sp AS (SELECT keyword, geo, CAST(unnest(generate_series(f, l, INTERVAL 7 DAY)) AS DATE) AS week FROM rng),
j AS (SELECT sp.keyword, sp.geo, sp.week, kw.interest raw FROM sp LEFT JOIN kw
      ON kw.keyword = sp.keyword AND kw.geo IS NOT DISTINCT FROM sp.geo AND kw.week = sp.week),
f AS (SELECT *, last_value(raw IGNORE NULLS) OVER (PARTITION BY keyword, geo ORDER BY week ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) filled FROM j)
SELECT keyword, geo, week, raw, filled, raw IS NULL AND filled IS NOT NULL was_filled FROM f
"""


def ordinal_in_year(spark: SparkSession, base: str) -> DataFrame:
    """1-based position of each kept week within its series and calendar year, with the ISO week."""
    kw = read_keyword_weeks(spark, base)
    w = Window.partitionBy(*SERIES, F.year("week")).orderBy("week")
    return kw.select(
        *SERIES, "week", F.year("week").alias("year"), F.row_number().over(w).alias("ordinal"),
        F.weekofyear("week").alias("iso_week"),
    )


ORDINAL_IN_YEAR_SQL = f"""
WITH {KEYWORD_WEEKS_CTE}
SELECT keyword, geo, week, year(week)::INT AS year, row_number() OVER (PARTITION BY keyword, geo, year(week) ORDER BY week)::INT ordinal,
       weekofyear(week)::INT iso_week FROM kw
"""


def minmax_scale(spark: SparkSession, base: str) -> DataFrame:
    """Interest rescaled to 0..1 over each series' own weeks; a flat series scales to 0."""
    kw = read_keyword_weeks(spark, base)
    w = Window.partitionBy(*SERIES)
    lo, hi = F.min("interest").over(w), F.max("interest").over(w)
    scaled = F.when(F.col("interest").isNull(), F.lit(None)).when(hi == lo, F.lit(0.0)).otherwise((F.col("interest") - lo) / (hi - lo))
    return kw.select(*SERIES, "week", "interest", scaled.cast("double").alias("scaled"))


MINMAX_SCALE_SQL = f"""
WITH {KEYWORD_WEEKS_CTE},
s AS (SELECT *, min(interest) OVER (PARTITION BY keyword, geo) lo, max(interest) OVER (PARTITION BY keyword, geo) hi FROM kw)
SELECT keyword, geo, week, interest,
       CASE WHEN interest IS NULL THEN NULL WHEN hi = lo THEN 0.0 ELSE (interest - lo) / (hi - lo) END scaled FROM s
"""


def series_quantile(spark: SparkSession, base: str, q: float = 0.75) -> DataFrame:
    """Exact, linearly interpolated quantile of each series' weekly interest."""
    kw = read_keyword_weeks(spark, base)
    return kw.groupBy(*SERIES).agg(F.count("interest").alias("n"), F.percentile("interest", q).alias("q75"))


SERIES_QUANTILE_SQL = f"""
WITH {KEYWORD_WEEKS_CTE}
SELECT keyword, geo, count(interest)::BIGINT n, quantile_cont(interest, 0.75) q75 FROM kw GROUP BY 1, 2
"""
