"""Quarterly macro jobs: long form, current table, correlations and subseries.

Each economy holds at most a few hundred quarters, so windows by economy
are bounded; correlations are computed for all measure pairs in one
aggregation per economy and basis, without a self-join.
"""

from __future__ import annotations

from itertools import combinations_with_replacement

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tempora.functions.calendar import quarter_last_day, quarter_start
from tempora.session import new_run_dir
from tempora.sources.ingest import SEEN, upsert
from tempora.sources.tables import MACRO_MEASURES, current_macro, read_current_macro, read_table

CURRENT_MACRO_CTE = """m AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY economy, year, quarter ORDER BY released_at DESC, macro_id DESC) rn
                 FROM macro_quarterly WHERE quarter BETWEEN 1 AND 4) WHERE rn = 1
)"""


def macro_wide_to_long(spark: SparkSession, base: str) -> DataFrame:
    """One row per economy, quarter and measure from the latest release."""
    m = read_current_macro(spark, base)
    return m.select(
        "economy", "year", "quarter", quarter_last_day(F.col("year"), F.col("quarter")).alias("quarter_end"), *MACRO_MEASURES
    ).unpivot(["economy", "year", "quarter", "quarter_end"], MACRO_MEASURES, "measure", "value")


MACRO_WIDE_TO_LONG_SQL = f"""
WITH {CURRENT_MACRO_CTE}
""" + " UNION ALL ".join(
    f"SELECT economy, year, quarter, last_day(make_date(year, quarter * 3, 1)) AS quarter_end, '{c}' AS measure, {c} AS value FROM m"
    for c in MACRO_MEASURES
)


def seasonal_subseries(spark: SparkSession, base: str) -> DataFrame:
    """Each quarterly GDP value beside the mean of its calendar quarter across the economy's years."""
    m = read_current_macro(spark, base, ["realgdp"])
    return m.select(
        "economy", "quarter", "year", "realgdp",
        F.avg("realgdp").over(Window.partitionBy("economy", "quarter")).alias("quarter_mean"),
    )


SEASONAL_SUBSERIES_SQL = f"""
WITH {CURRENT_MACRO_CTE}
SELECT economy, quarter, year, realgdp, avg(realgdp) OVER (PARTITION BY economy, quarter) quarter_mean FROM m
"""


def correlation_matrix(spark: SparkSession, base: str) -> DataFrame:
    """Pearson correlation of every measure pair per economy, on levels and first differences.

    Pairs use the quarters where both sides are present; a constant side gives
    null.  ``regr_sxy / sqrt(regr_sxx * regr_syy)`` uses centred sums (stable)
    and only rows where both are non-null.
    """
    m = read_current_macro(spark, base)
    idx = F.col("year") * 4 + F.col("quarter")
    w = Window.partitionBy("economy").orderBy(idx)
    adjacent = F.lag(idx).over(w) == idx - 1
    diffs = m.select(
        "economy", F.lit("diff").alias("basis"),
        *[F.when(adjacent, F.col(c) - F.lag(c).over(w)).alias(c) for c in MACRO_MEASURES],
    )
    levels = m.select("economy", F.lit("level").alias("basis"), *MACRO_MEASURES)
    both = levels.unionByName(diffs)
    pairs = list(combinations_with_replacement(MACRO_MEASURES, 2))
    aggs = []
    for i, (x, y) in enumerate(pairs):
        aggs.append(F.regr_count(F.col(y), F.col(x)).alias(f"n{i}"))
        aggs.append(F.try_divide(F.regr_sxy(F.col(y), F.col(x)), F.sqrt(F.regr_sxx(F.col(y), F.col(x)) * F.regr_syy(F.col(y), F.col(x)))).alias(f"c{i}"))
    agg = both.groupBy("economy", "basis").agg(*aggs)
    entries = []
    for i, (x, y) in enumerate(pairs):
        corr = F.when((F.col(f"n{i}") >= 2) & F.col(f"c{i}").isNotNull() & ~F.isnan(F.col(f"c{i}")), F.col(f"c{i}"))
        entries.append(F.struct(F.lit(x).alias("x"), F.lit(y).alias("y"), F.col(f"n{i}").alias("n"), corr.alias("corr")))
        if x != y:
            entries.append(F.struct(F.lit(y).alias("x"), F.lit(x).alias("y"), F.col(f"n{i}").alias("n"), corr.alias("corr")))
    return agg.select("economy", "basis", F.inline(F.array(*entries)))


def ingest_macro_quarterly(spark: SparkSession, base: str, out_path: str | None = None) -> DataFrame:
    """Load released indicators into the current quarterly table; invalid quarters are quarantined.

    A later call with the same ``out_path`` adds its releases; the latest one of each quarter is current.
    """
    path = out_path or new_run_dir(spark, "ingest_macro_quarterly")
    return load_releases(read_table(spark, base, "macro_quarterly"), path)


def load_releases(batch: DataFrame, path: str) -> DataFrame:
    """Upsert a batch of releases into the table under ``path`` and return the current quarters."""
    valid = F.coalesce(F.col("quarter").between(1, 4), F.lit(False))
    wrong = batch.filter(~valid).withColumn("reason", F.lit("quarter not in 1..4"))
    upsert(wrong, f"{path}/quarantine", ["macro_id"], ["released_at"], "released_at", "year")
    rows = batch.filter(valid).select("economy", "year", "quarter", "released_at", "macro_id", *MACRO_MEASURES)
    current = upsert(rows, f"{path}/current", ["economy", "year", "quarter"], ["released_at", "macro_id"], "macro_id", "year")
    return current.select(
        "economy", "year", "quarter", quarter_start(F.col("year"), F.col("quarter")).alias("quarter_start"),
        *MACRO_MEASURES, "released_at", F.size(SEEN).cast("bigint").alias("releases"))


INGEST_MACRO_QUARTERLY_SQL = f"""
WITH r AS (SELECT economy, year, quarter, count(*)::BIGINT releases FROM macro_quarterly WHERE quarter BETWEEN 1 AND 4 GROUP BY 1, 2, 3),
{CURRENT_MACRO_CTE}
SELECT economy, year, quarter, make_date(year, (quarter - 1) * 3 + 1, 1) quarter_start, {", ".join(MACRO_MEASURES)}, released_at, releases
FROM m JOIN r USING (economy, year, quarter)
"""
