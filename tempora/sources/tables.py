"""Readers for the raw tables and their "current row" views.

Raw tables arrive with exact copies and later revisions.  Each helper here
reduces a table to the rows a query should see, in a way that keeps the work
spread out: de-duplication keys are near-unique ids (``row_id``,
``reading_id``, ``quote_id``), and "latest per key" filters use
``row_number() = 1`` so Spark inserts a map-side group limit before the
shuffle.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tempora.session import table_path

MACRO_MEASURES = [
    "realgdp", "realcons", "realinv", "realgovt", "realdpi", "cpi",
    "m1", "tbilrate", "unemp", "pop", "infl", "realint",
]


def read_table(spark: SparkSession, base: str, name: str, columns: Iterable[str] | None = None) -> DataFrame:
    """Scan one Parquet table, projecting only ``columns`` so the scan prunes the rest."""
    df = spark.read.parquet(table_path(base, name))
    if columns is not None:
        df = df.select(*columns)
    return df


def latest_per_key(df: DataFrame, keys: Sequence[str | Column], order: Sequence[Column]) -> DataFrame:
    """Keep the first row per ``keys`` under ``order`` (e.g. latest load, larger id)."""
    w = Window.partitionBy(*keys).orderBy(*order)
    return df.withColumn("_rn", F.row_number().over(w)).filter(F.col("_rn") == 1).drop("_rn")


def distinct_by(df: DataFrame, key: str) -> DataFrame:
    """Collapse exact copies that share an id; partial aggregation removes them map-side."""
    return df.dropDuplicates([key])


# --- order lines -----------------------------------------------------------------

def current_order_lines(raw: DataFrame) -> DataFrame:
    """One row per ``row_id``: the revision with the latest ``loaded_at``."""
    return latest_per_key(raw, ["row_id"], [F.col("loaded_at").desc()])


def read_current_order_lines(spark: SparkSession, base: str, columns: Sequence[str]) -> DataFrame:
    cols = list(dict.fromkeys(["row_id", "loaded_at", *columns]))
    return current_order_lines(read_table(spark, base, "order_lines", cols)).select(*columns)


# --- traffic -------------------------------------------------------------------

def read_traffic(spark: SparkSession, base: str, columns: Sequence[str]) -> DataFrame:
    """Traffic readings with repeated ``reading_id`` counted once."""
    cols = list(dict.fromkeys(["reading_id", *columns]))
    return distinct_by(read_table(spark, base, "traffic_counts", cols), "reading_id").select(*columns)


# --- quotes ----------------------------------------------------------------------

def read_quotes_distinct(spark: SparkSession, base: str, columns: Sequence[str]) -> DataFrame:
    """Quotes with repeated ``quote_id`` counted once."""
    cols = list(dict.fromkeys(["quote_id", *columns]))
    return distinct_by(read_table(spark, base, "daily_quotes", cols), "quote_id").select(*columns)


def read_quotes_per_day(spark: SparkSession, base: str, columns: Sequence[str]) -> DataFrame:
    """One quote per ticker and trade date: the larger ``quote_id`` wins."""
    cols = list(dict.fromkeys(["quote_id", "ticker", "trade_date", *columns]))
    raw = read_table(spark, base, "daily_quotes", cols)
    return latest_per_key(raw, ["ticker", "trade_date"], [F.col("quote_id").desc()]).select(*columns)


# --- keyword interest --------------------------------------------------------

def keyword_key(col: str = "keyword") -> Column:
    """Series key of a keyword: lower case, outer spaces removed."""
    return F.lower(F.trim(F.col(col)))


def read_keyword_weeks(spark: SparkSession, base: str, with_fetches: bool = False) -> DataFrame:
    """One row per keyword series (normalised keyword, geo) and week: the latest fetch.

    Ties on ``fetched_at`` go to the larger ``obs_id``.  A null ``geo`` is its
    own series: window partitions and null-safe joins treat nulls as equal.
    """
    raw = read_table(spark, base, "keyword_interest", ["obs_id", "keyword", "geo", "week", "interest", "fetched_at"])
    raw = raw.withColumn("keyword", keyword_key())
    keys = ["keyword", "geo", "week"]
    if with_fetches:
        raw = raw.withColumn("fetches", F.size(F.collect_set("obs_id").over(Window.partitionBy(*keys))))
    cols = ["keyword", "geo", "week", "interest", "fetched_at", "obs_id"] + (["fetches"] if with_fetches else [])
    return latest_per_key(raw, keys, [F.col("fetched_at").desc(), F.col("obs_id").desc()]).select(*cols)


# --- macro ---------------------------------------------------------------------

def current_macro(raw: DataFrame) -> DataFrame:
    """Latest release per economy, year and quarter (ties: larger ``macro_id``)."""
    return latest_per_key(
        raw, ["economy", "year", "quarter"], [F.col("released_at").desc(), F.col("macro_id").desc()]
    )


def read_current_macro(spark: SparkSession, base: str, measures: Sequence[str] = MACRO_MEASURES) -> DataFrame:
    cols = ["macro_id", "economy", "year", "quarter", "released_at", *measures]
    raw = read_table(spark, base, "macro_quarterly", cols).filter(F.col("quarter").between(1, 4))
    return current_macro(raw).select("economy", "year", "quarter", *measures)
