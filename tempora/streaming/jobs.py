"""Streaming jobs whose final tables equal their batch definitions.

Revisions, repeats and late rows are absorbed by keyed state tables, so no
row is dropped for lateness and a restart neither loses nor double counts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tempora.functions.calendar import hour_of
from tempora.session import new_run_dir
from tempora.sources.tables import keyword_key, read_table
from tempora.streaming.upsert import file_stream, merge_available, read_version, version_path

_NULL_GEO = "\u0000"


def _latest(df: DataFrame, keys, order) -> DataFrame:
    w = Window.partitionBy(*keys).orderBy(*order)
    return df.withColumn("_rn", F.row_number().over(w)).filter("_rn = 1").drop("_rn")


def stream_category_daily_sales(spark: SparkSession, base: str, run_dir: str | None = None) -> DataFrame:
    """Daily sales per category from streamed order lines; revisions replace earlier versions.

    State: the current version of every line (by ``row_id``).  Each run
    merges the new lines into the state, then recomputes only the (category,
    day) keys that the new or replaced versions touch, and upserts them.
    """
    run = run_dir or new_run_dir(spark, "stream_category_daily_sales")
    schema = read_table(spark, base, "order_lines").schema
    stream = file_stream(spark, base, "order_lines", schema).select(
        "row_id", "loaded_at", "category", "sales", "quantity", F.to_date("order_date").alias("order_day"))
    empty_state = spark.createDataFrame([], stream.schema)
    empty_result = spark.createDataFrame([], "category string, order_day date, sales double, lines bigint, units bigint")

    def merge(new: DataFrame, before: int | None, version: int) -> None:
        prev = read_version(spark, f"{run}/state", before, empty_state)
        merged = _latest(prev.unionByName(new), ["row_id"], [F.col("loaded_at").desc()])
        merged.write.mode("overwrite").parquet(version_path(f"{run}/state", version))
        state = read_version(spark, f"{run}/state", version, empty_state)
        touched = (new.select("category", "order_day")
                   .unionByName(prev.join(new.select("row_id"), "row_id", "left_semi").select("category", "order_day"))
                   .distinct())
        fresh = state.join(touched, ["category", "order_day"], "left_semi").groupBy("category", "order_day").agg(
            F.sum("sales").alias("sales"), F.count(F.lit(1)).alias("lines"), F.sum("quantity").alias("units"))
        old = read_version(spark, f"{run}/result", before, empty_result)
        out = old.join(touched, ["category", "order_day"], "left_anti").unionByName(fresh)
        out.write.mode("overwrite").parquet(version_path(f"{run}/result", version))

    return read_version(spark, f"{run}/result", merge_available(stream, run, f"{run}/result", merge), empty_result)


def stream_hourly_traffic_counts(spark: SparkSession, base: str, run_dir: str | None = None) -> DataFrame:
    """Vehicle counts per sensor and hour from streamed readings; repeats count once, late rows still count.

    State: the ids already counted.  Each run adds only unseen readings to
    the hourly sums (an additive upsert by sensor and hour).
    """
    run = run_dir or new_run_dir(spark, "stream_hourly_traffic_counts")
    schema = read_table(spark, base, "traffic_counts").schema
    empty_ids = spark.createDataFrame([], "reading_id bigint")
    empty_result = spark.createDataFrame(
        [], "sensor_id bigint, hour timestamp_ntz, vehicles bigint, readings bigint, late_readings bigint, _valued bigint")

    def merge(rows: DataFrame, before: int | None, version: int) -> None:
        seen = read_version(spark, f"{run}/ids", before, empty_ids)
        new = rows.dropDuplicates(["reading_id"]).join(seen, "reading_id", "left_anti")
        seen.unionByName(new.select("reading_id")).write.mode("overwrite").parquet(version_path(f"{run}/ids", version))
        hour = hour_of(F.col("reading_ts"))
        late = F.col("received_at") > hour + F.expr("INTERVAL 3 HOURS")
        inc = new.groupBy("sensor_id", hour.alias("hour")).agg(
            F.sum("vehicle_count").alias("vehicles"), F.count(F.lit(1)).alias("readings"),
            F.count_if(late).alias("late_readings"), F.count("vehicle_count").alias("_valued"))
        old = read_version(spark, f"{run}/result", before, empty_result)
        out = old.unionByName(inc).groupBy("sensor_id", "hour").agg(
            F.sum("vehicles").alias("vehicles"), F.sum("readings").alias("readings"),
            F.sum("late_readings").alias("late_readings"), F.sum("_valued").alias("_valued"))
        out.write.mode("overwrite").parquet(version_path(f"{run}/result", version))

    stream = file_stream(spark, base, "traffic_counts", schema).select(
        "reading_id", "sensor_id", "reading_ts", "received_at", "vehicle_count")
    res = read_version(spark, f"{run}/result", merge_available(stream, run, f"{run}/result", merge), empty_result)
    return res.select("sensor_id", "hour", F.when(F.col("_valued") > 0, F.col("vehicles")).alias("vehicles"),
                      "readings", "late_readings")


def stream_latest_keyword_interest(spark: SparkSession, base: str, run_dir: str | None = None) -> DataFrame:
    """Latest fetched interest per keyword series and week from streamed rows, merged into a current table."""
    run = run_dir or new_run_dir(spark, "stream_latest_keyword_interest")
    schema = read_table(spark, base, "keyword_interest").schema
    empty_obs = spark.createDataFrame([], "keyword string, geo string, week date, obs_id bigint")
    empty_cur = spark.createDataFrame(
        [], "keyword string, geo string, week date, interest double, fetched_at timestamp_ntz, obs_id bigint")
    keys = ["keyword", "geo", "week"]

    def merge(rows: DataFrame, before: int | None, version: int) -> None:
        seen = read_version(spark, f"{run}/obs", before, empty_obs)
        seen.unionByName(rows.select(*keys, "obs_id")).distinct().write.mode("overwrite").parquet(version_path(f"{run}/obs", version))
        cur = read_version(spark, f"{run}/current", before, empty_cur)
        merged = _latest(cur.unionByName(rows), keys, [F.col("fetched_at").desc(), F.col("obs_id").desc()])
        merged.write.mode("overwrite").parquet(version_path(f"{run}/current", version))

    stream = file_stream(spark, base, "keyword_interest", schema).select(
        keyword_key().alias("keyword"), F.coalesce("geo", F.lit(_NULL_GEO)).alias("geo"), "week", "interest", "fetched_at", "obs_id")
    version = merge_available(stream, run, f"{run}/current", merge)
    cur = read_version(spark, f"{run}/current", version, empty_cur)
    obs = read_version(spark, f"{run}/obs", version, empty_obs).groupBy(*keys).agg(F.count(F.lit(1)).alias("fetches"))
    out = cur.join(obs, keys, "left")
    return out.select("keyword", F.when(F.col("geo") != _NULL_GEO, F.col("geo")).alias("geo"), "week", "interest",
                      "fetched_at", F.coalesce("fetches", F.lit(0)).cast("bigint").alias("fetches"))
