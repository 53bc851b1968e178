"""Keyed upserts into partitioned tables, safe to repeat."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tempora.session import new_run_dir

SEEN = "_seen"


def upsert(batch: DataFrame, path: str, keys: Sequence[str], latest: Sequence[str], seen: str, partition: str) -> DataFrame:
    """Merge ``batch`` into the table at ``path`` and return the whole table.

    Each key keeps the row with the largest ``latest`` columns.  ``_seen``
    collects the distinct values of ``seen`` that the key came with, so a batch
    that is loaded again changes nothing, also after a stop halfway.  Only the
    partitions that the batch touches are read and written; ``partition`` must
    depend on the key alone and have few values, such as months or years.
    """
    spark = batch.sparkSession
    rows = batch.withColumn(SEEN, F.array(seen))
    folder = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    if folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(folder):
        stored = spark.read.schema(rows.schema).parquet(path)
        touched = rows.select(partition).distinct()
        rows = rows.unionByName(stored.join(F.broadcast(touched), stored[partition].eqNullSafe(touched[partition]), "left_semi"))
    others = [c for c in rows.columns if c not in {*keys, *latest, SEEN}]
    merged = rows.groupBy(*keys).agg(
        F.max(F.struct(*latest, *others)).alias("_row"),
        F.array_sort(F.array_distinct(F.flatten(F.collect_list(SEEN)))).alias(SEEN))
    columns = [c if c in keys or c == SEEN else f"_row.{c}" for c in rows.columns]
    staged = new_run_dir(spark, "upsert")  # the table can't be overwritten while it is read
    merged.select(*columns).write.parquet(staged)
    (spark.read.schema(rows.schema).parquet(staged).write.mode("overwrite")
     .option("partitionOverwriteMode", "dynamic").partitionBy(partition).parquet(path))
    return spark.read.schema(rows.schema).parquet(path)
