"""Incremental upserts for Structured Streaming jobs.

A job reads its table as a file stream and lands each micro-batch with
``foreachBatch`` in a folder named by its batch id, so a batch replayed after a
restart rewrites the same folder (no loss, no double count).  The streaming
checkpoint records which batches are committed.

Once the stream has taken all that is there, the landed batches are merged into
the state and result tables together.  So the tables are rewritten once per
run, however many batches it had.  They are written as versions named by the
last batch that they hold.  A merge starts from the last version whose result
was finished, so one that was interrupted is simply done again.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from tempora.session import table_path


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def finished_versions(spark: SparkSession, root: str) -> list[int]:
    """Versions under ``root`` that were written to the end, in order."""
    fs, p = _fs(spark, root)
    if not fs.exists(p):
        return []
    paths = [st.getPath() for st in fs.listStatus(p)]
    return sorted(int(path.getName()[2:]) for path in paths
                  if path.getName().startswith("v=") and fs.exists(path.suffix("/_SUCCESS")))


def version_path(root: str, version: int) -> str:
    return f"{root}/v={version}"


def read_version(spark: SparkSession, root: str, version: int | None, empty: DataFrame) -> DataFrame:
    return empty if version is None else spark.read.schema(empty.schema).parquet(version_path(root, version))


def merge_available(stream: DataFrame, run: str, result: str, merge: Callable[[DataFrame, int | None, int], None]) -> int | None:
    """Land everything available now in micro-batches, then merge what landed since the last finished ``result``.

    ``merge(rows, before, version)`` derives version ``version`` of the tables
    from version ``before`` (None at first) and the landed rows, and writes the
    ``result`` table last.  Returns the latest version.
    """
    spark, landed = stream.sparkSession, f"{run}/landed"

    def land(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(version_path(landed, batch_id))

    q = (stream.writeStream.foreachBatch(land).option("checkpointLocation", f"{run}/checkpoint")
         .trigger(availableNow=True).start())
    q.awaitTermination()
    before = max(finished_versions(spark, result), default=None)
    new = [v for v in finished_versions(spark, landed) if before is None or v > before]
    if not new:
        return before
    merge(spark.read.schema(stream.schema).parquet(*[version_path(landed, v) for v in new]), before, new[-1])
    return new[-1]


def file_stream(spark: SparkSession, base: str, table: str, schema, max_files: int = 1) -> DataFrame:
    """Stream the Parquet files of one table, which is a single file or a folder of part files."""
    stream = spark.readStream.schema(schema).option("maxFilesPerTrigger", max_files)
    fs, path = _fs(spark, table_path(base, table))
    if fs.getFileStatus(path).isDirectory():
        return stream.parquet(table_path(base, table))
    return stream.option("pathGlobFilter", f"{table}.parquet").parquet(base)
