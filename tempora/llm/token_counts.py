"""Token counts with a digest cache.

A cache table maps (tokenizer version, content digest) to a token count.
Counting joins the digests of all texts to it, encodes one copy of each
distinct text that is missing, and appends the new counts.  Later calls with
the same cache only encode texts that they have not seen.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tempora.llm import tokenizers as tok
from tempora.llm.common import arrow_schema, text_or_empty
from tempora.session import new_run_dir, table_path

CACHE_SCHEMA = "tokenizer string, digest binary, n_tokens bigint"


def _encode(definition: str):
    version, schema = tok.version_of(definition), arrow_schema(CACHE_SCHEMA)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        count = tok.encoder(definition, "count", len)
        for batch in batches:
            counts = [sum(count(text.as_py())) for text in batch["text"]]
            yield pa.RecordBatch.from_arrays(
                [pa.array([version] * len(counts)), batch["digest"], pa.array(counts, pa.int64())], schema=schema)

    return encode


def _read_cache(spark: SparkSession, cache: str, version: str) -> DataFrame:
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(cache)
    if not path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(path):
        return spark.createDataFrame([], CACHE_SCHEMA)
    return spark.read.schema(CACHE_SCHEMA).parquet(cache).filter(F.col("tokenizer") == version)


def count_tokens(docs: DataFrame, tokenizer_path: str, cache: str) -> DataFrame:
    """Add ``n_tokens`` to every row of ``docs``; ``cache`` is the folder of the cache table.

    A null text counts as empty and has 0 tokens.  Repeated texts are encoded
    once and every copy gets the count.  No special tokens are added; their
    strings inside a text are read as the tokenizer does by default.  The
    text is hashed as it is: byte-level tokens depend on every character, so
    white space and case can't be normalised away.
    """
    spark, definition = docs.sparkSession, tok.read_definition(tokenizer_path)
    version = tok.version_of(definition)
    keyed = docs.withColumn("_digest", F.unhex(F.md5(text_or_empty())))
    known = _read_cache(spark, cache, version).select(F.col("digest").alias("_digest"))
    missing = (keyed.join(known, "_digest", "left_anti")
               .groupBy(F.col("_digest").alias("digest")).agg(F.first(text_or_empty()).alias("text")))
    missing.mapInArrow(_encode(definition), CACHE_SCHEMA).write.mode("append").parquet(cache)
    # Two writers may append the same digest at once, so one row of each is taken.
    counts = (_read_cache(spark, cache, version).groupBy(F.col("digest").alias("_digest"))
              .agg(F.max("n_tokens").alias("n_tokens")))
    return keyed.join(counts, "_digest").drop("_digest")


def document_token_counts(spark: SparkSession, base: str, max_tokens: int = 1024) -> DataFrame:
    """Bytes and tokens of every document, and whether it is over ``max_tokens``."""
    # The length is taken here, so that only the missing texts are shuffled.
    docs = spark.read.parquet(table_path(base, "documents")).select(
        "doc_id", "text", F.octet_length(text_or_empty()).cast("long").alias("n_bytes"))
    counted = count_tokens(docs, tok.default_path("byte_bpe_50k.json"), new_run_dir(spark, "token_cache"))
    return counted.select(
        "doc_id", "n_bytes", "n_tokens", (F.col("n_tokens") > max_tokens).alias("over_limit"))
