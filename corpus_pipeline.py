"""Turn raw documents into packed training sequences, stage by stage.

Each stage takes (spark, docs, folder with the tables) and returns the
documents that it keeps.  ``run`` writes every stage's result as Parquet and
reads it back for the next one, so a lost executor costs one stage at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tempora.llm.common import row_key, stored
from tempora.llm.decontamination import find_contaminated
from tempora.llm.jaccard_join import similar_documents
from tempora.llm.packing import pack_documents
from tempora.llm.quality_rules import judge
from tempora.llm.substring_dedup import remove_repeated_words
from tempora.llm.tokenizers import default_path
from tempora.session import table_path

COLUMNS = ["doc_id", "text", "lang", "source", "n_chars"]


def keep_good_documents(spark: SparkSession, docs: DataFrame, base: str) -> DataFrame:
    """Drop documents that the quality rules reject."""
    keyed = docs.withColumn("_key", row_key())
    judged = judge(keyed, spark.read.parquet(table_path(base, "labels")))
    rejected = judged.filter("NOT kept").select("_key").hint("shuffle_hash")
    return keyed.join(rejected, "_key", "left_anti").select(COLUMNS)


def keep_one_of_similar(spark: SparkSession, docs: DataFrame, base: str) -> DataFrame:
    """Keep the document with the smallest id of each group of similar ones; texts without words all stay.

    Documents are similar when they share four fifths of their runs of five words.
    """
    found = similar_documents(docs, percent=80, size=5)
    first = found.groupBy(F.coalesce("component", "key").alias("component")).agg(F.min(F.struct("doc_id", "key")).alias("one"))
    chosen = first.select(F.col("one.key").alias("_key")).distinct().hint("shuffle_hash")
    kept = docs.withColumn("_key", row_key()).join(chosen, "_key", "left_semi")
    return kept.dropDuplicates(["_key"]).select(COLUMNS)


def remove_repeated_passages(spark: SparkSession, docs: DataFrame, base: str) -> DataFrame:
    """Take passages out that occur more than once, and drop documents of which nothing is left."""
    cleaned = remove_repeated_words(docs).filter("n_removed < n_words OR n_words = 0")
    return cleaned.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)).select(COLUMNS)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, base: str) -> DataFrame:
    """Drop documents that hold a benchmark item."""
    keyed = docs.withColumn("_key", row_key())  # ids may be null or repeat
    found = find_contaminated(keyed.withColumn("doc_id", F.col("_key")), spark.read.parquet(table_path(base, "benchmark")))
    leaks = found.select(F.col("doc_id").alias("_key")).distinct()
    return keyed.join(leaks.hint("shuffle_hash"), "_key", "left_anti").select(COLUMNS)


def pack_sequences(spark: SparkSession, docs: DataFrame, base: str) -> DataFrame:
    """Token pieces of all documents with their places in sequences of 4096 tokens."""
    return pack_documents(docs, default_path("word_bpe_49k.json"))


STAGES = [
    ("quality rules", keep_good_documents),
    ("similar documents", keep_one_of_similar),
    ("repeated passages", remove_repeated_passages),
    ("benchmark leaks", drop_benchmark_leaks),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, base: str) -> DataFrame:
    """Apply all stages to the documents in ``base``."""
    docs = spark.read.parquet(table_path(base, "documents"))
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, base), name.replace(" ", "_"))
    return docs
