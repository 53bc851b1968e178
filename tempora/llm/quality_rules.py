"""Quality rules whose cutoffs carry a guarantee: few good documents are rejected.

Every rule compares one measure of a text with a cutoff.  Labelled documents
set the cutoffs.  For each stratum and rule, cutoffs are tried from lenient to
strict, and the last one is kept whose false rejection rate is below the limit
by an exact binomial test.  The tests run in a fixed order and stop at the
first failure, so only strata and rules need a correction for multiple tests
(Bonferroni).  With confidence 1 - ``risk``, all strata together then lose at
most ``max_false_rejection`` of their good documents.  A stratum with too few
labels for the test keeps all documents that pass the base rules.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tempora.llm.common import SPACES_SQL, stored, text_or_empty
from tempora.session import table_path

SYMBOLS = "#*$%&|<>"
WINDOW = 8
#: Share of a text that a rule rejects when it is above the cutoff.
RULES = {
    "symbol_share": "n_symbols / greatest(word_chars, 1)",
    "upper_share": "n_upper / greatest(word_chars, 1)",
    "repeat_share": "n_repeat_words / greatest(n_words, 1)",
    "dup_line_share": "n_dup_lines / greatest(n_lines, 1)",
}
#: Cutoffs from lenient to strict.
CUTOFFS = [0.9, 0.7, 0.5, 0.4, 0.3, 0.25, 0.2, 0.15, 0.1, 0.07, 0.05, 0.03, 0.02]


def _pairs(column: str) -> Column:
    """Sorted (hash, position) of each window of ``WINDOW`` words, from an array of word hashes."""
    starts = F.sequence(F.lit(1), F.size(column) - (WINDOW - 1))
    windows = F.transform(starts, lambda i: F.struct(F.xxhash64(F.slice(column, i, WINDOW)).alias("h"), i.alias("i")))
    return F.when(F.size(column) >= WINDOW, F.sort_array(windows))


def _repeated_starts(column: str) -> Column:
    """Positions whose hash stands next to an equal one, in text order."""
    pairs = F.col(column)
    beside = F.filter(pairs, lambda x, i: (F.get(pairs, i - 1)["h"] == x["h"]) | (F.get(pairs, i + 1)["h"] == x["h"]))
    return F.sort_array(F.transform(beside, lambda x: x["i"]))


def _covered(column: str) -> Column:
    """Words covered by windows that start at the given sorted positions."""
    return F.aggregate(
        column, F.struct(F.lit(0).alias("n"), F.lit(0).alias("end")),
        lambda done, start: F.struct(
            (done["n"] + F.lit(WINDOW) - F.greatest(F.lit(0), done["end"] - start)).alias("n"),
            (start + WINDOW).alias("end")),
        lambda done: done["n"])


def measure(docs: DataFrame) -> DataFrame:
    """Add the text measures that the rules use; a null text has no words.

    ``n_repeat_words`` counts words in windows of eight words that occur twice
    or more in the text.  ``n_dup_lines`` counts lines with a word that equal
    an earlier line.
    """
    text = text_or_empty()
    words = F.filter(F.split(text, SPACES_SQL), lambda w: w != "")
    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(r"[^\x20\x09-\x0D]"))
    counted = docs.select(
        "*", F.transform(words, lambda w: F.xxhash64(w)).alias("_words"),
        F.transform(lines, lambda line: F.xxhash64(line)).alias("_lines"),
        F.length(F.regexp_replace(text, SPACES_SQL, "")).cast("long").alias("word_chars"),
        (F.length(text) - F.length(F.translate(text, SYMBOLS, ""))).cast("long").alias("n_symbols"),
        (F.length(text) - F.length(F.regexp_replace(text, r"\p{Lu}+", ""))).cast("long").alias("n_upper"))
    paired = counted.select(
        "*", _pairs("_words").alias("_pairs"), F.size("_words").cast("long").alias("n_words"),
        F.size("_lines").cast("long").alias("n_lines"),
        (F.size("_lines") - F.size(F.array_distinct("_lines"))).cast("long").alias("n_dup_lines"))
    repeated = paired.drop("_words", "_lines").withColumn("_starts", _repeated_starts("_pairs")).drop("_pairs")
    return (repeated.withColumn("n_repeat_words", F.coalesce(_covered("_starts"), F.lit(0)).cast("long"))
            .drop("_starts"))


def _tail(n: str, k: str, rate: float) -> Column:
    """P(X <= k) for X ~ Binomial(n, rate): log of the last term, then the sum of the others relative to it."""
    log_last = (F.aggregate(F.when(F.col(k) > 0, F.sequence(F.lit(1), F.col(k).cast("int"))).otherwise(F.array().cast("array<int>")),
                            F.lit(0.0), lambda s, i: s + F.log((F.col(n) - F.col(k) + i) / i))
                + F.col(k) * math.log(rate) + (F.col(n) - F.col(k)) * math.log1p(-rate))
    start = F.struct(F.lit(1.0).alias("term"), F.lit(1.0).alias("sum"))
    down = F.when(F.col(k) > 0, F.sequence(F.col(k).cast("int"), F.lit(1), F.lit(-1))).otherwise(F.array().cast("array<int>"))

    def step(s: Column, i: Column) -> Column:
        term = s["term"] * i / (F.col(n) - i + 1) * ((1 - rate) / rate)
        return F.struct(term.alias("term"), (s["sum"] + term).alias("sum"))

    return F.exp(log_last) * F.aggregate(down, start, step, lambda s: s["sum"])


def fit_cutoffs(good: DataFrame, stratum: str, max_false_rejection: float = 0.02, risk: float = 0.05) -> DataFrame:
    """Cutoff of each rule per stratum, from measured documents that are known to be good.

    Columns: the stratum and one cutoff per rule, null where the labels can't
    support any.  Each rule gets an equal part of the allowed rejections.
    """
    rate = max_false_rejection / len(RULES)
    counts = good.groupBy(stratum).agg(F.count("*").alias("n"), *[
        F.count(F.when(F.expr(rule) > cutoff, 1)).alias(f"{name}_{i}")
        for name, rule in RULES.items() for i, cutoff in enumerate(CUTOFFS)])
    rows = counts.select(stratum, "n", F.explode(F.array(*[
        F.struct(F.lit(name).alias("rule"), F.lit(i).alias("i"), F.lit(cutoff).alias("cutoff"), F.col(f"{name}_{i}").alias("k"))
        for name in RULES for i, cutoff in enumerate(CUTOFFS)])).alias("t")).select(stratum, "n", "t.*")
    strata = counts.select(F.count("*").alias("_strata"))
    # At k >= n * rate the tail is about a half or more, so the test fails without a sum.
    passed = F.when(F.col("k") < F.col("n") * rate, _tail("n", "k", rate) <= risk / (len(RULES) * F.col("_strata")))
    tested = rows.join(F.broadcast(strata)).withColumn("passed", F.coalesce(passed, F.lit(False)))
    ended = tested.groupBy(stratum, "rule").agg(
        F.coalesce(F.min(F.when(~F.col("passed"), F.col("i"))), F.lit(len(CUTOFFS))).alias("ended"))
    return ended.groupBy(stratum).agg(*[
        F.max(F.when(F.col("rule") == name, F.get(F.array(*map(F.lit, CUTOFFS)), F.col("ended") - 1))).alias(f"max_{name}")
        for name in RULES])


def judge(docs: DataFrame, labels: DataFrame, stratum: str = "lang", min_words: int = 20, max_repeat_percent: int = 30) -> DataFrame:
    """Add the measures, ``base_failed`` and ``kept`` to every row of ``docs`` (with ``doc_id`` and ``text``).

    ``labels`` has ``doc_id`` and ``quality`` (1: good).  A document fails the
    base rules with too few words or too many repeated ones; it also goes if a
    measure is above its stratum's cutoff.  A null stratum is one of its own.
    Without labels only the base rules count.
    """
    base_failed = (F.col("n_words") < min_words) | (100 * F.col("n_repeat_words") > max_repeat_percent * F.col("n_words"))
    measured = stored(measure(docs).drop("text").withColumn("base_failed", base_failed), "quality_measures")
    good_ids = labels.filter("quality = 1").select("doc_id").distinct()
    good = measured.filter("NOT base_failed").join(good_ids, "doc_id", "left_semi")
    cutoffs = fit_cutoffs(good.withColumn("_stratum", F.col(stratum)), "_stratum")
    judged = measured.join(cutoffs, F.col(stratum).eqNullSafe(F.col("_stratum")), "left")
    over = [F.coalesce(F.expr(rule) > F.col(f"max_{name}"), F.lit(False)) for name, rule in RULES.items()]
    rejected = over[0]
    for rule in over[1:]:
        rejected = rejected | rule
    return judged.withColumn("kept", ~F.col("base_failed") & ~rejected).drop("_stratum")


def document_quality(spark: SparkSession, base: str) -> DataFrame:
    """Measures and verdict of every document, with cutoffs per language from the labelled ones."""
    docs = spark.read.parquet(table_path(base, "documents")).select("doc_id", "text", "lang")
    labels = spark.read.parquet(table_path(base, "labels"))
    return judge(docs, labels).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept")
