"""Find license notices in documents, with Spark's own functions only.

MinHash bands over overlapping windows retrieve the notices that a window may
hold.  The share of a notice's shingles in the window then decides.  A window
is two to four times as long as the notices it is meant for, and half of it
overlaps the next, so each notice lies whole in some window.  A notice with
four fifths of its shingles there has a similarity of at least 0.19 to the
window; with 64 bands of one hash it is missed with a probability of 1e-6.

Notices of different licenses may differ in a version or a name only.  So most
of the shingles that set a notice apart from each other one must be there too.
Notices too short for a shingle are looked up by their whole word sequence.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from tempora.llm.common import text_or_empty
from tempora.llm.license_notices import NOTICES
from tempora.session import table_path

SHINGLE, BANDS = 5, 64
NO_WORD = r"[^\p{L}\p{N}]+"


def _let(value: Column, then: Callable[[Column], Column]) -> Column:
    """``then(value)`` with ``value`` computed once, wherever the optimizer moves the expression."""
    return F.element_at(F.transform(F.array(value), then), 1)


def _words(text: Column) -> Column:
    return F.filter(F.split(F.lower(text), NO_WORD), lambda w: w != "")


def _shingles(text: Column) -> Column:
    """Hashes of a text's runs of five lower-case words, in text order."""
    return _let(F.transform(_words(text), lambda w: F.xxhash64(w)), lambda hashes: F.when(
        F.size(hashes) >= SHINGLE,
        F.transform(F.sequence(F.lit(1), F.size(hashes) - (SHINGLE - 1)), lambda i: F.xxhash64(F.slice(hashes, i, SHINGLE)))))


def _bands(shingles: str) -> Column:
    """One smallest hash per band, each with the band's number mixed in."""
    return F.transform(F.sequence(F.lit(1), F.lit(BANDS)), lambda band: F.struct(
        band.alias("band"), F.array_min(F.transform(shingles, lambda x: F.xxhash64(x, band))).alias("least")))


def _telling(notice: Row, notices: Sequence[Row]) -> list[list[int]]:
    """Shingles that set a notice apart: from the same words with other numbers, and from each other license's notices."""
    own = set(notice["notice"])
    others = [notice["unnumbered"], *(n["notice"] for n in notices if n["license"] != notice["license"])]
    return [sorted(own - set(other)) for other in others if own & set(other or ()) and own - set(other)]


def _short_notices(docs: DataFrame, notices: Sequence[Row]) -> DataFrame:
    """(doc_id, license, share) for notices of a few words, which must be there as they are."""
    held = [F.when(F.lower(text_or_empty()).rlike(rf"(?<![\p{{L}}\p{{N}}]){NO_WORD.join(n['words'])}(?![\p{{L}}\p{{N}}])"), n["license"])
            for n in notices]
    return docs.select("doc_id", F.explode(F.array_compact(F.array(*held))).alias("license")).withColumn("share", F.lit(1.0))


def scan_licenses(docs: DataFrame, notices: Sequence[tuple[str, str]] = NOTICES, least_share: float = 0.8) -> DataFrame:
    """(doc_id, license, share) for each license of which a document holds a notice.

    ``share`` is the largest part of a notice's shingles found in one window.
    Case, punctuation and white space don't count.  Null and empty texts hold
    nothing.  Notices of fewer than five words must be there in full.  Rows
    that repeat an id count as one document.
    """
    known = docs.sparkSession.createDataFrame(list(notices), "license string, text string")
    unnumbered = F.regexp_replace("text", r"\p{N}+", "number")
    known = known.select("license", _words(F.col("text")).alias("words"), F.array_distinct(_shingles(F.col("text"))).alias("notice"),
                         _shingles(unnumbered).alias("unnumbered"))
    half = F.pow(2, F.ceil(F.log2(F.size("notice")))).cast("int")
    rows = known.withColumn("half", half).collect()  # as many as there are notices
    short = [row for row in rows if row["notice"] is None and row["words"]]
    rows = [row for row in rows if row["notice"] is not None]
    needles = sorted({shingle for row in rows for shingle in row["notice"]})
    halves = F.array(*map(F.lit, sorted({row["half"] for row in rows})))
    known = docs.sparkSession.createDataFrame(
        [(row["license"], row["notice"], _telling(row, rows), row["half"]) for row in rows],
        "license string, notice array<bigint>, telling array<array<bigint>>, half int")

    def windows(shingles: Column) -> Column:
        """Windows around shingles of a notice; one without any can't hold a notice."""
        hits = F.filter(F.transform(shingles, lambda x, i: F.when(x.isin(needles), i)), lambda i: i.isNotNull())
        return _let(hits, lambda hits: F.flatten(F.transform(halves, lambda half: F.transform(
            F.array_distinct(F.flatten(F.transform(hits, lambda i: F.array(
                F.floor(i / half), F.greatest(F.floor(i / half) - 1, F.lit(0)))))),
            lambda at: F.struct(half.alias("half"), F.slice(shingles, (at * half + 1).cast("int"), 2 * half).alias("window"))))))

    # The outer forms of explode keep the optimizer from computing the arrays a second time as a filter.
    found = docs.select("doc_id", F.explode_outer(_let(_shingles(text_or_empty()), windows)).alias("w")).select("doc_id", "w.*")
    banded = found.filter("window IS NOT NULL").select("doc_id", "half", "window", F.explode_outer(_bands("window")).alias("b"))
    retrieved = (banded.select("doc_id", "half", "window", "b.*")
                 .join(F.broadcast(known.select("*", F.explode(_bands("notice")).alias("b")).select("license", "notice", "telling", "half", "b.*")),
                       ["half", "band", "least"]))
    share = F.size(F.array_intersect("window", "notice")) / F.size("notice")
    told = F.forall("telling", lambda shingles: 2 * F.size(F.array_intersect("window", shingles)) > F.size(shingles))
    held = retrieved.withColumn("share", share).filter((F.col("share") >= least_share) & told).select("doc_id", "license", "share")
    if short:
        held = held.unionAll(_short_notices(docs, short))
    return held.groupBy("doc_id", "license").agg(F.max("share").alias("share"))


def document_licenses(spark: SparkSession, base: str) -> DataFrame:
    """Licenses that documents name."""
    return scan_licenses(spark.read.parquet(table_path(base, "documents")))
