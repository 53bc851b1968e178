"""Remove runs of words that a corpus holds more than once, by super-k-mers.

The smallest hash among a window's short word runs is its minimiser.
Consecutive windows that share one travel as a single packed string to the
minimiser's bucket.  Sorting the bucket's windows shows which occur again.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tempora.llm.common import WORD, WordTable, arrow_schema
from tempora.llm.repeats import Units, merged, with_repeated_spans
from tempora.session import table_path

#: Words of a minimiser.
MINIMISER = 8
_codes = WordTable(lambda word: (xxhash.xxh3_64_intdigest(word),), 1, np.uint64)


class Words(Units):
    """A text as words; a run of them is packed as the words joined by spaces."""

    def __init__(self, text: str):
        self.words = WORD.findall(text)
        self.codes = _codes.numbers(self.words)[:, 0]

    def packed(self, start: int, stop: int) -> bytes:
        return " ".join(self.words[start:stop]).encode()


def repeated_in_bucket(strings: list[tuple[int, bytes]], window: int) -> list[list[int]]:
    """Offsets in each packed string of windows that another one holds too, found by sorting all windows."""
    windows = []
    for i, (_, packed) in enumerate(strings):
        words = packed.split(b" ")
        windows += [(b" ".join(words[at:at + window]), i, at) for at in range(len(words) - window + 1)]
    windows.sort()
    found: list[set[int]] = [set() for _ in strings]
    for (text, i, at), (following, j, then) in zip(windows, windows[1:]):
        if text == following:
            found[i].add(at)
            found[j].add(then)
    return [sorted(offsets) for offsets in found]


def remove_repeated_words(docs: DataFrame, window: int = 35) -> DataFrame:
    """``docs`` with repeated runs of words taken out of ``text``; adds ``n_words`` and ``n_removed``.

    A word goes if it lies in a window of ``window`` words whose sequence also
    starts anywhere else, in the same document or another; all copies go.
    Windows are judged on the input.  Other columns stay.  A text that loses
    words comes back as its remaining words joined by spaces; other texts stay
    as they are.  A null text has no words and stays null.  Rows that repeat
    are copies of each other.
    """
    found = with_repeated_spans(docs.withColumn("_null", F.col("text").isNull()), Words, window, MINIMISER, repeated_in_bucket)
    fields = found.drop("spans", "_null").schema.fields
    out = T.StructType([T.StructField(f.name, f.dataType) for f in fields]).add("n_words", "long").add("n_removed", "long")
    schema = arrow_schema(out)

    def remove(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts, sizes, gone = [], [], []
            for text, spans, null in zip(batch["text"].to_pylist(), batch["spans"], batch["_null"].to_pylist()):
                words, at, kept = WORD.findall(text), 0, []
                runs = merged(spans.as_py() or [])
                for start, stop in runs:
                    kept += words[at:start]
                    at = stop
                kept += words[at:]
                texts.append(None if null else " ".join(kept) if runs else text)
                sizes.append(len(words))
                gone.append(len(words) - len(kept))
            new = {"text": texts, "n_words": sizes, "n_removed": gone}
            yield pa.RecordBatch.from_arrays(
                [pa.array(new[f.name], f.type) if f.name in new else batch[f.name] for f in schema], schema=schema)

    return found.mapInArrow(remove, out)


def documents_without_repeated_words(spark: SparkSession, base: str) -> DataFrame:
    """Words removed from every document, and a checksum of those that stay, joined by single spaces."""
    docs = spark.read.parquet(table_path(base, "documents")).select("doc_id", "text")
    words = F.trim(F.regexp_replace(F.coalesce("text", F.lit("")), r"[\x20\x09-\x0D]+", " "))
    return remove_repeated_words(docs).select("doc_id", "n_words", "n_removed", F.sha2(words, 256).alias("kept_sha256"))
