"""Remove long byte strings that a corpus holds more than once, by prefix-free parsing.

Triggers, chosen by a hash that rolls over the bytes, cut every text into
phrases.  Any string of ``window`` bytes holds a trigger.  So it is the end of
a phrase followed by what comes next in the parse.  Phrases around one trigger
are put in corpus order: by what follows (the parse's suffix order), and
within that by the phrase's own ends (the dictionary's suffixes).  Strings that
repeat are neighbours in this order.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tempora.llm.common import arrow_schema
from tempora.llm.repeats import Units, merged, with_repeated_spans
from tempora.session import table_path

#: Bytes of a trigger.
TRIGGER = 32
REMOVED = "doc_id bigint, n_bytes bigint, n_removed bigint, n_spans bigint, kept binary"


class Bytes(Units):
    """A text as UTF-8 bytes."""

    def __init__(self, text: str):
        self.data = text.encode()
        self.codes = np.frombuffer(self.data, np.uint8).astype(np.uint64)

    def packed(self, start: int, stop: int) -> bytes:
        return self.data[start:stop]


def repeated_in_corpus_order(phrases: list[tuple[int, bytes]], window: int) -> list[list[int]]:
    """Offsets in each phrase of strings of ``window`` bytes that another phrase holds too.

    A phrase comes with the distance to its trigger.  The part before it is a
    dictionary phrase, the part from there on what the parse continues with.
    """
    found: list[set[int]] = [set() for _ in phrases]
    latest: dict[bytes, int] = {}
    for i in sorted(range(len(phrases)), key=lambda i: phrases[i][1][phrases[i][0]:]):
        lead, text = phrases[i]
        for at in range(len(text) - window + 1):
            end_of_phrase = text[at:lead]
            before = latest.get(end_of_phrase)
            latest[end_of_phrase] = i
            if before is None:
                continue
            lead_before, text_before = phrases[before]
            left = window - len(end_of_phrase)
            if text_before[lead_before:lead_before + left] == text[lead:lead + left]:
                found[i].add(at)
                found[before].add(lead_before - len(end_of_phrase))
    return [sorted(offsets) for offsets in found]


def remove_repeated_bytes(docs: DataFrame, window: int = 200) -> DataFrame:
    """Every document with the bytes that remain (``kept``) once repeated strings are gone.

    A byte goes if it lies in a string of ``window`` bytes that also starts
    anywhere else, in the same document or another; all copies go.  Strings
    are judged on the input.  A null text counts as empty.  Rows that repeat
    are copies of each other.
    """
    schema = arrow_schema(REMOVED)

    def remove(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for doc_id, text, spans in zip(batch["doc_id"].to_pylist(), batch["text"], batch["spans"]):
                data, at, kept = text.as_py().encode(), 0, []
                runs = merged(spans.as_py() or [])
                for start, stop in runs:
                    kept.append(data[at:start])
                    at = stop
                rest = b"".join([*kept, data[at:]])
                rows.append((doc_id, len(data), len(data) - len(rest), len(runs), rest))
            yield pa.RecordBatch.from_arrays(
                [pa.array(c, f.type) for c, f in zip(zip(*rows) if rows else [[]] * 5, schema)], schema=schema)

    found = with_repeated_spans(docs.select(F.col("doc_id").cast("long"), "text"), Bytes, window, TRIGGER, repeated_in_corpus_order)
    return found.select("doc_id", "text", "spans").mapInArrow(remove, REMOVED)


def documents_without_repeated_bytes(spark: SparkSession, base: str) -> DataFrame:
    """Bytes removed from every document, and a checksum of those that stay."""
    cleaned = remove_repeated_bytes(spark.read.parquet(table_path(base, "documents")))
    return cleaned.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))
