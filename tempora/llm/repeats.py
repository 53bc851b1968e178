"""Find windows of a text that occur again anywhere in a corpus, without moving the unique ones.

A window's anchor is its short run of units (bytes or words) with the smallest
hash.  Consecutive windows with one anchor form a piece.  Equal windows have
equal anchors, so pieces need to meet only where their anchors are equal:

- an anchor that occurs once ends there, and its windows are unique;
- a piece that occurs twice or more repeats as a whole, which its hash shows;
- only different pieces around one anchor are compared by their text.

An anchor with very many different pieces, such as the edge of a passage that
a large part of the corpus quotes, isn't compared in one place.  Its windows
are counted one by one, in an aggregation that combines them before the
shuffle.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from itertools import groupby

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tempora.llm.common import arrow_schema, row_key, stored, text_or_empty, window_hashes

PIECES = "seed bigint, piece bigint, key bigint, start int, length int, lead int"
PACKED = "seed bigint, alone boolean, key bigint, start int, lead int, packed binary"
WINDOWS = "seed bigint, window bigint, alone boolean, key bigint, start int"
SPANS = "key bigint, start int, stop int"
#: Different pieces around one anchor that are compared in one place.  Their index takes up to 25 KB a piece.
TOGETHER = 8000


class Units:
    """How a text is cut into units: their codes, and the bytes of a run of them."""

    def __init__(self, text: str):
        raise NotImplementedError

    codes: np.ndarray

    def packed(self, start: int, stop: int) -> bytes:
        raise NotImplementedError


def leftmost_minima(hashes: np.ndarray, width: int) -> np.ndarray:
    """Position of the smallest of each ``width`` hashes, by their upper 40 bits; the first one wins a tie.

    The lower 24 bits carry the position, so that minima of runs can be joined
    to those of runs twice as long.  Longer texts are searched run by run.
    """
    low = np.uint64((1 << 24) - 1)
    if len(hashes) > low:
        runs = np.lib.stride_tricks.sliding_window_view(hashes & ~low, width)
        return runs.argmin(axis=1) + np.arange(len(runs))
    least, length = (hashes & ~low) | np.arange(len(hashes), dtype=np.uint64), 1
    while length < width:
        step = min(length, width - length)
        least = np.minimum(least[:-step], least[step:])
        length += step
    return (least & low).astype(np.int64)


def anchored_pieces(codes: np.ndarray, window: int, gram: int) -> tuple[np.ndarray, ...]:
    """(seed, start, length, lead) of each piece; ``lead`` is the anchor's distance from the piece's start."""
    hashes = window_hashes(codes, gram)
    if len(codes) < window:
        return tuple(np.zeros(0, np.int64) for _ in range(4))
    anchors = leftmost_minima(hashes, window - gram + 1)
    starts = np.flatnonzero(np.diff(anchors, prepend=-1))
    lengths = np.diff(starts, append=len(anchors)) + window - 1
    return hashes[anchors[starts]].view(np.int64), starts, lengths, anchors[starts] - starts


def _cut(units: type[Units], window: int, gram: int):
    schema = arrow_schema(PIECES)

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            columns: list[list[np.ndarray]] = [[] for _ in schema]
            for key, text in zip(batch["key"].to_pylist(), batch["text"]):
                text = units(text.as_py())
                seeds, starts, lengths, leads = anchored_pieces(text.codes, window, gram)
                pieces = [xxhash.xxh3_64_intdigest(text.packed(a, a + n)) for a, n in zip(starts.tolist(), lengths.tolist())]
                row = (seeds, np.array(pieces, np.uint64).view(np.int64), np.full(len(seeds), key), starts, lengths, leads)
                for column, values in zip(columns, row):
                    column.append(values)
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.concatenate(c) if c else [], f.type, safe=False) for c, f in zip(columns, schema)], schema=schema)

    return cut


def _rows(schema: pa.Schema, rows: list[tuple]) -> pa.RecordBatch:
    columns = zip(*rows) if rows else [[]] * len(schema)
    return pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(columns, schema)], schema=schema)


def _pack(units: type[Units]):
    """Take the wanted pieces out of each text."""
    schema = arrow_schema(PACKED)

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for key, text, wanted in zip(batch["key"].to_pylist(), batch["text"], batch["wanted"]):
                text = units(text.as_py())
                for w in wanted.as_py():
                    if not w["crowded"]:
                        packed = text.packed(w["start"], w["start"] + w["length"])
                        rows.append((w["seed"], w["alone"], key, w["start"], w["lead"], packed))
            yield _rows(schema, rows)

    return pack


def _single_windows(units: type[Units], window: int):
    """A hash for each window of the wanted pieces whose anchors are crowded."""
    schema = arrow_schema(WINDOWS)

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for key, text, wanted in zip(batch["key"].to_pylist(), batch["text"], batch["wanted"]):
                crowded = [w for w in wanted.as_py() if w["crowded"]]
                text = units(text.as_py()) if crowded else None
                for w in crowded:
                    for at in range(w["start"], w["start"] + w["length"] - window + 1):
                        value = xxhash.xxh3_64_intdigest(text.packed(at, at + window))
                        rows.append((w["seed"], value - (1 << 63), w["alone"], key, at))
            yield _rows(schema, rows)

    return cut


def _compare(repeated: Callable[[list[tuple[int, bytes]], int], list[list[int]]], window: int):
    """Compare the pieces around each anchor; rows come sorted by it."""
    schema = arrow_schema(SPANS)

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found: list[tuple] = []
        stream = (row for batch in batches for row in zip(*(c.to_pylist() for c in batch.columns)))
        for _, group in groupby(stream, key=lambda row: row[0]):
            group = list(group)
            for (_, alone, key, start, _, _), offsets in zip(group, repeated([row[4:] for row in group], window)):
                if alone:
                    found += [(key, start + at, start + at + window) for at in offsets]
            if len(found) > 50_000:
                yield _rows(schema, found)
                found = []
        yield _rows(schema, found)

    return compare


def repeated_spans(
    docs: DataFrame, units: type[Units], window: int, gram: int,
    repeated: Callable[[list[tuple[int, bytes]], int], list[list[int]]],
) -> DataFrame:
    """Rows (key, spans) for each text with a window that starts elsewhere too.

    ``docs`` has ``key`` and ``text``; a row that comes twice makes all its
    windows repeat.  ``repeated`` gets the (lead, packed text) of different
    pieces around one anchor and returns the offsets of the windows in each
    that another of them holds.  Spans are in units and may overlap.
    """
    pieces = stored(docs.mapInArrow(_cut(units, window, gram), PIECES), "pieces")
    # Stored, so that the join reads both sides from shuffles and Spark can split a seed that many texts share.
    seeds = stored(pieces.groupBy("seed").count().filter("count > 1").select("seed"), "repeated_seeds")
    shared = stored(pieces.join(seeds, "seed", "left_semi"), "shared_pieces")
    distinct = stored(shared.groupBy("seed", "piece").agg(
        F.count("*").alias("n"), F.min(F.struct("key", "start", "length", "lead")).alias("at")), "distinct_pieces")
    whole = (shared.join(distinct.filter("n > 1").select("seed", "piece"), ["seed", "piece"], "left_semi")
             .select("key", "start", (F.col("start") + F.col("length")).alias("stop")))
    contested = distinct.groupBy("seed").count().filter("count > 1").select(
        "seed", (F.col("count") > TOGETHER).alias("crowded"))
    wanted = (distinct.join(contested, "seed").select("at.*", "seed", (F.col("n") == 1).alias("alone"), "crowded")
              .groupBy("key").agg(F.collect_list(F.struct("seed", "alone", "crowded", "start", "length", "lead")).alias("wanted")))
    texts = docs.join(wanted.hint("shuffle_hash"), "key")
    packed = texts.mapInArrow(_pack(units), PACKED).repartition("seed").sortWithinPartitions("seed")
    compared = packed.mapInArrow(_compare(repeated, window), SPANS)
    single = stored(texts.filter(F.exists("wanted", lambda w: w["crowded"])).mapInArrow(_single_windows(units, window), WINDOWS), "windows")
    again = single.groupBy("seed", "window").count().filter("count > 1").drop("count")
    crowded = (single.filter("alone").join(again, ["seed", "window"], "left_semi")
               .select("key", "start", (F.col("start") + window).alias("stop")))
    return (whole.unionByName(compared).unionByName(crowded).groupBy("key")
            .agg(F.sort_array(F.collect_set(F.struct("start", "stop"))).alias("spans")))


def merged(spans: list[dict]) -> list[tuple[int, int]]:
    """Maximal runs that sorted spans cover."""
    runs: list[list[int]] = []
    for span in spans:
        if runs and span["start"] <= runs[-1][1]:
            runs[-1][1] = max(runs[-1][1], span["stop"])
        else:
            runs.append([span["start"], span["stop"]])
    return [tuple(run) for run in runs]


def with_repeated_spans(docs: DataFrame, units: type[Units], window: int, gram: int, repeated) -> DataFrame:
    """``docs`` with ``text`` (never null) and ``spans`` (null without repeats); other columns stay."""
    keyed = docs.withColumns({"_key": row_key(), "text": text_or_empty()})
    spans = repeated_spans(keyed.select(F.col("_key").alias("key"), "text"), units, window, gram, repeated)
    return keyed.join(spans.withColumnRenamed("key", "_key").hint("shuffle_hash"), "_key", "left").drop("_key")
