"""Pack tokenised documents into training sequences of fixed length.

First-fit decreasing: the longest piece goes first, into the first open
sequence with room.  A tournament tree over the sequences' free space finds it
in logarithmic time.  Documents are dealt at random into groups that are
packed on their own, so the work is spread and each group fits in memory.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tempora.llm import tokenizers as tok
from tempora.llm.common import arrow_schema
from tempora.llm.word_ids import batch_encoder, in_parts
from tempora.session import table_path

PIECES = "doc_id bigint, start bigint, length bigint, ids binary, doc_tokens bigint"
PACKED = PIECES + ", sequence_id bigint, offset bigint"
#: Pieces that are packed together.
GROUP = 8192


class FreeSpace:
    """Tournament tree over sequences: each node holds the largest free space below it."""

    def __init__(self, sequences: int, capacity: int):
        self.leaves = 1 << max(sequences - 1, 0).bit_length()
        self.free = [capacity] * (2 * self.leaves)

    def first_fit(self, need: int) -> tuple[int, int]:
        """Take ``need`` from the first sequence that has it; returns its number and the space taken before."""
        free, node = self.free, 1
        while node < self.leaves:
            node *= 2
            if free[node] < need:
                node += 1
        before = free[node]
        free[node] -= need
        place = node - self.leaves
        while node > 1:
            node //= 2
            free[node] = max(free[2 * node], free[2 * node + 1])
        return place, before


def pack_lengths(lengths: list[int], capacity: int) -> list[tuple[int, int]]:
    """(sequence, offset) of each piece by first-fit decreasing; ties keep their order."""
    tree, places = FreeSpace(len(lengths), capacity), [(0, 0)] * len(lengths)
    for i in sorted(range(len(lengths)), key=lambda i: -lengths[i]):
        sequence, before = tree.first_fit(lengths[i])
        places[i] = (sequence, capacity - before)
    return places


def _cut(definition: str, capacity: int, end_id: int):
    schema = arrow_schema(PIECES)

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ids_of = batch_encoder(definition)
        for part in (part for batch in batches for part in in_parts(batch, "text")):
            ids, counts = ids_of(pc.fill_null(part["text"], ""))
            ids = np.insert(ids, np.cumsum(counts), end_id)
            tokens = counts + 1
            pieces = -(-tokens // capacity)
            row = np.repeat(np.arange(len(tokens)), pieces)
            start = (np.arange(len(row)) - np.repeat(np.cumsum(pieces) - pieces, pieces)) * capacity
            length = np.minimum(capacity, tokens[row] - start)
            ends = np.concatenate([[0], 4 * np.cumsum(length)]).astype(np.int32)
            packed = pa.BinaryArray.from_buffers(pa.binary(), len(row), [None, pa.py_buffer(ends), pa.py_buffer(ids)])
            columns = [part["doc_id"].take(pa.array(row)), start, length, packed, tokens[row]]
            yield pa.RecordBatch.from_arrays(
                [pa.array(c) if isinstance(c, np.ndarray) else c for c in columns], schema=schema)

    return cut


def _pack(capacity: int, group: int):
    schema = arrow_schema(PACKED)

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        base = TaskContext.get().partitionId() << 40
        held: list[pa.RecordBatch] = []

        def flush() -> Iterator[pa.RecordBatch]:
            nonlocal base, held
            if not held:
                return
            table = pa.Table.from_batches(held)
            held = []
            places = pack_lengths(table["length"].to_pylist(), capacity)
            sequences, offsets = zip(*places)
            table = table.append_column("sequence_id", pa.array([base + s for s in sequences], pa.int64()))
            table = table.append_column("offset", pa.array(offsets, pa.int64()))
            base += max(sequences) + 1
            yield from table.cast(schema).to_batches()

        for batch in batches:
            for at in range(0, batch.num_rows, group):
                part = batch.slice(at, group)
                if sum(b.num_rows for b in held) + part.num_rows > group:
                    yield from flush()
                held.append(part)
        yield from flush()

    return pack


def pack_documents(
    docs: DataFrame, tokenizer_path: str, capacity: int = 4096, end_id: int = 2, group: int = GROUP,
) -> DataFrame:
    """Token pieces of every document with their sequence and place in it.

    ``ids`` holds a piece's token ids as little-endian 32-bit integers.  A
    document over ``capacity`` is cut into full sequences and a rest.  A null
    or empty text is one piece that holds only ``end_id``.  Repeated rows are
    packed as documents of their own.  An empty table gives an empty result.
    """
    definition = tok.read_definition(tokenizer_path)
    pieces = docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(_cut(definition, capacity, end_id), PIECES)
    # Sorted, so that a task that runs again after a lost executor deals the same groups.
    dealt = pieces.repartition(F.xxhash64("doc_id", "start", "ids")).sortWithinPartitions(F.crc32("ids"), "doc_id", "start")
    return dealt.mapInArrow(_pack(capacity, group), PACKED)


def packed_sequences(spark: SparkSession, base: str) -> DataFrame:
    """Every document's pieces in sequences of 4096 tokens, with a checksum of each piece's ids."""
    docs = spark.read.parquet(table_path(base, "documents"))
    packed = pack_documents(docs, tok.default_path("word_bpe_49k.json"))
    return packed.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens",
                         "sequence_id", "offset")
