"""Read CSV feeds that carry any number of banner lines above their header.

Files are read in byte ranges, so a large feed is spread over many tasks.  A
quoted text may hold line breaks; whether a range starts inside such a text
follows from the number of quotes in the ranges before it.  A first pass counts
quotes and finds each file's header, a second one parses.  Records that reach
over the edge of a range are put together afterwards.
"""

from __future__ import annotations

import csv
import io
from collections.abc import Iterator
from typing import Any

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.csv as pacsv
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_schema

from tempora.kernels.runner import ship_package
from tempora.session import stored

SUMMARY = "file bigint, block bigint, odd boolean, header string, header_line bigint, odd_below boolean"
#: Where a record lies that crosses the edge of a range: it ends at the range's start (0) or begins at its end (1).
EDGE = "file bigint, block bigint, part int, fragment string"
Block = tuple[int, int]


def _runs(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[Block, pa.Array]]:
    """Lines of one file and range at a time, in order."""
    for batch in batches:
        files, blocks = (batch[c].to_numpy() for c in ("file", "block"))
        cuts = np.flatnonzero((np.diff(files) != 0) | (np.diff(blocks) != 0)) + 1
        edges = [0, *cuts.tolist(), batch.num_rows]
        for start, stop in zip(edges, edges[1:]):
            if start < stop:
                yield (int(files[start]), int(blocks[start])), batch["value"].slice(start, stop - start)


def _cells(line: str) -> list[str]:
    """Column names of a header line, without a byte-order mark or line end."""
    return [cell.strip("\ufeff ") for cell in next(csv.reader([line.replace("\r", " ")]), [])]


def _summarise(names: list[str]):
    schema = to_arrow_schema(T.StructType.fromDDL(SUMMARY))

    def summarise(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found: dict[Block, list[Any]] = {}
        for block, lines in _runs(batches):
            state = found.setdefault(block, [0, None, None, 0, 0])  # quotes, header, its line, quotes below it, lines
            quotes = pc.count_substring(lines, '"').to_numpy()
            state[0] += int(quotes.sum())
            if state[1] is None:
                likely = np.ones(len(lines), bool)
                for name in names:
                    likely &= pc.match_substring(lines, name).to_numpy(zero_copy_only=False)
                for i in np.flatnonzero(likely).tolist():
                    if set(names) <= set(_cells(lines[i].as_py())):
                        state[1:3] = lines[i].as_py(), state[4] + i
                        quotes = quotes[i + 1:]  # quotes in banners don't matter
                        break
            state[3] += int(quotes.sum())
            state[4] += len(lines)
        rows = [(*block, quotes % 2 == 1, header, line, below % 2 == 1) for block, (quotes, header, line, below, _) in found.items()]
        columns = zip(*rows) if rows else [[] for _ in schema]
        yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(columns, schema)], schema=schema)

    return summarise


def _starts(summaries: list[Any]) -> dict[Block, tuple[bool, int, list[str]]]:
    """For each range from the header on: whether it starts inside a quoted text, lines to skip, and the file's columns."""
    starts, inside, columns, file = {}, False, None, None
    for s in sorted(summaries, key=lambda s: (s["file"], s["block"])):
        if s["file"] != file:
            file, inside, columns = s["file"], False, None
        if columns is not None:
            starts[s["file"], s["block"]] = (inside, 0, columns)
            inside ^= s["odd"]
        elif s["header"] is not None:
            columns = _cells(s["header"])
            starts[s["file"], s["block"]] = (False, s["header_line"] + 1, columns)
            inside = s["odd_below"]
    if len({f for f, _ in starts}) < len({s["file"] for s in summaries}):
        raise ValueError("some files have no header with the expected columns")
    return starts


def _table(text: str, columns: list[str], schema: pa.Schema) -> pa.Table:
    """Parse whole records; an empty field is null unless it is quoted."""
    data = f"{text}\n".encode()
    return pacsv.read_csv(
        io.BytesIO(data), pacsv.ReadOptions(use_threads=False, block_size=len(data) + 1, column_names=columns),
        pacsv.ParseOptions(newlines_in_values=True),
        pacsv.ConvertOptions(column_types=schema, include_columns=schema.names, null_values=[""], strings_can_be_null=True, quoted_strings_can_be_null=False),
    ).cast(schema)


def read_feeds(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """Rows of all CSV files under ``path`` with the columns of ``schema``.

    A file's header is its first line that names all these columns, in any
    order and among others; everything above it is left out.  Texts come back
    as they are, also with line breaks and quotes (written twice).  An empty
    quoted text stays empty, an empty unquoted field is null.  Empty lines are
    left out.  A file without a header, or a field that can't be read as its
    column's type, raises an error.  One short row per byte range reaches the
    driver.
    """
    ship_package()
    fields = T.StructType.fromDDL(schema)
    arrow, edge = to_arrow_schema(fields), to_arrow_schema(T.StructType.fromDDL(EDGE))
    both = T.StructType(fields.fields + T.StructType.fromDDL(EDGE).fields)
    lines = spark.read.text(path, lineSep="\n", recursiveFileLookup=True).select(
        F.xxhash64("_metadata.file_path").alias("file"), F.col("_metadata.file_block_start").alias("block"), "value")
    starts = spark.sparkContext.broadcast(_starts(lines.mapInArrow(_summarise(fields.names), SUMMARY).collect()))

    def whole(text: list[str], columns: list[str]) -> Iterator[pa.RecordBatch]:
        table = _table("\n".join(text), columns, arrow) if any(text) else arrow.empty_table()
        for field in edge:
            table = table.append_column(field, pa.nulls(table.num_rows, field.type))
        yield from table.to_batches()

    def cut(block: Block, part: int, text: list[str]) -> pa.RecordBatch:
        row = [pa.nulls(1, f.type) for f in arrow] + [pa.array([x], f.type) for x, f in zip((*block, part, "\n".join(text)), edge)]
        return pa.RecordBatch.from_arrays(row, schema=pa.schema([*arrow, *edge]))

    def parse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        block, held, inside, leading, skip, columns = None, [], False, False, 0, []
        for now, lines in _runs(batches):
            if now != block:
                if held:
                    yield cut(block, 0 if leading else 1, held)
                if now not in starts.value:
                    block, held = now, []
                    continue
                inside, skip, columns = starts.value[now]
                block, held, leading = now, [], inside
            if now not in starts.value:
                continue
            lines, skip = lines.slice(skip), max(skip - len(lines), 0)
            open_after = (np.cumsum(pc.count_substring(lines, '"').to_numpy()) + inside) % 2 == 1
            ends, text, done = np.flatnonzero(~open_after), lines.to_pylist(), 0
            if leading and len(ends):
                done = int(ends[0]) + 1
                yield cut(block, 0, held + text[:done])
                held, leading = [], False
            last = int(ends[-1]) + 1 if len(ends) else 0
            if last > done:
                yield from whole(held + text[done:last], columns)
                held, done = [], last
            held += text[done:]
            inside = bool(open_after[-1]) if len(open_after) else inside
        if held:
            yield cut(block, 0 if leading else 1, held)

    def parse_joined(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for file, block, text in zip(*(batch[c].to_pylist() for c in ("file", "block", "text"))):
                yield from _table(text, starts.value[file, block][2], arrow).to_batches()

    parsed = stored(lines.mapInArrow(parse, both), "feeds")
    in_file = Window.partitionBy("file").orderBy("block", "part")
    pieces = parsed.filter("fragment IS NOT NULL").select("file", "block", "part", "fragment", F.sum("part").over(in_file).alias("record"))
    joined = pieces.groupBy("file", "record").agg(F.max("block").alias("block"), F.array_join(
        F.transform(F.array_sort(F.collect_list(F.struct("block", "part", "fragment"))), lambda p: p["fragment"]), "\n").alias("text"))
    return parsed.filter("fragment IS NULL").select(fields.names).unionAll(joined.mapInArrow(parse_joined, fields))
