"""Align the tokens of two tokenizers that cut the same texts differently.

Both tokenizers' tokens cover a text's bytes.  Where a token of each ends at
the same byte, the text can be cut.  ``leaf_groups`` finds all these places by
divide and conquer: it looks for a common end near the middle by bisection and
goes on with both halves; a part without a common end is one group.

Tokens that end together are linked.  How often each pair of token ids is
linked in the whole corpus tells which token of one vocabulary stands for
which of the other.
"""

from __future__ import annotations

import json
import os
import re
from bisect import bisect_left
from collections.abc import Iterator
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tempora.llm import tokenizers as tok
from tempora.llm.common import arrow_schema, stored
from tempora.session import table_path

ALIGNED = "doc_id bigint, n_a bigint, n_b bigint, n_groups bigint, groups string, links binary"
#: Neither tokenizer has tokens that reach from a word into a space or line break after it.
_CHUNK = re.compile(r"[ \n]\s*\S*(?:[^\S \n]\s*\S*)*")
#: Bytes of text that are encoded together, and distinct chunks that a worker remembers.
TOGETHER, REMEMBERED = 1_000_000, 200_000
_aligners: dict[tuple[str, str], "Aligner"] = {}


def leaf_groups(a: list[int], b: list[int]) -> list[tuple[int, int, int, int]]:
    """Cut two rising lists of token ends, with the same last end, into groups (a from, a to, b from, b to)."""
    groups, open_parts = [], [(0, len(a), 0, len(b))]
    while open_parts:
        a0, a1, b0, b1 = open_parts.pop()
        middle = (a0 + a1 - 1) // 2
        for step in range((a1 - a0 + 1) // 2 + 1 if b1 - b0 > 1 else 0):
            for i in (middle - step, middle + step):
                if a0 <= i < a1 - 1:
                    j = bisect_left(b, a[i], b0, b1 - 1)
                    if j < b1 - 1 and b[j] == a[i]:
                        break
            else:
                continue
            open_parts += [(i + 1, a1, j + 1, b1), (a0, i + 1, b0, j + 1)]
            break
        else:
            groups.append((a0, a1, b0, b1))
    return groups


def byte_level_bytes() -> dict[str, int]:
    """The byte that each character of a byte-level vocabulary stands for."""
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]  # printable bytes stand for themselves
    others = [b for b in range(256) if b not in set(plain)]
    return {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(others)}


class Aligner:
    """Aligns texts by a byte-level tokenizer (A) and a sentencepiece model (B), one distinct chunk at a time."""

    def __init__(self, definition: str, model: bytes):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        import sentencepiece
        from tokenizers import Tokenizer

        self.a = Tokenizer.from_str(definition)
        self.a.no_truncation()
        self.a.no_padding()
        self.a.encode_special_tokens = True
        self.b = sentencepiece.SentencePieceProcessor(model_proto=model)
        of = byte_level_bytes()
        added = {t["id"]: t["content"] for t in json.loads(definition).get("added_tokens", [])}
        self.a_bytes = [added[i].encode() if i in added else bytes(of[c] for c in self.a.id_to_token(i))
                        for i in range(self.a.get_vocab_size())]
        pieces = [self.b.id_to_piece(i) for i in range(self.b.get_piece_size())]
        self.b_bytes = [bytes([int(p[3:5], 16)]) if self.b.is_byte(i) else p.replace("▁", " ").encode()
                        for i, p in enumerate(pieces)]
        self.separable = tok.splits_at_spaces(definition) and not any("\n" in p or "▁" in p.lstrip("▁") for p in pieces)
        self.names = [list(map(str, range(len(known)))) for known in (self.a_bytes, self.b_bytes)]
        self.pair = pair_type(len(self.a_bytes), len(self.b_bytes))
        self.known: dict[str, tuple[int, int, str, bytes] | None] = {}

    def chunks(self, text: str | None) -> list[str]:
        return [] if not text else _CHUNK.findall(" " + text) if self.separable else [" " + text]

    def learn(self, chunks: list[str]) -> None:
        """Encode and align chunks; one whose bytes a tokenizer changes is remembered as None."""
        if self.separable:  # a line break in front keeps B from adding its own space; it makes two tokens
            b_ids = [ids[2:] for ids in self.b.encode(["\n" + chunk for chunk in chunks], num_threads=1)]
        else:
            b_ids = self.b.encode([chunk[1:] for chunk in chunks], num_threads=1)
        size_b, width, (a_names, b_names) = len(self.b_bytes), self.pair.itemsize, self.names
        for chunk, a, b in zip(chunks, self.a.encode_batch_fast(chunks, add_special_tokens=False), b_ids):
            a, raw = a.ids, chunk.encode()
            a_parts, b_parts = [self.a_bytes[i] for i in a], [self.b_bytes[i] for i in b]
            if b"".join(a_parts) != raw or b"".join(b_parts) != raw:
                self.known[chunk] = None
                continue
            if len(a) == 1 or len(b) == 1:
                groups = [(0, len(a), 0, len(b))]
            else:
                groups = leaf_groups(list(accumulate(map(len, a_parts))), list(accumulate(map(len, b_parts))))
            a_text, b_text = [a_names[i] for i in a], [b_names[i] for i in b]
            text = ";".join([f"{','.join(a_text[i:j])}|{','.join(b_text[k:m])}" for i, j, k, m in groups])
            links = [(a[j - 1] * size_b + b[m - 1]).to_bytes(width, "little") for _, j, _, m in groups]
            self.known[chunk] = (len(a), len(b), text, b"".join(links))

    def __call__(self, texts: list[str | None]) -> list[tuple[int, int, int, str, bytes]]:
        """(tokens of A, of B, groups, groups as text, linked pairs) of each text."""
        cut = [self.chunks(text) for text in texts]
        new = [chunk for chunk in set().union(*cut) if chunk not in self.known]
        self.learn(new)
        rows = []
        for chunks in cut:
            found = list(map(self.known.__getitem__, chunks))
            if not found or None in found:
                rows.append((0, 0, 0, "", b""))
                continue
            n_a, n_b, groups, links = zip(*found)
            packed = b"".join(links)
            rows.append((sum(n_a), sum(n_b), len(packed) // self.pair.itemsize, ";".join(groups), packed))
        if len(self.known) > REMEMBERED:  # the first chunks to come are the frequent ones
            for chunk in new:
                del self.known[chunk]
        return rows


def vocabulary_sizes(byte_level_path: str, piece_path: str) -> tuple[int, int]:
    import sentencepiece
    from tokenizers import Tokenizer

    return (Tokenizer.from_file(byte_level_path).get_vocab_size(),
            sentencepiece.SentencePieceProcessor(model_file=piece_path).get_piece_size())


def pair_type(size_a: int, size_b: int) -> np.dtype:
    """Unsigned integer that holds a pair of token ids."""
    return np.dtype("<u4" if size_a * size_b < 1 << 32 else "<u8")


def align_documents(docs: DataFrame, byte_level_path: str, piece_path: str) -> DataFrame:
    """Token groups of every text by two tokenizers: doc_id, n_a, n_b, n_groups, groups and links.

    A encodes a space and the text, B the text, to which it adds that space.
    ``groups`` lists A's and B's ids, as in ``5,7|9;12|3,4``.  ``links`` packs
    the pairs of ids that end a group.  Null and empty texts, and those that a
    tokenizer can't give back byte for byte, have no tokens.  Repeated rows
    come back once each; other columns of ``docs`` are dropped.
    """
    spark = docs.sparkSession
    definition = tok.read_definition(byte_level_path)
    with open(piece_path, "rb") as f:
        model = spark.sparkContext.broadcast(f.read())
    schema, key = arrow_schema(ALIGNED), (tok.version_of(definition), piece_path)

    def align(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if key not in _aligners:
            _aligners[key] = Aligner(definition, model.value)
        for ids, texts in small_groups(batches):
            columns = [ids, *zip(*_aligners[key](texts))]
            yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(columns, schema)], schema=schema)

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(align, ALIGNED)


def small_groups(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[list[int], list[str | None]]]:
    """Ids and texts of rows, in groups of about ``TOGETHER`` characters."""
    ids, texts, held = [], [], 0
    for batch in batches:
        for doc_id, text in zip(batch["doc_id"], batch["text"]):
            ids.append(doc_id.as_py())
            texts.append(text.as_py())
            held += len(texts[-1] or "")
            if held > TOGETHER:
                yield ids, texts
                ids, texts, held = [], [], 0
    if ids:
        yield ids, texts


def count_pairs(aligned: DataFrame, size_a: int, size_b: int) -> DataFrame:
    """(a, b, n, best) for each pair of linked ids: its links, and whether its b has no pair with more."""
    kind, counts = pair_type(size_a, size_b), "a bigint, b bigint, n bigint"
    schema = arrow_schema(counts)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pairs, times = np.zeros(0, kind), np.zeros(0, np.int64)
        for batch in batches:
            new, n = np.unique(np.frombuffer(b"".join(batch["links"].to_pylist()), kind), return_counts=True)
            pairs, at = np.unique(np.concatenate([pairs, new]), return_inverse=True)
            times = np.bincount(at, np.concatenate([times, n]), len(pairs)).astype(np.int64)
        a, b = np.divmod(pairs.astype(np.int64), size_b)
        yield pa.RecordBatch.from_arrays([pa.array(a), pa.array(b), pa.array(times)], schema=schema)

    totals = aligned.select("links").mapInArrow(count, counts).groupBy("a", "b").agg(F.sum("n").alias("n"))
    return totals.withColumn("best", F.col("n") == F.max("n").over(Window.partitionBy("b")))


def score_links(aligned: DataFrame, size_a: int, size_b: int) -> DataFrame:
    """Replace ``links`` by their number, how many are their b id's most frequent ones, and the sum of their counts.

    The table of counted pairs goes to every worker.  It stays small at any
    corpus size: of two tokens that end together one is the end of the other,
    so the vocabularies' total length bounds the number of pairs.
    """
    found = count_pairs(aligned, size_a, size_b).orderBy("a", "b").toPandas()
    kind = pair_type(size_a, size_b)
    table = aligned.sparkSession.sparkContext.broadcast(
        ((found["a"] * size_b + found["b"]).to_numpy().astype(kind), found["n"].to_numpy(), found["best"].to_numpy()))
    others = [f for f in aligned.schema if f.name != "links"]
    out = T.StructType(others[:]).add("n_links", "long").add("n_best", "long").add("count_sum", "long")
    schema = arrow_schema(out)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pairs, times, best = table.value
        for batch in batches:
            packed = batch["links"].to_pylist()
            sizes = np.array([len(p) // kind.itemsize for p in packed], np.int64)
            at = np.searchsorted(pairs, np.frombuffer(b"".join(packed), kind))
            ends = np.cumsum(sizes)
            sums = [np.concatenate([[0], np.cumsum(v[at], dtype=np.int64)]) for v in (best, times)]
            new = [sizes, *(s[ends] - s[ends - sizes] for s in sums)]
            yield pa.RecordBatch.from_arrays([batch[f.name] for f in others] + [pa.array(c) for c in new], schema=schema)

    return aligned.mapInArrow(score, out)


def document_token_links(spark: SparkSession, base: str) -> DataFrame:
    """How the tokens of a byte-level and a sentencepiece vocabulary meet in every document.

    ``n_best`` counts links with the A id that most often ends together with
    their B id in the corpus; ``count_sum`` adds up how often each link's pair
    occurs.
    """
    docs = spark.read.parquet(table_path(base, "documents"))
    a, b = tok.default_path("byte_bpe_50k.json"), tok.default_path("piece_bpe_32k.model")
    digest = F.when(F.col("groups") != "", F.sha2("groups", 256)).otherwise("").alias("groups_sha256")
    aligned = stored(align_documents(docs, a, b).select("doc_id", "n_a", "n_b", "n_groups", digest, "links"), "aligned")
    return score_links(aligned, *vocabulary_sizes(a, b)).select(
        "doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256")
