"""Helpers shared by the text operators: word splitting, scratch tables and Arrow output."""

from __future__ import annotations

import re
from collections.abc import Callable, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_schema

from tempora.session import new_run_dir

#: Words are runs of anything but ASCII white space.
WORD = re.compile(r"[^\x20\x09-\x0D]+")
SPACES_SQL = r"[\x20\x09-\x0D]+"


def text_or_empty(column: str = "text") -> Column:
    return F.coalesce(F.col(column), F.lit(""))


def row_key() -> Column:
    """Names a document row by its id and text, so rows that repeat an id with another text stay apart."""
    return F.xxhash64("doc_id", "text")


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to the shared scratch folder and read it back: computed once, and safe from lost executors."""
    path = new_run_dir(df.sparkSession, name)
    df.write.parquet(path, compression="zstd")  # smaller than the default, and read only once or twice
    return df.sparkSession.read.schema(df.schema).parquet(path)


def arrow_schema(schema: str | T.StructType) -> pa.Schema:
    return to_arrow_schema(T.StructType.fromDDL(schema) if isinstance(schema, str) else schema)


def window_hashes(codes: np.ndarray, size: int) -> np.ndarray:
    """Hash of each run of ``size`` unsigned 64-bit codes, built from runs of half the length."""
    if len(codes) < size:
        return np.zeros(0, np.uint64)
    hashes, length = (codes + np.uint64(1)) * np.uint64(0x9E3779B97F4A7C15), 1
    while length < size:
        step = min(length, size - length)
        hashes = hashes[:-step] * np.uint64(0xD6E8FEB86659FD93) + hashes[step:]
        hashes ^= hashes >> np.uint64(32)
        hashes *= np.uint64(0xBF58476D1CE4E5B9)
        length += step
    return hashes


class WordTable(dict):
    """Numbers that describe words, worked out once per distinct word while it is remembered.

    The dictionary maps each word to its row in ``values``.
    """

    def __init__(self, describe: Callable[[str], Sequence], width: int, dtype: type, remembered: int = 400_000):
        super().__init__()
        self.describe, self.remembered = describe, remembered
        self.values = np.zeros((4096, width), dtype)

    def __missing__(self, word: str) -> int:
        row = self[word] = len(self)
        if row == len(self.values):
            self.values = np.concatenate([self.values, np.zeros_like(self.values)])
        self.values[row] = self.describe(word)
        return row

    def numbers(self, words: list[str]) -> np.ndarray:
        """One row of numbers for each word."""
        if len(self) > self.remembered:
            self.clear()
        rows = np.fromiter(map(self.__getitem__, words), np.int64, len(words))
        return self.values[rows]
