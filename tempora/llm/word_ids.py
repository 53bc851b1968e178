"""Token ids of whole batches of texts, each distinct word of a batch being encoded once.

This holds for tokenizers that drop white space: no token crosses it, so a
text's ids are those of its words in a row.
"""

from __future__ import annotations

import json
import os
import re
import string
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tempora.llm.tokenizers import encoder, version_of

#: Words of these letters alone are one piece to the tokenizer, in lower case; marks behind them are another one.
_LETTERS = re.compile("[A-Za-zÀ-ÖØ-öø-ÿ]+")
#: Distinct words that a worker remembers before it starts afresh.
REMEMBERED = 800_000
#: Bytes of text that are cut into words at once.
TOGETHER = 16_000_000

_known: dict[str, "WordIds"] = {}


def drops_spaces(definition: str) -> bool:
    """Whether white space yields no tokens and a word of letters is read as one piece in lower case."""
    config = json.loads(definition)
    steps = (config.get("normalizer") or {}).get("normalizers", [])
    split = (config.get("pre_tokenizer") or {}).get("pretokenizers", [{}])[0]
    return ([s["type"] for s in steps] == ["NFC", "Replace", "Lowercase"] and steps[1]["pattern"] == {"Regex": r"\s+"}
            and split.get("behavior") == "Removed" and split.get("invert", False)
            and r"|[\p{L}]+|" in split["pattern"].get("Regex", "")
            and not any(t["lstrip"] or t["rstrip"] or t["single_word"] for t in config.get("added_tokens", [])))


def packed(ids: list[int]) -> bytes:
    """Ids as little-endian 32-bit integers."""
    return np.array(ids, "<u4").tobytes()


class WordIds:
    """Maps texts to their ids and remembers the ids of words."""

    def __init__(self, definition: str):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        from tokenizers import Tokenizer

        self.whole = Tokenizer.from_str(definition)
        self.whole.no_truncation()
        self.whole.no_padding()
        letters = {"type": "ByteLevel", "add_prefix_space": False, "trim_offsets": True, "use_regex": False}
        self.letters = Tokenizer.from_str(json.dumps(
            json.loads(definition) | {"normalizer": None, "pre_tokenizer": letters, "added_tokens": []}))
        self.words: dict[str, bytes] = {"": b""}
        self.pieces: dict[str, bytes] = {"": b""}

    def _learn(self, words: list[str]) -> None:
        stems = [word.rstrip(string.punctuation) for word in words]
        plain = list(map(_LETTERS.fullmatch, stems))
        lowered = [stem.lower() if ok else "" for stem, ok in zip(stems, plain)]
        others = [word[len(stem):] if ok else word for word, stem, ok in zip(words, stems, plain)]
        for tokenizer, parts in ((self.letters, lowered), (self.whole, others)):
            new = list(set(parts).difference(self.pieces))
            encoded = tokenizer.encode_batch_fast(new, add_special_tokens=False)
            self.pieces.update((piece, packed(e.ids)) for piece, e in zip(new, encoded))
        pieces = self.pieces
        self.words.update((word, pieces[a] + pieces[b]) for word, a, b in zip(words, lowered, others))

    def __call__(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts in a row, and how many each text has."""
        if len(self.words) > REMEMBERED:
            self.words, self.pieces = {"": b""}, {"": b""}
        split = pc.ascii_split_whitespace(texts)
        coded = split.flatten().dictionary_encode()
        distinct = coded.dictionary.to_pylist()
        self._learn([word for word in distinct if word not in self.words])
        values = list(map(self.words.__getitem__, distinct))
        pool = np.frombuffer(b"".join(values), "<u4")
        sizes = np.fromiter(map(len, values), np.int64, len(values)) // 4
        starts = np.cumsum(sizes) - sizes
        word = coded.indices.to_numpy()
        lengths = sizes[word]
        ends = np.concatenate([[0], np.cumsum(lengths)])
        ids = pool[np.arange(ends[-1]) + np.repeat(starts[word] - ends[:-1], lengths)]
        offsets = split.offsets.to_numpy()
        return ids, np.diff(ends[offsets - offsets[0]])


def _one_by_one(definition: str) -> Callable[[pa.Array], tuple[np.ndarray, np.ndarray]]:
    encode = encoder(definition, "ids", packed)

    def ids_of(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        each = [b"".join(encode(text)) for text in texts.to_pylist()]
        return np.frombuffer(b"".join(each), "<u4"), np.array([len(ids) // 4 for ids in each], np.int64)

    return ids_of


def batch_encoder(definition: str) -> Callable[[pa.Array], tuple[np.ndarray, np.ndarray]]:
    """This worker's function from texts to (ids in a row, ids per text); tasks that follow each other share it."""
    if not drops_spaces(definition):
        return _one_by_one(definition)
    version = version_of(definition)
    if version not in _known:
        _known[version] = WordIds(definition)
    return _known[version]


def in_parts(batch: pa.RecordBatch, column: str) -> Iterator[pa.RecordBatch]:
    """``batch`` in runs of rows with about ``TOGETHER`` bytes of text each."""
    sizes = pc.fill_null(pc.binary_length(batch[column]), 0).to_numpy()
    part = np.cumsum(sizes, dtype=np.int64) // TOGETHER
    cuts = [0, *(np.flatnonzero(np.diff(part)) + 1).tolist(), batch.num_rows]
    return (batch.slice(a, b - a) for a, b in zip(cuts, cuts[1:]) if b > a)
