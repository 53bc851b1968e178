"""Fast, exact use of a ``tokenizers`` file inside Spark tasks.

Byte-level and word-end BPE never merge across the start of a run of white
space.  So a text can be cut there, and each distinct chunk is encoded only
once per Python worker.
"""

from __future__ import annotations

import hashlib
import json
import os
import re
import string
from collections import ChainMap
from collections.abc import Callable
from functools import reduce
from operator import add
from typing import Any

#: White space as the tokenizers' own split patterns see it.
_SPACE = "\t-\r \x85\xa0  -     　"
_CHUNK = re.compile(f"[{_SPACE}]*[^{_SPACE}]+|[{_SPACE}]+")
_MARKS = re.escape(string.punctuation)
#: A chunk falls in two before the first mark that follows a letter or digit: no token crosses that place.
_PIECE = re.compile(
    f"[{_SPACE}]*+(?:[^{_SPACE}{_MARKS}]++(?<=[A-Za-z0-9À-ÖØ-öø-ÿ])(?=[{_MARKS}])|[^{_SPACE}]++)|[{_SPACE}]++")
#: Distinct chunks, and distinct pieces, that a worker remembers; later ones are encoded whenever they come.
REMEMBERED = 400_000

_encoders: dict[tuple[str, str], "ChunkEncoder"] = {}


def read_definition(path: str) -> str:
    with open(path, encoding="utf-8") as f:
        return f.read()


def default_path(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def version_of(definition: str) -> str:
    """Digest that names a tokenizer version."""
    return hashlib.sha256(definition.encode()).hexdigest()


def splits_at_spaces(definition: str) -> bool:
    """Whether the tokenizer's split pattern starts a new piece at every run of white space."""
    config = json.loads(definition)
    pre = config.get("pre_tokenizer") or {}
    steps = pre.get("pretokenizers", [pre])
    if any(t["lstrip"] or t["rstrip"] or t["single_word"] for t in config.get("added_tokens", [])):
        return False
    first = steps[0]
    if first.get("type") == "ByteLevel":
        return config.get("normalizer") is None and first["use_regex"] and not first["add_prefix_space"]
    return first.get("type") == "Split" and first["behavior"] == "Removed" and first["invert"]


class ChunkEncoder:
    """Maps a text to one value per chunk, such as its token count or its ids.

    ``value`` turns a list of token ids into the value; values of neighbours are joined by ``+``.
    """

    def __init__(self, definition: str, value: Callable[[list[int]], Any]):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_str(definition)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        self.value = value
        self.chunks, self.pieces = (lambda text: [text]), (lambda text: [text])
        if splits_at_spaces(definition):
            self.chunks, self.pieces = _CHUNK.findall, _PIECE.findall
        self.known: dict[str, Any] = {}
        self.known_pieces: dict[str, Any] = {}

    def _learn(self, chunks: list[str]) -> dict[str, Any]:
        cut = [self.pieces(chunk) for chunk in chunks]
        new = list({piece for pieces in cut for piece in pieces if piece not in self.known_pieces})
        encoded = self.tokenizer.encode_batch_fast(new, add_special_tokens=False)
        found = {piece: self.value(e.ids) for piece, e in zip(new, encoded)}
        if len(self.known_pieces) + len(found) <= REMEMBERED:
            self.known_pieces.update(found)
        values = ChainMap(found, self.known_pieces)
        return {chunk: reduce(add, [values[piece] for piece in pieces]) for chunk, pieces in zip(chunks, cut)}

    def __call__(self, text: str) -> list[Any]:
        chunks = self.chunks(text)
        new = [chunk for chunk in set(chunks) if chunk not in self.known]
        if not new:
            return list(map(self.known.__getitem__, chunks))
        found = self._learn(new)
        if len(self.known) + len(found) <= REMEMBERED:
            self.known.update(found)
            return list(map(self.known.__getitem__, chunks))
        return [found[c] if c in found else self.known[c] for c in chunks]


def encoder(definition: str, kind: str, value: Callable[[list[int]], Any]) -> ChunkEncoder:
    """This worker's encoder of one tokenizer and kind of value; tasks that follow each other share it."""
    key = (version_of(definition), kind)
    if key not in _encoders:
        _encoders[key] = ChunkEncoder(definition, value)
    return _encoders[key]
