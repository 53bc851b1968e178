"""Find passwords, keys and tokens in texts with fixed patterns and a linear-chain conditional random field.

The patterns find well-known forms.  The random field tags each word as the
begin of a secret, its inside, or outside, from the word's shape, its
neighbours and features of the whole text.  Viterbi's algorithm finds the best
tags.  It only has to run around suspicious words: elsewhere the margin of
"outside" is larger than anything that the neighbours' tags could change.
"""

from __future__ import annotations

import itertools
import random
import re
import string
import uuid
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tempora.llm.common import WORD, WordTable, arrow_schema
from tempora.llm.secret_examples import HARMLESS, example
from tempora.session import table_path

#: Kinds of spans in the order in which they are listed; the random field finds those of the last kind.
KINDS = ["assign", "access", "hex", "other"]
ASSIGN = re.compile(
    r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?((?-i:[A-Za-z0-9+/_.=-]+))""", re.ASCII | re.IGNORECASE)
ASSIGN_NAMES = ("passw", "secret", "token", "api")
ACCESS = re.compile(r"AKIA[A-Z0-9]{16,}")
HEX = re.compile(r"[0-9a-f]{24,}")
FOUND = "doc_id bigint, spans array<struct<kind: string, start: int, end: int>>"

OUTSIDE, BEGIN, INSIDE = range(3)
#: A word is described by itself, the two words before it and the one after it.
OFFSETS = (0, -1, -2, 1)
_NAMES = re.compile(r"passw|passphrase|pwd|secret|token|key|credential|auth|bearer", re.I)
_CHANGES = re.compile(r"(?<=[a-z])(?=[A-Z0-9])|(?<=[A-Z])(?=[0-9])|(?<=[0-9])(?=[A-Za-z])")
_ADDRESS = re.compile(r"@|://|^\+?[\d.,:/-]+$|\.\w{2,4}$")
_OUTER = string.punctuation.replace("=", "").replace("+", "").replace("/", "")
SHAPES, FILES = 16, 3


def pattern_spans(text: str) -> list[tuple[int, int, int]]:
    """(start, kind number, end) of what the fixed patterns find."""
    lowered, spans = text.lower(), []
    if any(name in lowered for name in ASSIGN_NAMES):
        spans = [(m.start(), 0, m.end()) for m in ASSIGN.finditer(text) if len(m[2]) >= 6]
    spans += [(m.start(), 1, m.end()) for m in ACCESS.finditer(text)]
    spans += [(m.start(), 2, m.end()) for m in HEX.finditer(text)]
    return sorted(spans)


def word_shape(word: str) -> list[int]:
    """What a word looks like, as ones and zeros."""
    n = len(word)
    common = [1, n >= 8, n >= 12, n >= 20, n >= 36]
    if word.isalpha() and word[1:].islower():
        named = bool(_NAMES.search(word))
        return [*common, 0, 0, 0, 0, 0, 0, 0, named, 0, word in ("is", "as"), 1]
    core = word.strip(_OUTER)
    digits, changes = sum(c.isdigit() for c in core), len(_CHANGES.findall(core))
    return [*common, digits > 0, 2 * digits > len(core), 0 < digits < len(core), changes >= 3, changes >= 5,
            any(c in "+/_$%!" for c in core), bool(_ADDRESS.search(core)), bool(_NAMES.search(word)), word[-1] in ":=>",
            core.isupper(), core.isalpha()]


def file_features(text: str) -> list[int]:
    """Whether a text looks like settings, like code, or is short."""
    n = len(text) + 1
    return [100 * text.count("=") > n, 200 * text.count("{") + 200 * text.count(";") > n, n < 400]


class SecretModel:
    """Weights of word shapes per neighbour and tag, of text features per tag, and of tags that follow each other."""

    def __init__(self, shapes: np.ndarray, files: np.ndarray, moves: np.ndarray):
        self.shapes, self.files, self.moves = shapes, files, moves
        t, tags = moves.tolist(), range(3)
        gains = [0.0]
        for a, tag, b, c in itertools.product(tags, (BEGIN, INSIDE), tags, tags):  # turn one tag into "outside"
            after = BEGIN if b == INSIDE else b
            if t[a][tag] + t[tag][b] + t[b][c] > -1e3:
                gains.append(t[a][tag] + t[tag][b] + t[b][c] - t[a][OUTSIDE] - t[OUTSIDE][after] - t[after][c])
        self.most_gain = max(gains)

    def scores(self, described: np.ndarray, files: list[int]) -> np.ndarray:
        """Score of each tag for each word, from one row of weights per word."""
        n = len(described)
        total = np.tile(np.asarray(files, float) @ self.files, (n, 1))
        for i, offset in enumerate(OFFSETS):
            part = described[:, 3 * i:3 * i + 3]
            if offset <= 0:
                total[-offset:] += part[:n + offset]
            else:
                total[:-offset] += part[offset:]
        return total

    def tags(self, scores: np.ndarray) -> Iterator[tuple[int, list[int]]]:
        """(first word, tags) of the parts of a text that may hold a secret, with their best tags."""
        needed = np.full(len(scores), self.most_gain)
        needed[:-1] += np.maximum(scores[1:, INSIDE] - scores[1:, BEGIN], 0)
        open_ = scores[:, OUTSIDE] - scores[:, 1:].max(axis=1) <= needed
        edges = np.flatnonzero(np.diff(np.concatenate([[False], open_, [False]])))
        for start, stop in edges.reshape(-1, 2).tolist():
            yield start, self.viterbi(scores[start:stop].tolist())

    def viterbi(self, scores: list[list[float]]) -> list[int]:
        """Best tags of some words between two that are outside."""
        moves, best, back = self.moves.tolist(), [0.0, -1e9, -1e9], []
        for row in scores:
            came = [max(range(3), key=lambda a: best[a] + moves[a][tag]) for tag in range(3)]
            best = [best[a] + moves[a][tag] + row[tag] for tag, a in enumerate(came)]
            back.append(came)
        tag, tags = max(range(3), key=lambda a: best[a] + moves[a][OUTSIDE]), []
        for came in reversed(back):
            tags.append(tag)
            tag = came[tag]
        return tags[::-1]


def expected(scores: np.ndarray, moves: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Probability of each tag, and summed probability of each move, in sequences (sequence, word, tag) of equal length."""
    length, step = scores.shape[1], np.exp(moves)
    own = np.exp(scores - scores.max(axis=2, keepdims=True))
    ahead, behind = np.empty_like(own), np.empty_like(own)
    ahead[:, 0] = step[OUTSIDE] * own[:, 0]
    behind[:, -1] = step[:, OUTSIDE]
    for i in range(1, length):  # only ratios matter, so both are rescaled on the way
        ahead[:, i] = (ahead[:, i - 1] @ step) * own[:, i]
        ahead[:, i] /= ahead[:, i].max(axis=1, keepdims=True)
        j = length - 1 - i
        behind[:, j] = (own[:, j + 1] * behind[:, j + 1]) @ step.T
        behind[:, j] /= behind[:, j].max(axis=1, keepdims=True)
    tags = ahead * behind
    tags /= tags.sum(axis=2, keepdims=True)
    before, after = ahead[:, :-1].reshape(-1, 3), (own * behind)[:, 1:].reshape(-1, 3)
    steps = step * ((before / ((before @ step) * after).sum(axis=1, keepdims=True)).T @ after)
    steps[OUTSIDE] += tags[:, 0].sum(axis=0)
    steps[:, OUTSIDE] += tags[:, -1].sum(axis=0)
    return tags, steps


def fit(texts: list[tuple[list[str], list[int], list[int]]], length: int = 24, rounds: int = 100, decay: float = 1e-3) -> SecretModel:
    """Train on (words, tags, text features) by gradient ascent on the tags' likelihood."""
    known: dict[str, list[int]] = {}
    words = [w for ws, _, _ in texts for w in ws]
    shapes = np.array([known.get(w) or known.setdefault(w, word_shape(w)) for w in words], np.float32)
    tags = np.array([t for _, ts, _ in texts for t in ts])
    files = np.repeat(np.array([f for _, _, f in texts], np.float32), [len(ws) for ws, _, _ in texts], axis=0)
    seen = np.concatenate([np.roll(shapes, -offset, axis=0) for offset in OFFSETS] + [files], axis=1)
    seen[:, SHAPES:SHAPES * len(OFFSETS):SHAPES] = 0  # a neighbour's mere presence tells nothing
    count = len(words) // length
    seen, tags = seen[:count * length], tags[:count * length].reshape(count, length)
    tags[:, 0] = np.minimum(tags[:, 0], BEGIN)
    truth = np.eye(3)[tags]
    closed = np.pad(tags, ((0, 0), (1, 1)))
    moved = np.zeros((3, 3))
    np.add.at(moved, (closed[:, :-1].ravel(), closed[:, 1:].ravel()), 1)
    weights, moves = np.zeros((seen.shape[1], 3)), np.zeros((3, 3))
    moves[OUTSIDE, INSIDE] = -1e4  # nothing is inside without a begin
    first, second = np.zeros(weights.size + 9), np.zeros(weights.size + 9)
    for i in range(1, rounds + 1):
        likely, steps = expected((seen @ weights.astype(np.float32)).astype(float).reshape(count, length, 3), moves)
        slope = np.concatenate([(seen.T @ (truth - likely).reshape(-1, 3).astype(np.float32)).ravel(), (moved - steps).ravel()]) / count
        slope -= decay * np.concatenate([weights.ravel(), np.where(moves < -1e3, 0, moves).ravel()])
        first, second = 0.9 * first + 0.1 * slope, 0.99 * second + 0.01 * slope**2
        step = 0.2 * (first / (1 - 0.9**i)) / (np.sqrt(second / (1 - 0.99**i)) + 1e-8)
        weights += step[:-9].reshape(weights.shape)
        moves += np.where(moves < -1e3, 0, step[-9:].reshape(3, 3))
    return SecretModel(weights[:-FILES].reshape(len(OFFSETS), SHAPES, 3), weights[-FILES:], moves)


def labelled_by_patterns(text: str) -> tuple[list[str], list[int], list[int]]:
    """Words of a text with tags from the fixed patterns."""
    spans, words, tags, last = pattern_spans(text), [], [], None
    for m in WORD.finditer(text):
        hit = next((s for s in spans if s[0] < m.end() and m.start() < s[2] and not _NAMES.match(m[0].strip(_OUTER)) and m[0] not in "=:"), None)
        words.append(m[0])
        tags.append(OUTSIDE if hit is None else INSIDE if hit == last else BEGIN)
        last = hit
    return words, tags, file_features(text)


def train(docs: DataFrame, docs_used: int = 200, words_used: int = 20_000, examples: int = 2000) -> SecretModel:
    """Fit on made-up examples among the corpus's words, and on documents that the fixed patterns label.

    The bounds keep the fit small at any corpus size: ``docs_used`` documents,
    taken by hash, up to ``words_used`` words, and ``examples`` made-up texts.
    """
    place, whole = F.pmod(F.xxhash64("doc_id"), F.lit(1 << 30)), 1 << 30
    some = docs.filter(place <= int(whole * min(1.0, 2 * docs_used / max(docs.count(), 1))))  # few texts reach the driver
    rows = some.filter("text IS NOT NULL").select("text").orderBy(place, "text").limit(docs_used).collect()
    r, texts, held = random.Random(7), [], 0
    for row in rows:
        words, tags, files = labelled_by_patterns(row["text"])
        if words and held < words_used:
            at = r.randrange(len(words))  # a long text gives one part of it
            texts.append((words[at:at + 500], tags[at:at + 500], files))
            held += len(texts[-1][0])
    fillers = sorted({w for words, tags, _ in texts for w, t in zip(words, tags) if t == OUTSIDE})[::7] or HARMLESS
    for _ in range(examples):
        words, tags = example(r, fillers)
        texts.append((words, tags, [r.random() < 0.3, r.random() < 0.3, r.random() < 0.5]))
    r.shuffle(texts)
    return fit(texts)


class Scanner:
    """Finds secrets in texts, remembering the weights of the words it has seen."""

    def __init__(self, model: SecretModel):
        self.model = model
        by_shape = model.shapes.transpose(1, 0, 2).reshape(SHAPES, -1)
        self.words = WordTable(lambda word: np.asarray(word_shape(word), float) @ by_shape, by_shape.shape[1], float)

    def __call__(self, text: str | None) -> list[tuple[int, int, int]]:
        """(start, kind number, end) of every secret."""
        if not text:
            return []
        spans, words = pattern_spans(text), WORD.findall(text)
        if not words:
            return spans
        scores = self.model.scores(self.words.numbers(words), file_features(text))
        found = []
        for first, tags in self.model.tags(scores):
            for i, tag in enumerate(tags, first):
                if tag == BEGIN:
                    found.append([i, i])
                elif tag == INSIDE:
                    found[-1][1] = i
        if found:
            places = [m.span() for m in WORD.finditer(text)]
            for first, last in found:
                start, end = places[first][0], places[last][1]
                core = text[start:end]
                start += len(core) - len(core.lstrip(_OUTER))
                end -= len(core) - len(core.rstrip(_OUTER))
                if start < end and not any(s < end and start < e for s, _, e in spans):
                    spans.append((start, len(KINDS) - 1, end))
        return sorted(spans)


_scanners: dict[str, Scanner] = {}


def find_secrets(docs: DataFrame, model: SecretModel) -> DataFrame:
    """(doc_id, spans) of every document: kind, start and end in characters, by start.

    Spans that only the random field finds have the kind ``other``; they never
    overlap those of the patterns.  A null or empty text has none.  Repeated
    rows come back once each; other columns are dropped.
    """
    parts, name, schema = (model.shapes, model.files, model.moves), uuid.uuid4().hex, arrow_schema(FOUND)

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if name not in _scanners:  # tasks that follow each other share what they know about words
            _scanners.clear()
            _scanners[name] = Scanner(SecretModel(*parts))
        for batch in batches:
            spans = [[{"kind": KINDS[k], "start": s, "end": e} for s, k, e in _scanners[name](text.as_py())] for text in batch["text"]]
            yield pa.RecordBatch.from_arrays([batch["doc_id"], pa.array(spans, schema[1].type)], schema=schema)

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(scan, FOUND)


def document_secrets(spark: SparkSession, base: str) -> DataFrame:
    """Secrets of every document: counts per kind, a checksum of what the patterns found, and all spans as text."""
    docs = spark.read.parquet(table_path(base, "documents")).select("doc_id", "text")
    found = find_secrets(docs, train(docs))

    def listed(spans):
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    def of(*kinds):
        return F.filter("spans", lambda s: s["kind"].isin(*kinds))

    counts = [F.size(of(kind)).cast("long").alias(f"n_{kind}") for kind in KINDS[:3]]
    return found.select("doc_id", *counts, F.sha2(listed(of(*KINDS[:3])), 256).alias("base_sha256"), listed(F.col("spans")).alias("spans"))
