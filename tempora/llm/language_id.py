"""Language identification by unigram pieces, summed over all segmentations.

Each language has a probability for every piece of a fixed public vocabulary.
A word's probability is the sum over all ways to cut it into pieces, found by
the forward algorithm.  A text's score is the product over its words.
"""

from __future__ import annotations

import math
import re
import uuid
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tempora.llm.common import WordTable, arrow_schema
from tempora.llm.tokenizers import default_path
from tempora.session import table_path

_WORDS = re.compile(r"[^\W\d_]+")
PREDICTION = "lang_pred string, score double"
#: Probability of a character outside the vocabulary.
UNSEEN = 1e-7


def letter_runs(text: str) -> list[str]:
    """Runs of letters.  Python's word characters also hold numerals such as one half."""
    runs = _WORDS.findall(text)
    if all(map(str.isalpha, runs)):
        return runs
    return [part for run in runs for part in "".join(c if c.isalpha() else " " for c in run).split()]


class LanguageModel:
    """Piece probabilities per language: ``pieces[piece]`` holds one probability for each of ``languages``."""

    def __init__(self, languages: list[str], pieces: dict[str, tuple[float, ...]]):
        self.languages, self.pieces = languages, pieces
        self.longest = max(map(len, pieces), default=1)
        self.unseen = (UNSEEN,) * len(languages)
        #: Every piece with its probabilities, and None for what only begins one.
        self.begun = {piece[:end]: None for piece in pieces for end in range(1, len(piece))} | pieces

    def word_log_probabilities(self, word: str) -> list[float]:
        """For each language, the log of the sum over all segmentations of ``word``."""
        begun, marked = self.begun, f"▁{word}"
        n, total = len(marked), [0.0] * len(self.languages)
        ahead: list[list[float] | None] = [[1.0] * len(self.languages), *[None] * n]  # rows exist only between here and the longest piece
        for i in range(n):
            here = ahead[i]
            if max(here) < 1e-100:  # long words: rescale what is still open, and remember the factor
                ahead[i:i + self.longest] = [row and [x * 1e100 for x in row] for row in ahead[i:i + self.longest]]
                total = [t - math.log(1e100) for t in total]
                here = ahead[i]
            ahead[i] = None
            for j in range(i + 1, n + 1):
                piece = marked[i:j]
                p = begun.get(piece)
                if p is None:
                    if j == i + 1:
                        p = self.unseen
                    elif piece in begun:
                        continue
                    else:
                        break
                there = ahead[j]
                ahead[j] = [h * q for h, q in zip(here, p)] if there is None else [t + h * q for t, h, q in zip(there, here, p)]
        return [t + math.log(max(x, 1e-300)) for t, x in zip(total, ahead[n])]


def read_vocabulary(path: str) -> list[str]:
    """Lower-case letter pieces of a sentencepiece vocabulary; ``▁`` marks a word start."""
    import sentencepiece

    model = sentencepiece.SentencePieceProcessor(model_file=path)
    pieces = {model.id_to_piece(i).lower() for i in range(model.get_piece_size())}
    return sorted(p for p in pieces if p == "▁" or letter_runs(p) == [p.removeprefix("▁")])


def fit(word_counts: dict[str, dict[str, int]], vocabulary: list[str], rounds: int = 2) -> LanguageModel:
    """Piece probabilities from word counts per language, by expectation maximisation.

    It starts from how often each piece occurs anywhere in the words.  Each
    round counts pieces by their posterior share over all segmentations.
    """
    languages, known, longest = sorted(word_counts), set(vocabulary), max(map(len, vocabulary))
    tables = []
    for language in languages:
        words, probability = word_counts[language], dict.fromkeys(known, 1.0)
        for round_ in range(rounds + 1):
            counts = dict.fromkeys(known, 0.5)
            for word, times in words.items():
                marked = f"▁{word}"
                n = len(marked)
                spans = [(i, j, marked[i:j]) for i in range(n) for j in range(i + 1, min(n, i + longest) + 1)
                         if marked[i:j] in known or j == i + 1]
                if round_ == 0:
                    for _, _, piece in spans:
                        if piece in known:
                            counts[piece] += times
                    continue
                forward, backward = [1.0] + [0.0] * n, [0.0] * n + [1.0]
                for i, j, piece in spans:
                    forward[j] += forward[i] * probability.get(piece, UNSEEN)
                for i, j, piece in reversed(spans):
                    backward[i] += backward[j] * probability.get(piece, UNSEEN)
                if forward[n] < 1e-250:
                    continue
                for i, j, piece in spans:
                    if piece in known:
                        counts[piece] += times * forward[i] * probability[piece] * backward[j] / forward[n]
            total = sum(counts.values())
            probability = {piece: c / total for piece, c in counts.items()}
        tables.append(probability)
    return LanguageModel(languages, {p: tuple(t[p] for t in tables) for p in vocabulary})


def train(labelled: DataFrame, vocabulary_path: str, docs_per_language: int = 150) -> LanguageModel:
    """Fit on rows (doc_id, text, lang) with a language.

    The bound keeps the fit small at any corpus size: at most
    ``docs_per_language`` documents of each language, taken by the hash of
    their id.  All of their words count.
    """
    by_hash = Window.partitionBy("lang").orderBy(F.xxhash64("doc_id"), "doc_id")
    chosen = (labelled.filter("lang IS NOT NULL AND doc_id IS NOT NULL").select("doc_id", "lang")
              .withColumn("_n", F.row_number().over(by_hash)).filter(F.col("_n") <= docs_per_language).drop("_n"))
    counts = (labelled.join(F.broadcast(chosen.distinct()), ["doc_id", "lang"])
              .select("lang", F.explode(F.regexp_extract_all(F.lower("text"), F.lit(r"(\p{L}+)"))).alias("word"))
              .groupBy("lang", "word").count())
    by_language: dict[str, dict[str, int]] = {}
    for row in counts.collect():
        by_language.setdefault(row["lang"], {})[row["word"]] = row["count"]
    return fit(by_language, read_vocabulary(vocabulary_path))


class TextScorer:
    """Scores texts with a model, remembering the log-probabilities of the words it has seen."""

    def __init__(self, model: LanguageModel):
        self.languages = model.languages
        self.words = WordTable(model.word_log_probabilities, len(model.languages), float)

    def __call__(self, text: str | None) -> tuple[str, float]:
        words = letter_runs(text.lower()) if text else []
        if not words or not self.languages:
            return "und", 0.0
        total = self.words.numbers(words).sum(axis=0)
        share = np.exp(total - total.max())
        best = int(share.argmax())
        return self.languages[best], float(share[best] / share.sum())


_scorers: dict[str, TextScorer] = {}


def scorer(name: str, model: LanguageModel) -> TextScorer:
    """This worker's scorer of the model with that name; tasks that follow each other share its words."""
    if name not in _scorers:
        _scorers.clear()
        _scorers[name] = TextScorer(model)
    return _scorers[name]


def predict_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Add ``lang_pred`` and ``score`` (the language's share of the probability) to rows with ``doc_id, text``.

    A null text, or one without letters, gets ``und`` and 0.  A tie goes to
    the first language by name.  Other columns are dropped; repeated rows and
    empty tables need no special care.
    """
    languages, pieces, name = model.languages, model.pieces, uuid.uuid4().hex
    schema = arrow_schema("doc_id bigint, " + PREDICTION)

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        score = scorer(name, LanguageModel(languages, pieces))
        for batch in batches:
            found = [score(text.as_py()) for text in batch["text"]]
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"], pa.array([f[0] for f in found], pa.string()),
                 pa.array([f[1] for f in found], pa.float64())], schema=schema)

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(predict, "doc_id bigint, " + PREDICTION)


def document_languages(spark: SparkSession, base: str) -> DataFrame:
    """Predicted language of every document.

    A fifth of the documents, chosen by a checksum of their id, is held out of training.
    """
    docs = spark.read.parquet(table_path(base, "documents")).select("doc_id", "text", "lang")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 5 == 0
    model = train(docs.filter(~held_out), default_path("piece_bpe_32k.model"))
    return predict_languages(docs, model).select(
        "doc_id", F.coalesce(held_out, F.lit(False)).alias("held_out"), "lang_pred", "score")
