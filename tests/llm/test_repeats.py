"""Repeated bytes and words against brute force, on small made-up corpora."""

import hashlib
import random
import re
from collections import Counter

import numpy as np
import pytest

from tempora.llm import repeats
from tempora.llm.substring_dedup import remove_repeated_words
from tempora.llm.suffix_dedup import remove_repeated_bytes


def brute_force(units: list, window: int) -> list[list[bool]]:
    """Whether each unit of each text lies in a window that starts anywhere else."""
    counts = Counter(tuple(u[i:i + window]) for u in units for i in range(len(u) - window + 1))
    gone = [[False] * len(u) for u in units]
    for u, g in zip(units, gone):
        for i in range(len(u) - window + 1):
            if counts[tuple(u[i:i + window])] > 1:
                g[i:i + window] = [True] * window
    return gone


def corpus(seed: int) -> list[tuple]:
    """Random texts with shared passages, copies, near copies, runs of one word and odd rows."""
    r = random.Random(seed)
    words = lambda n: [r.choice("river stone é old bridge lamp road quiet über night".split()) + str(r.randrange(9)) for _ in range(n)]
    passage = words(70)
    texts = [" ".join(words(r.randrange(1, 60)) + passage[r.randrange(30):r.randrange(40, 70)] + words(r.randrange(60))) for _ in range(40)]
    near = passage + words(100)
    texts += [" ".join(near[:k] + ["changed"] + near[k + 1:]) for k in (5, 60, 61, 120)]
    texts += [texts[0], " ".join(["same"] * 90), "a" * 450, "\t".join(words(50)) + "\n ", "", " ", None, "one"]
    rows = list(enumerate(texts))
    return rows + [rows[3], (4, "another text for an id that is taken"), (None, texts[5])]


@pytest.mark.parametrize("together", [2000, 2])
def test_words(spark, monkeypatch, together):
    monkeypatch.setattr(repeats, "TOGETHER", together)
    rows = corpus(1)
    docs = spark.createDataFrame([(i, t, "x") for i, t in rows], "doc_id long, text string, spans string").withColumnRenamed("spans", "other")
    units = [re.findall(r"[^\x20\x09-\x0D]+", t or "") for _, t in rows]
    expected = sorted((str(i), len(u), sum(g), " ".join(w for w, x in zip(u, g) if not x)) for (i, _), u, g in zip(rows, units, brute_force(units, 35)))
    got = sorted((str(r.doc_id), r.n_words, r.n_removed, " ".join(re.findall(r"[^\x20\x09-\x0D]+", r.text or ""))) for r in remove_repeated_words(docs).collect())
    assert got == expected
    assert any(r[2] for r in got) and not all(r[2] for r in got)


@pytest.mark.parametrize("together", [2000, 2])
def test_bytes(spark, monkeypatch, together):
    monkeypatch.setattr(repeats, "TOGETHER", together)
    rows = corpus(2)
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    units = [(t or "").encode() for _, t in rows]
    expected = sorted((str(i), len(u), sum(g), hashlib.sha256(bytes(b for b, x in zip(u, g) if not x)).hexdigest())
                      for (i, _), u, g in zip(rows, units, brute_force(units, 200)))
    got = sorted((str(r.doc_id), r.n_bytes, r.n_removed, hashlib.sha256(r.kept).hexdigest()) for r in remove_repeated_bytes(docs).collect())
    assert got == expected


def test_no_rows(spark):
    empty = spark.createDataFrame([], "doc_id long, text string")
    assert remove_repeated_words(empty).count() == 0 and remove_repeated_bytes(empty).count() == 0


def test_minima_of_runs():
    hashes = np.random.default_rng(5).integers(0, 9, 300, np.uint64) << np.uint64(30)
    for width in (1, 2, 7, 64, 169, 300):
        expected = [i + int(np.argmin(hashes[i:i + width])) for i in range(len(hashes) - width + 1)]
        assert repeats.leftmost_minima(hashes, width).tolist() == expected
