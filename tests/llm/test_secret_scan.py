"""Secret spans against plain patterns and all tag sequences.  Every credential here is made up for the test."""

import hashlib
import itertools
import random
import re

import numpy as np

from tempora.llm import secret_scan as ss
from tempora.llm.secret_examples import example

FILLERS = "the old bridge was open on a quiet morning and many people walked over it before noon".split()


def _plain(text):
    found = []
    for kind, pattern, fits in [
        (0, r"""((?:[pP][aA][sS][sS][wW](?:[oO][rR])?[dD])|[sS][eE][cC][rR][eE][tT]|[tT][oO][kK][eE][nN]|[aA][pP][iI]_?[kK][eE][yY])["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
         lambda m: len(m[2]) >= 6),
        (1, "AKIA[A-Z0-9]+", lambda m: len(m[0]) >= 20), (2, "[0-9a-f]+", lambda m: len(m[0]) >= 24),
    ]:
        found += [(m.start(), kind, m.end()) for m in re.finditer(pattern, text) if fits(m)]
    return sorted(found)


def test_patterns_on_random_texts():
    r = random.Random(1)
    parts = ["password", "PassWD", "ſecret", "secret", "toKen", "api_key", "apikey", "=", ":", " ", '"', "'", "abc", "é", "AKIA", "A1" * 8, "0af" * 8, "ab" * 11, "\n", "-"]
    for _ in range(5000):
        text = "".join(r.choices(parts, k=12))
        assert ss.pattern_spans(text) == _plain(text), text


def _random_model(r):
    moves = r.normal(size=(3, 3)) * 2
    moves[ss.OUTSIDE, ss.INSIDE] = -1e4
    return ss.SecretModel(np.zeros((4, ss.SHAPES, 3)), np.zeros((ss.FILES, 3)), moves)


def test_tags_are_the_best_of_all_sequences():
    r = np.random.default_rng(2)
    for _ in range(200):
        model, scores = _random_model(r), r.normal(size=(6, 3)) * 3 + [3, 0, 0]
        best = max(itertools.product(range(3), repeat=6), key=lambda tags: sum(scores[i, t] for i, t in enumerate(tags)) + sum(
            model.moves[a, b] for a, b in zip((0, *tags), (*tags, 0))))
        found = [0] * 6
        for first, tags in model.tags(scores):
            found[first:first + len(tags)] = tags
        assert tuple(found) == best


def test_expected_tags_sum_all_sequences():
    r = np.random.default_rng(3)
    model, scores = _random_model(r), r.normal(size=(1, 4, 3))
    weights = {tags: np.exp(sum(scores[0, i, t] for i, t in enumerate(tags)) + sum(model.moves[a, b] for a, b in zip((0, *tags), (*tags, 0))))
               for tags in itertools.product(range(3), repeat=4)}
    tags, steps = ss.expected(scores, model.moves)
    total = sum(weights.values())
    for i, t in itertools.product(range(4), range(3)):
        assert np.isclose(tags[0, i, t], sum(w for seq, w in weights.items() if seq[i] == t) / total)
    for a, b in itertools.product(range(3), range(3)):
        n = sum(w * sum(pair == (a, b) for pair in zip((0, *seq), (*seq, 0))) for seq, w in weights.items()) / total
        assert np.isclose(steps[a, b], n, atol=1e-9)


def test_held_out_secrets_are_found(spark):
    texts = [" ".join(FILLERS)] * 3 + ['token = "04dbebab91ab85687d33eeaaf9ac699e1188f962" ' + " ".join(FILLERS), None, ""]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    model = ss.train(docs)
    r, held_out = random.Random(99), []
    for i in range(400):
        words, tags = example(r, FILLERS)
        held_out.append((i, " ".join(words), " ".join(w for w, t in zip(words, tags) if t)))
    held_out += [(900, None, ""), (901, "", ""), (902, "word " * 30000, "")]
    rows = spark.createDataFrame([row[:2] for row in held_out], "doc_id long, text string").selectExpr("*", "'x' AS spans")
    found = {row.doc_id: row.spans for row in ss.find_secrets(rows, model).collect()}
    hits = [bool(found[i]) for i, _, secret in held_out if secret]
    alarms = [bool(found[i]) for i, _, secret in held_out if not secret]
    assert len(found) == len(held_out) and sum(hits) > 0.95 * len(hits) and sum(alarms) < 0.03 * len(alarms)


def test_digest_of_all_documents(spark, tmp_path):
    text = "See apikey: abcdef and AKIA" + "Z9" * 8 + " or " + "0a" * 12
    rows = [(1, text), (2, None), (3, " ".join(FILLERS))]
    spark.createDataFrame(rows, "doc_id long, text string").write.parquet(str(tmp_path / "documents.parquet"))
    found = {row.doc_id: row for row in ss.document_secrets(spark, str(tmp_path)).collect()}
    spans = ",".join(f"{ss.KINDS[k]}:{s}:{e}" for s, k, e in _plain(text))
    assert (found[1].n_assign, found[1].n_access, found[1].n_hex, found[1].base_sha256) == (1, 1, 1, hashlib.sha256(spans.encode()).hexdigest())
    assert set(spans.split(",")) <= set(found[1].spans.split(","))
    assert (found[2].spans, found[2].base_sha256) == ("", hashlib.sha256(b"").hexdigest())
