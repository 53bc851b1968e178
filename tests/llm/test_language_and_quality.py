"""Language scores against all segmentations, and quality rules against plain counts, on made-up texts."""

import math
import random
from collections import Counter

import pytest

from tempora.llm.language_id import LanguageModel, fit, predict_languages
from tempora.llm.quality_rules import _tail, judge, measure


def test_word_probability_sums_all_segmentations():
    pieces = {"▁": (0.1, 0.2), "▁a": (0.3, 0.1), "a": (0.2, 0.1), "ab": (0.1, 0.3), "b": (0.2, 0.2), "▁aab": (0.05, 0.01)}

    def total(rest, k):
        return 1.0 if not rest else sum(pieces[p][k] * total(rest[len(p):], k) for p in pieces if rest.startswith(p))

    got = LanguageModel(["x", "y"], pieces).word_log_probabilities("aab")
    assert got == pytest.approx([math.log(total("▁aab", k)) for k in (0, 1)])


def test_languages_of_texts(spark):
    model = fit({"en": {"the": 9, "river": 3, "night": 2}, "fr": {"les": 9, "rivière": 3, "nuit": 2}},
                ["▁", *"abcdefghijklmnopqrstuvwxyzè", "the", "▁the", "▁les", "ri", "ght", "ui"])
    rows = [(1, "The night."), (2, "LES nuits"), (3, None), (4, "12 !?"), (5, "the " * 30000), (6, "½ ² Ⅷ"), (7, "night" * 20000)]
    found = {r.doc_id: (r.lang_pred, r.score) for r in predict_languages(spark.createDataFrame(rows, "doc_id long, text string"), model).collect()}
    assert [found[i][0] for i in range(1, 8)] == ["en", "fr", "und", "und", "en", "und", "en"]
    assert all(0 <= score <= 1 for _, score in found.values())


def test_measures(spark):
    r = random.Random(4)
    texts = [" ".join(r.choice("abc") for _ in range(n)) for n in (0, 5, 8, 9, 40, 200)]
    texts += ["x " * 30, "a#b *\n\na#b *\nc\n \n \na#b *", None, "É é\x0b|"]
    for row in measure(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect():
        words = (texts[row.doc_id] or "").split()
        windows = [tuple(words[i:i + 8]) for i in range(len(words) - 7)]
        counts = Counter(windows)
        repeated = {i + k for i, w in enumerate(windows) if counts[w] > 1 for k in range(8)}
        lines = [line for line in (texts[row.doc_id] or "").split("\n") if line.strip()]
        assert (row.n_words, row.n_repeat_words, row.word_chars) == (len(words), len(repeated), sum(map(len, words)))
        assert row.n_dup_lines == len(lines) - len(set(lines))
        assert row.n_symbols == sum(c in "#*$%&|<>" for w in words for c in w)


def test_binomial_tail(spark):
    rows = [(n, k) for n in (1, 30, 900) for k in (0, 1, 5) if k <= n]
    for row in spark.createDataFrame(rows, "n long, k long").withColumn("p", _tail("n", "k", 0.01)).collect():
        assert row.p == pytest.approx(sum(math.comb(row.n, i) * 0.01**i * 0.99**(row.n - i) for i in range(row.k + 1)))


def test_rules_reject_junk_only_where_labels_allow_it(spark):
    r = random.Random(6)
    text = lambda end: " ".join("".join(r.choices("abcdefgh", k=5)) + end for _ in range(25))
    rows = [(i, text(""), "en") for i in range(2500)] + [(9000, text("##"), "en"), (9001, text("##"), "xx"), (9002, "short", "en"), (9003, None, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    labels = spark.createDataFrame([(i, 1) for i in range(2500)], "doc_id long, quality int")
    kept = {row.doc_id: row.kept for row in judge(docs, labels).collect()}
    assert [kept[i] for i in (9000, 9001, 9002, 9003)] == [False, True, False, False]
    assert all(kept[i] for i in range(2500))
