"""Hard negatives against a search over all pairs, on made-up vectors with ties and odd rows."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from tempora.llm import hard_negatives as hn


def _all_pairs(rows, k, easiest, hardest):
    good = [(i, label, np.floor(256 * np.float32(v).astype(float)).astype(int)) for i, v, label in rows
            if label is not None and v is not None and all(x is not None and np.isfinite(x) for x in v)]
    width = max(len(v) for _, _, v in good)
    good = [(i, label, np.pad(v, (0, width - len(v)))) for i, label, v in good]
    out = set()
    for a, label, q in good:
        if a % 10:
            continue
        scored = sorted((-int(q @ v), i, other == label) for i, other, v in good if i != a)
        for p, pid, _ in [s for s in scored if s[2]][:k]:
            window = [(i, s) for s, i, same in scored if not same and easiest * -p <= 100 * -s <= hardest * -p]
            out |= {(a, pid, r, i, -p, -s) for r, (i, s) in enumerate(window[:k], 1)}
    return out


@pytest.mark.parametrize("block,pack", [(100, 7), (hn.BLOCK, hn.PACK)])
def test_negatives_equal_a_search_over_all_pairs(spark, monkeypatch, block, pack):
    monkeypatch.setattr(hn, "BLOCK", block)
    monkeypatch.setattr(hn, "PACK", pack)
    monkeypatch.setattr(hn, "TOGETHER", 8)
    r = np.random.default_rng(3)
    centres = r.normal(size=(4, 6))
    rows = [(i, (centres[i % 4] + r.normal(size=6) * 0.7).round(1).tolist(), i % 5 % 3) for i in range(600)]
    rows += [(600 + i, rows[10][1], i % 2) for i in range(40)]  # copies with equal scores
    rows += [(700, None, 1), (710, [1.0, None, 1.0, 0.0, 0.0, 0.0], 1), (720, [float("nan")] * 6, 0),
             (730, [float("inf")] * 6, 0), (740, [1.0] * 6, None), (750, [0.0] * 6, 2), (760, [1.0, 2.0], 1), (770, [], 1)]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<float>, label int").selectExpr("*", "1 AS rank", "2 AS block")
    found = hn.mine_hard_negatives(table, F.col("vec_id") % 10 == 0, 3, 3, 60, 100).collect()
    expected = _all_pairs(rows, 3, 60, 100)
    assert len(expected) > 300
    assert len(found) == len(expected) and {tuple(row) for row in found} == expected


def test_search_stops_early_on_clustered_rows():
    r = np.random.default_rng(5)
    centres = r.normal(size=(16, 8)) * 3000
    vectors = (centres[r.integers(0, 16, 20000)] + r.normal(size=(20000, 8)) * 20).astype(np.int64)
    books = tuple(hn.fit_codebook(half) for half in (vectors[:2000, :4], vectors[:2000, 4:]))
    index = hn.MultiIndex(np.arange(20000), np.zeros(20000, np.int64), vectors, books)
    seen = []
    index.search(vectors[0], lambda rows: seen.append(len(rows)) or np.ones(len(rows), bool), lambda found, bound: (found > bound).sum() >= 5)
    assert sum(seen) < 10000


def test_empty_table(spark):
    table = spark.createDataFrame([], "vec_id long, embedding array<float>, label int")
    assert hn.mine_hard_negatives(table, F.col("vec_id") % 10 == 0).count() == 0
