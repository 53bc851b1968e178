"""Token groups and their corpus-wide counts against a plain search over whole texts."""

import functools
from collections import Counter
from itertools import accumulate

from hypothesis import given, settings, strategies as st

from tempora.llm import tokenizers as tok
from tempora.llm.token_alignment import Aligner, align_documents, leaf_groups, score_links, vocabulary_sizes

A, B = (tok.default_path(name) for name in ("byte_bpe_50k.json", "piece_bpe_32k.model"))
TEXTS = ["The old bridge,  it's\n\n open. ", "", None, "café 東京   x\x1cy\x85z\r\n\r\n}", "a<|endoftext|> <s> b<0x41>", "a ▁ b", " ",
         "word " * 5000, "1234567890" * 300, "The old bridge,  it's\n\n open. "]


@functools.cache
def _aligner():
    with open(B, "rb") as f:
        return Aligner(tok.read_definition(A), f.read())


def _plain(text):
    """(A ids, B ids, groups) of a whole text, cut at every end that both have."""
    aligner = _aligner()
    a = aligner.a.encode(" " + text, add_special_tokens=False).ids if text else []
    b = aligner.b.encode(text) if text else []
    parts = [[aligner.a_bytes[i] for i in a], [aligner.b_bytes[i] for i in b]]
    if not text or any(b"".join(p) != (" " + text).encode() for p in parts):
        return [], [], []
    ends = [dict(zip(accumulate(map(len, p)), range(1, len(p) + 1))) for p in parts]
    groups, i, j = [], 0, 0
    for end in sorted(ends[0].keys() & ends[1].keys()):
        groups.append((a[i:ends[0][end]], b[j:ends[1][end]]))
        i, j = ends[0][end], ends[1][end]
    return a, b, groups


def _as_text(groups):
    return ";".join(f"{','.join(map(str, a))}|{','.join(map(str, b))}" for a, b in groups)


@settings(max_examples=400, deadline=None)
@given(st.text(st.sampled_from("ab Z's}é́1—_ \t\n\r\x0b\x1c\x85\xa0 ▁,.!<|endoftext|>0x"), max_size=40))
def test_groups_of_any_text(text):
    a, b, groups = _plain(text)
    assert _aligner()([text])[0][:4] == (len(a), len(b), len(groups), _as_text(groups))


@settings(max_examples=300, deadline=None)
@given(st.sets(st.integers(1, 60)), st.sets(st.integers(1, 60)))
def test_leaf_groups_cut_at_every_common_end(a, b):
    a, b = sorted(a | {61}), sorted(b | {61})
    cuts = [(a.index(e) + 1, b.index(e) + 1) for e in sorted({*a} & {*b})]
    assert leaf_groups(a, b) == [(i, k, j, m) for (i, j), (k, m) in zip([(0, 0), *cuts], cuts)]


def test_links_are_counted_over_all_documents(spark):
    docs = spark.createDataFrame(list(enumerate(TEXTS)), "doc_id long, text string").selectExpr("*", "1 AS n_a", "2 AS links")
    found = {r.doc_id: r for r in score_links(align_documents(docs, A, B), *vocabulary_sizes(A, B)).collect()}
    plain = [_plain(text) for text in TEXTS]
    counts = Counter((a[-1], b[-1]) for _, _, groups in plain for a, b in groups)
    highest = {b: max(n for (_, other), n in counts.items() if other == b) for _, b in counts}
    for i, (a, b, groups) in enumerate(plain):
        links = [counts[x[-1], y[-1]] for x, y in groups]
        best = sum(n == highest[y[-1]] for n, (_, y) in zip(links, groups))
        row = found[i]
        assert (row.n_a, row.n_b, row.n_groups, row.groups) == (len(a), len(b), len(groups), _as_text(groups))
        assert (row.n_links, row.n_best, row.count_sum) == (len(links), best, sum(links))
    assert len(plain[4][0]) and not plain[5][0]  # only a text that holds B's mark for spaces is left out


def test_empty_table(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert score_links(align_documents(docs, A, B), *vocabulary_sizes(A, B)).count() == 0
