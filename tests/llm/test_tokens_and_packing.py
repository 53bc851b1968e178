"""Token counts and packed ids against the tokenizers library, on odd and made-up texts."""

import functools

import numpy as np
import pyarrow as pa
from hypothesis import given, settings, strategies as st
from tokenizers import Tokenizer

from tempora.llm import tokenizers as tok
from tempora.llm.packing import pack_documents, pack_lengths
from tempora.llm.token_counts import count_tokens
from tempora.llm.word_ids import batch_encoder

TEXTS = ["The old bridge,  it's\n\n open. ", "", None, "café 東京   x\x1cy\x85z", "a<|endoftext|> b  <|endoftext|>c", "word " * 5000, "  ", "The old bridge,  it's\n\n open. "]


@functools.cache
def _both(name):
    definition = tok.read_definition(tok.default_path(name))
    return tok.encoder(definition, "list", lambda ids: ids), Tokenizer.from_str(definition)


@settings(max_examples=400, deadline=None)
@given(st.text(st.sampled_from("ab Z'sé́İΣ1—_ \t\n\r\x0b\x1c\x85\xa0 ​,.!<|endoftext|>"), max_size=40))
def test_chunks_give_the_library_tokens(text):
    for name in ("byte_bpe_50k.json", "word_bpe_49k.json"):
        encode, library = _both(name)
        assert [i for part in encode(text) for i in part] == library.encode(text, add_special_tokens=False).ids


@functools.cache
def _batches(name):
    return batch_encoder(tok.read_definition(tok.default_path(name)))


@settings(max_examples=400, deadline=None)
@given(st.lists(st.text(st.sampled_from("ab Z'sé́İΣ1—µª_ \t\n\r\x0b\x1c\x85\xa0 \u200b,.!<|endoftext|>"), max_size=40), max_size=4))
def test_batches_give_the_library_ids(texts):
    for name in ("byte_bpe_50k.json", "word_bpe_49k.json"):
        ids, counts = _batches(name)(pa.array(texts, pa.string()))
        expected = [_both(name)[1].encode(text, add_special_tokens=False).ids for text in texts]
        assert counts.tolist() == list(map(len, expected)) and ids.tolist() == [i for part in expected for i in part]


def test_counts_and_their_cache(spark, tmp_path):
    path, cache = tok.default_path("byte_bpe_50k.json"), str(tmp_path / "cache")
    library = Tokenizer.from_file(path)
    docs = spark.createDataFrame(list(enumerate(TEXTS)), "doc_id long, text string")
    expected = {i: len(library.encode(t or "", add_special_tokens=False).ids) for i, t in enumerate(TEXTS)}
    for _ in range(2):
        assert {r.doc_id: r.n_tokens for r in count_tokens(docs, path, cache).collect()} == expected
        assert spark.read.parquet(cache).count() == len({t or "" for t in TEXTS})  # nothing is encoded twice


def test_packing_is_a_round_trip(spark):
    path = tok.default_path("word_bpe_49k.json")
    library = Tokenizer.from_file(path)
    docs = spark.createDataFrame(list(enumerate(TEXTS)), "doc_id long, text string")
    rows = pack_documents(docs, path, capacity=512, group=5).collect()
    for i, text in enumerate(TEXTS):
        pieces = sorted((r.start, r.ids) for r in rows if r.doc_id == i)
        assert np.frombuffer(b"".join(p for _, p in pieces), "<u4").tolist() == library.encode(text or "", add_special_tokens=False).ids + [2]
    for sequence in {r.sequence_id for r in rows}:
        end = 0
        for r in sorted((r for r in rows if r.sequence_id == sequence), key=lambda r: r.offset):
            assert r.offset == end
            end += r.length
        assert end <= 512


def test_first_fit_decreasing_against_a_plain_search():
    lengths = np.random.default_rng(2).integers(1, 100, 200).tolist()
    used, expected = [], [None] * 200
    for i in sorted(range(200), key=lambda i: -lengths[i]):
        at = next((k for k, u in enumerate(used) if u + lengths[i] <= 100), len(used))
        used += [0] * (at == len(used))
        expected[i] = (at, used[at])
        used[at] += lengths[i]
    assert pack_lengths(lengths, 100) == expected
