"""Stages of the corpus pipeline on made-up documents."""

from conftest import data_dir
from corpus_pipeline import COLUMNS, STAGES, drop_benchmark_leaks, keep_one_of_similar, run


def test_one_of_two_documents_that_share_four_fifths_stays(spark):
    words = [f"word{i}" for i in range(194)]
    close, apart = words[:], words[:]
    for at in (20, 60, 100, 140):  # each new word changes five of the 190 runs: 170 / 210 are shared
        close[at] = "new"
    for at in (20, 50, 80, 110, 140):  # 165 / 215
        apart[at] = "other"
    rows = [(i, " ".join(text), "en", "made up", 0) for i, text in enumerate([words, close, apart])]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long")
    assert sorted(r.doc_id for r in keep_one_of_similar(spark, docs, "").collect()) == [0, 2]


def test_leaks_go_whatever_their_ids(spark, tmp_path):
    item = "A farmer walks along the quiet river and counts how many boats pass the old stone bridge before noon"
    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(str(tmp_path / "benchmark.parquet"))
    clean = "Nothing in this short note about the weather of last week was ever asked in any exam at all"
    rows = [(1, f"Before. {item}. After."), (1, clean), (None, item), (None, clean), (2, None), (3, clean)]
    docs = spark.createDataFrame([(i, t, "en", "made up", 0) for i, t in rows], "doc_id long, text string, lang string, source string, n_chars long")
    kept = drop_benchmark_leaks(spark, docs, str(tmp_path)).collect()
    assert sorted(((r.doc_id, r.text) for r in kept), key=str) == sorted([r for r in rows if item not in (r[1] or "")], key=str)


def test_stages_hand_on_what_they_keep(spark):
    base = data_dir("sf0.001")
    docs = spark.read.parquet(f"{base}/documents.parquet")
    before = {r.doc_id for r in docs.collect()}
    for _, stage in STAGES[:-1]:
        docs = stage(spark, docs, base)
        assert docs.columns == COLUMNS
        kept = {r.doc_id for r in docs.collect()}
        assert kept and kept <= before
        before = kept
    packed = run(spark, base).collect()
    assert {r.doc_id for r in packed} == before and max(r.offset + r.length for r in packed) <= 4096
