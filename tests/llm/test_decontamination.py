"""Benchmark items found in made-up documents, as they are and with other values."""

from tempora.llm.decontamination import find_contaminated

ITEM = ("A farmer named Alice sells 12 boxes of apples for 5 dollars each. How much money does Alice earn "
        "after she gives 3 boxes to the school?")
AROUND = "the road was long and quiet that day. {} and nobody spoke of it until the lamps were lit again."


def found(spark, texts, items=((7, ITEM),)):
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id int, text string")
    return {(r.doc_id, r.item_id): r for r in find_contaminated(
        docs, spark.createDataFrame(list(items), "item_id long, text string")).collect()}


def test_copies_and_new_values(spark):
    changed = ITEM.replace("Alice", "Bob").replace("12", "40").replace("dollars", "euros")
    rows = found(spark, [AROUND.format(ITEM), AROUND.format(changed), AROUND.format("Nothing here"), None, ""])
    assert set(rows) == {(0, 7), (1, 7)}
    assert not rows[0, 7].slots_changed and rows[1, 7].slots_changed
    assert rows[0, 7].share > 0.9 and rows[1, 7].share > 0.9


def test_slots_must_agree(spark):
    mixed = ITEM.replace("named Alice", "named Bob").replace("does Alice", "does Carol")
    assert not found(spark, [AROUND.format(mixed)])


def test_short_overlaps_and_odd_items(spark):
    phrase = " ".join(ITEM.split()[10:20])
    assert not found(spark, [AROUND.format(phrase)], [(7, ITEM), (8, None), (9, "Too short to tell."), (7, ITEM)])
    assert not found(spark, [AROUND.format(ITEM)], [])
    assert not found(spark, [])


def test_short_items_and_lists_are_found_word_for_word(spark):
    items = [(1, "What is the capital of France?"), (2, "Sort 9 4 7 1 8 2 6 3 5 12 11 10 and 40 30 20."), (3, "Who was Marie Curie?"),
             (4, "What is the name of the tallest building?"), (5, "")]
    texts = [f"Question: {text}" for _, text in items[:4]]
    others = ["What is the capital of Spain?", "Sort 1 2 3 4 5 6 7 8 9 10 11 12 and 13 14 15.", "Who was Marie Antoinette?", "What is the"]
    rows = found(spark, [AROUND.format(t) for t in texts + others] + ["What is the capital", "of France"], items)
    assert set(rows) == {(0, 1), (1, 2), (2, 3), (3, 4)}
    assert all(r.share == 1 and not r.slots_changed for r in rows.values())


def test_equal_numbers_and_opening_names_may_change(spark):
    pens = "She puts 2 pens and 2 books into every bag that she packs for the children."
    ages = "Tom has 5 apples. Anna has 3 more than Tom. Ben has 4 fewer than Anna. Who has most apples?"
    renamed = ages.replace("Tom", "Kim").replace("Anna", "Lee").replace("Ben", "Joe").replace("5", "8")
    texts = [pens.replace("2 pens and 2", "3 pens and 4"), renamed]
    rows = found(spark, texts, [(1, pens), (2, ages)])
    assert set(rows) == {(0, 1), (1, 2)}
    assert rows[0, 1].slots_changed and rows[1, 2].slots_changed
    assert rows[0, 1].share == 1 and rows[1, 2].share > 0.8
