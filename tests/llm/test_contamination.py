"""Benchmark items in documents that add or leave out words. All texts are made up for the tests."""

import random

from ratingsforge.llm.contamination import contaminated_documents


def test_an_added_or_missing_word_leaves_the_slots_in_place(spark):
    item = (
        "When Ann met Bob at noon, Ann gave Bob two coins, and later Ann asked Bob to keep them safe until the old bridge "
        "over the river was open again and every one of the travellers had gone back home"
    )
    benchmark = spark.createDataFrame([(1, item)], "item_id long, text string")
    texts = {1: item, 2: item.replace("asked Bob to", "asked Bob kindly to"), 3: item.replace("the old bridge", "the bridge")}
    docs = spark.createDataFrame(list(texts.items()), "doc_id long, text string")
    got = {r.doc_id: r.consistency for r in contaminated_documents(spark, docs, benchmark).collect()}
    assert got == {1: 1.0, 2: 1.0, 3: 1.0}


def test_short_items_and_items_of_numbers(spark):
    items = {1: "12 + 30 = 42 and 7 x 6 = 42 so 9 - 1 = 8 ok", 2: "Who wrote the old song?", 3: "Paris", 4: None}
    benchmark = spark.createDataFrame(list(items.items()), "item_id long, text string")
    texts = {
        1: f"It said: {items[1]}.", 2: "It said: 13 + 31 = 44 and 8 x 5 = 40 so 7 - 1 = 6 ok.",
        3: "They asked who wrote the OLD song, and left.", 4: "Who sang the old song? Paris.", 5: None,
    }
    docs = spark.createDataFrame(list(texts.items()), "doc_id long, text string")
    got = {(r.doc_id, r.item_id): (r.coverage, r.consistency) for r in contaminated_documents(spark, docs, benchmark).collect()}
    assert got == {(1, 1): (1.0, 1.0), (3, 2): (1.0, 1.0)}


def test_a_repeated_phrase_is_not_an_item(spark):
    words = [f"w{chr(97 + i)}" for i in range(24)]
    benchmark = spark.createDataFrame([(1, " ".join(words))], "item_id long, text string")
    docs = spark.createDataFrame([(1, " and ".join([" ".join(words[:8])] * 12)), (2, " ".join(words))], "doc_id long, text string")
    assert [r.doc_id for r in contaminated_documents(spark, docs, benchmark).collect()] == [2]


def test_coverage_equals_brute_force(spark):
    """Documents that mix pieces of items, without names or numbers."""
    rng = random.Random(4)
    items = {i: [rng.choice("abcdefghij") * 2 + rng.choice("klmno") for _ in range(rng.choice([2, 4, 7, 8, 12, 30]))] for i in range(12)}
    texts = {}
    for d in range(60):
        parts = []
        for _ in range(rng.randrange(1, 5)):
            item = rng.choice(list(items.values()))
            start = rng.randrange(len(item))
            parts += item[start if rng.random() < 0.4 else 0 :] + ["zz"] * rng.randrange(2)
        texts[d] = parts
    runs = lambda words, n: {tuple(words[i : i + n]) for i in range(len(words) - n + 1)}
    want = {}
    for d, text in texts.items():
        for i, item in items.items():
            width = min(8, len(item))
            places = [tuple(item[k : k + width]) for k in range(len(item) - width + 1)]
            found = sum(p in runs(text, width) for p in places) / len(places)
            if len(item) >= 3 and found >= 0.5:
                want[d, i] = round(found, 9)
    table = lambda rows, names: spark.createDataFrame([(k, " ".join(v)) for k, v in rows.items()], names)
    got = contaminated_documents(spark, table(texts, "doc_id long, text string"), table(items, "item_id long, text string")).collect()
    assert len(want) > 40 and {(r.doc_id, r.item_id): round(r.coverage, 9) for r in got} == want
