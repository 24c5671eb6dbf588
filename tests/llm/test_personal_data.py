"""Context words of personal data. All numbers here are made up for the tests."""

from ratingsforge.llm.personal_data import personal_data, without_personal_data


def test_a_word_holds_for_the_whole_list_after_it(spark):
    numbers = [f"212-555-{n:04}" for n in range(100, 130)]
    texts = {
        1: "Phone: 212-555-0147 or 212-555-0199", 2: "Phone: " + ", ".join(numbers), 3: "Part 212-555-0147 or 212-555-0199",
        4: "Phone: 212-555-0147. " + "Other words follow here. " * 3 + "Part 212-555-0199",
    }
    docs = spark.createDataFrame(list(texts.items()), "doc_id long, text string")
    counts = {r.doc_id: r.spans.count("local_phone") for r in personal_data(docs).collect()}
    assert counts == {1: 2, 2: 30, 3: 0, 4: 1}
    clean = {r.doc_id: r.text for r in without_personal_data(docs).collect()}
    assert clean[1] == "Phone: [LOCAL_PHONE] or [LOCAL_PHONE]"
    assert clean[2] == "Phone: " + ", ".join(["[LOCAL_PHONE]"] * 30)
    assert clean[3] == texts[3] and clean[4].endswith("Part 212-555-0199")
