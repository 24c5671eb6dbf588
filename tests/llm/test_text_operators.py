"""Operators on single texts against plain restatements of what they compute.

All texts, addresses, card numbers and pages here are made up for the tests.
"""

import os
import re
import zlib
from collections import Counter
from itertools import combinations

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from ratingsforge.llm import queries
from ratingsforge.llm.contamination import contaminated_documents
from ratingsforge.llm.licenses import license_labels
from ratingsforge.llm.main_text import main_text, page_texts
from ratingsforge.llm.packing import completion, pack, packed_sequences
from ratingsforge.llm.personal_data import personal_data, without_personal_data
from ratingsforge.llm.quality import (
    BYTE_SIZE,
    CHUNK,
    FILTERS,
    WIDTH,
    Network,
    fit_quality,
    in_fold,
    scored_documents,
    train,
    training_chunks,
)
from ratingsforge.llm.token_counts import count_tokens, with_token_counts

ODD_TEXTS = [
    None, "", " \n ", "a", "It's 'SErve; we'll", "x\x1cy \x85 z\xa0w", "<|endoftext|>hi<|startoftext|> x", "ΑΣ ς İstanbul ½ 漢字 🙂",
    "tie", "tie", "no" + "space" * 3000, "word " * 5000,
]


@pytest.fixture(scope="module")
def odd(spark):
    """Odd texts, one row twice, and columns named like an operator's own."""
    rows = [(i, t, i, "x") for i, t in enumerate(ODD_TEXTS)] + [(8, "tie", 8, "x")]
    return spark.createDataFrame(rows, "doc_id long, text string, id long, words string")


@pytest.fixture(scope="module")
def none(spark):
    return spark.createDataFrame([], "doc_id long, text string")


def vocabulary():
    return queries.word_vocabulary()


def test_token_counts_equal_the_tokenizer(spark, odd, none):
    tokenizer = Tokenizer.from_file(vocabulary())
    got = with_token_counts(spark, odd, vocabulary(), 2048).collect()
    assert len(got) == len(ODD_TEXTS) + 1
    for r in got:
        text = ODD_TEXTS[r.doc_id] or ""
        n = len(tokenizer.encode(text, add_special_tokens=False).ids)
        assert (r.n_tokens, r.n_bytes, r.over_limit) == (n, len(text.encode()), n > 2048), text[:40]
    assert with_token_counts(spark, none, vocabulary(), 2048).collect() == []


def test_packing_rebuilds_every_document(spark, odd, none):
    tokenizer, size = Tokenizer.from_file(vocabulary()), 100
    got = packed_sequences(spark, odd.dropDuplicates(["doc_id"]), vocabulary(), size).collect()
    pieces, filled = {}, {}
    for r in got:
        pieces.setdefault(r.doc_id, []).append(r)
        filled.setdefault(r.sequence_id, []).append((r.offset, r.length))
    assert set(pieces) == set(range(len(ODD_TEXTS)))
    for doc, parts in pieces.items():
        ids = np.array(tokenizer.encode(ODD_TEXTS[doc] or "", add_special_tokens=False).ids + [0], dtype="<u4")
        parts.sort(key=lambda r: r.piece)
        assert [r.piece for r in parts] == list(range(-(-len(ids) // size)))
        for r in parts:
            assert r.start == r.piece * size and r.length == min(size, len(ids) - r.start)
            assert r.ids_crc32 == zlib.crc32(ids[r.start : r.start + r.length].tobytes())
    for places in filled.values():
        at = 0
        for offset, length in sorted(places):
            assert offset == at
            at += length
        assert at <= size
    assert packed_sequences(spark, none, vocabulary(), size).collect() == []


def test_packing_is_close_to_the_least_number_of_sequences():
    lengths = np.random.default_rng(1).integers(1, 1400, 4000)
    sequence, _ = pack(lengths, 2048)
    assert np.bincount(sequence, lengths).max() <= 2048
    assert sequence.max() + 1 <= 1.002 * -(-lengths.sum() // 2048) + 1


def test_completion_equals_trying_all_fillings():
    rng = np.random.default_rng(7)
    for _ in range(400):
        counts = Counter(rng.integers(1, 30, rng.integers(1, 9)).tolist())
        room = int(rng.integers(min(counts), 70))
        pieces = list(counts.elements())
        sums = {sum(c) for k in range(len(pieces) + 1) for c in combinations(pieces, k)}
        found = completion(sorted(counts), counts, room, nodes=10_000)
        assert sum(found) == max(s for s in sums if s <= room) and not Counter(found) - counts
        assert found == sorted(found, reverse=True)
        unused, waste = counts - Counter(found), room - sum(found)
        assert not any(x + y <= z <= x + y + waste for x, y in combinations(found, 2) for z in unused)


def test_packing_of_very_many_short_texts(spark):
    rows = spark.range(100_000).select(F.col("id").alias("doc_id"), F.lit(None).cast("string").alias("text"))
    got = packed_sequences(spark, rows.coalesce(1), vocabulary(), 2048)
    sizes = [r["n"] for r in got.groupBy("sequence_id").agg(F.sum("length").alias("n")).collect()]
    tasks = got.select(F.shiftright("sequence_id", 40)).distinct().count()
    assert sum(sizes) == 100_000 and max(sizes) == 2048 and len(sizes) < 100_000 / 2048 + 1 + tasks


def test_personal_data_spans_and_checks(spark, odd, none):
    text = "mail a@b.co, c@d.ef_g@h.ij 4111 1111 1111 1111 or 4111 1111 1111 1112; 10.2.3.4, 300.1.1.1 +1 (017) 555-7713 IBAN GB82 WEST 1234 5698 7654 32."
    docs = spark.createDataFrame([(1, text)], "doc_id long, text string")
    got = personal_data(docs).first()
    found = [s.split(":") for s in got.spans.split(",")]
    assert [(k, text[int(a) : int(b)]) for k, a, b in found] == [
        ("email", "a@b.co"), ("email", "c@d.ef"), ("email", "_g@h.ij"), ("ip", "10.2.3.4"), ("card", "4111 1111 1111 1111"),
        ("phone", "+1 (017) 555-7713"), ("iban", "GB82 WEST 1234 5698 7654 32"),
    ]
    assert (got.n_email, got.n_ip, got.n_card, got.n_phone) == (3, 1, 1, 1)
    clean = without_personal_data(docs.withColumn("n_chars", F.lit(0))).first()
    assert clean.text == "mail [EMAIL], [EMAIL][EMAIL] [CARD] or 4111 1111 1111 1112; [IP], 300.1.1.1 [PHONE] IBAN [IBAN]."
    assert clean.n_chars == len(clean.text)
    assert personal_data(odd).where("spans != ''").count() == 0
    assert {r.doc_id: r.text for r in without_personal_data(odd).collect()} == dict(enumerate(ODD_TEXTS))
    assert personal_data(none).collect() == []


def test_long_runs_of_digits_and_letters_do_not_exhaust_the_stack(spark):
    docs = spark.createDataFrame([(1, "1" * 200_000), (2, "a." * 100_000), (3, "#" * 200_000)], "doc_id long, text string")
    assert personal_data(docs).where("spans != ''").count() == 0
    benchmark = spark.createDataFrame([(1, "one two three four five six seven eight nine")], "item_id long, text string")
    assert contaminated_documents(spark, docs, benchmark).count() == 0


def test_license_phrases_and_notices(spark, odd, none):
    texts = {
        1: "Under the MIT License, not MIT-license... and CC BY; GNU General Public License",
        2: "Permission is hereby granted free of any charge to any person obtaining a copy",
        3: "gnu general license public mit mit license",
    }
    docs = spark.createDataFrame(list(texts.items()), "doc_id long, text string")
    got = {r.doc_id: r for r in license_labels(spark, docs).collect()}
    assert (got[1].n_base, got[1].first_word, got[1].last_word, got[1].base_labels) == (4, 2, 10, "cc-by,gpl,mit")
    assert (got[2].n_base, got[2].first_word, got[2].labels) == (0, None, "mit") and 0.6 <= got[2].score < 1
    assert (got[3].n_base, got[3].first_word, got[3].base_labels) == (1, 5, "mit")
    counts = {r.doc_id: r.n_words for r in license_labels(spark, odd).collect()}
    word = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
    assert counts == {i: len(word.findall((t or "").lower())) for i, t in enumerate(ODD_TEXTS)}
    assert license_labels(spark, odd).count() == len(ODD_TEXTS) + 1
    assert license_labels(spark, none).collect() == []


def test_contamination_finds_changed_numbers_and_names(spark, odd, none):
    item = "If Tom buys 12 apples and then Tom gives 5 kg of them to the school, how many apples are left over for him"
    benchmark = spark.createDataFrame([(7, item), (8, None), (9, "too short")], "item_id long, text string")
    lead = "some words that stand before it and mean nothing at all. "
    texts = {
        1: lead + item, 2: lead + item.upper() + " AND MORE",
        3: lead + item.replace("Tom", "Ann").replace("12", "30").replace("5 kg", "9 pounds"),
        4: lead * 3, 5: "If Tom buys 12 apples he is happy.",
    }
    docs = spark.createDataFrame(list(texts.items()), "doc_id long, text string")
    got = {r.doc_id: r for r in contaminated_documents(spark, docs, benchmark).collect()}
    assert set(got) == {1, 2, 3} and {r.item_id for r in got.values()} == {7}
    assert contaminated_documents(spark, odd, benchmark).count() == 0
    assert contaminated_documents(spark, none, benchmark).count() == 0
    assert contaminated_documents(spark, docs, benchmark.limit(0)).count() == 0


def test_slots_must_agree(spark):
    item = "first Tom and then Bob and after them Tom with Bob and again Tom or Bob and last of all Tom"
    mixed = "first Ann and then Eve and after them Joe with Kim and again Pam or Sue and last of all Zoe"
    benchmark = spark.createDataFrame([(1, item)], "item_id long, text string")
    docs = spark.createDataFrame([(1, item.replace("Tom", "Ann")), (2, mixed)], "doc_id long, text string")
    assert [r.doc_id for r in contaminated_documents(spark, docs, benchmark).collect()] == [1]


def test_main_text(spark):
    page = """<!DOCTYPE html><html><head><title>T</title><script>var a="</p>";</script></head><body>
    <div class="top-menu"><a href="/">Home</a> <a href="/b">More</a></div><form><p>Search, please.</p></form>
    <div id="page"><div class="story"><h1>A  heading</h1><p>First &amp; long paragraph, with <b>bo</b>ld words, and more.<p>Short.
    <ul><li>One item, of two.<li>Another.</ul></div><div class="sidebar"><p>Not this, nor that, ever.</p></div></div>
    <section id="comments"><p>I disagree, strongly, with all of it.</p></section><footer>(c) us</footer></body></html>"""
    assert main_text(page) == "A heading First & long paragraph, with bold words, and more. Short. One item, of two. Another."
    assert main_text(None) == main_text("") == main_text("<p></p>") == ""
    pages = spark.createDataFrame([(1, "u", page), (2, None, None)], "page_id long, url string, html string")
    assert [(r.page_id, r.n_chars) for r in page_texts(pages).orderBy("page_id").collect()] == [(1, len(main_text(page))), (2, 0)]


def test_quality_on_held_out_documents(spark, data_root, odd, none):
    folder = f"{data_root}/sf0.1"
    documents, labels = (spark.read.parquet(f"{folder}/{t}.parquet") for t in ("documents", "labels"))
    net = fit_quality(documents, labels)
    held = scored_documents(documents, net).join(labels, "doc_id").where("held_out").collect()
    assert sum(r.predicted == r.quality for r in held) / len(held) > 0.95
    assert scored_documents(odd, net).where("score BETWEEN 0 AND 1").count() == len(ODD_TEXTS) + 1
    assert scored_documents(none, net).collect() == []
    fold = {r.id: r.f for r in spark.range(50).select("id", in_fold(F.col("id")).alias("f")).collect()}
    assert fold == {i: zlib.crc32(str(i).encode()) % 5 == 0 for i in range(50)}


def test_token_counts_of_rare_letters():
    """Letters whose case or kind depends on the version of Unicode."""
    tokenizer = Tokenizer.from_file(vocabulary())
    for c in [*range(0x1C80, 0x1CC0), *range(0xA7A0, 0xA800), *range(0x10570, 0x105C0), 0x130, 0x1E9E, 0x3A3, 0x1F600]:
        text = f"a{chr(c)}B {chr(c)}"
        assert count_tokens(text, vocabulary()) == len(tokenizer.encode(text, add_special_tokens=False).ids), hex(c)


def test_training_chunks_come_from_all_over_a_text():
    for size in (0, 3, 389, 390, 5000, 1_000_000):
        text = "".join(chr(97 + i % 23) for i in range(size))
        chunks = training_chunks(text, 48)
        assert 1 <= len(chunks) <= 48 and all(c.decode().rstrip("\0") in text for c in chunks)
        assert chunks[0].startswith(text[:389].encode()) and chunks[-1].rstrip(b"\0").endswith(text[-389:].encode())
        assert size > 9000 or size <= sum(map(len, chunks))


def test_scores_equal_a_plain_convolution():
    rng = np.random.default_rng(2)
    net = Network(*(rng.standard_normal(s) for s in ((256, BYTE_SIZE), (WIDTH * BYTE_SIZE, FILTERS), FILTERS, FILTERS, 1)))
    for text in ("", "short", "é" * 700, "some words, " * 3000):
        data = text.encode().ljust(WIDTH, b"\0")
        found = np.array([np.concatenate([net.embed[b] for b in data[i : i + WIDTH]]) @ net.filters for i in range(len(data) - WIDTH + 1)])
        logits = [np.maximum(found[i : i + CHUNK].max(0) + net.bias, 0) @ net.out + net.offset[0] for i in range(0, len(found), CHUNK)]
        assert np.isclose(net.score(text), 1 / (1 + np.exp(-np.clip(np.mean(logits), -30, 30))))


def test_quality_without_labels():
    assert train([], []).score("anything") == 0.5


def test_tokenizer_folder_is_a_parameter():
    assert queries.word_vocabulary("/somewhere") == os.path.join("/somewhere", "word_bpe_49k.json")
