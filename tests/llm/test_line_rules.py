"""Line rules: plain measures and decoding against brute force, and held-out labels."""

import random
import re
from collections import Counter
from itertools import product

import numpy as np
from pyspark.sql import functions as F

from ratingsforge.llm.line_rules import BINS, FEATURES, LineField, fit_lines, line_features, line_rules, measures
from ratingsforge.llm.quality import in_fold


def expected(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    lines = [x for x in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
    runs = [tuple(words[i : i + 5]) for i in range(len(words) - 4)]
    often = Counter(runs)
    covered = {i + k for i, run in enumerate(runs) if often[run] > 1 for k in range(5)}
    return (
        len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)),
        sum(x in lines[:i] for i, x in enumerate(lines)), len(covered),
    )


def test_measures_equal_brute_force():
    rng = random.Random(2)
    parts = ["a", "b", "é", "#x|", " ", " ", "ab", " ", "  ", "\t", "\n", "\n", "\r", "\x0b", "\x1c", "😀"]
    texts = ["", "\n \n", "a b c d e f", "a b c d e " * 3, "x" * 5000] + [
        "".join(rng.choice(parts) + rng.choice([" ", " ", ""]) for _ in range(rng.randrange(120))) for _ in range(500)
    ]
    for text in texts:
        assert measures(text, LineField())[:5] == expected(text), repr(text)


def test_decoding_equals_trying_all_labels():
    rng = np.random.default_rng(6)
    for n in range(1, 8):
        found = LineField(rng.standard_normal(BINS * FEATURES), rng.standard_normal((2, 2)) * 2)
        features = rng.integers(0, BINS, (n, FEATURES)) + BINS * np.arange(FEATURES)
        votes = found.weights[features].sum(1)
        score = lambda y: votes @ np.array(y) + sum(found.follow[a, b] for a, b in zip(y, y[1:]))
        assert tuple(found.labels(features).astype(int)) == max(product((0, 1), repeat=n), key=score)
    assert len(LineField().labels(line_features([]))) == 0


def test_held_out_documents(spark, data_root):
    documents, labels = (spark.read.parquet(f"{data_root}/sf0.1/{t}.parquet") for t in ("documents", "labels"))
    judged = line_rules(documents, fit_lines(documents, labels)).join(labels, "doc_id").where(in_fold(F.col("doc_id")) & ~F.col("base_failed"))
    right = {(r["quality"], r["kept"]): r["count"] for r in judged.groupBy("quality", "kept").count().collect()}
    assert right[1, True] >= 0.98 * (right[1, True] + right.get((1, False), 0))
    assert right[0, False] >= 0.9 * (right[0, False] + right.get((0, True), 0))


def test_odd_rows(spark):
    rows = [(1, None, -1), (2, "", -1), (None, "one two three four five six seven eight nine ten", -1), (4, "\n", 0), (4, "\n", 0)]
    documents = spark.createDataFrame(rows, "doc_id long, text string, n_words int")
    labels = spark.createDataFrame([], "doc_id long, quality int")
    got = {(r.doc_id, r.n_words, r.base_failed, r.kept) for r in line_rules(documents, fit_lines(documents, labels)).collect()}
    assert got == {(1, 0, True, False), (2, 0, True, False), (None, 10, False, True), (4, 0, True, False)}
    assert line_rules(documents.limit(0), LineField()).collect() == []
