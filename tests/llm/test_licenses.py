"""Notices that share their wording with other texts. All texts are made up for the tests."""

import random
import re

from ratingsforge.llm.licenses import NOTICES, PHRASES, license_labels


def test_common_legal_words_are_no_notice(spark):
    texts = {
        1: "This sale is subject to the terms of the contract.",
        2: "This file is subject to the terms of the Mozilla Public License, v. 2.0.",
        3: "Permission is hereby granted, free of charge, to any person or organization obtaining a copy",
    }
    texts |= {10 + i: t.words for i, t in enumerate(NOTICES)}
    docs = spark.createDataFrame(list(texts.items()), "doc_id long, text string")
    got = {r.doc_id: (set(r.labels.split(",")), r.score) for r in license_labels(spark, docs).collect()}
    assert got.pop(1) == got.pop(3) == ({""}, 0.0) and got.pop(2) == ({"mpl"}, 1.0)
    assert all(t.label in got[10 + i][0] and got[10 + i][1] == 1.0 for i, t in enumerate(NOTICES))


def test_ordinary_notices(spark):
    texts = {
        "lgpl": "redistribute it under the terms of the GNU Lesser General Public\n * License as published by the Free Software Foundation; either",
        "agpl": "modify it under the terms of the GNU Affero General Public License as published by the Free Software Foundation",
        "isc": "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted",
        "unlicense": "This is free and unencumbered software released into the public domain.",
        "bsd": "// SPDX-License-Identifier: BSD-3-Clause", "gpl": "# SPDX-License-Identifier: GPL-3.0-or-later",
    }
    docs = spark.createDataFrame(list(texts.items()), "doc_id string, text string")
    assert {r.doc_id: (r.labels, r.base_labels) for r in license_labels(spark, docs).collect()} == {k: (k, "") for k in texts}


def test_phrases_equal_brute_force(spark):
    rng, phrases = random.Random(3), {t.words: t.label for t in PHRASES}
    words = sorted({w for p in phrases for w in p.split()}) + ["x", "é"]
    texts = {i: "".join(rng.choice(words).upper() if rng.random() < 0.2 else rng.choice(words) + rng.choice([" ", "-", ", ", "\n"]) for _ in range(rng.randrange(60)))
             for i in range(400)} | {400: None, 401: "", 402: "mit license " * 5000}
    want = {}
    for i, text in texts.items():
        found = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        at = [(k, label) for p, label in phrases.items() for k in range(len(found)) if found[k : k + len(p.split())] == p.split()]
        places = [k for k, _ in at]
        want[i] = (len(found), len(at), min(places, default=None), max(places, default=None), ",".join(sorted({label for _, label in at})))
    docs = spark.createDataFrame(list(texts.items()), "doc_id long, text string")
    got = {r.doc_id: (r.n_words, r.n_base, r.first_word, r.last_word, r.base_labels) for r in license_labels(spark, docs).collect()}
    assert got == want
