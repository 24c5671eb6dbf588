"""Phrase mining against counting every run of words, on made-up texts."""

import random
import re
from collections import Counter, defaultdict

import numpy as np

from ratingsforge.llm import phrases
from ratingsforge.llm.quotient_filters import Filter, mixed, quotients, unmixed


def expected(rows, least, top):
    counts, totals, found = defaultdict(Counter), Counter(), []
    for lang, text in rows:
        lang = "und" if lang is None else lang
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", re.sub("[A-Z]", lambda m: m[0].lower(), text or "")):
            words = re.findall(r"[^\x20\x09]+", piece)
            totals[lang] += len(words)
            counts[lang].update(tuple(words[i : i + k]) for k in range(1, 6) for i in range(len(words) - k + 1))
    for lang, f in totals.items():
        count = counts[lang]
        often = {p: a for p, a in count.items() if len(p) > 1 and a >= least}
        inside = {p[i : i + m] for p, a in often.items() for m in range(2, len(p)) for i in range(len(p) - m + 1) if a >= count[p[i : i + m]]}
        rows = []
        for p, a in often.items():
            if p not in inside:
                score, k = min((1000 * a * f // (count[p[:k]] * count[p[k:]]), k) for k in range(1, len(p)))
                rows.append((-score, -a, " ".join(p).encode(), count[p[:k]], count[p[k:]]))
        found += [(lang, i, p.decode(), -a, l, r, f, -s) for i, (s, a, p, l, r) in enumerate(sorted(rows)[:top], 1)]
    return sorted(found)


def made_up_rows():
    rng = random.Random(8)
    words = ["The", "the", "öl", "ÖL", "new", "york", "city", "of", "a b", "x-ray", "nul\0"] + [f"w{i}" for i in range(30)]
    rows = [("en", None), (None, "new york city of, new york"), ("en", ""), ("fr", " ..,\n\t"), ("und", "new york city")]
    for _ in range(400):
        text = "".join(rng.choice(words) + rng.choice([" ", " ", "  ", "\t", ", ", ".\n"]) for _ in range(rng.randrange(40)))
        rows.append((rng.choice(["en", "en", "fr", None]), text + "new york city " * rng.randrange(3)))
    return rows + [("en", "over and over again " * 5000)]


def test_phrases_equal_brute_force(spark, monkeypatch):
    rows = made_up_rows()
    docs = spark.createDataFrame([(*r, -1) for r in rows], "lang string, text string, rank int")
    found = lambda **how: sorted(map(tuple, phrases.collocations(spark, docs, **how).collect()))
    assert found(least=6, top=50) == expected(rows, 6, 50)
    # many small chunks, several ranges of quotients, and no pruning by shorter runs
    for name, value in {"CHUNK_WORDS": 300, "SLICE_WORDS": 100, "RANGE_ENTRIES": 3000, "PRUNING_RUNS": 0}.items():
        monkeypatch.setattr(phrases, name, value)
    assert found(least=6, top=10_000) == expected(rows, 6, 10_000)


def test_no_phrases(spark):
    docs = spark.createDataFrame([], "lang string, text string")
    assert phrases.collocations(spark, docs).collect() == []


def test_filters_lose_nothing():
    rng = np.random.default_rng(3)
    x = rng.integers(0, 2**64, 1000, dtype=np.uint64)
    assert (unmixed(mixed(x)) == x).all()
    for words in range(2, 6):
        ids = rng.choice(np.array([1, 2, 3, 2**31, 2**32 - 1], np.uint32), (words, 4000))
        whole = Filter.of(quotients(ids), ids[2:])
        parts = [Filter.of(quotients(half), half[2:]) for half in np.array_split(ids, 3, axis=1)]
        stored = [Filter.restored(f.stored(), words) for part in parts for _, f in part.split(3)]
        for f in (whole, Filter.merged(stored)):
            assert dict(zip(map(tuple, f.ids().T.tolist()), f.count.tolist())) == Counter(map(tuple, ids.T.tolist()))


def test_entries_with_equal_quotients_stay_apart():
    f = Filter.of(np.array([7, 7, 7, 7], np.uint64), np.array([[2, 1, 2, 1], [5, 5, 5, 6]], np.uint32))
    assert f.remainder.T.tolist() == [[1, 5], [2, 5], [1, 6]] and f.count.tolist() == [1, 2, 1]
