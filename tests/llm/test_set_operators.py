"""Operators that compare or deal out rows, against brute force on made-up rows."""

import random
from itertools import combinations

import numpy as np
import pytest

from ratingsforge.llm import near_duplicates as nd
from ratingsforge.llm.neighbours import nearest
from ratingsforge.llm.shards import communication_matrix, hypergeometric, shuffled_shards, write_shards


def shingles(text, words=5):
    found = (text or "").lower().split()
    return {tuple(found[i : i + words]) for i in range(max(1, len(found) - words + 1))} if found else set()


def expected_groups(texts, percent=85):
    """Per key its smallest reachable key, by comparing all pairs."""
    sets, group = {k: shingles(t) for k, t in texts.items()}, {k: k for k in texts}
    for a, b in combinations(sorted(texts), 2):
        both = len(sets[a] & sets[b])
        if both and 100 * both >= percent * (len(sets[a]) + len(sets[b]) - both):
            low, high = sorted((group[a], group[b]))
            group = {k: low if g == high else g for k, g in group.items()}
    return {k: (len(sets[k]), group[k], group[k] == k) for k in texts}


def edited(rng, words, edits):
    out = words.copy()
    for at in rng.sample(range(len(out)), edits):
        out[at] = f"new{rng.randrange(10**6)}"
    return " ".join(out)


def result(df):
    return {r.doc_id: (r.n_shingles, r.component_id, r.kept) for r in df.collect()}


@pytest.fixture(scope="module")
def texts():
    rng = random.Random(5)
    word = lambda: f"w{rng.randrange(3000)}"
    found = {0: None, 1: "", 2: "one", 3: "ONE", 4: "two words", 5: "two  words\n", 6: "long " * 3000}
    for _ in range(12):  # groups of near copies with one to four edits
        base = [word() for _ in range(120)]
        for _ in range(12):
            found[len(found)] = edited(rng, base, rng.choice([0, 1, 1, 2, 3, 4]))
    notice = [word() for _ in range(40)]  # one passage that many texts share
    for _ in range(40):
        found[len(found)] = " ".join(notice + [word() for _ in range(60)])
    return found


def test_near_duplicates_equal_all_pairs(spark, texts):
    docs = spark.createDataFrame([(k, t, "x") for k, t in texts.items()], "doc_id long, text string, key string")
    assert result(nd.near_duplicates(spark, docs)) == expected_groups(texts)


def test_repeated_and_missing_keys(spark):
    """Every row is judged by its own text, also where a key repeats or is missing."""
    base = " ".join(f"w{i}" for i in range(60))
    rows = [(5, base), (5, "something else entirely"), (7, base + " end"), (3, "something else entirely"), (None, base), (None, "x y"), (None, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    got = sorted(((r.doc_id, r.n_shingles, r.component_id, r.kept) for r in nd.near_duplicates(spark, docs).collect()), key=str)
    want = [(5, 56, 5, True), (5, 1, 3, False), (7, 57, 5, False), (3, 1, 3, True), (None, 56, 5, False), (None, 1, None, True), (None, 0, None, True)]
    assert got == sorted(want, key=str)


def test_overlaps_and_spanning_links():
    rng = np.random.default_rng(1)
    for _ in range(20):
        sets = [np.unique(rng.integers(0, 50, rng.integers(1, 40)).astype(np.uint64)) for _ in range(14)]
        want = [[len(set(x) & set(y)) for y in sets[8:]] for x in sets[:8]]
        assert nd.overlaps(sets[:8], sets[8:]).tolist() == want
        linked = np.array(want) > 12
        kept = np.zeros_like(linked)
        kept[tuple(np.array(nd.spanning_links(linked), int).reshape(-1, 2).T)] = True
        assert (kept <= linked).all() and kept.sum() < 14
        reach = lambda m: np.linalg.matrix_power(np.block([[np.eye(8), m], [m.T, np.eye(6)]]).astype(float), 14) > 0
        assert (reach(kept) == reach(linked)).all()


@pytest.mark.parametrize("block", [200_000, 2000])
def test_long_posting_lists_lose_no_link(spark, texts, monkeypatch, block):
    monkeypatch.setattr(nd, "SHORT_LIST", 4)
    monkeypatch.setattr(nd, "BLOCK_SHINGLES", block)
    docs = spark.createDataFrame(list(texts.items()), "doc_id long, text string")
    assert result(nd.near_duplicates(spark, docs)) == expected_groups(texts)


def test_members_unlike_their_hub_keep_their_links(spark, monkeypatch):
    """Texts that mix two wordings of each of 40 places: any wording is frequent, most
    texts are about half alike, and each has one partner that differs at three places."""
    monkeypatch.setattr(nd, "SHORT_LIST", 4)
    rng = random.Random(3)
    plain = [f"w{i}" for i in range(320)]
    mixed = lambda choice: " ".join(f"{w}x" if i % 8 == 0 and choice[i // 8] else w for i, w in enumerate(plain))
    texts = {}
    for _ in range(40):
        choice = [rng.random() < 0.5 for _ in range(40)]
        partner = choice.copy()
        for at in rng.sample(range(40), 3):
            partner[at] = not partner[at]
        texts |= {len(texts): mixed(choice), len(texts) + 1: mixed(partner)}
    docs = spark.createDataFrame(list(texts.items()), "doc_id long, text string")
    assert result(nd.near_duplicates(spark, docs)) == expected_groups(texts)


def test_near_duplicates_of_nothing(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert nd.near_duplicates(spark, docs).collect() == []


def test_components_of_a_chain(spark):
    links = spark.createDataFrame([(i, i + 1) for i in range(30)] + [(50, 40), (40, 50)], "a long, b long")
    assert dict(nd.components(links).collect()) == {i: 0 for i in range(1, 31)} | {50: 40}


def test_nearest_neighbours_recall_and_distances(spark):
    rng = np.random.default_rng(2)
    points = rng.standard_normal((3000, 12)).astype(np.float32)
    points[1000:2000] = points[0]  # a third of the rows are equal
    odd = [(3000, None), (3001, [0.0] * 12), (3002, [float("nan")] * 12), (3003, [1.0]), (3004, [None] * 12), (3005, [])]
    rows = [(i, p.tolist()) for i, p in enumerate(points)] + odd
    vectors = spark.createDataFrame(rows, "vec_id long, embedding array<float>")
    got = {}
    for r in nearest(spark, vectors, vectors.vec_id % 100 == 0, leaf=40, enough=8000).orderBy("query_id", "rank").collect():
        got.setdefault(r.query_id, []).append((r.rank, r.vec_id, r.score))
    assert set(got) == set(range(0, 3000, 100))
    hits = 0
    for q, found in got.items():
        apart = np.sqrt(((points.astype(float) - points[q].astype(float)) ** 2).sum(1))
        apart[q] = np.inf
        best = np.lexsort((np.arange(3000), apart))[:10]
        assert [r for r, _, _ in found] == list(range(1, 11))
        assert all(score == apart[v] for _, v, score in found)
        hits += len({v for _, v, _ in found} & set(best.tolist()))
    assert hits >= 0.9 * 10 * len(got)
    few = vectors.where("vec_id < 2010 AND vec_id >= 2000")
    assert nearest(spark, few, few.vec_id == 2000).count() == 9
    assert nearest(spark, vectors.limit(0), vectors.vec_id == 0).count() == 0


def test_neighbours_of_doubles_repeated_keys_and_clashing_columns(spark):
    third = 1 / 3  # not a float
    rows = [(0, [third, 1.0], 5), (1, [third, 1.5], 5), (1, [2 * third, 1.0], 5), (2, [9.0, 9.0], 5), (2, [9.0, 9.0], 5), (3, [2 * third, 1.0], 5)]
    vectors = spark.createDataFrame(rows, "vec_id long, embedding array<double>, rank int")
    got = [tuple(r) for r in nearest(spark, vectors, vectors.vec_id == 0, k=2).orderBy("rank").collect()]
    assert got == [(0, 1, 3, third), (0, 2, 1, 0.5)]


def test_shards_are_exact_and_uniform(spark, scratch):
    rows = spark.createDataFrame([(i, None if i % 7 else "t", -1) for i in range(1003)], "doc_id long, text string, shard int")
    placed = shuffled_shards(spark, rows, 10)
    found = placed.collect()
    assert placed.columns == ["doc_id", "text", "shard", "slot"] and {r.doc_id for r in found} == set(range(1003))
    slots = {}
    for r in found:
        slots.setdefault(r.shard, []).append(r.slot)
    assert {k: sorted(v) for k, v in slots.items()} == {k: list(range(101 if k < 3 else 100)) for k in range(10)}
    assert {tuple(r) for r in shuffled_shards(spark, rows.repartition(3), 10).collect()} == {tuple(r) for r in found}
    write_shards(placed, f"{scratch}/shards")
    assert spark.read.parquet(f"{scratch}/shards").count() == 1003
    assert shuffled_shards(spark, rows.limit(0), 10).collect() == []


def test_communication_matrix_sums():
    parts, shards = np.array([5, 0, 17, 8]), np.array([10, 10, 10])
    draws = np.array([communication_matrix(parts, shards, seed) for seed in range(400)])
    assert (draws.sum(2) == parts).all() and (draws.sum(1) == shards).all()
    assert np.allclose(draws.mean(0), np.outer(parts, shards) / 30, atol=0.35)


def test_draws_from_very_many_rows():
    rng = np.random.default_rng(5)
    for good, bad, sample in ((3 * 10**9, 10**10, 10**6), (10**12, 5, 10), (7, 2 * 10**9, 10**9), (2 * 10**9, 2 * 10**9, 4 * 10**9 - 3)):
        drawn = np.array([hypergeometric(rng, good, bad, sample) for _ in range(400)])
        share, n = good / (good + bad), good + bad
        spread = np.sqrt(sample * share * (1 - share) * (n - sample) / (n - 1))
        assert (drawn >= max(0, sample - bad)).all() and (drawn <= min(good, sample)).all()
        assert abs(drawn.mean() - sample * share) <= 0.25 * spread + 1e-4 and abs(drawn.std() - spread) <= 0.15 * spread + 1e-4
    sizes = communication_matrix(np.array([2 * 10**9, 10**9, 5]), np.array([10**9 + 5, 2 * 10**9]), 1)
    assert sizes.sum(1).tolist() == [2 * 10**9, 10**9, 5] and sizes.sum(0).tolist() == [10**9 + 5, 2 * 10**9]


def test_rows_with_one_key_are_shuffled_like_others(spark):
    rows = spark.createDataFrame([(1 if i % 3 else None, i) for i in range(3000)], "doc_id long, n long")
    placed = shuffled_shards(spark, rows, 10)
    found = sorted((r.shard, r.slot) for r in placed.collect())
    assert found == [(s, i) for s in range(10) for i in range(300)]
    in_shards = [r["count"] for r in placed.where("doc_id IS NULL").groupBy("shard").count().collect()]
    assert len(in_shards) == 10 and min(in_shards) > 60 and max(in_shards) < 140
