"""Find near neighbours with a forest of random-projection trees.

Each tree splits a bounded sample of the vectors again and again by a random
hyperplane, down to small leaves. All vectors are then posted under their leaf in
every tree. A query walks all trees through one shared priority queue, always
following the branch whose hyperplane it is least on the wrong side of, until the
leaves it has visited hold enough vectors. Queries and postings meet leaf by leaf,
where the candidates are ranked by exact distance; only each leaf's best go on.
"""

from __future__ import annotations

from dataclasses import dataclass
from heapq import heappop, heappush

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F


@dataclass
class Tree:
    """Inner node ``i`` sends a vector ``x`` right if ``x @ normals[i] > cuts[i]``.
    ``children[i]`` holds the next nodes; ``~leaf`` stands for a leaf, whose part of
    the sample has ``sizes[leaf]`` vectors."""

    normals: np.ndarray
    cuts: np.ndarray
    children: np.ndarray
    sizes: np.ndarray

    def leaves(self, vectors: np.ndarray) -> np.ndarray:
        at = np.zeros(len(vectors), dtype=np.int64) if len(self.cuts) else np.full(len(vectors), -1)
        while (inner := np.flatnonzero(at >= 0)).size:
            node = at[inner]
            right = np.einsum("ij,ij->i", vectors[inner], self.normals[node]) > self.cuts[node]
            at[inner] = self.children[node, right.astype(int)]
        return ~at


def grow(sample: np.ndarray, leaf: int, rng: np.random.Generator) -> Tree:
    """Split the sample at medians of its projections on differences of two of its vectors."""
    normals, cuts, children, sizes = [], [], [], []

    def split(rows: np.ndarray) -> int:
        if len(rows) > leaf:
            for _ in range(5):
                a, b = sample[rng.choice(rows, 2, replace=False)]
                length = np.linalg.norm(a - b)
                if not length:
                    continue
                normal = (a - b) / length
                along = sample[rows] @ normal
                cut = np.median(along)
                right = along > cut
                if right.any() and not right.all():
                    node = len(cuts)
                    normals.append(normal), cuts.append(cut), children.append([0, 0])
                    children[node] = [split(rows[~right]), split(rows[right])]
                    return node
        sizes.append(len(rows))
        return ~(len(sizes) - 1)

    split(np.arange(len(sample)))
    width = sample.shape[1] if sample.ndim == 2 else 0
    return Tree(
        np.array(normals, np.float32).reshape(-1, width), np.array(cuts, np.float32),
        np.array(children, np.int64).reshape(-1, 2), np.array(sizes),
    )


def search(forest: list[Tree], vector: np.ndarray, enough: int) -> list[tuple[int, int]]:
    """The (tree, leaf) pairs to look into, nearest first, until their parts of
    the sample add up to ``enough`` vectors."""
    sides = [t.normals @ vector - t.cuts for t in forest]
    queue = [(0.0, tree, 0 if len(t.cuts) else -1) for tree, t in enumerate(forest)]
    found, held = [], 0
    while queue and held < enough:
        wrong, tree, node = heappop(queue)
        while node >= 0:
            side = float(sides[tree][node])
            near, far = (1, 0) if side > 0 else (0, 1)
            heappush(queue, (wrong + side * side, tree, int(forest[tree].children[node, far])))
            node = int(forest[tree].children[node, near])
        found.append((tree, ~node))
        held += int(forest[tree].sizes[~node])
    return found


def usable(vector: Column) -> Column:
    """Whether a vector has only finite components and not only zeros."""
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.coalesce((F.size(vector) > 0) & finite & F.exists(vector, lambda x: x != 0), F.lit(False))


def ranked_in_leaf(asking: pd.DataFrame, posted: pd.DataFrame, k: int) -> pd.DataFrame:
    """For each query of a leaf its ``k`` nearest postings there, ties by smaller key."""
    found = {"asking": [], "near": [], "score": []}
    if len(asking) and len(posted):
        posted = posted.sort_values("near")
        keys = posted["near"].to_numpy()
        there = np.stack(posted["v"].to_numpy()).astype(np.float64)
        for query, vector in zip(asking["asking"], asking["q"]):
            apart = there - vector.astype(np.float64)
            distance = np.sqrt((apart * apart).sum(1))
            best = np.argsort(distance, kind="stable")[:k]
            found["asking"] += [query] * len(best)
            found["near"] += keys[best].tolist()
            found["score"] += distance[best].tolist()
    return pd.DataFrame(found)


def nearest(
    spark: SparkSession, vectors: DataFrame, is_query: Column, k: int = 10, trees: int = 24, leaf: int = 200,
    enough: int = 30_000, sample_rows: int = 50_000, key: str = "vec_id", vector: str = "embedding",
) -> DataFrame:
    """The ``k`` nearest other vectors found for every query: ``query_id``,
    ``rank`` (from 1), ``vec_id`` and ``score`` (Euclidean distance in double
    precision), ties by smaller key.

    Null, empty and zero vectors, vectors with null or non-finite components and those
    of another length than most take no part. Equal vectors are searched as one, and
    of them only the ``k + 1`` smallest keys can be in a result. The trees are fitted on
    at most ``sample_rows`` vectors; every vector is posted, and where there are more
    than that, each leaf is split into parts so that a part keeps its size. Of rows that
    repeat a key the one with the smallest vector takes part; other columns are ignored.
    """
    stored = "array<float>" if vectors.schema[vector].dataType.simpleString() == "array<float>" else "array<double>"
    rows = vectors.where(usable(F.col(vector))).select(
        F.col(key).alias("id"), F.col(vector).cast(stored).alias("v"), F.coalesce(is_query, F.lit(False)).alias("asks")
    )
    sample = rows.select("v", F.xxhash64("id").alias("h")).orderBy("h").limit(sample_rows).select("v").collect()
    lengths = [len(r.v) for r in sample]
    length = max(set(lengths), key=lengths.count, default=1)
    rows = rows.where(F.size("v") == length)
    points = np.array([r.v for r in sample if len(r.v) == length], dtype=np.float32).reshape(-1, length)
    points = np.unique(points, axis=0)  # equal vectors would never split
    rng = np.random.default_rng(11)
    forest = spark.sparkContext.broadcast([grow(points, leaf, rng) for _ in range(trees)])
    parts = -(-rows.count() // sample_rows)
    rows = rows.groupBy("id").agg(F.min(F.struct("v", "asks")).alias("r")).select("id", "r.*")

    @F.pandas_udf("array<int>")
    def leaves(v: pd.Series) -> pd.Series:
        if not len(v):
            return pd.Series([], dtype=object)
        stacked = np.stack(v.to_numpy()).astype(np.float32)
        return pd.Series(list(np.stack([t.leaves(stacked) for t in forest.value], axis=1).astype(np.int32)))

    @F.pandas_udf("array<struct<tree:int,leaf:int>>")
    def visited(v: pd.Series) -> pd.Series:
        return pd.Series([[{"tree": t, "leaf": x} for t, x in search(forest.value, q.astype(np.float32), enough)] for q in v], dtype=object)

    kept = rows.select("id", "v", F.row_number().over(Window.partitionBy("v").orderBy("id")).alias("copy")).where(F.col("copy") <= k + 1)
    members = kept.select(F.min("id").over(Window.partitionBy("v")).alias("near"), F.col("id").alias("vec_id"))
    firsts = kept.where("copy = 1").select(F.col("id").alias("near"), "v")
    queries = rows.where("asks").select(F.col("id").alias("query_id"), "v").join(firsts, "v").select("query_id", F.col("near").alias("asking"))
    asking = firsts.select(F.col("near").alias("asking"), F.col("v").alias("q")).join(queries, "asking", "left_semi")
    looks = asking.select("asking", "q", F.inline(visited("q"))).withColumn("part", F.explode(F.sequence(F.lit(0), F.lit(max(parts, 1) - 1))))
    posted = firsts.select("near", "v", F.posexplode(leaves("v")).alias("tree", "leaf")).withColumn(
        "part", F.pmod(F.xxhash64("near"), F.lit(max(parts, 1))).cast("int")
    )
    kind = vectors.schema[key].dataType.simpleString()
    where = ["tree", "leaf", "part"]
    best = (
        looks.groupBy(*where).cogroup(posted.groupBy(*where))
        .applyInPandas(lambda a, b: ranked_in_leaf(a, b, k + 1), f"asking {kind}, near {kind}, score double")
        .groupBy("asking", "near").agg(F.min("score").alias("score"))  # several trees find the same one
    )
    nearest_first = Window.partitionBy("asking").orderBy("score", "near")
    best = best.withColumn("place", F.row_number().over(nearest_first)).where(F.col("place") <= k + 1)
    scored = best.join(queries, "asking").join(members, "near").where("vec_id != query_id")
    order = Window.partitionBy("query_id").orderBy("score", "vec_id")
    ranked = scored.select("query_id", F.row_number().over(order).alias("rank"), "vec_id", "score")
    return ranked.where(F.col("rank") <= k)
