"""Shuffle rows uniformly into shards of exact sizes.

The rows lie in many small parts. How many rows of each part go to each shard is
drawn from the distribution that a full random permutation would give: a matrix
of hypergeometric counts whose rows add up to the parts and whose columns add up
to the shards. Each part is permuted by itself and cut by its counts, the rows are
exchanged, and each shard is permuted again. No task sees more than a part of the
rows, and no shard is ever off its size.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ratingsforge.plans.storage import shared_root

PART_ROWS = 500_000  # at the start; one part is sorted in one task
LEAST_PARTS = 1024
BLOCKS = 64  # per shard, at the end


def hypergeometric(rng: np.random.Generator, good: int, bad: int, sample: int) -> int:
    """How many of ``sample`` rows drawn from ``good + bad`` are good.

    numpy draws from up to 10**9 rows. Beyond, the distribution function is summed up
    around its mean, as far as it differs from 0 and 1 in double precision.
    """
    if max(good, bad) < 10**9:
        return int(rng.hypergeometric(good, bad, sample))
    share = good / (good + bad)
    mean, spread = sample * share, np.sqrt(sample * share * (1 - share))
    least = max(0, sample - bad, int(mean - 12 * spread - 20))
    k = np.arange(least, min(sample, good, int(mean + 12 * spread + 20)) + 1, dtype=float)
    steps = np.log(good - k[:-1]) + np.log(sample - k[:-1]) - np.log(k[1:]) - np.log(bad - sample + k[1:])
    chances = np.concatenate(([0.0], np.cumsum(steps)))
    total = np.cumsum(np.exp(chances - chances.max()))
    return least + int(np.searchsorted(total, rng.random() * total[-1], side="right"))


def communication_matrix(parts: np.ndarray, shards: np.ndarray, seed: int) -> np.ndarray:
    """Random counts with the given row sums and column sums, distributed as in
    a uniform permutation of all rows."""
    rng = np.random.default_rng(seed)
    left = np.array(shards, dtype=np.int64)
    counts = np.zeros((len(parts), len(shards)), dtype=np.int64)
    for i, size in enumerate(parts):
        rest, others = int(size), int(left.sum())
        for j, room in enumerate(left):  # one hypergeometric draw per shard, given the draws before
            others -= int(room)
            counts[i, j] = rest if not others else hypergeometric(rng, int(room), others, rest) if rest and room else 0
            rest -= int(counts[i, j])
        left -= counts[i]
    return counts


def shuffled_shards(
    spark: SparkSession, rows: DataFrame, shards: int, key: str = "doc_id", seed: int = 1
) -> DataFrame:
    """``rows`` with their ``shard`` (from 0) and ``slot`` in it (gapless from 0).

    Shard sizes differ by one row at most; the first ones are the larger ones. The
    result depends on the rows, the seed and the number of shards, not on how the
    rows were stored. Null and repeated keys are rows like any other: their places follow from
    their other columns, too. Columns of ``rows`` named shard or slot are replaced.
    """
    shared_root(spark)  # checkpoints go there
    parts = max(LEAST_PARTS, rows.count() // PART_ROWS)
    row = F.struct(*(F.col(c) for c in rows.columns if c not in ("shard", "slot")))
    drawn = rows.select(
        row.alias("row"), F.xxhash64(F.lit(seed), key, row).alias("first"), F.xxhash64(F.lit(seed + 1), key, row).alias("second")
    ).withColumn("part", F.pmod("first", F.lit(parts)).cast("int"))
    sizes = np.zeros(parts, dtype=np.int64)
    for part, n in drawn.groupBy("part").count().collect():  # one number per part
        sizes[part] = n
    total = int(sizes.sum())
    wanted = np.full(shards, total // shards) + (np.arange(shards) < total % shards)
    ends = communication_matrix(sizes, wanted, seed).cumsum(1)
    cuts = spark.createDataFrame([(i, e.tolist()) for i, e in enumerate(ends)], "part int, ends array<long>")

    inside = Window.partitionBy("part").orderBy("first", "second", "row")
    permuted = drawn.withColumn("rank", F.row_number().over(inside) - 1).join(cuts, "part")
    dealt = permuted.select(
        "row", "second", F.size(F.filter("ends", lambda e: e <= F.col("rank"))).alias("shard"),
        F.floor((F.shiftrightunsigned("second", 32) * BLOCKS) / 2**32).cast("int").alias("block"),
    ).checkpoint()
    # slots go by block, then by the second random number in it
    blocks = dealt.groupBy("shard", "block").agg(F.count("*").alias("n"))
    before = Window.partitionBy("shard").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    starts = blocks.select("shard", "block", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("start"))
    in_block = Window.partitionBy("shard", "block").orderBy("second", "row")
    placed = dealt.withColumn("place", F.row_number().over(in_block) - 1).join(starts, ["shard", "block"])
    return placed.select("row.*", "shard", (F.col("start") + F.col("place")).cast("long").alias("slot"))


def write_shards(placed: DataFrame, path: str) -> None:
    """Write one folder per shard, each file holding a run of slots in order."""
    ordered = placed.repartition("shard", F.floor(F.col("slot") / 1_000_000)).sortWithinPartitions("shard", "slot")
    ordered.write.mode("overwrite").partitionBy("shard").parquet(path)
