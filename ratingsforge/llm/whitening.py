"""Whiten embeddings: project them on their principal directions and scale each
direction to unit variance.

Vectors are rounded to a grid of whole numbers, so counts, sums and deviations
are exact. Every distinct vector counts once in the covariance, however often it
occurs. The covariance itself is never formed, as that would square the
condition number: tasks reduce their centred rows to triangular factors by
blockwise QR, factors are merged, and the last one (dimension by dimension) is
bidiagonalised. Its singular values come from the dqds algorithm, which keeps small
ones accurate, and its singular vectors from twisted factorisations.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ratingsforge.plans.storage import shared_root

EPS = np.finfo(float).eps
LARGEST = float(2**24)  # entries beyond this size leave the grid's range of whole numbers


# ---------------------------------------------------------------------------
# Singular values and vectors of a triangular factor


def bidiagonalised(r: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """``(a, b, v)``: ``r`` is an orthogonal matrix times the upper bidiagonal matrix
    with diagonal ``a`` and superdiagonal ``b`` times ``v`` transposed."""
    r, n = r.astype(float).copy(), len(r)
    v = np.eye(n)

    def reflector(x: np.ndarray) -> np.ndarray | None:
        size = np.linalg.norm(x)
        if size == 0:
            return None
        x = x / size
        x[0] += 1.0 if x[0] >= 0 else -1.0
        return x / np.linalg.norm(x)

    for k in range(n):
        if (h := reflector(r[k:, k])) is not None:
            r[k:, k:] -= 2 * np.outer(h, h @ r[k:, k:])
        if k + 2 < n and (h := reflector(r[k, k + 1 :])) is not None:
            r[k:, k + 1 :] -= 2 * np.outer(r[k:, k + 1 :] @ h, h)
            v[:, k + 1 :] -= 2 * np.outer(v[:, k + 1 :] @ h, h)
    return np.diag(r).copy(), np.diag(r, 1).copy(), v


def _sweep(q: list[float], e: list[float], shift: float) -> tuple[list[float], list[float], float]:
    """One dqds transform, and the least pivot less ``shift`` met on the way: the
    transform holds only if that isn't negative."""
    new_q, new_e = [], []
    d = least = q[0] - shift
    for i, over in enumerate(e):
        pivot = d + over
        ratio = q[i + 1] / pivot if pivot else 1.0
        new_q.append(pivot)
        new_e.append(over * ratio)
        d = d * ratio - shift
        least = min(least, d)
    return [*new_q, d], new_e, least


def squared_singular_values(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """The squared singular values of a bidiagonal matrix, largest first, by dqds.

    Each block is swept with a shift below its smallest value until its last row
    comes loose. A block whose coupling vanishes inside is split there.
    """
    scale = max(float(np.max(np.abs(a), initial=0)), float(np.max(np.abs(b), initial=0)))
    if not scale:
        return np.zeros(len(a))
    blocks = [(list((a / scale) ** 2), list((b / scale) ** 2), 0.0)]
    found = []
    while blocks:
        q, e, moved = blocks.pop()
        guess = 0.0
        while len(q) > 1:
            loose = [i for i, over in enumerate(e) if over <= EPS**2 * (moved + min(q[i], q[i + 1])) + EPS**4]
            if loose:
                i = loose[-1]
                blocks.append((q[: i + 1], e[:i], moved))
                q, e, guess = q[i + 1 :], e[i + 1 :], 0.0
                continue
            while True:
                new_q, new_e, least = _sweep(q, e, guess)
                if least >= 0 or guess == 0:
                    break
                guess = guess / 4 if guess > EPS * moved else 0.0
            q, e, moved = new_q, new_e, moved + guess
            # the smallest eigenvalue of the last two rows is close to the block's from above
            x, y, z = q[-2], q[-1], e[-1]
            half = (x + y + z) / 2
            last = x * y / (half + np.sqrt(max(half * half - x * y, 0.0))) if half else 0.0
            guess = max(0.0, last - np.sqrt(min(z, last) * last)) if z < y else last / 4
        found.append(moved + max(q[0], 0.0))
    return np.sort(found)[::-1] * scale**2


def _twisted(a: np.ndarray, b: np.ndarray, value: float) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Factorisations of the tridiagonal matrix less ``value`` from the top and from
    the bottom: their multipliers, and the pivot left where the two meet at each row."""
    n, tiny = len(a), 1e-290
    top, bottom, down, up = np.zeros(n), np.zeros(n), np.zeros(n - 1), np.zeros(n - 1)
    top[0] = -value
    for i in range(n - 1):
        pivot = top[i] + a[i] ** 2 or tiny
        down[i] = a[i] * b[i] / pivot
        top[i + 1] = b[i] ** 2 * (top[i] / pivot) - value
    bottom[-1] = a[-1] ** 2 - value
    for i in range(n - 2, -1, -1):
        pivot = b[i] ** 2 + bottom[i + 1]
        up[i] = a[i] * b[i] / (pivot or tiny)
        bottom[i] = a[i] ** 2 * (bottom[i + 1] / pivot if pivot else 1.0) - value
    return down, up, np.abs(top + bottom + value)


def singular_vectors(a: np.ndarray, b: np.ndarray, values: np.ndarray) -> np.ndarray:
    """Right singular vectors (columns) for the largest squared singular values.

    Each comes from the twist with the smallest pivot. Vectors of values that nearly
    coincide are made orthogonal, taking another twist if nothing new is left.
    """
    n, found = len(a), []
    scale = np.sqrt(values[0])
    a, b, values = a / scale, b / scale, values / values[0]
    for j, value in enumerate(values):
        down, up, pivots = _twisted(a, b, float(value))
        near = [found[i] for i in range(j) if values[i] - value <= 1e-3 * values[i]]
        for k in np.argsort(pivots, kind="stable"):
            z = np.zeros(n)
            z[k] = 1.0
            for i in range(k - 1, -1, -1):
                z[i] = -down[i] * z[i + 1]
            for i in range(k, n - 1):
                z[i + 1] = -up[i] * z[i]
            z /= np.linalg.norm(z)
            for _ in range(2):
                for other in near:
                    z = z - (z @ other) * other
            if (left := np.linalg.norm(z)) > 0.05:
                found.append(z / left)
                break
    return np.array(found).T


def principal_directions(r: np.ndarray, most: int) -> tuple[np.ndarray, np.ndarray]:
    """The largest squared singular values of a triangular factor, at most ``most``
    of them and none that is zero to working precision, and their right singular vectors."""
    a, b, v = bidiagonalised(r)
    values = squared_singular_values(a, b)
    values = values[values > values[0] * (len(a) * EPS) ** 2][:most] if values[0] > 0 else values[:0]
    return values, v @ singular_vectors(a, b, values) if len(values) else np.zeros((len(a), 0))


# ---------------------------------------------------------------------------
# Over Spark


def grid(vector: Column) -> Column:
    """A vector's entries as whole numbers of 1/64, shifted to be positive as a rule."""
    return F.transform(vector, lambda c: (F.floor(c.cast("double") * 64) + 1_000_000).cast("int"))


def usable(vector: Column) -> Column:
    """Whether a vector has entries and all are numbers of at most ``LARGEST`` in size."""
    fine = F.forall(vector, lambda c: F.coalesce(F.abs(c.cast("double")) <= LARGEST, F.lit(False)))
    return F.coalesce((F.size(vector) > 0) & fine, F.lit(False))


def _sums(fit: DataFrame) -> tuple[int, int, np.ndarray]:
    """``(dimension, n, sums)`` of the vectors with the commonest dimension."""

    def add(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for size, xs in batch.groupby(batch["x"].map(len))["x"]:
                yield pd.DataFrame({"size": [size], "n": [len(xs)], "total": [np.stack(xs).sum(0, dtype=np.int64)]})

    parts = fit.mapInPandas(add, "size int, n long, total array<long>")
    # batches of a task are added up before anything moves
    totals = parts.select("size", "n", F.posexplode("total").alias("at", "v")).groupBy("size", "at").agg(
        F.sum("n").alias("n"), F.sum("v").alias("v")
    )
    sizes = totals.where("at = 0").orderBy(F.desc("n"), F.desc("size")).limit(1).collect()
    if not sizes:
        return 0, 0, np.zeros(0, np.int64)
    size, n = sizes[0]["size"], sizes[0]["n"]
    found = totals.where(F.col("size") == size).orderBy("at").collect()
    return size, n, np.array([r["v"] for r in found], np.int64)


def _triangle(fit: DataFrame, n: int, sums: np.ndarray) -> np.ndarray:
    """The triangular factor of all centred rows. Tasks send one factor each, and
    these are merged in two steps, so no task reads more than a share of them."""
    d = len(sums)

    def reduce(blocks: Iterator[np.ndarray]) -> Iterator[pd.DataFrame]:
        r = np.zeros((0, d))
        for block in blocks:
            r = np.linalg.qr(np.vstack([r, block]), mode="r")
        if len(r):
            yield pd.DataFrame({"r": [r.ravel()]})

    def rows(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        return reduce((np.stack(b["x"]).astype(np.int64) * n - sums) / n for b in batches if len(b))

    def factors(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        return reduce(r.reshape(-1, d) for b in batches for r in b["r"])

    tasks = fit.mapInPandas(rows, "r array<double>")
    merged = tasks.repartition(16).mapInPandas(factors, "r array<double>")
    r = np.vstack([np.asarray(row["r"]).reshape(-1, d) for row in merged.collect()])
    r = np.linalg.qr(r, mode="r")
    return np.vstack([r, np.zeros((d - len(r), d))])


def _identity_error(fit: DataFrame, n: int, sums: np.ndarray, project: np.ndarray) -> float:
    """How far the covariance of the whitened fit list is from the identity."""
    k = project.shape[1]

    def products(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total = np.zeros((k, k))
        for b in batches:
            w = (np.stack(b["x"]).astype(np.int64) * n - sums) / n @ project if len(b) else np.zeros((0, k))
            total += w.T @ w
        yield pd.DataFrame({"at": range(k * k), "v": total.ravel()})

    found = fit.mapInPandas(products, "at int, v double").groupBy("at").agg(F.sum("v").alias("v")).orderBy("at").collect()
    return float(np.abs(np.array([r["v"] for r in found]).reshape(k, k) / n - np.eye(k)).max())


def whitened(
    spark: SparkSession, vectors: DataFrame, components: int = 16, key: str = "vec_id", vector: str = "embedding"
) -> DataFrame:
    """Per vector and principal component (numbered from 1 by falling variance):
    the key, ``component``, ``n`` (distinct vectors on the grid), ``deviation`` (squared
    distance of ``n`` times the vector from the sum of all, exact; null where it passes
    64 bits), ``whitened`` (the coordinate, in standard deviations), ``explained``
    (the component's share of all variance) and ``identity_error``.

    Null vectors and vectors that are empty or hold a null, non-finite or huge entry
    take no part, nor do those that have another dimension than most. Components without
    variance have no rows; so a table of equal vectors gives none. Repeated keys give
    repeated results; other columns are ignored.
    """
    root = shared_root(spark)
    points = vectors.where(usable(F.col(vector))).select(F.col(key).alias("key"), grid(F.col(vector)).alias("x"))
    path = f"{root}/ratingsforge/whitening/{uuid.uuid4().hex}"
    points.select("x").distinct().write.parquet(path)
    fit = spark.read.schema("x array<int>").parquet(path)
    d, n, sums = _sums(fit)
    kind = vectors.schema[key].dataType.simpleString()
    empty = f"{key} {kind}, component int, n long, deviation long, whitened double, explained double, identity_error double"
    if n < 2:
        return spark.createDataFrame([], empty)
    fit = fit.where(F.size("x") == d)
    r = _triangle(fit, n, sums)
    values, directions = principal_directions(r, components)
    if not len(values):
        return spark.createDataFrame([], empty)
    project = directions / np.sqrt(values / n)
    error = _identity_error(fit, n, sums, project)
    explained = values / np.square(r).sum()

    @F.pandas_udf("deviation long, whitened array<double>")
    def place(xs: pd.Series) -> pd.DataFrame:
        apart = np.stack(xs).astype(np.int64) * n - sums if len(xs) else np.zeros((0, d), np.int64)
        if float(np.abs(apart).max(initial=0)) ** 2 * d < 2**62:
            deviation = pd.Series(np.square(apart).sum(1), dtype="Int64")
        else:
            exact = [sum(v * v for v in row) for row in apart.tolist()]
            deviation = pd.Series([v if v < 2**63 else None for v in exact], dtype="Int64")
        return pd.DataFrame({"deviation": deviation, "whitened": pd.Series(list(apart / n @ project), dtype=object)})

    shares = F.array(*map(F.lit, explained.tolist()))
    placed = points.where(F.size("x") == d).select("key", place("x").alias("p"))
    return placed.select("key", "p.deviation", F.posexplode("p.whitened").alias("at", "whitened")).select(
        F.col("key").alias(key), (F.col("at") + 1).cast("int").alias("component"), F.lit(n).cast("long").alias("n"),
        "deviation", "whitened", F.get(shares, F.col("at")).alias("explained"), F.lit(error).alias("identity_error"),
    )
