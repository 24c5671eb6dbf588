"""Whitening against numpy's own decompositions, on made-up vectors."""

import numpy as np
import pytest

from ratingsforge.llm.whitening import principal_directions, whitened

ODD = [None, [], [0.5], [float("nan")] * 6, [float("inf")] + [0.0] * 5, [None] + [1.0] * 5, [1e30] * 6]


def matrices():
    rng = np.random.default_rng(4)
    turned, _ = np.linalg.qr(rng.standard_normal((30, 30)))
    yield rng.standard_normal((200, 20))
    yield rng.standard_normal((200, 20)) * np.logspace(0, -8, 20)  # small values far below the largest
    yield turned * np.concatenate([np.full(10, 5.0), np.arange(1, 21)]) @ turned.T  # ten equal values
    yield np.diag([3.0, 3, 3, 2, 2, 1, 0, 0])
    yield np.repeat(rng.standard_normal((50, 4)), 3, axis=1)  # rank 4
    yield np.eye(7)


@pytest.mark.parametrize("rows", list(matrices()))
def test_directions_equal_the_singular_values(rows):
    values, directions = principal_directions(np.linalg.qr(rows, mode="r"), 12)
    expected = np.linalg.svd(rows, compute_uv=False) ** 2
    expected = expected[expected > 1e-25][:12]
    assert np.allclose(values, expected, rtol=1e-12, atol=0)
    white = rows @ directions / np.sqrt(values)
    assert np.abs(white.T @ white - np.eye(len(values))).max() < 1e-9


def test_rows_are_whitened_over_distinct_vectors(spark):
    rng = np.random.default_rng(1)
    points = (rng.standard_normal((300, 6)) @ rng.standard_normal((6, 6))).astype(np.float32)
    points[100:200] = points[0]  # a third of the rows are equal
    rows = [(i, p.tolist(), -1) for i, p in enumerate(points)] + [(1000 + i, v, 0) for i, v in enumerate(ODD)]
    rows.append((5, points[5].tolist(), 7))  # a repeated row
    got = whitened(spark, spark.createDataFrame(rows, "vec_id long, embedding array<float>, component int"), 4).toPandas()
    x = np.floor(points.astype(float) * 64).astype(np.int64) + 1_000_000
    fit = np.unique(x, axis=0)
    n, spread = len(fit), np.linalg.eigvalsh(np.cov(fit.T, bias=True))[::-1]
    assert (got["n"] == n).all() and len(got) == 4 * 301 and set(got["vec_id"]) == set(range(300))
    table = got.drop_duplicates(["vec_id", "component"]).pivot(index="vec_id", columns="component")
    assert (table["deviation"][1] == ((n * x - fit.sum(0)) ** 2).sum(1)).all()
    assert np.allclose(table["explained"].iloc[0], spread[:4] / spread.sum(), rtol=1e-10)
    first = np.unique(x, axis=0, return_index=True)[1]
    assert np.allclose(np.cov(table["whitened"].to_numpy()[first].T, bias=True), np.eye(4), atol=1e-9)
    assert got["identity_error"].nunique() == 1 and got["identity_error"].iloc[0] < 1e-9


def test_nothing_to_whiten(spark):
    for rows in ([], [(1, None)], [(1, [1.0, 2.0])], [(1, [1.0, 2.0]), (2, [1.0, 2.0])]):
        assert whitened(spark, spark.createDataFrame(rows, "vec_id long, embedding array<double>")).collect() == []
