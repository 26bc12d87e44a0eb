"""Whitening against a dense eigendecomposition and exact arithmetic."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from sensorlake.llm import whitening


def test_rank_one_updates_give_the_scatter():
    draw = np.random.default_rng(1)
    for size in (1, 2, 7, 30):
        values, vectors = np.zeros(size), np.eye(size)
        scatter = np.zeros((size, size))
        rows = draw.normal(size=(60, size)) * draw.choice([0.01, 1, 100], 60)[:, None]
        rows[5:10] = rows[4]
        rows[10:15] *= draw.random(size) < 0.3
        rows[15] = 0
        for row in rows:
            values, vectors = whitening.rank_one_update(values, vectors, row)
            scatter += np.outer(row, row)
        assert np.allclose((vectors * values) @ vectors.T, scatter, atol=1e-8 * np.trace(scatter))
        assert np.allclose(vectors.T @ vectors, np.eye(size), atol=1e-9)


def test_tasks_merge_to_the_whole(monkeypatch):
    draw = np.random.default_rng(2)
    x = draw.integers(-50, 50, (500, 9)) @ draw.integers(0, 3, (9, 9)) + 1_000_000
    whole = whitening.Spectrum(9)
    for part in np.array_split(x, 7):
        one = whitening.Spectrum(9)
        for batch in np.array_split(part, 3):
            one.add(batch)
        whole += one
    assert whole.n == 500 and (whole.sums == x.sum(axis=0)).all()
    assert np.allclose(whole.values, np.linalg.eigvalsh(np.cov(x.T, bias=True) * 500), rtol=1e-6, atol=1e-3)


def embeddings(spark, rows):
    table = spark.createDataFrame(rows, "vec_id long, embedding array<float>, n string")
    return table.repartition(20).select("vec_id", "n", whitening.fixed_point("embedding").alias("vector"))


def test_whitened_columns(spark):
    draw = np.random.default_rng(3)
    made = (draw.normal(size=(400, 6)) @ draw.normal(size=(6, 6))).astype(np.float32)
    made[7] = made[8]
    odd = [None, [], [1.0, None, 1.0, 1.0, 1.0, 1.0], [float("nan")] * 6, [1.0, float("-inf"), 0.0, 0.0, 0.0, 0.0], [1.0, 2.0]]
    rows = [(i, v, "x") for i, v in enumerate([*made.tolist(), *odd])]
    got = whitening.whiten(embeddings(spark, rows), components=4).collect()
    x = np.floor(made.astype(float) * 64).astype(np.int64) + 1_000_000
    exact = [sum((len(x) * int(v) - int(s)) ** 2 for v, s in zip(row, x.sum(axis=0))) for row in x]
    values, vectors = np.linalg.eigh(np.cov((x - 1_000_000).T, bias=True))
    want = (x - x.mean(axis=0)) @ vectors[:, ::-1][:, :4] / np.sqrt(values[::-1][:4])
    white = np.zeros((400, 4))
    for r in got:
        white[r.vec_id, r.component - 1] = r.whitened
        assert (r.n, int(r.deviation)) == (400, exact[r.vec_id])
        assert abs(r.explained - values[::-1][r.component - 1] / values.sum()) < 1e-9 and r.identity_error < 1e-9
    assert len(got) == 1600
    assert np.allclose(np.abs(white), np.abs(want), atol=1e-6)
    assert np.allclose(white.T @ white / 400, np.eye(4), atol=1e-9)


@pytest.mark.parametrize("vectors", [[], [[1.0, 2.0]], [[1.0, 2.0], [1.0, 2.0], [1.0, 3.0]]])
def test_tables_with_little_variance(spark, vectors):
    got = whitening.whiten(embeddings(spark, [(i, v, "x") for i, v in enumerate(vectors)])).collect()
    assert len(got) == 2 * len(vectors)
    assert all(np.isfinite(r.whitened) and r.identity_error < 1e-9 for r in got)


def test_large_numbers_stay_exact(spark):
    rows = [(1, [0, 5]), (2, [3 * 10**9, 1]), (3, [7, 2])]
    got = whitening.whiten(spark.createDataFrame(rows, "vec_id long, vector array<long>")).where(F.col("component") == 1)
    sums = [sum(v[k] for _, v in rows) for k in range(2)]
    assert {r.vec_id: int(r.deviation) for r in got.collect()} == {i: sum((3 * v[k] - sums[k]) ** 2 for k in range(2)) for i, v in rows}
