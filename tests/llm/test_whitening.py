"""Whitening against a direct eigendecomposition, on made-up vectors."""

from __future__ import annotations

import numpy as np
import pytest

from lodgelens.llm import whitening


def test_one_direction_more_gives_the_spectrum_of_the_sum():
    rng = np.random.default_rng(1)
    for values in (rng.random(9), np.zeros(9), np.ones(9), np.repeat([0, 1e-9, 5], 3), np.array([0] * 8 + [1e12])):
        for v in (rng.normal(size=9), np.eye(9)[3], np.full(9, 1e-7), rng.normal(size=9) * 1e5):
            vectors = np.linalg.qr(rng.normal(size=(9, 9)))[0]
            whole = vectors @ np.diag(values) @ vectors.T + np.outer(v, v)
            new_values, new = whitening.add_direction(values.astype(float), vectors, v)
            size = np.abs(whole).max()
            assert np.allclose(new.T @ new, np.eye(9), atol=1e-10)
            assert np.allclose(new @ np.diag(new_values) @ new.T, whole, atol=1e-11 * size)


def test_merged_spectra_are_those_of_all_vectors():
    rng = np.random.default_rng(2)
    x = rng.normal(size=(300, 12)) * np.arange(1, 13) + 100
    parts = [whitening._block_spectrum(p) for p in (x[:5], x[5:6], x[6:150], x[150:])]
    whole = parts[0]
    for p in parts[1:]:
        whole = whitening.merge_spectra(whole, p)
    assert whole[0] == 300 and np.allclose(whole[1:13], x.mean(0))
    assert np.allclose(np.sort(whole[13:25]), np.linalg.eigvalsh(np.cov(x.T, bias=True) * 300))


def frame(spark, vectors):
    rows = [(i, v, "own", 0) for i, v in enumerate(vectors)]
    return spark.createDataFrame(rows, "vec_id long, embedding array<float>, n string, component int").repartition(5)


def test_whitened_vectors_match_a_direct_solution(spark):
    rng = np.random.default_rng(3)
    made = (rng.normal(size=(500, 10)) * np.linspace(0.1, 2, 10)).astype(np.float32)
    vectors = [list(map(float, v)) for v in made] + [list(map(float, made[0]))] * 200
    odd = [None, [None] * 10, [float("nan")] * 10, [1.0] * 9 + [float("-inf")], [], [1.0, 2.0]]
    got = whitening.whiten(frame(spark, vectors + odd)).toPandas()
    x = np.floor(made.astype(float) * 256).astype(int)
    centred, sums = x - x.mean(0), x.sum(0)
    values, basis = np.linalg.eigh(centred.T @ centred / 500)
    assert len(got) == 4 * 700 and set(got.n) == {500} and got.identity_error.max() < 1e-9
    assert got.identity_error.nunique() == 1
    for c in range(4):
        mine = got[got.component == c + 1].sort_values("vec_id")
        rows = np.r_[np.arange(500), np.zeros(200, int)]
        expected = centred[rows] @ basis[:, -1 - c] / np.sqrt(values[-1 - c])
        assert np.allclose(np.abs(mine.whitened), np.abs(expected), atol=1e-9)
        assert abs(mine.whitened @ expected) == pytest.approx(expected @ expected)
        assert np.allclose(mine.explained, values[-1 - c] / values.sum())
        assert (mine.deviation.to_numpy() == ((500 * x - sums) ** 2).sum(1)[rows]).all()


@pytest.mark.parametrize("vectors, components", [
    ([], 0), ([None], 0), ([[1.0, 2.0]] * 5, 0), ([[0.0, 0.0], [0.0, 1.0]], 1), ([[3e38, 0.0], [-3e38, 1.0], [0.0, 5.0]], 1)])
def test_few_equal_or_huge_vectors(spark, vectors, components):
    rows = whitening.whiten(frame(spark, vectors)).collect()
    assert len(rows) == components * len(vectors)
    assert all(np.isfinite(r["whitened"]) for r in rows)
