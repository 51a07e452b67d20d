"""Whitened coordinates against a plain eigendecomposition of all rows."""

from __future__ import annotations

import numpy as np
import pytest

from tierline.llm import whiten


def expected(x: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Deviations, eigenvalues, shares of the variance and coordinates by falling eigenvalue."""
    different = np.unique(x, axis=0)
    n, total = len(different), different.sum(0)
    centred = different - total / n
    values, vectors = np.linalg.eigh(centred.T @ centred / n)
    keep = [k for k in reversed(range(len(values))) if values[k] > 1e-9 * values[-1]]
    return ((n * x - total) ** 2).sum(1), values[keep], values[keep] / values.sum(), (x - total / n) @ vectors[:, keep] / np.sqrt(values[keep])


@pytest.mark.parametrize("rank", [6, 3])
def test_whitening_matches_a_plain_eigendecomposition(spark, monkeypatch, rank):
    monkeypatch.setattr(whiten, "PARTITION", 40)  # so that spectra of many partitions are combined
    rng = np.random.default_rng(rank)
    x = rng.integers(-50, 50, (300, rank)) @ rng.integers(-3, 4, (rank, 6)) + 1_000_000
    x[100:200] = x[0]  # a very common vector counts once
    rows = [(k, v.tolist(), 0) for k, v in enumerate(x)] + [(7, x[7].tolist(), 0), (900, None, 0), (901, [], 0), (902, [1, None, 2, 3, 4, 5], 0), (903, [1, 2], 0)]
    got = whiten.whiten(spark.createDataFrame(rows, "vec_id long, vector array<long>, component int"), 5).toPandas()
    deviation, values, share, coordinates = expected(x)
    kept = min(5, rank)
    assert len(got) == 301 * kept and set(got.n) == {len(np.unique(x, axis=0))} and got.identity_error.max() < 1e-9
    for k in range(kept):
        own = got[got.component == k + 1].drop_duplicates("vec_id").sort_values("vec_id")
        assert (own.deviation == deviation).all() and np.allclose(own.explained, share[k], rtol=1e-9)
        sign = np.sign(own.whitened.to_numpy() @ coordinates[:, k])
        assert np.allclose(own.whitened, sign * coordinates[:, k], atol=1e-7)


def test_spectra_with_equal_eigenvalues():
    axes = np.vstack([np.eye(5) * 4, np.eye(5) * -4, np.eye(5) * 4, np.zeros((1, 5))])
    left, right = whiten.Spectrum(5), whiten.Spectrum(5)
    for x in axes[:9]:
        left.add(x)
    for x in axes[9:]:
        right.add(x)
    left.merge(whiten.Spectrum.unpack(np.array(right.pack()), 5))
    centred = axes - axes.mean(0)
    assert np.allclose(left.basis * left.values @ left.basis.T, centred.T @ centred)
    assert np.allclose(left.basis.T @ left.basis, np.eye(len(left.values)))


def test_whitening_without_variance(spark):
    rows = spark.createDataFrame([(1, [5, 5]), (2, [5, 5])], "vec_id long, vector array<long>")
    assert whiten.whiten(rows).count() == 0 and whiten.whiten(rows.limit(0)).count() == 0
