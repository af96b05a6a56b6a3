"""Components against a NumPy eigen-decomposition; discriminant scores are probabilities."""

from __future__ import annotations

import time

import numpy as np
import pandas as pd
import pytest

from thresher.operators import pca as PC
from thresher.plans import truck_pca as TP


def test_components_match_numpy(spark, sf_dir):
    train, _, cat = TP.load_split(spark, sf_dir)
    comp = PC.Components.fit(train, cat.features, k=5)
    cols = comp.inputs.columns(train, ()).toPandas().to_numpy(dtype=float)
    z = (cols - cols.mean(axis=0)) / cols.std(axis=0, ddof=1)
    vals, vecs = np.linalg.eigh(np.corrcoef(z, rowvar=False))
    order = np.argsort(vals)[::-1]
    assert np.allclose(comp.eigenvalues()[:5], vals[order][:5], rtol=1e-6)
    scores = np.stack([r["pcs"].toArray() for r in comp.transform(train, ("record_id",)).collect()])
    for j in range(2):
        v = vecs[:, order[j]]
        v = v if v[np.argmax(np.abs(v))] > 0 else -v
        got = np.sort(scores[:, j])
        want = np.sort(z @ v)
        assert np.allclose(got, want, atol=1e-6)


def test_explained_variance_laws(spark, sf_dir):
    rows = TP.explained_variance(spark, sf_dir).orderBy("component").collect()
    eig = [r["eigenvalue"] for r in rows]
    assert all(a >= b - 1e-9 for a, b in zip(eig, eig[1:]))
    assert sum(r["share"] for r in rows) == pytest.approx(1.0)
    assert sum(eig) == pytest.approx(len(rows), rel=1e-6)
    assert sum(1 for r in rows if r["first_past"]) == 1


def test_discriminant_scores_are_probabilities(spark, sf_dir):
    for job in (TP.lda_model, TP.qda_model):
        vals = [r["score"] for r in job(spark, sf_dir).collect()]
        assert all(0.0 <= v <= 1.0 for v in vals)


def test_discriminant_scores_of_many_inputs():
    """Right by the formula, and fast: distances come from matrix products, not from a loop over all pairs of inputs."""
    rng = np.random.default_rng(6)
    x, means = rng.normal(size=(10_000, 170)), rng.normal(size=(2, 170)) / 10
    inverse = np.cov(x, rowvar=False)
    rows = pd.DataFrame({"record_id": np.arange(10_000), "label": 0, "x": [*x]})
    score = PC._gaussian_scorer({0: (0.7, means[0], inverse, 1.0), 1: (0.3, means[1], inverse, 2.0)}, "x")
    took = []
    for _ in range(3):
        start = time.thread_time()
        found = next(score(iter([rows])))["score"]
        took.append(time.thread_time() - start)
    logs = [np.log(p) - d / 2 - [(r - m) @ inverse @ (r - m) / 2 for r in x[:50]] for p, m, d in ((0.7, means[0], 1.0), (0.3, means[1], 2.0))]
    np.testing.assert_allclose(found[:50], 1 / (1 + np.exp(logs[0] - logs[1])))
    assert min(took) < 0.8
