"""Support vector regression against its own objective, and kernels against their formulas."""

from __future__ import annotations

import numpy as np
import pyarrow as pa

from thresher.operators import support_vectors as SV


def test_no_other_weights_are_better(spark):
    rng = np.random.default_rng(3)
    x = rng.normal(size=(400, 4))
    y = x @ [1.0, -0.5, 0.0, 0.2] + 0.3 + rng.standard_t(2, 400) * 0.3
    fold = np.arange(400) % 2 + 1
    rows = spark.createDataFrame([(a.tolist(), float(b), int(c)) for a, b, c in zip(x, y, fold)], "x array<double>, y double, fold int")
    terms = np.column_stack([np.ones(400), x])
    for model in SV.fit_support(rows, [(1.0, 0), (0.01, 0), (1.0, 2)]):
        use = fold != model.fold
        loss = lambda w: (w[1:] ** 2).sum() / 2 / model.cost + np.maximum(np.abs(y - terms @ w) - 0.1, 0)[use].sum()
        found = loss(model.weights)
        for scale in (0.3, 0.1, 0.03):
            assert found <= min(loss(model.weights + rng.normal(scale=scale, size=5)) for _ in range(500)) * 1.002
    assert SV.cheapest_error(rows, (1e-6, 1.0), 2) == 1.0


def test_kernels():
    """Exact among landmarks, and close for rows near them."""
    rng = np.random.default_rng(7)
    x = rng.normal(size=(200, 3))
    for kernel in (SV.radial(1 / 3), SV.cubic(1 / 3)):
        inputs = SV.landmark_inputs(x[:120], kernel)
        near = inputs(x)
        assert np.abs(near[:120] @ near[:120].T - kernel(x[:120], x[:120])).max() < 1e-4
        assert np.abs(near @ near.T - kernel(x, x)).mean() < 0.01
    assert np.isclose(SV.radial(0.5)(x[:1], x[1:2])[0, 0], np.exp(-0.5 * ((x[0] - x[1]) ** 2).sum()))


def test_sums_of_one_pass():
    """Gradients and curvatures of several models against their formulas, without the rows of a left-out fold."""
    rng = np.random.default_rng(4)
    x, y, fold = rng.normal(size=(300, 3)), rng.normal(size=300), rng.integers(1, 3, 300).astype(np.int32)
    models = [SV.SupportModel(1.0, f, rng.normal(size=4)) for f in (0, 1, 2)]
    batch = pa.RecordBatch.from_pydict({"x": [*x], "y": y, "fold": fold})
    found = np.stack(next(SV._sums(models, SV.as_given, 0.1)(iter([batch]))).column("sums").to_numpy(zero_copy_only=False)).reshape(3, 4, 6)
    terms = np.column_stack([np.ones(300), x])
    for model, sums in zip(models, found):
        left = y - terms @ model.weights
        far = np.where(fold == model.fold, 0, np.maximum(np.abs(left) - 0.1, 0))
        np.testing.assert_allclose(sums[:, :4], terms.T @ (terms * ((far > 0) / np.maximum(far, SV.SOFT))[:, None]))
        np.testing.assert_allclose(sums[:, 4], (np.sign(left) * (far > 0)) @ terms)
        np.testing.assert_allclose(sums[0, 5], far.sum())


def test_inputs_are_computed_once(spark):
    """A fit of several passes asks for the inputs of each row once."""
    rng = np.random.default_rng(8)
    asked = spark.sparkContext.accumulator(0)

    def inputs(x):
        asked.add(len(x))
        return x * 2

    rows = spark.createDataFrame([(v.tolist(), float(v[0] > 0), 1) for v in rng.normal(size=(200, 3))], "x array<double>, y double, fold int")
    SV.fit_support(rows, [(1.0, 0)], inputs)
    assert 200 <= asked.value <= 201
