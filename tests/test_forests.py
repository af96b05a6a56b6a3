"""Grown forests against brute force, on made-up rows."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.ml.functions import array_to_vector
from pyspark.sql import functions as F

from thresher.operators import forests as R


@pytest.fixture(scope="module")
def made_up(spark):
    rng = np.random.default_rng(5)
    x = np.round(rng.random((1500, 4)) * 20)
    label = (rng.random(1500) < np.where((x[:, 1] > 12) & (x[:, 2] < 9), 0.8, 0.1)).astype(int)
    rows = spark.createDataFrame([(i, int(y), v.tolist()) for i, (y, v) in enumerate(zip(label, x))], "record_id long, label int, x array<double>")
    return x, label, rows.select("record_id", "label", array_to_vector("x").alias("features"))


def test_splits_equal_brute_force(spark, made_up):
    x, label, rows = made_up
    grown = R.grow_forest(rows.repartition(5), 3, 4, 2, seed=7)
    keys = np.array([r[0] for r in rows.orderBy("record_id").select(F.xxhash64("record_id").bitwiseAND(F.lit(0xFFFFFFFF))).collect()]).astype(np.uint32)
    gini = lambda y, w: 2 * (w @ y) * (w @ (1 - y)) / max(w.sum(), 1)
    for tree in range(3):
        often = R._times_drawn(keys, tree, 7).astype(float)
        assert often.mean() == pytest.approx(1, abs=0.1) and (often == 0).mean() == pytest.approx(np.exp(-1), abs=0.05)
        gains = {(f, t): gini(label, often) - gini(label[x[:, f] <= t], often[x[:, f] <= t]) - gini(label[x[:, f] > t], often[x[:, f] > t])
                 for f in range(4) for t in np.unique(x[:, f])[:-1] + 0.5}
        best = max(gains, key=gains.get)
        assert (grown.feature[tree, 1], grown.borders[best[0]][grown.border[tree, 1]]) == best
        assert grown.gain[tree, 1] * often.sum() == pytest.approx(gains[best], rel=1e-5)
        assert grown.counts[tree, 1].tolist() == [often @ (1 - label), often @ label]


def test_tasks_do_not_change_the_forest(made_up):
    rows = made_up[2]
    one, many = (R.grow_forest(rows.repartition(n), 4, 2, 6) for n in (1, 9))
    assert (one.feature == many.feature).all() and (one.counts == many.counts).all()
    inner = one.feature >= 0
    tree, node = np.nonzero(inner)
    assert (one.counts[tree, 2 * node] + one.counts[tree, 2 * node + 1] == one.counts[inner]).all()
