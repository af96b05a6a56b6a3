"""Votes, impurity decreases and split usage of fitted trees, on data whose leaves stay impure."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array

from thresher.operators.tree_nodes import pruned, tree_nodes
from thresher.plans import truck_models as TM


@pytest.fixture(scope="module")
def noisy(spark):
    rng = np.random.default_rng(2)
    x = rng.random((3000, 3))
    label = (rng.random(3000) < 0.3 + 0.4 * (x[:, 0] > 0.5)).astype(int)
    rows = spark.createDataFrame([(i, int(y), *map(float, v)) for i, (y, v) in enumerate(zip(label, x))],
                                 "record_id long, label int, a double, b double, c double")
    return VectorAssembler(inputCols=["a", "b", "c"], outputCol="features").transform(rows).persist()


def test_vote_share_counts_trees(noisy):
    model = TM.forest(noisy, 3, trees=7, mtry=2)
    got = {r["record_id"]: r["score"] for r in TM.vote_share(model, noisy).collect()}
    for r in noisy.limit(40).collect():
        votes = sum(t.predict(r["features"]) for t in model.trees)
        assert got[r["record_id"]] == pytest.approx(votes / 7)


def test_impurity_decrease_finds_the_signal(spark, noisy):
    model = TM.forest(noisy, 3, trees=5, mtry=3)
    nodes = tree_nodes(spark, model)
    got = {r["feature"]: r["decrease"] for r in TM.impurity_decrease(nodes, ["a", "b", "c"]).collect()}
    want = dict.fromkeys(range(3), 0.0)
    for r in nodes.filter("left >= 0").collect():
        want[r["feature"]] += r["gain"] * r["rows"] / 5
    assert got == pytest.approx({"a": want[0], "b": want[1], "c": want[2]})
    first = nodes.filter("node = 0").collect()
    assert all(r["feature"] == 0 and r["rows"] > 2700 for r in first)


def test_split_usage(noisy):
    model = TM.boosted(noisy, 2)
    usage = {r["feature"]: r["usage"] for r in TM.split_usage(model, noisy, ["a", "b", "c"]).collect()}
    assert usage["a"] == 100 and all(0 <= v <= 100 for v in usage.values())
    # Walk the printed trees of some rows by hand: a row uses what the nodes on its way split on.
    nodes = {(r["tree"], r["node"]): r for r in tree_nodes(noisy.sparkSession, model).collect()}
    rows = noisy.select(vector_to_array("features").alias("x")).collect()
    count = dict.fromkeys(range(3), 0)
    for row in rows:
        used = set()
        for tree in range(2):
            at = nodes[tree, 0]
            while at["left"] >= 0:
                used.add(at["feature"])
                at = nodes[tree, at["left"] if row["x"][at["feature"]] <= at["split_values"][0] else at["right"]]
        for f in used:
            count[f] += 1
    assert usage == pytest.approx({f: 100 * count[i] / len(rows) for i, f in enumerate("abc")})


def test_pruning_equals_brute_force(spark):
    """Weakest-link subtrees have the fewest errors of all subtrees of their size, on a made-up tree."""
    #        0
    #    1       4        rows of class 0 and 1 in every node
    #  2   3   5   6
    counts = {0: (60, 40), 1: (50, 10), 2: (48, 2), 3: (2, 8), 4: (10, 30), 5: (9, 12), 6: (1, 18)}
    children = {0: (1, 4), 1: (2, 3), 4: (5, 6)}
    rows = [(n, [float(c) for c in v], *children.get(n, (-1, -1))) for n, v in counts.items()]
    steps = pruned(spark.createDataFrame(rows, "node int, counts array<double>, left int, right int"))
    wrong = lambda ends: sum(min(counts[n]) for n in ends)
    every = {4: [{2, 3, 5, 6}], 3: [{1, 5, 6}, {2, 3, 4}], 2: [{1, 4}], 1: [{0}]}
    for step in steps:
        ends = {n for n, _ in step}
        assert wrong(ends) == min(map(wrong, every[len(ends)]))
        assert all(said == (counts[n][1] > counts[n][0]) for n, said in step)
    assert [len({*s}) for s in steps] == [3, 2, 1] or [len({*s}) for s in steps] == [4, 3, 2, 1]
