"""Fitted trees, forests and boosted trees as tables of their nodes."""

from __future__ import annotations

import uuid

from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from thresher.operators.forests import Forest
from thresher.session import shared_dir


def tree_nodes(spark: SparkSession, model) -> DataFrame:
    """One row per node: tree, node, prediction, rows, gain, left, right, feature, split_values, categories, counts.

    Nodes are numbered from the root, left branches first. ``gain`` is the impurity decrease of a row;
    leaves have no children (-1). ``split_values`` holds the threshold, or the categories that go left;
    ``counts`` the rows of each class.
    """
    if isinstance(model, Forest):
        return model.nodes(spark)
    path = shared_dir(spark, "models", uuid.uuid4().hex)
    model.save(path)
    saved = spark.read.parquet(f"{path}/data")
    if "nodeData" not in saved.columns:  # a single tree
        saved = saved.select(F.lit(0).alias("treeID"), F.struct("*").alias("nodeData"))
    return saved.select(
        F.col("treeID").alias("tree"), F.col("nodeData.id").alias("node"), "nodeData.prediction",
        F.col("nodeData.rawCount").alias("rows"), "nodeData.gain", F.col("nodeData.leftChild").alias("left"),
        F.col("nodeData.rightChild").alias("right"), F.col("nodeData.split.featureIndex").alias("feature"),
        F.col("nodeData.split.leftCategoriesOrThreshold").alias("split_values"),
        F.col("nodeData.split.numCategories").alias("categories"), F.col("nodeData.impurityStats").alias("counts"))


def with_leaf_values(scored: DataFrame, leaves: DataFrame, value: str) -> DataFrame:
    """Add ``value``: what the leaves that a row reaches say, one element for each tree.

    ``leaves`` has ``tree``, ``node`` and ``value`` of every leaf, so it is as small as the model;
    ``leaf`` of the scored rows is the column that the model's ``leafCol`` adds.
    """
    trees = leaves.groupBy("tree").agg(F.sort_array(F.collect_list(F.struct("node", value))).getField(value).alias("said"))
    said = trees.agg(F.sort_array(F.collect_list(F.struct("tree", "said"))).getField("said").alias("said")).scalar()
    reached = F.zip_with(vector_to_array("leaf"), F.col("_said"), lambda number, values: F.get(values, number.cast("int")))
    return scored.withColumn("_said", said).withColumn(value, reached).drop("_said")


def leaf_paths(nodes: DataFrame) -> list[tuple]:
    """(tree, node, steps) of every leaf; a step is (node that splits, whether the path goes left)."""
    steps, out = {}, []
    for r in nodes.orderBy("tree", "node").collect():
        path = steps.pop((r["tree"], r["node"]), [])
        if r["left"] < 0:
            out.append((r["tree"], r["node"], path))
        else:
            steps[r["tree"], r["left"]] = [*path, (r, True)]
            steps[r["tree"], r["right"]] = [*path, (r, False)]
    return out


def pruned(nodes: DataFrame) -> list[list[tuple[int, int]]]:
    """Ever smaller subtrees of one classification tree: where each of its leaves ends up, as (node, class).

    Each step cuts off the branch that saves the fewest misclassified rows for each of its leaves, a smaller
    branch first on ties. Leaves are in the order of ``leaf_paths``, which is that of a model's ``leafCol``.
    """
    rows = {r["node"]: r for r in nodes.orderBy("node").collect()}
    wrong = {n: sum(r["counts"]) - max(r["counts"]) for n, r in rows.items()}
    cut = {n for n, r in rows.items() if r["left"] < 0}
    leaves = sorted(cut)
    above = {c: n for n, r in rows.items() if r["left"] >= 0 for c in (r["left"], r["right"])}

    def end(node: int) -> int:
        """The topmost node on the way to ``node`` that is a leaf by now."""
        found = node
        while node in above:
            node = above[node]
            found = node if node in cut else found
        return found

    steps = []
    while True:
        ends = [end(leaf) for leaf in leaves]
        steps.append([(n, int(max(range(len(rows[n]["counts"])), key=rows[n]["counts"].__getitem__))) for n in ends])
        below: dict[int, set[int]] = {}
        for leaf in {*ends}:
            node = leaf
            while node in above:
                node = above[node]
                below.setdefault(node, set()).add(leaf)
        if not below:
            return steps
        saved = {n: (wrong[n] - sum(wrong[x] for x in b)) / (len(b) - 1) for n, b in below.items()}
        cut.add(min(below, key=lambda n: (saved[n], len(below[n]), -n)))
