"""Forests of trees for a 0/1 label, grown level by level on rows of any number.

Inputs are stored as numbers of ranges, one byte each. In each level, tasks count their own rows by class
and range for the inputs that an open node tries, and the best splits are found from the sums for each
tree. For a 0/1 label, splits by Gini impurity and by variance are the same, so the trees serve
classification and regression. Draws depend on the record alone, not on its task.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

#: Ranges of values of an input between which trees can split, and rows from which their borders are learned.
RANGES, BORDER_ROWS = 32, 10_000
#: Rows that a task holds at once, and rows of a node below which a task passes them on uncounted.
HELD_ROWS, FEW_ROWS = 300_000, 200
#: Marks of nodes that aren't split: for good, or not yet.
LEAF, OPEN = -1, -2

#: How often a bootstrap sample holds a row, by the leading 16 bits of its draw.
_TIMES = np.searchsorted(np.cumsum(np.exp(-1) / np.cumprod([1.0, *range(1, 9)])), (np.arange(1 << 16) + 0.5) / (1 << 16)).astype(np.uint8)


def _times_drawn(keys: np.ndarray, tree: int, seed: int) -> np.ndarray:
    """How often the bootstrap sample of a tree holds each row."""
    x = keys ^ np.uint32((tree * 0x9E3779B1 + seed * 0x7FEB352D + 1) & 0xFFFFFFFF)
    for shift, factor in ((16, 0x85EBCA6B), (13, 0xC2B2AE35)):
        x = (x ^ (x >> np.uint32(shift))) * np.uint32(factor)
    return _TIMES.take(x >> np.uint32(16))


def _tried(tree: int, node: int, seed: int, inputs: int, count: int) -> np.ndarray:
    return np.random.default_rng((seed, tree, node)).permutation(inputs)[:count]


def _borders(values: np.ndarray) -> np.ndarray:
    """At most ``RANGES`` - 1 borders between different values; a frequent value counts as one range."""
    found, n = np.unique(values, return_counts=True)
    upto = np.cumsum(np.minimum(n, max(1, len(values) // RANGES)))
    last = np.arange(len(found) - 1) if len(found) <= RANGES else np.unique(np.searchsorted(upto, upto[-1] * np.arange(1, RANGES) / RANGES))
    last = last[last < len(found) - 1]
    return (found[last] + found[last + 1]) / 2


def _ranges(column: pa.Array, borders: Sequence[np.ndarray]) -> np.ndarray:
    """The range of every value, one line for each input."""
    x = column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1)
    return np.array([np.searchsorted(b, v) for b, v in zip(borders, x.T)], dtype=np.uint8).reshape(len(borders), -1)


def _packed(borders: Sequence[np.ndarray]):
    """Rows of a batch as one block; ranges of label 1 are numbered from ``RANGES``."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if len(batch):
                ranges = _ranges(batch.column("x"), borders) + (batch.column("label").to_numpy() == 1).astype(np.uint8) * np.uint8(RANGES)
                keys = batch.column("key").to_numpy().astype(np.uint32)
                yield pa.RecordBatch.from_arrays([pa.array([a.tobytes()], pa.binary()) for a in (keys, ranges)], ["keys", "ranges"])

    return run


def _counted(feature: np.ndarray, border: np.ndarray, inputs: int, tried: int, seed: int):
    """For each open node of each tree, the task's rows by class and range of the inputs that it tries."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        blocks = [(np.frombuffer(k.as_py(), np.uint32), np.frombuffer(r.as_py(), np.uint8).reshape(inputs, -1)) for b in batches for k, r in zip(b["keys"], b["ranges"])]
        if not blocks:
            return
        keys, ranges = (np.concatenate(parts, axis=-1) for parts in zip(*blocks))
        for tree in np.flatnonzero((feature == OPEN).any(axis=1)).tolist():
            times, found = _times_drawn(keys, tree, seed), []
            waiting = [(1, np.flatnonzero(times))]
            while waiting:
                node, rows = waiting.pop()
                split = feature[tree, node]
                if split >= 0 and len(rows):
                    left = ranges[split].take(rows) % RANGES <= border[tree, node]
                    waiting += [(2 * node, rows[left]), (2 * node + 1, rows[~left])]
                elif split == OPEN and len(rows):
                    few, often, which = len(rows) < FEW_ROWS, times.take(rows), _tried(tree, node, seed, inputs, tried)
                    if few:
                        data = np.vstack([often, ranges[np.ix_(which, rows)]])
                    else:
                        often = often.astype(float)
                        data = np.array([np.bincount(ranges[i].take(rows), often, 2 * RANGES) for i in which]).astype(np.uint32)
                    found.append((node, few, data.tobytes()))
            if found:
                nodes, few, data = zip(*found)
                yield pa.RecordBatch.from_arrays([pa.array([tree] * len(nodes), pa.int32()), pa.array([n // 64 for n in nodes], pa.int32()), pa.array(nodes, pa.int32()), pa.array(few), pa.array(data, pa.binary())],
                                                 ["tree", "part", "node", "few", "data"])

    return run


def _impurity(counts: np.ndarray) -> np.ndarray:
    """Gini impurity times rows, from counts of both classes along the third axis."""
    return 2 * counts[:, :, 0] * counts[:, :, 1] / np.maximum(counts.sum(axis=2), 1)


def _best_splits(inputs: int, tried: int, seed: int):
    """The split of each node that takes off most impurity, from what all tasks counted."""

    def run(table: pa.Table) -> pa.Table:
        tree, sums = table["tree"][0].as_py(), {}
        for node, few, data in zip(table["node"].to_pylist(), table["few"].to_pylist(), table["data"]):
            if few:
                rows = np.frombuffer(data.as_py(), np.uint8).reshape(tried + 1, -1)
                place = rows[1:] + 2 * RANGES * np.arange(tried)[:, None]
                counts = np.bincount(place.ravel(), np.tile(rows[0], tried), 2 * RANGES * tried)
            else:
                counts = np.frombuffer(data.as_py(), np.uint32).astype(float)
            sums[node] = sums.get(node, 0) + counts
        left = np.array([*sums.values()]).reshape(len(sums), tried, 2, RANGES).cumsum(axis=3)
        both = left[..., -1:]
        gain = (_impurity(both) - _impurity(left) - _impurity(both - left)).reshape(len(sums), -1)
        best, each = gain.argmax(axis=1), np.arange(len(sums))
        which, border = best // RANGES, best % RANGES
        feature = np.array([_tried(tree, n, seed, inputs, tried)[w] for n, w in zip(sums, which)])
        rows = both[:, 0, :, 0]
        most = gain[each, best] / rows.sum(axis=1)
        columns = {"tree": np.full(len(sums), tree), "node": [*sums], "feature": np.where(most > 1e-12, feature, LEAF), "border": border}
        lefts = left[each, which, :, border]
        return pa.table({n: pa.array(np.asarray(v, np.int32)) for n, v in columns.items()}
                        | {"gain": most, "neg": rows[:, 0], "pos": rows[:, 1], "left_neg": lefts[:, 0], "left_pos": lefts[:, 1]})

    return run


@dataclass
class GrownTree:
    """One tree of a forest."""

    forest: Forest
    tree: int

    def predict(self, features) -> float:
        """1.0 if most rows of the leaf that ``features`` reach have label 1, else 0.0."""
        x = pa.array([features.toArray()])
        return float(self.forest.leaf_values(_ranges(x, self.forest.borders), True, [self.tree])[0])


@dataclass
class Forest:
    """Grown trees. Nodes of a tree are numbered from 1; those below node n are 2n and 2n + 1."""

    borders: list[np.ndarray]
    feature: np.ndarray
    border: np.ndarray
    gain: np.ndarray
    counts: np.ndarray

    @property
    def trees(self) -> list[GrownTree]:
        return [GrownTree(self, t) for t in range(len(self.feature))]

    def leaf_values(self, ranges: np.ndarray, votes: bool, trees: Sequence[int] | None = None) -> np.ndarray:
        """Mean over trees of the share of label 1 in the leaf that each row reaches, or of the leaf's vote."""
        return _leaf_means(ranges, self.feature, self.border, self._said(votes), range(len(self.feature)) if trees is None else trees)

    def _said(self, votes: bool) -> np.ndarray:
        neg, pos = self.counts[..., 0], self.counts[..., 1]
        return (pos > neg).astype(np.float32) if votes else (pos / np.maximum(neg + pos, 1)).astype(np.float32)

    def scores(self, rows: DataFrame, votes: bool, col: str = "features") -> DataFrame:
        """(record_id, label, score): see ``leaf_values``."""
        borders, feature, border, said = self.borders, self.feature, self.border, self._said(votes)

        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                if len(batch):
                    means = _leaf_means(_ranges(batch.column("x"), borders), feature, border, said, range(len(feature)))
                    yield pa.RecordBatch.from_arrays([batch.column("record_id"), batch.column("label"), pa.array(means)], ["record_id", "label", "score"])

        return rows.select("record_id", "label", vector_to_array(col).alias("x")).mapInArrow(run, "record_id long, label int, score double")

    def nodes(self, spark: SparkSession) -> DataFrame:
        """One row per node, as :func:`thresher.operators.tree_nodes.tree_nodes` describes."""
        there = np.zeros(self.feature.shape, bool)
        there[:, 1] = True
        for node in range(2, there.shape[1]):
            there[:, node] = there[:, node // 2] & (self.feature[:, node // 2] >= 0)
        tree, node = np.nonzero(there)
        level = np.frexp(node)[1]
        order = np.lexsort((level, node << (level.max() - level), tree))  # from the root, left branches first
        tree, node = tree[order], node[order]
        number = np.zeros(there.shape, np.int32)
        number[tree, node] = np.arange(len(tree)) - np.searchsorted(tree, tree)
        feature, counts = self.feature[tree, node].astype(np.int32), self.counts[tree, node]
        inner = feature >= 0
        below = [np.where(inner, number[tree, np.where(inner, 2 * node + side, 0)], -1).astype(np.int32) for side in (0, 1)]
        values = [[float(self.borders[f][b])] if f >= 0 else [] for f, b in zip(feature, self.border[tree, node])]
        return spark.createDataFrame(pa.table({
            "tree": tree.astype(np.int32), "node": number[tree, node], "prediction": (counts[:, 1] > counts[:, 0]).astype(float),
            "rows": counts.sum(axis=1).astype(np.int64), "gain": np.where(inner, self.gain[tree, node], -1.0), "left": below[0], "right": below[1],
            "feature": feature, "split_values": pa.array(values, pa.list_(pa.float64())), "categories": np.full(len(tree), -1, np.int32),
            "counts": pa.array([*counts.astype(float)], pa.list_(pa.float64()))}))


def _leaf_means(ranges: np.ndarray, feature: np.ndarray, border: np.ndarray, said: np.ndarray, trees: Sequence[int]) -> np.ndarray:
    n = ranges.shape[1]
    flat, place, total = ranges.ravel(), np.arange(n), np.zeros(n)
    for t in trees:
        node = np.ones(n, np.int64)
        split = feature[t].take(node)
        while (split >= 0).any():
            right = flat.take(np.maximum(split, 0) * np.int64(n) + place) > border[t].take(node)
            node = np.where(split >= 0, 2 * node + right, node)
            split = feature[t].take(node)
        total += said[t].take(node)
    return total / len(trees)


def grow_forest(rows: DataFrame, trees: int, tried: int, depth: int, seed: int = 42, col: str = "features") -> Forest:
    """Grow trees on bootstrap samples of ``rows(record_id, label, col)``, trying ``tried`` inputs for each split."""
    spark, total = rows.sparkSession, rows.count()
    x = vector_to_array(col).alias("x")
    known = rows.select(x).sample(min(1.0, BORDER_ROWS / max(1, total)), seed=seed).toArrow()["x"].combine_chunks()
    borders = [_borders(v) for v in known.flatten().to_numpy().reshape(len(known), -1).T]
    inputs, tried = len(borders), min(tried, len(borders))
    key = F.xxhash64("record_id").bitwiseAND(F.lit(0xFFFFFFFF)).alias("key")
    packed = rows.select("label", key, x).mapInArrow(_packed(borders), "keys binary, ranges binary")
    if total > HELD_ROWS * spark.sparkContext.defaultParallelism:
        packed = packed.repartition(-(-total // HELD_ROWS))
    packed = packed.persist()
    grown = Forest(borders, np.full((trees, 2), OPEN, np.int16), np.zeros((trees, 2), np.uint8), np.zeros((trees, 2), np.float32), np.zeros((trees, 2, 2), np.int64))
    for level in range(depth):
        if not (grown.feature == OPEN).any():
            break
        counted = packed.mapInArrow(_counted(grown.feature, grown.border, inputs, tried, seed), "tree int, part int, node int, few boolean, data binary")
        found = counted.groupBy("tree", "part").applyInArrow(
            _best_splits(inputs, tried, seed), "tree int, node int, feature int, border int, gain double, neg double, pos double, left_neg double, left_pos double").toArrow()
        tree, node, feature, border, gain, neg, pos, left_neg, left_pos = (c.to_numpy() for c in found.columns)
        for name, empty in (("feature", LEAF), ("border", 0), ("gain", 0), ("counts", 0)):
            old = getattr(grown, name)
            setattr(grown, name, np.concatenate([old, np.full_like(old, empty)], axis=1))
        grown.feature[grown.feature == OPEN] = LEAF
        grown.feature[tree, node], grown.border[tree, node], grown.gain[tree, node] = feature, border, gain
        grown.counts[tree, node] = np.column_stack([neg, pos])
        inner = feature >= 0
        for side, counts in enumerate((np.column_stack([left_neg, left_pos]), np.column_stack([neg - left_neg, pos - left_pos]))):
            below = tree[inner], 2 * node[inner] + side
            grown.counts[below] = counts[inner]
            grown.feature[below] = np.where((counts[inner] > 0).all(axis=1) & (level + 1 < depth), OPEN, LEAF)
    packed.unpersist()
    return grown
