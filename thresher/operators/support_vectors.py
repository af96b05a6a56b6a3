"""Support vector regression: errors count only beyond a margin, and then in proportion to their size.

The terms of all rows are computed once and kept. Each step is one pass over them, in which tasks add up
gradients and curvatures for several models at once. Only these sums, whose size depends on the number of inputs, reach the driver. A kernel becomes
plain inputs first: similarities to landmark rows.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import StorageLevel
from pyspark.ml.functions import array_to_vector
from pyspark.ml.stat import Summarizer
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Errors closer to the margin than this count as so far, which keeps the curvature finite.
SOFT = 1e-2

Inputs = Callable[[np.ndarray], np.ndarray]


def as_given(x: np.ndarray) -> np.ndarray:
    return x


def radial(gamma: float) -> Callable[[np.ndarray, np.ndarray], np.ndarray]:
    """The kernel exp(-gamma |x - y|^2)."""
    return lambda a, b: np.exp(-gamma * np.maximum((a * a).sum(axis=1)[:, None] + (b * b).sum(axis=1) - 2 * a @ b.T, 0))


def cubic(gamma: float) -> Callable[[np.ndarray, np.ndarray], np.ndarray]:
    """The kernel (gamma x.y)^3."""
    return lambda a, b: (gamma * a @ b.T) ** 3


def landmark_inputs(landmarks: np.ndarray, kernel: Callable[[np.ndarray, np.ndarray], np.ndarray]) -> Inputs:
    """Inputs whose products approximate a kernel, exactly so for the landmarks."""
    values, vectors = np.linalg.eigh(kernel(landmarks, landmarks))
    kept = values > 1e-9 * values.max(initial=1e-300)
    back = vectors[:, kept] / np.sqrt(values[kept])
    return lambda x: kernel(x, landmarks) @ back


@dataclass
class SupportModel:
    """One regression: its cost, the fold that it leaves out (0 for none), and its weights, the intercept first."""

    cost: float
    fold: int
    weights: np.ndarray


def _terms(batch: pa.RecordBatch, inputs: Inputs) -> np.ndarray:
    """A one and the inputs of each row, computed from ``x`` or stored there as bytes."""
    if pa.types.is_binary(batch.column("x").type):
        x, n = batch.column("x"), len(batch)
        width = len(x[0].as_py()) // 8
        return np.frombuffer(x.buffers()[2], count=(x.offset + n) * width).reshape(-1, width)[x.offset:]
    x = batch.column("x").flatten().to_numpy(zero_copy_only=False).reshape(len(batch), -1)
    return np.column_stack([np.ones(len(x)), inputs(x)])


def _stored_terms(inputs: Inputs):
    """The terms of each row as bytes, which reach the tasks of every pass without a conversion."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if len(batch):
                terms = np.ascontiguousarray(_terms(batch, inputs), dtype=float)
                ends = np.arange(len(terms) + 1, dtype=np.int32) * np.int32(terms.shape[1] * terms.itemsize)
                stored = pa.Array.from_buffers(pa.binary(), len(terms), [None, pa.py_buffer(ends), pa.py_buffer(terms)])
                yield pa.RecordBatch.from_arrays([stored, batch.column("y"), batch.column("fold")], ["x", "y", "fold"])

    return run


def _sums(models: Sequence[SupportModel], inputs: Inputs, margin: float):
    weights = np.array([model.weights for model in models])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = None
        for batch in batches:
            if not len(batch):
                continue
            terms, y, fold = _terms(batch, inputs), batch.column("y").to_numpy(), batch.column("fold").to_numpy()
            d = terms.shape[1]
            total = np.zeros((len(models), d, d + 2)) if total is None else total
            for m, (model, left) in enumerate(zip(models, y - weights @ terms.T)):
                beyond = np.abs(left) - margin
                use = np.flatnonzero((beyond > 0) & ((fold != model.fold) | (model.fold == 0)))
                part, far = terms[use], beyond[use]
                total[m, :, d] += np.sign(left[use]) @ part
                total[m, 0, d + 1] += far.sum()
                part /= np.sqrt(np.maximum(far, SOFT))[:, None]
                total[m, :, :d] += part.T @ part  # a matrix times itself takes half the work
        if total is not None:
            rows = total.reshape(-1, total.shape[2])
            yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(rows), dtype=np.int32)), pa.array([*rows])], ["i", "sums"])

    return run


def fit_support(rows: DataFrame, costs: Sequence[tuple[float, int]], inputs: Inputs = as_given, margin: float = 0.1, steps: int = 30) -> list[SupportModel]:
    """Regress ``y`` on the array ``x`` of ``rows(x, y, fold)`` for each (cost, left-out fold).

    Minimises half the squared weights plus cost times the errors beyond ``margin``; the intercept is free.
    """
    width = len(inputs(np.zeros((1, len(rows.first()["x"]))))[0]) + 1
    models = [SupportModel(c, f, np.zeros(width)) for c, f in costs]
    best, trusted, active = [np.inf] * len(models), [m.weights for m in models], [*range(len(models))]
    stored = rows.select("x", "y", "fold").mapInArrow(_stored_terms(inputs), "x binary, y double, fold int").persist(StorageLevel.MEMORY_AND_DISK)
    for _ in range(steps):
        sums = np.zeros((len(active) * width, width + 2))
        parts = stored.mapInArrow(_sums([models[m] for m in active], inputs, margin), "i int, sums array<double>")
        for r in parts.groupBy("i").agg(Summarizer.sum(array_to_vector("sums")).alias("s")).collect():
            sums[r["i"]] = r["s"].toArray()
        for m, s in zip([*active], sums.reshape(len(active), width, width + 2)):
            model = models[m]
            held = np.r_[0.0, np.full(width - 1, 1 / model.cost)]
            loss = (held * model.weights**2).sum() / 2 + s[0, width + 1]
            if loss > best[m]:  # the step went too far
                model.weights = (model.weights + trusted[m]) / 2
                if np.abs(model.weights - trusted[m]).max() < 1e-6:
                    active.remove(m)
                continue
            gain, best[m], trusted[m] = best[m] - loss, loss, model.weights
            if gain < 1e-4 * loss + 1e-9:
                active.remove(m)
                continue
            slope = s[:, width] - held * model.weights
            model.weights = model.weights + np.linalg.solve(s[:, :width] + np.diag(held + 1e-9), slope)
        if not active:
            break
    stored.unpersist()
    return [SupportModel(m.cost, m.fold, w) for m, w in zip(models, trusted)]


def support_scores(rows: DataFrame, model: SupportModel, inputs: Inputs = as_given) -> DataFrame:
    """``rows`` with the regression's ``score`` in place of ``x``."""
    kept = [c for c in rows.columns if c != "x"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if len(batch):
                yield pa.RecordBatch.from_arrays([*(batch.column(c) for c in kept), pa.array(_terms(batch, inputs) @ model.weights)], [*kept, "score"])

    return rows.mapInArrow(run, rows.select(*kept, F.lit(0.0).alias("score")).schema)


def cheapest_error(rows: DataFrame, costs: Sequence[float], folds: int, margin: float = 0.1) -> float:
    """The cost with the lowest squared error on rows that the model hasn't seen; the lowest such cost on ties."""
    models = fit_support(rows, [(c, f) for c in costs for f in range(1, folds + 1)], margin=margin)
    errors = []
    for cost in costs:
        parts = [support_scores(rows.filter(F.col("fold") == m.fold), m) for m in models if m.cost == cost]
        whole = parts[0]
        for p in parts[1:]:
            whole = whole.unionByName(p)
        errors.append((whole.agg(F.avg(F.pow(F.col("score") - F.col("y"), 2))).first()[0] or 0.0, cost))
    return min(errors)[1]
