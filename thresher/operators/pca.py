"""Principal components of standardised truck features and discriminant analysis on them.

The components come from MLlib's ``PCA`` (a distributed covariance
aggregate, then an eigen-decomposition of the d x d matrix on the driver) fitted
on standardised training vectors, whose covariance is their correlation
matrix.  Each component is signed so that its largest-magnitude loading is
positive.  Discriminant models need per-class means and scatter matrices,
summed from per-partition NumPy partials; scoring runs in Arrow batches with
the fitted k x k parameters broadcast.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.ml.feature import PCA, ElementwiseProduct, StandardScaler
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.linalg import Vectors
from pyspark.ml.stat import Summarizer
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from thresher.operators.model_inputs import LogMedianInputs


@dataclass
class Components:
    """Fitted inputs, scaler, components and their signs; eigenvalues of all components if asked."""

    inputs: LogMedianInputs
    scaler: object
    pca: object
    signs: list[float]
    k: int

    @classmethod
    def fit(cls, train: DataFrame, features: Sequence[str], k: int = 100) -> Components:
        inputs = LogMedianInputs.fit(train, features)
        vec = inputs.vectors(train)
        scaler = StandardScaler(inputCol="features", outputCol="scaled", withMean=True, withStd=True).fit(vec)
        k = max(1, min(k, len(inputs.kept)))
        pca = PCA(k=k, inputCol="scaled", outputCol="raw_pcs").fit(scaler.transform(vec))
        loadings = pca.pc.toArray()
        signs = [1.0 if loadings[np.argmax(np.abs(loadings[:, j])), j] > 0 else -1.0 for j in range(k)]
        return cls(inputs, scaler, pca, signs, k)

    def eigenvalues(self) -> np.ndarray:
        """Eigenvalues of the fitted components (variance shares times the column count)."""
        return np.asarray(self.pca.explainedVariance.toArray()) * len(self.inputs.kept)

    def transform(self, rows: DataFrame, keep: Sequence[str] = ("record_id", "label")) -> DataFrame:
        """Rows with ``pcs``: the signed component scores as a vector."""
        vec = self.inputs.vectors(rows, keep)
        flip = ElementwiseProduct(scalingVec=Vectors.dense(self.signs), inputCol="raw_pcs", outputCol="pcs")
        return flip.transform(self.pca.transform(self.scaler.transform(vec))).select(*keep, "pcs")


def long_scores(scored: DataFrame, col: str = "pcs") -> DataFrame:
    """One row per record and component (1-based)."""
    return scored.select("record_id", F.posexplode(vector_to_array(F.col(col))).alias("pos", "score")).select(
        "record_id", (F.col("pos") + 1).cast("int").alias("component"), "score")


def class_moments(df: DataFrame, col: str = "pcs", label: str = "label") -> dict[int, tuple]:
    """Per label: (n, mean vector, scatter matrix about the mean)."""
    def partial(batches):
        acc: dict[int, list] = {}
        for pdf in batches:
            x = np.stack(pdf[col].to_numpy()) if len(pdf) else None
            if x is None:
                continue
            for lab in np.unique(pdf[label].to_numpy()):
                xs = x[pdf[label].to_numpy() == lab]
                a = acc.setdefault(int(lab), [0, 0.0, 0.0])
                a[0] += len(xs)
                a[1] = a[1] + xs.sum(axis=0)
                a[2] = a[2] + xs.T @ xs
        for lab, (n, s, g) in acc.items():
            yield pd.DataFrame({"label": [lab], "n": [n], "s": [list(s)], "g": [list(np.ravel(g))]})

    arr = df.select(label, vector_to_array(F.col(col)).alias(col))
    parts = arr.mapInPandas(partial, "label int, n long, s array<double>, g array<double>")
    rows = parts.groupBy("label").agg(F.sum("n").alias("n"), Summarizer.sum(array_to_vector("s")).alias("s"),
                                      Summarizer.sum(array_to_vector("g")).alias("g")).collect()
    out = {}
    for r in rows:
        n = int(r["n"])
        s = r["s"].toArray()
        g = r["g"].toArray().reshape(len(s), len(s))
        mean = s / n
        out[int(r["label"])] = (n, mean, g - n * np.outer(mean, mean))
    return out


def _gaussian_scorer(params: dict, col: str):
    def run(batches):
        for pdf in batches:
            if not len(pdf):
                continue
            x = np.stack(pdf[col].to_numpy())
            logp = {}
            for lab, (prior, mean, inv, logdet) in params.items():
                d = x - mean
                logp[lab] = np.log(prior) - 0.5 * logdet - 0.5 * ((d @ inv) * d).sum(axis=1)
            if 1 not in logp or 0 not in logp:
                only_pos = 1.0 if 1 in logp else 0.0
                yield pd.DataFrame({"record_id": pdf["record_id"], "label": pdf["label"],
                                    "score": np.full(len(pdf), only_pos)})
                continue
            diff = np.clip(logp[0] - logp[1], -700, 700)
            yield pd.DataFrame({"record_id": pdf["record_id"], "label": pdf["label"],
                                "score": 1.0 / (1.0 + np.exp(diff))})
    return run


def _inverse(cov: np.ndarray) -> tuple[np.ndarray, float]:
    """Inverse and log-determinant of a covariance, small eigenvalues floored for stability."""
    vals, vecs = np.linalg.eigh((cov + cov.T) / 2)
    floor = 1e-9 * max(float(np.max(vals)) if len(vals) else 1.0, 1e-12)
    vals = np.maximum(vals, floor)
    return (vecs / vals) @ vecs.T, float(np.sum(np.log(vals)))


def discriminant_scores(train: DataFrame, test: DataFrame, quadratic: bool, col: str = "pcs") -> DataFrame:
    """Posterior probability of label 1 under Gaussian classes (shared or per-class covariance)."""
    mom = class_moments(train, col)
    total = sum(m[0] for m in mom.values())
    params = {}
    if quadratic:
        for lab, (n, mean, scatter) in mom.items():
            inv, logdet = _inverse(scatter / (n - 1))
            params[lab] = (n / total, mean, inv, logdet)
    else:
        pooled = sum(m[2] for m in mom.values()) / (total - 2)
        inv, logdet = _inverse(pooled)
        for lab, (n, mean, _) in mom.items():
            params[lab] = (n / total, mean, inv, logdet)
    arr = test.select("record_id", "label", vector_to_array(F.col(col)).alias(col))
    return arr.mapInPandas(_gaussian_scorer(params, col), "record_id long, label int, score double")
