"""Masked cross-product matrices over many columns in one distributed pass.

All-pairs statistics with pairwise-complete rows (correlations where both
columns are present, rows where two columns are missing together) would need
every row to emit one record per column pair in a SQL plan.  Instead each
partition multiplies its Arrow batches as NumPy matrices and emits one partial
row per column; Spark then sums the partials per column with ``Summarizer``.
Only the d x d results reach the driver, whatever the number of rows.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.ml.functions import array_to_vector
from pyspark.ml.stat import Summarizer
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Relative size below which a centred sum of squares counts as zero.
CONSTANT_TOLERANCE = 1e-12


@dataclass
class MaskedMoments:
    """Sums over rows, indexed [i, j] for columns i and j.

    ``both[i, j]``: rows where both are present; ``sx[i, j]``: sum of shifted
    x_i where both are present; ``sxx[i, j]``: the same for x_i squared;
    ``sxy[i, j]``: sum of shifted x_i * x_j; ``null_both[i, j]``: rows where
    both are null; ``rows``: all rows.
    """

    columns: list[str]
    both: np.ndarray
    sx: np.ndarray
    sxx: np.ndarray
    sxy: np.ndarray
    null_both: np.ndarray
    rows: int

    def correlation(self) -> np.ndarray:
        """Pairwise-complete Pearson correlation; NaN where undefined."""
        n = self.both
        with np.errstate(divide="ignore", invalid="ignore"):
            mx = self.sx / n
            my = self.sx.T / n
            cov = self.sxy - n * mx * my
            vx = self.sxx - n * mx * mx
            vy = self.sxx.T - n * my * my
            const_x = vx <= CONSTANT_TOLERANCE * np.maximum(self.sxx, 1e-300)
            const_y = vy <= CONSTANT_TOLERANCE * np.maximum(self.sxx.T, 1e-300)
            r = cov / np.sqrt(vx * vy)
        r = np.clip(r, -1.0, 1.0)
        r[(n < 2) | const_x | const_y] = np.nan
        return r


def _partials(columns: Sequence[str], shift: np.ndarray):
    d = len(columns)
    cols = list(columns)

    def run(batches):
        both = np.zeros((d, d))
        sx = np.zeros((d, d))
        sxx = np.zeros((d, d))
        sxy = np.zeros((d, d))
        nb = np.zeros((d, d))
        seen = 0
        for pdf in batches:
            x = pdf[cols].to_numpy(dtype=float, na_value=np.nan)
            present = ~np.isnan(x)
            p = present.astype(float)
            m = 1.0 - p
            x0 = np.where(present, x - shift, 0.0)
            both += p.T @ p
            sx += x0.T @ p
            sxx += (x0 * x0).T @ p
            sxy += x0.T @ x0
            nb += m.T @ m
            seen += len(pdf)
        if seen == 0:
            return
        stats = np.concatenate([both, sx, sxx, sxy, nb], axis=1)
        yield pd.DataFrame({"i": np.arange(d, dtype=np.int32),
                            "rows": np.full(d, seen, dtype=np.int64),
                            "stats": list(stats)})

    return run


def masked_moments(df: DataFrame, columns: Sequence[str]) -> MaskedMoments:
    """Computes :class:`MaskedMoments` of ``columns`` over all rows of ``df``.

    Values are shifted by their column mean first (one cheap aggregate) to
    keep sums of squares well conditioned.
    """
    cols = list(columns)
    d = len(cols)
    means = df.agg(*[F.avg(F.col(c)).alias(f"m{i}") for i, c in enumerate(cols)]).first()
    shift = np.array([means[f"m{i}"] if means[f"m{i}"] is not None else 0.0 for i in range(d)])
    data = df.select(*[F.col(c).cast("double").alias(c) for c in cols])
    partial = data.mapInPandas(_partials(cols, shift), "i int, rows long, stats array<double>")
    summed = (
        partial.groupBy("i")
        .agg(Summarizer.sum(array_to_vector("stats")).alias("s"), F.sum("rows").alias("rows"))
        .collect()
    )
    mats = np.zeros((d, 5 * d))
    rows = 0
    for r in summed:
        mats[r["i"]] = r["s"].toArray()
        rows = int(r["rows"])
    both, sx, sxx, sxy, nb = (mats[:, k * d:(k + 1) * d] for k in range(5))
    return MaskedMoments(cols, both, sx, sxx, sxy, nb, rows)
