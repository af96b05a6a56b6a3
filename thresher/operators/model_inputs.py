"""Model inputs for truck learners, fitted on training rows only.

Each feature becomes ln(1 + x) with gaps filled by its exact training median;
features constant on training rows are left out; the rest are assembled into
one ``features`` vector.  The fitted state is one number per feature.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.ml.feature import StandardScaler, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from thresher.operators.features import MedianFill
from thresher.operators.medians import log_medians


@dataclass
class LogMedianInputs:
    """Fitted log-and-median-fill preparation with the kept (non-constant) columns."""

    fill: MedianFill
    kept: list[str]

    @classmethod
    def fit(cls, train: DataFrame, features: Sequence[str]) -> LogMedianInputs:
        found = {r["feature"]: r for r in log_medians(train, features).collect()}
        fill = MedianFill({f: found[f]["median"] if f in found else None for f in features})
        return cls(fill, [f for f in features if f in found and found[f]["varies"]])

    def columns(self, rows: DataFrame, keep: Sequence[str] = ("record_id", "label")) -> DataFrame:
        return rows.select(*keep, *[self.fill.value(c).alias(c) for c in self.kept])

    def vectors(self, rows: DataFrame, keep: Sequence[str] = ("record_id", "label")) -> DataFrame:
        """Rows with the kept columns assembled into ``features``."""
        cols = self.columns(rows, keep)
        return VectorAssembler(inputCols=self.kept, outputCol="features").transform(cols).select(*keep, "features")


def by_core(rows: DataFrame) -> DataFrame:
    """Rows dealt evenly to as many tasks as there are cores.

    Each task of a forest hands on statistics of all nodes, so more tasks would only move more of them.
    """
    return rows.repartition(max(1, rows.sparkSession.sparkContext.defaultParallelism), "record_id")


def standardized(train_vec: DataFrame, *others: DataFrame, col: str = "features",
                 out: str = "scaled") -> list[DataFrame]:
    """Centres and scales by training mean and sample deviation (divisor n - 1)."""
    scaler = StandardScaler(inputCol=col, outputCol=out, withMean=True, withStd=True).fit(train_vec)
    return [scaler.transform(d) for d in (train_vec, *others)]


def positive_probability(col: str = "probability"):
    """Probability of the positive class from an MLlib probability vector."""
    return vector_to_array(F.col(col))[1]
