"""Association jobs over truck training rows: correlations, screens and densities."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from thresher.operators import association as A
from thresher.operators import profile as P
from thresher.operators.features import log1p_value
from thresher.session import run_dir
from thresher.sources.trucks import load_trucks


def _train(spark: SparkSession, data_dir: str):
    return load_trucks(spark, os.path.join(data_dir, "truck_records.parquet"),
                       os.path.join(data_dir, "feature_catalog.parquet"), train_only=True)


def pairwise_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pearson correlation of every pair of counters, each over rows where both are present."""
    train, cat = _train(spark, data_dir)
    return A.pairwise_correlation(spark, train, cat.counters)


# Pairwise-complete correlations of counters on training rows, for the checks below.
PAIRWISE_CORRELATION_SQL = """
WITH d AS (SELECT DISTINCT * FROM truck_records),
tr AS (SELECT * FROM d WHERE split = 'train' AND lower(trim(class)) IN ('neg', 'pos')),
lf AS (SELECT record_id, feature, CAST(value AS DOUBLE) AS value
       FROM tr UNPIVOT (value FOR feature IN (COLUMNS(* EXCLUDE (record_id, split, class, truck_id))))
       WHERE feature IN (SELECT feature FROM feature_catalog WHERE kind = 'counter')),
names AS (SELECT feature FROM feature_catalog WHERE kind = 'counter'),
pairs AS (SELECT a.feature AS x, b.feature AS y FROM names a JOIN names b ON a.feature < b.feature),
j AS (SELECT a.feature AS x, b.feature AS y, a.value AS vx, b.value AS vy
      FROM lf a JOIN lf b ON a.record_id = b.record_id AND a.feature < b.feature),
s AS (SELECT x, y, count(*) AS n,
             CASE WHEN count(*) >= 2 AND var_samp(vx) > 0 AND var_samp(vy) > 0
                  THEN least(greatest(corr(vx, vy), -1), 1) END AS r
      FROM j GROUP BY x, y)
SELECT pairs.x, pairs.y, coalesce(s.n, 0) AS n, s.r FROM pairs LEFT JOIN s USING (x, y)
"""


def correlated_pairs(spark: SparkSession, data_dir: str, cutoff: float = 0.95) -> DataFrame:
    """Counter pairs whose pairwise correlation exceeds ``cutoff`` in absolute value."""
    return A.correlated_pairs(pairwise_correlation(spark, data_dir), cutoff)


CORRELATED_PAIRS_SQL = "SELECT x, y, r FROM (" + PAIRWISE_CORRELATION_SQL + ") WHERE abs(r) > 0.95"


def drop_correlated(spark: SparkSession, data_dir: str, cutoff: float = 0.95) -> DataFrame:
    """Counters to drop so that no remaining pair is correlated above ``cutoff``."""
    return A.drop_correlated(spark, pairwise_correlation(spark, data_dir), cutoff)


def indicator_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Phi between each feature's missing indicator and the failure label."""
    train, cat = _train(spark, data_dir)
    return A.indicator_correlation(P.feature_values(train, cat.features))


INDICATOR_CORRELATION_SQL = """
WITH d AS (SELECT DISTINCT * FROM truck_records),
tr AS (SELECT *, CASE WHEN lower(trim(class)) = 'pos' THEN 1.0 ELSE 0.0 END AS label
       FROM d WHERE split = 'train' AND lower(trim(class)) IN ('neg', 'pos')),
lf AS (SELECT label, feature, CASE WHEN value IS NULL THEN 1.0 ELSE 0.0 END AS flag
       FROM tr UNPIVOT INCLUDE NULLS (value FOR feature IN (COLUMNS(* EXCLUDE (record_id, split, class, truck_id, label))))
       WHERE feature IN (SELECT feature FROM feature_catalog))
SELECT feature, CAST(sum(flag) AS BIGINT) AS missing,
       CASE WHEN var_samp(flag) > 0 AND var_samp(label) > 0 THEN corr(flag, label) END AS phi
FROM lf GROUP BY feature
"""


def export_correlation_matrix(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Writes the square correlation matrix of the screened counters as CSV and returns it.

    Screened counters are those not flagged by the low-information screen.
    """
    train, cat = _train(spark, data_dir)
    flagged = {r["feature"] for r in P.low_information_columns(train, cat.counters).collect()}
    kept = [c for c in cat.counters if c not in flagged]
    square = A.correlation_square(spark, A.pairwise_correlation(spark, train, kept))
    out = out_dir or run_dir(spark, "export_correlation_matrix")
    square.coalesce(1).write.mode("overwrite").option("header", True).csv(out)
    return spark.read.option("header", True).option("inferSchema", True).csv(out)


def _logged(spark: SparkSession, data_dir: str, feature: str) -> DataFrame:
    train, _ = _train(spark, data_dir)
    return train.select("label", log1p_value(F.col(feature)).alias("x"))


def kernel_density(spark: SparkSession, data_dir: str, feature: str = "ci_000", points: int = 512) -> DataFrame:
    """Gaussian density of ln(1 + feature) per label on a 512-point grid."""
    return A.kernel_density(_logged(spark, data_dir, feature), points)


def approx_kernel_density(spark: SparkSession, data_dir: str, feature: str = "ci_000",
                          points: int = 512, bins_per_bandwidth: int = 200) -> DataFrame:
    """The same density from values pre-binned at 1/200 of the bandwidth."""
    return A.kernel_density(_logged(spark, data_dir, feature), points, bins_per_bandwidth)
