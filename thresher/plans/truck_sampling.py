"""Sampling jobs over distinct clean training trucks.

Draws are keyed by seed and ``record_id`` (see :mod:`thresher.functions.random`),
so the ``*_SQL`` constants can state the very same draws in plain SQL:
``u(seed, id)`` is the first eight hex digits of md5(seed ':' id) over 2^32.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from thresher.operators import sampling as S
from thresher.sources.trucks import load_trucks

DEFAULT_SEED = "42"


def _train(spark: SparkSession, data_dir: str) -> DataFrame:
    rows, _ = load_trucks(spark, os.path.join(data_dir, "truck_records.parquet"),
                          os.path.join(data_dir, "feature_catalog.parquet"), train_only=True)
    return rows.select("record_id", "label")


TRAIN_LABELS_CTE = """
WITH d AS (SELECT DISTINCT * FROM truck_records),
tr AS (SELECT record_id, CASE WHEN lower(trim(class)) = 'pos' THEN 1 ELSE 0 END AS label
       FROM d WHERE split = 'train' AND lower(trim(class)) IN ('neg', 'pos'))
"""


def sample_records(spark: SparkSession, data_dir: str, n: int = 2000, seed: str = DEFAULT_SEED) -> DataFrame:
    """Exactly min(n, rows) distinct training trucks drawn without replacement."""
    return S.sample_n(_train(spark, data_dir), n, seed)


SAMPLE_RECORDS_SQL = TRAIN_LABELS_CTE + """
SELECT record_id, label FROM tr
ORDER BY CAST(('0x' || substr(md5(concat_ws(':', 'sample:42', CAST(record_id AS VARCHAR))), 1, 8)) AS BIGINT),
         record_id
LIMIT 2000
"""


def oversample_minority(spark: SparkSession, data_dir: str, p: float = 0.5,
                        seed: str = DEFAULT_SEED) -> DataFrame:
    """Failing trucks repeated until they are about ``p`` of the training sample."""
    return S.oversample(_train(spark, data_dir), p, seed).select("record_id", "label", "copy")


OVERSAMPLE_MINORITY_SQL = TRAIN_LABELS_CTE + """,
c AS (SELECT count(*) FILTER (WHERE label = 1) AS P, count(*) FILTER (WHERE label = 0) AS N FROM tr),
k AS (SELECT tr.*, CASE WHEN label = 0 THEN 1
        ELSE CAST(floor(N / P) AS INTEGER)
             + CASE WHEN CAST(('0x' || substr(md5(concat_ws(':', 'oversample:42', CAST(record_id AS VARCHAR))), 1, 8))
                              AS BIGINT) / 4294967296.0 < N / P - floor(N / P) THEN 1 ELSE 0 END END AS copies
      FROM tr, c WHERE c.P > 0 OR label = 0)
SELECT record_id, label, CAST(g.copy AS INTEGER) AS copy FROM k, LATERAL (SELECT unnest(range(1, copies + 1)) AS copy) g
"""


def undersample_majority(spark: SparkSession, data_dir: str, p: float = 0.5,
                         seed: str = DEFAULT_SEED) -> DataFrame:
    """Healthy trucks thinned so that failing trucks are about ``p`` of the sample."""
    return S.undersample(_train(spark, data_dir), p, seed).select("record_id", "label")


UNDERSAMPLE_MAJORITY_SQL = TRAIN_LABELS_CTE + """,
c AS (SELECT count(*) FILTER (WHERE label = 1) AS P, count(*) FILTER (WHERE label = 0) AS N FROM tr)
SELECT record_id, label FROM tr, c
WHERE label = 1 OR CAST(('0x' || substr(md5(concat_ws(':', 'undersample:42', CAST(record_id AS VARCHAR))), 1, 8))
                        AS BIGINT) / 4294967296.0 < least(1.0, P / N)
"""


def stratified_split(spark: SparkSession, data_dir: str, p: float = 0.4, seed: str = DEFAULT_SEED) -> DataFrame:
    """A 40 percent fitting part and a validation remainder, exact per class."""
    return S.stratified_split(_train(spark, data_dir), p, seed).select("record_id", "label", "part")


STRATIFIED_SPLIT_SQL = TRAIN_LABELS_CTE + """,
r AS (SELECT *, row_number() OVER (PARTITION BY label ORDER BY
        CAST(('0x' || substr(md5(concat_ws(':', 'split:42', CAST(record_id AS VARCHAR))), 1, 8)) AS BIGINT),
        record_id) AS rk, count(*) OVER (PARTITION BY label) AS n FROM tr)
SELECT record_id, label, CASE WHEN rk <= ceil(0.4 * n) THEN 'fit' ELSE 'valid' END AS part FROM r
"""


def assign_folds(spark: SparkSession, data_dir: str, k: int = 5, repeats: int = 3,
                 seed: str = DEFAULT_SEED) -> DataFrame:
    """Repeated stratified folds: one fold per training record and repeat."""
    return S.assign_folds(_train(spark, data_dir), k, repeats, seed).select("record_id", "rep", "fold")


ASSIGN_FOLDS_SQL = TRAIN_LABELS_CTE + """,
rr AS (SELECT tr.*, CAST(r.rep AS INTEGER) AS rep FROM tr, range(1, 4) AS r(rep)),
r AS (SELECT *, row_number() OVER (PARTITION BY rep, label ORDER BY
        CAST(('0x' || substr(md5(concat_ws(':', 'folds:42:' || CAST(rep AS VARCHAR), CAST(record_id AS VARCHAR))), 1, 8))
             AS BIGINT), record_id) AS rk FROM rr)
SELECT record_id, rep, CAST((rk - 1) % 5 + 1 AS INTEGER) AS fold FROM r
"""
