"""Reports over classifier scores and cross-validation results.

``model_scores`` holds one score per model, training sample and truck record;
``fold_metrics`` holds per-fold accuracy and kappa of tuning studies.  The
``*_SQL`` constants restate each report in plain SQL as an independent check.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from thresher.operators import metrics as M
from thresher.operators.profile import feature_values
from thresher.sources.trucks import load_trucks


def _scores(spark: SparkSession, data_dir: str) -> DataFrame:
    return M.distinct_scores(spark.read.parquet(os.path.join(data_dir, "model_scores.parquet")))


# Distinct scored rows with a score, for the checks below.
SCORES_CTE = """
WITH s AS (SELECT DISTINCT * FROM model_scores WHERE score IS NOT NULL)
"""


def confusion_counts(spark: SparkSession, data_dir: str, threshold: float = 0.5) -> DataFrame:
    """tn, fn, fp, tp of every model, sample and split at ``score >= threshold``."""
    return M.confusion_counts(_scores(spark, data_dir), threshold=threshold)


CONFUSION_COUNTS_SQL = SCORES_CTE + """
SELECT model_name, resample, split,
       count(*) FILTER (WHERE label = 0 AND score < 0.5) AS tn,
       count(*) FILTER (WHERE label = 1 AND score < 0.5) AS fn,
       count(*) FILTER (WHERE label = 0 AND score >= 0.5) AS fp,
       count(*) FILTER (WHERE label = 1 AND score >= 0.5) AS tp
FROM s GROUP BY ALL
"""


def classification_metrics(spark: SparkSession, data_dir: str, threshold: float = 0.5) -> DataFrame:
    """Accuracy, error rate, precision, recall and npv per model, sample and split."""
    counts = M.with_rates(M.confusion_counts(_scores(spark, data_dir), threshold=threshold))
    return counts.select(*M.SCORE_GROUPS, "accuracy", "error_rate", "precision", "recall", "npv")


CLASSIFICATION_METRICS_SQL = "WITH c AS (" + CONFUSION_COUNTS_SQL + """)
SELECT model_name, resample, split,
       (tn + tp) / (tn + fn + fp + tp) AS accuracy, (fn + fp) / (tn + fn + fp + tp) AS error_rate,
       CASE WHEN tp + fp > 0 THEN tp / (tp + fp) END AS precision,
       CASE WHEN tp + fn > 0 THEN tp / (tp + fn) END AS recall,
       CASE WHEN tn + fn > 0 THEN tn / (tn + fn) END AS npv
FROM c
"""


def confusion_report(spark: SparkSession, data_dir: str, threshold: float = 0.5) -> DataFrame:
    """Kappa, sensitivity, specificity, prevalence and balanced accuracy per group."""
    counts = M.with_agreement(M.confusion_counts(_scores(spark, data_dir), threshold=threshold))
    return counts.select(*M.SCORE_GROUPS, "kappa", "sensitivity", "specificity", "prevalence",
                         "balanced_accuracy")


CONFUSION_REPORT_SQL = "WITH c AS (" + CONFUSION_COUNTS_SQL + """),
r AS (SELECT *, tn + fn + fp + tp AS n,
             ((tp + fp) * (tp + fn) + (tn + fn) * (tn + fp)) / ((tn + fn + fp + tp) * (tn + fn + fp + tp)) AS pe,
             (tn + tp) / (tn + fn + fp + tp) AS po,
             CASE WHEN tp + fn > 0 THEN tp / (tp + fn) END AS sensitivity,
             CASE WHEN tn + fp > 0 THEN tn / (tn + fp) END AS specificity
      FROM c)
SELECT model_name, resample, split, CASE WHEN pe <> 1 THEN (po - pe) / (1 - pe) END AS kappa,
       sensitivity, specificity, (tp + fn) / n AS prevalence, (sensitivity + specificity) / 2 AS balanced_accuracy
FROM r
"""


def misclassification_cost(spark: SparkSession, data_dir: str, threshold: float = 0.5) -> DataFrame:
    """10 per false alarm plus 500 per missed failure, per model, sample and split."""
    counts = M.confusion_counts(_scores(spark, data_dir), threshold=threshold)
    return counts.select(*M.SCORE_GROUPS, "fp", "fn", M.cost(F.col("fp"), F.col("fn")).alias("cost"))


MISCLASSIFICATION_COST_SQL = "WITH c AS (" + CONFUSION_COUNTS_SQL + """)
SELECT model_name, resample, split, fp, fn, 10 * fp + 500 * fn AS cost FROM c
"""


def cost_curve(spark: SparkSession, data_dir: str, steps: int = 50000) -> DataFrame:
    """Cost at every threshold k / steps, k = 0..steps, per model, sample and split."""
    sweep = M.threshold_sweep(_scores(spark, data_dir), M.SCORE_GROUPS, steps)
    return sweep.select(*M.SCORE_GROUPS, "k", "threshold", "fp", "fn", "cost")


COST_CURVE_SQL = SCORES_CTE + """,
g AS (SELECT model_name, resample, split, count(*) FILTER (WHERE label = 0) AS negatives FROM s GROUP BY ALL),
ev AS (
  SELECT model_name, resample, split, score AS v, 0 AS is_t, label, NULL AS k FROM s
  UNION ALL
  SELECT model_name, resample, split, r.k / 50000, 1, NULL, r.k FROM g, range(0, 50001) AS r(k)),
run AS (
  SELECT *, sum(CASE WHEN is_t = 0 AND label = 0 THEN 1 ELSE 0 END) OVER w AS neg_below,
            sum(CASE WHEN is_t = 0 AND label = 1 THEN 1 ELSE 0 END) OVER w AS pos_below
  FROM ev
  WINDOW w AS (PARTITION BY model_name, resample, split ORDER BY v, is_t DESC
               ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW))
SELECT run.model_name, run.resample, run.split, CAST(k AS INTEGER) AS k, v AS threshold,
       g.negatives - neg_below AS fp, pos_below AS fn, 10 * (g.negatives - neg_below) + 500 * pos_below AS cost
FROM run JOIN g USING (model_name, resample, split) WHERE is_t = 1
"""


def best_threshold(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cheapest threshold among 0.001..0.200 on training scores, per model and sample."""
    train = _scores(spark, data_dir).filter(F.col("split") == "train")
    sweep = M.threshold_sweep(train, ["model_name", "resample"], 1000, 1, 200)
    return M.cheapest_threshold(sweep, ["model_name", "resample"])


BEST_THRESHOLD_SQL = SCORES_CTE + """,
k AS (SELECT r.k / 1000 AS threshold FROM range(1, 201) AS r(k)),
c AS (SELECT model_name, resample, threshold,
             10 * count(*) FILTER (WHERE label = 0 AND score >= threshold)
             + 500 * count(*) FILTER (WHERE label = 1 AND score < threshold) AS cost
      FROM s, k WHERE split = 'train' GROUP BY ALL)
SELECT model_name, resample, arg_min(threshold, (cost, threshold)) AS threshold, min(cost) AS cost
FROM c GROUP BY ALL
"""


def squared_error(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows, half sum of squared errors and mean squared error per model, sample and split."""
    return M.squared_error(_scores(spark, data_dir))


SQUARED_ERROR_SQL = SCORES_CTE + """
SELECT model_name, resample, split, count(*) AS n, sum((score - label) ^ 2) / 2 AS half_sse,
       avg((score - label) ^ 2) AS mse
FROM s GROUP BY ALL
"""


def threshold_transfer_cost(spark: SparkSession, data_dir: str) -> DataFrame:
    """Threshold picked on training scores, then test counts, cost and cost rank.

    Models trained on the original sample get the cheapest of 0.01..0.40 on
    their training scores; rebalanced samples use 0.5.
    """
    scores = _scores(spark, data_dir)
    keys = ["model_name", "resample"]
    train_orig = scores.filter((F.col("split") == "train") & (F.col("resample") == "original"))
    picked = M.cheapest_threshold(M.threshold_sweep(train_orig, keys, 100, 1, 40), keys)
    present = scores.select(*keys).distinct()
    thresholds = (present.join(picked.select(*keys, "threshold"), keys, "left")
                  .withColumn("threshold", F.when(F.col("resample") == "original", F.col("threshold"))
                              .otherwise(F.lit(0.5))))
    test = scores.filter(F.col("split") == "test").join(thresholds, keys)
    counts = M.confusion_counts(test, keys, pred=M.flag(F.col("score"), F.col("threshold")))
    out = (thresholds.join(counts, keys, "left")
           .select(*keys, "threshold", *[F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c)
                                         for c in ("tn", "fn", "fp", "tp")])
           .withColumn("cost", M.cost(F.col("fp"), F.col("fn"))))
    return out.withColumn("rank", F.dense_rank().over(Window.orderBy("cost")).cast("int"))


THRESHOLD_TRANSFER_COST_SQL = SCORES_CTE + """,
k AS (SELECT r.k / 100 AS t FROM range(1, 41) AS r(k)),
c AS (SELECT model_name, resample, t,
             10 * count(*) FILTER (WHERE label = 0 AND score >= t)
             + 500 * count(*) FILTER (WHERE label = 1 AND score < t) AS cost
      FROM s, k WHERE split = 'train' AND resample = 'original' GROUP BY ALL),
b AS (SELECT model_name, resample, arg_min(t, (cost, t)) AS t FROM c GROUP BY ALL),
p AS (SELECT DISTINCT model_name, resample FROM s),
th AS (SELECT p.model_name, p.resample, CASE WHEN p.resample = 'original' THEN b.t ELSE 0.5 END AS threshold
       FROM p LEFT JOIN b USING (model_name, resample)),
cnt AS (SELECT th.model_name, th.resample, th.threshold,
               count(s.score) FILTER (WHERE s.label = 0 AND s.score < th.threshold) AS tn,
               count(s.score) FILTER (WHERE s.label = 1 AND s.score < th.threshold) AS fn,
               count(s.score) FILTER (WHERE s.label = 0 AND s.score >= th.threshold) AS fp,
               count(s.score) FILTER (WHERE s.label = 1 AND s.score >= th.threshold) AS tp
        FROM th LEFT JOIN s ON s.model_name = th.model_name AND s.resample = th.resample AND s.split = 'test'
        GROUP BY ALL)
SELECT *, 10 * fp + 500 * fn AS cost, CAST(dense_rank() OVER (ORDER BY 10 * fp + 500 * fn) AS INTEGER) AS rank
FROM cnt
"""


def resample_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Min, quartiles, mean, max and missing count of fold accuracy and kappa."""
    return M.resample_summary(spark.read.parquet(os.path.join(data_dir, "fold_metrics.parquet")))


RESAMPLE_SUMMARY_SQL = """
WITH f AS (SELECT DISTINCT * FROM fold_metrics),
l AS (SELECT study_id, model_name, 'accuracy' AS metric, accuracy AS value FROM f
      UNION ALL SELECT study_id, model_name, 'kappa', kappa FROM f)
SELECT study_id, model_name, metric, count(*) AS n, count(*) - count(value) AS missing,
       min(value) AS min, quantile_cont(value, 0.25) AS q1, quantile_cont(value, 0.5) AS median,
       avg(value) AS mean, quantile_cont(value, 0.75) AS q3, max(value) AS max
FROM l GROUP BY ALL
"""


def model_correlation(spark: SparkSession, data_dir: str, cutoff: float = 0.75) -> DataFrame:
    """Correlation of per-fold accuracy between model pairs of each study."""
    return M.model_correlation(spark.read.parquet(os.path.join(data_dir, "fold_metrics.parquet")), cutoff)


MODEL_CORRELATION_SQL = """
WITH f AS (SELECT DISTINCT * FROM fold_metrics),
p AS (SELECT a.study_id, a.model_name AS model_a, b.model_name AS model_b, a.accuracy AS x, b.accuracy AS y
      FROM f a JOIN f b ON a.study_id = b.study_id AND a.rep = b.rep AND a.fold = b.fold
      AND a.model_name < b.model_name)
SELECT study_id, model_a, model_b, count(*) AS n,
       CASE WHEN count(*) >= 2 AND var_samp(x) > 0 AND var_samp(y) > 0 THEN corr(x, y) END AS r,
       coalesce(CASE WHEN count(*) >= 2 AND var_samp(x) > 0 AND var_samp(y) > 0 THEN corr(x, y) END > 0.75, false)
         AS redundant
FROM p GROUP BY ALL
"""


def auc_importance(spark: SparkSession, data_dir: str, top: int = 20) -> DataFrame:
    """Top truck features by rescaled model-free ROC area against failure."""
    train, cat = load_trucks(spark, os.path.join(data_dir, "truck_records.parquet"),
                             os.path.join(data_dir, "feature_catalog.parquet"), train_only=True)
    auc = M.auc_by_feature(feature_values(train, cat.features))
    scored = auc.withColumn("raw", F.greatest(F.col("auc"), F.lit(1.0) - F.col("auc")))
    return M.top_by_rescaled(scored, "raw", top).select("feature", "auc", "importance", "rank")
