"""Score and fold reports against independent SQL, plus hand-checked cases."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from tests.conftest import assert_same, duck_for
from thresher.operators import metrics as M
from thresher.plans import score_reports as SR

CASES = [
    (SR.confusion_counts, SR.CONFUSION_COUNTS_SQL),
    (SR.classification_metrics, SR.CLASSIFICATION_METRICS_SQL),
    (SR.confusion_report, SR.CONFUSION_REPORT_SQL),
    (SR.misclassification_cost, SR.MISCLASSIFICATION_COST_SQL),
    (SR.best_threshold, SR.BEST_THRESHOLD_SQL),
    (SR.squared_error, SR.SQUARED_ERROR_SQL),
    (SR.threshold_transfer_cost, SR.THRESHOLD_TRANSFER_COST_SQL),
    (SR.resample_summary, SR.RESAMPLE_SUMMARY_SQL),
    (SR.model_correlation, SR.MODEL_CORRELATION_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, sf_dir, duck, job, sql):
    assert_same(job(spark, sf_dir), duck, sql)


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql_on_odd_rows(spark, odd_dir, job, sql):
    assert_same(job(spark, odd_dir), duck_for(odd_dir), sql)


def test_cost_curve_matches_sql(spark, sf_dir, duck):
    assert_same(SR.cost_curve(spark, sf_dir), duck, SR.COST_CURVE_SQL)


def _toy(spark):
    rows = [(1, 0.1, 0), (2, 0.2, 1), (3, 0.3, 0), (4, 0.9, 1)]
    return spark.createDataFrame(rows, "record_id long, score double, label int").withColumn("g", F.lit("a"))


def test_sweep_hand_case(spark):
    sweep = M.threshold_sweep(_toy(spark), ["g"], 10, 1, 3).orderBy("k").collect()
    assert [r["cost"] for r in sweep] == [20, 10, 510]
    best = M.cheapest_threshold(M.threshold_sweep(_toy(spark), ["g"], 10, 1, 3), ["g"]).first()
    assert best["threshold"] == pytest.approx(0.2) and best["cost"] == 10


def test_rates_hand_case(spark):
    counts = spark.createDataFrame([(11766, 2282, 669, 1564)], "tn long, fn long, fp long, tp long")
    r = M.with_rates(counts).first()
    assert round(r["error_rate"], 4) == 0.1813
    assert round(r["precision"], 4) == 0.7004
    assert round(r["recall"], 4) == 0.4067
    c = counts.select(M.cost(F.lit(647), F.lit(18)).alias("c")).first()["c"]
    assert c == 15470


def test_grid_index_is_exact(spark):
    vals = [k / 50000 for k in range(0, 50001, 997)] + [-0.5, 1.5, 0.3]
    df = spark.createDataFrame([(v,) for v in vals], "score double")
    for r in df.select("score", M.grid_index(F.col("score"), 50000).alias("k")).collect():
        s, k = r["score"], r["k"]
        if s < 0:
            assert k == -1
        else:
            assert k / 50000 <= s and (k == 50000 or (k + 1) / 50000 > s)


def test_auc_hand_case(spark):
    long = spark.createDataFrame([("f", 1.0, 0), ("f", 2.0, 0), ("f", 2.0, 1), ("f", 3.0, 1)],
                                 "feature string, value double, label int")
    assert M.auc_by_feature(long).first()["auc"] == pytest.approx(0.875)
