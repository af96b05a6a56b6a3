"""Sampling jobs: same draws as SQL, stated laws, and independence from partitioning."""

from __future__ import annotations

import math

import pytest
from pyspark.sql import functions as F

from tests.conftest import assert_same, duck_for
from thresher.operators import sampling as S
from thresher.plans import truck_sampling as TS

CASES = [
    (TS.sample_records, TS.SAMPLE_RECORDS_SQL),
    (TS.oversample_minority, TS.OVERSAMPLE_MINORITY_SQL),
    (TS.undersample_majority, TS.UNDERSAMPLE_MAJORITY_SQL),
    (TS.stratified_split, TS.STRATIFIED_SPLIT_SQL),
    (TS.assign_folds, TS.ASSIGN_FOLDS_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, sf_dir, duck, job, sql):
    assert_same(job(spark, sf_dir), duck, sql)


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql_on_odd_rows(spark, odd_dir, job, sql):
    assert_same(job(spark, odd_dir), duck_for(odd_dir), sql)


def _synthetic(spark, n=20000, pos_every=37):
    return spark.range(n).select(F.col("id").alias("record_id"),
                                 (F.col("id") % pos_every == 0).cast("int").alias("label"))


def test_partitioning_does_not_change_draws(spark):
    df = _synthetic(spark)
    a = S.stratified_split(df, 0.4, "7").select("record_id", "part")
    b = S.stratified_split(df.repartition(13), 0.4, "7").select("record_id", "part")
    assert a.exceptAll(b).count() == 0
    f1 = S.assign_folds(df, 5, 2, "7")
    f2 = S.assign_folds(df.repartition(5), 5, 2, "7")
    assert f1.exceptAll(f2).count() == 0


def test_split_and_fold_laws(spark):
    df = _synthetic(spark)
    split = S.stratified_split(df, 0.4, "3")
    counts = {(r["label"], r["part"]): r["count"] for r in split.groupBy("label", "part").count().collect()}
    for lab in (0, 1):
        n = counts[(lab, "fit")] + counts[(lab, "valid")]
        assert counts[(lab, "fit")] == math.ceil(0.4 * n)
    folds = S.assign_folds(df, 5, 3, "3")
    sizes = folds.groupBy("rep", "label", "fold").count().groupBy("rep", "label").agg(
        (F.max("count") - F.min("count")).alias("spread")).collect()
    assert all(r["spread"] <= 1 for r in sizes)
    assert folds.groupBy("record_id", "rep").count().filter("count > 1").count() == 0


def test_rebalancing_bounds(spark):
    df = _synthetic(spark)
    P = df.filter("label = 1").count()
    N = df.count() - P
    over = S.oversample(df, 0.5, "5")
    c = N / P
    got = over.filter("label = 1").count()
    assert abs(got - c * P) <= 4 * math.sqrt(P) + 1
    under = S.undersample(df, 0.5, "5")
    q = P / N
    kept = under.filter("label = 0").count()
    assert abs(kept - q * N) <= 4 * math.sqrt(N * q * (1 - q)) + 1
    assert under.filter("label = 1").count() == P


def test_sample_exact_size(spark):
    df = _synthetic(spark, 500)
    assert S.sample_n(df, 2000, "1").count() == 500
    assert S.sample_n(df, 100, "1").select("record_id").distinct().count() == 100
