"""Neighbours against a plain search, and laws of folds, stacks and comparisons."""

from __future__ import annotations

import tracemalloc

import numpy as np
import pyarrow as pa
import pytest
from pyspark.ml.functions import array_to_vector
from pyspark.sql import functions as F

from thresher.operators import model_lists as L
from thresher.operators import sampling as S
from thresher.operators.model_inputs import by_core
from thresher.plans import truck_ensembles as T


def vectors(spark, points, labels, first=0):
    rows = [(first + i, int(y), [float(v) for v in x]) for i, (x, y) in enumerate(zip(points, labels))]
    return spark.createDataFrame(rows, "record_id long, label int, x array<double>").select("record_id", "label", array_to_vector("x").alias("features"))


def test_out_of_fold_models_never_saw_a_row(spark, tmp_path):
    """A learner that reports whether it saw the row."""
    rows = vectors(spark, np.zeros((60, 2)), np.arange(60) % 2)
    dealt = S.assign_folds(rows, 5, 2).persist()
    seen = lambda fit, test: test.join(fit.select("record_id", F.lit(1.0).alias("saw")), "record_id", "left").select("record_id", "label", F.coalesce("saw", F.lit(0.0)).alias("score"))
    scores = L.out_of_fold(dealt, {"a": seen, "b": seen}, str(tmp_path / "scores"))
    assert scores.agg(F.max("score")).first()[0] == 0
    assert scores.groupBy("model_name", "record_id", "rep").count().filter("count = 1").count() == 240
    dealt.unpersist()


def test_stack(spark, sf_dir, tmp_path):
    scored = T.truck_stack_study(spark, sf_dir, str(tmp_path / "run")).persist()
    assert scored.count() == scored.select("record_id").distinct().count() > 0
    assert scored.filter("score < 0 OR score > 1 OR flagged <> int(score >= 0.5)").count() == 0
    cost = scored.agg(F.sum(F.when(F.col("flagged") > F.col("label"), 10).when(F.col("flagged") < F.col("label"), 500).otherwise(0))).first()[0]
    assert cost < 500 * scored.filter("label = 1").count()
    folds = spark.read.parquet(str(tmp_path / "run/folds"))
    held_out = spark.read.parquet(*[str(p) for p in (tmp_path / "run/out_of_fold").iterdir()])
    assert held_out.groupBy("model_name").count().filter(f"count <> {folds.count()}").count() == 0
    assert held_out.groupBy("record_id", "rep").agg(F.count_distinct("fold").alias("n")).filter("n > 1").count() == 0
    scored.unpersist()


def test_random_search(spark, sf_dir):
    rows = T.random_search(spark, sf_dir, settings=2, trees=3).collect()
    assert len({r["mtry"] for r in rows}) == 2 and sum(r["best"] for r in rows) == 1
    assert all(0 <= r["accuracy"] <= 1 and -1 <= r["kappa"] <= 1 for r in rows)


def test_comparison_counts_every_test_truck(spark, sf_dir):
    rows = T.resampled_model_comparison(spark, sf_dir).collect()
    assert len(rows) == 18 and len({r["tn"] + r["fn"] + r["fp"] + r["tp"] for r in rows}) == 1
    assert all(r["cost"] == 10 * r["fp"] + 500 * r["fn"] for r in rows) and min(r["rank"] for r in rows) == 1
    assert all(r["threshold"] == 0.5 for r in rows if r["resample"] != "original")


def test_forests_grow_in_as_many_tasks_as_cores(spark):
    """However many parts a table has, and none of its rows is lost."""
    rows = vectors(spark, np.zeros((300, 2)), np.arange(300) % 2).repartition(50)
    dealt = by_core(rows)
    assert dealt.rdd.getNumPartitions() == spark.sparkContext.defaultParallelism
    assert sorted(r.record_id for r in dealt.collect()) == [*range(300)]
