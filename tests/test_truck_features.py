"""Truck feature jobs against independent SQL, plus imputation properties."""

from __future__ import annotations

import math
import os

import numpy as np
import pytest
from thresher.operators import features as FE
from thresher.operators.medians import log_medians
from thresher.plans.truck_models import load_split


def test_zero_inflated_hand_case(spark):
    rows = spark.createDataFrame([(1, 0.0), (2, 0.0), (3, math.e ** 2 - 1), (4, math.e ** 4 - 1), (5, None)],
                                 "record_id long, bk_000 double")
    fill = FE.ZeroInflatedFill.fit(rows, ["bk_000"])
    assert fill.p["bk_000"] == pytest.approx(0.5)
    assert fill.m["bk_000"] == pytest.approx(3.0)
    v = fill.transform(rows).filter("record_id = 5").first()["bk_000"]
    assert v == 0.0 or v == pytest.approx(3.0)


def test_median_hand_case(spark):
    rows = spark.createDataFrame([(i, math.e ** v - 1 if v is not None else None)
                                  for i, v in enumerate([1.0, 2.0, 3.0, 10.0, None])], "record_id long, f double")
    assert FE.MedianFill.fit(rows, ["f"]).medians["f"] == pytest.approx(2.5)


def test_medians_count_only_values_near_the_middle(spark, monkeypatch):
    rng = np.random.default_rng(4)
    values = {"even": rng.normal(size=6000), "odd": rng.exponential(size=5001), "zeros": np.r_[np.zeros(3000), rng.uniform(size=2000)], "two": np.array([1.0, 4.0])}
    long = spark.createDataFrame([(f, float(v)) for f, vs in values.items() for v in vs] + [("even", None)], "feature string, value double")
    counted = []
    whole = FE.exact_quantiles
    monkeypatch.setattr(FE, "exact_quantiles", lambda counts, probs: counted.append(counts.count()) or whole(counts, probs))
    got = {r["feature"]: r["median"] for r in FE.exact_medians(long).collect()}
    assert got == pytest.approx({f: np.median(v) for f, v in values.items()})
    assert counted[0] < 500


def test_snapshots_are_made_distinct_once(spark, sf_dir):
    train, test, _ = load_split(spark, sf_dir)
    assert train.count() > test.count() > 0
    assert "Aggregate" not in train._jdf.queryExecution().optimizedPlan().toString()


def test_log_medians_equal_numpy(spark):
    """Ties, gaps, an even count between far values, values below -1, and constant or empty columns."""
    rng = np.random.default_rng(8)
    x = np.column_stack([rng.lognormal(5, 3, 1001).round(), np.r_[np.zeros(500), np.nan, np.full(500, 1e6)], np.where(rng.random(1001) < 0.3, np.nan, rng.normal(size=1001)),
                         np.full(1001, 7.0), np.full(1001, np.nan)])
    rows = spark.createDataFrame([[None if np.isnan(v) and i % 2 else float(v) for v in r] for i, r in enumerate(x)], "a double, b double, c double, d double, e double")
    got = {r["feature"]: (r["median"], r["varies"]) for r in log_medians(rows.repartition(3), [*"abcde"]).collect()}
    want = {c: (np.median(np.log1p(v[v >= -1])), len(np.unique(v[v >= -1])) > 1) for c, v in zip("abcd", x.T)}
    assert got.keys() == want.keys()
    for c, (median, varies) in want.items():
        assert got[c] == (pytest.approx(median), varies)
