"""Truck associations against SQL and NumPy, densities against a direct sum."""

from __future__ import annotations

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.conftest import assert_same, duck_for
from thresher.operators import association as A
from thresher.plans import truck_associations as TA

CASES = [
    (TA.pairwise_correlation, TA.PAIRWISE_CORRELATION_SQL),
    (TA.correlated_pairs, TA.CORRELATED_PAIRS_SQL),
    (TA.indicator_correlation, TA.INDICATOR_CORRELATION_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, sf_dir, duck, job, sql):
    assert_same(job(spark, sf_dir), duck, sql, rel=1e-6)


def test_pairwise_on_odd_rows(spark, odd_dir):
    assert_same(TA.pairwise_correlation(spark, odd_dir), duck_for(odd_dir), TA.PAIRWISE_CORRELATION_SQL, rel=1e-6)


def test_pairwise_hand_case(spark):
    df = spark.createDataFrame([(1.0, 1.0, 5.0), (2.0, 2.0, 5.0), (None, 9.0, 5.0), (3.0, 3.0, 5.0)],
                               "a double, b double, c double")
    got = {(r["x"], r["y"]): r["r"] for r in A.pairwise_correlation(spark, df, ["a", "b", "c"]).collect()}
    assert got[("a", "b")] == pytest.approx(1.0)
    assert got[("a", "c")] is None and got[("b", "c")] is None


def test_drop_correlated_leaves_no_pair(spark, sf_dir):
    pairs = TA.pairwise_correlation(spark, sf_dir)
    dropped = {r["feature"] for r in A.drop_correlated(spark, pairs, 0.95).collect()}
    left = pairs.filter(~F.col("x").isin(*dropped) & ~F.col("y").isin(*dropped))
    assert left.filter(F.abs("r") > 0.95).count() == 0


def _direct_density(xs, grid, h):
    xs = np.asarray(xs)
    return np.array([np.exp(-((g - xs) / h) ** 2 / 2).sum() / (len(xs) * h * math.sqrt(2 * math.pi)) for g in grid])


def test_kernel_density_matches_direct_sum(spark, sf_dir):
    dens = TA.kernel_density(spark, sf_dir).collect()
    vals = TA._logged(spark, sf_dir, "ci_000").filter("x is not null").collect()
    approx = {(r["label"], r["point"]): r["density"] for r in TA.approx_kernel_density(spark, sf_dir).collect()}
    for lab in {r["label"] for r in dens}:
        rows = sorted((r for r in dens if r["label"] == lab), key=lambda r: r["point"])
        xs = [v["x"] for v in vals if v["label"] == lab]
        exact = _direct_density(xs, [r["x"] for r in rows], rows[0]["bandwidth"])
        assert np.allclose([r["density"] for r in rows], exact, rtol=1e-9, atol=1e-12)
        peak = exact.max()
        assert max(abs(approx[(lab, r["point"])] - e) for r, e in zip(rows, exact)) <= 0.01 * peak
