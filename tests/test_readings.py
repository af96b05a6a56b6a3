"""Histogram counts from sensor readings against SQL and a hand case."""

from __future__ import annotations

from tests.conftest import assert_same, duck_for
from thresher.plans import readings_jobs as RJ
from thresher.sources.readings import histogram_counts


def test_matches_sql(spark, sf_dir, duck):
    assert_same(RJ.readings_histograms(spark, sf_dir), duck, RJ.READINGS_HISTOGRAMS_SQL)


def test_matches_sql_on_odd_rows(spark, odd_dir):
    assert_same(RJ.readings_histograms(spark, odd_dir), duck_for(odd_dir), RJ.READINGS_HISTOGRAMS_SQL)


def test_edges_hand_case(spark):
    edges = [-20.0, 0.0, 20.0] + [1e9 + i for i in range(6)]
    specs = spark.createDataFrame([("h", edges)], "histogram string, edges array<double>")
    vals = [-21.0, -20.0, 0.0, 20.0, float("inf"), float("-inf"), None, float("nan")]
    readings = spark.createDataFrame([(i, 1, "h", v) for i, v in enumerate(vals)],
                                     "reading_id long, truck_id long, histogram string, reading double")
    got = {r["bin"]: r["n"] for r in histogram_counts(readings, specs).collect()}
    assert got == {1: 2, 2: 1, 3: 1, 4: 1, 10: 1}
