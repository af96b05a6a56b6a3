"""Running sums, ranks and quantiles over ranges against plain computations."""

from __future__ import annotations

import numpy as np
from pyspark.sql import functions as F

from thresher.operators.ranges import exact_quantiles, numbered, running_sums


def test_running_sums_restart_with_each_group(spark):
    rows = [("a", float(i), i % 7) for i in range(500)] + [("b", 1.0, 3), ("c", -1.0, 2), ("c", 4.0, 5)]
    got = running_sums(spark.createDataFrame(rows, "g string, v double, n long"), "g", "v", ["n"]).collect()
    upto = {(r["g"], r["v"]): r["n_upto"] for r in got}
    assert upto["a", 499.0] == sum(i % 7 for i in range(500)) and upto["a", 1.0] == 1
    assert (upto["b", 1.0], upto["c", -1.0], upto["c", 4.0]) == (3, 2, 7)


def test_numbered_breaks_ties_by_the_next_column(spark):
    rows = spark.range(300).withColumn("s", F.col("id") % 3)
    got = {r["id"]: r["rank"] for r in numbered(rows, F.desc("s"), F.asc("id")).collect()}
    assert [got[i] for i in sorted(range(300), key=lambda i: (-(i % 3), i))] == list(range(1, 301))


def test_quantiles_equal_numpy(spark):
    rng = np.random.default_rng(3)
    values = {"many": rng.normal(size=101).round(1), "one": np.array([5.0]), "two": np.array([1.0, 4.0])}
    rows = [(f, float(v)) for f, vs in values.items() for v in vs]
    counts = spark.createDataFrame(rows, "feature string, value double").groupBy("feature", "value").agg(F.count("*").alias("freq"))
    for r in exact_quantiles(counts, (0.0, 0.25, 0.5, 1.0)).collect():
        assert np.allclose(r["q"], np.quantile(values[r["feature"]], (0.0, 0.25, 0.5, 1.0)))
