"""Associations among truck features and kernel densities of one feature.

Pairwise statistics over d columns come from one masked cross-product pass
(:mod:`thresher.operators.moments`); only the d x d results reach the driver.
Greedy column elimination then works on that small matrix.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from thresher.functions.stats import interpolated_quantiles, safe_corr
from thresher.operators.moments import masked_moments


def pairwise_correlation(spark: SparkSession, rows: DataFrame, columns: Sequence[str]) -> DataFrame:
    """(x, y, n, r) for every pair x < y by name over rows where both are present."""
    cols = sorted(columns)
    mm = masked_moments(rows, cols)
    r = mm.correlation()
    out = []
    for i, a in enumerate(cols):
        for j in range(i + 1, len(cols)):
            v = r[i, j]
            out.append((a, cols[j], int(round(mm.both[i, j])), None if np.isnan(v) else float(v)))
    return spark.createDataFrame(out, "x string, y string, n bigint, r double")


def correlated_pairs(pairs: DataFrame, cutoff: float = 0.95) -> DataFrame:
    """Pairs whose |r| exceeds ``cutoff`` (perfect and negative correlations included)."""
    return pairs.filter(F.abs(F.col("r")) > F.lit(cutoff)).select("x", "y", "r")


def drop_correlated(spark: SparkSession, pairs: DataFrame, cutoff: float = 0.95) -> DataFrame:
    """Greedy removal until no remaining pair has |r| above ``cutoff``.

    Takes the pair with the largest |r| (ties by name), drops the member with
    the larger mean |r| to the other remaining columns (the later name on
    ties); correlations are not recomputed.  Works on the d x d matrix.
    """
    rows = pairs.select("x", "y", "r").collect()
    names = sorted({r["x"] for r in rows} | {r["y"] for r in rows})
    idx = {n: i for i, n in enumerate(names)}
    a = np.zeros((len(names), len(names)))
    for r in rows:
        v = abs(r["r"]) if r["r"] is not None else 0.0
        a[idx[r["x"]], idx[r["y"]]] = a[idx[r["y"]], idx[r["x"]]] = v
    alive = np.ones(len(names), dtype=bool)
    dropped = []
    step = 0
    while True:
        best = None
        for i in range(len(names)):
            if not alive[i]:
                continue
            for j in range(i + 1, len(names)):
                if alive[j] and a[i, j] > cutoff and (best is None or a[i, j] > best[0]):
                    best = (a[i, j], i, j)
        if best is None:
            break
        _, i, j = best

        def mean_abs(k: int) -> float:
            others = [m for m in range(len(names)) if alive[m] and m != k]
            return float(np.mean(a[k, others])) if others else 0.0

        mi, mj = mean_abs(i), mean_abs(j)
        drop, keep = (i, j) if mi > mj else (j, i)
        step += 1
        alive[drop] = False
        dropped.append((names[drop], step, names[keep]))
    return spark.createDataFrame(dropped, "feature string, step int, partner string")


def correlation_square(spark: SparkSession, pairs: DataFrame) -> DataFrame:
    """The square matrix: one row per column ``x`` and one column per name, 1 on the diagonal."""
    names = sorted({r[0] for r in pairs.select("x").distinct().collect()}
                   | {r[0] for r in pairs.select("y").distinct().collect()})
    both = pairs.select("x", "y", "r").unionByName(pairs.select(F.col("y").alias("x"), F.col("x").alias("y"), "r"))
    diag = spark.createDataFrame([(n, n, 1.0) for n in names], "x string, y string, r double")
    return both.unionByName(diag).groupBy("x").pivot("y", names).agg(F.first("r")).orderBy("x")


def indicator_correlation(long: DataFrame) -> DataFrame:
    """Per feature: missing count and phi between the missing indicator and the label."""
    miss = F.col("value").isNull().cast("double")
    return long.groupBy("feature").agg(F.count_if(F.col("value").isNull()).alias("missing"),
                                       safe_corr(miss, F.col("label").cast("double")).alias("phi"))


def _bandwidth(n: int, sd: float, q1: float, q3: float, lo: float) -> float:
    iqr = (q3 - q1) / 1.34
    m = min(sd, iqr)
    if not m > 0:
        # With a zero deviation every value equals the minimum.
        m = sd if sd > 0 else (abs(lo) if lo != 0 else 1.0)
    return 0.9 * m * n ** -0.2


def kernel_density(values: DataFrame, points: int = 512, approx_bins_per_bandwidth: int | None = None) -> DataFrame:
    """Gaussian density per label on an evenly spaced grid, rule-of-thumb bandwidth.

    ``values`` has (label, x).  Values are counted per distinct value first;
    each distinct value then contributes to every grid point, so the work is
    distinct values x points.  With ``approx_bins_per_bandwidth`` values are
    first rounded to bins of that many per bandwidth, bounding the work for
    inputs with very many distinct values.
    """
    x = F.col("x")
    stats = (values.filter(x.isNotNull()).groupBy("label", "x").agg(F.count(F.lit(1)).alias("w")))
    per_label = stats.groupBy("label").agg(
        F.sum("w").alias("n"), F.min("x").alias("lo"), F.max("x").alias("hi"),
        (F.sum(F.col("w") * x) / F.sum("w")).alias("mean"),
        F.sum(F.col("w") * x * x).alias("sxx"),
        interpolated_quantiles(x, (0.25, 0.75), F.col("w")).alias("q")).collect()
    grids = []
    for r in per_label:
        n = int(r["n"])
        if n < 2:
            continue
        var = max((r["sxx"] - n * r["mean"] ** 2) / (n - 1), 0.0)
        if r["lo"] == r["hi"]:
            var = 0.0  # rounding must not make a constant look spread
        h = _bandwidth(n, math.sqrt(var), r["q"][0], r["q"][1], r["lo"])
        start, stop = r["lo"] - 3 * h, r["hi"] + 3 * h
        grids.append((int(r["label"]), n, h, start, (stop - start) / (points - 1)))
    spark = values.sparkSession
    if not grids:
        return spark.createDataFrame([], "label int, point int, x double, density double, bandwidth double")
    params = spark.createDataFrame(grids, "label int, n long, h double, start double, step double")
    src = stats.join(F.broadcast(params), "label")
    if approx_bins_per_bandwidth:
        width = F.col("h") / F.lit(float(approx_bins_per_bandwidth))
        src = (src.withColumn("x", (F.floor(F.col("x") / width) + 0.5) * width)
               .groupBy("label", "n", "h", "start", "step", "x").agg(F.sum("w").alias("w")))
    pts = src.select("label", "n", "h", "start", "step", "x", "w",
                     F.explode(F.sequence(F.lit(1), F.lit(points))).alias("point"))
    g = F.col("start") + (F.col("point") - 1) * F.col("step")
    kern = F.col("w") * F.exp(-F.pow((g - F.col("x")) / F.col("h"), 2) / 2)
    dens = pts.groupBy("label", "point").agg(
        (F.sum(kern) / (F.first("n") * F.first("h") * F.lit(math.sqrt(2 * math.pi)))).alias("density"),
        F.first("start").alias("start"), F.first("step").alias("step"), F.first("h").alias("bandwidth"))
    return dens.select("label", "point", (F.col("start") + (F.col("point") - 1) * F.col("step")).alias("x"),
                       "density", "bandwidth")
