"""Profiles of truck snapshots: class balance, missingness, summaries, screens.

Every profile is one scan of the rows.  Features are turned into a long
(feature, value) stream inside the scan stage and aggregated per feature with
map-side partial aggregation, so the shuffle carries one partial row per
feature and task.  Quantiles first combine values per distinct value so each
feature's state stays compact.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from thresher.functions import histograms as H
from thresher.functions.stats import QUARTILES, ratio, safe_corr
from thresher.operators.moments import masked_moments
from thresher.operators.ranges import exact_quantiles, running_sums
from thresher.sources.trucks import FeatureCatalog


def class_balance(rows: DataFrame) -> DataFrame:
    """Snapshots per split and label with the label's share of its split."""
    counts = rows.groupBy("split", "label").agg(F.count(F.lit(1)).alias("n"))
    return counts.withColumn("share", ratio(F.col("n"), F.sum("n").over(Window.partitionBy("split"))))


def feature_values(train: DataFrame, features: Sequence[str], keep: Sequence[str] = ("label",)) -> DataFrame:
    """Long form: one row per input row and feature, NaN read as missing.

    The features are exploded as one array, which feeds the partial aggregate of the same stage, so no
    long table is materialised and the plan and its compiled code stay small however many features there are.
    """
    names, values = F.array(*[F.lit(c) for c in features]), F.array(*[F.col(c).cast("double") for c in features])
    long = train.select(*keep, F.posexplode(values).alias("_at", "value"))
    return long.select(*keep, F.get(names, F.col("_at")).alias("feature"), F.nanvl(F.col("value"), F.lit(None).cast("double")).alias("value"))


def null_profile(train: DataFrame, features: Sequence[str]) -> DataFrame:
    """Missing count and rate of every feature."""
    v = F.col("value")
    return (feature_values(train, features, keep=()).groupBy("feature")
            .agg(F.count_if(v.isNull()).alias("missing"), F.count(F.lit(1)).alias("rows"))
            .select("feature", "missing", ratio(F.col("missing"), F.col("rows")).alias("rate")))


def high_missing_columns(train: DataFrame, features: Sequence[str], limit: float = 0.1) -> DataFrame:
    """Features whose missing rate is strictly above ``limit``."""
    return null_profile(train, features).filter(F.col("rate") > F.lit(limit))


def numeric_summary(train: DataFrame, features: Sequence[str]) -> DataFrame:
    """Rows, missing, min, interpolated quartiles, mean and max per feature.

    Values are first counted per (feature, distinct value); quartiles come
    from running sums of those counts, which no single task holds.
    """
    v = F.col("value")
    counted = (feature_values(train, features, keep=()).groupBy("feature", "value")
               .agg(F.count(F.lit(1)).alias("freq")))
    w = F.col("freq")
    present = v.isNotNull()
    return (
        counted.groupBy("feature")
        .agg(F.sum(w).alias("rows"), F.sum(F.when(~present, w).otherwise(0)).alias("missing"),
             F.min(v).alias("min"), F.max(v).alias("max"),
             ratio(F.sum(v * w), F.sum(F.when(present, w))).alias("mean"))
        .join(F.broadcast(exact_quantiles(counted.filter(present), QUARTILES)), "feature", "left")
        .select("feature", F.col("rows").cast("bigint").alias("rows"),
                F.col("missing").cast("bigint").alias("missing"), "min",
                F.col("q")[0].alias("q1"), F.col("q")[1].alias("median"), "mean",
                F.col("q")[2].alias("q3"), "max")
    )


def approx_numeric_summary(train: DataFrame, features: Sequence[str],
                           relative_error: float = 0.0005) -> DataFrame:
    """As :func:`numeric_summary` with quartiles from a quantile sketch.

    ``percentile_approx`` returns present values whose rank is within
    ``relative_error * n`` of the exact rank; its state is a fixed-size
    sketch, so it suits features with very many distinct values.
    """
    v = F.col("value")
    accuracy = max(1, int(round(1.0 / relative_error)))
    return (
        feature_values(train, features, keep=()).groupBy("feature")
        .agg(F.count(F.lit(1)).alias("rows"), F.count_if(v.isNull()).alias("missing"),
             F.min(v).alias("min"), F.avg(v).alias("mean"), F.max(v).alias("max"),
             F.percentile_approx(v, list(QUARTILES), accuracy).alias("q"))
        .select("feature", "rows", "missing", "min",
                F.col("q")[0].alias("q1"), F.col("q")[1].alias("median"), "mean",
                F.col("q")[2].alias("q3"), "max")
    )


def label_rate_by_missingness(train: DataFrame, features: Sequence[str]) -> DataFrame:
    """Failure rate where each feature is present, where missing, and overall."""
    v, lab = F.col("value"), F.col("label")
    return (
        feature_values(train, features).groupBy("feature")
        .agg(F.count_if(v.isNotNull()).alias("present"), F.count_if(v.isNull()).alias("missing"),
             F.avg(F.when(v.isNotNull(), lab)).alias("rate_present"),
             F.avg(F.when(v.isNull(), lab)).alias("rate_missing"),
             F.avg(lab).alias("rate_all"))
    )


def feature_screen(train: DataFrame, features: Sequence[str]) -> DataFrame:
    """Presence, zeros, maximum and label correlations of value, log and missingness."""
    v, lab = F.col("value"), F.col("label").cast("double")
    return (
        feature_values(train, features).groupBy("feature")
        .agg(F.count_if(v.isNotNull()).alias("present"), F.count_if(v == 0).alias("zeros"),
             F.count_if(v != 0).alias("nonzero"), F.count_if(v.isNull()).alias("missing"),
             F.max(v).alias("max_value"),
             safe_corr(v, lab).alias("cor_value"),
             safe_corr(F.log1p(v), lab).alias("cor_log"),
             safe_corr(v.isNull().cast("double"), lab).alias("cor_missing"))
    )


def low_information_columns(train: DataFrame, features: Sequence[str],
                            min_nonzero: float = 0.015) -> DataFrame:
    """Features that are empty, constant or almost always zero.

    Counting per (feature, value) first gives the distinct count with the
    same shuffle as the other statistics.
    """
    v = F.col("value")
    counted = (feature_values(train, features, keep=()).groupBy("feature", "value")
               .agg(F.count(F.lit(1)).alias("freq")))
    w = F.col("freq")
    stats = counted.groupBy("feature").agg(
        F.sum(F.when(v.isNotNull(), w).otherwise(0)).cast("bigint").alias("present"),
        F.sum(F.when(v != 0, w).otherwise(0)).cast("bigint").alias("nonzero"),
        F.count(v).cast("bigint").alias("distinct"))
    reason = (F.when(F.col("present") == 0, F.lit("empty"))
              .when(F.col("distinct") == 1, F.lit("constant"))
              .when(ratio(F.col("nonzero"), F.col("present")) < F.lit(min_nonzero), F.lit("mostly_zero")))
    return stats.withColumn("reason", reason).filter(F.col("reason").isNotNull())


def co_missing_groups(spark: SparkSession, train: DataFrame, features: Sequence[str],
                      min_jaccard: float = 0.9) -> DataFrame:
    """Groups of features whose missing-row sets overlap with Jaccard >= ``min_jaccard``.

    Both-missing counts for all feature pairs come from one masked
    cross-product pass; the link graph has at most d^2 / 2 edges for d
    features, so its connected components are found on the driver.
    """
    feats = list(features)
    mm = masked_moments(train, feats)
    nb = mm.null_both
    miss = [int(round(nb[i, i])) for i in range(len(feats))]
    parent = list(range(len(feats)))

    def find(a: int) -> int:
        while parent[a] != a:
            parent[a] = parent[parent[a]]
            a = parent[a]
        return a

    for i in range(len(feats)):
        for j in range(i + 1, len(feats)):
            if miss[i] == 0 or miss[j] == 0:
                continue
            both = nb[i, j]
            union = miss[i] + miss[j] - both
            if union > 0 and both / union >= min_jaccard:
                parent[find(i)] = find(j)
    groups: dict[int, list[int]] = {}
    for i in range(len(feats)):
        if miss[i] > 0:
            groups.setdefault(find(i), []).append(i)
    out = []
    for members in groups.values():
        if len(members) < 2:
            continue
        names = sorted(feats[i] for i in members)
        for i in members:
            out.append((feats[i], names[0], len(members), miss[i]))
    return spark.createDataFrame(out, "feature string, group_id string, size int, missing bigint")


def histogram_argmax_long(rows: DataFrame, catalog: FeatureCatalog,
                          keep: Sequence[str] = ("record_id",)) -> DataFrame:
    """One row per kept key and histogram with its peak bin (0 when any first bin is null)."""
    zero = H.any_first_bin_missing(catalog.histograms)
    entries = [F.struct(F.lit(h).alias("histogram"), H.argmax(cols, zero, catalog.bin_numbers.get(h)).alias("argmax"))
               for h, cols in catalog.histograms.items()]
    return (rows.select(*keep, F.explode(F.array(*entries)).alias("_h"))
            .select(*keep, "_h.histogram", "_h.argmax"))


def label_rate_by_argmax(train: DataFrame, catalog: FeatureCatalog) -> DataFrame:
    """Rows, positives and failure rate per histogram and peak bin."""
    peaks = histogram_argmax_long(train, catalog, keep=("label",))
    return (peaks.groupBy("histogram", "argmax")
            .agg(F.count(F.lit(1)).alias("n"), F.sum("label").cast("bigint").alias("positives"))
            .withColumn("rate", ratio(F.col("positives"), F.col("n"))))


def feature_histogram(train: DataFrame, feature: str = "ci_000", width: float = 0.5) -> DataFrame:
    """Right-closed fixed-width histogram of ln(1 + value) per label, with densities."""
    if width <= 0:
        raise ValueError("width must be positive")
    t = F.log1p(F.col(feature))
    binned = (train.select("label", t.alias("t")).filter(F.col("t").isNotNull())
              .withColumn("bin", F.ceil(F.col("t") / F.lit(width)).cast("bigint")))
    counts = binned.groupBy("label", "bin").agg(F.count(F.lit(1)).alias("n"))
    total = F.sum("n").over(Window.partitionBy("label"))
    return counts.select(
        "label", "bin",
        ((F.col("bin") - 1).cast("double") * F.lit(float(width))).alias("lower"),
        (F.col("bin").cast("double") * F.lit(float(width))).alias("upper"),
        "n", (F.col("n") / (total * F.lit(float(width)))).alias("density"),
    )


def split_drift(rows: DataFrame, features: Sequence[str]) -> DataFrame:
    """Per feature: present values and missing share of train and test rows, and their greatest
    difference in cumulative shares (Kolmogorov-Smirnov distance)."""
    long = feature_values(rows, features, keep=("split",))
    v, train, test = F.col("value"), F.col("split") == "train", F.col("split") == "test"
    sides = {"train": train, "test": test}
    sizes = long.groupBy("feature").agg(
        *[F.count_if(s & v.isNotNull()).alias(f"{k}_n") for k, s in sides.items()],
        *[F.count_if(s).alias(f"{k}_rows") for k, s in sides.items()])
    counts = long.filter(v.isNotNull()).groupBy("feature", "value").agg(
        *[F.count_if(s).alias(k) for k, s in sides.items()])
    apart = F.abs(ratio(F.col("train_upto"), F.col("train_n")) - ratio(F.col("test_upto"), F.col("test_n")))
    ks = (running_sums(counts, "feature", "value", list(sides)).join(F.broadcast(sizes), "feature")
          .groupBy("feature").agg(F.max(apart).alias("ks")))
    names = rows.sparkSession.createDataFrame([(f,) for f in features], "feature string")
    missing = [ratio(F.col(f"{k}_rows") - F.col(f"{k}_n"), F.col(f"{k}_rows")).alias(f"{k}_missing") for k in sides]
    return (names.join(sizes, "feature", "left").join(ks, "feature", "left")
            .select("feature", *[F.coalesce(f"{k}_n", F.lit(0)).alias(f"{k}_n") for k in sides], *missing, "ks"))
