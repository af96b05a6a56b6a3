"""Evaluation of scored rows: confusion counts, rates, costs and threshold sweeps.

A row is flagged when ``score >= t``.  A sweep over many thresholds never
re-scans the rows per threshold: each score is mapped once to the index of the
largest grid threshold it reaches, rows are counted per (group, index, label),
and running sums over the grid give every threshold's counts in
O(rows + thresholds).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from thresher.functions.stats import QUARTILES, interpolated_quantiles, ratio, safe_corr
from thresher.operators.ranges import running_sums

#: Cost of a false alarm and of a missed failure in the truck study.
FALSE_ALARM_COST = 10
MISSED_FAILURE_COST = 500

SCORE_GROUPS = ("model_name", "resample", "split")


def distinct_scores(scores: DataFrame) -> DataFrame:
    """Scored rows with copies removed and null scores left out."""
    return (scores.dropDuplicates(["model_name", "record_id", "resample"])
            .filter(F.col("score").isNotNull()))


def flag(score: Column, threshold: float | Column, strict: bool = False) -> Column:
    t = threshold if isinstance(threshold, Column) else F.lit(float(threshold))
    return (score > t) if strict else (score >= t)


def confusion_counts(scored: DataFrame, groups: Sequence[str] = SCORE_GROUPS,
                     threshold: float = 0.5, pred: Column | None = None) -> DataFrame:
    """tn, fn, fp, tp per group; ``pred`` overrides ``score >= threshold``."""
    p = pred if pred is not None else flag(F.col("score"), threshold)
    y = F.col("label") == 1
    return scored.groupBy(*groups).agg(
        F.count_if(~y & ~p).alias("tn"), F.count_if(y & ~p).alias("fn"),
        F.count_if(~y & p).alias("fp"), F.count_if(y & p).alias("tp"))


def cost(fp: Column, fn: Column) -> Column:
    return (F.lit(FALSE_ALARM_COST) * fp + F.lit(MISSED_FAILURE_COST) * fn).cast("bigint")


def with_rates(counts: DataFrame) -> DataFrame:
    """Adds accuracy, error_rate, precision, recall and npv to confusion counts."""
    tn, fn, fp, tp = (F.col(c) for c in ("tn", "fn", "fp", "tp"))
    n = tn + fn + fp + tp
    return counts.withColumns({
        "accuracy": ratio(tn + tp, n), "error_rate": ratio(fn + fp, n),
        "precision": ratio(tp, tp + fp), "recall": ratio(tp, tp + fn), "npv": ratio(tn, tn + fn),
    })


def with_agreement(counts: DataFrame) -> DataFrame:
    """Adds kappa, sensitivity, specificity, prevalence and balanced accuracy."""
    tn, fn, fp, tp = (F.col(c).cast("double") for c in ("tn", "fn", "fp", "tp"))
    n = tn + fn + fp + tp
    po = ratio(tn + tp, n)
    pe = ratio((tp + fp) * (tp + fn) + (tn + fn) * (tn + fp), n * n)
    sens = ratio(tp, tp + fn)
    spec = ratio(tn, tn + fp)
    return counts.withColumns({
        "kappa": ratio(po - pe, F.lit(1.0) - pe), "sensitivity": sens, "specificity": spec,
        "prevalence": ratio(tp + fn, n), "balanced_accuracy": (sens + spec) / F.lit(2.0),
    })


def grid_index(score: Column, steps: int) -> Column:
    """Largest k in [0, steps] with k / steps <= score; -1 below 0.

    The first guess ``floor(score * steps)`` is corrected by one step either
    way so that the comparison with the double ``k / steps`` is exact.
    """
    s = F.lit(float(steps))
    k0 = F.floor(score * s)
    k1 = (F.when((k0 + 1) / s <= score, k0 + 1)
          .when(k0 / s > score, k0 - 1).otherwise(k0))
    return F.when(score < 0, F.lit(-1)).otherwise(F.least(k1, F.lit(steps))).cast("int")


def threshold_sweep(scored: DataFrame, groups: Sequence[str], steps: int,
                    k_from: int = 0, k_to: int | None = None) -> DataFrame:
    """Confusion counts and cost at thresholds k / steps for k in [k_from, k_to]."""
    k_to = steps if k_to is None else k_to
    g = list(groups)
    y = F.col("label") == 1
    events = (scored.withColumn("k", grid_index(F.col("score"), steps))
              .groupBy(*g, "k").agg(F.count_if(~y).alias("neg"), F.count_if(y).alias("pos")))
    grid = (scored.select(*g).distinct()
            .select(*g, F.explode(F.sequence(F.lit(k_from), F.lit(k_to))).alias("k"),
                    F.lit(0).cast("bigint").alias("neg"), F.lit(0).cast("bigint").alias("pos")))
    both = events.unionByName(grid).groupBy(*g, "k").agg(F.sum("neg").alias("neg"), F.sum("pos").alias("pos"))
    above = Window.partitionBy(*g).orderBy(F.col("k").desc()).rowsBetween(Window.unboundedPreceding, 0)
    whole = Window.partitionBy(*g)
    swept = both.select(
        *g, "k",
        F.sum("neg").over(above).alias("fp"), F.sum("pos").over(above).alias("tp"),
        F.sum("neg").over(whole).alias("negatives"), F.sum("pos").over(whole).alias("positives"))
    return (swept.filter((F.col("k") >= k_from) & (F.col("k") <= k_to))
            .select(*g, F.col("k").cast("int").alias("k"),
                    (F.col("k") / F.lit(float(steps))).alias("threshold"),
                    (F.col("negatives") - F.col("fp")).cast("bigint").alias("tn"),
                    (F.col("positives") - F.col("tp")).cast("bigint").alias("fn"),
                    F.col("fp").cast("bigint").alias("fp"), F.col("tp").cast("bigint").alias("tp"))
            .withColumn("cost", cost(F.col("fp"), F.col("fn"))))


def cheapest_threshold(sweep: DataFrame, groups: Sequence[str]) -> DataFrame:
    """Per group the threshold with the lowest cost, the lowest threshold on ties."""
    best = F.min(F.struct(F.col("cost"), F.col("k"), F.col("threshold")))
    return (sweep.groupBy(*groups).agg(best.alias("b"))
            .select(*groups, F.col("b.threshold").alias("threshold"), F.col("b.cost").alias("cost")))


def squared_error(scored: DataFrame, groups: Sequence[str] = SCORE_GROUPS) -> DataFrame:
    """Rows, half the sum of squared errors and the mean squared error per group."""
    e2 = F.pow(F.col("score") - F.col("label"), 2)
    return scored.groupBy(*groups).agg(
        F.count(F.lit(1)).alias("n"), (F.sum(e2) / 2).alias("half_sse"), F.avg(e2).alias("mse"))


def resample_summary(folds: DataFrame) -> DataFrame:
    """Count, missing, min, quartiles, mean and max of accuracy and kappa per study and model."""
    dedup = folds.dropDuplicates(["study_id", "model_name", "rep", "fold"])
    long = dedup.select("study_id", "model_name", "accuracy", "kappa").unpivot(
        ["study_id", "model_name"], ["accuracy", "kappa"], "metric", "value")
    v = F.col("value")
    return (long.groupBy("study_id", "model_name", "metric")
            .agg(F.count(F.lit(1)).alias("n"), F.count_if(v.isNull()).alias("missing"),
                 F.min(v).alias("min"), interpolated_quantiles(v, QUARTILES).alias("q"),
                 F.avg(v).alias("mean"), F.max(v).alias("max"))
            .select("study_id", "model_name", "metric", "n", "missing", "min",
                    F.col("q")[0].alias("q1"), F.col("q")[1].alias("median"), "mean",
                    F.col("q")[2].alias("q3"), "max"))


def model_correlation(folds: DataFrame, cutoff: float = 0.75) -> DataFrame:
    """Correlation of per-fold accuracy between every pair of models of a study.

    Accuracies are pivoted to one column per model for each (study, repeat,
    fold); each pair's correlation is then one aggregate over those rows, so
    no row is joined to its siblings.  The model list is the distinct model
    names, a small set of learners.
    """
    dedup = folds.dropDuplicates(["study_id", "model_name", "rep", "fold"])
    models = sorted(r[0] for r in dedup.select("model_name").distinct().collect())
    if len(models) < 2:
        return folds.sparkSession.createDataFrame(
            [], "study_id bigint, model_a string, model_b string, n bigint, r double, redundant boolean")
    wide = (dedup.groupBy("study_id", "rep", "fold").pivot("model_name", models)
            .agg(F.first("accuracy")))
    pairs = [(a, b) for i, a in enumerate(models) for b in models[i + 1:]]
    aggs = []
    for i, (a, b) in enumerate(pairs):
        x, y = F.col(f"`{a}`"), F.col(f"`{b}`")
        aggs += [F.count_if(x.isNotNull() & y.isNotNull()).alias(f"n{i}"), safe_corr(x, y).alias(f"r{i}")]
    per_study = wide.groupBy("study_id").agg(*aggs)
    entries = [F.struct(F.lit(a).alias("model_a"), F.lit(b).alias("model_b"),
                        F.col(f"n{i}").alias("n"), F.col(f"r{i}").alias("r"))
               for i, (a, b) in enumerate(pairs)]
    return (per_study.select("study_id", F.explode(F.array(*entries)).alias("p"))
            .select("study_id", "p.*").filter(F.col("n") > 0)
            .withColumn("redundant", F.coalesce(F.col("r") > F.lit(cutoff), F.lit(False))))


def auc_by_feature(long: DataFrame) -> DataFrame:
    """Rank-sum ROC area of each feature's present values against the label.

    Values are counted per (feature, value, label) first; running sums of
    negatives over each feature's distinct values give every positive's
    mid-rank credit.
    """
    v = F.col("value")
    counted = (long.filter(v.isNotNull()).groupBy("feature", "value")
               .agg(F.count_if(F.col("label") == 1).alias("pos"), F.count_if(F.col("label") == 0).alias("neg")))
    return (running_sums(counted, "feature", "value", ["neg"]).groupBy("feature")
            .agg(F.sum(F.col("pos") * (F.col("neg_upto") - F.col("neg") * 0.5)).alias("u"),
                 F.sum("pos").alias("P"), F.sum("neg").alias("N"))
            .select("feature", ratio(F.col("u"), F.col("P").cast("double") * F.col("N")).alias("auc")))


def top_by_rescaled(df: DataFrame, value: str, k: int, name: str = "feature") -> DataFrame:
    """Rescales ``value`` to 0-100 over non-null rows and keeps the top ``k`` by it, ties by name.

    Meant for per-feature or per-term tables, whose size is the feature count.
    """
    everything = Window.partitionBy()
    lo, hi = F.min(value).over(everything), F.max(value).over(everything)
    scaled = (df.filter(F.col(value).isNotNull())
              .withColumn("importance",
                          F.when(hi == lo, F.lit(100.0))
                          .otherwise(F.lit(100.0) * ((F.col(value) - lo) / (hi - lo)))))
    ranked = scaled.orderBy(F.col("importance").desc(), F.col(name).asc()).limit(k)
    w = Window.orderBy(F.col("importance").desc(), F.col(name).asc())
    return ranked.withColumn("rank", F.row_number().over(w).cast("int"))
