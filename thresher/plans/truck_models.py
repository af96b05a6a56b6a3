"""Failure classifiers for trucks: fit on training rows, score test rows, pick thresholds.

All learners read the same prepared inputs (:mod:`thresher.operators.model_inputs`)
fitted on distinct clean training rows.  Linear models, single trees, boosting
and the perceptron are MLlib estimators; forests come from
:mod:`thresher.operators.forests`; the decision threshold is
chosen by a single sweep over training scores (:mod:`thresher.operators.metrics`).
"""

from __future__ import annotations

import os

from pyspark.ml.classification import (DecisionTreeClassifier, GBTClassifier, LogisticRegression,
                                       MultilayerPerceptronClassifier)
from pyspark.ml.regression import DecisionTreeRegressor
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from thresher.operators import metrics as M
from thresher.operators import sampling as S
from thresher.operators.forests import Forest, grow_forest
from thresher.operators.model_inputs import LogMedianInputs, by_core, positive_probability, standardized
from thresher.operators.tree_nodes import leaf_paths, tree_nodes, with_leaf_values
from thresher.session import run_dir
from thresher.sources.trucks import load_catalog, read_trucks, truck_rows

SEED = 42


def load_split(spark: SparkSession, data_dir: str):
    """(train rows, test rows, catalog) of distinct clean snapshots, stored once for the many passes of a fit."""
    catalog = load_catalog(spark, os.path.join(data_dir, "feature_catalog.parquet"))
    path = run_dir(spark, "distinct_trucks")
    raw = read_trucks(spark, os.path.join(data_dir, "truck_records.parquet"), catalog)
    keys = ["record_id", "split", "class"]
    packed = raw.select(*keys, F.struct(*[c for c in raw.columns if c not in keys]).alias("rest"))  # copies are removed faster with few columns
    truck_rows(packed, catalog).select(*keys, "rest.*", "label").write.parquet(path)
    rows = spark.read.parquet(path)
    return rows.filter(F.col("split") == "train"), rows.filter(F.col("split") == "test"), catalog


def resampled(train: DataFrame, resample: str, seed: str = str(SEED)) -> DataFrame:
    """Training rows as drawn: original, over (minority repeated) or under (majority thinned)."""
    if resample == "over":
        return S.oversample(train, 0.5, seed).drop("copy")
    if resample == "under":
        return S.undersample(train, 0.5, seed)
    if resample != "original":
        raise ValueError(f"unknown resample {resample!r}")
    return train


def prepared(spark: SparkSession, data_dir: str, resample: str = "original"):
    """(fit vectors, train vectors, test vectors, inputs) with preparation fitted on training rows."""
    train, test, cat = load_split(spark, data_dir)
    inputs = LogMedianInputs.fit(train, cat.features)
    fit_rows = resampled(train, resample)
    return (by_core(inputs.vectors(fit_rows)).persist(), inputs.vectors(train), inputs.vectors(test), inputs)


def scores_of(model, df: DataFrame, column: str = "probability") -> DataFrame:
    out = model.transform(df)
    score = positive_probability(column) if column == "probability" else F.col(column)
    return out.select("record_id", "label", score.alias("score"))


def cost_threshold(train_scores: DataFrame, steps: int = 1000, k_from: int = 1, k_to: int = 200) -> float:
    """Cheapest threshold k / steps over training scores, the lowest on ties."""
    scored = train_scores.withColumn("_g", F.lit(1))
    best = M.cheapest_threshold(M.threshold_sweep(scored, ["_g"], steps, k_from, k_to), ["_g"]).first()
    return float(best["threshold"])


def test_cost(test_scores: DataFrame, threshold: float) -> DataFrame:
    counts = M.confusion_counts(test_scores.withColumn("_g", F.lit(1)), ["_g"], threshold)
    return counts.select(F.lit(threshold).alias("threshold"), "tn", "fn", "fp", "tp",
                         M.cost(F.col("fp"), F.col("fn")).alias("cost"))


def logistic(fit: DataFrame, features: str = "features"):
    return LogisticRegression(featuresCol=features, labelCol="label", regParam=0.0, maxIter=100,
                              tol=1e-6).fit(fit)


def logistic_model(spark: SparkSession, data_dir: str, resample: str = "original") -> DataFrame:
    """Unpenalised logistic regression; failure probability of every test truck."""
    fit, _, test, _ = prepared(spark, data_dir, resample)
    return scores_of(logistic(fit), test)


def truck_cost_study(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Logistic classifier, threshold minimising 10 FP + 500 FN on training scores, test cost.

    Writes test scores by ``record_id`` and returns one row: threshold, tn,
    fn, fp, tp, cost on test rows.
    """
    fit, train, test, _ = prepared(spark, data_dir)
    model = logistic(fit)
    t = cost_threshold(scores_of(model, train))
    test_scores = scores_of(model, test)
    out = out_dir or run_dir(spark, "truck_cost_study")
    test_scores.write.mode("overwrite").parquet(f"{out}/test_scores")
    return test_cost(spark.read.parquet(f"{out}/test_scores"), t)


def regression_tree(spark: SparkSession, data_dir: str) -> DataFrame:
    """Variance tree on the 0/1 label, leaves of at least 5 rows; the leaf mean scores test trucks."""
    fit, _, test, _ = prepared(spark, data_dir)
    model = DecisionTreeRegressor(labelCol="label", minInstancesPerNode=5, maxDepth=10, seed=SEED).fit(fit)
    return scores_of(model, test, "prediction")


def forest(fit: DataFrame, inputs: int, trees: int = 500, mtry: int = 39) -> Forest:
    return grow_forest(fit, trees, min(mtry, inputs), 12, SEED)


def vote_share(model: Forest, rows: DataFrame) -> DataFrame:
    """Share of a forest's trees whose leaf predicts pos."""
    return model.scores(rows, votes=True)


def random_forest_model(spark: SparkSession, data_dir: str, trees: int = 500, mtry: int = 39) -> DataFrame:
    """Forest of classification trees on undersampled rows; score = share of trees voting pos."""
    fit, _, test, inputs = prepared(spark, data_dir, "under")
    return vote_share(forest(fit, len(inputs.kept), trees, mtry), test)


def forest_regressor_model(spark: SparkSession, data_dir: str, trees: int = 500) -> DataFrame:
    """Regression forest on the 0/1 label over all training rows, a third of inputs per split."""
    fit, _, test, inputs = prepared(spark, data_dir)
    k = max(1, len(inputs.kept) // 3)
    return grow_forest(fit, trees, k, 10, SEED).scores(test, votes=False)


def boosted_trees_model(spark: SparkSession, data_dir: str, rounds: int = 20, winnow: bool = False) -> DataFrame:
    """Gradient-boosted trees on undersampled rows; with ``winnow`` a pilot tree picks the inputs."""
    fit, _, test, inputs = prepared(spark, data_dir, "under")
    if winnow:
        pilot = DecisionTreeClassifier(labelCol="label", maxDepth=5, seed=SEED).fit(fit)
        used = [i for i, v in enumerate(pilot.featureImportances.toArray()) if v > 0]
        if used:
            from pyspark.ml.feature import VectorSlicer
            slicer = VectorSlicer(inputCol="features", outputCol="sel", indices=used)
            fit = slicer.transform(fit).drop("features").withColumnRenamed("sel", "features")
            test = slicer.transform(test).drop("features").withColumnRenamed("sel", "features")
    return scores_of(boosted(fit, rounds), test)


def boosted(fit: DataFrame, rounds: int = 20):
    return GBTClassifier(labelCol="label", maxIter=rounds, maxDepth=5, leafCol="leaf", seed=SEED).fit(fit)


def split_usage(model, rows: DataFrame, features: list[str]) -> DataFrame:
    """Percentage of ``rows`` that pass a split on each feature in any tree, and its rank."""
    spark = rows.sparkSession
    paths = [(tree, node, sorted({step["feature"] for step, _ in path}))
             for tree, node, path in leaf_paths(tree_nodes(spark, model))]
    leaves = spark.createDataFrame(paths, "tree int, node int, used array<int>")
    passed = with_leaf_values(model.transform(rows), leaves, "used").select(F.array_distinct(F.flatten("used")).alias("used"))
    counts = passed.select(F.explode("used").alias("i")).groupBy("i").agg(F.count(F.lit(1)).alias("n"))
    names = spark.createDataFrame(list(enumerate(features)), "i int, feature string")
    usage = (names.join(F.broadcast(counts), "i", "left")
             .select("feature", (100.0 * F.coalesce("n", F.lit(0)) / rows.count()).alias("usage")))
    return usage.withColumn("rank", F.row_number().over(Window.orderBy(F.desc("usage"), "feature")).cast("int"))


def split_usage_importance(spark: SparkSession, data_dir: str, rounds: int = 20) -> DataFrame:
    """How many of its training rows pass a split on each feature of the boosted trees, in percent."""
    fit, _, _, inputs = prepared(spark, data_dir, "under")
    return split_usage(boosted(fit, rounds), fit, inputs.kept)


def neural_net_model(spark: SparkSession, data_dir: str, hidden: int = 1, out_dir: str | None = None) -> DataFrame:
    """One hidden layer of logistic units on standardised inputs, fitted on undersampled rows.

    Also writes half the sum of squared errors over test rows next to the scores.
    """
    fit, _, test, inputs = prepared(spark, data_dir, "under")
    fit_s, test_s = standardized(fit, test)
    mlp = MultilayerPerceptronClassifier(featuresCol="scaled", labelCol="label",
                                         layers=[len(inputs.kept), hidden, 2], maxIter=300, seed=SEED)
    scores = scores_of(mlp.fit(fit_s), test_s)
    out = out_dir or run_dir(spark, "neural_net_model")
    scores.write.mode("overwrite").parquet(f"{out}/test_scores")
    scored = spark.read.parquet(f"{out}/test_scores")
    scored.agg((F.sum(F.pow(F.col("score") - F.col("label"), 2)) / 2).alias("half_sse")) \
        .write.mode("overwrite").parquet(f"{out}/half_sse")
    return scored


def impurity_importance(spark: SparkSession, data_dir: str, trees: int = 500, top: int = 20) -> DataFrame:
    """Top features by total impurity decrease, averaged over the undersampled forest's trees, rescaled to 0-100."""
    fit, _, _, inputs = prepared(spark, data_dir, "under")
    decrease = impurity_decrease(tree_nodes(spark, forest(fit, len(inputs.kept), trees)), inputs.kept)
    return M.top_by_rescaled(decrease, "decrease", top).select("feature", "importance", "rank")


def impurity_decrease(nodes: DataFrame, features: list[str]) -> DataFrame:
    """Per feature, the impurity that its splits take off all their rows, averaged over trees."""
    trees = nodes.select("tree").distinct().count()
    splits = nodes.filter("left >= 0").groupBy(F.col("feature").alias("i")).agg(F.sum(F.col("gain") * F.col("rows")).alias("v"))
    names = nodes.sparkSession.createDataFrame(list(enumerate(features)), "i int, feature string")
    return names.join(splits, "i", "left").select("feature", (F.coalesce("v", F.lit(0.0)) / trees).alias("decrease"))
