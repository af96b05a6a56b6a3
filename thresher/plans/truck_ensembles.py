"""Truck classifiers side by side: shared folds, stacking, resampling and tuning.

Folds and samples are drawn once and stored, so every model meets the same rows, and no row is ever
scored by a model that saw it.
"""

from __future__ import annotations

import numpy as np
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import StandardScaler, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from thresher.operators import metrics as M
from thresher.operators import model_lists as L
from thresher.operators import sampling as S
from thresher.operators import support_vectors as SV
from thresher.operators.model_inputs import LogMedianInputs, positive_probability
from thresher.operators.neighbours import neighbour_scores
from thresher.plans.truck_models import load_split, resampled
from thresher.plans.truck_pca import _components
from thresher.session import run_dir

FOLDS, REPEATS = 5, 3


def _vectors(spark: SparkSession, data_dir: str, path: str) -> tuple[DataFrame, DataFrame, int]:
    """Stored training and test rows with standardised ``features``, and the number of inputs."""
    train, test, catalog = load_split(spark, data_dir)
    inputs = LogMedianInputs.fit(train, catalog.features)
    rows = inputs.vectors(train.unionByName(test), ("record_id", "label", "split")).withColumnRenamed("features", "raw")
    scaler = StandardScaler(inputCol="raw", outputCol="features", withMean=True).fit(rows.filter("split = 'train'"))
    scaler.transform(rows).drop("raw").write.partitionBy("split").parquet(f"{path}/rows")
    done = spark.read.parquet(f"{path}/rows")
    return done.filter("split = 'train'").drop("split"), done.filter("split = 'test'").drop("split"), len(inputs.kept)


def _dealt(spark: SparkSession, train: DataFrame, path: str, folds: int = FOLDS, repeats: int = REPEATS) -> DataFrame:
    """Undersampled training rows with a stored fold for each repeat."""
    S.assign_folds(S.undersample(train), folds, repeats).write.parquet(f"{path}/folds")
    return spark.read.parquet(f"{path}/folds")


def base_learners() -> dict[str, L.Learner]:
    return {"tree": L.tree(), "lda": L.discriminant(), "forest": L.forest(), "knn": L.neighbours(3)}


def _listed(spark: SparkSession, data_dir: str, path: str) -> tuple[DataFrame, DataFrame]:
    """Out-of-fold scores of training rows, and test scores of learners refitted on all training rows."""
    train, test, _ = _vectors(spark, data_dir, path)
    dealt = _dealt(spark, train, path)
    learners = base_learners()
    held_out = L.out_of_fold(dealt, learners, f"{path}/out_of_fold")
    whole = dealt.filter("rep = 1").select("record_id", "label", "features")
    tests = L.scored_by_each({(name,): (learner, whole, test) for name, learner in learners.items()}, ["model_name"], f"{path}/test_scores")
    return held_out, tests


def fit_model_list(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Scores of every undersampled training truck by models fitted on the other folds, for each learner and repeat.

    ``test_scores`` beside them holds those of test trucks by each learner refitted on all training rows.
    """
    return _listed(spark, data_dir, out_dir or run_dir(spark, "fit_model_list"))[0].select("model_name", "record_id", "rep", "fold", "label", "score")


def _side_by_side(scores: DataFrame, keys: list[str], names: list[str]) -> DataFrame:
    wide = scores.groupBy(*keys, "label").pivot("model_name", names).agg(F.first("score"))
    return VectorAssembler(inputCols=names, outputCol="features").transform(wide.na.fill(0.0, names))


def truck_stack_study(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Test trucks scored by a logistic model over the scores of a tree, discriminant analysis, a forest and neighbours.

    The logistic model learns from out-of-fold scores only, and is saved as ``stack`` beside them.
    """
    path = out_dir or run_dir(spark, "truck_stack_study")
    held_out, tests = _listed(spark, data_dir, path)
    names = [*base_learners()]
    stack = LogisticRegression(labelCol="label", regParam=0.01).fit(_side_by_side(held_out, ["record_id", "rep"], names))
    stack.write().save(f"{path}/stack")
    scored = stack.transform(_side_by_side(tests, ["record_id"], names)).select("record_id", "label", positive_probability().alias("score"))
    return scored.withColumn("flagged", (F.col("score") >= 0.5).cast("int"))


def resampled_model_comparison(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Six kinds of models on original, over- and undersampled training trucks, ranked by their cost on test trucks.

    Models of the original sample get the cheapest of 40 thresholds on training rows, others 0.5. All
    scores are written below the run's folder.
    """
    path = out_dir or run_dir(spark, "resampled_model_comparison")
    train, test, _ = _vectors(spark, data_dir, path)
    learners = {"logistic": L.logistic(), "lda": L.discriminant(), "qda": L.discriminant(True), "naive_bayes": L.gaussian_bayes(), "tree": L.tree(), "forest": L.forest()}
    samples = {}
    for name in ("original", "over", "under"):
        resampled(train, name).write.parquet(f"{path}/samples/{name}")
        samples[name] = spark.read.parquet(f"{path}/samples/{name}")
    everyone = train.unionByName(test)
    scores = L.scored_by_each({(m, s): (learner, rows, everyone) for m, learner in learners.items() for s, rows in samples.items()}, ["model_name", "resample"], f"{path}/scores")
    on_test = scores.join(test.select("record_id"), "record_id")
    by = ["model_name", "resample"]
    found = M.cheapest_threshold(M.threshold_sweep(scores.filter("resample = 'original'").join(test.select("record_id"), "record_id", "left_anti"), by, 100, 1, 40), by)
    thresholds = scores.select(*by).distinct().join(found.select(*by, F.col("threshold").alias("found")), by, "left").select(*by, F.coalesce("found", F.lit(0.5)).alias("threshold"))
    counts = M.confusion_counts(on_test.join(F.broadcast(thresholds), by), [*by, "threshold"], pred=F.col("score") >= F.col("threshold"))
    return (counts.withColumn("cost", M.cost(F.col("fp"), F.col("fn")))
            .withColumn("rank", F.dense_rank().over(Window.orderBy("cost")).cast("int")))


def random_search(spark: SparkSession, data_dir: str, settings: int = 15, trees: int = 500, seed: int = 1) -> DataFrame:
    """Accuracy and kappa of truck forests over random numbers of features tried per split, on shared folds."""
    path = run_dir(spark, "random_search")
    train, _, inputs = _vectors(spark, data_dir, path)
    dealt = _dealt(spark, train, path)
    tried = sorted(np.random.default_rng(seed).permutation(inputs)[:settings] + 1)
    scores = L.out_of_fold(dealt, {str(m): L.forest(trees, mtry=int(m)) for m in tried}, f"{path}/scores")
    counts = M.with_agreement(M.with_rates(M.confusion_counts(scores, ["model_name", "rep", "fold"])))
    means = counts.groupBy(F.col("model_name").cast("int").alias("mtry")).agg(F.avg("accuracy").alias("accuracy"), F.avg("kappa").alias("kappa"))
    first = F.row_number().over(Window.orderBy(F.desc("accuracy"), "mtry")) == 1
    return means.withColumn("best", first)


def approx_knn_scores(spark: SparkSession, data_dir: str, k: int = 3) -> DataFrame:
    """Share of failures among the training trucks nearest to each test truck by principal components."""
    _, train, test = _components(spark, data_dir)
    return neighbour_scores(train, test, k, "pcs").select("record_id", "label", "score")


def _support_rows(spark: SparkSession, data_dir: str, job: str, folds: int) -> tuple[DataFrame, DataFrame]:
    """Standardised inputs ``x`` of training rows, with stratified folds, and of test rows."""
    path = run_dir(spark, job)
    train, test, _ = _vectors(spark, data_dir, path)
    x = vector_to_array("features").alias("x")
    S.assign_folds(train, folds, 1).select("record_id", x, F.col("label").cast("double").alias("y"), "fold").write.parquet(f"{path}/support_rows")
    return spark.read.parquet(f"{path}/support_rows"), test.select("record_id", "label", x)


def linear_svr_model(spark: SparkSession, data_dir: str, costs: tuple[float, ...] = (0.001, 0.01, 0.1, 1.0), folds: int = 5) -> DataFrame:
    """Linear support vector regression of the failure label; the best cost in cross-validation scores test trucks."""
    train, test = _support_rows(spark, data_dir, "linear_svr_model", folds)
    cost = SV.cheapest_error(train, costs, folds)
    return SV.support_scores(test, SV.fit_support(train, [(cost, 0)])[0])


def kernel_svr_model(spark: SparkSession, data_dir: str, landmarks: int = 300) -> DataFrame:
    """Support vector regressions of the failure label with a radial and a cubic kernel, fitted on all training trucks.

    The kernels are exact for ``landmarks`` training rows, half of them failures where there are so many.
    """
    train, test = _support_rows(spark, data_dir, "kernel_svr_model", 2)
    width = len(train.first()["x"])
    known = [r["x"] for y in (0, 1) for r in S.sample_n(train.filter(F.col("y") == y), landmarks // 2, "landmarks").collect()]
    out = None
    for name, kernel in (("radial", SV.radial(1 / width)), ("polynomial", SV.cubic(1 / width))):
        inputs = SV.landmark_inputs(np.array(known), kernel)
        scores = SV.support_scores(test, SV.fit_support(train, [(1.0, 0)], inputs)[0], inputs).withColumn("kernel", F.lit(name))
        out = scores if out is None else out.unionByName(scores)
    return out.select("record_id", "kernel", "label", "score")
