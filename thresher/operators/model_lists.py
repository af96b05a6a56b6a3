"""Learners with one interface, and their scores for rows that they haven't seen.

A learner takes rows to fit and rows to score, both with record_id, a 0/1 label and a vector
``features``, and returns record_id, label and the score for label 1.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping
from concurrent.futures import ThreadPoolExecutor

from pyspark import inheritable_thread_target
from pyspark.ml.classification import DecisionTreeClassifier, LogisticRegression, NaiveBayes, RandomForestClassifier
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from thresher.operators.model_inputs import by_core, positive_probability
from thresher.operators.neighbours import neighbour_scores
from thresher.operators.pca import discriminant_scores

Learner = Callable[[DataFrame, DataFrame], DataFrame]


def estimator(make: Callable[[], object]) -> Learner:
    """A learner from an MLlib classifier."""

    def run(fit: DataFrame, rows: DataFrame) -> DataFrame:
        return make().fit(fit).transform(rows).select("record_id", "label", positive_probability().alias("score"))

    return run


def tree(depth: int = 12) -> Learner:
    return estimator(lambda: DecisionTreeClassifier(labelCol="label", maxDepth=depth, minInstancesPerNode=5, seed=42))


def forest(trees: int = 100, depth: int = 12, mtry: int | str = "sqrt") -> Learner:
    grow = estimator(lambda: RandomForestClassifier(labelCol="label", numTrees=trees, maxDepth=depth, featureSubsetStrategy=str(mtry), seed=42))
    return lambda fit, rows: grow(by_core(fit), rows)


def logistic() -> Learner:
    return estimator(lambda: LogisticRegression(labelCol="label", regParam=0.0, maxIter=100))


def gaussian_bayes() -> Learner:
    return estimator(lambda: NaiveBayes(labelCol="label", modelType="gaussian"))


def discriminant(quadratic: bool = False) -> Learner:
    return lambda fit, rows: discriminant_scores(fit, rows, quadratic, "features")


def neighbours(k: int = 3) -> Learner:
    return lambda fit, rows: neighbour_scores(fit, rows, k).select("record_id", "label", "score")


def scored_by_each(tasks: Mapping[tuple, tuple[Learner, DataFrame, DataFrame]], names: list[str], path: str, parallel: int = 4) -> DataFrame:
    """Fit and score every task, some at a time, and return all scores with the task's values in columns ``names``.

    Every task writes its scores below ``path``, so finished ones are never computed again.
    """

    def run(item: tuple) -> str:
        (key, (learner, fit, rows)), place = item
        scores = learner(fit, rows).select(*[F.lit(v).alias(n) for n, v in zip(names, key)], F.col("record_id"), F.col("label"), F.col("score"))
        scores.write.parquet(place)
        return place

    spark = next(iter(tasks.values()))[1].sparkSession
    places = [f"{path}/{i}" for i in range(len(tasks))]
    with ThreadPoolExecutor(parallel) as pool:
        done = [*pool.map(inheritable_thread_target(spark)(run), zip(tasks.items(), places))]
    return spark.read.parquet(*done)


def out_of_fold(dealt: DataFrame, learners: Mapping[str, Learner], path: str, parallel: int = 4) -> DataFrame:
    """Scores (model_name, rep, fold, record_id, label, score) of every row by models that were fitted without it.

    ``dealt`` holds each row once for each ``rep`` with its ``fold`` there, the same for all learners.
    """
    folds = sorted(map(tuple, dealt.select("rep", "fold").distinct().collect()))
    rows = ["record_id", "label", "features"]
    tasks = {(name, rep, fold): (learner, dealt.filter((F.col("rep") == rep) & (F.col("fold") != fold)).select(*rows),
                                 dealt.filter((F.col("rep") == rep) & (F.col("fold") == fold)).select(*rows))
             for name, learner in learners.items() for rep, fold in folds}
    return scored_by_each(tasks, ["model_name", "rep", "fold"], path, parallel)
