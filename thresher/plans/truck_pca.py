"""Principal-component jobs over trucks: projection, explained variance, PCA-based classifiers."""

from __future__ import annotations

from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from thresher.operators import pca as PC
from thresher.operators import sampling as S
from thresher.plans.truck_models import cost_threshold, load_split, logistic, scores_of, test_cost


def _components(spark: SparkSession, data_dir: str, k: int = 100):
    train, test, cat = load_split(spark, data_dir)
    comp = PC.Components.fit(train, cat.features, k)
    return comp, comp.transform(train).persist(), comp.transform(test)


def pca_projection(spark: SparkSession, data_dir: str, k: int = 100) -> DataFrame:
    """Scores of every clean snapshot on the leading components, in long form."""
    train, test, cat = load_split(spark, data_dir)
    comp = PC.Components.fit(train, cat.features, k)
    return PC.long_scores(comp.transform(train.unionByName(test)))


def explained_variance(spark: SparkSession, data_dir: str, target: float = 0.959) -> DataFrame:
    """Eigenvalue, share and running share of every component; the first past ``target`` flagged."""
    train, _, cat = load_split(spark, data_dir)
    comp = PC.Components.fit(train, cat.features, k=10 ** 6)
    eig = comp.eigenvalues()
    total = float(len(comp.inputs.kept))
    rows, run, flagged = [], 0.0, False
    for j, v in enumerate(eig, start=1):
        share = float(v) / total
        run += share
        first = (not flagged) and run > target
        flagged = flagged or first
        rows.append((j, float(v), share, run, first))
    return spark.createDataFrame(rows, "component int, eigenvalue double, share double, cumulative double, "
                                       "first_past boolean")


def pca_cost_study(spark: SparkSession, data_dir: str, k: int = 100) -> DataFrame:
    """Logistic regression on the first components, cost-minimising threshold, test cost."""
    _, train, test = _components(spark, data_dir, k)
    model = logistic(train, "pcs")
    t = cost_threshold(scores_of(model, train))
    return test_cost(scores_of(model, test), t)


def lda_model(spark: SparkSession, data_dir: str, k: int = 100) -> DataFrame:
    """Linear discriminant posterior of failure on component scores."""
    _, train, test = _components(spark, data_dir, k)
    return PC.discriminant_scores(train, test, quadratic=False)


def qda_model(spark: SparkSession, data_dir: str, k: int = 100) -> DataFrame:
    """Quadratic discriminant posterior with one covariance per class on the first k' components.

    k' = min(k, rows of the smaller class - 2); no rows when k' < 1.
    """
    comp, train, test = _components(spark, data_dir, k)
    counts = S.class_counts(train)
    kk = min(comp.k, min(counts.get(0, 0), counts.get(1, 0)) - 2)
    if kk < 1:
        return spark.createDataFrame([], "record_id long, label int, score double")

    def first(df: DataFrame) -> DataFrame:
        return df.withColumn("pcs", array_to_vector(F.slice(vector_to_array("pcs"), 1, kk)))

    return PC.discriminant_scores(first(train), first(test), quadratic=True)
