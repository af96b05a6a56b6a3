"""The cleaning recipe: what it drops, fills and leaves alone."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from thresher.plans import truck_recipe as R
from thresher.plans.truck_models import load_split


@pytest.fixture(scope="module")
def fitted(spark, sf_dir):
    train, test, catalog = load_split(spark, sf_dir)
    return train, test, R.TruckRecipe.fit(train, catalog, sweeps=1)


def test_recipe_drops_and_fills(fitted):
    train, test, recipe = fitted
    assert len({*R.EARLY_DROPS, *R.LATE_DROPS}) == 36
    done = recipe.transform(test).persist()
    assert done.count() == test.count()
    assert not {*R.EARLY_DROPS, *R.LATE_DROPS} & {*done.columns}
    nulls = done.select(*[F.count_if(F.col(c).isNull()).alias(c) for c in done.columns]).first().asDict()
    assert not any(nulls.values()), nulls
    kept = test.select("record_id", F.log1p("aa_000").alias("before")).join(done.select("record_id", "aa_000"), "record_id")
    assert kept.filter("before IS NOT NULL AND abs(before - aa_000) > 1e-12").count() == 0
    done.unpersist()


def test_fills_are_observed_values(fitted):
    train, _, recipe = fitted
    column = max((c for c in recipe.matched if c not in R.LATE_DROPS), key=lambda c: train.filter(F.col(c).isNull()).count() if c in ("ae_000", "ar_000", "df_000") else -1)
    seen = {r[0] for r in train.select(F.log1p(column)).distinct().collect()} - {None}
    assert {r[0] for r in recipe.matching.completed.select(column).distinct().collect()} <= seen


def test_label_is_not_used(fitted):
    train, _, recipe = fitted
    flipped = R.TruckRecipe.fit(train.withColumn("label", 1 - F.col("label")), recipe.catalog, sweeps=1)
    both = flipped.matching.completed.select("record_id", F.col("ar_000").alias("other")).join(recipe.matching.completed, "record_id")
    assert both.filter("abs(other - ar_000) > 1e-9").count() <= both.count() // 50
