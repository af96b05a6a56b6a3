"""The whole cleaning recipe for truck snapshots, fitted on training rows and applied to any.

Missing flags come first, as they tell more about failures than most values. Then near-empty and
redundant counters go, everything is logged, zero-inflated counters are filled with zero or their usual
value, bins with their medians, and the remaining counters by chained matching with similar trucks.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from thresher.functions import histograms as H
from thresher.operators import features as FE
from thresher.operators.chained_matching import ChainedMatching
from thresher.plans.truck_models import load_split
from thresher.session import run_dir
from thresher.sources.trucks import FeatureCatalog

#: Counters that go before gaps are filled: mostly missing, nearly always zero, constant, or copies of others.
EARLY_DROPS = ("ab_000", "cr_000", "ch_000", "cv_000",
               "ah_000", "al_000", "ao_000", "aq_000", "as_000", "au_000", "bb_000", "bg_000", "bt_000", "bv_000", "bx_000", "cd_000",
               "ci_000", "cq_000", "dj_000", "dk_000", "dl_000", "dm_000", "dn_000", "ds_000", "dz_000", "ea_000", "ef_000", "eg_000")
#: Columns that go afterwards, as others nearly determine them.
LATE_DROPS = ("af_000", "an_000", "ap_000", "bh_000", "bj_000", "cc_000", "ct_000", "ac_present")


@dataclass
class TruckRecipe:
    """Fitted fills; ``transform`` returns any snapshots without gaps."""

    catalog: FeatureCatalog
    zero_inflated: FE.ZeroInflatedFill
    medians: FE.MedianFill
    mean_fills: dict[str, float]
    matched: list[str]
    matching: ChainedMatching

    @classmethod
    def fit(cls, train: DataFrame, catalog: FeatureCatalog, sweeps: int = 3, seed: int = 1) -> TruckRecipe:
        """``train`` holds distinct clean snapshots; their labels aren't used."""
        counters = [c for c in catalog.features if c not in EARLY_DROPS and c not in catalog.bins]
        zero_inflated = FE.ZeroInflatedFill.fit(train, [c for c in FE.ZERO_INFLATED if c in counters])
        matched = [c for c in counters if c not in zero_inflated.columns]
        medians = FE.MedianFill.fit(train, catalog.bins)
        means = train.select(*[H.log_mean(b).alias(h) for h, b in catalog.histograms.items()]).unpivot([], list(catalog.histograms), "feature", "value")
        mean_fills = {r["feature"]: r["median"] for r in FE.exact_medians(means).collect()}
        recipe = cls(catalog, zero_inflated, medians, mean_fills, matched, None)
        together = [[f"{c}_000" for c in g if f"{c}_000" in matched] for g in FE.MISSING_GROUPS.values()]
        recipe.matching = ChainedMatching.fit(recipe.derived(train), "record_id", recipe.inputs, groups=[g for g in together if g], sweeps=sweeps, seed=seed)
        return recipe

    @property
    def extras(self) -> dict[str, Column]:
        """Columns made from others: missing flags, and mean and peak of every histogram."""
        bins = self.catalog.histograms
        flags = {name: FE.any_null([f"{c}_000" for c in g]) for name, g in FE.MISSING_GROUPS.items()}
        none = H.any_first_bin_missing(bins)
        return (flags | {"hist_na": none.cast("int"), "ac_present": F.col("ac_000").isNotNull().cast("int")}
                | {f"{h}_m": F.coalesce(H.log_mean(b), F.lit(self.mean_fills.get(h))) for h, b in bins.items()}
                | {f"{h}_f": H.argmax(b, none, self.catalog.bin_numbers.get(h)) for h, b in bins.items()})

    @property
    def inputs(self) -> list[str]:
        """What the matching looks at: the counters that it fills, and the derived columns."""
        return [*self.matched, *self.extras]

    def derived(self, rows: DataFrame) -> DataFrame:
        """Snapshots with all columns of the recipe; only counters for matching still have gaps."""
        return rows.select("record_id", "split", "label", *[self.zero_inflated.value(c).alias(c) for c in self.zero_inflated.columns],
                           *[self.medians.value(c).alias(c) for c in self.catalog.bins],
                           *[FE.log1p_value(F.col(c)).alias(c) for c in self.matched], *[v.alias(k) for k, v in self.extras.items()])

    def completed(self, rows: DataFrame, filled: DataFrame) -> DataFrame:
        """Derived columns of ``rows`` with the gaps that the matching has ``filled``."""
        kept = self.derived(rows).drop(*self.matched, *LATE_DROPS)
        return kept.join(filled.select("record_id", *[c for c in self.matched if c not in LATE_DROPS]), "record_id")

    def transform(self, rows: DataFrame) -> DataFrame:
        return self.completed(rows, self.matching.transform(self.derived(rows)))


def truck_prepare(spark: SparkSession, data_dir: str, out_dir: str | None = None, sweeps: int = 3) -> DataFrame:
    """Fit the recipe on training trucks, and write and return the prepared trucks of both splits.

    Beside them lie the fitted fills: ``zero_inflated`` (p, m) and ``medians``.
    """
    train, test, catalog = load_split(spark, data_dir)
    recipe = TruckRecipe.fit(train, catalog, sweeps)
    out = out_dir or run_dir(spark, "truck_prepare")
    done = recipe.completed(train, recipe.matching.completed).unionByName(recipe.transform(test))
    done.write.mode("overwrite").partitionBy("split").parquet(f"{out}/prepared")
    zi = recipe.zero_inflated
    spark.createDataFrame([(c, zi.p[c], zi.m[c]) for c in zi.columns], "feature string, p double, m double").write.mode("overwrite").parquet(f"{out}/zero_inflated")
    spark.createDataFrame([*recipe.medians.medians.items()], "feature string, median double").write.mode("overwrite").parquet(f"{out}/medians")
    return spark.read.parquet(f"{out}/prepared")


def impute_pmm(spark: SparkSession, data_dir: str, sweeps: int = 3) -> DataFrame:
    """Every gap that chained matching fills in the remaining counters: record_id, feature, value (logged), split."""
    train, test, catalog = load_split(spark, data_dir)
    recipe = TruckRecipe.fit(train, catalog, sweeps)
    filled = recipe.matching.completed.unionByName(recipe.matching.transform(recipe.derived(test)))
    ids = ["record_id", "feature"]
    gaps = recipe.derived(train.unionByName(test)).unpivot(["record_id", "split"], recipe.matched, "feature", "had").filter("had IS NULL").drop("had")
    values = filled.select("record_id", *recipe.matched).unpivot(["record_id"], recipe.matched, "feature", "value")
    return gaps.join(values, ids).select("record_id", "split", "feature", "value")
