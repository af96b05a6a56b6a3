"""Feature derivation and imputation fitted on training rows, applied to any rows.

Fitted statistics are one value (or a few) per feature, so a fitted step is a
small dictionary kept on the driver and shipped inside column expressions;
applying it is a projection that runs wherever the rows are.  Statistics are
computed in long (feature, value) form so plans stay small however many
features there are.
"""

from __future__ import annotations

import json
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from thresher.functions import histograms as H
from thresher.functions.random import uniform
from thresher.operators.medians import log_medians
from thresher.operators.profile import feature_values
from thresher.operators.ranges import exact_quantiles

#: Missing-group indicators of the truck study: flag name and the columns
#: (``_000`` suffix implied) any of which being null sets the flag.
MISSING_GROUPS = {
    "group2_na": ("ad", "cf", "cg", "co"),
    "group3_na": ("ct", "cu", "cx", "cy", "cz", "da", "db", "dc"),
    "group2500_na": ("ae", "af", "av", "ax", "be", "bf", "ce", "dd"),
    "group2723_na": ("ar", "bc", "bd", "bz", "cp", "de", "dp", "dq", "dr", "ds", "dt", "du",
                     "dv", "dx", "dy"),
    "group4800_na": ("df", "dg", "dh", "di", "eb"),
}
#: Flag order of the study's output.
FLAG_ORDER = ("group2_na", "group3_na", "hist_na", "group2500_na", "group2723_na", "group4800_na")
#: Zero-inflated truck counters imputed on the log scale (``_000`` unless shown).
ZERO_INFLATED = ("ad_000", "cf_000", "cg_000", "co_000", "ct_000", "cu_000", "cx_000", "cy_000",
                 "cz_000", "da_000", "db_000", "dc_000", "bk_000", "bl_000", "bm_000", "bn_000",
                 "bo_000", "bp_000", "bq_000", "br_000", "cl_000", "cm_000", "ed_000", "ec_00")


def any_null(cols: Sequence[str]) -> Column:
    out = F.lit(False)
    for c in cols:
        out = out | F.col(c).isNull()
    return out.cast("int")


def missing_flags(rows: DataFrame, histograms: Mapping[str, Sequence[str]],
                  groups: Mapping[str, Sequence[str]] = MISSING_GROUPS,
                  presence: str = "ac_000") -> DataFrame:
    """Missing-group indicators and a presence indicator, taken before imputation."""
    flags = {name: any_null([f"{p}_000" for p in cols]) for name, cols in groups.items()}
    flags["hist_na"] = H.any_first_bin_missing(histograms).cast("int")
    ordered = [flags[n].alias(n) for n in FLAG_ORDER if n in flags]
    ordered += [flags[n].alias(n) for n in flags if n not in FLAG_ORDER]
    return rows.select("record_id", *ordered,
                       F.col(presence).isNotNull().cast("int").alias("ac_present"))


def log1p_value(col: Column) -> Column:
    """ln(1 + x); null for null, NaN or x below -1."""
    x = F.nanvl(col.cast("double"), F.lit(None).cast("double"))
    return F.when(x >= -1, F.log1p(x))


def log1p_long(rows: DataFrame, features: Sequence[str]) -> DataFrame:
    """One row per record and feature with ln(1 + x)."""
    long = feature_values(rows, features, keep=("record_id",))
    return long.select("record_id", "feature", log1p_value(F.col("value")).alias("value"))


def _collect_map(df: DataFrame, key: str, value: str) -> dict:
    return {r[key]: r[value] for r in df.select(key, value).collect()}


def exact_medians(long: DataFrame) -> DataFrame:
    """Interpolated median of present values per feature.

    A sketch bounds each median first, by ranks five times as wide as its error. Only values within the
    bounds are counted one by one; those on either side count as one value, so few rows are shuffled.
    """
    present = long.filter(F.col("value").isNotNull()).select("feature", "value")
    ordered = F.nanvl("value", F.lit(float("inf")))
    bounds = present.groupBy("feature").agg(F.percentile_approx(ordered, [0.495, 0.505], 1000).alias("near"))
    v, near = F.col("value"), F.col("near")
    kept = F.when(v < near[0], F.lit(float("-inf"))).when(v > near[1], F.lit(float("nan"))).otherwise(v)
    counted = present.join(F.broadcast(bounds), "feature").groupBy("feature", kept.alias("value")).agg(F.count(F.lit(1)).alias("freq"))
    return exact_quantiles(counted, (0.5,)).select("feature", F.col("q")[0].alias("median"))


@dataclass
class MedianFill:
    """Exact training medians of ln(1 + x); a missing value becomes its column's median."""

    medians: dict[str, float | None]

    @classmethod
    def fit(cls, train: DataFrame, features: Sequence[str]) -> MedianFill:
        meds = _collect_map(log_medians(train, features), "feature", "median")
        return cls({f: meds.get(f) for f in features})

    def value(self, feature: str) -> Column:
        fill = self.medians.get(feature)
        y = log1p_value(F.col(feature))
        return y if fill is None else F.coalesce(y, F.lit(float(fill)))

    def long(self, rows: DataFrame) -> DataFrame:
        """One row per record and feature: value (filled) and whether it was filled."""
        feats = list(self.medians)
        fills = rows.sparkSession.createDataFrame(
            [(f, m) for f, m in self.medians.items()], "feature string, fill double")
        long = log1p_long(rows, feats).join(F.broadcast(fills), "feature")
        return long.select("record_id", "feature",
                           F.coalesce(F.col("value"), F.col("fill")).alias("value"),
                           (F.col("value").isNull() & F.col("fill").isNotNull()).alias("filled"))

    def save(self, spark: SparkSession, path: str) -> None:
        spark.createDataFrame([(json.dumps(self.medians),)], "medians string") \
            .write.mode("overwrite").json(path)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> MedianFill:
        return cls(json.loads(spark.read.json(path).first()["medians"]))


@dataclass
class Standardizer:
    """Training mean and sample deviation (divisor n - 1) of present values per feature."""

    mean: dict[str, float | None]
    sd: dict[str, float | None]

    @classmethod
    def fit_long(cls, long: DataFrame) -> Standardizer:
        rows = (long.groupBy("feature")
                .agg(F.avg("value").alias("mean"), F.stddev_samp("value").alias("sd")).collect())
        return cls({r["feature"]: r["mean"] for r in rows}, {r["feature"]: r["sd"] for r in rows})

    def long(self, long: DataFrame) -> DataFrame:
        stats = long.sparkSession.createDataFrame(
            [(f, self.mean.get(f), self.sd.get(f)) for f in self.mean], "feature string, mu double, sd double")
        joined = long.join(F.broadcast(stats), "feature", "left")
        z = F.when(F.col("sd") > 0, (F.col("value") - F.col("mu")) / F.col("sd"))
        return joined.select("record_id", "feature", z.alias("z"))


@dataclass
class ZeroInflatedFill:
    """Fills a missing ln(1 + x) with m (median non-zero) with probability p, else 0."""

    p: dict[str, float | None]
    m: dict[str, float | None]
    seed: str = "zero-inflated"
    columns: list[str] = field(default_factory=list)

    @classmethod
    def fit(cls, train: DataFrame, columns: Sequence[str] = ZERO_INFLATED,
            seed: str = "zero-inflated") -> ZeroInflatedFill:
        cols = list(columns)
        long = feature_values(train, cols, keep=()).select(
            "feature", log1p_value(F.col("value")).alias("value")).filter(F.col("value").isNotNull())
        v = F.col("value")
        share = long.groupBy("feature").agg(F.avg((v != 0).cast("double")).alias("p"))
        med = exact_medians(long.filter(v != 0))
        rows = share.join(med, "feature", "full").collect()
        p = {r["feature"]: r["p"] for r in rows}
        m = {r["feature"]: r["median"] for r in rows}
        return cls({c: p.get(c) for c in cols}, {c: m.get(c) for c in cols}, seed, cols)

    def draw(self, feature: str) -> Column:
        return uniform(f"{self.seed}:{feature}", "record_id")

    def value(self, feature: str) -> Column:
        y = log1p_value(F.col(feature))
        p, m = self.p.get(feature), self.m.get(feature)
        if p is None:
            return y
        fill = F.when(self.draw(feature) < F.lit(float(p)), F.lit(float(m) if m is not None else 0.0)) \
            .otherwise(F.lit(0.0))
        return F.coalesce(y, fill)

    def transform(self, rows: DataFrame) -> DataFrame:
        """Replaces each imputed column by its filled log value."""
        return rows.withColumns({c: self.value(c) for c in self.columns})

    def report(self, rows: DataFrame) -> DataFrame:
        """Per column: p, m, missing cells and cells set to m, over ``rows``."""
        aggs = []
        for i, c in enumerate(self.columns):
            miss = log1p_value(F.col(c)).isNull()
            to_m = miss & (self.draw(c) < F.lit(float(self.p[c]) if self.p[c] is not None else -1.0))
            to_m = to_m & F.lit(self.m[c] is not None)
            aggs += [F.count_if(miss).alias(f"missing{i}"), F.count_if(to_m).alias(f"to_m{i}")]
        wide = rows.agg(*aggs)
        entries = [F.struct(F.lit(c).alias("feature"),
                            F.lit(self.p[c]).cast("double").alias("p"),
                            F.lit(self.m[c]).cast("double").alias("m"),
                            F.col(f"missing{i}").alias("missing"), F.col(f"to_m{i}").alias("to_m"))
                   for i, c in enumerate(self.columns)]
        return wide.select(F.explode(F.array(*entries)).alias("e")).select("e.*")


def histogram_means(rows: DataFrame, train: DataFrame,
                    histograms: Mapping[str, Sequence[str]]) -> DataFrame:
    """Mean of logged bins per record and histogram, undefined means filled by the training median."""
    def means(df: DataFrame, keep: Sequence[str]) -> DataFrame:
        entries = [F.struct(F.lit(h).alias("histogram"), H.log_mean(cols).alias("raw_mean"))
                   for h, cols in histograms.items()]
        return df.select(*keep, F.explode(F.array(*entries)).alias("_h")).select(*keep, "_h.*")

    fills = (means(train, ()).withColumnsRenamed({"histogram": "feature", "raw_mean": "value"})
             .transform(exact_medians).withColumnRenamed("feature", "histogram"))
    out = means(rows, ("record_id",)).join(F.broadcast(fills), "histogram", "left")
    return out.select("record_id", "histogram",
                      F.coalesce(F.col("raw_mean"), F.col("median")).alias("mean_log"),
                      (F.col("raw_mean").isNull() & F.col("median").isNotNull()).alias("filled"))
