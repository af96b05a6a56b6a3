"""Truck snapshots: typed reading, validation, label normalisation and staging.

A truck snapshot carries 170 nullable counters and histogram bins.  Which
column is a counter and which is a bin of which histogram comes from the
feature catalog, never from the column name (a counter may also end in
``_000``).
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

KEY_COLUMNS = ("record_id", "split", "class", "truck_id")


@dataclass(frozen=True)
class FeatureCatalog:
    """Ordered truck feature names and the histogram each bin belongs to."""

    features: tuple[str, ...]
    counters: tuple[str, ...]
    histograms: dict[str, tuple[str, ...]] = field(hash=False)
    bin_numbers: dict[str, tuple[int, ...]] = field(hash=False, default_factory=dict)

    @property
    def bins(self) -> tuple[str, ...]:
        return tuple(c for h in self.histograms for c in self.histograms[h])

    def schema(self) -> T.StructType:
        """Declared schema of the raw snapshot table: keys plus all features."""
        fields = [
            T.StructField("record_id", T.LongType()),
            T.StructField("split", T.StringType()),
            T.StructField("class", T.StringType()),
            T.StructField("truck_id", T.LongType()),
        ]
        fields += [T.StructField(c, T.DoubleType()) for c in self.features]
        return T.StructType(fields)


def load_catalog(spark: SparkSession, catalog_path: str) -> FeatureCatalog:
    """Reads the fixed-size feature catalog (one row per feature) to the driver.

    A bin whose histogram or bin number is unknown stays a feature but joins
    no histogram.
    """
    rows = (
        spark.read.parquet(catalog_path)
        .select("feature", "kind", "histogram", "bin", "position")
        .orderBy("position")
        .collect()
    )
    features = tuple(r["feature"] for r in rows)
    counters = tuple(r["feature"] for r in rows if r["kind"] == "counter")
    hist: dict[str, list[tuple[int, str]]] = {}
    for r in rows:
        if r["kind"] == "bin" and r["histogram"] is not None and r["bin"] is not None:
            hist.setdefault(r["histogram"], []).append((r["bin"], r["feature"]))
    histograms = {h: tuple(c for _, c in sorted(v)) for h, v in sorted(hist.items())}
    numbers = {h: tuple(b for b, _ in sorted(v)) for h, v in sorted(hist.items())}
    return FeatureCatalog(features, counters, histograms, numbers)


def read_trucks(spark: SparkSession, path: str, catalog: FeatureCatalog) -> DataFrame:
    """Raw snapshots read with the declared schema."""
    return spark.read.schema(catalog.schema()).parquet(path)


def normalised_class(col: str = "class"):
    return F.lower(F.trim(F.col(col)))


def truck_rows(raw: DataFrame, catalog: FeatureCatalog, nan_as_null: bool = False) -> DataFrame:
    """Distinct snapshots with a clean ``neg``/``pos`` class and a 0/1 ``label``.

    Copies share their ``record_id``; the text columns take part in the key so
    that the other columns can be hashed without a sort.  NaN readings are treated as missing unless ``nan_as_null`` is off.
    """
    cls = normalised_class()
    out = (
        raw.filter(cls.isin("neg", "pos"))
        .dropDuplicates(["record_id", "split", "class"])
        .withColumn("label", (cls == "pos").cast("int"))
    )
    if nan_as_null:
        out = out.withColumns({c: F.nanvl(F.col(c), F.lit(None).cast("double"))
                               for c in catalog.features})
    return out


def training_rows(raw: DataFrame, catalog: FeatureCatalog, nan_as_null: bool = False) -> DataFrame:
    """Clean snapshots of the training split."""
    return truck_rows(raw.filter(F.col("split") == "train"), catalog, nan_as_null)


def load_trucks(spark: SparkSession, trucks_path: str, catalog_path: str,
                train_only: bool = False) -> tuple[DataFrame, FeatureCatalog]:
    """Convenience loader: clean snapshots (optionally training only) and the catalog."""
    catalog = load_catalog(spark, catalog_path)
    raw = read_trucks(spark, trucks_path, catalog)
    rows = training_rows(raw, catalog) if train_only else truck_rows(raw, catalog)
    return rows, catalog


def _reason(catalog: FeatureCatalog):
    cls = normalised_class()
    negative = F.greatest(*[F.col(c) < 0 for c in catalog.features])
    nan = F.greatest(*[F.isnan(F.col(c)) for c in catalog.features])
    return (
        F.when(cls.isNull() | ~cls.isin("neg", "pos"), F.lit("bad_class"))
        .when(~F.col("split").isin("train", "test"), F.lit("bad_split"))
        .when(F.coalesce(nan, F.lit(False)), F.lit("nan_feature"))
        .when(F.coalesce(negative, F.lit(False)), F.lit("negative_feature"))
    )


def ingest_trucks(spark: SparkSession, trucks_path: str, catalog_path: str,
                  out_dir: str) -> DataFrame:
    """Validates raw snapshots and stages them for later jobs.

    Writes ``<out_dir>/staged`` (valid distinct rows with ``label``, partitioned
    by split) and ``<out_dir>/quarantine`` (invalid distinct rows with a
    ``reason``), both overwritten on every run, and returns per split:
    rows_read, repeats, quarantined, staged and positives.
    """
    catalog = load_catalog(spark, catalog_path)
    raw = read_trucks(spark, trucks_path, catalog)
    first = {c: F.first(c) for c in ("split", "class", "truck_id", *catalog.features)}
    annotated = (
        raw.groupBy("record_id")
        .agg(F.count(F.lit(1)).alias("copies"), *[v.alias(k) for k, v in first.items()])
        .withColumn("reason", _reason(catalog))
        .withColumn("label", (normalised_class() == "pos").cast("int"))
        .persist(StorageLevel.MEMORY_AND_DISK)
    )
    cols = list(KEY_COLUMNS) + list(catalog.features)
    (annotated.filter(F.col("reason").isNull()).select(*cols, "label")
     .write.mode("overwrite").partitionBy("split").parquet(f"{out_dir}/staged"))
    (annotated.filter(F.col("reason").isNotNull()).select(*cols, "reason")
     .write.mode("overwrite").parquet(f"{out_dir}/quarantine"))
    summary = (
        annotated.groupBy("split")
        .agg(
            F.sum("copies").alias("rows_read"),
            F.sum(F.col("copies") - 1).alias("repeats"),
            F.count_if(F.col("reason").isNotNull()).alias("quarantined"),
            F.count_if(F.col("reason").isNull()).alias("staged"),
            F.count_if(F.col("reason").isNull() & (F.col("label") == 1)).alias("positives"),
        )
        .collect()
    )
    annotated.unpersist()
    schema = ("split string, rows_read bigint, repeats bigint, quarantined bigint, "
              "staged bigint, positives bigint")
    return spark.createDataFrame([tuple(r) for r in summary], schema)


def read_staged(spark: SparkSession, out_dir: str) -> DataFrame:
    """The staged clean snapshot table written by :func:`ingest_trucks`."""
    return spark.read.parquet(f"{out_dir}/staged")
