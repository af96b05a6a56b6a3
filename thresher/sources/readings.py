"""Raw sensor readings turned into per-truck histogram bin counts.

A reading feeds one histogram variable; the variable's nine ascending inner
edges make ten bins: bin 1 below the first edge, bin k for
e(k-1) <= v < e(k), bin 10 at or above the last edge.  The edge table has one
row per histogram variable, so it is broadcast.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

READING_COLUMNS = ("reading_id", "truck_id", "histogram", "read_at", "received_at", "reading", "channel")


def bin_of(value: Column, edges: Column) -> Column:
    """1 + number of edges at or below the value (values on an edge go up)."""
    return (F.size(F.filter(edges, lambda e: e <= value)) + 1).cast("int")


def usable_readings(readings: DataFrame, specs: DataFrame) -> DataFrame:
    """Readings with a value and a known histogram, each with its bin."""
    good = readings.filter(F.col("reading").isNotNull() & ~F.isnan("reading"))
    return (good.join(F.broadcast(specs.select("histogram", "edges")), "histogram")
            .withColumn("bin", bin_of(F.col("reading"), F.col("edges"))).drop("edges"))


def histogram_counts(readings: DataFrame, specs: DataFrame) -> DataFrame:
    """Distinct readings counted per truck, histogram and bin.

    Copies share their ``reading_id``; de-duplication shuffles on that key,
    which spreads a hot truck's readings over all tasks, and the counts are
    combined map-side before the second shuffle.
    """
    distinct = readings.dropDuplicates(["reading_id"])
    return (usable_readings(distinct, specs).groupBy("truck_id", "histogram", "bin")
            .agg(F.count(F.lit(1)).alias("n")))
