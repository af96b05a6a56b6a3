"""Jobs that build histogram variables from raw sensor readings."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from thresher.sources.readings import histogram_counts


def readings_histograms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per truck, histogram and bin: the number of distinct usable readings."""
    readings = spark.read.parquet(os.path.join(data_dir, "sensor_readings.parquet"))
    specs = spark.read.parquet(os.path.join(data_dir, "histogram_specs.parquet"))
    return histogram_counts(readings, specs)


READINGS_HISTOGRAMS_SQL = """
WITH r AS (SELECT DISTINCT * FROM sensor_readings WHERE reading IS NOT NULL AND NOT isnan(reading)),
b AS (SELECT r.truck_id, r.histogram,
             CAST(1 + len(list_filter(s.edges, lambda e: e <= r.reading)) AS INTEGER) AS bin
      FROM r JOIN histogram_specs s USING (histogram))
SELECT truck_id, histogram, bin, count(*) AS n FROM b GROUP BY ALL
"""
