"""Reports for those who run the trucks: vehicles to call in, and how failed ones were used."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from thresher.operators import metrics as M
from thresher.operators.ranges import numbered
from thresher.plans.readings_jobs import readings_histograms
from thresher.sources.trucks import normalised_class


def vehicle_alarms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Vehicles with an alarm of the cheapest model at its own threshold, strongest alarm first.

    Training scores alone decide the model and its threshold.
    """
    keys = ["model_name", "resample"]
    scores = M.distinct_scores(spark.read.parquet(os.path.join(data_dir, "model_scores.parquet"))).filter(~F.isnan("score"))
    best = M.cheapest_threshold(M.threshold_sweep(scores.filter("split = 'train'"), keys, 1000, 1, 200), keys)
    chosen = best.orderBy("cost", *keys).limit(1).drop("cost")
    owners = (spark.read.parquet(os.path.join(data_dir, "truck_records.parquet"))
              .select("record_id", "truck_id").filter("truck_id IS NOT NULL").distinct())
    test = scores.filter("split = 'test'").join(F.broadcast(chosen), keys).join(owners, "record_id")
    top = F.max(F.struct("score", -F.col("record_id")))
    trucks = (test.groupBy("truck_id", *keys, "threshold")
              .agg(F.count(F.lit(1)).alias("snapshots"), F.count_if(F.col("score") >= F.col("threshold")).alias("alarms"),
                   F.count_if(F.col("label") == 1).alias("failures"), top.alias("top"))
              .filter("alarms > 0")
              .select("truck_id", *keys, "threshold", "snapshots", "alarms", "failures", F.col("top.score").alias("top_score"),
                      (-F.col("top")["col2"]).alias("top_record_id")))
    return numbered(trucks, F.desc("top_score"), F.desc("alarms"), F.asc("truck_id"))


VEHICLE_ALARMS_SQL = """
WITH s AS (SELECT DISTINCT * FROM model_scores WHERE score IS NOT NULL AND NOT isnan(score)),
k AS (SELECT r.k / 1000 AS threshold FROM range(1, 201) AS r(k)),
c AS (SELECT model_name, resample, threshold,
             10 * count(*) FILTER (WHERE label = 0 AND score >= threshold)
             + 500 * count(*) FILTER (WHERE label = 1 AND score < threshold) AS cost
      FROM s, k WHERE split = 'train' GROUP BY ALL),
b AS (SELECT model_name, resample, threshold FROM c ORDER BY cost, model_name, resample, threshold LIMIT 1),
o AS (SELECT DISTINCT record_id, truck_id FROM truck_records WHERE truck_id IS NOT NULL),
t AS (SELECT truck_id, model_name, resample, threshold, count(*) AS snapshots,
             count(*) FILTER (WHERE score >= threshold) AS alarms, count(*) FILTER (WHERE label = 1) AS failures,
             max(score) AS top_score, arg_min(record_id, (-score, record_id)) AS top_record_id
      FROM s JOIN b USING (model_name, resample) JOIN o USING (record_id) WHERE split = 'test' GROUP BY ALL)
SELECT *, row_number() OVER (ORDER BY top_score DESC, alarms DESC, truck_id) AS rank FROM t WHERE alarms > 0
"""


def failing_truck_usage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean share of readings in every histogram bin, of trucks that failed and of healthy ones.

    Each truck weighs the same, however many readings it sends.
    """
    cls = normalised_class()
    outcomes = (spark.read.parquet(os.path.join(data_dir, "truck_records.parquet")).groupBy("truck_id")
                .agg(F.max(F.when(cls == "pos", 2).when(cls == "neg", 1)).alias("worst")).filter("worst IS NOT NULL")
                .select("truck_id", F.when(F.col("worst") == 2, "failed").otherwise("healthy").alias("outcome")))
    trucks = (readings_histograms(spark, data_dir).groupBy("truck_id", "histogram")
              .agg(F.sum("n").alias("total"), F.map_from_entries(F.collect_list(F.struct("bin", "n"))).alias("bins"))
              .join(outcomes, "truck_id"))
    bins = trucks.select("outcome", "histogram", "total", "bins", F.explode(F.sequence(F.lit(1), F.lit(10))).alias("bin"))
    n = F.coalesce(F.try_element_at("bins", F.col("bin")), F.lit(0))
    return bins.groupBy("outcome", "histogram", "bin").agg(
        F.count(F.lit(1)).alias("trucks"), F.sum(n).alias("readings"), F.avg(n / F.col("total")).alias("mean_share"))


FAILING_TRUCK_USAGE_SQL = """
WITH r AS (SELECT DISTINCT * FROM sensor_readings WHERE reading IS NOT NULL AND NOT isnan(reading)),
b AS (SELECT r.truck_id, r.histogram, 1 + len(list_filter(s.edges, lambda e: e <= r.reading)) AS bin
      FROM r JOIN histogram_specs s USING (histogram)),
o AS (SELECT truck_id, CASE WHEN bool_or(lower(trim(class)) = 'pos') THEN 'failed' ELSE 'healthy' END AS outcome
      FROM truck_records WHERE lower(trim(class)) IN ('neg', 'pos') GROUP BY truck_id),
t AS (SELECT outcome, truck_id, histogram, count(*) AS total FROM b JOIN o USING (truck_id) GROUP BY ALL),
n AS (SELECT truck_id, histogram, bin, count(*) AS n FROM b GROUP BY ALL)
SELECT outcome, histogram, CAST(k.bin AS INTEGER) AS bin, count(*) AS trucks, sum(coalesce(n, 0)) AS readings,
       avg(coalesce(n, 0) / total) AS mean_share
FROM t CROSS JOIN range(1, 11) AS k(bin) LEFT JOIN n USING (truck_id, histogram, bin) GROUP BY ALL
"""


def silent_vehicles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Vehicles whose last reading is longer ago than any pause between two of their readings before."""
    readings = spark.read.parquet(os.path.join(data_dir, "sensor_readings.parquet")).select("reading_id", "truck_id", "read_at").dropDuplicates(["reading_id"])
    return silences(readings)


def silences(readings: DataFrame) -> DataFrame:
    """Per truck: readings, last_read_at, silence and longest_gap in seconds, and whether it is silent.

    Pauses are taken within each hour of a truck first, then between its hours, so no task sorts all
    readings of a busy truck.
    """
    at = F.unix_micros("read_at")
    hour = [F.col("truck_id"), F.floor(at / 3_600_000_000).alias("hour")]
    timed = readings.select(*hour, at.alias("at"))
    gaps = timed.withColumn("gap", F.col("at") - F.lag("at").over(Window.partitionBy("truck_id", "hour").orderBy("at")))
    hours = gaps.groupBy("truck_id", "hour").agg(F.count("*").alias("n"), F.min("at").alias("first"), F.max("at").alias("last"), F.max("gap").alias("gap"))
    pause = F.col("first") - F.lag("last").over(Window.partitionBy("truck_id").orderBy("hour"))
    trucks = hours.withColumn("pause", pause).groupBy("truck_id").agg(
        F.sum("n").alias("readings"), F.max("last").alias("last"), (F.greatest(F.max("gap"), F.max("pause")) / 1e6).alias("longest_gap"))
    end = hours.agg(F.max("last").alias("end"))
    silence = (F.col("end") - F.col("last")) / 1e6
    return trucks.join(F.broadcast(end)).select("truck_id", "readings", F.timestamp_micros("last").alias("last_read_at"), silence.alias("silence"),
                                               "longest_gap", (silence > F.col("longest_gap")).alias("silent"))


SILENT_VEHICLES_SQL = """
WITH r AS (SELECT DISTINCT reading_id, truck_id, read_at, epoch_us(read_at) AS us FROM sensor_readings),
g AS (SELECT *, us - lag(us) OVER (PARTITION BY truck_id ORDER BY us) AS gap FROM r)
SELECT truck_id, count(*) AS readings, CAST(max(read_at) AS TIMESTAMP) AS last_read_at, ((SELECT max(us) FROM r) - max(us)) / 1e6 AS silence,
       max(gap) / 1e6 AS longest_gap, ((SELECT max(us) FROM r) - max(us)) > max(gap) AS silent
FROM g GROUP BY truck_id
"""
