"""Per-truck histogram bin counts kept current while sensor readings stream in.

Readings arrive as files in a landing folder. Each ``reading_id`` counts once,
however late it or a copy of it arrives. Copies are exact, so a copy carries the
arrival time of the first delivery: every micro-batch leaves out the ids that
earlier batches counted on the arrival days that it touches, and no others need
to be read. A batch writes its ids and its counts under its batch id, so a
replayed batch overwrites its own output, and readers add the counts up. The
checkpoint folder makes a stopped job resume where it left off.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from thresher.session import folder_key, shared_dir
from thresher.sources.readings import usable_readings

READING_SCHEMA = T.StructType([
    T.StructField("reading_id", T.LongType()),
    T.StructField("truck_id", T.LongType()),
    T.StructField("histogram", T.StringType()),
    T.StructField("read_at", T.TimestampType()),
    T.StructField("received_at", T.TimestampType()),
    T.StructField("reading", T.DoubleType()),
    T.StructField("channel", T.IntegerType()),
])
COUNTED_SCHEMA = "reading_id long, batch_id long, arrival_day date"


def _count_batch(specs: DataFrame, result_dir: str):
    def write(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        day = F.coalesce(F.to_date("received_at"), F.lit("1970-01-01").cast("date"))
        fresh = batch.dropDuplicates(["reading_id"]).withColumn("arrival_day", day).persist()
        if batch_id:
            days = [r.arrival_day for r in fresh.select("arrival_day").distinct().collect()]
            counted = (spark.read.schema(COUNTED_SCHEMA).parquet(f"{result_dir}/counted")
                       .filter((F.col("batch_id") < batch_id) & F.col("arrival_day").isin(days)))
            new = fresh.join(counted.select("reading_id", "arrival_day"), ["reading_id", "arrival_day"], "left_anti")
        else:
            new = fresh
        (usable_readings(new, specs).groupBy("truck_id", "histogram", "bin").agg(F.count(F.lit(1)).alias("n"))
         .write.mode("overwrite").parquet(f"{result_dir}/counts/batch_id={batch_id}"))
        (new.select("reading_id", "arrival_day").repartition("arrival_day").write.mode("overwrite").partitionBy("arrival_day")
         .parquet(f"{result_dir}/counted/batch_id={batch_id}"))
        fresh.unpersist()
    return write


def run_histogram_stream(spark: SparkSession, landing_dir: str, specs_path: str, result_dir: str,
                         checkpoint_dir: str, files_per_batch: int = 1000) -> None:
    """Processes every file now in ``landing_dir`` and stops; rerun to pick up later files."""
    readings = (spark.readStream.schema(READING_SCHEMA)
                .option("maxFilesPerTrigger", files_per_batch).parquet(landing_dir))
    query = (readings.writeStream.foreachBatch(_count_batch(spark.read.parquet(specs_path), result_dir))
             .option("checkpointLocation", checkpoint_dir)
             .trigger(availableNow=True).start())
    query.awaitTermination()


def read_histogram_table(spark: SparkSession, result_dir: str) -> DataFrame:
    """The current count of every (truck, histogram, bin)."""
    return (spark.read.parquet(f"{result_dir}/counts").groupBy("truck_id", "histogram", "bin")
            .agg(F.sum("n").alias("n")))


def readings_histograms_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Histogram counts of all readings delivered so far; a rerun adds only files that are new."""
    state = shared_dir(spark, "readings_stream", folder_key(data_dir))
    # A pattern may stand for one file or for a folder of files; a plain path must be a folder.
    run_histogram_stream(spark, f"{data_dir}/sensor_readings.parquet*", f"{data_dir}/histogram_specs.parquet",
                         f"{state}/result", f"{state}/checkpoint")
    return read_histogram_table(spark, f"{state}/result")
