"""Streamed histogram counts equal the batch counts after a restart, a redelivery and a very late file."""

from __future__ import annotations

from pyspark.sql import functions as F

from thresher.sources.readings import histogram_counts
from thresher.streaming.readings_stream import read_histogram_table, readings_histograms_stream, run_histogram_stream


def rows(df):
    return sorted(tuple(r) for r in df.select("truck_id", "histogram", "bin", "n").collect())


def test_restart_redelivery_and_late_file(spark, sf_dir, tmp_path):
    readings = spark.read.parquet(f"{sf_dir}/sensor_readings.parquet")
    specs = f"{sf_dir}/histogram_specs.parquet"
    late = F.col("received_at") < "2025-05-01"
    middle = F.col("received_at") < "2025-07-01"

    def deliver(name, part):
        part.coalesce(1).write.parquet(str(tmp_path / "landing" / name))

    def run():
        run_histogram_stream(spark, str(tmp_path / "landing" / "*"), specs, str(tmp_path / "result"), str(tmp_path / "state"), 1)

    deliver("a", readings.filter(~late & middle))
    run()
    deliver("b", readings.filter(~middle))
    deliver("c", readings.filter(~late & middle))  # a second time
    deliver("d", readings.filter(late))  # months after younger readings
    run()
    want = rows(histogram_counts(readings, spark.read.parquet(specs)))
    assert rows(read_histogram_table(spark, str(tmp_path / "result"))) == want
    assert rows(readings_histograms_stream(spark, sf_dir)) == want
    assert rows(readings_histograms_stream(spark, sf_dir)) == want  # nothing is counted again
