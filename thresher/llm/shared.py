"""Helpers shared by the text operators: shared folders and joins with very frequent keys."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from thresher.session import checkpoint_root


def stored(df: DataFrame, *partition_by: str) -> DataFrame:
    """Write a table once to a new folder below the session's checkpoint folder and read it back.

    Later steps start from these files, so nothing is computed twice or lost with an executor.
    """
    path = f"{checkpoint_root(df.sparkSession)}/llm-{uuid.uuid4().hex}"
    writer = df.write
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def join_groups(rows: DataFrame, groups: DataFrame, key: str, size: str, total: int) -> DataFrame:
    """Inner join of rows with one row per group, where a few groups may hold most rows.

    Groups with at least a thousandth of ``total`` rows number a thousand at most, so they are
    broadcast and their rows stay where they are; the others meet in a shuffle join.
    """
    least = max(1000, total // 1000)
    large = F.broadcast(groups.filter(F.col(size) >= least))
    small = rows.join(large.select(key), key, "left_anti").join(groups.filter(F.col(size) < least), key)
    return rows.join(large, key).unionByName(small)


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")
