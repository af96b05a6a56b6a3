"""Spark session helpers and shared working folders.

Jobs that cut lineage or stage tables write below the folder named by the
session's ``spark.checkpoint.dir`` so that every executor sees the same files.
Only when that setting is absent (a local run or a test) is a fresh scratch
folder created and registered.
"""

from __future__ import annotations

import hashlib
import tempfile
import uuid

from pyspark.sql import SparkSession

CHECKPOINT_CONF = "spark.checkpoint.dir"


def build_session(master: str = "local[*]", shuffle_partitions: int = 8,
                  app_name: str = "thresher") -> SparkSession:
    """Session for local runs: adaptive execution on, UI off, UTC clock."""
    return (
        SparkSession.builder.master(master)
        .appName(app_name)
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.driver.memory", "16g")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
        .getOrCreate()
    )


def checkpoint_root(spark: SparkSession) -> str:
    """The shared checkpoint folder of the session; a local session without one gets a new scratch folder."""
    sc = spark.sparkContext
    if not sc.getCheckpointDir():
        configured = spark.conf.get(CHECKPOINT_CONF, None)
        if not configured and (not sc.master.startswith("local") or sc.master.startswith("local-cluster")):
            raise ValueError(f"set {CHECKPOINT_CONF} to a folder that all executors share")
        sc.setCheckpointDir(configured or tempfile.mkdtemp(prefix="thresher-ckpt-"))
    return sc.getCheckpointDir()


def shared_dir(spark: SparkSession, *parts: str) -> str:
    """A path below the shared checkpoint folder for staged tables and state.

    It starts from the configured folder, not the session's own one below it, so a later session
    finds what an earlier one staged.
    """
    root = spark.conf.get(CHECKPOINT_CONF, None) or checkpoint_root(spark)
    return "/".join([root.rstrip("/"), "thresher", *parts])


def run_dir(spark: SparkSession, job: str) -> str:
    """A new folder for one run of a job, so that results of earlier runs stay readable."""
    return shared_dir(spark, job, uuid.uuid4().hex)


def folder_key(data_dir: str) -> str:
    """A folder name for results made from the tables in ``data_dir``."""
    return hashlib.sha256(data_dir.rstrip("/").encode()).hexdigest()[:16]
