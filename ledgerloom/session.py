"""Spark session settings the jobs rely on, and the shared work folder."""

from __future__ import annotations

import hashlib
import uuid

from pyspark.sql import SparkSession

# Settings every job expects: UTC day boundaries for month arithmetic, adaptive
# execution to size shuffles and split skewed join partitions at run time.
BASE_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def build_session(
    master: str | None = None,
    app_name: str = "ledgerloom",
    shuffle_partitions: int | None = None,
    extra: dict[str, str] | None = None,
) -> SparkSession:
    """Return a session carrying BASE_CONF plus any extra settings."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    conf = dict(BASE_CONF)
    if shuffle_partitions:
        conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    return spark


def checkpoint_root(spark: SparkSession) -> str:
    """The cluster's shared folder for intermediate tables and streaming checkpoints.

    It is ``spark.checkpoint.dir`` when the session names one; otherwise a
    folder under the session's warehouse (``spark.sql.warehouse.dir``).  On a
    cluster one of the two must be on storage that every executor reaches.
    """
    root = spark.sparkContext.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        warehouse = spark.conf.get("spark.sql.warehouse.dir")
        if warehouse.startswith(("/", "file:")) and not spark.sparkContext.master.startswith("local"):
            raise ValueError("set spark.checkpoint.dir to a folder that every executor reaches")
        root = warehouse.rstrip("/") + "/_ledgerloom_work"
    return root.rstrip("/")


def work_dir(spark: SparkSession, name: str) -> str:
    """A fresh folder for one run of a job, under the shared checkpoint folder."""
    return f"{checkpoint_root(spark)}/ledgerloom/{name}-{uuid.uuid4().hex[:12]}"


def target_dir(spark: SparkSession, name: str, folder: str) -> str:
    """The folder that every run of a job on one input folder publishes to."""
    return f"{checkpoint_root(spark)}/ledgerloom/{name}-{hashlib.sha256(folder.encode()).hexdigest()[:12]}"
